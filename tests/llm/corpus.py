"""Helpers for building small corpora. All texts, insults, addresses and numbers in these tests are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
SYLLABLES = {
    "en": "the and ing er on re ed th st ly wh ou".split(),
    "de": "sch ein ung keit lich ber ge zu pf ä ü ß".split(),
    "ru": "на по ст ов ен ко ли ра то не ый ия".split(),
}
BLANK_TEXTS = [None, "", " \t\n\v\f\r"]
EDGE_CASE_TEXTS = [
    *BLANK_TEXTS,
    "one",
    "Two  WORDS",
    "\nÉté ΣΟΦΌΣ İ 灯森図 🙂 e\u0301 J\u030c no\u00a0break\u2028here \x00 \x1c\x85end\n",
    "It's 12.5%, isn't it?! <|endoftext|> 'Quoted' «so», x'",
    "1234 -- 5678",
]


def random_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def make_document_rows(texts, lang="en"):
    return [
        (doc_id, text, lang, "made-up", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def documents(spark, texts):
    """Create a documents DataFrame from the texts, with sequential doc_ids starting at 0."""
    return spark.createDataFrame(make_document_rows(texts), DOCUMENTS_SCHEMA)


def collect_sorted(df):
    return sorted(df.collect(), key=lambda row: row.doc_id)


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_corpus(folder, docs=(), labels=(), benchmark=()):
    """Write the documents, labels and benchmark tables to `folder` and return its path."""
    string = pa.string()
    int64 = pa.int64()
    int32 = pa.int32()
    tables = {
        "documents": (
            docs,
            {
                "doc_id": int64,
                "text": string,
                "lang": string,
                "source": string,
                "n_chars": int64,
            },
        ),
        "labels": (labels, {"doc_id": int64, "quality": int32, "toxic": int32}),
        "benchmark": (benchmark, {"item_id": int64, "text": string}),
    }
    Path(folder).mkdir(exist_ok=True)
    for name, (rows, columns) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)
