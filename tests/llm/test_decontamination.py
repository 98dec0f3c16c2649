"""Test that q-gram search has no false negatives or false positives compared with brute-force alignment."""

import random

import numpy as np
import pyarrow as pa
import pytest

from keyward.llm import decontamination, jobs, qgram_search
from keyward.llm.qgram_search import MatchRule, PassageIndex
from tests.helpers import get_executed_plan
from tests.llm.corpus import (
    BLANK_TEXTS,
    documents,
    collect_sorted,
    random_text,
    read_rows,
)


def substring_edit_distance(passage, text):
    """Return the minimum edit distance between `passage` and any substring of `text`."""
    chars = np.array(list(text), str)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in passage:
        row = np.append(row[0] + 1, np.minimum(row[:-1] + (chars != char), row[1:] + 1))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def apply_random_edits(rng, text, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "a", "b"]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("hits_at_once", [50, 1 << 20])
@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(20, 3, 0.2, 3, 8), MatchRule(16, 16, 0.0, 4, 4)]
)
def test_qgram_search_matches_brute_force_alignment(monkeypatch, rule, hits_at_once):
    monkeypatch.setattr(qgram_search, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(12)

    def random_string(length_limit):
        return "".join(rng.choices("abcd", k=rng.randrange(length_limit)))

    items = [random_string(2 * rule.passage_chars) for _ in range(8)] + ["a" * 70, ""]
    texts = [
        random_string(rng.choice([1, 40]))
        + apply_random_edits(rng, item, rng.randrange(14))
        + random_string(9)
        for item in items * 6
    ]
    expected = {}
    for item_idx, item in enumerate(items):
        length = min(len(item), rule.passage_chars)
        passages = [
            item[pos : pos + length]
            for pos in (*range(0, len(item) - length, rule.stride), len(item) - length)
        ]
        for text_idx, text in enumerate(texts if len(item) >= rule.min_chars else []):
            if (
                edits := min(
                    substring_edit_distance(passage, text) for passage in passages
                )
            ) <= rule.budget(length):
                expected[text_idx, item_idx] = edits
    rows = np.concatenate(
        list(PassageIndex(pa.array(items), rule).matches(pa.array(texts)))
    ).tolist()
    assert expected
    assert {
        (text, item): edits
        for text, item, _, _, edits in sorted(rows, key=lambda row: -row[4])
    } == expected


@pytest.mark.parametrize("index_bytes", [300, 1 << 20])
def test_detects_modified_leaks_and_reports_offsets(spark, index_bytes):
    rng = random.Random(13)
    first = random_text(rng, 40)
    second = random_text(rng, 40, "ru")
    filler = f"🙂 {random_text(rng, 300, 'de')} "
    items = [(1, first), (1, first), (2, second), (None, second), (3, None), (4, "the")]
    benchmark = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    reformatted = "!! ".join(second.upper().split())
    contaminated = [
        filler + first + filler,
        reformatted,
        first[60:170],
        apply_random_edits(rng, first, 8) + filler,
    ]
    docs = documents(
        spark,
        [
            *contaminated,
            filler,
            filler + first[:45],
            first[45:90] + filler,
            *BLANK_TEXTS,
        ],
    )
    rows = collect_sorted(
        decontamination.find_leaks(docs, benchmark, index_bytes=index_bytes)
    )
    assert [[leak.item_id for leak in row.leaks] for row in rows] == [
        [1],
        [None, 2],
        [1],
        [1],
    ] + [[]] * 6
    (leak,) = rows[0].leaks
    assert (leak.start, leak.end, leak.edits) == (len(filler), len(filler + first), 0)
    assert (
        collect_sorted(
            decontamination.drop_contaminated(docs, benchmark, index_bytes=index_bytes)
        )
        == docs.collect()[4:]
    )


def find_leaked_texts(spark, items, texts):
    benchmark = spark.createDataFrame(
        list(enumerate(items)), "item_id BIGINT, text STRING"
    )
    rows = collect_sorted(
        decontamination.find_leaks(documents(spark, texts).coalesce(1), benchmark)
    )
    return [
        [(leak.item_id, row.text[leak.start : leak.end]) for leak in row.leaks]
        for row in rows
    ]


def test_short_items_require_exact_word_match(spark):
    # The questions and documents are synthetic.
    items = [
        "Who wrote Hamlet?",
        "中国的首都是哪里？",
        "Xylem",
        "?!",
        "who wrote hamlet",
    ]
    expected = {
        "🙂 Quiz: WHO wrote\n'Hamlet'? Guess.": [
            (0, "WHO wrote\n'Hamlet"),
            (4, "WHO wrote\n'Hamlet"),
        ],
        "请问中国的首都是哪里呢": [(1, "中国的首都是哪里")],
        "Define:\n xylem.\nThanks": [(2, "xylem")],
        "Xylem": [(2, "Xylem")],
    }
    clean = [
        "who wrote hamlets",
        "anywho wrote hamlet",
        "who wrote ham let",
        "who wrote",
        "hamlet",
        "a xylem cell",
    ]
    clean += ["?!", *BLANK_TEXTS]
    assert find_leaked_texts(spark, items, [*expected, *clean]) == [
        *expected.values()
    ] + [[]] * len(clean)


def test_detects_every_excerpt_of_13_words_or_50_chars(spark):
    rng = random.Random(14)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 3))) for _ in range(60)]
    cjk_text = "".join(chr(0x4E00 + rng.randrange(2_000)) for _ in range(90))
    excerpts = [(0, " ".join(words[pos : pos + 13])) for pos in range(48)]
    excerpts += [(1, cjk_text[pos : pos + 50]) for pos in range(41)]
    texts = [f"zzz {excerpt} zzz" for _, excerpt in excerpts] + [
        " ".join(words[-12:]),
        cjk_text[-49:],
    ]
    assert find_leaked_texts(spark, [" ".join(words), cjk_text], texts) == [
        [leak] for leak in excerpts
    ] + [[], []]


def test_corpus_is_searched_once_without_shuffle(spark):
    benchmark = spark.createDataFrame(
        [(1, random_text(random.Random(1), 30))], "item_id BIGINT, text STRING"
    )
    plan = get_executed_plan(
        decontamination.drop_contaminated(documents(spark, ["a"]), benchmark)
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_flags_contaminated_sample_documents_with_few_false_positives(
    spark, sample_dir
):
    def normalize(text):
        return "".join(filter(str.isalnum, text.lower()))

    items = [normalize(row["text"]) for row in read_rows(sample_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_rows(sample_dir, "documents")
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in jobs.benchmark_leaks(spark, sample_dir).collect()
        if row.contaminated
    }
    assert expected_ids and expected_ids <= flagged_ids
    assert len(flagged_ids - expected_ids) <= 2


def test_match_rule_rejects_q_too_large_for_count_filter():
    with pytest.raises(ValueError):
        MatchRule(q=30)
