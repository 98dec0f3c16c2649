"""Test the pipeline end to end, and every stage and job on edge-case and empty tables."""

import random
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from keyward.cli import main
from keyward.llm import jobs
from keyward.llm.tables import read_corpus_table, resolve_tokenizer_path
from keyward.plans.catalog import discover_jobs
from tests.helpers import to_multiset, read_output
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    random_text,
    write_corpus,
)

JOBS = discover_jobs(jobs)
# Names that collide with output or intermediate columns, or that need quoting.
COLLIDING_COLUMN_NAMES = (
    "score kept leaks spans rule_spans lang_pred held_out fingerprint component row shard slot start group label "
    "count value n_words base_failed part trusted role _fields _found _found_key _draw _bucket _leaks _one_stays "
    "_key_hash a.b"
).split()
EDGE_CASE_ROWS = [
    *make_document_rows(
        [*EDGE_CASE_TEXTS, random_text(random.Random(15), 300_000), "long" * 20_000]
    ),
    *[(20, random_text(random.Random(16), 50, "de"), "de", None, None)] * 3,
    (20, "the same id with another text", None, None, -1),
    (None, random_text(random.Random(17), 50), "en", None, None),
    (None, None, None, None, None),
    (-(2**63), "the least id", "", "", 0),
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    labels = [
        (20, 1, 1),
        (20, 0, 0),
        (3, None, None),
        (None, 1, 1),
        (0, 0, 1),
        (8, 1, 0),
        (777, 1, 0),
    ]
    benchmark = [(None, None), (1, ""), (2, random_text(random.Random(18), 30, "ru"))]
    data_dir = write_corpus(
        tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS, labels, benchmark
    )
    for name in ("documents", "labels", "benchmark"):
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        for column in COLLIDING_COLUMN_NAMES:
            table = table.append_column(column, pa.repeat("extra", len(table)))
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    return data_dir


@pytest.fixture(scope="module")
def no_documents_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("none"))


@pytest.fixture(scope="module")
def results(spark, odd_dir, no_documents_dir):
    """Return futures of each job's schema and rows on both datasets. Small jobs mostly wait, so run concurrently."""

    def run_job(job, data_dir):
        result_df = job(spark, data_dir)
        return result_df.dtypes, result_df.collect()

    with ThreadPoolExecutor(4) as pool:
        return {
            name: [pool.submit(run_job, job, d) for d in (odd_dir, no_documents_dir)]
            for name, job in JOBS.items()
        }


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_edge_case_rows_and_empty_input(results, name):
    (edge_case_schema, rows), (empty_schema, empty_rows) = (
        future.result() for future in results[name]
    )
    assert to_multiset(
        [row.doc_id] for row in rows if not row.asDict().get("start")
    ) == to_multiset(row[:1] for row in EDGE_CASE_ROWS)
    metrics = [
        value
        for row in rows
        for key, value in row.asDict().items()
        if not key.endswith(("_id", "_shard"))
    ]
    assert None not in metrics
    assert all(np.isfinite(value) for value in metrics if isinstance(value, float))
    assert (empty_schema, empty_rows) == (edge_case_schema, [])


@pytest.mark.parametrize(
    ("number", "dropped"),
    [(0, [0, 1, 2, 7, None]), (1, [1, 2, 20, 20, None]), (2, []), (3, [])],
)
def test_stage_preserves_all_columns_of_edge_case_rows(spark, odd_dir, number, dropped):
    docs = read_corpus_table(spark, odd_dir, "documents")
    output_df = corpus_pipeline.STAGES[number][1](spark, docs, odd_dir)
    assert output_df.dtypes == docs.dtypes
    before = to_multiset(docs)
    after = to_multiset(output_df)
    assert after <= before
    assert to_multiset(row[:1] for row in (before - after).elements()) == to_multiset(
        [doc_id] for doc_id in dropped
    )


def test_pipeline_handles_empty_input(spark, no_documents_dir):
    assert corpus_pipeline.run(spark, no_documents_dir).isEmpty()


def test_pipeline_applies_every_stage_and_packs_clean_documents(spark, tmp_path):
    rng = random.Random(19)
    clean, filler, benchmark_text, pii_prefix = (
        random_text(rng, 600) for _ in range(4)
    )
    # The email address is synthetic.
    near_duplicate = f"{clean.upper()} the"
    contaminated = f"{filler} {benchmark_text[:300]}"
    with_pii = f"{pii_prefix} jo@example.com"
    texts = [clean, "12345", None, near_duplicate, contaminated, with_pii, clean]
    segments = corpus_pipeline.run(
        spark,
        write_corpus(
            tmp_path, make_document_rows(texts), benchmark=[(1, benchmark_text[:300])]
        ),
    ).collect()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.PACKING_TOKENIZER))
    assert {
        segment.doc_id: np.frombuffer(segment.ids, "<u4").tolist()
        for segment in segments
    } == {
        doc_id: [*tokenizer.encode(text).ids, 2]
        for doc_id, text in ((0, clean), (5, f"{pii_prefix} [EMAIL]"))
    }


def test_redaction_updates_n_chars(spark, no_documents_dir):
    # The email address is synthetic.
    redacted_df = corpus_pipeline.redact_personal_data(
        spark, documents(spark, ["to jo@example.com"]), no_documents_dir
    )
    assert redacted_df.select("text", "n_chars").first() == ("to [EMAIL]", 10)


def test_job_runs_from_cli(spark, odd_dir, output_dir):
    main(["benchmark_leaks", "--data-dir", odd_dir, "--output-dir", output_dir], JOBS)
    assert read_output(spark, output_dir, "result").count() == len(EDGE_CASE_ROWS)
