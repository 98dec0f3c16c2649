"""Test that shards are balanced, contain every row exactly once, and are ordered by the seed alone."""

import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from keyward.llm import jobs, sharding
from keyward.llm.scatter import assign_random_buckets
from tests.helpers import to_multiset
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    random_text,
    read_rows,
)


def assert_even_and_gapless(rows, n_shards):
    sizes = [sum(row.shard == shard for row in rows) for shard in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1
    expected_positions = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_positions


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(
        tuple(sharding.fisher_yates(3, rng)) for _ in range(12_000)
    )
    assert len(permutation_counts) == 6
    assert all(1_850 < count < 2_150 for count in permutation_counts.values())


def test_shard_assignment_depends_on_seed_not_input_order(spark, tmp_path):
    rng = random.Random(8)
    docs = documents(
        spark, EDGE_CASE_TEXTS + [random_text(rng, 10) for _ in range(500)]
    )
    baseline, reordered, reseeded = (
        sharding.write_shards(
            df, str(tmp_path / name), 7, seed, bucket_bytes=5_000
        ).collect()
        for name, df, seed in (
            ("a", docs, 1),
            ("b", docs.orderBy("text").repartition(3), 1),
            ("c", docs, -2),
        )
    )
    assert to_multiset(row[:5] for row in baseline) == to_multiset(docs)
    assert_even_and_gapless(baseline, 7)
    assert to_multiset(baseline) == to_multiset(reordered) != to_multiset(reseeded)
    shuffled_ids = [
        row.doc_id for row in sorted(baseline, key=lambda row: (row.shard, row.slot))
    ]
    assert abs(np.corrcoef(shuffled_ids, range(len(shuffled_ids)))[0, 1]) < 0.15
    assert {path.name for path in Path(tmp_path, "a").glob("shard=*")} == {
        f"shard={shard}" for shard in range(7)
    }


def test_duplicates_and_null_ids_do_not_skew_buckets(spark, tmp_path):
    null_id_rows = [(None, f"text {i}", None, None, None) for i in range(300)]
    rows = (
        make_document_rows(["copy"] * 300)
        + null_id_rows
        + make_document_rows(["repeated"]) * 300
    )
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    assert (
        max(
            row.n_rows
            for row in assign_random_buckets(docs, 5_000, seed=0).counts.collect()
        )
        < 120
    )
    written_rows = sharding.write_shards(
        docs, str(tmp_path / "shards"), 8, bucket_bytes=5_000
    ).collect()
    assert to_multiset(row[:5] for row in written_rows) == to_multiset(rows)
    assert_even_and_gapless(written_rows, 8)


def test_handles_fewer_rows_than_shards_and_rejects_existing_path(spark, tmp_path):
    docs = documents(spark, ["a", "b", "c"]).selectExpr(
        "*", "NULL AS nothing", "1 AS lang"
    )
    path = str(tmp_path / "s")
    assert_even_and_gapless(sharding.write_shards(docs, path, 8).collect(), 8)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        sharding.write_shards(docs, path, 8)


def test_job_returns_manifest_of_written_rows(spark, sample_dir):
    manifest = jobs.shuffled_shards(spark, sample_dir).collect()
    contents = [
        (row["doc_id"], row["text"].encode())
        for row in read_rows(sample_dir, "documents")
    ]
    assert to_multiset(row[:4] for row in manifest) == to_multiset(
        (n, len(text) + 1, zlib.crc32(text), "rows") for n, text in contents
    )
    assert_even_and_gapless(manifest, 8)
