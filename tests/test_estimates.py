"""Test that sketch-based estimates stay within their documented error bounds."""

from collections import Counter
from datetime import timedelta

import pytest

from keyward.operators.usage import estimate_trailing_distinct_counts
from keyward.plans.usage import (
    approx_active_identities,
    approx_hot_keys,
    approx_size_percentiles,
)
from tests import brute_force
from tests.helpers import make_request, read_output, read_tables, write_tables


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_distinct_counts_are_close(estimates, tables, days):
    rows_by_rule = brute_force.group_by(
        brute_force.allowed(tables), lambda row: row.rule_id
    )
    for estimate in estimates:
        rows = [
            row
            for row in rows_by_rule[estimate.rule_id]
            if 0 <= (estimate.log_date - row.ts.date()).days < days
        ]
        assert estimate.approx_identities == pytest.approx(
            len({row.identity_id for row in rows}), rel=0.03
        )
        assert estimate.approx_keys == pytest.approx(
            len({row.object_key for row in rows}), rel=0.03
        )


def assert_hot_keys_are_found(spark, data_dir):
    counts = Counter(
        row.object_key
        for row in read_tables(data_dir)["requests"]
        if row.object_key is not None
    )
    n_rows = counts.total()
    hot_keys = approx_hot_keys(spark, data_dir).collect()
    assert {row.object_key for row in hot_keys} >= {
        key for key, count in counts.items() if count >= 0.002 * n_rows
    }
    for row in hot_keys:
        assert counts[row.object_key] >= 0.001 * n_rows
        assert abs(row.approx_rows - counts[row.object_key]) <= 0.0005 * n_rows
        assert row.total_rows == n_rows


def test_weekly_distinct_counts(spark, data_dir):
    tables = read_tables(data_dir)
    estimates = approx_active_identities(spark, data_dir).collect()
    dates = [row.ts.date() for row in tables["requests"]]
    days = (
        [
            min(dates) + timedelta(days=n)
            for n in range((max(dates) - min(dates)).days + 1)
        ]
        if dates
        else []
    )
    expected_rule_days = [
        (rule.rule_id, day) for rule in tables["access_rules"] for day in days
    ]
    assert sorted(row[:2] for row in estimates) == expected_rule_days
    assert_distinct_counts_are_close(estimates, tables, days=7)


def test_stored_sketches_support_other_windows_without_reading_log(
    spark, sample_dir, output_dir
):
    approx_active_identities(spark, sample_dir, output_dir)
    sketches_df = read_output(spark, output_dir, "daily_sketches")
    estimates = estimate_trailing_distinct_counts(
        sketches_df, sketches_df.select("rule_id", "log_date"), days=20
    ).collect()
    assert_distinct_counts_are_close(estimates, read_tables(sample_dir), days=20)


def test_size_percentiles(spark, data_dir):
    tables = read_tables(data_dir)
    files = (
        row
        for row in brute_force.filter_file_rows(tables["objects"])
        if row.size_bytes is not None
    )
    files_by_rule = brute_force.group_by(
        files, lambda row: brute_force.rule_id(tables, row.object_key)
    )
    estimates = approx_size_percentiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in estimates) == Counter(
        (rule, pct) for rule in files_by_rule for pct in (50, 90, 99)
    )
    for row in estimates:
        sizes = sorted(file.size_bytes for file in files_by_rule[row.rule_id])
        ranks = [
            rank for rank, size in enumerate(sizes) if size == row.approx_size_bytes
        ]
        assert row.n_files == len(sizes)
        assert any(
            abs(rank + 1 - len(sizes) * row.pct / 100) <= 1 + 0.002 * len(sizes)
            for rank in ranks
        )


def test_hot_keys(spark, data_dir):
    assert_hot_keys_are_found(spark, data_dir)


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    def make_key(i):
        return (
            "just hot" if i % 500 == 0 else "just not" if i % 1020 == 1 else f"rare-{i}"
        )

    requests = [make_request(i, 0, None, None, make_key(i)) for i in range(100_000)]
    assert_hot_keys_are_found(spark, write_tables(tmp_path, requests=requests))
