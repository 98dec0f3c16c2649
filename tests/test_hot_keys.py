"""Tests that the keyed and ordered operators return exact results while spreading a hot key across tasks."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from keyward.operators.keyed import (
    flag_members,
    latest_per_key,
    lookup_join,
    shuffle_lookup_join,
)
from keyward.operators.ordered import (
    first_after,
    last_before,
    with_row_number,
    build_ordered_groups,
    sum_before,
)
from tests.brute_force import group_by
from tests.helpers import LOG_START, to_multiset, get_executed_plan, session_settings

AGGRESSIVE_SKEW_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.shuffle.partitions": "64",
}


def make_skewed_df(spark, n_rows):
    """Return a DataFrame of `id` and `key` in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(n_rows, numPartitions=8).withColumn("key", key)


def apply_all_scans(groups):
    value = F.col("value")
    return groups.scan(
        sum=sum_before(value), last=last_before(value), next=first_after(value)
    ).rows()


def compute_expected_scans(rows):
    """Yield each `(key, position, value)` row with its expected `sum`, `last` and `next` scan results appended."""
    for group in group_by(rows, lambda row: row[0]).values():
        group.sort(key=lambda row: (row[1] is not None, row[1]))
        non_null_values = [
            (index, row[2]) for index, row in enumerate(group) if row[2] is not None
        ]
        for current_index, row in enumerate(group):
            preceding = [
                value for index, value in non_null_values if index < current_index
            ]
            following = [
                value for index, value in non_null_values if index > current_index
            ]
            yield *row, sum(preceding), preceding[-1] if preceding else None, (
                following[0] if following else None
            )


@pytest.mark.parametrize("hot_rows", [1, 28, 130, 100_000])
@pytest.mark.parametrize(
    ("position_type", "position"),
    [
        (
            "timestamp_ntz",
            lambda i: LOG_START + timedelta(days=6, hours=2, microseconds=i - 200),
        ),
        ("string", lambda i: '😀ｚé"\\'[i % 5] + str(i)),
    ],
)
def test_scans_are_exact_for_any_slice_boundaries(
    spark, hot_rows, position_type, position
):
    rng = random.Random(hot_rows)
    rows = [("hot", None, 5), (None, None, None)]
    for i in range(400):
        key = rng.choice(["hot", "hot", None, "warm", f"cold-{i}"])
        rows.append((key, position(i), rng.choice([None] * 9 + [-i])))
    df = spark.createDataFrame(
        rows, f"key string, position {position_type}, value bigint"
    )
    with session_settings(
        spark,
        {
            "spark.keyward.hotGroupRows": str(hot_rows),
            "spark.keyward.hotGroupOneIn": "999",
        },
    ):
        assert to_multiset(
            apply_all_scans(build_ordered_groups(df, ["key"], ["position"]))
        ) == to_multiset(compute_expected_scans(rows))


def test_scans_are_exact_when_window_buffer_spills(spark):
    rows = [("only", i, i if i % 4999 == 7 else None) for i in range(12_000)]
    df = spark.createDataFrame(rows, "key string, position bigint, value bigint")
    with session_settings(
        spark, {"spark.sql.windowExec.buffer.spill.threshold": "5000"}
    ):
        assert to_multiset(
            apply_all_scans(build_ordered_groups(df, ["key"], ["position"]))
        ) == to_multiset(compute_expected_scans(rows))


def test_hot_group_scan_is_spread_across_tasks(spark):
    df = make_skewed_df(spark, 90_000).withColumn("value", F.lit(1))
    with session_settings(
        spark, AGGRESSIVE_SKEW_CONFIG | {"spark.keyward.hotGroupRows": "1000"}
    ):
        scanned_df = apply_all_scans(
            build_ordered_groups(df, ["key"], ["id"])
        ).withColumn("task", F.spark_partition_id())
        hot_key_rows = [row for row in scanned_df.collect() if row.key == 0]
    assert sorted(row.sum for row in hot_key_rows) == list(range(30_000))
    assert max(map(len, group_by(hot_key_rows, lambda row: row.task).values())) < 6_000


def test_unskewed_groups_are_not_split(spark):
    df = spark.range(20_000).withColumns({"key": F.col("id") % 20, "value": F.lit(1)})
    with session_settings(spark, {"spark.keyward.hotGroupRows": "100"}):
        assert "Join" not in get_executed_plan(
            apply_all_scans(build_ordered_groups(df, ["key"], ["id"]))
        )


def test_global_row_numbering_is_spread_across_tasks(spark):
    df = spark.range(5_000).withColumn("falling", -F.col("id"))
    with session_settings(
        spark, AGGRESSIVE_SKEW_CONFIG | {"spark.keyward.hotGroupRows": "200"}
    ):
        result = (
            with_row_number(df, ["falling"], "number")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert all(row.number == 5_000 - row.id for row in result)
    assert len({row.task for row in result}) > 8


def test_lookup_join_uses_skew_join_between_aggregations_on_join_key(spark):
    df = make_skewed_df(spark, 90_000).withColumn(
        "payload", F.md5(F.col("id").cast("string"))
    )
    with session_settings(spark, AGGRESSIVE_SKEW_CONFIG):
        joined_df = lookup_join(df, df.groupBy("key").count(), "key")
        plan = get_executed_plan(
            joined_df.groupBy("key").agg(F.max("payload"), F.sum("count"))
        )
    assert "skew=true" in plan


def test_shuffle_lookup_join_uses_skew_join_and_never_broadcasts(spark):
    df = make_skewed_df(spark, 90_000).withColumn(
        "payload", F.md5(F.col("id").cast("string"))
    )
    with session_settings(
        spark, AGGRESSIVE_SKEW_CONFIG | {"spark.sql.autoBroadcastJoinThreshold": "100m"}
    ):
        joined_df = shuffle_lookup_join(df, df.groupBy("key").count(), "key")
        plan = get_executed_plan(
            joined_df.groupBy("key").agg(F.max("payload"), F.sum("count"))
        )
    assert "skew=true" in plan and "Broadcast" not in plan


@pytest.mark.parametrize(("match_nulls", "of_null"), [(False, None), (True, 20)])
def test_shuffle_lookup_join_matches_null_keys_only_when_enabled(
    spark, match_nulls, of_null
):
    df = spark.createDataFrame([(1, "a"), (2, ""), (3, None)], "number int, key string")
    lookup_df = spark.createDataFrame([("a", 10), (None, 20)], "key string, value int")
    joined_df = shuffle_lookup_join(df, lookup_df, "key", match_nulls=match_nulls)
    assert to_multiset(joined_df) == to_multiset(
        [(1, "a", 10), (2, "", None), (3, None, of_null)]
    )


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        lookup_join(
            spark.range(1), spark.range(1).select(F.col("id").cast("int")), "id"
        )


def test_flag_members_never_matches_null_keys(spark):
    df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, None)], "number int, key string"
    )
    members_df = spark.createDataFrame([("a",), (None,), (None,)], "key string")
    assert to_multiset(flag_members(df, members_df, "is_member")) == to_multiset(
        [(1, "a", True), (2, "b", False), (3, None, False)]
    )


def test_latest_per_key_preserves_null_values(spark):
    rows = [
        ("a", None, "listed"),
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", 2, None),
        (None, None, "only"),
    ]
    df = spark.createDataFrame(rows, "key string, step int, value string")
    assert to_multiset(latest_per_key(df, "key", ["step"])) == to_multiset(
        [("a", 2, None), (None, None, "only")]
    )
