"""Skew-tolerant window functions for groups that may be too large for one task.

`Window.partitionBy(key)` sends all rows of a key to one task, and a single file, folder or account can
account for a third of a table. `build_ordered_groups` samples the rows, detects hot groups and range-partitions
each into slices of roughly equal size. A scan then runs at two levels: within each slice, and over one
summary row per slice, which propagates the result across slice boundaries. Sampling only determines the
boundaries; results are exact. If there are no hot groups, a scan is a plain window function.

    build_ordered_groups(events, ["object_key"], ["ts", "request_id"]).scan(
        previous_size=last_before(F.col("size_bytes")),
        n_earlier=sum_before(F.lit(1)),
    ).rows()
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from keyward.settings import HOT_GROUP_SHARE_DIVISOR, HOT_GROUP_ROWS

_GROUP_COLUMN = "_group"
_SLICE_COLUMN = "_slice"
# Target sample size and slice count for the smallest group that qualifies as hot.
_SAMPLES_PER_HOT_GROUP = 64
_SLICES_PER_HOT_GROUP = 4
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Scan:
    """A window function over the other rows of a group, decomposed so that it can be computed per slice."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> Scan:
    """Build a scan that sums `value` over the group's preceding rows, giving 0 if there are none."""
    return Scan(
        value,
        over=lambda values, window: F.coalesce(
            F.sum(values).over(_preceding_rows_frame(window)), F.lit(0)
        ),
        summarize=lambda sort_key: F.sum(value),
        combine=lambda slice_sum, offset: slice_sum + F.coalesce(offset, F.lit(0)),
    )


def last_before(value: Column) -> Scan:
    """Build a scan that returns the last non-null `value` among the group's preceding rows."""
    return Scan(
        value,
        over=lambda values, window: F.last(values, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        summarize=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        combine=F.coalesce,
    )


def first_after(value: Column) -> Scan:
    """Build a scan that returns the first non-null `value` among the group's following rows."""

    def lead_ignoring_nulls(values: Column, window: WindowSpec) -> Column:
        return F.call_function("lead", values, F.lit(1), F.lit(None), F.lit(True)).over(
            window
        )

    return Scan(
        value,
        over=lead_ignoring_nulls,
        summarize=lambda sort_key: F.min_by(value, F.when(value.isNotNull(), sort_key)),
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """A grouped, ordered and sliced DataFrame. Consecutive scans share one shuffle and one sort."""

    _sliced: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _cut_groups: Sequence[int]

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add one column per scan."""
        slice_window = Window.partitionBy(
            _GROUP_COLUMN, *self._keys, _SLICE_COLUMN
        ).orderBy(*self._order)
        scanned = self._sliced.withColumns(
            {name: s.over(s.value, slice_window) for name, s in scans.items()}
        )
        if self._cut_groups:
            # Safe to broadcast: one row per slice of a hot group, and `_find_slice_boundaries` bounds the slice count.
            carry_in = F.broadcast(self._carried_into_slices(scans))
            combined = {
                name: s.combine(F.col(name), F.col(f"_carried.{name}"))
                for name, s in scans.items()
            }
            scanned = (
                scanned.join(carry_in, self._slice_id() == F.col("_slice_id"), "left")
                .withColumns(combined)
                .drop("_slice_id", "_carried")
            )
        return replace(self, _sliced=scanned)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows for subsequent scans."""
        return replace(self, _sliced=self._sliced.where(condition))

    def rows(self) -> DataFrame:
        """Return the DataFrame with the scan results and without the internal columns."""
        return self._sliced.drop(_GROUP_COLUMN, _SLICE_COLUMN)

    def _slice_id(self) -> Column:
        return F.struct(*self._keys, _SLICE_COLUMN)

    def _carried_into_slices(self, scans: dict[str, Scan]) -> DataFrame:
        """For each slice of a hot group, compute every scan's carry-in value from the group's other slices."""
        sort_key = F.struct(*self._order)
        summaries = (
            self._sliced.where(_is_in_groups(self._cut_groups))
            .groupBy(_GROUP_COLUMN, *self._keys, _SLICE_COLUMN)
            .agg(
                *(scan.summarize(sort_key).alias(name) for name, scan in scans.items())
            )
        )
        group_window = Window.partitionBy(_GROUP_COLUMN, *self._keys).orderBy(
            _SLICE_COLUMN
        )
        carry_in = F.struct(
            *(
                scan.over(F.col(name), group_window).alias(name)
                for name, scan in scans.items()
            )
        )
        return summaries.select(
            self._slice_id().alias("_slice_id"), carry_in.alias("_carried")
        )


def build_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sample_from: DataFrame | None = None,
) -> OrderedGroups:
    """Group `df` by `keys` (as a single group if empty) and sort each group by `order`, ascending with nulls first.

    The `order` values must be unique within each group. Sampling triggers a Spark job. If `df` is expensive to
    compute, pass a cheaper DataFrame with roughly the same keys and order values as `sample_from`.
    """
    group_hash = F.xxhash64(F.lit(0), *keys)
    sort_keys = (df if sample_from is None else sample_from).select(
        group_hash.alias(_GROUP_COLUMN), *order
    )
    boundaries = _find_slice_boundaries(sort_keys)
    hot_groups = sorted({boundary[_GROUP_COLUMN] for boundary in boundaries})
    slice_index = F.lit(0)
    if boundaries:
        slice_index = F.when(
            _is_in_groups(hot_groups), _slice_index(boundaries, sort_keys.schema)
        ).otherwise(0)
    return OrderedGroups(
        df.withColumn(_GROUP_COLUMN, group_hash).withColumn(_SLICE_COLUMN, slice_index),
        keys,
        order,
        hot_groups,
    )


def with_row_number(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Add a global 1-based row number by `order`, without moving a large table into a single partition."""
    numbered = (
        build_ordered_groups(df, [], order)
        .scan(**{output_col: sum_before(F.lit(1))})
        .rows()
    )
    return numbered.withColumn(output_col, F.col(output_col) + 1)


def _find_slice_boundaries(sort_keys: DataFrame) -> list[Row]:
    """Return evenly spaced boundaries within each hot group, in ascending order, as `(_group, json)` rows.

    Each slice holds at least a fixed fraction of all rows, so the number of boundaries, and of sampled rows
    sorted to find them, is bounded by the session config and does not grow with the data.
    """
    spark = sort_keys.sparkSession
    min_rows = HOT_GROUP_ROWS.of(spark)
    sample_interval = max(1, min_rows // _SAMPLES_PER_HOT_GROUP)
    # Hash-based sampling lets Spark push the filter down through upstream joins and deduplication.
    row_hash = F.xxhash64(*sort_keys.columns)
    sample = sort_keys.where(row_hash % sample_interval == 0).persist()
    try:
        estimated_rows = sample.count() * sample_interval
        if estimated_rows < min_rows:
            return []
        hot_threshold = max(
            min_rows, estimated_rows // HOT_GROUP_SHARE_DIVISOR.of(spark)
        )
        sample_interval *= max(
            1, hot_threshold // (sample_interval * _SAMPLES_PER_HOT_GROUP)
        )
        return _select_boundaries(
            sample.where(row_hash % sample_interval == 0),
            min_group_size=hot_threshold // sample_interval,
        )
    finally:
        sample.unpersist()


def _select_boundaries(sample: DataFrame, min_group_size: int) -> list[Row]:
    group_window = Window.partitionBy(_GROUP_COLUMN)
    stride = max(1, min_group_size // _SLICES_PER_HOT_GROUP)
    ranked = sample.select(
        _GROUP_COLUMN,
        F.count("*").over(group_window).alias("size"),
        F.row_number().over(group_window.orderBy(*sample.columns)).alias("rank"),
        F.to_json(F.struct(*sample.columns), _JSON_OPTIONS).alias("json"),
    )
    boundaries = ranked.where(
        (F.col("size") >= min_group_size) & (F.col("rank") % stride == 0)
    )
    return sorted(boundaries.collect(), key=operator.itemgetter(_GROUP_COLUMN, "rank"))


def _slice_index(boundaries: list[Row], sort_key_schema: StructType) -> Column:
    """Count the boundaries that precede the row's sort key, using binary search."""
    boundaries_json = f"[{','.join(boundary['json'] for boundary in boundaries)}]"
    boundary_keys = F.from_json(
        F.lit(boundaries_json), ArrayType(sort_key_schema), _JSON_OPTIONS
    )
    sort_key = F.struct(*sort_key_schema.names)

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_keys, index + step - 1) < sort_key, index + step
        ).otherwise(index)

    steps = [2**power for power in reversed(range(len(boundaries).bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _is_in_groups(groups: Sequence[int]) -> Column:
    return F.expr(f"{_GROUP_COLUMN} IN ({', '.join(f'{group}L' for group in groups)})")
