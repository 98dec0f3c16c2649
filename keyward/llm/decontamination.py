"""Detect benchmark passages in a corpus, including those with edits or different casing or punctuation.

The benchmark is the query set: it is indexed and broadcast, and the corpus is scanned without a shuffle. A benchmark
too large for one index is split into blocks, with one pass over the corpus per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyward.llm.phrase_search import PhraseIndex
from keyward.llm.qgram_search import MatchRule, PassageIndex
from keyward.llm.rows import unique_column_name
from keyward.llm.tables import document_text
from keyward.llm.tasks import cache_per_worker, to_struct_array, batched_text_udf
from keyward.llm.words import ROW_BYTES
from keyward.operators.ordered import build_ordered_groups, sum_before
from keyward.sources.workspace import materialize

_LEAKS_SCHEMA = (
    "ARRAY<STRUCT<item_id: BIGINT, start: BIGINT, end: BIGINT, edits: BIGINT>>"
)
_SEARCH_BLOCK_BYTES = 256 << 10


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    index_bytes: int = 4 << 20,
) -> DataFrame:
    """Add `leaks` to every row: the spans of its text that match passages of the `(item_id, text)` benchmark.

    `leaks` is a sorted array of `(item_id, start, end, edits)`. Offsets are in code points and `end` is exclusive.
    Overlapping matches of one item are merged, keeping the minimum `edits`. A null or empty text has no leaks, and
    a null or empty item matches nothing. Duplicate documents get the same leaks, duplicate items count once, and
    different items with the same text are each reported. `index_bytes` limits the text size of one broadcast
    index, to within one item, and does not affect the results.
    """
    temp_column = unique_column_name(docs, "leaks")
    return (
        _with_leaks(docs, benchmark, rule, index_bytes, temp_column)
        .withColumn("leaks", F.sort_array(temp_column))
        .drop(temp_column)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    index_bytes: int = 4 << 20,
) -> DataFrame:
    """Return the rows in which `find_leaks` finds no leaks, with their columns unchanged."""
    temp_column = unique_column_name(docs, "leaks")
    return (
        _with_leaks(docs, benchmark, rule, index_bytes, temp_column)
        .where(F.size(temp_column) == 0)
        .drop(temp_column)
    )


def _with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule,
    index_bytes: int,
    output_column: str,
) -> DataFrame:
    result = docs.withColumn(output_column, F.array().cast(_LEAKS_SCHEMA))
    for block_number, items in enumerate(_iter_item_blocks(benchmark, index_bytes)):
        # Materialize between passes so that a task never holds more than one index.
        result = materialize(result, "searched") if block_number else result
        result = result.withColumn(
            output_column,
            F.concat(
                output_column, _build_leaks_column(docs.sparkSession, items, rule)
            ),
        )
    return result


def _iter_item_blocks(benchmark: DataFrame, index_bytes: int) -> Iterator[pa.Table]:
    """Yield the deduplicated benchmark items in blocks of about `index_bytes`."""
    distinct_items = benchmark.select(
        F.col("item_id").cast("long"), document_text().alias("text")
    ).distinct()
    item_bytes = F.octet_length("text").cast("long") + ROW_BYTES
    items = materialize(distinct_items.withColumn("digest", F.sha1("text")), "items")
    items_with_offsets = (
        build_ordered_groups(items, [], ["digest", "item_id"])
        .scan(before=sum_before(item_bytes))
        .rows()
    )
    for start in range(0, items.agg(F.sum(item_bytes)).first()[0] or 0, index_bytes):
        starts_in_block = F.col("before").between(start, start + index_bytes - 1)
        if len(
            block := items_with_offsets.where(starts_in_block)
            .select("item_id", "text")
            .toArrow()
        ):
            yield block


def _build_leaks_column(
    spark: SparkSession, items: pa.Table, rule: MatchRule
) -> Column:
    index_getters = [
        cache_per_worker(spark, index_cls, items["text"].combine_chunks(), rule)
        for index_cls in (PassageIndex, PhraseIndex)
    ]
    item_ids = items["item_id"].combine_chunks()

    def search(texts: pa.Array) -> pa.Array:
        matches = (
            batch for get_index in index_getters for batch in get_index().matches(texts)
        )
        span_batches = [
            np.zeros((0, 5), np.int64),
            *map(_merge_overlapping_spans, matches),
        ]
        text_idx, item_idx, start, end, edits = _merge_overlapping_spans(
            np.concatenate(span_batches)
        ).T
        leaks = to_struct_array(
            item_id=item_ids.take(item_idx), start=start, end=end, edits=edits
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)).astype(np.int32), leaks
        )

    return batched_text_udf(search, _LEAKS_SCHEMA, _SEARCH_BLOCK_BYTES)


def _merge_overlapping_spans(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping spans per text and item, returning sorted `(text_idx, item_idx, start, end, edits)` rows."""
    merged: list[list[int]] = []
    for text_idx, item_idx, start, end, edits in sorted(matches.tolist()):
        if merged and merged[-1][:2] == [text_idx, item_idx] and start < merged[-1][3]:
            merged[-1][3:] = max(end, merged[-1][3]), min(edits, merged[-1][4])
        else:
            merged.append([text_idx, item_idx, start, end, edits])
    return np.array(merged, np.int64).reshape(-1, 5)
