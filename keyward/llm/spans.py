"""Column expressions for finding and replacing text spans, using only built-in Spark functions.

Offsets are zero-based code point indices, and end offsets are exclusive. A text of length n with m matches costs
O(n + m log m), so one long list of addresses is no slower than many short ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK_SIZE = 1_024


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it on each use in a lambda."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with `combine`, in O(log n) passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1)
        strides = F.transform(
            exponents, lambda exponent: F.pow(F.lit(2), exponent).cast("int")
        )
        return F.aggregate(strides, array, scan_step)

    return bind_once(values, scan)


def find_regex_matches(text: Column, pattern: str, context_chars: int = 0) -> Column:
    """Return the leftmost non-overlapping matches of `pattern`, which must not match the empty string.

    Each match is a struct `(value, start, end, before, after)`. `before` and `after` hold up to `context_chars`
    characters of surrounding text, stopping at the adjacent matches.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return F.struct(
                values[i].alias("value"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                F.right(gaps[i], F.lit(context_chars)).alias("before"),
                F.left(gaps[i + 1], F.lit(context_chars)).alias("after"),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(segment_lengths, lambda a, b: a + b), build_match
        )

    def with_gaps(values: Column) -> Column:
        return bind_once(
            F.when(F.size(values) > 0, F.split(text, pattern)),
            lambda gaps: build_matches(values, gaps),
        )

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace `spans`, which must be sorted by `start`. Overlapping spans are merged and use the first replacement."""

    def rebuild_text(chunks: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_chunk = (start / _CHUNK_SIZE).cast("int")
            chunk_text = F.array_join(
                F.slice(
                    chunks,
                    first_chunk + 1,
                    (end / _CHUNK_SIZE).cast("int") - first_chunk + 1,
                ),
                "",
            )
            return F.substring(chunk_text, start % _CHUNK_SIZE + 1, end - start)

        def build_segment(span: Column, i: Column) -> Column:
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(slice_text(max_ends[i], span["start"]), replacement(span)),
            )

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            slice_text(max_ends[F.size(spans)], F.length(text)),
        )

    # Indexing into a string scans it from the start, so split the text into short chunks first.
    text_chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_SIZE}}}+"), 0)
    prior_max_ends = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
    return bind_once(
        text_chunks,
        lambda chunks: bind_once(
            prior_max_ends, lambda max_ends: rebuild_text(chunks, max_ends)
        ),
    )
