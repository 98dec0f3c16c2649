"""Helpers for running NumPy and Arrow code in Spark tasks on size-limited blocks of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyward.llm.tables import document_text
from keyward.llm.words import BLOCK_BYTES, blocks

Built = TypeVar("Built")


@contextmanager
def releasing_memory() -> Iterator[None]:
    """Release unused memory to the OS on exit. Arrow's pool and glibc would otherwise hold it until the worker ends."""
    yield
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def batched_text_udf(
    compute: Callable[[pa.Array], pa.Array], schema: str, block_bytes: int = BLOCK_BYTES
) -> Column:
    """Apply `compute` to blocks of whole texts as an Arrow UDF, returning a column with one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        with releasing_memory():
            return pa.concat_arrays(
                [compute(texts[block]) for block in blocks(texts, block_bytes)]
            )

    # Mark the UDF as nondeterministic so that Spark does not evaluate it twice when filtering on its result.
    return F.arrow_udf(process_batch, schema).asNondeterministic()(document_text())


def to_struct_array(**fields: Any) -> pa.StructArray:
    """Combine equal-length arrays into a struct array with the given field names."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: Any
) -> Callable[[], Built]:
    """Return a getter that calls `factory(*args)` once per Python worker and caches the result across tasks.

    The arguments are broadcast, so their size must be bounded.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": cloudpickle.dumps(args)})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cloudpickle.loads(cache["arguments"]))
        return cache["built"]

    return get_or_create


def sum_arrays(
    df: DataFrame,
    batch_to_arrays: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Return the element-wise sum of the arrays that `batch_to_arrays` produces across all batches.

    Each array must have the given shape or be its flattened form. Each task emits one array of partial sums, so
    the result size does not depend on the row count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape).ravel()
        for batch in batches:
            for array in batch_to_arrays(batch):
                sums += array.ravel()
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch({"cell": nonzero_indices, "value": sums[nonzero_indices]})

    partial_sums = df.mapInArrow(sum_partition, "cell BIGINT, value DOUBLE")
    cell_sums = (
        partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    total = np.zeros(shape)
    total.flat[cell_sums["cell"].to_numpy()] = cell_sums["value"].to_numpy()
    return total
