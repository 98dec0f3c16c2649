"""Pack documents into training sequences with best-fit decreasing bin packing (Ding et al., 2024).

A document longer than the context window is first split into full-window chunks. The remainder, like any shorter
document, is a single chunk. Chunks are placed from longest to shortest, each in the open bin where it leaves the
least free capacity. Documents are hash-partitioned into groups that are packed independently, which bounds task
memory and mixes sources, at the cost of about half a window more waste per group than a global packing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyward.llm.scatter import assign_random_buckets
from keyward.llm.tables import document_id, document_text
from keyward.llm.tasks import cache_per_worker, releasing_memory
from keyward.llm.tokens import BlockTokenizer
from keyward.llm.words import lengths_to_offsets, concat_ranges

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id BIGINT, start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 4096,
    group_bytes: int = 8 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk.

    The output columns are `(doc_id, start, length, ids, doc_tokens, sequence_id, offset)`. Each document is encoded
    as its token ids followed by `end_id`, `doc_tokens` in total, so a null or empty text yields only `end_id`.
    A chunk holds `length` tokens from `start`, stored in `ids` as little-endian 32-bit integers, and is placed at
    `offset` in its sequence. Sequence ids are unique but not consecutive.

    Every row is packed, including duplicates and rows with a null id. Ties between chunks of equal length are
    broken by a seeded hash. Other input columns are ignored.
    """
    get_tokenizer = cache_per_worker(
        docs.sparkSession,
        BlockTokenizer,
        Path(tokenizer_path).read_text(encoding="utf-8"),
    )
    bucketed = assign_random_buckets(
        docs.select(document_id().alias("doc_id"), document_text().alias("text")),
        group_bytes,
        seed,
    )
    bucketed_df = bucketed.rows.withColumnsRenamed(
        {bucketed.draw: "draw", bucketed.bucket: "group"}
    )

    def pack(group: pa.Table) -> pa.Table:
        with releasing_memory():
            return _pack_group(group.sort_by("draw"), get_tokenizer(), end_id, window)

    return bucketed_df.groupBy("group").applyInArrow(pack, _PIECE_SCHEMA)


def assemble_sequences(chunks: DataFrame, pad_id: int, window: int = 4096) -> DataFrame:
    """Concatenate each sequence's chunks and return `(sequence_id, n_tokens, boundaries, ids)`.

    `boundaries` holds the start offset of each chunk. `ids` is padded to `window` tokens, unless the token count
    is a power of two, in which case the sequence can be batched without padding.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(window)
        .cast("int")
    )
    padded = F.rpad(
        concatenated,
        padded_length * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("boundaries"),
        padded.alias("ids"),
    )


def best_fit_decreasing(lengths: Sequence[int], window: int) -> list[tuple[int, int]]:
    """Return the `(bin_id, offset)` of each chunk. Lengths must be between 1 and `window` tokens."""
    open_bins = _CapacitySegmentTree(window)
    n_bins = 0
    placements = [(0, 0)] * len(lengths)
    for chunk_idx in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        bin_id, capacity = open_bins.take_tightest(lengths[chunk_idx]) or (
            n_bins,
            window,
        )
        n_bins = max(n_bins, bin_id + 1)
        placements[chunk_idx] = bin_id, window - capacity
        open_bins.put(bin_id, capacity - lengths[chunk_idx])
    return placements


class _CapacitySegmentTree:
    """Segment tree that indexes open bins by remaining capacity, with one leaf per capacity value.

    Each node stores the maximum remaining capacity of any bin in its subtree, or 0 if there is none.
    """

    def __init__(self, window: int):
        self._first_leaf = 1 << (window - 1).bit_length()
        self._greatest = [0] * (2 * self._first_leaf)
        self._numbers: dict[int, list[int]] = defaultdict(list)

    def put(self, bin_id: int, capacity: int) -> None:
        if capacity:
            self._numbers[capacity].append(bin_id)
            self._update(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `length` tokens and return `(bin_id, capacity)`, or None if no bin fits."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._greatest[2 * node] < length)
        capacity = node - self._first_leaf
        bin_id = self._numbers[capacity].pop()
        self._update(capacity)
        return bin_id, capacity

    def _update(self, capacity: int) -> None:
        node = self._first_leaf + capacity
        self._greatest[node] = capacity if self._numbers[capacity] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )


def _pack_group(
    group: pa.Table, tokenizer: BlockTokenizer, end_id: int, window: int
) -> pa.Table:
    text_token_ids, token_counts = tokenizer.encode(group["text"].combine_chunks())
    ids = np.insert(text_token_ids, np.cumsum(token_counts), end_id).astype(
        TOKEN_ID_DTYPE, copy=False
    )
    doc_tokens = token_counts.astype(np.int64) + 1

    n_chunks = -(-doc_tokens // window)
    doc_idx = np.repeat(np.arange(len(group)), n_chunks)
    start = concat_ranges(np.zeros_like(n_chunks), n_chunks) * window
    length = np.minimum(doc_tokens[doc_idx] - start, window)
    bin_id, offset = np.array(best_fit_decreasing(length.tolist(), window)).T
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(length) * TOKEN_ID_DTYPE.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.table(
        {
            "doc_id": group["doc_id"].take(doc_idx),
            "start": start,
            "length": length,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(length), buffers).cast(
                pa.binary()
            ),
            "doc_tokens": doc_tokens[doc_idx],
            "sequence_id": (group["group"][0].as_py() << 32) + bin_id,
            "offset": offset,
        }
    )
