"""Corpus-wide counts of the n-grams ending at each token of a corpus.

A join with one row per token and order would shuffle ten times the corpus size. Instead, texts are materialized
once as blocks of word IDs. For each order, every block pre-aggregates its n-gram counts, range-partitions them by
64-bit hash, and sends one packed request row to the reducer for each range. The reducer sums the counts from all
blocks and responds with only the totals, in request order. Nothing is pruned, and a frequent n-gram costs one
entry per block. Counts are exact except for hash collisions.

With millions of ranges, each request row would hold a single n-gram, so the fan-out per task is capped. Larger
corpora use intermediate aggregation tasks (relays). Each relay merges the requests from many blocks for one range,
repartitions them into finer ranges, and later routes the totals back to the senders.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from enum import IntEnum
from functools import partial, reduce
from itertools import count, islice, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyward.llm.words import (
    WHITE_SPACE_BYTE_CLASSES,
    as_bytes,
    blocks,
    combine_hashes,
    lengths_to_offsets,
    split_words,
)
from keyward.sources.workspace import materialize

# Sentinel hashes for the start and end of a text, taken from the first hexadecimal digits of pi.
_START = np.uint64(0x243F6A8885A308D3)
_END = np.uint64(0x13198A2E03707344)

_BLOCK_SCHEMA = (
    "block BIGINT, doc_ids ARRAY<BIGINT>, roles BINARY, lengths BINARY, hashes BINARY, words BINARY, "
    "docs_by_role ARRAY<BIGINT>, tokens_by_role ARRAY<BIGINT>"
)
_REQUEST_SCHEMA = (
    "range BIGINT, block BIGINT, gaps BINARY, counts BINARY, deleted BINARY"
)
_RESPONSE_SCHEMA = (
    "range BIGINT, block BIGINT, counts BINARY, deleted BINARY, n_types BIGINT"
)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class DocumentRole(IntEnum):
    """A document's role in training. Both retained and deleted documents belong to the training set."""

    UNCOUNTED = 0
    RETAINED = 1
    DELETED = 2


@dataclass(frozen=True)
class CountedBlock:
    """A block of documents with the n-gram count for each order (row) and token (column).

    `counts` covers all training documents. `deleted` is the portion contributed by deleted documents, and is only
    valid at those documents' tokens.
    """

    doc_ids: pa.Array
    roles: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray
    deleted: np.ndarray


def pack_ints(values: np.ndarray) -> bytes:
    """Serialize non-negative integers by splitting them into byte planes and compressing with Zstandard."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = (
        np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    )
    return bytes([width]) + zstandard.compress(
        np.ascontiguousarray(planes).tobytes(), 1
    )


def unpack(packed: bytes) -> np.ndarray:
    """Deserialize the output of `pack_ints` into a flat int64 array."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_idx, plane in enumerate(planes):
        values[:, byte_idx] = plane
    return values.view("<i8").ravel()


def unique_with_inverse(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique hashes and the index of each input hash among them.

    Sorting values is several times faster than argsort, so the original indices are packed into the hashes' low
    bits. The few hashes that differ only in those bits are reordered afterwards.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    sort_keys = hashes & ~index_mask
    sort_keys |= np.arange(len(hashes), dtype=np.uint32)
    sort_keys.sort()
    order = np.bitwise_and(sort_keys, index_mask, out=sort_keys).view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        reorder_idx = np.argsort(sorted_hashes, kind="stable")
        order = order[reorder_idx]
        sorted_hashes = sorted_hashes[reorder_idx]
    is_first = np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
    ranks = is_first.astype(np.int32)
    inverse = np.empty(len(hashes), np.int32)
    ranks[0] = 0
    inverse[order] = np.cumsum(ranks, dtype=np.int32, out=ranks)
    return sorted_hashes[is_first], inverse


class CountedCorpus:
    """N-gram counts of orders 1 to `order` for `(doc_id, text, role)` rows, materialized on construction.

    Texts are split on ASCII whitespace, with A to Z lowercased and one end token appended per text.
    `n_docs` and `n_tokens` are totals by role, and `n_types` is the number of distinct training tokens.
    `block_bytes` bounds per-task memory and `fan_out` caps the ranges a task writes to. Neither affects the results.
    """

    def __init__(self, docs: DataFrame, order: int, block_bytes: int, fan_out: int):
        spark = docs.sparkSession
        self._order = order
        self._blocks = materialize(
            docs.mapInArrow(partial(_encode, block_bytes=block_bytes), _BLOCK_SCHEMA),
            "blocks",
        )
        totals = [
            F.sum(F.col(name)[int(role)])
            for name in ("docs_by_role", "tokens_by_role")
            for role in DocumentRole
        ]
        self.n_docs, self.n_tokens = np.reshape(
            [total or 0 for total in self._blocks.agg(*totals).first()], (2, -1)
        )

        n_ranges = max(
            spark.sparkContext.defaultParallelism,
            int(self.n_tokens.sum()) * 4 // block_bytes,
        )
        n_hops = max(1, math.ceil(math.log(n_ranges, fan_out)))
        ranges_by_hop = [
            math.ceil(n_ranges ** (hop / n_hops)) for hop in range(1, n_hops + 1)
        ]
        with _shuffle_cleanup_enabled(spark):
            responses = [
                materialize(self._exchange(n, ranges_by_hop), "counts")
                for n in range(1, order + 1)
            ]
        self.n_types = responses[0].agg(F.sum("n_types")).first()[0] or 0
        self._replies = reduce(DataFrame.union, responses).drop("n_types")

    def map_blocks(
        self,
        func: Callable[[CountedBlock], pa.Table],
        schema: str,
        only_deleted: bool = False,
    ) -> DataFrame:
        """Apply `func` to each block, or only to blocks of deleted documents if `only_deleted` is set."""
        order = self._order
        block_filter = F.col("block") < 0 if only_deleted else F.lit(True)
        cogrouped = (
            self._blocks.where(block_filter)
            .groupBy("block")
            .cogroup(self._replies.where(block_filter).groupBy("block"))
        )
        return cogrouped.applyInArrow(
            lambda block, responses: func(
                _build_counted_block(block, responses, order)
            ),
            schema,
        )

    def _exchange(self, order: int, ranges_by_hop: list[int]) -> DataFrame:
        requests = self._blocks.mapInArrow(
            partial(_build_count_requests, order=order, n_ranges=ranges_by_hop[0]),
            _REQUEST_SCHEMA,
        )
        return _aggregate_count_requests(requests, ranges_by_hop).withColumn(
            "order", F.lit(order)
        )


def _aggregate_count_requests(
    requests: DataFrame, ranges_by_hop: list[int]
) -> DataFrame:
    """Return the corpus-wide totals for requests that are partitioned into `ranges_by_hop[0]` hash ranges."""
    n_ranges, *downstream_ranges = ranges_by_hop
    if not downstream_ranges:
        return requests.groupBy("range").applyInArrow(
            lambda group: _MergedRequests(group).answer(), _RESPONSE_SCHEMA
        )
    relays_per_range = math.ceil(downstream_ranges[-1] / n_ranges)
    relay_id = F.col("range") * relays_per_range + F.pmod(
        F.xxhash64("block"), relays_per_range
    )
    relay_groups = requests.withColumn("relay", relay_id).groupBy("relay")
    forwarded = relay_groups.applyInArrow(
        lambda group: _MergedRequests(group).forward(downstream_ranges[0]),
        _REQUEST_SCHEMA,
    )
    cogrouped = relay_groups.cogroup(
        _aggregate_count_requests(forwarded, downstream_ranges).groupBy("block")
    )
    return cogrouped.applyInArrow(
        lambda group, responses: _MergedRequests(group).hand_back(responses),
        _RESPONSE_SCHEMA,
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, so that one order's files are deleted before the next starts."""
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true"
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def _encode(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Encode rows as blocks. Deleted documents go into separate blocks with negative IDs."""
    block_ids = count((TaskContext.get().partitionId() << 32) + 1)
    for batch in batches:
        is_deleted = batch["role"].to_numpy() == DocumentRole.DELETED
        for sign, rows in (
            (1, batch.filter(~is_deleted)),
            (-1, batch.filter(is_deleted)),
        ):
            for block in blocks(rows["text"], block_bytes):
                yield _encode_block(sign * next(block_ids), rows[block])


def _encode_block(block_id: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(rows["text"], WHITE_SPACE_BYTE_CLASSES, lower_ascii=True)
    roles = rows["role"].to_numpy()
    lengths = words.lengths + 1
    return pa.record_batch(
        {
            "block": [block_id],
            "doc_ids": pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"]),
            "roles": [pack_ints(roles)],
            "lengths": [pack_ints(lengths)],
            "hashes": [pack_ints(np.insert(words.distinct_hashes(), 0, _END))],
            "words": [pack_ints(np.insert(words.ids + 1, np.cumsum(words.lengths), 0))],
            "docs_by_role": [np.bincount(roles, minlength=len(DocumentRole))],
            "tokens_by_role": [
                np.bincount(roles, lengths, len(DocumentRole)).astype(np.int64)
            ],
        }
    )


def _unpack_column(block: pa.RecordBatch | pa.Table, col_name: str) -> np.ndarray:
    return unpack(block[col_name][0].as_py())


def _iter_ngram_hashes(block: pa.RecordBatch | pa.Table) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token of an encoded block, for orders 1, 2 and so on."""
    token_hashes = ngram_hashes = _unpack_column(block, "hashes").view(np.uint64)[
        _unpack_column(block, "words")
    ]
    text_starts = lengths_to_offsets(_unpack_column(block, "lengths"))[:-1]
    while True:
        yield ngram_hashes
        context_hashes = np.roll(ngram_hashes, 1)
        context_hashes[text_starts] = _START
        ngram_hashes = combine_hashes(context_hashes, token_hashes)


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], order: int, n_ranges: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's count requests for n-grams of the given order."""
    for block in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        hashes, inverse = unique_with_inverse(
            next(islice(_iter_ngram_hashes(block), order - 1, None))
        )
        roles = np.repeat(
            _unpack_column(block, "roles").astype(np.int8),
            _unpack_column(block, "lengths"),
        )
        counts = np.bincount(
            inverse[roles != DocumentRole.UNCOUNTED], minlength=len(hashes)
        )
        deleted_counts = np.bincount(
            inverse[roles == DocumentRole.DELETED], minlength=len(hashes)
        )
        yield _requests(block["block"][0], hashes, counts, deleted_counts, n_ranges)


def _requests(
    sender_id: pa.Scalar,
    hashes: np.ndarray,
    counts: np.ndarray,
    deleted_counts: np.ndarray,
    n_ranges: int,
) -> pa.RecordBatch:
    """Build one request row per non-empty range, with the sender's delta-encoded sorted hashes and local counts."""
    range_ids = ((hashes >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)).view(
        np.int64
    )
    offsets = np.flatnonzero(np.diff(range_ids, prepend=-1, append=-1) != 0)
    partitions = [slice(*bounds) for bounds in pairwise(offsets)]
    return pa.record_batch(
        {
            "range": range_ids[offsets[:-1]],
            "block": pa.repeat(sender_id, len(partitions)),
            "gaps": [
                pack_ints(np.diff(hashes[part], prepend=np.uint64(0)))
                for part in partitions
            ],
            "counts": [pack_ints(counts[part]) for part in partitions],
            "deleted": [pack_ints(deleted_counts[part]) for part in partitions],
        }
    )


def _unpack_and_concat(table: pa.Table, col_name: str) -> np.ndarray:
    return np.concatenate([unpack(packed) for packed in as_bytes(table[col_name])])


class _MergedRequests:
    """Requests from multiple senders for one hash range, with counts summed per n-gram."""

    def __init__(self, requests: pa.Table):
        hashes_by_sender = [
            np.cumsum(unpack(deltas).view(np.uint64))
            for deltas in as_bytes(requests["gaps"])
        ]
        local_deleted_counts = _unpack_and_concat(requests, "deleted")
        self._requests = requests
        self._hashes, self._places = unique_with_inverse(
            np.concatenate(hashes_by_sender)
        )
        self._counts = np.bincount(
            self._places, _unpack_and_concat(requests, "counts")
        ).astype(np.int64)
        self._deleted = np.bincount(self._places, local_deleted_counts).astype(np.int64)
        self._needs_deleted = local_deleted_counts > 0
        self._cuts = np.cumsum(
            [len(hashes) for hashes in hashes_by_sender[:-1]], dtype=np.int64
        )

    def answer(self) -> pa.Table:
        """Build responses from the merged counts. Only valid if this group holds every request for the range."""
        return self._replies(
            self._counts, self._deleted, np.count_nonzero(self._counts)
        )

    def forward(self, n_ranges: int) -> pa.Table:
        """Repartition the merged counts into this relay's requests for the next hop."""
        relay_id = self._requests["relay"][0]
        return pa.table(
            _requests(relay_id, self._hashes, self._counts, self._deleted, n_ranges)
        )

    def hand_back(self, responses: pa.Table) -> pa.Table:
        """Build responses for the original senders from the responses to this relay's forwarded requests."""
        responses = responses.sort_by("range")
        n_types = responses["n_types"].to_numpy().sum()
        return self._replies(
            _unpack_and_concat(responses, "counts"),
            _unpack_and_concat(responses, "deleted"),
            n_types,
        )

    def _replies(
        self, counts: np.ndarray, deleted_counts: np.ndarray, n_types: int
    ) -> pa.Table:
        """Build one response row per sender. Only the first row carries the number of distinct training n-grams."""
        # Zeros compress well, and a sender only needs deleted counts for n-grams in its own deleted documents.
        masked_deleted_counts = deleted_counts[self._places] * self._needs_deleted
        return pa.table(
            {
                "range": self._requests["range"],
                "block": self._requests["block"],
                "counts": [
                    pack_ints(part)
                    for part in np.split(counts[self._places], self._cuts)
                ],
                "deleted": [
                    pack_ints(part)
                    for part in np.split(masked_deleted_counts, self._cuts)
                ],
                "n_types": [n_types] + [0] * len(self._cuts),
            }
        )


def _build_counted_block(
    block: pa.Table, responses: pa.Table, order: int
) -> CountedBlock:
    lengths = _unpack_column(block, "lengths")
    counts, deleted_counts = np.empty((2, order, lengths.sum()), np.int64)
    for i, hashes in enumerate(islice(_iter_ngram_hashes(block), order)):
        order_responses = responses.filter(
            responses["order"].to_numpy() == i + 1
        ).sort_by("range")
        _, inverse = unique_with_inverse(hashes)
        counts[i], deleted_counts[i] = (
            _unpack_and_concat(order_responses, "counts")[inverse],
            _unpack_and_concat(order_responses, "deleted")[inverse],
        )
    return CountedBlock(
        block["doc_ids"][0].values,
        _unpack_column(block, "roles"),
        lengths,
        counts,
        deleted_counts,
    )
