"""Trace transitive exposure to uploads: who read them, who read those readers' later uploads, and so on.

The request log is first reduced to contacts, one per read of another user's upload. Each pass then finds candidate
exposures (reads known to expose their reader) and keeps the earliest per identity. Passes repeat until
convergence, so there is no limit on chain length.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyward.functions import keys
from keyward.operators.history import find_cross_user_accesses
from keyward.operators.keyed import aggregate_by, lookup_join
from keyward.sources.workspace import materialize

# Broadcast up to this many newly exposed identities to avoid shuffling the contacts in a pass.
_MAX_BROADCAST_CARRIERS = 500_000
# Pruning rewrites the remaining contacts, so it is only worth doing every few passes.
_PASSES_PER_PRUNING = 4
_BATCHES_PER_SCAN = 50


def trace_exposure(
    allowed_requests: DataFrame, sources: DataFrame, single_hop_passes: int = 12
) -> DataFrame:
    """Return all identities transitively exposed to uploads by `sources`, a DataFrame of distinct `identity_id`.

    Reading a version exposes the reader if its writer was already exposed at write time. Each identity is
    returned with the first read that exposed it, that version's writer and the number of `hops` from a source.

    The initial passes are cheap and propagate one hop each, which is enough for most logs. After
    `single_hop_passes`, any remaining chains are completed by more expensive multi-hop passes.
    """
    contacts = materialize(_build_contacts(allowed_requests), "contacts")
    initial_exposures = sources.withColumn("hops", F.lit(0)).unionByName(
        contacts.limit(0), allowMissingColumns=True
    )
    exposed = initial_exposures.select(
        "identity_id",
        _exposure_struct().alias("exposure"),
        F.lit(True).alias("is_news"),
    )
    n_passes = 0
    while frontier_size := exposed.where("is_news").count():
        if n_passes >= single_hop_passes or (
            n_passes and n_passes % _PASSES_PER_PRUNING == 0
        ):
            contacts = materialize(_prune_contacts(contacts, exposed), "contacts")
        if n_passes < single_hop_passes:
            candidates = _propagate_one_hop(
                contacts, exposed.where("is_news"), frontier_size
            )
        else:
            candidates = _propagate_multi_hop(contacts, exposed)
        exposed = materialize(_merge_earliest_exposures(exposed, candidates), "exposed")
        n_passes += 1
    return exposed.select(
        "identity_id",
        "exposure.hops",
        "exposure.source_id",
        "exposure.read.request_id",
        F.col("exposure.read.ts").alias("exposed_at"),
        "exposure.object_key",
    )


def _build_contacts(allowed_requests: DataFrame) -> DataFrame:
    """Return each read by `identity_id` of a version written by `source_id`, with both requests' log positions."""
    reads = find_cross_user_accesses(allowed_requests.where(keys.is_file())).where(
        F.col("action") == "read"
    )
    return reads.select(
        "identity_id",
        F.struct("ts", "request_id").alias("read"),
        "object_key",
        F.col("previous.identity_id").alias("source_id"),
        F.struct("previous.ts", "previous.request_id").alias("written"),
    )


def _exposure_struct() -> Column:
    """Build an exposure struct that sorts by read time. Sources have a null `read` and sort first."""
    return F.struct("read", "hops", "source_id", "object_key")


def _with_hops(contacts: DataFrame, carriers: DataFrame, how: str) -> DataFrame:
    """Add the reader's `hops` for each contact; null unless the writer is in `carriers` and was exposed at write time."""
    was_exposed = F.col("since").isNull() | (F.col("since") < F.col("written"))
    hops = F.when(was_exposed, F.col("source_hops") + 1)
    return lookup_join(contacts, carriers, "source_id", how).select(
        *contacts.columns, hops.alias("hops")
    )


def _as_carriers(exposed: DataFrame) -> DataFrame:
    return exposed.select("identity_id", "exposure.read", "exposure.hops").toDF(
        "source_id", "since", "source_hops"
    )


def _propagate_one_hop(
    contacts: DataFrame, frontier: DataFrame, frontier_size: int
) -> DataFrame:
    """Return candidate exposures one hop from `frontier`, the identities whose exposure changed in the last pass."""
    carriers = (
        F.broadcast(_as_carriers(frontier))
        if frontier_size <= _MAX_BROADCAST_CARRIERS
        else _as_carriers(frontier)
    )
    return _with_hops(contacts, carriers, "inner").where(F.col("hops").isNotNull())


def _prune_contacts(contacts: DataFrame, exposed: DataFrame) -> DataFrame:
    """Drop the contacts that can no longer affect the result.

    These are reads that follow their reader's exposure, and reads of uploads that predate the earliest exposure
    in the frontier, since all further updates derive from the frontier.
    """
    min_frontier_ts = exposed.where("is_news").agg(F.min("exposure.read.ts")).scalar()
    recent_contacts = contacts.where(
        F.coalesce(F.col("written.ts") >= min_frontier_ts, F.lit(True))
    )
    readers = exposed.select(
        "identity_id", F.col("exposure.read").alias("since"), "exposure.hops"
    )
    can_expose = F.col("hops").isNull() | (F.col("read") <= F.col("since"))
    return (
        lookup_join(recent_contacts, readers, "identity_id")
        .where(can_expose)
        .select(contacts.columns)
    )


def _propagate_multi_hop(contacts: DataFrame, exposed: DataFrame) -> DataFrame:
    """Range-partition the remaining contacts by read time and propagate any number of hops within each partition."""
    annotated = _with_hops(contacts, _as_carriers(exposed), "left")
    return (
        annotated.repartitionByRange("read")
        .sortWithinPartitions("read")
        .mapInArrow(_sweep, annotated.schema)
    )


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's candidate exposures, scanning it in bounded chunks and carrying earlier results forward."""
    candidates: list[pa.RecordBatch] = []
    while chunk := list(itertools.islice(batches, _BATCHES_PER_SCAN)):
        candidates = _find_first_exposures(
            pa.Table.from_batches(candidates + chunk).combine_chunks()
        ).to_batches()
    yield from candidates


def _find_first_exposures(contacts: pa.Table) -> pa.Table:
    """Return each reader's first exposing contact, including exposure via writers exposed within `contacts`.

    The input must be sorted in read order.
    """
    n_rows = len(contacts)
    flattened = contacts.flatten()
    encoded_ids = pa.concat_arrays(
        [*flattened["identity_id"].chunks, *flattened["source_id"].chunks]
    ).dictionary_encode()
    reader, writer = encoded_ids.indices.to_numpy().reshape(2, n_rows)
    sort_keys = [
        np.concatenate([flattened[f"read.{field}"], flattened[f"written.{field}"]])
        for field in ("request_id", "ts")
    ]
    read_rank, write_rank = np.argsort(np.lexsort(sort_keys)).reshape(2, n_rows)
    n_reads_before_write = np.searchsorted(read_rank, write_rank)
    writer_order = np.argsort(writer)
    offsets = np.searchsorted(
        writer[writer_order], np.arange(len(encoded_ids.dictionary) + 1)
    )
    rows_by_writer = pa.LargeListArray.from_arrays(offsets, writer_order)

    hops = contacts["hops"].fill_null(0).to_numpy()
    first_row = np.full(len(encoded_ids.dictionary), n_rows)
    exposing_rows = np.flatnonzero(hops)
    while len(
        exposing_rows := exposing_rows[exposing_rows < first_row[reader[exposing_rows]]]
    ):
        np.minimum.at(first_row, reader[exposing_rows], exposing_rows)
        next_rows = (
            rows_by_writer.take(np.unique(reader[exposing_rows])).flatten().to_numpy()
        )
        exposing_rows = next_rows[
            first_row[writer[next_rows]] < n_reads_before_write[next_rows]
        ]

    # A row is one hop beyond its parent, the row that exposed its writer. Sum the hops by pointer jumping.
    parent_row = np.where(
        first_row[writer] < n_reads_before_write, first_row[writer], -1
    )
    hops = np.where(parent_row < 0, hops, 1)
    while len(child_rows := np.flatnonzero(parent_row >= 0)):
        hops[child_rows] += hops[parent_row[child_rows]]
        parent_row[child_rows] = parent_row[parent_row[child_rows]]
    contacts_with_hops = contacts.set_column(
        contacts.column_names.index("hops"), contacts.field("hops"), pa.array(hops)
    )
    return contacts_with_hops.take(np.sort(first_row[first_row < n_rows]))


def _merge_earliest_exposures(exposed: DataFrame, candidates: DataFrame) -> DataFrame:
    """Merge in the candidates, keeping each identity's earliest exposure and setting `is_news` if it changed."""
    candidate_exposures = candidates.select(
        "identity_id", _exposure_struct().alias("offer")
    )
    merged = aggregate_by(
        exposed.unionByName(candidate_exposures, allowMissingColumns=True),
        "identity_id",
        F.min("exposure").alias("held"),
        F.min("offer").alias("offer"),
    )
    # Prefer the candidate when both refer to the same read, because its source's hop count may have changed.
    use_candidate = F.col("held").isNull() | (F.col("offer.read") <= F.col("held.read"))
    exposure = F.when(use_candidate, F.col("offer")).otherwise(F.col("held"))
    return merged.select(
        "identity_id",
        exposure.alias("exposure"),
        (~exposure.eqNullSafe(F.col("held"))).alias("is_news"),
    )
