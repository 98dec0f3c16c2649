"""Near-duplicate detection with SimHash (Charikar, 2002) and BK-tree search.

Two fingerprints within Hamming distance `radius` agree on at least one of `radius + 1` bit blocks. Each distinct
fingerprint is therefore assigned to one shard per block, and only needs to be looked up in those shards' trees. An
oversized shard is split into parts with one bounded-size tree each, and the trees are replicated across the parts.
Replication uses a join rather than a driver broadcast, because the total size of the trees grows with the corpus.
Each search emits a spanning forest instead of all matching pairs, so its output is linear even if everything matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyward.llm.bk_tree import BkTree, build_tree_arrays
from keyward.llm.rows import left_join_lookup, unique_column_name
from keyward.llm.tables import document_id
from keyward.llm.tasks import batched_text_udf
from keyward.llm.words import as_bytes
from keyward.operators.components import connected_components
from keyward.operators.keyed import lookup_join
from keyward.sources.workspace import materialize

HASH_SEED = 42

# Target shard size, chosen to keep searches fast. A shard can be far larger if many fingerprints share a block.
_SHARD_NODES = 2_048
_PROBE_BATCH_SIZE = 512
_TREE_SCHEMA = "shard BIGINT, part BIGINT, nodes ARRAY<BIGINT>, parents ARRAY<INT>, distances ARRAY<TINYINT>"


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tree_nodes: int = 32_768
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id)` for each row, labelling each group with its smallest id.

    A fingerprint is a signed long computed by bitwise majority vote over the XXH64 hashes of the text's word
    shingles, after ASCII lowercasing. Ties give 0. A text with fewer than `shingle_words` words is a single shingle,
    and null or blank text has fingerprint 0. Groups are the connected components of fingerprints within Hamming
    distance `radius`. Rows with null ids are grouped normally, but `component_id` is null only if all ids in the
    group are. Duplicate rows are preserved, and other columns are ignored. `tree_nodes` limits memory per task and
    does not affect the result.
    """
    members = _assign_components(docs, shingle_words, radius, tree_nodes)
    component_ids = members.groupBy("component").agg(
        F.min("row.doc_id").alias("component_id")
    )
    return lookup_join(members, component_ids, "component").select(
        "row.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tree_nodes: int = 32_768
) -> DataFrame:
    """Keep only the row with the smallest id in each group from `find_near_duplicate_groups`, with all its columns.

    Null ids sort last, and ties are broken by a hash of the text. Among rows with the same id and text, an arbitrary
    one is kept. All null and blank texts belong to the same group.
    """
    key_counts = (
        _assign_components(docs, shingle_words, radius, tree_nodes)
        .groupBy("component", "row")
        .count()
    )
    first_keys = key_counts.groupBy("component").agg(F.min("row").alias("first"))
    is_first = F.col("row") == F.col("first")
    duplicates = lookup_join(key_counts, first_keys, "component").where(
        ~is_first | (F.col("count") > 1)
    )
    duplicates = materialize(
        duplicates.select("row", is_first.alias("one_stays")), "surplus"
    )

    keep_one_col = unique_column_name(docs, "one_stays")
    flagged = left_join_lookup(docs, _row_key(), duplicates, keep_one_col)
    deduplicated = flagged.where(F.col(keep_one_col).isNull())
    if not duplicates.where("one_stays").isEmpty():
        deduplicated = deduplicated.union(
            flagged.where(F.col(keep_one_col)).dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.drop(keep_one_col)


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, tree_nodes: int
) -> DataFrame:
    """Return edges `(a, b)` with the same connected components as all `fingerprint` pairs within `radius` bits."""
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63 bits")
    trees = materialize(
        _build_shard_trees(fingerprints.select("fingerprint"), radius, tree_nodes),
        "trees",
    )
    probes = trees.select(
        "shard", F.col("part").alias("probe_part"), F.col("nodes").alias("probes")
    )
    replicas = trees.withColumn(
        "probe_part", F.explode(F.sequence(F.lit(0).cast("long"), "part"))
    )
    # Searches are expensive relative to their input size, so Spark must not coalesce these partitions by size.
    n_tasks = max(
        trees.sparkSession.sparkContext.defaultParallelism, replicas.count() // 64
    )
    searches = lookup_join(
        replicas, probes, ["shard", "probe_part"], "inner"
    ).repartition(n_tasks)
    return searches.mapInArrow(
        partial(_search_trees, radius=radius), "a BIGINT, b BIGINT"
    )


def _row_key() -> Column:
    """Return a struct key that identifies a row and sorts in deduplication priority order."""
    text_hash = F.xxhash64(F.col("text").cast("string"))
    return F.struct(
        document_id().isNull().alias("no_id"),
        document_id().alias("doc_id"),
        text_hash.alias("hash"),
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, radius: int, tree_nodes: int
) -> DataFrame:
    """Return `(row, fingerprint, component)` per document. Each component is identified by one of its fingerprints."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in as_bytes(texts)],
            pa.int64(),
        )

    fingerprint = batched_text_udf(compute_fingerprints, "BIGINT")
    fingerprints = materialize(
        docs.select(_row_key().alias("row"), fingerprint.alias("fingerprint")),
        "fingerprints",
    )
    components = connected_components(
        find_near_duplicate_edges(fingerprints, radius, tree_nodes)
    ).toDF("fingerprint", "component")
    members = lookup_join(
        fingerprints, materialize(components, "components"), "fingerprint"
    )
    return members.withColumn("component", F.coalesce("component", "fingerprint"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)),
        ">u8",
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "big", signed=True
    )


def _build_shard_trees(
    fingerprints: DataFrame, radius: int, tree_nodes: int
) -> DataFrame:
    """Return one row per BK-tree, hash-partitioning each shard into parts of up to about `tree_nodes` fingerprints."""
    n_blocks = radius + 1
    n_shards = fingerprints.count() * n_blocks // _SHARD_NODES + 1
    bounds = [64 * block // n_blocks for block in range(n_blocks + 1)]
    bits = (
        F.shiftrightunsigned(F.shiftleft("fingerprint", start), 64 - end + start)
        for start, end in pairwise(bounds)
    )
    shards = F.array(
        *(
            F.pmod(F.xxhash64(F.lit(block), value), n_shards)
            for block, value in enumerate(bits)
        )
    )
    sharded = fingerprints.distinct().withColumn(
        "shard", F.explode(F.array_distinct(shards))
    )

    oversized = (
        sharded.groupBy("shard")
        .agg(F.ceil(F.count("*") / tree_nodes).alias("n_parts"))
        .where("n_parts > 1")
    )
    with_part_counts = left_join_lookup(
        sharded, F.col("shard"), materialize(oversized, "crowded"), "n_parts"
    )
    partitioned = with_part_counts.withColumn(
        "part", F.pmod(F.xxhash64("fingerprint"), F.coalesce("n_parts", F.lit(1)))
    )
    return partitioned.groupBy("shard", "part").applyInArrow(_build_tree, _TREE_SCHEMA)


def _build_tree(part: pa.Table) -> pa.Table:
    nodes = np.sort(part["fingerprint"].to_numpy())
    parents, distances = build_tree_arrays(nodes)
    arrays = {
        "nodes": [nodes],
        "parents": [parents.astype(np.int32)],
        "distances": [distances.astype(np.int8)],
    }
    return pa.table({"shard": part["shard"][:1], "part": part["part"][:1], **arrays})


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Query each row's tree with its probes, and yield edges from matched fingerprints to their component roots."""
    for batch in batches:
        for row in zip(
            *batch.select(["nodes", "parents", "distances", "probes"]).columns
        ):
            nodes, parents, distances, probes = (cell.values.to_numpy() for cell in row)
            tree = BkTree(nodes, parents, distances)
            vertices, vertex_ids = np.unique(
                np.concatenate([nodes, probes]), return_inverse=True
            )
            roots = np.arange(len(vertices))
            for start in range(0, len(probes), _PROBE_BATCH_SIZE):
                probe_indices, node_indices = tree.within(
                    probes[start : start + _PROBE_BATCH_SIZE], radius
                )
                roots = _union_components(
                    roots,
                    vertex_ids[len(nodes) + start + probe_indices],
                    vertex_ids[node_indices],
                )
            has_parent = roots != np.arange(len(vertices))
            yield pa.record_batch(
                {"a": vertices[has_parent], "b": vertices[roots[has_parent]]}
            )


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the pairs `(a, b)` and return each element's root, the smallest element in its component."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
