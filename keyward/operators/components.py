"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the node with the smallest hash among itself and its neighbours. This
removes a constant fraction of the nodes on average, so even a long chain takes O(log n) iterations.
The neighbours of a high-degree node are only aggregated, never collected or joined pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyward.operators.keyed import aggregate_by, lookup_join
from keyward.settings import UNION_FIND_MAX_EDGES
from keyward.sources.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return `(node, component)` for each node that has an edge to another node in the two-column `edge_list`.

    Each component is labelled with the id of one of its nodes.
    """
    max_union_find_edges = UNION_FIND_MAX_EDGES.of(edge_list.sparkSession)
    edges = _normalize_edges(edge_list.toDF("a", "b"))
    merge_history: list[DataFrame] = []
    while not merge_history or edges.count() > max_union_find_edges:
        merges = materialize(_choose_merges(edges, seed=len(merge_history)), "merges")
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", merges), "b", merges)
        )
        merge_history.append(merges)
    components = edges.coalesce(1).mapInPandas(_union_find, merge_history[0].schema)
    for merges in reversed(merge_history):
        components = _relabel_nodes(merges, "component", components)
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, put each edge's endpoints in canonical order and deduplicate."""
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    undirected = non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(undirected.distinct(), "edges")


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Return the `(node, component)` mapping for one contraction iteration."""
    endpoints = (
        F.struct(
            F.xxhash64(F.lit(seed), column).alias("draw"),
            F.col(column).alias("component"),
        )
        for column in "ab"
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("choice")
    )
    return aggregate_by(candidates, "node", F.min("choice").alias("choice")).select(
        "node", "choice.component"
    )


def _relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component label, leaving unmapped nodes unchanged."""
    joined = lookup_join(df, components.toDF(column, "_new_name"), column)
    return joined.withColumn(column, F.coalesce("_new_name", column)).drop("_new_name")


def _union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run union-find in memory on the small remaining graph, avoiding the fixed overhead of the last iterations."""
    parent: dict = {}

    def find(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"], batch["b"]):
            parent[find(a)] = find(b)
    if parent:
        yield pd.DataFrame(
            {"node": list(parent), "component": [find(node) for node in parent]}
        )
