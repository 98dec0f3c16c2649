"""Expand a set of seed entities by pattern-based bootstrapping (Agichtein and Gravano, 2000).

Patterns and instances form a bipartite graph. In each round, a pattern is scored by the known instances that it
links to, and trusted patterns propagate their kind and confidence to their other instances. Both steps are joins
and partial aggregations, so a very frequent pattern or instance does not skew a single task.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyward.operators.keyed import aggregate_by, lookup_join
from keyward.sources.workspace import materialize


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for pattern scoring and termination.

    A pattern's confidence is the support for its top kind divided by the sum of the support for all kinds,
    `unknown_weight` per unknown instance, and `prior`. With the defaults, a pattern needs at least five distinct
    seeds to be trusted. A discovered instance inherits its pattern's confidence and contributes that much support,
    so `min_confidence` guards against semantic drift. Iteration continues until no new instances are found, unless
    `max_rounds` is set.
    """

    min_confidence: float = 0.7
    unknown_weight: float = 0.25
    prior: float = 2.0
    max_rounds: int | None = None


def bootstrap(edges: DataFrame, seeds: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return `(value, kind, confidence, round)` for the seeds (round 0) and every discovered instance.

    `edges` is a materialized table of distinct `(pattern, value)`, and `seeds` has `(value, kind)` with unique values.
    An instance takes the kind of its highest-confidence pattern; ties go to the last kind in sort order.
    """
    known = materialize(
        seeds.select(
            "value", "kind", F.lit(1.0).alias("confidence"), F.lit(0).alias("round")
        ),
        "seeds",
    )
    for round_number in islice(count(1), config.max_rounds):
        labelled_edges = lookup_join(edges, known, "value")
        unlabelled_edges = labelled_edges.where(F.col("kind").isNull()).select(
            "pattern", "value"
        )
        candidates = lookup_join(
            unlabelled_edges,
            _find_trusted_patterns(labelled_edges, config),
            "pattern",
            "inner",
        )
        best_candidates = aggregate_by(
            candidates, "value", F.max(F.struct("confidence", "kind")).alias("best")
        )
        discovered = materialize(
            best_candidates.select(
                "value",
                "best.kind",
                "best.confidence",
                F.lit(round_number).alias("round"),
            ),
            "found",
        )
        if discovered.isEmpty():
            break
        known = known.union(discovered)
    return known


def _find_trusted_patterns(
    labelled_edges: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return trusted `(pattern, kind, confidence)` rows from edges labelled with their instance's kind and confidence."""
    by_kind = labelled_edges.groupBy("pattern", "kind").agg(
        F.count("*").alias("n"), F.sum("confidence").alias("support")
    )
    top_kind = F.max(F.struct("support", "kind")).alias("leader")
    totals = aggregate_by(
        by_kind,
        "pattern",
        top_kind,
        F.sum("n").alias("n"),
        F.sum("support").alias("known"),
    )
    penalty = config.unknown_weight * (F.col("n") - F.col("known")) + config.prior
    confidence = F.try_divide(F.col("leader.support"), F.col("known") + penalty)
    scored = totals.select("pattern", "leader.kind", confidence.alias("confidence"))
    return scored.where(F.col("confidence") >= config.min_confidence)
