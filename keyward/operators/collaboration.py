"""Find groups of users who write to the same files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyward.functions import keys
from keyward.operators.components import connected_components
from keyward.operators.keyed import aggregate_by, lookup_join
from keyward.sources.workspace import materialize


def collaboration_groups(allowed_requests: DataFrame) -> DataFrame:
    """Assign each uploader to a group: their connected component in the graph of users who wrote the same files.

    Each writer of a file is linked only to the file's anchor, the writer with the smallest id. This yields
    the same components as linking every pair of writers, with just one edge per writer.
    """
    uploads = allowed_requests.where((F.col("action") == "write") & keys.is_file())
    writers = uploads.select("object_key", "identity_id").distinct()
    anchors = aggregate_by(
        writers, "object_key", F.min("identity_id").alias("anchor_id")
    )
    edges = materialize(
        lookup_join(writers, anchors, "object_key")
        .groupBy("identity_id", "anchor_id")
        .agg(
            F.count_if(F.col("identity_id") == F.col("anchor_id")).alias("n_anchored")
        ),
        "links",
    )
    components = connected_components(edges.select("identity_id", "anchor_id"))
    members = materialize(
        edges.groupBy("identity_id")
        .agg(F.sum("n_anchored").alias("n_anchored"))
        .join(
            components.withColumnRenamed("node", "identity_id"), "identity_id", "left"
        )
        .withColumn("component", F.coalesce("component", "identity_id")),
        "members",
    )
    groups = members.groupBy("component").agg(
        F.min("identity_id").alias("group_id"),
        F.count("*").alias("n_members"),
        F.sum("n_anchored").alias("n_keys"),
    )
    return lookup_join(members, groups, "component").select(
        "identity_id", "group_id", "n_members", "n_keys"
    )
