"""Cluster users into usage roles, such as viewers and uploaders, with k-means over their usage profiles."""

from __future__ import annotations

import itertools
import math
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyward.operators.access import flag_granted
from keyward.operators.identities import filter_known_identities
from keyward.policy import ACTIONS, Policy
from keyward.sources.workspace import materialize

# Profile features: the fraction of requests for each action, split into the user's own keys and all other keys.
PROFILE_FEATURES = tuple(
    f"{ownership}_{action}"
    for ownership, action in itertools.product(("own", "other"), ACTIONS)
)

# Clustering has converged once no centroid moves further than this.
_TOLERANCE = 0.002

Centroid = list[float]


class RoleClusters(NamedTuple):
    """Each identity's `role_no` and `distance` to that role's centroid, and each role's size and centroid."""

    members: DataFrame
    centres: DataFrame


def build_usage_profiles(
    requests: DataFrame, identities: DataFrame, policy: Policy
) -> DataFrame:
    """Return `n_requests` and a `profile` array of `PROFILE_FEATURES` for each identity with an allowed request."""
    ownership_prefix = F.when(
        F.col("owner_id") == F.col("identity_id"), "own_"
    ).otherwise("other_")
    fractions = (
        F.count_if(F.col("kind") == feature) / F.count("*")
        for feature in PROFILE_FEATURES
    )
    profiles = (
        flag_granted(requests, policy)
        .where("granted")
        .select(
            "identity_id",
            "request_id",
            F.concat(ownership_prefix, "action").alias("kind"),
        )
        .distinct()
        .groupBy("identity_id")
        .agg(F.count("*").alias("n_requests"), F.array(*fractions).alias("profile"))
    )
    return filter_known_identities(profiles, identities)


def cluster_roles(profiles: DataFrame, n_roles: int) -> RoleClusters:
    """Cluster the profiles into `n_roles` roles, or one per distinct profile if there are fewer.

    Roles are numbered from 1 in descending order of size. A centroid is the unweighted mean of its members' profiles.
    """
    profiles = materialize(profiles, "profiles")
    centroids, means = _refine_centroids(
        profiles, _init_centroids(profiles, n_roles), n_roles
    )
    assignments = profiles.withColumn(
        "role_no", _nearest_centroid(centroids)["role_no"]
    )
    distance = _distance_to_centroid(
        F.element_at(_centroids_lit(means), F.col("role_no"))
    )
    return RoleClusters(
        assignments.select(
            "identity_id", "n_requests", "role_no", distance.alias("distance")
        ),
        _summarize_clusters(assignments),
    )


def _init_centroids(profiles: DataFrame, n_roles: int) -> list[Centroid]:
    if profiles.isEmpty():
        return []
    model = KMeans(k=n_roles, seed=1, maxIter=100, tol=_TOLERANCE / 2).fit(
        profiles.select(array_to_vector("profile").alias("features"))
    )
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _refine_centroids(
    profiles: DataFrame, centroids: list[Centroid], n_roles: int
) -> tuple[list[Centroid], list[Centroid]]:
    """Return the converged centroids, largest cluster first, and the exact mean of the profiles assigned to each.

    MLlib may stop early or leave a cluster empty. This runs further Lloyd iterations, usually just one, and
    reseeds a missing cluster with the profile that is furthest from all centroids.
    """
    while centroids:
        assignments = profiles.select(
            "profile", _nearest_centroid(centroids).alias("nearest")
        ).select("profile", "nearest.*")
        roles = sorted(
            _summarize_clusters(assignments).collect(),
            key=lambda role: (-role.n_members, role[2:]),
        )
        active_centroids = [centroids[role.role_no - 1] for role in roles]
        means = [[role[feature] for feature in PROFILE_FEATURES] for role in roles]
        centroids = means
        if max(map(math.dist, active_centroids, means)) <= _TOLERANCE:
            if len(roles) == n_roles:
                return active_centroids, means
            distance, outlier = profiles.agg(
                F.max(F.struct(_nearest_centroid(means)["distance"], "profile"))
            ).first()[0]
            if distance < 1e-9:
                return active_centroids, means
            centroids = [*means, outlier]
    return [], []


def _summarize_clusters(assignments: DataFrame) -> DataFrame:
    means = (
        F.avg(F.col("profile")[index]).alias(feature)
        for index, feature in enumerate(PROFILE_FEATURES)
    )
    return assignments.groupBy("role_no").agg(F.count("*").alias("n_members"), *means)


def _centroids_lit(centroids: list[Centroid]) -> Column:
    return F.lit(centroids).cast("array<array<double>>")


def _distance_to_centroid(centroid: Column) -> Column:
    return F.sqrt(
        sum(
            (F.col("profile")[index] - centroid[index]) ** 2
            for index in range(len(PROFILE_FEATURES))
        )
    )


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return the `distance` and `role_no` of the nearest centroid. Ties are broken by coordinates, not list order."""

    def build_candidate(centroid: Column, index: Column) -> Column:
        return F.struct(
            _distance_to_centroid(centroid).alias("distance"),
            centroid.alias("centre"),
            (index + 1).alias("role_no"),
        )

    return F.array_min(F.transform(_centroids_lit(centroids), build_candidate))
