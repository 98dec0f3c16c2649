"""Analyze the login log and correlate it with the access log. Duplicate rows are counted once throughout.

A session runs from a sign-in to that identity's next sign-in or sign-out, and never expires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyward.functions.accounts import address
from keyward.functions.measures import bytes_written
from keyward.operators.identities import attribute_auth_events, filter_known_identities
from keyward.operators.ordered import (
    OrderedGroups,
    first_after,
    last_before,
    build_ordered_groups,
    sum_before,
)


def _build_timeline(
    requests: DataFrame, auth_events: DataFrame, identities: DataFrame
) -> OrderedGroups:
    """Union each identity's requests, sign-ins and sign-outs into one ordered timeline, avoiding a fan-out join.

    Login events have a null `request_id`, so they sort before requests with the same timestamp.
    """
    logins = (
        attribute_auth_events(
            auth_events.where(F.col("kind").isin("sign_in", "sign_out")), identities
        )
        .where(F.col("identity_id").isNotNull())
        .drop("address")
    )
    events = requests.distinct().unionByName(logins, allowMissingColumns=True)
    return build_ordered_groups(
        events, ["identity_id"], ["ts", "request_id", "auth_id"]
    )


def _login_event_struct() -> Column:
    return F.when(F.col("kind").isNotNull(), F.struct("kind", "auth_id", "ts"))


def requests_outside_session(
    requests: DataFrame, auth_events: DataFrame, identities: DataFrame
) -> DataFrame:
    """Return known identities' requests made before any sign-in (`no_sign_in`) or after a sign-out (`signed_out`)."""
    authenticated_requests = filter_known_identities(requests, identities).select(
        "identity_id", "ts", "request_id"
    )
    return (
        _build_timeline(authenticated_requests, auth_events, identities)
        .scan(login=last_before(_login_event_struct()))
        .rows()
        .where(
            F.col("request_id").isNotNull() & ~F.col("login.kind").eqNullSafe("sign_in")
        )
        .select(
            "request_id",
            "identity_id",
            "ts",
            F.when(F.col("login").isNull(), "no_sign_in")
            .otherwise("signed_out")
            .alias("cause"),
            F.col("login.auth_id").alias("auth_id"),
            F.col("login.ts").alias("signed_out_at"),
        )
    )


def login_sessions(
    decisions: DataFrame, auth_events: DataFrame, identities: DataFrame
) -> DataFrame:
    """Return one session per sign-in of a known identity, with its end time, end reason and request metrics."""
    columns = ["identity_id", "ts", "request_id", "action", "allowed", "size_bytes"]
    authenticated_requests = decisions.where("is_authenticated").select(columns)
    return (
        _build_timeline(authenticated_requests, auth_events, identities)
        .scan(
            opening=last_before(_login_event_struct()),
            ending=first_after(_login_event_struct()),
        )
        .rows()
        .withColumn("opening", F.coalesce(_login_event_struct(), "opening"))
        .where(F.col("opening.kind") == "sign_in")
        .groupBy(
            F.col("opening.auth_id").alias("auth_id"),
            "identity_id",
            F.col("opening.ts").alias("signed_in_at"),
            F.col("ending.ts").alias("ended_at"),
            F.col("ending.kind").alias("ended_by"),
        )
        .agg(
            F.count("request_id").alias("n_requests"),
            F.count_if(~F.col("allowed")).alias("n_denied"),
            bytes_written(),
        )
    )


def sign_ins_after_failures(auth_events: DataFrame, min_failures: int) -> DataFrame:
    """Return successful sign-ins that follow at least `min_failures` consecutive failures for the same address."""
    succeeded = F.col("succeeded")
    attempts = (
        auth_events.where(F.col("kind").isin("sign_in", "sign_in_failed"))
        .withColumns(
            {
                "address": address(F.col("email")),
                "succeeded": F.col("kind") == "sign_in",
            }
        )
        .where(F.col("address").isNotNull())
        .select("address", "ts", "auth_id", "succeeded")
        .distinct()
    )
    # The count of earlier successes is the run id, which groups each success with the failures just before it.
    runs = build_ordered_groups(attempts, ["address"], ["ts", "auth_id"]).scan(
        run=sum_before(succeeded.cast("int"))
    )
    return (
        runs.rows()
        .groupBy("address", "run")
        .agg(
            F.max(F.when(succeeded, F.col("auth_id"))).alias("auth_id"),
            F.max("ts").alias("ts"),
            F.count_if(~succeeded).alias("n_failures"),
            F.min(F.when(~succeeded, F.col("ts"))).alias("first_failure_at"),
        )
        .where(F.col("auth_id").isNotNull() & (F.col("n_failures") >= min_failures))
        .select("auth_id", "address", "ts", "n_failures", "first_failure_at")
    )
