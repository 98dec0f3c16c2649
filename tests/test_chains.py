"""Test collaboration groups and exposure tracing against a plain Python replay of the request log."""

import random

import pytest

from keyward.operators.components import connected_components
from keyward.operators.exposure import trace_exposure
from keyward.operators.identities import get_abusive_identities
from keyward.plans.inputs import JobInputs
from keyward.plans.security import collaboration_groups, trace_abusive_uploads
from tests import awkward, brute_force
from tests.helpers import (
    at,
    to_multiset,
    make_identities,
    make_request,
    read_tables,
    session_settings,
    write_tables,
)

parametrize_jobs = pytest.mark.parametrize(
    ("job", "by_hand"),
    [
        (collaboration_groups, brute_force.collaboration_groups),
        (trace_abusive_uploads, brute_force.exposures),
    ],
)


def write_log(data_dir, events, abusive):
    """Write input tables for `(identity_id, action, file name)` events spaced one minute apart."""
    requests = [
        make_request(n, n, identity_id, action, f"open/{name}")
        for n, (identity_id, action, name) in enumerate(events)
    ]
    identities = make_identities(
        *{identity_id for identity_id, _, _ in events}, abusive=abusive
    )
    return write_tables(
        data_dir, access_rules=awkward.RULES, identities=identities, requests=requests
    )


def write_neighbour_log(data_dir, n_events, reach):
    """Write input tables in which 60 users share files only with users whose index is less than `reach` away."""
    rng = random.Random(3)
    users = [rng.randrange(60) for _ in range(n_events)]
    actions = ["read"] * 5 + ["write", "write", "delete"]
    events = [
        (f"u{user}", rng.choice(actions), user + rng.randrange(reach)) for user in users
    ]
    return write_log(data_dir, events, abusive=["u5", "u20", "u35", "u50"])


@parametrize_jobs
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_matches_brute_force(spark, request, tables, job, by_hand):
    data_dir = request.getfixturevalue(tables)
    assert to_multiset(job(spark, data_dir)) == to_multiset(
        by_hand(read_tables(data_dir))
    )


@parametrize_jobs
@pytest.mark.usefixtures("as_at_scale")
def test_matches_brute_force_on_sparse_log_with_skewed_groups_split(
    spark, tmp_path, job, by_hand
):
    data_dir = write_neighbour_log(tmp_path, n_events=500, reach=3)
    assert to_multiset(job(spark, data_dir)) == to_multiset(
        by_hand(read_tables(data_dir))
    )


@pytest.mark.parametrize("single_hop_passes", [0, 2])
def test_exposure_across_multiple_time_ranges_matches_brute_force(
    spark, tmp_path, single_hop_passes
):
    data_dir = write_neighbour_log(tmp_path, n_events=2500, reach=5)
    inputs = JobInputs(spark, data_dir)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        exposed_df = trace_exposure(
            inputs.allowed, get_abusive_identities(inputs.identities), single_hop_passes
        )
    assert to_multiset(exposed_df) == to_multiset(
        brute_force.exposures(read_tables(data_dir))
    )


def test_traces_thousand_hop_chain_completely(spark, tmp_path):
    events = [
        event
        for n in range(1000)
        for event in ((f"u{n}", "write", n), (f"u{n + 1}", "read", n))
    ]
    exposed_df = trace_abusive_uploads(
        spark, write_log(tmp_path, events, abusive=["u0"])
    )
    assert to_multiset(exposed_df.select("identity_id", "hops")) == to_multiset(
        (f"u{n}", n) for n in range(1001)
    )


def test_earliest_chain_determines_downstream_hops_even_if_longer(spark, tmp_path):
    events = [
        ("bad", "write", "f0"),
        ("a", "read", "f0"),
        ("a", "write", "f1"),
        ("b", "read", "f1"),
        ("b", "write", "f2"),
        ("c", "write", "clean"),
        ("c", "read", "f2"),
        ("c", "read", "f0"),
        ("c", "write", "f3"),
        ("d", "read", "f3"),
        ("safe", "read", "clean"),
        ("safe", "write", "f3"),
        ("also safe", "read", "f3"),
        ("bad", "delete", "f0"),
        ("also safe", "read", "f0"),
    ]
    assert to_multiset(
        trace_abusive_uploads(spark, write_log(tmp_path, events, abusive=["bad"]))
    ) == to_multiset(
        [
            ("bad", 0, None, None, None, None),
            ("a", 1, "bad", 1, at(1), "open/f0"),
            ("b", 2, "a", 3, at(3), "open/f1"),
            ("c", 3, "b", 6, at(6), "open/f2"),
            ("d", 4, "c", 9, at(9), "open/f3"),
        ]
    )


@pytest.mark.parametrize("remainder_edges", [0, 30])
def test_connected_components_of_long_chain_and_star(spark, remainder_edges):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1001, 1200)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (5000, 5001), (5001, 5000), (7000, 7000)], "a bigint, b bigint"
    )
    with session_settings(
        spark, {"spark.keyward.remainderEdges": str(remainder_edges)}
    ):
        rows_by_component = brute_force.group_by(
            connected_components(edges_df).collect(), lambda row: row.component
        )
    components = sorted(
        sorted(row.node for row in rows) for rows in rows_by_component.values()
    )
    assert components == [list(range(301)), list(range(1000, 1200)), [5000, 5001]]
