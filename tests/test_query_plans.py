"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from keyward import Policy, Rule
from keyward.operators.access import flag_granted, filter_permitted_objects
from keyward.plans import access, browsing, inventory, usage
from tests.helpers import get_executed_plan, make_df, make_request, session_settings


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def extract_pushed_filters(plan):
    return " ".join(re.findall(r"PushedFilters: \[(.*?)], ReadSchema", plan))


@pytest.mark.parametrize(
    "job", [access.permitted_objects, browsing.list_location, browsing.search_objects]
)
def test_caller_prefix_filters_are_pushed_down(spark, awkward_dir, job):
    assert "StringStartsWith(object_key,priv/id-1/)" in extract_pushed_filters(
        get_executed_plan(job(spark, awkward_dir))
    )


@pytest.mark.parametrize(
    "job", [access.classify_keys, access.permitted_objects, access.effective_grants]
)
def test_object_policy_evaluation_avoids_joins_shuffles_and_python_udfs(
    spark, awkward_dir, job
):
    assert not re.search(
        "Join|Exchange|Python", get_executed_plan(job(spark, awkward_dir))
    )


def test_authorization_uses_single_broadcast_join_and_prunes_columns(
    spark, awkward_dir
):
    plan = get_executed_plan(access.authorize_requests(spark, awkward_dir))
    assert re.findall(r"\w+Join", plan) == ["BroadcastHashJoin"]
    assert "Python" not in plan
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "request_id:bigint,identity_id:string,action:string,object_key:string",
        "identity_id:string",
    ]


def test_inventory_pushes_down_write_and_delete_filter(spark, awkward_dir):
    assert "In(action, [delete,write])" in extract_pushed_filters(
        get_executed_plan(inventory.inventory_as_of(spark, awkward_dir))
    )


@pytest.mark.parametrize(
    "job", [usage.top_downloads, access.sample_decisions_for_review]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, awkward_dir, job):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(job(spark, awkward_dir))
    )


@pytest.mark.usefixtures("as_at_scale")
def test_identity_join_does_not_force_broadcast(spark, awkward_dir):
    assert "Broadcast" not in get_executed_plan(
        access.authorize_requests(spark, awkward_dir)
    )


def test_expression_count_does_not_grow_with_rule_count(spark, awkward_dir):
    def count_expressions(n_rules):
        policy = Policy(
            Rule(n, f"area-{n}", n % 2 == 0, ["read"]) for n in range(n_rules)
        )
        requests_df = spark.read.parquet(f"{awkward_dir}/requests.parquet")
        decisions_df = flag_granted(
            filter_permitted_objects(requests_df, policy, "id-1", "read"), policy
        )
        return decisions_df._jdf.queryExecution().analyzed().toJSON().count('"class"')

    assert count_expressions(1_000) <= count_expressions(20)


def test_large_policy_matches_every_rule_by_root(spark):
    policy = Policy(
        Rule(n, f"área-{n}", n % 2 == 0, ["read"] * (n % 3 > 0)) for n in range(1_000)
    )
    requests_df = make_df(
        spark,
        "requests",
        [make_request(n, 0, "id-1", "read", f"área-{n}/id-2/a") for n in range(1_001)],
    )
    assert sorted(
        flag_granted(requests_df, policy)
        .select("request_id", "rule_id", "owner_id", "granted")
        .collect()
    ) == [
        *((n, n, None if n % 2 else "id-2", n % 3 > 0) for n in range(1_000)),
        (1_000, None, None, False),
    ]
    assert filter_permitted_objects(requests_df, policy, "id-1", "read").count() == 666


def test_name_collisions_final_plan_has_no_python_udfs(spark, awkward_dir):
    assert "Python" not in get_executed_plan(
        browsing.name_collisions(spark, awkward_dir)
    )
