"""Tests for policy evaluation and for validation of policies and arguments."""

import itertools
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyward import ACTIONS, Location, Locations, Policy, PolicyError, Rule
from keyward.operators import access, browsing, records
from keyward.plans.access import access_audit
from keyward.plans.inputs import JobInputs
from keyward.sources.tables import MAX_CONFIGURATION_ROWS, load_policy
from tests.helpers import (
    to_multiset,
    make_identities,
    make_df,
    make_request,
    write_tables,
)

# Root prefixes of the sample policy, in rule order.
OPEN = "media-readwritedelete"
READ_ONLY = "media-readonly"
SHARED = "shared-folder-readwrite"
PROTECTED = "protected-useronlyreadwritedelete"
PRIVATE = "private-useronlyreadwritedelete"

USERS = make_identities("id-1", "id-2", "id-10", "id_1", "id-1", "", "id-1/a")


@pytest.fixture(scope="module")
def usual(spark, sample_dir):
    return JobInputs(spark, sample_dir)


def evaluate_access_attempts(spark, policy, attempts):
    """Authorize `(identity_id, action, key)` attempts and return the decision rows in input order."""
    requests_df = make_df(
        spark,
        "requests",
        [make_request(i, 0, *attempt) for i, attempt in enumerate(attempts)],
    )
    decisions_df = access.authorize_requests(
        requests_df, make_df(spark, "identities", USERS), policy
    )
    return sorted(decisions_df.collect(), key=lambda row: row.request_id)


def test_sample_policy_grants_expected_permissions(spark, usual):
    expected = {
        "id-1": {
            OPEN: "rwd",
            READ_ONLY: "r",
            SHARED: "rw",
            PROTECTED: "rwd",
            PRIVATE: "rwd",
        },
        "id-2": {
            OPEN: "rwd",
            READ_ONLY: "r",
            SHARED: "rw",
            PROTECTED: "r",
            PRIVATE: "",
        },
        None: {OPEN: "", READ_ONLY: "", SHARED: "", PROTECTED: "", PRIVATE: ""},
    }
    cases = list(itertools.product(expected, ACTIONS, expected[None]))
    decisions = evaluate_access_attempts(
        spark,
        usual.policy,
        [(caller, action, f"{root}/id-1/a") for caller, action, root in cases],
    )
    assert [row.allowed for row in decisions] == [
        action[0] in expected[caller][root] for caller, action, root in cases
    ]


def test_decision_reasons_for_edge_cases(spark, usual):
    cases = [
        ("id-1", "delete", f"{OPEN}/a/b/c", "granted_authenticated"),
        ("id-1", "write", f"{READ_ONLY}/a", "action_not_granted"),
        ("id-1", "delete", f"{SHARED}/a", "action_not_granted"),
        ("id-2", "read", f"{PROTECTED}/id-1/a", "granted_authenticated"),
        ("id-2", "write", f"{PROTECTED}/id-1/a", "not_owner"),
        ("id-1", "delete", f"{PROTECTED}/id-1/a", "granted_owner"),
        ("id-1", "read", f"{PROTECTED}/id-1/a", "granted_authenticated"),
        ("id-1", "read", f"{PRIVATE}/id-1/", "granted_owner"),
        ("id-1", "read", f"{PRIVATE}/id-10/a", "not_owner"),
        ("id_1", "read", f"{PRIVATE}/id-1/a", "not_owner"),
        (None, "read", f"{READ_ONLY}/a", "unauthenticated"),
        ("", "read", f"{READ_ONLY}/a", "unauthenticated"),
        ("id-1/a", "read", f"{PRIVATE}/id-1/a/b", "unauthenticated"),
        ("ghost", "read", f"{PRIVATE}/ghost/a", "unauthenticated"),
        ("id-1", "read", f"{READ_ONLY}/", "granted_authenticated"),
        ("id-1", "read", f"{READ_ONLY}//.../..a", "granted_authenticated"),
        ("id-1", "read", READ_ONLY, "no_rule"),
        ("id-1", "read", f"{READ_ONLY}-old/a", "no_rule"),
        ("id-1", "read", f"/{READ_ONLY}/a", "no_rule"),
        ("id-1", "read", f"{READ_ONLY.upper()}/a", "no_rule"),
        ("id-1", "read", f"{PRIVATE}/id-1", "no_rule"),
        ("id-1", "read", f"{PROTECTED}//a", "no_rule"),
        ("id-1", "read", None, "no_rule"),
        ("id-1", "read", f"{OPEN}/../{PRIVATE}/id-2/a", "no_rule"),
        ("id-1", "read", f"{OPEN}/.", "no_rule"),
        ("id-1", None, f"{OPEN}/a", "action_not_granted"),
        ("id-1", "READ", f"{OPEN}/a", "action_not_granted"),
    ]
    decisions = evaluate_access_attempts(
        spark, usual.policy, [case[:3] for case in cases]
    )
    assert [
        (row.identity_id, row.action, row.object_key, row.reason) for row in decisions
    ] == cases
    assert all(row.allowed is row.reason.startswith("granted") for row in decisions)


def test_sample_locations_are_ordered_and_readable(spark, usual):
    prefixes = usual.locations.prefixes("id-2")
    assert prefixes == [
        f"{OPEN}/",
        f"{READ_ONLY}/",
        f"{SHARED}/",
        f"{PROTECTED}/id-2/",
        f"{PRIVATE}/id-2/",
    ]
    assert all(
        row.allowed
        for row in evaluate_access_attempts(
            spark, usual.policy, [("id-2", "read", prefix) for prefix in prefixes]
        )
    )
    assert usual.locations.prefixes(None) == []


action_sets_strategy = st.frozensets(st.sampled_from(ACTIONS))
rules_strategy = st.tuples(
    st.builds(Rule, st.just(1), st.just("a"), st.just(False), action_sets_strategy),
    st.builds(
        Rule,
        st.just(2),
        st.just("b"),
        st.just(True),
        action_sets_strategy,
        action_sets_strategy,
    ),
)
OBJECT_KEYS = [
    "/".join(parts)
    for parts in itertools.product("abc", ["id-1", "id-10", "", ".."], ["", "x"])
] + ["a", "b/id-1"]


def get_allowed_action_key_pairs(spark, policy):
    attempts = [("id-1", action, key) for action in ACTIONS for key in OBJECT_KEYS]
    return {
        (row.action, row.object_key)
        for row in evaluate_access_attempts(spark, policy, attempts)
        if row.allowed
    }


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(rules=rules_strategy, extra=st.sampled_from(ACTIONS))
def test_access_operators_agree_and_grants_are_monotonic(spark, rules, extra):
    policy = Policy(rules)
    objects_df = make_df(spark, "objects", [(key,) for key in OBJECT_KEYS])
    allowed_pairs = get_allowed_action_key_pairs(spark, policy)
    assert allowed_pairs == {
        (action, row.object_key)
        for action in ACTIONS
        for row in access.filter_permitted_objects(
            objects_df, policy, "id-1", action
        ).collect()
    }
    grants = access.effective_grants(objects_df, policy).collect()
    assert allowed_pairs == {
        (row.action, row.object_key)
        for row in grants
        if row.grantee_id in (None, "id-1")
    }
    expanded_policy = Policy(
        replace(rule, authenticated_actions={*rule.authenticated_actions, extra})
        for rule in rules
    )
    assert allowed_pairs <= get_allowed_action_key_pairs(spark, expanded_policy)


def test_empty_policy_denies_all_requests(spark):
    assert get_allowed_action_key_pairs(spark, Policy([])) == set()


@pytest.mark.parametrize(
    "rules",
    [
        [(1, "a"), (2, "a")],
        [(1, "a"), (1, "b")],
        [(1, "a/b")],
        [(1, "")],
        [(1, "..")],
        [(1, None)],
        [(None, "a")],
        [(1, "a", False, None)],
        [(1, "a", False, ["rename"])],
        [(1, "a", False, [], ["read"])],
    ],
)
def test_rejects_invalid_rules(rules):
    with pytest.raises(PolicyError):
        Policy(Rule(*fields) for fields in rules)


@pytest.mark.parametrize(
    "locations",
    [[(1, "a"), (2, "a")], [(1, "a"), (1, "b")], [(1, "a/")], [(1, "a", None)]],
)
def test_rejects_invalid_locations(locations):
    with pytest.raises(PolicyError):
        Locations(Location(*fields) for fields in locations)


def test_rejects_policy_table_exceeding_row_limit(spark):
    rules = [
        (rule_id, f"root-{rule_id}", False, [], [])
        for rule_id in range(MAX_CONFIGURATION_ROWS + 1)
    ]
    with pytest.raises(PolicyError, match="at most"):
        load_policy(make_df(spark, "access_rules", rules))


def test_audit_writes_no_output_for_invalid_policy(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        access_rules=[(1, "a", False, [], []), (2, "a", True, [], [])],
    )
    with pytest.raises(PolicyError):
        access_audit(spark, data_dir, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_guest_cannot_see_any_objects(usual):
    assert access.filter_permitted_objects(
        usual.objects, usual.policy, None, "read"
    ).isEmpty()
    assert browsing.list_location(
        usual.objects, usual.policy, None, f"{OPEN}/"
    ).isEmpty()
    assert browsing.search_objects(
        usual.objects, usual.policy, usual.locations, None, ""
    ).isEmpty()


@pytest.mark.parametrize(
    ("caller", "action"), [("", "read"), ("id-1/a", "read"), ("id-1", "list")]
)
def test_rejects_invalid_callers_and_unknown_actions(usual, caller, action):
    with pytest.raises(ValueError):
        access.filter_permitted_objects(usual.objects, usual.policy, caller, action)


def test_prefix_requires_trailing_slash(usual):
    with pytest.raises(ValueError, match="slash"):
        browsing.list_location(usual.objects, usual.policy, "id-1", f"{PRIVATE}/id-1")


def test_listing_distinguishes_file_and_folder_with_same_name(spark):
    policy = Policy([Rule(1, "r", authenticated_actions=["read"])])
    objects_df = make_df(
        spark,
        "objects",
        [("r/", 9), ("r/a", 1), ("r/a/", None), ("r/a/b", 2), ("r/a/../c", 4)],
    )
    assert to_multiset(
        browsing.list_location(objects_df, policy, "id-1", ["r/", "r/a/"]).drop(
            "modified_at"
        )
    ) == to_multiset(
        [("r/", "a", False, 1, 1), ("r/", "a/", True, 2, 2), ("r/a/", "b", False, 1, 2)]
    )


@pytest.mark.parametrize(
    ("caller", "granted", "audiences"),
    [
        (None, ["guest"], ["guest"]),
        ("", ["guest"], []),
        ("id-1", ["guest", "authenticated"], ["authenticated"]),
        (None, ["authenticated"], []),
        (None, [], []),
    ],
)
def test_records_are_listed_for_granted_audiences_only(
    spark, caller, granted, audiences
):
    records_df = records.list_records(
        make_df(spark, "records", [("rec-1", None)]), caller, granted
    )
    assert [row.audience for row in records_df.collect()] == audiences


def test_rejects_unknown_audience(spark):
    with pytest.raises(ValueError, match="audiences"):
        records.list_records(make_df(spark, "records", []), None, ["public"])
