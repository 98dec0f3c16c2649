"""Tests that models beat their baselines on held-out data and that this data never leaks into training."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from statistics import fmean, pvariance

import pytest

from keyward.learning.roles import PROFILE_FEATURES
from keyward.plans import learning
from tests import awkward, brute_force
from tests.helpers import (
    to_multiset,
    make_identities,
    make_request,
    read_output,
    read_tables,
    write_tables,
)

CUTOFF = datetime(2025, 3, 24)
WEEK = timedelta(days=7)
MINUTES_PER_DAY = 24 * 60


@pytest.fixture(scope="module")
def sample(sample_dir):
    return read_tables(sample_dir)


@pytest.fixture(scope="module")
def past_only_dir(tmp_path_factory, sample):
    past_requests = [row for row in sample["requests"] if row.ts < CUTOFF]
    return write_tables(
        tmp_path_factory.mktemp("past"), **sample | {"requests": past_requests}
    )


def test_abuse_scores_beat_denial_count_baseline(spark, sample_dir, output_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    tables = read_tables(data_dir)
    scored = learning.learn_abusive_identities(spark, data_dir, output_dir).collect()
    holdout = {
        user: row
        for user, row in brute_force.known(tables).items()
        if row.created_at >= datetime(2024, 7, 1)
    }
    denial_counts = Counter(
        row.identity_id for row in brute_force.decided(tables) if not row.allowed
    )
    assert to_multiset(row[:2] for row in scored) == to_multiset(
        (user, denial_counts[user]) for user in holdout
    )
    assert all(0 <= row.score <= 1 for row in scored)
    expected_auc = {
        column: brute_force.area_under_roc(
            (row[column], holdout[row.identity_id].abuse_label) for row in scored
        )
        for column in ("score", "n_denied")
    }
    assert expected_auc["score"] > expected_auc["n_denied"]
    reported_auc = {
        row.ranked_by: row.area_under_roc
        for row in read_output(spark, output_dir, "quality").collect()
    }
    assert reported_auc == pytest.approx(expected_auc)
    assert list(Path(output_dir).glob("model/*/metadata"))


def test_holdout_labels_do_not_affect_abuse_scores(spark, sample, sample_dir, tmp_path):
    relabelled = [
        row._replace(abuse_label=1) if row.created_at >= datetime(2024, 7, 1) else row
        for row in sample["identities"]
    ]
    scores_before, scores_after = (
        {
            row.identity_id: row.score
            for row in learning.learn_abusive_identities(spark, data_dir).collect()
        }
        for data_dir in (
            sample_dir,
            write_tables(tmp_path, **sample | {"identities": relabelled}),
        )
    )
    assert scores_after == pytest.approx(scores_before, abs=1e-6)


@pytest.mark.parametrize("verdict", [None, 1])
def test_abuse_scores_are_constant_without_both_label_classes(
    spark, awkward_tables, tmp_path, verdict
):
    identities = [
        row._replace(abuse_label=verdict) for row in awkward_tables["identities"]
    ]
    data_dir = write_tables(tmp_path, **awkward_tables | {"identities": identities})
    assert {
        row.score
        for row in learning.learn_abusive_identities(spark, data_dir).collect()
    } == {0.5}


def test_read_predictions_beat_constant_baseline_without_leakage(
    spark, sample, sample_dir, past_only_dir, output_dir
):
    predictions = learning.predict_object_reads(spark, sample_dir, output_dir).collect()
    reads = [row for row in brute_force.allowed(sample) if row.action == "read"]
    past_read_counts = Counter(row.object_key for row in reads if row.ts < CUTOFF)
    file_keys = (
        row.object_key for row in brute_force.filter_file_rows(sample["objects"])
    )
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        (key, past_read_counts[key])
        for key in file_keys
        if brute_force.resolve_rule_and_owner(sample, key)[0]
    )
    holdout_read_keys = {
        row.object_key for row in reads if CUTOFF <= row.ts < CUTOFF + WEEK
    }
    mse = fmean(
        (row.probability - (row.object_key in holdout_read_keys)) ** 2
        for row in predictions
    )
    assert mse < 0.9 * pvariance(
        [int(row.object_key in holdout_read_keys) for row in predictions]
    )
    assert read_output(
        spark, output_dir, "quality"
    ).first().squared_error == pytest.approx(mse)
    past_only_predictions = {
        row.object_key: row.probability
        for row in learning.predict_object_reads(spark, past_only_dir).collect()
    }
    assert past_only_predictions == pytest.approx(
        {row.object_key: row.probability for row in predictions}, abs=1e-6
    )


def test_forecast_beats_previous_week_baseline_without_leakage(
    spark, sample, sample_dir, past_only_dir, output_dir
):
    forecast = learning.forecast_request_load(spark, sample_dir, output_dir).collect()
    hourly_counts = Counter(
        (row.rule_id, brute_force.truncate_to_hour(row))
        for row in brute_force.decided(sample)
    )
    rule_hours = [
        (rule.rule_id, CUTOFF + timedelta(hours=n))
        for rule in sample["access_rules"]
        for n in range(168)
    ]
    assert to_multiset(row[:4] for row in forecast) == to_multiset(
        (
            rule_id,
            hour,
            hourly_counts[rule_id, hour],
            hourly_counts[rule_id, hour - WEEK],
        )
        for rule_id, hour in rule_hours
    )
    mse = fmean((row.forecast - row.actual) ** 2 for row in forecast)
    assert mse < 0.7 * fmean((row.week_before - row.actual) ** 2 for row in forecast)
    overall_metrics = (
        read_output(spark, output_dir, "quality").where("rule_id IS NULL").first()
    )
    assert overall_metrics.squared_error == pytest.approx(mse)
    past_only_forecast = {
        row[:2]: row.forecast
        for row in learning.forecast_request_load(spark, past_only_dir).collect()
    }
    assert past_only_forecast == pytest.approx(
        {row[:2]: row.forecast for row in forecast}
    )


def test_forecast_preserves_recurring_weekly_peak(spark, tmp_path):
    hours = [*range(3 * 168), *[30, 30 + 168, 30 + 2 * 168] * 20]
    requests = [
        make_request(i, 60 * hour, None, "read", "open/a")
        for i, hour in enumerate(hours)
    ]
    data_dir = write_tables(tmp_path, access_rules=awkward.RULES, requests=requests)
    forecast_df = learning.forecast_request_load(spark, data_dir)
    assert all(
        row.forecast == pytest.approx(row.week_before) for row in forecast_df.collect()
    )


def test_forecast_uses_all_of_short_history_and_ignores_duplicates_and_outlier_timestamps(
    spark, tmp_path
):
    def run_forecast(name, extra_requests):
        steady_requests = [
            make_request(hour, 60 * hour, None, "read", "open/a")
            for hour in range(24, 21 * 24)
        ]
        data_dir = write_tables(
            tmp_path / name,
            access_rules=awkward.RULES,
            requests=steady_requests + extra_requests,
        )
        rows = (
            learning.forecast_request_load(spark, data_dir)
            .where("rule_id = 1")
            .collect()
        )
        return {row.hour_start: row.forecast for row in rows}

    duplicates = [make_request(500, 60 * 500, None, "read", "open/a")] * 60_000
    outlier = make_request(-1, -9_000_000, None, "read", "open/a")
    assert set(run_forecast("copies", [*duplicates, outlier]).values()) == {1}
    busy_first_day = run_forecast(
        "busy",
        [
            make_request(-n, MINUTES_PER_DAY + 30 * n, None, "read", "open/a")
            for n in range(48)
        ],
    )
    assert (
        busy_first_day[CUTOFF + timedelta(days=1)]
        > 1.5 * busy_first_day[CUTOFF + timedelta(days=2)]
    )


def test_old_reads_increase_read_probability(spark, sample, tmp_path):
    previously_read_key, never_read_key = (
        f"{sample['access_rules'][0].root}/{name}"
        for name in ("once read", "never read")
    )
    old_reads = [
        make_request(
            -day - 1, day * MINUTES_PER_DAY, "id-1", "read", previously_read_key
        )
        for day in range(6)
    ]
    overrides = {
        "objects": [*sample["objects"], (previously_read_key,), (never_read_key,)],
        "requests": sample["requests"] + old_reads,
    }
    predictions = learning.predict_object_reads(
        spark, write_tables(tmp_path, **sample | overrides)
    ).collect()
    probabilities = {row.object_key: row.probability for row in predictions}
    assert probabilities[previously_read_key] > probabilities[never_read_key] + 0.05


def assert_roles_converged(spark, data_dir, output_dir):
    allowed = brute_force.allowed(read_tables(data_dir))
    profiles = {}
    n_requests = {}
    for user, rows in brute_force.group_by(
        allowed, lambda row: row.identity_id
    ).items():
        feature_counts = Counter(
            f"{'own' if row.owner_id == user else 'other'}_{row.action}" for row in rows
        )
        profiles[user], n_requests[user] = tuple(
            feature_counts[feature] / len(rows) for feature in PROFILE_FEATURES
        ), len(rows)
    members = learning.cluster_identity_roles(spark, data_dir, output_dir).collect()
    assert to_multiset(row[:2] for row in members) == to_multiset(n_requests.items())
    roles = brute_force.group_by(members, lambda row: row.role_no)
    assert sorted(roles) == list(range(1, min(4, len(set(profiles.values()))) + 1))
    centroids = {
        role_no: list(map(fmean, zip(*(profiles[row.identity_id] for row in rows))))
        for role_no, rows in roles.items()
    }
    for row in members:
        distances = {
            role_no: math.dist(profiles[row.identity_id], centroid)
            for role_no, centroid in centroids.items()
        }
        assert row.distance == pytest.approx(distances[row.role_no], abs=1e-9)
        assert row.distance <= min(distances.values()) + 0.005
    saved_roles = {
        row.role_no: list(row[1:])
        for row in read_output(spark, output_dir, "roles").collect()
    }
    assert saved_roles == {
        role_no: pytest.approx([len(roles[role_no]), *centroids[role_no]])
        for role_no in roles
    }


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_role_clustering_converges(spark, request, tables, output_dir):
    assert_roles_converged(spark, request.getfixturevalue(tables), output_dir)


@pytest.mark.parametrize("n_unlike", [0, 1, 3])
def test_rare_profiles_get_separate_roles(spark, tmp_path, output_dir, n_unlike):
    users = [f"u{i}" for i in range(300)]
    events = [(user, "read") for user in users] + [
        (users[n], "write") for n in range(n_unlike) for _ in range(200 + n)
    ]
    requests = [
        make_request(i, 0, user, action, "open/a")
        for i, (user, action) in enumerate(events)
    ]
    data_dir = write_tables(
        tmp_path,
        access_rules=awkward.RULES,
        identities=make_identities(*users),
        requests=requests,
    )
    assert_roles_converged(spark, data_dir, output_dir)


@pytest.fixture(scope="module")
def office_dir(tmp_path_factory):
    """Write a dataset of six five-user teams with three folders each, a shared handbook and three anomalous requests."""
    rng = random.Random(5)
    users = [f"{team}-{member}" for team in range(6) for member in range(5)]
    events = [
        (9, "0-0", "read", "open/work/3-a/0"),
        (9, "0-0", "read", "open/work/3-a/1"),
        (25, "4-1", "read", "pub/2-2/cv"),
    ]
    for day in range(28):
        for user in rng.sample(users, 20):
            team_file_key = (
                f"open/work/{user[0]}-{rng.choice('abc')}/{rng.randrange(10)}"
            )
            events += [
                (day, user, rng.choice(["read", "write"]), team_file_key),
                (day, user, "write", f"priv/{user}/notes"),
            ]
            events.append((day, user, "read", "view/handbook/index"))
    objects = [
        (f"open/work/{team}-{name}/{file}", 1)
        for team in range(6)
        for name in "abc"
        for file in range(10)
    ]
    return write_tables(
        tmp_path_factory.mktemp("office"),
        access_rules=awkward.RULES,
        identities=make_identities(*users),
        objects=[*objects, ("view/handbook/index", 1)],
        requests=[
            make_request(i, day * MINUTES_PER_DAY, *fields)
            for i, (day, *fields) in enumerate(events)
        ],
    )


def test_anomalous_requests_rank_highest(spark, office_dir):
    ranked = (
        learning.score_unusual_access(spark, office_dir)
        .where("rank <= 4")
        .orderBy("rank")
        .collect()
    )
    assert {row.request_id for row in ranked[:3]} == {0, 1, 2}
    assert ranked[2].surprise > ranked[3].surprise + 3


def test_injected_delete_burst_by_reader_ranks_near_top_of_realistic_log(
    spark, sample, tmp_path
):
    folder = f"{sample['access_rules'][0].root}/projects/planted"
    readers = [f"reader-{i}" for i in range(3)]
    events = [
        (day, user, "read", f"{folder}/0") for user in readers for day in range(20)
    ]
    events += [(20, readers[0], "delete", f"{folder}/{i}") for i in range(200)]
    injected_requests = [
        make_request(-1 - i, day * MINUTES_PER_DAY, *fields)
        for i, (day, *fields) in enumerate(events)
    ]
    overrides = {
        "identities": sample["identities"] + make_identities(*readers),
        "requests": sample["requests"] + injected_requests,
    }
    ranked_df = learning.score_unusual_access(
        spark, write_tables(tmp_path, **sample | overrides)
    )
    by_action = brute_force.group_by(
        ranked_df.where("request_id < 0").collect(), lambda row: row.action
    )
    assert max(row.rank for row in by_action["delete"]) <= 20
    assert (
        min(row.surprise for row in by_action["delete"])
        > max(row.surprise for row in by_action["read"]) + 20
    )


@pytest.mark.usefixtures("as_at_scale")
def test_every_allowed_request_gets_one_score_and_rank(
    spark, awkward_dir, awkward_tables
):
    ranked = sorted(
        learning.score_unusual_access(spark, awkward_dir).collect(),
        key=lambda row: row.rank,
    )
    assert to_multiset(row[:5] for row in ranked) == to_multiset(
        row[:5] for row in brute_force.allowed(awkward_tables)
    )
    scores = [row.surprise for row in ranked]
    assert all(
        row.rank == 1 + sum(score > row.surprise for score in scores) for row in ranked
    )
    assert all(map(math.isfinite, scores))


def test_proposed_policy_identifies_teams_and_preserves_their_access(
    spark, office_dir, output_dir
):
    learning.propose_least_privilege_policy(spark, office_dir, output_dir)
    teams = brute_force.group_by(
        read_output(spark, output_dir, "members").collect(), lambda row: row.team
    )
    assert len(teams) <= 12
    assert all(
        len({row.identity_id[0] for row in members}) == 1 for members in teams.values()
    )
    for row in read_output(spark, output_dir, "quality").collect():
        assert row.n_kept >= 0.99 * row.n_requests
        assert row.pairs_after < 0.25 * row.pairs_before


def test_proposed_policy_is_compact_and_meets_per_action_thresholds_at_scale(
    spark, sample_dir, output_dir
):
    grants_df = learning.propose_least_privilege_policy(
        spark, str(Path(sample_dir).with_name("sf0.1")), output_dir
    )
    team_sizes = Counter(
        row.team for row in read_output(spark, output_dir, "members").collect()
    )
    assert grants_df.count() < 1_000
    assert len(team_sizes) < 400 and min(team_sizes.values()) > 1
    metrics = {
        row.action: row for row in read_output(spark, output_dir, "quality").collect()
    }
    for action, min_coverage, max_granted_ratio in (
        ("read", 0.93, 0.8),
        ("write", 0.9, 0.12),
        ("delete", 0.55, 0.12),
    ):
        assert metrics[action].n_kept > min_coverage * metrics[action].n_requests
        assert (
            metrics[action].pairs_after
            < max_granted_ratio * metrics[action].pairs_before
        )
        assert metrics[action].n_teams < 400 and metrics[action].n_grants < 1_000


def covers(grant, request):
    if request.action not in grant.actions or not request.object_key.startswith(
        grant.folder
    ):
        return False
    if grant.name is not None:
        return request.object_key.split("/")[2:-1][:1] == [grant.name]
    return grant.recursive or "/" not in request.object_key[len(grant.folder) :]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_proposed_policy_adds_no_permissions_and_reports_accurate_coverage(
    spark, request, tables, output_dir
):
    data_dir = request.getfixturevalue(tables)
    tables = read_tables(data_dir)
    grants = learning.propose_least_privilege_policy(
        spark, data_dir, output_dir
    ).collect()
    for grant in grants:
        rule, _ = brute_force.resolve_rule_and_owner(tables, f"{grant.folder}anyone/")
        assert set(grant.actions) <= set(rule.authenticated_actions)

    def replay_requests(prefix, rows):
        """Yield whether each request is allowed by the members and grants output tables with the given prefix."""
        team_by_user = dict(
            read_output(spark, output_dir, f"{prefix}members").collect()
        )
        published_grants = read_output(spark, output_dir, f"{prefix}grants").collect()
        grants_by_audience = brute_force.group_by(
            published_grants,
            lambda grant: (grant.audience, grant.team, grant.identity_id),
        )
        for row in rows:
            team = team_by_user.get(row.identity_id)
            audiences = [
                ("everyone", None, None),
                ("team", team, None),
                ("user", None, row.identity_id),
            ]
            audiences += [("teammates", None, None)] * (
                team is not None and team == team_by_user.get(row.owner_id)
            )
            applicable_grants = (
                grant
                for audience in audiences
                for grant in grants_by_audience[audience]
            )
            yield row.owner_id == row.identity_id or any(
                covers(grant, row) for grant in applicable_grants
            )

    holdout_start = max(row.ts for row in tables["requests"]) - WEEK
    splits = brute_force.group_by(
        brute_force.allowed(tables), lambda row: row.ts > holdout_start
    )
    metrics = read_output(spark, output_dir, "quality").collect()
    assert fmean(replay_requests("", splits[False] + splits[True])) >= 0.95
    assert fmean(replay_requests("trial_", splits[False])) >= 0.95
    assert (
        sum(row.n_kept for row in metrics)
        == sum(replay_requests("trial_", splits[True]))
        > 0.85 * len(splits[True])
    )
    assert sum(row.pairs_after for row in metrics) < 0.7 * sum(
        row.pairs_before for row in metrics
    )


@pytest.mark.parametrize(
    "job",
    [
        learning.learn_abusive_identities,
        learning.predict_object_reads,
        learning.score_unusual_access,
        learning.propose_least_privilege_policy,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_forecast_is_zero_for_empty_log(spark, empty_dir):
    assert {
        row[2:] for row in learning.forecast_request_load(spark, empty_dir).collect()
    } == {(0, 0, 0.0)}
