"""Tests that the jobs that infer teams shuffle and broadcast little data, regardless of the number of users."""

import random
import re

import pytest
from pyspark.sql import DataFrameWriter

from keyward.learning import least_privilege
from keyward.operators.access import with_rule
from keyward.plans import learning
from keyward.plans.inputs import JobInputs
from keyward.sources.workspace import materialize
from tests import awkward
from tests.helpers import make_identities, make_request, session_settings, write_tables

N_REQUESTS = 3_000


@pytest.fixture(scope="module")
def roaming_dir(tmp_path_factory):
    """Write a dataset of fifty users who rarely access the same folder twice."""
    rng = random.Random(3)
    users = [f"user-{i}" for i in range(50)]
    file_keys = [f"open/work/project-{i}/plan" for i in range(200)]
    events = [
        (rng.choice(users), rng.choice(["read", "write"]), rng.choice(file_keys))
        for _ in range(N_REQUESTS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("roaming"),
        access_rules=awkward.RULES,
        identities=make_identities(*users),
        objects=[(key, 1) for key in file_keys],
        requests=[make_request(i, i * 3, *fields) for i, fields in enumerate(events)],
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the executed query plan of every Parquet write during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        writer._df.collect()
        plans.append(writer._df._jdf.queryExecution())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_policy_proposal_does_not_broadcast_user_tables(
    spark, roaming_dir, written_plans
):
    inputs = JobInputs(spark, roaming_dir)
    usage_df = materialize(
        least_privilege.summarize_usage(with_rule(inputs.requests, inputs.policy), 3),
        "use",
    )
    folders_df = least_privilege.summarize_folders(inputs.objects, inputs.policy, 3)
    grants_df = least_privilege.list_grants(
        least_privilege.propose_policy(usage_df, folders_df, 0.95),
        usage_df,
        folders_df,
        50,
    )
    assert not materialize(grants_df, "grants").isEmpty()
    plan_text = "\n".join(plan.executedPlan().toString() for plan in written_plans)
    assert set(re.findall(r"(\w+Join) \[[^]]*(?:identity_id|owner_id)", plan_text)) == {
        "SortMergeJoin"
    }


def test_anomaly_scoring_shuffles_few_bytes_per_request(
    spark, roaming_dir, written_plans
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert learning.score_unusual_access(spark, roaming_dir).count() == N_REQUESTS
    plan_text = "\n".join(
        spark._jvm.PythonSQLUtils.explainString(plan, "formatted")
        for plan in written_plans
    )
    shuffle_sizes = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+)", plan_text
    )
    shuffle_bytes = sum(
        float(size) * 1024 ** ["B", "KiB", "MiB"].index(unit)
        for size, unit in shuffle_sizes
    )
    assert 0 < shuffle_bytes / N_REQUESTS < 2_400
