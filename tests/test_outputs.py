"""Tests for the contents of published tables and their consistency across failures and reruns."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from keyward.plans import (
    access,
    files,
    governance,
    inventory,
    loading,
    records,
    security,
)
from keyward.sources.outputs import JobOutputs, MultipartTable, publish, read_published
from keyward.sources.tables import load_policy
from keyward.sources.upserts import UpsertTable
from keyward.sources.workspace import intermediates, materialize, get_shared_folder
from tests import brute_force
from tests.helpers import (
    LOG_START,
    to_multiset,
    get_executed_plan,
    read_output,
    session_settings,
    write_tables,
)


def test_republish_replaces_table_without_deleting_files(spark, tmp_path):
    (tmp_path / "unrelated.txt").write_text("keep me")
    original_df = publish(spark.range(3), str(tmp_path))
    publish(original_df.where("id > 0"), str(tmp_path))
    assert to_multiset(read_published(spark, str(tmp_path))) == to_multiset(
        [(1,), (2,)]
    )
    assert original_df.count() == 3
    assert (tmp_path / "unrelated.txt").exists()


def test_failed_write_is_not_visible_to_readers(spark, output_dir):
    failing_df = spark.range(8, numPartitions=4).where(
        F.assert_true(F.col("id") < 7).isNull()
    )
    with pytest.raises(SparkRuntimeException):
        publish(failing_df, output_dir)
    with pytest.raises(FileNotFoundError):
        read_published(spark, output_dir)


def test_files_without_success_marker_are_ignored(spark, output_dir):
    MultipartTable(spark, output_dir).add(1, spark.range(5))
    next(Path(output_dir).glob("*/_SUCCESS")).unlink()
    table = MultipartTable(spark, output_dir)
    assert table.numbers == []
    table.add(1, spark.range(2))
    table.add(1, spark.range(9))
    assert MultipartTable(spark, output_dir).read().count() == 2


@pytest.mark.usefixtures("as_at_scale")
def test_upsert_keeps_latest_row_by_ordering_column_across_compactions(
    spark, output_dir
):
    schema = "key STRING, step INT, value STRING"
    batches = [
        [("a", 5, "first")],
        [("a", 3, "stale"), ("b", 1, "x")],
        [],
        [("b", 1, "tie")],
        [("c", None, None)],
    ]
    for batch_id, rows in enumerate(batches):
        UpsertTable(spark, output_dir, schema, ["key"], ["step"]).upsert(
            batch_id, spark.createDataFrame(rows, schema)
        )
    table = UpsertTable(spark, output_dir, schema, ["key"], ["step"])
    table.upsert(4, spark.createDataFrame([("a", 9, "replayed")], schema))
    assert to_multiset(table.read()) == to_multiset(
        [("a", 5, "first"), ("b", 1, "tie"), ("c", None, None)]
    )
    assert to_multiset(table.read(through=1)) == to_multiset(
        [("a", 5, "first"), ("b", 1, "x")]
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_compaction_limits_read_and_write_amplification(spark, output_dir):
    with session_settings(spark, {"spark.keyward.partsPerCompaction": "2"}):
        table = UpsertTable(spark, output_dir, "id BIGINT", ["id"])
    for batch_id in range(11):
        table.upsert(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
    assert to_multiset(table.read()) == to_multiset(spark.range(11))
    assert to_multiset(table.read(through=6)) == to_multiset(spark.range(7))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
    assert (
        spark.read.option("recursiveFileLookup", True)
        .parquet(output_dir)
        .where("id = 0")
        .count()
        == 4
    )


def test_upsert_rejects_out_of_order_batch_id(spark, output_dir):
    table = UpsertTable(spark, output_dir, "id BIGINT", ["id"])
    table.upsert(2, spark.range(1))
    with pytest.raises(ValueError, match="batch 1"):
        table.upsert(1, spark.range(1))


def test_materialize_writes_to_shared_folder(spark):
    folder = get_shared_folder(spark).removeprefix("file:")
    assert all(
        folder in file for file in materialize(spark.range(3), "example").inputFiles()
    )


def test_intermediates_context_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "example")
    with intermediates(spark):
        inner_df = materialize(outer_df, "example")
        published_df = JobOutputs(spark, None).publish("kept", inner_df)
    assert not any(
        Path(file.removeprefix("file:")).exists() for file in inner_df.inputFiles()
    )
    assert outer_df.count() == published_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert (
        get_shared_folder(SimpleNamespace(sparkContext=context, conf=conf))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_audit_publishes_each_decision_once(
    spark, awkward_dir, awkward_tables, output_dir
):
    summary_df = access.access_audit(spark, awkward_dir, output_dir)
    decisions_df = read_output(spark, output_dir, "decisions").select(
        "request_id", "rule_id", "reason"
    )
    expected = (
        (row.request_id, row.rule_id, row.reason)
        for row in brute_force.decided(awkward_tables)
    )
    assert to_multiset(decisions_df) == to_multiset(expected)
    assert to_multiset(read_output(spark, output_dir, "summary")) == to_multiset(
        summary_df
    )


def test_deploy_publishes_only_valid_drafts_as_loadable_policies(
    spark, awkward_dir, output_dir
):
    governance.deploy_policy(spark, awkward_dir, output_dir)
    partition_dirs = {
        folder.name: str(folder)
        for folder in Path(output_dir).glob("rules/*/draft_name=*")
    }
    assert sorted(partition_dirs) == ["draft_name=loose", "draft_name=tight"]
    rules = load_policy(spark.read.parquet(partition_dirs["draft_name=tight"])).rules
    assert [
        (rule.root, rule.owner_scoped, rule.authenticated_actions, rule.owner_actions)
        for rule in rules
    ] == [
        ("open", False, ["read"], []),
        ("pub", True, [], ["read", "write"]),
        ("view", True, ["read"], ["delete"]),
    ]


def test_rejected_identities_are_quarantined(
    spark, awkward_dir, awkward_tables, output_dir
):
    loading.load_identities(spark, awkward_dir, output_dir)
    rejected_df = read_output(spark, output_dir, "quarantine").select(
        "identity_id", "cause"
    )
    assert to_multiset(rejected_df) == to_multiset(
        [("", "empty_id"), ("id-1/a", "slash_in_id")]
    )
    accepted_df = read_output(spark, output_dir, "identities").select(
        "identity_id", "email", "created_at", "abuse_label"
    )
    assert to_multiset(accepted_df) == to_multiset(
        brute_force.known(awkward_tables).values()
    )


def test_rejected_object_changes_are_quarantined(
    spark, awkward_dir, awkward_tables, output_dir
):
    inventory.apply_object_changes(spark, awkward_dir, output_dir)
    change_requests = (
        row
        for row in brute_force.decided(awkward_tables)
        if row.action in ("write", "delete")
    )
    rejected_df = read_output(spark, output_dir, "refused_changes").select(
        "request_id", "reason"
    )
    assert to_multiset(rejected_df) == to_multiset(
        (row.request_id, row.reason) for row in change_requests if not row.allowed
    )


def test_apply_object_changes_is_idempotent(
    spark, awkward_dir, awkward_tables, tmp_path
):
    first_run_rows = inventory.apply_object_changes(spark, awkward_dir).collect()
    rerun_df = inventory.apply_object_changes(
        spark, write_tables(tmp_path, **awkward_tables | {"objects": first_run_rows})
    )
    assert to_multiset(rerun_df) == to_multiset(first_run_rows)


def test_rejected_record_changes_are_quarantined(
    spark, awkward_dir, awkward_tables, output_dir
):
    records.apply_record_changes(spark, awkward_dir, output_dir)
    rejected_df = read_output(spark, output_dir, "refused_changes")
    assert to_multiset(rejected_df.drop("cause")) == to_multiset(
        {
            change
            for change in awkward_tables["record_changes"]
            if not brute_force.is_valid_change(change)
        }
    )
    assert {row.cause for row in rejected_df.collect()} == {
        "audience_not_granted",
        "unknown_op",
        "no_record_id",
    }


def test_published_inventory_supports_partition_pruning_by_rule_id(
    spark, awkward_dir, awkward_tables, output_dir
):
    for _ in range(2):
        inventory.publish_inventory(spark, awkward_dir, output_dir)
    inventory_df = read_output(spark, output_dir, "inventory")
    assert to_multiset(inventory_df.drop("rule_id", "owner_id")) == to_multiset(
        awkward_tables["objects"]
    )
    assert "PartitionFilters: [isnotnull(rule_id" in get_executed_plan(
        inventory_df.where("rule_id = 5")
    )


def test_move_folders_updates_only_moved_keys(
    spark, awkward_dir, awkward_tables, output_dir
):
    outcomes = inventory.move_folders(spark, awkward_dir, output_dir).collect()
    assert {row.outcome for row in outcomes} == {"moved", "blocked", "denied"}
    target_by_source = {
        row.object_key: row.target_key for row in outcomes if row.outcome == "moved"
    }
    expected = (
        (target_by_source.get(key, key), *values)
        for key, *values in awkward_tables["objects"]
    )
    assert to_multiset(read_output(spark, output_dir, "inventory")) == to_multiset(
        expected
    )


def test_copy_folders_adds_copies_and_keeps_originals(
    spark, awkward_dir, awkward_tables, output_dir
):
    outcomes = inventory.copy_folders(spark, awkward_dir, output_dir).collect()
    target_by_source = {
        row.object_key: row.target_key for row in outcomes if row.outcome == "copied"
    }
    copies = [
        (target_by_source[key], *values)
        for key, *values in awkward_tables["objects"]
        if key in target_by_source
    ]
    assert copies
    assert to_multiset(read_output(spark, output_dir, "inventory")) == to_multiset(
        awkward_tables["objects"] + copies
    )


def test_delete_folders_removes_objects_from_inventory(
    spark, awkward_dir, awkward_tables, output_dir
):
    deleted_keys = {
        row.object_key
        for row in inventory.delete_folders(spark, awkward_dir, output_dir).collect()
    }
    remaining = (
        row for row in awkward_tables["objects"] if row.object_key not in deleted_keys
    )
    assert to_multiset(read_output(spark, output_dir, "inventory")) == to_multiset(
        remaining
    )


def test_purge_removes_only_reported_keys_and_is_idempotent(
    spark, awkward_dir, awkward_tables, tmp_path
):
    inventory.purge_unknown_owners(spark, awkward_dir, str(tmp_path))
    purged_keys = {
        row.object_key for row in read_output(spark, tmp_path, "purged_keys").collect()
    }
    remaining = {
        name: read_output(spark, tmp_path, name).collect()
        for name in ("objects", "object_bodies")
    }
    for name, rows in remaining.items():
        assert to_multiset(rows) == to_multiset(
            row for row in awkward_tables[name] if row.object_key not in purged_keys
        )
    purged_dir = write_tables(tmp_path / "purged", **awkward_tables | remaining)
    assert inventory.purge_unknown_owners(spark, purged_dir).isEmpty()


def test_upload_stores_and_lists_only_permitted_files(
    spark, awkward_dir, awkward_tables, output_dir
):
    for _ in range(2):
        outcomes = files.upload_files(
            spark, awkward_dir, output_dir, uploaded_at=LOG_START
        ).collect()
    permitted_keys = {row.object_key for row in outcomes if row.outcome != "denied"}
    stored_bodies = [
        row
        for row in awkward_tables["object_bodies"]
        if row.object_key in permitted_keys
    ]
    unchanged_objects = [
        row for row in awkward_tables["objects"] if row.object_key not in permitted_keys
    ]
    assert to_multiset(read_output(spark, output_dir, "object_bodies")) == to_multiset(
        stored_bodies
    )
    assert to_multiset(read_output(spark, output_dir, "inventory")) == to_multiset(
        unchanged_objects
        + [(key, len(body), LOG_START, None) for key, body in stored_bodies]
    )


def test_rollback_publishes_inventory_without_abusive_changes(
    spark, awkward_dir, awkward_tables, output_dir
):
    security.rollback_abusive_changes(spark, awkward_dir, output_dir)
    non_abusive_requests = [
        row for row in awkward_tables["requests"] if row.identity_id != "id-2"
    ]
    expected = brute_force.inventory(
        awkward_tables | {"requests": non_abusive_requests}
    )
    assert to_multiset(read_output(spark, output_dir, "inventory")) == to_multiset(
        row[:3] for row in expected
    )
