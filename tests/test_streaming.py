"""Tests that streaming tables match a full log replay across micro-batches, failures and batch retries."""

import os
import time
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from keyward.plans import streams
from keyward.plans.inputs import JobInputs
from keyward.sources.tables import stream_table
from keyward.sources.upserts import UpsertTable
from keyward.streaming.alerts import MassDeleteAlerts
from keyward.streaming.decisions import HourlyDecisions
from keyward.streaming.first_reads import UploadFirstReads
from keyward.streaming.replicas import LiveRecords
from tests import brute_force
from tests.helpers import (
    Stopped,
    make_arrow_table,
    at,
    to_multiset,
    make_request,
    rows_unreadable,
    stopping_after_writes,
)


class StreamingSourceDirectory:
    """A file source directory that adds Parquet files atomically, with increasing modification times."""

    def __init__(self, folder):
        self.folder = str(folder)
        self._clock = time.time() - 1000
        folder.mkdir()

    def deliver(self, rows, table="requests"):
        self._clock += 1
        path = f"{self.folder}/{self._clock}.parquet"
        pq.write_table(make_arrow_table(table, rows), f"{self.folder}/.arriving")
        os.utime(f"{self.folder}/.arriving", (self._clock, self._clock))
        os.rename(f"{self.folder}/.arriving", path)


@pytest.fixture
def inbox(tmp_path):
    return StreamingSourceDirectory(tmp_path / "incoming")


@pytest.fixture
def run(spark, awkward_dir, inbox, output_dir):
    """Run a streaming job over the available input, one file per micro-batch."""
    return lambda job: job(
        spark, awkward_dir, inbox.folder, output_dir, files_per_batch=1
    )


@pytest.fixture
def run_with_a_stop(run, inbox, monkeypatch):
    """Process the rows in three batches. The second fails after `n_writes` writes and is retried on restart."""

    def deliver_and_run(job, rows, n_writes, table="requests"):
        batch_size = len(rows) // 3
        inbox.deliver(rows[:batch_size], table)
        run(job)
        inbox.deliver(rows[batch_size:-batch_size], table)
        inbox.deliver(rows[-batch_size:], table)
        with pytest.raises(
            StreamingQueryException, match="Stopped"
        ), stopping_after_writes(monkeypatch, n_writes):
            run(job)
        return run(job)

    return deliver_and_run


def in_arrival_order(tables):
    return sorted(tables["requests"], key=lambda row: row.received_at)


def in_random_order(tables):
    return tables["requests"]


def get_late_requests(tables):
    return to_multiset(filter(brute_force.is_late, tables["requests"]))


def test_decisions_are_written_exactly_once_on_batch_retry(
    run, inbox, awkward_tables, output_dir
):
    inbox.deliver(awkward_tables["requests"][:900])
    run(streams.authorize_stream)
    # Delete the commit log to simulate a crash after the batch was written but before it was committed.
    for commit_file in Path(
        output_dir, "checkpoints", "decisions", "commits"
    ).iterdir():
        commit_file.unlink()
    inbox.deliver(awkward_tables["requests"][900:])
    assert to_multiset(run(streams.authorize_stream)) == to_multiset(
        (row.request_id, row.rule_id, row.allowed, row.reason)
        for row in brute_force.authorize_rows(awkward_tables)
    )


@pytest.mark.usefixtures("as_at_scale")
def test_inventory_handles_out_of_order_events(run_with_a_stop, awkward_tables):
    result_df = run_with_a_stop(
        streams.stream_inventory_upsert, awkward_tables["requests"], n_writes=1
    )
    assert to_multiset(result_df) == to_multiset(brute_force.inventory(awkward_tables))


def test_records_handle_out_of_order_changes(
    spark, run_with_a_stop, awkward_tables, output_dir
):
    changes = awkward_tables["record_changes"]
    result_df = run_with_a_stop(
        streams.stream_record_changes, changes, n_writes=1, table="record_changes"
    )
    assert to_multiset(result_df) == to_multiset(brute_force.records(awkward_tables))
    rejected_df = LiveRecords(spark, output_dir).refused_changes().drop("cause")
    assert to_multiset(rejected_df) == to_multiset(
        change for change in changes if not brute_force.is_valid_change(change)
    )


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("n_writes", [1, 2])
def test_sessions_handle_out_of_order_events(run_with_a_stop, awkward_tables, n_writes):
    result_df = run_with_a_stop(
        streams.stream_activity_sessions, awkward_tables["requests"], n_writes
    )
    assert to_multiset(result_df) == to_multiset(brute_force.sessions(awkward_tables))


@pytest.mark.parametrize("deliveries", [in_arrival_order, in_random_order])
def test_hourly_counts_match_full_replay(
    spark, run_with_a_stop, awkward_tables, output_dir, deliveries
):
    result_df = run_with_a_stop(
        streams.stream_hourly_decisions, deliveries(awkward_tables), n_writes=1
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force.hourly_decisions(awkward_tables)
    )
    assert to_multiset(
        HourlyDecisions(spark, output_dir).late_requests()
    ) == get_late_requests(awkward_tables)


def test_hourly_counts_include_out_of_order_files(run, inbox):
    for minutes in (600, 610, 0, 600):
        inbox.deliver([make_request(minutes, minutes, "id-1", "read", "open/a")])
    assert to_multiset(run(streams.stream_hourly_decisions)) == to_multiset(
        [(at(0), 1, 1, 0, 0, 0), (at(600), 1, 2, 0, 0, 0)]
    )


parametrize_journalled_jobs = pytest.mark.parametrize(
    ("job", "replay"),
    [
        (streams.stream_hourly_decisions, brute_force.hourly_decisions),
        (streams.stream_activity_sessions, brute_force.sessions),
        (streams.stream_mass_delete_alerts, brute_force.mass_deletes),
        (streams.stream_upload_first_read, brute_force.first_reads),
    ],
)


def make_activity_burst(minutes):
    """Build an upload, a read of it by another user and twenty deletes, all with the same event time."""
    deletes = [("id-1", "delete", f"open/{i}") for i in range(20)]
    events = [("id-1", "write", "open/a"), ("id-2", "read", "open/a"), *deletes]
    return [
        make_request(100 * minutes + i, minutes, *event)
        for i, event in enumerate(events)
    ]


@parametrize_journalled_jobs
def test_handles_extreme_timestamps_and_failure_after_journal_write(
    run, inbox, awkward_tables, monkeypatch, job, replay
):
    min_minute, max_minute = (
        (timestamp - at(0)) // timedelta(minutes=1)
        for timestamp in (datetime.min, datetime.max)
    )
    rows = [
        *make_activity_burst(max_minute),
        *make_activity_burst(min_minute + 5),
        *make_activity_burst(0),
    ]
    inbox.deliver(rows[::2])
    inbox.deliver(rows[1::2])

    def raise_stopped(*args):
        raise Stopped

    with pytest.raises(
        StreamingQueryException, match="Stopped"
    ), monkeypatch.context() as patch:
        patch.setattr(UpsertTable, "upsert", raise_stopped)
        run(job)
    actual_rows = run(job).toArrow().to_pylist()
    assert to_multiset(row.values() for row in actual_rows) == to_multiset(
        replay(awkward_tables | {"requests": rows})
    )


@parametrize_journalled_jobs
def test_restart_reads_only_time_ranges_affected_by_batch(
    run, inbox, awkward_tables, output_dir, job, replay
):
    unaffected = make_activity_burst(5 * 1440) + make_activity_burst(10 * 1440)
    late = make_activity_burst(0)
    current = make_activity_burst(10 * 1440 + 600)
    inbox.deliver(unaffected)
    run(job)
    inbox.deliver(late + current)
    with rows_unreadable(Path(output_dir).rglob("*.parquet")):
        result_df = run(job)
    assert to_multiset(result_df) == to_multiset(
        replay(awkward_tables | {"requests": unaffected + late + current})
    )


def test_mass_delete_alerts_handle_out_of_order_events(
    spark, run_with_a_stop, awkward_tables, output_dir
):
    expected = to_multiset(brute_force.mass_deletes(awkward_tables))
    assert expected
    assert (
        to_multiset(
            run_with_a_stop(
                streams.stream_mass_delete_alerts,
                awkward_tables["requests"],
                n_writes=2,
            )
        )
        == expected
    )
    assert to_multiset(
        MassDeleteAlerts(spark, output_dir).late_requests()
    ) == get_late_requests(awkward_tables)


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("deliveries", [in_arrival_order, in_random_order])
def test_first_reads_match_full_replay(
    spark, run_with_a_stop, awkward_tables, output_dir, deliveries
):
    result_df = run_with_a_stop(
        streams.stream_upload_first_read, deliveries(awkward_tables), n_writes=1
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force.first_reads(awkward_tables)
    )
    assert to_multiset(
        UploadFirstReads(spark, output_dir).late_requests()
    ) == get_late_requests(awkward_tables)


def test_late_event_merges_two_sessions(run, inbox):
    inbox.deliver(
        [
            make_request(1, 0, "id-1", "write", "open/a", 5),
            make_request(2, 60, "id-1", "read", "shut/a"),
        ]
    )
    assert run(streams.stream_activity_sessions).count() == 2
    inbox.deliver([make_request(3, 30, "id-1", "read", "open/a", delay=9_000)])
    assert to_multiset(run(streams.stream_activity_sessions)) == to_multiset(
        [("id-1", at(0), at(60), 3, 1, 5)]
    )


def test_first_read_matches_late_write_and_is_replaced_by_earlier_read(run, inbox):
    inbox.deliver([make_request(1, 20, "id-2", "read", "open/a")])
    inbox.deliver([make_request(2, 0, "id-1", "write", "open/a", delay=30)])
    assert to_multiset(run(streams.stream_upload_first_read)) == to_multiset(
        [(2, "open/a", 1, "id-2", 20 * 60_000_000)]
    )
    inbox.deliver([make_request(3, 10, "id-10", "read", "open/a", delay=60)])
    assert to_multiset(run(streams.stream_upload_first_read)) == to_multiset(
        [(2, "open/a", 3, "id-10", 10 * 60_000_000)]
    )


def test_alert_is_visible_while_query_is_running(spark, awkward_dir, inbox, output_dir):
    inputs = JobInputs(spark, awkward_dir)
    deletes = [make_request(n, n, "id-1", "delete", f"open/{n}") for n in (1, 4, 9)]
    alerts = MassDeleteAlerts(spark, output_dir, interval="100 milliseconds")
    alerts.start(
        stream_table(spark, inbox.folder, "requests", 10),
        inputs.identities,
        inputs.policy,
        min_keys=3,
    )
    try:
        for batch, expected in (
            (deletes[:2], []),
            (deletes[1:], [("id-1", at(0), 3, 3, at(1), at(9))]),
        ):
            inbox.deliver(batch)
            for query in alerts.queries:
                query.processAllAvailable()
            assert to_multiset(
                MassDeleteAlerts(spark, output_dir).read()
            ) == to_multiset(expected)
    finally:
        alerts.stop()


@pytest.mark.parametrize(
    "job",
    [
        streams.authorize_stream,
        streams.stream_hourly_decisions,
        streams.stream_activity_sessions,
        streams.stream_mass_delete_alerts,
        streams.stream_upload_first_read,
    ],
)
def test_empty_input_produces_empty_output(run, inbox, job):
    assert run(job).isEmpty()
    inbox.deliver([])
    assert run(job).isEmpty()
