"""Test that the daily merge produces the same ledger and inventory however days are batched across runs."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from keyward.plans import sql
from keyward.plans.inventory import daily_inventory_merge
from keyward.streaming.daily_merge import DailyInventory
from tests import brute_force
from tests.helpers import (
    Stopped,
    make_arrow_table,
    assert_matches_sql,
    to_multiset,
    make_request,
    rows_unreadable,
    stopping_after_writes,
    write_tables,
)


@pytest.mark.usefixtures("as_at_scale")
def test_interrupted_and_repeated_runs_match_single_run(
    spark, awkward_dir, awkward_tables, output_dir, monkeypatch
):
    initial_ledger = to_multiset(
        daily_inventory_merge(spark, awkward_dir, output_dir, through=date(2025, 3, 9))
    )
    assert max(initial_ledger)[0] == date(2025, 3, 9)

    with pytest.raises(Stopped), stopping_after_writes(monkeypatch, 1):
        daily_inventory_merge(spark, awkward_dir, output_dir, days_per_step=1)
    assert to_multiset(DailyInventory(spark, output_dir).ledger()) == initial_ledger

    daily_inventory_merge(spark, awkward_dir, output_dir, days_per_step=8)
    output_paths = sorted(Path(output_dir).rglob("*"))
    ledger = daily_inventory_merge(spark, awkward_dir, output_dir)
    assert sorted(Path(output_dir).rglob("*")) == output_paths
    assert_matches_sql(ledger, sql.load_job_sql("daily_inventory_merge"), awkward_dir)
    assert to_multiset(DailyInventory(spark, output_dir).read()) == to_multiset(
        brute_force.inventory(awkward_tables)
    )


@pytest.fixture
def deliver(tmp_path, awkward_tables):
    """Return a function that writes a file to an initially empty requests table and returns the data directory."""
    data_dir = write_tables(tmp_path / "data", **awkward_tables)
    requests_dir = Path(data_dir, "requests.parquet")
    requests_dir.unlink()
    requests_dir.mkdir()

    def add_file(name, rows):
        pq.write_table(
            make_arrow_table("requests", rows), requests_dir / f"{name}.parquet"
        )
        return data_dir

    return add_file


def test_late_arriving_rows_update_inventory_and_ledger(
    spark, deliver, awkward_dir, awkward_tables, output_dir
):
    rows = sorted(awkward_tables["requests"], key=lambda row: row.received_at)
    late_rows = rows[300::7]
    on_time_rows = rows[:300] + [row for n, row in enumerate(rows[300:]) if n % 7]
    for name, batch in (
        ("a", on_time_rows[:500]),
        ("a", on_time_rows[:1000]),
        ("b", on_time_rows[1000:]),
        ("c", late_rows),
    ):
        ledger = daily_inventory_merge(spark, deliver(name, batch), output_dir)
    assert_matches_sql(ledger, sql.load_job_sql("daily_inventory_merge"), awkward_dir)
    assert to_multiset(DailyInventory(spark, output_dir).read()) == to_multiset(
        brute_force.inventory(awkward_tables)
    )


def test_incremental_run_skips_processed_files_and_arrivals_of_closed_days(
    spark, deliver, output_dir
):
    data_dir = deliver("first", [make_request(1, 0, "id-1", "write", "open/new", 5)])
    (first_day,) = daily_inventory_merge(spark, data_dir, output_dir).collect()
    processed_files = [
        *Path(data_dir, "requests.parquet").iterdir(),
        *Path(output_dir, "arrivals").rglob("*.parquet"),
    ]
    stale_write = make_request(3, -1, "id-1", "write", "open/new", 9, delay=1500)
    deliver(
        "second", [make_request(2, 1440, "id-1", "delete", "open/new"), stale_write]
    )
    with rows_unreadable(processed_files):
        ledger = daily_inventory_merge(spark, data_dir, output_dir).collect()
    assert to_multiset(ledger) == to_multiset(
        [
            first_day,
            (date(2025, 3, 4), 2, 1, first_day.n_objects - 1, first_day.size_bytes - 5),
        ]
    )


def test_backlog_is_committed_in_batches_by_default(
    spark, deliver, output_dir, monkeypatch
):
    data_dir = deliver(
        "all",
        [
            make_request(day, day * 1440, "id-1", "write", "open/new", day)
            for day in range(20)
        ],
    )
    with pytest.raises(Stopped), stopping_after_writes(monkeypatch, 6):
        daily_inventory_merge(spark, data_dir, output_dir)
    assert DailyInventory(spark, output_dir).ledger().count() == 14
