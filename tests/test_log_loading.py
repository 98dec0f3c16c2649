"""Tests for raw log ingestion, both standalone and in the nightly run. The malformed lines are synthetic."""

import gzip
import json
from contextlib import suppress
from datetime import datetime
from pathlib import Path

import pytest

from keyward import PolicyError
from keyward.plans.loading import ingest_request_log
from keyward.plans.nightly import nightly_store_run
from keyward.sources.log_files import list_log_files, read_log_lines
from keyward.sources.outputs import MultipartTable
from keyward.sources.request_log import parse_lines
from tests import brute_force
from tests.helpers import (
    Stopped,
    to_multiset,
    read_output,
    stopping_after_writes,
    write_tables,
)


def make_log_line(**fields):
    return json.dumps({"request_id": 1, "ts": "2025-03-09T02:30:00Z"} | fields)


def as_line(row):
    return make_log_line(
        **row._asdict() | {"ts": f"{row.ts.isoformat()}Z", "received_at": None}
    )


def write_log(log_dir, **files):
    log_dir.mkdir()
    for name, lines in files.items():
        (log_dir / f"{name}.jsonl").write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )
    return str(log_dir)


def test_parse_lines_reports_cause_for_each_malformed_line(spark):
    lines_by_cause = {
        None: [
            make_log_line(),
            f"  {make_log_line()} \r",
            make_log_line(request_id=-(2**63), size_bytes=2**63 - 1),
            make_log_line(
                ts="2024-02-29T23:59:59.999999Z",
                identity_id=None,
                action="",
                size_bytes=0,
            ),
            make_log_line(agent={"ts": 5, "list": [1.5, None]}, REQUEST_ID="other"),
        ],
        "not_a_json_object": [
            None,
            "",
            "null",
            "7",
            "plain text",
            make_log_line()[:-1],
            make_log_line() + " trailing",
            make_log_line() + "]",
            make_log_line() + make_log_line(),
            f"{make_log_line()},{make_log_line()}",
            f"[{make_log_line()}]",
            make_log_line().replace('"', "'"),
        ],
        "bad_request_id": [
            "{}",
            *(
                make_log_line(request_id=value)
                for value in (None, "1", 1.5, 1.0, True, 2**63, [1])
            ),
        ],
        "bad_ts": [
            make_log_line(ts=value)
            for value in (
                None,
                1741487400,
                "2025-03-09",
                "2025-03-09T02:30:00",
                "2025-03-09 02:30:00Z",
                "2025-03-09T02:30:00+00:00",
                "2025-03-09T02:30:00.Z",
                "2025-03-09T02:30:00.1234567Z",
                "2025-03-09T02:30:00Z\n",
                "2025-02-29T00:00:00Z",
                "2025-03-09T24:00:00Z",
                "2025-03-09T23:59:60Z",
            )
        ],
        "bad_identity_id": [make_log_line(identity_id=7)],
        "bad_action": [make_log_line(action=["read"])],
        "bad_object_key": [make_log_line(object_key={})],
        "bad_size_bytes": [
            make_log_line(size_bytes=value)
            for value in (-1, "12", "12 KB", 0.5, 2**63, False)
        ],
    }
    expected = [
        (line, cause) for cause, lines in lines_by_cause.items() for line in lines
    ]
    lines_df = spark.createDataFrame(
        [(line,) for line, _ in expected], "raw_line string"
    )
    assert to_multiset(
        parse_lines(lines_df).select("raw_line", "cause")
    ) == to_multiset(expected)


def test_ingest_accepts_or_quarantines_every_line_and_is_idempotent(
    spark, tmp_path, output_dir
):
    log_dir = write_log(
        tmp_path / "logs",
        first=[
            make_log_line(),
            "",
            make_log_line(request_id=2, action="read"),
            make_log_line(request_id=3, ts="2025-03-10T00:00:00.5Z"),
        ],
        second=[
            make_log_line(ts="2025-03-09T02:30:00.000Z", action=None),
            make_log_line(request_id=2),
            make_log_line(request_id=3, ts="bad"),
        ],
    )
    for _ in range(2):
        accepted_df = ingest_request_log(spark, log_dir, output_dir)
    expected = to_multiset(
        [
            (1, datetime(2025, 3, 9, 2, 30), 2),
            (3, datetime(2025, 3, 10, 0, 0, 0, 500_000), 1),
        ]
    )
    assert to_multiset(accepted_df.select("request_id", "ts", "n_lines")) == expected
    requests_df = read_output(spark, output_dir, "requests")
    assert to_multiset(requests_df.select("request_id", "ts", "n_lines")) == expected
    assert {Path(file).parent.name for file in requests_df.inputFiles()} == {
        "log_date=2025-03-09",
        "log_date=2025-03-10",
    }
    assert to_multiset(
        (Path(row.file).stem, row.cause)
        for row in read_output(spark, output_dir, "quarantine").collect()
    ) == to_multiset(
        [
            ("first", "not_a_json_object"),
            ("first", "conflict"),
            ("second", "conflict"),
            ("second", "bad_ts"),
        ]
    )


def test_ingest_loads_any_file_name_but_skips_marker_and_temporary_files(
    spark, tmp_path, output_dir
):
    names = ["a.log", "_b.log", ".c.log", "_old/.d", "e=1/f[*].log", "gz"]
    files = {name: make_log_line(request_id=i).encode() for i, name in enumerate(names)}
    files |= {
        "_g.gz": gzip.compress(make_log_line(request_id=6).encode()),
        "h": make_log_line(request_id=7).encode("utf-8-sig"),
    }
    files |= dict.fromkeys(
        ["_SUCCESS", ".a.log.crc", "_temporary/0/part", "i._COPYING_"], b"no log"
    ) | {"empty": b""}
    for name, content in (
        files | {"../elsewhere": make_log_line(request_id=8).encode()}
    ).items():
        (tmp_path / "logs" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "logs" / name).write_bytes(content)
    (tmp_path / "logs" / "link").symlink_to(tmp_path / "elsewhere")
    accepted_df = ingest_request_log(spark, str(tmp_path / "logs"), output_dir)
    assert sorted(row.request_id for row in accepted_df.collect()) == list(range(9))
    assert read_output(spark, output_dir, "quarantine").isEmpty()


@pytest.mark.parametrize("part_bytes", [1, 2, 7, 1000])
def test_reading_file_in_splits_returns_each_line_once(spark, tmp_path, part_bytes):
    lines = ["", "a", "é" * 20, "", "", "b\r", "last, without a line feed"]
    (tmp_path / "log").write_bytes("\n".join(lines).encode())
    lines_df = read_log_lines(list_log_files(spark, str(tmp_path)), part_bytes)
    assert to_multiset(lines_df) == to_multiset(
        (f"file:{tmp_path}/log", line) for line in lines
    )


def test_duplicate_json_keys_are_rejected_only_for_schema_fields(
    spark, tmp_path, output_dir
):
    def make_line_with_extra_fields(request_id, extra_json):
        return (
            make_log_line(request_id=request_id, object_key='é\n"')[:-1]
            + f", {extra_json}}}"
        )

    valid_lines = [
        make_line_with_extra_fields(1, '"x": 1, "x": 2'),
        make_line_with_extra_fields(2, '"h": {"ts": 1, "ts": [{"a": 1, "a": 2}]}'),
    ]
    invalid_lines = {
        make_line_with_extra_fields(3, '"request_id": 4'): "not_a_json_object",
        make_line_with_extra_fields(5, '"x": NaN, "x": 2'): "not_a_json_object",
        make_line_with_extra_fields(6, '"x": 1, "x": 2} {'): "not_a_json_object",
        make_line_with_extra_fields(
            7, '"x": 1, "x": 2, "size_bytes": 1.0'
        ): "bad_size_bytes",
    }
    accepted_df = ingest_request_log(
        spark,
        write_log(tmp_path / "logs", log=[*valid_lines, *invalid_lines]),
        output_dir,
    )
    assert to_multiset(accepted_df.select("request_id", "object_key")) == to_multiset(
        [(1, 'é\n"'), (2, 'é\n"')]
    )
    assert to_multiset(
        read_output(spark, output_dir, "quarantine").drop("file")
    ) == to_multiset(invalid_lines.items())


def test_edge_case_requests_round_trip_unchanged(spark, tmp_path, awkward_tables):
    requests = awkward_tables["requests"]
    accepted_df = ingest_request_log(
        spark, write_log(tmp_path / "logs", all=map(as_line, requests))
    )
    assert to_multiset(accepted_df) == to_multiset(
        (*row[:6], n_lines) for row, n_lines in to_multiset(requests).items()
    )


@pytest.fixture
def nights(tmp_path, awkward_tables):
    """Return a data directory with a third of the requests and two overlapping nightly log directories with the rest."""

    def get_requests_in_range(start_id, end_id):
        return [
            row
            for row in awkward_tables["requests"]
            if start_id <= row.request_id < end_id
        ]

    data_dir = write_tables(
        tmp_path / "data",
        **awkward_tables | {"requests": get_requests_in_range(-10, 600)},
    )
    first_log_dir = write_log(
        tmp_path / "night-1",
        log=["cut of", *map(as_line, get_requests_in_range(500, 1200))],
    )
    return (
        data_dir,
        first_log_dir,
        write_log(
            tmp_path / "night-2", log=map(as_line, get_requests_in_range(1100, 2000))
        ),
    )


def assert_both_nights_are_loaded(spark, tables, output_dir):
    def read_table(name, part_numbers=None):
        return MultipartTable(spark, f"{output_dir}/{name}").read(part_numbers)

    decisions = brute_force.decided(tables)
    assert to_multiset(
        read_table("requests").drop("received_at", "log_date")
    ) == to_multiset(row[:6] for row in decisions)
    assert to_multiset(
        read_table("decisions").select("request_id", "reason")
    ) == to_multiset(
        (row.request_id, row.reason) for row in decisions if row.request_id >= 600
    )
    assert to_multiset(read_table("inventory", [2])) == to_multiset(
        brute_force.inventory(tables)
    )
    assert [row.raw_line for row in read_table("quarantine").collect()] == ["cut of"]
    report = read_table("report", [2]).collect()
    assert {row.rule_id for row in report} == {
        None,
        *(rule.rule_id for rule in tables["access_rules"]),
    }
    assert sum(row.n_new for row in report) == sum(
        row.request_id >= 1200 for row in decisions
    )
    assert sum(row.n_objects for row in report) == len(brute_force.inventory(tables))


def test_nightly_run_recovers_from_interruption_after_every_stage(
    spark, nights, awkward_tables, output_dir, monkeypatch
):
    data_dir, first_log_dir, second_log_dir = nights
    n_attempts = 0
    while not Path(output_dir, "report").exists():
        with suppress(Stopped), stopping_after_writes(monkeypatch, 1):
            nightly_store_run(spark, data_dir, first_log_dir, output_dir)
        n_attempts += 1
    assert n_attempts >= 5
    nightly_store_run(spark, data_dir, first_log_dir, output_dir)
    nightly_store_run(spark, data_dir, second_log_dir, output_dir, night=2)
    assert_both_nights_are_loaded(spark, awkward_tables, output_dir)


def test_nightly_run_fails_if_previous_night_is_incomplete(
    spark, nights, output_dir, monkeypatch
):
    data_dir, first_log_dir, second_log_dir = nights
    with pytest.raises(Stopped), stopping_after_writes(monkeypatch, 4):
        nightly_store_run(spark, data_dir, first_log_dir, output_dir)
    with pytest.raises(ValueError, match="night 1"):
        nightly_store_run(spark, data_dir, second_log_dir, output_dir, night=2)


def test_nightly_run_completes_interrupted_night_then_loads_new_files_as_next_night(
    spark, nights, awkward_tables, output_dir, monkeypatch
):
    data_dir, first_log_dir, second_log_dir = nights
    with pytest.raises(Stopped), stopping_after_writes(monkeypatch, 2):
        nightly_store_run(spark, data_dir, first_log_dir, output_dir)
    report = to_multiset(nightly_store_run(spark, data_dir, second_log_dir, output_dir))
    assert (
        to_multiset(nightly_store_run(spark, data_dir, first_log_dir, output_dir))
        == report
    )
    assert_both_nights_are_loaded(spark, awkward_tables, output_dir)

    Path(second_log_dir, "more.jsonl").write_text(make_log_line(request_id=9_000))
    with pytest.raises(ValueError, match="night 3"):
        nightly_store_run(spark, data_dir, second_log_dir, output_dir, night=2)
    assert (
        sum(
            row.n_new
            for row in nightly_store_run(
                spark, data_dir, second_log_dir, output_dir
            ).collect()
        )
        == 1
    )


def test_nightly_run_reports_zeros_for_empty_input(spark, empty_dir, tmp_path):
    report = nightly_store_run(spark, empty_dir, write_log(tmp_path / "logs")).collect()
    assert {row[1:] for row in report} == {(0, 0, 0, 0)}


def test_nightly_run_writes_nothing_if_policy_is_invalid(spark, tmp_path, output_dir):
    data_dir = write_tables(
        tmp_path / "data", access_rules=[(1, "a/b", False, ["read"], [])]
    )
    with pytest.raises(PolicyError):
        nightly_store_run(
            spark,
            data_dir,
            write_log(tmp_path / "logs", log=[make_log_line()]),
            output_dir,
        )
    assert not Path(output_dir).exists()
