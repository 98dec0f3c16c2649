"""Helpers for building small test tables and comparing results."""

import os
from collections import Counter, namedtuple
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from keyward.sources.outputs import MultipartTable, read_published
from keyward.sources.tables import SCHEMAS

_TEXT, _NUMBER, _TIME = pa.string(), pa.int64(), pa.timestamp("us")
_LISTING_COLUMNS = {
    "object_key": _TEXT,
    "size_bytes": _NUMBER,
    "modified_at": _TIME,
    "content_tag": _TEXT,
}
COLUMNS = {
    "access_rules": {
        "rule_id": _NUMBER,
        "root": _TEXT,
        "owner_scoped": pa.bool_(),
        "authenticated_actions": pa.list_(_TEXT),
        "owner_actions": pa.list_(_TEXT),
    },
    "location_templates": {
        "location_no": _NUMBER,
        "root": _TEXT,
        "per_identity": pa.bool_(),
    },
    "draft_rules": {
        "entry_id": _NUMBER,
        "draft_name": _TEXT,
        "path_pattern": _TEXT,
        "grant_list": pa.list_(
            pa.struct({"audience": _TEXT, "actions": pa.list_(_TEXT)})
        ),
    },
    "identities": {
        "identity_id": _TEXT,
        "email": _TEXT,
        "created_at": _TIME,
        "abuse_label": pa.int32(),
    },
    "objects": _LISTING_COLUMNS,
    "objects_relisted": _LISTING_COLUMNS,
    "object_bodies": {"object_key": _TEXT, "body": pa.binary()},
    "requests": {
        "request_id": _NUMBER,
        "ts": _TIME,
        "identity_id": _TEXT,
        "action": _TEXT,
        "object_key": _TEXT,
        "size_bytes": _NUMBER,
        "received_at": _TIME,
    },
    "auth_events": {"auth_id": _NUMBER, "ts": _TIME, "email": _TEXT, "kind": _TEXT},
    "records": {"record_id": _TEXT, "content": _TEXT},
    "record_changes": {
        "change_id": _NUMBER,
        "ts": _TIME,
        "identity_id": _TEXT,
        "op": _TEXT,
        "record_id": _TEXT,
        "content": _TEXT,
        "received_at": _TIME,
    },
}
ROW_TYPES = {name: namedtuple(name, columns) for name, columns in COLUMNS.items()}

LOG_START = datetime(2025, 3, 3)

# Force small tables through the large-scale code paths: shuffle joins, hot-group splitting and every graph pass.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.keyward.hotGroupRows": "8",
    "spark.keyward.hotGroupOneIn": "1000",
    "spark.keyward.remainderEdges": "0",
    "spark.keyward.partsPerCompaction": "3",
}


def at(minutes):
    """Return the timestamp `minutes` minutes after LOG_START."""
    return LOG_START + timedelta(minutes=minutes)


def make_request(request_id, minutes, identity_id, action, key, size=None, delay=0):
    """Build an access log row that is received `delay` minutes after its event time."""
    return ROW_TYPES["requests"](
        request_id, at(minutes), identity_id, action, key, size, at(minutes + delay)
    )


def make_identities(*identity_ids, abusive=()):
    """Build rows for the identities table."""
    return [
        (identity_id, None, LOG_START, int(identity_id in abusive))
        for identity_id in identity_ids
    ]


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(
        [dict(zip(COLUMNS[name], row)) for row in rows], pa.schema(COLUMNS[name])
    )


def make_df(spark, name, rows):
    """Create a DataFrame with the named table's schema. Missing trailing values are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(folder, **tables):
    """Write every input table to `folder` and return its path. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in COLUMNS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def read_tables(folder):
    """Read each input table in `folder` into a list of named tuples, keyed by table name."""
    return {
        name: [
            row_type(**row)
            for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        ]
        for name, row_type in ROW_TYPES.items()
    }


def to_multiset(rows):
    """Convert a DataFrame or list of rows to a multiset of tuples, rounding floats to 12 significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.12g}")
        return tuple(value) if isinstance(value, list) else value

    return Counter(
        tuple(map(normalize, row))
        for row in (rows.collect() if hasattr(rows, "collect") else rows)
    )


def read_output(spark, output_dir, name):
    return read_published(spark, f"{output_dir}/{name}")


def run_sql(statement, data_dir):
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = conn.sql(statement)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df, statement, data_dir):
    columns, rows = run_sql(statement, data_dir)
    assert df.columns == columns
    assert to_multiset(df) == to_multiset(rows)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session config values."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def rows_unreadable(paths):
    """Temporarily zero out Parquet row data, keeping the footers, so that only scans that skip the data succeed."""
    contents = {path: path.read_bytes() for path in paths}
    assert contents
    for path, content in contents.items():
        footer_start = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
        _overwrite_preserving_mtime(
            path, content[:4] + bytes(footer_start - 4) + content[footer_start:]
        )
    try:
        yield
    finally:
        for path, content in contents.items():
            _overwrite_preserving_mtime(path, content)


def _overwrite_preserving_mtime(path, content):
    original_stat = path.stat()
    path.write_bytes(content)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_after_writes(monkeypatch, n_writes):
    """Raise Stopped immediately after `n_writes` new table parts have been written."""
    original_add, remaining = MultipartTable.add, n_writes

    def add_then_stop(table, part_number, *args, **kwargs):
        nonlocal remaining
        remaining -= part_number not in table.numbers
        result = original_add(table, part_number, *args, **kwargs)
        if remaining <= 0:
            raise Stopped
        return result

    with monkeypatch.context() as patch:
        patch.setattr(MultipartTable, "add", add_then_stop)
        yield
