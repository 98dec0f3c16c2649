"""Test column expressions against hand-written cases."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from keyward.functions import accounts, keys, times
from keyward.functions.folding import folded

# This local time does not exist in the test session's time zone (daylight saving gap).
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 37, 1, 123456)
PRE_EPOCH_TIMESTAMP = datetime(1969, 12, 31, 23, 59, 59, 999999)

TEXT_CASES = {
    keys.has_dot_segment: {
        ".": True,
        "../a": True,
        "a/./b": True,
        "a/..": True,
        "a/.../.b": False,
        "a/..\n": False,
    },
    keys.owner_segment: {
        "r/o/": "o",
        "r/o/a/b": "o",
        "r/o": None,
        "r//a": None,
        "r": None,
        "/o/": "o",
    },
    keys.depth: {"": 0, "a": 0, "a//": 2, "😀/é/x": 2},
    keys.extension: {
        "a.TAR.Gz": "gz",
        "a.b/c": "",
        ".profile": "",
        "..x": "x",
        "a.": "",
        "a. É ": " é ",
    },
    keys.lower_ascii: {"AÉz": "aÉz"},
    keys.resolve_dots: {
        "a/./b": "a/b",
        "a/b/../../c": "c",
        "a//..": "a",
        "a/..": "",
        "a/../../a": None,
        "/../a": "a",
    },
    folded: {
        "Ab/": "ab/",
        "E\u0301": "\u00e9",
        "ΟΔΟΣ/Σ": "οδος/σ",
        "İ": "i\u0307",
        "ß": "ß",
    },
    accounts.address: {
        " Ann@Example.test ": "ann@example.test",
        "  ": None,
        "\t": "\t",
    },
    accounts.is_usable_id: {"id-1": True, " ": True, "": False, "a/b": False},
}


def evaluate(spark, function, values, value_type):
    df = spark.createDataFrame([(value,) for value in values], f"value {value_type}")
    return dict(df.select("value", function(F.col("value"))).collect())


@pytest.mark.parametrize("function", TEXT_CASES)
def test_text_functions(spark, function):
    expected = TEXT_CASES[function] | {None: None}
    assert evaluate(spark, function, expected, "string") == expected


@pytest.mark.parametrize(
    ("function", "results"),
    [
        (times.epoch_micros, [1_741_487_821_123_456, -1]),
        (
            lambda ts: F.unix_micros(times.to_timestamp_ltz(ts)),
            [1_741_487_821_123_456, -1],
        ),
        (
            lambda ts: times.floor_to_minutes(ts, 60),
            [datetime(2025, 3, 9, 2), datetime(1969, 12, 31, 23)],
        ),
        (
            lambda ts: times.floor_to_minutes(ts, 10),
            [datetime(2025, 3, 9, 2, 30), datetime(1969, 12, 31, 23, 50)],
        ),
        (
            lambda ts: ts
            == times.timestamp_ntz_lit("2025-03-09T03:37:01.123456+01:00"),
            [True, False],
        ),
    ],
)
def test_time_functions_ignore_session_time_zone(spark, function, results):
    expected = dict(zip([DST_GAP_TIMESTAMP, PRE_EPOCH_TIMESTAMP], results))
    assert evaluate(spark, function, expected, "timestamp_ntz") == expected
