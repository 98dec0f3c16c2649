"""Parse and validate raw access logs: text files with one JSON object per line.

Spark's JSON reader is too permissive for an audit trail. It coerces numbers to strings, accepts many timestamp
formats and ignores trailing content. Lines are therefore parsed as VARIANT, which preserves each value's type,
and validated field by field. The VARIANT parser rejects duplicate keys anywhere in a line, so the few rejected
lines that look like complete objects are stripped of unknown fields in Python and parsed again.
"""

from __future__ import annotations

import json
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyward.operators.keyed import lookup_join
from keyward.sources.workspace import materialize

# The fields of a log line and the expected type of each JSON value.
FIELDS = {
    "request_id": "BIGINT",
    "ts": "STRING",
    "identity_id": "STRING",
    "action": "STRING",
    "object_key": "STRING",
    "size_bytes": "BIGINT",
}

# A UTC timestamp with up to six fractional digits, such as 2025-03-31T08:15:02.417Z.
_UTC_TIMESTAMP_PATTERN = r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?)Z\z"


class ValidatedLog(NamedTuple):
    """Validation result. Each line is counted in one accepted request's `n_lines` or quarantined with a `cause`."""

    accepted: DataFrame
    quarantined: DataFrame


def parse_lines(lines: DataFrame, text: Column | None = None) -> DataFrame:
    """Parse each `raw_line` into typed columns and add a rejection `cause`, which is null for valid lines.

    If given, `text` is parsed instead of `raw_line`.
    """

    def extract_field(name: str, data_type: str) -> Column:
        return F.try_variant_get("sealed", f"$[0].{name}", data_type)

    # The parser stops after the first value. To detect trailing content, wrap the line in an array with its own
    # digest as a sentinel: any trailing text either breaks the array or displaces the digest from index 1.
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), "text", F.lit(',"'), "seal", F.lit('"]'))
    )
    is_single_value = F.try_variant_get("sealed", "$[1]", "string") == F.col("seal")
    is_single_object = F.col("text").rlike(r"\A\s*\{") & is_single_value
    type_mismatch_cols = {
        f"mistyped_{name}": ~F.coalesce(
            F.schema_of_variant(extract_field(name, "variant")), F.lit("VOID")
        ).isin(data_type, "VOID")
        for name, data_type in FIELDS.items()
    }
    value_cols = {
        name: F.when(~F.col(f"mistyped_{name}"), extract_field(name, data_type))
        for name, data_type in FIELDS.items()
    }
    value_cols["ts"] = F.regexp_extract(
        value_cols["ts"], _UTC_TIMESTAMP_PATTERN, 1
    ).try_cast("timestamp_ntz")
    cause = (
        F.when(~F.coalesce(is_single_object, F.lit(False)), "not_a_json_object")
        .when(F.col("request_id").isNull(), "bad_request_id")
        .when(F.col("ts").isNull(), "bad_ts")
        .when(F.col("mistyped_identity_id"), "bad_identity_id")
        .when(F.col("mistyped_action"), "bad_action")
        .when(F.col("mistyped_object_key"), "bad_object_key")
        .when(
            F.col("mistyped_size_bytes") | (F.col("size_bytes") < 0), "bad_size_bytes"
        )
    )
    return (
        lines.withColumn("text", F.col("raw_line") if text is None else text)
        .withColumn("seal", F.md5("text"))
        .withColumn("sealed", wrapped_json)
        .withColumns(type_mismatch_cols)
        .withColumns(value_cols)
        .select(*lines.columns, *FIELDS, cause.alias("cause"))
    )


def validate_lines(lines: DataFrame) -> ValidatedLog:
    """Deduplicate valid lines by `request_id`, and quarantine invalid lines and conflicting duplicates."""
    parsed_df = _parse_with_retry(lines)
    valid_df = parsed_df.where(F.col("cause").isNull())
    record = F.struct(*FIELDS)
    consistency_df = valid_df.groupBy("request_id").agg(
        (F.min(record) == F.max(record)).alias("lines_agree")
    )
    # Materialize the conflicts so Spark knows how small they are and can join them without shuffling the lines.
    conflict_ids_df = materialize(
        consistency_df.where(~F.col("lines_agree")), "conflicts"
    )
    accepted_df = (
        lookup_join(valid_df, conflict_ids_df, "request_id", "left_anti")
        .groupBy(*FIELDS)
        .agg(F.count("*").alias("n_lines"))
    )
    conflicting_df = lookup_join(
        valid_df, conflict_ids_df, "request_id", "left_semi"
    ).withColumn("cause", F.lit("conflict"))
    quarantined_df = parsed_df.where(F.col("cause").isNotNull()).unionByName(
        conflicting_df
    )
    return ValidatedLog(accepted_df, quarantined_df.select(*lines.columns, "cause"))


def _parse_with_retry(lines: DataFrame) -> DataFrame:
    """Materialize `parse_lines`, retrying lines that may have failed only on a duplicate key in an unknown field."""
    parsed_df = materialize(parse_lines(lines), "parsed-lines")
    looks_like_object = F.col("raw_line").rlike(r"(?s)\A\s*\{.*\}\s*\z")
    is_retryable = (
        (F.col("cause") == "not_a_json_object") & looks_like_object
    ).eqNullSafe(True)
    retryable_df = parsed_df.where(is_retryable).select(lines.columns)
    if retryable_df.isEmpty():
        return parsed_df
    retried_df = parse_lines(
        retryable_df,
        F.pandas_udf(_drop_unknown_fields, "string")(F.make_valid_utf8("raw_line")),
    )
    return parsed_df.where(~is_retryable).unionByName(
        materialize(retried_df, "retried-lines")
    )


def _drop_unknown_fields(lines: pd.Series) -> pd.Series:
    """Keep only the `FIELDS` of each JSON object, including duplicate keys. Return null for invalid JSON."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def filter_fields(line: str) -> str | None:
        try:
            pairs = json.loads(
                line, object_pairs_hook=list, parse_constant=reject_constant
            )
        except (ValueError, RecursionError):
            return None
        return (
            "{"
            + ",".join(
                f'"{name}":{json.dumps(value)}'
                for name, value in pairs
                if name in FIELDS
            )
            + "}"
        )

    return lines.map(filter_fields)


def partition_by_log_date(requests_df: DataFrame) -> DataFrame:
    """Add `log_date` and rebalance on it, so a partitioned write produces evenly sized files despite date skew."""
    return requests_df.withColumn("log_date", F.col("ts").cast("date")).hint(
        "rebalance", "log_date"
    )
