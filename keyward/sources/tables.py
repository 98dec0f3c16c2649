"""Input tables and their schemas. Timestamps are TIMESTAMP_NTZ in UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyward.locations import Location, Locations
from keyward.policy import Policy, PolicyError, Rule

# Rules and locations are hand-written configuration, so a larger table is assumed to be the wrong input.
MAX_CONFIGURATION_ROWS = 1_000

_LISTING_SCHEMA = "object_key STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ, content_tag STRING"

SCHEMAS = {
    "access_rules": (
        "rule_id BIGINT, root STRING, owner_scoped BOOLEAN, "
        "authenticated_actions ARRAY<STRING>, owner_actions ARRAY<STRING>"
    ),
    "location_templates": "location_no BIGINT, root STRING, per_identity BOOLEAN",
    "draft_rules": (
        "entry_id BIGINT, draft_name STRING, path_pattern STRING, "
        "grant_list ARRAY<STRUCT<audience: STRING, actions: ARRAY<STRING>>>"
    ),
    "identities": "identity_id STRING, email STRING, created_at TIMESTAMP_NTZ, abuse_label INT",
    "objects": _LISTING_SCHEMA,
    "objects_relisted": _LISTING_SCHEMA,
    "object_bodies": "object_key STRING, body BINARY",
    "requests": (
        "request_id BIGINT, ts TIMESTAMP_NTZ, identity_id STRING, action STRING, object_key STRING, "
        "size_bytes BIGINT, received_at TIMESTAMP_NTZ"
    ),
    "auth_events": "auth_id BIGINT, ts TIMESTAMP_NTZ, email STRING, kind STRING",
    "records": "record_id STRING, content STRING",
    "record_changes": (
        "change_id BIGINT, ts TIMESTAMP_NTZ, identity_id STRING, op STRING, record_id STRING, "
        "content STRING, received_at TIMESTAMP_NTZ"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or folder `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream the named table's Parquet files as they arrive in `folder`, oldest first."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def load_policy(rules_df: DataFrame) -> Policy:
    """Load and validate a policy from a DataFrame with the `access_rules` schema."""
    return Policy(Rule(**fields) for fields in _collect_config_rows(rules_df))


def load_locations(templates_df: DataFrame) -> Locations:
    """Load and validate locations from a DataFrame with the `location_templates` schema."""
    return Locations(
        Location(**fields) for fields in _collect_config_rows(templates_df)
    )


def _collect_config_rows(config_df: DataFrame) -> list[dict]:
    rows = config_df.take(MAX_CONFIGURATION_ROWS + 1)
    if len(rows) > MAX_CONFIGURATION_ROWS:
        raise PolicyError(
            f"a configuration table may hold at most {MAX_CONFIGURATION_ROWS} rows"
        )
    return [row.asDict() for row in rows]
