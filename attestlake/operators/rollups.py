"""Hourly rollups of creations and issues, kept as mergeable partial counts.

Each ingest batch aggregates its own raw rows per (UTC hour, key) and
stores the counts; readers sum the partial counts of all batches. Counts
are additive, so the result does not depend on how rows were split into
batches or on their arrival order, and a late row simply adds to its own
hour. There is deliberately no watermark: nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attestlake.operators.tables import ISSUE_TYPES

ROLLUP_NAMES = ("credentials_summary", "schemas_summary", "attestations_hourly_summary")

# Key and count columns of each rollup.
ROLLUP_KEYS = {
    "credentials_summary": ("hour", "authority"),
    "schemas_summary": ("hour", "credential_pda"),
    "attestations_hourly_summary": ("hour", "schema_pda"),
}
ROLLUP_COUNTS = {
    "credentials_summary": ("total_credentials",),
    "schemas_summary": ("total_schemas", "active_schemas"),
    "attestations_hourly_summary": ("total_issued", "tokenized_count"),
}


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to the start of its UTC hour, whatever the
    session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    secs = F.unix_seconds(c)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def credentials_summary(credentials: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """createCredential rows per (hour, authority)."""
    return (
        credentials.where(F.col("instruction_type") == "createCredential")
        .groupBy(*extra_keys, utc_hour("timestamp").alias("hour"), "authority")
        .agg(F.count(F.lit(1)).alias("total_credentials"))
    )


def schemas_summary(schemas: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """createSchema rows per (hour, credential), with those created unpaused."""
    return (
        schemas.where(F.col("instruction_type") == "createSchema")
        .groupBy(*extra_keys, utc_hour("timestamp").alias("hour"), "credential_pda")
        .agg(
            F.count(F.lit(1)).alias("total_schemas"),
            F.count_if(F.col("is_paused") == 0).alias("active_schemas"),
        )
    )


def attestations_hourly_summary(attestations: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Issued attestations per (hour, schema), with the tokenized count."""
    return (
        attestations.where(F.col("instruction_type").isin(*ISSUE_TYPES))
        .groupBy(*extra_keys, utc_hour("timestamp").alias("hour"), "schema_pda")
        .agg(
            F.count(F.lit(1)).alias("total_issued"),
            F.count_if(F.col("is_tokenized") == 1).alias("tokenized_count"),
        )
    )


def merge_partials(partials: DataFrame, name: str) -> DataFrame:
    """Sum stored partial counts of a rollup into one row per key."""
    keys = ROLLUP_KEYS[name]
    return partials.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in ROLLUP_COUNTS[name]])
