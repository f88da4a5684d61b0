"""Runnable jobs: ``job(spark, landing_dir) -> DataFrame``.

Each job reads the landed tables in ``landing_dir`` (``<table>.parquet``),
runs one operator or report and returns its lazy result. Settings come from
the Spark session so that jobs run unchanged under ``spark-submit``:

* ``spark.attestlake.programId``: the attestation program address
  (default: the address used by the landed feed, :data:`DEFAULT_PROGRAM_ID`);
* ``spark.attestlake.asOf``: reference time of clock-dependent reports, ISO
  text in UTC (default :data:`DEFAULT_AS_OF`, the end of the landed span);
* ``spark.attestlake.outputRoot``: where ingest jobs write their tables
  (default: a folder under the session's checkpoint directory);
* ``spark.attestlake.fromSlot`` and ``spark.attestlake.toSlot``: first and last
  slot to read from the landed feed (default: all);
* ``spark.attestlake.tablesRoot``: when set, reports read the raw tables
  written there by ingest instead of decoding the landed feed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from attestlake.operators import accounts as acc
from attestlake.operators.instructions import filter_by_accounts as _filter_by_accounts
from attestlake.operators.rollups import (
    attestations_hourly_summary as _attestations_hourly_summary,
)
from attestlake.operators.rollups import credentials_summary as _credentials_summary
from attestlake.operators.rollups import schemas_summary as _schemas_summary
from attestlake.operators.decode import decode_by_layout as _decode_by_layout
from attestlake.layouts import SAS_INSTRUCTIONS, layouts_from_table, layouts_table
from attestlake.operators.tables import RawTables
from attestlake.plans import reports as R
from attestlake.plans import activity, network, registry, suites
from attestlake.plans.ingest import ingest_blocks as _ingest_blocks
from attestlake.plans.ingest import stored_recipients, stored_rollup, stored_tables
from attestlake.plans.pipeline import SasPipeline
from attestlake.sources.landed import read_blocks, read_table, table_path
from attestlake.sources.nested import flatten_blocks, read_nested_blocks
from attestlake.sources.scratch import shared_folder

# Attestation program address of the landed block feed.
DEFAULT_PROGRAM_ID = "Be5NWpp41bHzfDNvqiwqECEdYcre4XU5bPCTiFYpFG3z"
# End of the landed span: reference time of clock-dependent reports.
DEFAULT_AS_OF = "2025-09-13T00:00:00"
# Schema whose attestations the account-filter job selects by default.
DEFAULT_FILTER_SCHEMA = "5fcxCQCdMZjs1XwyzKqLekpAAWcCzU3yZMZR5E9GbmCh"


def program_id(spark: SparkSession) -> str:
    return spark.conf.get("spark.attestlake.programId", DEFAULT_PROGRAM_ID)


def as_of(spark: SparkSession) -> str:
    return spark.conf.get("spark.attestlake.asOf", DEFAULT_AS_OF)


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: the configured root, else a fresh
    folder under the session's checkpoint directory."""
    root = spark.conf.get("spark.attestlake.outputRoot", None)
    if root:
        return root
    return os.path.join(shared_folder(spark), f"attestlake-{uuid.uuid4().hex}")


def slot_range(spark: SparkSession) -> tuple[int | None, int | None]:
    """First and last slot to read, each None if not set."""
    bounds = (spark.conf.get(f"spark.attestlake.{name}", None) for name in ("fromSlot", "toSlot"))
    first, last = (None if bound is None else int(bound) for bound in bounds)
    return first, last


def pipeline(spark: SparkSession, landing_dir: str) -> SasPipeline:
    return SasPipeline(read_blocks(spark, landing_dir, *slot_range(spark)), program_id(spark))


def _suite_input(spark: SparkSession, landing_dir: str) -> SasPipeline | RawTables:
    """What a suite reports on: the stored tables if they are named, else the landed feed."""
    stored = spark.conf.get("spark.attestlake.tablesRoot", None)
    return _tables(spark, landing_dir) if stored else pipeline(spark, landing_dir)


def _tables(spark: SparkSession, landing_dir: str) -> RawTables:
    """Raw tables for a report.

    With ``spark.attestlake.tablesRoot`` set, the tables written there by
    ingest are read (the production path: reports scan decoded, columnar
    tables). Otherwise they are decoded from the files that have landed by
    now. Nothing is cached: a cache would outlive the report and hide files
    that land later from the next one.
    """
    root = spark.conf.get("spark.attestlake.tablesRoot", None)
    if root:
        return stored_tables(spark, root)
    return pipeline(spark, landing_dir).raw_tables()


# ---------------------------------------------------------------- instructions


def instructions_flat(spark: SparkSession, landing_dir: str) -> DataFrame:
    return pipeline(spark, landing_dir).flat()


def classify_instructions(spark: SparkSession, landing_dir: str) -> DataFrame:
    return pipeline(spark, landing_dir).classify()


def filter_by_accounts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Issues under one schema (``spark.attestlake.filterSchema``)."""
    schema = spark.conf.get("spark.attestlake.filterSchema", DEFAULT_FILTER_SCHEMA)
    return _filter_by_accounts(pipeline(spark, landing_dir).flat(), "createAttestation", {"schema": [schema]})


def decode_by_layout(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every candidate decoded with a layouts table (the program's own,
    built here as a table the way a caller would supply one)."""
    cands = pipeline(spark, landing_dir).candidates
    layouts = layouts_from_table(layouts_table(spark, SAS_INSTRUCTIONS))
    decoded = _decode_by_layout(cands, layouts)
    return decoded.select(
        "slot", "timestamp", "transaction_hash", "transaction_index", "instruction_address",
        "instruction_name", "named_accounts", "args", "decode_error",
    )


def decode_rejects(spark: SparkSession, landing_dir: str) -> DataFrame:
    return pipeline(spark, landing_dir).rejects()


def credentials_raw(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _tables(spark, landing_dir).credentials


def schemas_raw(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _tables(spark, landing_dir).schemas


def attestations_raw(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _tables(spark, landing_dir).attestations


def tokenization_raw(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _tables(spark, landing_dir).tokenization


def events_raw(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _tables(spark, landing_dir).events


# ---------------------------------------------------------------- accounts and events


def credential_accounts(spark: SparkSession, landing_dir: str) -> DataFrame:
    return acc.credential_accounts(read_table(spark, landing_dir, "account_snapshots"), program_id(spark))


def schema_accounts(spark: SparkSession, landing_dir: str) -> DataFrame:
    return acc.schema_accounts(read_table(spark, landing_dir, "account_snapshots"), program_id(spark))


def attestation_accounts(spark: SparkSession, landing_dir: str) -> DataFrame:
    return acc.attestation_accounts(read_table(spark, landing_dir, "account_snapshots"), program_id(spark))


def decode_event_logs(spark: SparkSession, landing_dir: str) -> DataFrame:
    return acc.decode_event_logs(read_table(spark, landing_dir, "program_logs"), program_id(spark))


# ---------------------------------------------------------------- rollups


# With stored tables named, the counts that ingest keeps are merged instead of
# counting all raw rows again.


def credentials_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    if root := spark.conf.get("spark.attestlake.tablesRoot", None):
        return stored_rollup(spark, root, "credentials_summary")
    return _credentials_summary(_tables(spark, landing_dir).credentials)


def schemas_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    if root := spark.conf.get("spark.attestlake.tablesRoot", None):
        return stored_rollup(spark, root, "schemas_summary")
    return _schemas_summary(_tables(spark, landing_dir).schemas)


def attestations_hourly_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    if root := spark.conf.get("spark.attestlake.tablesRoot", None):
        return stored_rollup(spark, root, "attestations_hourly_summary")
    return _attestations_hourly_summary(_tables(spark, landing_dir).attestations)


# ---------------------------------------------------------------- reports


def table_status(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.table_status(_tables(spark, landing_dir))


def data_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.data_summary(_tables(spark, landing_dir))


def instruction_distribution(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.instruction_distribution(_tables(spark, landing_dir))


def top_authorities(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.top_authorities(_tables(spark, landing_dir))


def complex_schemas(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.complex_schemas(_tables(spark, landing_dir))


def recent_activity(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.recent_activity(_tables(spark, landing_dir), as_of(spark))


def data_freshness(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.data_freshness(_tables(spark, landing_dir), as_of(spark))


def latest_attestations(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.latest_attestations(_tables(spark, landing_dir))


def core_instruction_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.core_instruction_counts(_tables(spark, landing_dir))


def authority_influence(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.authority_influence(_tables(spark, landing_dir))


def authority_influence_corrected(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.authority_influence(_tables(spark, landing_dir), corrected=True)


def authority_overview(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.authority_overview(_tables(spark, landing_dir))


def authority_overview_corrected(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.authority_overview(_tables(spark, landing_dir), corrected=True)


def authority_totals(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.authority_totals(_tables(spark, landing_dir))


def authority_totals_corrected(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.authority_totals(_tables(spark, landing_dir), corrected=True)


def schema_performance(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.schema_performance(_tables(spark, landing_dir))


def schema_complexity(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.schema_complexity(_tables(spark, landing_dir))


def schema_complexity_corrected(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.schema_complexity(_tables(spark, landing_dir), corrected=True)


def daily_activity(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.daily_activity(_tables(spark, landing_dir))


def closure_patterns(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.closure_patterns(_tables(spark, landing_dir))


def attestation_data_inspection(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.attestation_data_inspection(_tables(spark, landing_dir))


def content_analysis_by_schema(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.content_analysis_by_schema(_tables(spark, landing_dir))


def claim_data_patterns(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.claim_data_patterns(_tables(spark, landing_dir))


def data_size_complexity(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.data_size_complexity(_tables(spark, landing_dir))


def expiry_patterns(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.expiry_patterns(_tables(spark, landing_dir), as_of(spark))


def identity_attestations(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.identity_attestations(_tables(spark, landing_dir))


def professional_attestations(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.professional_attestations(_tables(spark, landing_dir))


def tokenized_analysis(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.tokenized_analysis(_tables(spark, landing_dir))


def tokenized_recipients(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.tokenized_recipients(_tables(spark, landing_dir))


def tokenization_impact(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.tokenization_impact(_tables(spark, landing_dir))


def tokenization_impact_corrected(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.tokenization_impact(_tables(spark, landing_dir), corrected=True)


def schema_version_adoption(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.schema_version_adoption(_tables(spark, landing_dir))


def attestation_lifetimes(spark: SparkSession, landing_dir: str) -> DataFrame:
    return R.attestation_lifetimes(_tables(spark, landing_dir))


def current_credential_signers(spark: SparkSession, landing_dir: str) -> DataFrame:
    from attestlake.operators.tables import current_credential_signers as run

    return run(pipeline(spark, landing_dir).decoded)


# ---------------------------------------------------------------- current state and audits


def schema_registry(spark: SparkSession, landing_dir: str) -> DataFrame:
    return registry.schema_registry(_tables(spark, landing_dir))


def attestation_registry(spark: SparkSession, landing_dir: str) -> DataFrame:
    return registry.attestation_registry(_tables(spark, landing_dir), as_of(spark))


def registry_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    return registry.registry_changes(_tables(spark, landing_dir))


def signer_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    return registry.signer_audit(_tables(spark, landing_dir))


def claim_field_coverage(spark: SparkSession, landing_dir: str) -> DataFrame:
    return registry.claim_field_coverage(_tables(spark, landing_dir))


def closed_attestations(spark: SparkSession, landing_dir: str) -> DataFrame:
    logs = read_table(spark, landing_dir, "program_logs")
    return registry.closed_attestations(_tables(spark, landing_dir), logs, program_id(spark))


def account_snapshot_drift(spark: SparkSession, landing_dir: str) -> DataFrame:
    reads = [read_table(spark, landing_dir, name) for name in ("account_snapshots", "account_audits")]
    return registry.account_snapshot_drift(_tables(spark, landing_dir), reads, program_id(spark))


def recovered_attestations(spark: SparkSession, landing_dir: str) -> DataFrame:
    reads = [read_table(spark, landing_dir, name) for name in ("account_snapshots", "account_audits")]
    return registry.recovered_attestations(_tables(spark, landing_dir), *reads, program_id(spark))


def claim_types(spark: SparkSession, landing_dir: str) -> DataFrame:
    return registry.claim_types(_tables(spark, landing_dir))


# ---------------------------------------------------------------- activity over time and relations


def active_attestations(spark: SparkSession, landing_dir: str) -> DataFrame:
    return activity.active_attestations(_tables(spark, landing_dir))


def issuing_bursts(spark: SparkSession, landing_dir: str) -> DataFrame:
    return activity.issuing_bursts(_tables(spark, landing_dir))


def feed_gaps(spark: SparkSession, landing_dir: str) -> DataFrame:
    return activity.feed_gaps(read_blocks(spark, landing_dir, *slot_range(spark)).blocks)


def recipients_by_period(spark: SparkSession, landing_dir: str) -> DataFrame:
    """From the hourly summaries that ingest keeps, if stored tables are named."""
    if root := spark.conf.get("spark.attestlake.tablesRoot", None):
        return activity.recipients_by_period(stored_recipients(spark, root))
    return activity.recipients_by_period(activity.recipient_summaries(_tables(spark, landing_dir).attestations))


def activity_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    return activity.activity_changes(attestations_hourly_summary(spark, landing_dir))


def authority_rank(spark: SparkSession, landing_dir: str) -> DataFrame:
    return network.authority_rank(_tables(spark, landing_dir))


def issuer_groups(spark: SparkSession, landing_dir: str) -> DataFrame:
    return network.issuer_groups(pipeline(spark, landing_dir).flat())


def similar_schemas(spark: SparkSession, landing_dir: str) -> DataFrame:
    return network.similar_schemas(_tables(spark, landing_dir))


# ---------------------------------------------------------------- ingest


def ingest_nested_blocks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Add block records in the feed's own nested form, landed as
    ``nested_blocks.parquet``, to the output root; returns the row count of
    every output."""
    nested = read_nested_blocks(spark, table_path(landing_dir, "nested_blocks"), "parquet")
    feed = flatten_blocks(nested).slot_range(*slot_range(spark))
    return _ingest_blocks(feed, program_id(spark), output_root(spark))


def ingest_blocks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Add the landed feed to the output root; returns the row count of every
    output."""
    feed = read_blocks(spark, landing_dir, *slot_range(spark))
    return _ingest_blocks(feed, program_id(spark), output_root(spark))


def ingest_blocks_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bounded streaming ingest of the landed feed into a fresh output root
    (checkpoint beside it); returns the row count of every output."""
    from attestlake.streaming.ingest import ingest_stream

    root = output_root(spark)
    first, last = slot_range(spark)
    return ingest_stream(
        spark, landing_dir, root, os.path.join(root, "_checkpoint"), program_id(spark), from_slot=first, to_slot=last
    )


def expiry_alerts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bounded streaming run over the landed feed into a fresh output root;
    returns the alerts that hold at the reference time."""
    from attestlake.streaming.alerts import add_alerts, current_alerts, set_clock
    from attestlake.streaming.ingest import ingest_stream

    root = output_root(spark)
    first, last = slot_range(spark)
    ingest_stream(
        spark, landing_dir, root, os.path.join(root, "_checkpoint"), program_id(spark), from_slot=first, to_slot=last
    )
    set_clock(spark, root, as_of(spark))
    add_alerts(spark, root)
    return current_alerts(spark, root, as_of(spark))


# ---------------------------------------------------------------- suites


def health_suite(spark: SparkSession, landing_dir: str) -> DataFrame:
    return suites.health_suite(_suite_input(spark, landing_dir), as_of(spark))


def ecosystem_suite(spark: SparkSession, landing_dir: str) -> DataFrame:
    return suites.ecosystem_suite(_suite_input(spark, landing_dir))


def content_suite(spark: SparkSession, landing_dir: str) -> DataFrame:
    return suites.content_suite(_suite_input(spark, landing_dir), as_of(spark))
