"""Report suites: several reports over one decode of the current tables.

A suite decodes the feed once, stores the decoded rows in the session's
checkpoint directory, so that a lost executor does not force a re-decode, then
runs its reports in order. The result is one DataFrame with a
row per report row: ``report_order``, ``report`` and ``row`` (the report
row as JSON), so a scheduler can run a whole suite as one job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attestlake.operators.tables import RawTables
from attestlake.plans import reports as R
from attestlake.plans.pipeline import SasPipeline
from attestlake.sources.scratch import materialise


def shared_tables(p: SasPipeline | RawTables) -> RawTables:
    """The five raw tables: stored ones as they are, else over one materialised decode. The attestation
    table, whose claim text comes from a Python UDF, is materialised too;
    the others are plain projections of the decoded rows."""
    if isinstance(p, RawTables):
        return p
    t = RawTables.from_decoded(materialise(p.decoded))
    attestations = materialise(t.attestations)
    return RawTables.of(t.credentials, t.schemas, attestations, t.tokenization, t.events)


def run_suite(tables: RawTables, reports: list[tuple[str, Callable[[RawTables], DataFrame]]]) -> DataFrame:
    out = None
    for i, (name, report) in enumerate(reports):
        df = report(tables)
        rows = df.select(
            F.lit(i).alias("report_order"),
            F.lit(name).alias("report"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("row"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def health_suite(p: SasPipeline, as_of) -> DataFrame:
    """table_status, data_summary, instruction_distribution, top_authorities,
    complex_schemas, recent_activity, data_freshness, authority_overview."""
    t = shared_tables(p)
    return run_suite(
        t,
        [
            ("table_status", R.table_status),
            ("data_summary", R.data_summary),
            ("instruction_distribution", R.instruction_distribution),
            ("top_authorities", R.top_authorities),
            ("complex_schemas", R.complex_schemas),
            ("recent_activity", lambda x: R.recent_activity(x, as_of)),
            ("data_freshness", lambda x: R.data_freshness(x, as_of)),
            ("authority_overview", R.authority_overview),
        ],
    )


def ecosystem_suite(p: SasPipeline) -> DataFrame:
    """authority_influence, schema_performance, schema_complexity,
    daily_activity, closure_patterns, tokenized_analysis,
    tokenization_impact."""
    t = shared_tables(p)
    return run_suite(
        t,
        [
            ("authority_influence", R.authority_influence),
            ("schema_performance", R.schema_performance),
            ("schema_complexity", R.schema_complexity),
            ("daily_activity", R.daily_activity),
            ("closure_patterns", R.closure_patterns),
            ("tokenized_analysis", R.tokenized_analysis),
            ("tokenization_impact", R.tokenization_impact),
        ],
    )


def content_suite(p: SasPipeline, as_of) -> DataFrame:
    """attestation_data_inspection, content_analysis_by_schema,
    claim_data_patterns, data_size_complexity, expiry_patterns,
    identity_attestations, professional_attestations, tokenized_recipients."""
    t = shared_tables(p)
    return run_suite(
        t,
        [
            ("attestation_data_inspection", R.attestation_data_inspection),
            ("content_analysis_by_schema", R.content_analysis_by_schema),
            ("claim_data_patterns", R.claim_data_patterns),
            ("data_size_complexity", R.data_size_complexity),
            ("expiry_patterns", lambda x: R.expiry_patterns(x, as_of)),
            ("identity_attestations", R.identity_attestations),
            ("professional_attestations", R.professional_attestations),
            ("tokenized_recipients", R.tokenized_recipients),
        ],
    )
