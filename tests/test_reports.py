"""Each report against its literal SQL statement run by DuckDB on the same
raw tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pyarrow as pa
import pytest
from landing import AS_OF, PROGRAM, data_dir

from attestlake.operators.tables import TABLE_NAMES
from attestlake.plans import reports as R
from attestlake.plans.pipeline import SasPipeline
from attestlake.plans.report_sql import REPORT_SQL
from attestlake.sources.landed import read_blocks

REPORTS = {
    "table_status": R.table_status,
    "data_summary": R.data_summary,
    "instruction_distribution": R.instruction_distribution,
    "top_authorities": R.top_authorities,
    "complex_schemas": R.complex_schemas,
    "recent_activity": lambda t: R.recent_activity(t, AS_OF),
    "data_freshness": lambda t: R.data_freshness(t, AS_OF),
    "latest_attestations": R.latest_attestations,
    "core_instruction_counts": R.core_instruction_counts,
    "authority_influence": R.authority_influence,
    "authority_influence_corrected": lambda t: R.authority_influence(t, corrected=True),
    "authority_overview": R.authority_overview,
    "authority_overview_corrected": lambda t: R.authority_overview(t, corrected=True),
    "authority_totals": R.authority_totals,
    "authority_totals_corrected": lambda t: R.authority_totals(t, corrected=True),
    "schema_performance": R.schema_performance,
    "schema_complexity": R.schema_complexity,
    "schema_complexity_corrected": lambda t: R.schema_complexity(t, corrected=True),
    "daily_activity": R.daily_activity,
    "closure_patterns": R.closure_patterns,
    "attestation_data_inspection": R.attestation_data_inspection,
    "content_analysis_by_schema": R.content_analysis_by_schema,
    "claim_data_patterns": R.claim_data_patterns,
    "data_size_complexity": R.data_size_complexity,
    "expiry_patterns": lambda t: R.expiry_patterns(t, AS_OF),
    "identity_attestations": R.identity_attestations,
    "professional_attestations": R.professional_attestations,
    "tokenized_analysis": R.tokenized_analysis,
    "tokenized_recipients": R.tokenized_recipients,
    "tokenization_impact": R.tokenization_impact,
    "tokenization_impact_corrected": lambda t: R.tokenization_impact(t, corrected=True),
    "schema_version_adoption": R.schema_version_adoption,
    "attestation_lifetimes": R.attestation_lifetimes,
}


def _utf8_prefix(text: str, n: int) -> str:
    return text.encode("utf-8")[:n].decode("utf-8", "replace")


def _naive_utc(table: pa.Table) -> pa.Table:
    fields = []
    for f in table.schema:
        if pa.types.is_timestamp(f.type) and f.type.tz is not None:
            fields.append(pa.field(f.name, pa.timestamp("us")))
        else:
            fields.append(f)
    return table.cast(pa.schema(fields))


class Env:
    def __init__(self, spark, sample):
        pipeline = SasPipeline(read_blocks(spark, data_dir(sample)), PROGRAM)
        self.tables = pipeline.raw_tables().map(lambda df: df.cache())
        self.con = duckdb.connect()
        self.con.execute("SET TimeZone='UTC'")
        self.con.create_function("utf8_prefix", _utf8_prefix, ["VARCHAR", "BIGINT"], "VARCHAR")
        for name, df in self.tables.by_name().items():
            self.con.register(name, _naive_utc(df.toArrow()))

    def sql(self, query: str):
        params = {"as_of": dt.datetime.fromisoformat(AS_OF)} if "$as_of" in query else None
        return self.con.execute(query, params).fetchall() if params else self.con.execute(query).fetchall()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def env(spark, request):
    return Env(spark, request.param)


def _norm(v):
    if isinstance(v, Decimal):
        return int(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _rows_equal(got, want) -> bool:
    return len(got) == len(want) and all(
        len(g) == len(w) and all(_same(_norm(x), _norm(y)) for x, y in zip(g, w)) for g, w in zip(got, want)
    )


def _key(row):
    return tuple((x is None, str(_norm(x))) for x in row)


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(env, name):
    df = REPORTS[name](env.tables)
    got = [tuple(r) for r in df.collect()]
    sql = REPORT_SQL[name]
    want = env.sql(sql)
    if "ORDER BY" not in sql.split("FROM")[-1] and "LIMIT" not in sql:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert list(df.columns) == [d[0] for d in env.con.execute(sql, {"as_of": dt.datetime.fromisoformat(AS_OF)} if "$as_of" in sql else None).description]
    assert _rows_equal(got, want), f"{name}\n got={got[:5]}\nwant={want[:5]}"


def test_reports_cover_every_table(env):
    assert set(env.tables.by_name()) == set(TABLE_NAMES)
