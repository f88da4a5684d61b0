"""Reports on small made-up raw tables that sit on every boundary.

All rows here are invented for the test: addresses are short labels, times
are chosen around the report thresholds.
"""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from landing import AS_OF
from test_reports import REPORTS, _key, _naive_utc, _rows_equal, _utf8_prefix

from attestlake.operators.tables import TABLE_NAMES, RawTables
from attestlake.plans import reports as R
from attestlake.plans.ingest import output_schemas
from attestlake.plans.report_sql import REPORT_SQL

NOW = dt.datetime.fromisoformat(AS_OF)


def _defaults(schema):
    out = {}
    for f in schema.fields:
        t = f.dataType.simpleString()
        if t == "string":
            out[f.name] = ""
        elif t.startswith("array"):
            out[f.name] = []
        elif t in ("int", "bigint"):
            out[f.name] = 0
        elif t.startswith("decimal"):
            out[f.name] = 0
        else:
            out[f.name] = None
    return out


def _table(spark, name, rows):
    schema = output_schemas(spark)[name]
    base = _defaults(schema)
    full = []
    for r in rows:
        row = dict(base)
        row.update(r)
        full.append(tuple(row[f.name] for f in schema.fields))
    from decimal import Decimal

    full = [tuple(Decimal(v) if schema.fields[i].dataType.simpleString().startswith("decimal") else v
                  for i, v in enumerate(row)) for row in full]
    return spark.createDataFrame(full, schema)


def _ts(seconds_before_now: int) -> dt.datetime:
    return NOW - dt.timedelta(seconds=seconds_before_now)


def _edge_tables(spark, empty_events: bool = True) -> RawTables:
    day = dt.datetime(2025, 9, 1, 23, 59, 59)
    creds = [
        # Eleven authorities with one credential each: a tie across the limit of ten.
        {"slot": i, "timestamp": _ts(61), "instruction_type": "createCredential", "authority": f"auth{i:02d}",
         "credential_pda": f"cred{i}", "name": "Test" if i % 2 else "test "}
        for i in range(11)
    ] + [{"slot": 99, "timestamp": _ts(61), "instruction_type": "createCredential", "authority": "solo",
          "credential_pda": "credsolo", "name": "Solo"}]
    schemas = [
        {"slot": 5, "timestamp": _ts(300), "instruction_type": "createSchema", "schema_pda": "S1",
         "credential_pda": "cred1", "authority": "auth01", "name": "Identity", "layout_buffer": "0c0c",
         "field_names": ["name", "birth_date"]},
        # The same definition delivered twice.
        {"slot": 5, "timestamp": _ts(300), "instruction_type": "createSchema", "schema_pda": "S1",
         "credential_pda": "cred1", "authority": "auth01", "name": "Identity", "layout_buffer": "0c0c",
         "field_names": ["name", "birth_date"]},
        # Defined but never used; no fields.
        {"slot": 6, "timestamp": _ts(300), "instruction_type": "createSchema", "schema_pda": "S2",
         "credential_pda": "cred2", "authority": "auth02", "name": "Empty", "field_names": []},
        {"slot": 7, "timestamp": _ts(300), "instruction_type": "createSchema", "schema_pda": "S3",
         "credential_pda": "cred3", "authority": "auth03", "name": "Employment", "layout_buffer": "0c",
         "field_names": ["company", "provider"]},
        {"slot": 8, "timestamp": _ts(300), "instruction_type": "changeSchemaVersion", "schema_pda": "S9",
         "new_schema_pda": "S9", "existing_schema_pda": "S3", "credential_pda": "cred3", "layout_buffer": "0c",
         "field_names": ["job"]},
    ]
    claims = ["a" * 99, "a" * 100, "a" * 499, "a" * 500, "a" * 999, "a" * 1000, "a" * 199 + "é", "{\"name\":1}",
              "1234", " {", "[1]", ""]
    atts = []
    for i, c in enumerate(claims):
        atts.append({
            "slot": 100 + i, "timestamp": _ts(60) if i == 0 else day + dt.timedelta(seconds=2 * i),
            "instruction_type": "createTokenizedAttestation" if i % 3 == 0 else "createAttestation",
            "attestation_pda": f"att{i}", "schema_pda": "S1" if i < 8 else "S3", "authority": f"auth0{i % 3}",
            "credential_pda": "cred1", "claim_data": c,
            "expiry": [0, int(NOW.replace(tzinfo=dt.timezone.utc).timestamp()), 2**63 - 1, -1][i % 4],
            "is_tokenized": 1 if i % 3 == 0 else 0, "token_name": "T" if i % 3 == 0 else "",
            "recipient": f"r{i % 2}" if i % 3 == 0 else "", "attestation_mint": f"m{i}" if i % 3 == 0 else "",
            "mint_account_space": 200 + i,
        })
    atts.append({"slot": 200, "timestamp": _ts(5), "instruction_type": "createAttestation",
                 "attestation_pda": "att_v2", "schema_pda": "S9", "authority": "auth03", "claim_data": "{}"})
    # Sixteen closes on one day, one of them tokenized: a rate of 6.25 %.
    close_day = dt.datetime(2025, 9, 2, 12, 0, 0)
    for i in range(16):
        atts.append({"slot": 300 + i, "timestamp": close_day, "attestation_pda": f"att{i % 5}",
                     "instruction_type": "closeTokenizedAttestation" if i == 0 else "closeAttestation",
                     "is_tokenized": 1 if i == 0 else 0, "authority": "auth01", "credential_pda": "cred1"})
    tokenization = [
        {"slot": 9, "timestamp": _ts(301), "instruction_type": "tokenizeSchema", "schema_pda": "S1",
         "max_size": 2**64 - 1},
        {"slot": 10, "timestamp": _ts(301), "instruction_type": "tokenizeSchema", "schema_pda": "S2",
         "max_size": 0},
    ]
    events = [] if empty_events else [{"slot": 1, "timestamp": _ts(0), "instruction_type": "emitEvent"}]
    return RawTables.of(
        _table(spark, "credentials_raw", creds),
        _table(spark, "schemas_raw", schemas),
        _table(spark, "attestations_raw", atts),
        _table(spark, "tokenization_raw", tokenization),
        _table(spark, "events_raw", events),
    )


@pytest.fixture(scope="module", params=[True, False], ids=["events-empty", "events-present"])
def edge_env(spark, request):
    tables = _edge_tables(spark, empty_events=request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.create_function("utf8_prefix", _utf8_prefix, ["VARCHAR", "BIGINT"], "VARCHAR")
    for name, df in tables.by_name().items():
        con.register(name, _naive_utc(df.toArrow()))
    return tables, con


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_edge_report_matches_sql(edge_env, name):
    tables, con = edge_env
    sql = REPORT_SQL[name]
    got = [tuple(r) for r in REPORTS[name](tables).collect()]
    want = con.execute(sql, {"as_of": NOW} if "$as_of" in sql else None).fetchall()
    if "ORDER BY" not in sql.split("FROM")[-1] and "LIMIT" not in sql:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert _rows_equal(got, want), f"{name}\n got={got}\nwant={want}"


def test_edge_values(spark):
    t = _edge_tables(spark)
    rate = R.closure_patterns(t).where("attestations_closed = 16").first().tokenized_closure_rate
    assert rate == 6.2
    fresh = {r.table_name: (r.seconds_behind, r.status) for r in R.data_freshness(t, AS_OF).collect()}
    assert fresh["Credentials"] == (61, "🟡 Slightly Behind")
    assert fresh["Schemas"] == (300, "🟡 Slightly Behind")
    assert fresh["Tokenization"] == (301, "🔴 Stale")
    assert fresh["Events"][1] == "🔴 Stale"
    sizes = {r.data_size_category: r.attestation_count for r in R.data_size_complexity(t).collect()}
    assert sizes["Small (< 100 chars)"] >= 1 and sizes["Very Large (1000+ chars)"] == 1
    unused = R.schema_complexity(t).where("schema_name = 'Empty'").first()
    assert unused.total_attestations == 1 and unused.attestations_per_field is None
    assert R.schema_complexity(t, corrected=True).where("schema_name = 'Empty'").first().total_attestations == 0
    impact = {r.schema_pda: r for r in R.tokenization_impact(t).collect()}
    assert impact["S2"].tokenized_attestations_created == 1 and impact["S2"].days_of_activity < 0
    assert int(impact["S1"].token_max_size) == 2**64 - 1
    assert R.top_authorities(t).count() == 10
    assert R.data_summary(_empty(spark)).first().earliest_data == dt.datetime(1970, 1, 1)


def _empty(spark) -> RawTables:
    return RawTables.of(*(_table(spark, name, []) for name in TABLE_NAMES))
