"""Account and event decoders against their SQL form run by DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest
from landing import PROGRAM, data_dir

from attestlake.operators.accounts_sql import statements
from attestlake.plans import jobs


def _value(v):
    if isinstance(v, list):
        return tuple(_value(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def _norm(rows):
    return sorted((tuple(_value(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["decode_event_logs", "credential_accounts", "schema_accounts", "attestation_accounts"])
def test_decoder_matches_sql(spark, sample, name):
    folder = data_dir(sample)
    con = duckdb.connect()
    for table in ("program_logs", "account_snapshots"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(folder, table)}.parquet')")
    sql = statements(PROGRAM)[name]
    want = con.execute(sql).fetchall()
    got = getattr(jobs, name)(spark, folder).collect()
    assert [d[0] for d in con.execute(sql).description] == getattr(jobs, name)(spark, folder).columns
    assert _norm(got) == _norm(want)


@pytest.mark.parametrize("sample", ["odd"])
def test_instruction_jobs_match_sql(spark, sample):
    from attestlake.operators.instructions_sql import statements as instruction_statements

    folder = data_dir(sample)
    con = duckdb.connect()
    for table in ("blocks", "block_transactions", "block_instructions"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(folder, table)}.parquet')")
    from landing import AS_OF

    for name, sql in instruction_statements(PROGRAM, jobs.DEFAULT_FILTER_SCHEMA, AS_OF.replace("T", " ")).items():
        result = con.execute(sql)
        columns = [d[0] for d in result.description]
        want = result.fetchall()
        df = getattr(jobs, name)(spark, folder)
        assert columns == df.columns, name
        assert _norm(df.collect()) == _norm(want), name
