"""Files that land between two runs, long or deep claims, and attestations closed more than once."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from attestlake.functions.claims import _is_nested_json, is_strict_json
from attestlake.operators.tables import RawTables
from attestlake.plans import jobs, reports
from brute_force import claim_text
from landing import data_dir


def test_reports_and_ingest_see_files_that_landed_since(spark, scratch):
    middle = 4 * 10**8
    full = {t: spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{t}.parquet")) for t in ("blocks", "block_transactions", "block_instructions")}
    middle = full["blocks"].approxQuantile("block_number", [0.5], 0)[0]

    def land(condition):
        for name, table in full.items():
            table.where(condition).write.mode("append").parquet(os.path.join(scratch, f"{name}.parquet"))

    land(F.col("block_number") <= middle)
    before = jobs.data_summary(spark, scratch).first()[0]
    land(F.col("block_number") > middle)
    after = jobs.data_summary(spark, scratch).first()[0]
    assert before < after == jobs.data_summary(spark, data_dir("sf0.001")).first()[0]
    written = {r[0]: r[1] for r in jobs.ingest_blocks(spark, scratch).select("table_name", "rows").collect()}
    assert written["attestations_raw"] == jobs.attestations_raw(spark, data_dir("sf0.001")).count()


def test_claims_of_any_length_and_depth():
    deep = "[" * 20_000 + "]" * 20_000
    for text, valid in (("1" * 5000, True), (deep, True), (deep[:-1], False), ("[" * 100_000 + '{"a": [1, "b"]}' + "]" * 100_000, True)):
        assert is_strict_json(text) is valid
    assert claim_text(deep.encode()) == deep
    assert claim_text(deep[1:].encode()) == deep[1:].encode().hex()


def test_both_json_tests_agree():
    texts = ["", " ", "1", "01", "-0.5e+3", '"a\\u00e9"', '"\n"', "[]", "[1,]", "[,1]", "{}", '{"a":1,"a":[{}]}', '{"a"}', "{1:2}", "[1 2]", "1 2", "]", "}", ":", ",", "NaN", "[true,null] ", '{"a":1,}', "[}", '"a']
    for text in texts:
        try:
            json.loads(text, parse_constant=lambda _: 1 / 0)
            valid = True
        except (ValueError, ZeroDivisionError):
            valid = False
        assert _is_nested_json(text) is is_strict_json(text) is valid, text


def test_the_first_close_after_the_issue_ends_an_attestation(spark):
    day = 86400
    rows = [("createAttestation", "a", 2), ("closeAttestation", "a", 1), ("closeAttestation", "a", 5), ("createAttestation", "a", 7), ("closeAttestation", "a", 9), ("closeAttestation", "b", 3), ("createAttestation", "b", 4)]
    table = spark.createDataFrame(rows, "instruction_type string, attestation_pda string, day int").select(
        "instruction_type", "attestation_pda", F.lit("s").alias("schema_pda"), F.timestamp_seconds(F.col("day") * day).alias("timestamp")
    )
    row = reports.attestation_lifetimes(RawTables.of(table, table, table, table, table)).first()
    assert (row.attestations, row.closed, row.still_open, row.avg_lifetime_days) == (2, 1, 1, 3.0)
