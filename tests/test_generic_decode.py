"""decode_by_layout on a made-up program, and the report suites."""

from __future__ import annotations

import json

import pyarrow as pa
from landing import AS_OF, PROGRAM, data_dir
from pyspark.sql import functions as F

from attestlake.functions.base58 import b58encode
from attestlake.layouts import InstructionLayout
from attestlake.operators import decode
from attestlake.operators.decode import decode_by_layout
from attestlake.plans import reports as R
from attestlake.plans import suites
from attestlake.plans.pipeline import SasPipeline
from attestlake.sources.landed import read_blocks

# A made-up program: a 2-byte and an 8-byte discriminator, shared field names.
LAYOUTS = [
    InstructionLayout("deposit", bytes.fromhex("0102"), ("owner", "vault"), (("amount", "u64"), ("memo", "string"))),
    InstructionLayout(
        "rename", bytes.fromhex("aabbccddeeff0011"), ("owner",), (("memo", "string"), ("tags", "vec<string>"))
    ),
]


def test_decode_by_layout_generic(spark):
    rows = [
        # deposit 5 with memo "hi"
        (bytes.fromhex("0102" "0500000000000000" "02000000" "6869"), ["A", "B"]),
        # rename with two tags, one account only
        (bytes.fromhex("aabbccddeeff0011" "01000000" "78" "02000000" "01000000" "61" "00000000"), ["A"]),
        # deposit cut short inside the memo
        (bytes.fromhex("0102" "0500000000000000" "09000000" "68"), []),
        # unknown discriminator, and no payload at all
        (bytes.fromhex("0103"), ["A"]),
        (None, ["A"]),
    ]
    df = spark.createDataFrame(rows, "payload binary, accounts array<string>")
    out = decode_by_layout(df, LAYOUTS).collect()
    assert [r.instruction_name for r in out] == ["deposit", "rename", "deposit", None, None]
    assert out[0].args.amount == 5 and out[0].args.memo == "hi" and out[0].decode_error is None
    assert out[0].named_accounts == {"owner": "A", "vault": "B"}
    assert out[1].args.tags == ["a", ""] and out[1].args.memo == "x" and out[1].args.amount is None
    assert out[1].named_accounts == {"owner": "A"}
    assert out[2].decode_error is not None and out[2].named_accounts == {"owner": "", "vault": ""}
    assert out[3].decode_error is None and out[4].args.memo is None


def test_base58_payload_column_round_trip(spark):
    raw = [bytes([0, 0, 1, 2, 255]), b"", bytes(32)]
    df = spark.createDataFrame([(b58encode(r),) for r in raw], "d string")
    from attestlake.functions.base58 import base58_decode

    assert [r.b for r in df.select(base58_decode(F.col("d")).alias("b")).collect()] == raw


def test_suite_rows_equal_reports(spark):
    p = SasPipeline(read_blocks(spark, data_dir("sf0.001")), PROGRAM)
    out = suites.content_suite(p, AS_OF)
    tables = p.raw_tables()
    got = sorted(json.dumps(json.loads(r.row)) for r in out.where("report = 'data_size_complexity'").collect())
    report = R.data_size_complexity(tables)
    want = sorted(json.dumps(r.asDict()) for r in report.collect())
    assert got == want
    assert {r.report for r in out.select("report").distinct().collect()} == {
        "attestation_data_inspection", "content_analysis_by_schema", "claim_data_patterns", "data_size_complexity",
        "expiry_patterns", "identity_attestations", "professional_attestations", "tokenized_recipients",
    }


def test_decode_instruction_matches_raw_tables(spark):
    from attestlake.layouts import SAS_BY_NAME
    from attestlake.operators.decode import decode_instruction

    p = SasPipeline(read_blocks(spark, data_dir("odd")), PROGRAM)
    flat = p.flat()
    got = decode_instruction(flat, SAS_BY_NAME["createSchema"]).where("decode_error IS NULL")
    want = p.raw_tables().schemas.where("instruction_type = 'createSchema'")
    got_rows = sorted((r.slot, r.schema, r.credential, r.authority, r.name, r.description, tuple(r.field_names))
                      for r in got.collect())
    want_rows = sorted((r.slot, r.schema_pda, r.credential_pda, r.authority, r.name, r.description,
                        tuple(r.field_names)) for r in want.collect())
    assert got_rows == want_rows
    closes = decode_instruction(flat, SAS_BY_NAME["closeTokenizedAttestation"])
    assert "attestation_mint" in closes.columns and closes.where("decode_error IS NOT NULL").count() == 0


def test_layouts_table_round_trip(spark):
    from attestlake.layouts import SAS_INSTRUCTIONS, layouts_from_table, layouts_table

    assert layouts_from_table(layouts_table(spark, LAYOUTS)) == tuple(LAYOUTS)
    assert layouts_from_table(layouts_table(spark)) == SAS_INSTRUCTIONS


def test_filter_by_accounts_rules(spark):
    import pytest

    from attestlake.operators.instructions import FLAT_COLUMNS, filter_by_accounts

    # Made-up instructions: accounts are short labels.
    rows = [
        (1, "createAttestation", ["p", "auth", "cred", "S1", "att1"]),
        (2, "createAttestation", ["p", "auth2", "cred", "S1", "att2"]),
        (3, "createAttestation", ["p", "auth"]),
        (4, "createSchema", ["p", "auth", "cred", "S1"]),
        (5, "createAttestation", ["p", "auth", "cred", "s1", "att5"]),
    ]
    df = spark.createDataFrame(rows, "slot long, instruction_type string, accounts array<string>")
    for c in FLAT_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None))

    def slots(mapping):
        return sorted(r.slot for r in filter_by_accounts(df, "createAttestation", mapping).collect())

    assert slots({"schema": ["S1"]}) == [1, 2]
    assert slots({"schema": ["S1"], "authority": ["auth"]}) == [1]
    assert slots({"schema": []}) == []
    assert slots({}) == [1, 2, 3, 5]
    with pytest.raises(KeyError):
        slots({"mint": ["x"]})
    with pytest.raises(ValueError):
        filter_by_accounts(df, "createTokenizedAttestation", {"recipient": ["r"]})


def test_large_payloads_are_decoded_in_parts(monkeypatch):
    rows, build = [], decode.columns_to_struct

    def counted(fields, columns, extra):
        rows.append(len(columns["text"]))
        return build(fields, columns, extra)

    monkeypatch.setattr(decode, "columns_to_struct", counted)
    layout = InstructionLayout(name="say", discriminator=b"\x07", args=(("text", "string"),), accounts=())
    payloads = pa.array([b"\x07" + (1000).to_bytes(4, "little") + b"x" * 1000] * 2000)
    found = decode.payload_decoder([layout]).func(payloads)
    assert found.field("args").field("text").to_pylist() == ["x" * 1000] * 2000
    assert sum(rows) == 2000 and max(rows) < 300
