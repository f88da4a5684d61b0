"""Byte-level helpers: base58, Borsh layouts, claim text, rounding, time."""

from __future__ import annotations

import math
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from attestlake.functions.base58 import b58decode, b58decode_many, b58encode, base58_decode, in_parts
from attestlake.functions.borsh import ShortPayload, read_layout
from attestlake.functions.claims import data_format, is_strict_json, normalize_claim, utf8_prefix
from attestlake.functions.time import exact_quotient, utc_date
from attestlake.layouts import SAS_BY_NAME, SAS_INSTRUCTIONS
from attestlake.plans.reports import round_half_even

Z = bytes(32)

# Instruction payloads written by hand from the layouts, with their base58 form.
VECTORS = [
    ("00" "03000000" "4b5943" "01000000" + Z.hex(),
     "1DpR9uRAxCzqBREzgkmzuc1XC9A88eJZ1WYAjQCP4RyagojNkaKSkce75EX",
     "createCredential", {"name": "KYC", "signers": ["1" * 32]}),
    ("01" "02000000" "6964" "01000000" "64" "02000000" "0c00" "02000000" "04000000" "6e616d65" "03000000" "616765",
     "2xdGJBVu3Mdb3mBgeWzAgtoBzSp5sLYgQMj8tEnn3JQGFYiKVn",
     "createSchema", {"name": "id", "description": "d", "layout": bytes.fromhex("0c00"), "field_names": ["name", "age"]}),
    ("0201", "9r", "changeSchemaStatus", {"is_paused": True}),
    ("0300000000", "LdbVRq", "changeAuthorizedSigners", {"signers": []}),
    ("0402000000c3a9", "9ovFGTuZS", "changeSchemaDescription", {"description": "é"}),
    ("05" "01000000" "0c" "01000000" "03000000" "6a6f62", "3jBdm4vAxbRnt1vncB2WNFj",
     "changeSchemaVersion", {"layout": b"\x0c", "field_names": ["job"]}),
    ("06" + Z.hex() + "08000000" "7b226964223a317d" "00f1536500000000",
     "7MhSYekHsAYsj8KtRBsk3spnXeawtDqw9X4GBGv82JKg8YzLqScasKdhodboRWaL376yueVu",
     "createAttestation", {"nonce": "1" * 32, "data": b'{"id":1}', "expiry": 1700000000}),
    ("07", "8", "closeAttestation", {}),
    ("09ffffffffffffffff", "8PCCzdVFhdu8", "tokenizeSchema", {"max_size": 18446744073709551615}),
    ("0a" + Z.hex() + "02000000ff00" "ffffffffffffffff" "0100000054" "0100000075" "0100000053" "0102",
     "Cba91kWgwzaDbGfft2eKL2csiDD7zYmGrffh2o5fzGHa5R9X8o2DUg88i4iroAJ8VVfB6JgATUksdtMhVuXP4fj",
     "createTokenizedAttestation",
     {"nonce": "1" * 32, "data": b"\xff\x00", "expiry": -1, "name": "T", "uri": "u", "symbol": "S",
      "mint_account_space": 513}),
    ("0b", "C", "closeTokenizedAttestation", {}),
    ("e40102", "2Kasj", "emitEvent", {}),
]


@pytest.mark.parametrize("payload_hex,text,name,fields", VECTORS)
def test_payload_vectors(payload_hex, text, name, fields):
    payload = bytes.fromhex(payload_hex)
    assert b58encode(payload) == text
    assert b58decode(text) == payload
    layout = SAS_BY_NAME[name]
    assert payload[:1] == layout.discriminator
    got = read_layout(payload, layout.args, 1)
    assert {k: (int(v) if k == "max_size" else v) for k, v in got.items()} == fields


def test_truncated_payload_is_short():
    with pytest.raises(ShortPayload):
        read_layout(bytes.fromhex("0405000000" "61"), SAS_BY_NAME["changeSchemaDescription"].args, 1)


def test_base58_round_trip_random():
    rng = random.Random(7)
    for _ in range(300):
        raw = bytes(rng.randrange(256) if rng.random() > 0.2 else 0 for _ in range(rng.randrange(0, 80)))
        assert b58decode(b58encode(raw)) == raw
    assert b58decode("") == b""
    assert b58decode("0OIl") is None
    assert b58decode("111") == b"\x00\x00\x00"


@pytest.mark.parametrize(
    "raw,stored",
    [
        (b'{"a":1}', '{"a":1}'),
        (b'{"a":1,"a":2}', '{"a":1,"a":2}'),
        (b"1234", "1234"),
        (b"[1]", "[1]"),
        (b"null", "null"),
        (b' {"a":1}', ' {"a":1}'),
        (b"123\n", "123\n"),
        (b"NaN", b"NaN".hex()),
        (b"hello", b"hello".hex()),
        (b'{"a":1} x', b'{"a":1} x'.hex()),
        (b"", ""),
        (b'"\xff"', '"�"'),
    ],
)
def test_claim_normalisation(raw, stored):
    assert normalize_claim(raw) == stored


def test_claim_labels_and_prefix(spark):
    # Made-up claims covering each label and a multi-byte character cut at the limit.
    rows = [("{x",), ("1234",), ("123",), (" {",), ("[1]",), ("",), ("abcd\n",), ("a" * 199 + "é",)]
    df = spark.createDataFrame(rows, "c string").select(
        data_format("c").alias("f"), utf8_prefix("c", 200).alias("p")
    )
    got = df.collect()
    assert [r.f for r in got] == ["JSON", "HEX", "TEXT", "TEXT", "TEXT", "TEXT", "TEXT", "TEXT"]
    assert got[-1].p == "a" * 199 + "�"


def test_half_even_rounding_and_exact_days(spark):
    df = spark.createDataFrame([(1, 16, 2**63 - 1, 1700000000)], "t long, n long, e long, ts long")
    row = df.select(
        round_half_even(F.col("t") * 100.0 / F.col("n"), 1).alias("rate"),
        exact_quotient(F.col("e") - F.col("ts"), F.lit(86400)).alias("days"),
    ).first()
    assert row.rate == 6.2
    assert math.isclose(row.days, (2**63 - 1 - 1700000000) / 86400, rel_tol=1e-15)


def test_base58_udf_and_utc_date(spark):
    df = spark.createDataFrame([("9r", 86399), ("bad0", 86400)], "d string, s long")
    got = df.select(base58_decode("d").alias("b"), utc_date(F.timestamp_seconds("s")).alias("day")).collect()
    assert got[0].b == b"\x02\x01" and got[1].b is None
    assert str(got[0].day) == "1970-01-01" and str(got[1].day) == "1970-01-02"



@settings(max_examples=300, deadline=None)
@given(st.sampled_from(SAS_INSTRUCTIONS), st.binary(max_size=120))
def test_random_payloads_decode_or_are_short(layout, tail):
    """Any bytes after a discriminator either decode or are reported short."""
    try:
        read_layout(layout.discriminator + tail, layout.args, len(layout.discriminator))
    except ShortPayload:
        pass


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.none(), st.binary(max_size=60)), max_size=20))
def test_batch_base58_decoding_round_trips(values):
    texts = [None if v is None else b58encode(v) for v in values]
    assert b58decode_many(texts) == values


@settings(max_examples=300, deadline=None)
@given(st.binary(max_size=40))
def test_claim_is_text_only_when_json(raw):
    stored = normalize_claim(raw)
    if raw and stored != raw.hex():
        assert is_strict_json(stored)


def test_large_batches_are_decoded_in_parts():
    sizes = []

    def same(values):
        sizes.append(values.nbytes)
        return values

    texts = pa.array(["x" * 1000] * 5000 + [None, ""])
    assert in_parts(same, texts).equals(texts) and max(sizes) < 2**19
    assert in_parts(same, texts[:0]).equals(texts[:0])
