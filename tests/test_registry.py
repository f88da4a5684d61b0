"""Registries and audits on events whose results were worked out by hand."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from landing import START
from pyspark.sql import functions as F

from attestlake.functions.base58 import b58encode
from attestlake.functions.claims import _outer_keys, object_keys
from attestlake.operators.history import SPAN_SLOTS, last_event_before
from attestlake.plans import registry

def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_schema_takes_its_name_from_the_versions_before(tables):
    def made(slot, schema, **more):
        return {"instruction_type": "createSchema", "slot": slot, "schema_pda": schema, "credential_pda": "c", **more}

    def version(slot, old, new, **more):
        return {"instruction_type": "changeSchemaVersion", "slot": slot, "schema_pda": new, "new_schema_pda": new,
                "existing_schema_pda": old, "credential_pda": "d", **more}

    t = tables(schemas_raw=[
        made(1, "a", name=" Name ", description="first", field_names=["x"]),
        {"instruction_type": "changeSchemaDescription", "slot": 1, "position": 2, "schema_pda": "a", "description": ""},
        {"instruction_type": "changeSchemaStatus", "slot": 2, "schema_pda": "a", "is_paused": 1},
        {"instruction_type": "changeSchemaStatus", "slot": 2, "schema_pda": "never defined", "is_paused": 1},
        *[version(3 + i, f"a{i}" if i else "a", f"a{i + 1}", field_names=[str(i)]) for i in range(6)],
        version(20, "p", "q"), version(21, "q", "p"), version(22, "unseen", "r"),
    ])
    got = {r.schema_pda: r for r in registry.schema_registry(t).collect()}
    assert set(got) == {"a", "a1", "a2", "a3", "a4", "a5", "a6", "p", "q", "r"}
    assert tuple(got["a"]) == ("a", "c", " Name ", "", ["x"], 1, "a1")
    assert tuple(got["a6"]) == ("a6", "d", " Name ", None, ["5"], 0, None)
    assert [got[s].name for s in ("p", "q", "r")] == [None] * 3


def test_attestation_status_at_a_time(tables):
    def issue(slot, pda, **more):
        return {"instruction_type": "createAttestation", "slot": slot, "attestation_pda": pda, "schema_pda": "s", **more}

    def close(slot, pda, **more):
        return {"instruction_type": "closeAttestation", "slot": slot, "attestation_pda": pda, **more}

    now = int((START + timedelta(hours=10) - datetime(1970, 1, 1)).total_seconds())
    t = tables(attestations_raw=[
        issue(1, "forever"), issue(1, "valid", expiry=now + 1), issue(1, "expired", expiry=now), issue(1, "odd", expiry=-1),
        issue(2, "closed", position=1), close(2, "closed", position=2), close(2, "again", position=1), issue(2, "again", position=2),
        close(3, "unseen"), issue(11, "later"), issue(1, "closed later"), close(11, "closed later"), issue(1, ""),
    ])
    got = {r.attestation_pda: r for r in registry.attestation_registry(t, START + timedelta(hours=10)).collect()}
    assert {k: r.status for k, r in got.items()} == {
        "forever": "active", "valid": "active", "expired": "expired", "odd": None, "closed": "closed",
        "again": "active", "unseen": "closed", "closed later": "active",
    }
    assert got["closed"].schema_pda == "s" and got["closed"].closed_at == START + timedelta(hours=2)
    assert got["unseen"].schema_pda is None and got["unseen"].issued_at is None and got["again"].closed_at is None


def test_signer_lists_in_force(tables):
    def signers(slot, position, *names):
        return {"instruction_type": "createCredential", "slot": slot, "position": position, "credential_pda": "c",
                "signers": list(names)}

    def issue(slot, position, authority):
        return {"instruction_type": "createAttestation", "slot": slot, "position": position, "credential_pda": "c",
                "authority": authority}

    t = tables(
        credentials_raw=[signers(5, 3, "x", "y"), signers(6, 1), signers(7, 1, "y")],
        attestations_raw=[issue(5, 2, "x"), issue(5, 4, "x"), issue(6, 2, "x"), issue(7, 2, "x"), issue(9, 0, "y")],
    )
    assert _rows(registry.signer_audit(t)) == [
        ("c", "x", 4, 1, 2, 1, START + timedelta(hours=7)), ("c", "y", 1, 1, 0, 0, None),
    ]


def test_last_event_is_found_across_hours(spark):
    events = [("k", s, 0) for s in (10, SPAN_SLOTS * 3, SPAN_SLOTS * 3 + 5)] + [("other", 0, 0)]
    rows = [("k", s, 1) for s in (5, 10, SPAN_SLOTS, SPAN_SLOTS * 3 + 1, SPAN_SLOTS * 3 + 5, SPAN_SLOTS * 90)]
    schema = "key string, slot long, position int"
    found = last_event_before(
        spark.createDataFrame(rows, schema),
        spark.createDataFrame(events, schema).withColumn("event", F.struct(F.col("slot").alias("at"))), "key", "event",
    )
    want = {s: max((e for k, e, _ in events if k == "k" and e <= s), default=None) for _, s, _ in rows}
    assert {r.slot: r.event and r.event.at for r in found.collect()} == want


def test_claim_fields(tables):
    def issue(claim, schema="s"):
        return {"instruction_type": "createAttestation", "slot": 2, "schema_pda": schema, "claim_data": claim}

    t = tables(
        schemas_raw=[{"instruction_type": "createSchema", "slot": 1, "schema_pda": s, "field_names": ["a", "a", "b"]} for s in "su"],
        attestations_raw=[issue(c) for c in ('{"a":null,"a":1}', ' {"\\u0061":{"b":2},"A":0}', "{}", "[]", "7b7d", "")]
        + [issue('{"z":1}', "undefined"), issue('{"z":1}', "")],
    )
    assert _rows(registry.claim_field_coverage(t)) == [
        ("s", "A", False, 3, 1), ("s", "a", True, 3, 2), ("s", "b", True, 3, 0), ("u", "a", True, 0, 0),
        ("u", "b", True, 0, 0), ("undefined", "z", False, 1, 1),
    ]


def test_keys_of_odd_claims():
    deep = '{"a": ' + "[" * 50_000 + "]" * 50_000 + ', "b,": {"c": "d"}, "e": "f"}'
    assert object_keys(deep) == ["a", "b,", "e"]
    assert object_keys('{"\\ud800": 1}') == ["�"]
    for value in ({}, {"a": [{"b": 1}, "c"], "d": {"e": "f", "g": 1}}, {"": ""}):
        assert _outer_keys(json.dumps(value)) == list(value) == object_keys(json.dumps(value))


def test_closes_find_their_own_event(spark, tables):
    def close(position, address, pda):
        return {"instruction_type": "closeAttestation", "slot": 1, "position": position, "transaction_index": 4,
                "instruction_address": address, "attestation_pda": pda}

    def log(index, address, claim, kind=0):
        body = bytes([kind]) + bytes([7]) * 32 + len(claim).to_bytes(4, "little") + claim
        return (1, 4, index, address, "program", "data", "0x" + body.hex())

    logs = [log(3, [0, 1], b"late"), log(2, [0, 1], b"{}"), log(1, [0, 1], b"", 1), log(0, [0], b"not inside"), log(5, [2, 0], b"")]
    frame = spark.createDataFrame(
        logs * 2, "block_number long, transaction_index int, log_index int, instruction_address array<int>, "
        "program_id string, kind string, message string")
    t = tables(attestations_raw=[close(0, [0], "a"), close(1, [1], "b"), close(2, [2], "c")])
    got = {r.attestation_pda: (r.schema_pda, r.claim_data) for r in registry.closed_attestations(t, frame, "program").collect()}
    schema = b58encode(bytes([7]) * 32)
    assert got == {"a": (schema, "{}"), "b": (None, None), "c": (schema, "")}


def test_accounts_that_differ_from_their_last_issue(spark, tables):
    keys = {n: b58encode(bytes([i]) * 32) for i, n in enumerate("nonce credential schema signer token other".split(), 1)}

    def read(slot, expiry):
        body = b"".join(bytes([i]) * 32 for i in (1, 2, 3)) + bytes(4) + bytes([4]) * 32 + expiry.to_bytes(8, "little") + bytes([5]) * 32
        return (slot, "a", "attestation", "program", 1, bytearray(body))

    def issue(slot, expiry, schema="schema"):
        return {"instruction_type": "createAttestation", "slot": slot, "position": 3, "attestation_pda": "a", "expiry": expiry,
                "schema_pda": keys[schema], "credential_pda": keys["credential"]}

    reads = spark.createDataFrame(
        [read(1, 9), read(2, 2**60), read(3, 2**60 + 1), read(9, 5)],
        "snapshot_slot long, address string, account_type string, owner string, lamports long, data binary")
    t = tables(attestations_raw=[issue(2, 2**60), issue(5, 5, "other")])
    found = _rows(registry.account_snapshot_drift(t, [reads, reads.where("snapshot_slot = 3")], "program").select(
        "snapshot_slot", "issue_slot", "issued_expiry", "read_expiry", "issued_schema", "read_schema"))
    same, other = keys["schema"], keys["other"]
    assert found == [(3, 2, 2**60, 2**60 + 1, same, same)] * 2 + [(9, 5, 5, 5, other, same)]
