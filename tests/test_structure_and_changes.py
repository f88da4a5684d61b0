"""Structure of claims, change points and recovered attestations, against plain computations."""

from __future__ import annotations

import math
import os
import random
from datetime import datetime
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from brute_force import account_rows, candidates, claim_text, decode_all, landed
from landing import PROGRAM, data_dir

from attestlake.functions.changes import change_points
from attestlake.functions.structure import _parsed, _parsed_deep, value_paths
from attestlake.plans import activity, jobs, registry

CLAIM = r' {"a": 1, "a": [1, 2.5, null, {"x/y~": true}], "*": "s", "b": {}, "big": 123456789012345678901234567890, "é\ud83d": 1e3, "c": [[], [0]]}'


def test_paths_of_a_claim():
    assert dict(value_paths(CLAIM)) == {
        ("/a", "array"): 1, ("/a/*", "integer"): 1, ("/a/*", "number"): 1, ("/a/*", None): 1, ("/a/*", "object"): 1,
        ("/a/*/x~1y~0", "boolean"): 1, ("/*", "string"): 1, ("/b", "object"): 1, ("/big", "integer"): 1,
        ("/é�", "number"): 1, ("/c", "array"): 1, ("/c/*", "array"): 2, ("/c/*/*", "integer"): 1,
    }
    assert not value_paths("{}") and not value_paths("[ ]")


def test_deeply_nested_claims_parse_alike():
    for claim in (CLAIM, "[]", "{}", '[1,[2,{"k":{"k":[3,"x,]"]},"l":null}],true]'):
        assert _parsed_deep(claim) == _parsed(claim)
    deep = _parsed('{"a":[' * 30_000 + "]}" * 30_000)
    for _ in range(30_000):
        deep = deep["a"][0] if deep["a"] else None
    assert deep is None


def test_claim_types_count_claims_and_values(tables):
    def issue(i, schema, claim):
        return {"instruction_type": "createAttestation", "slot": i, "schema_pda": schema, "claim_data": claim}

    claims = ['{"a": 1}', '{"a": null, "b": [1, "x", 1]}', '{"a": "1"}', "1234", "abcd", "", "[null]", '{"a": null}']
    events = [issue(i, "s", c) for i, c in enumerate(claims)] + [issue(9, "", '{"a": 1}'), issue(10, "t", '{"n": null}')]
    found = {tuple(r[:2]): tuple(r)[2:] for r in registry.claim_types(tables(attestations_raw=events)).collect()}
    assert found == {
        ("s", "/a"): (4, 4, 2, ["integer", "string"]), ("s", "/b"): (1, 1, 0, ["array"]), ("s", "/b/*"): (1, 3, 0, ["integer", "string"]),
        ("s", "/*"): (1, 1, 1, []), ("t", "/n"): (1, 1, 1, []),
    }


def cost(series, cuts):
    edges = [0, *cuts, len(series)]
    total = 2 * math.log(len(series)) * len(cuts)
    for a, b in zip(edges, edges[1:]):
        if s := sum(series[a:b]):
            total += s * math.log((b - a) / s)
    return total


def test_cuts_equal_trying_every_way():
    draw = random.Random(2)
    for trial in range(150):
        n = draw.randrange(1, 12)
        series = [draw.choice([0, 0, 0, 1, 2, 30]) for _ in range(n)] if trial % 3 else [draw.choice([0, 9])] * (n // 2) + [draw.choice([0, 9])] * (n - n // 2)
        ways = [w for k in range(n) for w in combinations(range(1, n), k)]
        least = min(cost(series, w) for w in ways)
        expected = min((len(w), w) for w in ways if cost(series, w) <= least + 1e-9)[1]
        active = [i for i, c in enumerate(series) if c]
        assert change_points(active, [series[i] for i in active], n) == list(expected), series


def test_shifts_are_found_and_steady_schemas_have_none(spark):
    draw = random.Random(5)
    hours = [("launch", h, 20 + draw.randrange(3)) for h in range(300, 500)] + [("steady", h, 5) for h in range(500)] + [("rare", 77, 1)]
    rows = [(s, datetime.fromtimestamp(3600 * (480_000 + h)), n, 0) for s, h, n in hours]
    hourly = spark.createDataFrame(rows, "schema_pda string, hour timestamp, total_issued long, tokenized_count long")
    found = activity.activity_changes(hourly).selectExpr("schema_pda", "unix_seconds(changed_at) div 3600 - 480000", "rate_before").collect()
    assert [tuple(r) for r in found if r.schema_pda != "rare"] == [("launch", 300, 0.0)]
    assert activity.activity_changes(hourly.limit(0)).count() == 0


@pytest.mark.parametrize("sample", ["odd"])
def test_recovered_attestations_equal_a_plain_search(spark, sample):
    folder = data_dir(sample)
    data = landed(folder)
    events = decode_all(candidates(data, PROGRAM))[0]["attestations_raw"]
    issued = {e[4] for e in events if e[2].startswith("create")}
    audits = {"account_snapshots": pq.read_table(os.path.join(folder, "account_audits.parquet")).to_pylist()}
    reads = {}
    for is_audit, source in enumerate((data, audits)):
        for slot, address, *values in account_rows(source, PROGRAM, "attestation"):
            reads.setdefault(address, []).append((slot, is_audit, values))
    expected = set()
    for address, own in reads.items():
        if address in issued:
            continue
        last, _, (nonce, credential, schema, claim, signer, expiry, account) = max(own, key=lambda r: r[:2])
        closes = [(e[0], e[1]) for e in events if e[4] == address and e[2].startswith("close") and e[0] >= last]
        expected.add((address, schema, credential, signer, nonce, claim_text(claim), expiry, int(account != "1" * 32), min(r[0] for r in own), last, max(closes)[1] if closes else None))
    assert {tuple(r) for r in jobs.recovered_attestations(spark, folder).collect()} == expected and expected
