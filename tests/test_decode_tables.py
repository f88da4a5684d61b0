"""The decode jobs against a row-by-row decoding of the same files."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

import brute_force as bf
from landing import PROGRAM, data_dir

from attestlake.plans import jobs


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, Decimal):
        return int(v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(request):
    folder = data_dir(request.param)
    data = bf.landed(folder)
    cands = bf.candidates(data, PROGRAM)
    tables, rejects = bf.decode_all(cands)
    return folder, cands, tables, rejects


@pytest.mark.parametrize(
    "table", ["credentials_raw", "schemas_raw", "attestations_raw", "tokenization_raw", "events_raw"]
)
def test_raw_tables_match_row_by_row_decoding(spark, sample, table):
    folder, _, tables, _ = sample
    got = getattr(jobs, table)(spark, folder).collect()
    assert _bag(got) == _bag(tables[table])


def test_raw_tables_have_no_nulls(spark, sample):
    folder = sample[0]
    for table in ["credentials_raw", "schemas_raw", "attestations_raw", "tokenization_raw", "events_raw"]:
        for row in getattr(jobs, table)(spark, folder).collect():
            assert all(v is not None for v in row), (table, row)


def test_rejects_match(spark, sample):
    folder, _, _, rejects = sample
    got = [r[:7] for r in jobs.decode_rejects(spark, folder).collect()]
    assert _bag(got) == _bag(rejects)


def test_classify_and_flat(spark, sample):
    folder, cands, _, _ = sample
    got = jobs.classify_instructions(spark, folder).collect()
    want = [
        (c["slot"], c["timestamp"], c["transaction_hash"], c["transaction_index"], c["instruction_address"],
         c["first_byte"], c["instruction_type"])
        for c in cands
    ]
    assert _bag(got) == _bag(want)
    flat = jobs.instructions_flat(spark, folder).collect()
    want_flat = [
        (c["slot"], c["timestamp"], c["instruction_type"], c["transaction_hash"], c["transaction_index"],
         c["instruction_address"], c["accounts"], c["payload"])
        for c in cands
        if c["instruction_type"] != "unknown"
    ]
    assert _bag(flat) == _bag(want_flat)


def test_every_known_candidate_lands_in_one_place(spark, sample):
    """Each candidate with a listed type is in exactly one raw table or in
    the rejects."""
    folder, cands, _, _ = sample
    known = sum(1 for c in cands if c["instruction_type"] != "unknown")
    tables = sum(getattr(jobs, t)(spark, folder).count() for t in
                 ["credentials_raw", "schemas_raw", "attestations_raw", "tokenization_raw", "events_raw"])
    rejected = jobs.decode_rejects(spark, folder).where("instruction_type != ''").count()
    assert tables + rejected == known


def test_filter_by_accounts(spark, sample):
    folder, cands, _, _ = sample
    schema = jobs.DEFAULT_FILTER_SCHEMA
    got = jobs.filter_by_accounts(spark, folder).count()
    want = sum(
        1 for c in cands
        if c["instruction_type"] == "createAttestation" and len(c["accounts"]) > 3 and c["accounts"][3] == schema
    )
    assert got == want


@pytest.mark.parametrize("kind", ["credential", "schema", "attestation"])
def test_account_snapshots_match(spark, kind):
    for sample in ("sf0.001", "odd"):
        folder = data_dir(sample)
        got = getattr(jobs, f"{kind}_accounts")(spark, folder).collect()
        want = bf.account_rows(bf.landed(folder), PROGRAM, kind)
        assert _bag(got) == _bag(want)


def test_event_logs_match(spark):
    for sample in ("sf0.001", "odd"):
        folder = data_dir(sample)
        got = jobs.decode_event_logs(spark, folder).collect()
        want = bf.event_rows(bf.landed(folder), PROGRAM)
        assert _bag(got) == _bag(want)
        assert len({(r[0], r[1], r[2]) for r in got}) == len(got)


def test_slot_range_is_inclusive(spark, sample):
    from attestlake.plans.pipeline import SasPipeline
    from attestlake.sources.landed import read_blocks

    folder, cands, _, _ = sample
    slots = sorted({c["slot"] for c in cands if c["instruction_type"] != "unknown"})
    lo, hi = slots[len(slots) // 4], slots[3 * len(slots) // 4]
    got = SasPipeline(read_blocks(spark, folder, from_slot=lo, to_slot=hi), PROGRAM).flat().count()
    want = sum(1 for c in cands if c["instruction_type"] != "unknown" and lo <= c["slot"] <= hi)
    assert got == want


def test_current_credential_signers(spark, sample):
    folder, cands, _, _ = sample
    latest = {}
    counts = {}
    for c in cands:
        if c["instruction_type"] not in ("createCredential", "changeAuthorizedSigners"):
            continue
        cur = bf.Cursor(c["payload"], 1)
        try:
            if c["instruction_type"] == "createCredential":
                cur.text()
            signers = cur.many(cur.addr)
        except bf.Short:
            continue
        a = c["accounts"]
        cred = bf._acc(a, 1) if c["instruction_type"] == "createCredential" else bf._acc(a, 2)
        auth = bf._acc(a, 2) if c["instruction_type"] == "createCredential" else bf._acc(a, 1)
        key = (c["slot"], c["transaction_index"], tuple(c["instruction_address"]))
        counts[cred] = counts.get(cred, 0) + 1
        if cred not in latest or key > latest[cred][0]:
            latest[cred] = (key, (cred, auth, tuple(signers), c["instruction_type"], c["slot"], c["timestamp"]))
    want = [v[1] + (counts[k],) for k, v in latest.items()]
    got = jobs.current_credential_signers(spark, folder).collect()
    assert _bag(got) == _bag(want)
