"""Activity over time and relations, against plain computations on the same events."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from fractions import Fraction

import numpy as np
import pytest
from landing import START
from pyspark.sql import functions as F

from attestlake.plans import activity, network, registry

EPOCH = datetime(1970, 1, 1)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def issue(slot, pda="", tokenized=0, **more):
    kind = "createTokenizedAttestation" if tokenized else "createAttestation"
    return {"instruction_type": kind, "slot": slot, "attestation_pda": pda, "is_tokenized": tokenized, **more}


@pytest.fixture(scope="module")
def moves():
    """Issues, renewals and closes of few attestations within three days, some in the same block."""
    draw, events = random.Random(7), []
    for slot in range(300):
        at = START + timedelta(seconds=slot * 864)
        expiry = draw.choice([0, 0, -5, 1, int((at - EPOCH).total_seconds()) + draw.choice([-10, 0, 1, 3600, 40_000])])
        pda = draw.choice(["", *"abcdefghij"])
        if draw.random() < 0.6:
            event = issue(slot, pda, draw.choice([0, 1]), expiry=expiry)
        else:
            event = {"instruction_type": draw.choice(["closeAttestation", "closeTokenizedAttestation"]), "slot": slot, "attestation_pda": pda}
        events.append({**event, "timestamp": at, "position": 0})
        if draw.random() < 0.2:
            events.append({**issue(slot, pda, 1), "timestamp": at, "position": 1})
    draw.shuffle(events)
    return events


def test_active_attestations_equal_the_registry_at_every_hour(tables, moves):
    t = tables(attestations_raw=moves)
    found = activity.active_attestations(t).orderBy("hour").collect()
    first, last = (f(e["timestamp"] for e in moves).replace(minute=0, second=0) for f in (min, max))
    assert [r.hour for r in found] == [first + timedelta(hours=h) for h in range((last - first) // timedelta(hours=1) + 1)]
    # The registry's own rule, written out for single events.
    for row in found:
        end = row.hour + timedelta(seconds=3599)
        latest = {}
        for e in sorted(moves, key=lambda e: (e["slot"], e["position"])):
            if e["timestamp"] <= end and e["attestation_pda"]:
                latest[e["attestation_pda"]] = e
        now = int((end - EPOCH).total_seconds())
        active = [e for e in latest.values() if e["instruction_type"].startswith("create") and (e.get("expiry", 0) == 0 or e["expiry"] > now)]
        assert (row.active_attestations, row.tokenized_attestations) == (len(active), sum(e["is_tokenized"] for e in active))
    state = registry.attestation_registry(t, found[40].hour + timedelta(seconds=3599)).where("status = 'active'")
    assert state.count() == found[40].active_attestations


def test_registry_changes_add_up_to_the_registry(spark, tables, moves):
    t = tables(attestations_raw=moves)
    changes = registry.registry_changes(t).collect()
    columns = registry.attestation_registry(t, START).columns
    days = sorted({e["timestamp"].date() for e in moves})
    copy = {}
    for day in days:
        for r in (r for r in changes if r.change_date == day):
            row = tuple(r[c] for c in columns)
            assert row != copy.get(r.attestation_pda) and r.is_new == (r.attestation_pda not in copy)
            assert r.previous_status == copy.get(r.attestation_pda, (None, None))[1]
            copy[r.attestation_pda] = row
        end = datetime(day.year, day.month, day.day, 23, 59, 59)
        assert set(copy.values()) == {tuple(r) for r in registry.attestation_registry(t, end).collect()}
    assert {r.change_date for r in changes} <= set(days)
    # Working out some attestations again gives their part of the whole.
    some = registry.registry_changes(t, spark.createDataFrame([("a",), ("c",), ("a",)], "attestation_pda string"))
    assert rows_of(some) == sorted((tuple(r) for r in changes if r.attestation_pda in "ac"), key=str)


def test_bursts_end_at_a_pause_of_an_hour(tables):
    draw = random.Random(3)
    seconds = {who: sorted(draw.choices(range(0, 200_000, 600), k=150)) for who in ("a", "b", "")}
    events = [
        issue(0, authority=who, tokenized=draw.choice([0, 1]), schema_pda=draw.choice("xyz"), timestamp=START + timedelta(seconds=s))
        for who, all_ in seconds.items()
        for s in all_
    ]
    expected = []
    for who in seconds:
        own = sorted((e for e in events if e["authority"] == who), key=lambda e: e["timestamp"])
        runs = []
        for e in own:
            if not runs or e["timestamp"] - runs[-1][-1]["timestamp"] >= timedelta(hours=1):
                runs.append([])
            runs[-1].append(e)
        expected += [
            (who, r[0]["timestamp"], r[-1]["timestamp"], len(r), sum(e["is_tokenized"] for e in r), len({e["schema_pda"] for e in r}))
            for r in runs
        ]
    draw.shuffle(events)
    assert rows_of(activity.issuing_bursts(tables(attestations_raw=events))) == sorted(expected, key=str)


def test_gaps_are_found_across_hours(spark):
    draw = random.Random(1)
    slots = sorted(draw.sample(range(60_000), 60)) + [70_000, 70_750, 71_501, 500_000]
    blocks = [(s, "h", s * 2 // 5) for s in slots]
    feed = spark.createDataFrame(draw.sample(blocks * 2, len(blocks) * 2), "block_number long, block_hash string, block_time long")
    expected = [
        (a, b, EPOCH + timedelta(seconds=a * 2 // 5), EPOCH + timedelta(seconds=b * 2 // 5), b * 2 // 5 - a * 2 // 5)
        for a, b in zip(slots, slots[1:])
        if b * 2 // 5 - a * 2 // 5 > 300
    ]
    assert rows_of(activity.feed_gaps(feed)) == sorted(expected, key=str)
    assert (70_000, 70_750) not in {e[:2] for e in expected}


def test_recipients_over_any_period_come_from_summaries(tables):
    draw = random.Random(4)
    events = [
        issue(i, tokenized=1, recipient=draw.choice(["", *(f"wallet {n}" for n in range(3000))]), timestamp=START + timedelta(minutes=draw.randrange(60 * 24 * 40)))
        for i in range(20_000)
    ]
    events = [e for e in events if e["timestamp"].day != 10]
    rows = tables(attestations_raw=events).attestations
    # Summaries of overlapping parts merge into that of all rows.
    summaries = activity.recipient_summaries(rows).union(activity.recipient_summaries(rows.where("slot % 3 = 0")))
    found = activity.recipients_by_period(summaries).orderBy("date").collect()

    def exact(first, last):
        return len({e["recipient"] for e in events if e["recipient"] and first <= e["timestamp"].date() <= last})

    assert len(found) == 40
    for row in found:
        for name, days in (("daily_recipients", 1), ("weekly_recipients", 7), ("monthly_recipients", 30)):
            assert row[name] == pytest.approx(exact(row.date - timedelta(days=days - 1), row.date), rel=0.05), (row, name)
    hours = [F.lit(START + timedelta(hours=h)) for h in (5, 30)]
    some = activity.recipients_between(summaries, *hours).first()[0]
    own = {e["recipient"] for e in events if e["recipient"] and timedelta(hours=5) <= e["timestamp"] - START < timedelta(hours=31)}
    assert some == pytest.approx(len(own), rel=0.05)


def test_ranks_solve_the_equations(tables):
    draw = random.Random(8)
    names = [f"n{i}" for i in range(30)]
    votes = [(draw.choice(names[:12]), draw.choice(names)) for _ in range(200)] + [("hub", "n1")] * 9 + [("", "n2"), ("n3", "")]
    events = [issue(i, tokenized=1, authority=a, recipient=b) for i, (a, b) in enumerate(votes)]
    votes = [(a, b) for a, b in votes if a and b and a != b]
    members = sorted({m for vote in votes for m in vote})
    n, place = len(members), {m: i for i, m in enumerate(members)}
    passes = np.zeros((n, n))
    for a, b in votes:
        passes[place[b], place[a]] += 1
    given = passes.sum(axis=0)
    passes = np.where(given > 0, passes / np.maximum(given, 1), 1 / n)
    ranks = np.linalg.solve(np.eye(n) - 0.85 * passes, np.full(n, 0.15 / n))
    found = {r.address: r for r in network.authority_rank(tables(attestations_raw=events)).collect()}
    assert sorted(found) == members
    for m in members:
        assert found[m].trust_rank == pytest.approx(ranks[place[m]], rel=1e-4)
        assert found[m].is_authority == any(a == m for a, _ in votes) and found[m].votes == sum(b == m for _, b in votes)


def test_groups_are_what_payments_connect(spark):
    draw = random.Random(9)
    names = [f"{c}{i}" for i in range(40) for c in "aBé"]
    rows = [("createCredential", [draw.choice(names), "x", draw.choice(names)]) for _ in range(25)]
    rows += [("closeAttestation", [draw.choice(names), draw.choice(names)]) for _ in range(25)]
    rows += [("createSchema", ["alone", "alone"]), ("createSchema", ["", "nobody"]), ("createSchema", ["short"]), ("createCredential", ["p", "q"])]
    rows += [("changeSchemaStatus", ["s", "t", "u"]), ("emitEvent", ["e"]), ("createSchema", ["p", None]), ("createAttestation", [])]
    group, authorities = {}, set()
    for kind, accounts in rows[:51]:
        a, b = accounts[0], accounts[2 if kind == "createCredential" else 1]
        authorities.add(b)
        joined = group.get(a, {a}) | group.get(b, {b})
        group.update({m: joined for m in joined})
    expected = [(m, min(g, key=str.encode), len(g), m in authorities, len(g & authorities)) for m, g in group.items()]
    flat = spark.createDataFrame(rows + rows[:9], "instruction_type string, accounts array<string>")
    assert rows_of(network.issuer_groups(flat)) == sorted(expected, key=str)
    assert network.issuer_groups(flat.limit(0)).count() == 0


def test_similar_schemas_equal_comparing_all_pairs(tables):
    draw = random.Random(6)
    names = ["name", "Name", "é", *(f"f{i}" for i in range(9))]
    sets = [draw.sample(names, k=draw.randrange(len(names) + 1)) for _ in range(150)] + [[f"f{i}" for i in range(k)] for k in (7, 10)]
    events = [
        {"instruction_type": "createSchema", "slot": i, "schema_pda": f"s{i}", "field_names": fields + fields[:1]}
        for i, fields in enumerate([*sets, *sets[:20]])
    ]
    held = {}
    for e in events:
        if e["field_names"]:
            key = tuple(sorted(set(e["field_names"]), key=str.encode))
            held[key] = held.get(key, 0) + 1
    expected = set()
    for a in held:
        for b in held:
            overlap = Fraction(len(set(a) & set(b)), len(set(a) | set(b)))
            if [x.encode() for x in a] < [x.encode() for x in b] and overlap >= Fraction(7, 10):
                expected.add((a, b, float(overlap), held[a], held[b]))
    found = [(tuple(r.fields_a), tuple(r.fields_b), *r[2:]) for r in network.similar_schemas(tables(schemas_raw=events)).collect()]
    assert set(found) == expected and len(found) == len(expected) > 20


def test_empty_tables(spark, tables):
    t = tables()
    blocks = spark.createDataFrame([], "block_number long, block_hash string, block_time long")
    frames = [
        activity.active_attestations(t), activity.issuing_bursts(t), activity.feed_gaps(blocks), network.authority_rank(t),
        registry.registry_changes(t),
        network.similar_schemas(t), activity.recipients_by_period(activity.recipient_summaries(t.attestations)),
    ]
    assert all(df.count() == 0 for df in frames)
