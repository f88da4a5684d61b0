"""Expiry alerts of a stream against the rule applied to all events at once."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta, timezone

import pytest
from landing import AS_OF, START, data_dir

from attestlake.plans import jobs
from attestlake.sources.appended import append_rows
from attestlake.streaming import alerts
from attestlake.streaming.alerts import CHANGES, add_alerts, current_alerts, next_changes, set_clock


def seconds(at):
    return int(at.replace(tzinfo=timezone.utc).timestamp())


def expected(events, as_of):
    """(address, issued, expired) of each issue that ran out before a later event."""
    out = []
    for e in events:
        later = [o for o in events if o["attestation_pda"] == e["attestation_pda"] and (o["slot"], o["position"]) > (e["slot"], e["position"])]
        expiry = e.get("expiry", 0)
        if e["attestation_pda"] and e["timestamp"] <= as_of and 0 < expiry <= seconds(as_of):
            if not any(seconds(o["timestamp"]) <= expiry for o in later):
                out.append((e["attestation_pda"], e["authority"], e["timestamp"], datetime(1970, 1, 1) + timedelta(seconds=expiry)))
    return sorted(out)


def found(spark, root, as_of):
    rows = current_alerts(spark, root, as_of.isoformat()).collect()
    return sorted((r.attestation_pda, r.authority, r.issued_at, r.expired_at) for r in rows)


@pytest.fixture(scope="module")
def events():
    draw, out = random.Random(5), []
    for slot in range(240):
        at = START + timedelta(hours=slot)
        ends = [0, -1, 1, 2**63 - 1, seconds(at), *(seconds(at) + draw.choice([-1, 0, 1]) + 3600 * draw.randrange(90) for _ in range(6))]
        for position in range(draw.choice([1, 1, 2])):
            event = {"slot": slot, "position": position, "timestamp": at, "attestation_pda": draw.choice(["", *"abcdefghijklmnop"]), "authority": f"who {slot}"}
            issue = {"instruction_type": draw.choice(["createAttestation", "createTokenizedAttestation"]), "expiry": draw.choice(ends)}
            out.append(event | (issue if draw.random() < 0.7 else {"instruction_type": "closeAttestation"}))
    return out


def test_late_events_take_alerts_back(spark, tables, events, scratch):
    def add(some):
        append_rows(tables(attestations_raw=some).placed("attestations_raw"), scratch, "attestations_raw")

    late = random.Random(6).sample(events, 60)
    first = [e for e in events if e not in late]
    middle, end = START + timedelta(hours=120), START + timedelta(hours=300)
    add([e for e in first if e["timestamp"] <= middle])
    set_clock(spark, scratch, middle.isoformat())
    add_alerts(spark, scratch)
    assert found(spark, scratch, middle) == expected([e for e in first if e["timestamp"] <= middle], middle)

    # Time alone lets attestations expire.
    set_clock(spark, scratch, end.isoformat())
    add_alerts(spark, scratch)
    assert found(spark, scratch, end) == expected([e for e in first if e["timestamp"] <= middle], end)

    add([e for e in first if e["timestamp"] > middle])
    add_alerts(spark, scratch)
    add(late)
    add_alerts(spark, scratch)
    assert found(spark, scratch, end) == expected(events, end)
    assert found(spark, scratch, middle) == [r for r in expected(events, end) if r[2] <= middle and r[3] <= middle]
    changes = spark.read.parquet(os.path.join(scratch, CHANGES))
    assert changes.where("change = -1").count() > 5
    # Starting again with nothing new adds nothing.
    before = changes.count()
    add_alerts(spark, scratch)
    assert spark.read.parquet(os.path.join(scratch, CHANGES)).count() == before


def test_attestations_share_few_groups_of_state(spark, tables, events, scratch, monkeypatch):
    monkeypatch.setattr(alerts, "GROUPS", 3)
    end = START + timedelta(hours=300)
    append_rows(tables(attestations_raw=events).placed("attestations_raw"), scratch, "attestations_raw")
    set_clock(spark, scratch, end.isoformat())
    query = alerts.start_alerts(spark, scratch)
    query.awaitTermination()
    assert found(spark, scratch, end) == expected(events, end)
    assert 0 < query.lastProgress.stateOperators[0].numRowsTotal <= 3


def test_state_keeps_only_what_can_matter():
    # Renewed a thousand times within ten seconds, then issued to last.
    events = {(n, 0): [n // 100, 50, False, "", "", "", ""] for n in range(1000)} | {(2000, 0): [20, 60, False, "", "", "", ""]}
    assert next_changes(events, 30) == ([], 60) and len(events) == 11
    changes, timer = next_changes(events, 61)
    assert [c[-1] for c in changes] == [1] and timer is None


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_alerts_of_the_landed_feed(spark, name):
    folder = data_dir(name)
    found_alerts = jobs.expiry_alerts(spark, folder).collect()
    as_of = datetime.fromisoformat(AS_OF)
    rows = [r.asDict() for r in jobs.pipeline(spark, folder).raw_tables().placed("attestations_raw").collect()]
    assert sorted((r.attestation_pda, r.authority, r.issued_at, r.expired_at) for r in found_alerts) == expected(rows, as_of)
    assert found_alerts
