"""Alerts for attestations that expire while nobody has closed or renewed them.

A stream over the attestation rows that ingest appends keeps the events of each
attestation as state, with a timer at the next expiry. What passes time is the
table ``clock``, so an attestation expires without any new event of its own, and
also while the feed is silent. Events carry no event time: however late they
come, the watermark drops none, and each takes its place by slot and position.

Output is the table ``expiry_changes``, which only grows: one row with change 1
for each alert, one with -1 when a late event proves it wrong. The file sink
adds each micro-batch once, so a restart from the checkpoint neither loses nor
repeats a row.

The state of one attestation holds its open issues, and of other events one for
each second at most, however often it is renewed or closed. Attestations are kept
in a fixed number of groups, as each call into Python takes longer than the work on
many of them. On a cluster with very many attestations, choose Spark's RocksDB state
store for the session.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from attestlake.functions.time import as_epoch_seconds
from attestlake.operators.tables import ISSUE_TYPES
from attestlake.plans.ingest import placed_schema

CLOCK, CHANGES = "clock", "expiry_changes"
DETAILS = ("schema_pda", "credential_pda", "authority", "recipient")
ALERT = ("attestation_pda", *DETAILS, "slot", "position", "issued", "expiry")
CHANGE_SCHEMA = (
    "attestation_pda string, schema_pda string, credential_pda string, authority string, recipient string, "
    "slot long, position int, issued long, expiry long, change int"
)
GROUPS = 2**14
CLOCK_GROUP = -1
# ``expiry`` is 0 for all that can no longer give an alert: closes, issues without an end or replaced in time.
STATE_SCHEMA = (
    "events array<struct<attestation_pda:string,slot:long,position:int,at:long,expiry:long,alerted:boolean,"
    "schema_pda:string,credential_pda:string,authority:string,recipient:string>>"
)
# Timers count milliseconds in 64 bits; later expiries are never reached.
LAST_SECOND = 2**62 // 1000


def set_clock(spark: SparkSession, root: str, time: str) -> None:
    """Tell the alerts under ``root`` that all up to ``time`` (UTC) has passed.

    Time never runs back: an earlier ``time`` than before changes nothing.
    """
    tick = spark.range(1).select(F.timestamp_seconds(F.lit(as_epoch_seconds(time) + 1)).alias("clock"))
    tick.write.mode("append").parquet(os.path.join(root, CLOCK))


def next_changes(events: dict[tuple, list], now: int) -> tuple[list[tuple], int | None]:
    """Alerts to add and withdraw for one attestation, and its next expiry.

    ``events`` maps (slot, position) to [at, expiry, alerted, *details] and is
    brought up to date. ``now`` is in seconds; expiries before it have passed.
    """
    changes, soonest, timer = [], None, None
    for place in sorted(events, reverse=True):
        event = events[place]
        at, expiry, alerted, *details = event
        if expiry:
            replaced = soonest is not None and soonest <= expiry
            due = not replaced and expiry < now
            if due != alerted:
                changes.append((*details, *place, at, expiry, 1 if due else -1))
            if replaced:
                # Later events can't undo this, only its time is still of use.
                event[1:] = [0, False, *[None] * len(details)]
            else:
                event[2] = due
                if not due:
                    timer = expiry if timer is None else min(timer, expiry)
        if not event[1] and soonest is not None and soonest <= at:
            # A later event replaces all that this one would.
            del events[place]
        soonest = at if soonest is None else min(soonest, at)
    return changes, timer


def _update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if key[0] == CLOCK_GROUP:
        return
    attestations: dict[str, dict[tuple, list]] = {}
    for address, slot, position, *event in state.get[0] if state.exists else ():
        attestations.setdefault(address, {})[slot, position] = event
    for frame in frames:
        columns = [frame[c].tolist() for c in ("attestation_pda", "slot", "position", "at", "expiry", *DETAILS)]
        for address, slot, position, at, expiry, *details in zip(*columns):
            event = [int(at), int(expiry), False, *details]
            attestations.setdefault(address, {}).setdefault((int(slot), int(position)), event)
    now = state.getCurrentWatermarkMs()
    changes, timers = [], []
    for address, events in attestations.items():
        changed, timer = next_changes(events, now // 1000)
        changes += [(address, *change) for change in changed]
        if timer is not None:
            timers.append(timer)
    state.update(([(address, *place, *event) for address, events in attestations.items() for place, event in events.items()],))
    if timers:
        state.setTimeoutTimestamp(max(min(timers) * 1000 + 999, now + 1))
    if changes:
        yield pd.DataFrame(changes, columns=[*ALERT, "change"])


def start_alerts(spark: SparkSession, root: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream of alerts over the tables that ingest keeps under ``root``.

    Bounded (``available_now``) runs handle all rows and clock times present and
    stop; otherwise it runs until stopped. Its checkpoint lies under ``root`` too.
    """
    source = os.path.join(root, "attestations_raw")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)

    expiry = F.col("expiry")
    ends = F.col("instruction_type").isin(*ISSUE_TYPES) & (expiry > 0) & (expiry < LAST_SECOND)
    events = (
        spark.readStream.schema(placed_schema(spark, "attestations_raw")).parquet(source)
        .where("attestation_pda != ''")
        .select(
            F.pmod(F.xxhash64("attestation_pda"), F.lit(GROUPS)).alias("group"), "attestation_pda", "slot", "position", F.unix_seconds("timestamp").alias("at"),
            F.when(ends, expiry).otherwise(0).alias("expiry"), *DETAILS,
        )
    )
    # Clock rows pass as events of a group of their own, which holds no attestation.
    numbers = ("slot", "position", "at", "expiry")
    clock = spark.readStream.schema("clock timestamp").parquet(os.path.join(root, CLOCK)).select(
        "clock", F.lit(CLOCK_GROUP).alias("group"), *[F.lit("").alias(c) for c in ("attestation_pda", *DETAILS)], *[F.lit(0).alias(c) for c in numbers]
    )
    changes = (
        events.unionByName(clock, allowMissingColumns=True)
        .withWatermark("clock", "0 seconds")
        .groupBy("group")
        .applyInPandasWithState(_update, CHANGE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    )
    writer = changes.writeStream.format("parquet").outputMode("append")
    writer = writer.option("checkpointLocation", os.path.join(root, "_alerts_checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(os.path.join(root, CHANGES))


def add_alerts(spark: SparkSession, root: str) -> None:
    """Bounded run: handle all that ingest and the clock have added."""
    start_alerts(spark, root).awaitTermination()


def current_alerts(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    """Alerts that hold, of attestations issued and expired up to ``as_of`` (UTC)."""
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(os.path.join(root, CHANGES))
    held = changes.groupBy(*ALERT).agg(F.sum("change").alias("held")).where("held > 0")
    end = as_epoch_seconds(as_of)
    return held.where((F.col("issued") <= end) & (F.col("expiry") <= end)).select(
        "attestation_pda", *DETAILS,
        F.timestamp_seconds("issued").alias("issued_at"), F.timestamp_seconds("expiry").alias("expired_at"),
    )
