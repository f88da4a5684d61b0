"""How the ecosystem moves over time: attestations in force, bulk issuing, reach, outages.

All jobs first combine what falls into one hour, next to the data. What is then
put in order has one row for each hour of a key, so a busy authority or a much
renewed attestation never fills a task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attestlake.functions.changes import change_points
from attestlake.functions.time import unix_day
from attestlake.operators.rollups import utc_hour
from attestlake.operators.tables import ISSUE_TYPES, RawTables
from attestlake.sources.scratch import materialise

HOUR = 3600
# Age in seconds above which the data counts as stale.
STALE_AFTER = 300
# Slots whose blocks are put in order together, about an hour.
SPAN_SLOTS = 9_000
# Distinct counts from sketches of 2^14 buckets are within 1% in two cases of three, within 5% in practice.
SKETCH_BUCKETS = 14


def _issues(t: RawTables) -> DataFrame:
    return t.placed("attestations_raw").where(F.col("instruction_type").isin(*ISSUE_TYPES))


def _hour_number(seconds: Column) -> Column:
    return F.floor(seconds / HOUR).cast("long")


def active_attestations(t: RawTables) -> DataFrame:
    """Attestations in force at the end of every hour, from the first to the last event.

    An interval sweep: an attestation adds one in the hour of its issue and
    takes one away in the hour of its next event or of its expiry. Only the last
    event of an hour matters at its end. A renewal replaces what it renews; a
    negative expiry is never in force, 0 never ends.
    """
    event = F.struct("instruction_type", "expiry", "is_tokenized")
    events = materialise(
        t.placed("attestations_raw")
        .groupBy("attestation_pda", _hour_number(F.unix_seconds("timestamp")).alias("begin"))
        .agg(F.max_by(event, F.struct("slot", "position")).alias("event"))
    )
    following = F.lead("begin").over(Window.partitionBy("attestation_pda").orderBy("begin"))
    expires = F.when(F.col("event.expiry") != 0, _hour_number(F.col("event.expiry")))
    intervals = (
        events.where("attestation_pda != ''")
        .select("begin", "event.*", F.least(following, expires).alias("end"))
        .where(F.col("instruction_type").isin(*ISSUE_TYPES) & (F.col("end").isNull() | (F.col("end") > F.col("begin"))))
    )

    def change(hour: str, n: int) -> Column:
        return F.struct(F.col(hour).alias("number"), F.lit(n).alias("n"), (F.col("is_tokenized") * n).alias("tokenized"))

    changes = intervals.select(F.inline(F.array(change("begin", 1), change("end", -1)))).where("number IS NOT NULL")
    changes = changes.groupBy("number").agg(F.sum("n").alias("n"), F.sum("tokenized").alias("tokenized"))
    span = events.agg(F.min("begin").alias("first"), F.max("begin").alias("last")).where("first IS NOT NULL")
    hours = span.select(F.explode(F.sequence("first", "last")).alias("number"))
    # One row for each hour of the feed's life.
    until = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    return hours.join(changes, "number", "left").select(
        F.timestamp_seconds(F.col("number") * HOUR).alias("hour"),
        F.coalesce(F.sum("n").over(until), F.lit(0)).cast("long").alias("active_attestations"),
        F.coalesce(F.sum("tokenized").over(until), F.lit(0)).cast("long").alias("tokenized_attestations"),
    )


def issuing_bursts(t: RawTables) -> DataFrame:
    """Runs of issues by one authority in which no pause lasts an hour.

    Issues within the same clock hour always belong together, so runs are put
    together from hours. A late issue between two runs joins them.
    """
    by_schema = materialise(
        _issues(t)
        .groupBy("authority", _hour_number(F.unix_seconds("timestamp")).alias("hour"), "schema_pda")
        .agg(
            F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
            F.count(F.lit(1)).alias("issued"), F.count_if(F.col("is_tokenized") == 1).alias("tokenized"),
        )
    )
    hours = by_schema.groupBy("authority", "hour").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("authority").orderBy("hour")
    pause = F.unix_seconds("first") - F.unix_seconds(F.lag("last").over(in_order))
    begins = hours.withColumn("begin", F.when(pause.isNull() | (pause >= HOUR), F.col("first")))
    runs = begins.select("authority", "hour", F.last("begin", ignorenulls=True).over(in_order).alias("started_at"))
    return (
        by_schema.join(runs, ["authority", "hour"])
        .groupBy("authority", "started_at")
        .agg(
            F.max("last").alias("ended_at"), F.sum("issued").alias("issued"), F.sum("tokenized").alias("tokenized"),
            F.count_distinct("schema_pda").alias("schemas"),
        )
    )


def feed_gaps(blocks: DataFrame, longest: int = STALE_AFTER) -> DataFrame:
    """Neighbouring delivered blocks that lie more than ``longest`` seconds apart.

    Blocks are put in order hour by hour; the first of an hour then follows the
    last of the hour before that has any.
    """
    known = blocks.groupBy(F.col("block_number").alias("slot")).agg(F.min("block_time").alias("time"))
    known = known.withColumn("span", F.floor(F.col("slot") / SPAN_SLOTS)).withColumn("block", F.struct("slot", "time"))
    within = known.withColumn("earlier", F.lag("block").over(Window.partitionBy("span").orderBy("slot")))
    # One row for each hour of the feed's life.
    spans = known.groupBy("span").agg(F.max("block").alias("last"))
    before = spans.select("span", F.lag("last").over(Window.orderBy("span")).alias("before"))
    pairs = within.join(before, "span").withColumn("earlier", F.coalesce("earlier", "before"))
    gap = F.col("time") - F.col("earlier.time")
    return pairs.where(gap > longest).select(
        F.col("earlier.slot").alias("last_slot"), F.col("slot").alias("next_slot"),
        F.timestamp_seconds("earlier.time").alias("gap_start"), F.timestamp_seconds("time").alias("gap_end"),
        gap.alias("gap_seconds"),
    )


def recipient_summaries(attestations: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """One sketch of the wallets that received tokenized attestations for each hour.

    Sketches merge: of several for the same hour, however their rows overlap,
    the union is that of all rows.
    """
    received = attestations.where("instruction_type = 'createTokenizedAttestation' AND recipient != ''")
    return received.groupBy(*extra_keys, utc_hour("timestamp").alias("hour")).agg(
        F.hll_sketch_agg("recipient", F.lit(SKETCH_BUCKETS)).alias("recipients")
    )


def recipients_between(summaries: DataFrame, first: Column, last: Column) -> DataFrame:
    """Distinct recipients over the hours from ``first`` to ``last``, from summaries alone."""
    merged = summaries.where(F.col("hour").between(first, last)).agg(F.hll_union_agg("recipients").alias("all"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("all"), F.lit(0)).cast("double").alias("recipients"))


def recipients_by_period(summaries: DataFrame) -> DataFrame:
    """Distinct recipients on each date and over the 7 and the 30 dates that end with it."""
    # Stored, as three periods read them; one row for each date.
    days = materialise(
        summaries.groupBy(unix_day("hour").alias("day")).agg(F.hll_union_agg("recipients").alias("recipients"))
    )
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    out = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    for name, length in (("daily_recipients", 1), ("weekly_recipients", 7), ("monthly_recipients", 30)):
        reached = days.select(F.explode(F.sequence("day", F.col("day") + (length - 1))).alias("day"), "recipients")
        merged = reached.groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("recipients")).alias("n"))
        out = out.join(merged.select("day", F.col("n").cast("double").alias(name)), "day", "left")
    return out.fillna(0.0).select(
        F.date_from_unix_date("day").alias("date"), "daily_recipients", "weekly_recipients", "monthly_recipients"
    )


def activity_changes(hourly: DataFrame) -> DataFrame:
    """When each schema's rate of issues shifted for good, as opposed to by chance.

    ``hourly`` is the hourly summary of attestations; hours without a row are 0,
    from the earliest hour of any schema to the latest. See
    :func:`attestlake.functions.changes.change_points` for what counts as a
    shift. Rates are mean issues an hour, up to the neighbouring shifts. A
    schema's series has one row for each hour at most.
    """
    number = _hour_number(F.unix_seconds("hour")).alias("number")
    first, last = hourly.select(number).agg(F.min("number"), F.max("number")).first()
    n = 0 if first is None else last - first + 1

    def changes(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("number")
        places, counts = series["number"].to_numpy() - first, series["total_issued"].to_numpy()
        edges = [0, *change_points(places, counts, n), n]
        rates = [counts[(places >= a) & (places < b)].sum() / (b - a) for a, b in zip(edges, edges[1:])]
        return pd.DataFrame(
            {
                "schema_pda": series["schema_pda"].iloc[0], "number": [first + e for e in edges[1:-1]],
                "rate_before": rates[:-1], "rate_after": rates[1:],
            }
        )

    found = (
        hourly.select("schema_pda", number, "total_issued")
        .groupBy("schema_pda")
        .applyInPandas(changes, "schema_pda string, number long, rate_before double, rate_after double")
    )
    return found.select("schema_pda", F.timestamp_seconds(F.col("number") * HOUR).alias("changed_at"), "rate_before", "rate_after")
