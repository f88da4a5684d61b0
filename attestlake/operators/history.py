"""What was in force when something happened: the last event before a row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attestlake.sources.scratch import materialise

# Slots searched by one task for one key, about an hour.
SPAN_SLOTS = 9_000


def last_event_before(rows: DataFrame, events: DataFrame, key: str, value: str) -> DataFrame:
    """``rows`` with the ``value`` of the last event of the same key before each.

    Both inputs have ``key``, ``slot`` and ``position``, which order them; an
    event at the very place of a row counts as before it. ``value`` is a
    struct column of ``events``, NULL for rows without an earlier event.

    A key may hold any share of the rows: each hour of a key is searched on
    its own, and starts from the last event of the hours before it. Only one
    event for each hour is compared across hours.
    """
    columns = rows.columns
    span = F.floor(F.col("slot") / F.lit(SPAN_SLOTS)).alias("__span")
    place = F.struct("slot", "position").alias("__place")
    # Stored, as it is read twice and often holds decoded rows.
    both = materialise(
        rows.select(key, span, place, F.struct(*columns).alias("__row")).unionByName(
            events.select(key, span, place, value), allowMissingColumns=True
        )
    )
    in_order = Window.partitionBy(key, "__span").orderBy("__place", F.col("__row").isNotNull())
    within = both.withColumn("__within", F.last(value, ignorenulls=True).over(in_order)).where("__row IS NOT NULL")

    event_place = F.when(F.col(value).isNotNull(), F.col("__place"))
    spans = both.groupBy(key, "__span").agg(F.max_by(value, event_place).alias("__latest"))
    earlier = Window.partitionBy(key).orderBy("__span").rowsBetween(Window.unboundedPreceding, -1)
    before = spans.select(key, "__span", F.last("__latest", ignorenulls=True).over(earlier).alias("__before"))
    return within.join(before, [key, "__span"], "left").select(
        "__row.*", F.coalesce("__within", "__before").alias(value)
    )
