"""Mix sources to target weights by systematic sampling.

Every document of a source is expected equally often: the source's target
words over its words. Documents are laid out by size within their source,
expected copies are summed along that order from one random offset, and a
document is taken once for each whole number the sum crosses. Neighbours in
that order are about equally long, so the words taken stay within about one
longest document of the target, whatever the sizes. For small sources that can
still be much, so several random offsets are drawn and the one whose words come
nearest to the target is used.

The running sum needs only a document's place in its source. The rows are
range-partitioned, which also splits a source that holds most of them, and a
place is the count of the earlier partitions plus the place in its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attestlake.llm.rows import WORD
from attestlake.sources.scratch import materialise

WEIGHTS = (5, 2, 1)
EPOCHS = 1.5
MOST_COPIES = 2.0
OFFSETS = 32


def word_count(text: str = "text") -> Column:
    """Words of the text, 0 for a null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, epochs: float = EPOCHS, most: float = MOST_COPIES) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has ``source`` and ``source_size``, one row per source. Sources
    in code-point order, null last, get ``weights`` in turn, repeating, and
    share ``epochs`` times all words by weight. None gets over ``most`` times
    its size; the others share what it leaves, again by weight. So all targets
    are the smaller of that limit and one common level times the weight, and
    the level follows from the sources in the order in which they fill up.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = (
        sizes.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
    )
    everything = Window.partitionBy()
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = (
        epochs * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    ) / F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # The first source that the level doesn't fill sets it for all after it.
    unfilled = F.min(F.when(F.col("level") < F.col("full_at"), F.struct("full_at", "source", "level"))).over(everything)["level"]
    return (
        weighed.withColumn("level", level)
        .withColumn("common", unfilled)
        .select("source", "source_size", F.least("limit", F.coalesce(F.col("common") * F.col("weight"), "limit")).alias("target"))
    )


def take_by_weight(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, epochs: float = EPOCHS, most: float = MOST_COPIES, seed: int = 42
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: ``doc_id``, ``size`` in words,
    ``source_size``, ``target`` (words wanted of its source), ``copies`` and
    ``taken`` (``copies`` times ``size``). A null source is a source of its
    own, a null text has no words, and repeated rows count separately. Equal
    input gives equal results: the offset depends on the source and ``seed``.
    """
    rows = docs.select("doc_id", "source", word_count().alias("size"))
    order = ["source", "size", "doc_id"]
    # The id numbers rows by partition and place, and is stored with them.
    placed = materialise(
        rows.withColumn("tie", F.rand(seed)).repartitionByRange(*order, "tie").sortWithinPartitions(*order).drop("tie").withColumn("at", F.monotonically_increasing_id())
    ).withColumn("part", F.shiftright("at", 33))

    parts = placed.groupBy("source", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"), F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    targets = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, epochs, most)
    targets = targets.withColumnRenamed("source", "name")
    parts = parts.join(targets, parts["source"].eqNullSafe(targets["name"])).select(
        F.col("source").alias("name"), F.col("part").alias("in_part"), "first", "before", "source_size", "target"
    )

    def joined(parts: DataFrame) -> DataFrame:
        return placed.join(parts, (placed["part"] == parts["in_part"]) & placed["source"].eqNullSafe(parts["name"]))

    def copies(offset: Column) -> Column:
        place = F.col("before") + F.col("at") - F.col("first")
        rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
        crossed = F.floor((place + 1) * rate + offset) - F.floor(place * rate + offset)
        return F.least(crossed, F.lit(int(most))).cast("long")

    def drawn(n: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(n), "name"), F.lit(1 << 30)) / float(1 << 30)

    tried = [F.abs(F.sum(copies(drawn(n)) * F.col("size")) - F.first("target")) for n in range(OFFSETS)]
    misses = joined(parts).groupBy("name").agg(*[m.alias(f"miss{n}") for n, m in enumerate(tried)])
    nearest = F.least(*[F.struct(F.col(f"miss{n}").alias("miss"), drawn(n).alias("offset")) for n in range(OFFSETS)])["offset"]
    offsets = misses.select(F.col("name").alias("of"), nearest.alias("offset"))
    parts = parts.join(offsets, parts["name"].eqNullSafe(offsets["of"]))
    return (
        joined(parts)
        .withColumn("copies", copies(F.col("offset")))
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def mix_sources(docs: DataFrame, **settings: object) -> DataFrame:
    """``docs`` with every document repeated as often as the mix takes it.

    Settings are those of :func:`take_by_weight`. Rows that share an id are
    all taken as often as the one of them that is taken most.
    """
    copies = take_by_weight(docs, **settings).groupBy("doc_id").agg(F.max("copies").alias("_copies")).where("_copies > 0")
    copies = copies.withColumnRenamed("doc_id", "_taken")
    joined = docs.join(copies, docs["doc_id"].eqNullSafe(copies["_taken"]))
    return joined.select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")).drop("_copy")
