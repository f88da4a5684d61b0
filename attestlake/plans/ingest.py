"""Ingest block rows into raw tables, rejects and hourly rollups.

Batch jobs and micro-batches of a stream share one path, which only appends:

1. of the arriving rows and of those that wait from earlier runs, decode the
   program's instructions that have their block by now and are in no output yet;
2. append each to the one output it belongs to, with its transaction's hash;
3. count the creations and issues of all slots that were touched again, and
   append the counts;
4. keep what found no partner yet (``waiting_*``): instructions without their
   block, blocks and transactions without instructions.

Every instruction is known by its slot and position, so a block that arrives
again, a run that is repeated after a crash at any point, or a stream that
starts over with a new checkpoint adds nothing twice. A block that arrives
late is decoded then, and counts in its own hour. Counts only grow: readers
take the largest of a slot range and sum over the ranges.

Rows are stored with the hash '' if their transaction comes later. Its hash goes
to the small table ``late_hashes``, from which readers of this module fill it in.

One run at a time may write to an output root.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attestlake.operators import rollups
from attestlake.operators.instructions import UNKNOWN, arriving_candidates, is_committed, transaction_hashes
from attestlake.operators.tables import PLACE, TABLE_NAMES, RawTables, decode_rejects, decode_sas
from attestlake.plans.activity import recipient_summaries
from attestlake.plans.pipeline import SasPipeline
from attestlake.sources.appended import DAY, append_rows, read_rows, slot_day
from attestlake.sources.landed import BLOCK_INSTRUCTIONS, BLOCK_TRANSACTIONS, BLOCKS, SCHEMAS, BlockFeed
from attestlake.sources.scratch import materialise

REJECTS = "decode_rejects"
ROW_OUTPUTS = TABLE_NAMES + (REJECTS,)
OUTPUT_NAMES = ROW_OUTPUTS + rollups.ROLLUP_NAMES
# Slots whose creations and issues are counted together, about an hour; it
# divides the slots of a day.
COUNTED_SLOTS = 9_000
RECIPIENTS = "recipients_hourly"
SUMMARIES = T.StructType([T.StructField("hour", T.TimestampType()), T.StructField("recipients", T.BinaryType())])
LATE_HASHES = T.StructType(
    [
        T.StructField("slot", T.LongType()),
        T.StructField("transaction_index", T.IntegerType()),
        T.StructField("late_hash", T.StringType()),
    ]
)


def empty_feed(spark: SparkSession) -> BlockFeed:
    return BlockFeed(*(spark.createDataFrame([], s) for s in (BLOCKS, BLOCK_TRANSACTIONS, BLOCK_INSTRUCTIONS)))


def _row_outputs(decoded: DataFrame) -> dict[str, DataFrame]:
    tables = RawTables.from_decoded(decoded)
    return {name: tables.placed(name) for name in TABLE_NAMES} | {REJECTS: decode_rejects(decoded)}


def _slot_range() -> Column:
    return (F.col("slot") - F.col("slot") % F.lit(COUNTED_SLOTS)).alias("slot_range")


def _counts(tables: RawTables) -> dict[str, DataFrame]:
    """Rollup counts of each range of slots."""
    span = _slot_range()
    return {
        "credentials_summary": rollups.credentials_summary(tables.credentials, span),
        "schemas_summary": rollups.schemas_summary(tables.schemas, span),
        "attestations_hourly_summary": rollups.attestations_hourly_summary(tables.attestations, span),
    }


def _summaries(tables: RawTables) -> dict[str, DataFrame]:
    """Sketches of each range of slots; readers merge them, so later ones add to earlier ones."""
    return {RECIPIENTS: recipient_summaries(tables.attestations, _slot_range())}


_SCHEMAS: dict[str, T.StructType] = {}


def _placed_schemas(spark: SparkSession) -> dict[str, T.StructType]:
    """Columns of each output before storing (analysed once on an empty feed; no job runs)."""
    if not _SCHEMAS:
        decoded = SasPipeline(empty_feed(spark), "").decoded
        outputs = _row_outputs(decoded) | _counts(RawTables.from_decoded(decoded))
        _SCHEMAS.update({name: df.schema for name, df in outputs.items()})
    return _SCHEMAS


def _without(schema: T.StructType, *names: str) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name not in names])


def output_schemas(spark: SparkSession) -> dict[str, T.StructType]:
    """Columns of each output as readers see it."""
    hidden = {name: PLACE for name in TABLE_NAMES} | {REJECTS: PLACE[:1]}
    return {n: _without(s, *hidden.get(n, ["slot_range"])) for n, s in _placed_schemas(spark).items()}


def _stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_rows(spark, root, name, _placed_schemas(spark)[name])


def placed_schema(spark: SparkSession, name: str) -> T.StructType:
    """Columns of one output as stored, for readers of its files."""
    return _placed_schemas(spark)[name]


def stored_tables(spark: SparkSession, root: str) -> RawTables:
    """The five raw tables under ``root``."""
    return RawTables({name: (lambda name=name: _with_hash(spark, root, name)) for name in TABLE_NAMES})


def _with_hash(spark: SparkSession, root: str, name: str) -> DataFrame:
    """An output's rows with the hashes that came later. Reports that don't read
    the hash don't read that table either."""
    late = read_rows(spark, root, "late_hashes", LATE_HASHES)
    late = late.groupBy("slot", "transaction_index").agg(F.max("late_hash").alias("late_hash"))
    rows = _stored(spark, root, name).join(late, ["slot", "transaction_index"], "left")
    filled = F.when(F.col("transaction_hash") == "", F.coalesce("late_hash", F.lit(""))).otherwise(F.col("transaction_hash"))
    return rows.withColumn("transaction_hash", filled).select(*_placed_schemas(spark)[name].names)


def stored_rollup(spark: SparkSession, root: str, name: str) -> DataFrame:
    """An hourly rollup from its stored counts."""
    keys = ["slot_range", *rollups.ROLLUP_KEYS[name]]
    latest = _stored(spark, root, name).groupBy(*keys).agg(*[F.max(c).alias(c) for c in rollups.ROLLUP_COUNTS[name]])
    return rollups.merge_partials(latest, name)


def stored_recipients(spark: SparkSession, root: str) -> DataFrame:
    """Hourly summaries of recipients, each hour in one or more parts."""
    return read_rows(spark, root, RECIPIENTS, SUMMARIES).select("hour", "recipients")


def read_outputs(spark: SparkSession, root: str, register_views: bool = True) -> dict[str, DataFrame]:
    """Every output under ``root``; one never written is empty. Optionally
    registers one temp view for each."""
    out = stored_tables(spark, root).by_name()
    out[REJECTS] = _with_hash(spark, root, REJECTS).drop(PLACE[0])
    out |= {name: stored_rollup(spark, root, name) for name in rollups.ROLLUP_NAMES}
    if register_views:
        for name, df in out.items():
            df.createOrReplaceTempView(name)
    return out


def output_counts(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, rows) for every output under ``root``."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in read_outputs(spark, root).items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _append_all(root: str, outputs: dict[str, DataFrame], others: dict[str, DataFrame]) -> None:
    """Append to several tables side by side: each write is small next to the
    work before it, and would leave the cluster idle on its own. Only the row
    ``outputs`` are large enough for a folder a day."""
    with ThreadPoolExecutor(len(outputs) + len(others)) as pool:
        writes = [pool.submit(append_rows, df, root, name) for name, df in outputs.items()]
        for name, df in others.items():
            slot = next(c for c in ("slot", "slot_range", "block_number") if c in df.columns)
            writes.append(pool.submit(append_rows, df, root, name, slot, by_day=False))
        for write in writes:
            write.result()


def ingest_blocks(feed: BlockFeed, program_id: str, root: str) -> DataFrame:
    """Add the rows of ``feed`` to the outputs under ``root``.

    Returns the row count of every output after the run.
    """
    spark = feed.blocks.sparkSession
    add_blocks(feed, program_id, root)
    return output_counts(spark, root)


def add_blocks(feed: BlockFeed, program_id: str, root: str) -> None:
    """Add the rows of ``feed`` to the outputs under ``root``."""
    spark = feed.blocks.sparkSession
    instructions = feed.instructions.where((F.col("program_id") == F.lit(program_id)) & is_committed())
    # One number for each day of slots: it grows with time, not with rows.
    touched = feed.blocks.select("block_number").union(instructions.select("block_number")).union(
        feed.transactions.select("block_number")
    ).agg(
        F.min("block_number").alias("first"), F.max("block_number").alias("last"),
        F.collect_set(slot_day("block_number")).alias("days"),
    ).first()
    if not touched.days:
        return

    def in_range(df: DataFrame, slot: str = "slot") -> DataFrame:
        first = touched.first - touched.first % COUNTED_SLOTS
        last = touched.last - touched.last % COUNTED_SLOTS + COUNTED_SLOTS - 1
        return df.where(F.col(DAY).isin(touched.days) & F.col(slot).between(first, last)).drop(DAY)

    # All that is read below is listed before the first write, so it holds what earlier runs left.
    waiting = {
        table: in_range(read_rows(spark, root, f"waiting_{table}", SCHEMAS[table]), "block_number")
        for table in ("blocks", "block_transactions", "block_instructions")
    }
    late_hashes = in_range(read_rows(spark, root, "late_hashes", LATE_HASHES))
    stored = {name: in_range(_stored(spark, root, name)) for name in ROW_OUTPUTS}
    known = reduce(
        DataFrame.union,
        [df.select("slot", "position", "transaction_index", "transaction_hash", "timestamp") for df in stored.values()],
    ).withColumnRenamed("slot", "block_number")
    # A stored row also tells its block's time and its transaction's hash to rows that come later.
    blocks = feed.blocks.union(waiting["blocks"]).union(
        known.select("block_number", F.lit(""), F.unix_seconds("timestamp"))
    )
    transactions = feed.transactions.union(waiting["block_transactions"]).union(
        known.where("transaction_hash != ''").select("block_number", "transaction_index", F.array("transaction_hash"))
    ).union(late_hashes.select("slot", "transaction_index", F.array("late_hash")))
    new = instructions.union(waiting["block_instructions"]).join(known, ["block_number", "position"], "left_anti")
    arrived = BlockFeed(blocks, transactions, new.select(*instructions.columns))
    rows = materialise(decode_sas(arriving_candidates(arrived, program_id)))
    decoded = rows.where("timestamp IS NOT NULL")
    outputs = _row_outputs(decoded)

    placed = decoded.where((F.col("instruction_type") != UNKNOWN) | F.col("decode_error").isNotNull())
    placed = placed.select(F.col("slot").alias("block_number"), "transaction_index").union(
        known.select("block_number", "transaction_index")
    )
    keys = ["block_number", "transaction_index"]
    late = (
        known.where("transaction_hash = ''").select(*keys).distinct()
        .join(transaction_hashes(feed.transactions).where("transaction_hash != ''"), keys)
        .select(F.col("block_number").alias("slot"), "transaction_index", F.col("transaction_hash").alias("late_hash"))
    )
    # What waits already isn't stored again.
    place = ["block_number", "position"]
    without_block = rows.where("timestamp IS NULL").select(
        F.col("slot").alias("block_number"), "position", "transaction_index", "instruction_address",
        F.lit(program_id).alias("program_id"), "accounts", "data", F.lit(True).alias("is_committed"),
    )
    waits = {
        "waiting_blocks": feed.blocks.join(
            placed.select("block_number").union(waiting["blocks"].select("block_number")), "block_number", "left_anti"
        ),
        "waiting_block_transactions": feed.transactions.join(
            placed.union(waiting["block_transactions"].select(*keys)), keys, "left_anti"
        ),
        "waiting_block_instructions": without_block.join(waiting["block_instructions"], place, "left_anti").select(
            *instructions.columns
        ),
    }
    tables = RawTables({name: (lambda name=name: stored[name].unionByName(outputs[name])) for name in TABLE_NAMES})
    _append_all(root, outputs, _counts(tables) | _summaries(tables) | waits | {"late_hashes": late})
