"""Streaming ingest of landed block files with Structured Streaming.

The three block tables are read as file streams with fixed schemas and
unioned into one tagged stream, so one micro-batch sees whatever rows of
each table arrived. Each micro-batch goes through the path of the batch job
(:func:`attestlake.plans.ingest.add_blocks`), which adds every instruction
once: rows of one block may arrive in different micro-batches, late, or
again, and the stream may restart from its checkpoint or with a new one.
There is no watermark, so nothing is dropped for lateness. Batch jobs may
add to the same output root while the stream is stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from attestlake.plans.ingest import add_blocks, output_counts
from attestlake.sources.landed import SCHEMAS, BlockFeed, table_path

FEED_TABLES = ("blocks", "block_transactions", "block_instructions")


def read_table_stream(
    spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """File stream of one landed table, fixed schema. ``<table>.<fmt>``
    may be a folder of part files or, for a single file, is picked out of
    ``folder`` by name."""
    path = table_path(folder, table, fmt)
    reader = spark.readStream.schema(SCHEMAS[table]).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isdir(path):
        return reader.load(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).load(folder)


def tagged_union(streams: dict[str, DataFrame]) -> DataFrame:
    """One stream of the three tables' rows, with a ``feed_table`` tag."""
    out = None
    for table, df in streams.items():
        tagged = df.withColumn("feed_table", F.lit(table))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def _rows_of(batch: DataFrame, table: str) -> DataFrame:
    cols = [f.name for f in SCHEMAS[table].fields]
    return batch.where(F.col("feed_table") == F.lit(table)).select(*cols)


def add_batches(program_id: str, root: str, from_slot: int | None = None, to_slot: int | None = None):
    """``foreachBatch`` handler that adds each micro-batch to the outputs."""

    def add(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        try:
            feed = BlockFeed(*(_rows_of(batch, table) for table in FEED_TABLES))
            add_blocks(feed.slot_range(from_slot, to_slot), program_id, root)
        finally:
            batch.unpersist()

    return add


def start_ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    checkpoint: str,
    program_id: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    from_slot: int | None = None,
    to_slot: int | None = None,
    processing_time: str | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Start the ingest stream. Bounded (``available_now``) runs process
    every file present and stop; otherwise it runs until stopped. The slot
    bounds are inclusive and optional."""
    streams = {t: read_table_stream(spark, landing_dir, t, max_files_per_trigger, fmt) for t in FEED_TABLES}
    writer = (
        tagged_union(streams)
        .writeStream.foreachBatch(add_batches(program_id, root, from_slot, to_slot))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    checkpoint: str,
    program_id: str,
    **options,
) -> DataFrame:
    """Bounded run: ingest all available files, then return the row count
    of every output, exactly as the batch job reports them."""
    query = start_ingest_stream(spark, landing_dir, root, checkpoint, program_id, available_now=True, **options)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return output_counts(spark, root)

