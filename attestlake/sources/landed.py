"""Readers for landed chain data, with fixed schemas (no inference).

The block feed of one program lands as three tables: ``blocks`` (one row
per delivered block), ``block_transactions`` and ``block_instructions``.
Log messages land as ``program_logs`` and periodic account reads as
``account_snapshots``, reads made on demand as ``account_audits``. A landing folder holds each table as
``<folder>/<table>.parquet`` (a file or a folder of parts), or as JSON
lines in ``<table>.json``.

A block may be delivered more than once, as identical copies of all its
rows; the operators keep one row per natural key (block and position for
instructions), while identical instructions at different positions all
count.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCKS = T.StructType(
    [
        T.StructField("block_number", T.LongType()),
        T.StructField("block_hash", T.StringType()),
        T.StructField("block_time", T.LongType()),
    ]
)
BLOCK_TRANSACTIONS = T.StructType(
    [
        T.StructField("block_number", T.LongType()),
        T.StructField("transaction_index", T.IntegerType()),
        T.StructField("signatures", T.ArrayType(T.StringType())),
    ]
)
BLOCK_INSTRUCTIONS = T.StructType(
    [
        T.StructField("block_number", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("transaction_index", T.IntegerType()),
        T.StructField("instruction_address", T.ArrayType(T.IntegerType())),
        T.StructField("program_id", T.StringType()),
        T.StructField("accounts", T.ArrayType(T.StringType())),
        T.StructField("data", T.StringType()),
        T.StructField("is_committed", T.BooleanType()),
    ]
)
PROGRAM_LOGS = T.StructType(
    [
        T.StructField("block_number", T.LongType()),
        T.StructField("transaction_index", T.IntegerType()),
        T.StructField("log_index", T.IntegerType()),
        T.StructField("instruction_address", T.ArrayType(T.IntegerType())),
        T.StructField("program_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)
ACCOUNT_SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_slot", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("lamports", T.LongType()),
        T.StructField("data", T.BinaryType()),
    ]
)

SCHEMAS = {
    "blocks": BLOCKS,
    "block_transactions": BLOCK_TRANSACTIONS,
    "block_instructions": BLOCK_INSTRUCTIONS,
    "program_logs": PROGRAM_LOGS,
    "account_snapshots": ACCOUNT_SNAPSHOTS,
    "account_audits": ACCOUNT_SNAPSHOTS,
}


def table_path(folder: str, table: str, fmt: str = "parquet") -> str:
    return os.path.join(folder, f"{table}.{fmt}")


def read_table(spark: SparkSession, folder: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one landed table with its fixed schema; ``fmt`` is ``parquet``
    or ``json`` (JSON lines), the file or folder being ``<table>.<fmt>``."""
    return spark.read.schema(SCHEMAS[table]).format(fmt).load(table_path(folder, table, fmt))


@dataclass(frozen=True)
class BlockFeed:
    """The three block tables of one program's feed."""

    blocks: DataFrame
    transactions: DataFrame
    instructions: DataFrame

    def slot_range(self, from_slot: int | None = None, to_slot: int | None = None) -> BlockFeed:
        """Keep blocks with ``from_slot <= block_number <= to_slot``.

        Both bounds are inclusive and optional. The predicate reaches the
        Parquet scan of all three tables, so row groups outside the range
        are skipped.
        """

        def cut(df: DataFrame) -> DataFrame:
            if from_slot is not None:
                df = df.where(F.col("block_number") >= F.lit(from_slot))
            if to_slot is not None:
                df = df.where(F.col("block_number") <= F.lit(to_slot))
            return df

        return BlockFeed(cut(self.blocks), cut(self.transactions), cut(self.instructions))


def read_blocks(
    spark: SparkSession,
    folder: str,
    from_slot: int | None = None,
    to_slot: int | None = None,
    fmt: str = "parquet",
) -> BlockFeed:
    """Scan a slot range of the landed block feed in ``folder``."""
    feed = BlockFeed(
        read_table(spark, folder, "blocks", fmt),
        read_table(spark, folder, "block_transactions", fmt),
        read_table(spark, folder, "block_instructions", fmt),
    )
    return feed.slot_range(from_slot, to_slot)
