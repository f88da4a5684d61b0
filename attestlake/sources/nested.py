"""Nested block files, as a block feed delivers them, flattened to the
three landed tables.

A delivered block is one record: a ``header`` (slot number, hash, time in
epoch seconds), a ``transactions`` array and an ``instructions`` array,
either of which may be missing. Flattening is a per-block ``explode``; the
instruction's place in the array becomes its ``position``. A missing
commit flag stays NULL, which the decode treats as committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attestlake.sources.landed import BlockFeed

NESTED_BLOCK = T.StructType(
    [
        T.StructField(
            "header",
            T.StructType(
                [
                    T.StructField("number", T.LongType()),
                    T.StructField("hash", T.StringType()),
                    T.StructField("timestamp", T.LongType()),
                ]
            ),
        ),
        T.StructField(
            "transactions",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("transactionIndex", T.IntegerType()),
                        T.StructField("signatures", T.ArrayType(T.StringType())),
                    ]
                )
            ),
        ),
        T.StructField(
            "instructions",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("transactionIndex", T.IntegerType()),
                        T.StructField("instructionAddress", T.ArrayType(T.IntegerType())),
                        T.StructField("programId", T.StringType()),
                        T.StructField("accounts", T.ArrayType(T.StringType())),
                        T.StructField("data", T.StringType()),
                        T.StructField("isCommitted", T.BooleanType()),
                    ]
                )
            ),
        ),
    ]
)


def read_nested_blocks(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Nested block records (JSON lines or Parquet) with the fixed schema."""
    return spark.read.schema(NESTED_BLOCK).format(fmt).load(path)


def flatten_blocks(nested: DataFrame) -> BlockFeed:
    """Nested block records -> the three flat block tables."""
    blocks = nested.select(
        F.col("header.number").alias("block_number"),
        F.col("header.hash").alias("block_hash"),
        F.col("header.timestamp").alias("block_time"),
    )
    transactions = nested.select(
        F.col("header.number").alias("block_number"), F.explode("transactions").alias("t")
    ).select(
        "block_number",
        F.col("t.transactionIndex").alias("transaction_index"),
        F.col("t.signatures").alias("signatures"),
    )
    instructions = nested.select(
        F.col("header.number").alias("block_number"), F.posexplode("instructions").alias("position", "i")
    ).select(
        "block_number",
        "position",
        F.col("i.transactionIndex").alias("transaction_index"),
        F.col("i.instructionAddress").alias("instruction_address"),
        F.col("i.programId").alias("program_id"),
        F.col("i.accounts").alias("accounts"),
        F.col("i.data").alias("data"),
        F.col("i.isCommitted").alias("is_committed"),
    )
    return BlockFeed(blocks, transactions, instructions)
