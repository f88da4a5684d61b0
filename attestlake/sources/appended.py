"""Parquet tables that only grow, most of them partitioned by day of slots.

Rows are appended and never rewritten or removed, so readers need no version
filter and a scan of some slots opens only the files of their days. Files are
sorted by slot: within a day, row groups outside a slot range are skipped.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# About one day of slots.
DAY_SLOTS = 216_000
DAY = "slot_day"


def slot_day(slot: Column | str) -> Column:
    return F.floor((F.col(slot) if isinstance(slot, str) else slot) / F.lit(DAY_SLOTS)).cast("long")


def append_rows(df: DataFrame, root: str, table: str, slot: str = "slot", by_day: bool = True) -> None:
    """Append ``df`` to ``<root>/<table>``. Rows are gathered by day, so that a
    backfill leaves few files in each; adaptive execution splits a large day.
    Small tables do without a folder for each day."""
    with_day = df.withColumn(DAY, slot_day(slot))
    rows = with_day.hint("rebalance", DAY) if by_day else with_day.hint("rebalance")
    writer = rows.sortWithinPartitions(DAY, slot).write.mode("append").option("compression", "zstd")
    (writer.partitionBy(DAY) if by_day else writer).parquet(os.path.join(root, table))


def read_rows(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """All rows of a table with their ``slot_day``. A table never written is empty,
    which the optimizer can see, so that joins with it move no rows."""
    full = T.StructType([*schema.fields, T.StructField(DAY, T.LongType())])
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(root, table))
    if not location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location):
        return spark.createDataFrame([], full).where(F.lit(False))
    return spark.read.schema(full).parquet(os.path.join(root, table))
