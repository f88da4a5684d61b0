"""Intermediate results in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir`` or set on the context.

    Only a session that runs on one machine may do without: it gets a fresh
    temporary folder. On a cluster a missing setting is an error, as
    executors can't read each other's local disks.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not context.master.startswith("local") or context.master.startswith("local-cluster"):
                raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            folder = tempfile.mkdtemp(prefix="attestlake-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def materialise(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared folder.

    Later plans start from the stored rows, so a lost executor costs no
    recomputation and non-deterministic columns keep their values.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()
