"""Intermediate results that outlive an executor."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``, which all executors share. Only a session
    that has none, such as one on a single machine, gets a temporary folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = tempfile.mkdtemp(prefix="checkpoints-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared folder. Its lineage ends there, and
    Spark removes the files once nothing refers to them (if the session's
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on)."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
