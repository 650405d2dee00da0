"""Session settings the jobs rely on, and the shared folder for durable intermediate data."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare_session(spark: SparkSession) -> SparkSession:
    """Session semantics the jobs rely on: instants, calendar dates, hours and text
    renderings are UTC; a JSON object with a repeated member keeps the last value, as
    the collector's JSON parser does."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def tune(spark: SparkSession) -> SparkSession:
    """Runtime settings for the batch jobs: adaptive execution with skew handling."""
    prepare_session(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints, state tables and lineage cuts all live under it, so they
    survive the loss of any executor or of the driver host.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder the cluster can reach"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/trendrank/{name}-{uuid.uuid4().hex[:12]}"


def has_checkpoint_dir(spark: SparkSession) -> bool:
    return bool(spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as a parquet table in the shared checkpoint folder and continue
    from the written copy. A plan with several branches over it (key statistics, the
    ordered scan, slice tails) then reads compact, column-pruned stored rows instead of
    recomputing the input (for the topic, decoding every message again), and the lineage
    is cut, so a lost executor costs a re-read rather than a recomputation. Without a
    checkpoint folder (a local session) the plan is left as it is."""
    spark = df.sparkSession
    if not has_checkpoint_dir(spark):
        return df
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
