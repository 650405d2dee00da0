"""Readers for the landed tables, each with an explicit schema (no inference)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The message topic in the shape of a Kafka source row.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("collector_id", T.IntegerType()),
        T.StructField("pass_started_at", T.TimestampType()),
        T.StructField("rid", T.IntegerType()),
        T.StructField("mode", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("collector_id", T.IntegerType()),
        T.StructField("pass_started_at", T.TimestampType()),
        T.StructField("bvid", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

CATEGORY_SCHEMA = T.StructType(
    [
        T.StructField("rid", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("category_order", T.IntegerType()),
    ]
)

STATE_SCHEMA = T.StructType(
    [T.StructField("bvid", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("view", "like", "coin", "favorite", "danmaku", "reply", "share")]
    + [T.StructField("updated_at", T.TimestampType())]
)

SCHEMAS = {
    "snapshot_messages": TOPIC_SCHEMA,
    "listing_responses": LISTING_SCHEMA,
    "detail_responses": DETAIL_SCHEMA,
    "video_categories": CATEGORY_SCHEMA,
    "scorer_state": STATE_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet table at ``path``, or None if nothing was written there yet. Any other
    failure to read is an error, so that a job never takes lost access for an empty table."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def spread(df: DataFrame) -> DataFrame:
    """Use every core on a table that arrives in fewer splits than the cluster has cores
    (a few large row groups). Large inputs already have more splits than cores and pass
    through unchanged; decoding the topic is CPU-bound, so this pays off for small ones."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def snapshot_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, "snapshot_messages"))


def listing_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, "listing_responses"))


def detail_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, "detail_responses"))


def video_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "video_categories")


def scorer_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "scorer_state")
