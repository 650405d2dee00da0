"""Streaming queries run to completion over the landed topic table.

Each function streams ``snapshot_messages`` from ``base_dir`` through the job with an
``availableNow`` trigger, under a fresh folder in the session's shared checkpoint root,
waits for it to drain, and returns what the sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trendrank.session import prepare_session, work_dir
from trendrank.sources.tables import TOPIC_SCHEMA, table_path
from trendrank.streaming import jobs


def _source(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    jobs.use_rocksdb_state(spark)
    return jobs.file_topic_stream(spark, table_path(base_dir, "snapshot_messages"))


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")


def land_message_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out = work_dir(spark, "land_message_stream")
    _finish(jobs.land_message_stream(_source(spark, base_dir), f"{out}/table", f"{out}/checkpoint"))
    return spark.read.schema(TOPIC_SCHEMA).parquet(f"{out}/table")


def stream_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    out = work_dir(spark, "stream_deltas")
    _finish(jobs.stream_deltas(_source(spark, base_dir), f"{out}/table", f"{out}/checkpoint"))
    return jobs.read_deltas(spark, f"{out}/table")


def stream_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    out = work_dir(spark, "stream_first_seen")
    _finish(jobs.stream_first_seen(_source(spark, base_dir), f"{out}/table", f"{out}/checkpoint"))
    return jobs.read_first_seen(spark, f"{out}/table")


def stream_round_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    out = work_dir(spark, "stream_round_reports")
    _finish(jobs.stream_round_reports(_source(spark, base_dir), f"{out}/reports", f"{out}/checkpoint"))
    return jobs.read_round_reports(spark, f"{out}/reports")


def _latest_round(spark: SparkSession, base_dir: str, report: str) -> DataFrame:
    out = work_dir(spark, "stream_latest_round_reports")
    _finish(jobs.stream_latest_round_reports(_source(spark, base_dir), f"{out}/reports", f"{out}/checkpoint"))
    return jobs.read_trigger_reports(spark, f"{out}/reports", report)


def stream_latest_round_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return _latest_round(spark, base_dir, "category_reports")


def stream_latest_round_top_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    return _latest_round(spark, base_dir, "top_videos")


def windowed_stream_with_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    out = work_dir(spark, "windowed_stream_with_watermark")
    _finish(jobs.windowed_slots_stream(_source(spark, base_dir), f"{out}/slots", f"{out}/checkpoint"))
    return jobs.sliding_from_slots(spark.read.parquet(f"{out}/slots"))


__all__ = [
    "land_message_stream",
    "stream_deltas",
    "stream_first_seen",
    "stream_round_reports",
    "stream_latest_round_reports",
    "stream_latest_round_top_videos",
    "windowed_stream_with_watermark",
]
