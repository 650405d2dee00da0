"""Checks the message topic against listings that were landed independently of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendrank.config import DEFAULT_SKEW, SkewSettings
from trendrank.functions.times import MICROS_PER_HOUR
from trendrank.operators.ordered import with_carried


def last_published(listed: DataFrame, live: DataFrame, hours: int = 24, skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """Each row of ``listed`` (``bvid``, ``collect_ts``, ``view`` and others) with the last
    row of ``live`` (live snapshots) of the same video that had arrived by then, at most
    ``hours`` before: its ``partition`` and ``offset``, its age ``age_us`` and ``view_gap``,
    how many more views were listed. All four are null for an unmatched row.

    Both tables are put in one order of time per video and the last arrival is carried
    forward, so a row meets one other row however many the video has, and a hot video is
    split like any other ordered scan.
    """
    arrived = F.struct("timestamp", "partition", "offset", F.coalesce("view", F.lit(0)).alias("view"))
    topic = live.filter(F.col("bvid").isNotNull()).select(
        "bvid", F.col("timestamp").alias("at"), "partition", "offset", F.lit(False).alias("is_listed"), arrived.alias("message")
    )
    rows = listed.select(
        "bvid", F.col("collect_ts").alias("at"), F.lit(True).alias("is_listed"), F.struct(*listed.columns).alias("row")
    )
    # At the same instant the message comes first.
    both = topic.unionByName(rows, allowMissingColumns=True)
    filled = with_carried(both, F.coalesce("bvid", F.lit("")), ["at", "is_listed", "partition", "offset"], "message", "last", skew=skew)
    age = F.unix_micros("at") - F.unix_micros("last.timestamp")
    recent = (age <= hours * MICROS_PER_HOUR) & F.col("bvid").isNotNull()
    match = {
        "partition": F.col("last.partition"),
        "offset": F.col("last.offset"),
        "age_us": age,
        "view_gap": F.col("row.view") - F.col("last.view"),
    }
    return filled.filter("is_listed").select("row.*", *[F.when(recent, value).alias(name) for name, value in match.items()])


def unmatched_by_round(matched: DataFrame) -> DataFrame:
    """Listed and unmatched videos per collector, round and category."""
    return matched.groupBy("collector_id", "round_id", "category").agg(
        F.count("*").alias("listed"), F.count_if(F.col("age_us").isNull()).alias("unmatched")
    )
