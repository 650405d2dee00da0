"""How fast engagement fades with a video's age, measured from past snapshots."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendrank.config import COUNTERS, DEFAULT_SCORING, WIRE_ZONE, ScoringSettings
from trendrank.functions.scoring import raw_delta_sum
from trendrank.functions.times import hours_between
from trendrank.operators import scoring

PUBLISH_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def wire_publish_time(text: Column) -> Column:
    """The instant of a message's publication text, null unless it is a valid time."""
    return F.when(text.rlike(PUBLISH_TIME_PATTERN), F.concat(text, F.lit(WIRE_ZONE)).try_cast("timestamp"))


def hourly_rates(raw: DataFrame, max_age_hours: int = 720, settings: ScoringSettings = DEFAULT_SCORING) -> DataFrame:
    """``(category, age, rate)``: engagement gained per hour by videos of that age, in whole
    hours since publication. A gain counts over the time since the video was last seen, so
    a snapshot needs an earlier one that was also collected earlier."""
    live = scoring.records(raw).filter(scoring.is_live(settings)).select(
        "partition", "offset", "timestamp", "bvid", "category", "collect_ts", wire_publish_time(F.col("pubdate")).alias("published"), *COUNTERS
    )
    seen = scoring.with_deltas(live.filter(F.col("bvid").isNotNull()), carry=["collect_ts"])
    age = F.floor(hours_between(F.col("collect_ts"), F.col("published")))
    aged = seen.filter(F.col("prev_collect_ts") < F.col("collect_ts")).select(
        "category", age.alias("age"), raw_delta_sum().alias("gain"), hours_between(F.col("collect_ts"), F.col("prev_collect_ts")).alias("span")
    )
    grouped = aged.filter(F.col("age").between(0, max_age_hours)).groupBy("category", "age")
    return grouped.agg((F.sum("gain") / F.sum("span")).alias("rate"))


def fit_decay_rate(raw: DataFrame, max_age_hours: int = 720, settings: ScoringSettings = DEFAULT_SCORING) -> DataFrame:
    """Each category's decay rate per hour of age, to set :class:`ScoringSettings`: minus the
    slope of the least-squares line through the logarithms of its hourly rates, one point
    per age. Ages without a gain are left out, and so are categories with a single age."""
    points = hourly_rates(raw, max_age_hours, settings).filter(F.col("rate") > 0)
    fit = points.groupBy("category").agg(F.count("*").alias("ages"), (-F.regr_slope(F.ln("rate"), F.col("age"))).alias("decay_rate"))
    half_life = F.when(F.col("decay_rate") > 0, F.lit(math.log(2)) / F.col("decay_rate"))
    return fit.filter(F.col("ages") > 1).withColumn("half_life_hours", half_life)
