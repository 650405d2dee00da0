"""Batch jobs that write their results: each is safe to rerun over the same input.

* Histories grow by appending the rows whose keys they lack, so input may come whole, in
  parts or again, and each row is kept once.
* Reports use dynamic partition overwrite, so a rerun replaces exactly the partitions it
  produces (no duplicates, nothing lost elsewhere).
* State tables are versioned folders: a run reads the newest version and writes the next
  one, so a failed run leaves the previous version intact.
* Incremental ingestion keeps a ledger of processed responses and skips them on restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.config import DEFAULT_COLLECTOR, DEFAULT_SCORING, CollectorSettings, ScoringSettings
from trendrank.functions.times import utc_date
from trendrank.operators import ingest, reports, scoring, state
from trendrank.sources import messages
from trendrank.sources.tables import read_if_written

ARCHIVE_COLUMNS = (
    "partition",
    "offset",
    "timestamp",
    *messages.WIRE_COLUMNS,
    "collect_ts",
    "collect_date",
)


def overwrite_partitions(df: DataFrame, path: str, partitions: list[str], sort: list[str] | None = None) -> None:
    """Replace the partitions present in ``df`` under ``path``; others stay untouched.

    Each task sorts its own rows by the partition columns (then ``sort``) and writes one
    file per partition value it holds, so no single task ever receives a whole date or
    round, however large; files within a partition are sorted."""
    df = df.sortWithinPartitions(*partitions, *(sort or []))
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def append_new(df: DataFrame, path: str, keys: list[str], partitions: list[str], sort: list[str] | None = None) -> None:
    """Append the rows of ``df`` whose ``keys`` the table at ``path`` does not hold yet. Only
    the key columns of the table are read."""
    written = read_if_written(df.sparkSession, path)
    if written is not None:
        df = df.join(written.select(*keys), keys, "left_anti")
    df.sortWithinPartitions(*partitions, *(sort or [])).write.mode("append").partitionBy(*partitions).parquet(path)


def archive_decoded_snapshots(raw: DataFrame, out_dir: str) -> None:
    """Land the topic as a typed history table partitioned by UTC collection date, plus a
    quarantine table of the records that cannot be scored (with the reason)."""
    decoded = messages.with_collect_ts(messages.decode_messages(raw))
    archive = decoded.withColumn("collect_date", utc_date(F.col("collect_ts"))).select(*ARCHIVE_COLUMNS)
    append_new(archive, f"{out_dir}/snapshots", ["partition", "offset"], ["collect_date"], sort=["timestamp", "partition", "offset"])
    quarantine = messages.quarantine_reasons(raw).withColumn("quarantine_date", utc_date(F.col("timestamp")))
    append_new(quarantine, f"{out_dir}/quarantine", ["partition", "offset"], ["quarantine_date"])


def read_archive(spark: SparkSession, out_dir: str) -> DataFrame:
    table = spark.read.parquet(f"{out_dir}/snapshots")
    return table.withColumn("collect_date", F.col("collect_date").cast("date")).select(*ARCHIVE_COLUMNS)


def write_scored_log(raw: DataFrame, out_dir: str, settings: ScoringSettings = DEFAULT_SCORING) -> None:
    """Score the whole log and write it partitioned by UTC collection date."""
    scored = scoring.score_snapshot_log(raw, settings).withColumn("collect_date", utc_date(F.col("collect_ts")))
    overwrite_partitions(scored, f"{out_dir}/scored_snapshots", ["collect_date"])


def write_round_reports(raw: DataFrame, out_dir: str, settings: ScoringSettings = DEFAULT_SCORING) -> None:
    """Both per-round reports, partitioned by round id (a rerun replaces each round's rows),
    sorted by rank / category and rank. A round's report is a few rows per category, so it
    goes to one file."""
    scored = scoring.scored_snapshots(raw, settings)
    board = reports.category_leaderboard(scored).select(*reports.CATEGORY_REPORT_COLUMNS)
    top = reports.top_videos(scored, settings.top_n).select(*reports.TOP_VIDEO_COLUMNS)
    overwrite_partitions(board.repartition("round_id"), f"{out_dir}/round_category_reports", ["round_id"], sort=["rank"])
    overwrite_partitions(top.repartition("round_id"), f"{out_dir}/round_top_videos", ["round_id"], sort=["category", "rn"])


def read_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    cols = reports.CATEGORY_REPORT_COLUMNS if name == "round_category_reports" else reports.TOP_VIDEO_COLUMNS
    df = spark.read.parquet(f"{out_dir}/{name}").withColumn("round_id", F.col("round_id").cast("bigint"))
    return df.select(*cols)


def _latest_version(spark: SparkSession, path: str) -> int | None:
    versions = read_if_written(spark, path)
    return None if versions is None else versions.agg(F.max("version")).first()[0]


def read_state(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version of a versioned state table, or None when none exists."""
    version = _latest_version(spark, path)
    if version is None:
        return None
    return spark.read.parquet(path).filter(F.col("version") == version).drop("version")


def write_state(df: DataFrame, path: str) -> int:
    """Write ``df`` as the next version of a state table; returns the version number."""
    current = _latest_version(df.sparkSession, path)
    version = 0 if current is None else current + 1
    overwrite_partitions(df.withColumn("version", F.lit(version)), path, ["version"])
    return version


def upsert_state(raw: DataFrame, saved: DataFrame, state_path: str) -> int:
    """Merge the log's newest observations into ``saved`` and write the next version.
    Merging the same input again yields the same rows, so reruns change nothing."""
    merged = state.upsert_last_seen(saved, state.last_observed(scoring.live_snapshots(raw)))
    return write_state(merged.select(*state.STATE_COLUMNS), state_path)


def resume_scoring(raw: DataFrame, state_path: str, seed: DataFrame, out_dir: str, settings: ScoringSettings = DEFAULT_SCORING) -> None:
    """Score the log measuring gains from the saved last-seen counters (``seed`` when no
    version exists yet), append the scores of records that have none yet, then persist the
    advanced state for the next run."""
    spark = raw.sparkSession
    saved = read_state(spark, state_path)
    saved = seed.select(*state.STATE_COLUMNS) if saved is None else saved
    deltas = scoring.with_deltas(scoring.live_snapshots(raw, settings), baseline=saved.select("bvid", *state.COUNTERS))
    scored = scoring.with_scores(deltas, settings).select(*scoring.SCORE_LOG_COLUMNS)
    scored = scored.withColumn("collect_date", utc_date(F.col("collect_ts")))
    append_new(scored, f"{out_dir}/scored", ["partition", "offset"], ["collect_date"])
    upsert_state(raw, saved, state_path)


def ingest_new_passes(
    listings: DataFrame,
    categories: DataFrame,
    out_dir: str,
    settings: CollectorSettings = DEFAULT_COLLECTOR,
    stat_details: DataFrame | None = None,
    view_details: DataFrame | None = None,
) -> DataFrame:
    """Collector job over landed responses: turns those not yet in the ledger into wire
    messages, rejected items with their reason, and zero / non-zero counts per response; then
    records the responses. Returns all messages so far (:func:`ingested_messages`).

    ``listings`` may be everything landed or only what is new, and a pass may land late or
    in parts: its number is settled when its first response is seen and never changes.
    """
    spark = listings.sparkSession
    passes = ["collector_id", "pass_started_at"]
    done = read_if_written(spark, f"{out_dir}/responses")
    new = listings if done is None else listings.join(done.select("response_id"), "response_id", "left_anti")
    # Numbers are written first, so a run that is repeated after a crash uses the same ones.
    ingest.continue_rounds(new, read_if_written(spark, f"{out_dir}/passes")).write.mode("append").parquet(f"{out_dir}/passes")
    rounds = spark.read.parquet(f"{out_dir}/passes")

    built = ingest.build_snapshots(new, categories, settings, stat_details, view_details)
    built = built.join(rounds, passes, "left").persist()
    try:
        kept = built.filter(~F.col("is_zero")) if settings.drop_zero else built
        accepted = ingest.snapshot_messages(kept.filter(F.col("reject_reason").isNull()))
        by_round, item = ["collector_id", "round_id"], ["response_id", "position"]
        append_new(accepted, f"{out_dir}/messages", item, by_round, sort=item)
        rejected = built.filter(F.col("reject_reason").isNotNull()).select(*by_round, *item, "bvid", "reject_reason")
        append_new(rejected, f"{out_dir}/rejected", item, by_round)
        counts = built.groupBy(*by_round, "response_id", "category").agg(
            F.count_if(~F.col("is_zero")).alias("nonzero"), F.count_if(F.col("is_zero")).alias("zero")
        )
        append_new(counts, f"{out_dir}/zero_counts", ["response_id"], by_round)
        landed = new.select("response_id", *passes, "fetched_at").dropDuplicates(["response_id"])
        append_new(landed, f"{out_dir}/responses", ["response_id"], [], sort=["response_id"])
    finally:
        built.unpersist()
    return ingested_messages(spark, out_dir, settings)


def ingested_messages(spark: SparkSession, out_dir: str, settings: CollectorSettings = DEFAULT_COLLECTOR) -> DataFrame:
    """The messages of all ingested passes, each pass with its marker. With ``dedup``, only
    each collector's first message per video."""
    landed = spark.read.parquet(f"{out_dir}/responses")
    markers = ingest.marker_messages(ingest.round_markers(landed, spark.read.parquet(f"{out_dir}/passes")))
    snapshots = read_if_written(spark, f"{out_dir}/messages")
    if snapshots is None:
        return markers
    return (ingest.first_seen(snapshots) if settings.dedup else snapshots).unionByName(markers)
