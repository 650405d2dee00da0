"""Jobs that write results can be rerun over the same input without duplicating or losing
rows, and input that arrives late or in parts gives what one run over all of it gives."""

from __future__ import annotations

import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from compare import assert_same
from trendrank.operators import replay, scoring
from trendrank.plans import jobs, topic_sql
from trendrank.session import prepare_session
from trendrank.sources import tables
from trendrank.streaming.jobs import latest_round_writer, read_trigger_reports


def test_archive_rerun_is_idempotent(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "odd")
    prepare_session(spark)
    raw = tables.snapshot_messages(spark, base)
    jobs.archive_decoded_snapshots(raw, scratch_dir)
    jobs.archive_decoded_snapshots(raw, scratch_dir)
    assert_same(jobs.read_archive(spark, scratch_dir), base, topic_sql.ARCHIVED_RECORDS)
    quarantined = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert quarantined.count() == quarantined.select("partition", "offset").distinct().count() > 0
    scored = scoring.scored_from_archive(jobs.read_archive(spark, scratch_dir)).select(*scoring.SCORE_LOG_COLUMNS)
    assert_same(scored, base, topic_sql.SCORED_SNAPSHOT_LOG)


def test_round_reports_rerun_replaces_rounds(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "sf0.001")
    prepare_session(spark)
    raw = tables.snapshot_messages(spark, base)
    jobs.write_round_reports(raw, scratch_dir)
    jobs.write_round_reports(raw, scratch_dir)
    assert_same(jobs.read_report(spark, scratch_dir, "round_category_reports"), base, topic_sql.CATEGORY_LEADERBOARD_PER_ROUND)
    assert_same(jobs.read_report(spark, scratch_dir, "round_top_videos"), base, topic_sql.TOP_VIDEOS_PER_ROUND)


def test_state_upsert_rerun_is_stable(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "sf0.001")
    prepare_session(spark)
    raw = tables.snapshot_messages(spark, base)
    path = f"{scratch_dir}/state"
    jobs.upsert_state(raw, tables.scorer_state(spark, base), path)
    first = jobs.read_state(spark, path)
    assert_same(first, base, topic_sql.LAST_SEEN_AFTER_MERGE)
    jobs.upsert_state(raw, first, path)
    second = jobs.read_state(spark, path)
    assert second.exceptAll(first).count() == 0 and first.exceptAll(second).count() == 0


def test_resume_scoring_persists_state(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "sf0.001")
    prepare_session(spark)
    raw = tables.snapshot_messages(spark, base)
    path = f"{scratch_dir}/state"
    jobs.resume_scoring(raw, path, tables.scorer_state(spark, base), f"{scratch_dir}/out")
    scored = spark.read.parquet(f"{scratch_dir}/out/scored").select("partition", "offset", "bvid", *[f"{c}_delta" for c in ("view", "like", "coin", "favorite", "danmaku", "reply", "share")])
    assert_same(scored, base, topic_sql.GAINS_FROM_SAVED_STATE)
    assert jobs.read_state(spark, path) is not None


def test_scores_and_archive_keep_every_increment(spark, data_root, scratch_dir):
    """Records of the same days arrive in two parts, and the second comes with some of the first."""
    base = os.path.join(data_root, "sf0.001")
    prepare_session(spark)
    raw = tables.snapshot_messages(spark, base)
    at = F.unix_micros("timestamp")
    low, high = raw.agg(F.percentile_approx(at, [0.4, 0.6])).first()[0]
    for part in (raw.filter(at <= high), raw.filter(at > low)):
        jobs.archive_decoded_snapshots(part, scratch_dir)
        jobs.resume_scoring(part, f"{scratch_dir}/state", tables.scorer_state(spark, base), scratch_dir)
    assert_same(jobs.read_archive(spark, scratch_dir), base, topic_sql.ARCHIVED_RECORDS)
    key = ["partition", "offset"]
    scored, live = spark.read.parquet(f"{scratch_dir}/scored").select(*key), scoring.live_snapshots(raw).select(*key).distinct()
    assert scored.exceptAll(live).count() == 0 and live.exceptAll(scored).count() == 0


def test_ingestion_in_parts_equals_one_run(spark, data_root, scratch_dir):
    """A pass that lands half, then whole, and one that lands after later ones."""
    base = os.path.join(data_root, "sf0.001")
    prepare_session(spark)
    listings = tables.listing_responses(spark, base).cache()
    categories = tables.video_categories(spark, base)
    starts = [r[0] for r in listings.select("pass_started_at").distinct().orderBy("pass_started_at").collect()]
    late, half = F.col("pass_started_at") == starts[0], F.col("pass_started_at") == starts[-1]
    part = listings.filter(~late & (~half | (F.col("response_id") % 2 == 0)))

    whole = jobs.ingest_new_passes(listings, categories, f"{scratch_dir}/whole")
    first = jobs.ingest_new_passes(part, categories, f"{scratch_dir}/parts")
    sent = {r.value for r in first.filter("not is_marker").collect()}
    both = jobs.ingest_new_passes(listings, categories, f"{scratch_dir}/parts")

    items = lambda rows: sorted((r.response_id, r.position, r.bvid) for r in rows.filter("not is_marker").collect())
    assert items(both) == items(whole)
    passes = listings.select("collector_id", "pass_started_at").distinct().count()
    assert both.filter("is_marker").count() == both.select("collector_id", "round_id").distinct().count() == passes
    assert sent < {r.value for r in both.collect()}  # nothing sent is renumbered


def test_latest_round_scores_carry_over_batches(spark, scratch_dir):
    """Made-up messages of one video: 100 views, then 150. The second batch runs twice."""
    prepare_session(spark)

    def batch(round_id: int, view: int):
        time = f"2024-05-01 0{round_id}:00:00"
        fields = {"bvid": "v", "title": "t", "pubdate": time, "category": "c", "duration": 1, "view": view}
        fields |= dict.fromkeys(("like", "coin", "favorite", "danmaku", "reply", "share", "engagement"), 0)
        value = json.dumps(fields | {"collect_time": time, "round_id": round_id}).encode()
        row = (None, value, "topic", 0, round_id, datetime.fromisoformat(time), 0)
        return spark.createDataFrame([row], tables.TOPIC_SCHEMA)

    write = latest_round_writer(scratch_dir)
    for number, view in ((0, 100), (1, 150), (1, 150)):
        write(batch(number + 1, view), number)
    top = read_trigger_reports(spark, scratch_dir, "top_videos").orderBy("batch_start").collect()
    board = read_trigger_reports(spark, scratch_dir, "category_reports").orderBy("batch_start").collect()
    assert [(r.round_id, r.rn, r.bvid) for r in top] == [(1, 1, "v"), (2, 1, "v")]
    assert [r.sum_delta for r in board] == [100, 50]
    assert top[0].base_score == 2 * top[1].base_score > 0


def test_latest_round_batch_is_decoded_once(spark, scratch_dir, monkeypatch):
    calls = []
    decode = replay.decode
    monkeypatch.setattr(replay, "decode", lambda *args, **kwargs: calls.append(1) or decode(*args, **kwargs))
    prepare_session(spark)
    row = (None, b'{"category": "c", "round_id": 1}', "topic", 0, 1, datetime(2024, 5, 1), 0)
    latest_round_writer(scratch_dir)(spark.createDataFrame([row], tables.TOPIC_SCHEMA), 0)
    assert len(calls) == 1


def test_ingest_skips_processed_passes(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "sf0.001")
    prepare_session(spark)
    listings = tables.listing_responses(spark, base)
    categories = tables.video_categories(spark, base)
    first = jobs.ingest_new_passes(listings, categories, scratch_dir).count()
    again = jobs.ingest_new_passes(listings, categories, scratch_dir).count()
    ledger = spark.read.parquet(f"{scratch_dir}/passes")
    assert first > 0 and again == first
    assert ledger.count() == ledger.distinct().count() == listings.select("collector_id", "pass_started_at").distinct().count()
    markers = jobs.ingested_messages(spark, scratch_dir).filter("is_marker")
    assert markers.count() == ledger.count()


def test_intervals_split_over_micro_batches_are_scored_whole(spark, data_root, scratch_dir):
    """The cut falls inside a trigger interval, and the second micro-batch runs twice."""
    base = os.path.join(data_root, "odd")
    prepare_session(spark)
    raw = tables.snapshot_messages(spark, base).dropDuplicates(["partition", "offset"]).cache()
    at = F.unix_micros("timestamp")
    cut = raw.groupBy(F.floor(at / 60_000_000)).agg(F.count("*").alias("n"), F.percentile_approx(at, 0.5).alias("cut")).orderBy(F.desc("n")).first().cut
    write = latest_round_writer(scratch_dir)
    write(raw.filter(at <= cut), 0)
    write(raw.filter(at > cut), 1)
    write(raw.filter(at > cut), 1)
    assert_same(read_trigger_reports(spark, scratch_dir, "category_reports"), base, topic_sql.TRIGGER_BATCH_LEADERBOARDS)
    assert_same(read_trigger_reports(spark, scratch_dir, "top_videos"), base, topic_sql.TRIGGER_BATCH_TOP_VIDEOS)
    seen = spark.read.parquet(f"{scratch_dir}/last_seen")
    assert seen.filter("batch_id = 1").count() < seen.select("bvid").distinct().count()
