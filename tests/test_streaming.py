"""Streaming jobs give the batch answer whatever the batch boundaries, across a stop and a
restart from the checkpoint."""

from __future__ import annotations

import os
import time

import duckdb
import pandas as pd
import pytest

from compare import assert_same
from trendrank.plans import stream_queries, topic_queries, topic_sql
from trendrank.session import prepare_session
from trendrank.sources.tables import TOPIC_SCHEMA
from trendrank.streaming import jobs


def _split_topic(src_dir: str, dest: str, parts: int) -> list[str]:
    """Copy the topic table into ``parts`` files cut by append time, oldest first."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    src = os.path.join(src_dir, "snapshot_messages.parquet")
    bounds = con.execute(
        f"SELECT quantile_disc(epoch_us(\"timestamp\"), [{', '.join(str(i / parts) for i in range(1, parts))}]) "
        f"FROM read_parquet('{src}')"
    ).fetchone()[0]
    edges = [None, *bounds, None]
    files = []
    for i in range(parts):
        lo, hi = edges[i], edges[i + 1]
        cond = " AND ".join(
            c for c in (f'epoch_us("timestamp") > {lo}' if lo is not None else "", f'epoch_us("timestamp") <= {hi}' if hi is not None else "") if c
        ) or "TRUE"
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        files.append(path)
        con.execute(f"COPY (SELECT * FROM read_parquet('{src}') WHERE {cond}) TO '{path}' (FORMAT parquet)")
    return files


def _stage(files: list[str], folder: str) -> None:
    """Land files in the given order; the file source reads the oldest modification first."""
    for f in files:
        os.utime(f)
        os.link(f, os.path.join(folder, os.path.basename(f)))
        time.sleep(0.05)


@pytest.fixture()
def split_topic(data_root, scratch_dir):
    parts = os.path.join(scratch_dir, "parts")
    os.makedirs(parts)
    return os.path.join(data_root, "sf0.001"), _split_topic(os.path.join(data_root, "sf0.001"), parts, 4)


@pytest.mark.parametrize("newest_first", [False, True])
def test_deltas_survive_restart_in_any_order(spark, split_topic, scratch_dir, newest_first):
    base, files = split_topic
    files = files[::-1] if newest_first else files
    prepare_session(spark)
    jobs.use_rocksdb_state(spark)
    source = os.path.join(scratch_dir, "source")
    os.makedirs(source)
    sink, ckpt = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ckpt")
    _stage(files[:2], source)
    q = jobs.stream_deltas(jobs.file_topic_stream(spark, source, max_files_per_trigger=1), sink, ckpt)
    q.awaitTermination()
    _stage(files[2:], source)
    q = jobs.stream_deltas(jobs.file_topic_stream(spark, source, max_files_per_trigger=1), sink, ckpt)
    q.awaitTermination()
    assert q.exception() is None
    assert_same(jobs.read_deltas(spark, sink), base, topic_sql.COUNTER_GAINS)


@pytest.mark.parametrize("newest_first", [False, True])
def test_round_reports_survive_restart_in_any_order(spark, split_topic, scratch_dir, newest_first):
    base, files = split_topic
    files = files[::-1] if newest_first else files
    prepare_session(spark)
    source = os.path.join(scratch_dir, "source")
    os.makedirs(source)
    out, ckpt = os.path.join(scratch_dir, "reports"), os.path.join(scratch_dir, "ckpt")
    _stage(files[:3], source)
    jobs.stream_round_reports(jobs.file_topic_stream(spark, source, max_files_per_trigger=1), out, ckpt).awaitTermination()
    _stage(files[3:], source)
    q = jobs.stream_round_reports(jobs.file_topic_stream(spark, source, max_files_per_trigger=1), out, ckpt)
    q.awaitTermination()
    assert q.exception() is None
    assert_same(jobs.read_round_reports(spark, out), base, topic_sql.CATEGORY_LEADERBOARD_PER_ROUND)
    assert_same(jobs.read_round_reports(spark, out, "round_top_videos"), base, topic_sql.TOP_VIDEOS_PER_ROUND)


@pytest.mark.parametrize("newest_first", [False, True])
def test_landing_and_first_seen_across_batches(spark, split_topic, scratch_dir, newest_first):
    base, files = split_topic
    files = files[::-1] if newest_first else files
    prepare_session(spark)
    source = os.path.join(scratch_dir, "source")
    os.makedirs(source)
    _stage(files, source)
    land, first = os.path.join(scratch_dir, "land"), os.path.join(scratch_dir, "first")
    jobs.land_message_stream(jobs.file_topic_stream(spark, source, max_files_per_trigger=1), land, land + "-ckpt").awaitTermination()
    jobs.stream_first_seen(jobs.file_topic_stream(spark, source, max_files_per_trigger=1), first, first + "-ckpt").awaitTermination()
    assert_same(spark.read.schema(TOPIC_SCHEMA).parquet(land), base, topic_sql.DISTINCT_TOPIC_RECORDS)
    assert_same(jobs.read_first_seen(spark, first), base, topic_sql.FIRST_SNAPSHOT_PER_VIDEO)


def test_finished_windows_equal_the_batch_windows(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    key = ["category", "window_end"]
    streamed = stream_queries.windowed_stream_with_watermark(spark, base).toPandas().set_index(key).sort_index()
    batch = topic_queries.sliding_window_category_scores(spark, base).toPandas().set_index(key).sort_index()
    newest = streamed.index.get_level_values("window_end").max()
    batch = batch[batch.index.get_level_values("window_end") <= newest]
    assert len(streamed) > 0
    pd.testing.assert_frame_equal(streamed, batch[streamed.columns], check_dtype=False)
