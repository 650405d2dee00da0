"""Messages are decoded strictly, streams keep every record, and hot lists are compared."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from trendrank.config import SkewSettings
from trendrank.operators import analytics, replay, scoring
from trendrank.operators.ordered import with_previous
from trendrank.session import prepare_session
from trendrank.sources import messages, responses
from trendrank.sources.tables import LISTING_SCHEMA, TOPIC_SCHEMA
from trendrank.streaming import jobs

START = datetime(2026, 3, 2)


def topic(spark, values):
    rows = [(None, v, "t", 0, i, START + timedelta(seconds=i), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def parses(df):
    """How often the physical plan has the JSON parser run on a row."""
    return df._jdf.queryExecution().sparkPlan().toString().count("parseJson(")


def test_integer_fields_take_whole_numbers_only(spark):
    values = ['"12"', "1.5", "true", "99999999999999999999", "7", "null"]
    rows = messages.decode_messages(topic(spark, [f'{{"bvid":"a","view":{v}}}'.encode() for v in values])).collect()
    assert [r.view for r in sorted(rows, key=lambda r: r.offset)] == [None, None, None, None, 7, None]


@pytest.mark.parametrize("text", ['{"a":1} tail', '{"a":1}{"a":2}', "{'a':1}", "[1]", '"x"', '{"a":', "1", '{"a":1},{"b":2}'])
def test_anything_but_one_object_is_bad_json(spark, text):
    raw = topic(spark, [text.encode()])
    assert messages.decode_messages(raw).count() == 0
    assert [r.reason for r in messages.quarantine_reasons(raw).collect()] == ["bad_json"]


def test_a_message_is_parsed_once_however_often_its_fields_are_used(spark):
    scores = scoring.decay_factors(topic(spark, [b"{}"]))
    assert parses(scores) == 1


def test_records_known_to_be_distinct_are_not_compared(spark):
    plan = replay.batched_records(topic(spark, [b"{}"]), copies=False)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan


def test_a_collection_time_is_parsed_once_however_often_it_is_used(spark):
    plan = scoring.decay_factors(topic(spark, [b"{}"]))._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("try_cast(") == 1


def test_faults_in_one_member_leave_the_others(spark):
    """Made-up members of the wrong type, beside ones that are right."""
    prepare_session(spark)
    texts = {
        '{"view":"12","like":3,"title":"a"}': (None, 3, "a"),
        '{"view":1,"view":"x","like":3}': (None, 3, None),
        '{"view":[4],"x":{"like":5},"like":3}': (None, 3, None),
        '{"view":7,"title":7.50}': (7, None, "7.5"),
        '{"view":7,"title":{"b": [1, 2]}}': (7, None, '{"b":[1,2]}'),
        '{"view":7,"title":"{b: 1}"}': (7, None, "{b: 1}"),
        '{"view":7,"title":true}': (7, None, "true"),
    }
    bad = ['{"view":7,"title":"\\x"}', '{"view":7,"x":"\\x"}', '{"view":NaN}', '{"view":7,}', '{"view":7', " "]
    rows = messages.decode_messages(topic(spark, [t.encode() for t in [*texts, *bad]])).orderBy("offset").collect()
    assert [(r.view, r.like, r.title) for r in rows] == list(texts.values())


def test_a_listing_is_parsed_once_however_often_its_document_is_used(spark):
    listings = spark.createDataFrame([], LISTING_SCHEMA)
    assert parses(responses.successful_responses(listings)) == 1
    assert parses(responses.all_items(listings)) == 1


def test_split_scan_starts_from_a_saved_row_without_a_time(spark):
    rows = [("v", None, -1, 100)] + [("v", START + timedelta(seconds=i), i, 100 + i) for i in range(40)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, n int, x int")
    skew = SkewSettings(hot_rows=5, slice_rows=4, max_hot_keys=10)
    got = {r.n: r.prev_x for r in with_previous(df, F.col("k"), ["ts", "n"], ["x"], skew=skew).collect()}
    assert got == {-1: None, 0: 100} | {i: 99 + i for i in range(1, 40)}


def test_stream_lands_late_partitions_from_a_folder(spark, scratch_dir):
    """One file per partition, the newest first: no record is too late to land."""
    for part, hours in enumerate((30, 10, 0)):
        rows = [(None, b"x", "t", part, i, START + timedelta(hours=hours, seconds=i), 0) for i in (0, 1, 1, 2)]
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
    stream = jobs.file_topic_stream(spark, f"{scratch_dir}/in", max_files_per_trigger=1)
    jobs.land_message_stream(stream, f"{scratch_dir}/out", f"{scratch_dir}/state").awaitTermination()
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 9


def test_sliding_windows_ignore_how_far_apart_slots_are(spark):
    slots = spark.createDataFrame([("c", 0, 1, 2.0), ("c", 2, 1, 4.0), ("c", 10**7, 1, 1.0)], "category string, slot long, n long, s double")
    rows = analytics.sliding_sums(slots, size_seconds=900, slide_seconds=300).collect()
    assert sorted(r.sum_score for r in rows) == [1.0, 1.0, 1.0, 2.0, 2.0, 4.0, 4.0, 6.0]


def test_ranking_movements(spark):
    def listing(i, names, code=0):
        body = json.dumps({"code": code, "data": [{"bvid": n} for n in names]})
        return (i, 1, START, 5, "hot", START + timedelta(minutes=i), body)

    lists = [listing(1, "abc"), listing(2, "", -412), listing(3, "cadd")]
    df = spark.createDataFrame(
        lists, "response_id long, collector_id int, pass_started_at timestamp, rid int, mode string, fetched_at timestamp, body string"
    )
    got = {(r.response_id, r.bvid): (r.position, r.previous_position, r.movement) for r in analytics.ranking_movements(df).collect()}
    assert got == {
        (3, "a"): (1, 0, "down"), (3, "b"): (None, 1, "left"), (3, "c"): (0, 2, "up"), (3, "d"): (2, None, "entered"),
    }
