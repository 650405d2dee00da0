"""Edge cases of the loose-value parsers, the zero repair and the detail budget, on small
rows built here (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from trendrank.config import COUNTERS, CollectorSettings
from trendrank.functions.counters import normalize_counter, normalize_duration, publish_time
from trendrank.functions.times import decay_factor, hours_between, parse_collect_time
from trendrank.operators import ingest, repair
from trendrank.session import prepare_session
from trendrank.sources import responses
from trendrank.sources.tables import CATEGORY_SCHEMA, DETAIL_SCHEMA, LISTING_SCHEMA

COUNTER_CASES = [
    ("12", 12), ("12.9", 12), ('"12"', 12), ('" 12 "', 12), ("true", 1), ("false", 0),
    ('"1,234"', 1234), ('"1.2万"', 12000), ('"1.13万"', 11299), ('"25亿"', 2_500_000_000),
    ('"-5.9"', -5), ('"1e3"', 1000), ('"1_000"', 1000), ('"\\u3000 7\\t"', 7), ('"１２"', 12),
    ("null", 0), ("[]", 0), ("{}", 0), ('""', 0), ('"--"', 0), ('"万"', 0), ('"1.2.3"', 0),
    ('"-1.5万"', 0), ('"1.2 万"', 0), ('"1d"', 0), ('"nan"', 0), ('"inf"', 0), ('"1__0"', 0),
    ("-0.5", 0), ('","', 0), ('"."', 0), ('"1."', 1), ('".5万"', 5000), ('"1 ,"', 1), ('"1 ,2"', 0),
]


def test_counter_text_rules(spark):
    rows = [(i, f'{{"v": {text}}}') for i, (text, _) in enumerate(COUNTER_CASES)]
    df = spark.createDataFrame(rows, "i int, doc string")
    out = df.select("i", normalize_counter(F.try_variant_get(F.parse_json("doc"), "$.v", "variant")).alias("n"))
    got = {r.i: r.n for r in out.collect()}
    for i, (text, want) in enumerate(COUNTER_CASES):
        assert got[i] == want, f"{text}: {got[i]} != {want}"


def test_missing_counter_is_zero(spark):
    df = spark.createDataFrame([("{}",)], "doc string")
    out = df.select(normalize_counter(F.try_variant_get(F.parse_json("doc"), "$.v", "variant")).alias("n"))
    assert out.first().n == 0


DURATION_CASES = [
    ("205", 205), ('"205"', 205), ('"03:25"', 205), ('"1:02:03"', 3723), ('"90:75"', 5475),
    ('" 1 : 05 "', 65), ('"-1:30"', -30), ("205.0", 0), ('"12.5"', 0), ('"1:2:3:4"', 0),
    ('"a:b"', 0), ('""', 0), ("null", 0), ("true", 0), ("[1]", 0),
]


def test_duration_rules(spark):
    rows = [(i, f'{{"d": {text}}}') for i, (text, _) in enumerate(DURATION_CASES)]
    rows.append((len(rows), "{}"))
    df = spark.createDataFrame(rows, "i int, doc string")
    out = df.select("i", normalize_duration(F.try_variant_get(F.parse_json("doc"), "$.d", "variant")).alias("n"))
    got = {r.i: r.n for r in out.collect()}
    for i, (text, want) in enumerate(DURATION_CASES):
        assert got[i] == want, f"{text}: {got[i]} != {want}"
    assert got[len(DURATION_CASES)] == 0


def test_publish_time_rules(spark):
    fetched = dt.datetime(2026, 3, 2, 0, 0, 0)
    docs = ['{"p": 1772349289}', '{"p": null}', '{"p": "1772349289"}', "{}", '{"p": true}']
    df = spark.createDataFrame([(i, d, fetched) for i, d in enumerate(docs)], "i int, doc string, f timestamp")
    pub, ok = publish_time(F.try_variant_get(F.parse_json("doc"), "$.p", "variant"), F.col("f"))
    got = {r.i: (r.pub, r.ok) for r in df.select("i", pub.alias("pub"), ok.alias("ok")).collect()}
    assert got[0] == (dt.datetime(2026, 3, 1, 7, 14, 49), True)
    assert got[1] == (None, False)
    assert got[2] == (None, False)
    assert got[3] == (fetched, True)
    assert got[4] == (None, False)


def test_collection_time_forms(spark):
    texts = [
        "2026-03-02 12:00:00", "2026-03-02T12:00:00.5", "2026-03-02 12:00:00.123456+00:00",
        "2026-03-02T20:00:00+08:00", "2026-03-02T12:00:00Z", "2026/03/02 12:00", None, "2026-02-30 12:00:00",
        "2026-03-02 12:00:00.1234567",
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.ts for r in df.select("i", parse_collect_time(F.col("t")).alias("ts")).collect()}
    noon = dt.datetime(2026, 3, 2, 12, 0, 0)
    assert got[0] == noon
    assert got[1] == noon.replace(microsecond=500000)
    assert got[2] == noon.replace(microsecond=123456)
    assert got[3] == noon
    assert got[4] == noon
    assert got[5] is None and got[6] is None and got[7] is None and got[8] is None


def test_decay_at_two_hours(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 12), dt.datetime(2025, 1, 1, 10))], "a timestamp, c timestamp")
    value = df.select(decay_factor(hours_between(F.col("a"), F.col("c")), 2.71828, 0.05).alias("d")).first().d
    assert round(value, 6) == 0.904837


def _listing(spark, items, mode="hot", rid=1, response_id=1, fetched=None, collector=7, pass_at=None):
    fetched = fetched or dt.datetime(2026, 3, 2, 0, 0, 10)
    pass_at = pass_at or dt.datetime(2026, 3, 2, 0, 0, 0)
    data = items if mode == "hot" else {"archives": items}
    body = json.dumps({"code": 0, "data": data}, ensure_ascii=False)
    return spark.createDataFrame([(response_id, collector, pass_at, rid, mode, fetched, body)], LISTING_SCHEMA)


def test_alias_repair_examples(spark):
    items = [
        {"bvid": "a", "stat": {}, "view": 0, "play": "2万", "comment": 4},
        {"bvid": "b", "stat": {"like": 1}, "play": 500},
        {"bvid": "c", "stat": {"view": 5, "share": -5}},
    ]
    listing = _listing(spark, items)
    filled = repair.apply_aliases(repair.with_stat_counters(responses.listing_items(listing)))
    got = {r.bvid: r for r in repair.expand_counters(filled).collect()}
    assert (got["a"].view, got["a"].reply, got["a"].is_zero) == (20000, 4, False)
    assert (got["b"].view, got["b"].like) == (0, 1)
    assert got["c"].is_zero and got["c"].view == 5


def test_validation_examples(spark):
    items = [
        {"bvid": "ok", "title": "", "pubdate": 1772349289, "stat": {"view": 10, "reply": -1}},
        {"bvid": "neg", "title": "t", "pubdate": 1772349289, "stat": {"view": 10, "like": -1}},
        {"title": "no id", "pubdate": 1772349289, "stat": {"view": 1}},
        {"bvid": "", "title": None, "stat": {"view": 1}},
        {"bvid": "badpub", "pubdate": "x", "stat": {"view": 1}},
    ]
    categories = spark.createDataFrame([(1, "music", 1)], CATEGORY_SCHEMA)
    built = ingest.build_snapshots(_listing(spark, items), categories)
    got = {r.position: r for r in built.collect()}
    assert got[0].reject_reason is None and got[0].title == "无题"
    assert got[1].reject_reason == "negative_counter"
    assert got[2].reject_reason == "missing_bvid"
    assert got[3].reject_reason is None and got[3].bvid == "" and got[3].title == "无题"
    assert got[4].reject_reason == "bad_pubdate"


def _detail(spark, rows):
    return spark.createDataFrame(rows, DETAIL_SCHEMA)


def test_budget_of_two_worked_example(spark):
    """Five listing items, stat and view lookups on, a budget of 2."""
    items = [
        {"bvid": "p0", "stat": {"view": 1}},
        {"bvid": "p1", "stat": {}},
        {"bvid": "p2", "stat": {}},
        {"bvid": "p3", "stat": {}},
        {"bvid": "p4", "stat": {}},
    ]
    listing = _listing(spark, items)
    pass_at = dt.datetime(2026, 3, 2, 0, 0, 0)
    t = dt.datetime(2026, 3, 2, 0, 0, 11)

    def ok(data):
        return json.dumps({"code": 0, "data": data})

    details = _detail(
        spark,
        [
            (11, 7, pass_at, "p1", "stat", t, json.dumps({"code": -404})),
            (12, 7, pass_at, "p1", "view", t, json.dumps({"code": -404})),
            (21, 7, pass_at, "p2", "stat", t, ok({"view": 9})),
            (31, 7, pass_at, "p3", "stat", t, ok({c: 0 for c in COUNTERS})),
            (32, 7, pass_at, "p3", "view", t, ok({"stat": {"view": 7}})),
            (41, 7, pass_at, "p4", "stat", t, ok({"view": 3})),
            (42, 7, pass_at, "p4", "view", t, ok({"stat": {"view": 3}})),
        ],
    )
    settings = CollectorSettings(stat_details=True, view_details=True, detail_budget=2, alias_fallback=False)
    counted = repair.with_stat_counters(responses.listing_items(listing))
    budgeted = repair.detail_budget(counted, responses.stat_details(details), responses.view_details(details), settings)
    repaired = repair.backfill(repair.backfill(budgeted, "stat_applied", "sd_counters"), "view_applied", "vd_counters")
    got = {r.position: r for r in repair.expand_counters(repaired.select("position", "spent_before", "counters", "is_zero")).collect()}
    assert got[0].view == 1 and not got[0].is_zero
    assert got[1].is_zero and got[1].spent_before == 0
    assert got[2].view == 9 and got[2].spent_before == 0
    assert got[3].is_zero and got[3].spent_before == 1
    assert got[4].is_zero and got[4].view == 0


@pytest.mark.parametrize("age,reused", [(599, True), (600, False)])
def test_view_detail_time_to_live(spark, age, reused):
    pass_at = dt.datetime(2026, 3, 2, 0, 0, 0)
    fetched = dt.datetime(2026, 3, 2, 0, 20, 0)
    listing = _listing(spark, [{"bvid": "v", "stat": {}}], fetched=fetched, pass_at=pass_at)
    old = fetched - dt.timedelta(seconds=age)
    later = fetched + dt.timedelta(seconds=5)
    details = _detail(
        spark,
        [
            (1, 7, pass_at - dt.timedelta(minutes=5), "v", "view", old, json.dumps({"code": 0, "data": {"stat": {"view": 1}}})),
            (2, 7, pass_at, "v", "view", later, json.dumps({"code": 0, "data": {"stat": {"view": 2}}})),
        ],
    )
    got = repair.fresh_detail_asof(responses.listing_items(listing), responses.view_details(details)).first()
    assert got.detail_response_id == (1 if reused else 2)


def test_strict_response_bodies(spark):
    bodies = ['{"code": 0, "data": []}', '{"code": 0.0, "data": []}', '{"code": "0"}', '{"code": 0} tail',
              '{"code": 0, "x": NaN}', "<html>", "", '{"code": -412}', '{"code": 0, "a": 1, "a": 2}']
    rows = [(i, 7, dt.datetime(2026, 3, 2), 1, "hot", dt.datetime(2026, 3, 2), b) for i, b in enumerate(bodies)]
    prepare_session(spark)
    listings = spark.createDataFrame(rows, LISTING_SCHEMA)
    kept = {r.response_id for r in responses.successful_responses(listings).collect()}
    assert kept == {0, 1, 8}


def test_strict_time_decays_only_plain_times(spark):
    from trendrank.config import ScoringSettings
    from trendrank.operators.scoring import with_scores

    arrived = dt.datetime(2025, 1, 1, 12)
    collected = dt.datetime(2025, 1, 1, 10)
    rows = [("2025-01-01 10:00:00", collected, arrived), ("2025-01-01 10:00:00.457000+00:00", collected, arrived)]
    df = spark.createDataFrame(rows, "collect_time string, collect_ts timestamp, timestamp timestamp")
    for c in COUNTERS:
        df = df.withColumn(f"{c}_delta", F.lit(1).cast("bigint"))
    strict = [round(r.decay_factor, 6) for r in with_scores(df, ScoringSettings(strict_time=True)).collect()]
    lenient = [round(r.decay_factor, 6) for r in with_scores(df, ScoringSettings()).collect()]
    assert strict == [0.904837, 1.0]
    assert lenient == [0.904837, 0.904837]
