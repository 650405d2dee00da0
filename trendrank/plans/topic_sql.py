"""What each topic query returns, stated as SQL (DuckDB dialect); the tests run these
statements as an independent check of the queries. Tables are views under their own
names (``snapshot_messages``, ``scorer_state``)."""

from __future__ import annotations

_INT = "CASE WHEN json_type(j, '$.{f}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.{f}') AS BIGINT) END AS \"{f}\""
_TXT = "json_extract_string(j, '$.{f}') AS \"{f}\""
_FIELDS = ",\n    ".join(
    [_TXT.format(f=f) for f in ("bvid", "title", "pubdate", "category")]
    + [_INT.format(f=f) for f in ("duration", "view", "like", "coin", "favorite", "danmaku", "reply", "share", "engagement")]
    + [_TXT.format(f="collect_time"), _INT.format(f="round_id"), _TXT.format(f="marker")]
)

# Distinct topic records, their text when UTF-8, and the decoded wire fields.
_DECODED = f"""
raw AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", value
  FROM snapshot_messages
),
txt AS (
  SELECT "partition", "offset", "timestamp", value,
         CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN try(decode(value)) END AS j
  FROM raw
),
decoded AS (
  SELECT "partition", "offset", "timestamp",
    {_FIELDS}
  FROM txt
  WHERE j IS NOT NULL AND json_valid(j) AND json_type(j) = 'OBJECT'
),
records AS (
  SELECT *,
    CASE WHEN regexp_matches(collect_time, '^\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?(Z|[+-]\\d{{2}}:\\d{{2}})?$')
         THEN TRY_CAST(CASE WHEN regexp_matches(collect_time, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN collect_time
                            ELSE collect_time || 'Z' END AS TIMESTAMPTZ) END AS collect_ts
  FROM decoded
),
live AS (
  SELECT * FROM records
  WHERE category IS NOT NULL AND category <> '__MARKER__' AND collect_ts IS NOT NULL
    AND collect_ts >= "timestamp" - INTERVAL 24 HOUR
),
gains AS (
  SELECT *,
    coalesce("view", 0) - coalesce(lag(coalesce("view", 0)) OVER w, 0) AS view_delta,
    coalesce("like", 0) - coalesce(lag(coalesce("like", 0)) OVER w, 0) AS like_delta,
    coalesce(coin, 0) - coalesce(lag(coalesce(coin, 0)) OVER w, 0) AS coin_delta,
    coalesce(favorite, 0) - coalesce(lag(coalesce(favorite, 0)) OVER w, 0) AS favorite_delta,
    coalesce(danmaku, 0) - coalesce(lag(coalesce(danmaku, 0)) OVER w, 0) AS danmaku_delta,
    coalesce(reply, 0) - coalesce(lag(coalesce(reply, 0)) OVER w, 0) AS reply_delta,
    coalesce("share", 0) - coalesce(lag(coalesce("share", 0)) OVER w, 0) AS share_delta,
    row_number() OVER w = 1 AS first_sighting
  FROM live
  WINDOW w AS (PARTITION BY bvid ORDER BY "timestamp", "partition", "offset")
),
scored AS (
  SELECT *,
    CAST(0.05 * view_delta + 1.0 * like_delta + 1.2 * coin_delta + 1.0 * favorite_delta
         + 1.1 * danmaku_delta + 1.3 * reply_delta + 1.4 * share_delta AS DOUBLE) AS weighted_engagement_delta,
    (epoch_us("timestamp") - epoch_us(collect_ts)) / 3600000000.0 AS hours,
    power(2.71828, -0.05 * ((epoch_us("timestamp") - epoch_us(collect_ts)) / 3600000000.0)) AS decay_factor
  FROM gains
),
scored_log AS (
  SELECT *, weighted_engagement_delta * decay_factor AS base_score FROM scored
)"""

TOPIC_CTES = _DECODED

DECODED_RECORDS = f"""WITH {_DECODED}
SELECT "partition", "offset", "timestamp", bvid, title, pubdate, category, duration, "view", "like", coin,
       favorite, danmaku, reply, "share", engagement, collect_time, round_id, marker
FROM decoded"""

COLLECTION_INSTANTS = f"""WITH {_DECODED}
SELECT "partition", "offset", collect_time, collect_ts FROM records"""

SNAPSHOT_RECORDS = f"""WITH {_DECODED}
SELECT "partition", "offset", bvid, category FROM decoded
WHERE category IS NOT NULL AND category <> '__MARKER__'"""

UNSCORABLE_RECORDS = f"""WITH {_DECODED},
checked AS (
  SELECT t."partition", t."offset", t."timestamp",
    CASE WHEN t.value IS NULL OR octet_length(t.value) = 0 THEN 'null_value'
         WHEN r."offset" IS NULL THEN 'bad_json'
         WHEN r.category IS NULL THEN 'no_category'
         WHEN r.collect_ts IS NULL THEN 'bad_collect_time' END AS reason
  FROM txt t LEFT JOIN records r ON t."partition" = r."partition" AND t."offset" = r."offset"
)
SELECT "partition", "offset", "timestamp", reason FROM checked WHERE reason IS NOT NULL"""

RETAINED_RECORDS = f"""WITH {_DECODED}
SELECT "partition", "offset", collect_ts FROM records
WHERE collect_ts >= (SELECT max(collect_ts) FROM records) - INTERVAL 24 HOUR"""

_LATEST = """,
as_of AS (SELECT max(collect_ts) AS t FROM records),
retained AS (
  SELECT * FROM records WHERE collect_ts >= (SELECT t FROM as_of) - INTERVAL 24 HOUR
    AND category IS NOT NULL AND category <> '__MARKER__'
),
latest AS (SELECT * FROM retained WHERE round_id = (SELECT max(round_id) FROM retained))"""

LATEST_ROUND_ROWS = f"""WITH {_DECODED}{_LATEST}
SELECT "partition", "offset", bvid, category, round_id FROM latest"""

LATEST_ROUND_SIZE = f"""WITH {_DECODED}{_LATEST}
SELECT max(round_id) AS round_id, count(*) AS "rows" FROM latest"""

COUNTER_GAINS = f"""WITH {_DECODED}
SELECT "partition", "offset", bvid, view_delta, like_delta, coin_delta, favorite_delta,
       danmaku_delta, reply_delta, share_delta
FROM gains"""

DECAY_BY_ARRIVAL_AGE = f"""WITH {_DECODED}
SELECT "partition", "offset", hours, decay_factor FROM scored"""

WEIGHTED_GAINS = f"""WITH {_DECODED}
SELECT "partition", "offset", weighted_engagement_delta FROM scored"""

TREND_SCORES = f"""WITH {_DECODED}
SELECT "partition", "offset", bvid, category, round_id, weighted_engagement_delta, decay_factor, base_score
FROM scored_log"""

SCORED_SNAPSHOT_LOG = f"""WITH {_DECODED}
SELECT "partition", "offset", bvid, title, category, round_id, collect_ts, view_delta, like_delta,
       coin_delta, favorite_delta, danmaku_delta, reply_delta, share_delta,
       weighted_engagement_delta, decay_factor, base_score
FROM scored_log"""

_RAW_SUM = "view_delta + like_delta + coin_delta + favorite_delta + danmaku_delta + reply_delta + share_delta"

CATEGORY_LEADERBOARD_PER_ROUND = f"""WITH {_DECODED},
agg AS (
  SELECT round_id, category, avg(base_score) AS avg_score, CAST(sum({_RAW_SUM}) AS BIGINT) AS sum_delta,
         count(*) AS cnt
  FROM scored_log GROUP BY round_id, category
)
SELECT round_id, CAST(row_number() OVER (PARTITION BY round_id ORDER BY avg_score DESC, category) AS INTEGER) AS "rank",
       category, avg_score, sum_delta, cnt
FROM agg"""

_TOP = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY round_id, category
      ORDER BY base_score DESC, bvid ASC NULLS LAST, "timestamp", "partition", "offset") AS rn
  FROM {src}
)"""

TOP_VIDEOS_PER_ROUND = f"""WITH {_DECODED},{_TOP.format(src="scored_log")}
SELECT round_id, category, CAST(rn AS INTEGER) AS rn, bvid, title, base_score FROM ranked WHERE rn <= 3"""

TOP_VIDEO_LABELS = f"""WITH {_DECODED},{_TOP.format(src="scored_log")}
SELECT round_id, category, CAST(rn AS INTEGER) AS rn, substring(title, 1, 40) AS title_label,
       printf('%.4f', base_score) AS score_label
FROM ranked WHERE rn <= 3"""

_LATEST_SCORED = """,
latest_scored AS (
  SELECT g.*, CAST(0.05 * view_delta + 1.0 * like_delta + 1.2 * coin_delta + 1.0 * favorite_delta
         + 1.1 * danmaku_delta + 1.3 * reply_delta + 1.4 * share_delta AS DOUBLE)
         * power(2.71828, -0.05 * ((epoch_us((SELECT t FROM as_of)) - epoch_us(g.collect_ts)) / 3600000000.0)) AS base_score
  FROM gains g JOIN latest l ON g."partition" = l."partition" AND g."offset" = l."offset"
)"""

LATEST_CATEGORY_LEADERBOARD = f"""WITH {_DECODED}{_LATEST}{_LATEST_SCORED},
agg AS (
  SELECT round_id, category, avg(base_score) AS avg_score, CAST(sum({_RAW_SUM}) AS BIGINT) AS sum_delta,
         count(*) AS cnt
  FROM latest_scored GROUP BY round_id, category
)
SELECT round_id, CAST(row_number() OVER (ORDER BY avg_score DESC, category) AS INTEGER) AS "rank",
       category, avg_score, sum_delta, cnt
FROM agg"""

LATEST_TOP_VIDEOS = f"""WITH {_DECODED}{_LATEST}{_LATEST_SCORED},{_TOP.format(src="latest_scored")}
SELECT round_id, category, CAST(rn AS INTEGER) AS rn, bvid, title, base_score FROM ranked WHERE rn <= 3"""

ENGAGEMENT_BY_CATEGORY_HOUR = f"""WITH {_DECODED}
SELECT category, date_trunc('hour', collect_ts) AS "hour", count(*) AS "rows", count(DISTINCT bvid) AS videos,
       sum(weighted_engagement_delta) AS weighted_gain, CAST(sum({_RAW_SUM}) AS BIGINT) AS raw_gain
FROM scored_log GROUP BY ALL"""

CATEGORY_SCORES_24H_SLIDING_5MIN = f"""WITH {_DECODED},
slots AS (
  SELECT category, base_score, CAST(floor(epoch_us(collect_ts) / 300000000) AS BIGINT) - r.range AS slot
  FROM scored_log CROSS JOIN range(288) AS r
)
SELECT to_timestamp(slot * 300) AS window_start, to_timestamp(slot * 300) + INTERVAL 24 HOUR AS window_end,
       category, count(*) AS cnt, sum(base_score) AS sum_score, sum(base_score) / count(*) AS avg_score
FROM slots GROUP BY slot, category"""

VIDEO_LIFETIMES = f"""WITH {_DECODED},
marked AS (
  SELECT *, first_value(coalesce("view", 0)) OVER (PARTITION BY bvid
      ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS last_view
  FROM scored_log WHERE bvid IS NOT NULL
)
SELECT bvid, min(collect_ts) AS first_seen, max(collect_ts) AS last_seen, count(*) AS snapshots,
       count(DISTINCT category) AS categories, count(DISTINCT round_id) AS rounds,
       any_value(last_view) AS last_view, sum(weighted_engagement_delta) AS weighted_gain
FROM marked GROUP BY bvid"""

PRESENCE_SESSIONS_15MIN = f"""WITH {_DECODED},
ordered AS (
  SELECT bvid, category, collect_ts,
    CASE WHEN lag(collect_ts) OVER w IS NULL
           OR epoch_us(collect_ts) - epoch_us(lag(collect_ts) OVER w) > 900000000 THEN 1 ELSE 0 END AS is_start,
    "timestamp", "partition", "offset"
  FROM live WHERE bvid IS NOT NULL
  WINDOW w AS (PARTITION BY bvid, category ORDER BY collect_ts, "timestamp", "partition", "offset")
),
numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY bvid, category ORDER BY collect_ts, "timestamp", "partition", "offset"
                                ROWS UNBOUNDED PRECEDING) AS session_no
  FROM ordered
)
SELECT bvid, category, min(collect_ts) AS session_start, max(collect_ts) AS session_end, count(*) AS snapshots
FROM numbered GROUP BY bvid, category, session_no"""

REPEATED_LISTINGS = f"""WITH {_DECODED}
SELECT round_id, category, bvid, count(*) AS copies
FROM live WHERE bvid IS NOT NULL GROUP BY round_id, category, bvid HAVING count(*) > 1"""

FALLING_COUNTERS = f"""WITH {_DECODED},
pairs AS (
  SELECT "partition", "offset", bvid, 'view' AS counter, view_delta AS delta FROM gains WHERE NOT first_sighting
  UNION ALL SELECT "partition", "offset", bvid, 'like', like_delta FROM gains WHERE NOT first_sighting
  UNION ALL SELECT "partition", "offset", bvid, 'coin', coin_delta FROM gains WHERE NOT first_sighting
  UNION ALL SELECT "partition", "offset", bvid, 'favorite', favorite_delta FROM gains WHERE NOT first_sighting
  UNION ALL SELECT "partition", "offset", bvid, 'danmaku', danmaku_delta FROM gains WHERE NOT first_sighting
  UNION ALL SELECT "partition", "offset", bvid, 'reply', reply_delta FROM gains WHERE NOT first_sighting
  UNION ALL SELECT "partition", "offset", bvid, 'share', share_delta FROM gains WHERE NOT first_sighting
)
SELECT * FROM pairs WHERE delta < 0"""

LATE_SNAPSHOTS = f"""WITH {_DECODED},
lagged AS (
  SELECT "partition", "offset", bvid, epoch_us("timestamp") - epoch_us(collect_ts) AS lag_us
  FROM records WHERE category IS NOT NULL AND category <> '__MARKER__' AND collect_ts IS NOT NULL
)
SELECT "partition", "offset", bvid, lag_us, lag_us > 86400000000 AS expired FROM lagged WHERE lag_us > 3600000000"""

REPEATED_MESSAGE_BYTES = f"""WITH {_DECODED},
valued AS (
  SELECT d."partition", d."offset", d."timestamp", d.bvid, t.value,
         row_number() OVER (PARTITION BY t.value ORDER BY d."timestamp", d."partition", d."offset") AS pos,
         count(*) OVER (PARTITION BY t.value) AS copies
  FROM decoded d JOIN txt t ON d."partition" = t."partition" AND d."offset" = t."offset"
)
SELECT "partition" AS first_partition, "offset" AS first_offset, bvid, copies FROM valued WHERE pos = 1 AND copies >= 2"""

COLLECTOR_RUNS_FROM_MARKERS = f"""WITH {_DECODED},
markers AS (
  SELECT *, CASE WHEN lag(round_id) OVER w IS NULL OR round_id < lag(round_id) OVER w THEN 1 ELSE 0 END AS is_start
  FROM records WHERE category = '__MARKER__' AND round_id IS NOT NULL AND collect_ts IS NOT NULL
  WINDOW w AS (ORDER BY collect_ts, "timestamp", "partition", "offset")
),
numbered AS (
  SELECT *, sum(is_start) OVER (ORDER BY collect_ts, "timestamp", "partition", "offset" ROWS UNBOUNDED PRECEDING) AS run_no
  FROM markers
)
SELECT CAST(run_no AS INTEGER) AS run_no, min(round_id) AS first_round_id, max(round_id) AS last_round_id,
       min(collect_ts) AS started, max(collect_ts) AS ended, count(*) AS markers
FROM numbered GROUP BY run_no"""

ROUND_COMPLETENESS = f"""WITH {_DECODED}
SELECT round_id,
  count(DISTINCT CASE WHEN category IS NOT NULL AND category <> '__MARKER__' THEN category END) AS categories,
  count(*) FILTER (WHERE category IS NOT NULL AND category <> '__MARKER__') AS snapshots,
  count(*) FILTER (WHERE category = '__MARKER__') AS markers,
  min(collect_ts) FILTER (WHERE category IS NOT NULL AND category <> '__MARKER__') AS first_collect_ts,
  max(collect_ts) FILTER (WHERE category IS NOT NULL AND category <> '__MARKER__') AS last_collect_ts
FROM records WHERE round_id IS NOT NULL GROUP BY round_id"""

DAILY_TOP10_BY_WEIGHTED_GAIN = f"""WITH {_DECODED},
daily AS (
  SELECT CAST(collect_ts AS DATE) AS "day", category, bvid, sum(weighted_engagement_delta) AS weighted_gain
  FROM scored_log WHERE bvid IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "day", category ORDER BY weighted_gain DESC, bvid) AS rn FROM daily
)
SELECT "day", category, CAST(rn AS INTEGER) AS rn, bvid, weighted_gain FROM ranked WHERE rn <= 10"""

FIRST_SIGHTINGS_BY_ROUND = f"""WITH {_DECODED}
SELECT round_id, count(*) AS "rows", count(*) FILTER (WHERE first_sighting) AS first_sightings,
       (count(*) FILTER (WHERE first_sighting)) / count(*) AS first_share
FROM gains WHERE round_id IS NOT NULL GROUP BY round_id"""

_COUNTER_LIST = ("view", "like", "coin", "favorite", "danmaku", "reply", "share")

LAST_SEEN_AFTER_MERGE = f"""WITH {_DECODED},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY bvid ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM live WHERE bvid IS NOT NULL
),
newest AS (
  SELECT bvid, {", ".join(f'coalesce("{c}", 0) AS "{c}"' for c in _COUNTER_LIST)}, collect_ts AS updated_at
  FROM ranked WHERE rn = 1
)
SELECT coalesce(n.bvid, s.bvid) AS bvid,
  {", ".join(f'CASE WHEN n.bvid IS NOT NULL AND (s.bvid IS NULL OR n.updated_at > s.updated_at) THEN n."{c}" ELSE s."{c}" END AS "{c}"' for c in _COUNTER_LIST + ("updated_at",))}
FROM scorer_state s FULL OUTER JOIN newest n ON s.bvid = n.bvid"""

GAINS_FROM_SAVED_STATE = f"""WITH {_DECODED}
SELECT l."partition", l."offset", l.bvid,
  {", ".join(f'coalesce(l."{c}", 0) - coalesce(lag(coalesce(l."{c}", 0)) OVER w, s."{c}", 0) AS {c}_delta' for c in _COUNTER_LIST)}
FROM live l LEFT JOIN scorer_state s ON l.bvid = s.bvid
WINDOW w AS (PARTITION BY l.bvid ORDER BY l."timestamp", l."partition", l."offset")"""

_BATCHES = """,
batched AS (SELECT *, to_timestamp(floor(epoch_us("timestamp") / 60000000) * 60) AS batch_start FROM records),
eligible AS (
  SELECT * FROM batched
  WHERE category IS NOT NULL AND category <> '__MARKER__' AND collect_ts IS NOT NULL
    AND collect_ts >= batch_start + INTERVAL 60 SECOND - INTERVAL 24 HOUR
),
chosen AS (SELECT batch_start, count(*) AS passing, max(round_id) AS r FROM eligible GROUP BY batch_start),
processed AS (SELECT e.* FROM eligible e JOIN chosen c ON e.batch_start = c.batch_start WHERE e.round_id = c.r)"""

_BATCH_SCORES = f""",
pgains AS (
  SELECT *,
    {", ".join(f'coalesce("{c}", 0) - coalesce(lag(coalesce("{c}", 0)) OVER w, 0) AS {c}_delta' for c in _COUNTER_LIST)}
  FROM processed
  WINDOW w AS (PARTITION BY bvid ORDER BY "timestamp", "partition", "offset")
),
pscored AS (
  SELECT *, CAST(0.05 * view_delta + 1.0 * like_delta + 1.2 * coin_delta + 1.0 * favorite_delta
         + 1.1 * danmaku_delta + 1.3 * reply_delta + 1.4 * share_delta AS DOUBLE)
         * power(2.71828, -0.05 * ((epoch_us(batch_start + INTERVAL 60 SECOND) - epoch_us(collect_ts)) / 3600000000.0)) AS base_score
  FROM pgains
)"""

TRIGGER_BATCH_LEADERBOARDS = f"""WITH {_DECODED}{_BATCHES}{_BATCH_SCORES},
agg AS (
  SELECT batch_start, round_id, category, avg(base_score) AS avg_score, CAST(sum({_RAW_SUM}) AS BIGINT) AS sum_delta, count(*) AS cnt
  FROM pscored GROUP BY batch_start, round_id, category
)
SELECT batch_start, round_id,
  CAST(row_number() OVER (PARTITION BY batch_start, round_id ORDER BY avg_score DESC, category) AS INTEGER) AS "rank",
  category, avg_score, sum_delta, cnt
FROM agg"""

TRIGGER_BATCH_TOP_VIDEOS = f"""WITH {_DECODED}{_BATCHES}{_BATCH_SCORES}
SELECT batch_start, round_id, category, CAST(row_number() OVER w AS INTEGER) AS rn, bvid, title, base_score
FROM pscored
WINDOW w AS (PARTITION BY batch_start, category ORDER BY base_score DESC, bvid NULLS FIRST, "timestamp", "partition", "offset")
QUALIFY row_number() OVER w <= 3"""

TRIGGER_BATCH_AUDIT = f"""WITH {_DECODED}{_BATCHES},
sizes AS (
  SELECT to_timestamp(floor(epoch_us("timestamp") / 60000000) * 60) AS batch_start, count(*) AS input_rows
  FROM raw GROUP BY 1
),
spans AS (SELECT batch_start, min(collect_ts) AS min_collect_ts, max(collect_ts) AS max_collect_ts FROM batched GROUP BY 1),
counted AS (SELECT batch_start, count(*) AS round_rows FROM processed GROUP BY 1)
SELECT s.batch_start, s.input_rows, p.min_collect_ts, p.max_collect_ts, c.r AS round_id,
  CASE WHEN c.r IS NOT NULL THEN coalesce(k.round_rows, 0) ELSE 0 END AS round_rows,
  CASE WHEN c.r IS NOT NULL THEN 'scored' WHEN coalesce(c.passing, 0) = 0 THEN 'no_live_snapshots' ELSE 'no_round_id' END AS outcome
FROM sizes s LEFT JOIN spans p ON s.batch_start = p.batch_start
LEFT JOIN chosen c ON s.batch_start = c.batch_start LEFT JOIN counted k ON s.batch_start = k.batch_start"""

DISTINCT_TOPIC_RECORDS = """SELECT DISTINCT ON ("topic", "partition", "offset")
  "key", "value", "topic", "partition", "offset", "timestamp", "timestampType"
FROM snapshot_messages"""

FIRST_SNAPSHOT_PER_VIDEO = f"""WITH {_DECODED},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY bvid ORDER BY "timestamp", "partition", "offset") AS rn
  FROM decoded WHERE category IS NOT NULL AND category <> '__MARKER__' AND bvid IS NOT NULL
)
SELECT bvid, "partition", "offset", round_id, category FROM ranked WHERE rn = 1"""

ARCHIVED_RECORDS = f"""WITH {_DECODED}
SELECT "partition", "offset", "timestamp", bvid, title, pubdate, category, duration, "view", "like", coin,
       favorite, danmaku, reply, "share", engagement, collect_time, round_id, marker, collect_ts,
       CAST(collect_ts AS DATE) AS collect_date
FROM records"""

CATEGORY_SCORE_CHANGE_BY_ROUND = f"""WITH {_DECODED},
summary AS (
  SELECT round_id, category, min(collect_ts) AS round_start, avg(base_score) AS avg_score
  FROM scored_log GROUP BY round_id, category
)
SELECT round_id, category, round_start, avg_score,
       lag(avg_score) OVER w AS prev_avg_score, avg_score - lag(avg_score) OVER w AS momentum
FROM summary
WINDOW w AS (PARTITION BY category ORDER BY round_start, round_id NULLS FIRST)"""

ENGAGEMENT_FADE_BY_CATEGORY = f"""WITH {_DECODED},
seen AS (
  SELECT *, lag(collect_ts) OVER (PARTITION BY bvid ORDER BY "timestamp", "partition", "offset") AS before,
    CASE WHEN regexp_matches(pubdate, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$') THEN TRY_CAST(pubdate || '+08:00' AS TIMESTAMPTZ) END AS published
  FROM gains
),
aged AS (
  SELECT category, floor((epoch_us(collect_ts) - epoch_us(published)) / 3600000000.0) AS age,
    {_RAW_SUM} AS gain, (epoch_us(collect_ts) - epoch_us(before)) / 3600000000.0 AS span
  FROM seen WHERE bvid IS NOT NULL AND before < collect_ts
),
rates AS (SELECT category, age, sum(gain) / sum(span) AS rate FROM aged WHERE age BETWEEN 0 AND 720 GROUP BY ALL),
fit AS (
  SELECT category, count(*) AS ages, -regr_slope(ln(rate), age) AS decay_rate
  FROM (SELECT * FROM rates WHERE rate > 0) GROUP BY category HAVING count(*) > 1
)
SELECT category, ages, decay_rate, CASE WHEN decay_rate > 0 THEN ln(2) / decay_rate END AS half_life_hours FROM fit"""
