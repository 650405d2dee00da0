"""What each collector query returns, stated as SQL (DuckDB dialect) over the landed
responses; the tests run these statements as an independent check of the queries. Tables are views under
their own names (``listing_responses``, ``detail_responses``, ``video_categories``)."""

from __future__ import annotations

_COUNTERS = ("view", "like", "coin", "favorite", "danmaku", "reply", "share")
# Top-level item members that may stand in for each counter, in priority order.
_ALIASES = {
    "view": ("view", "play", "plays"),
    "like": ("like", "likes"),
    "coin": ("coin", "coins"),
    "favorite": ("favorite", "favorites", "fav"),
    "danmaku": ("danmaku", "danmu"),
    "reply": ("reply", "replies", "comment", "comments"),
    "share": ("share", "shares"),
}

# White space trimmed from counter text (Unicode white space and separator controls).
_WS = r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_FLOAT_LITERAL = r"^[+-]?(([0-9](_?[0-9])*)(\.([0-9](_?[0-9])*)?)?|\.[0-9](_?[0-9])*)([eE][+-]?[0-9](_?[0-9])*)?$"


def _text_counter(s: str) -> str:
    body = f"replace(regexp_replace({s}, '[万亿]$', ''), ',', '')"
    unit = f"(CASE WHEN {s} LIKE '%万' THEN 10000.0 WHEN {s} LIKE '%亿' THEN 100000000.0 ELSE 1.0 END)"
    plain = (
        f"translate(regexp_replace(regexp_replace(replace({s}, ',', ''), '^{_WS}+', ''), '{_WS}+$', ''), "
        "'０１２３４５６７８９', '0123456789')"
    )
    return f"""(CASE WHEN regexp_matches({s}, '^[0-9,.]+(万|亿)?$') THEN
        (CASE WHEN {body} = '' THEN 0
              ELSE coalesce(TRY_CAST(trunc(TRY_CAST({body} AS DOUBLE) * {unit}) AS BIGINT), 0) END)
      WHEN regexp_matches({plain}, '^[0-9]+$') THEN coalesce(TRY_CAST({plain} AS BIGINT), 0)
      WHEN regexp_matches({plain}, '{_FLOAT_LITERAL}')
        THEN coalesce(TRY_CAST(trunc(TRY_CAST(replace({plain}, '_', '') AS DOUBLE)) AS BIGINT), 0)
      ELSE 0 END)"""


def _counter(j: str) -> str:
    """A JSON value (JSON type, NULL when missing) as an integer counter."""
    trimmed = f"regexp_replace(regexp_replace(json_extract_string({j}, '$'), '^{_WS}+', ''), '{_WS}+$', '')"
    return f"""(CASE WHEN {j} IS NULL THEN 0
      WHEN json_type({j}) = 'BOOLEAN' THEN (CASE WHEN json_extract_string({j}, '$') = 'true' THEN 1 ELSE 0 END)
      WHEN json_type({j}) IN ('BIGINT', 'UBIGINT') THEN coalesce(TRY_CAST(json_extract_string({j}, '$') AS BIGINT), 0)
      WHEN json_type({j}) = 'DOUBLE' THEN coalesce(TRY_CAST(trunc(TRY_CAST(json_extract_string({j}, '$') AS DOUBLE)) AS BIGINT), 0)
      WHEN json_type({j}) = 'VARCHAR' THEN {_text_counter(trimmed)}
      ELSE 0 END)"""


def _detail_counter(j: str) -> str:
    return f"""(CASE WHEN json_type({j}) = 'BOOLEAN' THEN (CASE WHEN json_extract_string({j}, '$') = 'true' THEN 1 ELSE 0 END)
      WHEN json_type({j}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string({j}, '$') AS BIGINT)
      WHEN json_type({j}) = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(json_extract_string({j}, '$') AS DOUBLE)) AS BIGINT)
      END)"""


def _strict_ok(body: str) -> str:
    """Body is one strict JSON object whose code is the number 0."""
    return f"""coalesce(CASE WHEN {body} IS NOT NULL AND json_valid({body})
                   AND NOT regexp_matches({body}, '[:\\[,]\\s*-?(NaN|Infinity)')
                   AND json_type({body}) = 'OBJECT'
                   AND json_type({body}, '$.code') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN TRY_CAST(json_extract_string({body}, '$.code') AS DOUBLE) = 0 END, false)"""


_RESPONSES = f"""
resp AS (
  SELECT DISTINCT ON (response_id) response_id, collector_id, pass_started_at, rid, mode, fetched_at, body
  FROM listing_responses
),
checked AS (SELECT *, {_strict_ok("body")} AS ok FROM resp),
ok_resp AS (
  SELECT *, CASE WHEN mode = 'hot' THEN '$.data' ELSE '$.data.archives' END AS list_path FROM checked WHERE ok
),
lists AS (
  SELECT *, CAST(json_extract(body, list_path) AS JSON[]) AS arr FROM ok_resp
  WHERE json_type(body, list_path) = 'ARRAY'
),
all_items AS (
  SELECT response_id, collector_id, pass_started_at, rid, mode, fetched_at,
         CAST(unnest(generate_series(0, len(arr) - 1)) AS INTEGER) AS position, unnest(arr) AS item
  FROM lists
),
items_bv AS (
  SELECT *, CASE WHEN json_type(item, '$.bvid') = 'VARCHAR' THEN json_extract_string(item, '$.bvid') END AS bvid
  FROM all_items
),
items AS (SELECT * FROM items_bv WHERE position < 60)"""

SUCCESSFUL_RESPONSES = f"""WITH {_RESPONSES}
SELECT response_id, collector_id, pass_started_at, rid, mode, fetched_at FROM ok_resp"""

HOT_LIST_ITEMS = f"""WITH {_RESPONSES}
SELECT response_id, rid, position, bvid FROM items_bv WHERE mode = 'hot'"""

NEWEST_LIST_ITEMS = f"""WITH {_RESPONSES}
SELECT response_id, rid, position, bvid FROM items_bv WHERE mode <> 'hot'"""

FIRST_60_ITEMS = f"""WITH {_RESPONSES}
SELECT response_id, rid, position, bvid FROM items"""

LABELED_RESPONSES = f"""WITH {_RESPONSES}
SELECT r.response_id, r.rid, c.category, c.category_order
FROM ok_resp r JOIN video_categories c ON r.rid = c.rid"""

_PASSES = """
passes AS (
  SELECT collector_id, pass_started_at,
         CAST(row_number() OVER (PARTITION BY collector_id ORDER BY pass_started_at) AS BIGINT) AS round_id
  FROM (SELECT DISTINCT collector_id, pass_started_at FROM listing_responses)
)"""

PASS_NUMBERS = f"""WITH {_PASSES}
SELECT collector_id, pass_started_at, round_id FROM passes"""

PASS_HEALTH = f"""WITH {_RESPONSES},
sized AS (
  SELECT collector_id, pass_started_at, ok,
         CASE WHEN ok AND json_type(body, CASE WHEN mode = 'hot' THEN '$.data' ELSE '$.data.archives' END) = 'ARRAY'
              THEN CAST(json_array_length(body, CASE WHEN mode = 'hot' THEN '$.data' ELSE '$.data.archives' END) AS BIGINT) ELSE 0 END AS n
  FROM checked
)
SELECT collector_id, pass_started_at, count(*) AS responses, count(*) FILTER (WHERE ok) AS ok,
       count(*) - count(*) FILTER (WHERE ok) AS failed, CAST(sum(n) AS BIGINT) AS items,
       CAST(sum(greatest(n - 60, 0)) AS BIGINT) AS over_limit
FROM sized GROUP BY collector_id, pass_started_at"""

PASS_MARKERS = f"""WITH {_PASSES},
last AS (
  SELECT collector_id, pass_started_at, max(fetched_at) AS t
  FROM (SELECT DISTINCT ON (response_id) * FROM listing_responses) GROUP BY ALL
)
SELECT p.collector_id, p.round_id, '__MARKER__-' || p.round_id AS bvid, 'ROUND_END ' || p.round_id AS title,
       strftime(l.t, '%Y-%m-%d %H:%M:%S') AS pubdate, '__MARKER__' AS category,
       strftime(l.t, '%Y-%m-%d %H:%M:%S') AS collect_time, 'ROUND_END' AS marker
FROM passes p JOIN last l ON p.collector_id = l.collector_id AND p.pass_started_at = l.pass_started_at"""


def _details(kind: str, path: str) -> str:
    holder = f"json_extract(body, '{path}')"
    non_empty = f"coalesce(json_type(body, '{path}') = 'OBJECT' AND len(json_keys(body, '{path}')) > 0, false)"
    counters = ",\n  ".join(
        f"CASE WHEN {non_empty} THEN {_detail_counter(f'json_extract({holder}, {chr(39)}$.{c}{chr(39)})')} END AS \"{c}\""
        for c in _COUNTERS
    )
    return f"""SELECT response_id, collector_id, pass_started_at, bvid, fetched_at, {non_empty} AS non_empty,
  {counters}
FROM detail_responses WHERE kind = '{kind}' AND {_strict_ok("body")}"""


STAT_DETAIL_COUNTERS = _details("stat", "$.data")
VIEW_DETAIL_COUNTERS = _details("view", "$.data.stat")

VIEW_DETAIL_IN_USE = f"""WITH {_RESPONSES},
views AS ({_details("view", "$.data.stat")}),
keyed AS (SELECT * FROM items WHERE bvid IS NOT NULL),
reuse AS (
  SELECT k.response_id, k.position, v.response_id AS d,
         row_number() OVER (PARTITION BY k.response_id, k.position ORDER BY v.fetched_at DESC, v.response_id DESC) AS rn
  FROM keyed k JOIN views v ON k.collector_id = v.collector_id AND k.bvid = v.bvid
  WHERE v.fetched_at <= k.fetched_at AND epoch_us(k.fetched_at) - epoch_us(v.fetched_at) < 600000000
),
fresh AS (
  SELECT k.response_id, k.position, v.response_id AS d,
         row_number() OVER (PARTITION BY k.response_id, k.position ORDER BY v.fetched_at, v.response_id) AS rn
  FROM keyed k JOIN views v ON k.collector_id = v.collector_id AND k.bvid = v.bvid
    AND k.pass_started_at = v.pass_started_at
  WHERE v.fetched_at > k.fetched_at
)
SELECT k.response_id, k.position, coalesce(r.d, f.d) AS detail_response_id
FROM keyed k
LEFT JOIN (SELECT * FROM reuse WHERE rn = 1) r ON k.response_id = r.response_id AND k.position = r.position
LEFT JOIN (SELECT * FROM fresh WHERE rn = 1) f ON k.response_id = f.response_id AND k.position = f.position"""

STAT_MEMBER_VALUES = f"""WITH {_RESPONSES},
members AS (
  SELECT response_id, position, unnest(map_entries(CAST(json_extract(item, '$.stat') AS MAP(VARCHAR, JSON)))) AS e
  FROM items WHERE json_type(item, '$.stat') = 'OBJECT'
)
SELECT response_id, position, e.key AS counter, {_counter("e.value")} AS value FROM members"""

DURATION_SECONDS = f"""WITH {_RESPONSES},
d AS (
  SELECT response_id, position, json_type(item, '$.duration') AS t, json_extract_string(item, '$.duration') AS s
  FROM items
),
parts AS (SELECT *, string_split(s, ':') AS p FROM d),
ints AS (
  SELECT *, list_transform(p, lambda x: CASE WHEN regexp_matches(x, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim(x) AS BIGINT) END) AS v
  FROM parts
)
SELECT response_id, position, coalesce(CASE
    WHEN t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s AS BIGINT)
    WHEN t = 'VARCHAR' AND len(v) = 1 THEN v[1]
    WHEN t = 'VARCHAR' AND len(v) = 2 THEN v[1] * 60 + v[2]
    WHEN t = 'VARCHAR' AND len(v) = 3 THEN v[1] * 3600 + v[2] * 60 + v[3]
  END, 0) AS duration
FROM ints"""

PUBLISH_INSTANTS = f"""WITH {_RESPONSES},
p AS (SELECT response_id, position, fetched_at, json_type(item, '$.pubdate') AS t,
             TRY_CAST(json_extract_string(item, '$.pubdate') AS DOUBLE) AS secs FROM items)
SELECT response_id, position,
  CASE WHEN t IS NULL THEN fetched_at
       WHEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND secs BETWEEN -62135596800 AND 253402300799 THEN to_timestamp(secs) END AS pubdate,
  CASE WHEN t IS NULL THEN true
       ELSE coalesce(t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND secs BETWEEN -62135596800 AND 253402300799, false) END AS pubdate_ok
FROM p"""

_STAT = ",\n    ".join(f"{_counter(f'json_extract(item, {chr(39)}$.stat.{c}{chr(39)})')} AS s_{c}" for c in _COUNTERS)
_SUM = " + ".join(f"s_{c}" for c in _COUNTERS)


def _alias_fill(c: str) -> str:
    picks = ", ".join(
        f"CASE WHEN {_counter(f'json_extract(item, {chr(39)}$.{a}{chr(39)})')} > 0 THEN {_counter(f'json_extract(item, {chr(39)}$.{a}{chr(39)})')} END"
        for a in _ALIASES[c]
    )
    return f"CASE WHEN zero AND s_{c} <= 0 THEN coalesce({picks}, s_{c}) ELSE s_{c} END AS \"{c}\""


_FILLED = f""",
stat AS (SELECT *, {_STAT} FROM items),
flagged AS (SELECT *, ({_SUM}) = 0 AS zero FROM stat),
filled AS (
  SELECT *, {", ".join(_alias_fill(c) for c in _COUNTERS)} FROM flagged
),
final AS (SELECT *, ({" + ".join(f'"{c}"' for c in _COUNTERS)}) = 0 AS is_zero FROM filled)"""

ZERO_FLAGS = f"""WITH {_RESPONSES}{_FILLED}
SELECT response_id, position, zero AS is_zero FROM flagged"""

ALIAS_FILLED_COUNTERS = f"""WITH {_RESPONSES}{_FILLED}
SELECT response_id, position, {", ".join(f'"{c}"' for c in _COUNTERS)}, is_zero FROM final"""

NONZERO_ITEMS = f"""WITH {_RESPONSES}{_FILLED}
SELECT response_id, position, bvid FROM final WHERE NOT is_zero"""

VALIDATION_OUTCOMES = f"""WITH {_RESPONSES}{_FILLED},
known AS (SELECT f.* FROM final f JOIN video_categories c ON f.rid = c.rid),
p AS (SELECT *, json_type(item, '$.pubdate') AS pt,
             TRY_CAST(json_extract_string(item, '$.pubdate') AS DOUBLE) AS secs FROM known)
SELECT response_id, position, bvid,
  CASE WHEN bvid IS NULL THEN 'missing_bvid'
       WHEN "view" < 0 OR "like" < 0 OR coin < 0 OR favorite < 0 THEN 'negative_counter'
       WHEN NOT (pt IS NULL OR coalesce(pt IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND secs BETWEEN -62135596800 AND 253402300799, false))
         THEN 'bad_pubdate' END AS reject_reason
FROM p"""
