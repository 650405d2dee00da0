"""Approximate answers stay within their stated error of the exact ones."""

from __future__ import annotations

import math
import os

from compare import duckdb_rows
from trendrank.plans import topic_queries as tq
from trendrank.plans import topic_sql


def test_distinct_videos_within_five_percent(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = {(r.day.isoformat(), r.category): r.videos_est for r in tq.approx_distinct_videos_daily(spark, base).collect()}
    _, exact = duckdb_rows(
        base,
        f"""WITH {topic_sql.TOPIC_CTES}
        SELECT CAST(CAST(collect_ts AS DATE) AS VARCHAR), category, count(DISTINCT bvid)
        FROM live WHERE bvid IS NOT NULL GROUP BY ALL""",
    )
    assert len(got) == len(exact) > 0
    for day, category, n in exact:
        assert abs(got[(day, category)] - n) <= 0.05 * n, (day, category, got[(day, category)], n)


def test_score_quantiles_within_one_percent_of_rank(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = {r.round_id: r for r in tq.approx_score_quantiles(spark, base).collect()}
    _, scores = duckdb_rows(
        base,
        f"""WITH {topic_sql.TOPIC_CTES}
        SELECT round_id, list(base_score ORDER BY base_score) FROM scored_log WHERE round_id IS NOT NULL GROUP BY round_id""",
    )
    assert len(got) == len(scores) > 0
    for round_id, ordered in scores:
        row = got[round_id]
        n = len(ordered)
        assert row.cnt == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if math.isclose(v, value, rel_tol=1e-12, abs_tol=1e-9)]
            assert ranks, (round_id, q, value)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9, (round_id, q, value)
