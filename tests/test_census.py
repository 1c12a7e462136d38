"""Sketch-based reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from compare import duck
from shopsift.plans import census
from shopsift.plans.reference_sql import FEATURES_CTE, on_snapshot


def test_distinct_titles_within_five_percent(spark, sf001):
    got = {r.crawl_date: r for r in census.approx_distinct_titles_daily(spark, sf001).collect()}
    exact = duck(sf001).sql("""
        SELECT CAST(crawl_ts AT TIME ZONE 'UTC' AS DATE) AS d, count(DISTINCT name) AS n, count(*) AS rows
        FROM listing_cards WHERE name IS NOT NULL GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for d, n, rows in exact:
        assert abs(got[d].approx_titles - n) <= 0.05 * n
        assert got[d].n_rows == rows


def test_price_quantiles_hit_allowed_ranks(spark, odd):
    got = {r.brand: r for r in census.price_quantiles_by_brand(spark, odd).collect()}
    prices = duck(odd).sql(f"""WITH {on_snapshot(FEATURES_CTE)}
        SELECT brand, list(current_price ORDER BY current_price) FROM feat
        WHERE brand IS NOT NULL AND current_price IS NOT NULL GROUP BY brand""").fetchall()
    assert set(got) == {b for b, _ in prices}
    for brand, values in prices:
        n = len(values)
        assert got[brand].n_rows == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            v = got[brand][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (brand, col, v)
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_cpu_model_census_matches_sql(spark, odd):
    from compare import assert_same
    assert_same(census.cpu_model_census(spark, odd), duck(odd), census.CPU_MODEL_CENSUS_SQL)
