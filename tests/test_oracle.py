"""Jobs against their reference SQL, run in DuckDB over the same tables."""

import pytest

from compare import assert_same, duck
from cardforge.operators import merge_sql as M
from cardforge.plans import cards, ingest, market, records
from cardforge.plans import reports_sql as P

MERGED = [
    (cards.merge_sources, M.MERGE_SOURCES_SQL),
    (ingest.build_features, M.BUILD_FEATURES_SQL),
    (cards.market_price, M.MARKET_PRICE_SQL),
    (cards.days_since_release, M.DAYS_SINCE_RELEASE_SQL),
    (cards.card_attributes, M.CARD_ATTRIBUTES_SQL),
    (cards.card_pricing, M.CARD_PRICING_SQL),
    (ingest.normalize_sources, M.CARD_MASTER_SQL),
    (cards.dataset_stats, M.DATASET_STATS_SQL),
    (cards.set_price_summary, M.SET_PRICE_SUMMARY_SQL),
    (cards.feature_quality, M.FEATURE_QUALITY_SQL),
    (cards.dashboard_summary, M.DASHBOARD_SUMMARY_SQL),
    (cards.growth_report, M.GROWTH_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", MERGED, ids=[j.__name__ for j, _ in MERGED])
def test_merged_jobs(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_merge_on_odd_rows(spark, odd_dir):
    assert_same(ingest.build_features(spark, odd_dir), duck(odd_dir), M.BUILD_FEATURES_SQL)


def test_cards_by_set_order(spark, sf001):
    got = [tuple(r) for r in cards.cards_by_set(spark, sf001).collect()]
    want = duck(sf001).execute(M.CARDS_BY_SET_SQL).fetchall()
    assert got == [tuple(r) for r in want]


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r["set_slug"]: (r["rows"], r["approx_products"]) for r in market.approx_distinct_cards_by_set(spark, sf001).collect()}
    for slug, rows, exact in duck(sf001).execute(P.APPROX_DISTINCT_ROWS_SQL).fetchall():
        assert got[slug][0] == rows
        assert abs(got[slug][1] - exact) <= 0.05 * exact


def test_price_quantiles_within_one_percent_of_rank(spark, sf001):
    import math

    cur = duck(sf001).execute(
        "SELECT set_slug, price_ungraded FROM (" + P.UPSERT_BY_ID_SQL + ") WHERE price_ungraded IS NOT NULL").fetchall()
    by_set = {}
    for slug, price in cur:
        by_set.setdefault(slug, []).append(price)
    for r in market.approx_price_quantiles(spark, sf001).collect():
        values = sorted(by_set[r["set_slug"]])
        n = len(values)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            tol = max(1, math.ceil(0.01 * n))
            lo = sum(v < got for v in values) + 1
            hi = sum(v <= got for v in values)
            assert got in values and lo - tol <= target <= hi + tol
