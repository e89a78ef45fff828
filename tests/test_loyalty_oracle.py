"""Loyalty queries against independent DuckDB SQL over the same raw tables."""

from __future__ import annotations

import pytest

from shopfloor.jobs import loyalty as jobs
from shopfloor.plans import baskets, segments
from shopfloor.plans import loyalty as L
from tests.compare import diff, rows_of_duckdb, rows_of_spark

CASES = [
    (jobs.customer_spend, L.CUSTOMER_SPEND_SQL),
    (jobs.visit_days, L.VISIT_DAYS_SQL),
    (jobs.first_basket, L.FIRST_BASKET_SQL),
    (jobs.top_products, L.TOP_PRODUCTS_SQL),
    (jobs.favourite_products, L.FAVOURITE_PRODUCTS_SQL),
    (jobs.first_after_joining, L.FIRST_AFTER_JOINING_SQL),
    (jobs.last_before_joining, L.LAST_BEFORE_JOINING_SQL),
    (jobs.pre_membership_totals, L.PRE_MEMBERSHIP_TOTALS_SQL),
    (jobs.post_membership_totals, L.POST_MEMBERSHIP_TOTALS_SQL),
    (jobs.loyalty_points, L.LOYALTY_POINTS_SQL),
    (jobs.promo_points, L.PROMO_POINTS_SQL),
    (jobs.membership_ledger, L.MEMBERSHIP_LEDGER_SQL),
    (jobs.member_purchase_rank, L.MEMBER_PURCHASE_RANK_SQL),
    (jobs.customer_loyalty_profile, L.CUSTOMER_LOYALTY_PROFILE_SQL),
    (jobs.product_affinity, baskets.PRODUCT_AFFINITY_SQL),
    (jobs.product_recommendations, baskets.PRODUCT_RECOMMENDATIONS_SQL),
    (jobs.customer_segments, segments.CUSTOMER_SEGMENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    expected = rows_of_duckdb(sql, data_dir)
    actual = rows_of_spark(job(spark, data_dir))
    assert actual == expected, diff(expected, actual)
