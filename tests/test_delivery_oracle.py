"""Delivery queries against independent DuckDB SQL over the same raw tables."""

from __future__ import annotations

import pytest

from shopfloor.jobs import delivery as jobs
from shopfloor.plans import audit as A
from shopfloor.plans import delivery as D
from shopfloor.plans import recipes as R
from shopfloor.plans import workload
from tests.compare import diff, rows_of_duckdb, rows_of_spark

CASES = [
    (jobs.clean_order_lines, D.CLEAN_ORDER_LINES_SQL),
    (jobs.clean_dispatches, D.CLEAN_DISPATCHES_SQL),
    (jobs.store_ratings, D.STORE_RATINGS_SQL),
    (jobs.delivery_report, D.DELIVERY_REPORT_SQL),
    (jobs.units_ordered, D.UNITS_ORDERED_SQL),
    (jobs.distinct_orders, D.DISTINCT_ORDERS_SQL),
    (jobs.deliveries_by_courier, D.DELIVERIES_BY_COURIER_SQL),
    (jobs.delivered_by_product, D.DELIVERED_BY_PRODUCT_SQL),
    (jobs.customer_product_mix, D.CUSTOMER_PRODUCT_MIX_SQL),
    (jobs.largest_delivery, D.LARGEST_DELIVERY_SQL),
    (jobs.modification_counts, D.MODIFICATION_COUNTS_SQL),
    (jobs.fully_modified_units, D.FULLY_MODIFIED_UNITS_SQL),
    (jobs.hourly_volume, D.HOURLY_VOLUME_SQL),
    (jobs.weekday_volume, D.WEEKDAY_VOLUME_SQL),
    (jobs.weekly_signups, D.WEEKLY_SIGNUPS_SQL),
    (jobs.courier_onboarding, D.COURIER_ONBOARDING_SQL),
    (jobs.courier_scorecard, D.COURIER_SCORECARD_SQL),
    (jobs.delivery_feed_audit, A.DELIVERY_FEED_AUDIT_SQL),
    (jobs.pickup_delay, D.PICKUP_DELAY_SQL),
    (jobs.prep_time_by_order, D.PREP_TIME_BY_ORDER_SQL),
    (jobs.distance_by_customer, D.DISTANCE_BY_CUSTOMER_SQL),
    (jobs.duration_range, D.DURATION_RANGE_SQL),
    (jobs.delivery_speed, D.DELIVERY_SPEED_SQL),
    (jobs.courier_success_rate, D.COURIER_SUCCESS_RATE_SQL),
    (jobs.daily_delivery_kpis, D.DAILY_DELIVERY_KPIS_SQL),
    (jobs.courier_utilisation, D.COURIER_UTILISATION_SQL),
    (jobs.courier_hourly_load, D.COURIER_HOURLY_LOAD_SQL),
    (jobs.peak_workload, workload.PEAK_WORKLOAD_SQL),
    (jobs.revenue, D.REVENUE_SQL),
    (jobs.revenue_with_extras, D.REVENUE_WITH_EXTRAS_SQL),
    (jobs.delivery_profit, D.DELIVERY_PROFIT_SQL),
    (jobs.standard_recipes, R.STANDARD_RECIPES_SQL),
    (jobs.extras_frequency, R.EXTRAS_FREQUENCY_SQL),
    (jobs.exclusions_frequency, R.EXCLUSIONS_FREQUENCY_SQL),
    (jobs.line_descriptions, R.LINE_DESCRIPTIONS_SQL),
    (jobs.line_ingredients, R.LINE_INGREDIENTS_SQL),
    (jobs.ingredient_usage, R.INGREDIENT_USAGE_SQL),
    (jobs.add_product, R.ADD_PRODUCT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    expected = rows_of_duckdb(sql, data_dir)
    actual = rows_of_spark(job(spark, data_dir))
    assert actual == expected, diff(expected, actual)
