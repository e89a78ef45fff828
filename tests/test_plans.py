"""Physical plans: no Cartesian products or row-at-a-time Python, filters reach the scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from shopfloor.jobs import delivery, loyalty, subscriptions
from shopfloor.operators.partitions import partitions_for
from shopfloor.plans import audit, baskets
from shopfloor.sources import read_table

BATCH = [getattr(m, n) for m, names in [
    (loyalty, ["customer_spend", "visit_days", "first_basket", "top_products", "favourite_products",
               "first_after_joining", "last_before_joining", "pre_membership_totals", "post_membership_totals",
               "loyalty_points", "promo_points", "customer_loyalty_profile", "approx_monthly_active_customers",
               "approx_top_products", "approx_customer_spend_quantiles"]),
    (delivery, ["units_ordered", "distinct_orders", "deliveries_by_courier", "delivered_by_product",
                "customer_product_mix", "largest_delivery", "modification_counts", "fully_modified_units",
                "hourly_volume", "weekday_volume", "weekly_signups", "pickup_delay", "prep_time_by_order",
                "distance_by_customer", "duration_range", "delivery_speed", "courier_success_rate",
                "courier_scorecard", "daily_delivery_kpis", "courier_utilisation", "courier_hourly_load", "standard_recipes", "extras_frequency",
                "exclusions_frequency", "line_descriptions", "line_ingredients", "ingredient_usage", "revenue",
                "revenue_with_extras", "delivery_profit", "prep_time_fit", "speed_trend_fit",
                "duration_distance_fit", "duration_quantiles_approx"]),
    (subscriptions, ["customer_journeys", "total_customers", "monthly_starts", "plan_events_after", "churn_rate",
                     "churn_after_trial", "plan_after_trial", "plan_snapshot", "conversions_in_year",
                     "days_to_convert", "days_to_convert_bands", "downgrades", "monthly_growth",
                     "plan_validity_intervals", "plan_transition_matrix", "monthly_cohort_retention",
                     "monthly_payment_totals", "plan_revenue_by_month", "plan_steady_state"]),
] for n in names]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH, ids=[j.__name__ for j in BATCH])
def test_no_cartesian_or_row_python(spark, data_root, job):
    plan = plan_of(job(spark, f"{data_root}/sf0.001"))
    assert not [op for op in FORBIDDEN if op in plan]


@pytest.mark.parametrize("job", [delivery.line_ingredients, delivery.line_descriptions])
def test_lines_are_not_multiplied_by_their_components(spark, data_root, job):
    assert "Generate" not in plan_of(job(spark, f"{data_root}/sf0.001"))


def test_partitions_follow_the_rows(spark):
    assert [partitions_for(spark.range(n), spark.range(5), rows=10) for n in (0, 10, 11, 95)] == [1, 1, 2, 10]


def test_purchases_are_spread_by_their_number(spark, data_root, monkeypatch):
    monkeypatch.setattr("shopfloor.plans.baskets.partitions_for", lambda *tables: 37)
    purchases, menu = (read_table(spark, f"{data_root}/sf0.001", name) for name in ("purchases", "menu"))
    near = baskets.product_closeness(purchases, menu)
    for plan in plan_of(near), plan_of(baskets.product_recommendations(purchases, menu, near.limit(1))):
        assert ", 37), REPARTITION_BY_NUM" in plan


def test_feeds_are_spread_by_their_number(spark, data_root, monkeypatch):
    monkeypatch.setattr("shopfloor.plans.audit.partitions_for", lambda *tables: 37)
    feeds = [read_table(spark, f"{data_root}/sf0.001", name) for name in
             ("customer_orders", "runner_orders", "runner_ratings", "runners", "pizza_names", "pizza_toppings")]
    plan = plan_of(audit.failed_rows(*feeds))
    assert set(re.findall(r"hashpartitioning\(order_id#\w+, (\d+)\)", plan)) == {"37"}


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job,table,needle", [
    (loyalty.promo_points, "purchases", "LessThan(order_date,2021-02-01)"),
    (subscriptions.conversions_in_year, "subscriptions", "GreaterThanOrEqual(start_date,2020-01-01)"),
    (subscriptions.plan_events_after, "subscriptions", "GreaterThanOrEqual(start_date,2021-01-01)"),
    (subscriptions.plan_snapshot, "subscriptions", "LessThanOrEqual(start_date,2020-12-31)"),
])
def test_date_filters_reach_the_scan(spark, data_root, job, table, needle):
    text = formatted(job(spark, f"{data_root}/sf0.001"))
    pushed = re.findall(r"PushedFilters: \[(.*?)\]\n", text)
    assert any(needle in p for p in pushed), pushed


def test_scans_read_only_needed_columns(spark, data_root):
    text = formatted(loyalty.customer_spend(spark, f"{data_root}/sf0.001"))
    schemas = re.findall(r"ReadSchema: (struct<.*?>)\n", text)
    assert "struct<customer_id:string,product_id:int>" in schemas
    assert "struct<product_id:int,price:int>" in schemas
