"""Loyalty jobs over ``purchases``, ``menu`` and ``members``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopfloor.jobs import table_location, tables
from shopfloor.plans import baskets, customer_value, segments
from shopfloor.plans import loyalty as L
from shopfloor.sources.sinks import replace_table


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.customer_spend(*tables(spark, data_dir, "purchases", "menu"))


def visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.visit_days(*tables(spark, data_dir, "purchases"))


def first_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.first_basket(*tables(spark, data_dir, "purchases", "menu"))


def top_products(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    return L.top_products(*tables(spark, data_dir, "purchases", "menu"), k=k)


def favourite_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.favourite_products(*tables(spark, data_dir, "purchases", "menu"))


def first_after_joining(spark: SparkSession, data_dir: str, inclusive: bool = False) -> DataFrame:
    return L.first_after_joining(*tables(spark, data_dir, "purchases", "menu", "members"), inclusive=inclusive)


def last_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.last_before_joining(*tables(spark, data_dir, "purchases", "menu", "members"))


def pre_membership_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.pre_membership_totals(*tables(spark, data_dir, "purchases", "menu", "members"))


def post_membership_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.post_membership_totals(*tables(spark, data_dir, "purchases", "menu", "members"))


def loyalty_points(spark: SparkSession, data_dir: str, rate: int = L.POINTS_RATE,
                   multipliers: dict[str, int] | None = None) -> DataFrame:
    return L.loyalty_points(*tables(spark, data_dir, "purchases", "menu"), rate=rate, multipliers=multipliers)


def promo_points(spark: SparkSession, data_dir: str, days: int = 7, boost: int = 2,
                 before: dt.date | str = dt.date(2021, 2, 1)) -> DataFrame:
    return L.promo_points(*tables(spark, data_dir, "purchases", "menu", "members"),
                          days=days, boost=boost, before=before)


def membership_ledger(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rebuild the member-flagged purchase ledger and replace the stored table."""
    ledger = L.membership_ledger(*tables(spark, data_dir, "purchases", "menu", "members"))
    return replace_table(ledger, table_location(spark, output_dir, "loyalty", "membership_ledger"))


def member_purchase_rank(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rebuild the ranked ledger and replace the stored table."""
    ranked = L.member_purchase_rank(*tables(spark, data_dir, "purchases", "menu", "members"))
    return replace_table(ranked, table_location(spark, output_dir, "loyalty", "member_purchase_rank"))


def customer_loyalty_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.customer_loyalty_profile(*tables(spark, data_dir, "purchases", "menu", "members"))


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.approx_monthly_active_customers(*tables(spark, data_dir, "purchases"))


def approx_top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return L.approx_top_products(*tables(spark, data_dir, "purchases"), k=k)


def approx_customer_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.approx_customer_spend_quantiles(*tables(spark, data_dir, "purchases", "menu"))


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.product_affinity(*tables(spark, data_dir, "purchases", "menu"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.customer_segments(*tables(spark, data_dir, "purchases", "menu"))


def product_recommendations(spark: SparkSession, data_dir: str, k: int = 3, output_dir: str | None = None) -> DataFrame:
    """Recommend ``k`` products to each customer; the closeness of all products is stored and read back."""
    purchases, menu = tables(spark, data_dir, "purchases", "menu")
    closeness = replace_table(baskets.product_closeness(purchases, menu),
                              table_location(spark, output_dir, "loyalty", "product_closeness"))
    return baskets.product_recommendations(purchases, menu, closeness, k=k)


def customer_value_forecast(spark: SparkSession, data_dir: str, as_of: dt.date | str = dt.date(2023, 10, 2),
                            days: int = 90) -> DataFrame:
    return customer_value.customer_value_forecast(*tables(spark, data_dir, "purchases", "menu"), as_of=as_of, days=days)
