"""Subscription jobs over ``subscriptions`` and ``plans``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopfloor.jobs import table_location, tables
from shopfloor.plans import billing as B
from shopfloor.plans import journeys, retention
from shopfloor.plans import subscriptions as S
from shopfloor.sources.sinks import replace_table


def customer_journeys(spark: SparkSession, data_dir: str, ids=None) -> DataFrame:
    return S.customer_journeys(*tables(spark, data_dir, "subscriptions", "plans"), ids=ids)


def total_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.total_customers(*tables(spark, data_dir, "subscriptions"))


def monthly_starts(spark: SparkSession, data_dir: str, plan: int = S.TRIAL) -> DataFrame:
    return S.monthly_starts(*tables(spark, data_dir, "subscriptions"), plan=plan)


def plan_events_after(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    return S.plan_events_after(*tables(spark, data_dir, "subscriptions", "plans"), year=year)


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.churn_rate(*tables(spark, data_dir, "subscriptions"))


def churn_after_trial(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    return S.churn_after_trial(*tables(spark, data_dir, "subscriptions"), days=days)


def plan_after_trial(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    return S.plan_after_trial(*tables(spark, data_dir, "subscriptions", "plans"), n=n)


def plan_snapshot(spark: SparkSession, data_dir: str, as_of: dt.date | str = dt.date(2020, 12, 31)) -> DataFrame:
    return S.plan_snapshot(*tables(spark, data_dir, "subscriptions", "plans"), as_of=as_of)


def conversions_in_year(spark: SparkSession, data_dir: str, plan: int = S.ANNUAL, year: int = 2020) -> DataFrame:
    return S.conversions_in_year(*tables(spark, data_dir, "subscriptions"), plan=plan, year=year)


def days_to_convert(spark: SparkSession, data_dir: str, plan: int = S.ANNUAL) -> DataFrame:
    return S.days_to_convert(*tables(spark, data_dir, "subscriptions"), plan=plan)


def days_to_convert_bands(spark: SparkSession, data_dir: str, plan: int = S.ANNUAL, width: int = 30,
                          bands: int = 12) -> DataFrame:
    return S.days_to_convert_bands(*tables(spark, data_dir, "subscriptions"), plan=plan, width=width, bands=bands)


def downgrades(spark: SparkSession, data_dir: str, src: int = S.PREMIUM, dst: int = S.STARTER,
               year: int = 2020) -> DataFrame:
    return S.downgrades(*tables(spark, data_dir, "subscriptions"), src=src, dst=dst, year=year)


def payment_ledger(spark: SparkSession, data_dir: str, year: int = 2020, output_dir: str | None = None) -> DataFrame:
    """Create the payments table for ``year``, replacing any previous version."""
    payments = B.payment_ledger(*tables(spark, data_dir, "subscriptions", "plans"), year=year)
    return replace_table(payments, table_location(spark, output_dir, "subscriptions", f"payments_{year}"))


def monthly_payment_totals(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    payments = B.payment_ledger(*tables(spark, data_dir, "subscriptions", "plans"), year=year)
    return B.monthly_payment_totals(payments)


def plan_revenue_by_month(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    payments = B.payment_ledger(*tables(spark, data_dir, "subscriptions", "plans"), year=year)
    return B.plan_revenue_by_month(payments)


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.monthly_growth(*tables(spark, data_dir, "subscriptions"))


def plan_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.plan_validity_intervals(*tables(spark, data_dir, "subscriptions", "plans"))


def plan_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.plan_transition_matrix(*tables(spark, data_dir, "subscriptions"))


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.monthly_cohort_retention(*tables(spark, data_dir, "subscriptions"))


def plan_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.plan_steady_state(*tables(spark, data_dir, "subscriptions"))


def churn_propensity(spark: SparkSession, data_dir: str, horizon_days: int = 90) -> DataFrame:
    """Score each active subscriber's chance of churning within ``horizon_days``."""
    from shopfloor.plans.propensity import churn_propensity as score

    return score(*tables(spark, data_dir, "subscriptions", "plans"), horizon_days=horizon_days)


def journey_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.journey_tree(*tables(spark, data_dir, "subscriptions"))


def trial_cohort_outcomes(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    return journeys.trial_cohort_outcomes(*tables(spark, data_dir, "subscriptions"), days=days)


def recurring_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.recurring_revenue_bridge(*tables(spark, data_dir, "subscriptions", "plans"))


def plan_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.plan_survival(*tables(spark, data_dir, "subscriptions"))


def retention_test_groups(spark: SparkSession, data_dir: str, as_of: dt.date | str = dt.date(2021, 12, 31), seed: int = 42,
                          output_dir: str | None = None) -> DataFrame:
    """Split the active customers into two groups and store them, so that outcomes can be compared later.

    Every date and seed keeps its own table: drawing new groups leaves those of a running test alone.
    """
    groups = retention.retention_test_groups(*tables(spark, data_dir, "subscriptions"), as_of=as_of, seed=seed)
    return replace_table(groups, table_location(spark, output_dir, "subscriptions", "retention_test_groups",
                                                f"as_of={as_of}", f"seed={seed}"))
