"""Subscription and billing queries against independent DuckDB SQL over the same raw tables."""

from __future__ import annotations

import pytest

from shopfloor.jobs import subscriptions as jobs
from shopfloor.plans import billing as B
from shopfloor.plans import journeys
from shopfloor.plans import retention
from shopfloor.plans import subscriptions as S
from tests.compare import diff, rows_of_duckdb, rows_of_spark

CASES = [
    (jobs.customer_journeys, S.CUSTOMER_JOURNEYS_SQL),
    (jobs.total_customers, S.TOTAL_CUSTOMERS_SQL),
    (jobs.monthly_starts, S.MONTHLY_STARTS_SQL),
    (jobs.plan_events_after, S.PLAN_EVENTS_AFTER_SQL),
    (jobs.churn_rate, S.CHURN_RATE_SQL),
    (jobs.churn_after_trial, S.CHURN_AFTER_TRIAL_SQL),
    (jobs.plan_after_trial, S.PLAN_AFTER_TRIAL_SQL),
    (jobs.plan_snapshot, S.PLAN_SNAPSHOT_SQL),
    (jobs.conversions_in_year, S.CONVERSIONS_IN_YEAR_SQL),
    (jobs.days_to_convert, S.DAYS_TO_CONVERT_SQL),
    (jobs.days_to_convert_bands, S.DAYS_TO_CONVERT_BANDS_SQL),
    (jobs.downgrades, S.DOWNGRADES_SQL),
    (jobs.plan_validity_intervals, S.PLAN_VALIDITY_INTERVALS_SQL),
    (jobs.plan_transition_matrix, S.PLAN_TRANSITION_MATRIX_SQL),
    (jobs.monthly_growth, S.MONTHLY_GROWTH_SQL),
    (jobs.monthly_cohort_retention, S.MONTHLY_COHORT_RETENTION_SQL),
    (jobs.payment_ledger, B.PAYMENT_LEDGER_SQL),
    (jobs.monthly_payment_totals, B.MONTHLY_PAYMENT_TOTALS_SQL),
    (jobs.plan_revenue_by_month, B.PLAN_REVENUE_BY_MONTH_SQL),
    (jobs.recurring_revenue_bridge, B.RECURRING_REVENUE_BRIDGE_SQL),
    (jobs.journey_tree, journeys.JOURNEY_TREE_SQL),
    (jobs.trial_cohort_outcomes, journeys.TRIAL_COHORT_OUTCOMES_SQL),
    (jobs.plan_survival, retention.PLAN_SURVIVAL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    expected = rows_of_duckdb(sql, data_dir)
    actual = rows_of_spark(job(spark, data_dir))
    assert actual == expected, diff(expected, actual)
