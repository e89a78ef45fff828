"""Approximate, fitted and long-run queries checked against brute force in numpy/pandas."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from shopfloor.jobs import delivery as delivery_jobs
from shopfloor.jobs import loyalty as loyalty_jobs
from shopfloor.jobs import subscriptions as subscription_jobs


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def frame(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()])


def test_monthly_active_within_five_percent(spark, data_dir):
    est = frame(loyalty_jobs.approx_monthly_active_customers(spark, data_dir)).set_index("month")
    p = pd.read_parquet(f"{data_dir}/purchases.parquet")
    exact = p.groupby(pd.to_datetime(p["order_date"]).dt.to_period("M").dt.start_time.dt.date)["customer_id"] \
        .nunique()
    assert set(est.index) == set(exact.index)
    for month, value in exact.items():
        assert abs(est.loc[month, "active_customers"] - value) <= 0.05 * value


def test_top_products_within_bound(spark, data_dir):
    k = 10
    est = frame(loyalty_jobs.approx_top_products(spark, data_dir, k=k))
    p = pd.read_parquet(f"{data_dir}/purchases.parquet").dropna(subset=["product_id"])
    counts = p.groupby("product_id").size().sort_values(ascending=False)
    slack = 0.001 * len(p)
    kth = counts.iloc[k - 1]
    assert len(est) == k
    for row in est.itertuples():
        assert counts[row.product_id] >= kth - slack
        assert abs(row.est_units - counts[row.product_id]) <= slack


def rank_ok(values, value, q):
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    tol = max(1, int(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
    return any(abs(r - target) <= tol for r in ranks)


def test_spend_quartiles_within_rank_bound(spark, data_dir):
    row = loyalty_jobs.approx_customer_spend_quantiles(spark, data_dir).collect()[0]
    spend = [r.total_spent for r in loyalty_jobs.customer_spend(spark, data_dir).collect()]
    assert row.customers == len(spend)
    for q, value in [(0.25, row.q1), (0.5, row.q2), (0.75, row.q3)]:
        assert rank_ok(spend, value, q)


def test_duration_quantiles_within_rank_bound(spark, data_dir):
    est = frame(delivery_jobs.duration_quantiles_approx(spark, data_dir))
    disp = frame(delivery_jobs.clean_dispatches(spark, data_dir, output_dir=None))
    disp = disp[disp["delivered"] & disp["duration_min"].notna()]
    for row in est.itertuples():
        values = disp.loc[disp["runner_id"] == row.runner_id, "duration_min"].astype(int).tolist()
        assert row.n == len(values)
        assert rank_ok(values, row.p50, 0.5) and rank_ok(values, row.p90, 0.9)


def test_fits_match_numpy(spark, data_dir):
    orders = frame(delivery_jobs.prep_time_by_order(spark, data_dir))
    fit = delivery_jobs.prep_time_fit(spark, data_dir).collect()[0]
    slope, intercept = np.polyfit(orders["units"].astype(float), orders["minutes"].astype(float), 1)
    assert fit.n == len(orders)
    assert fit.slope == pytest.approx(slope, rel=1e-6) and fit.intercept == pytest.approx(intercept, rel=1e-6)
    assert fit.correlation == pytest.approx(np.corrcoef(orders["units"], orders["minutes"])[0, 1], rel=1e-6)

    disp = frame(delivery_jobs.clean_dispatches(spark, data_dir, output_dir=None))
    used = disp[disp["delivered"] & disp["distance_km"].notna() & disp["duration_min"].notna()]
    line = delivery_jobs.duration_distance_fit(spark, data_dir).collect()[0]
    per_km, icept = np.polyfit(used["distance_km"], used["duration_min"].astype(float), 1)
    r = np.corrcoef(used["distance_km"], used["duration_min"].astype(float))[0, 1]
    assert line.n == len(used)
    assert line.per_km == pytest.approx(per_km, rel=1e-6) and line.intercept == pytest.approx(icept, rel=1e-6)
    assert line.r2 == pytest.approx(r * r, rel=1e-6)


def test_speed_trend_matches_numpy(spark, data_dir):
    trend = frame(delivery_jobs.speed_trend_fit(spark, data_dir)).set_index("runner_id")
    report = frame(delivery_jobs.delivery_report(spark, data_dir, output_dir=None))
    report = report[report["speed_kmh"].notna()]
    days = pd.to_datetime(report["order_time"]).astype("int64") / 86_400e9
    report = report.assign(day=days)
    for runner, group in report.groupby("runner_id"):
        if len(group) < 2:
            assert runner not in trend.index
            continue
        slope = np.polyfit(group["day"], group["speed_kmh"], 1)[0]
        assert trend.loc[runner, "n"] == len(group)
        assert trend.loc[runner, "mean_speed"] == pytest.approx(group["speed_kmh"].mean(), rel=1e-9)
        assert trend.loc[runner, "slope_per_day"] == pytest.approx(slope, rel=1e-5, abs=1e-9)


def test_steady_state_is_a_fixed_point(spark, data_dir):
    shares = frame(subscription_jobs.plan_steady_state(spark, data_dir)).set_index("plan_id")["share"]
    moves = frame(subscription_jobs.plan_transition_matrix(spark, data_dir))
    plans = sorted(shares.index)
    idx = {p: i for i, p in enumerate(plans)}
    counts = np.zeros((len(plans), len(plans)))
    for m in moves.itertuples():
        counts[idx[m.from_plan], idx[m.to_plan]] += m.moves
    step = np.eye(len(plans))
    out = counts.sum(axis=1)
    step[out > 0] = counts[out > 0] / out[out > 0, None]
    x = np.array([shares[p] for p in plans])
    assert x.sum() == pytest.approx(1.0, abs=1e-9)
    assert np.allclose(x @ step, x, atol=1e-6)
    # brute force: iterate the chain from the first-plan distribution
    hist = frame(subscription_jobs.plan_validity_intervals(spark, data_dir))
    first = hist[hist["seq"] == 1]["plan_id"].value_counts(normalize=True)
    x0 = np.array([first.get(p, 0.0) for p in plans])
    for _ in range(20000):
        x0 = x0 @ step
    assert np.allclose(x0, x, atol=1e-6)


def test_churn_model_beats_chance_on_held_out_customers(spark, data_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.functions import vector_to_array
    from pyspark.sql import functions as F

    from shopfloor.plans import propensity as P

    subs = spark.read.parquet(f"{data_dir}/subscriptions.parquet")
    data = P.training_set(subs).cache()
    evaluator = BinaryClassificationEvaluator(labelCol="label")
    # Customers appear in several snapshots, so whole customers are held out.
    own = F.pmod(F.xxhash64("customer_id"), F.lit(10)) < 7
    model, held_out = P.churn_model().fit(data.filter(own)), data.filter(~own)
    assert evaluator.evaluate(model.transform(held_out)) > 0.65
    latest = model.transform(held_out.filter("snapshot = 1")).select(vector_to_array("probability")[1].alias("p"), "label")
    n, mean, share = latest.agg(F.count("*"), F.avg("p"), F.avg("label")).first()
    assert abs(mean - share) < 3 * (mean * (1 - mean) / n) ** 0.5     # within sampling error
    # Later outcomes are held out as well: learn from the older snapshots, score the latest one.
    older = P.churn_model().fit(data.filter("snapshot > 1"))
    assert evaluator.evaluate(older.transform(data.filter("snapshot = 1"))) > 0.65
    data.unpersist()
    scores = subscription_jobs.churn_propensity(spark, data_dir).collect()
    assert scores and all(0.0 <= r.churn_probability <= 1.0 for r in scores)
    assert all(r.plan_id != 4 for r in scores)


def test_churn_examples_are_gathered_once(spark, data_root, monkeypatch):
    class Stop(Exception):
        pass

    class Model:
        def fit(self, examples):
            assert examples.is_cached
            raise Stop

    monkeypatch.setattr("shopfloor.plans.propensity.churn_model", Model)
    with pytest.raises(Stop):
        subscription_jobs.churn_propensity(spark, f"{data_root}/sf0.001")
