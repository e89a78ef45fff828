"""Worked examples and laws of the workload, recommendation, retention and customer value reports."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopfloor.plans.baskets import product_closeness, product_recommendations
from shopfloor.plans.customer_value import customer_value_forecast
from shopfloor.plans.retention import plan_survival, retention_test_groups
from shopfloor.plans.workload import hourly_peaks, peak_workload
from shopfloor.sources.schemas import schema_of

START = dt.datetime(2022, 5, 1)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_peaks_equal_counting_minute_by_minute(spark):
    draw = random.Random(5)
    # Some spans last for many hours, and many start or end on the hour.
    spans = [("kitchen", a, a + draw.choice([1, 30, 60, 61, 400])) for a in
             [draw.choice([60 * draw.randrange(40), draw.randrange(2400)]) for _ in range(60)]]
    at = [(p, START + dt.timedelta(minutes=a), START + dt.timedelta(minutes=z)) for p, a, z in spans]
    found = {r.hour_start: r.peak for r in hourly_peaks(spark.createDataFrame(at, "place string, arrived timestamp, left timestamp")).collect()}
    expected = Counter()
    for minute in range(3000):
        hour = START + dt.timedelta(hours=minute // 60)
        expected[hour] = max(expected[hour], sum(a <= minute < z for _, a, z in spans))
    assert found == {hour: peak for hour, peak in expected.items() if peak}


def test_an_order_without_lines_is_only_on_the_road(spark):
    lines = spark.createDataFrame([(1, 7, 1, None, None, START + dt.timedelta(minutes=50)), (1, 7, 1, None, None, START + dt.timedelta(minutes=40))],
                                  schema_of("customer_orders"))
    sent = spark.createDataFrame([(1, 1, "2022-05-01 01:00:00", "3km", "0 mins", None), (2, 1, "2022-05-01 01:10:00", None, "60 mins", "null"),
                                  (2, 1, "2022-05-01 01:10:00", None, "60 mins", "null"), (3, 1, "2022-05-01 01:10:00", None, "9", "too late")],
                                 schema_of("runner_orders"))
    rows = peak_workload(lines, sent).orderBy("hour_start").collect()
    assert [tuple(r) for r in rows] == [(START, 1, 0), (START + dt.timedelta(hours=1), 0, 1), (START + dt.timedelta(hours=2), 0, 1)]


def test_recommendations_name_the_closest_product(spark):
    menu = spark.createDataFrame([(1, "tea", 2), (2, "cake", 4), (3, "soup", 5), (4, "bread", 1)], schema_of("menu"))
    a, b = day("2021-01-01"), day("2021-01-02")
    bought = [("x", a, 1), ("x", a, 2), ("y", a, 1), ("y", a, 2), ("y", b, 3), ("y", b, 1), ("z", a, 2), ("w", a, 4), ("w", a, None)]
    purchases = spark.createDataFrame(bought, schema_of("purchases"))
    rows = product_recommendations(purchases, menu, product_closeness(purchases, menu)).orderBy("customer_id", "rank_no").collect()
    # Tea and cake share 2 of 4 baskets, tea and soup 1 of 3; bread is always bought alone.
    assert [tuple(r) for r in rows] == [("x", 1, "soup", pytest.approx(1 / 3), "tea"), ("z", 1, "tea", 0.5, "cake")]


def test_survival_counts_open_stays_for_as_long_as_they_last(spark):
    log = [(1, 1, day("2021-01-01")), (1, 1, day("2021-01-05")), (1, 4, day("2021-01-11")), (2, 1, day("2021-01-01")), (2, 2, day("2021-01-21")),
           (3, 1, day("2021-01-16")), (4, 1, day("2021-01-31"))]
    rows = plan_survival(spark.createDataFrame(log + log, "customer_id long, plan_id int, start_date date")).orderBy("days").collect()
    # Four stays on plan 1: two ended after 10 and 20 days, two are open for 15 and 0 days.
    assert [tuple(r) for r in rows] == [(1, 10, 3, 1, 1, pytest.approx(2 / 3)), (1, 20, 1, 1, 0, 0.0)]


def test_groups_are_even_random_and_repeatable(spark, data_root):
    log = spark.read.schema(schema_of("subscriptions")).parquet(f"{data_root}/sf0.01/subscriptions.parquet")

    def groups(rows, seed=42):
        return {r.customer_id: r for r in retention_test_groups(rows, seed=seed).collect()}

    first = groups(log)
    again = groups(log.union(log.limit(500)).orderBy(F.rand(1)))
    other = groups(log, seed=43)
    assert first == again and first.keys() == other.keys()

    def surplus(rows) -> int:
        return sum(1 if r.test_group == "offer" else -1 for r in rows)

    strata = {}
    for row in first.values():
        strata.setdefault((row.plan_id, row.joined_month), []).append(row)
    assert abs(surplus(first.values())) <= 1 and all(abs(surplus(rows)) <= 1 for rows in strata.values())
    n = len(first)
    assert abs(sum(first[c].test_group != other[c].test_group for c in first) - n / 2) <= 2 * n ** 0.5
    for picked in ([c for c in first if c % 2], sorted(first)[:n // 3]):
        assert abs(sum(first[c].test_group == "offer" for c in picked) - len(picked) / 2) <= 2 * len(picked) ** 0.5


def test_single_customers_are_drawn_at_random_too(spark):
    log = spark.createDataFrame([(7, 1, day("2021-01-01"))], schema_of("subscriptions"))
    drawn = Counter(retention_test_groups(log, seed=seed).first().test_group for seed in range(12))
    assert set(drawn) == {"offer", "control"}


def test_value_forecast_beats_repeating_the_last_period_and_ignores_the_future(spark, data_root):
    purchases, menu = [spark.read.schema(schema_of(t)).parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("purchases", "menu")]
    as_of = day("2023-10-02")
    expected = {r.customer_id: r.expected_spend for r in customer_value_forecast(purchases, menu, as_of).collect()}
    known = purchases.filter(F.col("order_date") <= F.lit(as_of))
    assert expected == {r.customer_id: r.expected_spend for r in customer_value_forecast(known, menu, as_of).collect()}
    assert expected.keys() == {r.customer_id for r in known.select("customer_id").distinct().collect()}

    def spend(after: dt.date) -> dict:
        inside = purchases.filter((F.col("order_date") > F.lit(after)) & (F.col("order_date") <= F.lit(after + dt.timedelta(days=90))))
        return {r.customer_id: r.spent or 0 for r in inside.join(menu, "product_id").groupBy("customer_id").agg(F.sum("price").alias("spent")).collect()}

    real, before = spend(as_of), spend(as_of - dt.timedelta(days=90))
    error = sum(abs(e - real.get(c, 0)) for c, e in expected.items())
    assert error <= 0.85 * sum(abs(before.get(c, 0) - real.get(c, 0)) for c in expected)
    assert sum(expected.values()) == pytest.approx(sum(real.get(c, 0) for c in expected), rel=0.1)


def test_value_forecast_of_short_histories(spark):
    menu = spark.createDataFrame([(1, "tea", 2), (2, "special", None)], schema_of("menu"))
    bought = [("x", day("2023-10-01"), 1), ("x", day("2023-10-01"), 1), ("y", day("2023-10-02"), 2), ("z", day("2023-10-03"), 1)]
    rows = customer_value_forecast(spark.createDataFrame(bought, schema_of("purchases")), menu).collect()
    assert {r.customer_id: r.expected_spend for r in rows} == {"x": 4.0, "y": 0.0}
    assert customer_value_forecast(spark.createDataFrame([], schema_of("purchases")), menu).count() == 0
