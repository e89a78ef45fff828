"""Worked examples and laws of the segment, affinity, journey, revenue, forecast and audit reports."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from shopfloor.jobs import delivery, subscriptions
from shopfloor.plans import audit, forecast
from shopfloor.plans.baskets import product_affinity
from shopfloor.plans.delivery import courier_onboarding, courier_scorecard, modification_counts, store_ratings
from shopfloor.plans.journeys import journey_tree
from shopfloor.plans.segments import score_starts
from shopfloor.sources.schemas import schema_of
from tests.fixtures import delivery_tables, subscription_tables


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_scores_count_everyone_who_does_worse(spark):
    draw = random.Random(3)
    values = [draw.choice([-5000, -1, 0, 1, 7, 7, 7, 1023, 1024, 1025, 10**12, draw.randrange(5000)]) for _ in range(997)]
    frame = spark.createDataFrame([("m", v) for v in values], "measure string, value long")
    starts = {r.score: r.value for r in score_starts(frame).collect()}
    for value in set(values):
        expected = 1 + 5 * sum(v < value for v in values) // len(values)
        assert max(s for s, v in starts.items() if v <= value) == expected


def test_affinity_counts_a_product_once_per_basket(spark):
    menu = spark.createDataFrame([(1, "tea", 2), (2, "Tea", 2), (3, "cake", 4), (4, "cake", 5)], schema_of("menu"))
    a, b = day("2021-01-01"), day("2021-01-02")
    bought = [("x", a, 1), ("x", a, 1), ("x", a, 3), ("x", a, 4), ("x", b, 3), ("y", a, 2), ("y", a, None), ("y", a, 9)]
    rows = product_affinity(spark.createDataFrame(bought, schema_of("purchases")), menu).collect()
    # Three baskets: cake and tea, cake alone, Tea alone.
    assert [tuple(r) for r in rows] == [("cake", "tea", 1, 0.5, 1.0, 1.5)]


def test_journey_tree_adds_up(spark, data_root):
    log = spark.read.parquet(f"{data_root}/odd/subscriptions.parquet")
    nodes = {r.path: r for r in journey_tree(log).collect()}
    for path, node in nodes.items():
        longer = [n for p, n in nodes.items() if n.steps == node.steps + 1 and p.startswith(path + ">")]
        assert node.reached == node.ended + sum(n.reached for n in longer)
    assert sum(n.reached for n in nodes.values() if n.steps == 1) == log.select("customer_id").distinct().count()


def test_journeys_of_the_worked_example(spark):
    log, _ = subscription_tables(spark)
    nodes = {r.path: tuple(r)[1:] for r in journey_tree(log.union(log)).collect()}
    assert nodes["0"] == (1, 8, 0, 1, 7.0)
    assert nodes["0>1"] == (2, 3, 1, 0, (97 + 136) / 2)
    assert nodes["0>2>4"] == (3, 1, 1, 0, None)


def test_revenue_bridge_leads_from_opening_to_closing(spark, data_root):
    rows = subscriptions.recurring_revenue_bridge(spark, f"{data_root}/odd").orderBy("month").collect()
    before = 0
    for row in rows:
        assert row.opening == before
        assert row.closing == row.opening + row.new_value + row.returned_value + row.expansion - row.contraction - row.churned_value
        before = row.closing
    assert before > 0


def test_forecast_beats_repeating_last_month_and_ignores_the_future(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    as_of = day("2022-12-03")
    rows = delivery.ingredient_forecast(spark, data_dir, as_of=as_of, output_dir=tempfile.mkdtemp(prefix="forecast-")).collect()
    feeds = [spark.read.schema(schema_of(t)).parquet(f"{data_dir}/{t}.parquet") for t in ("customer_orders", "runner_orders", "pizza_recipes")]
    real = {(r.topping_id, r.use_date): r.units for r in forecast.daily_component_use(*feeds).collect()}
    known = forecast.daily_component_use(*feeds, up_to=as_of)
    assert known.agg(F.max("use_date")).first()[0] <= as_of
    toppings = spark.read.parquet(f"{data_dir}/pizza_toppings.parquet").count()
    assert len(rows) == len({(r.topping_id, r.forecast_date) for r in rows}) == 28 * toppings

    def error(expected):
        return sum(abs(expected(r) - real.get((r.topping_id, r.forecast_date), 0)) for r in rows)

    assert error(lambda r: r.expected_units) <= 0.9 * error(
        lambda r: real.get((r.topping_id, r.forecast_date - dt.timedelta(days=28)), 0))


def test_forecast_follows_a_weekday_pattern(spark):
    start = day("2022-01-03")
    dates = [start + dt.timedelta(days=i) for i in range(200)]
    use = [(1, d, 70 if d.weekday() == 5 else 7) for d in dates]
    daily = spark.createDataFrame(use, "topping_id int, use_date date, units long")
    toppings = spark.createDataFrame([(1, "a"), (2, "never used")], schema_of("pizza_toppings"))
    rows = forecast.ingredient_forecast(daily, toppings, dates[-1], days=14).collect()
    assert len(rows) == 28
    for row in rows:
        expected = 0 if row.topping_id == 2 else 70 if row.forecast_date.weekday() == 5 else 7
        assert row.expected_units == pytest.approx(expected)


def test_ratings_count_only_for_the_courier_they_name(spark):
    t = delivery_tables(spark)
    other = t["runner_ratings"].withColumn("runner_id", F.when(F.col("order_id") == 3, 3).otherwise(F.col("runner_id")))
    card = courier_scorecard(t["runners"], t["runner_orders"], t["customer_orders"], store_ratings(other, t["runner_orders"]))
    # Order 3 was delivered by courier 1, so its rating (4) counts neither for 1 nor for 3.
    assert {r.runner_id: r.avg_rating for r in card.collect()} == {1: 5.0, 2: pytest.approx(13 / 3), 3: 5.0, 4: None}


def test_onboarding_weeks_run_in_both_directions(spark):
    t = delivery_tables(spark)
    runners = spark.createDataFrame([(1, day("2020-01-02")), (2, day("2020-01-04")), (3, day("2019-12-31")), (4, day("2019-12-24")), (5, None)],
                                    schema_of("runners"))
    rows = courier_onboarding(runners, t["runner_orders"], anchor="2020-01-01").orderBy("week_number").collect()
    assert [tuple(r) for r in rows] == [
        (-1, day("2019-12-18"), 1, 0, None), (0, day("2019-12-25"), 1, 1, 8.0), (1, day("2020-01-01"), 2, 2, 0.5)]


def test_lines_with_one_kind_of_change_may_count_on_both_sides(spark):
    t = delivery_tables(spark)
    feeds = t["customer_orders"], t["runner_orders"]
    both = {r.customer_id: (r.changed, r.unchanged) for r in modification_counts(*feeds, unchanged="either_empty").collect()}
    neither = {r.customer_id: (r.changed, r.unchanged) for r in modification_counts(*feeds).collect()}
    assert neither[103] == (3, 0) and both[103] == (3, 3)
    with pytest.raises(ValueError):
        modification_counts(*feeds, unchanged="sometimes")


def test_audit_keeps_faulty_rows_and_fails_when_strict(spark):
    t = delivery_tables(spark)
    lines = spark.createDataFrame([(1, 7, 1, "4, x", "99", None), (50, 7, 3, None, "null", None), (2, 7, 1, "4", "", None)],
                                  schema_of("customer_orders"))
    sent = spark.createDataFrame([(1, 1, "yesterday", "10km", "5 mins", None), (2, 9, "null", "", None, "null"), (3, 1, None, "far", "soon", "no")],
                                 schema_of("runner_orders"))
    ratings = spark.createDataFrame([(1, 1, 7, 5, None), (1, 2, 7, None, None), (3, 1, 7, 4, None), (60, 1, 7, 6, None)], schema_of("runner_ratings"))
    failed = audit.failed_rows(lines, sent, ratings, t["runners"], t["pizza_names"], t["pizza_toppings"])
    found = {(r.feed, r.order_id, r.runner_id): sorted(r.failed_checks) for r in failed.collect()}
    assert found == {
        ("customer_orders", 1, None): ["unknown component", "unreadable modifier"],
        ("customer_orders", 50, None): ["no dispatch", "unknown product"],
        ("runner_orders", 1, 1): ["unreadable pickup_time"],
        ("runner_orders", 2, 9): ["unknown courier"],
        ("runner_orders", 3, 1): ["no order", "unreadable distance", "unreadable duration"],
        ("runner_ratings", 1, 2): ["invalid rating", "other courier"],
        ("runner_ratings", 3, 1): ["not delivered"],
        ("runner_ratings", 60, 1): ["invalid rating", "not delivered"]}


def test_strict_audit_stores_the_rows_before_it_fails(spark, data_root):
    out = tempfile.mkdtemp(prefix="audit-")
    with pytest.raises(ValueError, match="unreadable distance"):
        delivery.delivery_feed_audit(spark, f"{data_root}/odd", strict=True, output_dir=out)
    assert spark.read.parquet(f"{out}/delivery/quarantine").filter("array_contains(failed_checks, 'unreadable distance')").count() > 0
