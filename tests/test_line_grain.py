"""Orders with several customers and dates, products added one after another, and streams that lost their checkpoint."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopfloor.functions.numeric import div_half_up, floor_div, trunc_div
from shopfloor.jobs import delivery as jobs
from shopfloor.jobs import streams
from shopfloor.plans import delivery as D
from shopfloor.session import checkpoint_root
from shopfloor.sources.schemas import schema_of
from tests.fixtures import ts


def orders(spark, rows):
    return spark.createDataFrame([(o, c, 1, None, None, ts(t)) for o, c, t in rows], schema_of("customer_orders"))


def dispatches(spark, rows):
    return spark.createDataFrame([(o, 1, pickup, km, "10 minutes", None) for o, pickup, km in rows], schema_of("runner_orders"))


@pytest.fixture(scope="module")
def shared_order(spark):
    """Order 1 has lines of two customers on two dates."""
    lines = orders(spark, [(1, 8, "2020-01-01 23:50:00"), (1, 8, "2020-01-01 23:50:00"), (1, 5, "2020-01-02 00:10:00"),
                           (2, 5, "2020-01-02 12:00:00")])
    return lines, dispatches(spark, [(1, "2020-01-02 00:20:00", "4km"), (2, "2020-01-02 12:20:00", "7km")])


def test_distance_counts_each_line_for_its_own_customer(shared_order):
    rows = {r.customer_id: r.avg_distance_km for r in D.distance_by_customer(*shared_order).collect()}
    assert rows == {8: Decimal("4.00"), 5: Decimal("5.50")}


def test_daily_figures_put_lines_on_their_own_date(spark, shared_order):
    names = spark.createDataFrame([(1, "plain", Decimal("3.00"))], schema_of("pizza_names"))
    rows = {r.order_date: (r.orders, r.units, r.revenue) for r in D.daily_delivery_kpis(*shared_order, names).collect()}
    assert rows == {dt.date(2020, 1, 1): (1, 2, Decimal("6.00")), dt.date(2020, 1, 2): (2, 2, Decimal("6.00"))}


def test_order_takes_customer_and_time_from_one_line(shared_order):
    first = D.order_facts(shared_order[0]).where("order_id = 1").first()
    assert (first.customer_id, first.order_time, first.units) == (8, ts("2020-01-01 23:50:00"), 3)


@pytest.mark.parametrize("pickups", [("2020-01-01 10:10:00", "2020-01-01 11:20:00"), ("2020-01-01 10:10:00", "2020-01-01 11:10:00")])
def test_fit_without_variance_has_no_correlation(spark, pickups):
    lines = orders(spark, [(1, 1, "2020-01-01 10:00:00"), (2, 1, "2020-01-01 11:00:00")])
    fit = D.prep_time_fit(lines, dispatches(spark, [(1, pickups[0], "1km"), (2, pickups[1], "1km")])).first()
    assert fit.n == 2 and fit.correlation is None


def test_products_added_earlier_stay(spark, data_root, tmp_path):
    raw = f"{data_root}/sf0.001"
    jobs.add_product(spark, raw, 15, "Supreme", output_dir=str(tmp_path))
    both = jobs.add_product(spark, raw, 16, "Second", output_dir=str(tmp_path)).collect()
    again = jobs.add_product(spark, raw, 15, "Supreme", output_dir=str(tmp_path)).collect()
    assert {15, 16} <= {r.pizza_id for r in both}
    assert sorted(both) == sorted(again)


def test_integer_division_of_large_numbers(spark):
    values = [(n, d) for n in (10**18, 10**18 - 1, -10**18 + 7, 2**53 + 1, 9, -9) for d in (1, 2, 3, 7, 10**9 + 7)]
    rows = spark.createDataFrame(values, "n long, d long").select(
        "n", "d", trunc_div("n", "d").alias("t"), floor_div("n", "d").alias("f"), div_half_up("n", "d").alias("h")).collect()
    for n, d, t, f, h in rows:
        sign = -1 if n < 0 else 1
        assert (t, f, h) == (sign * (abs(n) // d), n // d, sign * ((2 * abs(n) + d) // (2 * d)))


@pytest.mark.parametrize("job", [streams.loyalty_points_stream, streams.hourly_volume_stream, streams.current_plan_stream,
                                 streams.dispatch_stream_upsert])
def test_stream_without_its_checkpoint_starts_over(spark, data_root, tmp_path, job):
    raw = f"{data_root}/sf0.001"
    first = sorted(map(str, job(spark, raw, output_dir=str(tmp_path)).collect()))
    assert sorted(map(str, job(spark, raw, output_dir=str(tmp_path)).collect())) == first
    before = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == before.rstrip("/")
    moved = pytest.MonkeyPatch()  # the checkpoints written so far are out of reach
    moved.setattr(streams, "checkpoint_root", lambda _: str(tmp_path / "elsewhere"))
    try:
        assert sorted(map(str, job(spark, raw, output_dir=str(tmp_path)).collect())) == first
    finally:
        moved.undo()


def test_bucketed_table_has_one_file_per_bucket(spark, tmp_path):
    from shopfloor.sources.sinks import replace_bucketed_table

    rows = spark.range(0, 5000, 1, 20).withColumnRenamed("id", "order_id")
    stored = replace_bucketed_table(rows, str(tmp_path / "bucketed"), "order_id", 4)
    assert stored.select(F.input_file_name()).distinct().count() <= 4
