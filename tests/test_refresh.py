"""The nightly refresh stores the same reports the individual queries return."""

from __future__ import annotations

import tempfile

from shopfloor.jobs import delivery as jobs
from shopfloor.plans import delivery as D
from shopfloor.plans import recipes as R
from shopfloor.sources.tables import read_table
from tests.compare import rows_of_spark


def test_refresh_matches_direct_reports_and_is_idempotent(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    out = tempfile.mkdtemp(prefix="refresh-")
    first = {r.table_name: r.rows for r in jobs.delivery_nightly_refresh(spark, data_dir, output_dir=out).collect()}
    again = {r.table_name: r.rows for r in jobs.delivery_nightly_refresh(spark, data_dir, output_dir=out).collect()}
    assert first == again

    def stored(name):
        return spark.read.parquet(f"{out}/delivery_refresh/run_date=all/{name}")

    co, ro, rr, runners, names, recipes, toppings = (read_table(spark, data_dir, t) for t in (
        "customer_orders", "runner_orders", "runner_ratings", "runners", "pizza_names", "pizza_recipes",
        "pizza_toppings"))
    direct = {
        "order_lines": D.clean_order_lines(co),
        "dispatches": D.clean_dispatches(ro),
        "ratings": D.store_ratings(rr, ro),
        "delivery_report": D.delivery_report(co, ro, D.store_ratings(rr, ro)),
        "daily_delivery_kpis": D.daily_delivery_kpis(co, ro, names),
        "courier_scorecard": D.courier_scorecard(runners, ro, co, D.store_ratings(rr, ro)),
        "courier_success_rate": D.courier_success_rate(ro),
        "ingredient_usage": R.ingredient_usage(co, ro, recipes, toppings),
        "delivered_by_product": D.delivered_by_product(co, ro, names),
        "delivery_profit": D.delivery_profit(co, ro, names),
    }
    assert set(first) == set(direct)
    for name, df in direct.items():
        assert rows_of_spark(stored(name)) == rows_of_spark(df), name
        assert first[name] == df.count(), name


def test_refresh_for_a_run_date_uses_orders_up_to_that_day(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    out = tempfile.mkdtemp(prefix="refresh-")
    counts = {r.table_name: r.rows for r in
              jobs.delivery_nightly_refresh(spark, data_dir, run_date="2020-06-30", output_dir=out).collect()}
    lines = spark.read.parquet(f"{out}/delivery_refresh/run_date=2020-06-30/order_lines")
    assert counts["order_lines"] == lines.count() > 0
    assert lines.agg({"order_time": "max"}).first()[0].date().isoformat() <= "2020-06-30"


def test_reports_over_bucketed_tables_need_no_shuffle(spark, data_root):
    from shopfloor.sources.sinks import replace_bucketed_table

    data_dir = f"{data_root}/sf0.001"
    out = tempfile.mkdtemp(prefix="bucketed-")
    co, ro, rr = (read_table(spark, data_dir, t) for t in ("customer_orders", "runner_orders", "runner_ratings"))
    lines = replace_bucketed_table(D.clean_order_lines(co), f"{out}/lines", "order_id")
    disp = replace_bucketed_table(D.clean_dispatches(ro), f"{out}/dispatches", "order_id")
    ratings = replace_bucketed_table(D.store_ratings(rr, disp), f"{out}/ratings", "order_id")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = D.delivery_report(lines, disp, ratings)
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan
        assert rows_of_spark(report) == rows_of_spark(D.delivery_report(co, ro, D.store_ratings(rr, ro)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
