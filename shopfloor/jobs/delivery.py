"""Delivery jobs over the raw order-line, dispatch, rating and product tables."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.jobs import table_location, tables
from shopfloor.plans import audit, forecast, workload
from shopfloor.plans import delivery as D
from shopfloor.plans import recipes as R
from shopfloor.sources.sinks import add_version, latest_version, replace_bucketed_table, replace_table

CO, RO = "customer_orders", "runner_orders"


def clean_order_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean the raw order-line feed into the typed line table (replaced on each run)."""
    lines = D.clean_order_lines(*tables(spark, data_dir, CO))
    return replace_table(lines, table_location(spark, output_dir, "delivery", "order_lines"))


def clean_dispatches(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean the raw dispatch feed into one typed row per order (replaced on each run)."""
    disp = D.clean_dispatches(*tables(spark, data_dir, RO))
    return replace_table(disp, table_location(spark, output_dir, "delivery", "dispatches"))


def store_ratings(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate submitted ratings and replace the stored ratings table; returns it read back."""
    kept = D.store_ratings(*tables(spark, data_dir, "runner_ratings", RO))
    return replace_table(kept, table_location(spark, output_dir, "delivery", "ratings"))


def delivery_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the per-order delivery report; ratings come from the validated ratings table."""
    co, ro, rr = tables(spark, data_dir, CO, RO, "runner_ratings")
    ratings = replace_table(D.store_ratings(rr, ro), table_location(spark, output_dir, "delivery", "ratings"))
    report = D.delivery_report(co, ro, ratings)
    return replace_table(report, table_location(spark, output_dir, "delivery", "delivery_report"))


def add_product(spark: SparkSession, data_dir: str, pizza_id: int = 15, pizza_name: str = "Supreme",
                price=None, output_dir: str | None = None) -> DataFrame:
    """Upsert a product using every component into the stored product and recipe tables.

    The raw tables of ``data_dir`` are the first version; every call adds a version to the one before, so
    products added earlier stay, and adding the same one again changes nothing.
    """
    names, recipes, toppings = tables(spark, data_dir, "pizza_names", "pizza_recipes", "pizza_toppings")
    catalogue = f"catalogue-{hashlib.sha1(data_dir.encode()).hexdigest()[:12]}"
    places = [table_location(spark, output_dir, "delivery", catalogue, name) for name in ("pizza_names", "pizza_recipes")]
    before = [latest_version(spark, place) for place in places]
    number = 1
    if all(before):  # a run that failed between the two tables left a version of only one of them
        number = max(version for version, _ in before) + 1
        names, recipes = (rows for _, rows in before)
    products, recipes = R.add_product(names, recipes, toppings, pizza_id, pizza_name, price)
    return R.product_catalogue(add_version(products, places[0], number), add_version(recipes, places[1], number))


def units_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.units_ordered(*tables(spark, data_dir, CO))


def distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.distinct_orders(*tables(spark, data_dir, CO))


def deliveries_by_courier(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.deliveries_by_courier(*tables(spark, data_dir, RO))


def delivered_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.delivered_by_product(*tables(spark, data_dir, CO, RO, "pizza_names"))


def customer_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.customer_product_mix(*tables(spark, data_dir, CO, RO, "pizza_names"))


def largest_delivery(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    return D.largest_delivery(*tables(spark, data_dir, CO, RO), k=k)


def modification_counts(spark: SparkSession, data_dir: str, unchanged: str = "both_empty") -> DataFrame:
    return D.modification_counts(*tables(spark, data_dir, CO, RO), unchanged=unchanged)


def fully_modified_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.fully_modified_units(*tables(spark, data_dir, CO, RO))


def hourly_volume(spark: SparkSession, data_dir: str, by_date: bool = True) -> DataFrame:
    return D.hourly_volume(*tables(spark, data_dir, CO), by_date=by_date)


def weekday_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.weekday_volume(*tables(spark, data_dir, CO))


def weekly_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.weekly_signups(*tables(spark, data_dir, "runners"))


def courier_onboarding(spark: SparkSession, data_dir: str, anchor: dt.date | str = dt.date(2021, 1, 1)) -> DataFrame:
    return D.courier_onboarding(*tables(spark, data_dir, "runners", RO), anchor=anchor)


def pickup_delay(spark: SparkSession, data_dir: str, grain: str = "line") -> DataFrame:
    return D.pickup_delay(*tables(spark, data_dir, CO, RO), grain=grain)


def prep_time_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.prep_time_by_order(*tables(spark, data_dir, CO, RO))


def distance_by_customer(spark: SparkSession, data_dir: str, grain: str = "line") -> DataFrame:
    return D.distance_by_customer(*tables(spark, data_dir, CO, RO), grain=grain)


def duration_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.duration_range(*tables(spark, data_dir, RO))


def delivery_speed(spark: SparkSession, data_dir: str, grain: str = "line") -> DataFrame:
    return D.delivery_speed(*tables(spark, data_dir, CO, RO), grain=grain)


def courier_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.courier_success_rate(*tables(spark, data_dir, RO))


def courier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    runners, ro, co, rr = tables(spark, data_dir, "runners", RO, CO, "runner_ratings")
    return D.courier_scorecard(runners, ro, co, D.store_ratings(rr, ro))


def courier_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.courier_utilisation(*tables(spark, data_dir, RO))


def courier_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.courier_hourly_load(*tables(spark, data_dir, RO))


def peak_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload.peak_workload(*tables(spark, data_dir, CO, RO))


def daily_delivery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.daily_delivery_kpis(*tables(spark, data_dir, CO, RO, "pizza_names"))


def standard_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.standard_recipes(*tables(spark, data_dir, "pizza_recipes", "pizza_toppings", "pizza_names"))


def extras_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.extras_frequency(*tables(spark, data_dir, CO, "pizza_toppings"))


def exclusions_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.exclusions_frequency(*tables(spark, data_dir, CO, "pizza_toppings"))


def line_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.line_descriptions(*tables(spark, data_dir, CO, "pizza_names", "pizza_toppings"))


def line_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.line_ingredients(*tables(spark, data_dir, CO, "pizza_names", "pizza_recipes", "pizza_toppings"))


def ingredient_usage(spark: SparkSession, data_dir: str, effective_only: bool = False) -> DataFrame:
    return R.ingredient_usage(*tables(spark, data_dir, CO, RO, "pizza_recipes", "pizza_toppings"),
                              effective_only=effective_only)


def ingredient_forecast(spark: SparkSession, data_dir: str, as_of: dt.date | str = dt.date(2022, 12, 3), days: int = 28,
                        output_dir: str | None = None) -> DataFrame:
    """Forecast component use for the ``days`` days after ``as_of``; the daily use behind it is stored and read once."""
    co, ro, recipes, toppings = tables(spark, data_dir, CO, RO, "pizza_recipes", "pizza_toppings")
    day = dt.date.fromisoformat(str(as_of))
    daily = replace_table(forecast.daily_component_use(co, ro, recipes, up_to=day),
                          table_location(spark, output_dir, "delivery", "daily_component_use", f"as_of={day}"))
    return forecast.ingredient_forecast(daily, toppings, day, days)


def revenue(spark: SparkSession, data_dir: str, default_price=None) -> DataFrame:
    return D.revenue(*tables(spark, data_dir, CO, RO, "pizza_names"), default_price=default_price)


def revenue_with_extras(spark: SparkSession, data_dir: str, fee=Decimal("1.00")) -> DataFrame:
    return D.revenue_with_extras(*tables(spark, data_dir, CO, RO, "pizza_names"), fee=fee)


def delivery_profit(spark: SparkSession, data_dir: str, per_km=Decimal("0.30")) -> DataFrame:
    return D.delivery_profit(*tables(spark, data_dir, CO, RO, "pizza_names"), per_km=per_km)


def prep_time_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.prep_time_fit(*tables(spark, data_dir, CO, RO))


def speed_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.speed_trend_fit(*tables(spark, data_dir, RO, CO))


def duration_distance_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.duration_distance_fit(*tables(spark, data_dir, RO))


def duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.duration_quantiles_approx(*tables(spark, data_dir, RO))


def delivery_feed_audit(spark: SparkSession, data_dir: str, strict: bool = False, output_dir: str | None = None) -> DataFrame:
    """Store every faulty feed row with its failed checks in the quarantine table; return the rows failing each check.

    With ``strict`` the job fails, after storing them, if any text is unreadable.
    """
    feeds = dict(zip((CO, RO, "runner_ratings"), tables(spark, data_dir, CO, RO, "runner_ratings")))
    failed = audit.failed_rows(*feeds.values(), *tables(spark, data_dir, "runners", "pizza_names", "pizza_toppings"))
    quarantine = replace_table(failed, table_location(spark, output_dir, "delivery", "quarantine"))
    summary = audit.audit_summary(quarantine, feeds)
    if strict:
        unreadable = summary.filter(F.col("check").startswith("unreadable") & (F.col("bad_rows") > 0)).collect()
        if unreadable:
            raise ValueError("unreadable text in the feeds: " + ", ".join(
                f"{row.feed} has {row.bad_rows} rows with {row.check}" for row in unreadable))
    return summary


def delivery_nightly_refresh(spark: SparkSession, data_dir: str, run_date: dt.date | str | None = None,
                             output_dir: str | None = None) -> DataFrame:
    """Clean the raw delivery feeds and rebuild every delivery report table for ``run_date``.

    With ``run_date`` only orders placed, picked up and rated, and couriers registered, up to
    the end of that day are used; without it, everything. The cleaned lines,
    dispatches and validated ratings are stored first, bucketed by ``order_id``
    with one bucket count, and every report is built from those stored tables:
    cleaning runs once, each report's lineage starts at a stored table, and
    joins and per-order regrouping of the three need no shuffle. Every report replaces its table under
    ``delivery_refresh/run_date=<date>``, so a rerun for the same date is
    idempotent. Returns one row per rebuilt table with its row count.
    """
    co, ro, rr, runners, names, recipes, toppings = tables(
        spark, data_dir, CO, RO, "runner_ratings", "runners", "pizza_names", "pizza_recipes", "pizza_toppings")
    label = str(run_date) if run_date is not None else "all"
    if run_date is not None:
        end = F.date_add(F.lit(str(run_date)).cast("date"), 1).cast("timestamp")
        co = co.filter(F.col("order_time") < end)
        ro = ro.join(co.select("order_id"), "order_id", "left_semi")
        rr = rr.filter(F.col("rated_at") < end)
        runners = runners.filter(F.col("registration_date").isNull() | (F.col("registration_date") < end))

    def place(name: str) -> str:
        return table_location(spark, output_dir, "delivery_refresh", f"run_date={label}", name)

    dispatches = D.clean_dispatches(ro)
    if run_date is not None:  # what was picked up later had no dispatch record yet
        dispatches = dispatches.filter(F.col("pickup_time").isNull() | (F.col("pickup_time") < end))
    stored = {
        "order_lines": replace_bucketed_table(D.clean_order_lines(co), place("order_lines"), "order_id"),
        "dispatches": replace_bucketed_table(dispatches, place("dispatches"), "order_id"),
    }
    lines, disp = stored["order_lines"], stored["dispatches"]
    stored["ratings"] = replace_bucketed_table(D.store_ratings(rr, disp), place("ratings"), "order_id")
    reports = {
        "delivery_report": D.delivery_report(lines, disp, stored["ratings"]),
        "daily_delivery_kpis": D.daily_delivery_kpis(lines, disp, names),
        "courier_scorecard": D.courier_scorecard(runners, disp, lines, stored["ratings"]),
        "courier_success_rate": D.courier_success_rate(disp),
        "ingredient_usage": R.ingredient_usage(lines, disp, recipes, toppings),
        "delivered_by_product": D.delivered_by_product(lines, disp, names),
        "delivery_profit": D.delivery_profit(lines, disp, names),
    }
    for name, df in reports.items():
        stored[name] = replace_table(df, place(name))
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, df in stored.items()]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out.select(F.lit(label).alias("run_date"), "table_name", "rows")
