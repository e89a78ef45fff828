"""Daily forecasts of component use, for purchasing.

A forecast is the mean daily use of a component over a recent span, with or without the weekday pattern of the whole kitchen.
Which span and which form suit the feed is decided by a backtest: each candidate forecasts the latest periods that are
already known, and the one with the smallest sum of absolute errors makes the real forecast. Order lines are reduced to
one row per component and day first; everything after that is as small as the calendar times the component list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.calendar import iso_weekday
from shopfloor.operators.lookup import checked_broadcast
from shopfloor.plans.delivery import clean_order_lines, delivered_lines
from shopfloor.plans.recipes import parsed_recipes

# Days of history behind a mean, in whole weeks so that every weekday counts equally.
SPANS = (28, 56, 112, 364)
# Known periods, each as long as the forecast, that the backtest covers.
BACKTESTS = 3


def daily_component_use(customer_orders: DataFrame, runner_orders: DataFrame, pizza_recipes: DataFrame,
                        up_to: dt.date | str | None = None) -> DataFrame:
    """Units of each component that delivered lines used per day: recipe without exclusions, plus extras."""
    lines = customer_orders
    if up_to is not None:
        lines = lines.filter(F.col("order_time") < F.date_add(F.lit(str(up_to)).cast("date"), 1).cast("timestamp"))
    lines = clean_order_lines(delivered_lines(lines, runner_orders)) \
        .join(checked_broadcast(parsed_recipes(pizza_recipes)), "pizza_id", "left")
    recipe = F.coalesce("recipe", F.array().cast("array<int>"))
    used = F.concat(F.filter(recipe, lambda x: ~F.array_contains("exclusions", x)), F.col("extras"))
    return lines.select(F.to_date("order_time").alias("use_date"), F.explode(used).alias("topping_id")) \
        .groupBy("topping_id", "use_date").agg(F.count(F.lit(1)).alias("units"))


def span_forecasts(daily: DataFrame, pizza_toppings: DataFrame, origins: list[dt.date], days: int) -> DataFrame:
    """What every candidate expects of each component on the ``days`` days after each of the dates ``origins``.

    Returns ``origin``, ``span``, ``by_weekday``, ``topping_id``, ``forecast_date`` and ``expected_units``. Where the feed starts within a
    span, the whole weeks since then count (one at least). A component without use is expected to stay at 0.
    """
    first_day = F.coalesce(daily.agg(F.min("use_date")).scalar(), F.lit(str(min(origins))).cast("date"))

    def window(origin: dt.date, span: int):
        end = F.lit(str(origin)).cast("date")
        weeks = F.floor(F.least(F.lit(span), F.datediff(end, first_day) + 1) / 7)
        return F.struct(end.alias("origin"), F.lit(span).alias("span"), (F.greatest(weeks, F.lit(1)) * 7).alias("n_days"))

    windows = F.array(*[window(origin, span) for origin in origins for span in SPANS])
    age = F.datediff(F.col("w.origin"), F.col("use_date"))
    use = daily.select("*", F.explode(windows).alias("w")).filter((age >= 0) & (age < F.col("w.n_days"))) \
        .select("topping_id", iso_weekday("use_date").alias("weekday"), "units", "w.*")
    levels = use.groupBy("origin", "span", "topping_id").agg((F.sum("units") / F.max("n_days")).alias("level"))
    # How much busier the whole kitchen is on a weekday than on an average day.
    busier = F.col("units") * 7 / F.sum("units").over(Window.partitionBy("origin", "span"))
    pattern = use.groupBy("origin", "span", "weekday").agg(F.sum("units").alias("units")) \
        .select("origin", "span", "weekday", busier.alias("factor"))

    ahead = F.sequence(F.date_add("origin", 1), F.date_add("origin", days))
    grid = pizza_toppings.select("topping_id", F.explode(windows).alias("w")).select("topping_id", "w.origin", "w.span") \
        .select("*", F.explode(ahead).alias("forecast_date")).withColumn("weekday", iso_weekday("forecast_date")) \
        .join(levels, ["origin", "span", "topping_id"], "left").join(pattern, ["origin", "span", "weekday"], "left")
    level = F.coalesce("level", F.lit(0.0))
    forms = [F.struct(F.lit(False).alias("by_weekday"), level.alias("expected_units")),
             F.struct(F.lit(True).alias("by_weekday"), (level * F.coalesce("factor", F.lit(0.0))).alias("expected_units"))]
    return grid.select("origin", "span", "topping_id", "forecast_date", F.explode(F.array(*forms)).alias("f")) \
        .select("origin", "span", "f.by_weekday", "topping_id", "forecast_date", "f.expected_units")


def backtest_errors(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """Sum of absolute errors of each candidate over forecasts of days whose use is already known."""
    actual = daily.select("topping_id", F.col("use_date").alias("forecast_date"), "units")
    error = F.abs(F.col("expected_units") - F.coalesce("units", F.lit(0)))
    return forecasts.join(actual, ["topping_id", "forecast_date"], "left") \
        .groupBy("span", "by_weekday").agg(F.sum(error).alias("error"))


def ingredient_forecast(daily: DataFrame, pizza_toppings: DataFrame, as_of: dt.date, days: int = 28) -> DataFrame:
    """Expected units of each component on each of the ``days`` days after ``as_of``, by the best candidate.

    ``daily`` is the use per component and day up to ``as_of`` (see ``daily_component_use``).
    """
    periods = [as_of - dt.timedelta(days=days * back) for back in range(BACKTESTS, 0, -1)]
    errors = backtest_errors(span_forecasts(daily, pizza_toppings, periods, days), daily)
    # Equal errors go to the longest span, whose mean is the steadiest.
    best = errors.agg(F.min(F.struct("error", (-F.col("span")).alias("minus_span"), "by_weekday")).alias("b")).select(
        F.struct((-F.col("b.minus_span")).alias("span"), F.col("b.by_weekday").alias("by_weekday"))).scalar()
    candidates = span_forecasts(daily, pizza_toppings, [as_of], days).withColumn("best", best)
    return candidates.filter((F.col("span") == F.col("best.span")) & (F.col("by_weekday") == F.col("best.by_weekday"))) \
        .select("topping_id", "forecast_date", "expected_units")
