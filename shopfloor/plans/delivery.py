"""Food delivery analyses over the raw order-line and dispatch feeds.

``customer_orders`` has one row per unit ordered (identical rows are separate
units); ``runner_orders`` is the hand-typed dispatch record of an order, where
rows of one order are copies. An order is *delivered* when its dispatch
cancellation is NULL, '' or 'null'.

Scale: lines and dispatches meet only on ``order_id``, a key with at most a few
dozen lines, so every join and regroup is hash-partitioned on ``order_id`` and
reuses that partitioning; lookups (products, components) are broadcast after a
size check. Per-courier and per-customer results come from partial aggregation,
so the hot courier and the hot customer never gather their raw rows in one task.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import cleaning as C
from shopfloor.functions.calendar import iso_weekday, week_start, weekday_name
from shopfloor.functions.numeric import div_half_even, div_half_up, trunc_div
from shopfloor.operators.fits import approx_quantiles
from shopfloor.operators.lookup import checked_broadcast
from shopfloor.operators.ranking import top_k

MICRO = 1_000_000  # distances are carried as whole micro-kilometres for exact arithmetic


# ---------------------------------------------------------------- cleaning

def _is_typed_lines(df: DataFrame) -> bool:
    return dict(df.dtypes).get("exclusions", "").startswith("array")


def _is_typed_dispatches(df: DataFrame) -> bool:
    return "delivered" in df.columns


def clean_order_lines(customer_orders: DataFrame) -> DataFrame:
    """Typed order lines: modifier lists parsed to ``array<int>``; one row per input row.

    Already typed lines (the stored line table) pass through unchanged.
    """
    if _is_typed_lines(customer_orders):
        return customer_orders.select("order_id", "customer_id", "pizza_id", "exclusions", "extras", "order_time")
    return customer_orders.select(
        "order_id", "customer_id", "pizza_id",
        C.id_list("exclusions").alias("exclusions"),
        C.id_list("extras").alias("extras"),
        "order_time")


def dispatch_rows(runner_orders: DataFrame) -> DataFrame:
    """Typed dispatch rows (no deduplication), plus exact distance columns."""
    return runner_orders.select(
        "order_id", "runner_id",
        C.pickup_time("pickup_time").alias("pickup_time"),
        C.distance_km("distance").alias("distance_km"),
        C.duration_min("duration").alias("duration_min"),
        C.blank_to_null("cancellation").alias("cancellation"),
        C.is_delivered("cancellation").alias("delivered"),
        C.distance_km_exact("distance").alias("distance_exact"),
        (C.distance_km_exact("distance") * MICRO).cast("long").alias("distance_micro"))


def dispatch_facts(runner_orders: DataFrame) -> DataFrame:
    """One typed dispatch per order: rows of one order are copies, so any one stands for all.

    Accepts the raw feed or the stored dispatch table (already one typed row per
    order); exact distances are re-derived from the stored double, whose shortest
    decimal form is the typed text.
    """
    if _is_typed_dispatches(runner_orders):
        exact = F.col("distance_km").cast("decimal(18,6)")
        return runner_orders.select(*DISPATCH_COLUMNS, exact.alias("distance_exact"),
                                    (exact * MICRO).cast("long").alias("distance_micro"))
    return dispatch_rows(runner_orders.dropDuplicates(["order_id"]))


DISPATCH_COLUMNS = ["order_id", "runner_id", "pickup_time", "distance_km", "duration_min",
                    "cancellation", "delivered"]


def clean_dispatches(runner_orders: DataFrame) -> DataFrame:
    """Typed dispatch table keyed by ``order_id``; unreadable measures become NULL."""
    return dispatch_facts(runner_orders).select(*DISPATCH_COLUMNS)


def delivered_order_ids(runner_orders: DataFrame) -> DataFrame:
    """Order ids with a delivered dispatch row (may repeat; use for semi-joins)."""
    if _is_typed_dispatches(runner_orders):
        return runner_orders.filter("delivered").select("order_id")
    return runner_orders.filter(C.is_delivered("cancellation")).select("order_id")


def delivered_lines(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Raw order lines of delivered orders (semi-join on ``order_id``)."""
    return customer_orders.join(delivered_order_ids(runner_orders), "order_id", "left_semi")


def order_facts(customer_orders: DataFrame) -> DataFrame:
    """One row per order: customer and time of its earliest line, and number of lines (``units``)."""
    first = F.min(F.struct(F.col("order_time").isNull().alias("untimed"), "order_time",
                           F.col("customer_id").isNull().alias("unnamed"), "customer_id"))
    return customer_orders.groupBy("order_id").agg(first.alias("_first"), F.count(F.lit(1)).alias("units")) \
        .select("order_id", "_first.customer_id", "_first.order_time", "units")


def _wait_seconds():
    return F.unix_seconds("pickup_time") - F.unix_seconds("order_time")


def _delivered_with_pickup(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    disp = dispatch_facts(runner_orders).filter(F.col("delivered") & F.col("pickup_time").isNotNull())
    return disp.join(order_facts(customer_orders), "order_id") \
        .withColumn("minutes", trunc_div(_wait_seconds(), 60))


def _speed_exact():
    """km/h rounded half to even, from exact micro-kilometres and whole minutes."""
    return div_half_even(F.col("distance_micro") * 60, F.col("duration_min").cast("long") * MICRO).cast("int")


def _speed():
    """km/h of a measurable delivery (positive duration)."""
    return F.when(F.col("duration_min") > 0, F.col("distance_km") / (F.col("duration_min") / 60.0))


def _reported_speed():
    """km/h as reported per order: NULL only when a measure is missing or the duration is 0."""
    return F.when(F.col("duration_min") != 0, F.col("distance_km") / (F.col("duration_min") / 60.0))


# ---------------------------------------------------------------- volume

def units_ordered(customer_orders: DataFrame) -> DataFrame:
    """Total units ordered, cancelled or not."""
    return customer_orders.agg(F.count(F.lit(1)).alias("units"))


def distinct_orders(customer_orders: DataFrame) -> DataFrame:
    """Number of distinct orders."""
    return customer_orders.agg(F.count_distinct("order_id").alias("orders"))


def deliveries_by_courier(runner_orders: DataFrame) -> DataFrame:
    """Distinct delivered orders per courier."""
    disp = dispatch_facts(runner_orders).filter("delivered")
    return disp.groupBy("runner_id").agg(F.count(F.lit(1)).alias("successful_orders"))


def delivered_by_product(customer_orders: DataFrame, runner_orders: DataFrame,
                         pizza_names: DataFrame) -> DataFrame:
    """Delivered units per product name (unknown products left out)."""
    per_id = delivered_lines(customer_orders, runner_orders).groupBy("pizza_id").agg(F.count(F.lit(1)).alias("n"))
    names = checked_broadcast(pizza_names.select("pizza_id", "pizza_name"))
    return per_id.join(names, "pizza_id").groupBy("pizza_name").agg(F.sum("n").cast("long").alias("units"))


def customer_product_mix(customer_orders: DataFrame, runner_orders: DataFrame,
                         pizza_names: DataFrame) -> DataFrame:
    """Units per customer and product name over orders with any dispatch row."""
    dispatched = customer_orders.join(runner_orders.select("order_id"), "order_id", "left_semi")
    per_id = dispatched.groupBy("customer_id", "pizza_id").agg(F.count(F.lit(1)).alias("n"))
    names = checked_broadcast(pizza_names.select("pizza_id", "pizza_name"))
    return per_id.join(names, "pizza_id").groupBy("customer_id", "pizza_name") \
        .agg(F.sum("n").cast("long").alias("units"))


def largest_delivery(customer_orders: DataFrame, runner_orders: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` delivered orders with most lines; ties go to the smaller order id."""
    sizes = delivered_lines(customer_orders, runner_orders).groupBy("order_id") \
        .agg(F.count(F.lit(1)).alias("units"))
    return top_k(sizes, [F.desc("units"), F.asc("order_id")], k).select("rank_no", "order_id", "units")


def modification_counts(customer_orders: DataFrame, runner_orders: DataFrame, unchanged: str = "both_empty") -> DataFrame:
    """Per customer, delivered lines with any modifier (changed) and with none (unchanged).

    With ``unchanged="either_empty"`` a line without exclusions or without extras counts as unchanged as well, so
    lines with only one kind of modifier are in both columns.
    """
    if unchanged not in ("both_empty", "either_empty"):
        raise ValueError(f"unchanged must be 'both_empty' or 'either_empty', not {unchanged!r}")
    lines = clean_order_lines(delivered_lines(customer_orders, runner_orders))
    excluded, extra = F.size("exclusions") > 0, F.size("extras") > 0
    without = ~(excluded | extra) if unchanged == "both_empty" else ~(excluded & extra)
    return lines.groupBy("customer_id").agg(
        F.count_if(excluded | extra).alias("changed"), F.count_if(without).alias("unchanged"))


def fully_modified_units(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered lines that have both exclusions and extras."""
    lines = clean_order_lines(delivered_lines(customer_orders, runner_orders))
    return lines.agg(F.count_if((F.size("exclusions") > 0) & (F.size("extras") > 0)).alias("units"))


def hourly_volume(customer_orders: DataFrame, by_date: bool = True) -> DataFrame:
    """Lines per (date, hour of day); with ``by_date`` False, the 24-hour profile."""
    day = F.to_date("order_time") if by_date else F.lit(None).cast("date")
    return customer_orders.groupBy(day.alias("order_date"), F.hour("order_time").cast("int").alias("hour")) \
        .agg(F.count(F.lit(1)).alias("units"))


def weekday_volume(customer_orders: DataFrame) -> DataFrame:
    """Lines per ISO weekday (1 Monday .. 7 Sunday) with the English day name."""
    return customer_orders.groupBy(iso_weekday("order_time").alias("dow"),
                                   weekday_name("order_time").alias("dow_name")) \
        .agg(F.count(F.lit(1)).alias("units"))


def weekly_signups(runners: DataFrame) -> DataFrame:
    """Courier registrations per Monday-started week, weeks numbered 1.. in order.

    The numbering window runs over one row per week, bounded by the calendar.
    """
    weeks = runners.filter(F.col("registration_date").isNotNull()) \
        .groupBy(week_start("registration_date").alias("week_start")) \
        .agg(F.count(F.lit(1)).alias("registered"))
    return weeks.select(F.row_number().over(Window.orderBy("week_start")).cast("int").alias("week_number"),
                        "week_start", "registered")


def courier_onboarding(runners: DataFrame, runner_orders: DataFrame,
                       anchor: dt.date | str = dt.date(2021, 1, 1)) -> DataFrame:
    """Couriers registered per week counted from ``anchor``, how many of them started delivering and how soon.

    Week 1 starts on ``anchor``, whatever its weekday, week 0 seven days before it. A courier starts with the first delivery
    picked up on or after their registration date. Only (courier, pickup date) pairs meet the registrations, so a
    busy courier adds at most one row a day.
    """
    first_day = F.lit(str(anchor)).cast("date")
    week = F.floor(F.datediff("registration_date", first_day) / 7).cast("int")
    couriers = runners.filter(F.col("registration_date").isNotNull()).select("runner_id", "registration_date", week.alias("week"))
    picked_up = F.col("pickup_time") if _is_typed_dispatches(runner_orders) else C.pickup_time("pickup_time")
    delivered = F.col("delivered") if _is_typed_dispatches(runner_orders) else C.is_delivered("cancellation")
    days = runner_orders.filter(delivered).select("runner_id", F.to_date(picked_up).alias("day")) \
        .filter(F.col("day").isNotNull()).distinct()
    starts = days.join(couriers, "runner_id").filter(F.col("day") >= F.col("registration_date")) \
        .groupBy("runner_id").agg(F.min("day").alias("started"))
    wait = F.datediff("started", "registration_date")
    return couriers.join(starts, "runner_id", "left").groupBy("week").agg(
        F.count(F.lit(1)).alias("registered"), F.count("started").alias("started"), F.avg(wait).alias("avg_days_to_start")) \
        .select((F.col("week") + 1).alias("week_number"), F.date_add(first_day, F.col("week") * 7).alias("week_start"),
                "registered", "started", "avg_days_to_start")


# ---------------------------------------------------------------- timing and distance

def pickup_delay(customer_orders: DataFrame, runner_orders: DataFrame, grain: str = "line") -> DataFrame:
    """Mean whole minutes from order to pickup per courier, rounded half to even.

    ``grain='line'`` weights each order by its lines, ``'order'`` counts orders once.
    """
    orders = _delivered_with_pickup(customer_orders, runner_orders)
    weight = F.col("units") if grain == "line" else F.lit(1)
    per_runner = orders.groupBy("runner_id").agg(
        F.sum(F.col("minutes") * weight).alias("num"), F.sum(weight).alias("den"))
    return per_runner.select("runner_id", div_half_even("num", "den").cast("int").alias("pickup_delay"))


def prep_time_by_order(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Lines, whole minutes to pickup and minutes per line of each delivered order."""
    orders = _delivered_with_pickup(customer_orders, runner_orders)
    return orders.select("order_id", "units", F.col("minutes").cast("long").alias("minutes"),
                         div_half_even("minutes", "units").alias("minutes_per_unit"))


def distance_by_customer(customer_orders: DataFrame, runner_orders: DataFrame,
                         grain: str = "line") -> DataFrame:
    """Mean delivered distance per customer, rounded half up to 2 decimals.

    Every line counts for its own customer; with ``grain="order"`` an order counts once for each of its customers.
    """
    disp = dispatch_facts(runner_orders).filter(F.col("delivered") & F.col("distance_micro").isNotNull())
    orders = disp.join(customer_orders.groupBy("order_id", "customer_id").agg(F.count(F.lit(1)).alias("units")), "order_id")
    weight = F.col("units") if grain == "line" else F.lit(1)
    per_customer = orders.groupBy("customer_id").agg(
        F.sum(F.col("distance_micro") * weight).alias("num"), F.sum(weight).alias("den"))
    centi = div_half_up("num", F.col("den") * (MICRO // 100))
    return per_customer.select(
        "customer_id", (centi.cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("avg_distance_km"))


def duration_range(runner_orders: DataFrame) -> DataFrame:
    """Longest minus shortest readable delivery duration."""
    minutes = F.col("duration_min") if _is_typed_dispatches(runner_orders) else C.duration_min("duration")
    return runner_orders.agg((F.max(minutes) - F.min(minutes)).cast("int").alias("minutes"))


def delivery_speed(customer_orders: DataFrame, runner_orders: DataFrame, grain: str = "line") -> DataFrame:
    """km/h of each delivered order, rounded half to even; one row per line or per order."""
    disp = dispatch_facts(runner_orders).filter(
        F.col("delivered") & F.col("distance_micro").isNotNull() & (F.col("duration_min") > 0))
    disp = disp.withColumn("speed", _speed_exact())
    if grain == "line":
        rows = disp.join(customer_orders.select("order_id", "customer_id"), "order_id")
    else:
        rows = disp.join(order_facts(customer_orders).select("order_id", "customer_id"), "order_id")
    return rows.select("runner_id", "order_id", "distance_km", "speed", "customer_id")


def courier_success_rate(runner_orders: DataFrame) -> DataFrame:
    """Orders, cancellations and delivered share per courier; the share rounds up."""
    per_runner = dispatch_facts(runner_orders).groupBy("runner_id").agg(
        F.count_if(~F.col("delivered")).alias("cancellations"), F.count(F.lit(1)).alias("orders"))
    rate = F.lit(100) - trunc_div(F.col("cancellations") * 100, F.col("orders"))
    return per_runner.select("runner_id", "cancellations", "orders",
                             F.concat(rate.cast("string"), F.lit("%")).alias("rate"))


# ---------------------------------------------------------------- ratings and reports

def store_ratings(runner_ratings: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Valid ratings, one per delivered order: the latest submission, ties to the higher rating."""
    valid = runner_ratings.filter(F.col("rating").between(1, 5)) \
        .join(delivered_order_ids(runner_orders), "order_id", "left_semi")
    best = valid.groupBy("order_id").agg(
        F.max(F.struct("rated_at", "rating", "runner_id", "customer_id")).alias("_b"))
    return best.select("order_id", F.col("_b.runner_id").alias("runner_id"),
                       F.col("_b.customer_id").alias("customer_id"), F.col("_b.rating").alias("rating"))


def delivery_report(customer_orders: DataFrame, runner_orders: DataFrame,
                    ratings: DataFrame) -> DataFrame:
    """One row per delivered order: customer, courier, rating, times, wait, duration, speed, lines.

    ``ratings`` is the stored ratings table (see ``store_ratings``).
    """
    disp = dispatch_facts(runner_orders).filter("delivered")
    report = disp.join(order_facts(customer_orders), "order_id") \
        .join(ratings.select("order_id", "rating"), "order_id", "left")
    return report.select(
        "customer_id", "order_id", "runner_id", "rating", "order_time", "pickup_time",
        _wait_seconds().cast("long").alias("wait_seconds"),
        F.col("duration_min").alias("duration"),
        _reported_speed().alias("speed_kmh"),
        "units")


def courier_scorecard(runners: DataFrame, runner_orders: DataFrame, customer_orders: DataFrame,
                      ratings: DataFrame) -> DataFrame:
    """One row per courier known from registrations or dispatches.

    ``ratings`` is the stored ratings table (see ``store_ratings``). A rating counts for the courier who delivered the
    order, and only if it names them; one that names another courier counts for nobody.
    """
    rated = ratings.select("order_id", F.col("runner_id").alias("rated_runner"), "rating")
    disp = dispatch_facts(runner_orders).join(
        order_facts(customer_orders).select("order_id", "order_time"), "order_id", "left").join(rated, "order_id", "left")
    per_runner = disp.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("delivered").alias("delivered"),
        F.avg(F.when(F.col("delivered"), _speed())).alias("avg_speed_kmh"),
        F.avg(F.when(F.col("delivered"), _wait_seconds() / 60.0)).alias("avg_wait_min"),
        F.avg(F.when(F.col("delivered") & (F.col("rated_runner") == F.col("runner_id")), F.col("rating"))).alias("avg_rating"))
    card = runners.select("runner_id", "registration_date").join(per_runner, "runner_id", "full")
    return card.select("runner_id", "registration_date",
                       F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                       F.coalesce("delivered", F.lit(0)).cast("long").alias("delivered"),
                       "avg_speed_kmh", "avg_wait_min", "avg_rating")


def courier_utilisation(runner_orders: DataFrame) -> DataFrame:
    """Per courier and pickup day: deliveries, busy minutes and kilometres driven.

    Busy minutes add up the delivery durations (pickup to drop-off) of the
    delivered dispatches picked up that day; deliveries without a pickup time
    cannot be placed on a day and are left out. ``timed_deliveries`` counts the
    deliveries whose duration is known. A busy courier only adds rows to its
    own (courier, day) groups, which are combined map-side before the shuffle.
    """
    disp = dispatch_facts(runner_orders).filter(F.col("delivered") & F.col("pickup_time").isNotNull())
    return disp.groupBy("runner_id", F.to_date("pickup_time").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.coalesce(F.sum("duration_min"), F.lit(0)).cast("long").alias("busy_minutes"),
        F.count("duration_min").alias("timed_deliveries"),
        F.coalesce(F.sum("distance_exact"), F.lit(0)).cast("decimal(18,6)").alias("distance_km"))


def courier_hourly_load(runner_orders: DataFrame) -> DataFrame:
    """Per courier and clock hour: busy seconds and the deliveries under way.

    A delivery keeps its courier busy from the pickup time until pickup plus
    the delivery duration (the drop-off). Each interval is cut at hour
    boundaries, so one delivery adds a row to every hour it overlaps (a few at
    most) with the seconds that fall inside it; deliveries without a pickup
    time or a positive duration have no interval and are left out.
    """
    disp = dispatch_facts(runner_orders).filter(
        F.col("delivered") & F.col("pickup_time").isNotNull() & (F.col("duration_min") > 0))
    start = F.unix_seconds("pickup_time")
    spans = disp.select("runner_id", start.alias("s"), (start + F.col("duration_min") * 60).alias("e"))
    hours = spans.select("*", F.explode(F.sequence(F.floor(F.col("s") / 3600),
                                                   F.floor((F.col("e") - 1) / 3600))).alias("h"))
    busy = F.least(F.col("e"), (F.col("h") + 1) * 3600) - F.greatest(F.col("s"), F.col("h") * 3600)
    return hours.groupBy("runner_id", F.timestamp_seconds(F.col("h") * 3600).alias("hour")).agg(
        F.sum(busy).cast("long").alias("busy_seconds"), F.count(F.lit(1)).alias("deliveries"))


def daily_delivery_kpis(customer_orders: DataFrame, runner_orders: DataFrame,
                        pizza_names: DataFrame) -> DataFrame:
    """Per line date: orders, lines, dispatched, cancelled, delivered revenue, mean duration.

    An order with lines on several dates counts on each of them, with that date's lines.
    """
    prices = checked_broadcast(pizza_names.select("pizza_id", "price"))
    per_order = customer_orders.join(prices, "pizza_id", "left").groupBy(
        "order_id", F.to_date("order_time").alias("order_date")).agg(
        F.count(F.lit(1)).alias("units"),
        F.sum(F.coalesce("price", F.lit(0))).alias("revenue"))
    disp = dispatch_facts(runner_orders).select("order_id", "delivered", "duration_min")
    joined = per_order.join(disp, "order_id", "left")
    return joined.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").cast("long").alias("units"),
        F.count("delivered").alias("dispatched"),
        F.count_if(~F.col("delivered")).alias("cancelled"),
        F.coalesce(F.sum(F.when(F.col("delivered"), F.col("revenue"))), F.lit(0))
         .cast("decimal(18,2)").alias("revenue"),
        F.avg(F.when(F.col("delivered"), F.col("duration_min"))).alias("avg_duration_min"))


# ---------------------------------------------------------------- money

def _delivered_price_counts(customer_orders, runner_orders, pizza_names, default_price):
    per_id = clean_order_lines(delivered_lines(customer_orders, runner_orders)).groupBy("pizza_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.size("extras")).alias("extras"))
    prices = checked_broadcast(pizza_names.select("pizza_id", "price"))
    fallback = F.lit(Decimal(str(default_price)) if default_price is not None else Decimal("0")) \
        .cast("decimal(18,2)")
    return per_id.join(prices, "pizza_id", "left").withColumn("price", F.coalesce("price", fallback))


def revenue(customer_orders: DataFrame, runner_orders: DataFrame, pizza_names: DataFrame,
            default_price=None) -> DataFrame:
    """List-price revenue of delivered lines; unknown or unpriced products at ``default_price`` or 0."""
    rows = _delivered_price_counts(customer_orders, runner_orders, pizza_names, default_price)
    return rows.agg(F.coalesce(F.sum(F.col("price") * F.col("n")), F.lit(0))
                    .cast("decimal(18,2)").alias("total_revenue"))


def revenue_with_extras(customer_orders: DataFrame, runner_orders: DataFrame, pizza_names: DataFrame,
                        fee=Decimal("1.00"), default_price=None) -> DataFrame:
    """Delivered list-price revenue plus ``fee`` for every requested extra."""
    rows = _delivered_price_counts(customer_orders, runner_orders, pizza_names, default_price)
    fee_col = F.lit(Decimal(str(fee))).cast("decimal(18,2)")
    return rows.agg(F.coalesce(F.sum(F.col("price") * F.col("n") + fee_col * F.col("extras")), F.lit(0))
                    .cast("decimal(18,2)").alias("revenue"))


def delivery_profit(customer_orders: DataFrame, runner_orders: DataFrame, pizza_names: DataFrame,
                    per_km=Decimal("0.30"), default_price=None) -> DataFrame:
    """Delivered revenue minus courier pay; distance is paid once per delivered order."""
    prices = checked_broadcast(pizza_names.select("pizza_id", "price"))
    fallback = F.lit(Decimal(str(default_price)) if default_price is not None else Decimal("0")) \
        .cast("decimal(18,2)")
    per_order = customer_orders.join(prices, "pizza_id", "left").groupBy("order_id") \
        .agg(F.sum(F.coalesce("price", fallback)).alias("revenue"))
    disp = dispatch_facts(runner_orders).filter("delivered").select("order_id", "distance_exact")
    totals = disp.join(per_order, "order_id", "left").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        F.coalesce(F.sum("distance_exact"), F.lit(0)).alias("km"))
    # decimal(28,6) kilometres times decimal(9,4) rate stays exact (scale 10), then rounds half up.
    rate = F.lit(Decimal(str(per_km))).cast("decimal(9,4)")
    expenses = F.round(F.col("km") * rate, 2).cast("decimal(18,2)")
    return totals.select("revenue", expenses.alias("delivery_expenses")) \
        .withColumn("profit", (F.col("revenue") - F.col("delivery_expenses")).cast("decimal(18,2)"))


# ---------------------------------------------------------------- fits and quantiles

def prep_time_fit(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Least-squares line of preparation minutes on order size, with the correlation."""
    orders = prep_time_by_order(customer_orders, runner_orders) \
        .select(F.col("units").cast("double").alias("x"), F.col("minutes").cast("double").alias("y"))
    # NULL, not an error, when all orders have the same size or time.
    correlation = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    return orders.agg(F.count(F.lit(1)).alias("n"), F.regr_slope("y", "x").alias("slope"),
                      F.regr_intercept("y", "x").alias("intercept"), correlation.alias("correlation"))


def speed_trend_fit(runner_orders: DataFrame, customer_orders: DataFrame) -> DataFrame:
    """Per courier with 2+ measurable deliveries: mean speed and its trend per day."""
    disp = dispatch_facts(runner_orders).filter(
        F.col("delivered") & F.col("distance_km").isNotNull() & (F.col("duration_min") > 0))
    rows = disp.join(order_facts(customer_orders).select("order_id", "order_time"), "order_id") \
        .filter(F.col("order_time").isNotNull()) \
        .select("runner_id", _speed().alias("speed"),
                (F.unix_micros("order_time") / 86_400_000_000.0).alias("day"))
    per_runner = rows.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("speed").alias("mean_speed"),
        F.regr_slope("speed", "day").alias("slope_per_day"))
    return per_runner.filter(F.col("n") >= 2)


def duration_distance_fit(runner_orders: DataFrame) -> DataFrame:
    """Least-squares line of delivery minutes on distance, with the explained share of variance."""
    disp = dispatch_facts(runner_orders).filter(
        F.col("delivered") & F.col("distance_km").isNotNull() & F.col("duration_min").isNotNull()) \
        .select(F.col("distance_km").alias("x"), F.col("duration_min").cast("double").alias("y"))
    return disp.agg(F.count(F.lit(1)).alias("n"), F.regr_intercept("y", "x").alias("intercept"),
                    F.regr_slope("y", "x").alias("per_km"), F.regr_r2("y", "x").alias("r2"))


def duration_quantiles_approx(runner_orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per courier: exact count and approximate median and 90th percentile of delivery minutes."""
    disp = dispatch_facts(runner_orders).filter(F.col("delivered") & F.col("duration_min").isNotNull())
    per_runner = disp.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("n"), approx_quantiles("duration_min", [0.5, 0.9], accuracy).alias("_q"))
    return per_runner.select("runner_id", "n", F.col("_q")[0].cast("int").alias("p50"),
                             F.col("_q")[1].cast("int").alias("p90"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LIST = """CASE WHEN {c} IS NULL OR {c} IN ('', 'null') THEN []::INTEGER[]
         ELSE list_filter(list_transform(string_split({c}, ','), lambda x: TRY_CAST(trim(x) AS INTEGER)),
                          lambda x: x IS NOT NULL) END"""

_LINES = f"""lines AS (
  SELECT order_id, customer_id, pizza_id, {_LIST.format(c='exclusions')} AS exclusions,
         {_LIST.format(c='extras')} AS extras, order_time
  FROM customer_orders)"""

_DISP = """disp AS (
  SELECT DISTINCT order_id, runner_id,
    TRY_STRPTIME(nullif(nullif(pickup_time, ''), 'null'), '%Y-%m-%d %H:%M:%S') AS pickup_time,
    TRY_CAST(trim(split_part(nullif(nullif(distance, ''), 'null'), 'km', 1)) AS DOUBLE) AS distance_km,
    TRY_CAST(trim(split_part(nullif(nullif(distance, ''), 'null'), 'km', 1)) AS DECIMAL(18,6)) AS distance_dec,
    TRY_CAST(trim(split_part(nullif(nullif(duration, ''), 'null'), 'min', 1)) AS INTEGER) AS duration_min,
    nullif(nullif(cancellation, ''), 'null') AS cancellation,
    nullif(nullif(cancellation, ''), 'null') IS NULL AS delivered
  FROM runner_orders)"""

_DELIVERED_LINES = f"""{_LINES}, {_DISP},
dl AS (SELECT * FROM lines WHERE order_id IN (SELECT order_id FROM disp WHERE delivered))"""

_ORDERS = """o AS (
  SELECT order_id, customer_id, order_time, units FROM (
    SELECT order_id, customer_id, order_time, count(*) OVER (PARTITION BY order_id) AS units,
           row_number() OVER (PARTITION BY order_id ORDER BY order_time NULLS LAST, customer_id NULLS LAST) AS rn
    FROM customer_orders)
  WHERE rn = 1)"""

_KEPT_RATINGS = """kept AS (
  SELECT order_id, runner_id, customer_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY rated_at DESC, rating DESC, runner_id DESC, customer_id DESC) AS rn
    FROM runner_ratings
    WHERE rating BETWEEN 1 AND 5 AND order_id IN (SELECT order_id FROM disp WHERE delivered))
  WHERE rn = 1)"""

CLEAN_ORDER_LINES_SQL = f"""WITH {_LINES} SELECT * FROM lines"""

CLEAN_DISPATCHES_SQL = f"""WITH {_DISP}
SELECT order_id, runner_id, pickup_time, distance_km, duration_min, cancellation, delivered FROM disp"""

STORE_RATINGS_SQL = f"""WITH {_DISP}, {_KEPT_RATINGS} SELECT * FROM kept"""

DELIVERY_REPORT_SQL = f"""WITH {_DISP}, {_KEPT_RATINGS}, {_ORDERS}
SELECT o.customer_id, d.order_id, d.runner_id, k.rating, o.order_time, d.pickup_time,
       CAST(epoch(d.pickup_time) - epoch(o.order_time) AS BIGINT) AS wait_seconds,
       d.duration_min AS duration,
       CASE WHEN d.duration_min <> 0 THEN d.distance_km / (d.duration_min / 60.0::DOUBLE) END AS speed_kmh,
       o.units
FROM disp d JOIN o ON d.order_id = o.order_id LEFT JOIN kept k ON d.order_id = k.order_id
WHERE d.delivered
"""

UNITS_ORDERED_SQL = """SELECT count(*) AS units FROM customer_orders"""

DISTINCT_ORDERS_SQL = """SELECT count(DISTINCT order_id) AS orders FROM customer_orders"""

DELIVERIES_BY_COURIER_SQL = f"""WITH {_DISP}
SELECT runner_id, count(DISTINCT order_id) AS successful_orders FROM disp WHERE delivered GROUP BY runner_id
"""

DELIVERED_BY_PRODUCT_SQL = f"""WITH {_DELIVERED_LINES}
SELECT n.pizza_name, count(*) AS units FROM dl JOIN pizza_names n ON dl.pizza_id = n.pizza_id
GROUP BY n.pizza_name
"""

CUSTOMER_PRODUCT_MIX_SQL = """
SELECT c.customer_id, n.pizza_name, count(*) AS units
FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id
WHERE c.order_id IN (SELECT order_id FROM runner_orders)
GROUP BY c.customer_id, n.pizza_name
"""

LARGEST_DELIVERY_SQL = f"""WITH {_DELIVERED_LINES},
s AS (SELECT order_id, count(*) AS units FROM dl GROUP BY order_id)
SELECT CAST(row_number() OVER (ORDER BY units DESC, order_id) AS INTEGER) AS rank_no, order_id, units
FROM s ORDER BY units DESC, order_id LIMIT 1
"""

MODIFICATION_COUNTS_SQL = f"""WITH {_DELIVERED_LINES}
SELECT customer_id,
       count(*) FILTER (WHERE len(exclusions) > 0 OR len(extras) > 0) AS changed,
       count(*) FILTER (WHERE len(exclusions) = 0 AND len(extras) = 0) AS unchanged
FROM dl GROUP BY customer_id
"""

FULLY_MODIFIED_UNITS_SQL = f"""WITH {_DELIVERED_LINES}
SELECT count(*) AS units FROM dl WHERE len(exclusions) > 0 AND len(extras) > 0
"""

HOURLY_VOLUME_SQL = """
SELECT CAST(order_time AS DATE) AS order_date, CAST(hour(order_time) AS INTEGER) AS hour, count(*) AS units
FROM customer_orders GROUP BY 1, 2
"""

WEEKDAY_VOLUME_SQL = """
SELECT CAST(isodow(order_time) AS INTEGER) AS dow, dayname(order_time) AS dow_name, count(*) AS units
FROM customer_orders GROUP BY 1, 2
"""

WEEKLY_SIGNUPS_SQL = """
WITH w AS (SELECT CAST(date_trunc('week', registration_date) AS DATE) AS week_start, count(*) AS registered
           FROM runners WHERE registration_date IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY week_start) AS INTEGER) AS week_number, week_start, registered FROM w
"""

_WAITS = f"""{_DISP}, {_ORDERS},
waits AS (SELECT d.order_id, d.runner_id, o.customer_id, o.units,
                 CAST(trunc((epoch(d.pickup_time) - epoch(o.order_time)) / 60.0) AS BIGINT) AS minutes
          FROM disp d JOIN o ON d.order_id = o.order_id
          WHERE d.delivered AND d.pickup_time IS NOT NULL)"""

PICKUP_DELAY_SQL = f"""WITH {_WAITS}
SELECT runner_id, CAST(round_even(sum(minutes * units) / sum(units), 0) AS INTEGER) AS pickup_delay
FROM waits GROUP BY runner_id
"""

PREP_TIME_BY_ORDER_SQL = f"""WITH {_WAITS}
SELECT order_id, units, minutes, CAST(round_even(minutes / units, 0) AS BIGINT) AS minutes_per_unit FROM waits
"""

DISTANCE_BY_CUSTOMER_SQL = f"""WITH {_DISP},
m AS (SELECT c.customer_id, sum(CAST(d.distance_dec * 1000000 AS BIGINT)) AS num, count(*) AS den
      FROM disp d JOIN customer_orders c ON d.order_id = c.order_id
      WHERE d.delivered AND d.distance_dec IS NOT NULL GROUP BY c.customer_id)
SELECT customer_id,
       CAST(CAST((2 * num + den * 10000) // (2 * den * 10000) AS DECIMAL(20,0)) / 100 AS DECIMAL(18,2))
         AS avg_distance_km
FROM m
"""

DURATION_RANGE_SQL = """
SELECT CAST(max(d) - min(d) AS INTEGER) AS minutes FROM (
  SELECT TRY_CAST(trim(split_part(nullif(nullif(duration, ''), 'null'), 'min', 1)) AS INTEGER) AS d
  FROM runner_orders)
"""

DELIVERY_SPEED_SQL = f"""WITH {_DISP}
SELECT d.runner_id, d.order_id, d.distance_km,
       CAST(round_even(CAST(d.distance_dec * 60 AS DOUBLE) / d.duration_min, 0) AS INTEGER) AS speed,
       c.customer_id
FROM disp d JOIN customer_orders c ON d.order_id = c.order_id
WHERE d.delivered AND d.distance_dec IS NOT NULL AND d.duration_min > 0
"""

COURIER_SUCCESS_RATE_SQL = f"""WITH {_DISP}
SELECT runner_id, count(*) FILTER (WHERE NOT delivered) AS cancellations, count(*) AS orders,
       CAST(100 - (100 * count(*) FILTER (WHERE NOT delivered)) // count(*) AS VARCHAR) || '%' AS rate
FROM disp GROUP BY runner_id
"""

COURIER_UTILISATION_SQL = f"""WITH {_DISP}
SELECT runner_id, CAST(pickup_time AS DATE) AS pickup_date, count(*) AS deliveries,
       CAST(coalesce(sum(duration_min), 0) AS BIGINT) AS busy_minutes, count(duration_min) AS timed_deliveries,
       CAST(coalesce(sum(distance_dec), 0) AS DECIMAL(18,6)) AS distance_km
FROM disp WHERE delivered AND pickup_time IS NOT NULL GROUP BY 1, 2
"""

COURIER_HOURLY_LOAD_SQL = f"""WITH {_DISP},
spans AS (SELECT runner_id, CAST(epoch(pickup_time) AS BIGINT) AS s,
                 CAST(epoch(pickup_time) AS BIGINT) + duration_min * 60 AS e
          FROM disp WHERE delivered AND pickup_time IS NOT NULL AND duration_min > 0),
hours AS (SELECT s, e, runner_id,
                 unnest(range(CAST(floor(s / 3600) AS BIGINT), CAST(floor((e - 1) / 3600) AS BIGINT) + 1)) AS h
          FROM spans)
SELECT runner_id, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(h * 3600) AS hour,
       CAST(sum(least(e, (h + 1) * 3600) - greatest(s, h * 3600)) AS BIGINT) AS busy_seconds,
       count(*) AS deliveries
FROM hours GROUP BY 1, 2
"""

DAILY_DELIVERY_KPIS_SQL = f"""WITH {_DISP},
po AS (SELECT c.order_id, CAST(c.order_time AS DATE) AS order_date, count(*) AS units,
              sum(coalesce(n.price, 0)) AS revenue
       FROM customer_orders c LEFT JOIN pizza_names n ON c.pizza_id = n.pizza_id GROUP BY ALL)
SELECT po.order_date, count(*) AS orders, CAST(sum(po.units) AS BIGINT) AS units,
       count(d.order_id) AS dispatched,
       count(*) FILTER (WHERE d.order_id IS NOT NULL AND NOT d.delivered) AS cancelled,
       CAST(coalesce(sum(po.revenue) FILTER (WHERE d.delivered), 0) AS DECIMAL(18,2)) AS revenue,
       avg(d.duration_min) FILTER (WHERE d.delivered) AS avg_duration_min
FROM po LEFT JOIN disp d ON po.order_id = d.order_id
GROUP BY po.order_date
"""

REVENUE_SQL = f"""WITH {_DELIVERED_LINES}
SELECT CAST(coalesce(sum(coalesce(n.price, 0)), 0) AS DECIMAL(18,2)) AS total_revenue
FROM dl LEFT JOIN pizza_names n ON dl.pizza_id = n.pizza_id
"""

REVENUE_WITH_EXTRAS_SQL = f"""WITH {_DELIVERED_LINES}
SELECT CAST(coalesce(sum(coalesce(n.price, 0) + 1.00 * len(dl.extras)), 0) AS DECIMAL(18,2)) AS revenue
FROM dl LEFT JOIN pizza_names n ON dl.pizza_id = n.pizza_id
"""

DELIVERY_PROFIT_SQL = f"""WITH {_DELIVERED_LINES},
rev AS (SELECT coalesce(sum(coalesce(n.price, 0)), 0) AS r
        FROM dl LEFT JOIN pizza_names n ON dl.pizza_id = n.pizza_id),
km AS (SELECT coalesce(sum(distance_dec), 0) AS k FROM disp WHERE delivered)
SELECT CAST(r AS DECIMAL(18,2)) AS revenue,
       CAST(round(k * 0.30, 2) AS DECIMAL(18,2)) AS delivery_expenses,
       CAST(r - round(k * 0.30, 2) AS DECIMAL(18,2)) AS profit
FROM rev, km
"""

COURIER_ONBOARDING_SQL = f"""
WITH {_DISP},
starts AS (
  SELECT r.runner_id, min(d.pickup_time::DATE) AS started FROM runners r JOIN disp d USING (runner_id)
  WHERE d.delivered AND d.pickup_time::DATE >= r.registration_date GROUP BY 1),
w AS (SELECT *, floor(date_diff('day', DATE '2021-01-01', registration_date) / 7)::INTEGER AS week
      FROM runners LEFT JOIN starts USING (runner_id) WHERE registration_date IS NOT NULL)
SELECT week + 1 AS week_number, DATE '2021-01-01' + 7 * week AS week_start, count(*) AS registered,
       count(started) AS started, avg(date_diff('day', registration_date, started)) AS avg_days_to_start
FROM w GROUP BY week
"""

COURIER_SCORECARD_SQL = f"""
WITH {_DISP}, {_KEPT_RATINGS}, {_ORDERS},
per AS (
  SELECT d.runner_id, count(*) AS orders, count(*) FILTER (delivered) AS delivered,
         avg(distance_km / (duration_min / 60.0)) FILTER (delivered AND duration_min > 0) AS avg_speed_kmh,
         avg((epoch(pickup_time) - epoch(order_time)) / 60.0) FILTER (delivered) AS avg_wait_min,
         avg(rating) FILTER (delivered AND k.runner_id = d.runner_id) AS avg_rating
  FROM disp d LEFT JOIN o ON d.order_id = o.order_id LEFT JOIN kept k ON d.order_id = k.order_id GROUP BY 1)
SELECT runner_id, registration_date, coalesce(orders, 0) AS orders, coalesce(delivered, 0) AS delivered,
       avg_speed_kmh, avg_wait_min, avg_rating
FROM runners FULL JOIN per USING (runner_id)
"""
