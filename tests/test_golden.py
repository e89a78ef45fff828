"""Known answers on small worked examples."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shopfloor.plans import billing as B
from shopfloor.plans import delivery as D
from shopfloor.plans import loyalty as L
from shopfloor.plans import recipes as R
from shopfloor.plans import subscriptions as S
from tests.fixtures import d, delivery_tables, loyalty_tables, subscription_tables

SUSHI = {"sushi": 2}


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def loyalty(spark):
    return loyalty_tables(spark)


def test_loyalty_sample(loyalty):
    p, m, mem = loyalty
    assert as_set(L.customer_spend(p, m)) == [("A", 76), ("B", 74), ("C", 36)]
    assert as_set(L.visit_days(p)) == [("A", 4), ("B", 6), ("C", 2)]
    assert as_set(L.first_basket(p, m)) == [("A", d("2021-01-01"), "curry, sushi"),
                                            ("B", d("2021-01-01"), "curry"),
                                            ("C", d("2021-01-01"), "ramen, ramen")]
    assert as_set(L.top_products(p, m)) == [(1, "ramen", 8)]
    assert as_set(L.favourite_products(p, m)) == [("A", "ramen", 3), ("B", "curry, ramen, sushi", 2),
                                                  ("C", "ramen", 3)]
    assert as_set(L.first_after_joining(p, m, mem)) == [("A", d("2021-01-10"), "ramen", d("2021-01-07")),
                                                        ("B", d("2021-01-11"), "sushi", d("2021-01-09"))]
    assert as_set(L.last_before_joining(p, m, mem)) == [("A", d("2021-01-01"), "curry, sushi", d("2021-01-07")),
                                                        ("B", d("2021-01-04"), "sushi", d("2021-01-09"))]
    assert as_set(L.pre_membership_totals(p, m, mem)) == [("A", 2, 25), ("B", 3, 40)]
    assert as_set(L.post_membership_totals(p, m, mem)) == [("A", 4, 51, 3), ("B", 3, 34, 3)]
    assert as_set(L.loyalty_points(p, m, multipliers=SUSHI)) == [("A", 860), ("B", 940), ("C", 360)]
    assert as_set(L.promo_points(p, m, mem, multipliers=SUSHI)) == [("A", 1370), ("B", 820)]


def test_loyalty_join_day_boundaries(loyalty):
    p, m, mem = loyalty
    inclusive = as_set(L.first_after_joining(p, m, mem, inclusive=True))
    assert inclusive == [("A", d("2021-01-07"), "curry", d("2021-01-07")),
                         ("B", d("2021-01-11"), "sushi", d("2021-01-09"))]


def test_membership_ledger_and_rank(loyalty):
    p, m, mem = loyalty
    ledger = L.membership_ledger(p, m, mem).collect()
    assert len(ledger) == 15 and sum(r.member == "Y" for r in ledger) == 7
    ranked = L.member_purchase_rank(p, m, mem).collect()
    ranks = {c: sorted(r.ranking for r in ranked if r.customer_id == c and r.member == "Y") for c in "AB"}
    assert ranks == {"A": [1, 2, 3, 3], "B": [1, 2, 3]}
    assert all(r.ranking is None for r in ranked if r.member == "N")


def test_loyalty_odd_rows(spark):
    p, m, mem = loyalty_tables(spark, odd=True)
    # NULL and unknown products count as visits but never as units or spend
    assert as_set(L.visit_days(p)) == [("A", 5), ("B", 6), ("C", 3)]
    assert as_set(L.customer_spend(p, m)) == [("A", 76), ("B", 74), ("C", 36)]
    # repeated and later member rows keep the earliest join date
    assert L.membership_ledger(p, m, mem).count() == 15
    profile = {r.customer_id: r for r in L.customer_loyalty_profile(p, m, mem, multipliers=SUSHI).collect()}
    assert set(profile) == {"A", "B", "C", "D"}
    assert (profile["D"].total_spent, profile["D"].visits, profile["D"].units, profile["D"].favourite,
            profile["D"].points) == (0, 0, 0, None, 0)
    assert profile["A"].favourite == "ramen" and profile["A"].units == 6 and profile["A"].points == 860
    assert profile["C"].join_date is None and profile["A"].join_date == d("2021-01-07")


@pytest.fixture(scope="module")
def delivery(spark):
    return delivery_tables(spark)


def test_delivery_volume(delivery):
    co, ro, pn = delivery["customer_orders"], delivery["runner_orders"], delivery["pizza_names"]
    assert as_set(D.units_ordered(co)) == [(14,)]
    assert as_set(D.distinct_orders(co)) == [(10,)]
    assert as_set(D.fully_modified_units(co, ro)) == [(1,)]
    assert as_set(D.deliveries_by_courier(ro)) == [(1, 4), (2, 3), (3, 1)]
    assert as_set(D.delivered_by_product(co, ro, pn)) == [("Meatlovers", 9), ("Vegetarian", 3)]
    assert as_set(D.largest_delivery(co, ro)) == [(1, 4, 3)]
    assert as_set(D.modification_counts(co, ro)) == [(101, 0, 2), (102, 0, 3), (103, 3, 0), (104, 2, 1),
                                                     (105, 1, 0)]
    assert as_set(D.courier_success_rate(ro)) == [(1, 0, 4, "100%"), (2, 1, 4, "75%"), (3, 1, 2, "50%")]
    hours = dict((r.hour, r.units) for r in D.hourly_volume(co, by_date=False).collect())
    assert hours == {11: 1, 13: 3, 18: 3, 19: 1, 21: 3, 23: 3}


def test_delivery_timing(delivery):
    co, ro = delivery["customer_orders"], delivery["runner_orders"]
    assert as_set(D.pickup_delay(co, ro)) == [(1, 15), (2, 23), (3, 10)]
    assert as_set(D.pickup_delay(co, ro, grain="order")) == [(1, 14), (2, 20), (3, 10)]
    assert as_set(D.distance_by_customer(co, ro)) == [
        (101, Decimal("20.00")), (102, Decimal("16.73")), (103, Decimal("23.40")), (104, Decimal("10.00")),
        (105, Decimal("25.00"))]
    assert as_set(D.distance_by_customer(co, ro, grain="order"))[1] == (102, Decimal("18.40"))
    assert as_set(D.duration_range(ro)) == [(30,)]
    speeds = {r.order_id: r.speed for r in D.delivery_speed(co, ro, grain="order").collect()}
    assert speeds == {1: 38, 2: 44, 3: 40, 4: 35, 5: 40, 7: 60, 8: 94, 10: 60}


def test_delivery_money(delivery):
    co, ro, pn = delivery["customer_orders"], delivery["runner_orders"], delivery["pizza_names"]
    assert as_set(D.revenue(co, ro, pn)) == [(Decimal("138.00"),)]
    assert as_set(D.revenue_with_extras(co, ro, pn)) == [(Decimal("142.00"),)]
    assert as_set(D.delivery_profit(co, ro, pn)) == [(Decimal("138.00"), Decimal("43.56"), Decimal("94.44"))]


def test_delivery_components(delivery):
    co, ro = delivery["customer_orders"], delivery["runner_orders"]
    pn, pr, pt = delivery["pizza_names"], delivery["pizza_recipes"], delivery["pizza_toppings"]
    assert as_set(R.extras_frequency(co, pt)) == [(1, "Bacon", 4), (4, "Cheese", 1), (5, "Chicken", 1)]
    assert as_set(R.exclusions_frequency(co, pt)) == [(2, "BBQ Sauce", 1), (4, "Cheese", 4), (6, "Mushrooms", 1)]
    recipes = {r.pizza_id: r.names for r in R.standard_recipes(pr, pt, pn).collect()}
    assert recipes[2] == "Cheese, Mushrooms, Onions, Peppers, Tomatoes, Tomato Sauce"
    described = {(r.order_id, r.line_no): r.description for r in R.line_descriptions(co, pn, pt).collect()}
    assert described[(9, 1)] == "Meatlovers - Exclude Cheese - Extra Bacon, Chicken"
    assert described[(10, 2)] == "Meatlovers - Exclude BBQ Sauce, Mushrooms - Extra Bacon, Cheese"
    assert described[(10, 1)] == "Meatlovers"
    ingredients = {(r.order_id, r.line_no): r.ingredients for r in R.line_ingredients(co, pn, pr, pt).collect()}
    assert len(ingredients) == 14
    assert ingredients[(4, 1)] == ingredients[(4, 2)] == "Bacon, BBQ Sauce, Beef, Chicken, Mushrooms, Pepperoni, Salami"
    assert ingredients[(4, 3)] == "Mushrooms, Onions, Peppers, Tomatoes, Tomato Sauce"
    assert ingredients[(7, 1)] == "Bacon, Cheese, Mushrooms, Onions, Peppers, Tomatoes, Tomato Sauce"
    assert ingredients[(9, 1)] == "2xBacon, BBQ Sauce, Beef, 2xChicken, Mushrooms, Pepperoni, Salami"
    assert ingredients[(10, 2)] == "2xBacon, Beef, 2xCheese, Chicken, Pepperoni, Salami"
    usage = {r.topping_name: r.total for r in R.ingredient_usage(co, ro, pr, pt).collect()}
    assert usage["Bacon"] == 12 and usage["Cheese"] == 10 and usage["Mushrooms"] == 11
    effective = {r.topping_name: r.total for r in R.ingredient_usage(co, ro, pr, pt, effective_only=True).collect()}
    per_line = {}
    delivered = {1, 2, 3, 4, 5, 7, 8, 10}
    for (order, _), text in ingredients.items():
        if order not in delivered:
            continue
        for item in text.split(", "):
            count, _, name = item.partition("x") if item[0].isdigit() else ("1", "", item)
            per_line[name] = per_line.get(name, 0) + int(count)
    assert effective == per_line


def test_ratings_and_report(delivery):
    co, ro, rr = delivery["customer_orders"], delivery["runner_orders"], delivery["runner_ratings"]
    spark = co.sparkSession
    # made-up extra submissions: an out-of-range value, a cancelled order and a later re-rating
    extra = spark.createDataFrame([(1, 1, 101, 9, dt.datetime(2020, 2, 1)), (6, 3, 101, 2, dt.datetime(2020, 2, 1)),
                                   (3, 1, 102, 2, dt.datetime(2020, 2, 1))], rr.schema)
    kept = {r.order_id: r.rating for r in D.store_ratings(rr.unionByName(extra), ro).collect()}
    assert kept == {1: 5, 2: 5, 3: 2, 4: 5, 5: 5, 7: 4, 8: 4, 10: 5}
    report = {r.order_id: r for r in D.delivery_report(co, ro, D.store_ratings(rr, ro)).collect()}
    assert sorted(report) == [1, 2, 3, 4, 5, 7, 8, 10]
    assert report[1].wait_seconds == 632 and report[10].units == 2 and report[3].rating == 4
    assert report[8].speed_kmh == pytest.approx(93.6)


def test_weekly_signups(delivery):
    rows = as_set(D.weekly_signups(delivery["runners"]))
    assert [r[2] for r in rows] == [2, 1, 1] and [r[0] for r in rows] == [1, 2, 3]


@pytest.fixture(scope="module")
def subscriptions(spark):
    return subscription_tables(spark)


def test_subscription_sample(subscriptions):
    subs, plans = subscriptions
    assert as_set(S.total_customers(subs)) == [(8,)]
    assert as_set(S.churn_rate(subs)) == [(2, "25.0%")]
    assert as_set(S.churn_after_trial(subs)) == [(1, "12%")]
    assert as_set(S.conversions_in_year(subs)) == [(3,)]
    assert as_set(S.days_to_convert(subs)) == [(73,)]
    assert as_set(S.days_to_convert_bands(subs)) == [(0, "0-30 days", 7, 1), (2, "61-90 days", 68, 1),
                                                     (4, "121-150 days", 143, 1)]
    assert as_set(S.downgrades(subs)) == [(0,)]
    assert as_set(S.plan_events_after(subs, plans)) == [(2, "pro monthly", 1)]
    after = {r.plan_name: r.customers for r in S.plan_after_trial(subs, plans).collect()}
    assert after == {"basic monthly": 3, "pro monthly": 3, "pro annual": 1, "churn": 1}
    snap = {r.plan_name: (r.customers, r.percentage) for r in S.plan_snapshot(subs, plans).collect()}
    assert snap == {"basic monthly": (2, 25.0), "pro monthly": (1, 12.5), "pro annual": (3, 37.5),
                    "churn": (2, 25.0)}


def test_payment_ledger_sample(subscriptions):
    subs, plans = subscriptions
    rows = B.payment_ledger(subs, plans).collect()
    assert len(rows) == 24
    assert sum(r.amount for r in rows) == Decimal("895.00")
    by_customer = {}
    for r in sorted(rows, key=lambda r: (r.customer_id, r.payment_order)):
        by_customer.setdefault(r.customer_id, []).append((r.plan_id, r.payment_date, r.amount))
    assert by_customer[16][-1] == (3, d("2020-10-21"), Decimal("189.10"))
    assert [p[1] for p in by_customer[19]] == [d("2020-06-29"), d("2020-07-29"), d("2020-08-29")]
    assert by_customer[19][-1][2] == Decimal("199.00")
    assert len(by_customer[18]) == 6 and 11 not in by_customer


def test_payment_edges(spark):
    # made-up histories: billing from January 31, an upgrade on a billing date, a churn on a billing date
    rows = [(1, 0, d("2020-01-24")), (1, 1, d("2020-01-31")), (1, 2, d("2020-04-30")),
            (2, 1, d("2020-01-15")), (2, 4, d("2020-03-15")),
            (3, 2, d("2020-01-10")), (3, 3, d("2020-02-20"))]
    subs = spark.createDataFrame(rows, "customer_id bigint, plan_id int, start_date date")
    _, plans = subscription_tables(spark)
    pays = {}
    for r in B.payment_ledger(subs, plans).collect():
        pays.setdefault(r.customer_id, []).append((r.plan_id, r.payment_date, r.amount))
    assert [p[1] for p in sorted(pays[1])][:3] == [d("2020-01-31"), d("2020-02-29"), d("2020-03-31")]
    assert (2, d("2020-04-30"), Decimal("19.90")) in pays[1]          # on a billing date: no credit
    assert sorted(p[1] for p in pays[2]) == [d("2020-01-15"), d("2020-02-15")]
    assert sorted(pays[3]) == [(2, d("2020-01-10"), Decimal("19.90")), (2, d("2020-02-10"), Decimal("19.90")),
                               (3, d("2020-03-10"), Decimal("199.00"))]


def test_plan_revenue_spreads_annual_payments(spark):
    # made-up ledger rows: one annual payment that does not divide into twelve, one monthly payment
    rows = [(7, 3, "pro annual", d("2020-11-05"), Decimal("199.00")),
            (8, 1, "basic monthly", d("2020-11-20"), Decimal("9.90"))]
    payments = spark.createDataFrame(rows, "customer_id bigint, plan_id int, plan_name string, "
                                           "payment_date date, amount decimal(18,2)")
    out = {(r.plan_id, r.month): (r.recognised, r.payments, r.contributing_payments)
           for r in B.plan_revenue_by_month(payments).collect()}
    annual = [out[(3, m)] for m in sorted(m for p, m in out if p == 3)]
    assert len(annual) == 12 and min(m for p, m in out if p == 3) == d("2020-11-01")
    assert max(m for p, m in out if p == 3) == d("2021-10-01")
    # 19900 cents = 12 x 1658 + 4: the first four months carry one cent more
    assert [a[0] for a in annual] == [Decimal("16.59")] * 4 + [Decimal("16.58")] * 8
    assert sum(a[0] for a in annual) == Decimal("199.00")
    assert [a[1] for a in annual] == [1] + [0] * 11 and all(a[2] == 1 for a in annual)
    assert out[(1, d("2020-11-01"))] == (Decimal("9.90"), 1, 1)


def test_courier_utilisation_counts_only_placed_deliveries(spark):
    # made-up dispatch feed: two deliveries on one day, a cancellation, one without a pickup time
    rows = [(1, 1, "2021-01-01 18:15:34", "20km", "32 minutes", ""),
            (2, 1, "2021-01-01 19:10:54", "20", "27", None),
            (3, 1, "2021-01-01 20:00:00", "10km", "15min", "Restaurant Cancellation"),
            (4, 1, "null", "5km", "10", "null"),
            (5, 2, "2021-01-02 10:00:00", "13.4km", "null", "")]
    runner_orders = spark.createDataFrame(rows, "order_id int, runner_id int, pickup_time string, "
                                                "distance string, duration string, cancellation string")
    out = {(r.runner_id, r.pickup_date): (r.deliveries, r.busy_minutes, r.timed_deliveries, r.distance_km)
           for r in D.courier_utilisation(runner_orders).collect()}
    assert out == {(1, d("2021-01-01")): (2, 59, 2, Decimal("40.000000")),
                   (2, d("2021-01-02")): (1, 0, 0, Decimal("13.400000"))}


def test_courier_hourly_load_cuts_at_hour_boundaries(spark):
    # made-up dispatch feed: one delivery across an hour boundary, one inside an hour, one without a duration
    rows = [(1, 1, "2021-01-01 18:50:00", "20km", "25 minutes", ""),
            (2, 1, "2021-01-01 19:10:00", "5km", "10", None),
            (3, 1, "2021-01-01 20:00:00", "5km", "null", "")]
    runner_orders = spark.createDataFrame(rows, "order_id int, runner_id int, pickup_time string, "
                                                "distance string, duration string, cancellation string")
    out = {(r.runner_id, r.hour): (r.busy_seconds, r.deliveries)
           for r in D.courier_hourly_load(runner_orders).collect()}
    assert out == {(1, dt.datetime(2021, 1, 1, 18)): (600, 1),
                   (1, dt.datetime(2021, 1, 1, 19)): (900 + 600, 2)}
