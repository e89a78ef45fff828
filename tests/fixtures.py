"""Small tables built in tests: worked examples with known answers plus a few odd rows.

The purchases, orders, ratings and plan histories are published sample values with known answers; the
rows marked odd, and spellings that reach further cleaning branches, are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shopfloor.sources.schemas import schema_of


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def loyalty_tables(spark, odd: bool = False):
    purchases = [
        ("A", d("2021-01-01"), 1),
        ("A", d("2021-01-01"), 2),
        ("A", d("2021-01-07"), 2),
        ("A", d("2021-01-10"), 3),
        ("A", d("2021-01-11"), 3),
        ("A", d("2021-01-11"), 3),
        ("B", d("2021-01-01"), 2),
        ("B", d("2021-01-02"), 2),
        ("B", d("2021-01-04"), 1),
        ("B", d("2021-01-11"), 1),
        ("B", d("2021-01-16"), 3),
        ("B", d("2021-02-01"), 3),
        ("C", d("2021-01-01"), 3),
        ("C", d("2021-01-01"), 3),
        ("C", d("2021-01-07"), 3),
    ]
    menu = [(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12)]
    members = [("A", d("2021-01-07")), ("B", d("2021-01-09"))]
    if odd:
        purchases += [("A", d("2021-01-20"), None), ("C", d("2021-01-20"), 99)]
        members += [("A", d("2021-02-01")), ("B", d("2021-01-09")), ("D", d("2021-01-05"))]
    return (spark.createDataFrame(purchases, schema_of("purchases")),
            spark.createDataFrame(menu, schema_of("menu")),
            spark.createDataFrame(members, schema_of("members")))


def delivery_tables(spark):
    """Ten delivery orders with hand-typed dispatch texts."""
    lines = [
        (1, 101, 1, "", "", "2020-01-01 18:05:02"),
        (2, 101, 1, "", "", "2020-01-01 19:00:52"),
        (3, 102, 1, "", "", "2020-01-02 23:51:23"),
        (3, 102, 2, "", None, "2020-01-02 23:51:23"),
        (4, 103, 1, "4", "", "2020-01-04 13:23:46"),
        (4, 103, 1, "4", "", "2020-01-04 13:23:46"),
        (4, 103, 2, "4", "", "2020-01-04 13:23:46"),
        (5, 104, 1, "null", "1", "2020-01-08 21:00:29"),
        (6, 101, 2, "null", "null", "2020-01-08 21:10:00"),
        (7, 105, 2, "null", "1", "2020-01-08 21:20:29"),
        (8, 102, 1, "null", "null", "2020-01-09 23:54:33"),
        (9, 103, 1, "4", "1, 5", "2020-01-10 11:30:00"),
        (10, 104, 1, "null", "null", "2020-01-11 18:34:49"),
        (10, 104, 1, "2, 6", "1,4", "2020-01-11 18:34:49"),
    ]
    dispatches = [
        (1, 1, "2020-01-01 18:15:34", "20km", "32 minutes", ""),
        (2, 1, "2020-01-01 19:10:54", "20km", "27 minutes", ""),
        (3, 1, "2020-01-03 00:12:37", "13.4km", "20 mins", None),
        (4, 2, "2020-01-04 13:53:03", "23.4", "40", None),
        (5, 3, "2020-01-08 21:10:57", "10", "15", None),
        (6, 3, "null", "null", "null", "Restaurant Cancellation"),
        (7, 2, "2020-01-08 21:30:45", "25km", "25mins", "null"),
        (8, 2, "2020-01-10 00:15:02", "23.4 km", "15 minute", "null"),
        (9, 2, "null", "null", "null", "Customer Cancellation"),
        (10, 1, "2020-01-11 18:50:20", "10km", "10minutes", "null"),
    ]
    names = [(1, "Meatlovers", Decimal("12.00")), (2, "Vegetarian", Decimal("10.00"))]
    recipes = [(1, "1, 2, 3, 4, 5, 6, 8, 10"), (2, "4, 6, 7, 9, 11, 12")]
    toppings = [(1, "Bacon"), (2, "BBQ Sauce"), (3, "Beef"), (4, "Cheese"), (5, "Chicken"), (6, "Mushrooms"),
                (7, "Onions"), (8, "Pepperoni"), (9, "Peppers"), (10, "Salami"), (11, "Tomatoes"),
                (12, "Tomato Sauce")]
    ratings = [(o, r, c, rating, ts(f"2020-01-{12 + o:02d} 10:00:00")) for o, r, c, rating in
               [(1, 1, 101, 5), (2, 1, 101, 5), (3, 1, 102, 4), (4, 2, 103, 5), (5, 3, 104, 5),
                (7, 2, 105, 4), (8, 2, 102, 4), (10, 1, 104, 5)]]
    co = spark.createDataFrame([(o, c, p, e, x, ts(t)) for o, c, p, e, x, t in lines], schema_of("customer_orders"))
    return {
        "customer_orders": co,
        "runner_orders": spark.createDataFrame(dispatches, schema_of("runner_orders")),
        "pizza_names": spark.createDataFrame(names, schema_of("pizza_names")),
        "pizza_recipes": spark.createDataFrame(recipes, schema_of("pizza_recipes")),
        "pizza_toppings": spark.createDataFrame(toppings, schema_of("pizza_toppings")),
        "runner_ratings": spark.createDataFrame(ratings, schema_of("runner_ratings")),
        "runners": spark.createDataFrame([(1, d("2021-01-01")), (2, d("2021-01-02")), (3, d("2021-01-09")),
                                          (4, d("2021-01-16"))], schema_of("runners")),
    }


def subscription_tables(spark):
    """Eight subscribers' plan histories and a plan price list."""
    rows = [
        (1, 0, d("2020-08-01")),
        (1, 1, d("2020-08-08")),
        (2, 0, d("2020-09-20")),
        (2, 3, d("2020-09-27")),
        (11, 0, d("2020-11-19")),
        (11, 4, d("2020-11-26")),
        (13, 0, d("2020-12-15")),
        (13, 1, d("2020-12-22")),
        (13, 2, d("2021-03-29")),
        (15, 0, d("2020-03-17")),
        (15, 2, d("2020-03-24")),
        (15, 4, d("2020-04-29")),
        (16, 0, d("2020-05-31")),
        (16, 1, d("2020-06-07")),
        (16, 3, d("2020-10-21")),
        (18, 0, d("2020-07-06")),
        (18, 2, d("2020-07-13")),
        (19, 0, d("2020-06-22")),
        (19, 2, d("2020-06-29")),
        (19, 3, d("2020-08-29")),
    ]
    plans = [(0, "trial", Decimal("0.00")), (1, "basic monthly", Decimal("9.90")),
             (2, "pro monthly", Decimal("19.90")), (3, "pro annual", Decimal("199.00")), (4, "churn", None)]
    return (spark.createDataFrame(rows, schema_of("subscriptions")),
            spark.createDataFrame(plans, schema_of("plans")))
