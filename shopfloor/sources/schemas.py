"""Declared schemas of the raw tables.

Jobs never infer schemas: a declared schema keeps types stable when a file is
missing a column or a writer changes, and lets the Parquet reader prune columns
without sampling. All columns are nullable because raw feeds promise little.
"""

SCHEMAS: dict[str, str] = {
    # Loyalty
    "menu": "product_id int, product_name string, price int",
    "members": "customer_id string, join_date date",
    "purchases": "customer_id string, order_date date, product_id int",
    # Delivery
    "customer_orders": ("order_id bigint, customer_id bigint, pizza_id int, exclusions string, "
                        "extras string, order_time timestamp"),
    "runner_orders": ("order_id bigint, runner_id bigint, pickup_time string, distance string, "
                      "duration string, cancellation string"),
    "runners": "runner_id bigint, registration_date date",
    "runner_ratings": "order_id bigint, runner_id bigint, customer_id bigint, rating int, rated_at timestamp",
    "pizza_names": "pizza_id int, pizza_name string, price decimal(18,2)",
    "pizza_recipes": "pizza_id int, toppings string",
    "pizza_toppings": "topping_id int, topping_name string",
    # Subscription
    "plans": "plan_id int, plan_name string, price decimal(18,2)",
    "subscriptions": "customer_id bigint, plan_id int, start_date date",
}


def schema_of(name: str) -> str:
    """Declared schema of a raw table, as a DDL string (accepted by every Spark reader)."""
    try:
        return SCHEMAS[name]
    except KeyError:
        raise KeyError(f"no declared schema for table {name!r}") from None
