"""Properties that hold on any input: order and partitioning do not matter, counts reconcile."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopfloor.plans import billing as B
from shopfloor.plans import delivery as D
from shopfloor.plans import loyalty as L
from shopfloor.plans import subscriptions as S
from shopfloor.sources.tables import read_table
from tests.compare import rows_of_spark


@pytest.fixture(scope="module")
def raw(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    names = ["purchases", "menu", "members", "customer_orders", "runner_orders", "subscriptions", "plans"]
    return {n: read_table(spark, data_dir, n) for n in names}


def shuffled(df):
    """The same rows in another order and partitioning (a hash of the row decides the order)."""
    return df.repartition(7).orderBy(F.xxhash64(*df.columns)).repartition(5)


@pytest.mark.parametrize("analysis", ["customer_spend", "first_basket", "favourite_products", "promo_points",
                                      "member_purchase_rank", "customer_loyalty_profile"])
def test_loyalty_ignores_row_order(raw, analysis):
    fn = getattr(L, analysis)
    args = [raw["purchases"], raw["menu"]] + ([raw["members"]] if "members" in fn.__code__.co_varnames[:3] else [])
    moved = [shuffled(raw["purchases"])] + args[1:]
    assert rows_of_spark(fn(*moved)) == rows_of_spark(fn(*args))


@pytest.mark.parametrize("fn", [D.pickup_delay, D.modification_counts, D.distance_by_customer,
                                D.largest_delivery], ids=lambda f: f.__name__)
def test_delivery_ignores_row_order(raw, fn):
    co, ro = raw["customer_orders"], raw["runner_orders"]
    assert rows_of_spark(fn(shuffled(co), shuffled(ro))) == rows_of_spark(fn(co, ro))


def test_subscriptions_ignore_row_order(raw):
    subs, plans = raw["subscriptions"], raw["plans"]
    for fn in (S.monthly_growth, S.monthly_cohort_retention, S.plan_transition_matrix):
        assert rows_of_spark(fn(shuffled(subs))) == rows_of_spark(fn(subs))
    assert rows_of_spark(B.payment_ledger(shuffled(subs), plans)) == rows_of_spark(B.payment_ledger(subs, plans))


def test_ledgers_keep_every_unit(raw):
    p, m, mem = raw["purchases"], raw["menu"], raw["members"]
    units = p.join(m.select("product_id"), "product_id").count()
    assert L.membership_ledger(p, m, mem).count() == units
    assert L.member_purchase_rank(p, m, mem).count() == units


def test_modification_counts_reconcile(raw):
    co, ro = raw["customer_orders"], raw["runner_orders"]
    counts = {r.customer_id: r.changed + r.unchanged for r in D.modification_counts(co, ro).collect()}
    delivered = D.delivered_lines(co, ro).groupBy("customer_id").count().collect()
    assert counts == {r.customer_id: r["count"] for r in delivered}


def test_no_payment_while_churned(raw):
    subs, plans = raw["subscriptions"], raw["plans"]
    pays = pd.DataFrame([r.asDict() for r in B.payment_ledger(subs, plans).collect()])
    hist = pd.DataFrame([r.asDict() for r in subs.distinct().collect()]).sort_values(
        ["customer_id", "start_date", "plan_id"])
    assert len(pays) > 0
    for row in pays.itertuples():
        before = hist[(hist.customer_id == row.customer_id) & (hist.start_date <= row.payment_date)]
        assert len(before) and before.iloc[-1].plan_id != 4


def test_line_ingredients_sum_to_effective_usage(spark, data_root):
    from collections import Counter

    from shopfloor.plans import recipes as R

    data_dir = f"{data_root}/sf0.001"
    co, ro, pn, pr, pt = (read_table(spark, data_dir, t) for t in (
        "customer_orders", "runner_orders", "pizza_names", "pizza_recipes", "pizza_toppings"))
    delivered = D.delivered_lines(co, ro)
    per_line = Counter()
    for row in R.line_ingredients(delivered, pn, pr, pt).collect():
        for item in filter(None, row.ingredients.split(", ")):
            count, sep, name = item.partition("x")
            if sep and count.isdigit():
                per_line[name] += int(count)
            else:
                per_line[item] += 1
    usage = Counter()
    for row in R.ingredient_usage(co, ro, pr, pt, effective_only=True).collect():
        usage[row.topping_name] += row.total
    # lines of unknown products have no ingredient list, so compare over known products only
    known = R.ingredient_usage(co.join(pn.select("pizza_id"), "pizza_id"), ro, pr, pt, effective_only=True)
    usage_known = Counter({r.topping_name: r.total for r in known.collect() if r.total})
    assert per_line == usage_known
    assert sum(usage.values()) >= sum(usage_known.values())
