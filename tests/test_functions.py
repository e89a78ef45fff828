"""Column functions: raw-text cleaning and exact rounding."""

from __future__ import annotations

import math
import random
from fractions import Fraction

from pyspark.sql import functions as F

from shopfloor.functions import cleaning as C
from shopfloor.functions.numeric import div_half_even, div_half_up, floor_div, ratio_half_up, trunc_div


def test_id_lists(spark):
    # made-up raw modifier texts covering every spelling the feeds use
    texts = [None, "", "null", "4", "2, 6", "2,6", "3 , 7", "1,,2", "x, 5", "10, 11, 10", " 12 ", "null, 3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ids for r in df.select(C.id_list("t").alias("ids")).collect()]
    assert got == [[], [], [], [4], [2, 6], [2, 6], [3, 7], [1, 2], [5], [10, 11, 10], [12], [3]]


def test_measures_and_sentinels(spark):
    rows = [("20km", "32 minutes", "2020-01-01 18:15:34", ""),
            ("13.4 km", "20 mins", "null", "null"),
            ("10", "15", None, None),
            ("25kms", "25minute", "not a time", "Restaurant Cancellation"),
            ("unknown", "0", "", "  "),
            ("null", "null", "2020-13-01 00:00:00", "Customer Cancellation")]
    df = spark.createDataFrame(rows, "d string, m string, p string, c string")
    got = df.select(C.distance_km("d").alias("km"), C.duration_min("m").alias("mins"),
                    C.pickup_time("p").isNotNull().alias("has_pickup"), C.blank_to_null("c").alias("c"),
                    C.is_delivered("c").alias("ok")).collect()
    assert [r.km for r in got] == [20.0, 13.4, 10.0, 25.0, None, None]
    assert [r.mins for r in got] == [32, 20, 15, 25, 0, None]
    assert [r.has_pickup for r in got] == [True, False, False, False, False, False]
    assert [r.c for r in got] == [None, None, None, "Restaurant Cancellation", "  ", "Customer Cancellation"]
    assert [r.ok for r in got] == [True, True, True, False, False, False]


def half_even(q: Fraction) -> int:
    return round(q)          # Python rounds Fractions half to even


def half_up(q: Fraction) -> int:
    mag = math.floor(abs(q) + Fraction(1, 2))
    return mag if q >= 0 else -mag


def test_exact_rounding_matches_fractions(spark):
    rng = random.Random(5)
    pairs = [(rng.randint(-10**6, 10**6), rng.randint(1, 5000)) for _ in range(3000)]
    pairs += [(2 * k + 1, 2) for k in range(-20, 20)] + [(5, 10), (-5, 10), (15, 10), (25, 100), (0, 7)]
    df = spark.createDataFrame(pairs, "n long, d long")
    rows = df.select("n", "d", div_half_even("n", "d").alias("he"), div_half_up("n", "d").alias("hu"),
                     trunc_div("n", "d").alias("tr"), floor_div("n", "d").alias("fl"),
                     ratio_half_up("n", "d", 2).alias("r2")).collect()
    for r in rows:
        q = Fraction(r.n, r.d)
        assert r.he == half_even(q), (r.n, r.d)
        assert r.hu == half_up(q), (r.n, r.d)
        assert r.tr == int(q) and r.fl == math.floor(q)
        assert Fraction(r.r2) == Fraction(half_up(q * 100), 100)


def test_rounding_of_zero_denominator_is_null(spark):
    row = spark.range(1).select(div_half_even(F.lit(5), F.lit(0)).alias("a"),
                                div_half_up(F.lit(5), F.lit(0)).alias("b")).first()
    assert row.a is None and row.b is None
