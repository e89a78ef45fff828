"""Source mixing, spelling variants and hard negatives against brute-force versions on small and odd rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopfloor.llm.hard_negatives import best_of_tile, mine_hard_negatives, strassen
from shopfloor.llm.mixing import mix_sources
from shopfloor.llm.spelling_variants import near_words, spelling_variants

DOCS = "doc_id long, text string, source string, size string, place long, taken long"


def mixed(spark, rows, **options):
    frame = spark.createDataFrame([(i, t, s, "x", 1, 1) for i, t, s in rows], DOCS)
    return mix_sources(frame, **options).collect()


def test_mix_meets_its_targets_with_whole_copies_first(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * rng.choice([0, 1, 5, 300])), rng.choice(["a", "b", "é", "", None])) for i in range(400)]
    rows += [(7, None, "a"), (None, "no id", "a"), (1000, "long " * 100_000, "b"), *rows[:50]]
    rows += [(2000 + i, "a b c", "a") for i in range(500)]  # copies, in a source with much of the rows
    got = mixed(spark, rows)
    assert Counter((r.doc_id, r.source, r.size) for r in got) == Counter((i, s, len((t or "").split())) for i, t, s in rows)
    sizes, taken, targets = Counter(), Counter(), {}
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.copies * r.size <= r.taken <= min(2, r.copies + 1) * r.size
    assert all(r.source_size == sizes[r.source] for r in got)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    expected, full = {}, set()
    while len(expected) < len(order):
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        level = left / sum(weight[s] for s in order if s not in full)
        over = {s for s in order if s not in full and weight[s] * level > 2 * sizes[s]}
        full |= over
        if not over:
            expected = {s: 2 * sizes[s] if s in full else weight[s] * level for s in order}
    assert targets == pytest.approx(expected)
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in order)
    assert Counter(map(tuple, got)) == Counter(map(tuple, mixed(spark, rows[::-1])))
    # A source that gives each document at most twice gives all of them once before any of them twice.
    for source in order:
        copies = {r.copies for r in got if r.source == source and r.size}
        assert copies <= {0, 1} or copies <= {1, 2}


def test_better_documents_come_earlier(spark):
    rows = [(i, "one two three", "a" if i % 2 else "b") for i in range(4000)]
    quality = spark.createDataFrame([(i, 4.0 if i % 4 < 2 else 0.25) for i in range(4000)] + [(1, None), (2, -1.0)], "doc_id long, weight double")
    got = mixed(spark, rows, quality=quality, weights=(1.0,), share=0.5)
    good = sum(r.taken for r in got if r.doc_id % 4 < 2)
    assert good > 0.8 * sum(r.taken for r in got)


def test_empty_mix(spark):
    assert mixed(spark, []) == []
    assert [(r.target, r.taken) for r in mixed(spark, [(1, "", "a"), (2, None, None)])] == [(0, 0), (0, 0)]


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_equal_brute_force(spark):
    rng = random.Random(2)
    words = Counter({"a" * 5000: 3, "a" * 5001: 40, "éclairs": 30, "eclairs": 3, "seashpre": 2, "seashore": 30, "seashores": 400, "short": 90, "once-only": 1})
    for _ in range(60):
        base = "".join(rng.choices("abcé𝒳", k=rng.randint(7, 9)))
        words[base] = rng.choice([2, 30, 500])
        for _ in range(6):
            at, other = rng.randrange(len(base)), rng.choice("abé𝒳")
            words[rng.choice([base[:at] + base[at + 1:], base[:at] + other + base[at:], base[:at] + other + base[at + 1:]])] = rng.choice([2, 2, 3, 40])
    rows = [(w, 1) for w, n in words.items() for _ in range(n)] + [(None, 1)]
    rng.shuffle(rows)
    got = spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()
    kept = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    near = defaultdict(list)
    for a in kept:
        near[a] = [b for b in kept if abs(len(a) - len(b)) < 2 and one_edit(a, b)]
    best = {w: min(near[w], key=lambda b: (-kept[b], b)) for w in kept if near[w]}
    form = {w: b for w, b in best.items() if kept[b] >= 10 * kept[w]}

    def root(w):
        return root(form[w]) if w in form else w

    assert {tuple(r) for r in got} == {(w, form.get(w), root(w), kept[w], len(near[w]), kept.get(form.get(w))) for w in kept}
    assert len(got) == len(kept) and any(form.get(f) for f in form.values())
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []


def test_signatures_are_not_sent_to_every_task(spark, tmp_path):
    spark.createDataFrame([("letters", 2), ("lettters", 3)], "word string, n long").write.parquet(f"{tmp_path}/words")
    near = near_words(spark.read.parquet(f"{tmp_path}/words"))
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in near.collect()} == {("letters", 2, "lettters", 3), ("lettters", 3, "letters", 2)}


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 65, 70), (130, 67, 35), (64, 128, 256)])
def test_strassen_is_exact(shape):
    rng = np.random.default_rng(3)
    rows, inner, columns = shape
    for top in (300, 1 << 28):
        a, b = rng.integers(-top, top, (rows, inner)), rng.integers(-top, top, (inner, columns))
        assert (strassen(a, b) == a @ b).all()


def test_ties_in_a_tile_go_to_the_first():
    scores, ids = best_of_tile(np.array([[5, -7, 5, 5, 9]]), np.array([[True, True, True, True, False]]), np.array([1, 2, 3, 4, 5]), 2)
    assert {(s, i) for s, i in zip(scores[0], ids[0])} == {(5, 1), (5, 3)}


def test_negatives_are_found_in_any_tile(spark, monkeypatch):
    monkeypatch.setattr("shopfloor.llm.hard_negatives.CANDIDATE_TILE", 8)  # most tiles hold no row of a rare label
    rng = np.random.default_rng(5)
    rows = [(i, int(i % 20 == 0), [float(x) for x in rng.normal(size=6)]) for i in range(120)]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").coalesce(1)
    assert {tuple(r) for r in mine_hard_negatives(frame, F.col("vec_id") % 3 == 0).collect()} == expected_negatives(rows)


def expected_negatives(rows):
    whole = [(i, label, [int(np.floor(256 * float(x))) for x in v]) for i, label, v in rows
             if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for anchor, label, v in whole:
        if anchor % 3:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in whole)
        for minus, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            inside = [s for s in scored if s[2] != label and 50 * -minus <= 100 * -s[0] <= 95 * -minus]
            out |= {(anchor, positive, rank, s[1], -minus, -s[0]) for rank, s in enumerate(inside[:3], 1)}
    return out


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = [(int(i), int(rng.integers(0, 3)), [float(x) for x in np.round(rng.normal(size=40), 1)]) for i in rng.permutation(150)]
    rows += [(200 + i, 1, rows[0][2]) for i in range(9)]  # equal vectors, so equal scores
    rows += [(300, None, rows[0][2]), (303, 1, None), (306, 1, [None, 1.0]), (309, 2, [float("nan"), 1.0]), (312, 2, [float("inf")]),
             (315, 0, [1.0]), (318, 0, [])]
    schema = "vec_id long, label int, embedding array<float>, vector string, score string"
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows], schema).repartition(5)
    monkeypatch.setattr("shopfloor.llm.hard_negatives.ANCHORS_AT_ONCE", 20)  # several blocks of anchors
    got = [tuple(r) for r in mine_hard_negatives(frame, F.col("vec_id") % 3 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_negatives(rows)
    assert mine_hard_negatives(frame.limit(0), F.col("vec_id") % 3 == 0).collect() == []
    with pytest.raises(ValueError, match="smaller scale"):
        mine_hard_negatives(frame.withColumn("embedding", F.array(F.lit(1e12))), F.lit(True))
