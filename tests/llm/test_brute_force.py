"""Operators without an equivalent in SQL against plain definitions, on small and odd rows."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopfloor.llm.decontamination import document_contamination, mark_contamination
from shopfloor.llm.line_dedup import drop_boilerplate
from shopfloor.llm.personal_data import document_personal_data, pattern_mentions
from shopfloor.llm.sharding import document_shards
from shopfloor.llm.token_counts import document_token_counts
from shopfloor.llm.toxicity import BLOCK, ExampleIndex, document_toxicity, fit_toxicity, score_toxicity


def store(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def lower(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_contamination_equals_a_plain_scan(spark, tmp_path):
    rng = random.Random(1)

    def draw(n):
        return " ".join(rng.choices(["a", "b", "É", "C3"], k=n))

    items = [(f"i{k}", draw(rng.choice([0, 1, 5, 13, 14, 20]))) for k in range(12)] + [("null", None), ("i1", "B, a-b")]
    docs = [(i, rng.choice([", ", "\n", "_"]).join([draw(30), rng.choice(items)[1] or "", draw(rng.choice([0, 200]))])) for i in range(80)]
    docs += [(90, None), (91, ""), (92, "c " * 30_000), docs[0]]
    store(spark, tmp_path, "documents", docs, "doc_id long, text string")
    store(spark, tmp_path, "benchmark", items, "item_id string, text string")
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")

    def expected(text):
        words, hit, found = word.findall(lower(text)), set(), set()
        for item_id, item in items:
            own = word.findall(lower(item))
            size = min(13, len(own))
            for w in {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else ():
                places = [i for i in range(len(words) - size + 1) if words[i] == w[0] and tuple(words[i:i + size]) == w]
                hit.update(x for i in places for x in range(i, i + size))
                found.update([item_id] if places else [])
        return len(words), len(hit), len(found), bool(hit) and 20 * len(hit) >= len(words)

    got = document_contamination(spark, str(tmp_path)).collect()
    known = {text: expected(text) for _, text in docs}
    assert Counter((r.doc_id, r.n_words, r.n_hit, r.n_items, r.contaminated) for r in got) == Counter((i, *known[t]) for i, t in docs)
    named = spark.createDataFrame([(1, "x", "mine")], "doc_id long, text string, contamination string")
    assert mark_contamination(named, spark.read.parquet(f"{tmp_path}/benchmark.parquet")).first().contamination == "mine"


def test_personal_data_equals_the_patterns(spark, tmp_path):
    """The texts are made up of pieces that nearly match, none of them anyone's data."""
    rng = random.Random(2)
    pieces = ["@", ".", "a", "b-c", "1", "12", "255", "256", "+", " ", "-", "(", ")", "4111 1111 1111 1111", "10.0.0.1", "x@y.example", "+49 30 1234567", "é", "🙂"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 14))) for _ in range(3000)] + [None, "", "1" * 5000, "@" * 5000]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def passes(kind, match):
        digits = [int(c) for c in match if c.isdigit()]
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return {"email": lambda: True, "ip": lambda: all(int(p[-4000:]) <= 255 for p in match.split(".")),
                "card": lambda: 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": lambda: 9 <= len(digits) <= 15}[kind]()

    expected = [[(kind, *m.span()) for kind, pattern in patterns.items() for m in re.finditer(pattern, text or "") if passes(kind, m[0])]
                for text in texts]
    kinds = list(patterns)
    assert [[(kinds[m.kind], m.start, m.end) for m in pattern_mentions(t or "")] for t in texts] == expected
    store(spark, tmp_path, "documents", list(enumerate(texts)), "doc_id long, text string")
    for row in document_personal_data(spark, str(tmp_path)).collect():
        own = Counter(kind for kind, *_ in expected[row.doc_id])
        assert [row[f"n_{kind}"] for kind in kinds] == [own[kind] for kind in kinds]
        assert {":".join(map(str, s)) for s in expected[row.doc_id]} <= set(row.spans.split(","))


def test_shards_hold_every_row_once(spark, tmp_path):
    rng = random.Random(3)
    docs = [(i, rng.choice(["same", "é" * rng.randint(0, 9), None]), rng.choice(["a", "a", "b", None])) for i in range(1017)]
    store(spark, tmp_path, "documents", docs, "doc_id long, text string, source string")
    rows = document_shards(spark, str(tmp_path)).collect()
    raw = {i: (t or "").encode() for i, t, _ in docs}
    assert {(r.doc_id, r.size, r.text_crc32) for r in rows} == {(i, len(b) + 16, zlib.crc32(b)) for i, b in raw.items()}
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_lines_equal_a_plain_count(spark):
    rng = random.Random(4)
    endings = ["", "\t", "\r", " \r"]
    docs = [(i, "\n".join(rng.choice(["menu", "foot", "", f"own {i}", f"rare {i % 40}"]) + rng.choice(endings) for _ in range(5)),
             rng.choice(["a", "b", None]), i) for i in range(300)] + [(900, None, "a", 0), (901, "", None, 0)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, dropped_lines long")
    pages, holders = Counter(s for _, _, s, _ in docs), defaultdict(set)
    for i, text, site, _ in docs:
        for line in (text or "").split("\n"):
            holders[site, line.strip(" \t\r")].add(i)

    def clean(text, site):
        return text and "\n".join(line for line in text.split("\n") if not (key := line.strip(" \t\r")) or not (
            len(holders[site, key]) >= 5 and len(holders[site, key]) > 0.1 * pages[site]))

    got = {r.doc_id: (r.text, r.dropped_lines) for r in drop_boilerplate(frame, max_share=0.1).collect()}
    assert got == {i: (clean(t, s), n) for i, t, s, n in docs}


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(5)
    idf = rng.uniform(1, 5, 60)
    vectors = [dict(zip(rng.choice(60, 5, replace=False).tolist(), rng.integers(1, 4, 5).tolist())) for _ in range(3 * BLOCK)]
    index = ExampleIndex(vectors, [0] * len(vectors), list(range(len(vectors))), idf)

    def dense(vector):
        out = np.zeros(60)
        for term, count in vector.items():
            out[term] = (1 + np.log(count)) * idf[term]
        return out / np.linalg.norm(out)

    every = np.array([dense(dict(key)) for key in sorted({tuple(sorted(v.items())) for v in vectors})])
    for vector in vectors[:20]:
        _, cosines = index.nearest(vector, 32)
        assert cosines == pytest.approx(np.sort(every @ dense(vector))[::-1][:32])


def test_toxicity_of_texts_without_spaces(spark):
    """Characters and the two insults among them are made up for the test."""
    rng = random.Random(6)
    texts = ["".join(rng.choices("天地人山川木火土金水日月", k=60)) + ("罵詈" if i % 8 else "雑言") * (i % 4 == 0) + "".join(rng.choices("天地人山川", k=9)) for i in range(800)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    score = {r.doc_id: r.toxicity for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    flagged = {i for i in range(600, 800) if score[i] >= 0.3}
    toxic = {i for i in range(600, 800) if i % 4 == 0}
    assert len(flagged & toxic) >= 0.9 * len(toxic) and len(flagged - toxic) <= 0.05 * 150


def test_stages_keep_rows_and_columns(spark, tmp_path):
    """Every stage takes odd rows and columns named like its own, and returns the columns it got. Insults and texts are made up."""
    rng = random.Random(7)
    words = [f"word{i}" for i in range(400)]
    item = " ".join(rng.choices(words, k=20))
    texts = {i: " ".join(rng.choices(words, k=60)) + " snarkle grumbo" * (i % 10 == 0) for i in range(300)}
    texts |= {301: texts[1], 302: None, 303: "", 304: f"{item} {item}", 305: "menu\n" * 3}
    schema = ("doc_id long, text string, lang string, source string, n_chars long, _id int, _key int, _text_key int, contamination int, "
              "dropped_lines int, toxicity int, terms int, bytes int, evidence int")
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), *range(9)) for i, t in texts.items()], schema)
    store(spark, tmp_path, "labels", [(i, 1, int(i % 10 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    store(spark, tmp_path, "benchmark", [("i", item)], "item_id string, text string")
    gone = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns[:len(docs.columns)] == docs.columns and (name == corpus_pipeline.STAGES[-1][0] or out.columns == docs.columns)
        rows = out.collect()
        assert all(tuple(r)[5:14] == tuple(range(9)) for r in rows)
        gone[name] = set(texts) - {r.doc_id for r in rows}
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    toxic = {i for i in range(300) if i % 10 == 0}
    assert gone["toxicity"] == toxic and gone["line dedup"] == set() and gone["SentencePiece encoding"] == set()
    assert gone["SimHash near-dedup"] == {301, 303} and gone["benchmark decontamination"] == {304}


def test_token_limit(spark, tmp_path):
    store(spark, tmp_path, "documents", [(1, "cat " * 2048), (2, "cat " * 2049), (3, None)], "doc_id long, text string")
    rows = document_token_counts(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(1, 8192, 2048, False), (2, 8196, 2049, True), (3, 0, 0, False)]


def test_held_out_labels_do_not_matter(spark, tmp_path):
    rng = random.Random(8)
    docs = [(i, " ".join(rng.choices(["sun", "moon", "tree"], k=9)) + " snarkle" * (i % 5 == 0)) for i in range(400)]  # made-up insult
    store(spark, tmp_path, "documents", docs, "doc_id long, text string")
    held = {i for i, _ in docs if zlib.crc32(str(i).encode()) % 4 == 2}
    results = []
    for wrong in (0, 1):
        store(spark, tmp_path, "labels", [(i, 0, 1 - (i % 5 == 0) if i in held and wrong else int(i % 5 == 0)) for i, _ in docs], "doc_id long, quality int, toxic int")
        results.append(sorted(document_toxicity(spark, str(tmp_path)).select("doc_id", "held_out", "score", F.col("predicted")).collect()))
    assert results[0] == results[1] and {r.doc_id for r in results[0] if r.held_out} == held
    assert all(r.predicted == (r.doc_id % 5 == 0) for r in results[0])
