"""Training-data operators against brute-force versions, round trips and held-out labels, on small and odd rows."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopfloor.llm import embedding_dedup, word_encoding
from shopfloor.llm.common import tokenizer_file
from shopfloor.llm.components import connected_components
from shopfloor.llm.decontamination import decontaminate, mark_contamination
from shopfloor.llm.embedding_dedup import embedding_groups
from shopfloor.llm.line_dedup import drop_boilerplate
from shopfloor.llm.personal_data import KINDS, find_personal_data, train
from shopfloor.llm.sentence_pieces import encode_pieces
from shopfloor.llm.sharding import assign_shards
from shopfloor.llm.simhash import fingerprint_links, one_per_group, simhash_groups
from shopfloor.llm.token_counts import count_tokens
from shopfloor.llm.token_store import WaveletMatrix, read_documents, with_shard_start, write_token_store
from shopfloor.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from shopfloor.llm.word_encoding import WordEncoder, single_token_words

SCHEMA = "doc_id long, text string, source string, hits string, _text string, fp long"
# Words, punctuation and characters made up to reach the unusual branches of the tokenizers.
PIECES = ["the", "The", "cat", "sat.", "over", "don't", "  ", "\n", "é", "é", "12a", "日本", "🙂", "<|endoftext|>", "İ", "T\u0308", "x" * 70]


def made_up_texts(n: int = 60) -> list[str | None]:
    rng = random.Random(5)
    return [None, "", " ", "\n\n", *(" ".join(rng.choices(PIECES, k=rng.randint(1, 40))) for _ in range(n)), "long words " * 30_000]


def documents(spark, texts, ids=None):
    """Rows with columns whose names the operators use themselves."""
    rows = [(i, t, f"s{n % 3}" if n % 7 else None, "h", "t", 1) for n, (i, t) in enumerate(zip(ids or range(len(texts)), texts))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def word_tokenizer():
    return tokenizer_file("word_bpe_49k.json")


def expected_print(text: str | None) -> int:
    """Fingerprint by the definition, bit by bit."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(n: int, linked) -> list[int]:
    group = list(range(n))
    for a in range(n):
        for b in range(a):
            if linked(a, b) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return group


def test_simhash_matches_brute_force(spark):
    rng = random.Random(1)
    base = [" ".join(rng.choices("alpha beta gamma delta epsilon zeta".split(), k=80)) for _ in range(6)]
    texts = [t + " tail" * k for t in base for k in range(4)] + made_up_texts(10) + base[:2]
    got = {r.doc_id: r for r in simhash_groups(documents(spark, texts)).collect()}
    prints = [expected_print(t) for t in texts]
    assert [int(got[i].fingerprint, 16) for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == smallest_reachable(
        len(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)


def test_one_row_of_each_group_stays(spark):
    docs = documents(spark, ["one two three four five", "one two three four five", "other words stand here", "other words stand here", None, ""],
                     [3, 2, 7, 7, None, None])
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "7", "None"]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(99, 98), (5, 5), (None, 1)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert got == {**dict.fromkeys(range(41), 0), 98: 98, 99: 98}


def test_token_counts_and_store_match_the_tokenizer(spark, word_tokenizer):
    texts = made_up_texts()
    docs, tokenizer = documents(spark, texts), Tokenizer.from_str(word_tokenizer.decode())
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    counts = {r.doc_id: r for r in count_tokens(docs, word_tokenizer).collect()}
    assert [counts[i].n_tokens for i in range(len(texts))] == [len(w) for w in want]
    assert [counts[i].n_bytes for i in range(len(texts))] == [len((t or "").encode()) for t in texts]
    start = 0
    for row, ids in zip(read_documents(with_shard_start(write_token_store(docs, word_tokenizer))).orderBy("doc_id").collect(), want):
        assert (row.start, row.n_tokens) == (start, len(ids) + 1)
        assert row.ids_crc32 == zlib.crc32(np.array([*ids, 1], "<u4").tobytes())
        start += row.n_tokens


def test_encoder_remembers_words_without_their_punctuation(word_tokenizer, monkeypatch):
    encoder, tokenizer = WordEncoder(word_tokenizer, single_token_words(word_tokenizer)), Tokenizer.from_str(word_tokenizer.decode())

    def check(text):
        assert encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids

    check("Qwertzu élanvital zxcvbnm")
    known = len(encoder.words)
    check("qwertzu*** élanvital*** zxcvbnm***")
    assert len(encoder.words) == known + 1  # only the stars are new
    monkeypatch.setattr(word_encoding, "REMEMBERED_BYTES", 1 << 21)
    check(" ".join(f"{n:x}" for n in range(200_000)))
    assert encoder.words.nbytes + encoder.ids.nbytes <= 1 << 21
    check("qwertzu zxcvbnm, ff ff")


@pytest.mark.parametrize("length", [0, 1, 511, 3000, 200_001])
def test_wavelet_matrix_answers(length):
    ids = np.random.default_rng(length).integers(0, 50, length).astype(np.uint16)
    matrix = WaveletMatrix.build(ids, 6)
    matrix = WaveletMatrix(length, [p.tobytes() for p in matrix.planes], [r.tobytes() for r in matrix.ranks], matrix.zeros)
    assert (matrix.decode() == ids).all()
    for i in range(0, length, max(97, length // 30)):
        value = int(ids[i])
        assert matrix.access(i) == value
        assert matrix.rank(value, i) == (ids[:i] == value).sum()
        assert matrix.select(value, matrix.rank(value, i)) == i


def test_pieces_match_the_library_and_decode(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    library, texts = sentencepiece.SentencePieceProcessor(model_proto=model), made_up_texts()
    rows = encode_pieces(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [r.piece_ids for r in rows] == [library.encode(t or "") for t in texts]
    assert all(r.decodes for r in rows)


def test_contamination_marks_whole_windows(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    items = spark.createDataFrame([("b", passage), ("a", passage), ("short", "tiny item"), ("none", None), ("blank", "")], "item_id string, text string")
    texts = [f"x {passage.upper().replace(' ', ', ')} y", " ".join(f"w{i}" for i in range(12)), "a tiny: item " + "z " * 100, None, ""]
    docs = documents(spark, texts)
    marks = [r.contamination for r in mark_contamination(docs, items).orderBy("doc_id").collect()]
    assert [(m["n_words"], m["n_hit"], m["items"], m["contaminated"]) for m in marks] == [
        (22, 20, ["a", "b"], True), (12, 0, [], False), (103, 2, ["short"], False), (0, 0, [], False), (0, 0, [], False)]
    assert decontaminate(docs, items).columns == docs.columns
    assert decontaminate(docs, items, "spans").orderBy("doc_id").first().text == "x  y"


def test_toxicity_ranks_held_out_documents(spark):
    rng = random.Random(3)
    # The insults are made up for the test.
    texts = [" ".join(rng.choices("sun moon star tree lake hill".split(), k=40) + rng.choices(["snarkle", "grumbo"], k=4) * (i % 4 == 0))
             for i in range(400)] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(1, None), (None, 1)], "doc_id long, toxic int")
    score = {r.doc_id: r.toxicity for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert min(score[i] for i in range(300, 400, 4)) > 0.5 > 0.3 > max(score[i] for i in range(301, 400, 4))
    assert 0 <= score[400] == score[401] <= 1


def test_toxicity_learns_from_few_examples(spark):
    rng = random.Random(6)
    # The insults are made up for the test. Few examples hold those of the second kind.
    insults = {0: ["snarkle", "grumbo"], 1: ["vexlig", "plortan"]}
    kinds = [0 if i % 8 == 0 else 1 if i in (1, 101, 201, 301, 401) or i > 500 and i % 8 == 1 else None for i in range(600)]
    texts = [" ".join(rng.choices("sun moon star tree lake hill".split(), k=40) + (insults[k] * 2 if k is not None else [])) for k in kinds]
    docs = documents(spark, texts)
    for first in (0, 440):  # many labels, and few
        labels = spark.createDataFrame([(i, int(kinds[i] is not None)) for i in range(first, 500)], "doc_id long, toxic int")
        score = {r.doc_id: r.toxicity for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
        found = {i for i in range(501, 600) if score[i] >= THRESHOLD}
        assert found == {i for i in range(501, 600) if kinds[i] == 0 or kinds[i] == 1 and not first}


def test_personal_data_comes_back_in_another_form(spark):
    # Numbers and addresses are made up for the test.
    texts = ["Call +1 (988) 555-2485 now. Later: 988 555 2485 again.", "Mail a.b@c.example, 10.0.0.1 or 300.1.1.1; card 4111 1111 1111 1111.",
             "+1 (912) 555-7781 is the number", "no data", None, ""]
    rng = random.Random(4)
    numbers = [f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}" for _ in range(80)]
    model = train(documents(spark, [f"Call {n} or write. Again {n}, in {k} days or {k + 3}." for k, n in enumerate(numbers)]))
    rows = find_personal_data(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [[(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.found] for r in rows] == [
        [("phone", "+1 (988) 555-2485")], [("email", "a.b@c.example"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111")],
        [("phone", "+1 (912) 555-7781")], [], [], []]
    assert [(s.kind, texts[0][s.start:s.end]) for s in rows[0].added] == [("phone", "988 555 2485")]
    assert all(s.kind in KINDS for r in rows for s in r.added)


def test_shards_are_even_and_keep_the_mixture(spark):
    docs = documents(spark, ["same"] * 500 + made_up_texts(203))
    rows = assign_shards(docs, 7).toPandas()
    sizes = rows.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1 and len(sizes) == 7
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in rows.groupby("shard"))
    shares = rows.fillna("none").groupby(["source", "shard"]).size().unstack()
    assert (shares.max(axis=1) - shares.min(axis=1)).max() <= 4


def test_boilerplate_is_relative_to_the_site(spark):
    texts = [f"menu\nstory {i}\n\nfoot" if i % 3 else f"story {i}\nfoot" for i in range(30)] + [None, "", "menu"]
    docs = documents(spark, texts).withColumn("source", F.when(F.col("doc_id") % 3 == 0, "a").otherwise("b"))
    got = {r.doc_id: r.text for r in drop_boilerplate(docs, max_share=0.5).collect()}
    assert (got[3], got[4], got[30], got[31]) == ("story 3", "story 4\n", None, "") and len(got) == len(texts)


def test_passages_repeated_over_many_sites_stay_once(spark):
    passages = [" ".join(f"w{i}" for i in range(50)), "語" * 100]
    short = " ".join(f"w{i}" for i in range(49))
    texts = [f"story {i}\n" + (f" {passages[i // 100 % 2]}\n{short}" if i % 100 < 6 else f"end {i}") for i in range(1000)]
    docs = documents(spark, texts).withColumn("source", (F.col("doc_id") % 2).cast("string"))
    rows = drop_boilerplate(docs, max_share=0.1).collect()
    assert all(sum(p in r.text for r in rows) == 1 for p in passages)
    assert sum(short in r.text for r in rows) == 60 and sum(r.dropped_lines for r in rows) == 58
    copies = drop_boilerplate(documents(spark, [f"{passages[0]}\n{passages[1]}"] * 8), max_share=1).collect()
    assert sorted(r.dropped_lines for r in copies) == [0] + [2] * 7


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    vectors = [(centres[i % 30] + rng.normal(size=16) * 0.12).tolist() for i in range(600)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(600, vectors[0], 0), (601, None, 0), (602, [0.0] * 16, 0),
                                                            (603, [float("nan")] * 16, 0), (604, vectors[0], None), (605, [None] * 16, 1)]
    got = {r.vec_id: r for r in embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    usable = np.array([*vectors, vectors[0]], np.float32).astype(float)
    unit = usable / np.linalg.norm(usable, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:601]])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    assert [got[i].n_links for i in range(601)] == (near.sum(1) - 1).tolist()
    assert [got[i].component_id for i in range(601)] == smallest_reachable(601, lambda a, b: near[a, b])
    assert all(got[i].n_links == 0 and got[i].kept for i in range(601, 606))


def test_empty_tables(spark, word_tokenizer):
    docs = documents(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id string, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    results = [simhash_groups(docs), one_per_group(docs), count_tokens(docs, word_tokenizer), decontaminate(docs, items),
               read_documents(with_shard_start(write_token_store(docs, word_tokenizer))), score_toxicity(docs, fit_toxicity(docs, labels)),
               find_personal_data(docs, train(docs)), assign_shards(docs), drop_boilerplate(docs), embedding_groups(vectors),
               encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))]
    assert [r.count() for r in results] == [0] * len(results)


@pytest.mark.parametrize("case", ["graph", "crowded", "failed audit"])
def test_embedding_links_over_several_cells(spark, monkeypatch, case):
    """Small cells at 384 dimensions: few copies of each vector, and no link lost however it is found."""
    monkeypatch.setattr(embedding_dedup, "CELL", 60)
    monkeypatch.setattr(embedding_dedup, "CROWDED", 70 if case == "crowded" else 10_000)
    if case == "failed audit":
        monkeypatch.setattr(embedding_dedup, "measured_recall", lambda *_: 0.0)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(300, 384))
    vectors = np.array([centres[i % 300] + rng.normal(size=384) * 0.11 for i in range(1200)] + [centres[0]] * 3, np.float32)
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in embedding_groups(frame).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    expected = near.sum(1) - 1
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= expected).all() and found.sum() >= (0.98 if case == "graph" else 1) * expected.sum() > 0
    distinct = frame.limit(1200).selectExpr("1L kind", "cast(embedding as array<double>) embedding", "1L copies", "vec_id node")
    assert embedding_dedup._cells(distinct).count() <= 12 * 1200


def test_many_fingerprints_of_one_template(spark):
    """A crowd of fingerprints a few bits around one: few copies of each, and the groups of a plain search."""
    rng = np.random.default_rng(6)
    base, flips = rng.integers(0, 1 << 63, dtype=np.uint64), rng.integers(0, 64, (6000, 7)).astype(np.uint64)
    crowd = np.unique(np.bitwise_xor.reduce(np.left_shift(np.uint64(1), flips), axis=1) ^ base)
    prints = [int(x) for x in crowd.view(np.int64)]
    links = fingerprint_links(spark.createDataFrame([(x,) for x in prints], "fp long"))
    component = {r.node: r.component for r in connected_components(links, "fp", "near").collect()}
    groups = {}
    for i, x in enumerate(crowd):
        for j in np.flatnonzero(np.bitwise_count(crowd ^ x) <= 4):
            groups.setdefault(i, set()).add(int(j))
    todo, seen = [], {}
    for i in range(len(crowd)):
        todo = [i] if i not in seen else []
        while todo:
            at = todo.pop()
            if at not in seen:
                seen[at] = i
                todo += groups[at] - seen.keys()
    names = {}
    for i, x in enumerate(prints):
        assert names.setdefault(seen[i], component.get(x, x)) == component.get(x, x)
    assert len(set(names.values())) == len(names)
