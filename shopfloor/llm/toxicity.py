"""Toxicity by nearest labelled examples.

Texts are TF-IDF vectors over the terms that most of their examples share with toxic ones. Weak evidence
lowers the weight of a term but doesn't remove it, so words that few examples hold still count. The examples form an inverted index whose postings are cut into blocks with the highest weight of each term, which
bounds the cosine any example of a block can reach. Blocks are opened from the highest bound down
until no closed block can hold a nearer example, so the neighbours are exact. Near neighbours
vote with more weight, which gives a score between 0 and 1 and the examples as evidence.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.common import kept_in_process, read_raw, stored

# Labelled rows to learn from at most, and the terms kept.
MAX_EXAMPLES = 20_000
MAX_TERMS = 100_000
# Evidence that a term marks toxic examples: the log-likelihood ratio from which it has its full weight, and the toxic
# examples it must occur in, since a word of a single text may be any.
FULL_EVIDENCE = 40.0
MIN_EXAMPLES = 2
# Weight of the length of a text against that of its terms.
LENGTH_WEIGHT = 0.5
# Examples that vote, at most; half the toxic ones if these are fewer, or others would always outvote them.
NEIGHBOURS = 32
THRESHOLD = 0.3
BLOCK = 1024
# Words whose terms, and term counts whose scores a process remembers.
REMEMBERED_WORDS = 200_000
REMEMBERED_TEXTS = 10_000
# Bytes of the longest run of letters taken for one word, and the first letter of the scripts that put no spaces between words.
LONGEST_WORD = 40
NO_SPACES = "\u0e00"

# A-Z become lower case; other ASCII characters that are no letters become spaces.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def word_terms(word: bytes) -> set[bytes]:
    """A word, its beginnings, which stand for its inflections and compounds, and short pieces of text without spaces.

    All cuts lie between characters. Words too long to be words are known by their checksum.
    """
    text = word.decode(errors="ignore")
    terms = {word if len(word) <= LONGEST_WORD else hashlib.md5(word).digest(), *(text[:n].encode() + b"*" for n in (4, 6) if len(text) > n)}
    if len(word) > LONGEST_WORD or text[:1] >= NO_SPACES:
        terms.update(text[i:i + n].encode() + b"~" for n in (2, 3) for i in range(len(text) - n + 1))
    return terms


class TermReader:
    """Counts the terms of texts that are in a given vocabulary.

    All words together count as one more term, in powers of two. It sets a few telling words
    against the length of the text.
    """

    def __init__(self, terms: list[bytes]):
        self.terms = {t: i for i, t in enumerate(terms)}
        self.words: dict[bytes, tuple[int, ...]] = {}

    def _known(self, words: set[bytes]) -> dict[bytes, tuple[int, ...]]:
        """The terms of words seen before, these included."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words = {}
        for word in words.difference(self.words):
            self.words[word] = tuple(self.terms[t] for t in word_terms(word) if t in self.terms)
        return self.words

    def held(self, text: bytes) -> list[int]:
        """The different terms of a text."""
        words = set(text.translate(LETTERS).split())
        found = set().union(*filter(None, map(self._known(words).__getitem__, words)))
        return [*found, len(self.terms)] if words else []

    def counts(self, text: bytes) -> dict[int, int]:
        """The terms of a text and how often it has each."""
        words = text.translate(LETTERS).split()
        self._known(set(words))
        found: Counter[int] = Counter()
        for ids in filter(None, map(self.words.__getitem__, words)):
            found.update(ids)
        if words:
            found[len(self.terms)] = 1 << len(words).bit_length()
        return found


def packed(counts: dict[int, int]) -> bytes:
    """Term counts as bytes, which take much less memory than their numbers."""
    return np.array(sorted(counts.items()), np.int32).tobytes()


class ExampleIndex:
    """Labelled examples as an inverted index with the highest weight of each term and block.

    Examples with equal vectors are one entry that votes once for each of them.
    """

    def __init__(self, vectors: list[dict[int, int]], toxic: list[int], ids: list[int], idf: np.ndarray):
        self.idf = idf
        entries: dict[tuple, list] = {}
        for vector, label, doc_id in zip(vectors, toxic, ids):
            entry = entries.setdefault(tuple(sorted(vector.items())), [0, 0, doc_id])
            entry[0] += label
            entry[1] += 1
        nothing = entries.pop((), [0, 0, None])
        self.prior = (sum(toxic) + 1) / (len(toxic) + 2)
        self.neighbours = min(NEIGHBOURS, max(1, sum(toxic) // 2))
        self.nothing = nothing
        keys = sorted(entries)  # alike vectors come to lie in the same blocks
        self.places = {packed(dict(k)): i for i, k in enumerate(keys)}
        self.toxic, self.count = (np.array([entries[k][i] for k in keys], float) for i in (0, 1))
        self.ids = [entries[k][2] for k in keys]
        n_blocks = -(-len(keys) // BLOCK)
        rows, terms, weights = [], [], []
        for row, key in enumerate(keys):
            own, values = self.weigh(dict(key))
            rows += [row] * len(own)
            terms += own.tolist()
            weights += values.tolist()
        rows, terms, weights = np.array(rows, int), np.array(terms, int), np.array(weights)
        order = np.lexsort((rows, terms))
        self.rows, self.weights = rows[order], weights[order]
        self.highest = np.zeros((len(idf), n_blocks), np.float32)
        np.maximum.at(self.highest, (terms, rows // BLOCK), np.nextafter(weights.astype(np.float32), np.float32(2)))  # rounded up
        self.starts = np.searchsorted(terms[order] * n_blocks + self.rows // BLOCK, np.arange(len(idf) * n_blocks + 1)).astype(np.int32)
        self.n_blocks = n_blocks

    def weigh(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Terms and TF-IDF weights of unit length."""
        terms = np.fromiter(counts, int, len(counts))
        weights = (1 + np.log(np.fromiter(counts.values(), float, len(counts)))) * self.idf[terms]
        return terms, weights / np.sqrt((weights ** 2).sum())

    def nearest(self, counts: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` entries of highest cosine above 0, nearest first, and their cosines."""
        terms, weights = self.weigh(counts)
        bounds = weights @ self.highest[terms]
        best, scores = np.empty(0, int), np.empty(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or (len(best) >= k and bounds[block] < scores[-1]):
                break
            own = np.zeros(BLOCK)
            for term, weight in zip(terms, weights):
                at = term * self.n_blocks + block
                postings = slice(self.starts[at], self.starts[at + 1])
                own[self.rows[postings] - block * BLOCK] += weight * self.weights[postings]
            hit = np.flatnonzero(own)
            best, scores = np.r_[best, hit + block * BLOCK], np.r_[scores, own[hit]]
            order = np.lexsort((best, -scores))[:k]
            best, scores = best[order], scores[order]
        return best, scores

    def score(self, counts: dict[int, int], own_label: int | None = None) -> tuple[float, list[int]]:
        """Share of toxic votes, weighted by nearness, and the nearest examples.

        With ``own_label`` the vector is that of an example, which then has no vote itself.
        """
        own = int(own_label is not None)
        if not counts or not self.n_blocks:
            return (self.nothing[0] - (own_label or 0) + self.prior) / (self.nothing[1] - own + 1), []
        rows, cosines = self.nearest(counts, self.neighbours + own)
        toxic, count = self.toxic[rows], self.count[rows]
        if own:
            at = rows == self.places[packed(counts)]
            toxic, count = toxic - at * own_label, count - at
        used = np.clip(self.neighbours - (np.cumsum(count) - count), 0, count)  # equal examples fill several places
        votes = used / (1.05 - np.minimum(cosines, 1)) ** 2
        share = ((votes * toxic / np.maximum(count, 1)).sum() + self.prior) / (votes.sum() + 1)
        return float(share), [self.ids[r] for r in rows[:5]]


def _sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """(doc_id, bytes, toxic) of at most ``limit`` labelled documents, chosen by the hash of their id."""
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "bytes", "toxic")


def _term_counts(sample: DataFrame) -> DataFrame:
    """(term, toxic, seen): examples that hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        toxic: Counter[bytes] = Counter()
        for batch in batches:
            for text, label in zip(batch.column(1), batch.column(2).to_pylist()):
                terms = {t for w in set(text.as_py().translate(LETTERS).split()) for t in word_terms(w)}
                seen.update(terms)
                if label:
                    toxic.update(terms)
        terms = list(seen)
        for i in range(0, len(terms), 50_000):
            part = terms[i:i + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.binary()), pa.array([toxic[t] for t in part], pa.int64()),
                                              pa.array([seen[t] for t in part], pa.int64())], names=["term", "toxic", "seen"])

    counts = sample.mapInArrow(run, "term binary, toxic long, seen long")
    return counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen"))


def _documents_with(docs: DataFrame, terms: list[bytes]) -> tuple[int, np.ndarray]:
    """Number of texts in the column ``bytes``, and how many of them hold each term; the last one stands for any words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, total = TermReader(terms), 0
        seen = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            total += batch.num_rows
            for text in batch.column(0):
                seen[reader.held(text.as_py())] += 1
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *held.tolist()]), pa.array([total, *seen[held].tolist()])], names=["term", "seen"])

    counts = dict(map(tuple, docs.select("bytes").mapInArrow(run, "term long, seen long").groupBy("term").agg(F.sum("seen")).collect()))
    return counts.pop(-1, 0), np.array([counts.get(i, 0) for i in range(len(terms) + 1)])


def rising_shares(votes: np.ndarray, toxic: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vote shares and the toxic share of examples with about these votes, which never falls as votes rise.

    Neighbouring vote shares are pooled as long as more votes would mean less toxicity (isotonic regression). Each pool is
    drawn a little to its vote share, which keeps small ones from certainty.
    """
    pools: list[list[float]] = []
    for vote, hit, n in zip(votes, toxic, seen):
        pools.append([hit, n, vote * n])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            hit, n, total = pools.pop()
            pools[-1] = [pools[-1][0] + hit, pools[-1][1] + n, pools[-1][2] + total]
    middles = np.array([total / n for _, n, total in pools])
    shares = np.array([(hit + total / n) / (n + 1) for hit, n, total in pools])
    return middles, np.maximum.accumulate(shares)


def _calibration(examples: DataFrame, index: ExampleIndex) -> tuple[np.ndarray, np.ndarray]:
    """``rising_shares`` of the examples, each judged by the others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            votes = [index.score(dict(zip(r["terms"], r["counts"])), r["toxic"])[0] for r in rows]
            yield pa.RecordBatch.from_arrays([pa.array(np.round(votes, 3), pa.float64()), batch.column(1)], names=["vote", "toxic"])

    counts = examples.mapInArrow(run, "vote double, toxic int").groupBy("vote").agg(F.sum("toxic"), F.count("*")).orderBy("vote").collect()
    return rising_shares(*np.array(counts, float).reshape(-1, 3).T)


class ToxicityModel:
    """Scores texts by an index of examples."""

    def __init__(self, terms: list[bytes], index: ExampleIndex, calibration: tuple[np.ndarray, np.ndarray]):
        self.terms, self.index, self.calibration = terms, index, calibration
        self.reader: TermReader | None = None
        self.known: dict[bytes, tuple[float, list[int]]] = {}

    def shared(self, spark: SparkSession) -> Callable[[], ToxicityModel]:
        """What gives tasks this model; each process loads it once."""
        sent, key = spark.sparkContext.broadcast(self), ("toxicity", uuid.uuid4().hex)
        return lambda: kept_in_process(key, lambda: sent.value)

    def score(self, text: bytes) -> tuple[float, list[int]]:
        """Toxicity from 0 to 1 and the ids of the nearest examples."""
        self.reader = self.reader or TermReader(self.terms)
        counts = self.reader.counts(text)
        key = packed(counts)
        if key not in self.known:
            if len(self.known) > REMEMBERED_TEXTS:
                self.known = {}
            votes, nearest = self.index.score(counts)
            self.known[key] = float(np.interp(votes, *self.calibration)) if len(self.calibration[0]) else votes, nearest
        return self.known[key]


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", max_examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """A model learnt from at most ``max_examples`` rows of ``docs`` (doc_id, text) with a label 0 or 1 in ``labels`` (doc_id, toxic).

    If an id has several labels, toxic wins. Inverse document frequencies come from all of ``docs``.
    """
    binary = docs.select("doc_id", F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("bytes"))
    sample = stored(_sample(binary, labels, max_examples), "examples")
    n, n_toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    kept: list[bytes] = []
    evidence: list[float] = []
    if 0 < n_toxic < n:
        # A term that most of its examples share with clean ones says little about any of them.
        rows = (_term_counts(sample).where((F.col("toxic") >= MIN_EXAMPLES) & (2 * F.col("toxic") > F.col("seen")))
                .withColumn("share", F.col("toxic") / F.col("seen")))
        rest = F.col("seen") - F.col("toxic")
        gain = 2 * (F.col("toxic") * F.log(F.col("share") / (n_toxic / n))
                    + F.when(rest > 0, rest * F.log((1 - F.col("share")) / (1 - n_toxic / n))).otherwise(0))
        best = rows.select("term", gain.alias("gain")).where("gain > 0").orderBy(F.desc("gain"), "term").limit(MAX_TERMS).collect()
        kept, evidence = [bytes(r["term"]) for r in best], [r["gain"] for r in best]
    total, seen = _documents_with(binary, kept)
    weights = np.append(np.sqrt(np.minimum(1, np.array(evidence) / FULL_EVIDENCE)), LENGTH_WEIGHT)
    vectors = stored(_vectors(sample, kept), "example-vectors")
    examples = vectors.collect()
    index = ExampleIndex([dict(zip(e["terms"], e["counts"])) for e in examples], [e["toxic"] for e in examples],
                         [e["doc_id"] for e in examples], (np.log((total + 1) / (seen + 1)) + 1) * weights)
    calibration = _calibration(vectors, index)
    index.places = {}  # only calibration needs them
    return ToxicityModel(kept, index, calibration)


def _vectors(sample: DataFrame, terms: list[bytes]) -> DataFrame:
    """(doc_id, toxic, terms, counts) of the examples."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TermReader(terms)
        for batch in batches:
            found = [reader.counts(t.as_py()) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([list(f) for f in found], pa.list_(pa.int32())),
                 pa.array([list(f.values()) for f in found], pa.list_(pa.int32()))], names=["doc_id", "toxic", "terms", "counts"])

    return sample.select(F.col("doc_id").cast("long").alias("doc_id"), "toxic", "bytes") \
        .mapInArrow(run, "doc_id long, toxic int, terms array<int>, counts array<int>")


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """(doc_id, toxicity, evidence) of every row of ``docs``: a score from 0 to 1 and the ids of near examples.

    Null and empty texts get the toxic share of examples without words; without any example every score is one half.
    Repeated rows are scored each; further columns are ignored.
    """
    rows = docs.select("doc_id", F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("bytes"))
    schema = rows.select("doc_id", F.lit(0.0).alias("toxicity"), F.lit(None).cast("array<long>").alias("evidence")).schema
    shared = model.shared(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared()
        for batch in batches:
            found = [own.score(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s for s, _ in found], pa.float64()),
                                              pa.array([e for _, e in found], pa.list_(pa.int64()))], names=["doc_id", "toxicity", "evidence"])

    return rows.mapInArrow(run, schema)


def drop_toxic(docs: DataFrame, labels: DataFrame, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more, learnt from the labelled ones among them.

    Rows are judged where they are, so no text is shuffled, and all columns stay as they are whatever their names. Null and empty texts are
    kept unless most labelled examples without words are toxic; rows with equal texts are kept or dropped together.
    """
    shared = fit_toxicity(docs, labels, text).shared(docs.sparkSession)
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared()
        for batch in batches:
            texts = pc.fill_null(batch.column(at).cast(pa.string()), "").cast(pa.binary())
            yield batch.filter(pa.array([own.score(t.as_py())[0] < threshold for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows kept apart to measure accuracy: a fixed quarter by the checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, learnt from the labels that aren't held out."""
    docs = read_raw(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_raw(spark, data_dir, "labels").where(~held_out()))
    return (score_toxicity(docs, model)
            .select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                    (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"), "evidence"))
