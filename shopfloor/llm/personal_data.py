"""Personal data by patterns and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers that are written in full. The same number
often returns in another form that no pattern covers. The model therefore labels everything that looks like a number or an
address: neighbours in the text are linked in a chain, and each mention is linked to the next one of the same or
similar content, however far away. Messages over both kinds of links make the labels of a document agree, and
what gets a label with confidence is added to what the patterns found.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.common import read_raw

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
# Documents to learn from at most, about; they are chosen by the hash of their id.
TRAINING_DOCUMENTS = 20_000
CONFIDENCE = 0.9
# Mentions at most this many characters apart are neighbours in the chain.
CHAIN_GAP = 80
ROUNDS = 12

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match never starts inside a run of digits: from the run's first digit it would have matched too.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9])*")
ANY = re.compile(r"[0-9@]")
NOT_DIGIT = re.compile(r"[^0-9]+")


class Mention(NamedTuple):
    start: int
    end: int
    kind: int


def luhn(digits: str) -> bool:
    """Check sum of card numbers."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches without overlap, found from each @ so that long runs cost no more than their length."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        last = domain.end() if domain else at + 1
        at = text.find("@", last)


def pattern_mentions(text: str) -> list[Mention]:
    """What the patterns find, by kind and then by place. Matches that fail their check are dropped."""
    if not ANY.search(text):
        return []
    found = [Mention(a, b, 0) for a, b in _emails(text)]
    found += [Mention(*m.span(), 1) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for kind, pattern, low, high in ((2, CARD, 13, 19), (3, PHONE, 9, 15)):
        for match in pattern.finditer(text):
            digits = NOT_DIGIT.sub("", match[0])
            if low <= len(digits) <= high and (kind == 3 or luhn(digits)):
                found.append(Mention(*match.span(), kind))
    return found


def mentions(text: str, found: list[Mention]) -> list[Mention]:
    """The patterns' finds and all other numbers and words with an @, in the order of the text, without overlap."""
    taken = np.zeros(len(text) + 1, bool)
    for mention in found:
        taken[mention.start:mention.end] = True
    free = []
    for match in re.finditer(r"\S+", text) if "@" in text else ():
        if "@" in match[0] and not taken[match.start():match.end()].any():
            free.append(Mention(*match.span(), OTHER))
            taken[match.start():match.end()] = True
    free += [Mention(*m.span(), OTHER) for m in NUMBER.finditer(text) if not taken[m.start():m.end()].any()]
    return sorted(found + free)


def features(text: str, mention: Mention) -> list[int]:
    """Numbers of the features a mention has; none of them is the sign that a pattern requires."""
    own = text[mention.start:mention.end]
    digits = NOT_DIGIT.sub("", own)
    before, after = text[max(0, mention.start - 1):mention.start], text[mention.end:mention.end + 1]
    has = [min(len(digits), 20),
           21 + min(own.count("."), 4),
           26 + min(own.count(" ") + own.count("-") + own.count("("), 5)]
    tests = (any(c.isalpha() for c in own), "@" in own, before.isalpha(), after.isalpha(), before in tuple("=\"'_#/$"),
             13 <= len(digits) <= 19 and not luhn(digits), any(len(p) > 3 or int(p) > 255 for p in own.split(".") if p.isascii() and p.isdigit() and len(p) < 20))
    return has + [32 + i for i, test in enumerate(tests) if test]


N_FEATURES = 39


def likeness(text: str, mention: Mention) -> str:
    """Mentions with equal values are the same or similar: digits count from the right, letters without case."""
    own = text[mention.start:mention.end]
    digits = NOT_DIGIT.sub("", own)
    return digits[-9:] if len(digits) >= 7 and "@" not in own else own.strip(".,;:!?()<>\"'").lower()


def links(text: str, found: list[Mention]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Links between neighbours, and from each mention to the next similar one."""
    chain = [(i, i + 1) for i, (a, b) in enumerate(zip(found, found[1:])) if b.start - a.end <= CHAIN_GAP]
    skip, last = [], {}
    for i, mention in enumerate(found):
        key = likeness(text, mention)
        if key in last:
            skip.append((last[key], i))
        last[key] = i
    return chain, skip


class Model(NamedTuple):
    """Weights in logarithms: of features by label, and of pairs of labels over chain and skip links."""

    weights: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def added(self, text: str, found: list[Mention]) -> list[Mention]:
        """Mentions beyond those the patterns found that the model labels with confidence."""
        every = mentions(text, found)
        if all(m.kind != OTHER for m in every):
            return []
        own = np.full((len(every), OTHER + 1), -30.0)
        for i, mention in enumerate(every):
            if mention.kind == OTHER:
                own[i] = self.weights[[*features(text, mention), N_FEATURES]].sum(0)
            else:
                own[i, mention.kind] = 0
        own -= np.logaddexp.reduce(own, axis=1, keepdims=True)
        chain, skip = links(text, every)
        if chain or skip:
            own = self._agree(own, np.array(chain + skip), len(chain))
        best = own[:, :OTHER].argmax(1)
        sure = own[np.arange(len(own)), best] >= np.log(CONFIDENCE)
        return [Mention(m.start, m.end, int(k)) for m, k, s in zip(every, best, sure) if s and m.kind == OTHER]

    def _agree(self, own: np.ndarray, pairs: np.ndarray, n_chain: int) -> np.ndarray:
        """Log probabilities of the labels after passing messages both ways over all links."""
        table = np.concatenate([np.repeat(self.chain[None], n_chain, 0), np.repeat(self.skip[None], len(pairs) - n_chain, 0)])
        source, target = np.r_[pairs[:, 0], pairs[:, 1]], np.r_[pairs[:, 1], pairs[:, 0]]
        table = np.concatenate([table, table.transpose(0, 2, 1)])
        back = np.r_[np.arange(len(pairs)) + len(pairs), np.arange(len(pairs))]
        messages = np.zeros((len(source), own.shape[1]))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, target, messages)
            new = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + table, axis=1)
            new -= np.logaddexp.reduce(new, axis=1, keepdims=True)
            change = np.abs(new - messages).max()
            messages = (new + messages) / 2 if change > 1e-4 else new
            if change <= 1e-4:
                break
        belief = own.copy()
        np.add.at(belief, target, messages)
        return belief - np.logaddexp.reduce(belief, axis=1, keepdims=True)


def _fit_labels(rows: list[tuple[list[int], int, int]]) -> np.ndarray:
    """Multinomial logistic regression on (features, label, count)."""
    inputs = np.zeros((len(rows), N_FEATURES + 1))
    inputs[:, -1] = 1
    for i, (has, _, _) in enumerate(rows):
        inputs[i, has] = 1
    labels, counts = np.array([r[1] for r in rows]), np.array([r[2] for r in rows], float)
    target, share = np.eye(OTHER + 1)[labels], (counts / counts.sum())[:, None]
    weights = np.zeros((N_FEATURES + 1, OTHER + 1))
    speed = np.zeros_like(weights)
    for _ in range(400):
        guess = np.exp((z := inputs @ weights) - np.logaddexp.reduce(z, axis=1, keepdims=True))
        speed = 0.9 * speed - inputs.T @ (share * (guess - target)) - 1e-4 * weights
        weights += 0.3 * speed
    return weights


def _pair_weights(counts: Counter) -> np.ndarray:
    """How much more often two labels are linked than they would by chance."""
    table = np.ones((OTHER + 1, OTHER + 1)) * 0.5 + np.eye(OTHER + 1)
    for (a, b), count in counts.items():
        table[a, b] += count
    return np.log(table * table.sum() / (table.sum(1, keepdims=True) * table.sum(0, keepdims=True)))


def _agreement(counts: Counter) -> np.ndarray:
    """Weight of equal labels for similar mentions: how much more often they have them than not."""
    same = sum(n for (a, b), n in counts.items() if a == b)
    return np.eye(OTHER + 1) * np.log((same + 1) / (sum(counts.values()) - same + 1))


def train(docs: DataFrame, text: str = "text", limit: int = TRAINING_DOCUMENTS) -> Model:
    """Learn from what the patterns find in about ``limit`` documents with digits or an @."""
    some = docs.select("doc_id", F.col(text).cast("string").alias("text")).where(F.col("text").rlike("[0-9@]"))
    total = some.count()
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(min(1 << 20, (limit << 20) // max(total, 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                every = mentions(value, pattern_mentions(value))
                seen.update(("label", tuple(features(value, m)), m.kind, 0) for m in every)
                for name, pairs in zip(("chain", "skip"), links(value, every)):
                    seen.update((name, (), every[a].kind, every[b].kind) for a, b in pairs)
        yield pa.RecordBatch.from_pylist(
            [{"what": w, "has": list(h), "a": a, "b": b, "n": n} for (w, h, a, b), n in seen.items()],
            schema=pa.schema([("what", pa.string()), ("has", pa.list_(pa.int32())), ("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())]))

    counts = (some.where(part).select("text").mapInArrow(run, "what string, has array<int>, a int, b int, n long")
              .groupBy("what", "has", "a", "b").agg(F.sum("n").alias("n")).orderBy("what", "has", "a", "b").collect())
    rows = [(r["has"], r["a"], r["n"]) for r in counts if r["what"] == "label"]
    pairs = {name: Counter({(r["a"], r["b"]): r["n"] for r in counts if r["what"] == name}) for name in ("chain", "skip")}
    weights = _fit_labels(rows) if rows else np.eye(N_FEATURES + 1, OTHER + 1, OTHER - N_FEATURES) * 9
    return Model(weights, _pair_weights(pairs["chain"]), _agreement(pairs["skip"]))


def find_personal_data(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """(doc_id, found, added) for every row: arrays of (kind, start, end) by kind and place, in characters, end exclusive.

    ``found`` holds what the patterns find and ``added`` what only the model does. A null text counts as empty, and further
    columns are ignored.
    """
    rows = docs.select("doc_id", F.col(text).cast("string").alias("text"))
    spans = "array<struct<kind:string,start:int,end:int>>"
    schema = rows.select("doc_id", F.lit(None).cast(spans).alias("found"), F.lit(None).cast(spans).alias("added")).schema
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def listed(found: list[Mention]) -> list[dict]:
        return [{"kind": KINDS[m.kind], "start": m.start, "end": m.end} for m in found]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, added = [], []
            for value in batch.column(1):
                value = value.as_py() or ""
                own = pattern_mentions(value)
                found.append(listed(own))
                added.append(listed(sorted(model.added(value, own), key=lambda m: (m.kind, m.start))) if ANY.search(value) else [])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind), pa.array(added, kind)],
                                             names=["doc_id", "found", "added"])

    return rows.mapInArrow(run, schema)


def _of_kind(spans: Column, kind: str) -> Column:
    """The spans of one kind, by place."""
    return F.sort_array(F.filter(spans, lambda s: s["kind"] == kind))


def _written(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, and where it stands."""
    docs = read_raw(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, train(docs))
    every = F.concat(*[_of_kind(F.concat("found", "added"), kind) for kind in KINDS])
    return found.select(
        "doc_id", *[F.size(_of_kind(F.col("found"), kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_written(F.col("found")), 256).alias("base_sha256"), _written(every).alias("spans"))
