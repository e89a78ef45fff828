"""Mine hard negatives: rows of another label that score just below an anchor's positives.

Anchors and candidates are integer vectors, compared tile by tile. A tile of scores is a matrix product by
Strassen's recursion, which replaces one of eight multiplications by additions; on integers these are exact. From every tile
only the best few rows of each anchor survive, and such short lists can be merged in any order: first those of the positives, whose
scores set the windows, then those of the negatives inside each window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.llm.common import read_raw, stored

POSITIVES = 5
NEGATIVES = 3
# A negative scores from 50 to 95 percent of the positive.
LOWEST, HIGHEST = 50, 95
# Components are multiplied by this and rounded down.
SCALE = 256
# Anchors that all tasks hold at once, and candidates in a tile.
ANCHORS_AT_ONCE = 8192
ANCHOR_TILE, CANDIDATE_TILE = 512, 4096
LEAF = 32
NOTHING = np.iinfo(np.int64).min


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices; odd sides are padded with zeros."""
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return leaf_product(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    i, j, k = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    m1, m2, m3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    m4, m5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    m6, m7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    out = np.empty((2 * i, 2 * k), np.int64)
    out[:i, :k], out[:i, k:] = m1 + m4 - m5 + m7, m3 + m5
    out[i:, :k], out[i:, k:] = m2 + m4, m1 - m2 + m3 + m6
    return out[:rows, :columns]


def leaf_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A small product; floating point is faster and as exact while no sum can leave its 53 bits."""
    highest = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    if highest < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def best_of_tile(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest allowed scores of each row and whose they are; ``ids`` ascend, and of equal scores the first count."""
    width = scores.shape[1]
    keys = np.where(allowed, scores * width + np.arange(width - 1, -1, -1), NOTHING)
    if width > k:
        keys = np.partition(keys, width - k, axis=1)[:, width - k:]
    return np.where(keys == NOTHING, NOTHING, keys // width), ids[width - 1 - keys % width]


def merged(lists: list[tuple[np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``k`` of several short lists of (scores, ids) per row, highest scores and then lowest ids first."""
    scores, ids = (np.concatenate(side, axis=1) for side in zip(*lists))
    order = np.lexsort((ids, ~scores), axis=1)[:, :k]  # unlike -scores, ~scores also puts NOTHING, the lowest integer, last
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _tiles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, labels, vectors as columns) of candidates in ascending order of their ids; short vectors end in zeros."""
    for whole in batches:
        for start in range(0, whole.num_rows, CANDIDATE_TILE):
            batch = whole.slice(start, CANDIDATE_TILE)
            ids, labels, lists = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2)
            order = np.argsort(ids, kind="stable")
            yield ids[order], labels[order], _matrix(np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy(), width)[order].T


def _matrix(sizes: np.ndarray, values: np.ndarray, width: int) -> np.ndarray:
    """Vectors of the given sizes, one after another in ``values``, as rows of a matrix."""
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _search(rows: DataFrame, vectors: np.ndarray, allowed: Callable, n_lists: int, k: int) -> DataFrame:
    """(anchor, list, score, vec_id): the ``k`` best rows in each of ``n_lists`` lists of every anchor.

    ``vectors`` are the anchors. ``allowed(list, anchors, scores, ids, labels)`` tells which scores of a tile may enter a list.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for ids, labels, columns in _tiles(batches, vectors.shape[1]):
            for start in range(0, len(vectors), ANCHOR_TILE):
                own = slice(start, start + ANCHOR_TILE)
                scores = strassen(vectors[own], columns)
                for n in range(n_lists):
                    found = best_of_tile(scores, allowed(n, own, scores, ids, labels), ids, k)
                    best[start, n] = merged([best[start, n], found], k) if (start, n) in best else found
        for (start, n), (scores, ids) in best.items():
            anchor, at = np.nonzero(scores != NOTHING)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor + start), pa.array(np.full(len(anchor), n)), pa.array(scores[anchor, at]), pa.array(ids[anchor, at])],
                names=["anchor", "list", "score", "vec_id"])

    found = rows.mapInArrow(run, "anchor long, list long, score long, vec_id long")
    place = F.row_number().over(Window.partitionBy("anchor", "list").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def _negatives(rows: DataFrame, anchors: list, width: int, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    """The hard negatives of a bounded list of anchors (vec_id, label, vector)."""
    vectors = _matrix(np.array([len(a["vector"]) for a in anchors]), np.array([x for a in anchors for x in a["vector"]], np.int64), width)
    own_ids, own_labels = (np.array([a[name] for a in anchors], np.int64)[:, None] for name in ("vec_id", "label"))

    def same_label(_, own, scores, ids, labels):
        return (own_labels[own] == labels) & (own_ids[own] != ids)

    found = _search(rows, vectors, same_label, 1, positives).collect()
    # Where an anchor has fewer positives, the window is empty.
    lowest = np.ones((len(anchors), positives), np.int64)
    highest = np.zeros((len(anchors), positives), np.int64)
    partners = []
    for row in found:
        at = row["anchor"], row["rank"] - 1
        lowest[at], highest[at] = -(-window[0] * row["score"] // 100), window[1] * row["score"] // 100
        partners.append((row["anchor"], row["rank"] - 1, int(own_ids[row["anchor"], 0]), row["vec_id"], row["score"]))

    def in_window(n, own, scores, ids, labels):
        return (own_labels[own] != labels) & (scores >= lowest[own, n, None]) & (scores <= highest[own, n, None])

    pairs = rows.sparkSession.createDataFrame(partners, "anchor long, list long, anchor_id long, positive_id long, positive_score long")
    return _search(rows, vectors, in_window, positives, negatives).join(F.broadcast(pairs), ["anchor", "list"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))


def mine_hard_negatives(vectors: DataFrame, anchor: Column, vector: str = "embedding", scale: int = SCALE, positives: int = POSITIVES,
                        negatives: int = NEGATIVES, window: tuple[int, int] = (LOWEST, HIGHEST)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``anchor`` holds.

    ``vectors`` has vec_id, label and ``vector``, whose components are multiplied by ``scale`` and rounded down; scores are inner products of these.
    The positives of an anchor are its best rows of the same label. The negatives of a positive are the best rows of other
    labels that score between the two percentages ``window`` of it. Equal scores go to the smaller vec_id.

    Rows without an id, label or vector, or with a null or non-finite component, take no part. Shorter vectors end in zeros. Rows that
    repeat a vec_id count as candidates each, never for that id itself, and as one anchor. Without anchors the result is empty. Components so large that scores leave
    64 bits are an error. Anchors are taken in blocks of a fixed size, each of which is compared with all rows where these are.
    """
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col(vector).isNotNull() & F.coalesce(whole, F.lit(False)))
    scaled = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    rows = stored(valid.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), scaled.alias("vector"),
                               anchor.alias("is_anchor")), "vectors")
    anchors = stored(rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"), "anchors")
    rows = rows.drop("is_anchor")
    width, largest = rows.agg(F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    if (largest or 0) ** 2 * (width or 0) >= 1 << 50:
        raise ValueError(f"components up to {largest} give scores beyond 64 bits; choose a smaller scale")
    blocks = max(1, math.ceil(anchors.count() / ANCHORS_AT_ONCE))
    found = None
    for block in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        part = stored(_negatives(rows, own, max(width or 0, 1), positives, negatives, window), "hard-negatives")
        found = part if found is None else found.union(part)
    return found
