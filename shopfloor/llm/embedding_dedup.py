"""Near-duplicate embeddings: links between vectors of one label by a range search in a neighbour graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.common import read_raw, stored
from shopfloor.llm.components import connected_components
from shopfloor.llm.vector_graph import QUERIES, RangeGraph, join_groups

COSINE = 0.98
# Different vectors in one cell about, and the cells at most; beyond that cells grow instead.
CELL = 4096
MAX_CELLS = 16_384
# A vector also belongs to the cells whose centre is little less similar than that of its own. Two vectors in range of each other differ by 0.2
# at most, in a direction that hardly ever points along that between two centres. The likely difference falls with the root of the dimensions.
SLACK = 0.7
# A cell with more members than this is compared in blocks instead of by a graph.
CROWDED = 4 * CELL
DEGREES = (16, 32, 64)
MIN_RECALL = 0.98
AUDITED = 1000


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of an array column as unit vectors in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # very large and very small components stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cells(distinct: DataFrame) -> DataFrame:
    """(cell, home, node, copies, embedding): every vector in its own cell and those it lies close to.

    The label and the length of the vector come first. Where that gives more vectors than a cell takes, some of
    them, chosen by hash, become centres.
    """
    total = distinct.count()
    cell = max(CELL, -(-total // MAX_CELLS))
    chosen = F.xxhash64("node").bitwiseAND(F.lit((1 << 40) - 1)) < (1 << 40) // cell
    centres: dict[int, list] = {}
    for kind, embedding in distinct.where(chosen).select("kind", "embedding").orderBy("node").toLocalIterator():
        centres.setdefault(kind, []).append(embedding)
    matrices = {kind: _matrix(pa.array(rows, pa.list_(pa.float64()))).astype(np.float32)
                for kind, rows in centres.items() if len(rows) > 1}
    schema = distinct.select(F.lit(0).alias("cell"), F.lit(True).alias("home"), "kind", "node", "copies", "embedding").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = batch.column("kind").to_numpy()
            rows, cells, homes = [], [], []
            for kind in np.unique(kinds):
                own, width = np.flatnonzero(kinds == kind), 1
                if kind not in matrices:
                    near, best = np.ones((len(own), 1), np.float32), np.zeros(len(own), int)
                else:
                    near = _matrix(batch.column("embedding").take(pa.array(own))).astype(np.float32) @ matrices[kind].T
                    best, width = near.argmax(1), matrices[kind].shape[1]
                row, at = np.nonzero(near >= near.max(1, keepdims=True) - SLACK / np.sqrt(max(1, width)))
                rows.append(own[row])
                cells.append(at)
                homes.append(at == best[row])
            if rows:
                taken = batch.take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(cells), pa.int32()), pa.array(np.concatenate(homes)),
                     *(taken.column(c) for c in ("kind", "node", "copies", "embedding"))],
                    names=["cell", "home", "kind", "node", "copies", "embedding"])

    return distinct.mapInArrow(run, schema)


def _search(cells: DataFrame, cosine: float, degree: int) -> DataFrame:
    """(node, root, n_links) of every vector in every cell; ``n_links`` only in its own cell."""

    def run(cell: pa.Table) -> pa.Table:
        exact = _matrix(cell.column("embedding"))
        graph = RangeGraph(exact.astype(np.float32), degree)
        copies, home = cell.column("copies").to_numpy(), cell.column("home").to_numpy()
        node, parent = cell.column("node").to_numpy(), np.arange(len(exact))
        links = np.zeros(len(exact), np.int64)
        for start in range(0, len(exact), QUERIES):
            queries = np.arange(start, min(start + QUERIES, len(exact)))
            query, found = graph.within(queries, np.float32(cosine - 1e-5))
            sure = np.concatenate([np.einsum("id,id->i", exact[queries[query[i:i + 50_000]]], exact[found[i:i + 50_000]])
                                   for i in range(0, len(query), 50_000)]) >= cosine
            query, found = queries[query[sure]], found[sure]
            links += np.bincount(query, copies[found], len(exact)).astype(np.int64)
            join_groups(parent, query, found)
        return pa.table({"node": node, "root": node[parent], "n_links": pa.array(links - 1, mask=~home)})

    return cells.groupBy("kind", "cell").applyInArrow(run, "node long, root long, n_links long")


def _compare(cells: DataFrame, cosine: float) -> DataFrame:
    """What ``_search`` finds, by comparing all members of every cell; ``n_links`` comes in parts to be added up.

    The members are dealt into blocks, and every two blocks of a cell meet in a task of their own, so no task holds more than two blocks.
    """
    sizes = stored(cells.groupBy(F.col("kind").alias("_kind"), F.col("cell").alias("_cell"))
                   .agg(F.ceil(F.count("*") / CELL).cast("int").alias("blocks")), "cell-sizes")
    dealt = cells.join(sizes, (F.col("kind") == F.col("_kind")) & (F.col("cell") == F.col("_cell"))) \
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    meetings = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "kind", "cell", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "home", "node", "copies", "embedding")

    def run(pair: pa.Table) -> pa.Table:
        exact, block = _matrix(pair.column("embedding")), pair.column("block").to_numpy()
        copies, home, node = (pair.column(c).to_numpy() for c in ("copies", "home", "node"))
        low, high = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        alone = pair.column("low")[0].as_py() == pair.column("high")[0].as_py()
        parent, links = np.arange(len(node)), np.zeros(len(node), np.int64)
        if alone or low[0] != high[0]:  # else the other block is empty
            for start in range(0, len(low), QUERIES):
                own = low[start:start + QUERIES]
                near = exact[own] @ exact[high].T >= cosine
                links[own] += near @ copies[high]
                if not alone:
                    links[high] += copies[own] @ near
                row, at = np.nonzero(near)
                join_groups(parent, own[row], high[at])
        return pa.table({"node": node, "root": node[parent], "n_links": pa.array(links - alone, mask=~home)})

    return meetings.groupBy("kind", "cell", "low", "high").applyInArrow(run, "node long, root long, n_links long")


def _neighbours(cells: DataFrame, cosine: float, degree: int) -> DataFrame:
    """(node, root, n_links) of every cell, by a graph or, where it is crowded, by comparing blocks."""
    crowded = stored(cells.groupBy("kind", "cell").agg(F.count("*").alias("members")).where(F.col("members") > CROWDED)
                     .select("kind", "cell"), "crowded")
    if crowded.isEmpty():
        return _search(cells, cosine, degree)
    graph = _search(cells.join(crowded, ["kind", "cell"], "left_anti"), cosine, degree)
    return _added_up(graph.union(_compare(cells.join(crowded, ["kind", "cell"], "left_semi"), cosine)))


def _added_up(found: DataFrame) -> DataFrame:
    """``found`` with all links of a node in one of its rows."""
    counted = found.where("n_links is not null").groupBy("node").agg(F.sum("n_links").alias("n_links"))
    joined = found.where("node != root").select("node", "root", F.lit(None).cast("long").alias("n_links")).distinct()
    return counted.select("node", F.col("node").alias("root"), "n_links").union(joined)


def measured_recall(distinct: DataFrame, links: DataFrame, cosine: float = COSINE, audited: int = AUDITED) -> float:
    """Links found for some vectors as a share of those that comparing them with every vector finds."""
    sample = (distinct.select("node", "kind", "embedding").join(links.where("n_links is not null"), "node")
              .orderBy(F.xxhash64("node")).limit(audited).select("node", "kind", "embedding", "n_links").collect())
    by_kind: dict[int, list] = {}
    for row in sample:
        by_kind.setdefault(row["kind"], []).append(row)
    queries = {kind: ([r["node"] for r in rows], _matrix(pa.array([r["embedding"] for r in rows], pa.list_(pa.float64()))))
               for kind, rows in by_kind.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = batch.column("kind").to_numpy()
            for kind in np.unique(kinds):
                if kind in queries:
                    own = np.flatnonzero(kinds == kind)
                    near = _matrix(batch.column("embedding").take(pa.array(own))) @ queries[kind][1].T >= cosine
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(queries[kind][0]), pa.array(batch.column("copies").to_numpy()[own] @ near)], names=["node", "links"])

    true = distinct.mapInArrow(run, "node long, links long").groupBy("node").agg(F.sum("links").alias("links")).collect()
    found = {r["node"]: r["n_links"] for r in sample}
    total = sum(r["links"] - 1 for r in true)
    return sum(min(found[r["node"]], r["links"] - 1) for r in true) / total if total else 1.0


def embedding_groups(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Vectors of equal label link where their cosine, in double precision, is at least ``cosine``. ``n_links`` counts a row's links to
    other rows, equal vectors included, ``component_id`` is the smallest vec_id reachable over
    links, and ``kept`` marks the row that has it. Null and zero vectors, those with null or non-finite
    components, and rows without a label or an id have no links. Vectors of different length are not compared. The search is
    repeated on a denser graph until an audit finds nearly all links, and if none will do, all vectors of a label are compared. Further columns are ignored.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole
              & F.exists("embedding", lambda x: x != 0))
    good = rows.where(usable).withColumn("kind", F.xxhash64("label", F.size("embedding")))
    distinct = stored(good.groupBy("kind", "embedding").agg(F.count("*").alias("copies"))
                      .withColumn("node", F.monotonically_increasing_id()), "vectors")
    cells = stored(_cells(distinct), "cells")
    for degree in DEGREES:
        found = stored(_neighbours(cells, cosine, degree), "neighbours")
        if measured_recall(distinct, found, cosine) >= MIN_RECALL:
            break
    else:  # no graph finds enough, so all vectors of a label are compared
        found = stored(_added_up(_compare(distinct.select(F.lit(0).alias("cell"), F.lit(True).alias("home"), "*"), cosine)), "neighbours")
    component = stored(connected_components(found, "node", "root"), "components")
    groups = (distinct.join(found.where("n_links is not null").select("node", "n_links"), "node").join(component, "node", "left")
              .select("kind", "embedding", "n_links", F.coalesce("component", "node").alias("component")))
    linked = stored(good.join(stored(groups, "groups"), ["kind", "embedding"]).select("vec_id", "n_links", "component"), "linked")
    first = linked.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (linked.join(stored(first, "first"), "component").select("vec_id", "n_links", "component_id").union(alone)
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, group and verdict of every embedding."""
    return embedding_groups(read_raw(spark, data_dir, "embeddings"))
