"""Connected components of a link table, as alternating star contractions.

Each round points every neighbour of a node at the smallest node it knows, first
for larger neighbours and then for smaller ones. The links turn into stars around
the smallest node of each component after a logarithmic number of rounds, and
the table never grows beyond the number of links given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.common import stored


def _smallest(links: DataFrame) -> DataFrame:
    """Smallest neighbour of each node ``u``.

    The key is rebuilt by an expression so that the join that follows shuffles both of
    its sides itself; only then can adaptive execution split the rows of a busy node.
    """
    return (links.groupBy("u").agg(F.min("v").alias("m"))
            .select(F.col("u").bitwiseXOR(F.lit(0).cast("long")).alias("u"), "m"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (both.join(_smallest(both), "u").where("v > u")
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    joined = links.join(_smallest(links), "u")
    return (joined.select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                                            F.struct("u", F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v").where("u != v").distinct())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node that has a link to another one.

    ``left`` and ``right`` are long columns; ``component`` is the smallest node reachable.
    Links of a node to itself, repeated links and links with a null end add nothing.
    """
    u, v = F.col(left).cast("long"), F.col(right).cast("long")
    links = stored(links.where(u != v).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct(),
                   "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select(F.col("v"), F.col("v")).distinct())
        before = state
        links = stored(_small_star(_large_star(links)), "links")
