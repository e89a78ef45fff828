"""Training shards by proportional stratified interleaving.

The rows of every source are shuffled by a seeded hash and ranked. Sorting all rows by their rank as a
fraction of their source's size interleaves the sources evenly, so that any stretch of the order has
the mixture of the whole, and cutting it into equal stretches gives the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.llm.common import read_raw, stored

SHARDS = 40
SEED = 20
# Bytes that a row takes up in a shard besides its text.
ROW_BYTES = 16


def ranked(rows: DataFrame, group: list[str], size: Column, place: Column, ties: list[str], name: str) -> DataFrame:
    """Add ``name``, the rank of each row from 0 by ``place`` and ``ties`` within its group.

    ``place`` is a number from 0 up to 1 and ``size`` the number of rows of the group. A group is cut by ``place`` into as
    many pieces as a piece has rows, about the square root of the size, so neither
    ranking inside the pieces nor adding up their sizes brings all rows of a large group into one task.
    """
    pieces = F.ceil(F.sqrt(size))
    cut = rows.withColumn("_place", place).withColumn("_piece", F.least(F.floor(F.col("_place") * pieces), pieces - 1))
    sizes = cut.groupBy(*group, "_piece").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(*group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*[F.col(g).alias(f"_{g}") for g in group], F.col("_piece").alias("_of"),
                          F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*group, "_piece").orderBy("_place", *ties)
    same = F.col("_piece") == F.col("_of")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"_{g}"))
    return (cut.withColumn("_rank", F.row_number().over(inside) - 1).join(starts, same)
            .withColumn(name, F.col("_start") + F.col("_rank")).select(*rows.columns, name))


def _unit(*columns: str) -> Column:
    """A seeded hash of the columns as a number from 0 up to 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), *columns), 11) / float(1 << 53)


def assign_shards(docs: DataFrame, shards: int = SHARDS, text: str = "text", source: str = "source") -> DataFrame:
    """(doc_id, source, size, text_crc32, shard, slot) for every row of ``docs``.

    Shards hold equally many rows, at most one apart, and the sources in the proportions of the whole. ``slot`` counts the
    rows of a shard from 0. ``size`` is the text's length in UTF-8 bytes plus a fixed 16; a null text counts as
    empty. Rows without a source form a source of their own. Repeated rows are placed
    one by one. With fewer rows than shards, some shards stay empty. Further columns are ignored.
    """
    raw = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    rows = stored(docs.select("doc_id", F.col(source).cast("string").alias("source"),
                              (F.octet_length(raw) + F.lit(ROW_BYTES)).cast("long").alias("size"), F.crc32(raw).alias("text_crc32")), "rows")
    sizes = rows.groupBy("source").agg(F.count("*").alias("_size")).withColumnRenamed("source", "_source")
    total = rows.count()
    sized = rows.join(sizes, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    ties = ["doc_id", "text_crc32", "size"]
    shuffled = ranked(sized, ["source"], F.col("_size"), _unit("doc_id", "text_crc32"), ties, "_at")
    placed = stored(shuffled.withColumn("_share", (F.col("_at") + 0.5) / F.col("_size")).withColumn("_all", F.lit(0)), "ranks")
    ordered = ranked(placed, ["_all"], F.lit(max(total, 1)), F.col("_share"), ["source", *ties], "_at_all")
    # Shard k takes the places from ceil(k * total / shards) on.
    shard = F.expr(f"(_at_all * {shards}L) div {max(total, 1)}L")
    first = F.expr(f"(_shard * {total}L + {shards - 1}L) div {shards}L")
    return (ordered.withColumn("_shard", shard)
            .select("doc_id", "source", "size", "text_crc32", F.col("_shard").cast("int").alias("shard"),
                    (F.col("_at_all") - first).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; the shards' row counts are at most one apart."""
    return (assign_shards(read_raw(spark, data_dir, "documents"))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard"), "source"))
