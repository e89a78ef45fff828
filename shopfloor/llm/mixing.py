"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a budget of words. Whole copies of all its documents come first; what is left of the
budget goes to documents in the order of exponential keys (Efraimidis and Spirakis): a key is an exponential
variate divided by the document's quality weight, so better documents tend to come earlier. The sizes are summed up
in that order until the budget is spent. Keys come from a seeded hash, so every run takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.llm.common import read_raw, stored

# Weights of the sources in their code-point order, repeating; a source without a name is last.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
# Size of the mix against that of all documents, and the most a source may give against its own size.
MIX_SHARE = 1.5
MAX_EPOCHS = 2.0
SEED = 11
# Chance of a document to come early, by its quality label; documents without a label weigh 1.
QUALITY_WEIGHTS = {0: 0.5, 1: 2.0}
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = MIX_SHARE,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``source_no`` and ``target`` to a table with one row (source, source_size) per source.

    Targets are in proportion to the weights and add up to ``share`` of all sizes. None exceeds ``max_epochs`` times its
    source's size; what such a source can't give is shared among the others by weight. A source is full if the
    budget per unit of weight exceeds its limit per weight. With the sources in the order of that limit, this budget is highest
    exactly where the full ones end, so one pass finds it.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights))
    ranked = sizes.withColumn("source_no", F.row_number().over(named) - 1).withColumn("_weight", weight) \
        .withColumn("_limit", F.col("source_size") * float(max_epochs))
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * float(min(share, max_epochs)) - full) / open_weight
    return ranked.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything)) \
        .withColumn("target", F.least("_limit", F.col("_weight") * F.col("_level"))).select(*sizes.columns, "source_no", "target")


def _place(weight: Column, *columns: str) -> Column:
    """The exponential key of a row, folded into the range from 0 to 1 without changing the order."""
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(SEED), *columns), 11) + 0.5) / float(1 << 53)
    return 1 - F.exp(F.ln(unit) / weight)


def size_before(rows: DataFrame) -> DataFrame:
    """Add ``before``, the sizes of all rows of the same source that come earlier by ``place``.

    A source is cut by place into about as many pieces as a piece has rows. Adding up the pieces and then the
    rows inside each never brings all rows of a large source into one task. ``rows`` has ``n_rows``, the rows of its source.
    """
    pieces = F.ceil(F.sqrt("n_rows"))
    cut = rows.withColumn("piece", F.least(F.floor(F.col("place") * pieces), pieces - 1))
    totals = cut.groupBy("source_no", "piece").agg(F.sum("size").alias("in_piece"))
    earlier = Window.partitionBy("source_no").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("source_no", "piece", F.coalesce(F.sum("in_piece").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("source_no", "piece").orderBy("place", "doc_id", "text_key", "size") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return (cut.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(starts, ["source_no", "piece"])
            .withColumn("before", F.col("start") + F.col("inside")).drop("piece", "start", "inside"))


def mix_sources(docs: DataFrame, quality: DataFrame | None = None, text: str = "text", source: str = "source",
                weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = MIX_SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies, taken) for every row of ``docs``.

    ``copies`` is how often the mix holds the whole document, ``taken`` how many of its words it holds in all. The last document
    of a source is taken up to where the budget ends, so every source meets its target to the word, whatever the length of
    its documents. ``quality`` (doc_id, weight) makes documents of higher weight come earlier; others weigh 1.

    Null and empty texts have no words and add none. Rows without a source form a source of their own. Repeated rows are taken one by
    one. An empty table gives an empty mix. Further columns are ignored.
    """
    words = F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select("doc_id", F.col(source).cast("string").alias("source"), words.alias("size"),
                       F.xxhash64(F.col(text).cast("string")).alias("text_key"))
    if quality is None:
        weight = F.lit(1.0)
    else:
        best = quality.where("weight > 0").groupBy("doc_id").agg(F.max("weight").cast("double").alias("weight"))
        rows, weight = rows.join(best, "doc_id", "left"), F.coalesce("weight", F.lit(1.0))
    rows = stored(rows.withColumn("place", _place(weight, "doc_id", "text_key")).select("doc_id", "source", "size", "text_key", "place"), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    targets = stored(source_targets(sizes, weights, share, max_epochs).withColumn("epochs", epochs)
                     .withColumn("rest", budget - F.col("epochs") * F.col("source_size")).withColumnRenamed("source", "_source"), "targets")
    known = rows.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rest = F.col("rest") - F.col("before")
    part = F.least(F.greatest(rest, F.lit(0)), F.col("size"))
    return size_before(known).withColumn("part", part).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("epochs") + ((F.col("part") == F.col("size")) & (F.col("size") > 0)).cast("long")).alias("copies"),
        (F.col("epochs") * F.col("size") + F.col("part")).alias("taken"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the training mix takes; documents labelled as good come earlier."""
    labels = read_raw(spark, data_dir, "labels")
    weight = F.coalesce(*[F.when(F.col("quality") == label, F.lit(w)) for label, w in QUALITY_WEIGHTS.items()])
    mix = mix_sources(read_raw(spark, data_dir, "documents"), labels.select("doc_id", weight.alias("weight")))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")
