"""Boilerplate lines by site-relative frequency, and long passages that repeat anywhere.

A line that a large share of a site's pages contain is navigation, a notice or another template part, however rare it is
elsewhere. Lines are counted once per page and site, and those above a share of
the site's pages are dropped from its texts. Long lines are also counted over all sites: no template makes these
equal, so a fixed number of pages is enough. One page keeps such a passage, since whole pages may be copies of each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.common import free_name, read_raw, stored

# Share of a site's pages, and number of pages, that must contain a line for it to be boilerplate.
MAX_SHARE = 0.01
MIN_PAGES = 5
# Words that make a line a passage, or bytes for scripts that set no spaces, and the pages of all sites that must contain it.
PASSAGE_WORDS = 50
PASSAGE_BYTES = 300
PASSAGE_PAGES = 5
WHITE_SPACE = " \t\r\v\f"


def _key(line: Column) -> Column:
    """128 bits that stand for a line, white space at its ends aside; null for a blank line."""
    text = F.trim(line, F.lit(WHITE_SPACE))
    return F.when(text != "", F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b")))


def _is_passage(line: Column) -> Column:
    text = F.trim(line, F.lit(WHITE_SPACE))
    size = F.octet_length(text)
    return (size >= PASSAGE_BYTES) | ((size >= 2 * PASSAGE_WORDS - 1) & (F.size(F.split(text, r"\s+")) >= PASSAGE_WORDS))


def _passages(lines: Column) -> Column:
    """Keys of the different passages among ``lines``."""
    return F.array_distinct(F.transform(F.filter(lines, _is_passage), _key))


def repeated_lines(docs: DataFrame, site: str, text: str, page: Column, min_pages: int = MIN_PAGES) -> DataFrame:
    """(everywhere, site, key, holders, keeper): lines on several pages of a site, and passages on several pages of all.

    ``keeper`` is the smallest ``page`` that holds the line.
    """
    lines = F.split(text, "\n")
    rows = docs.select(F.col(site).alias("site"), page.alias("page"), F.array_distinct(F.transform(lines, _key)).alias("own"),
                       _passages(lines).alias("passages"))
    found = F.concat(F.transform("own", lambda key: F.struct(F.lit(False).alias("everywhere"), key.alias("key"))),
                     F.transform("passages", lambda key: F.struct(F.lit(True).alias("everywhere"), key.alias("key"))))
    return (rows.select("site", "page", F.explode(found).alias("found")).where("found.key is not null")
            .groupBy("found.everywhere", F.when(~F.col("found.everywhere"), F.col("site")).alias("site"), "found.key")
            .agg(F.count("*").alias("holders"), F.min("page").alias("keeper"))
            .where(F.col("holders") >= F.when(F.col("everywhere"), PASSAGE_PAGES).otherwise(min_pages)))


def boilerplate_lines(docs: DataFrame, repeated: DataFrame, site: str, max_share: float = MAX_SHARE) -> DataFrame:
    """(site, boilerplate): per site the keys of the lines on more than ``max_share`` of its pages.

    A site has at most 1 / max_share times as many such lines as a page has on average.
    """
    pages = docs.groupBy(F.col(site).alias("of")).agg(F.count("*").alias("pages"))
    often = (repeated.where(~F.col("everywhere")).join(pages, F.col("site").eqNullSafe(F.col("of")))
             .where(F.col("holders") > F.col("pages") * max_share))
    return often.groupBy("site").agg(F.sort_array(F.collect_list("key")).alias("boilerplate"))


def repeated_passages(docs: DataFrame, repeated: DataFrame, text: str, page: Column) -> DataFrame:
    """(page, passages): per page the keys of the repeated passages that another page keeps."""
    held = docs.select(page.alias("page"), F.explode(_passages(F.split(text, "\n"))).alias("key"))
    kept = repeated.where("everywhere").select("key", "keeper")
    return held.join(kept, "key").where("page != keeper").groupBy("page").agg(F.collect_set("key").alias("passages"))


def drop_boilerplate(docs: DataFrame, site: str = "source", text: str = "text", max_share: float = MAX_SHARE,
                     min_pages: int = MIN_PAGES, doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with boilerplate lines and repeated passages cut out of ``text`` and their number in ``dropped_lines``.

    Every row stays, if need be with an empty text. Blank lines and null texts stay as they are. Rows without a site form one.
    Repeated rows count as pages each, but keep the same passages. If ``docs`` has a column ``dropped_lines``, underscores are
    appended to the new one.
    """
    page = F.xxhash64(doc_id, text)
    # Stored first, the tables have a known size: Spark sends them to all tasks if they are small, and else shuffles.
    repeated = stored(repeated_lines(docs, site, text, page, min_pages), "repeated-lines")
    found = stored(boilerplate_lines(docs, repeated, site, max_share), "boilerplate")
    cut = stored(repeated_passages(docs, repeated, text, page), "passages")
    own, keys, of, passages, lines, dropped = (
        free_name(docs, n) for n in ("_site", "_boilerplate", "_page", "_passages", "_lines", "dropped_lines"))
    found = found.select(F.col("site").alias(own), F.col("boilerplate").alias(keys))
    cut = cut.select(F.col("page").alias(of), F.col("passages").alias(passages))
    joined = docs.join(found, F.col(site).eqNullSafe(F.col(own)), "left").join(cut, page == F.col(of), "left")
    unwanted = F.when(F.col(passages).isNull(), F.col(keys)).when(F.col(keys).isNull(), F.col(passages)).otherwise(F.concat(keys, passages))
    joined = joined.withColumn(keys, unwanted)
    every = F.split(text, "\n")
    kept = F.filter(every, lambda line: ~F.coalesce(F.array_contains(F.col(keys), _key(line)), F.lit(False)))
    joined = joined.withColumn(lines, F.when(F.col(keys).isNotNull(), kept))
    clean = F.when(F.col(lines).isNotNull(), F.array_join(lines, "\n")).otherwise(F.col(text))
    return joined.select(*[clean.alias(c) if c == text else F.col(c) for c in docs.columns],
                         F.coalesce(F.size(every) - F.size(lines), F.lit(0)).alias(dropped))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that are boilerplate of its source and passages that another one keeps."""
    docs = read_raw(spark, data_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs)
