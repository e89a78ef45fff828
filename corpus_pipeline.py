"""Prepare a training corpus: reject, clean, deduplicate, decontaminate and encode documents.

Every stage takes the documents that the one before it kept, works on all of them and returns the same
columns; only the last one adds the token ids. Between stages the documents are stored, so a
lost executor never costs more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.common import read_raw, stored, tokenizer_file
from shopfloor.llm.decontamination import decontaminate
from shopfloor.llm.line_dedup import drop_boilerplate
from shopfloor.llm.sentence_pieces import encode_pieces
from shopfloor.llm.simhash import one_per_group
from shopfloor.llm.toxicity import drop_toxic


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that resemble examples labelled toxic."""
    return drop_toxic(docs, read_raw(spark, sf_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without boilerplate lines of their source and repeated passages; ``n_chars`` follows the text."""
    clean = drop_boilerplate(docs)
    dropped = clean.columns[-1]
    n_chars = F.when(F.col(dropped) > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).drop(dropped)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that consist of benchmark passages to a notable part."""
    return decontaminate(docs, read_raw(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids, and whether these decode to the text again."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_raw(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
