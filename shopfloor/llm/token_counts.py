"""Token counts of whole texts, merging only words that aren't one token anyway."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.common import in_slices, read_raw, tokenizer_file
from shopfloor.llm.word_encoding import kept_encoder, single_token_words

TOKEN_LIMIT = 2048


def count_tokens(docs: DataFrame, tokenizer_json: bytes, text: str = "text", limit: int = TOKEN_LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs``.

    Counts are those of the tokenizer without added special tokens, for whole texts of any
    length; a null text counts as empty. Repeated rows are counted each, and further columns of ``docs`` are ignored.
    """
    single = single_token_words(tokenizer_json)
    rows = docs.select("doc_id", F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    schema = rows.select("doc_id", F.lit(0).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_tokens")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_encoder(tokenizer_json, single)
        for whole in batches:
            for batch in in_slices(whole, 1):
                n_bytes = pc.binary_length(batch.column(1)).cast(pa.int64())
                n_tokens = pa.array(np.diff(encoder.encode(batch.column(1))[1], prepend=0))
                yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, n_tokens], names=["doc_id", "n_bytes", "n_tokens"])

    return rows.mapInArrow(run, schema).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document and whether it exceeds the context length."""
    return count_tokens(read_raw(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir))
