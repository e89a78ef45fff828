"""Token ids stored as one wavelet matrix per shard.

A shard holds the token ids of consecutive documents. Its wavelet matrix keeps one plane of
bits per binary digit of an id, highest digit first; between planes the positions are
reordered stably by the bit just stored. With the number of ones before each block of bits
(the rank samples) this answers which token stands at a position, how often a token occurs
before a position, and where its k-th occurrence is, without unpacking the shard. The
planes are stored in a Parquet table, one row and one compressed file per shard, so Spark
commits them like any other table and any tool that reads Parquet can open them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.llm.common import in_slices, read_raw, stored, tokenizer_file
from shopfloor.llm.word_encoding import kept_encoder, single_token_words

END_ID = 1
# Token ids in one shard at most, unless one document alone has more.
SHARD_TOKENS = 1 << 22
BLOCK_BITS = 512
# Positions reordered in one step: whole bytes of bits, and few enough ids to stay in a core's cache.
STEP = 1 << 16

STORE_SCHEMA = ("first_doc long, part int, n_docs long, n_tokens long, n_bits int, doc_ids binary, doc_nulls binary, "
                "ends binary, planes array<binary>, ranks array<binary>, zeros array<long>")


class WaveletMatrix:
    """Rank and select over a sequence of non-negative integers."""

    def __init__(self, length: int, planes: list[bytes], ranks: list[bytes], zeros: list[int]):
        self.length, self.zeros = length, zeros
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, np.uint32) for r in ranks]

    @classmethod
    def build(cls, ids: np.ndarray, n_bits: int) -> WaveletMatrix:
        planes, ranks, zeros = [], [], []
        for level in range(n_bits - 1, -1, -1):
            bits, low, high = [], [], []
            for start in range(0, max(1, len(ids)), STEP):
                part = ids[start:start + STEP]
                ones = (part & ids.dtype.type(1 << level)) != 0
                bits.append(np.packbits(ones, bitorder="little"))
                low.append(part.compress(~ones))
                high.append(part.compress(ones))
            packed = np.concatenate(bits)
            full = np.zeros(-(-len(packed) // (BLOCK_BITS // 8)) * (BLOCK_BITS // 8), np.uint8)
            full[:len(packed)] = packed
            sums = np.bitwise_count(full.view(np.uint64)).reshape(-1, BLOCK_BITS // 64).sum(1, dtype=np.uint32)
            planes.append(packed.tobytes())
            ranks.append(np.r_[np.uint32(0), np.cumsum(sums, dtype=np.uint32)].tobytes())
            zeros.append(sum(map(len, low)))
            ids = np.concatenate(low + high)
        return cls(len(ids), planes, ranks, zeros)

    def _ones_before(self, level: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        block = i // BLOCK_BITS
        part = self.planes[level][block * BLOCK_BITS // 8:-(-i // 8)]
        bits = np.unpackbits(part, bitorder="little")[:i - block * BLOCK_BITS]
        return int(self.ranks[level][block]) + int(bits.sum())

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        value = 0
        for level, zeros in enumerate(self.zeros):
            ones = self._ones_before(level, i)
            bit = int(self.planes[level][i // 8]) >> (i % 8) & 1
            i = zeros + ones if bit else i - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``end`` lie after the last plane."""
        start = 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones_before(level, start), self._ones_before(level, end)
            if value >> (len(self.zeros) - 1 - level) & 1:
                start, end = zeros + a, zeros + b
            else:
                start, end = start - a, end - b
        return start, end

    def rank(self, value: int, end: int) -> int:
        """Occurrences of ``value`` among the first ``end`` ids."""
        if value >> len(self.zeros):
            return 0
        start, stop = self._range(value, end)
        return stop - start

    def select(self, value: int, k: int) -> int:
        """Position of the ``k``-th occurrence of ``value``, counted from 0."""
        if k < 0 or k >= self.rank(value, self.length):
            raise IndexError(k)
        low, high = 0, self.length
        while high - low > 1:
            middle = (low + high) // 2
            if self.rank(value, middle) > k:
                high = middle
            else:
                low = middle
        return low

    def decode(self) -> np.ndarray:
        """All ids in order, undoing the reordering plane by plane from the last."""
        kind = np.uint16 if len(self.zeros) <= 16 else np.uint32
        ids = np.zeros(self.length, kind)
        for digit, level in enumerate(range(len(self.zeros) - 1, -1, -1)):
            low, high = 0, self.zeros[level]
            ids[high:] |= kind(1 << digit)
            before = np.empty(self.length, kind)
            for start in range(0, self.length, STEP):
                part = before[start:start + STEP]
                ones = np.unpackbits(self.planes[level][start // 8:], count=len(part), bitorder="little").view(bool)
                to_low, to_high = np.flatnonzero(~ones), np.flatnonzero(ones)
                part[to_low] = ids[low:low + len(to_low)]
                part[to_high] = ids[high:high + len(to_high)]
                low, high = low + len(to_low), high + len(to_high)
            ids = before
        return ids


def _shard_row(part: int, doc_ids: list[int | None], encoded: list[bytes], kind: np.dtype, n_bits: int) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(encoded), kind)
    ends = np.cumsum([len(e) // kind.itemsize for e in encoded], dtype=np.int64)
    matrix = WaveletMatrix.build(ids, n_bits)
    null = np.array([d is None for d in doc_ids], bool)
    known = np.array([d or 0 for d in doc_ids], np.int64)
    return pa.RecordBatch.from_pylist([{
        "first_doc": doc_ids[0], "part": part, "n_docs": len(doc_ids), "n_tokens": len(ids), "n_bits": n_bits,
        "doc_ids": known.tobytes(), "doc_nulls": null.tobytes(), "ends": ends.tobytes(),
        "planes": [p.tobytes() for p in matrix.planes], "ranks": [r.tobytes() for r in matrix.ranks],
        "zeros": matrix.zeros}], schema=pa.schema([
            ("first_doc", pa.int64()), ("part", pa.int32()), ("n_docs", pa.int64()), ("n_tokens", pa.int64()), ("n_bits", pa.int32()),
            ("doc_ids", pa.binary()), ("doc_nulls", pa.binary()), ("ends", pa.binary()),
            ("planes", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary())), ("zeros", pa.list_(pa.int64()))]))


def write_token_store(docs: DataFrame, tokenizer_json: bytes, text: str = "text") -> DataFrame:
    """Encode every text, append the end id, and store the ids in ascending order of doc_id.

    Returns the stored table, one row per shard. A null text counts as empty. Rows without a
    doc_id come first; rows that share a doc_id keep the order of their texts.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    single = single_token_words(tokenizer_json)
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_encoder(tokenizer_json, single)
        end = np.array([END_ID], encoder.kind).tobytes()
        doc_ids, encoded, held, part = [], [], 0, 0
        for batch in (part for whole in batches for part in in_slices(whole, 1)):
            ids, ends = encoder.encode(batch.column(1))
            for doc_id, first, last in zip(batch.column(0).to_pylist(), [0, *ends], ends):
                own = ids[first:last].tobytes() + end
                if doc_ids and held + len(own) > SHARD_TOKENS * len(end):
                    yield _shard_row(part, doc_ids, encoded, encoder.kind, encoder.n_bits)
                    doc_ids, encoded, held, part = [], [], 0, part + 1
                doc_ids.append(doc_id)
                encoded.append(own)
                held += len(own)
        if doc_ids:
            yield _shard_row(part, doc_ids, encoded, encoder.kind, encoder.n_bits)

    return stored(ordered.mapInArrow(run, STORE_SCHEMA), "token-store")


def read_documents(store: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document, unpacked from the stored shards.

    ``store`` is a stored table with the ``shard_start`` that ``with_shard_start`` adds. ``start``
    is the number of ids of all documents before; the checksum covers the ids as unsigned
    32-bit little-endian integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix(row["n_tokens"], row["planes"], row["ranks"], row["zeros"]).decode()
                ends = np.frombuffer(row["ends"], np.int64)
                starts = np.r_[0, ends[:-1]]
                null = np.frombuffer(row["doc_nulls"], bool)
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(row["doc_ids"], np.int64), mask=null),
                     pa.array(starts + row["shard_start"]), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return store.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def with_shard_start(store: DataFrame) -> DataFrame:
    """Add ``shard_start``, the number of ids in all shards before.

    There is one row per few million ids, so the sizes are summed and sent to all tasks
    without the planes, which stay where they are.
    """
    before = Window.orderBy(F.col("first_doc").asc_nulls_first(), "part").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = store.select(F.col("first_doc").alias("_first"), F.col("part").alias("_part"),
                          F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("shard_start"))
    same = F.col("first_doc").eqNullSafe(F.col("_first")) & (F.col("part") == F.col("_part"))
    return store.join(F.broadcast(starts), same).drop("_first", "_part")


def document_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Store the token ids of every document and read them back."""
    store = write_token_store(read_raw(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return read_documents(with_shard_start(store))
