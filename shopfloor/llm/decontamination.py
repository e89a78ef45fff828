"""Benchmark decontamination: find test passages in training texts and remove them.

The normalised word windows of the test items form a hash set that every task gets. A document is
scanned word by word; only where a whole window's worth of consecutive words occurs
in the test vocabulary is the window itself looked up, as text, so a hit is always a real match.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.common import free_name, kept_in_process, read_raw, stored

WINDOW_WORDS = 13
# A document is contaminated if at least one word in this many is hit.
HIT_SHARE = 20
# Test items are sent to the tasks in blocks of about this many bytes, one pass over the documents each.
BLOCK_BYTES = 1 << 24

# A-Z become lower case; other ASCII characters that are neither letters nor digits become spaces.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


class WindowSet:
    """Windows of the test items by length, and the words they consist of."""

    def __init__(self, items: list[tuple[str | None, bytes]], size: int):
        self.windows: dict[int, dict[bytes, set[str]]] = {}
        self.words: set[bytes] = set()
        for item_id, text in items:
            words = text.translate(NORMAL).split()
            self.words.update(words)
            length = min(size, len(words))
            of_length = self.windows.setdefault(length, {}) if length else {}
            for i in range(len(words) - length + 1 if length else 0):
                of_length.setdefault(b" ".join(words[i:i + length]), set()).update([item_id] if item_id is not None else [])
        self.run = re.compile(b"\x01{%d,}" % min(self.windows, default=1))

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Ranges of hit words, in order and apart from each other, and the items that hit them."""
        known = bytes(map(self.words.__contains__, words))
        found, items = [], set()
        for run in self.run.finditer(known):
            for length, windows in self.windows.items():
                for i in range(run.start(), run.end() - length + 1):
                    own = windows.get(b" ".join(words[i:i + length]))
                    if own is not None:
                        found.append((i, i + length))
                        items |= own
        return merged(found), items


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching ranges joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, bytes]]]:
    """Test items in blocks of bounded size; at least one block, perhaps empty."""
    block, held, any_block = [], 0, False
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string").cast("binary")).where("text is not null")
    for item_id, text in rows.toLocalIterator():
        if held > BLOCK_BYTES:
            yield block
            block, held, any_block = [], 0, True
        block.append((item_id, bytes(text)))
        held += len(text)
    if block or not any_block:
        yield block


def mark_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                       window_words: int = WINDOW_WORDS) -> DataFrame:
    """Add a last column ``contamination``, a struct, to every row of ``docs``.

    Its fields are n_words, hits (ranges of hit words, end exclusive, as array<struct<start,end>>), n_hit, items
    (ids of the test items that occur, sorted) and contaminated. A word is hit inside any occurrence of a window of
    ``window_words`` consecutive words of an item; an item with fewer words is one window.
    Null and empty texts have no words. Items without an id are searched for but not listed. If ``docs`` has a
    column of that name, underscores are appended to the new one. Test items beyond one block are searched in further passes over the stored result.
    """
    raw, name = free_name(docs, "_text"), free_name(docs, "contamination")
    kept = docs.columns
    docs = docs.withColumn(raw, F.col(text).cast("string").cast("binary"))
    found = "struct<n_words:int,hits:array<struct<start:int,end:int>>,items:array<string>>"
    result = docs.withColumn(name, F.lit(None).cast(found))
    for number, block in enumerate(_blocks(benchmark)):
        if number:
            result = stored(result, "contamination")
        result = _scan(result, block, raw, name, window_words)
    mark = F.col(name)
    n_hit = F.aggregate(mark["hits"], F.lit(0), lambda total, r: total + r["end"] - r["start"])
    return (result.withColumn(name, mark.withField("n_hit", n_hit))
            .withColumn(name, mark.withField(
                "contaminated", (mark["n_hit"] > 0) & (mark["n_hit"].cast("long") * HIT_SHARE >= mark["n_words"])))
            .select(*kept, name))


def _scan(docs: DataFrame, items: list[tuple[str | None, bytes]], raw: str, mark: str, window_words: int) -> DataFrame:
    shared, key = docs.sparkSession.sparkContext.broadcast(items), ("windows", uuid.uuid4().hex)
    at_text, at_found = docs.columns.index(raw), docs.columns.index(mark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = kept_in_process(key, lambda: WindowSet(shared.value, window_words))
        for batch in batches:
            out = []
            for value, before in zip(batch.column(at_text), batch.column(at_found).to_pylist()):
                words = (value.as_py() or b"").translate(NORMAL).split()
                hits, ids = windows.scan(words)
                if before:
                    hits = merged(hits + [(r["start"], r["end"]) for r in before["hits"]])
                    ids |= set(before["items"])
                out.append({"n_words": len(words), "hits": [{"start": a, "end": b} for a, b in hits], "items": sorted(ids)})
            columns = list(batch.columns)
            columns[at_found] = pa.array(out, batch.schema.field(at_found).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)


def without_words(text: str, ranges: list[tuple[int, int]]) -> str:
    """``text`` without the given ranges of words, from each first word's start to the last one's end."""
    raw = text.encode()
    at = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(NORMAL))]
    out, last = [], 0
    for start, end in ranges:
        out.append(raw[last:at[start][0]])
        last = at[end - 1][1]
    return b"".join([*out, raw[last:]]).decode()


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", text: str = "text") -> DataFrame:
    """``docs`` without its contaminated rows, or, with ``remove="spans"``, with the hit words cut out of them.

    Null and empty texts are never contaminated. Repeated rows are all kept or all dropped. Without test items every row stays.
    """
    marked = mark_contamination(docs, benchmark, text)
    name = marked.columns[-1]
    mark = F.col(name)
    if remove == "documents":
        return marked.where(~mark["contaminated"]).drop(name)

    @F.udf("string", useArrow=True)
    def cut(value: str | None, hits: list | None) -> str | None:
        return value if not value or not hits else without_words(value, [(r["start"], r["end"]) for r in hits])

    clean = F.when(mark["contaminated"], cut(F.col(text), mark["hits"])).otherwise(F.col(text))
    return marked.withColumn(text, clean).drop(name)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document consists of test passages, and of which items."""
    docs = read_raw(spark, data_dir, "documents").select("doc_id", "text")
    mark = F.col("contamination")
    return (mark_contamination(docs, read_raw(spark, data_dir, "benchmark"))
            .select("doc_id", mark["n_words"].cast("long").alias("n_words"), mark["n_hit"].cast("long").alias("n_hit"),
                    F.size(mark["items"]).cast("long").alias("n_items"),
                    F.sha2(F.array_join(mark["items"], ","), 256).alias("items_sha256"),
                    mark["contaminated"].alias("contaminated")))
