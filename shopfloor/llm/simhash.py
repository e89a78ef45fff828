"""SimHash near-duplicates: fingerprints and Burkhard-Keller (BK) trees per shard.

Texts whose 64-bit fingerprints differ in few bits are linked. Two fingerprints within
``max_bits`` of each other agree on some whole blocks of bits, whichever blocks the
differences fall in. Every fingerprint therefore goes to one shard for each choice of
agreeing blocks, and a shard's tree, whose children are keyed by their Hamming distance to
the parent, finds the neighbours by following only edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.common import free_name, read_raw, stored, text_key, without
from shopfloor.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
# A shard with more members than this is dealt anew by more, narrower blocks.
SHARD_MEMBERS = 1024
# Shingles whose bits are spread out in one step; bounds the memory that a very long text takes.
SHINGLES_AT_ONCE = 255 * 256


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text over its word shingles, repeats included.

    Words are runs without ASCII white space, A-Z lower-cased. A text of fewer words than a
    shingle is one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), seed=42)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    count = len(words) - shingle_words + 1
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, count, SHINGLES_AT_ONCE):
        hashes = np.fromiter((digest(s, 42) for s in islice(shingles, SHINGLES_AT_ONCE)), ">u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        for start in range(0, len(bits), 255):  # as many as a byte per bit can count
            ones += np.add.reduce(bits[start:start + 255], axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def with_fingerprint(docs: DataFrame, text: str, shingle_words: int, keep: list[str], name: str) -> DataFrame:
    """The columns ``keep`` and the fingerprint of ``text`` as a signed long (null text: zero)."""
    rows = docs.select(*keep, F.col(text).cast("string").cast("binary").alias(free_name(docs, "_text")))
    schema = rows.select(*keep, F.lit(0).cast("long").alias(name)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(len(keep))),
                                 np.uint64, batch.num_rows)
            columns = [*batch.columns[:len(keep)], pa.array(prints.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, name])

    return rows.mapInArrow(run, schema)


def _cuts(blocks: int) -> list[int]:
    """Bit positions that cut 64 bits into ``blocks`` parts of near equal width."""
    return [round(i * 64 / blocks) for i in range(blocks + 1)]


def _masks(blocks: int, max_bits: int) -> list[int]:
    """One bit mask for each choice of the blocks that two near fingerprints agree on."""
    cuts = _cuts(blocks)
    whole = [((1 << (b - a)) - 1) << a for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(whole, blocks - max_bits)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _sharded(prints: DataFrame, blocks: int, max_bits: int) -> DataFrame:
    """(mask, shard, fp): every fingerprint once for each choice of agreeing blocks."""
    masks = F.array(*[F.lit(_signed(m)).cast("long") for m in _masks(blocks, max_bits)])
    return (prints.select("fp", F.posexplode(masks).alias("mask", "_bits"))
            .select("mask", F.col("fp").bitwiseAND(F.col("_bits")).alias("shard"), "fp"))


class BKTree:
    """Fingerprints by Hamming distance; a node is [fingerprint, {distance: child}]."""

    def __init__(self, root: int):
        self.root = [root, {}]

    def insert(self, value: int) -> None:
        node = self.root
        while True:
            distance = (node[0] ^ value).bit_count()
            if distance == 0:
                return
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = [value, {}]
                return
            node = child

    def within(self, value: int, radius: int) -> list[int]:
        """All fingerprints at most ``radius`` bits away."""
        found, todo = [], [self.root]
        while todo:
            own, children = todo.pop()
            distance = (own ^ value).bit_count()
            if distance <= radius:
                found.append(own)
            if children:
                low, high = distance - radius, distance + radius
                todo += [child for d, child in children.items() if low <= d <= high]
        return found


def _shard_links(members: list[int], radius: int) -> list[tuple[int, int]]:
    """(member, smallest-index member of its group) for the linked fingerprints of one shard.

    The groups are merged while the tree grows, so a shard yields fewer links than members,
    however many pairs it has.
    """
    parent = {members[0]: members[0]}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    tree = BKTree(members[0])
    for value in members[1:]:
        if value in parent:
            continue
        parent[value] = value
        for near in tree.within(value, radius):
            a, b = root(near), root(value)
            if a != b:
                parent[b] = a
        tree.insert(value)
    return [(x, root(x)) for x in parent if parent[x] != x]


def _swept_links(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """(member, first member of its group) for the linked fingerprints of a crowded shard.

    A group grows by sweeping the members that no group has yet. In a dense crowd these soon run out, where a tree
    would visit most of its nodes for every member.
    """
    links, rest = [], np.unique(members)
    while len(rest):
        first, rest = rest[0], rest[1:]
        todo = [first]
        while todo and len(rest):
            near = np.bitwise_count(rest ^ todo.pop()) <= radius
            if near.any():
                todo += list(rest[near])
                links += [(x, first) for x in rest[near]]
                rest = rest[~near]
    return links


def _links(shards: DataFrame, radius: int) -> DataFrame:
    """Spanning links (fp, near) of every shard. Tasks hold one shard's tree at a time."""
    rows = shards.repartition("mask", "shard").sortWithinPartitions("mask", "shard")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(shard: np.ndarray) -> list[tuple[int, int]]:
            if len(shard) > SHARD_MEMBERS:
                return _swept_links(shard.view(np.uint64), radius)
            return _shard_links(shard.view(np.uint64).tolist(), radius) if len(shard) > 1 else []

        open_key, held = None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            mask, shard, fp = (c.to_numpy() for c in batch.columns)
            starts = np.flatnonzero(np.r_[True, (mask[1:] != mask[:-1]) | (shard[1:] != shard[:-1])])
            ends = np.r_[starts[1:], len(fp)]
            found: list[tuple[int, int]] = []
            if (mask[0], shard[0]) != open_key:
                found += links(np.concatenate(held)) if held else []
                held = []
            if len(starts) > 1:
                found += links(np.concatenate([*held, fp[:ends[0]]]))
                held = []
                middle = slice(1, -1)
                for a, b in zip(starts[middle], ends[middle]):
                    if b - a > 1:
                        found += links(fp[a:b])
            held.append(fp[starts[-1]:])
            open_key = (mask[-1], shard[-1])
            yield _pairs(found)
        if held:
            yield _pairs(links(np.concatenate(held)))

    return rows.mapInArrow(run, "fp long, near long")


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    table = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(table[:, 0]), pa.array(table[:, 1])], names=["fp", "near"])


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that connect all distinct fingerprints ``fp`` at most ``max_bits`` apart.

    The number of blocks follows the number of fingerprints, so that evenly spread ones make
    shards of a few members. Shards that are still large, because texts share much of their
    wording, are dealt anew once by narrower blocks, and what stays crowded is swept. A fingerprint is
    therefore copied a fixed number of times at most, whatever it resembles.
    """
    blocks, dealt_anew = max_bits + 2, False
    while prints.count() >> (64 * (blocks - max_bits) // blocks) > 16:
        blocks += 1
    links = None
    while True:
        shards = _sharded(prints, blocks, max_bits)
        sizes = shards.groupBy("mask", "shard").agg(F.count("*").alias("members")).where("members > 1")
        large = sizes.where(F.col("members") > SHARD_MEMBERS).select("mask", "shard")
        any_large = not dealt_anew and not large.isEmpty()
        found = _links(shards.join(large, ["mask", "shard"], "left_anti") if any_large else shards, max_bits)
        links = found if links is None else links.union(found)
        if not any_large:
            return links
        prints = stored(shards.join(large, ["mask", "shard"], "left_semi").select("fp").distinct(), "prints")
        blocks, dealt_anew = blocks + 2, True


def simhash_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, text_key, fingerprint, component_id, group_key) for every row of ``docs``.

    ``component_id`` is the smallest doc_id among all texts reachable over links of at most
    ``max_bits`` differing bits, the row's own included. Null and empty texts have fingerprint
    zero and link like any other. Repeated rows give repeated results. Rows without a doc_id
    belong to groups too but never name them; ``component_id`` is null where no row of the group has
    a doc_id. ``group_key`` identifies the group in every case. Further columns are ignored.
    """
    keyed = docs.select(F.col(doc_id).alias("doc_id"), text_key(text).alias("text_key"), F.col(text).alias("text"))
    rows = stored(with_fingerprint(keyed, "text", shingle_words, ["doc_id", "text_key"], "fp"), "fingerprints")
    prints = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "prints")
    component = connected_components(fingerprint_links(prints.select("fp"), max_bits), "fp", "near")
    named = (prints.join(component.withColumnRenamed("node", "fp"), "fp", "left")
             .select("fp", "first_id", F.coalesce("component", "fp").alias("group_key")))
    first = named.groupBy("group_key").agg(F.min("first_id").alias("component_id"))
    groups = stored(named.join(first, "group_key").select("fp", "group_key", "component_id"), "groups")
    return rows.join(groups, "fp").select(
        "doc_id", "text_key", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "group_key")


def one_per_group(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest doc_id.

    A row without a doc_id stays only if no row of its group has one.
    """
    groups = stored(simhash_groups(docs, text=text), "grouped")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    chosen = groups.groupBy("group_key").agg(F.min(key).alias("chosen"))
    members = groups.groupBy("group_key", "doc_id", "text_key").agg(F.count("*").alias("rows"))
    marked = stored(members.join(stored(chosen, "chosen"), "group_key")
                    .select("doc_id", "text_key", "rows", (key == F.col("chosen")).alias("stays")), "marked")
    single = without(docs, marked.where("not stays or rows > 1"), text)
    # Few rows are repeated with their id; only these are compared as whole rows.
    named, key, own = (free_name(docs, name) for name in ("_id", "_key", "_text_key"))
    repeated = marked.where("stays and rows > 1").select(F.col("doc_id").alias(named), F.col("text_key").alias(key))
    same = F.col("doc_id").eqNullSafe(F.col(named)) & (F.col(own) == F.col(key))
    again = (docs.withColumn(own, text_key(text)).join(stored(repeated, "repeated"), same, "left_semi")
             .dropDuplicates(["doc_id", own]).drop(own))
    return single.union(again)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(read_raw(spark, data_dir, "documents"))
    return groups.select("doc_id", "fingerprint", "component_id")
