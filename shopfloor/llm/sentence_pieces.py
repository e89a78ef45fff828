"""SentencePiece encoding and decoding in batches of words.

The model merges neighbouring pieces, best-ranked first, and its result has a useful
property: a sequence of pieces is the encoding of its text exactly if no two neighbours
would have merged differently. The last piece of each prefix can therefore be found from
left to right, as in the Viterbi algorithm: among the pieces that end at a position, take the one
that may follow the piece before it, and keep a pointer back to where it starts. Words of equal length
advance together as arrays, hashes of their substrings are looked up among the sorted hashes
of all pieces, and what is known about a word or a pair of pieces is remembered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.common import free_name, in_slices, kept_in_process, read_raw, tokenizer_file

SPACE = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
REMEMBERED_WORDS = 200_000
REMEMBERED_CHARS = 1 << 23
PAIR_BITS = 20
NEVER = 1 << 40


def _hash(codes: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes of each row of character codes."""
    out = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
    for i in range(codes.shape[1]):
        out[:, i + 1] = out[:, i] * BASE + codes[:, i]
    return out


def _codes(words: list[str]) -> np.ndarray:
    """Character codes of words of equal length, one row per word; none of them is zero."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.uint64) + 1


class PieceTable:
    """What encoding needs to know about a model's pieces, as arrays."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        plain = [i for i in range(size) if not (processor.is_byte(i) or processor.is_control(i)
                                                or processor.is_unknown(i) or processor.is_unused(i))]
        texts = {processor.id_to_piece(i): i for i in plain}
        if any(SPACE in t.lstrip(SPACE) or (t.startswith(SPACE * 2) and t.strip(SPACE)) for t in texts):
            raise ValueError("pieces that reach over a space are not supported")
        self.space = texts[SPACE]
        self.bytes = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.output = [processor.id_to_piece(i).replace(SPACE, " ").encode() for i in range(size)]
        for value, i in enumerate(self.bytes):
            self.output[i] = bytes([value])
        self.runs: dict[int, list[int]] = {1: [self.space]}
        self.encode_run = lambda n: processor.encode(" " * (n - 1))
        own = {t: i for t, i in texts.items() if t == SPACE or not t.startswith(SPACE * 2)}
        self._rank_merges(own, {i: processor.get_score(i) for i in own.values()}, size)

    def _rank_merges(self, texts: dict[str, int], score: dict[int, float], size: int) -> None:
        """For each piece its rank and the two pieces merged last to form it."""
        order = {i: r for r, i in enumerate(sorted(score, key=lambda i: (-score[i], i)))}
        self.rank, self.left, self.right = (np.full(size, -1, np.int64) for _ in range(3))
        merges: dict[int, int] = {}
        reachable = []
        for text, i in sorted(texts.items(), key=lambda x: len(x[0])):
            for cut in range(1, len(text)):
                a, b = texts.get(text[:cut]), texts.get(text[cut:])
                if a is not None and b is not None:
                    merges[a * size + b] = i
            parts = [texts.get(c) for c in text]
            last = (-1, -1)
            while len(parts) > 1 and None not in parts:
                options = [(order[merges[k]], at) for at, (a, b) in enumerate(zip(parts, parts[1:]))
                           if (k := a * size + b) in merges]
                if not options:
                    break
                at = min(options)[1]
                last = (parts[at], parts[at + 1])
                parts[at:at + 2] = [merges[last[0] * size + last[1]]]
            if parts == [i]:
                reachable.append((text, i))
                if len(text) > 1:
                    self.rank[i], (self.left[i], self.right[i]) = order[i], last
        self.size = size
        self.merge_keys = np.array(sorted(merges), np.int64)
        self.merge_rank = np.array([order[merges[k]] for k in self.merge_keys.tolist()], np.int64)
        self.longest = max(len(t) for t, _ in reachable)
        keys = np.array([_hash(_codes([t]))[0, -1] for t, _ in reachable], np.uint64)
        by_key = np.argsort(keys)
        self.keys, self.ids = keys[by_key], np.array([i for _, i in reachable], np.int64)[by_key]
        if len(np.unique(self.keys)) != len(self.keys):
            raise ValueError("two pieces share a hash")
        self.filter = np.zeros(1 << 20, bool)
        self.filter[(self.keys * BASE) >> np.uint64(44)] = True
        self.chars = {t for t, _ in reachable if len(t) == 1}

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Piece with each hash, or -1."""
        found = np.full(len(keys), -1, np.int64)
        maybe = np.flatnonzero(self.filter[(keys * BASE) >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.keys, keys[maybe]), len(self.keys) - 1)
        hit = self.keys[at] == keys[maybe]
        found[maybe[hit]] = self.ids[at[hit]]
        return found

    def may_follow(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether the text of each pair of pieces encodes as that pair.

        The merges on both sides of the border are undone from the last to the first. A pair that faces
        each other at some time merges over the border if that merge ranks before the next one of
        either side; of equal ranks the left one comes first.
        """
        good = np.ones(len(first), bool)
        todo = np.arange(len(first))
        a, b = first.copy(), second.copy()
        limit = np.full(len(first), NEVER, np.int64)
        while len(todo):
            key = a * self.size + b
            at = np.minimum(np.searchsorted(self.merge_keys, key), len(self.merge_keys) - 1)
            merged = (self.merge_keys[at] == key) & (2 * self.merge_rank[at] < limit)
            good[todo[merged]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            go = ~merged & ((rank_a >= 0) | (rank_b >= 0))
            undo_a = rank_a > rank_b
            limit = np.where(undo_a, 2 * rank_a, 2 * rank_b + 1)[go]
            a, b = np.where(undo_a, self.right[a], a)[go], np.where(undo_a, b, self.left[b])[go]
            todo = todo[go]
        return good


class Encoder:
    """Encodes texts with a piece table, remembering words and pairs of pieces."""

    def __init__(self, table: PieceTable):
        self.table = table
        self.words: dict[str, bytes] = {}
        self.held = 0
        self.pairs, self.follows = np.full(1 << PAIR_BITS, -1, np.int64), np.zeros(1 << PAIR_BITS, bool)

    def _may_follow(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The table's answers; each slot of the memory holds the latest pair that fell into it."""
        keys = first * self.table.size + second
        slots = ((keys.astype(np.uint64) * BASE) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        new = np.flatnonzero(self.pairs[slots] != keys)
        good = self.follows[slots]
        if len(new):
            good[new] = self.table.may_follow(first[new], second[new])
            self.pairs[slots[new]] = -1
            self.follows[slots[new]] = good[new]
            self.pairs[slots[new]] = keys[new]
            lost = new[self.pairs[slots[new]] != keys[new]]  # two new pairs of this call met in one slot
            self.pairs[slots[lost]] = -1
        return good

    def viterbi(self, words: list[str]) -> list[bytes]:
        """Piece ids of words of one length, made of characters that are pieces themselves."""
        table, length = self.table, len(words[0])
        hashes = _hash(_codes(words))
        power = np.ones(length + 1, np.uint64)
        power[1:] = np.cumprod(np.full(length, BASE))
        last = np.full((len(words), length + 1), -1, np.int64)
        back = np.zeros((len(words), length + 1), np.int32)
        for end in range(1, length + 1):
            open_rows = np.arange(len(words))
            for start in range(max(0, end - table.longest), end):
                piece = table.find(hashes[open_rows, end] - hashes[open_rows, start] * power[end - start])
                rows, piece = open_rows[piece >= 0], piece[piece >= 0]
                if start and len(rows):
                    fits = self._may_follow(last[rows, start], piece)
                    rows, piece = rows[fits], piece[fits]
                last[rows, end], back[rows, end] = piece, start
                if len(rows):
                    open_rows = open_rows[last[open_rows, end] < 0]
                if not len(open_rows):
                    break
        # Follow all pointers from the ends at once, filling each row of ids from the right.
        ids = np.empty((len(words), length), np.int32)
        rows, end, column = np.arange(len(words)), np.full(len(words), length), np.full(len(words), length)
        while len(rows):
            column[rows] -= 1
            ids[rows, column[rows]] = last[rows, end]
            end = back[rows, end]
            rows, end = rows[end > 0], end[end > 0]
        whole, starts = ids.tobytes(), (np.arange(len(words)) * length + column) * 4
        return [whole[a:b] for a, b in zip(starts.tolist(), range(4 * length, len(whole) + 1, 4 * length))]

    def _parts(self, text: str) -> list[str]:
        """Cut out the characters that are no pieces; they end up as bytes and never merge."""
        parts = [""]
        for char in text:
            if char in self.table.chars:
                parts[-1] += char
            else:
                parts += [char, ""]
        return [p for p in parts if p]

    def _learn(self, words: list[str]) -> None:
        """Encode new words, each with the space before it."""
        known = self.table.chars
        texts = [SPACE + word for word in words]
        cut = {text: self._parts(text) for text in texts if not known.issuperset(text)}
        by_length: dict[int, list[str]] = {}
        for part in {part for parts in cut.values() for part in parts}.union(t for t in texts if t not in cut):
            by_length.setdefault(len(part) if part[0] in known else 0, []).append(part)
        encoded = {part: np.array([self.table.bytes[b] for b in part.encode()], np.int32).tobytes()
                   for part in by_length.pop(0, [])}
        for same in by_length.values():
            step = max(1, (1 << 18) // len(same[0]))
            for at in range(0, len(same), step):
                encoded.update(zip(same[at:at + step], self.viterbi(same[at:at + step])))
        for text, parts in cut.items():
            encoded[text] = b"".join(map(encoded.__getitem__, parts))
        self.words.update(zip(words, map(encoded.__getitem__, texts)))
        self.held += sum(map(len, words))

    def _run(self, spaces: int) -> bytes:
        """Ids of a run of spaces that no word takes up."""
        if spaces not in self.table.runs:
            self.table.runs[spaces] = self.table.encode_run(spaces)
        return np.array(self.table.runs[spaces], np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text, as the model's own library gives them."""
        split = [t.replace(SPACE, " ").split(" ") if t else [] for t in texts]
        if len(self.words) > REMEMBERED_WORDS or self.held > REMEMBERED_CHARS:
            self.words, self.held = {}, 0
        new = set().union(*split).difference(self.words, [""])
        if new:
            self._learn(list(new))
        bare = np.array([self.table.space], np.int32).tobytes()
        out = []
        for words in split:
            if "" not in words:
                out.append(np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32))
                continue
            ids, spaces = [], 0
            for word in words:
                own = self.words[word] if word else bare
                if own.startswith(bare):  # the word leaves its space to the run
                    spaces, own = spaces + 1, own[len(bare):]
                if own:
                    ids += [self._run(spaces), own] if spaces else [own]
                    spaces = 0
            if spaces:
                ids.append(self._run(spaces))
            out.append(np.frombuffer(b"".join(ids), np.int32))
        return out

    def decode(self, ids: list[int]) -> str:
        """Text of a sequence of piece ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.table.output.__getitem__, ids))[1:].decode(errors="replace")


def kept_encoder(model: bytes, table: PieceTable) -> Encoder:
    """This process's encoder for a model; the tasks that Spark runs in one process share the words it has learnt."""
    def make() -> Encoder:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        table.encode_run = lambda n: processor.encode(" " * (n - 1))
        return Encoder(table)

    return kept_in_process(("pieces", model), make)


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """Add the piece ids of each text, and whether they decode to the text again.

    A null text encodes as empty. The model writes a space as U+2581, so that character in a text reads as
    a space after decoding. The new columns are ``ids`` (array of int) and ``decodes`` (boolean); where
    ``docs`` has columns of these names, underscores are appended.
    """
    table = PieceTable(model)
    table.encode_run = None
    ids, decodes = free_name(docs, ids), free_name(docs, "decodes")
    schema = docs.select("*", F.lit(None).cast("array<int>").alias(ids), F.lit(True).alias(decodes)).schema
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_encoder(model, table)
        for whole in batches:
            for batch in in_slices(whole, at, 1 << 22):
                texts = [t or "" for t in batch.column(at).to_pylist()]
                encoded = encoder.encode(texts)
                good = [encoder.decode(e.tolist()) == t.replace(SPACE, " ") for e, t in zip(encoded, texts)]
                ends = np.r_[0, np.cumsum([len(e) for e in encoded])].astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate(encoded))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(good)],
                                                 names=[*batch.schema.names, ids, decodes])

    return docs.mapInArrow(run, schema)


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document, their number, and whether decoding gives the text back."""
    docs = read_raw(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_pieces(docs, tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "decodes")
