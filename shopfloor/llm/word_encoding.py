"""Token ids of texts, word by word, for tokenizers that mark word ends.

Encoding spends most of its time on merging, yet texts repeat their words and many words merge
into one token. The vocabulary strings that the tokenizer itself encodes as a
single token are found once, ahead of a job (``single_token_words``). A word among them gets its id
directly, and each other distinct word is merged once and remembered. Words and ids are held as Arrow
columns, so looking up the words of many texts and putting their ids in place takes a few calls.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from shopfloor.llm.common import kept_in_process

# Bytes of words and ids that a process remembers.
REMEMBERED_BYTES = 1 << 25
# Words merged in one call; few enough for the tokenizer to reuse its memory instead of asking the system for more.
MERGED_AT_ONCE = 300
# Letters that normalising only lower-cases.
LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]"
PLAIN = f"^{LETTERS}+$"
# Punctuation after a letter is a token sequence of its own; set apart, a word is the same word wherever it stands.
MARKS = rf"({LETTERS})([!-/:-@\[-`{{-~]+(?:\s|$))"
# A capital with a combining mark: some make one character only as small letters, so the case at composing matters.
COMPOSED = r"[A-Z]\p{M}"


def single_token_words(tokenizer_json: bytes) -> dict[str, int]:
    """Lower-case words that encode as one token, with its id, proved by encoding every candidate."""
    tokenizer = Tokenizer.from_str(tokenizer_json.decode())
    pieces = (p.removesuffix("</w>") for p in tokenizer.get_vocab() if p.endswith("</w>"))
    candidates = sorted(p for p in pieces if re.match(PLAIN, p) and p == p.lower())
    encoded = tokenizer.encode_batch_fast(candidates, add_special_tokens=False)
    return {word: e.ids[0] for word, e in zip(candidates, encoded) if len(e.ids) == 1}


class WordEncoder:
    """Encodes texts as the tokenizer does, without special tokens added.

    The tokenizer must lower-case, drop white space, keep letters and punctuation apart and mark
    the last token of each word with ``</w>``. Words with anything but plain letters
    go through the whole tokenizer.
    """

    def __init__(self, tokenizer_json: bytes, single: dict[str, int]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer_json.decode())
        if self.tokenizer.model.end_of_word_suffix != "</w>":
            raise ValueError("the tokenizer does not mark word ends")
        self.merger = Tokenizer(self.tokenizer.model)  # shares the model, which takes long to load
        self.merger.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.is_end = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for piece, i in self.tokenizer.get_vocab().items():
            self.is_end[i] = piece.endswith("</w>")
        self.n_bits = (len(self.is_end) - 1).bit_length()
        self.kind = np.dtype(np.uint16 if self.n_bits <= 16 else np.uint32)
        special = "|".join(re.escape(str(t)) for t in self.tokenizer.get_added_tokens_decoder().values())
        self.fixed_case = f"(?i:{special})|{COMPOSED}" if special else COMPOSED
        self.single = pa.array(list(single), pa.string()), self._packed(list(single.values()), np.arange(1, len(single) + 1))
        self.words, self.ids = self.single

    def _packed(self, ids: list[int], ends: np.ndarray) -> pa.Array:
        """The ids of each word as one binary value."""
        offsets = np.r_[0, ends].astype(np.int64) * self.kind.itemsize
        return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.array(ids, self.kind))])

    def _merge(self, words: pa.Array) -> pa.Array:
        """Ids of words of plain letters, many in one call; every word ends with a marked token."""
        low, ids = pc.utf8_lower(words).to_pylist(), []
        for start in range(0, len(low), MERGED_AT_ONCE):
            text = " ".join(low[start:start + MERGED_AT_ONCE])
            ids += self.merger.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return self._packed(ids, np.flatnonzero(self.is_end[np.array(ids, int)]) + 1)

    def _learn(self, words: pa.Array) -> pa.Array:
        """Ids of new words."""
        plain = pc.match_substring_regex(words, PLAIN)
        other = pc.invert(plain)
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(words.filter(other).to_pylist(), add_special_tokens=False)]
        found = pa.concat_arrays([
            self._merge(words.filter(plain)),
            self._packed([i for ids in encoded for i in ids], np.cumsum([len(ids) for ids in encoded], dtype=np.int64))])
        order = np.r_[pc.indices_nonzero(plain), pc.indices_nonzero(other)]
        return found.take(pa.array(np.argsort(order)))

    def _split(self, texts: pa.Array) -> pa.Array:
        """Words of each text, lower-cased as far as ASCII goes; texts whose ids that could change are only split."""
        plain = pc.replace_substring_regex(pc.ascii_lower(texts), MARKS, r"\1 \2")
        return pc.ascii_split_whitespace(pc.if_else(pc.match_substring_regex(texts, self.fixed_case), texts, plain))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where those of each text end."""
        split = self._split(texts)
        if not len(split.flatten()):
            return np.array([], self.kind), np.zeros(len(texts), np.int64)
        # Encoded behind the remembered words, a word that is among them gets its place there, and new words follow.
        words = pa.chunked_array([self.words, split.flatten()]).dictionary_encode().chunk(1)
        if len(words.dictionary) > len(self.words):
            self.ids = pa.concat_arrays([self.ids, self._learn(words.dictionary[len(self.words):])])
            self.words = words.dictionary
        found = self.ids.take(words.indices)
        ends = np.frombuffer(found.buffers()[1], np.int64)[split.offsets.to_numpy()[1:]] // self.kind.itemsize
        if self._held() > REMEMBERED_BYTES:
            self._forget(words.indices.to_numpy())
        return np.frombuffer(found.buffers()[2], self.kind), ends

    def _held(self) -> int:
        return self.words.nbytes + self.ids.nbytes

    def _forget(self, used: np.ndarray) -> None:
        """Keep the words just used, as they hold the common ones, and those known from the start; only the latter if that is too much."""
        kept = np.zeros(len(self.words), bool)
        kept[:len(self.single[0])] = kept[used] = True
        self.words, self.ids = self.words.filter(pa.array(kept)), self.ids.filter(pa.array(kept))
        if self._held() > REMEMBERED_BYTES // 2:
            self.words, self.ids = self.single


def kept_encoder(tokenizer_json: bytes, single: dict[str, int]) -> WordEncoder:
    """This process's encoder for a tokenizer.

    Loading a tokenizer takes longer than encoding a small partition, so tasks share it and the words it has learnt.
    """
    return kept_in_process(("words", tokenizer_json), lambda: WordEncoder(tokenizer_json, single))
