"""Group spelling variants of words by exact signatures of their letters.

Two words that differ by one letter inserted, deleted or replaced have letter multisets at most two apart, seen as
binary vectors. PartEnum signatures find all such pairs: the letters are partitioned into four parts, two differences spoil two of them at
most, and so two words always agree in some pair of parts. One change also leaves the first or the second half of a word
as it was, which the signature includes to keep unlike words with the same letters apart. An equi-join on the signatures gives the candidates,
and the edit distance decides.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.common import stored

PARTS = 4
MIN_LENGTH = 7
MIN_COUNT = 2
# How much more frequent than a word its usual form must be.
FORM_RATIO = 10


def _letter_parts() -> Column:
    """Per part of the alphabet, the letters of the word that belong to it, in order and with repeats."""
    letters = F.array_sort(F.split("word", ""))
    return F.array(*[F.array_join(F.filter(letters, lambda c: F.pmod(F.xxhash64(c), F.lit(PARTS)) == part), "") for part in range(PARTS)])


def _signatures(words: DataFrame, shorter: Column) -> DataFrame:
    """One row per signature of each word, as (key, word, n).

    ``shorter`` is an array of lengths: signatures are made as if the shorter word of a pair had each of them.
    """
    half = F.floor(F.col("s") / 2).cast("int")
    halves = [F.struct(F.lit(0).alias("side"), F.substring("word", F.lit(1), half).alias("same")),
              F.struct(F.lit(1).alias("side"), F.right("word", F.col("s") - half).alias("same"))]
    pairs = [F.struct(F.lit(i).alias("a"), F.lit(j).alias("b")) for i, j in combinations(range(PARTS), 2)]
    rows = words.select("word", "n", _letter_parts().alias("parts"), F.explode(shorter).alias("s")) \
        .select("*", F.explode(F.array(*halves)).alias("h")).select("*", F.explode(F.array(*pairs)).alias("p"))
    key = F.xxhash64("s", "h.side", "h.same", "p.a", F.get("parts", F.col("p.a")), "p.b", F.get("parts", F.col("p.b")))
    return rows.select(key.alias("key"), "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for every two words of ``words`` (word, n) that are one edit apart, in both directions."""
    length = F.char_length("word")
    left = _signatures(words, F.array(length))
    right = _signatures(words, F.array(length, length - 1)).select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    # Of two equally long words each is on the left once, of others only the shorter one.
    once = (F.char_length("word") < F.char_length("other")) | (F.col("word") < F.col("other"))
    # Every word has dozens of signatures. Spark sees only the small table of words and would send all of them to every task.
    pairs = left.join(right.hint("merge"), (left["key"] == right["key"]) & once & (F.levenshtein("word", "other", 1) == 1)) \
        .select("word", "n", "other", "other_n").distinct()
    turned = F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    return pairs.select(F.explode(F.array(F.struct(*pairs.columns), turned)).alias("p")).select("p.*")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every word with a form, following forms to the last.

    Every step makes words much more frequent, so chains are short; each round doubles the steps taken.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stored(links.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        links = ahead.select("word", "root")
        if not ahead.where("moved").head(1):
            return links


def spelling_variants(words: DataFrame, word: str = "word", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      ratio: int = FORM_RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every different word in the column ``word`` of ``words``.

    Takes words of at least ``min_length`` characters that occur at least ``min_count`` times. ``n_near`` counts the words one edit away. ``form`` is the
    most frequent of them (the first in code-point order of several), if it occurs at least ``ratio`` times as often as the word; it is
    null otherwise. ``root`` follows the forms to the last one and is the word itself where there is none.
    Null words and further columns are ignored, repeated rows count each, and an empty table gives an empty result.
    """
    counted = words.select(F.col(word).cast("string").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    counted = stored(counted.where((F.char_length("word") >= min_length) & (F.col("n") >= min_count)), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("minus_n"), "other")).alias("best")
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.minus_n") >= F.col("n") * ratio
    formed = stored(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.other")).alias("form"),
        F.when(usual, -F.col("best.minus_n")).alias("form_n")), "near-words")
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
