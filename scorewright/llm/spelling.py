"""Spelling variants: words one letter apart, led back to the form that is far more common.

Words one letter apart share their first or their last half, so each word is dealt to bins
by its halves and looked up only there. A bin is indexed in bit slices: for every position
and letter, one bit per word that has the letter there. A word is looked up letter by
letter; a few operations on whole bit sets then follow all words of the bin at once, those
equal so far and those one letter away so far. Only the shorter of two words looks for the
longer, and the words that look in a large bin are shared out among several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.storage import broadcast_if_small, stored

#: Words are runs of these letters: Latin without and with accents.
LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH, LEAST_COUNT = 6, 5
#: A form is at least so many times as frequent as its variant.
FORM_RATIO = 5
#: Entries in a bin, on average, and letters in one index.
BIN_WORDS, INDEX_LETTERS = 30_000, 2_000_000


class BitSlices:
    """The words of ``words``, all of similar length, with a bit for each."""

    def __init__(self, words: list[str]):
        codes = np.array(words).view(np.uint32).reshape(len(words), -1)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.size = -(-len(words) // 64)
        self.none, self.all = np.zeros(self.size, np.uint64), self._bits(np.ones(len(words), bool))
        self.lengths = {int(n): self._bits(lengths == n) for n in np.unique(lengths)}
        self.having = {(at, chr(letter)): self._bits(column == letter)
                       for at, column in enumerate(codes.T) for letter in np.unique(column) if letter}

    def _bits(self, marks: np.ndarray) -> np.ndarray:
        packed = np.zeros(self.size * 8, np.uint8)
        bits = np.packbits(marks, bitorder="little")
        packed[:len(bits)] = bits
        return packed.view(np.uint64)

    def one_apart(self, word: str) -> np.ndarray:
        """Places of the words that are ``word`` with one letter replaced or one more."""
        having, none = self.having.get, self.none
        # Equal so far; one letter replaced so far; one more so far.
        equal, replaced, more = self.all, none, self.all
        for at, letter in enumerate(word):
            here = having((at, letter), none)
            replaced = (replaced & here) | (equal & ~here)
            equal = equal & here
            more = (more & having((at + 1, letter), none)) | equal
        found = (replaced & self.lengths.get(len(word), none)) | (more & self.lengths.get(len(word) + 1, none))
        return np.flatnonzero(np.unpackbits(found.view(np.uint8), bitorder="little")) if found.any() else found[:0]


def near_words(words: list[str], looking: list[bool]) -> Iterator[tuple[int, int]]:
    """Pairs of places in ``words`` whose words are one letter apart.

    Each word that is ``looking`` finds those of its length, and longer ones, which also find
    it. The index is built for words of similar length at a time, which bounds its memory.
    """
    order = sorted(range(len(words)), key=lambda i: len(words[i]))
    low = 0
    while low < len(order):
        high = low + 1
        while high < len(order) and (high + 1 - low) * len(words[order[high]]) <= INDEX_LETTERS:
            high += 1
        block = order[low:high]
        index, least, longest = BitSlices([words[i] for i in block]), len(words[block[0]]), len(words[block[-1]])
        for i, word in enumerate(words):
            if looking[i] and least - 1 <= len(word) <= longest:
                for j in index.one_apart(word).tolist():
                    yield i, block[j]
                    if len(words[block[j]]) > len(word):
                        yield block[j], i
        low = high


def word_counts(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n`` of the words in ``docs(text)``, A-Z as a-z, that are long and frequent enough."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    written = docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return (written.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_count))


def _halves() -> Column:
    """The hashed halves that a word can share with one a letter away, and whether it looks there.

    A half is that of the shorter of the two words, which looks for the other.
    """
    def pair(shorter: Column, looks: bool) -> list[Column]:
        first = F.floor(shorter / 2).cast("int")
        last = shorter - first
        return [F.struct(half.alias("half"), F.lit(looks).alias("looks")) for half in (
            F.xxhash64(F.lit("first"), shorter, F.substr("word", F.lit(1), first)),
            F.xxhash64(F.lit("last"), shorter, F.substr("word", F.length("word") - last + 1, last)))]

    return F.array(*pair(F.length("word"), True), *pair(F.length("word") - 1, False))


def near_pairs(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: for each of the distinct ``words(word, n)`` those one letter apart."""
    bins = max(1, -(-4 * words.count() // BIN_WORDS))
    dealt = stored(words.select("word", "n", F.inline(_halves())).groupBy("word", "n", F.pmod("half", F.lit(bins)).alias("bin"))
                   .agg(F.max("looks").alias("looks")), "bins")
    # All parts of a large bin index all of its words, and each looks up its share of them.
    parts = stored(dealt.groupBy("bin").agg(F.ceil(F.count("*") / (2 * BIN_WORDS)).cast("int").alias("parts")), "parts")
    own = F.pmod(F.xxhash64("word"), F.col("parts"))
    shared = (dealt.join(broadcast_if_small(parts), "bin").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("bin", "part", "word", "n", (F.col("looks") & (F.col("part") == own)).alias("looks")))

    def search(group: pa.Table) -> pa.Table:
        pairs = np.array(list(near_words(group["word"].to_pylist(), group["looks"].to_pylist())), np.int64).reshape(-1, 2)
        near = group.take(pa.array(pairs[:, 1]))
        return pa.table({"word": group["word"].take(pa.array(pairs[:, 0])), "near": near["word"], "near_n": near["n"]})

    return shared.groupBy("bin", "part").applyInArrow(search, "word string, near string, near_n long").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``forms(word, form)``: where following the forms ends.

    Every round doubles the steps taken, and each step leads to a much more frequent word,
    so there are few rounds.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        roots = stored(roots, "roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of ``docs(text)``.

    ``n`` is how often the word occurs and ``n_near`` how many words are one letter apart.
    ``form`` is the most frequent of those, the first in code-point order among equals, if it
    is ``FORM_RATIO`` times as frequent as the word; else null. ``root`` is where following
    the forms ends, the word itself without a form. Rare and short words are left out, and
    null texts have none. Repeated rows count each time.
    """
    words = stored(word_counts(docs), "words")
    near = near_pairs(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("best"))
    common = F.col("best.near_n") >= FORM_RATIO * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near")).alias("form"),
        F.when(common, F.col("best.near_n")).alias("form_n")), "forms")
    return found.join(_roots(found.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
