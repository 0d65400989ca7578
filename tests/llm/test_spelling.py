"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from scorewright.llm import spelling
from scorewright.llm.spelling import near_words, spelling_variants


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def variant(dice: random.Random, word: str, letters: str) -> str:
    at = dice.randrange(len(word) + 1)
    return word[:at] + dice.choice(["", dice.choice(letters)]) + word[at + dice.randint(0, 1):]


@pytest.mark.parametrize("seed", range(4))
def test_near_words_are_those_one_letter_apart(seed):
    dice = random.Random(seed)
    words = {"".join(dice.choice("abé") for _ in range(dice.randint(1, 9))) for _ in range(300)} | {"x" * 3000, "x" * 3001, "x" * 3003}
    words = sorted(words)
    expected = {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if i != j and abs(len(a) - len(b)) < 2 and one_apart(a, b)}
    found = list(near_words(words, [True] * len(words)))
    assert set(found) == expected and len(found) == len(expected)


def plain(texts: list[str | None]) -> dict:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) if near[w] else None for w in counts}
    form = {w: v if v and counts[v] >= 5 * counts[w] else None for w, v in best.items()}

    def root(word):
        while form[word]:
            word = form[word]
        return word

    return {w: (form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}


@pytest.mark.parametrize("seed, bin_words", [(0, 30_000), (1, 30_000), (2, 3)])
def test_equals_a_comparison_of_all_pairs(spark, monkeypatch, seed, bin_words):
    monkeypatch.setattr(spelling, "BIN_WORDS", bin_words)
    dice = random.Random(seed)
    words, n = [], 6000
    for base in ("Strasse", "garçonÉ", "letters", "ababababab"):
        for _ in range(8):
            words += [base] * n
            base, n = variant(dice, base, "abeÉé"), max(5, n // dice.choice([2, 6]))
        n = 6000
    dice.shuffle(words)
    texts = [dice.choice(" 1-\n×").join(words[i::500]) for i in range(500)] + [None, "", "short rare"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    found = {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    assert found == plain(texts)
    assert max(sum(r[1] == root for r in found.values()) for root in found) > 3


def test_empty_tables(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
