"""Removed passages against a look at every string of every text."""

import random
from collections import Counter

import pytest

from scorewright.llm.repeated_text import remove_repeats


def expected(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        hit = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                hit[i:i + length] = [True] * length
        spans = sum(h and not before for h, before in zip(hit, [False, *hit]))
        yield len(d), sum(hit), spans, bytes(b for b, h in zip(d, hit) if not h)


@pytest.mark.parametrize("length", [40, 200])
def test_equals_a_look_at_every_string(spark, length):
    dice = random.Random(length)
    make = lambda n: "".join(dice.choice("abcé \n") for _ in range(n))
    shared = [make(n) for n in (length // 2, length - 1, length, length + 1, 3 * length, 900)]
    texts = [None, "", "short", "a" * 3 * length, "ab" * length]
    for _ in range(60):
        texts.append("".join(dice.choice(shared)[dice.choice([0, 0, 3]):] if dice.random() < 0.5 else make(dice.randint(0, 300)) for _ in range(4)))
    texts += texts[-3:]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs, length).collect()}
    assert found == dict(enumerate(expected(texts, length)))
    assert remove_repeats(docs.limit(0), length).collect() == []
