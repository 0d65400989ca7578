"""Benchmark windows in documents, against a search at every word."""

import random
import re

import pytest

from scorewright.llm.decontamination import contamination, drop_contaminated

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        theirs = words(passage)
        n = min(10, len(theirs))
        for i in range(len(theirs) - n + 1 if n else 0):
            for j in range(len(own) - n + 1):
                if own[j:j + n] == theirs[i:i + n]:
                    hit.update(range(j, j + n))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("seed", range(3))
def test_equals_a_search_at_every_word(spark, seed):
    dice = random.Random(seed)

    def text(n):
        return "".join(dice.choice(["a", "B", "é", "É", "7"]) + dice.choice([" ", ", ", "-", "_"]) for _ in range(n))

    items = [(i, text(n)) for i, n in enumerate([0, 7, 8, 9, 10, 11, 14, 30, 30])] + [(50, None)]
    docs = []
    for i in range(60):
        parts = [text(dice.randint(0, 12))]
        for _ in range(dice.randint(0, 3)):
            passage = (dice.choice(items)[1] or "").split(" ")
            at = dice.randrange(len(passage))
            parts += [" ".join(passage[at:at + dice.randint(1, 30)]), text(dice.randint(0, 5))]
        docs.append((i, " ".join(parts)))
    docs.append((99, None))
    frame, bench = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)
    found = {r.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in contamination(frame, bench).collect()}
    wanted = {i: expected(t, items) for i, t in docs}
    assert found == wanted
    assert {r.doc_id for r in drop_contaminated(frame, bench).collect()} == {i for i, w in wanted.items() if not w[1]}


def test_repeated_ids_and_empty_tables(spark):
    bench = spark.createDataFrame([(7, "Alpha beta"), (7, "gamma"), (None, "delta")], ITEMS)
    docs = spark.createDataFrame([(1, "alpha BETA x"), (1, "alpha BETA x"), (1, "x"), (None, "gamma delta")], DOCS)
    found = sorted((str(r.doc_id), r.n_hit, r.n_items) for r in contamination(docs, bench).collect())
    assert found == [("1", 0, 0), ("1", 2, 1), ("1", 2, 1), ("None", 2, 1)]
    assert contamination(docs.limit(0), bench).collect() == []
    assert {r.contaminated for r in contamination(docs, bench.limit(0)).collect()} == {False}
