"""Near-duplicate components against a comparison of every pair of documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from scorewright.llm import ngram_join
from scorewright.llm.ngram_join import describe_sets, join_sets, keep_one_of_each, near_duplicates

SCHEMA = "doc_id long, text string"


def shingles(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size, percent):
    sets = {doc: shingles(text, size) for doc, text in rows}
    root = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {doc: new if r == old else r for doc, r in root.items()}
    return {doc: (len(sets[doc]), root[doc]) for doc in sets}


@pytest.mark.parametrize("group_sets", [4_000, 5])
def test_equals_a_comparison_of_all_pairs(spark, monkeypatch, group_sets):
    monkeypatch.setattr(ngram_join, "GROUP_SETS", group_sets)
    dice = random.Random(group_sets)
    bases = [[f"w{dice.randrange(300)}" for _ in range(dice.choice([1, 2, 4, 20, 60, 90]))] for _ in range(12)]
    rows = [(0, None), (1, "  \n"), (2, "")]
    for i in range(3, 120):
        words = list(dice.choice(bases))
        for _ in range(dice.choice([0, 0, 1, 1, 2, 4])):
            at = dice.randrange(len(words) + 1)
            words[at:at + dice.randint(0, 1)] = [f"n{dice.randrange(5)}"] * dice.randint(0, 1)
        rows.append((i, dice.choice([" ", "\t", "\r\n"]).join(words).replace("w1", "W1")))
    docs = spark.createDataFrame(rows, SCHEMA)
    for size, percent in ((3, 90), (5, 80)):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, size, percent).collect()}
        assert found == expected(rows, size, percent)


@pytest.mark.parametrize("group_sets", [100, 10])
def test_long_chains_are_not_compared_as_a_whole(spark, monkeypatch, group_sets):
    monkeypatch.setattr(ngram_join, "GROUP_SETS", group_sets)
    # Each set shares a part with the next one only.
    ties = spark.range(60).selectExpr("explode(array(id, id + 1)) AS key", "id AS least")
    places = {}
    for key, *place in ngram_join.comparisons(ties).collect():
        places.setdefault(key, set()).add(tuple(place))
    assert all(places[i] & places[i + 1] for i in range(60))
    assert max(map(len, places.values())) <= 2


def test_one_of_each_group_stays_with_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(100))
    kept = [(1, text, "a"), (3, None, "c"), (4, "", "d"), (5, "", "e"), (None, "own", "f"), (1, "another text", "g")]
    copies = [(1, text, "a"), (2, text + " x", "b"), (None, text, "h"), (4, "", "d"), (3, None, "c"), (None, "own", "f")]
    docs = spark.createDataFrame(kept + copies, "doc_id long, text string, root string")
    assert sorted(map(str, map(tuple, keep_one_of_each(docs).collect()))) == sorted(map(str, kept))
    assert keep_one_of_each(docs.limit(0)).collect() == []


@pytest.mark.parametrize("seed", range(60))
def test_links_connect_exactly_the_similar_sets(seed):
    dice = random.Random(seed)
    bases, sets = [set(dice.sample(range(1, 60), dice.randint(1, 25))) for _ in range(6)], []
    while len(sets) < 40:
        own = dice.choice(bases) ^ {dice.randrange(1, 60) for _ in range(dice.randint(0, 3))}
        sets += [own] if own else []
    similar = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if i != j and 100 * len(a & b) >= 80 * len(a | b)}
    links = join_sets([np.sort(np.array(list(s), np.uint64) * np.uint64(0x9E3779B97F4A7C15)) for s in sets], 80)

    def groups(pairs):
        least, before = list(range(len(sets))), None
        while least != before:
            before = list(least)
            for i, j in pairs:
                least[i] = least[j] = min(least[i], least[j])
        return least

    assert set(links) <= similar and groups(links) == groups(similar)


def test_parts_of_many_texts_are_given_out_in_blocks():
    dice = random.Random(4)
    texts = [" ".join(str(dice.randrange(10**6)) for _ in range(600)) for _ in range(1000)] + [None, ""]
    rows = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text_key", "text"])
    found = list(describe_sets([rows], 5, 80))
    assert max(block.nbytes for block in found) < 1_500_000 < sum(block.nbytes for block in found)
    whole = pa.Table.from_batches(found)
    assert whole["doc_id"].to_pylist() == list(range(len(texts)))
    assert whole["n_shingles"].to_pylist() == [596] * 1000 + [0, 0]
    alone, = describe_sets([rows.slice(700, 1)], 5, 80)
    assert alone.to_pylist() == whole.slice(700, 1).to_pylist()
