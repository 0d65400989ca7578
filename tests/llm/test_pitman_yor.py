"""Base scores by hand, and predictions that beat them on held-out text."""

import itertools
import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from scorewright.llm import pitman_yor
from scorewright.llm.pitman_yor import DISCOUNT, STRENGTH, score_texts, seat
from scorewright.llm.text_arrays import word_hashes

SCHEMA = "doc_id long, text string, known string"


def test_scores(spark):
    dice, after = random.Random(5), {}
    texts = []
    for _ in range(400):
        words = ["w0"]
        for _ in range(dice.randint(0, 40)):
            words.append(dice.choice(after.setdefault(words[-1], [f"W{dice.randrange(60)}" for _ in range(3)])))
        texts.append(" ".join(words))
    texts += [None, "", " \n", "never seen é", texts[0]]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(7, texts[7], "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = score_texts(docs, F.col("doc_id") % 4 != 2).collect()
    tokens = lambda t: [*(t or "").lower().split(), None]
    counts = Counter(w for i, t, _ in rows if i % 4 != 2 for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    assert len(found) == len(rows)
    for r in found:
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
        assert r.score < 0
    held_out = [r for r in found if r.doc_id % 4 == 2 and r.doc_id < 400]
    assert sum(r.score for r in held_out) > 0.6 * sum(r.base_score for r in held_out)


def test_scores_equal_a_plain_calculation(spark, monkeypatch):
    """Tokens in several blocks and buckets, with and without numbers of their own, against loops over dictionaries."""
    for name, value in (("BLOCK_BYTES", 3000), ("BUCKET_TOKENS", 500), ("COMMON", 20), ("FREQUENT", 8)):
        monkeypatch.setattr(pitman_yor, name, value)
    dice = random.Random(6)
    texts = [" ".join(f"w{int(dice.paretovariate(0.7)) % 90}" for _ in range(dice.randrange(60))) for _ in range(200)]
    found = {r.doc_id: r for r in score_texts(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA), F.col("doc_id") % 4 != 2).collect()}

    def tokens(text):
        data = np.frombuffer(text.encode(), np.uint8)
        return [pitman_yor.START, *word_hashes(data, np.array([0, len(data)]))[0].tolist(), pitman_yor.END]

    counts = Counter(p for i, t in enumerate(texts) if i % 4 != 2 for p in itertools.pairwise(tokens(t)))
    pairs = np.array(list(counts), np.uint64)
    customers = np.array(list(counts.values()), float)
    contexts, words = pairs.T
    total = lambda keys, values: (lambda sums: np.array([sums[k] for k in keys.tolist()]))(
        {k: values[keys == k].sum() for k in np.unique(keys)})
    distinct = np.unique(words)
    tables, chances = np.ones(len(pairs)), []
    for number in range(2):
        guests = np.array([tables[words == w].sum() for w in distinct])
        own = seat(guests, np.full(len(guests), len(distinct) - 1.0), np.full(len(guests), 1 / (len(distinct) + 1)), pitman_yor._draws(number, distinct))
        rest = (STRENGTH + DISCOUNT * own.sum()) / (len(distinct) + 1)
        share = dict(zip(distinct.tolist(), (guests - DISCOUNT * own + rest) / (STRENGTH + guests.sum())))
        tables = seat(customers, total(contexts, tables) - tables, np.array([share[w] for w in words.tolist()]), pitman_yor._draws(number, contexts, words))
        everyone, opened = (dict(zip(contexts.tolist(), total(contexts, c))) for c in (customers, tables))
        seats = {p: c - DISCOUNT * t for p, c, t in zip(counts, customers, tables)}
        unseen = rest / (STRENGTH + guests.sum())
        chances.append(lambda p, seats=seats, opened=opened, share=share, unseen=unseen: (
            seats.get(p, 0) + (STRENGTH + DISCOUNT * opened.get(p[0], 0)) * share.get(p[1], unseen)) / (STRENGTH + everyone.get(p[0], 0)))
    for i, text in enumerate(texts):
        expected = sum(math.log10(sum(chance(p) for chance in chances) / 2) for p in itertools.pairwise(tokens(text)))
        assert math.isclose(found[i].score, expected, rel_tol=1e-6)


def test_scores_do_not_depend_on_partitions(spark):
    dice = random.Random(8)
    docs = spark.createDataFrame([(i, " ".join(f"w{min(dice.randrange(30), dice.randrange(30))}" for _ in range(40)), "x") for i in range(300)], SCHEMA)
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in (3, 7):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.append(dict(score_texts(docs.repartition(partitions), F.col("doc_id") % 4 != 2).select("doc_id", "score").collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0].keys() == found[1].keys()
    assert all(math.isclose(score, found[1][i], rel_tol=1e-12) for i, score in found[0].items())


def test_groups_take_as_many_tables_as_single_customers():
    dice, n = np.random.default_rng(1), 3000
    expected = []
    for _ in range(200):
        tables = 1
        for seated in range(1, n):
            new = (STRENGTH + DISCOUNT * (50 + tables)) * 0.01
            tables += dice.random() < new / (new + seated - DISCOUNT * tables)
        expected.append(tables)
    found = seat(np.full(2000, float(n)), np.full(2000, 50.0), np.full(2000, 0.01), dice.integers(0, 2**62, 2000))
    assert math.isclose(found.mean(), np.mean(expected), rel_tol=0.05)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (None, None, "x")], SCHEMA)
    assert sorted(r.n_tokens for r in score_texts(docs, F.lit(False)).collect()) == [1, 3]
    assert score_texts(docs.limit(0), F.lit(True)).collect() == []
