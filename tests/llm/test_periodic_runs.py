"""Periodic runs against a search through all periods."""

import random

import numpy as np
import pytest

from scorewright.llm.jobs import report_periodic_runs
from scorewright.llm.periodic_runs import find_runs, periodic_runs

SCHEMA = "doc_id long, text string, runs string"


def plain(words: list) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every stretch with that least period that can't be extended."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for at in range(period, len(words) + 1):
            if at == len(words) or words[at] != words[at - period]:
                if at - start >= max(6, 4 * period):
                    found.setdefault((start, at), period)
                start = at - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def made_up(dice: random.Random) -> list[str]:
    words = []
    for _ in range(dice.randint(1, 6)):
        part = [dice.choice("abc") for _ in range(dice.randint(1, 7))]
        words += part * dice.randint(1, 9) + part[:dice.randint(0, len(part))]
    return words * dice.choice([1, 1, 1, 4])


@pytest.mark.parametrize("seed", range(300))
def test_runs_are_those_of_all_periods(seed):
    words = made_up(random.Random(seed))
    numbers = np.array([words.index(w) for w in words])
    assert [tuple(r) for r in find_runs(numbers).tolist()] == plain(words)


def test_tables_of_texts(spark):
    dice = random.Random(9)
    texts = [dice.choice([" ", "\n", " \t\x0b"]).join(made_up(dice)) for _ in range(150)]
    texts += [None, "", " \n ", "A a " * 3, "é " * 6, "x " * 5, "x " * 60_000, "one two three " * 20_000, texts[0]]
    rows = [(i if i % 9 else None, t, "x") for i, t in enumerate(texts)]
    found = periodic_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.doc_id for r in found] == [doc for doc, _, _ in rows]
    for row, text in zip(found, texts):
        words = (text or "").split()
        runs = plain(words) if len(words) < 10_000 else [(0, len(words), len(set(words)))]
        dropped = set().union(*(range(start + period, start + length) for start, length, period in runs))
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_report_names_the_run_of_most_periods(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b a c c c c c c d", "x"), (2, "no runs", "x")], SCHEMA)
    most, none = report_periodic_runs(docs).collect()
    assert tuple(most)[:6] == (1, 2, 9, 6, 1, 6000) and tuple(none)[:6] == (2, 0, None, None, None, None)
    assert report_periodic_runs(docs.limit(0)).collect() == []
