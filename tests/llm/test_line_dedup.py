"""Line de-duplication against a comparison of every pair of lines."""

import random

import pytest

from scorewright.llm.line_dedup import MIN_WORDS, TEXT_WORDS, drop_repeated_lines, line_report

SCHEMA = "doc_id long, text string"


def one_word_apart(a: list[str], b: list[str]) -> bool:
    if a == b:
        return True
    short, long = sorted((a, b), key=len)
    if len(short) < MIN_WORDS or len(long) - len(short) > 1:
        return False
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(rows: list[tuple]) -> dict:
    lines = [(doc, n, line.lower().split()) for doc, text in rows for n, line in enumerate(text.split("\n"))]
    lines = [x for x in lines if x[2]]
    return {doc: sorted(n for d, n, words in lines if d == doc
                        and any((e, m) < (d, n) and one_word_apart(w, words) for e, m, w in lines))
            for doc, _ in rows}


@pytest.mark.parametrize("seed", range(3))
def test_equals_a_comparison_of_all_pairs(spark, seed):
    dice = random.Random(seed)
    bases = [[dice.choice("abcdefgh") for _ in range(dice.randint(1, 9))] for _ in range(12)]

    def line():
        words = list(dice.choice(bases))
        for _ in range(dice.randint(0, 2)):
            at = dice.randrange(len(words) + 1)
            words[at:at + dice.randint(0, 1)] = [dice.choice("abXY")] * dice.randint(0, 1)
        return dice.choice([" ", "  "]).join(words)

    rows = [(i, "\n".join(line() for _ in range(dice.randint(1, 8)))) for i in range(40)]
    found = {r.doc_id: list(r.removed) for r in line_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == expected(rows)


def test_text_keeps_all_but_the_repeated_lines(spark):
    rows = [(1, "one two three four five\n\nonly here\n", "x"), (2, "One two three FOUR six\nown line", "y"),
            (3, "only here", "z"), (4, "", "e"), (5, None, "n"), (None, "own line\nnull ids come first", "i")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed string")
    kept = {tuple(r) for r in drop_repeated_lines(docs).collect()}
    assert kept == {rows[0], rows[3], rows[4], rows[5]}


def test_repeated_rows_are_treated_alike_and_empty_tables_pass(spark):
    docs = spark.createDataFrame([(1, "a b\nc d"), (1, "a b\nc d"), (2, "c d\ne")], SCHEMA)
    assert sorted(map(tuple, drop_repeated_lines(docs).collect())) == [(1, "a b\nc d"), (1, "a b\nc d"), (2, "e")]
    assert drop_repeated_lines(docs.limit(0)).collect() == []


def test_long_lines_are_compared_whole(spark):
    rows, kept = [], []
    for n in (TEXT_WORDS, TEXT_WORDS + 1, TEXT_WORDS + 2, 1000, 1001):
        words = [f"{n}w{i}" for i in range(n)]
        far = [words[:3] + ["other"] + words[4:-1] + ["tail"], [words[1], words[0]] + words[2:], words[:n // 2]]
        near = [["new"] + words, words[:n // 3] + ["new"] + words[n // 3:], words + ["new"], words[1:],
                words[:n // 2] + words[n // 2 + 1:], words[:-1], words[:5] + ["new"] + words[6:], words]
        kept += range(len(rows), len(rows) + 1 + len(far))
        rows += [(len(rows) + i, " ".join(line)) for i, line in enumerate([words, *far, *near])]
    found = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.doc_id for r in found) == kept
