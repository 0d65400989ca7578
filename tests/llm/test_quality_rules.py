"""Quality figures and verdicts against a plain version, and the text that stays."""

import random
import re
from collections import Counter, defaultdict

import pytest

from scorewright.llm import quality_rules as rules

SCHEMA = "doc_id long, text string, source string, host string"
SPACE = re.compile(r"[\x20\x09-\x0D]+")


def words_of(text: str) -> list[str]:
    return [w for w in SPACE.split(text) if w]


def expected(rows: list[tuple]) -> dict:
    """Every figure and the lines cut, by document id."""
    docs = {(doc, text or "", source) for doc, text, source, _ in rows}
    held, sizes = defaultdict(set), Counter(source for _, _, source in docs)
    for doc, text, source in docs:
        for line in text.split("\n"):
            held[source, " ".join(words_of(line)).lower()].add((doc, text))
    found = {}
    for doc, text, source in docs:
        words, lines = words_of(text), text.split("\n")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
        with_words = [line for line in lines if words_of(line)]
        documents = lambda line: len(held[source, " ".join(words_of(line)).lower()])
        cut = [i for i, line in enumerate(lines) if words_of(line) and documents(line) >= max(
            rules.LINE_DOCUMENTS, rules.LINE_SHARE * sizes[source])]
        left = len(words) - sum(len(words_of(lines[i])) for i in cut)
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        found[doc] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(with_words) - len(set(with_words)),
                      len(repeated), failed, not failed and 2 * left >= len(words), cut)
    return found


def made_up(seed: int) -> list[tuple]:
    dice = random.Random(seed)
    menu = ["Home  About | Contact us today", "\tALL rights reserved &c.", "é è à", "Read more about this and much more on our other pages <here>"]
    rows = []
    for doc in range(120):
        own = [" ".join(dice.choice(["Ab", "c#", "d", "éf"]) + str(dice.randrange(90)) for _ in range(dice.randint(0, 25))) for _ in range(dice.randint(0, 4))]
        lines = own + dice.sample(menu, dice.randint(0, 4)) + dice.sample(own, min(len(own), dice.randint(0, 2)))
        dice.shuffle(lines)
        rows.append((doc, dice.choice(["\n", "\n\n", "\r\n"]).join(lines), dice.choice(["a", "a", "a", "b", None]), "x"))
    return rows


@pytest.mark.parametrize("seed", range(3))
def test_equals_a_plain_version(spark, seed):
    rows = made_up(seed)
    rows += [rows[3], (500, None, "a", "x"), (501, "", "a", "x"), (502, "x " * 30, None, "x"), (503, "a\x0bb \x0c c\xa0d", "a", "x")]
    report = rules.quality_report(spark.createDataFrame(rows, SCHEMA)).drop("document").collect()
    assert len(report) == len(rows)
    plain = expected(rows)
    for row in report:
        assert tuple(row)[1:] == plain[row.doc_id], row
    assert any(r.kept and r.boilerplate for r in report) and any(not r.kept and not r.base_failed for r in report)


def test_texts_lose_boilerplate_and_nothing_else(spark):
    own = [" ".join(f"d{doc}w{i}" for i in range(30)) for doc in range(12)]
    rows = [(doc, f"Terms of use\n\n{text}", "a", f"h{doc}") for doc, text in enumerate(own)]
    docs = spark.createDataFrame(rows + [rows[0], (90, "Terms of use\n" * 30, "a", "y")], SCHEMA)
    kept = sorted(map(tuple, rules.keep_good(docs).collect()))
    assert kept == sorted((doc, f"\n{text}", "a", f"h{doc}") for doc, text in [(0, own[0]), *enumerate(own)])
    assert rules.keep_good(docs, "host").where("text LIKE 'Terms%'").count() == 13


def test_long_texts_and_empty_tables(spark):
    words = [f"w{i}" for i in range(200_000)]
    docs = spark.createDataFrame([(1, " ".join(words + words[:8]), "a", "x")], SCHEMA)
    row = rules.quality_report(docs).first()
    assert (row.n_words, row.n_repeat_words, row.kept) == (200_008, 16, True)
    assert rules.quality_report(docs.limit(0)).collect() == [] == rules.keep_good(docs.limit(0)).collect()
