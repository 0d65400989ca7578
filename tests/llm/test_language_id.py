"""Language identification on held-out texts and odd rows."""

import random

from scorewright.llm.language_id import UNKNOWN, keep_identified, predict, train

WORDS = {"en": "the of and to in that was his with they".split(), "de": "der die und das nicht über mit für ist auch".split(),
         "es": "el la que los del las por con una está".split()}
SCHEMA = "doc_id long, text string, lang string"


def texts(seed, n):
    dice = random.Random(seed)
    return [(i, " ".join(dice.choices(WORDS[lang], k=12)), lang)
            for i, lang in enumerate(dice.choices(sorted(WORDS), k=n))]


def test_held_out_texts_are_recognised(spark):
    model = train(spark.createDataFrame(texts(1, 300), SCHEMA))
    held_out = texts(2, 100)
    found = {r.doc_id: r for r in predict(spark.createDataFrame(held_out, SCHEMA), model).collect()}
    assert all(found[i].lang_pred == lang and 0.5 < found[i].score <= 1 for i, _, lang in held_out)


def test_odd_rows(spark):
    labelled = texts(1, 50) + [(90, None, "en"), (91, "no language", None), (92, "", "en")]
    model = train(spark.createDataFrame(labelled, SCHEMA))
    assert model.languages == ["de", "en", "es"]
    rows = [(1, None, "x"), (2, "", "x"), (3, "123 ²!", "x"), (4, "the " * 400_000, "x"), (None, "the of and", "x"), (4, "der die", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang_pred string")
    assert sorted((str(r.doc_id), r.lang_pred) for r in predict(docs, model).collect()) == [
        ("1", UNKNOWN), ("2", UNKNOWN), ("3", UNKNOWN), ("4", "de"), ("4", "en"), ("None", "en")]
    assert keep_identified(docs, model).count() == 3
    assert keep_identified(docs, model).columns == docs.columns
    assert predict(docs.limit(0), model).collect() == []
    nothing = train(spark.createDataFrame([], SCHEMA))
    assert {r.lang_pred for r in predict(docs, nothing).collect()} == {UNKNOWN}
