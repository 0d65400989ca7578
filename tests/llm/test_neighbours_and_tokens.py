"""Neighbour search against all cosines, and line token counts that add up."""

import numpy as np

from scorewright.llm import neighbours
from scorewright.llm.neighbours import PART_ROWS, deal, nearest
from scorewright.llm.token_counts import count_tokens, load_ranks


def test_neighbours_equal_a_look_at_all(spark):
    rows = np.random.default_rng(1).normal(size=(300, 8))
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] + [1.0] * 7)]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)] + odd, "vec_id long, embedding array<double>")
    found = nearest(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    wanted = [(q, i) for q in range(0, 300, 50) for i in [j for j in np.argsort(-(unit @ unit[q])) if j != q][:5]]
    assert len(set(wanted) & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(wanted) and len(found) == len(wanted)


def test_a_query_alone_in_its_list_finds_neighbours_elsewhere(spark):
    rows = [(i, [1.0, i / 1000]) for i in range(447)] + [(i, [-1.0, 0.0]) for i in range(447, 450)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(vectors, vectors.where("vec_id = 449")).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [447, 448, 446, 445, 444]


def test_most_neighbours_are_found_among_thousands_of_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_ROWS", 8)
    rows = np.random.default_rng(2).normal(size=(16_400, 32))
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest(vectors, vectors.where("vec_id % 100 = 0")).collect()}
    wanted = {(q, int(i)) for q in range(0, len(rows), 100) for i in np.argsort(-(rows @ rows[q]))[1:6]}
    assert len(found) == len(wanted) and len(found & wanted) >= 0.9 * len(wanted)


def test_a_list_of_most_vectors_is_cut_by_its_own_length(spark):
    rows = spark.range(12 * PART_ROWS).selectExpr("id AS vec_id", "array(1D) AS embedding", "IF(id % 6 = 0, int(id % 1000), -1) AS list")
    posted, asked = deal(rows, rows.where("vec_id % 4 < 2"))
    for dealt in (posted, asked):
        assert dealt.groupBy("list", "part", "block").count().agg({"count": "max"}).first()[0] < 1.2 * PART_ROWS
    met = posted.alias("p").join(asked.alias("a"), ["list", "part", "block"]).where("a.vec_id = 1")
    assert met.select("p.vec_id").distinct().count() == met.count() == 10 * PART_ROWS


def test_line_tokens_cover_every_byte(spark):
    rows = [(1, "web", "two words\n\nand more é"), (2, None, None), (None, "x", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = count_tokens(docs, load_ranks(), ["source", "text"]).collect()
    for doc, source, text in rows:
        own = [r for r in found if r.doc_id == doc]
        assert sum(r.n_bytes for r in own) == len(f"{source or ''}\n{text or ''}".encode())
        assert len(own) == 2 + (text or "").count("\n") and sum(r.n_tokens for r in own) > 0
