"""Encodings decode to their text, differ, and come as often as their probability says."""

import os
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from scorewright.llm.pieces import Lattices, PieceTable, decode, decode_rows, encode, encode_texts, load_vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def test_round_trip_of_odd_texts(spark, vocabulary):
    texts = ["", " ", "a", "  two  spaces ", "line\n\nbreaks\t", "Ærø ñ 東京 🙂 \x00", "x" * 5000, "the of and " * 20_000, None]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "no id", 0)], "doc_id long, text string, ids int")
    rows = encode(docs, vocabulary, 3).collect()
    for r in rows:
        wanted = "no id" if r.doc_id is None else texts[r.doc_id]
        assert (r.ids is None) if wanted is None else decode(vocabulary, r.ids) == wanted
    assert len({(r.doc_id, str(r.ids)) for r in rows}) == len(rows)
    assert [r.sample for r in rows if r.doc_id == 3] == [1, 2, 3]
    assert encode(docs.limit(0), vocabulary).collect() == []


def test_samples_follow_the_lattice(vocabulary):
    rows = list(encode_texts(vocabulary, ["he at"] * 5_000, range(5_000), 2))
    first, log = Counter(tuple(r[0][0]) for r in rows), {tuple(ids): log for r in rows for ids, log, _ in r}
    assert abs(sum(np.exp(x) for x in log.values()) - 1) < 1e-4  # every encoding was met
    for ids, x in log.items():
        assert abs(first[ids] / len(rows) - np.exp(x)) < 0.03
    # The second is drawn like the first, from what the first has left.
    pairs = Counter((tuple(r[0][0]), tuple(r[1][0])) for r in rows)
    for a, b in product(log, log):
        wanted = 0 if a == b else np.exp(log[a] + log[b]) / (1 - np.exp(log[a]))
        assert abs(pairs[a, b] / len(rows) - wanted) < 0.03
    # Weighted by inclusion, the samples stand for the whole: each estimate is unbiased.
    assert abs(np.mean([sum(np.exp(x) / p for _, x, p in r) for r in rows]) - 1) < 0.05


def all_encodings(text):
    """Every way to write the text in pieces of the model, by recursion over its own list of pieces."""
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = {model.id_to_piece(i): i for i in range(3 + 256, model.get_piece_size())}

    def ways(rest):
        return [()] if not rest else [(ids[rest[:n]], *way) for n in range(1, len(rest) + 1) if rest[:n] in ids for way in ways(rest[n:])]

    return ways("▁" + text.replace(" ", "▁"))


@pytest.mark.parametrize("text", ["a", "the", "    a  b", "o n", "x" * 9])
def test_every_encoding_comes_if_enough_are_asked_for(vocabulary, text):
    wanted = all_encodings(text)
    found, = encode_texts(vocabulary, [text], [7], len(wanted) + 5)
    assert sorted(tuple(ids.tolist()) for ids, _, _ in found) == sorted(wanted)
    assert abs(sum(np.exp(log) for _, log, _ in found) - 1) < 1e-4
    weights = [vocabulary.weights[ids].sum() for ids, _, _ in found]
    assert np.ptp([log - weight for weight, (_, log, _) in zip(weights, found)]) < 1e-4


def test_decoded_tables(spark, vocabulary):
    docs = spark.createDataFrame([(1, "two  words"), (1, "two  words"), (2, ""), (3, None), (4, "ж" * 3000)], "doc_id long, text string")
    rows = decode_rows(encode(docs, vocabulary, 2).withColumn("text", F.lit("old")), vocabulary).collect()
    assert {(r.doc_id, r.text) for r in rows} == {(r.doc_id, r.text) for r in docs.collect()}
    assert len(rows) == 2 + 2 + 1 + 1 + 2


def test_lattices_hold_no_shares_of_other_pieces(vocabulary):
    words = [f"▁{chr(97 + i % 26)}the{i}ing" for i in range(3000)]
    lattices = Lattices(vocabulary, words)
    held = sum(x.nbytes for x in vars(lattices).values() if isinstance(x, np.ndarray))
    assert held < 13 * lattices.longest * sum(map(len, words))
    picks = np.flatnonzero(lattices.shares > -np.inf)[::7]
    found = lattices.others(np.r_[picks, picks[:3]])
    for pick, other in zip([*picks[:500], *picks[:3]], [*found[:500], *found[-3:]]):
        end, chosen = divmod(int(pick), lattices.longest)
        rest = np.delete(np.exp(lattices.shares[end].astype(float)), chosen).sum()
        assert np.isclose(np.exp(other), rest, rtol=1e-3, atol=1e-6)


def test_finds_pieces_whose_hashes_begin_alike():
    near = np.array([5, 9, 7, 1 << 50, (1 << 50) + 3, (1 << 64) - 1], np.uint64)
    table = PieceTable(near, np.arange(6, dtype=np.int32))
    asked = np.array([7, 8, (1 << 50) + 3, 9, 10, (1 << 64) - 1, (1 << 64) - 2, 5, 1 << 60], np.uint64)
    at, ids = table.find(asked)
    assert dict(zip(at.tolist(), ids.tolist())) == {0: 2, 2: 4, 3: 1, 5: 5, 7: 0}
    assert len(PieceTable(near[:0], np.zeros(0, np.int32)).find(asked)[0]) == 0
