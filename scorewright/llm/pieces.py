"""Sampled SentencePiece encodings and their decoding.

A text is a lattice of vocabulary pieces; each way through it is an encoding, as likely as
the product of its pieces' weights. A best-first search over perturbed log-probabilities
(Gumbel top-k) gives each text ``samples`` different encodings, drawn without replacement
and with the probability that such a draw includes them. Random numbers are hashes of the
row's key, so a row is always encoded alike.

No piece has a space after another character, so the lattice is a chain of one small
lattice for each word with the spaces before it. The search draws pieces freely along the
best open branch, then opens the branches that leave the drawn encoding at each piece.
"""

from __future__ import annotations

import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from scorewright.llm.text_arrays import mixed, row_blocks, text_bytes

#: Texts of about so many bytes share their words' lattices.
BLOCK_BYTES = 500_000
SPACE = "▁"
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64(46)


class PieceTable:
    """The pieces of one length: their sorted hashes, and their ids."""

    def __init__(self, hashes: np.ndarray, ids: np.ndarray):
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], ids[order]
        places, first, counts = np.unique(self.hashes >> _PLACE, return_index=True, return_counts=True)
        self.first = np.full(1 << 64 - int(_PLACE), -1, np.int32)
        self.first[places] = first
        self.most = int(counts.max(initial=0))  # hashes with the same first bits

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the strings are pieces, and their ids."""
        at = self.first.take(hashes >> _PLACE)
        # Most strings are no piece; the first bits of their hashes tell.
        fits = np.flatnonzero(at >= 0)
        at, hashes = at[fits], hashes[fits]
        for _ in range(self.most - 1):
            at += self.hashes.take(at) < hashes
            np.minimum(at, len(self.hashes) - 1, out=at)
        found = self.hashes.take(at) == hashes
        return fits[found], self.ids.take(at[found])


@dataclass(frozen=True)
class Vocabulary:
    surface: list[bytes]  # what each piece stands for
    weights: np.ndarray  # log-weights by id
    byte_ids: np.ndarray
    hashes: list[PieceTable]  # by length


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """The pieces of a SentencePiece model; by default the 32k one in TOKENIZER_DIR.

    The model ranks its pieces by the order of their merges. Weights follow that rank by
    Zipf's law; a byte weighs as little as the last piece.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    size = model.get_piece_size()
    pieces = model.id_to_piece(list(range(size)))
    plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) for i in range(size)]
    surface = [p.replace(SPACE, " ").encode() if ok else b"" for p, ok in zip(pieces, plain)]
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    for byte, i in enumerate(byte_ids.tolist()):
        surface[i] = bytes([byte])
    weights = -np.log(2 - np.minimum(0, model.get_score(list(range(size)))))
    weights[byte_ids] = -np.log(size)
    by_length: dict[int, list[int]] = {}
    for i, ok in enumerate(plain):
        if ok:
            by_length.setdefault(len(pieces[i]), []).append(i)
    hashes = []
    for length in range(1, max(by_length) + 1):
        ids = np.array(by_length.get(length, []), np.int32)
        hashed = np.zeros(len(ids), np.uint64)
        codes = _codes("".join(pieces[i] for i in ids)).reshape(len(ids), length)
        for back in range(length):
            hashed += _rolled(codes[:, length - 1 - back], back)
        hashes.append(PieceTable(hashed, ids))
    return Vocabulary(surface, weights, byte_ids, hashes)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _rolled(codes: np.ndarray, back: int) -> np.ndarray:
    """What a character adds to the hash of a string that ends ``back`` characters later."""
    return mixed(codes.astype(np.uint64) + np.uint64(1)) * _power(back)


def _power(back: int) -> np.uint64:
    return np.uint64(pow(0x5851F42D4C957F2D, back, 2**64))


def _words(text: str) -> list[str]:
    """The text with a space before it, cut where a run of spaces begins."""
    return _WORD.findall(SPACE + text.replace(" ", SPACE))


def _seeds(key: np.ndarray | np.uint64, places: np.ndarray) -> np.ndarray:
    """A seed for each place, all determined by the key."""
    return mixed(key + (places.astype(np.uint64) + np.uint64(1)) * _STEP)


def _uniform(seeds: np.ndarray) -> np.ndarray:
    """A number in (0, 1) for each seed."""
    return ((mixed(seeds) >> np.uint64(11)).astype(float) + 0.5) / 2**53


def _others(shares: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """For the log-share chosen in each row, the log of what the others in the row have together."""
    with np.errstate(divide="ignore"):
        others = np.log1p(-np.exp(shares[np.arange(len(shares)), chosen]))
    # Next to the greatest share too little may be left for a subtraction, so the others are added up.
    greatest = np.flatnonzero(shares.argmax(axis=1) == chosen)
    left = shares[greatest]
    left[np.arange(len(left)), chosen[greatest]] = -np.inf
    top = left.max(axis=1)
    others[greatest] = top
    rows = np.flatnonzero(top > -np.inf)
    others[greatest[rows]] += np.log(np.exp(left[rows] - top[rows, None]).sum(axis=1))
    return others


class Lattices:
    """The lattices of different words, as arrays over all their characters.

    For each character and length: the piece of that length that ends there, and how
    likely a way that ends there ends with it. An id below 0 is a character without a piece.
    The first characters of all words come first, then the second ones, and so on, longer
    words before shorter ones, so that each step through the words is one slice.

    A way through a word is a list of picks, from the word's end to its start; a pick is an
    index into the flat ``ids`` and ``shares``.
    """

    def __init__(self, vocabulary: Vocabulary, words: list[str]):
        self.sizes = np.array([len(w) for w in words])
        self.column = np.argsort(np.argsort(-self.sizes, kind="stable"))
        reaching = np.cumsum(np.bincount(self.sizes)[::-1])[::-1][1:].tolist()  # words with a character at each place
        self.begins = np.cumsum([0, *reaching])
        self.places = np.repeat(np.arange(len(reaching)), reaching)
        codes, longest = _codes("".join(words)), len(vocabulary.hashes)
        place = np.arange(len(codes)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        at = self.begins[place] + np.repeat(self.column, self.sizes)

        self.longest = longest
        self.ids = np.zeros((len(codes), longest), np.int32)
        weights = np.full((longest, len(codes)), -np.inf)
        rolled = _rolled(codes, 0)
        ends, hashed = np.arange(len(codes)), np.zeros(len(codes), np.uint64)
        for length, known in enumerate(vocabulary.hashes[:len(reaching)], 1):
            # Only where a word has so many characters does a string of this length end.
            reached = place[ends] >= length - 1
            ends, hashed = ends[reached], hashed[reached]
            hashed += rolled[ends - (length - 1)] * _power(length - 1)
            fits, chosen = known.find(hashed)
            fits = at[ends[fits]]
            self.ids[fits, length - 1] = chosen
            weights[length - 1, fits] = vocabulary.weights[chosen]
        alone = np.flatnonzero(np.isinf(weights[0, at]))
        self.ids[at[alone], 0] = -1 - codes[alone].astype(np.int32)
        weights[0, at[alone]] = vocabulary.weights[vocabulary.byte_ids[0]] * (
            1 + np.searchsorted([0x80, 0x800, 0x10000], codes[alone], "right"))

        self.shares = np.full((len(codes), longest), -np.inf, np.float32)
        self.cumulated = np.ones((len(codes), longest), np.float32)
        total = np.zeros(len(codes))
        for place, n in enumerate(reaching):
            here, width = self.begins[place], min(place + 1, longest)
            logs = weights[:width, here:here + n]
            for length in range(1, min(place, longest) + 1):
                logs[length - 1] += total[self.begins[place - length]:][:n]
            top = logs.max(axis=0)
            cumulated = np.cumsum(np.exp((logs - top).astype(np.float32)), axis=0)
            total[here:here + n] = top + np.log(cumulated[-1])
            self.shares[here:here + n, :width] = (logs - total[here:here + n]).T
            self.cumulated[here:here + n, :width] = (cumulated / cumulated[-1]).T

    def others(self, picks: np.ndarray) -> np.ndarray:
        """For each pick, how likely a way that ends there ends with any other piece."""
        distinct, at = np.unique(picks, return_inverse=True)
        ends, chosen = np.divmod(distinct, self.longest)
        return _others(self.shares.take(ends, axis=0), chosen)[at]

    def draw(self, columns: np.ndarray, places: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Random picks from a place of each word back to its start, and where each word's picks begin."""
        counts, steps = np.zeros(len(columns), np.int64), []
        which = np.flatnonzero(places >= 0)
        columns, places, seeds = columns[which], places[which], seeds[which]
        while len(which):
            ends = self.begins[places] + columns
            drawn = (self.cumulated.take(ends, axis=0) >= _uniform(seeds).astype(np.float32)[:, None]).argmax(axis=1)
            steps.append((which, ends * self.longest + drawn))
            counts[which] += 1
            places = places - drawn - 1
            going = places >= 0
            which, columns, places, seeds = which[going], columns[going], places[going], seeds[going] + _STEP
        begins = np.concatenate([[0], np.cumsum(counts)])
        picks = np.zeros(begins[-1], np.int64)
        for step, (some, picked) in enumerate(steps):
            picks[begins[some] + step] = picked
        return picks, begins

    def closing(self, picks: np.ndarray) -> np.ndarray:
        """Which picks reach the start of their word."""
        return self.places[picks // self.longest] == picks % self.longest

    def spelled(self, picks: np.ndarray) -> np.ndarray:
        """The ids of the picks, in the order of the text."""
        last = np.flatnonzero(self.closing(picks))
        first = np.concatenate([[0], last[:-1] + 1])[:len(last)]
        return self.ids.take(picks[np.repeat(first + last, last - first + 1) - np.arange(len(picks))])


@dataclass(frozen=True, order=True)
class Branch:
    """Encodings with the first ``at`` of the picks, and then a piece whose length is none of ``taken``."""

    negative: float  # their greatest perturbed log-probability, negated
    picks: np.ndarray = field(compare=False)
    at: int = field(compare=False)
    taken: list[int] = field(compare=False)


def _turned(lattices: Lattices, branch: Branch, words: np.ndarray, seed: np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The branch's picks with a new one at its end, and the columns and places from which to go on."""
    if not branch.taken:
        return branch.picks, lattices.column[words], lattices.sizes[words] - 1
    end = branch.picks[branch.at] // lattices.longest
    logs = lattices.shares[end].astype(float)
    logs[branch.taken] = -np.inf
    cut = int(np.argmax(logs - np.log(-np.log(_uniform(_seeds(seed, np.arange(len(logs))))))))
    later = words[1 + np.count_nonzero(lattices.closing(branch.picks[:branch.at])):]
    place = lattices.places[end]
    return (np.append(branch.picks[:branch.at], end * lattices.longest + cut),
            np.append(end - lattices.begins[place], lattices.column[later]),
            np.append(place - cut - 1, lattices.sizes[later] - 1))


def _left_open(lattices: Lattices, picks: np.ndarray, logs: np.ndarray, others: np.ndarray, branch: Branch, seed: np.uint64, most: int) -> list[Branch]:
    """The ``most`` best branches that leave the drawn encoding at a pick of its own.

    ``others`` are those of the picks drawn after the branch's own.
    """
    if branch.taken:
        end, cut = divmod(int(picks[branch.at]), lattices.longest)
        others = np.concatenate([[np.logaddexp.reduce(np.delete(lattices.shares[end], [cut, *branch.taken]))], others])
    leaving = np.flatnonzero(others > -np.inf)
    masses = (np.cumsum(logs) - logs)[branch.at:][leaving] + others[leaving]
    tops = masses - np.log(np.exp(masses + branch.negative) - np.log(_uniform(_seeds(seed, leaving))))
    best = np.argpartition(-tops, most)[:most] if most < len(tops) else np.arange(len(tops))
    return [Branch(-tops[k], picks, branch.at + n, [int(picks[branch.at + n]) % lattices.longest] + (branch.taken if n == 0 else []))
            for k in best.tolist() for n in [int(leaving[k])]]


def sample_encodings(lattices: Lattices, texts: list[np.ndarray], samples: int, keys: np.ndarray) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text, given as its words, up to ``samples`` different encodings: ids, log-probability, inclusion.

    There are fewer if the text has no more. The searches of all texts advance together,
    so that each step draws for all of them at once.
    """
    nothing = np.zeros(0, np.int64)
    seeds = mixed(keys.astype(np.int64).view(np.uint64) + _STEP)
    branches = [[Branch(top, nothing, 0, [])] for top in np.log(-np.log(_uniform(seeds)))]
    found: list[list[tuple[np.ndarray, float]]] = [[] for _ in texts]
    for number in range(samples):
        going = [t for t, open_ones in enumerate(branches) if open_ones]
        if not going:
            break
        seeds = mixed(seeds + _STEP)
        best = [heapq.heappop(branches[t]) for t in going]
        kept, columns, places = zip(*(_turned(lattices, b, texts[t], ~seeds[t]) for t, b in zip(going, best)))
        sizes = np.array([len(c) for c in columns])
        edges = np.concatenate([[0], np.cumsum(sizes)])
        within = np.arange(edges[-1]) - np.repeat(edges[:-1], sizes)
        drawn, begins = lattices.draw(np.concatenate(columns), np.concatenate(places), _seeds(np.repeat(seeds[going], sizes), within))
        others = lattices.others(drawn)
        for t, branch, own, low, high in zip(going, best, kept, begins[edges[:-1]].tolist(), begins[edges[1:]].tolist()):
            picks = np.concatenate([own, drawn[low:high]])
            logs = lattices.shares.take(picks).astype(float)
            found[t].append((picks, float(logs.sum())))
            for other in _left_open(lattices, picks, logs, others[low:high], branch, seeds[t] ^ _STEP, samples - number):
                heapq.heappush(branches[t], other)
    # An encoding is included if its perturbed log-probability exceeds that of the best one left out.
    limits = [-b[0].negative if b else -np.inf for b in branches]
    return [[(lattices.spelled(picks), log, float(-np.expm1(-np.exp(min(log - limit, 700))))) for picks, log in own]
            for own, limit in zip(found, limits)]


def _with_bytes(vocabulary: Vocabulary, ids: np.ndarray) -> np.ndarray:
    """The ids, with those of its bytes for each character that has no piece."""
    lone = np.flatnonzero(ids < 0)
    codes = -1 - ids[lone]
    if (codes < 128).all():
        ids = ids.copy()
        ids[lone] = vocabulary.byte_ids[codes]
        return ids
    spelled = [vocabulary.byte_ids[list(chr(c).encode("utf-8", "replace"))] for c in codes]
    parts = np.split(ids, lone)
    return np.concatenate([parts[0], *(x for own, part in zip(spelled, parts[1:]) for x in (own, part[1:]))])


def encode_texts(vocabulary: Vocabulary, texts: list[str], keys: list[int], samples: int) -> Iterator[list[tuple]]:
    """For each text its encodings, as from ``sample_encodings``; an empty text has one, without ids."""
    numbers: defaultdict[str, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    words = [np.array([numbers[w] for w in _words(t)], np.int64) for t in texts if t]
    own_keys = np.array([k for k, t in zip(keys, texts) if t], np.int64)
    found = iter(sample_encodings(Lattices(vocabulary, list(numbers)), words, samples, own_keys) if words else [])
    for text in texts:
        yield [(_with_bytes(vocabulary, ids), *rest) for ids, *rest in next(found)] if text else [(np.zeros(0, np.int32), 0.0, 1.0)]


def encode(docs: DataFrame, vocabulary: Vocabulary, samples: int = 1) -> DataFrame:
    """``doc_id, sample, ids, log_prob, inclusion``: encodings of each row of ``docs(doc_id, text)``.

    A null text has one sample whose ids are null. Rows with the same id and text are
    encoded alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = "doc_id long, sample int, ids array<int>, log_prob double, inclusion double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = text_bytes(batch["text"])
            for low, high in row_blocks(offsets, BLOCK_BYTES):
                part = batch.slice(low, high - low)
                docs, texts = part["doc_id"].to_pylist(), part["text"].to_pylist()
                found = encode_texts(shared.value, [t or "" for t in texts], [d or 0 for d in docs], samples)
                rows = [(doc, n, *(one if text is not None else (None, None, None)))
                        for doc, text, encodings in zip(docs, texts, found) for n, one in enumerate(encodings, 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.float64(), pa.float64()))],
                    ["doc_id", "sample", "ids", "log_prob", "inclusion"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def decode(vocabulary: Vocabulary, ids: list[int]) -> str:
    """The text that ``ids`` encode; a U+2581 in it has become a space."""
    return b"".join([vocabulary.surface[i] for i in ids]).decode("utf-8", "replace")[1:]


def decode_rows(encodings: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encodings`` with a column ``text`` that holds what their ``ids`` stand for.

    It replaces a column of that name. Null ids give a null text, no ids an empty one.
    """
    shared = encodings.sparkSession.sparkContext.broadcast(vocabulary)
    encodings = encodings.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surface = pa.array(shared.value.surface, pa.binary())
        for batch in batches:
            ids, offsets = batch["ids"].values, batch["ids"].offsets.to_numpy()
            for low, high in row_blocks(offsets, BLOCK_BYTES):
                part = batch.slice(low, high - low)
                _, ends, data = surface.take(ids[offsets[low]:offsets[high]]).buffers()
                data = memoryview(data or b"")
                ends = np.frombuffer(ends, np.int32)[offsets[low:high + 1] - offsets[low]].tolist()
                texts = [str(data[a:b], "utf-8", "replace")[1:] if known else None
                         for a, b, known in zip(ends, ends[1:], part["ids"].is_valid().to_pylist())]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return encodings.mapInArrow(run, StructType([*encodings.schema, StructField("text", StringType())]))
