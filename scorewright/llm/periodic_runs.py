"""Periodic runs of words: stretches in which the same few words repeat over and over.

Two places of a text that continue alike for as long as they can, and that different words
precede, are a maximal pair. If they lie close enough together, the stretch from the first
place to the end of what they share is periodic, and can't be extended: it is a run. The
pairs are listed from the tree of common prefixes of all suffixes, from the leaves up. Every
node keeps its places in lists by the word before them, so only maximal pairs are met.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: A run has at least this many words, and its period at least this many times.
LEAST_WORDS, LEAST_PERIODS = 6, 4
BLOCK_BYTES = 1_000_000


def _prefix_ranks(words: np.ndarray) -> list[np.ndarray]:
    """For 1, 2, 4, ... words, the rank of what begins at each place; equal ranks, equal words.

    Places whose beginning is unique keep their rank, and only the others are sorted again.
    """
    size = len(words)
    active, rank, ranks = np.arange(size), np.zeros(size, np.int64), []
    second, width = words, 0
    while len(active):
        order = np.argsort(rank[active] * (2 * size + 1) + second)
        active, second = active[order], second[order]
        old, at = rank[active], np.arange(len(active))
        begins = np.r_[True, (old[1:] != old[:-1]) | (second[1:] != second[:-1])]
        begins_old = np.r_[True, old[1:] != old[:-1]]
        moved = np.maximum.accumulate(np.where(begins, at, 0)) - np.maximum.accumulate(np.where(begins_old, at, 0))
        rank = rank.copy()
        rank[active] = old + moved
        ranks.append(rank)
        active = active[~(begins & np.r_[begins[1:], True])]
        width = max(1, 2 * width)
        after = active + width
        # Beyond the end, every place has a word of its own.
        second = np.where(after < size, rank[np.minimum(after, size - 1)], size + active)
    return ranks


def _common_prefixes(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words two places share from there on."""
    size, shared = len(ranks[0]), np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.maximum(a, b) + shared < size
        i, j = np.where(inside, a + shared, 0), np.where(inside, b + shared, 0)
        shared += np.where(inside & (ranks[level][i] == ranks[level][j]), 1 << level, 0)
    return shared


class _Places:
    """Places below a node, also in ordered lists by the word before them."""

    __slots__ = ("all", "after")

    def __init__(self, place: int, before: int):
        self.all, self.after = {place}, {before: [place]}


def _maximal_pairs(places: list[int], shared: list[int], before: list[int]) -> Iterator[tuple[int, int, int]]:
    """First place, distance and shared words of the maximal pairs that make runs.

    ``places`` are in the order of their suffixes, and ``shared`` is what each has in common
    with the next one.
    """
    found: list[tuple[int, int, int]] = []

    def joined(one: _Places, other: _Places, depth: int) -> _Places:
        if len(one.all) < len(other.all):
            one, other = other, one
        reach = depth // (LEAST_PERIODS - 1)
        for own, ordered in other.after.items():
            for place in ordered:
                if reach <= len(one.after):
                    near = [p for p in range(place - reach, place + reach + 1) if p in one.all and before[p] != own]
                else:
                    near = []
                    for word, others in one.after.items():
                        if word != own:
                            at = bisect_left(others, place - reach)
                            while at < len(others) and others[at] <= place + reach:
                                near.append(others[at])
                                at += 1
                found.extend((min(p, place), abs(p - place), depth) for p in near if abs(p - place) + depth >= LEAST_WORDS)
        for own, ordered in other.after.items():
            into = one.after.setdefault(own, [])
            for place in ordered:
                insort(into, place)
        one.all |= other.all
        return one

    waiting: list[tuple[int, _Places]] = []
    for place, depth in zip(places, shared):
        node = _Places(place, before[place])
        while waiting and waiting[-1][0] > depth:
            above, held = waiting.pop()
            node = joined(held, node, above)
        if waiting and waiting[-1][0] == depth:
            waiting[-1] = depth, joined(waiting[-1][1], node, depth)
        elif depth:
            waiting.append((depth, node))
        yield from found
        found.clear()


def find_runs(words: np.ndarray) -> np.ndarray:
    """``start, length, period`` of each run in ``words``, by start, then period.

    Equal non-negative numbers, all less than the number of words, stand for equal words.
    """
    if not len(words):
        return np.zeros((0, 3), np.int64)
    ranks = _prefix_ranks(words)
    order = np.argsort(ranks[-1])
    # The shortest shared part of a run: of one word that stands six times, five are shared.
    least = min(max(LEAST_WORDS - p, (LEAST_PERIODS - 1) * p) for p in range(1, LEAST_WORDS))
    close = ranks[min(least.bit_length() - 1, len(ranks) - 1)][order]
    at = np.flatnonzero(close[1:] == close[:-1])
    shared = np.zeros(len(order), np.int64)
    shared[at] = _common_prefixes(ranks, order[at], order[at + 1])
    shared[shared < least] = 0
    taken = (shared > 0) | np.r_[False, shared[:-1] > 0]
    before = [-1, *words[:-1].tolist()] if taken.any() else []
    pairs = np.array(list(_maximal_pairs(order[taken].tolist(), shared[taken].tolist(), before)), np.int64).reshape(-1, 3)
    start, period, length = pairs[:, 0], pairs[:, 1], pairs[:, 1] + pairs[:, 2]
    # A run also shows at multiples of its period; the least one counts.
    order = np.lexsort((period, length, start))
    runs = np.column_stack([start, length, period])[order]
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)]] if len(runs) else runs
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: list[str | None]) -> Iterator[tuple[np.ndarray, bytes]]:
    """For each text its runs, and its words without those that only continue a run."""
    split = [(text or "").encode().split() for text in texts]
    offsets = np.cumsum([0, *map(len, split)])
    # A word's number is the first place in its text where it stands.
    numbers = [np.fromiter(map({}.setdefault, words, range(low, low + len(words))), np.int64, len(words))
               for words, low in zip(split, offsets.tolist())]
    runs = find_runs(np.concatenate(numbers))
    change = np.zeros(offsets[-1] + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change) == 0
    edges = np.searchsorted(runs[:, 0], offsets)
    for words, low, first, last in zip(split, offsets.tolist(), edges.tolist(), edges[1:].tolist()):
        if first < last:
            words = [words[i] for i in np.flatnonzero(kept[low:low + len(words)]).tolist()]
        yield runs[first:last] - [low, 0, 0], b" ".join(words)


def _blocks(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Texts in blocks of about ``BLOCK_BYTES``; a longer text is a block of its own."""
    block, size = [], 0
    for text in texts:
        if block and size + len(text or "") > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text or "")
    if block:
        yield block


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for each row of ``docs(doc_id, text)``.

    Words stand between white space and are told apart by case. ``runs`` lists ``start,
    length, period`` in words, by start, then period; ``period`` is the least one. In
    ``collapsed``, each run keeps its first period only, and one space stands between words.
    A null or empty text has no words. Memory follows the longest text.
    """
    runs_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in _blocks(batch["text"].to_pylist()):
                runs, texts = zip(*_collapse(block))
                ends = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
                columns = np.concatenate(runs).T
                listed = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(
                    [pa.array(np.ascontiguousarray(c)) for c in columns], fields=list(runs_type.value_type)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(done, len(block)), listed, pa.array(texts, pa.binary()).cast(pa.string())],
                                                 ["doc_id", "runs", "collapsed"])
                done += len(block)

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
