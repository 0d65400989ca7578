"""Removal of passages that occur more than once in a corpus, byte for byte.

Every string of ``length`` bytes has an anchor: of the short strings in it, the one with
the least hash. Equal strings have equal anchors, so only strings whose anchor occurs
elsewhere can repeat. Those are gathered by anchor and sorted by their hashes, which come
from prefix polynomial hashes without reading the strings; neighbours with equal hashes
are then compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.columns import text_key
from scorewright.llm.storage import stored
from scorewright.llm.text_arrays import BLOCK_BYTES, mixed, powers, row_blocks, text_bytes

ANCHOR_BYTES = 32
#: Strings gathered in one task, on average.
GROUP_ROWS = 5_000
BROADCAST_ANCHORS = 5_000_000
_PLACE_BITS = np.uint64(28)


def string_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` bytes from each of the ascending starts."""
    hashes, low = np.zeros(len(starts), np.uint64), 0
    up, down = powers(2 * BLOCK_BYTES)
    while low < len(starts):
        first = starts[low]
        high = int(np.searchsorted(starts, first + BLOCK_BYTES))
        part = data[first:starts[high - 1] + length].astype(np.uint64) + np.uint64(1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * up[:len(part)])])
        places = starts[low:high] - first
        hashes[low:high] = mixed((sums[places + length] - sums[places]) * down[places])
        low = high
    return hashes


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of starts whose strings have the same anchor: first start, number, anchor's hash."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.int64),)
    hashes = string_hashes(data, np.arange(len(data) - ANCHOR_BYTES + 1), ANCHOR_BYTES)
    least = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    width, held = length - ANCHOR_BYTES + 1, 1
    while held < width:
        step = min(held, width - held)
        least, held = np.minimum(least[:-step], least[step:]), held + step
    ends = np.repeat(offsets[1:], np.diff(offsets))[:len(least)]
    starts = np.flatnonzero(np.arange(len(least)) + length <= ends)
    places = (least[starts] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (places[1:] != places[:-1]) | (starts[1:] != starts[:-1] + 1)][:len(starts)])
    return starts[new], np.diff(new, append=len(starts)), hashes[places[new]].view(np.int64)


def repeated_starts(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings from ``starts`` are equal to another of them."""
    hashes = string_hashes(data, starts, length)
    order = np.argsort(hashes, kind="stable")
    equal = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    found, reach = np.zeros(len(starts), bool), np.arange(length)
    for some in np.array_split(equal, 1 + len(equal) // 20_000):
        one, other = order[some], order[some + 1]
        same = (data[starts[one][:, None] + reach] == data[starts[other][:, None] + reach]).all(axis=1)
        found[one[same]] = found[other[same]] = True
    return found


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for each row of ``docs(doc_id, text)``.

    Every byte goes that lies in a string of ``length`` bytes which also starts elsewhere in
    the corpus, in the same text or another; ``kept`` holds the other bytes. A null text is
    an empty one. Repeated rows are documents of their own, and so repeat each other.
    """
    def runs(with_text: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                data, offsets = text_bytes(batch["text"])
                for low, high in row_blocks(offsets):
                    own, bounds = data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
                    starts, counts, anchors = anchored_runs(own, bounds, length)
                    if not with_text:
                        yield pa.RecordBatch.from_arrays([pa.array(anchors)], ["anchor"])
                        continue
                    rows = np.searchsorted(bounds, starts, "right") - 1
                    buffer = own.tobytes()
                    texts = [buffer[s:e] for s, e in zip(starts.tolist(), (starts + counts + length - 1).tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(pa.array(rows + low)), batch["text_key"].take(pa.array(rows + low)), pa.array(anchors),
                         pa.array(starts - bounds[rows]), pa.array(texts, pa.binary())], ["doc_id", "text_key", "anchor", "start", "bytes"])
        return run

    keyed = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
    shared = stored(keyed.select("text").mapInArrow(runs(False), "anchor long").groupBy("anchor").count()
                    .where("count > 1"), "anchors")
    n, places = shared.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()
    shared = shared.select("anchor")
    strings = keyed.mapInArrow(runs(True), "doc_id long, text_key long, anchor long, start long, bytes binary")
    strings = strings.join(F.broadcast(shared) if n <= BROADCAST_ANCHORS else shared, "anchor", "left_semi")
    groups = max(16, places // GROUP_ROWS)

    def compare(group: pa.Table) -> pa.Table:
        texts = group["bytes"].combine_chunks()
        sizes = np.array([len(t.as_buffer()) for t in texts])
        data, counts = np.frombuffer(b"".join(t.as_buffer() for t in texts), np.uint8), sizes - length + 1
        row = np.repeat(np.arange(len(sizes)), counts)
        within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        found = np.flatnonzero(repeated_starts(data, (np.cumsum(sizes) - sizes)[row] + within, length))
        row, within = row[found], within[found]
        first = np.r_[True, (row[1:] != row[:-1]) | (within[1:] != within[:-1] + 1)][:len(row)]
        last = np.r_[first[1:], True][:len(row)]
        starts = group["start"].to_numpy()[row[first]]
        picked = group.select(["doc_id", "text_key"]).take(pa.array(row[first]))
        return (picked.append_column("start", pa.array(starts + within[first]))
                .append_column("end", pa.array(starts + within[last] + length)))

    spans = (strings.groupBy(F.pmod("anchor", F.lit(groups)).alias("group"))
             .applyInArrow(compare, "doc_id long, text_key long, start long, end long")
             .groupBy(F.col("doc_id").alias("cut_id"), F.col("text_key").alias("cut_key"))
             .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")))
    joined = keyed.join(spans, F.col("doc_id").eqNullSafe(F.col("cut_id")) & (F.col("text_key") == F.col("cut_key")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts, ends in zip(batch["text"].to_pylist(), batch["starts"].to_pylist(), batch["ends"].to_pylist()):
                data, kept, at, removed, count = (text or "").encode("utf-8", "replace"), [], 0, 0, 0
                for start, end in zip(starts or [], ends or []):
                    count += start > at or not count
                    kept.append(data[at:start])
                    removed += max(0, end - max(at, start))
                    at = max(at, end)
                rows.append((len(data), removed, count, b"".join([*kept, data[at:]])))
            columns = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return joined.select("doc_id", "text", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends")).mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
