"""Text scoring by a hierarchical Pitman-Yor bigram model.

Every context is a restaurant: its tokens are customers at tables that each serve one
word, and each table is a customer of the restaurant that all contexts share. Seatings
are sampled by Gibbs rounds, which seat the customers of every word again, given the
tables of the others. A text's score is the log of the predictive probabilities averaged
over the rounds.

Tokens meet in buckets of word pairs. They travel there by the block, as short numbers
for common words and hashes for others, since rows of pairs would be several times the
size of the texts. What the model knows of a word is a row of a table; a pair's seats
follow from its count and these rows, so they are worked out again where they are needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.storage import discard, stored
from scorewright.llm.text_arrays import mixed, row_blocks, text_bytes, word_hashes

DISCOUNT, STRENGTH = 0.75, 1.0
START, END = 0, 1  # hashes that stand for the edges of a text
BLOCK_BYTES = 8_000_000
#: Tokens that meet in one bucket, on average.
BUCKET_TOKENS = 1_500_000
#: Most words to have a number, which is their rank; the number after the last stands for all other words.
COMMON = 1 << 18
#: Words too common for all of their pairs to meet in one bucket.
FREQUENT = 1 << 12
_SLOT = np.uint64(42)
_STEP = np.uint64(0x9E3779B97F4A7C15)

_HEADS = "heads array<struct<doc_id: long, n_tokens: long, n_known: long, base: double>>"
_PARTS = f"bucket int, block long, learned boolean, size int, codes binary, rare binary, docs binary, {_HEADS}"
_SUMS = f"block long, size int, docs binary, scores binary, known binary, base binary, {_HEADS}"


def _packed(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second ones, and so on, which are more alike; compressed."""
    return pa.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts, each text's end included, and how many each text has."""
    tokens, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for low, high in row_blocks(offsets):
        words, first = word_hashes(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
        tokens.append(np.insert(words, first[1:], np.uint64(END)))
        counts.append(np.diff(first) + 1)
    return np.concatenate(tokens), np.concatenate(counts)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, counts = _tokens(*text_bytes(batch["text"]))
        learned = np.repeat(batch["learned"].to_numpy(zero_copy_only=False), counts)
        for known in (False, True):
            words, n = np.unique(tokens[learned == known], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n), pa.array(n * known)], ["word", "n", "known"])


def _dealt(common: np.ndarray, known: np.ndarray, vocabulary: float, buckets: int) -> Callable:
    """Deals the tokens of texts and their contexts to buckets; ``known`` has the counts of the ``common`` words.

    These come by rank, after the edges of a text. Where two share a slot, only the first gets its number.

    A pair goes where its rarer word belongs, so that few buckets need to know of a rare word.
    The first part of each block has no tokens, but the ids of its texts and what is known of them already.
    """
    logs = np.log10((known + 1) / vocabulary)
    slots = np.zeros(1 << 64 - int(_SLOT), np.int32)
    slots[common[::-1] >> _SLOT] = np.arange(len(common))[::-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for low, high in row_blocks(offsets, BLOCK_BYTES):
                tokens, counts = _tokens(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
                begins = np.cumsum(counts) - counts
                codes = slots[tokens >> _SLOT]
                codes[begins + counts - 1] = END
                rare = common[codes] != tokens
                heads = pa.StructArray.from_arrays(
                    [batch["doc_id"][low:high], pa.array(counts), pa.array(np.add.reduceat(np.where(rare, 0, known[codes] > 0), begins)),
                     pa.array(np.add.reduceat(np.where(rare, 0, logs[codes]), begins))], ["doc_id", "n_tokens", "n_known", "base"])
                codes[rare] = len(common)
                contexts, before = np.roll(tokens, 1), np.roll(codes, 1)
                contexts[begins] = before[begins] = START
                home = np.where(codes > before, tokens, np.where(codes < before, contexts, np.maximum(tokens, contexts)))
                both = np.flatnonzero(np.maximum(codes, before) < FREQUENT)
                home[both] = _keys(contexts[both], tokens[both])
                learned = np.repeat(batch["learned"][low:high].to_numpy(zero_copy_only=False), counts)
                place = (mixed(home + _STEP) % np.uint64(buckets)).astype(np.uint32) * np.uint32(2) + learned
                del home, both, learned
                order = np.argsort(place.astype(np.uint16) if buckets < 1 << 15 else place, kind="stable")
                edges = np.flatnonzero(np.diff(place[order], prepend=-1, append=-1).astype(bool))
                docs = np.repeat(np.arange(high - low, dtype=np.uint32), counts)
                rows = [(int(block % buckets), block, False, 0, None, None, None)]
                for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                    own = order[a:b]
                    bucket, flag = divmod(int(place[own[0]]), 2)
                    rows.append((bucket, block, bool(flag), b - a, _packed(np.concatenate([before[own], codes[own]])),
                                 np.concatenate([contexts[own][before[own] == len(common)], tokens[own][rare[own]]]).tobytes(),
                                 _packed(np.diff(docs[own], prepend=np.uint32(0)))))
                sizes = np.full(len(rows) + 1, high - low, np.int32)
                sizes[0] = 0
                kinds = pa.int32(), pa.int64(), pa.bool_(), pa.int32(), pa.binary(), pa.binary(), pa.binary()
                yield pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(zip(*rows), kinds)), pa.ListArray.from_arrays(pa.array(sizes), heads)],
                                                 ["bucket", "block", "learned", "size", "codes", "rare", "docs", "heads"])
                block += 1

    return run


class _Pairs:
    """The different pairs of a bucket: context, word, and how often texts to learn from have them."""

    def __init__(self, common: np.ndarray, parts: pa.Table):
        other, common = len(common), np.append(common, np.uint64(0))
        found, self.rare = [np.zeros((2, 0), np.uint64)], [np.zeros(0, bool)]
        for size, codes, rare in zip(*(parts[c].to_pylist() for c in ("size", "codes", "rare"))):
            if size:
                codes = _unpacked(codes, 2 * size, np.int32)
                words = common[codes]
                words[codes == other] = np.frombuffer(rare, np.uint64)
                found.append(words.reshape(2, size))
                self.rare.append(codes[size:] == other)
        contexts, words = np.concatenate(found, axis=1)
        learned = np.repeat(parts["learned"].to_numpy(), parts["size"].to_numpy())
        _, first, self.at = np.unique(_keys(contexts, words), return_index=True, return_inverse=True)
        self.contexts, self.words = contexts[first], words[first]
        self.customers = np.bincount(self.at, learned, len(first))


def _keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mixed(contexts * np.uint64(3) + mixed(words + _STEP))


def _met(common: np.ndarray) -> Callable:
    """Counts what is needed of a bucket to learn: its words, and the pairs found more than once.

    Of each word, as a word and as a context: pairs found once, and all pairs.
    """
    def run(parts: pa.Table) -> pa.Table:
        pairs = _Pairs(common, parts)
        words, at = np.unique(np.concatenate([pairs.words, pairs.contexts]), return_inverse=True)
        own, before = np.split(at, 2)
        counts = [np.bincount(side, kind, len(words)) for kind in (pairs.customers == 1, pairs.customers > 0) for side in (own, before)]
        more = pairs.customers > 1
        n = int(more.sum())
        bucket = parts["bucket"][0].as_py() if len(parts) else 0
        none = np.zeros(n)
        return pa.table({
            "bucket": np.full(len(words) + n, bucket, np.int32),
            "context": pa.array(np.concatenate([np.zeros(len(words), np.uint64), pairs.contexts[more]]).view(np.int64), mask=np.arange(len(words) + n) < len(words)),
            "word": np.concatenate([words, pairs.words[more]]).view(np.int64),
            "customers": np.concatenate([np.zeros(len(words)), pairs.customers[more]]),
            **{name: np.concatenate([c, none]) for name, c in zip(("once", "once_after", "guests0", "opened0"), counts)}})

    return run


def seat(customers: np.ndarray, others: np.ndarray, base: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """How many tables the customers of each word take, one customer after the other.

    ``others`` are the restaurant's tables for other words, ``base`` is what its parent gives the word.
    ``draws`` are 64-bit hashes that decide every seat of their word, whatever rows come with it.
    From the hundredth customer on, groups of a hundredth of those seated sit down at once; they
    take the number of new tables to be expected of them, rounded up or down at random.
    """
    tables, seated = np.minimum(customers, 1).astype(float), 1
    draws = draws.view(np.uint64)
    waiting = np.flatnonzero(customers > seated)
    while len(waiting):
        group = np.minimum(1 + seated // 100, customers[waiting] - seated).astype(np.int64)
        own = tables[waiting]
        new = (STRENGTH + DISCOUNT * (others[waiting] + own)) * base[waiting]
        chance = (mixed(draws[waiting] + np.uint64(seated)) >> np.uint64(11)) * 2.0 ** -53
        tables[waiting] += np.floor(group * (new / (new + seated - DISCOUNT * own)) + chance)
        seated += 1 + seated // 100
        waiting = waiting[customers[waiting] > seated]
    return tables


def _draws(number: int, *keys: np.ndarray) -> np.ndarray:
    """``xxhash64`` of the keys and the round's number, so that a column expression can give the same draws."""
    one, two, three, four, five = (np.uint64(p) for p in (
        0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
    turned = lambda values, bits: (values << np.uint64(bits)) | (values >> np.uint64(64 - bits))

    def ended(values: np.ndarray) -> np.ndarray:
        values = (values ^ (values >> np.uint64(33))) * two
        values = (values ^ (values >> np.uint64(29))) * three
        return values ^ (values >> np.uint64(32))

    found = np.full(len(keys[0]), 42, np.uint64)
    for key in keys:
        found = ended(turned((found + five + np.uint64(8)) ^ (turned(key * two, 31) * one), 27) * one + four)
    return ended(turned((found + five + np.uint64(4)) ^ (np.array([number], np.uint64) * one), 23) * two + three)


def _seatings(contexts: np.ndarray, words: np.ndarray, customers: np.ndarray, opened: list[np.ndarray], shares: list[np.ndarray]) -> list[np.ndarray]:
    """The tables of pairs after each round, given those of their contexts before it and what the words got from the shared restaurant."""
    found = [np.minimum(customers, 1)]
    for number, (tables, share) in enumerate(zip(opened, shares)):
        found.append(seat(customers, tables - found[-1], share, _draws(number, contexts, words)))
    return found[1:]


def _share(guests: np.ndarray, tables: np.ndarray, size: float, rest: float) -> np.ndarray:
    """What the shared restaurant gives a word with so many customers and tables there."""
    return (guests - DISCOUNT * tables + rest) / (STRENGTH + size)


def _shared_seats(number: int, words: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            guests, keys = batch[f"guests{number}"].to_numpy(), batch["word"].to_numpy().view(np.uint64)
            tables = seat(guests, np.full(len(guests), words - 1), np.full(len(guests), 1 / (words + 1)), _draws(number, keys))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tables)], [*batch.schema.names, f"tables{number}"])

    return run


def _new_tables(sizes: list[tuple[float, float]]) -> Callable:
    """For pairs found more than once, their tables after the last round: one row for the word, one for the context."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contexts, words = (batch[c].to_numpy().view(np.uint64) for c in ("context", "word"))
            shares = [_share(batch[f"guests{i}"].to_numpy(), batch[f"tables{i}"].to_numpy(), *size) for i, size in enumerate(sizes)]
            tables = _seatings(contexts, words, batch["customers"].to_numpy(), [batch[f"opened{i}"].to_numpy() for i in range(len(sizes))], shares)[-1]
            none = np.zeros(len(tables))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (
                (words.view(np.int64), contexts.view(np.int64)), (tables, none), (none, tables))], ["word", "guests", "opened"])

    return run


def _scored(common: np.ndarray, sizes: list[tuple[float, float]], vocabulary: float) -> Callable:
    """Sums up the tokens of a bucket by text; ``known`` and ``base`` are those of words without a number."""
    def run(parts: pa.Table, about: pa.Table) -> pa.Table:
        pairs, rounds = _Pairs(common, parts), len(sizes)
        order = np.argsort(about["word"].to_numpy().view(np.uint64))
        columns = {c: about[c].to_numpy()[order] for c in about.column_names if c != "bucket"}
        words = columns["word"].view(np.uint64)
        own, before = np.searchsorted(words, pairs.words), np.searchsorted(words, pairs.contexts)
        shares = [_share(columns[f"guests{i}"][own], columns[f"tables{i}"][own], *size) for i, size in enumerate(sizes)]
        opened = [columns[f"opened{i}"][before] for i in range(rounds + 1)]
        everyone = STRENGTH + columns["known_after"][before]
        chance = np.zeros(len(own))
        for i, tables in enumerate(_seatings(pairs.contexts, pairs.words, pairs.customers, opened[:-1], shares)):
            chance += (pairs.customers - DISCOUNT * tables + (STRENGTH + DISCOUNT * opened[i + 1]) * shares[i]) / everyone / rounds
        known = columns["known"][own]
        values = np.log10(chance)[pairs.at]
        rare = np.concatenate(pairs.rare)
        known = np.where(rare, known[pairs.at], 0)
        base = np.where(rare, np.log10((known + 1) / vocabulary), 0)
        rows, end = [], 0
        for block, size, docs in zip(*(parts[c].to_pylist() for c in ("block", "size", "docs"))):
            if not size:
                rows.append((block, 0, None, None, None, None))
                continue
            steps = _unpacked(docs, size, np.uint32)
            first = np.flatnonzero(np.append(True, steps[1:] > 0))
            sums = [np.add.reduceat(c[end:end + size], first) for c in (values, known > 0, base)]
            end += size
            rows.append((block, len(first), _packed(steps[first]), sums[0].astype(np.float32).tobytes(), _packed(sums[1].astype(np.uint32)), _packed(sums[2])))
        kinds = pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary()
        columns = list(zip(*rows)) or [()] * 6
        return pa.table([*(pa.array(c, t) for c, t in zip(columns, kinds)), parts["heads"]], ["block", "size", "docs", "scores", "known", "base", "heads"])

    return run


def _summed(parts: pa.Table) -> pa.Table:
    """The texts of a block with the sums of all buckets."""
    heads = pa.concat_arrays([chunk.flatten() for chunk in parts["heads"].chunks])
    ids, n_tokens, n_known, base = heads.flatten()
    n_known, base, score = n_known.to_numpy().copy(), base.to_numpy().copy(), np.zeros(len(ids))
    for size, docs, scores, known, more in zip(*(parts[c].to_pylist() for c in ("size", "docs", "scores", "known", "base"))):
        if size:
            at = np.cumsum(_unpacked(docs, size, np.uint32))
            score[at] += np.frombuffer(scores, np.float32)
            n_known[at] += _unpacked(known, size, np.uint32)
            base[at] += _unpacked(more, size, np.float64)
    return pa.table([ids, n_tokens, pa.array(n_known), pa.array(base), pa.array(score)], ["doc_id", "n_tokens", "n_known", "base_score", "score"])


def score_texts(docs: DataFrame, learned: Column, rounds: int = 2) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for each row of ``docs(doc_id, text)``.

    The model learns from the rows where ``learned`` is true. Tokens are words between white
    space, A-Z as a-z, and the end of the text, so a null or empty text has one. Scores are
    base-10 logs; ``base_score`` is that of single words with one added to each count.
    ``score`` is summed up from parts with seven digits each.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(learned, F.lit(False)).alias("learned"), "text")
    counts = stored(keyed.select("learned", "text").mapInArrow(_word_counts, "word long, n long, known long")
                    .groupBy("word").agg(F.sum("n").alias("n"), F.sum("known").alias("known")), "words")
    total = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "known")), F.count_if(F.col("known") > 0).alias("words")).first()
    top = counts.where(~F.col("word").isin(START, END)).orderBy(F.desc("n"), "word").limit(COMMON - 2).select("word", "known").toArrow()
    ends = counts.where(F.col("word") == END).agg(F.sum("known")).first()[0]
    discard(counts)
    common = np.concatenate([np.array([START, END], np.uint64), top["word"].to_numpy().view(np.uint64)])
    known = np.concatenate([[0, ends or 0], top["known"].to_numpy()])
    vocabulary = total["known"] + total["words"] + 1
    parts = keyed.mapInArrow(_dealt(common, known, vocabulary, 1 + total["n"] // BUCKET_TOKENS), _PARTS)

    met = stored(parts.where("size > 0").drop("docs", "heads").groupBy("bucket").applyInArrow(
        _met(common), "bucket int, context long, word long, customers double, once double, once_after double, guests0 double, opened0 double"), "pairs")
    uses, pairs = met.where("context IS NULL"), met.where("context IS NOT NULL").select("context", "word", "customers")
    # Customers of a word, and of the restaurant it opens as a context.
    repeated = pairs.select(F.explode(F.array(
        F.struct("word", F.col("customers").alias("known"), F.lit(0.0).alias("known_after")),
        F.struct(F.col("context").alias("word"), F.lit(0.0).alias("known"), F.col("customers").alias("known_after"))))).select("col.*")
    firsts = ["once", "once_after", "guests0", "opened0"]
    words = stored(uses.select("word", *firsts, F.col("once").alias("known"), F.col("once_after").alias("known_after"))
                   .unionByName(repeated, allowMissingColumns=True)
                   .groupBy("word").agg(*(F.sum(c).alias(c) for c in (*firsts, "known", "known_after"))), "words")
    sizes: list[tuple[float, float]] = []
    for number in range(rounds):
        fields = words.schema
        seated = stored(words.mapInArrow(_shared_seats(number, total["words"]), ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields) + f", tables{number} double"), "shared")
        guests, tables = seated.agg(*(F.coalesce(F.sum(f"{c}{number}"), F.lit(0.0)) for c in ("guests", "tables"))).first()
        sizes.append((guests, (STRENGTH + DISCOUNT * tables) / (total["words"] + 1)))
        so_far = range(number + 1)
        joined = pairs.join(seated.select(F.col("word").alias("context"), *(f"opened{i}" for i in so_far)), "context").join(
            seated.select("word", *(f"{c}{i}" for c in ("guests", "tables") for i in so_far)), "word")
        new = joined.mapInArrow(_new_tables(sizes), "word long, guests double, opened double").groupBy("word").agg(
            F.sum("guests").alias("guests"), F.sum("opened").alias("opened"))
        before, words = words, stored(seated.join(new, "word", "left").withColumns({
            f"guests{number + 1}": F.col("once") + F.coalesce("guests", F.lit(0.0)),
            f"opened{number + 1}": F.col("once_after") + F.coalesce("opened", F.lit(0.0))}).drop("guests", "opened"), "words")
        discard(before, seated)

    about = stored(uses.select("bucket", "word").join(words.drop("once", "once_after", f"guests{rounds}"), "word"), "uses")
    discard(met, words)
    sums = parts.groupBy("bucket").cogroup(about.groupBy("bucket")).applyInArrow(_scored(common, sizes, vocabulary), _SUMS)
    scored = sums.groupBy("block").applyInArrow(_summed, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(total["known"]).cast("long").alias("train_tokens"), "base_score", "score")
