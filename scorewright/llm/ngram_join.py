"""Near-duplicate documents: exact Jaccard joins of word n-gram sets in a prefix tree.

Documents with the same set count once. Similar sets differ in few n-grams, so when the
n-grams are dealt by hash into more parts than they can differ in, one part is the same in
both. Sets that share a part are gathered in groups, and each group is joined by itself:
its ordered sets form a tree, each set is carried down the tree with the overlap so far,
and branches whose remaining length can't bring enough overlap are left out. The links
found give the components. Where chains of shared parts would make a group too large, every
set is compared only with those that it shares a part with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.columns import once, text_key
from scorewright.llm.components import connected_components
from scorewright.llm.storage import broadcast_if_small, discard, stored
from scorewright.llm.text_arrays import mixed, row_blocks, text_bytes, word_hashes

#: Larger groups are split by shared parts. If many sets have the same part, those are joined block by block, every block with every other.
GROUP_SETS = 4_000


def ngram_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct hashed ``size``-grams of each text, sorted; all words as one if there are fewer."""
    data, offsets = text_bytes(texts)
    for low, high in row_blocks(offsets):
        words, first = word_hashes(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
        rolled = np.zeros(len(words), np.uint64)
        for k in range(min(size, len(words))):
            rolled = rolled * np.uint64(0x9E3779B97F4A7C15)
            rolled[:len(words) - k] += words[k:]
        rolled = mixed(rolled + np.uint64(1))
        for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
            if end - start >= size:
                grams = np.sort(rolled[start:end - size + 1])
                yield grams[np.r_[True, grams[1:] != grams[:-1]]]
            else:
                few = words[start:end] * np.arange(3, 2 * (end - start) + 3, 2, dtype=np.uint64)
                yield mixed(few.sum(keepdims=True) + np.uint64(end - start))[:end - start]


def _set_key(grams: np.ndarray) -> int:
    """One hash for the whole set."""
    return int(np.bitwise_xor.reduce(mixed(grams * np.uint64(3) + np.uint64(7))).view(np.int64)) if len(grams) else 0


def _part_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the parts of a set; similar sets have one in common.

    How many parts there are depends on a class of sizes. Sizes of similar sets are in the
    same class or in neighbouring ones, so each set has parts for its own class and the next.
    A part without n-grams says nothing; it counts only for the rare set that has so few
    other parts that all of them might differ.
    """
    step = np.log(100.1 / percent)
    own = int(np.log(len(grams)) / step)
    keys = []
    for level in (own, own + 1):
        differing = int((100 - percent) / (100 + percent) * 2 * np.exp((level + 1) * step))
        parts = differing + 2 + differing // 10
        part = (grams >> np.uint64(20)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        used, starts = np.unique(part[order], return_index=True)
        content = np.bitwise_xor.reduceat(mixed(grams[order] + np.uint64(level)), starts)
        keys.append(mixed(content * np.uint64(5) + used))
        if len(used) <= differing:
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), used)
            keys.append(mixed(empty * np.uint64(1 << 20) + np.uint64(level)))
    return np.concatenate(keys)


def describe_sets(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """For each row of ``doc_id, text_key, text`` its set's key, size and parts.

    The parts of a set take about as much memory as its text, so they are given out in blocks
    of texts, however many rows come at once.
    """
    for batch in batches:
        _, offsets = text_bytes(batch["text"])
        for low, high in row_blocks(offsets):
            block = batch.slice(low, high - low)
            keys, sizes, parts = [], [], []
            for grams in ngram_sets(block["text"], size):
                keys.append(_set_key(grams))
                sizes.append(len(grams))
                parts.append((_part_keys(grams, percent) if len(grams) else grams).view(np.int64))
            ends = np.cumsum([0, *map(len, parts)])
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"], block["text_key"], pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([np.zeros(0, np.int64), *parts]))],
                ["doc_id", "text_key", "key", "n_shingles", "parts"])


class _Tree:
    """Ordered sets in a prefix tree, its nodes listed depth first.

    A node holds a run of n-grams, at which depth it ends, where its subtree ends in the
    list, the least and greatest size of the sets in it, and those that end in the node.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.nodes: list[tuple] = []
        self.sizes = [len(s) for s in sets]
        # Big-endian bytes are in the same order as the numbers, and take a fifth of the memory of a list.
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">i8").tobytes())
        stack = [(order, 0, -1)]
        parents, runs = [], []
        while stack:
            members, depth, parent = stack.pop()
            shortest, longest = sets[members[0]], sets[members[-1]]
            end = min(len(shortest), len(longest))
            differ = np.flatnonzero(shortest[depth:end] != longest[depth:end])
            end = depth + int(differ[0]) if len(differ) else end
            node = len(runs)
            runs.append((shortest[depth:end], end, members, [i for i in members if self.sizes[i] == end]))
            parents.append(parent)
            branches: dict[int, list[int]] = {}
            for i in members:
                if self.sizes[i] > end:
                    branches.setdefault(int(sets[i][end]), []).append(i)
            stack.extend((branch, end, node) for branch in branches.values())
        last = list(range(1, len(runs) + 1))
        for node in range(len(runs) - 1, 0, -1):
            last[parents[node]] = max(last[parents[node]], last[node])
        for node, (run, end, members, ending) in enumerate(runs):
            sizes = [self.sizes[i] for i in members]
            self.nodes.append((run, end, parents[node], last[node], min(sizes), max(sizes), ending))

    def common(self, groups: list[int]) -> np.ndarray:
        """For each node the group that all sets below it are in, or -1 if they are in several."""
        ordered = np.array([groups[i] for node in self.nodes for i in node[-1]])
        first = np.cumsum([0, *(len(node[-1]) for node in self.nodes)])
        changes = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
        last = first[[node[3] for node in self.nodes]] - 1
        return np.where(changes[last] == changes[first[:-1]], ordered[first[:-1]], -1)

    def similar(self, held: np.ndarray, size: int, percent: int, settled: list[bool]) -> Iterator[int]:
        """The sets similar to the one of ``size`` n-grams that ``held`` marks.

        What is below a ``settled`` node is left out.
        """
        overlaps, node = [0] * len(self.nodes), 0
        while node < len(self.nodes):
            run, depth, parent, after, least, most, ending = self.nodes[node]
            if settled[node]:
                node = after
                continue
            overlap = (overlaps[parent] if parent >= 0 else 0) + int(np.count_nonzero(held[run]))
            overlaps[node] = overlap
            reach = overlap + min(most - depth, size - overlap)
            if (100 + percent) * reach < percent * (size + least):
                node = after
                continue
            for i in ending:
                if (100 + percent) * overlap >= percent * (size + depth):
                    yield i
            node += 1


class _Roots:
    """Groups of numbers that grow together."""

    def __init__(self, size: int):
        self.root = list(range(size))

    def find(self, i: int) -> int:
        root = self.root
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    def join(self, i: int, j: int) -> bool:
        """Whether the two were in different groups until now."""
        a, b = self.find(i), self.find(j)
        self.root[a] = b
        return a != b


def _may_be_similar(sets: list[np.ndarray], percent: int) -> list[list[int]]:
    """Groups of ordered sets; similar sets are in the same one.

    Two similar sets have an n-gram in common even among their first few, which are the
    rarest. A passage that many documents share is common, so it brings none together.
    """
    firsts = [s[:len(s) - -(-percent * len(s) // 100) + 1] for s in sets]
    grams, owners = np.concatenate(firsts), np.repeat(np.arange(len(sets)), [len(f) for f in firsts])
    order = np.argsort(grams, kind="stable")
    at = np.flatnonzero(grams[order][1:] == grams[order][:-1])
    roots, groups = _Roots(len(sets)), {}
    for i, j in zip(owners[order][at].tolist(), owners[order][at + 1].tolist()):
        roots.join(i, j)
    for i in range(len(sets)):
        groups.setdefault(roots.find(i), []).append(i)
    return [group for group in groups.values() if len(group) > 1]


def join_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose Jaccard similarity is at least ``percent``.

    A pair whose sets are already connected may be left out.
    """
    links: list[tuple[int, int]] = []
    if len(sets) < 2:
        return links
    known, flat, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(known), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(known))
    numbered = [np.sort(s) for s in np.split(rank[flat], np.cumsum([len(s) for s in sets])[:-1])]
    held = np.zeros(len(known), bool)
    for group in _may_be_similar(numbered, percent):
        tree, roots = _Tree([numbered[i] for i in group]), _Roots(len(group))
        common, stale = tree.common(roots.root), False
        for i, own in enumerate(group):
            if stale:
                common, stale = tree.common([roots.find(j) for j in range(len(group))]), False
            # Sets that are connected already need no comparison.
            settled = (common == roots.find(i)).tolist()
            held[numbered[own]] = True
            for j in tree.similar(held, len(numbered[own]), percent, settled):
                if roots.join(i, j):
                    links.append((own, group[j]))
                    stale = True
            held[numbered[own]] = False
    return links


def comparisons(ties: DataFrame) -> DataFrame:
    """``key, group, low, high``: where each set is compared, given ``ties(key, least)``.

    ``least`` is the least set that has a certain part, and every set with that part is tied
    to it. Sets that ties connect are one group. If they are too many, those tied to the same
    set are a group, so the copies of a set depend on its own parts and not on the group's
    size. Only groups that are still too large are dealt to blocks, each pair of them apart.
    """
    chains = connected_components(ties.select(F.col("key").alias("a"), F.col("least").alias("b")))
    large = chains.groupBy("root").agg((F.count("*") > GROUP_SETS).alias("large"))
    groups = stored(ties.join(chains.join(large, "root"), F.col("key") == F.col("node")).select(
        "key", F.when(F.col("large"), F.col("least")).otherwise(F.col("root")).alias("group")).distinct(), "groups")
    blocks = groups.groupBy("group").agg(F.ceil(F.count("*") / GROUP_SETS).cast("int").alias("blocks"))
    own = F.pmod(F.col("key"), F.col("blocks")).cast("int")
    return (groups.join(blocks, "group")
            .select("key", "group", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
            .select("key", "group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))


def _rooted(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, root`` for each row; linked documents have one root.

    Without words there is no root.
    """
    described = stored(docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text").mapInArrow(
        lambda batches: describe_sets(batches, size, percent), "doc_id long, text_key long, key long, n_shingles long, parts array<long>"), "described-sets")
    keyed = stored(described.drop("parts"), "sets")
    full = keyed.where("n_shingles > 0")
    # Few parts are in two different sets, so only those meet the sets again.
    parts = described.select("key", F.explode("parts").alias("part"))
    shared = stored(parts.groupBy("part").agg(F.min("key").alias("least"), F.max("key").alias("most"))
                    .where("least <> most").drop("most"), "shared-parts")
    # Each set beside the least one of every part it shares: similar sets have such a neighbour in common.
    ties = stored(parts.join(broadcast_if_small(shared), "part").select("key", "least").distinct(), "ties")
    discard(described, shared)
    # One document for each set.
    chosen = full.groupBy("key").agg(F.min(F.struct("doc_id", "text_key")).alias("row"))
    wanted = stored(chosen.join(comparisons(ties), "key").select(
        F.col("row.doc_id").alias("chosen_id"), F.col("row.text_key").alias("chosen_key"), "group", "low", "high"), "compared")
    discard(ties)
    texts = (docs.select("doc_id", "text", once(text_key()).alias("text_key"))
             .join(broadcast_if_small(wanted), F.col("doc_id").eqNullSafe(F.col("chosen_id")) & (F.col("text_key") == F.col("chosen_key")))
             .select("group", "low", "high", "text"))

    def join_group(group: pa.Table) -> pa.Table:
        sets = [s for chunk in group["text"].chunks for s in ngram_sets(chunk, size)]
        keys = [_set_key(s) for s in sets]
        links = join_sets(sets, percent)
        return pa.table({"a": pa.array([keys[i] for i, _ in links], pa.int64()),
                         "b": pa.array([keys[j] for _, j in links], pa.int64())})

    links = texts.groupBy("group", "low", "high").applyInArrow(join_group, "a long, b long")
    found = connected_components(links)
    return keyed.join(found, F.when(F.col("n_shingles") > 0, F.col("key")) == F.col("node"), "left").select(
        "doc_id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "key")).alias("root"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id`` for each row of ``docs(doc_id, text)``.

    Two documents are linked when their sets of ``size``-word n-grams have a Jaccard
    similarity of at least ``percent`` hundredths. ``component_id`` is the least id that links
    reach from a document. Fewer words than ``size`` are one n-gram; without words, or for a
    null text, the set is empty and linked with nothing. Null ids are never a component's id
    unless it has no other.
    """
    rooted = _rooted(docs, size, percent)
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("least"))
    return rooted.join(least, "root", "left").select(
        "doc_id", "text_key", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each group of linked documents: the least id's, null ids last.

    Rows that repeat an id and its text are one document, with or without words.
    """
    age = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    known = _rooted(docs, size, percent).groupBy("doc_id", "text_key", "root").agg(F.count("*").alias("copies"))
    first = known.where("root IS NOT NULL").groupBy("root").agg(F.min(age).alias("first"))
    later = F.col("first").isNotNull() & (F.col("first") != age)
    found = stored(known.join(first, "root", "left").select(
        F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"), "copies", later.alias("later"))
        .where("later OR copies > 1"), "copies")

    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("*").alias("row_key"), F.col("doc_id").cast("long").alias("id"), text_key().alias("key"))
    same = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("key") == F.col("found_key"))
    repeated = rows.join(found.where("NOT later"), same).groupBy("id", "key").agg(F.min_by("row", "row_key").alias("row"))
    return rows.join(found, same, "left_anti").select("row.*").union(repeated.select("row.*"))
