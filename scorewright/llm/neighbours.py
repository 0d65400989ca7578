"""Nearest neighbours by cosine over balanced posting lists.

Vectors are listed under the centroids near them; one on a boundary is listed under
several. A query finds near centroids by walking a graph that links each centroid to
its neighbours, and reads the lists of those not much farther away than the nearest. Each
list is cut into as many parts as its own length asks for, and different tasks search them.
Queries that find too few neighbours there are compared with all vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.llm.storage import stored

#: Centroids are fitted to about so many vectors, chosen by a hash of their id.
SAMPLE = 20_000
MAX_CENTROIDS = 4_096
LIST_ROWS = 200
#: Of many lists, a query reads one in so many: with fewer, it misses over a tenth of its neighbours.
SEARCHED_SHARE = 8
#: Vectors, and queries, of one list that meet in one group.
PART_ROWS = 1_000
GRAPH_LINKS = 24


@dataclass(frozen=True)
class CentroidGraph:
    centroids: np.ndarray  # unit vectors
    links: np.ndarray  # for each, its nearest others

    def near(self, vector: np.ndarray, most: int, ratio: float) -> list[int]:
        """Up to ``most`` centroids whose distance is within ``ratio`` of the least found."""
        distance = lambda which: np.sqrt(np.maximum(0, 2 - 2 * self.centroids[which] @ vector))
        entries = np.arange(0, len(self.centroids), max(1, len(self.centroids) // 16))
        seen, width = set(entries.tolist()), 2 * most
        open_ones = list(zip(distance(entries).tolist(), entries.tolist()))
        best = sorted(open_ones)[:width]
        heapq.heapify(open_ones)
        while open_ones:
            own, node = heapq.heappop(open_ones)
            if len(best) == width and own > best[-1][0]:
                break
            new = [i for i in self.links[node].tolist() if i not in seen]
            if new:
                seen.update(new)
                for found in zip(distance(new).tolist(), new):
                    heapq.heappush(open_ones, found)
                    best.append(found)
                best = sorted(best)[:width]
        return [i for d, i in best[:most] if d <= ratio * best[0][0] + 1e-9]


def fit_centroids(vectors: np.ndarray, lists: int, rounds: int = 8) -> CentroidGraph:
    """Balanced k-means: centroids that hold more than their share are made less attractive."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, lists).astype(int)].copy()
    penalty = np.zeros(lists)
    for _ in range(rounds):
        nearest = np.concatenate([(v @ centroids.T - penalty).argmax(axis=1) for v in np.array_split(vectors, 1 + len(vectors) // 2000)])
        counts = np.bincount(nearest, minlength=lists)
        penalty += 0.02 * (counts * lists / len(vectors) - 1).clip(-1, 1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1)
        centroids[norms > 0] = sums[norms > 0] / norms[norms > 0, None]
    return CentroidGraph(centroids, np.argsort(-(centroids @ centroids.T), axis=1, kind="stable")[:, 1:GRAPH_LINKS + 1])


def _stacked(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten().to_numpy(zero_copy_only=False), float).reshape(len(column), -1)


def deal(posted: DataFrame, asked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables ``(vec_id, embedding, list)``, dealt to groups by ``list, part, block``.

    The vectors of a list are cut into parts and its queries into blocks, as many as their
    counts ask for, and every part meets every block.
    """
    def cuts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias(name))

    both = F.broadcast(cuts(posted, "parts").join(cuts(asked, "blocks"), "list"))
    one = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    columns = ["vec_id", "embedding", "list"]
    return (posted.join(both, "list").select(*columns, one("parts").alias("part"), every("blocks").alias("block")),
            asked.join(both, "list").select(*columns, every("parts").alias("part"), one("blocks").alias("block")))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, searched_lists: int = 48, ratio: float = 2.5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest of ``vectors`` for each of ``queries``.

    Both are ``(vec_id, embedding)``, all of one dimension. A vector is no neighbour of its own id. Ties
    go to the smaller id. Vectors that are null or zero, or hold a null or a number that
    isn't finite, take no part. A query reads ``searched_lists`` lists, or more if there are many,
    but none whose centroid is over ``ratio`` times as far away as the nearest.
    """
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
        return rows.where("vec_id IS NOT NULL").where((length > 0) & (length < float("inf")))

    vectors, queries = usable(vectors), usable(queries)
    n = vectors.count()
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(min(1.0, SAMPLE / max(n, 1)) * 1_000_000)
    sample = vectors.where(share).select("embedding").limit(2 * SAMPLE).toArrow()["embedding"].combine_chunks()
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not len(sample):
        return empty
    fitted = _stacked(sample)
    fitted /= np.linalg.norm(fitted, axis=1)[:, None]
    lists = int(np.clip(n // LIST_ROWS, 1, min(MAX_CENTROIDS, len(fitted))))
    graph = vectors.sparkSession.sparkContext.broadcast(fit_centroids(np.unique(fitted, axis=0) if len(np.unique(fitted, axis=0)) >= lists else fitted, lists))

    def listed(most: int, within: float):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = _stacked(batch["embedding"]) if len(batch) else np.zeros((0, 1))
                rows /= np.linalg.norm(rows, axis=1)[:, None]
                found = [graph.value.near(v, most, within) for v in rows]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int32()))], ["vec_id", "embedding", "lists"])
        return run

    schema = "vec_id long, embedding array<double>, lists array<int>"
    by_list = lambda rows, name: stored(rows, name).select("vec_id", "embedding", F.explode("lists").alias("list"))
    posted = by_list(vectors.mapInArrow(listed(4, 1.1), schema), "vectors")
    asked = by_list(queries.mapInArrow(listed(max(searched_lists, lists // SEARCHED_SHARE), ratio), schema), "queries")

    def search(own: pa.Table, asking: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(own) and len(asking):
            ids, rows = own["vec_id"].to_numpy(), _stacked(own["embedding"].combine_chunks())
            norms = np.sqrt((rows * rows).sum(axis=1))
            for query, vector in zip(asking["vec_id"].to_pylist(), _stacked(asking["embedding"].combine_chunks())):
                # Sums over each row alone, so equal vectors get equal scores.
                scores = (rows * vector).sum(axis=1) / (norms * np.sqrt((vector * vector).sum()))
                scores[ids == query] = -np.inf
                least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
                near = np.flatnonzero((scores >= least) & (scores > -np.inf))
                near = near[np.lexsort((ids[near], -scores[near]))][:k]
                out.extend((query, int(ids[i]), float(scores[i])) for i in near)
        query, found, score = zip(*out) if out else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(found, pa.int64()), "score": pa.array(score, pa.float64())})

    def best(posted: DataFrame, asked: DataFrame) -> DataFrame:
        own, asking = (rows.groupBy("list", "part", "block") for rows in deal(posted, asked))
        found = own.cogroup(asking).applyInArrow(search, "query_id long, vec_id long, score double").distinct()
        ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
        return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    found = stored(best(posted, asked), "neighbours")
    served = found.where(F.col("rank") == k).select("query_id")
    few = queries.join(served, F.col("vec_id") == F.col("query_id"), "left_anti")
    if few.isEmpty():
        return found
    one_list = F.lit(0).alias("list")
    return found.join(served, "query_id", "left_semi").union(best(vectors.select("*", one_list), few.select("*", one_list)))
