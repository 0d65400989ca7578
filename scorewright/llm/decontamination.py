"""Benchmark decontamination: finds test items' word windows in training documents.

A window is ``WINDOW`` consecutive words of an item, or all words of a shorter item. Any
occurrence of a window of ``n`` words covers a whole block of ``(n + 1) // 2`` words that
starts at a multiple of that length in the document. So a document is cut into such
blocks, each is looked up in a broadcast hash set of the items' blocks, and only round a
hit are the windows themselves compared, word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.columns import once, text_key

WINDOW = 10
#: Windows up to this number are broadcast; more are joined by a shuffle.
BROADCAST_WINDOWS = 2_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: str | Column) -> Column:
    return F.array_remove(F.split(F.regexp_replace(text, BETWEEN_WORDS, " "), " "), "")


def item_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id, size, window``: the distinct word windows of ``benchmark(item_id, text)``."""
    words = benchmark.select(F.col("item_id").cast("string"),
                             _words(F.translate("text", UPPER, LOWER)).alias("words"))
    sized = words.where(F.size("words") > 0).withColumn("size", F.least(F.size("words"), F.lit(WINDOW)))
    return (sized.withColumn("at", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
            .select("item_id", "size", F.array_join(F.slice("words", F.col("at"), F.col("size")), " ").alias("window"))
            .distinct())


def _block_key(size: Column, words: Column) -> Column:
    return F.xxhash64(size, F.lower(F.array_join(words, " ")))


def find_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, text_key, first, size, item_id``: every occurrence of every window.

    ``first`` counts words from 0. Rows that repeat a document repeat its hits.
    """
    windows = item_windows(benchmark)
    by_size = {r["size"]: r["count"] for r in windows.groupBy("size").count().collect()}
    small = sum(by_size.values()) <= BROADCAST_WINDOWS
    held = F.broadcast if small else (lambda frame: frame)
    size, block = F.col("size"), F.floor((F.col("size") + 1) / 2).cast("int")
    item_blocks = (windows.withColumn("words", F.split("window", " "))
                   .withColumn("at", F.explode(F.sequence(F.lit(1), block)))
                   .select(_block_key(size, F.slice("words", F.col("at"), block)).alias("key")).distinct())
    sizes = F.array(*map(F.lit, sorted(by_size))) if by_size else F.array().cast("array<int>")
    blocks = (docs.select("doc_id", "text", once(text_key()).alias("text_key"))
              .select("doc_id", "text_key", once(_words("text")).alias("words"))
              .withColumn("size", F.explode(sizes))
              .withColumn("block", F.explode(F.when(
                  F.size("words") >= size, F.sequence(F.lit(0), F.floor(F.size("words") / block).cast("int") - 1)))))
    # The words from the first window to the last one whose first whole block is this one.
    start = F.greatest(F.lit(0), (F.col("block") - 1) * block + 1)
    near = blocks.select(
        "doc_id", "text_key", "size", start.alias("start"), (F.col("block") * block - start + 1).alias("starts"),
        F.slice("words", start + 1, F.col("block") * block - start + size).alias("near"),
        _block_key(size, F.slice("words", F.col("block") * block + 1, block)).alias("key"))
    found = (near.join(held(item_blocks), "key", "left_semi")
             .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("starts") - 1)))
             .where(F.col("offset") + size <= F.size("near"))
             .select("doc_id", "text_key", (F.col("start") + F.col("offset")).alias("first"), "size",
                     F.translate(F.array_join(F.slice("near", F.col("offset") + 1, size), " "), UPPER, LOWER)
                     .alias("window")))
    return found.join(held(windows), ["size", "window"]).select("doc_id", "text_key", "first", "size", "item_id")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text)`` with what it shares with ``benchmark``.

    ``n_words``; ``n_hit``, the words inside an occurrence of a window; ``n_items``, the
    items with such windows; ``items``, their ids sorted as strings; ``contaminated``.
    A null or wordless text has no words and is clean. An item without words, and an item
    id that is null, count for nothing; the words of the latter are still hits.
    """
    spans = F.array_sort(F.collect_set(F.struct("first", (F.col("first") + F.col("size")).alias("end"))))
    hits = (find_hits(docs, benchmark).groupBy("doc_id", "text_key")
            .agg(spans.alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items")))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda done, span: F.struct(
            F.greatest(done["end"], span["end"]).alias("end"),
            (done["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(done["end"], span["first"]))).alias("n")),
        lambda done: done["n"])
    hits = hits.select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"),
                       covered.alias("n_hit"), "items")
    counted = docs.select("doc_id", text_key().alias("text_key"),
                          F.coalesce(F.size(_words("text")), F.lit(0)).alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(hits, same, "left").select(
        "doc_id", F.greatest("n_words", F.lit(0)).cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), items.alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no window of ``benchmark`` occurs, unchanged."""
    hits = find_hits(docs, benchmark).select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")).distinct()
    rows = docs.select(F.struct("*").alias("row"), "doc_id", text_key().alias("text_key"))
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    return rows.join(hits, same, "left_anti").select("row.*")
