"""Corpus jobs. Each takes a session and the folder that holds the Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm import (
    decontamination, language_id, line_dedup, neighbours, ngram_join, periodic_runs, pieces, pitman_yor,
    quality_rules, repeated_text, sharding, token_counts,
)
from scorewright.sources.tables import read_table


def _fold(folds: int) -> Column:
    """The fold of a document by its id; null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three folds of four."""
    docs = read_table(spark, folder, "documents")
    model = language_id.train(docs.where(_fold(4) != 2))
    return language_id.predict(docs, model).select(
        "doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def find_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the lines that repeat an earlier line of the corpus."""
    return line_dedup.line_report(read_table(spark, folder, "documents"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of the benchmark it holds."""
    found = decontamination.contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def place_in_shards(spark: SparkSession, folder: str, shards: int = 64) -> DataFrame:
    """The training shard of every document."""
    names = [f"shard-{i:04d}" for i in range(shards)]
    placed = sharding.assign_shards(read_table(spark, folder, "documents"), "doc_id", names)
    return placed.select("row.doc_id", "row.source", "row.n_chars", "slot", "shard")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its group of near copies: 3-word shingles, a similarity of 0.9."""
    return ngram_join.near_duplicates(read_table(spark, folder, "documents"), 3, 90).drop("text_key")


def sample_piece_encodings(spark: SparkSession, folder: str, samples: int = 2) -> DataFrame:
    """Different sampled encodings of every document, drawn without replacement, and a digest of what each decodes to."""
    vocabulary = pieces.load_vocabulary()
    encodings = pieces.encode(read_table(spark, folder, "documents"), vocabulary, samples)
    return pieces.decode_rows(encodings, vocabulary).withColumn("text_sha256", F.sha2("text", 256)).drop("text")


def count_line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of the source name and of every line of every document."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), token_counts.load_ranks(), ["source", "text"])


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what is left without passages of 200 bytes that occur twice."""
    found = repeated_text.remove_repeats(read_table(spark, folder, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document, learned from six folds of seven."""
    scored = pitman_yor.score_texts(read_table(spark, folder, "documents"), _fold(7) != 2)
    return scored.select("doc_id", F.coalesce(_fold(7) == 2, F.lit(False)).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures of every document, and whether enough is left without its host's boilerplate."""
    return quality_rules.quality_report(read_table(spark, folder, "documents")).drop("boilerplate", "document")


def report_periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document, its periodic runs in numbers: how many, the one of most periods, and digests of all."""
    found = periodic_runs.periodic_runs(docs)
    nothing = F.lit(None).cast("struct<start: long, length: long, period: long>")
    # Lengths over periods are compared as fractions; of equal ones the first stays.
    longest = F.aggregate("runs", nothing, lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return found.withColumn("best", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
