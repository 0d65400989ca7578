"""Language identification by naive Bayes over hashed character n-grams.

Counts of the hashed n-grams are gathered per language over every labelled text.
Their log-probability matrix has ``buckets`` rows and one column per language, so its
size does not depend on the corpus; it travels to the tasks, which score whole texts in
numpy, one sum of table look-ups per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDERS = (1, 2, 3)
BUCKET_BITS = 15
BLOCK_CHARS = 1_000_000
MAX_LANGUAGES = 2_000
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_priors: np.ndarray  # one per language
    log_probs: np.ndarray  # languages x buckets


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _blocks(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of about BLOCK_CHARS characters; a longer text is a run of its own."""
    block, size = [], 0
    for text in texts:
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def _gram_buckets(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """The bucket of the n-gram at each character, for each order, and where texts begin.

    Every text is lower-cased and gets a space before and after it. Characters after the
    last one that starts an n-gram have bucket 0 of a table with one more column.
    """
    pad = " " * max(ORDERS)
    padded = [f" {t.lower()}{pad}" for t in texts]
    lengths = np.array([len(t) for t in padded])
    starts = np.cumsum(lengths) - lengths
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    tail = (starts + lengths)[:, None] - np.arange(1, max(ORDERS))[None, :]
    buckets, rolled = [], np.zeros(len(codes), np.uint32)
    for n in range(1, max(ORDERS) + 1):
        rolled = rolled * np.uint32(0x01000193)
        rolled[: len(codes) - n + 1] += codes[n - 1:]
        if n in ORDERS:
            mixed = (rolled + np.uint32(n)) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
            bucket = ((mixed * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BUCKET_BITS)) + np.uint32(1)
            bucket[tail] = 0
            buckets.append(bucket)
    return buckets, starts


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    documents: dict[str, int] = {}
    for batch in batches:
        by_language: dict[str, list[str]] = {}
        for text, language in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
            by_language.setdefault(language, []).append(text)
        for language, texts in by_language.items():
            total = counts.setdefault(language, np.zeros(2**BUCKET_BITS + 1, np.int64))
            documents[language] = documents.get(language, 0) + len(texts)
            for block in _blocks(texts):
                for bucket in _gram_buckets(block)[0]:
                    total += np.bincount(bucket, minlength=len(total))
    for language, total in counts.items():
        total[0] = documents[language]
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([language] * len(used), pa.string()),
            "bucket": pa.array(used, pa.int32()), "n": pa.array(total[used], pa.int64())})


def train(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from all rows of ``labelled(text, lang)``; rows with a null are left out.

    Raises ValueError for more than MAX_LANGUAGES languages, which bounds the matrix.
    """
    usable = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counted = (usable.mapInArrow(_count_grams, "lang string, bucket int, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
               .groupBy("lang").agg(F.collect_list("bucket").alias("bucket"),
                                    F.collect_list("n").alias("n")))
    rows = counted.limit(MAX_LANGUAGES + 1).toArrow().sort_by("lang")
    if rows.num_rows > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    counts = np.zeros((rows.num_rows, 2**BUCKET_BITS + 1))
    for row, (buckets, n) in enumerate(zip(rows["bucket"], rows["n"])):
        counts[row, buckets.values.to_numpy()] = n.values.to_numpy()
    documents, grams = counts[:, 0].copy(), counts + smoothing
    grams[:, 0] = 0
    log_probs = np.log(np.where(grams > 0, grams, 1) / grams.sum(axis=1, keepdims=True))
    log_probs[:, 0] = 0
    return LanguageModel(rows["lang"].to_pylist(), np.log(documents / max(documents.sum(), 1)),
                         log_probs.astype(np.float32))


def classify(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Language and posterior probability of each text.

    A null text, one without a letter, and any text under a model that has learned no
    language is UNKNOWN with probability 0. Ties go to the language that sorts first.
    """
    names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    known = [i for i, t in enumerate(texts) if has_letter(t)] if model.languages else []
    done = 0
    for block in _blocks([texts[i] for i in known]):
        buckets, starts = _gram_buckets(block)
        logs = np.repeat(model.log_priors[:, None], len(block), axis=1)
        for language, table in enumerate(model.log_probs):
            for bucket in buckets:
                logs[language] += np.add.reduceat(table[bucket], starts, dtype=np.float64)
        best = logs.argmax(axis=0)
        share = 1 / np.exp(logs - logs.max(axis=0)).sum(axis=0)
        for i, language, score in zip(known[done:done + len(block)], best, share):
            names[i], scores[i] = model.languages[language], score
        done += len(block)
    return names, scores


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs(doc_id, text)``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = classify(shared.value, batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(scores)],
                ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(score, "doc_id long, lang_pred string, score double"))


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float = 0.0) -> DataFrame:
    """The rows of ``docs`` whose text has a language with a probability of ``min_score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = classify(shared.value, batch["text"].to_pylist())
            yield batch.filter(pa.array(
                [n != UNKNOWN and s >= min_score for n, s in zip(names, scores)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
