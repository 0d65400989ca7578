"""Token counts of the fields and lines of documents, from one encoding of the whole.

The fields of a document are joined by line breaks and encoded once. A byte-level token
stands for a fixed number of bytes, so the tokens' places follow from their lengths, and an
interval search maps each to the section it lies in. A token that crosses a boundary counts
for the section of its first byte. A section's own line break belongs to it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary's texts were split before its merges were learned.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """A file of byte-level token ranks; by default the 50k one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def section_counts(text: str, encoding, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and tokens of each line of ``text``."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    starts = np.concatenate([[0], np.flatnonzero(data == 10) + 1])
    sizes = lengths[encoding.encode_ordinary(text)] if text else np.zeros(0, np.int64)
    sections = np.searchsorted(starts, np.cumsum(sizes) - sizes, "right") - 1
    return np.diff(starts, append=len(data)), np.bincount(sections, minlength=len(starts))


def count_tokens(docs: DataFrame, ranks: dict[bytes, int], fields: list[str]) -> DataFrame:
    """``doc_id, field, line, n_bytes, n_tokens``: a row for each line of each field.

    ``line`` counts from 0. A null or empty field is one empty line. The counts of a row of
    ``docs`` add up to the tokens of its joined fields.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={})
        lengths = np.zeros(max(shared.value.values()) + 1, np.int64)
        lengths[list(shared.value.values())] = [len(token) for token in shared.value]
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                found: list[tuple] = []
                for row in zip(*(part.column(i).to_pylist() for i in range(part.num_columns))):
                    texts = [t or "" for t in row[1:]]
                    sizes, tokens = section_counts("\n".join(texts), encoding, lengths)
                    lines = [t.count("\n") + 1 for t in texts]
                    found.append((np.repeat(np.array([row[0]], object), len(sizes)), np.repeat(fields, lines),
                                  np.concatenate([np.arange(n) for n in lines]), sizes, tokens))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c), t) for c, t in zip(zip(*found), (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))],
                    ["doc_id", "field", "line", "n_bytes", "n_tokens"])

    columns = [F.col(f).cast("string").alias(f"field{i}") for i, f in enumerate(fields)]
    return docs.select(F.col("doc_id").cast("long"), *columns).mapInArrow(
        count, "doc_id long, field string, line int, n_bytes long, n_tokens long")
