"""Quality rules: surface limits, and how much more a text resembles trusted texts than the corpus at large.

Texts are sequences of byte n-grams hashed into a fixed number of buckets. One multinomial is learned from
trusted texts, one from the whole corpus. A text's log-likelihood ratio between them, divided by its n-grams, is
compared with one threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm._surface import surface_counts
from wardline.llm._text import blocks, map_texts, row_sums, text_bytes

ORDER = 4  # bytes in an n-gram
BUCKETS = 1 << 16
SMOOTHING = 1 << 14  # n-grams of the corpus mixed into the trusted counts
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_RATIO = -0.5  # nats for each n-gram


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram, and where each text's n-grams begin."""
    data, bounds = text_bytes(texts)
    hashed = np.zeros(max(0, len(data) - ORDER + 1), dtype=np.uint32)
    for i in range(ORDER):
        hashed = (hashed ^ data[i:i + len(hashed)]) * np.uint32(0x9E3779B1)
        hashed ^= hashed >> np.uint32(15)
    inside = np.ones(len(hashed) + 1, dtype=bool)
    for i in range(1, ORDER):  # n-grams that would run into the next text
        inside[np.clip(bounds[1:] - i, 0, len(hashed))] = False
    inside = inside[:-1]
    rows = np.concatenate([[0], np.cumsum(inside)])[np.minimum(bounds, len(hashed))]
    return (hashed % np.uint32(BUCKETS))[inside], rows


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the column ``text``; each task sends one row a bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for _, block in blocks(batches, "text"):
            total += np.bincount(_buckets(block)[0], minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": found, "n": total[found]})

    counts = np.zeros(BUCKETS)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def trusted_ratio(trusted: DataFrame, corpus: DataFrame) -> np.ndarray:
    """The log ratio of each bucket's probability in trusted texts to that in all texts of the corpus."""
    good, every = ngram_counts(trusted), ngram_counts(corpus)
    background = (every + 1) / (every.sum() + BUCKETS)
    return np.log((good + SMOOTHING * background) / (good.sum() + SMOOTHING)) - np.log(background)


def apply_quality_rules(docs: DataFrame, ratio: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Judge every whole text by the surface limits and by the ratio of ``trusted_ratio``.

    Returns the key, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (fewer than 10 words, or over a fifth of them in repeated five-word windows), ``ratio`` and
    ``kept``. A null or empty text has zeros and fails. Equal texts get equal results; repeated rows stay.
    """
    names = {"n_words": "words", "word_chars": "word_chars", "n_symbols": "symbols", "n_dup_lines": "dup_lines",
             "n_repeat_words": "repeat_words"}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            counts = surface_counts(texts)
            failed = (counts["words"] < MIN_WORDS) | (
                100 * counts["repeat_words"] > MAX_REPEATED_PERCENT * counts["words"])
            found, rows = _buckets(texts)
            mean = row_sums(ratio[found], rows) / np.maximum(np.diff(rows), 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(counts[c].astype(np.int64)) for c in names.values()),
                 pa.array(failed), pa.array(mean), pa.array(~failed & (mean >= MIN_RATIO))],
                ["id", *names, "base_failed", "ratio", "kept"])

    return map_texts(docs, key, text, judge, f"{' long, '.join(names)} long, base_failed boolean, ratio double, kept boolean")
