"""Repeated passages removed from texts, found by hashing runs of consecutive sentences.

Every run of a few sentences is hashed, and equal hashes are counted over all texts. The run that comes first, by
document, keeps its text; the sentences of every later one go. A sentence also ends at a comma, colon or semicolon, as
a passage copied into the middle of long sentences may hold no whole one. Where sentences are too long even so, runs
of a fixed number of words begin at words picked by a hash of the text itself, the same in every copy. In scripts
written without spaces, such as Chinese or Thai, each character counts as a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wardline.llm._text import SPACE, Pieces, blocks, row_sums, runs, text_bytes

SENTENCES = 2
MIN_WORDS = 25  # a run goes on until it has so many; fewer may repeat by chance
WINDOW = 2 * MIN_WORDS - 1  # as many repeated words in a row always hold a run
STEP = 0x9E3779B97F4A7C15
SENTENCE_END = r"""[.!?…。！？,;:]["')\]»”’]*$"""


def _sentences(texts: pa.Array) -> tuple[Pieces, np.ndarray, np.ndarray]:
    """The words of all texts, the word that begins each sentence, and where each text's sentences begin.

    A sentence ends with a word that closes one, or with its line.
    """
    words = runs(texts, SPACE, characters=True)
    if not len(words.codes):
        return words, np.zeros(0, dtype=np.int64), np.zeros(len(texts) + 1, dtype=np.int64)
    closes = pc.match_substring_regex(words.values, SENTENCE_END).to_numpy(zero_copy_only=False)[words.codes]
    lines = np.concatenate([[0], np.cumsum(words.data == 0x0A)])
    begins = np.ones(len(words.codes), dtype=bool)
    begins[1:] = closes[:-1] | (lines[words.begin[1:]] > lines[words.end[:-1]])
    begins[words.rows[:-1][words.counts > 0]] = True
    first = np.flatnonzero(begins)
    return words, first, np.searchsorted(first, words.rows)


def _run_ends(words: Pieces, first: np.ndarray, rows: np.ndarray, sentences: int) -> np.ndarray:
    """For the run that begins at each sentence, the sentence after its last; 0 if the text ends before."""
    place = np.arange(len(first))
    ends = np.searchsorted(np.append(first, len(words.codes)), first + MIN_WORDS)
    ends = np.maximum(ends, place + sentences)
    return np.where(ends <= np.repeat(rows[1:], np.diff(rows)), ends, 0)


def _least(values: np.ndarray) -> np.ndarray:
    """The least of every MIN_WORDS values in a row."""
    width = 1
    while 2 * width <= MIN_WORDS:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = MIN_WORDS - width
    return np.minimum(values[:len(values) - rest], values[rest:])


def _picked(words: Pieces, first: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The words that begin a run of exactly MIN_WORDS words, where sentences are too long to make runs.

    ``hashes`` has the hash of the MIN_WORDS words from each word on. Of every WINDOW words in a row that hold no run of
    sentences, the run with the least hash is picked. That depends on these words alone, so all copies pick the same.
    """
    n = len(words.codes)
    picked = np.zeros(n, dtype=bool)
    begin, end = words.rows[:-1], words.rows[1:]
    sentence_runs = np.concatenate([[0], np.cumsum(ends > 0)])[np.searchsorted(first, words.rows)]
    short = (end - begin >= MIN_WORDS) & (end - begin < WINDOW) & (np.diff(sentence_runs) == 0)
    picked[begin[short]] = picked[end[short] - MIN_WORDS] = True
    if n >= WINDOW:
        at = np.arange(n - WINDOW + 1)
        stop = np.append(np.where(ends > 0, np.append(first, n)[ends], 2 * n + WINDOW), 2 * n + WINDOW)
        begins = np.zeros(n, dtype=np.int64)
        begins[first] = 1
        bare = stop[np.cumsum(begins)[at]] >= at + WINDOW
        bare &= words.owner[at] == words.owner[at + WINDOW - 1]
        low = np.uint64(0xFFFFFFFF)
        least = _least(hashes & ~low | np.arange(len(hashes), dtype=np.uint64)) & low
        picked[least[at[bare]].astype(np.int64)] = True
        # A text's own first and last words, so that a copy of the whole text goes whole.
        whole = end - begin >= WINDOW
        picked[begin[whole][bare[begin[whole]]]] = True
        picked[end[whole][bare[end[whole] - WINDOW]] - MIN_WORDS] = True
    start = np.flatnonzero(picked)
    # Where a few words repeat over and over, one run in about MIN_WORDS / 2 words covers them all.
    same = np.zeros(len(start), dtype=bool)
    same[1:] = (hashes[start[1:]] == hashes[start[:-1]]) & (np.diff(start) < MIN_WORDS)
    same[1:] &= words.owner[start[1:]] == words.owner[start[:-1]]
    step = (start - start[np.maximum.accumulate(np.where(same, 0, np.arange(len(start))))]) // (MIN_WORDS // 2)
    spare = np.zeros(len(start), dtype=bool)
    spare[1:-1] = same[1:-1] & same[2:] & (step[1:-1] == step[:-2]) & (np.diff(start)[1:] < MIN_WORDS // 2)
    return start[~spare]


def _run_hashes(words: Pieces, first: np.ndarray, rows: np.ndarray, sentences: int) -> tuple:
    """Every run within one text: its text, its place there, its first word and its hash over its words.

    The place is the number of its first sentence, or -1 - the number of its first word if it is not made of sentences.
    The hash is a polynomial over 64-bit word hashes, so sums up to each word give that of any run.
    """
    ends = _run_ends(words, first, rows, sentences)
    at = np.flatnonzero(ends)
    word = np.array([xxhash.xxh64_intdigest(w) for w in words.values.to_pylist()], dtype=np.uint64)[words.codes]
    power = np.cumprod(np.full(len(word), STEP, dtype=np.uint64))
    back = np.cumprod(np.full(len(word), pow(STEP, -1, 1 << 64), dtype=np.uint64))
    total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(word * power, dtype=np.uint64)])
    start, end = first[at], np.append(first, len(word))[ends[at]]
    equal = (total[MIN_WORDS:] - total[:-MIN_WORDS]) * back[:max(0, len(word) - MIN_WORDS + 1)]
    picked = _picked(words, first, ends, equal)
    begin = np.concatenate([start, picked])
    owner = np.searchsorted(words.rows, begin, side="right") - 1
    place = np.concatenate([at - rows[owner[:len(at)]], words.rows[owner[len(at):]] - picked - 1])
    # Inverted, so that a run of sentences with as many words is not taken for a second copy.
    return owner, place, begin, np.concatenate([(total[end] - total[start]) * back[start], ~equal[picked]])


def _gone(words: Pieces, first: np.ndarray, rows: np.ndarray, sentences: int, later: pa.Array) -> np.ndarray:
    """Marks the words in the runs at the places ``later`` of each text.

    A run that is not made of sentences counts only if it touches none that go whole.
    """
    n = len(words.codes)
    owner, place = pc.list_parent_indices(later).to_numpy(), later.flatten().to_numpy().astype(np.int64)

    def covered(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return np.cumsum(np.bincount(start, minlength=n + 1) - np.bincount(end, minlength=n + 1))[:n] > 0

    whole = place >= 0
    start = rows[owner[whole]] + place[whole]
    gone = covered(first[start], np.append(first, n)[_run_ends(words, first, rows, sentences)[start]])
    start = words.rows[owner[~whole]] - place[~whole] - 1
    before = np.concatenate([[0], np.cumsum(gone)])
    start = start[before[start + MIN_WORDS] == before[start]]
    return gone | covered(start, start + MIN_WORDS)


def remove_repeats(docs: DataFrame, sentences: int = SENTENCES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every sentence in a run of ``sentences`` that an earlier document, or the same text before, has too.

    Returns all columns of ``docs`` with the shortened text, and ``removed_sentences``, which replaces a column of that
    name. Documents come in the order
    of their key. A run shorter than 25 words takes in the sentences after it until it has them. Runs are compared
    word by word, whatever white space is between. Where 49 words in a row hold no such run, 25 of them are compared and
    go without the rest of their sentence, which then counts as removed.
    What remains of a text is unchanged; one without repeats, a null and an empty text stay as they are, and a text
    that repeats whole becomes empty. Rows with one key count as one document: they keep what they share.
    """
    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            words, first, rows = _sentences(texts)
            owner, at, begin, hashes = _run_hashes(words, first, rows, sentences)
            order = np.lexsort([begin, hashes, owner])
            again = np.zeros(len(at), dtype=bool)
            again[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
            # A few words over and over are no second copy of a passage.
            again[order[1:]] &= (at[order[1:]] >= 0) | (np.diff(begin[order]) >= MIN_WORDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(owner)), batch.column("sum").take(pa.array(owner)),
                 pa.array(at.astype(np.int32)), pa.array(hashes.view(np.int64)), pa.array(again)],
                ["id", "sum", "at", "hash", "again"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in blocks(iter([batch]), "text"):
                words, first, rows = _sentences(texts)
                gone = _gone(words, first, rows, sentences, part.column("later"))
                removed = row_sums(row_sums(gone, np.append(first, len(gone))) > 0, rows)
                bounds = text_bytes(texts)[1]
                result = part.column("text").to_pylist()
                for i in np.flatnonzero(removed).tolist():
                    begins = np.append(words.begin[words.rows[i]:words.rows[i + 1]], bounds[i + 1])
                    begins[0] = bounds[i]
                    left = np.concatenate([[False], ~gone[words.rows[i]:words.rows[i + 1]], [False]])
                    edges = begins[np.flatnonzero(left[1:] != left[:-1])].tolist()
                    result[i] = b"".join([words.data[a:b].tobytes() for a, b in zip(
                        edges[::2], edges[1::2], strict=True)]).decode()
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(result, pa.string()), pa.array(removed)], ["row", "text", "removed"])

    # A text is found again by its key and checksum, so rows that share a key keep their own positions.
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("id"), F.col(text).alias("text"),
                       F.crc32(F.col(text).cast("binary")).alias("sum"))
    found = rows.select("id", "sum", "text").mapInArrow(spans, StructType([
        StructField("id", docs.schema[key].dataType), *StructType.fromDDL("sum long, at int, hash long, again boolean")]))
    repeated = found.groupBy("hash").agg(F.min("id").alias("origin"), F.count(F.lit(1)).alias("n")).filter(
        "n > 1").select("hash", "origin")
    later = found.join(repeated, "hash").filter(F.col("again") | ~F.col("id").eqNullSafe(F.col("origin"))).groupBy(
        F.col("id").alias("later_id"), F.col("sum").alias("later_sum")).agg(F.collect_set("at").alias("later"))
    marked = rows.join(later, F.col("id").eqNullSafe(F.col("later_id")) & (F.col("sum") == F.col("later_sum")), "left")
    schema = StructType([StructField("row", docs.schema), StructField("text", StringType()),
                         StructField("removed", LongType())])
    shortened = marked.select("row", "text", "later").mapInArrow(cut, schema)
    return shortened.select(*[F.col("text").alias(c) if c == text else F.col("row")[c].alias(c)
                              for c in docs.columns if c != "removed_sentences"],
                            F.col("removed").alias("removed_sentences"))
