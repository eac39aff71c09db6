"""Packing token streams into fixed windows, cut where a document or a sentence ends.

Documents keep their order. Of all ways to cut their tokens into windows, dynamic programming picks the one with
the least padding plus penalties for cuts inside a document. The best earlier cut for each position is
the lowest of a sliding range, which a monotone queue keeps at its front.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wardline.llm._text import SPACE, blocks, expand, map_texts, runs
from wardline.llm.bpe import Merges, encode_chunks, id_column, merge_table

SENTENCE_COST = 16  # padding tokens worth accepting to end a window with a document, not a sentence
INNER_COST = 64  # the same for a cut inside a sentence
INNER_STEP = 64  # tokens between possible cuts inside a sentence longer than this
SENTENCE_END = r"""[.!?…。！？]["')\]»”’]*$"""
TASK_SEQUENCES = 1 << 40  # sequence ids that each task may give


@lru_cache(maxsize=2)
def load_word_merges(path: str) -> tuple[Merges, str]:
    """The merges and the split pattern of a tokenizer file whose words end in a marked token."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    vocabulary, mark = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
    # Byte-level vocabularies write a printable byte as its own character and number the others from 256.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    letter = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
    pairs = [(vocabulary[a], vocabulary[b], i) for i, (a, b) in enumerate(spec["model"]["merges"])]
    table = merge_table(
        np.array(pairs, dtype=np.int64),
        np.array([vocabulary[a + b] for a, b in spec["model"]["merges"]]),
        np.array([vocabulary[letter[b]] for b in range(256)]),
        np.array([vocabulary[letter[b] + mark] for b in range(256)]))
    return table, spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]


def choose_cuts(positions: list[int], costs: list[int], window: int, more: bool = False) -> list[int]:
    """The indices of the cheapest cuts, first and last position included.

    ``positions`` rise by at most ``window`` from one to the next. Every window costs its padding and every
    cut its entry in ``costs``; as padding is the windows' room less all tokens, only windows and costs count.
    With ``more`` to come, the last window can still be filled, so it has no padding.
    """
    total = [0] * len(positions)
    previous = [0] * len(positions)
    queue = deque([0])
    for j in range(1, len(positions)):
        first = positions[j] - window
        while positions[queue[0]] < first:
            queue.popleft()
        previous[j] = queue[0]
        total[j] = cost = total[queue[0]] + window + costs[j]
        while queue and total[queue[-1]] >= cost:
            queue.pop()
        queue.append(j)
    if more and len(positions) > 1:
        first = bisect_left(positions, positions[-1] - window)
        previous[-1] = min(range(first, len(positions) - 1), key=lambda i: total[i] - positions[i])
    cuts = [len(positions) - 1]
    while cuts[-1]:
        cuts.append(previous[cuts[-1]])
    return cuts[::-1]


def _tokens(texts: pa.Array, table: Merges, pattern: str, end_id: int) -> tuple:
    """All ids, where each document's begin, and the positions where a sentence ends."""
    words = runs(texts, SPACE)
    composed = pa.array([normalize("NFC", w) for w in words.values.to_pylist()], pa.string())
    normal = pc.utf8_lower(pc.replace_substring(composed, "İ", "i̇"))
    ids, offsets = encode_chunks(normal, pattern, table)
    ids, offsets = np.append(ids, np.uint32(end_id)), np.append(offsets, len(ids) + 1)
    following = np.append(words.data, np.uint8(0))[words.end]
    closes = pc.match_substring_regex(words.values, SENTENCE_END).to_numpy(zero_copy_only=False)
    sentence = closes[words.codes] | (following == 0x0A)
    last = words.rows[1:][words.counts > 0] - 1
    sentence[last] = False
    codes = np.insert(words.codes, words.rows[1:], len(normal))
    sentence = np.insert(sentence, words.rows[1:], False)
    rows = words.rows + np.arange(len(words.rows))
    flat, bounds = expand(ids, offsets, codes, rows)
    ends = np.cumsum(np.diff(offsets)[codes])
    return flat, bounds, ends[sentence]


class Stream(NamedTuple):
    """Token ids still to be packed, from position 0 on. A document begun in an earlier window starts below 0."""

    keys: pa.Array
    ids: np.ndarray
    documents: np.ndarray  # where each document starts, and the end of the last
    sentences: np.ndarray  # where a sentence ends

    def then(self, other: Stream) -> Stream:
        n = len(self.ids)
        return Stream(pa.concat_arrays([self.keys, other.keys]), np.concatenate([self.ids, other.ids]),
                      np.concatenate([self.documents[:-1], other.documents + n]), np.concatenate([self.sentences, other.sentences + n]))

    def since(self, position: int) -> Stream:
        first = int(np.searchsorted(self.documents, position, side="right")) - 1
        return Stream(self.keys.take(pa.array(range(first, len(self.keys)))), self.ids[position:].copy(), self.documents[first:] - position,
                      self.sentences[self.sentences > position] - position)


def window_cuts(stream: Stream, window: int) -> np.ndarray:
    """Where the windows over a stream begin, and the end of the last, which later documents may fill."""
    documents = np.maximum(stream.documents, 0)
    positions = np.concatenate([documents, stream.sentences])
    costs = np.repeat([0, SENTENCE_COST], [len(documents), len(stream.sentences)])
    positions, kept = np.unique(positions, return_index=True)
    costs = costs[kept]
    extra = np.maximum((np.diff(positions) - 1) // INNER_STEP, 0)
    within = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    inner = np.repeat(positions[:-1], extra) + INNER_STEP * within
    order = np.argsort(np.concatenate([positions, inner]), kind="stable")
    positions = np.concatenate([positions, inner])[order]
    costs = np.concatenate([costs, np.full(len(inner), INNER_COST)])[order]
    return positions[choose_cuts(positions.tolist(), costs.tolist(), window, more=True)]


def _pieces(stream: Stream, cuts: np.ndarray, sequence: int) -> pa.RecordBatch:
    """One row for each piece of a document between the first and the last cut."""
    documents = stream.documents
    bounds = np.union1d(cuts, documents[(documents > 0) & (documents < cuts[-1])])
    begin, length = bounds[:-1], np.diff(bounds)
    owner = np.searchsorted(documents, begin, side="right") - 1
    place = np.searchsorted(cuts, begin, side="right") - 1
    return pa.RecordBatch.from_arrays(
        [stream.keys.take(pa.array(owner)), pa.array(begin - documents[owner]), pa.array(length),
         pa.array(np.diff(documents)[owner]), pa.array(sequence + place), pa.array(begin - cuts[place]),
         id_column(stream.ids, bounds)],
        ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def pack_batches(batches: Iterator[pa.RecordBatch], table: Merges, pattern: str, window: int, end_id: int,
                 sequence: int) -> Iterator[pa.RecordBatch]:
    """Pieces of the documents in ``batches`` (``id`` and ``text``), in sequences numbered from ``sequence`` on.

    Blocks of text are packed one after another; what the last window of a block holds goes on to the next block.
    """
    waiting = None
    for batch, texts in blocks(batches, "text"):
        stream = Stream(batch.column("id"), *_tokens(texts, table, pattern, end_id))
        stream = waiting.then(stream) if waiting else stream
        cuts = window_cuts(stream, window)[:-1]
        if len(cuts) > 1:
            yield _pieces(stream, cuts, sequence)
        sequence += len(cuts) - 1
        waiting = stream.since(int(cuts[-1]))
    if waiting:
        rest = len(waiting.ids)
        powers = [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]
        yield _pieces(waiting, np.cumsum([0, *powers]), sequence)


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Tokenize whole documents and lay them into sequences of at most ``window`` tokens.

    Every document is its tokens and then ``end_id``; a null or empty text is that id alone. Each task packs
    the documents it reads, in their order, so nothing is shuffled; its very last window, which nothing fills, is cut into
    lengths that are powers of two. Returns one row for each piece of a document in
    a sequence: the key, ``start`` and ``length`` in the document, ``doc_tokens``, ``sequence_id``, ``offset`` in
    the sequence and ``ids`` (little-endian unsigned 32-bit integers). Repeated rows are packed each by itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, pattern = load_word_merges(tokenizer)
        yield from pack_batches(batches, table, pattern, window, end_id, TaskContext.get().partitionId() * TASK_SEQUENCES)

    return map_texts(docs, key, text, run, "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
