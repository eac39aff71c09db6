"""Byte-pair encoding with a segment tree over byte positions.

Every position holds the rank of the pair that begins there, and each node of a segment tree holds the
lowest rank below it, leftmost first. The root names the next merge, and a merge changes three positions, so
it costs a logarithmic number of updates. Words of similar length are merged side by side as array rows.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from wardline.llm._text import SPACE, blocks, expand, map_texts, string_array, text_bytes

# How texts are split before merging; no merge crosses a match.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.iinfo(np.int64).max
CELLS = 1 << 19  # tree leaves handled side by side


@dataclass
class Merges:
    """Pairs of token ids that merge: ``pairs`` (left << 32 | right, sorted) and their ``ranks``.

    ``merged[rank]`` is the token that a merge makes. ``first[b]`` is the token of the single byte b, ``last[b]``
    its token at the end of a word.
    """

    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def __post_init__(self) -> None:
        self.of_bytes = self.rank(self.first[:, None], self.first)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or NONE if it does not merge."""
        wanted = (left << 32) | right
        place = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[place] == wanted, self.ranks[place], NONE)


def merge_table(pairs: np.ndarray, merged: np.ndarray, first: np.ndarray, last: np.ndarray) -> Merges:
    """A merge table from rows of (left, right, rank)."""
    keys = (pairs[:, 0] << 32) | pairs[:, 1]
    order = np.argsort(keys)
    return Merges(keys[order], pairs[order, 2], merged, first, last)


@lru_cache(maxsize=2)
def load_ranks(path: str) -> tuple[Merges, list[bytes]]:
    """The merges and the token bytes of a file that lists base64 tokens with their ranks."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    pairs = [(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items()
              for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
    single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return merge_table(np.array(pairs, dtype=np.int64), np.arange(len(tokens)), single, single), tokens


def _merge(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, table: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of the words at ``starts`` of ``data``, as a matrix with -1 where no token begins."""
    count, leaves = len(starts), 1 << max(0, int(lengths.max() - 1).bit_length())
    column = np.arange(leaves)
    inside = column < lengths[:, None]
    raw = data[np.where(inside, starts[:, None] + column, 0)]
    token = np.where(inside, table.first[raw], -1)
    row = np.arange(count)
    token[row, lengths - 1] = table.last[raw[row, lengths - 1]]
    after = np.broadcast_to(column + 1, (count, leaves)).copy()
    before = np.broadcast_to(column - 1, (count, leaves)).copy()

    def keys(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the pair that begins at a position, with the position as a tie-break."""
        following = after[rows, at]
        paired = following < lengths[rows]
        rank = table.rank(token[rows, at], token[rows, np.where(paired, following, 0)])
        return np.where(paired & (rank < NONE), (rank << 32) | at, NONE)

    tree = np.full((count, 2 * leaves), NONE)
    rank = table.of_bytes[raw[:, :-1], raw[:, 1:]]
    tree[:, leaves:-1] = np.where((column[1:] < lengths[:, None]) & (rank < NONE), (rank << 32) | column[:-1], NONE)
    ending = np.flatnonzero(lengths > 1)
    tree[ending, leaves + lengths[ending] - 2] = keys(ending, lengths[ending] - 2)
    level = leaves
    while level > 1:
        tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
        level //= 2
    row = np.flatnonzero(tree[:, 1] < NONE)
    while len(row):
        left = tree[row, 1] & 0xFFFFFFFF
        right = after[row, left]
        token[row, left] = table.merged[tree[row, 1] >> 32]
        token[row, right] = -1
        following = after[row, right]
        after[row, left] = following
        linked = following < lengths[row]
        before[row[linked], following[linked]] = left[linked]
        tree[row, leaves + right] = NONE
        tree[row, leaves + left] = keys(row, left)
        earlier = np.maximum(before[row, left], 0)
        tree[row, leaves + earlier] = keys(row, earlier)
        rows = np.concatenate([row, row, row])
        node = leaves + np.concatenate([earlier, left, right])
        while node[0] > 1:
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        row = row[tree[row, 1] < NONE]
    return token


def encode_words(words: pa.Array, table: Merges) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all words, one word after another, and the position where each word's begin."""
    data, bounds = text_bytes(words)
    lengths = np.diff(bounds)
    order = np.argsort(lengths, kind="stable")
    order = order[np.searchsorted(lengths[order], 1):]
    counts = np.zeros(len(words), dtype=np.int64)
    parts = [np.zeros(0, dtype=np.int64)]
    first = 0
    while first < len(order):
        longest = 1 << int(lengths[order[first]] - 1).bit_length()
        last = min(int(np.searchsorted(lengths[order], longest, side="right")), first + max(1, CELLS // longest))
        token = _merge(data, bounds[order[first:last]], lengths[order[first:last]], table)
        counts[order[first:last]] = (token >= 0).sum(axis=1)
        parts.append(token[token >= 0])
        first = last
    offsets = np.concatenate([[0], np.cumsum(counts)])
    found = counts[order]
    within = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)
    ids = np.empty(offsets[-1], dtype=np.uint32)
    ids[np.repeat(offsets[:-1][order], found) + within] = np.concatenate(parts)
    return ids, offsets


def id_column(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Rows of little-endian unsigned 32-bit ids, as binary values."""
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])


def _chunks(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Texts cut before every space that follows a word, where no match of the pattern can cross.

    A space after a letter of three bytes, or one that may itself be a space, is left uncut.
    """
    data, bounds = text_bytes(texts)
    cut = np.zeros(len(data) + 1, dtype=bool)
    before = data[:-1]
    cut[1:-1] = (data[1:] == 0x20) & ~SPACE[before]
    wide = np.zeros(len(before), dtype=bool)
    wide[1:] |= data[:-2] == 0xC2
    wide[2:] |= data[:-3] >= 0xE0
    cut[1:-1] &= ~(wide & (before >= 0x80))
    cut[bounds] = True
    ends = np.flatnonzero(cut)
    coded = string_array(data, np.diff(ends)).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary, np.searchsorted(ends, bounds)


def matches(chunks: pa.Array, pattern: str) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All matches of a split pattern, where each chunk's begin, and the chunks in the order that they have here.

    Most chunks are letters, perhaps with a space before and other signs after them, and are cut where the letters
    end. The rest (digits, apostrophes, runs of spaces) go through the pattern itself.
    """
    plain = pc.match_substring_regex(chunks, r"^ ?\p{L}+[^\s\x0b\x{85}\pZ\p{L}\p{N}']*$").to_numpy(zero_copy_only=False)
    simple = chunks.filter(pa.array(plain))
    data, bounds = text_bytes(simple)
    signs = np.diff(text_bytes(pc.list_element(pc.split_pattern_regex(simple, r"\p{L}+"), 1))[1])
    cut = string_array(data, np.column_stack([np.diff(bounds) - signs, signs]).ravel()[
        np.column_stack([np.ones(len(signs), dtype=bool), signs > 0]).ravel()])
    # In these patterns a space is Unicode's White_Space, which the regex module's own \s exceeds.
    split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
    found = [split.findall(c) for c in chunks.filter(pa.array(~plain)).to_pylist()]
    counts = np.concatenate([1 + (signs > 0), np.array([len(f) for f in found], dtype=np.int64)])
    return (pa.concat_arrays([cut, pa.array([word for f in found for word in f], pa.string())]),
            np.concatenate([[0], np.cumsum(counts)]), np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)]))


def encode_chunks(chunks: pa.Array, pattern: str, table: Merges) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all chunks, each match of the pattern encoded by itself, and where each chunk's begin."""
    words, bounds, order = matches(chunks, pattern)
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy()
    ids, offsets = encode_words(coded.dictionary, table)
    ids, offsets = expand(ids, offsets, codes, bounds)
    place = np.argsort(order, kind="stable")
    return expand(ids, offsets, place, np.arange(len(place) + 1))


def encode_texts(texts: pa.Array, table: Merges) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, one after another, and the position where each text's begin."""
    codes, chunks, rows = _chunks(texts)
    return expand(*encode_chunks(chunks, SPLIT_PATTERN, table), codes, rows)


def encode(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text with the merges of the file ``ranks``.

    Returns the key and ``ids``, the token ids as little-endian unsigned 32-bit integers in one binary value.
    A null or empty text has no ids. Special tokens in a text are ordinary text. Repeated rows each get a row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = load_ranks(ranks)[0]
        for batch, texts in blocks(batches, "text"):
            ids, bounds = encode_texts(texts, table)
            yield pa.RecordBatch.from_arrays([batch.column("id"), id_column(ids, bounds)], ["id", "ids"])

    return map_texts(docs, key, text, run, "ids binary")


def decode(encoded: DataFrame, ranks: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The bytes behind every row of ids, as ``decoded``; null ids decode to no bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = load_ranks(ranks)[1]
        for batch in batches:
            texts = [b"".join([tokens[i] for i in np.frombuffer(row or b"", dtype="<u4").tolist()])
                     for row in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text"), pa.array(texts, pa.binary())],
                                             ["id", "ids", "decoded"])

    return map_texts(encoded, key, ids, run, "ids binary, decoded binary")
