"""Arrow text columns cut into words, lines and sentences without one Python object per word.

Operators that read text run inside ``mapInArrow``. Each block of documents becomes one array of piece
numbers and the block's distinct pieces, so anything costly (a regular expression, a tokenizer, a lookup)
runs once per distinct piece and everything else is array arithmetic over whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wardline.session import checkpoint_dir

# Text bytes handled at once; a longer single text is a block of its own and is never cut.
BLOCK_BYTES = 6 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
NEWLINE = np.zeros(256, dtype=bool)
NEWLINE[0x0A] = True
# By code point / 64: Thai to Burmese, Khmer, Chinese and Japanese.
UNSPACED = np.zeros(1024, dtype=bool)
for _first, _last in ((0x0E00, 0x107F), (0x1780, 0x17FF), (0x3000, 0x9FFF), (0xF900, 0xFAFF)):
    UNSPACED[_first >> 6:(_last >> 6) + 1] = True


@dataclass
class Pieces:
    """``codes`` number the pieces of all texts in order, ``values`` are the distinct pieces.

    Text i owns ``codes[rows[i]:rows[i + 1]]``. ``begin`` and ``end`` are byte positions in ``data``.
    """

    codes: np.ndarray
    values: pa.Array
    rows: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    @property
    def owner(self) -> np.ndarray:
        """The text of every piece."""
        return np.repeat(np.arange(len(self.rows) - 1), self.counts)


def blocks(batches: Iterator[pa.RecordBatch], text: str, limit: int = BLOCK_BYTES) -> Iterator[tuple]:
    """(rows, their texts) in slices of about ``limit`` text bytes; a null text reads as empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column(text).cast(pa.string()), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            used = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, used + limit, side="right")))
            yield batch.slice(first, last - first), texts.slice(first, last - first)
            first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the position where each text begins (and the last ends)."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def string_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Strings of the given byte lengths, cut from ``data`` one after another."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.StringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data)))


def _unspaced(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each character of a script written without spaces begins and ends in UTF-8 bytes."""
    begin = np.flatnonzero(data >= 0xE0)
    lead, second = data[begin].astype(np.int64), data[begin + 1]
    long = lead >= 0xF0
    alone = np.where(long, (lead == 0xF0) & (second >= 0xA0), UNSPACED[(lead & 0x0F) << 6 | second & 0x3F])
    return begin[alone], begin[alone] + np.where(long, 4, 3)[alone]


def runs(texts: pa.Array, outside: np.ndarray, characters: bool = False) -> Pieces:
    """Every maximal run of bytes that ``outside`` does not mark: words with SPACE, lines with NEWLINE.

    With ``characters``, each character of a script written without spaces is a piece of its own.
    """
    data, bounds = text_bytes(texts)
    solid = ~outside[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    if characters:
        for at in _unspaced(data):
            edge[at] = True
    after_gap = np.ones(len(data), dtype=bool)
    after_gap[1:] = ~solid[:-1]
    before_gap = np.ones(len(data), dtype=bool)
    before_gap[:-1] = ~solid[1:]
    begin = np.flatnonzero(solid & (after_gap | edge[:-1]))
    end = np.flatnonzero(solid & (before_gap | edge[1:])) + 1
    coded = string_array(data[solid], end - begin).dictionary_encode()
    return Pieces(coded.indices.to_numpy(), coded.dictionary, np.searchsorted(begin, bounds), begin, end, data)


def recoded(pieces: Pieces, values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Codes and distinct values after each distinct piece is replaced by its entry in ``values``."""
    coded = values.dictionary_encode()
    return coded.indices.to_numpy()[pieces.codes], coded.dictionary


def row_sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The sum of ``values`` over each ``rows[i]:rows[i + 1]``, zero for an empty range."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), dtype=np.result_type(values, np.int64))
    np.cumsum(values, axis=0, out=total[1:])
    return total[rows[1:]] - total[rows[:-1]]


def expand(flat: np.ndarray, offsets: np.ndarray, codes: np.ndarray, rows: np.ndarray) -> tuple:
    """``flat[offsets[c]:offsets[c + 1]]`` for each c of ``codes``, and where each row's part begins.

    Row i owns ``codes[rows[i]:rows[i + 1]]``.
    """
    lengths = np.diff(offsets)[codes]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    steps = np.repeat((offsets[:-1][codes] - ends[:-1]).astype(np.int32), lengths)
    steps += np.arange(len(steps), dtype=np.int32)
    return flat[steps], ends[rows]


def repeated_windows(codes: np.ndarray, rows: np.ndarray, width: int) -> np.ndarray:
    """Marks each piece that lies in a window of ``width`` pieces found twice or more in its text."""
    n = len(codes)
    change = np.zeros(n + 1, dtype=np.int64)
    if n >= width:
        owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
        mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        key = owner[:n - width + 1].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        for k in range(width):
            key = (key ^ mixed[k:n - width + 1 + k]) * np.uint64(0xBF58476D1CE4E5B9)
            key ^= key >> np.uint64(29)
        whole = np.flatnonzero(owner[:n - width + 1] == owner[width - 1:])
        order = np.argsort(key[whole])
        ordered = key[whole][order]
        same = np.zeros(len(order), dtype=bool)
        same[1:] = ordered[1:] == ordered[:-1]
        same[:-1] |= same[1:]
        first = whole[order[same]]
        change += np.bincount(first, minlength=n + 1) - np.bincount(first + width, minlength=n + 1)
    return np.cumsum(change[:-1]) > 0


def map_texts(docs: DataFrame, key: str, text: str, work: Callable, result: str) -> DataFrame:
    """The key and the columns ``result`` (a DDL list) that ``work`` makes of Arrow batches with ``id`` and ``text``.

    The key passes through unread and may have any type, a struct of the whole row included.
    """
    schema = StructType([StructField("id", docs.schema[key].dataType), *StructType.fromDDL(result)])
    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        work, schema).withColumnRenamed("id", key)


BITMAP_BYTES = 4096  # of one bitmap, which covers 32768 neighbouring keys
BITMAPS_TOGETHER = 32 << 20  # bytes of bitmaps that every task may hold


def among(docs: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``docs`` whose whole-number key occurs in ``keys``, each once however often it occurs there.

    The keys go to the documents as exact bitmaps, so texts are not shuffled. Keys too far apart for bitmaps of 32 MB in all are
    joined in the usual way. A null key is in no set.
    """
    checkpoint_dir(docs.sparkSession)
    wanted = keys.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("wanted"))
    bitmaps = wanted.groupBy(F.bitmap_bucket_number("wanted").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("wanted")).alias("bits")).checkpoint()
    if bitmaps.count() * BITMAP_BYTES > BITMAPS_TOGETHER:
        return docs.join(wanted, F.col(key) == F.col("wanted"), "left_semi")
    rows = docs.select(F.struct("*").alias("row"), F.col(key).cast("long").alias("wanted"))
    place = F.bitmap_bit_position("wanted")
    byte = F.conv(F.hex(F.substring("bits", (1 + F.floor(place / 8)).cast("int"), F.lit(1))), 16, 10).cast("int")
    held = F.getbit(byte, (place % 8).cast("int")) == 1
    return rows.withColumn("bucket", F.bitmap_bucket_number("wanted")).join(F.broadcast(bitmaps), "bucket").filter(
        held).select("row.*")


def class_shares(rows: DataFrame, label: Column, per_class: int) -> dict:
    """For every label, the share of its rows that leaves about ``per_class`` of them."""
    sizes = rows.filter(label.isNotNull()).groupBy(label.alias("label")).count().collect()
    return {r["label"]: min(1.0, per_class / r["count"]) for r in sizes}


def sampled(label: Column, key: Column, shares: dict, seed: int = 0) -> Column:
    """True for the rows that the shares of ``class_shares`` keep, chosen by a hash of ``key``."""
    place = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 30)) / float(1 << 30)
    if not shares:
        return F.lit(False)
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[label]
    return F.coalesce(place < share, F.lit(False))


def known_labels(labels: DataFrame, key: str, label: str) -> DataFrame:
    """``key`` and ``label`` of every key labelled 0 or 1; one labelled more than once takes its highest label."""
    return labels.filter(F.col(key).isNotNull() & F.col(label).isin(0, 1)).groupBy(key).agg(
        F.max(label).cast("int").alias("label"))


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, per_class: int) -> DataFrame:
    """``key``, ``text`` and ``label`` of about ``per_class`` documents of each of the labels 0 and 1.

    A key labelled more than once takes its highest label; null keys and labels are left out. The chosen labels
    are broadcast, as ``per_class`` bounds them, so the documents are read once and not shuffled.
    """
    known = known_labels(labels, key, label)
    shares = class_shares(known, F.col("label"), per_class)
    chosen = known.filter(sampled(F.col("label"), F.col(key), shares))
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(
        F.broadcast(chosen.withColumnRenamed(key, "key")), "key")
