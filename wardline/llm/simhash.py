"""Near-duplicate texts by SimHash fingerprints, paired exactly with vantage-point shards.

A fingerprint is split into parts, each with a vantage point of its own. The Hamming distances to these points are a
fingerprint's path through a tree, and its leaves are the shards. By the triangle inequality the distances of two
fingerprints to a vantage point differ by no more than the fingerprints do in that part, so the differences over
all parts add up to at most the number of bits allowed. A fingerprint is therefore compared with its own
shard and with the few shards within that bound; all other branches are pruned without losing a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm._text import blocks, map_texts, row_sums
from wardline.operators.common import connected_components
from wardline.session import checkpoint_dir

HASH_SEED = 42
VANTAGE = 0x9E3779B97F4A7C15 - (1 << 64)  # one 64-bit word; each part's bits are the vantage point of that part
PER_SHARD = 300  # fingerprints expected in the fullest shard
PART_LIMIT = 8


def fingerprints(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The 64-bit SimHash of every whole text, as a signed long.

    A-Z are lower-cased, words are split at ASCII white space, and every run of ``shingle`` words, repeats
    included, is hashed with its words joined by one space; a shorter text is one run. A bit is 1 if more than half of
    the hashes have it. A null text or one without a word has fingerprint 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch, texts in blocks(batches, "text", 4 << 20):
            words = [t.encode().lower().split() for t in texts.to_pylist()]
            counts = np.array([max(1, len(w) - shingle + 1) if w else 0 for w in words], dtype=np.int64)
            hashes = np.empty(counts.sum(), dtype=np.uint64)
            at = 0
            for own, n in zip(words, counts.tolist(), strict=True):
                if n:
                    joined = b" ".join(own)
                    ends = np.cumsum([len(w) + 1 for w in own])
                    begins = [0, *ends[:n - 1].tolist()]
                    stops = (ends[min(shingle, len(own)) - 1:] - 1).tolist()
                    hashes[at:at + n] = [digest(joined[a:b], HASH_SEED) for a, b in zip(begins, stops, strict=True)]
                    at += n
            rows = np.concatenate([[0], np.cumsum(counts)])
            prints = np.zeros(len(words), dtype=np.uint64)
            for bit in range(64):
                ones = row_sums((hashes >> np.uint64(bit)) & np.uint64(1) == 1, rows)
                prints |= (2 * ones > counts).astype(np.uint64) << np.uint64(bit)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    return map_texts(docs, key, text, run, "fingerprint long")


def _parts(prints: int) -> list[int]:
    """Masks that split 64 bits into so many parts that the fullest shard is expected to stay small."""
    for parts in range(2, PART_LIMIT + 1):
        size = 64 // parts
        fullest = (2 / (np.pi * size)) ** (parts / 2)  # of random fingerprints, those halfway from every vantage point
        if prints * fullest <= PER_SHARD:
            break
    edges = [64 * i // parts for i in range(parts + 1)]
    return [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]


def _signed(word: int) -> int:
    return word - (1 << 64) if word >> 63 else word


def close_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """All pairs (a, b) of different fingerprints in the column ``fingerprint`` that differ in few enough bits.

    ``prints`` holds every fingerprint once. A shard's number has one digit for each vantage point, the distance to
    it, so the shards within the bound lie at fixed differences from a fingerprint's own. Each pair is found
    from the side with the lower shard.
    """
    masks = _parts(prints.count())
    digit = 64 // len(masks) + 2 * distance + 2
    base = 1 << digit.bit_length()

    def shard(column: Column) -> Column:
        return sum((F.bit_count(column.bitwiseXOR(F.lit(VANTAGE)).bitwiseAND(F.lit(_signed(m)))).cast("long") * base ** i
                    for i, m in enumerate(masks)), F.lit(0).cast("long"))

    steps = [s for s in product(range(-distance, distance + 1), repeat=len(masks)) if sum(map(abs, s)) <= distance]
    offsets = sorted({sum(d * base ** i for i, d in enumerate(s)) for s in steps})
    left = prints.select(F.col("fingerprint").alias("a"), shard(F.col("fingerprint")).alias("home")).select(
        "a", "home", F.explode(F.array(*[F.lit(o).cast("long") for o in offsets if o >= 0])).alias("step")).select(
        "a", "step", (F.col("home") + F.col("step")).alias("shard"))
    right = prints.select(F.col("fingerprint").alias("b"), shard(F.col("fingerprint")).alias("shard"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return left.join(right, "shard").filter(near & ((F.col("step") > 0) | (F.col("a") < F.col("b")))).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, key: str = "doc_id", text: str = "text"
                    ) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns the key, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the lowest key of the group. Documents
    with equal fingerprints are one node, so a large group of copies costs one row. Repeated rows stay; a null key
    does not name a group unless all its keys are null.
    """
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle, key, text).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min(key).alias("lowest")).checkpoint()
    pairs = close_pairs(nodes.select("fingerprint"), distance)
    groups = connected_components(pairs, "a", "b")
    lowest = nodes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "label", F.coalesce("label", "fingerprint"))
    named = lowest.groupBy("label").agg(F.min("lowest").alias("component_id"))
    of_print = lowest.select("fingerprint", "label").join(named, "label").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select(
        key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
