"""Weighted rendezvous hashing: a record's key picks its shard, and a change of shards moves few records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.common import ordered_number


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0, 1, ...) with the highest score for ``key``.

    Each shard scores ``weight / -ln(u)`` with u drawn from a hash of key and shard, so it wins keys in
    proportion to its weight, and a new shard takes keys only into itself. A null key is a key like any
    other. Ties go to the higher shard number.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive, one for each shard")
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight"))
                       for i, w in enumerate(weights)])

    def score(s: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, s["shard"]), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
        return F.struct((s["weight"] / -F.log(u)).alias("score"), s["shard"].alias("shard"))

    return F.array_max(F.transform(shards, score))["shard"]


def shard_records(records: DataFrame, key: str, text: str, weights: Sequence[float],
                  grown: Sequence[float] | None = None) -> DataFrame:
    """Place every record in a shard and number the records of each shard from 0.

    Returns the key, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``, ``shard``, ``slot`` and
    ``grown_shard``, the shard under the ``grown`` weights (null without them). A null text has no bytes,
    so its size is 16 and its checksum 0. Slots follow the order of the key; equal rows take adjacent slots.
    A shard is numbered in ranges of its keys, so no task sorts a whole shard.
    """
    placed = records.select(
        F.col(key),
        (F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16).alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
        rendezvous_shard(F.col(key), weights).alias("shard"),
        (rendezvous_shard(F.col(key), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
    )
    numbered = ordered_number(placed, ["shard"], [key, "text_crc32", "size"], out="slot")
    return numbered.select(key, "size", "text_crc32", "shard", (F.col("slot") - 1).cast("long").alias("slot"),
                           "grown_shard")
