"""Incremental backups: what changed in each table since an earlier export, and the way back from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.maintenance import run_side_by_side, table_checksum

HASH = ["_h0", "_h1"]
MOST_PLACES = 28  # bits of a hash that tell its place in the bitmaps


def _hashed(df: DataFrame, columns: list[str]) -> DataFrame:
    """The rows as ``_row``, with a hash of 128 bits over all their columns."""
    parts = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    return df.select(F.struct(*columns).alias("_row"), *[F.xxhash64(F.lit(i), *parts).alias(h) for i, h in enumerate(HASH)])


def _marked(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Adds ``_maybe`` to hashed rows: true for each whose hash is in ``wanted``, and for about one in 30 others.

    The hashes go to the rows as bitmaps, about 4 bytes for each and 32 MB at most, so the rows stay where they are. More than
    8 million hashes let more of the others through.
    """
    places = 1 << min(MOST_PLACES, max(15, (32 * wanted.count()).bit_length()))
    place = F.pmod(HASH[0], F.lit(places))
    bitmaps = wanted.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (1 + F.floor(at / 8)).cast("int"), F.lit(1))), 16, 10).cast("int")
    return rows.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bitmaps), "_bucket", "left").withColumn(
        "_maybe", F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))).drop("_bucket", "_bits")


def changed_rows(previous: DataFrame, current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows removed from the previous state and those added to it, each as often as its numbers in the two states differ.

    Rows meet by their hashes. Only rows that changed, and a few others, are shuffled with their contents.
    """
    before, now = (_hashed(df, current.columns) for df in (previous, current))
    numbers = before.select(*HASH, F.lit(-1).alias("n")).unionByName(now.select(*HASH, F.lit(1).alias("n"))).groupBy(*HASH).agg(
        F.sum("n").alias("_more")).filter("_more <> 0").checkpoint()

    def differing(rows: DataFrame, sign: int) -> DataFrame:
        wanted = numbers.select(*HASH, (F.col("_more") * sign).cast("int").alias("_copies")).filter("_copies > 0")
        once = _marked(rows, wanted).filter("_maybe").join(wanted, HASH).dropDuplicates(HASH)
        return once.select("_row", F.explode(F.sequence(F.lit(1), "_copies"))).select("_row.*")

    return differing(before, -1), differing(now, 1)


def rebuild(previous: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """The later state of a table from the earlier one and the changes between them.

    Rows whose hash no removed row has are kept without a shuffle; the others are compared column by column.
    """
    rows = _marked(_hashed(previous, previous.columns), _hashed(removed, previous.columns))
    kept, doubtful = (rows.filter(c).select("_row.*") for c in (~F.col("_maybe"), F.col("_maybe")))
    return kept.unionByName(doubtful.exceptAll(removed.select(previous.columns))).unionByName(added)


def back_up_changes(spark: SparkSession, previous: dict[str, DataFrame], current: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each table's ``removed`` and ``added`` rows under ``folder/<table>`` and return how many there are.

    An earlier backup there is an error, never overwritten. Afterwards each table is rebuilt from its earlier state and the written
    files; one that doesn't equal its current state, repeats included, is an error too.
    """
    results: list[tuple] = []

    def size(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), table_checksum(df)).first())

    def back_up(name: str) -> None:
        written = []
        for part, rows in zip(("removed", "added"), changed_rows(previous[name], current[name]), strict=True):
            rows.write.mode("errorifexists").parquet(f"{folder}/{name}/{part}")
            written.append(spark.read.parquet(f"{folder}/{name}/{part}"))
        state = size(current[name])
        if size(rebuild(previous[name].select(current[name].columns), *written)) != state:
            raise RuntimeError(f"the changes of {name} do not rebuild its current state")
        results.append((name, previous[name].count(), state[0], *(df.count() for df in written)))

    run_side_by_side([lambda n=name: back_up(n) for name in current], parallel=3)  # the plans of wide tables take the driver's memory
    return spark.createDataFrame(sorted(results), "table_name string, previous_rows bigint, current_rows bigint, removed bigint, added bigint")
