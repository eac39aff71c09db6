"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardline.operators.common import rebalanced
from wardline.session import checkpoint_dir, source_dir


def stream_home(spark: SparkSession, job: str, source: str) -> str:
    """Fixed folder of one job over one source: its checkpoint and tables survive restarts there."""
    checkpoint_dir(spark)
    return source_dir(spark, f"streams/{job}", source)


def file_stream(spark: SparkSession, folder: str, glob: str, schema, max_files: int = 1000) -> DataFrame:
    """The files under ``folder/glob`` as a stream, ``max_files`` per micro-batch.

    A match may be a Parquet file or a folder of part files, as Spark writes tables.
    """
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files)).parquet(
        f"{folder.rstrip('/')}/{glob}")


def first_deliveries(rows: DataFrame, keys: list[str], remember: str) -> DataFrame:
    """The rows of a stream without those whose ``keys`` arrived before, within the time ``remember``.

    The watermark runs on the time of arrival, not on a time in the data: it lets old keys leave the state, but no row is ever
    behind it and dropped for being late.
    """
    return rows.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", remember).dropDuplicatesWithinWatermark(
        keys).drop("_arrived")


def replace_batch(df: DataFrame, path: str, batch_id: int, partition_cols: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows under its own ``batch_id`` partition, replacing a replayed batch."""
    rows = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    if partition_cols:
        rows = rebalanced(rows, *partition_cols)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "batch_id", *partition_cols).parquet(path)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Start the query with an available-now trigger and wait: every file present is processed, then it stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The table at ``path`` read with ``schema``; an empty table when no batch has written rows yet."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
