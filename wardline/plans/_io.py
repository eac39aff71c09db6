"""Table access shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.sources import read_table


def tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """The named stored tables under ``root``, in the order asked."""
    return [read_table(spark, root, n) for n in names]
