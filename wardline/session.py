"""Session settings and shared locations.

Every job runs on a caller-supplied ``SparkSession``. The helpers here read the
settings a cluster provides (the shared checkpoint folder) and apply the SQL
settings the operators rely on: UTC session time, adaptive execution and
skew-join splitting.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# SQL settings every job expects; time-of-day math and month boundaries assume UTC.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # JSON text with a repeated key is still valid JSON; validity checks must not reject it.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Optional setting naming the shared folder that jobs write their tables under.
OUTPUT_CONF = "spark.wardline.output.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the operators assume; returns the same session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir`` (or set on the context)."""
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder to cut lineage and write tables"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: ``spark.wardline.output.dir``, else under the checkpoint folder."""
    path = spark.conf.get(OUTPUT_CONF, None)
    if path:
        return path.rstrip("/")
    return checkpoint_dir(spark) + "/wardline-output"


def source_dir(spark: SparkSession, job: str, source: str) -> str:
    """The fixed folder of one job over one source: reruns find it again, other sources have their own."""
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/{job}-{tag}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, never-used folder under the output root for one run of a job."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
