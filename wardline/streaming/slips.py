"""The visit-slip feed as a stream into the clean slip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.operators.maintenance import clean_slips, merge_latest_into
from wardline.sources import SPECS, conform
from wardline.streaming.common import file_stream, replace_batch, run_until_caught_up, stream_home


def ingest_slip_stream(spark: SparkSession, folder: str, glob: str = "slip*.parquet", max_files: int = 1000,
                       home: str | None = None) -> DataFrame:
    """Stream slip files from ``folder`` into the clean slip table; returns the clean table.

    Files are read with the declared slip schema. Each micro-batch is split into clean rows and
    quarantined rows (with a reason): clean rows are upserted by ``slip_id`` into the table
    partitioned by tenant (latest ``updated_at``, then ``created_at``, wins, so late rows land
    where they belong); quarantined rows replace their batch's partition of the side table.
    Progress is checkpointed under ``home``, so a restart resumes without loss or double rows.
    """
    spec = SPECS["slip"]
    home = home or stream_home(spark, "slip_ingest", folder)
    clean_path, bad_path = f"{home}/clean", f"{home}/quarantine"
    feed = conform(file_stream(spark, folder, glob, spec.schema, max_files), spec, canonicalize=False)

    def apply(batch: DataFrame, batch_id: int) -> None:
        clean, bad = clean_slips(batch)
        bad = bad.persist()
        merge_latest_into(spark, clean, clean_path, "slip_id")
        replace_batch(bad, bad_path, batch_id)
        bad.unpersist()

    run_until_caught_up(feed.writeStream.foreachBatch(apply), f"{home}/_checkpoint")
    return spark.read.parquet(clean_path)


def slip_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The stored slip table replayed as a feed into the clean slip table (key columns first)."""
    clean = ingest_slip_stream(spark, root)
    first = ["slip_id", "tenant_id", "slip_uuid", "slip_mrid", "slip_type", "fbr_sync_status", "created_at"]
    return clean.select(*first, *[c for c in clean.columns if c not in first])
