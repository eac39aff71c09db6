"""Low-stock alerts from a stream of store movements."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from wardline.operators.store import ALERT_SCHEMA, ALERT_STATE, alert_step
from wardline.sources import read_table
from wardline.streaming.common import file_stream, read_or_empty, replace_batch, run_until_caught_up, stream_home


def stock_alert_stream(spark: SparkSession, movements: DataFrame, home: str, cooldown: str = "24 hours", wait: str = "1 hour"
                       ) -> DataFrame:
    """Alert when an item's balance reaches its reorder level, at most once per ``cooldown``; returns the alerts so far.

    ``movements`` is a stream with the columns of ``inventory_transactions``; an item's balance is the sum of its signed movements. Each
    movement carries the item's reorder level; one without a level, or with alerts switched off, never alerts. Movements
    up to ``wait`` late are put in their place, so the alerts don't depend on how the feed is cut into files. Those
    of the last ``wait`` before the latest movement are still open and come with the next files. A micro-batch's alerts replace its own
    partition of the alert table, so a replay after a restart adds none.
    """
    level = F.when(F.coalesce("alert_enabled", F.lit(1)) != 0, F.col("reorder_level"))
    timed = movements.filter("created_at is not null").withColumn("seen", F.col("created_at").cast("timestamp")).withWatermark("seen", wait)
    # The watermark sets off timers. It also drops rows older than it by their event time, which would lose stock; a window
    # that never ends stands in for that time, so no row is ever too old.
    rows = timed.withColumn("open", F.window("seen", "1000000 days")).select(
        "open", "tenant_id", "item_id", "transaction_id", F.unix_micros("seen").alias("at"),
        F.coalesce("quantity_change", F.lit(0)).cast("long").alias("quantity_change"), level.alias("reorder_level"))
    alerts = rows.groupBy("tenant_id", "item_id").applyInPandasWithState(
        alert_step(pd.Timedelta(cooldown), pd.Timedelta(wait)), ALERT_SCHEMA, ALERT_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    path = f"{home}/alerts"
    run_until_caught_up(alerts.writeStream.outputMode("append").foreachBatch(
        lambda batch, batch_id: replace_batch(batch, path, batch_id)), f"{home}/_checkpoint")
    return read_or_empty(spark, path, ALERT_SCHEMA + ", batch_id bigint")


def stock_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Low-stock alerts for the stored general-store movements, read as a stream of files."""
    movements = file_stream(spark, root, "inventory_transactions*.parquet", read_table(spark, root, "inventory_transactions").schema)
    return stock_alert_stream(spark, movements, stream_home(spark, "low_stock_alerts", root)).drop("batch_id")
