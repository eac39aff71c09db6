"""API calls counted per tenant and UTC day from a stream, against each plan's daily limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.streaming.common import first_deliveries, read_or_empty, replace_batch, run_until_caught_up


def count_daily_calls(spark: SparkSession, calls: DataFrame, home: str, remember: str = "30 days", grace_days: int = 1
                      ) -> DataFrame:
    """Distinct calls per tenant and UTC day from a stream of (event_id, tenant_id, ts).

    A watermark on the time of arrival keeps the ids of the last ``remember``, so a call delivered again within that time
    counts once, and no call is too late to count. A micro-batch adds one row for each tenant and day that it touches; earlier
    calls are never read again. ``closed`` tells that calls have been seen more than ``grace_days`` after the
    day's end, so its count can be billed; a late call is still added to its own day. A replayed batch replaces its own rows. Calls
    without a time belong to no day.
    """
    path = f"{home}/added"
    timed = calls.filter(F.col("ts").isNotNull()).select("event_id", "tenant_id", "ts", F.to_date("ts").alias("day"))
    fresh = first_deliveries(timed, ["tenant_id", "day", "event_id"], remember)

    def add(batch: DataFrame, batch_id: int) -> None:
        replace_batch(batch.groupBy("tenant_id", "day").agg(F.count(F.lit(1)).alias("calls")), path, batch_id)

    run_until_caught_up(fresh.writeStream.foreachBatch(add), f"{home}/_checkpoint")
    added = read_or_empty(spark, path, "tenant_id string, day date, calls bigint, batch_id bigint")
    latest = added.agg(F.max("day")).first()[0]
    return added.groupBy("tenant_id", "day").agg(F.sum("calls").alias("calls")).withColumn(
        "closed", F.date_add("day", grace_days + 1) <= F.lit(latest))


def flag_over_limit(daily: DataFrame, tenant: DataFrame, subscription_plan: DataFrame) -> DataFrame:
    """Each tenant-day with its plan's daily call limit (current plan, else subscription plan; NULL unlimited)."""
    plans = subscription_plan.select("plan_id", F.col("max_api_calls_per_day").alias("daily_limit"))
    limits = tenant.select("tenant_id", F.coalesce("current_plan_id", "subscription_plan").alias("plan_id")) \
        .join(plans, "plan_id", "left").select("tenant_id", "daily_limit")
    return daily.join(limits, "tenant_id", "left").select(
        "tenant_id", "day", F.col("calls").cast("bigint").alias("calls"), "daily_limit",
        F.coalesce(F.col("calls") > F.col("daily_limit"), F.lit(False)).alias("over_limit"))
