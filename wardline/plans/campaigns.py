"""Campaign jobs over the stored campaign and queue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import campaigns as ops
from wardline.operators.reports import campaign_analytics as _campaign_analytics
from wardline.plans._io import tables


def campaign_analytics(spark: SparkSession, root: str) -> DataFrame:
    """Per triggered campaign: queued, sent, failed and pending messages, success rate, trigger span."""
    campaign, queue = tables(spark, root, "campaign", "campaign_queue")
    return _campaign_analytics(campaign, queue)


def campaign_delivery_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: contacts reached and outcomes judged by each contact's latest queue row."""
    (queue,) = tables(spark, root, "campaign_queue")
    return ops.campaign_delivery_totals(queue)


def campaign_retry_queue(spark: SparkSession, root: str, max_retries: int = 3) -> DataFrame:
    """Failed messages that may be retried, with their next attempt number."""
    (queue,) = tables(spark, root, "campaign_queue")
    return ops.campaign_retry_queue(queue, max_retries)


def campaign_queue_latency(spark: SparkSession, root: str) -> DataFrame:
    """Exact 50th and 95th percentile scheduling-to-processing delay per channel and month."""
    (queue,) = tables(spark, root, "campaign_queue")
    return ops.campaign_queue_latency(queue)


def campaign_queue_latency_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile delay per channel and month, from fixed-size sketches."""
    (queue,) = tables(spark, root, "campaign_queue")
    return ops.campaign_queue_latency_approx(queue)


def campaign_return_visits(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Visits and income within ``days`` of each campaign's messages."""
    queue, slip = tables(spark, root, "campaign_queue", "slip")
    return ops.return_visits(queue, slip, days)
