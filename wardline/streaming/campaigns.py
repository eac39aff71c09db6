"""Triggered campaigns: patient events matched to active triggers, emitted once as pending queue rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import canon_lower
from wardline.operators.campaigns import fill_placeholders
from wardline.sources import read_table
from wardline.streaming.common import file_stream, first_deliveries, read_or_empty, replace_batch, run_until_caught_up, \
    stream_home

ACTIVE_STATUSES = ("scheduled", "processing")
TEXTS = "map<string,string>"
QUEUE_SCHEMA = ("event_id bigint, tenant_id string, campaign_id bigint, patient_mrid string, contact_info string, "
                "message_data string, status string, scheduled_at timestamp_ntz, channel_type string")


def _texts(json: Column) -> Column:
    """A JSON object as a map of texts; NULL for anything else."""
    is_object = F.try_parse_json(json).isNotNull() & F.json_array_length(json).isNull() & F.trim(json).startswith("{")
    return F.when(is_object, F.from_json(json, TEXTS))


def active_triggers(campaign_triggers: DataFrame, campaign: DataFrame) -> DataFrame:
    """One row per tenant, event name and campaign that listens to it, with the ``conditions`` of each of its triggers.

    A trigger counts while ``is_active`` is not 0 and its campaign is of type 'triggered' and scheduled or
    running. Its conditions are a map of texts, empty if none are set; a trigger whose conditions can't be read never fires.
    """
    running = campaign.filter(
        (canon_lower(F.col("campaign_type")) == "triggered") & canon_lower(F.col("campaign_status")).isin(*ACTIVE_STATUSES)
    ).select("tenant_id", "campaign_id", "campaign_channel", "message_template", "expires_at")
    conditions = F.when(F.col("trigger_conditions").isNull(), F.from_json(F.lit("{}"), TEXTS)).otherwise(
        _texts(F.col("trigger_conditions")))
    return campaign_triggers.filter(F.coalesce(F.col("is_active"), F.lit(1)) != 0).select(
        "tenant_id", "campaign_id", canon_lower(F.col("trigger_event")).alias("event_name"), conditions.alias("conditions")
    ).filter("conditions is not null").groupBy("tenant_id", "campaign_id", "event_name").agg(
        F.collect_list("conditions").alias("conditions")).join(running, ["tenant_id", "campaign_id"])


def match_triggers(events: DataFrame, triggers: DataFrame) -> DataFrame:
    """One pending queue row per event and campaign with a trigger that the event meets.

    A trigger is met if the event has its name, tenant and, for each of its conditions, the same text in ``event_data``,
    before the campaign expires. ``triggers`` comes from :func:`active_triggers`; a campaign with two triggers that both fit is
    queued once. ``{{name}}``, ``{{mrid}}`` and ``{{date}}`` (the event's day) are filled in the message.
    """
    data = F.coalesce(_texts(F.col("event_data")), F.from_json(F.lit("{}"), TEXTS))
    met = F.exists("conditions", lambda wanted: F.forall(
        F.map_entries(wanted), lambda entry: F.try_element_at("data", entry["key"]).eqNullSafe(entry["value"])))
    matched = events.withColumns({"event_name": canon_lower(F.col("event_name")), "data": data}).join(
        triggers, ["tenant_id", "event_name"]).filter(
        met & F.coalesce(F.col("event_time") < F.col("expires_at"), F.lit(True)))
    message = fill_placeholders(F.coalesce(F.col("message_template"), F.lit("")), F.col("patient_name"), F.col("patient_mrid"),
                                F.col("event_time"))
    return matched.select(
        "event_id", "tenant_id", "campaign_id", "patient_mrid", F.coalesce("patient_mobile", F.lit("")).alias("contact_info"),
        F.to_json(F.struct(F.col("event_name").alias("event"), message.alias("message"))).alias("message_data"),
        F.lit("pending").alias("status"), F.col("event_time").alias("scheduled_at"), F.col("campaign_channel").alias("channel_type"))


def trigger_queue_stream(spark: SparkSession, events: DataFrame, campaign_triggers: DataFrame, campaign: DataFrame,
                         home: str, remember: str = "30 days") -> DataFrame:
    """Queue the messages that a stream of patient events sets off; returns the queue written so far.

    Each event is queued once. Its id is kept as streaming state for ``remember`` after it arrived, so another delivery within
    that time adds nothing, while an event that comes late, in any order, is never dropped. A micro-batch's rows replace its own
    partition of the queue, so a replay after a restart adds none.
    """
    rows = match_triggers(first_deliveries(events, ["tenant_id", "event_id"], remember), active_triggers(campaign_triggers, campaign))
    path = f"{home}/queue"
    run_until_caught_up(rows.writeStream.foreachBatch(lambda batch, batch_id: replace_batch(batch, path, batch_id)),
                        f"{home}/_checkpoint")
    return read_or_empty(spark, path, f"{QUEUE_SCHEMA}, batch_id bigint")


def trigger_campaigns_stream(spark: SparkSession, root: str) -> DataFrame:
    """Pending queue rows for the stored patient events, read as a stream of files, and the stored campaign triggers."""
    events = file_stream(spark, root, "patient_event*.parquet", read_table(spark, root, "patient_event").schema)
    return trigger_queue_stream(spark, events, read_table(spark, root, "campaign_triggers"), read_table(spark, root, "campaign"),
                                stream_home(spark, "triggered_messages", root)).drop("batch_id")
