"""Patient messaging campaigns: delivery outcomes, retries, latency, segments and fan-out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import as_of_literal, canon_lower
from wardline.operators.common import carry_forward, latest_per_key, ordered_number

SUCCESS = "sent"
FAILURE = "failed"


def campaign_delivery_totals(campaign_queue: DataFrame) -> DataFrame:
    """Per campaign: contacts reached and how many ended in success or failure, by each contact's latest row."""
    rows = campaign_queue.select("tenant_id", "campaign_id", "patient_mrid", "updated_at", "queue_id", "status")
    latest = latest_per_key(rows, ["tenant_id", "campaign_id", "patient_mrid"], ["updated_at", "queue_id"])
    st = canon_lower(F.col("status"))
    return latest.groupBy("tenant_id", "campaign_id").agg(
        F.count_distinct("patient_mrid").alias("contacts"),
        F.count_if(st == SUCCESS).alias("successes"),
        F.count_if(st == FAILURE).alias("failures"),
    )


CAMPAIGN_DELIVERY_TOTALS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, campaign_id, patient_mrid
                               ORDER BY updated_at DESC NULLS LAST, queue_id DESC NULLS LAST,
                                        status DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT tenant_id, campaign_id, patient_mrid, updated_at, queue_id, status FROM campaign_queue))
SELECT tenant_id, campaign_id, count(DISTINCT patient_mrid) AS contacts,
       count(*) FILTER (WHERE lower(trim(status)) = 'sent') AS successes,
       count(*) FILTER (WHERE lower(trim(status)) = 'failed') AS failures
FROM r WHERE rn = 1 GROUP BY 1, 2
"""


def campaign_retry_queue(campaign_queue: DataFrame, max_retries: int = 3) -> DataFrame:
    """Failed messages that may be retried: latest row per queue id failed with retries left."""
    latest = latest_per_key(campaign_queue, ["queue_id"], ["updated_at"])
    tries = F.coalesce(F.col("retry_count"), F.lit(0))
    return latest.filter((canon_lower(F.col("status")) == FAILURE) & (tries < max_retries)).select(
        "queue_id", "tenant_id", "campaign_id", "patient_mrid", (tries + 1).cast("int").alias("next_attempt"),
    )


def queue_delays(campaign_queue: DataFrame) -> DataFrame:
    """Distinct processed queue rows with channel, scheduling month and delay in whole seconds."""
    rows = campaign_queue.filter(F.col("processed_at").isNotNull() & F.col("scheduled_at").isNotNull()).distinct()
    return rows.select(
        canon_lower(F.col("channel_type")).alias("channel"),
        F.trunc("scheduled_at", "month").alias("month"),
        F.timestamp_diff("SECOND", F.col("scheduled_at"), F.col("processed_at")).alias("delay_seconds"),
    )


def campaign_queue_latency(campaign_queue: DataFrame) -> DataFrame:
    """Per channel and month: messages and the exact 50th and 95th percentile delay (nearest rank).

    ``percentile_disc`` keeps a count per distinct delay, which merges map-side, so one busy
    channel does not need its delays sorted in one task.
    """
    return queue_delays(campaign_queue).groupBy("channel", "month").agg(
        F.count(F.lit(1)).alias("messages"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay_seconds)").cast("bigint").alias("p50"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY delay_seconds)").cast("bigint").alias("p95"),
    )


CAMPAIGN_QUEUE_LATENCY_SQL = """
WITH d AS (
  SELECT lower(trim(channel_type)) AS channel, CAST(date_trunc('month', scheduled_at) AS DATE) AS month,
         CAST(floor(epoch_us(processed_at - scheduled_at) / 1000000.0) AS BIGINT) AS delay_seconds
  FROM (SELECT DISTINCT * FROM campaign_queue WHERE processed_at IS NOT NULL AND scheduled_at IS NOT NULL)),
r AS (SELECT *, row_number() OVER (PARTITION BY channel, month ORDER BY delay_seconds) AS k,
             count(*) OVER (PARTITION BY channel, month) AS n FROM d)
SELECT channel, month, max(n) AS messages,
       min(delay_seconds) FILTER (WHERE k * 100 >= 50 * n) AS p50,
       min(delay_seconds) FILTER (WHERE k * 100 >= 95 * n) AS p95
FROM r GROUP BY 1, 2
"""


def campaign_queue_latency_approx(campaign_queue: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per channel and month: exact message count, approximate median and 95th percentile delay.

    ``percentile_approx`` keeps a fixed-size sketch per group; with ``accuracy`` 10000 the rank
    error is at most 0.01% of the group's rows.
    """
    return queue_delays(campaign_queue).groupBy("channel", "month").agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx("delay_seconds", [0.5, 0.95], accuracy).alias("_p"),
    ).select("channel", "month", "messages", F.col("_p")[0].cast("bigint").alias("p50"),
             F.col("_p")[1].cast("bigint").alias("p95"))


CONDITION_TYPE = "array<struct<field:string,op:string,value:string>>"
SEGMENT_FIELDS = ("patient_gender", "patient_blood_group", "patient_age", "patient_address", "patient_mrid",
                  "patient_name", "patient_dob", "created_at")


def _holds(op: F.Column, actual: F.Column, wanted: F.Column) -> F.Column:
    num_a, num_w = actual.try_cast("double"), wanted.try_cast("double")
    a, w = F.lower(F.trim(actual)), F.lower(F.trim(wanted))
    cmp_a = F.coalesce(num_a.cast("string"), a)
    both_num = num_a.isNotNull() & num_w.isNotNull()

    def order(num_pred, text_pred):
        return F.when(both_num, num_pred).otherwise(text_pred)

    return (
        F.when(op == "eq", a == w)
        .when(op == "ne", a != w)
        .when(op == "lt", order(num_a < num_w, cmp_a < w))
        .when(op == "le", order(num_a <= num_w, cmp_a <= w))
        .when(op == "gt", order(num_a > num_w, cmp_a > w))
        .when(op == "ge", order(num_a >= num_w, cmp_a >= w))
        .when(op == "contains", F.contains(a, w))
        .otherwise(F.lit(False))
    )


def segment_members(patient: DataFrame, segment: DataFrame) -> DataFrame:
    """Members of each active segment: patients of the segment's tenant meeting all of its conditions.

    ``segment`` has ``segment_id``, ``tenant_id``, ``is_active`` and ``segment_filter`` (JSON array of
    ``{field, op, value}``). A tenant's segments come to its patients as one list, so each patient stays one row and all
    conditions are judged on it; a condition on a field that the patient lacks is not met, and a segment without
    conditions takes every patient of its tenant. Of several versions of a patient the latest counts.
    Returns (tenant_id, segment_id, patient_id, patient_mrid, patient_name, patient_mobile, contacts).
    """
    needed = {"patient_mrid", "patient_name", "patient_mobile", *SEGMENT_FIELDS} - {"updated_at", "created_at"}
    people = latest_per_key(patient.select("tenant_id", "patient_id", "updated_at", "created_at", *sorted(needed)),
                            ["tenant_id", "patient_id"], ["updated_at", "created_at"])
    wanted = segment.filter(F.col("is_active") == 1).groupBy("tenant_id").agg(F.collect_set(F.struct(
        "segment_id", F.coalesce(F.from_json("segment_filter", CONDITION_TYPE), F.array()).alias("conditions"))).alias("segments"))
    fields = F.create_map(*[x for f in SEGMENT_FIELDS for x in (F.lit(f), F.col(f).cast("string"))])
    joined = people.join(wanted, "tenant_id").withColumn("fields", fields)
    fits = F.filter("segments", lambda s: F.forall(s["conditions"], lambda c: F.coalesce(
        _holds(c["op"], F.try_element_at("fields", c["field"]), c["value"]), F.lit(False))))
    members = joined.select("tenant_id", "patient_id", "patient_mrid", "patient_name", "patient_mobile",
                            F.explode(fits).alias("s")).withColumn("segment_id", F.col("s.segment_id")).drop("s")
    counts = members.groupBy("tenant_id", "segment_id").agg(F.count(F.lit(1)).alias("contacts"))
    return members.join(counts, ["tenant_id", "segment_id"], "inner")


def return_visits(campaign_queue: DataFrame, slip: DataFrame, days: int = 30) -> DataFrame:
    """Per campaign: messages sent, and the visits, patients and income within ``days`` of one.

    A visit is credited to the last message that its patient got before it, and to none if that is older. Messages and
    visits are put in one order of time per patient and the last message is carried forward, so no message meets all visits
    of its patient. Of several versions of a message or a visit the latest counts.
    """
    queue = latest_per_key(campaign_queue.select("queue_id", "tenant_id", "campaign_id", "patient_mrid", "status", "processed_at",
                                                 "updated_at", "created_at"), ["queue_id"], ["updated_at", "created_at"])
    sent = queue.filter((canon_lower(F.col("status")) == "sent") & F.col("processed_at").isNotNull())
    visits = latest_per_key(slip.select("slip_id", "tenant_id", "slip_mrid", "slip_paid", "updated_at", "created_at"), ["slip_id"],
                            ["updated_at", "created_at"])
    message = F.struct("campaign_id", F.col("processed_at").alias("at"))
    steps = sent.select("tenant_id", F.col("patient_mrid").alias("mrid"), F.col("processed_at").alias("at"), F.lit(0).alias("visit"),
                        F.col("queue_id").alias("id"), message.alias("message"), F.lit(None).cast("int").alias("paid")).unionByName(
        visits.select("tenant_id", F.col("slip_mrid").alias("mrid"), F.col("created_at").alias("at"), F.lit(1).alias("visit"),
                      F.col("slip_id").alias("id"), F.lit(None).cast(sent.select(message.alias("m")).schema["m"].dataType).alias("message"),
                      F.col("slip_paid").alias("paid")))
    credited = carry_forward(steps, ["tenant_id", "mrid"], ["at", "visit", "id"], F.col("message"), None, "last").filter(
        (F.col("visit") == 1) & (F.col("at") <= F.col("last.at") + F.make_interval(hours=F.lit(24 * days))))
    gains = credited.groupBy("tenant_id", F.col("last.campaign_id").alias("campaign_id")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("mrid").alias("patients"), F.sum("paid").alias("income"))
    return sent.groupBy("tenant_id", "campaign_id").agg(F.count(F.lit(1)).alias("messages")).join(
        gains, ["tenant_id", "campaign_id"], "left").select(
        "tenant_id", "campaign_id", "messages", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("visits", "patients", "income")])


RETURN_VISITS_SQL = """
WITH q AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY queue_id ORDER BY updated_at DESC NULLS LAST,
                                                                   created_at DESC NULLS LAST) AS rn FROM campaign_queue)
           WHERE rn = 1 AND lower(trim(status)) = 'sent' AND processed_at IS NOT NULL),
v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY slip_id ORDER BY updated_at DESC NULLS LAST,
                                                               created_at DESC NULLS LAST) AS rn FROM slip) WHERE rn = 1),
l AS (SELECT v.slip_id, v.slip_mrid, v.slip_paid, v.created_at,
             max_by(ROW(q.tenant_id, q.campaign_id, q.processed_at), ROW(q.processed_at, q.queue_id)) AS m
      FROM v JOIN q ON q.tenant_id = v.tenant_id AND q.patient_mrid = v.slip_mrid AND q.processed_at <= v.created_at GROUP BY ALL),
g AS (SELECT m[1] AS tenant_id, m[2] AS campaign_id, count(*) AS visits, count(DISTINCT slip_mrid) AS patients, sum(slip_paid) AS income
      FROM l WHERE created_at <= m[3] + INTERVAL 720 HOUR GROUP BY ALL)
SELECT q.tenant_id, q.campaign_id, count(*) AS messages, coalesce(any_value(visits), 0) AS visits,
       coalesce(any_value(patients), 0) AS patients, CAST(coalesce(any_value(income), 0) AS BIGINT) AS income
FROM q LEFT JOIN g ON g.tenant_id = q.tenant_id AND g.campaign_id = q.campaign_id GROUP BY ALL
"""


def fill_placeholders(template: Column, name: Column, mrid: Column, date: Column) -> Column:
    """A message with ``{{name}}``, ``{{mrid}}`` and ``{{date}}`` (as yyyy-mm-dd) filled; a NULL value leaves a blank."""
    values = {"{{name}}": name, "{{mrid}}": mrid, "{{date}}": F.date_format(date, "yyyy-MM-dd")}
    for placeholder, value in values.items():
        template = F.replace(template, F.lit(placeholder), F.coalesce(value, F.lit("")))
    return template


def campaign_fanout(campaign: DataFrame, members: DataFrame, as_of, batch_size: int = 100) -> DataFrame:
    """One pending queue row per member of each due, unexpired scheduled campaign, in numbered batches.

    Due means status ``scheduled``, any type but ``triggered``, ``scheduled_at`` at or before
    ``as_of`` and ``expires_at`` NULL or after it. Members are numbered per campaign in MRID order;
    batch = (number - 1) div batch size + 1. ``{{name}}``, ``{{mrid}}`` and ``{{date}}`` (the day that the
    campaign was scheduled for) in the template are filled per member.

    Numbering sorts one sampled range of (campaign, MRID, patient id) at a time, so one huge
    campaign is split over many tasks whatever its MRIDs look like.
    """
    now = as_of_literal(as_of)
    due = campaign.filter(
        (F.col("campaign_status") == "scheduled") & (F.coalesce(F.col("campaign_type"), F.lit("")) != "triggered")
        & (F.col("scheduled_at") <= now) & (F.col("expires_at").isNull() | (F.col("expires_at") > now))
    ).select("tenant_id", "campaign_id", F.col("campaign_segment").alias("segment_id"), "campaign_channel",
             "message_template", F.col("scheduled_at").alias("_due"))
    rows = due.join(members.select("tenant_id", "segment_id", "patient_id", "patient_mrid", "patient_name",
                                   "patient_mobile"), ["tenant_id", "segment_id"], "inner")
    numbered = ordered_number(rows, ["tenant_id", "campaign_id"], ["patient_mrid", "patient_id"], out="_n")
    template = F.coalesce(F.col("message_template"), F.lit(""))
    message = fill_placeholders(template, F.col("patient_name"), F.col("patient_mrid"), F.col("_due"))
    return numbered.select(
        "tenant_id", "campaign_id", "patient_mrid", F.col("patient_mobile").alias("contact_info"),
        F.to_json(F.struct(message.alias("message"))).alias("message_data"),
        F.lit("pending").alias("status"), now.alias("scheduled_at"),
        F.col("campaign_channel").alias("channel_type"),
        (F.floor((F.col("_n") - 1) / batch_size) + 1).cast("int").alias("batch_number"),
        F.col("_n").cast("bigint").alias("member_number"),
    )


CAMPAIGN_RETRY_QUEUE_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY queue_id ORDER BY updated_at DESC NULLS LAST) AS rn
           FROM (SELECT DISTINCT * FROM campaign_queue))
SELECT queue_id, tenant_id, campaign_id, patient_mrid, CAST(coalesce(retry_count, 0) + 1 AS INTEGER) AS next_attempt
FROM r WHERE rn = 1 AND lower(trim(status)) = 'failed' AND coalesce(retry_count, 0) < 3
"""
