"""The hospital system's analytical reports.

Each function takes the tables it reads as DataFrames, plus ``as_of`` where the
report depends on the current time, and returns the report as a DataFrame.
Fact tables are aggregated before they are joined to their (much smaller)
dimension tables, so the join moves one row per group instead of one per fact.
Text is compared as stored; repeated rows count each time, as in the stored
views these reports reproduce.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import as_of_literal, expiry_band, json_length, percent, today_of

TRIGGERED = "triggered"


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def campaign_analytics(campaign: DataFrame, campaign_queue: DataFrame) -> DataFrame:
    """Per triggered campaign: queued, sent, failed and pending messages, success rate, first and last trigger."""
    status = F.col("status")
    per_campaign = campaign_queue.groupBy("tenant_id", "campaign_id").agg(
        F.count(F.lit(1)).alias("total_triggered"),
        _count_if(status == "sent").alias("successful_sends"),
        _count_if(status == "failed").alias("failed_sends"),
        _count_if(status == "pending").alias("pending_sends"),
        F.min("created_at").alias("first_trigger"),
        F.max("created_at").alias("last_trigger"),
    )
    campaigns = campaign.filter(F.col("campaign_type") == TRIGGERED).select(
        "tenant_id", "campaign_id", "campaign_name", "campaign_channel", "campaign_status"
    )
    joined = campaigns.join(per_campaign, ["tenant_id", "campaign_id"], "left")
    counts = ["total_triggered", "successful_sends", "failed_sends", "pending_sends"]
    return joined.select(
        "tenant_id", "campaign_id", "campaign_name", "campaign_channel", "campaign_status",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        percent(F.col("successful_sends"), F.col("total_triggered")).alias("success_rate"),
        "first_trigger", "last_trigger",
    )


CAMPAIGN_ANALYTICS_SQL = """
WITH q AS (
  SELECT tenant_id, campaign_id, count(*) AS t,
         sum(CASE WHEN status = 'sent' THEN 1 ELSE 0 END) AS s,
         sum(CASE WHEN status = 'failed' THEN 1 ELSE 0 END) AS f,
         sum(CASE WHEN status = 'pending' THEN 1 ELSE 0 END) AS p,
         min(created_at) AS first_trigger, max(created_at) AS last_trigger
  FROM campaign_queue GROUP BY 1, 2)
SELECT c.tenant_id, c.campaign_id, c.campaign_name, c.campaign_channel, c.campaign_status,
       CAST(coalesce(q.t, 0) AS BIGINT) AS total_triggered, CAST(coalesce(q.s, 0) AS BIGINT) AS successful_sends,
       CAST(coalesce(q.f, 0) AS BIGINT) AS failed_sends, CAST(coalesce(q.p, 0) AS BIGINT) AS pending_sends,
       CAST(CAST((q.s * 20000 + q.t) // (2 * q.t) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS success_rate,
       q.first_trigger, q.last_trigger
FROM campaign c LEFT JOIN q ON c.tenant_id = q.tenant_id AND c.campaign_id = q.campaign_id
WHERE c.campaign_type = 'triggered'
"""


def _live_batches(pharmacy_stock: DataFrame, medicine: DataFrame) -> DataFrame:
    stock = pharmacy_stock.filter((F.col("status") == "ACTIVE") & (F.col("quantity_in_stock") > 0))
    meds = medicine.select("tenant_id", "medicine_id", "medicine_name", "therapeutic_class")
    return stock.join(meds, ["tenant_id", "medicine_id"], "inner")


def pharmacy_stock_fifo(pharmacy_stock: DataFrame, medicine: DataFrame, as_of) -> DataFrame:
    """Active batches holding stock, with days to expiry, expiry band, consumed quantity and batch value."""
    days = F.datediff(F.col("expiry_date"), today_of(as_of))
    return _live_batches(pharmacy_stock, medicine).select(
        "stock_id", "tenant_id", "medicine_id", "medicine_name", "therapeutic_class", "batch_number",
        "expiry_date",
        days.alias("days_until_expiry"),
        expiry_band(days).alias("expiry_status"),
        "quantity_received", "quantity_in_stock",
        (F.col("quantity_received") - F.col("quantity_in_stock")).alias("quantity_consumed"),
        "unit_cost",
        (F.col("quantity_in_stock") * F.col("unit_cost")).alias("batch_value"),
        "received_date", "supplier_id", "grn_number",
    )


PHARMACY_STOCK_FIFO_SQL = """
SELECT s.stock_id, s.tenant_id, s.medicine_id, m.medicine_name, m.therapeutic_class, s.batch_number,
       s.expiry_date, CAST(s.expiry_date - DATE '{today}' AS INTEGER) AS days_until_expiry,
       CASE WHEN s.expiry_date - DATE '{today}' <= 0 THEN 'EXPIRED'
            WHEN s.expiry_date - DATE '{today}' <= 30 THEN 'CRITICAL'
            WHEN s.expiry_date - DATE '{today}' <= 60 THEN 'WARNING' ELSE 'NORMAL' END AS expiry_status,
       s.quantity_received, s.quantity_in_stock, s.quantity_received - s.quantity_in_stock AS quantity_consumed,
       s.unit_cost, CAST(s.quantity_in_stock * s.unit_cost AS DECIMAL(21,2)) AS batch_value,
       s.received_date, s.supplier_id, s.grn_number
FROM pharmacy_stock s JOIN medicine m ON s.tenant_id = m.tenant_id AND s.medicine_id = m.medicine_id
WHERE s.status = 'ACTIVE' AND s.quantity_in_stock > 0
"""


def pharmacy_stock_valuation(pharmacy_stock: DataFrame, medicine: DataFrame, as_of) -> DataFrame:
    """Per tenant and medicine: batches, quantity, FIFO value, unit-cost stats and stock expiring within 30 days."""
    value = F.col("quantity_in_stock") * F.col("unit_cost")
    soon = F.col("expiry_date") <= F.date_add(today_of(as_of), 30)
    out = _live_batches(pharmacy_stock, medicine).groupBy(
        "tenant_id", "medicine_id", "medicine_name", "therapeutic_class"
    ).agg(
        F.count_distinct("stock_id").alias("total_batches"),
        F.sum("quantity_in_stock").cast("bigint").alias("total_quantity"),
        F.sum(value).alias("total_fifo_value"),
        F.avg("unit_cost").alias("average_unit_cost"),
        F.min("unit_cost").alias("min_unit_cost"),
        F.max("unit_cost").alias("max_unit_cost"),
        F.min("received_date").alias("oldest_batch_date"),
        F.max("received_date").alias("newest_batch_date"),
        F.min("expiry_date").alias("earliest_expiry"),
        F.sum(F.when(soon, F.col("quantity_in_stock")).otherwise(0)).cast("bigint").alias("expiring_soon_quantity"),
        F.sum(F.when(soon, value).otherwise(F.lit(0).cast("decimal(21,2)"))).alias("expiring_soon_value"),
    )
    return out.withColumn("average_unit_cost", F.col("average_unit_cost").cast("decimal(14,6)"))


PHARMACY_STOCK_VALUATION_SQL = """
SELECT s.tenant_id, s.medicine_id, m.medicine_name, m.therapeutic_class,
       count(DISTINCT s.stock_id) AS total_batches, CAST(sum(s.quantity_in_stock) AS BIGINT) AS total_quantity,
       CAST(sum(s.quantity_in_stock * s.unit_cost) AS DECIMAL(31,2)) AS total_fifo_value,
       CAST(sum(s.unit_cost * 100) AS HUGEINT) * 10000 AS avg_num, count(*) AS avg_den,
       min(s.unit_cost) AS min_unit_cost, max(s.unit_cost) AS max_unit_cost,
       min(s.received_date) AS oldest_batch_date, max(s.received_date) AS newest_batch_date,
       min(s.expiry_date) AS earliest_expiry,
       CAST(sum(CASE WHEN s.expiry_date <= DATE '{today}' + 30 THEN s.quantity_in_stock ELSE 0 END) AS BIGINT)
         AS expiring_soon_quantity,
       CAST(sum(CASE WHEN s.expiry_date <= DATE '{today}' + 30 THEN s.quantity_in_stock * s.unit_cost ELSE 0 END)
         AS DECIMAL(31,2)) AS expiring_soon_value
FROM pharmacy_stock s JOIN medicine m ON s.tenant_id = m.tenant_id AND s.medicine_id = m.medicine_id
WHERE s.status = 'ACTIVE' AND s.quantity_in_stock > 0
GROUP BY 1, 2, 3, 4
"""
# The mean is exact: the sum of cents times 10^4 divided by the row count, rounded half up to 6 places.
PHARMACY_STOCK_VALUATION_SQL = f"""
SELECT tenant_id, medicine_id, medicine_name, therapeutic_class, total_batches, total_quantity, total_fifo_value,
       CAST(CAST((avg_num * 2 + avg_den) // (2 * avg_den) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6))
         AS average_unit_cost,
       min_unit_cost, max_unit_cost, oldest_batch_date, newest_batch_date, earliest_expiry,
       expiring_soon_quantity, expiring_soon_value
FROM ({PHARMACY_STOCK_VALUATION_SQL})
"""


def purchase_order_summary(purchase_orders: DataFrame, supplier: DataFrame | None = None) -> DataFrame:
    """Per tenant and supplier: order counts by status, approved and received value, first and last order date.

    With a ``supplier`` table, its ``supplier_name`` is added and suppliers without a match drop out.
    """
    st = F.col("po_status")
    zero = F.lit(0).cast("decimal(12,2)")
    out = purchase_orders.groupBy("tenant_id", "supplier_id").agg(
        F.count(F.lit(1)).alias("total_pos"),
        _count_if(st == "DRAFT").alias("draft_count"),
        _count_if(st == "PENDING_APPROVAL").alias("pending_approval_count"),
        _count_if(st == "APPROVED").alias("approved_count"),
        _count_if(st == "RECEIVED").alias("received_count"),
        _count_if(st == "PARTIALLY_RECEIVED").alias("partially_received_count"),
        _count_if(st == "CANCELLED").alias("cancelled_count"),
        F.sum(F.when(st.isin("APPROVED", "RECEIVED", "PARTIALLY_RECEIVED"), F.col("grand_total")).otherwise(zero))
        .alias("total_value"),
        F.sum(F.when(st == "RECEIVED", F.col("grand_total")).otherwise(zero)).alias("received_value"),
        F.min("po_date").alias("first_po_date"),
        F.max("po_date").alias("last_po_date"),
    )
    if supplier is not None:
        names = supplier.select("supplier_id", "supplier_name")
        out = out.join(names, "supplier_id", "inner")
        cols = ["tenant_id", "supplier_id", "supplier_name"] + [c for c in out.columns
                                                              if c not in ("tenant_id", "supplier_id",
                                                                           "supplier_name")]
        out = out.select(*cols)
    return out


PURCHASE_ORDER_SUMMARY_SQL = """
SELECT tenant_id, supplier_id, count(*) AS total_pos,
       CAST(sum(CASE WHEN po_status = 'DRAFT' THEN 1 ELSE 0 END) AS BIGINT) AS draft_count,
       CAST(sum(CASE WHEN po_status = 'PENDING_APPROVAL' THEN 1 ELSE 0 END) AS BIGINT) AS pending_approval_count,
       CAST(sum(CASE WHEN po_status = 'APPROVED' THEN 1 ELSE 0 END) AS BIGINT) AS approved_count,
       CAST(sum(CASE WHEN po_status = 'RECEIVED' THEN 1 ELSE 0 END) AS BIGINT) AS received_count,
       CAST(sum(CASE WHEN po_status = 'PARTIALLY_RECEIVED' THEN 1 ELSE 0 END) AS BIGINT) AS partially_received_count,
       CAST(sum(CASE WHEN po_status = 'CANCELLED' THEN 1 ELSE 0 END) AS BIGINT) AS cancelled_count,
       CAST(sum(CASE WHEN po_status IN ('APPROVED', 'RECEIVED', 'PARTIALLY_RECEIVED') THEN grand_total ELSE 0 END)
         AS DECIMAL(22,2)) AS total_value,
       CAST(sum(CASE WHEN po_status = 'RECEIVED' THEN grand_total ELSE 0 END) AS DECIMAL(22,2)) AS received_value,
       min(po_date) AS first_po_date, max(po_date) AS last_po_date
FROM purchase_orders GROUP BY 1, 2
"""


def net_quantity() -> Column:
    """What a dispensing gave out after returns."""
    rs = F.col("return_status")
    return (
        F.when(rs == "FULLY_RETURNED", F.lit(0))
        .when(rs == "PARTIALLY_RETURNED", F.col("quantity_dispensed") - F.col("return_quantity"))
        .otherwise(F.col("quantity_dispensed"))
    )


def dispensing_patient_history(pharmacy_dispensing: DataFrame) -> DataFrame:
    """Each dispensing with the number of batches it drew from and its quantity net of returns."""
    return pharmacy_dispensing.select(
        "dispensing_id", "tenant_id", "dispensing_reference", "patient_mrid", "medicine_id",
        "quantity_dispensed", "total_cost", "dispensed_at", "return_status", "return_quantity", "batch_details",
        json_length(F.col("batch_details")).alias("batches_used_count"),
        net_quantity().cast("int").alias("net_quantity"),
    )


def po_receiving_status(
    purchase_orders: DataFrame, purchase_order_items: DataFrame, supplier: DataFrame | None = None
) -> DataFrame:
    """Per purchase order of any status: line count, ordered, received and pending quantity, completion %.

    Lines are aggregated per order first and then joined, so an order without lines has a count of 0
    and NULL sums. Over-receipt shows as negative pending quantity and more than 100%.
    """
    lines = purchase_order_items.groupBy("po_id").agg(
        F.count(F.lit(1)).alias("total_line_items"),
        F.sum("quantity_ordered").cast("bigint").alias("total_ordered_qty"),
        F.sum("quantity_received").cast("bigint").alias("total_received_qty"),
    )
    orders = purchase_orders.join(lines, "po_id", "left")
    out = orders.select(
        "tenant_id", "po_id", "po_number", "supplier_id", "po_date", "expected_delivery_date",
        F.col("po_status"),
        F.coalesce(F.col("total_line_items"), F.lit(0)).cast("bigint").alias("total_line_items"),
        "total_ordered_qty", "total_received_qty",
        (F.col("total_ordered_qty") - F.col("total_received_qty")).alias("total_pending_qty"),
        percent(F.col("total_received_qty"), F.col("total_ordered_qty")).alias("receive_completion_pct"),
        "grand_total", "grn_number",
    )
    if supplier is not None:
        out = out.join(supplier.select("supplier_id", "supplier_name"), "supplier_id", "inner")
    return out


def tenant_subscription_status(
    tenant: DataFrame, tenant_subscription: DataFrame, subscription_plan: DataFrame, as_of
) -> DataFrame:
    """Each tenant's trial or active subscriptions with plan, computed status and days remaining.

    A tenant with no trial or active subscription gets one row with NULL subscription columns.
    """
    now = as_of_literal(as_of)
    today = today_of(as_of)
    subs = tenant_subscription.filter(F.col("status").isin("trial", "active")).select(
        "tenant_id", "subscription_id", "plan_id", F.col("status").alias("subscription_status"),
        "start_date", "end_date", "trial_end_date",
    )
    plans = subscription_plan.select(
        "plan_id", "plan_name", "plan_type", "max_users", "max_patients", "max_storage_gb"
    )
    rows = (
        tenant.select("tenant_id", "tenant_name", "tenant_status")
        .join(subs, "tenant_id", "left")
        .join(plans, "plan_id", "left")
    )
    st = F.col("subscription_status")
    expired = ((st == "trial") & (F.col("trial_end_date") < now)) | ((st == "active") & (F.col("end_date") < now))
    computed = F.when(expired, "expired").otherwise(st)
    remaining = F.coalesce(
        F.datediff(F.to_date("end_date"), today), F.datediff(F.to_date("trial_end_date"), today)
    )
    return rows.select(
        "tenant_id", "tenant_name", "tenant_status", "subscription_id", "plan_id", "plan_name", "plan_type",
        "subscription_status", "start_date", "end_date", "trial_end_date",
        computed.alias("computed_status"), remaining.alias("days_remaining"),
        "max_users", "max_patients", "max_storage_gb",
    )


TENANT_SUBSCRIPTION_STATUS_SQL = """
SELECT t.tenant_id, t.tenant_name, t.tenant_status, s.subscription_id, s.plan_id, p.plan_name, p.plan_type,
       s.status AS subscription_status, s.start_date, s.end_date, s.trial_end_date,
       CASE WHEN (s.status = 'trial' AND s.trial_end_date < TIMESTAMP '{as_of}')
              OR (s.status = 'active' AND s.end_date < TIMESTAMP '{as_of}') THEN 'expired' ELSE s.status END
         AS computed_status,
       CAST(coalesce(CAST(s.end_date AS DATE) - DATE '{today}', CAST(s.trial_end_date AS DATE) - DATE '{today}')
         AS INTEGER) AS days_remaining,
       p.max_users, p.max_patients, p.max_storage_gb
FROM tenant t
LEFT JOIN (SELECT * FROM tenant_subscription WHERE status IN ('trial', 'active')) s ON t.tenant_id = s.tenant_id
LEFT JOIN subscription_plan p ON s.plan_id = p.plan_id
"""


def readmission_analytics(slip: DataFrame, as_of) -> DataFrame:
    """Visit slips created in the 365 days before ``as_of`` (and after it), with their stored readmission flag."""
    since = as_of_literal(as_of) - F.expr("INTERVAL 365 DAYS")
    return slip.filter(F.col("created_at") >= since).select(
        "slip_id", "tenant_id", "slip_uuid", "slip_mrid", "slip_patient_name", "slip_patient_cnic", "created_at",
        "slip_type", "slip_department", "slip_doctor", "is_readmission", "readmission_reason",
    )


READMISSION_ANALYTICS_SQL = """
SELECT slip_id, tenant_id, slip_uuid, slip_mrid, slip_patient_name, slip_patient_cnic, created_at, slip_type,
       slip_department, slip_doctor, is_readmission, readmission_reason
FROM slip WHERE created_at >= TIMESTAMP '{as_of}' - INTERVAL 365 DAY
"""


def daily_readmission_summary(slip: DataFrame, as_of, flag_col: str = "is_readmission") -> DataFrame:
    """Per day, tenant, slip type, department and doctor since ``as_of`` minus 30 days: slips and readmissions."""
    since = as_of_literal(as_of) - F.expr("INTERVAL 30 DAYS")
    out = (
        slip.filter(F.col("created_at") >= since)
        .groupBy(F.to_date("created_at").alias("admission_date"), "tenant_id", "slip_type", "slip_department",
                 "slip_doctor")
        .agg(F.count(F.lit(1)).alias("total_admissions"),
             F.sum(flag_col).cast("bigint").alias("readmission_count"))
    )
    return out.select(
        "admission_date", "tenant_id", "slip_type", "slip_department", "slip_doctor", "total_admissions",
        "readmission_count", percent(F.col("readmission_count"), F.col("total_admissions")).alias("readmission_rate"),
    )


DAILY_READMISSION_SUMMARY_SQL = """
SELECT CAST(created_at AS DATE) AS admission_date, tenant_id, slip_type, slip_department, slip_doctor,
       count(*) AS total_admissions, CAST(sum(is_readmission) AS BIGINT) AS readmission_count,
       CAST(CAST((sum(is_readmission) * 20000 + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.01
         AS DECIMAL(38,2)) AS readmission_rate
FROM slip WHERE created_at >= TIMESTAMP '{as_of}' - INTERVAL 30 DAY
GROUP BY 1, 2, 3, 4, 5
"""


def _store_thresholds(inventory: DataFrame, inventory_alerts: DataFrame) -> DataFrame:
    alerts = inventory_alerts.select(
        "tenant_id", "item_id", F.col("reorder_level").alias("alert_level"),
        F.col("reorder_quantity").alias("alert_reorder"),
    )
    return inventory.join(alerts, ["tenant_id", "item_id"], "left").withColumns({
        "alert_threshold": F.coalesce("alert_level", "reorder_level", F.lit(10)),
        "suggested_reorder": F.coalesce("alert_reorder", "reorder_quantity", F.lit(50)),
    })


def low_stock_items(inventory: DataFrame, inventory_alerts: DataFrame, supplier: DataFrame | None = None) -> DataFrame:
    """In-stock store items at or below threshold (the alert's, else the item's, else 10), largest deficit first."""
    items = _store_thresholds(inventory, inventory_alerts).filter(
        (F.col("item_status") == "In Stock") & (F.col("item_quantity") <= F.col("alert_threshold"))
    )
    if supplier is not None:
        items = items.join(supplier.select("supplier_id", "supplier_name"), "supplier_id", "left")
    else:
        items = items.withColumn("supplier_name", F.col("item_supplier"))
    return items.select(
        "item_id", "tenant_id", "item_name", "item_quantity", "alert_threshold", "suggested_reorder",
        (F.col("item_quantity") - F.col("alert_threshold")).alias("stock_difference"),
        "item_price_one", "item_status", "supplier_name", "created_at",
    ).orderBy(F.col("stock_difference").asc(), F.col("item_id").asc())


def expiring_items(inventory: DataFrame, as_of) -> DataFrame:
    """In-stock store items expiring within 90 days (past dates included), with band and value at risk."""
    today = today_of(as_of)
    days = F.datediff(F.col("item_expiry_date"), today)
    return (
        inventory.filter((F.col("item_status") == "In Stock") & F.col("item_expiry_date").isNotNull()
                         & (F.col("item_expiry_date") <= F.date_add(today, 90)))
        .select(
            "item_id", "tenant_id", "item_name", "item_quantity", F.col("item_expiry_date").alias("expiry_date"),
            days.alias("days_until_expiry"), expiry_band(days).alias("expiry_status"), "item_price_one",
            (F.col("item_quantity") * F.col("item_price_one")).alias("potential_loss_value"),
        )
        .orderBy(F.col("days_until_expiry").asc(), F.col("item_id").asc())
    )


def inventory_valuation(inventory: DataFrame, inventory_alerts: DataFrame, as_of) -> DataFrame:
    """Per tenant over in-stock store items: items, quantity, value, low-stock and expiring-soon counts."""
    soon = F.col("item_expiry_date") <= F.date_add(today_of(as_of), 30)
    items = _store_thresholds(inventory, inventory_alerts).filter(F.col("item_status") == "In Stock")
    return items.groupBy("tenant_id").agg(
        F.count_distinct("item_id").alias("total_items"),
        F.sum("item_quantity").cast("bigint").alias("total_quantity"),
        F.sum(F.col("item_quantity") * F.col("item_price_one")).alias("total_value"),
        _count_if(F.col("item_quantity") <= F.col("alert_threshold")).alias("low_stock_count"),
        _count_if(soon).alias("expiring_soon_count"),
    )


NO_SUBSCRIPTION = ("no_subscription", "No active subscription found")
TRIAL_EXPIRED = ("trial_expired", "Trial period has expired")
SUBSCRIPTION_EXPIRED = ("subscription_expired", "Subscription has expired")
VALID_MESSAGE = "Subscription is valid"


def validate_subscriptions(tenant_ids: DataFrame, tenant_subscription: DataFrame, as_of) -> DataFrame:
    """For every tenant: is its newest trial or active subscription still valid?

    The newest row per tenant is found with a ``max`` over a struct ordered by creation time, then
    id, which aggregates map-side instead of sorting each tenant's rows.
    """
    now = as_of_literal(as_of)
    newest = (
        tenant_subscription.filter(F.col("status").isin("trial", "active"))
        .groupBy("tenant_id")
        .agg(F.max(F.struct("created_at", "subscription_id", "status", "end_date", "trial_end_date")).alias("s"))
    )
    rows = tenant_ids.select("tenant_id").distinct().join(newest, "tenant_id", "left")
    s = F.col("s")
    trial_gone = (s.status == "trial") & (s.trial_end_date < now)
    active_gone = (s.status == "active") & (s.end_date < now)
    status = (
        F.when(s.isNull(), F.lit(NO_SUBSCRIPTION[0]))
        .when(trial_gone, F.lit(TRIAL_EXPIRED[0]))
        .when(active_gone, F.lit(SUBSCRIPTION_EXPIRED[0]))
        .otherwise(s.status)
    )
    message = (
        F.when(s.isNull(), F.lit(NO_SUBSCRIPTION[1]))
        .when(trial_gone, F.lit(TRIAL_EXPIRED[1]))
        .when(active_gone, F.lit(SUBSCRIPTION_EXPIRED[1]))
        .otherwise(F.lit(VALID_MESSAGE))
    )
    valid = s.isNotNull() & ~F.coalesce(trial_gone | active_gone, F.lit(False))
    return rows.select("tenant_id", valid.alias("is_valid"), status.alias("status"), message.alias("message"))


VALIDATE_SUBSCRIPTIONS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_id
                               ORDER BY created_at DESC NULLS LAST, subscription_id DESC) AS rn
  FROM tenant_subscription WHERE status IN ('trial', 'active')),
newest AS (SELECT * FROM ranked WHERE rn = 1)
SELECT t.tenant_id,
       CASE WHEN n.tenant_id IS NULL THEN false
            WHEN n.status = 'trial' AND n.trial_end_date < TIMESTAMP '{as_of}' THEN false
            WHEN n.status = 'active' AND n.end_date < TIMESTAMP '{as_of}' THEN false ELSE true END AS is_valid,
       CASE WHEN n.tenant_id IS NULL THEN 'no_subscription'
            WHEN n.status = 'trial' AND n.trial_end_date < TIMESTAMP '{as_of}' THEN 'trial_expired'
            WHEN n.status = 'active' AND n.end_date < TIMESTAMP '{as_of}' THEN 'subscription_expired'
            ELSE n.status END AS status,
       CASE WHEN n.tenant_id IS NULL THEN 'No active subscription found'
            WHEN n.status = 'trial' AND n.trial_end_date < TIMESTAMP '{as_of}' THEN 'Trial period has expired'
            WHEN n.status = 'active' AND n.end_date < TIMESTAMP '{as_of}' THEN 'Subscription has expired'
            ELSE 'Subscription is valid' END AS message
FROM (SELECT DISTINCT tenant_id FROM tenant) t LEFT JOIN newest n ON t.tenant_id = n.tenant_id
"""

DISPENSING_PATIENT_HISTORY_SQL = """
SELECT dispensing_id, tenant_id, dispensing_reference, patient_mrid, medicine_id, quantity_dispensed, total_cost,
       dispensed_at, return_status, return_quantity, batch_details,
       CAST(CASE WHEN try(json(batch_details)) IS NULL THEN NULL
                 WHEN json_type(batch_details) = 'ARRAY' THEN json_array_length(batch_details)
                 WHEN json_type(batch_details) = 'OBJECT' THEN len(json_keys(batch_details))
                 ELSE 1 END AS INTEGER) AS batches_used_count,
       CASE WHEN return_status = 'FULLY_RETURNED' THEN 0
            WHEN return_status = 'PARTIALLY_RETURNED' THEN quantity_dispensed - return_quantity
            ELSE quantity_dispensed END AS net_quantity
FROM pharmacy_dispensing
"""


def distinct_patients_approx(slip: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per tenant and month: visits (exact) and distinct persons by MRID (HyperLogLog++ estimate).

    The sketch has a fixed size per group and merges map-side, so a tenant with a third of all
    visits costs no more shuffle than a small one. ``relative_error`` is the sketch's standard error.
    """
    return slip.groupBy("tenant_id", F.trunc("created_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.approx_count_distinct("slip_mrid", relative_error).cast("bigint").alias("persons"),
    )


DISTINCT_PATIENTS_EXACT_SQL = """
SELECT tenant_id, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS visits,
       count(DISTINCT slip_mrid) AS persons
FROM slip GROUP BY 1, 2
"""
