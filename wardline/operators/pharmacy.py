"""Pharmacy stock: FIFO allocation, batch tracing, stock roll-forward, returns and stock levels.

FIFO allocation is a set computation, not a loop. Per tenant and medicine the
eligible batches, taken oldest first, tile one quantity axis, and the requests,
taken in time order, tile the same axis. A request draws from exactly the
batches its interval overlaps. Merging the interval starts of both sides in one
ordered pass and carrying the latest request and batch forward gives every
overlap segment in linear time, with no pairwise join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import as_of_literal, fold_key, today_of
from wardline.operators.common import latest_per_key, running_sum
from wardline.operators.reports import net_quantity

BATCH_DETAIL_FIELDS = ("stock_id", "batch_number", "qty_from_batch", "unit_cost")


def eligible_batches(pharmacy_stock: DataFrame, as_of) -> DataFrame:
    """Distinct active batches that hold stock and have not expired by ``as_of``'s date."""
    return (
        pharmacy_stock.filter(
            (F.col("status") == "ACTIVE") & (F.col("quantity_in_stock") > 0)
            & (F.col("expiry_date") > today_of(as_of))
        )
        .select("stock_id", "tenant_id", "medicine_id", "quantity_in_stock", "unit_cost", "received_date",
                "expiry_date")
        .distinct()
    )


def dispensing_requests(pharmacy_dispensing: DataFrame) -> DataFrame:
    """Distinct dispensing requests: what was asked for, of which medicine, and when."""
    return pharmacy_dispensing.select(
        "dispensing_id", "tenant_id", "medicine_id", "quantity_dispensed", "dispensed_at"
    ).distinct()


def fifo_allocate(pharmacy_stock: DataFrame, requests: DataFrame, as_of, span: int = 1_000_000) -> DataFrame:
    """Fill requests from eligible batches, oldest receipt first; one row per request and batch drawn.

    Requests are served per tenant and medicine in order of ``dispensed_at`` then ``dispensing_id``;
    batches are used in order of ``received_date``, ``expiry_date``, ``stock_id``. Unmet demand
    gives one extra row with NULL ``stock_id`` and ``qty`` equal to the shortfall. ``seq`` numbers the
    draws of a request from 1, shortfall last. ``span`` is the length of quantity-axis range walked
    by one task.
    """
    key = ["tenant_id", "medicine_id"]
    base_batches = eligible_batches(pharmacy_stock, as_of)
    # Running totals per medicine are summed per sampled range of (medicine, order) first, so a
    # medicine with a third of all batches or requests, even on one day, is not sorted in one task.
    batches = running_sum(base_batches, key, ["received_date", "expiry_date", "stock_id"],
                          F.col("quantity_in_stock").cast("bigint"), out="b_end")
    batches = batches.withColumn("b_start", F.col("b_end") - F.col("quantity_in_stock"))

    base_reqs = requests.filter(F.col("quantity_dispensed") > 0)
    reqs = running_sum(base_reqs, key, ["dispensed_at", "dispensing_id", "quantity_dispensed"],
                       F.col("quantity_dispensed").cast("bigint"), out="r_end")
    reqs = reqs.withColumn("r_start", F.col("r_end") - F.col("quantity_dispensed"))

    req_t = "struct<dispensing_id:bigint,dispensed_at:timestamp_ntz,quantity_dispensed:int>"
    bat_t = "struct<stock_id:bigint,unit_cost:decimal(10,2),b_start:bigint>"
    none_req = F.struct(F.lit(None).cast("bigint").alias("dispensing_id"),
                        F.lit(None).cast("timestamp_ntz").alias("dispensed_at"),
                        F.lit(None).cast("int").alias("quantity_dispensed"))
    none_bat = F.struct(F.lit(None).cast("bigint").alias("stock_id"),
                        F.lit(None).cast("decimal(10,2)").alias("unit_cost"),
                        F.lit(None).cast("bigint").alias("b_start"))

    req_points = reqs.select(
        *key, F.col("r_start").alias("pos"),
        F.struct("dispensing_id", "dispensed_at", "quantity_dispensed").alias("req"),
        F.lit(None).cast(bat_t).alias("bat"),
    )
    bat_points = batches.select(
        *key, F.col("b_start").alias("pos"), F.lit(None).cast(req_t).alias("req"),
        F.struct("stock_id", "unit_cost", "b_start").alias("bat"),
    )
    # Where supply ends, later demand has no batch; where demand ends, nothing more is drawn.
    supply_end = base_batches.groupBy(*key).agg(F.sum(F.col("quantity_in_stock").cast("bigint")).alias("pos"))
    demand = base_reqs.groupBy(*key).agg(F.sum(F.col("quantity_dispensed").cast("bigint")).alias("pos"))
    supply_end = demand.select(*key).join(supply_end, key, "left").select(
        *key, F.coalesce("pos", F.lit(0).cast("bigint")).alias("pos"),
        F.lit(None).cast(req_t).alias("req"), none_bat.alias("bat"))
    demand_end = demand.select(*key, "pos", none_req.alias("req"), F.lit(None).cast(bat_t).alias("bat"))
    points = req_points.unionByName(bat_points).unionByName(supply_end).unionByName(demand_end)

    # The ordered pass runs per range of the quantity axis, so one medicine holding a third of all
    # stock is split across tasks. What a range needs from earlier ranges (the open request and
    # batch) and the first point of the next range come from per-range aggregates and a small
    # window over ranges.
    points = points.withColumn("_r", F.floor(F.col("pos") / F.lit(span)))
    in_range = Window.partitionBy(*key, "_r").orderBy("pos")
    upto = in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    walked = points.select(
        *key, "_r", "pos",
        F.lead("pos").over(in_range).alias("_next"),
        F.last("req", ignorenulls=True).over(upto).alias("_req"),
        F.last("bat", ignorenulls=True).over(upto).alias("_bat"),
    )
    per_range = points.groupBy(*key, "_r").agg(
        F.max(F.when(F.col("req").isNotNull(), F.struct("pos", "req"))).alias("_lr"),
        F.max(F.when(F.col("bat").isNotNull(), F.struct("pos", "bat"))).alias("_lb"),
        F.min("pos").alias("_first"),
    )
    ranges = Window.partitionBy(*key).orderBy("_r")
    before = ranges.rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.select(
        *key, "_r",
        F.max("_lr").over(before).getField("req").alias("_req_in"),
        F.max("_lb").over(before).getField("bat").alias("_bat_in"),
        F.lead("_first").over(ranges).alias("_next_first"),
    )
    segments = walked.join(carry, key + ["_r"], "inner").select(
        *key, "pos",
        F.coalesce("_next", "_next_first").alias("next_pos"),
        F.coalesce("_req", "_req_in").alias("req"),
        F.coalesce("_bat", "_bat_in").alias("bat"),
    ).filter(
        (F.col("next_pos") > F.col("pos")) & F.col("req.dispensing_id").isNotNull()
    )
    draws = segments.groupBy(
        *key, F.col("req.dispensing_id").alias("dispensing_id"), F.col("bat.stock_id").alias("stock_id"),
        F.col("bat.unit_cost").alias("unit_cost"), F.col("bat.b_start").alias("b_start"),
    ).agg(F.sum(F.col("next_pos") - F.col("pos")).alias("qty"))

    per_request = Window.partitionBy("dispensing_id", *key).orderBy(
        F.col("b_start").asc_nulls_last(), F.col("stock_id").asc_nulls_last())
    return draws.select(
        "dispensing_id", "tenant_id", "medicine_id",
        F.row_number().over(per_request).cast("int").alias("seq"),
        "stock_id",
        F.col("qty").cast("int").alias("qty"),
        F.when(F.col("stock_id").isNotNull(), F.col("qty").cast("int") * F.col("unit_cost"))
        .cast("decimal(21,2)").alias("cost"),
    )


def batch_elements(df: DataFrame, json_col: str = "batch_details") -> DataFrame:
    """One row per element of a JSON array column, with its position; non-arrays and bad JSON give none."""
    text = F.col(json_col)
    is_array = F.try_parse_json(text).isNotNull() & F.json_array_length(text).isNotNull()
    return (
        df.filter(is_array)
        .select("*", F.posexplode(F.from_json(text, "array<string>")).alias("position", "_element"))
        .withColumn("position", F.col("position").cast("int"))
    )


def _json_field(element: F.Column, name: str, dtype: str) -> F.Column:
    return F.get_json_object(element, f"$.{name}").try_cast(dtype)


def batch_trace(pharmacy_dispensing: DataFrame, pharmacy_stock: DataFrame) -> DataFrame:
    """Each dispensing linked to every batch named in its batch details, for recall tracing."""
    elements = batch_elements(pharmacy_dispensing).select(
        "dispensing_id", "tenant_id", "patient_mrid", "position",
        _json_field(F.col("_element"), "stock_id", "bigint").alias("stock_id"),
        _json_field(F.col("_element"), "qty_from_batch", "int").alias("qty_from_batch"),
    )
    lots = pharmacy_stock.select(
        "stock_id", "tenant_id", "batch_number", "po_id", "supplier_id", "grn_number", "received_date",
        "expiry_date",
    ).distinct()
    return elements.join(lots, ["stock_id", "tenant_id"], "left").select(
        "dispensing_id", "tenant_id", "patient_mrid", "position", "stock_id", "qty_from_batch", "batch_number",
        "po_id", "supplier_id", "grn_number", "received_date", "expiry_date",
    )


BATCH_TRACE_SQL = """
WITH e AS (
  SELECT d.dispensing_id, d.tenant_id, d.patient_mrid, CAST(u.i - 1 AS INTEGER) AS position,
         TRY_CAST(json_extract_string(d.batch_details, '$[' || (u.i - 1) || '].stock_id') AS BIGINT) AS stock_id,
         TRY_CAST(json_extract_string(d.batch_details, '$[' || (u.i - 1) || '].qty_from_batch') AS INTEGER)
           AS qty_from_batch
  FROM pharmacy_dispensing d,
       LATERAL (SELECT unnest(range(1, CAST(json_array_length(d.batch_details) AS BIGINT) + 1)) AS i) u
  WHERE try(json(d.batch_details)) IS NOT NULL AND json_type(d.batch_details) = 'ARRAY'),
s AS (SELECT DISTINCT stock_id, tenant_id, batch_number, po_id, supplier_id, grn_number, received_date,
             expiry_date FROM pharmacy_stock)
SELECT e.dispensing_id, e.tenant_id, e.patient_mrid, e.position, e.stock_id, e.qty_from_batch, s.batch_number,
       s.po_id, s.supplier_id, s.grn_number, s.received_date, s.expiry_date
FROM e LEFT JOIN s ON e.stock_id = s.stock_id AND e.tenant_id = s.tenant_id
"""


def roll_stock(pharmacy_stock: DataFrame, allocations: DataFrame, as_of) -> DataFrame:
    """Each distinct batch decremented by what was drawn from it, with its new status.

    An active batch becomes DEPLETED at 0, else EXPIRED once its expiry date is reached; other
    statuses are kept.
    """
    drawn = (
        allocations.filter(F.col("stock_id").isNotNull())
        .groupBy("stock_id").agg(F.sum("qty").cast("bigint").alias("drawn"))
    )
    stock = pharmacy_stock.distinct().join(drawn, "stock_id", "left").withColumn(
        "drawn", F.coalesce("drawn", F.lit(0).cast("bigint"))
    )
    new_qty = F.col("quantity_in_stock").cast("bigint") - F.col("drawn")
    status = (
        F.when(F.col("status") != "ACTIVE", F.col("status"))
        .when(new_qty == 0, "DEPLETED")
        .when(F.col("expiry_date") <= today_of(as_of), "EXPIRED")
        .otherwise("ACTIVE")
    )
    return stock.withColumns({"new_quantity": new_qty, "new_status": status})


def roll_stock_report(rolled: DataFrame) -> DataFrame:
    return rolled.select("stock_id", "tenant_id", "medicine_id", "quantity_in_stock", "drawn", "new_quantity",
                         "new_status")


def apply_returns(pharmacy_dispensing: DataFrame, returns: DataFrame) -> DataFrame:
    """Dispensings with returned quantities applied.

    Returns accumulate onto the stored return quantity and are capped at the dispensed quantity;
    the status follows the new quantity and the latest return date is kept. Returns are summed
    per dispensing before the join, so each dispensing row meets at most one row.
    """
    per_dispensing = returns.groupBy("tenant_id", "dispensing_id").agg(
        F.sum("quantity").cast("bigint").alias("_returned"), F.max("return_date").alias("_last_return"),
    )
    joined = pharmacy_dispensing.join(per_dispensing, ["tenant_id", "dispensing_id"], "left")
    total = F.least(
        F.coalesce(F.col("return_quantity").cast("bigint"), F.lit(0)) + F.coalesce("_returned", F.lit(0)),
        F.col("quantity_dispensed").cast("bigint"),
    )
    has_new = F.col("_returned").isNotNull()
    qty = F.when(has_new, F.greatest(total, F.lit(0))).otherwise(F.col("return_quantity")).cast("int")
    status = (
        F.when(~has_new, F.col("return_status"))
        .when(qty >= F.col("quantity_dispensed"), "FULLY_RETURNED")
        .when(qty > 0, "PARTIALLY_RETURNED")
        .otherwise("NOT_RETURNED")
    )
    date = F.when(has_new, F.greatest("return_date", "_last_return")).otherwise(F.col("return_date"))
    return joined.withColumns({"return_quantity": qty, "return_status": status, "return_date": date}).drop(
        "_returned", "_last_return"
    )


def medicine_stock_levels(medicine: DataFrame, pharmacy_stock: DataFrame) -> DataFrame:
    """Each medicine's active stock against its minimum, reorder and maximum levels."""
    active = (
        pharmacy_stock.filter(F.col("status") == "ACTIVE").distinct()
        .groupBy("tenant_id", "medicine_id")
        .agg(F.sum("quantity_in_stock").cast("bigint").alias("active_quantity"))
    )
    rows = medicine.join(active, ["tenant_id", "medicine_id"], "left").withColumn(
        "active_quantity", F.coalesce("active_quantity", F.lit(0).cast("bigint"))
    )
    q = F.col("active_quantity")
    level = (
        F.when(F.col("min_stock_level").isNotNull() & (q <= F.col("min_stock_level")), "CRITICAL")
        .when(F.col("reorder_level").isNotNull() & (q <= F.col("reorder_level")), "LOW")
        .when(F.col("max_stock_level").isNotNull() & (q > F.col("max_stock_level")), "OVER")
        .otherwise("OK")
    )
    return rows.select("medicine_id", "tenant_id", "medicine_name", "active_quantity", "min_stock_level",
                       "reorder_level", "max_stock_level", level.alias("stock_level"))


MEDICINE_STOCK_LEVELS_SQL = """
WITH a AS (SELECT tenant_id, medicine_id, CAST(sum(quantity_in_stock) AS BIGINT) AS q
           FROM (SELECT DISTINCT * FROM pharmacy_stock WHERE status = 'ACTIVE') GROUP BY 1, 2)
SELECT m.medicine_id, m.tenant_id, m.medicine_name, coalesce(a.q, 0) AS active_quantity, m.min_stock_level,
       m.reorder_level, m.max_stock_level,
       CASE WHEN m.min_stock_level IS NOT NULL AND coalesce(a.q, 0) <= m.min_stock_level THEN 'CRITICAL'
            WHEN m.reorder_level IS NOT NULL AND coalesce(a.q, 0) <= m.reorder_level THEN 'LOW'
            WHEN m.max_stock_level IS NOT NULL AND coalesce(a.q, 0) > m.max_stock_level THEN 'OVER'
            ELSE 'OK' END AS stock_level
FROM medicine m LEFT JOIN a ON m.tenant_id = a.tenant_id AND m.medicine_id = a.medicine_id
"""


def expired_batch_writeoff(pharmacy_stock: DataFrame, as_of) -> DataFrame:
    """Per tenant and month of expiry: quantity and value of stock that expired unsold."""
    rows = pharmacy_stock.filter(
        F.col("status").isin("ACTIVE", "EXPIRED") & (F.col("quantity_in_stock") > 0)
        & (F.col("expiry_date") <= today_of(as_of))
    ).distinct()
    return rows.groupBy("tenant_id", F.trunc("expiry_date", "month").alias("expiry_month")).agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("quantity_in_stock").cast("bigint").alias("quantity"),
        F.sum(F.col("quantity_in_stock") * F.col("unit_cost")).cast("decimal(31,2)").alias("value"),
    )


EXPIRED_BATCH_WRITEOFF_SQL = """
SELECT tenant_id, CAST(date_trunc('month', expiry_date) AS DATE) AS expiry_month, count(*) AS batches,
       CAST(sum(quantity_in_stock) AS BIGINT) AS quantity,
       CAST(sum(quantity_in_stock * unit_cost) AS DECIMAL(31,2)) AS value
FROM (SELECT DISTINCT * FROM pharmacy_stock
      WHERE status IN ('ACTIVE', 'EXPIRED') AND quantity_in_stock > 0 AND expiry_date <= DATE '{today}')
GROUP BY 1, 2
"""


def medicine_name_duplicates(medicine: DataFrame) -> DataFrame:
    """Groups of medicines in one tenant whose names match ignoring case, accents and surrounding spaces."""
    keyed = medicine.select("tenant_id", "medicine_id", fold_key(F.col("medicine_name"), trim_both=True)
                            .alias("name_key"))
    groups = keyed.filter(F.col("name_key").isNotNull()).groupBy("tenant_id", "name_key").agg(
        F.array_sort(F.collect_set("medicine_id")).alias("medicine_ids")
    )
    return groups.withColumn("n", F.size("medicine_ids").cast("bigint")).filter(F.col("n") >= 2)


MEDICINE_NAME_DUPLICATES_SQL = r"""
SELECT tenant_id, name_key, list_sort(list(DISTINCT medicine_id)) AS medicine_ids,
       count(DISTINCT medicine_id) AS n
FROM (SELECT tenant_id, medicine_id,
             strip_accents(lower(regexp_replace(medicine_name, '^\s+|\s+$', '', 'g'))) AS name_key FROM medicine)
WHERE name_key IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT medicine_id) >= 2
"""


def medicine_scores(pharmacy_dispensing: DataFrame, feedback: DataFrame) -> DataFrame:
    """Per tenant and medicine: prescriptions that used it, doctors' mean rating, and the learned score.

    ``feedback`` holds (tenant_id, medicine_id, rating 1 to 5) from doctors rating earlier
    suggestions of that medicine. The score is uses x (1 + (mean rating - 3) / 2): a mean of 5
    doubles it, a mean of 1 zeroes it, no ratings leave it as is.
    """
    uses = pharmacy_dispensing.filter(F.col("prescription_id").isNotNull()).groupBy("tenant_id", "medicine_id").agg(
        F.count_distinct("prescription_id").alias("uses"))
    ratings = feedback.filter(F.col("rating").between(1, 5)).groupBy("tenant_id", "medicine_id").agg(
        F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("ratings"))
    rows = uses.join(ratings, ["tenant_id", "medicine_id"], "left")
    boost = F.coalesce((F.col("mean_rating") - 3) / 2, F.lit(0.0))
    return rows.select("tenant_id", "medicine_id", "uses", "mean_rating",
                       F.coalesce("ratings", F.lit(0)).alias("ratings"),
                       F.round(F.col("uses") * (1 + boost), 6).alias("score"))


def prescription_suggestions(pharmacy_dispensing: DataFrame, feedback: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-scored medicines of the tenant for each prescription, leaving out those already on it.

    Medicines are ranked once per tenant. A prescription of s medicines needs at most the
    tenant's top s + k, so it is expanded to exactly those rank slots and equi-joined to the
    ranking: work grows with prescription items, never with prescriptions x catalog.
    """
    scores = medicine_scores(pharmacy_dispensing, feedback)
    by_tenant = Window.partitionBy("tenant_id").orderBy(F.col("score").desc(), F.col("medicine_id"))
    ranked = scores.withColumn("tenant_rank", F.row_number().over(by_tenant))
    items = pharmacy_dispensing.filter(F.col("prescription_id").isNotNull()).select(
        "tenant_id", "prescription_id", "medicine_id").distinct()
    slots = items.groupBy("tenant_id", "prescription_id").agg(F.count(F.lit(1)).alias("_s")).select(
        "tenant_id", "prescription_id", F.explode(F.sequence(F.lit(1), F.col("_s").cast("int") + k))
        .alias("tenant_rank"))
    candidates = slots.join(ranked, ["tenant_id", "tenant_rank"], "inner").join(
        items, ["tenant_id", "prescription_id", "medicine_id"], "left_anti")
    per_rx = Window.partitionBy("tenant_id", "prescription_id").orderBy("tenant_rank")
    return candidates.withColumn("rank", F.row_number().over(per_rx)).filter(F.col("rank") <= k).select(
        "tenant_id", "prescription_id", "rank", "medicine_id", "score", "uses", "mean_rating")


def reorder_plan(medicine: DataFrame, pharmacy_stock: DataFrame, pharmacy_dispensing: DataFrame, as_of) -> DataFrame:
    """What to buy of each medicine: usable stock, use over 90 days, quantity to order, last supplier and expected cost.

    A medicine is due when its usable stock is down to its reorder level or to the use of 90 days. It is then filled up to its
    highest level or to twice that use, whichever is more. Supplier and price are those of the last batch received.
    """
    key = ["tenant_id", "medicine_id"]
    usable = F.when((F.col("status") == "ACTIVE") & (F.col("expiry_date") > today_of(as_of)), F.col("quantity_in_stock"))
    supplied = F.when(F.col("supplier_id").isNotNull(), F.struct("received_date", "stock_id", "supplier_id", "unit_cost"))
    stock = pharmacy_stock.groupBy(*key).agg(F.sum(usable).alias("usable"), F.max(supplied).alias("last"))
    now = as_of_literal(as_of)
    recent = pharmacy_dispensing.filter(
        (F.col("dispensed_at") >= now - F.make_interval(days=F.lit(90))) & (F.col("dispensed_at") < now))
    used = recent.select(*key, "dispensing_id", net_quantity().alias("net"), F.xxhash64(*recent.columns).alias("row")).distinct().groupBy(
        *key).agg(F.sum("net").alias("used"))
    rows = medicine.join(stock, key, "left").join(used, key, "left").withColumns({
        "usable": F.coalesce("usable", F.lit(0)).cast("bigint"), "used_90d": F.coalesce("used", F.lit(0)).cast("bigint")})
    due = F.col("usable") <= F.greatest(F.coalesce("reorder_level", F.lit(0)), "used_90d")
    target = F.greatest(F.coalesce("max_stock_level", F.lit(0)), F.col("used_90d") * 2)
    quantity = F.when(due, F.greatest(target - F.col("usable"), F.lit(0))).otherwise(0).cast("bigint")
    return rows.select("medicine_id", "tenant_id", "usable", "used_90d", quantity.alias("order_quantity"),
                       F.col("last.supplier_id").alias("supplier_id"), F.col("last.unit_cost").cast("decimal(10,2)").alias("unit_cost"),
                       (quantity.cast("decimal(20,0)") * F.col("last.unit_cost")).cast("decimal(38,2)").alias("expected_cost"))


REORDER_PLAN_SQL = """
WITH s AS (SELECT tenant_id, medicine_id,
                  sum(CASE WHEN status = 'ACTIVE' AND expiry_date > DATE '{today}' THEN quantity_in_stock END) AS usable
           FROM pharmacy_stock GROUP BY ALL),
l AS (SELECT * FROM pharmacy_stock WHERE supplier_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY tenant_id, medicine_id ORDER BY received_date DESC, stock_id DESC) = 1),
u AS (SELECT tenant_id, medicine_id,
             sum(CASE WHEN return_status = 'FULLY_RETURNED' THEN 0 WHEN return_status = 'PARTIALLY_RETURNED'
                      THEN quantity_dispensed - return_quantity ELSE quantity_dispensed END) AS used
      FROM (SELECT DISTINCT * FROM pharmacy_dispensing)
      WHERE dispensed_at >= TIMESTAMP '{as_of}' - INTERVAL 90 DAY AND dispensed_at < TIMESTAMP '{as_of}' GROUP BY ALL),
r AS (SELECT m.*, CAST(coalesce(usable, 0) AS BIGINT) AS us, CAST(coalesce(used, 0) AS BIGINT) AS ud, l.supplier_id AS sup, l.unit_cost AS uc
      FROM medicine m LEFT JOIN s USING (tenant_id, medicine_id) LEFT JOIN u USING (tenant_id, medicine_id)
      LEFT JOIN l ON l.tenant_id = m.tenant_id AND l.medicine_id = m.medicine_id),
o AS (SELECT *, CASE WHEN us <= greatest(coalesce(reorder_level, 0), ud)
                     THEN greatest(greatest(coalesce(max_stock_level, 0), 2 * ud) - us, 0) ELSE 0 END AS q FROM r)
SELECT medicine_id, tenant_id, us AS usable, ud AS used_90d, CAST(q AS BIGINT) AS order_quantity, sup AS supplier_id, uc AS unit_cost,
       q * uc AS expected_cost FROM o
"""


def stock_audit(pharmacy_stock: DataFrame, pharmacy_dispensing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each batch's stored quantity against what receipts and dispensings leave, and the drawn lines that no batch accounts for.

    A dispensing counts once, by its latest version. Its lines draw on the batch of its own tenant with their ``stock_id``.
    """
    latest = latest_per_key(pharmacy_dispensing.select("dispensing_id", "tenant_id", "created_at", "batch_details"), ["dispensing_id"],
                            ["created_at", "batch_details"])
    lines = batch_elements(latest).select(
        "dispensing_id", "tenant_id", "position", _json_field(F.col("_element"), "stock_id", "bigint").alias("stock_id"),
        _json_field(F.col("_element"), "qty_from_batch", "int").alias("qty_from_batch"))
    drawn = lines.groupBy("stock_id", "tenant_id").agg(F.sum("qty_from_batch").alias("drawn"))
    rows = pharmacy_stock.join(drawn, ["stock_id", "tenant_id"], "left").withColumn("drawn", F.coalesce("drawn", F.lit(0)).cast("bigint"))
    expected = F.col("quantity_received").cast("bigint") - F.col("drawn")
    difference = F.col("quantity_in_stock").cast("bigint") - expected
    audit = rows.select(
        "stock_id", "tenant_id", "medicine_id", "drawn", expected.alias("expected"), difference.alias("difference"),
        (difference.cast("decimal(20,0)") * F.col("unit_cost")).cast("decimal(38,2)").alias("value"),
        F.when(difference < 0, "missing").when(difference > 0, "surplus").otherwise("ok").alias("finding"))
    return audit, lines.join(pharmacy_stock.select("stock_id", "tenant_id"), ["stock_id", "tenant_id"], "left_anti")


STOCK_AUDIT_SQL = """
WITH d AS (SELECT * FROM pharmacy_dispensing QUALIFY row_number() OVER (
             PARTITION BY dispensing_id ORDER BY created_at DESC NULLS LAST, batch_details DESC NULLS LAST) = 1),
e AS (SELECT tenant_id, batch_details AS j, unnest(range(0, CAST(json_array_length(batch_details) AS BIGINT))) AS i FROM d
      WHERE try(json(batch_details)) IS NOT NULL AND json_type(batch_details) = 'ARRAY'),
l AS (SELECT tenant_id, TRY_CAST(json_extract_string(j, '$[' || i || '].stock_id') AS BIGINT) AS stock_id,
             sum(TRY_CAST(json_extract_string(j, '$[' || i || '].qty_from_batch') AS INTEGER)) AS q FROM e GROUP BY ALL),
r AS (SELECT s.*, CAST(coalesce(q, 0) AS BIGINT) AS drawn, quantity_received - coalesce(q, 0) AS x
      FROM pharmacy_stock s LEFT JOIN l ON l.tenant_id = s.tenant_id AND l.stock_id = s.stock_id)
SELECT stock_id, tenant_id, medicine_id, drawn, CAST(x AS BIGINT) AS expected, CAST(quantity_in_stock - x AS BIGINT) AS difference,
       (quantity_in_stock - x) * unit_cost AS value,
       CASE WHEN quantity_in_stock < x THEN 'missing' WHEN quantity_in_stock > x THEN 'surplus' ELSE 'ok' END AS finding
FROM r
"""
