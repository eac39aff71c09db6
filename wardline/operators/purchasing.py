"""Purchasing: order totals, goods receipt and document numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.maintenance import assign_ids
from wardline.operators.common import ordered_number

PO_PREFIX = "PO"


def po_line_totals(purchase_order_items: DataFrame) -> DataFrame:
    """Each order line with line total = quantity x price and tax = line x % / 100, rounded per line."""
    line = (F.col("quantity_ordered").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(12,2)")
    tax = F.round(line * F.coalesce("tax_percentage", F.lit(0).cast("decimal(5,2)")) / F.lit(100), 2).cast(
        "decimal(12,2)")
    return purchase_order_items.withColumns({
        "computed_line_total": line,
        "computed_tax_amount": tax,
        "computed_line_total_with_tax": (line + tax).cast("decimal(12,2)"),
    })


def po_totals(purchase_orders: DataFrame, purchase_order_items: DataFrame) -> DataFrame:
    """Order total = sum of line totals, tax = sum of line taxes, grand total = total + tax; stored values beside.

    Lines are summed per order before the join. ``matches_stored`` is 1 when the stored total, tax
    (NULL as 0) and grand total equal the computed ones; an order without lines totals 0.
    """
    lines = po_line_totals(purchase_order_items).groupBy("po_id").agg(
        F.count(F.lit(1)).alias("line_items"),
        F.sum("computed_line_total").alias("_total"),
        F.sum("computed_tax_amount").alias("_tax"),
    )
    zero = F.lit(0).cast("decimal(22,2)")
    orders = purchase_orders.join(lines, "po_id", "left").select(
        "po_id", "tenant_id", "po_number", "po_status",
        F.coalesce("line_items", F.lit(0).cast("bigint")).alias("line_items"),
        F.coalesce("_total", zero).alias("computed_total"),
        F.coalesce("_tax", zero).alias("computed_tax"),
        (F.coalesce("_total", zero) + F.coalesce("_tax", zero)).alias("computed_grand_total"),
        "total_amount", "total_tax", "grand_total",
    )
    same = (
        (F.col("computed_total") == F.col("total_amount"))
        & (F.col("computed_tax") == F.coalesce("total_tax", F.lit(0)))
        & (F.col("computed_grand_total") == F.col("grand_total"))
    )
    return orders.withColumn("matches_stored", F.when(same, 1).otherwise(0))


RECEIVABLE = ("APPROVED", "PARTIALLY_RECEIVED")


def receive_goods(
    purchase_orders: DataFrame, purchase_order_items: DataFrame, receipts: DataFrame, pharmacy_stock: DataFrame
) -> dict[str, DataFrame]:
    """Post goods receipts: add to received quantities, create stock batches, move order status.

    Only lines of APPROVED or PARTIALLY_RECEIVED orders accept goods; receipts for other orders are
    returned as ``rejected``. An order becomes RECEIVED once every line is fully received, else
    PARTIALLY_RECEIVED. New batches get ids above those in ``pharmacy_stock``, in order of receipt. Returns ``items``, ``orders``, ``batches`` and ``rejected``.
    """
    open_orders = purchase_orders.filter(F.col("po_status").isin(*RECEIVABLE)).select("po_id", "tenant_id")
    lines = purchase_order_items.select("po_item_id", "po_id", "tenant_id", "medicine_id", "unit_price")
    placed = receipts.join(lines, ["po_item_id", "tenant_id"], "inner")
    accepted = placed.join(open_orders, ["po_id", "tenant_id"], "left_semi")
    rejected = receipts.join(accepted.select("po_item_id", "tenant_id", "batch_number"),
                             ["po_item_id", "tenant_id", "batch_number"], "left_anti")

    received = accepted.groupBy("po_item_id").agg(F.sum("quantity").cast("bigint").alias("_in"))
    items = purchase_order_items.join(received, "po_item_id", "left").withColumn(
        "quantity_received",
        (F.col("quantity_received") + F.coalesce("_in", F.lit(0))).cast("int"),
    ).drop("_in")

    per_order = items.groupBy("po_id").agg(
        F.bool_and(F.col("quantity_received") >= F.col("quantity_ordered")).alias("_full"),
        F.bool_or(F.col("quantity_received") > 0).alias("_any"),
    )
    touched = accepted.select("po_id").distinct().withColumn("_touched", F.lit(True))
    orders = purchase_orders.join(per_order, "po_id", "left").join(touched, "po_id", "left")
    new_status = (
        F.when(F.col("_touched").isNull(), F.col("po_status"))
        .when(F.col("_full"), "RECEIVED")
        .otherwise("PARTIALLY_RECEIVED")
    )
    orders = orders.withColumn("po_status", new_status).drop("_full", "_any", "_touched")

    numbered = assign_ids(accepted, pharmacy_stock, "stock_id", ["received_date", "po_item_id", "batch_number"])
    batches = numbered.select(
        "stock_id", "tenant_id", "medicine_id", "batch_number", "expiry_date",
        F.col("quantity").alias("quantity_received"), F.col("quantity").alias("quantity_in_stock"),
        F.col("unit_price").alias("unit_cost"), "po_id", "grn_number", "received_date",
        F.lit("ACTIVE").alias("status"), "po_item_id",
    )
    return {"items": items, "orders": orders, "batches": batches, "rejected": rejected}


def number_documents(df: DataFrame, prefix: str, date_col: str, id_col: str, out: str = "reference") -> DataFrame:
    """References such as ``PO-2024-001``: numbered from 1 per tenant and year in order of date, then id.

    Numbers are padded to at least three digits and grow past 999. Rows are numbered by sampled
    ranges of (tenant, year, date, id), each sorted apart from the rest of the year, with offsets
    from a running total of per-range counts, so a busy day is split too.
    """
    year = F.year(F.col(date_col))
    rows = df.withColumn("_year", year)
    numbered = ordered_number(rows, ["tenant_id", "_year"], [F.col(date_col), F.col(id_col)], out="_n")
    return numbered.withColumn(out, F.format_string(f"{prefix}-%d-%03d", F.col("_year"), F.col("_n"))).drop(
        "_year", "_n")


def number_purchase_orders(purchase_orders: DataFrame) -> DataFrame:
    orders = purchase_orders.select("po_id", "tenant_id", "po_date").distinct()
    return number_documents(orders, PO_PREFIX, "po_date", "po_id").select("po_id", "tenant_id", "reference")


NUMBER_PURCHASE_ORDERS_SQL = """
SELECT po_id, tenant_id,
       'PO-' || year(po_date) || '-' || CASE WHEN n >= 1000 THEN CAST(n AS VARCHAR)
                                            ELSE lpad(CAST(n AS VARCHAR), 3, '0') END AS reference
FROM (SELECT po_id, tenant_id, po_date,
             row_number() OVER (PARTITION BY tenant_id, year(po_date) ORDER BY po_date, po_id) AS n
      FROM (SELECT DISTINCT po_id, tenant_id, po_date FROM purchase_orders))
"""
