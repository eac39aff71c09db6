"""Pharmacy jobs: stock reports, FIFO allocation and roll-forward, tracing and the nightly refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import DEFAULT_AS_OF
from wardline.operators import pharmacy as ops
from wardline.operators import reports
from wardline.operators.common import rebalanced
from wardline.plans._io import tables
from wardline.session import fresh_dir, source_dir


def pharmacy_stock_fifo(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active batches still holding stock, with expiry band, consumed quantity and batch value."""
    stock, medicine = tables(spark, root, "pharmacy_stock", "medicine")
    return reports.pharmacy_stock_fifo(stock, medicine, as_of)


def pharmacy_stock_valuation(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per tenant and medicine: value of active stock and the part expiring within 30 days."""
    stock, medicine = tables(spark, root, "pharmacy_stock", "medicine")
    return reports.pharmacy_stock_valuation(stock, medicine, as_of)


def dispensing_patient_history(spark: SparkSession, root: str) -> DataFrame:
    """Each dispensing with the number of batches drawn and the quantity net of returns."""
    (dispensing,) = tables(spark, root, "pharmacy_dispensing")
    return reports.dispensing_patient_history(dispensing)


def medicine_stock_levels(spark: SparkSession, root: str) -> DataFrame:
    """Each medicine's active stock against its minimum, reorder and maximum levels."""
    medicine, stock = tables(spark, root, "medicine", "pharmacy_stock")
    return ops.medicine_stock_levels(medicine, stock)


def batch_trace(spark: SparkSession, root: str) -> DataFrame:
    """Every batch named in each dispensing's batch details, linked to its lot, order and supplier."""
    dispensing, stock = tables(spark, root, "pharmacy_dispensing", "pharmacy_stock")
    return ops.batch_trace(dispensing, stock)


def fifo_allocate(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Dispensing requests filled from active batches, oldest receipt first, with the FIFO cost of each draw."""
    dispensing, stock = tables(spark, root, "pharmacy_dispensing", "pharmacy_stock")
    return ops.fifo_allocate(stock, ops.dispensing_requests(dispensing), as_of)


def roll_stock(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Decrement each batch by what FIFO allocation drew, update its status and write the new stock table.

    The new table goes to ``out`` (default: a new folder under the output root); the result is read
    back from it, so the report and the written table are the same rows.
    """
    dispensing, stock = tables(spark, root, "pharmacy_dispensing", "pharmacy_stock")
    allocations = ops.fifo_allocate(stock, ops.dispensing_requests(dispensing), as_of)
    rolled = ops.roll_stock(stock, allocations, as_of)
    path = out or fresh_dir(spark, "pharmacy_stock")
    rebalanced(rolled, "tenant_id").write.mode("errorifexists").partitionBy("tenant_id").parquet(path)
    return ops.roll_stock_report(spark.read.parquet(path))


def expired_batch_writeoff(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per tenant and month of expiry: quantity and value of stock that expired unsold."""
    (stock,) = tables(spark, root, "pharmacy_stock")
    return ops.expired_batch_writeoff(stock, as_of)


def medicine_name_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Medicines of one tenant whose names match ignoring case, accents and surrounding spaces."""
    (medicine,) = tables(spark, root, "medicine")
    return ops.medicine_name_duplicates(medicine)


PHARMACY_REPORTS = ("pharmacy_stock_fifo", "pharmacy_stock_valuation", "medicine_stock_levels")


def pharmacy_daily_refresh(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None
                           ) -> DataFrame:
    """Nightly refresh: batch list, valuation per medicine and stock levels, each written as a table.

    Each report replaces its table under ``out`` (default: the fixed output folder of this source),
    partitioned by tenant; a rerun overwrites, never appends. Returns the row count of each
    report as read back from its table.
    """
    base = out or source_dir(spark, "pharmacy_reports", root)
    built = {
        "pharmacy_stock_fifo": pharmacy_stock_fifo(spark, root, as_of),
        "pharmacy_stock_valuation": pharmacy_stock_valuation(spark, root, as_of),
        "medicine_stock_levels": medicine_stock_levels(spark, root),
    }
    parts = []
    for name in PHARMACY_REPORTS:
        rebalanced(built[name], "tenant_id").write.mode("overwrite").partitionBy("tenant_id").parquet(f"{base}/{name}")
        parts.append(spark.read.parquet(f"{base}/{name}").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("report"), "rows"))
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df


PHARMACY_DAILY_REFRESH_SQL = f"""
SELECT 'pharmacy_stock_fifo' AS report, count(*) AS rows FROM ({reports.PHARMACY_STOCK_FIFO_SQL})
UNION ALL SELECT 'pharmacy_stock_valuation', count(*) FROM ({reports.PHARMACY_STOCK_VALUATION_SQL})
UNION ALL SELECT 'medicine_stock_levels', count(*) FROM ({ops.MEDICINE_STOCK_LEVELS_SQL})
"""


def pharmacy_reorder_plan(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Plan purchases per medicine; the lines to order are written in one folder a tenant, supplier by supplier."""
    plan = ops.reorder_plan(*tables(spark, root, "medicine", "pharmacy_stock", "pharmacy_dispensing"), as_of).checkpoint()
    rebalanced(plan.filter("order_quantity > 0"), "tenant_id").sortWithinPartitions("tenant_id", "supplier_id", "medicine_id").write.mode(
        "overwrite").partitionBy("tenant_id").parquet(f"{out or fresh_dir(spark, 'reorder_plan')}/lines")
    return plan


def pharmacy_stock_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Audit every batch's stored quantity; dispensed lines that belong to no batch are written apart."""
    audit, strays = ops.stock_audit(*tables(spark, root, "pharmacy_stock", "pharmacy_dispensing"))
    strays.write.mode("errorifexists").parquet(f"{out or fresh_dir(spark, 'stock_audit')}/lines_without_batch")
    return audit


def prescription_ai_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Five medicines for each prescription, ranked by past use and doctors' ratings of earlier suggestions."""
    dispensing, prescriptions = tables(spark, root, "pharmacy_dispensing", "prescriptions")
    feedback = prescriptions.filter("ai_medicine_id is not null and ai_rating is not null").select(
        "tenant_id", F.col("ai_medicine_id").alias("medicine_id"), "doctor_alias", F.col("ai_rating").alias("rating"))
    return ops.prescription_suggestions(dispensing, feedback)
