"""Billing jobs: tax lines, the invoice ledger and the fiscal reporting backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from wardline.functions import DEFAULT_AS_OF
from wardline.operators import billing as ops
from wardline.operators.common import rebalanced
from wardline.operators.tenants import TENANT_ENTITLEMENTS_SQL, tenant_entitlements
from wardline.plans._io import tables
from wardline.session import source_dir
from wardline.streaming.common import read_or_empty


def slip_tax_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per tax line stored in each slip's tax details."""
    (slip,) = tables(spark, root, "slip")
    return ops.slip_tax_lines(slip)


def invoice_balances(spark: SparkSession, root: str) -> DataFrame:
    """Slip and bill invoices with payable and balance recomputed and disagreeing stored values flagged."""
    slip, bill = tables(spark, root, "slip", "bill")
    return ops.invoice_balances(slip, bill)


def fiscal_sync_backlog(spark: SparkSession, root: str, max_retries: int = 3) -> DataFrame:
    """Invoices still due for reporting to the tax authority."""
    slip, bill = tables(spark, root, "slip", "bill")
    return ops.fiscal_sync_backlog(slip, bill, max_retries)


SENT = "kind string, invoice_id bigint, tenant_id string, seq bigint, invoice_number string, amount bigint, tax decimal(38,2), batch string"


def fiscal_submission_batch(spark: SparkSession, root: str, batch: str = DEFAULT_AS_OF[:10], max_retries: int = 3,
                            out: str | None = None) -> DataFrame:
    """Prepare the invoices to send to the tax authority and write them, those held back apart from the others.

    ``<out>/send/batch=<batch>`` takes the invoices that no other batch has, so nothing is sent twice; another run of the same
    batch replaces it. ``<out>/held/batch=<batch>`` takes the reused numbers. Returns all invoices due, with their verdict.
    """
    slip, bill, tenant, plans = tables(spark, root, "slip", "bill", "tenant", "subscription_plan")
    due = ops.fiscal_submission(slip, bill, tenant_entitlements(tenant, plans), max_retries).checkpoint()
    folder = out or source_dir(spark, "fiscal_submission", root)
    earlier = read_or_empty(spark, f"{folder}/send", SENT).filter(F.col("batch") != batch).select("kind", "invoice_id")
    for name, rows in (("send", due.filter("not held").join(earlier, ["kind", "invoice_id"], "left_anti")), ("held", due.filter("held"))):
        rows.select("kind", "invoice_id", "tenant_id", "seq", "invoice_number", "amount", "tax").write.mode("overwrite").parquet(
            f"{folder}/{name}/batch={batch}")
    return due


FISCAL_SUBMISSION_BATCH_SQL = ops.FISCAL_SUBMISSION_SQL.format(backlog=ops.FISCAL_SYNC_BACKLOG_SQL, modules=TENANT_ENTITLEMENTS_SQL)


def month_end_close(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Close the books per tenant and month into a lasting table; a rerun replaces the months it computes and no others."""
    closed = ops.month_end_close(*tables(spark, root, "slip", "bill", "pharmacy_dispensing", "purchase_orders")).checkpoint()
    rebalanced(closed, "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(
        out or source_dir(spark, "month_end_close", root))
    return closed
