"""Purchasing jobs over the stored purchase orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import purchasing as ops
from wardline.operators import reports
from wardline.plans._io import tables


def purchase_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and supplier: orders by status, approved and received value, first and last order date."""
    (orders,) = tables(spark, root, "purchase_orders")
    return reports.purchase_order_summary(orders)


def number_documents(spark: SparkSession, root: str) -> DataFrame:
    """Purchase order references such as PO-2024-001, numbered per tenant and year."""
    (orders,) = tables(spark, root, "purchase_orders")
    return ops.number_purchase_orders(orders)
