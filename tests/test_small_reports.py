"""Reports and checks whose results can be worked out by hand, over a few rows each."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as N

from tests.test_hospital_jobs import table
from wardline.operators import billing, purchasing, reports
from wardline.sources.catalog import SPECS
from wardline.sources.load import load_table

T, D = dt.datetime, dt.date
ORDER = ("po_id long, tenant_id string, po_number string, supplier_id long, po_date date, expected_delivery_date date, po_status string, "
         "grn_number string, total_amount decimal(12,2), total_tax decimal(12,2), grand_total decimal(12,2)")
LINE = ("po_id long, quantity_ordered int, quantity_received int, unit_price decimal(10,2), tax_percentage decimal(5,2)")
ITEM = ("item_id long, tenant_id string, item_name string, item_quantity int, item_price_one int, item_status string, item_supplier string, "
        "item_expiry_date date, reorder_level int, reorder_quantity int, created_at timestamp_ntz")


def test_order_totals_and_receipts(spark):
    orders = table(spark, ORDER, dict(po_id=1, total_amount=N("30.99"), total_tax=N("1.67"), grand_total=N("32.66")),
                   dict(po_id=2, total_amount=N(5), grand_total=N(5)), dict(po_id=3, total_amount=N(0), grand_total=N(0)))
    lines = table(spark, LINE, dict(po_id=1, quantity_ordered=3, quantity_received=4, unit_price=N("3.33"), tax_percentage=N("16.67")),
                  dict(po_id=1, quantity_ordered=7, quantity_received=0, unit_price=N(3)),
                  dict(po_id=2, quantity_ordered=1, quantity_received=1, unit_price=N(6)))
    totals = {r.po_id: (r.line_items, r.computed_total, r.computed_tax, r.computed_grand_total, r.matches_stored)
              for r in purchasing.po_totals(orders, lines).collect()}
    assert totals == {1: (2, N("30.99"), N("1.67"), N("32.66"), 1), 2: (1, 6, 0, 6, 0), 3: (0, 0, 0, 0, 1)}
    status = {r.po_id: (r.total_line_items, r.total_ordered_qty, r.total_received_qty, r.total_pending_qty, r.receive_completion_pct)
              for r in reports.po_receiving_status(orders, lines).collect()}
    assert status == {1: (2, 10, 4, 6, 40), 2: (1, 1, 1, 0, 100), 3: (0, None, None, None, None)}


def test_store_items_low_or_expiring(spark):
    rows = [(1, 5, "In Stock", None, D(2026, 1, 1)), (2, 11, "In Stock", None, D(2026, 4, 1)), (3, 3, "In Stock", 2, D(2026, 4, 2)),
            (4, 9, "In Stock", 2, D(2026, 1, 31)), (5, 0, "Out of Stock", None, D(2026, 1, 5))]
    items = table(spark, ITEM, *[dict(item_id=i, tenant_id="t", item_quantity=q, item_price_one=10, item_status=s, reorder_level=r, item_expiry_date=e)
                                 for i, q, s, r, e in rows])
    alerts = table(spark, "tenant_id string, item_id long, reorder_level int, reorder_quantity int",
                   dict(tenant_id="t", item_id=4, reorder_level=20, reorder_quantity=7))
    low = [(r.item_id, r.alert_threshold, r.suggested_reorder, r.stock_difference) for r in reports.low_stock_items(items, alerts).collect()]
    assert low == [(4, 20, 7, -11), (1, 10, 50, -5)]
    soon = [(r.item_id, r.days_until_expiry, r.expiry_status, r.potential_loss_value)
            for r in reports.expiring_items(items, "2026-01-01 00:00:00").collect()]
    assert soon == [(1, 0, "EXPIRED", 50), (4, 30, "CRITICAL", 90), (2, 90, "NORMAL", 110)]
    (total,) = reports.inventory_valuation(items, alerts, "2026-01-01 00:00:00").collect()
    assert (total.total_items, total.total_quantity, total.total_value, total.low_stock_count, total.expiring_soon_count) == (4, 28, 280, 2, 2)


def test_paid_fees_are_shared(spark):
    slip = table(spark, "slip_id long, tenant_id string, slip_doctor string, slip_paid int, created_at timestamp_ntz",
                 *[dict(slip_id=i, tenant_id="t", slip_doctor=d, slip_paid=p, created_at=T(2025, m, 9)) for i, d, p, m in [
                     (1, "a", 101, 1), (1, "a", 101, 1), (2, "a", None, 1), (3, "a", 50, 2), (4, "b", 10, 1)]])
    doctor = table(spark, "tenant_id string, doctor_name string, doctor_share int", dict(tenant_id="t", doctor_name="a", doctor_share=35))
    got = {(r.doctor_name, r.month.month): (r.slips, r.paid, r.doctor_share, r.reception_share)
           for r in billing.revenue_shares(slip, doctor).collect()}
    assert got == {("a", 1): (2, 101, N("35.35"), N("10.10")), ("a", 2): (1, 50, N("17.50"), 5), ("b", 1): (1, 10, 0, 1)}


def test_payments_are_reconciled(spark):
    schema = ("transaction_id long, tenant_id string, subscription_id long, amount int, claimed_amount int, verified_amount int, "
              "receipt_reference string")
    rows = [(1, 10, 10, 10, "x"), (2, 10, 9, 9, "x"), (3, 10, None, 11, "y"), (4, 10, 10, None, None), (5, 10, 10, 10, None)]
    made = table(spark, schema, *[dict(transaction_id=i, amount=a, claimed_amount=c, verified_amount=v, receipt_reference=r) for i, a, c, v, r in rows])
    got = {r.transaction_id: (r.reconciliation, r.claim_differs, r.reference_reused) for r in billing.reconcile_payments(made).collect()}
    assert got == {1: ("matched", 0, 1), 2: ("underpaid", 1, 1), 3: ("overpaid", 0, 0), 4: ("unverified", 0, 0), 5: ("matched", 0, 0)}


def test_a_text_file_becomes_a_typed_table(spark, tmp_path):
    (tmp_path / "bill.csv").write_text("bill_id,tenant_id,bill_total,fbr_sync_status,created_at,extra\n"
                                       "7,t,12, SYNCED ,2025-01-02 03:04:05,x\n8,t,many,unheard of,,\n")
    loaded = load_table(spark, str(tmp_path / "bill.csv"), SPECS["bill"], "csv")
    assert loaded.columns == [*SPECS["bill"].schema.names, "extra"]
    assert [loaded.schema[f.name].dataType for f in SPECS["bill"].schema] == [f.dataType for f in SPECS["bill"].schema]
    first, second = loaded.orderBy("bill_id").collect()
    assert (first.bill_id, first.bill_total, first.fbr_sync_status, first.created_at) == (7, 12, "synced", T(2025, 1, 2, 3, 4, 5))
    assert (second.bill_total, second.fbr_sync_status, second.created_at) == (None, "unheard of", None)
