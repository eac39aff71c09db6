"""Jobs over small hand-built tables, each run as it would be run again: a rerun, a later batch, a changed month."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from wardline.operators import campaigns, increments, pharmacy, purchasing, registrations, tenant_store
from wardline.operators.maintenance import tenant_backup, upsert_by_either_key
from wardline.operators.wards import ward_daily_census
from wardline.plans import billing
from wardline.plans.maintenance import tenant_offboarding
from wardline.sources import read_table

T, D = dt.datetime, dt.date

BILL = ("bill_id long, tenant_id string, bill_uuid string, slip_uuid string, bill_type string, bill_total int, bill_discount int, "
        "bill_paid int, bill_delete int, fbr_sync_status string, fbr_retry_count int, room_id long, room_charges decimal(10,2), "
        "is_death_case int, discharge_date timestamp_ntz, death_date timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz")
SLIP = ("slip_id long, tenant_id string, slip_uuid string, slip_type string, slip_fee int, slip_discount int, slip_paid int, "
        "slip_delete int, slip_tax_details string, fbr_sync_status string, fbr_retry_count int, admission_date timestamp_ntz, "
        "created_at timestamp_ntz, updated_at timestamp_ntz")


def table(spark, schema, *rows):
    """Rows given by column name; what is left out is NULL."""
    names = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], schema)


def test_a_batch_row_finds_its_tenant_by_either_key(spark):
    schema = "id string, domain string, name string, note string"
    register = table(spark, schema, *[dict(id=i, domain=d, name=f"old {i}", note="kept") for i, d in [
        ("a", "one"), ("b", "two"), ("c", "two"), ("d", None), ("e", "five"), ("f", "six")]])
    batch = table(spark, f"{schema}, seq int", *[dict(id=i, domain=d, name=n, note="new", seq=k) for k, (i, d, n) in enumerate([
        ("a", "two", "by id, though b has the subdomain"), ("x", "two", "by subdomain, the lowest"), ("d", None, "a null subdomain"),
        ("y", None, "no match"), ("e", "moved", "earlier"), ("z", "five", "later: the register as it was"), ("w", "new", "first"),
        ("w", "newer", "second")])])
    got = {r.id: (r.domain, r.name, r.note) for r in upsert_by_either_key(
        register, batch, "id", "domain", ["domain", "name"], "seq").collect()}
    assert got == {
        "a": ("two", "by id, though b has the subdomain", "kept"), "b": ("two", "by subdomain, the lowest", "kept"),
        "c": ("two", "old c", "kept"), "d": (None, "a null subdomain", "kept"), "e": ("five", "later: the register as it was", "kept"),
        "f": ("six", "old f", "kept"), "y": (None, "no match", "new"), "w": ("newer", "second", "new")}


def test_census_of_a_ward(spark):
    def stay(bill_id, came, went=None, **more):
        return {"bill_id": bill_id, "tenant_id": "t", "bill_type": "Indoor ", "room_id": 1, "created_at": came, "discharge_date": went,
                "room_charges": Decimal(10), **more}

    bills = [
        stay(1, T(2025, 1, 3, 22), T(2025, 1, 5, 1)), stay(2, T(2025, 1, 5, 9), T(2025, 1, 5, 20)),
        stay(3, T(2025, 1, 9), T(2025, 1, 8)), stay(4, T(2025, 1, 11), None, death_date=T(2025, 1, 12), is_death_case=1),
        stay(5, T(2025, 1, 14, 5)), stay(6, T(2025, 1, 4), None, room_id=None), stay(7, T(2025, 1, 4), bill_type="OPD"),
        stay(8, T(2025, 1, 20), T(2025, 1, 22), room_charges=None)]
    bill = table(spark, BILL, *bills, bills[0])  # the first row twice
    got = {(r.room_id, r.day.day): (r.admissions, r.departures, r.deaths, r.patients, int(r.room_charges))
           for r in ward_daily_census(bill, table(spark, SLIP), "2025-01-17 12:00:00").collect()}
    assert got == {
        (1, 3): (1, 0, 0, 1, 0), (1, 4): (0, 0, 0, 1, 0), (1, 5): (1, 2, 0, 0, 20), (1, 8): (0, 1, 0, 0, 10), (1, 9): (1, 0, 0, 0, 0),
        (1, 11): (1, 0, 0, 1, 0), (1, 12): (0, 1, 1, 0, 10), (1, 14): (1, 0, 0, 1, 0), (1, 15): (0, 0, 0, 1, 0), (1, 16): (0, 0, 0, 1, 0),
        (1, 20): (1, 0, 0, 0, 0), (1, 22): (0, 1, 0, 0, 0), (None, 4): (1, 0, 0, 1, 0),
        **{(None, day): (0, 0, 0, 1, 0) for day in range(5, 17)}}


@pytest.fixture
def books(spark, tmp_path):
    """A writer of small source folders, with the tables that the billing jobs read."""
    def write(name, slips, bills=(), sales=(), orders=()):
        root = str(tmp_path / name)
        money = "tenant_id string, {0} timestamp_ntz, {1} decimal(12,2), {2} long, po_status string"
        for stored, rows in {
            "slip": table(spark, SLIP, *slips), "bill": table(spark, BILL, *bills),
            "tenant": spark.createDataFrame([("t", "p", "p", None), ("u", "q", "q", '{"fiscal": false}')],
                                            "tenant_id string, current_plan_id string, subscription_plan string, features string"),
            "subscription_plan": spark.createDataFrame([("p", '["fiscal"]'), ("q", '["fiscal"]')], "plan_id string, included_modules string"),
            "pharmacy_dispensing": table(spark, money.format("dispensed_at", "total_cost", "dispensing_id"), *sales),
            "purchase_orders": table(spark, money.format("po_date", "grand_total", "po_id"), *orders),
        }.items():
            rows.write.parquet(f"{root}/{stored}.parquet")
        return root
    return write


def test_nothing_is_sent_to_the_tax_authority_twice(spark, tmp_path, books):
    def slip(slip_id, number, day, **more):
        return {"slip_id": slip_id, "tenant_id": "t", "slip_uuid": number, "slip_fee": 100, "slip_discount": 10,
                "fbr_sync_status": "pending", "created_at": T(2025, 1, day), **more}

    slips = [slip(1, "A", 2, slip_tax_details='[{"tax_amount": "1.50"}, {"tax_amount": 2}, {"tax_amount": "x"}]'), slip(2, "A", 3),
             slip(3, "B", 1, tenant_id="u"), slip(4, "C", 1, fbr_sync_status="synced"), slip(5, "D", 4, slip_tax_details='[{"tax')]
    bills = [{"bill_id": 9, "tenant_id": "t", "bill_uuid": "D", "bill_total": 70, "fbr_sync_status": "Failed", "fbr_retry_count": 2,
              "created_at": T(2025, 1, 4)}]
    out = str(tmp_path / "out")

    def sent():
        return sorted((r.batch, r.kind, r.invoice_id) for r in spark.read.schema(billing.SENT).parquet(f"{out}/send").collect())

    first = books("first", slips, bills)
    for _ in range(2):
        due = billing.fiscal_submission_batch(spark, first, "monday", out=out)
        assert [tuple(r) for r in due.orderBy("seq").collect()] == [
            ("slip", 1, "t", 1, "A", 90, Decimal("3.50"), False), ("slip", 2, "t", 2, "A", 90, Decimal("0.00"), True),
            ("bill", 9, "t", 3, "D", 70, Decimal("0.00"), False), ("slip", 5, "t", 4, "D", 90, Decimal("0.00"), True)]
        assert sent() == [("monday", "bill", 9), ("monday", "slip", 1)]
    billing.fiscal_submission_batch(spark, books("second", [*slips, slip(6, "E", 9)], bills), "tuesday", out=out)
    assert sent() == [("monday", "bill", 9), ("monday", "slip", 1), ("tuesday", "slip", 6)]
    held = spark.read.parquet(f"{out}/held").filter("batch = 'monday'")
    assert {r.invoice_id for r in held.collect()} == {2, 5}


def test_closing_again_replaces_only_the_months_it_computes(spark, tmp_path, books):
    def slip(slip_id, month, paid, live=1):
        return {"slip_id": slip_id, "tenant_id": "t", "slip_fee": 100, "slip_discount": None, "slip_paid": paid, "slip_delete": live,
                "created_at": T(2025, month, 28)}

    sale = {"tenant_id": "t", "dispensed_at": T(2025, 2, 1), "total_cost": Decimal("7.25"), "dispensing_id": 1}
    orders = [{"tenant_id": "t", "po_date": T(2025, 4, 1), "grand_total": Decimal(50), "po_id": 1, "po_status": status}
              for status in ("received ", "DRAFT", None)]
    out = str(tmp_path / "closed")
    bill = {"bill_id": 1, "tenant_id": "t", "bill_total": 30, "bill_paid": 20, "bill_delete": 1, "created_at": T(2025, 2, 2)}
    billing.month_end_close(spark, books("a", [slip(1, 1, 60), slip(1, 1, 60), slip(1, 1, 70), slip(2, 2, 9, 0)], [bill], [sale], orders), out)
    billing.month_end_close(spark, books("b", [slip(1, 1, 100)]), out)
    got = {r.month: (r.slip_income, r.bill_income, r.receivable, r.medicine_cost, r.purchases, r.margin)
           for r in spark.read.parquet(out).collect()}
    assert got == {D(2025, 1, 1): (100, 0, 0, 0, 0, 100), D(2025, 2, 1): (0, 20, 10, Decimal("7.25"), 0, Decimal("12.75")),
                   D(2025, 4, 1): (0, 0, 0, 0, 50, 0)}


def test_a_backup_run_again_holds_each_row_once(spark, tmp_path):
    tenant = spark.createDataFrame([("t", "active"), ("u", "closed")], "tenant_id string, tenant_status string")
    rows = {name: spark.createDataFrame([("t", 1), ("t", 2), ("u", 3)], "tenant_id string, id int") for name in ("patient", "slip")}
    for _ in range(2):
        log = tenant_backup(rows, tenant, str(tmp_path), "2025-01-01 00:00:00", ["patient", "slip"])
    assert sorted((r.table_name, r.rows) for r in log.collect()) == [("patient", 2), ("slip", 2)]
    assert spark.read.parquet(f"{next(tmp_path.iterdir())}").count() == 4


def files_under(folder):
    return {str(f.relative_to(folder)): f.stat().st_mtime_ns for f in folder.rglob("*.parquet")}


def test_a_tenant_leaves_without_touching_the_files_of_others(spark, data_dir, tmp_path):
    root, home = f"{data_dir}/sf0.001", tmp_path / "store"
    names = sorted(r[0] for r in read_table(spark, root, "tenant").select("tenant_id").collect())
    first = {r.table_name: r for r in tenant_offboarding(spark, root, names[0], str(home)).collect()}
    before = files_under(home / "tables")
    second = {r.table_name: r for r in tenant_offboarding(spark, root, names[1], str(home)).collect()}
    now = files_under(home / "tables")
    assert before.items() <= now.items()
    new = {tuple(name.split("/")[:3]) for name in now.keys() - before.keys()}
    assert len(new) == sum(r.rewritten for r in second.values()) < 5
    for table in ("tenant", "patient", "slip"):
        stored = read_table(spark, root, table)
        live = tenant_store.read_live(spark, str(home), table)
        assert live.filter(live.tenant_id.isin(names[:2])).count() == second[table].tenant_rows_left == 0
        assert live.exceptAll(stored).count() == 0
        assert live.count() == second[table].rows_kept == stored.filter(~stored.tenant_id.isin(names[:2])).count()
        for name, log in ((names[0], first), (names[1], second)):
            backup = spark.read.parquet(f"{home}/backup/{table}").filter(f"tenant_id = '{name}'").drop("owner")
            own = stored.filter(stored.tenant_id == name)
            assert backup.count() == log[table].backed_up == own.count()
            assert own.exceptAll(backup).count() == 0


def test_references_of_others_to_a_leaving_tenant_are_cleared(spark, tmp_path):
    home = str(tmp_path / "store")
    db = {
        "tenant": spark.createDataFrame([("007", 0), ("008", 0), ("009", 0)], "tenant_id string, note int"),
        "purchase_orders": spark.createDataFrame([(1, "007"), (2, "008")], "po_id long, tenant_id string"),
        "pharmacy_stock": spark.createDataFrame([(1, "007", 1), (2, "008", 1), (3, "008", 2), (4, "009", 2)],
                                                "stock_id long, tenant_id string, po_id long"),
    }
    tenant_store.publish(spark, db, home)
    log = {r.table_name: (r.backed_up, r.rows_kept, r.rewritten) for r in tenant_store.offboard(spark, home, "007", list(db)).collect()}
    assert log == {"tenant": (1, 2, 0), "purchase_orders": (1, 1, 0), "pharmacy_stock": (1, 3, 1)}
    left = tenant_store.read_live(spark, home, "pharmacy_stock").collect()
    assert {(r.stock_id, r.po_id) for r in left} == {(2, None), (3, 2), (4, 2)}  # the order of batch 2 is gone


def test_a_visit_is_credited_to_the_last_message_before_it(spark):
    day = T(2025, 3, 1)

    def at(days, hours=0):
        return day + dt.timedelta(days=days, hours=hours)

    queue = [(1, "t", 10, "M1", "Sent ", at(0)), (2, "t", 11, "M1", "sent", at(5)), (3, "t", 12, "M1", "failed", at(6)),
             (4, "t", 13, "M2", "sent", at(0)), (5, "u", 14, "M1", "sent", at(6)), (6, "t", 15, "M1", "sent", None),
             (7, "t", 16, "M3", "sent", at(0)), (8, "t", 17, "M3", "sent", at(0))]
    visits = [(1, "t", "M1", 100, at(4)), (2, "t", "M1", 50, at(5)), (3, "t", "M1", None, at(35)), (4, "t", "M1", 7, at(35, 1)),
              (5, "t", "M2", 30, at(-1)), (6, "t", "M4", 30, at(1)), (7, "t", "M3", 20, at(0))]
    sent = spark.createDataFrame([(*q, day, day) for q in queue], "queue_id long, tenant_id string, campaign_id long, patient_mrid string, "
                                 "status string, processed_at timestamp_ntz, updated_at timestamp_ntz, created_at timestamp_ntz")
    slip = spark.createDataFrame([(*v, None) for v in visits], "slip_id long, tenant_id string, slip_mrid string, slip_paid int, "
                                 "created_at timestamp_ntz, updated_at timestamp_ntz")
    got = {r.campaign_id: (r.messages, r.visits, r.patients, r.income) for r in campaigns.return_visits(sent, slip).collect()}
    assert got == {10: (1, 1, 1, 100), 11: (1, 2, 1, 50), 13: (1, 0, 0, 0), 14: (1, 0, 0, 0), 16: (1, 0, 0, 0), 17: (1, 1, 1, 20)}


def test_segment_conditions_are_judged_on_the_patient(spark):
    fields = [f for f in sorted({"patient_mrid", "patient_name", "patient_mobile", *campaigns.SEGMENT_FIELDS}) if f != "created_at"]
    people = [dict(patient_id=1, tenant_id="t", patient_gender="Female ", patient_age="40"),
              dict(patient_id=2, tenant_id="t", patient_gender="male", patient_age="9"), dict(patient_id=3, tenant_id="t"),
              dict(patient_id=4, tenant_id="u", patient_gender="female", patient_age="50")]
    patient = table(spark, "tenant_id string, patient_id long, updated_at timestamp, created_at timestamp, "
                    + ", ".join(f"{f} string" for f in fields), *people)
    female, grown = ('{"field": "patient_gender", "op": "eq", "value": "female"}', '{"field": "patient_age", "op": "ge", "value": "18"}')
    segments = [(1, "t", f"[{female}]", 1), (2, "t", f"[{female}, {grown}]", 1), (3, "t", f"[{grown}]", 0), (4, "t", "[]", 1), (5, "t", None, 1),
                (6, "t", '[{"field": "unknown", "op": "eq", "value": "x"}]', 1), (7, "u", f"[{grown}]", 1),
                (8, "t", '[{"field": "patient_age", "op": "lt", "value": "18"}]', 1)]
    got = campaigns.segment_members(patient, spark.createDataFrame(
        segments, "segment_id long, tenant_id string, segment_filter string, is_active int")).collect()
    assert {(r.segment_id, r.patient_id, r.contacts) for r in got} == {
        (1, 1, 1), (2, 1, 1), *((s, p, 3) for s in (4, 5) for p in (1, 2, 3)), (7, 4, 1), (8, 2, 1)}


def test_rows_follow_a_merged_patient(spark):
    patient = table(spark, "patient_id long, tenant_id string, patient_mrid string, patient_cnic string, updated_at timestamp, created_at timestamp",
                    *[dict(patient_id=i, tenant_id=t, patient_mrid=m, patient_cnic=c) for i, t, m, c in [
                        (1, "t", "A", "12345-1234567-1"), (2, "t", "B", "1234512345671"), (3, "t", "B", None), (4, "u", "A", "1234512345671"),
                        (5, "t", "C", "0000000000000"), (6, "t", "D", "0000000000000")]])
    merged = registrations.masters(patient)
    slip = spark.createDataFrame([(1, "t", "A"), (2, "t", "B"), (2, "t", "B"), (3, "u", "A"), (4, "t", "nobody"), (5, None, "A")],
                                 "slip_id long, tenant_id string, slip_mrid string")
    moved = registrations.follow_masters(slip, "slip_mrid", merged)
    assert sorted((r.slip_id, r.slip_mrid) for r in moved.collect()) == [(1, "A"), (2, "A"), (2, "A"), (3, "A"), (4, "nobody"), (5, "A")]
    other = spark.createDataFrame([], "tenant_id string, patient_mrid string, bill_id long, dispensing_id long")
    counted = registrations.count_followers(merged, {"slip": slip, "bill": other, "pharmacy_dispensing": other})
    assert {r.patient_id: (r.master_id, r.master_mrid, r.slips) for r in counted.collect()} == {
        1: (1, "A", 1), 2: (1, "A", 1), 3: (3, "B", 0), 4: (4, "A", 1), 5: (5, "C", 0), 6: (6, "D", 0)}


def test_dispensed_lines_without_a_batch_are_told_apart(spark):
    stock = spark.createDataFrame([(1, "t", 7, 100, 45, Decimal("2.00")), (2, "t", 7, 10, 10, Decimal(1))],
                                  "stock_id long, tenant_id string, medicine_id long, quantity_received int, quantity_in_stock int, "
                                  "unit_cost decimal(10,2)")
    lines = '[{"stock_id": 1, "qty_from_batch": 30}, {"stock_id": 1, "qty_from_batch": 20}, {"stock_id": 9, "qty_from_batch": 1}]'
    given = [(1, "t", lines, T(2025, 1, 2)), (1, "t", '[{"stock_id": 2, "qty_from_batch": 5}]', T(2025, 1, 1)),
             (2, "u", '[{"stock_id": 2, "qty_from_batch": 5}]', T(2025, 1, 1)), (3, "t", "[{", T(2025, 1, 1))]
    audit, strays = pharmacy.stock_audit(stock, spark.createDataFrame(
        given, "dispensing_id long, tenant_id string, batch_details string, created_at timestamp_ntz"))
    assert {(r.stock_id, r.drawn, r.expected, r.difference, r.value, r.finding) for r in audit.collect()} == {
        (1, 50, 50, -5, Decimal("-10.00"), "missing"), (2, 0, 10, 0, Decimal("0.00"), "ok")}
    assert {(r.dispensing_id, r.stock_id) for r in strays.collect()} == {(1, 9), (2, 2)}


def test_received_goods_become_numbered_batches(spark):
    orders = spark.createDataFrame([(1, "t", "APPROVED"), (2, "t", "DRAFT"), (3, "t", "PARTIALLY_RECEIVED")],
                                   "po_id long, tenant_id string, po_status string")
    items = spark.createDataFrame([(i, po, "t", 5, Decimal(2), 10, 0) for i, po in ((1, 1), (2, 1), (3, 2), (4, 3))],
                                  "po_item_id long, po_id long, tenant_id string, medicine_id long, unit_price decimal(10,2), "
                                  "quantity_ordered int, quantity_received int")
    receipts = spark.createDataFrame([(i, "t", f"L{i}", n, D(2026, 1, 1), "G", D(2025, 1, 9 - i)) for i, n in ((1, 10), (3, 5), (4, 10))],
                                     "po_item_id long, tenant_id string, batch_number string, quantity int, expiry_date date, "
                                     "grn_number string, received_date date")
    stock = spark.createDataFrame([(41,)], "stock_id long")
    posted = purchasing.receive_goods(orders, items, receipts, stock)
    assert {r.po_id: r.po_status for r in posted["orders"].collect()} == {1: "PARTIALLY_RECEIVED", 2: "DRAFT", 3: "RECEIVED"}
    assert {(r.stock_id, r.batch_number, r.quantity_in_stock) for r in posted["batches"].collect()} == {(42, "L4", 10), (43, "L1", 10)}
    assert [r.po_item_id for r in posted["rejected"].collect()] == [3]


def test_changes_rebuild_a_table_with_repeated_rows(spark, tmp_path):
    schema = "id long, text string, updated_at timestamp"
    before = spark.createDataFrame([(1, "a", None)] * 3 + [(2, None, None), (3, "x", None), (4, "same", None)], schema)
    after = spark.createDataFrame([(1, "a", None)] + [(2, "", None), (5, "y", None), (5, "y", None), (4, "same", None)], schema)
    folder = str(tmp_path / "changes")
    log = increments.back_up_changes(spark, {"t": before, "u": after}, {"t": after, "u": after}, folder)
    assert [tuple(r) for r in log.orderBy("table_name").collect()] == [("t", 6, 5, 4, 3), ("u", 5, 5, 0, 0)]
    removed, added = (spark.read.parquet(f"{folder}/t/{part}") for part in ("removed", "added"))
    back = increments.rebuild(before, removed, added)
    assert back.exceptAll(after).count() == after.exceptAll(back).count() == 0
    with pytest.raises(AnalysisException):
        increments.back_up_changes(spark, {"t": before}, {"t": after}, folder)


def test_rows_that_did_not_change_are_not_shuffled(spark, tmp_path):
    """Of 3000 long rows, 30 changed; the files of all shuffles together hold far less than the table's text."""
    disk = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def shuffled():
        return {f: f.stat().st_size for d in disk.localDirsString() for f in Path(d).glob("*/shuffle_*.data")}

    made = "array_join(transform(sequence(1, 150), k -> sha2(concat(id, '-', k), 256)), '')"  # hex digits, 9600 a row
    before = spark.range(3000).select("id", F.expr(made).alias("text"), F.lit(0).alias("state"))
    after = before.withColumn("state", F.when(F.col("id") % 100 == 0, 1).otherwise(0))
    earlier = shuffled()
    log = increments.back_up_changes(spark, {"t": before}, {"t": after}, str(tmp_path / "changes"))
    assert [tuple(r) for r in log.collect()] == [("t", 3000, 3000, 30, 30)]
    assert 0 < sum(size for f, size in shuffled().items() if f not in earlier) < 3000 * 9600 / 10


def test_the_extract_hides_rare_values_and_small_groups(spark):
    """Patients and prescriptions are made up for the test."""
    people = [dict(patient_id=i, tenant_id="t", patient_mrid=f"M{i}", patient_gender=" female", patient_dob=D(1971 + i, 5, 5)) for i in range(4)]
    people += [dict(patient_id=9, tenant_id="t", patient_mrid="M9", patient_gender="male", patient_dob=None)]
    patient = table(spark, "patient_id long, tenant_id string, patient_mrid string, patient_cnic string, patient_gender string, "
                           "patient_dob date, updated_at timestamp, created_at timestamp", *people)
    given = [(i, "t", f"M{i}", " Asthma" if i < 3 else "Rare thing", "ENT" if i else " ", T(2025, 3, 9)) for i in (0, 1, 2, 3, 9)]
    given += [(20, "t", "M0", "asthma", "ent", T(2025, 4, 9)), (21, "u", "M0", "asthma", "ent", T(2025, 4, 9))]
    prescriptions = spark.createDataFrame(given, "prescription_id long, tenant_id string, patient_mrid string, diagnosis string, "
                                                 "department_alias string, created_at timestamp_ntz")
    people = registrations.masters(patient)
    rows = registrations.research_extract(people, patient, prescriptions, "made-up secret", k=3).collect()
    assert sorted((r.birth_decade, r.gender, r.diagnosis or "", r.department or "", r.month.month) for r in rows) == [
        (1970, "F", "", "ent", 3), (1970, "F", "asthma", "", 3), (1970, "F", "asthma", "ent", 3), (1970, "F", "asthma", "ent", 3),
        (1970, "F", "asthma", "ent", 4)]
    codes = {r.person_code for r in rows}
    other = registrations.research_extract(people, patient, prescriptions, "another", k=3).collect()
    assert len(codes) == 4 and not codes & {r.person_code for r in other}
