"""Operators on small hand-built rows, including the odd ones (NULLs, repeats, ties, bad JSON)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from wardline.functions import percent
from wardline.operators import billing, campaigns, maintenance, pharmacy, purchasing, reports
from wardline.operators.common import (
    carry_forward,
    connected_components,
    latest_per_key,
    next_in_order,
    ordered_number,
)

T = dt.datetime


def test_percent_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(23, 160), (1, 3), (1, 8), (0, 0), (None, 5)], "a bigint, b bigint")
    got = [r[0] for r in df.select(percent(F.col("a"), F.col("b"))).collect()]
    assert got == [Decimal("14.38"), Decimal("33.33"), Decimal("12.50"), None, None]


def test_daily_summary_counts_null_flags_as_unknown(spark):
    rows = [(1, "t1", "INDOOR", "ward", "dr", T(2025, 12, 20, 9), 1),
            (2, "t1", "INDOOR", "ward", "dr", T(2025, 12, 20, 10), 0),
            (3, "t1", "INDOOR", "ward", "dr", T(2025, 12, 20, 11), None),
            (4, "t1", "OPD", None, "dr", T(2025, 12, 20, 11), None),
            (5, "t1", "OPD", None, "dr", T(2025, 11, 1, 11), 1)]
    slip = spark.createDataFrame(rows, "slip_id bigint, tenant_id string, slip_type string, slip_department string, "
                                       "slip_doctor string, created_at timestamp_ntz, is_readmission int")
    out = {(r.slip_type, r.slip_department): r for r in
           reports.daily_readmission_summary(slip, "2026-01-01 00:00:00").collect()}
    assert len(out) == 2
    ward = out[("INDOOR", "ward")]
    assert (ward.total_admissions, ward.readmission_count, ward.readmission_rate) == (3, 1, Decimal("33.33"))
    opd = out[("OPD", None)]
    assert (opd.total_admissions, opd.readmission_count, opd.readmission_rate) == (1, None, None)


def test_latest_per_key_prefers_newest_and_counts_repeats_once(spark):
    rows = [(1, None, T(2024, 1, 1), "a"), (1, T(2024, 2, 1), T(2024, 1, 1), "b"), (1, T(2024, 2, 1), T(2024, 1, 1), "b"),
            (2, None, T(2024, 1, 1), "c"), (2, None, T(2024, 1, 2), "d")]
    df = spark.createDataFrame(rows, "k int, updated_at timestamp_ntz, created_at timestamp_ntz, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["updated_at", "created_at"]).collect()}
    assert got == {1: "b", 2: "d"}


def test_ordered_number_matches_a_full_sort(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("ab"), dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randrange(40)), i) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, d date, id int")
    got = {(r.g, r.id): r.n for r in ordered_number(df, ["g"], ["d", "id"], F.col("d"), "n").collect()}
    want = {}
    for g in "ab":
        for n, (_, _, i) in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2])), 1):
            want[(g, i)] = n
    assert got == want


def test_ordered_number_by_sampled_ranges_splits_a_hot_day(spark):
    rnd = random.Random(9)
    hot = dt.date(2024, 3, 1)
    rows = [(rnd.choice(["a", "b", None]), None if i % 50 == 0 else (hot if i % 3 else hot + dt.timedelta(days=i % 7)),
             i) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, d date, id int").repartition(5)
    got = {(r.g, r.id): r.n for r in ordered_number(df, ["g"], ["d", "id"], out="n").collect()}
    want = {}
    for g in ("a", "b", None):
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or hot, r[2]))
        for n, (_, _, i) in enumerate(mine, 1):
            want[(g, i)] = n
    assert got == want


def test_document_numbers_pad_to_three_digits_and_grow(spark):
    rows = [(i, "t1", dt.date(2024, 1, 1) + dt.timedelta(days=i // 5)) for i in range(1, 1006)]
    rows.append((5000, "t1", dt.date(2025, 3, 1)))
    orders = spark.createDataFrame(rows, "po_id bigint, tenant_id string, po_date date")
    got = {r.po_id: r.reference for r in purchasing.number_purchase_orders(orders).collect()}
    assert got[1] == "PO-2024-001" and got[999] == "PO-2024-999" and got[1000] == "PO-2024-1000"
    assert got[5000] == "PO-2025-001"


def _fifo_rows(spark, batches, requests, span=1_000_000):
    stock = spark.createDataFrame(
        [(sid, "t1", 1, qty, Decimal(cost), rd, dt.date(2030, 1, 1), "ACTIVE") for sid, qty, cost, rd in batches],
        "stock_id bigint, tenant_id string, medicine_id bigint, quantity_in_stock int, unit_cost decimal(10,2), "
        "received_date date, expiry_date date, status string")
    reqs = spark.createDataFrame([(did, "t1", 1, q, at) for did, q, at in requests],
                                 "dispensing_id bigint, tenant_id string, medicine_id bigint, quantity_dispensed int, "
                                 "dispensed_at timestamp_ntz")
    out = pharmacy.fifo_allocate(stock, reqs, "2026-01-01 00:00:00", span=span).collect()
    return sorted((r.dispensing_id, r.seq, r.stock_id, r.qty, r.cost) for r in out)


def test_fifo_allocation_example(spark):
    got = _fifo_rows(spark, [(1, 10, "2.00", dt.date(2024, 1, 1)), (2, 5, "3.00", dt.date(2024, 2, 1))],
                     [(10, 8, T(2025, 1, 1)), (11, 6, T(2025, 1, 2)), (12, 4, T(2025, 1, 3))])
    assert got == [(10, 1, 1, 8, Decimal("16.00")),
                   (11, 1, 1, 2, Decimal("4.00")), (11, 2, 2, 4, Decimal("12.00")),
                   (12, 1, 2, 1, Decimal("3.00")), (12, 2, None, 3, None)]


def test_fifo_allocation_matches_a_sequential_fill(spark):
    rnd = random.Random(11)
    batches = [(i, rnd.randint(1, 9), f"{rnd.randint(1, 500) / 100:.2f}", dt.date(2024, 1, 1 + rnd.randrange(20)))
               for i in range(1, 13)]
    requests = [(100 + i, rnd.randint(1, 12), T(2025, 1, 1) + dt.timedelta(hours=rnd.randrange(50)))
                for i in range(15)]
    left = {sid: qty for sid, qty, _, _ in batches}
    order = sorted(batches, key=lambda b: (b[3], b[0]))
    want = []
    for did, q, _ in sorted(requests, key=lambda r: (r[2], r[0])):
        seq = 0
        for sid, _, cost, _ in order:
            take = min(q, left[sid])
            if take:
                seq += 1
                left[sid] -= take
                q -= take
                want.append((did, seq, sid, take, Decimal(cost) * take))
        if q:
            want.append((did, seq + 1, None, q, None))
    assert _fifo_rows(spark, batches, requests) == sorted(want)
    # Short ranges of the quantity axis: draws and shortfalls cross range boundaries.
    assert _fifo_rows(spark, batches, requests, span=4) == sorted(want)
    assert _fifo_rows(spark, batches, requests, span=1) == sorted(want)


def test_roll_stock_statuses(spark):
    stock = spark.createDataFrame(
        [(1, "t1", 1, 5, "ACTIVE", dt.date(2030, 1, 1)), (2, "t1", 1, 5, "ACTIVE", dt.date(2025, 1, 1)),
         (3, "t1", 1, 5, "QUARANTINE", dt.date(2030, 1, 1)), (4, "t1", 1, 5, "ACTIVE", dt.date(2030, 1, 1))],
        "stock_id bigint, tenant_id string, medicine_id bigint, quantity_in_stock int, status string, expiry_date date")
    drawn = spark.createDataFrame([(1, 5), (4, 2)], "stock_id bigint, qty int")
    got = {r.stock_id: (r.new_quantity, r.new_status) for r in
           pharmacy.roll_stock(stock, drawn, "2026-01-01 00:00:00").collect()}
    assert got == {1: (0, "DEPLETED"), 2: (5, "EXPIRED"), 3: (5, "QUARANTINE"), 4: (3, "ACTIVE")}


def test_apply_returns_caps_and_sets_status(spark):
    disp = spark.createDataFrame(
        [(1, "t1", 10, 0, "NOT_RETURNED", None), (2, "t1", 10, 4, "PARTIALLY_RETURNED", dt.date(2025, 1, 1)),
         (3, "t1", 10, None, "NOT_RETURNED", None)],
        "dispensing_id bigint, tenant_id string, quantity_dispensed int, return_quantity int, return_status string, "
        "return_date date")
    returns = spark.createDataFrame([(1, "t1", 3, dt.date(2025, 2, 1)), (2, "t1", 9, dt.date(2025, 3, 1))],
                                    "dispensing_id bigint, tenant_id string, quantity int, return_date date")
    got = {r.dispensing_id: (r.return_quantity, r.return_status, r.return_date)
           for r in pharmacy.apply_returns(disp, returns).collect()}
    assert got == {1: (3, "PARTIALLY_RETURNED", dt.date(2025, 2, 1)), 2: (10, "FULLY_RETURNED", dt.date(2025, 3, 1)),
                   3: (None, "NOT_RETURNED", None)}


def test_connected_components_follow_long_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101), (102, 101)], "src bigint, dst bigint")
    got = {r.node: r.label for r in connected_components(edges).collect()}
    assert all(got[i] == 1 for i in range(1, 41))
    assert got[100] == got[101] == got[102] == 100


def test_medicine_names_clash_across_case_accents_and_spaces(spark):
    med = spark.createDataFrame(
        [(1, "t1", "Paracétamol"), (2, "t1", "paracetamol "), (3, "t1", " PARACETAMOL\t"), (4, "t2", "paracetamol"),
         (5, "t1", "Ibuprofen"), (5, "t1", "Ibuprofen")],
        "medicine_id bigint, tenant_id string, medicine_name string")
    got = [(r.tenant_id, r.name_key, r.medicine_ids, r.n) for r in pharmacy.medicine_name_duplicates(med).collect()]
    assert got == [("t1", "paracetamol", [1, 2, 3], 3)]


def test_upsert_overwrites_only_listed_columns(spark):
    target = spark.createDataFrame([("A", "Basic", 10, T(2024, 1, 1)), ("B", "Pro", 20, T(2024, 1, 1))],
                                   "plan_id string, plan_name string, max_users int, updated_at timestamp_ntz")
    source = spark.createDataFrame([("A", "Basic", 99, 1), ("B", "Pro+", 1, 1), ("B", "Pro 2", 1, 2), ("C", "New", 5, 1)],
                                   "plan_id string, plan_name string, max_users int, seq int")
    as_of = "2026-01-01 00:00:00"
    once = maintenance.upsert(target, source, ["plan_id"], ["plan_name"], as_of, order_col="seq")
    got = {r.plan_id: (r.plan_name, r.max_users, r.updated_at) for r in once.collect()}
    assert got == {"A": ("Basic", 10, T(2024, 1, 1)), "B": ("Pro 2", 20, T(2026, 1, 1)),
                   "C": ("New", 5, T(2026, 1, 1))}
    twice = maintenance.upsert(once, source, ["plan_id"], ["plan_name"], "2027-01-01 00:00:00", order_col="seq")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_cascade_delete_follows_rules_and_restrict_blocks(spark):
    tenant = spark.createDataFrame([("t1",), ("t2",)], "tenant_id string")
    slip = spark.createDataFrame([(1, "t1", "u1"), (2, "t2", "u2")], "slip_id bigint, tenant_id string, slip_uuid string")
    bill = spark.createDataFrame([(10, "t2", "u1"), (11, "t2", "u2")], "bill_id bigint, tenant_id string, slip_uuid string")
    db = {"tenant": tenant, "slip": slip, "bill": bill}
    after, blocked = maintenance.cascade_delete(db, "tenant", spark.createDataFrame([("t1",)], "tenant_id string"))
    assert blocked.count() == 0
    assert [r.tenant_id for r in after["tenant"].collect()] == ["t2"]
    assert [r.slip_id for r in after["slip"].collect()] == [2]
    assert sorted((r.bill_id, r.slip_uuid) for r in after["bill"].collect()) == [(10, None), (11, "u2")]
    medicine = spark.createDataFrame([(1, "t2", 5)], "medicine_id bigint, tenant_id string, x int")
    disp = spark.createDataFrame([(9, "t2", 1)], "dispensing_id bigint, tenant_id string, medicine_id bigint")
    db2 = {"medicine": medicine, "pharmacy_dispensing": disp}
    same, blocked2 = maintenance.cascade_delete(db2, "medicine", medicine)
    assert blocked2.count() == 1 and same["medicine"].count() == 1


def test_evolve_table_is_idempotent(spark):
    tenant = spark.createDataFrame([("t1", None), ("t2", "PL-X")], "tenant_id string, current_plan_id string")
    once = maintenance.evolve_table(tenant, maintenance.TENANT_ADDED_COLUMNS)
    twice = maintenance.evolve_table(once, maintenance.TENANT_ADDED_COLUMNS)
    assert once.columns == ["tenant_id", "current_plan_id", "license_key", "subscription_auto_renew"]
    assert sorted(map(tuple, once.collect())) == [("t1", None, None, 1), ("t2", "PL-X", None, 1)]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_tax_lines_skip_bad_json(spark):
    slip = spark.createDataFrame(
        [(1, "t1", '[{"tax_code": "GST", "tax_percentage": 16, "tax_amount": "12.5"}, {"tax_code": "X"}]'),
         (2, "t1", '{"tax_code": "GST"}'), (3, "t1", '[{"tax_code": '), (4, "t1", None), (5, "t1", "[]")],
        "slip_id bigint, tenant_id string, slip_tax_details string")
    from wardline.operators import billing
    got = sorted(tuple(r) for r in billing.slip_tax_lines(slip).collect())
    assert got == [(1, "t1", 0, "GST", Decimal("16.00"), Decimal("12.50")), (1, "t1", 1, "X", None, None)]


def test_queue_latency_percentiles_are_nearest_rank(spark):
    base = T(2024, 5, 1)
    rows = [(i, "SMS ", base, base + dt.timedelta(seconds=s), "sent") for i, s in enumerate([5, 1, 3, 2, 4, 10, 7, 6, 9, 8])]
    q = spark.createDataFrame(rows, "queue_id bigint, channel_type string, scheduled_at timestamp_ntz, "
                                    "processed_at timestamp_ntz, status string")
    r = campaigns.campaign_queue_latency(q).collect()[0]
    assert (r.channel, r.month, r.messages, r.p50, r.p95) == ("sms", dt.date(2024, 5, 1), 10, 5, 10)
    a = campaigns.campaign_queue_latency_approx(q).collect()[0]
    assert (a.messages, a.p50, a.p95) == (10, 5, 10)


def test_prescription_suggestions_match_a_full_ranking(spark):
    rnd = random.Random(5)
    rows = []
    for rx in range(1, 40):
        tenant = "t1" if rx % 3 else "t2"
        for med in rnd.sample(range(1, 12), rnd.randint(1, 5)):
            rows.append((rx * 100 + med, tenant, rx, med, "dr"))
    rows.append((9999, "t1", None, 3, "dr"))  # dispensed without a prescription
    disp = spark.createDataFrame(rows, "dispensing_id bigint, tenant_id string, prescription_id bigint, "
                                       "medicine_id bigint, dispensed_by string")
    ratings = [("t1", 2, 5), ("t1", 2, 4), ("t1", 5, 1), ("t2", 7, 2), ("t1", 9, 9)]
    feedback = spark.createDataFrame(ratings, "tenant_id string, medicine_id bigint, rating int")
    got = sorted((r.tenant_id, r.prescription_id, r.rank, r.medicine_id)
                 for r in pharmacy.prescription_suggestions(disp, feedback, k=3).collect())
    uses, on_rx = {}, {}
    for _, t, rx, med, _ in rows:
        if rx is not None:
            uses.setdefault((t, med), set()).add(rx)
            on_rx.setdefault((t, rx), set()).add(med)
    mean = {}
    for t, m, r in ratings:
        if 1 <= r <= 5:
            mean.setdefault((t, m), []).append(r)
    score = {key: len(v) * (1 + ((sum(mean[key]) / len(mean[key]) - 3) / 2 if key in mean else 0))
             for key, v in uses.items()}
    want = []
    for (t, rx), meds in on_rx.items():
        ranked = sorted((m for (tt, m) in score if tt == t and m not in meds), key=lambda m: (-score[(t, m)], m))
        want += [(t, rx, i + 1, m) for i, m in enumerate(ranked[:3])]
    assert got == sorted(want)


def _edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        prev, row[0] = row[0], i
        for j, cb in enumerate(b, 1):
            prev, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, prev + (ca != cb))
    return row[len(b)]


def _match_keys(name, mobile, cnic, gcnic):
    def digits(s):
        return None if s is None else "".join(ch for ch in s if ch.isdigit())

    def c13(s):
        d = digits(s)
        return d if d is not None and len(d) == 13 else None

    m = digits(mobile)
    return (None if name is None else " ".join(name.split()).lower(), m[-10:] if m else None, c13(cnic), c13(gcnic))


def _best_match_brute_force(incoming, existing):
    """Score every incoming row against every existing record of its tenant, as the rules state."""
    out = []
    for iid, tenant, name, mobile, cnic, gcnic in incoming:
        n, m, c, g = _match_keys(name, mobile, cnic, gcnic)
        scored = []
        for pid, (etenant, ename, emobile, ecnic, egcnic) in existing.items():
            en, em, ec, eg = _match_keys(ename, emobile, ecnic, egcnic)
            if tenant is None or etenant != tenant:
                continue
            if c is not None and c == ec:
                scored.append((3, pid, 0))
            elif m is not None and m == em and n is not None and en is not None and _edit_distance(n, en) <= 2:
                scored.append((2, pid, 0))
            elif (m is not None and m == em) or (g is not None and g == ec) or (c is not None and c == eg):
                scored.append((1, pid, 0 if m is not None and m == em else 1))
        if not scored:
            out.append((iid, None, Decimal("0.00"), "new_patient", None, None))
            continue
        top = max(s[0] for s in scored)
        at_top = sorted((pid, r) for lvl, pid, r in scored if lvl == top)
        conf = {3: "1.00", 2: "0.90", 1: "0.60"}[top]
        if top >= 2:
            decision = "ambiguous" if len(at_top) > 1 else "exact_match"
            reason = "same_cnic" if top == 3 else "same_mobile_similar_name"
            out.append((iid, at_top[0][0], Decimal(conf), decision, reason, len(at_top)))
        else:
            reason = ("shared_mobile", "guardian_cnic")[at_top[0][1]]
            out.append((iid, at_top[0][0], Decimal(conf), "family_member", reason, None))
    return sorted(out, key=lambda r: r[0])


def _timeline(spark, seed: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(200):
        at = None if rnd.random() < 0.05 else T(2025, 1, 1) + dt.timedelta(hours=rnd.randrange(24 * 6))
        value = rnd.randrange(100) if rnd.random() < 0.3 else None
        rows.append((i, rnd.choice(["a", "b", None]), at, value))
    return spark.createDataFrame(rows, "id int, g string, at timestamp_ntz, v int")


def test_carry_forward_matches_a_whole_group_window(spark):
    df = _timeline(spark, 3)
    whole = Window.partitionBy("g").orderBy("at", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select("id", F.last("v", ignorenulls=True).over(whole).alias("c")).collect()
    for bucket in (F.to_date("at"), None):
        got = carry_forward(df, ["g"], ["at", "id"], F.col("v"), bucket, "c").select("id", "c").collect()
        assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_next_in_order_matches_a_whole_group_lead(spark):
    df = _timeline(spark, 4)
    whole = Window.partitionBy("g").orderBy("at", "id")
    want = df.select("id", F.lead("at").over(whole).alias("n_at"), F.lead("v").over(whole).alias("n_v")).collect()
    for bucket in (F.to_date("at"), None):
        got = next_in_order(df, ["g"], ["at", "id"], {"n_at": F.col("at"), "n_v": F.col("v")}, bucket) \
            .select("id", "n_at", "n_v").collect()
        assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_cascade_delete_follows_rows_reached_by_a_later_path(spark):
    from wardline.sources.catalog import ForeignKey, TableSpec

    def spec(name, ddl, pk, *fks):
        return TableSpec(name=name, ddl=ddl, primary_key=pk, foreign_keys=fks)

    # top -> a -> b and top -> c -> a: rows of a reached only through c must still take their b rows.
    specs = {
        "top": spec("top", "top_id string", ("top_id",)),
        "c": spec("c", "c_id int, top_id string", ("c_id",), ForeignKey("c_top", ("top_id",), "top", ("top_id",), "CASCADE")),
        "a": spec("a", "a_id int, top_id string, c_id int", ("a_id",),
                  ForeignKey("a_top", ("top_id",), "top", ("top_id",), "CASCADE"),
                  ForeignKey("a_c", ("c_id",), "c", ("c_id",), "CASCADE")),
        "b": spec("b", "b_id int, a_id int", ("b_id",), ForeignKey("b_a", ("a_id",), "a", ("a_id",), "CASCADE")),
    }
    db = {
        "top": spark.createDataFrame([("t1",), ("t2",)], specs["top"].ddl),
        "c": spark.createDataFrame([(1, "t1"), (2, "t2")], specs["c"].ddl),
        "a": spark.createDataFrame([(10, "t1", None), (11, "t2", 1), (12, "t2", 2), (None, "t2", 1)], specs["a"].ddl),
        "b": spark.createDataFrame([(100, 10), (101, 11), (102, 12), (103, None)], specs["b"].ddl),
    }
    after, blocked = maintenance.cascade_delete(db, "top", db["top"].filter(F.col("top_id") == "t1"), specs)
    assert blocked.count() == 0
    assert sorted(r.a_id for r in after["a"].collect()) == [12]
    assert sorted(r.b_id for r in after["b"].collect()) == [102, 103]
    # A table referring to itself forms a cycle: the chain 1 <- 2 <- 3 <- (no id) goes with tenant t1.
    specs["n"] = spec("n", "n_id int, top_id string, up_id int", ("n_id",),
                      ForeignKey("n_top", ("top_id",), "top", ("top_id",), "CASCADE"),
                      ForeignKey("n_up", ("up_id",), "n", ("n_id",), "CASCADE"))
    db["n"] = spark.createDataFrame([(1, "t1", None), (2, "t2", 1), (3, "t2", 2), (4, "t2", None), (None, "t2", 3)],
                                    specs["n"].ddl)
    after, blocked = maintenance.cascade_delete(db, "top", db["top"].filter(F.col("top_id") == "t1"), specs)
    assert blocked.count() == 0
    assert [r.n_id for r in after["n"].collect()] == [4]
    assert sorted(r.b_id for r in after["b"].collect()) == [102, 103]


def test_taxes_match_a_sequential_calculation(spark):
    from decimal import ROUND_HALF_UP

    rnd = random.Random(8)
    depts = ["OPD", "LAB", None]
    invoices = [(i, rnd.choice(["t1", "t2"]), rnd.choice(["OPD", "INDOOR", "LAB"]),
                 Decimal(rnd.randrange(0, 500000)) / 100, rnd.choice(depts), rnd.choice(["consultant", "resident"]),
                 dt.date(2025, rnd.randint(1, 12), rnd.randint(1, 28))) for i in range(60)]
    slip_types = [("t1", "OPD", 1), ("t1", "INDOOR", 1), ("t1", "LAB", 0), ("t2", "OPD", 1), ("t2", "LAB", 1)]
    rules = []
    for k in range(24):
        above = None if rnd.random() < 0.7 else Decimal(rnd.randrange(0, 2000))
        below = None if rnd.random() < 0.7 else Decimal(rnd.randrange(1000, 5000))
        start = None if rnd.random() < 0.7 else dt.date(2025, rnd.randint(1, 6), 1)
        end = None if rnd.random() < 0.7 else dt.date(2025, rnd.randint(6, 12), 1)
        rules.append((rnd.choice(["t1", "t2"]), 100 + k, f"TX{k}", Decimal(rnd.randrange(1, 2000)) / 100,
                      rnd.randint(0, 1), rnd.randint(1, 4), rnd.choice(["*", "*", "OPD", "INDOOR", "LAB"]), above,
                      below, rnd.choice([None, None, "OPD", "LAB"]), rnd.choice([None, None, "consultant"]), start,
                      end, 0 if rnd.random() < 0.15 else 1))
    inv = spark.createDataFrame(invoices, "invoice_id int, tenant_id string, slip_type string, subtotal decimal(12,2), "
                                          "department string, doctor_type string, invoice_date date")
    st = spark.createDataFrame(slip_types, "tenant_id string, slip_type_name string, enable_tax int")
    ts = spark.createDataFrame(rules, "tenant_id string, tax_id bigint, tax_code string, tax_percentage decimal(5,2), "
                                      "is_compound int, calculation_order int, apply_to_slip_type string, "
                                      "applies_above_amount decimal(12,2), applies_below_amount decimal(12,2), "
                                      "department_specific string, doctor_type_specific string, effective_from date, "
                                      "effective_to date, tax_status int")
    matched = billing.match_tax_rules(inv, st, ts)
    got = {r.invoice_id: (r.net, r.tax, r.gross, [(x.tax_code, x.tax_amount) for x in r.tax_details])
           for r in billing.compute_taxes(inv, matched).collect()}

    enabled = {(t, s) for t, s, e in slip_types if e == 1}
    cent = Decimal("0.01")
    for iid, tenant, stype, sub, dept, doc, day in invoices:
        mine = sorted(
            (r for r in rules
             if r[0] == tenant and r[13] == 1 and (tenant, stype) in enabled and r[6] in ("*", stype)
             and (r[7] is None or sub > r[7]) and (r[8] is None or sub <= r[8])
             and (r[9] is None or r[9] == dept) and (r[10] is None or r[10] == doc)
             and (r[11] is None or day >= r[11]) and (r[12] is None or day <= r[12])),
            key=lambda r: (r[5], r[1]))
        tax, lines = Decimal("0.00"), []
        for r in mine:
            amount = ((sub + tax if r[4] == 1 else sub) * r[3] / 100).quantize(cent, ROUND_HALF_UP)
            tax += amount
            lines.append((r[2], amount))
        assert got[iid] == (sub, tax, sub + tax, lines)
    assert sum(len(v[3]) >= 2 for v in got.values()) >= 3


def test_json_snapshot_restores_exact_types_and_rows(spark, tmp_path):
    rows = [(1, Decimal("12.30"), T(2025, 3, 1, 8, 30, 15, 123456), dt.date(2025, 2, 28), "naïve ✓", 0.1, None),
            (2, None, None, None, None, None, [1, 2]), (2, None, None, None, None, None, [1, 2])]
    odd = spark.createDataFrame(rows, "id bigint, amount decimal(10,2), at timestamp_ntz, day date, note string, "
                                      "ratio double, tags array<int>")
    db = {"odd": odd, "empty": odd.limit(0)}
    manifest = maintenance.export_snapshot(spark, db, str(tmp_path), "2026-01-01 00:00:00", fmt="json")
    assert manifest.columns == ["table_name", "snapshot", "rows", "checksum"]
    assert sorted((r.table_name, r.rows) for r in manifest.collect()) == [("empty", 0), ("odd", 3)]
    assert list((tmp_path / "20260101_000000" / "odd").glob("*.json.gz"))
    tables, check = maintenance.restore_snapshot(spark, str(tmp_path / "20260101_000000"), {})
    assert all(r.ok for r in check.collect())
    assert tables["odd"].schema == odd.schema
    assert sorted(map(str, tables["odd"].collect())) == sorted(map(str, odd.collect()))


def test_cascade_rekey_follows_composite_references_once(spark):
    tenant = spark.createDataFrame([("t1",), ("t2",)], "tenant_id string")
    medicine = spark.createDataFrame([("t1", 1), ("t2", 1), ("t2", 2)], "tenant_id string, medicine_id bigint")
    stock = spark.createDataFrame([(10, "t1", 1), (11, "t2", 2)], "stock_id bigint, tenant_id string, medicine_id bigint")
    disp = spark.createDataFrame([(20, "t2", 1)], "dispensing_id bigint, tenant_id string, medicine_id bigint")
    db = {"tenant": tenant, "medicine": medicine, "pharmacy_stock": stock, "pharmacy_dispensing": disp}
    # A chain of renames applies once per column, never twice along two paths.
    ids = spark.createDataFrame([("t1", "t2"), ("t2", "t3")], "old string, new string")
    after, blocked = maintenance.cascade_rekey(db, "tenant", "tenant_id", ids)
    assert blocked.count() == 0
    assert sorted(r.tenant_id for r in after["tenant"].collect()) == ["t2", "t3"]
    assert sorted(tuple(r) for r in after["medicine"].collect()) == [("t2", 1), ("t3", 1), ("t3", 2)]
    assert sorted(tuple(r) for r in after["pharmacy_stock"].collect()) == [(10, "t2", 1), (11, "t3", 2)]
    assert [tuple(r) for r in after["pharmacy_dispensing"].collect()] == [(20, "t3", 1)]
    meds = spark.createDataFrame([(1, 100)], "old bigint, new bigint")
    after, blocked = maintenance.cascade_rekey(db, "medicine", "medicine_id", meds)
    assert blocked.count() == 0
    assert sorted(tuple(r) for r in after["pharmacy_stock"].collect()) == [(10, "t1", 100), (11, "t2", 2)]
    assert [tuple(r) for r in after["pharmacy_dispensing"].collect()] == [(20, "t2", 100)]


def test_fanout_numbers_members_in_mrid_order(spark):
    # Made-up members whose MRIDs share a long prefix, plus a NULL and a short MRID.
    rnd = random.Random(2)
    members = [("t1", 7, i, None if i == 5 else ("MR-7" if i == 6 else f"MR-{rnd.randrange(10 ** 6):09d}"),
                f"p{i}", "0300") for i in range(300)]
    m = spark.createDataFrame(members, "tenant_id string, segment_id bigint, patient_id bigint, patient_mrid string, "
                                       "patient_name string, patient_mobile string")
    c = spark.createDataFrame([("t1", 1, "scheduled", "sms", 7, "Hi {{name}}", T(2025, 1, 1), None, "bulk")],
                              "tenant_id string, campaign_id bigint, campaign_status string, campaign_channel string, "
                              "campaign_segment bigint, message_template string, scheduled_at timestamp_ntz, "
                              "expires_at timestamp_ntz, campaign_type string")
    got = campaigns.campaign_fanout(c, m, "2026-01-01 00:00:00").select("patient_mrid", "member_number").collect()
    want = sorted(members, key=lambda r: ("" if r[3] is None else "\x01" + r[3], r[2]))
    assert [r.patient_mrid for r in sorted(got, key=lambda r: r.member_number)] == [r[3] for r in want]
    assert sorted(r.member_number for r in got) == list(range(1, 301))


def test_a_patient_with_two_versions_is_one_segment_member(spark):
    fields = sorted({"patient_mrid", "patient_name", "patient_mobile", *campaigns.SEGMENT_FIELDS} - {"created_at", "updated_at"})
    rows = [("t", 1, dt.datetime(2025, 1, day), dt.datetime(2025, 1, 1), *[f"{f}-{day}" for f in fields]) for day in (1, 2)]
    patient = spark.createDataFrame(rows, "tenant_id string, patient_id long, updated_at timestamp, created_at timestamp, "
                                    + ", ".join(f"{f} string" for f in fields))
    segment = spark.createDataFrame([(7, "t", 1, None)], "segment_id long, tenant_id string, is_active int, segment_filter string")
    got = campaigns.segment_members(patient, segment).collect()
    assert [(r.patient_mrid, r.contacts) for r in got] == [("patient_mrid-2", 1)]
