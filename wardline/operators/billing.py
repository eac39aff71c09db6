"""Billing and tax: invoice ledger, tax lines, tax rule matching and application, fiscal backlog, shares."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import canon_lower, null_as_zero
from wardline.operators.common import latest_per_key, ordered_number

TAX_LINE_TYPE = "array<string>"


def slip_tax_lines(slip: DataFrame) -> DataFrame:
    """One row per element of each distinct slip's stored tax details (a JSON array of objects)."""
    text = F.col("slip_tax_details")
    is_array = F.try_parse_json(text).isNotNull() & F.json_array_length(text).isNotNull()
    rows = slip.select("slip_id", "tenant_id", "slip_tax_details").distinct().filter(is_array)
    lines = rows.select("slip_id", "tenant_id",
                        F.posexplode(F.from_json(text, TAX_LINE_TYPE)).alias("position", "e"))
    return lines.select(
        "slip_id", "tenant_id", F.col("position").cast("int").alias("position"),
        F.get_json_object("e", "$.tax_code").alias("tax_code"),
        F.get_json_object("e", "$.tax_percentage").try_cast("decimal(5,2)").alias("tax_percentage"),
        F.get_json_object("e", "$.tax_amount").try_cast("decimal(18,2)").alias("tax_amount"),
    )


SLIP_TAX_LINES_SQL = """
WITH s AS (SELECT DISTINCT slip_id, tenant_id, slip_tax_details FROM slip
           WHERE try(json(slip_tax_details)) IS NOT NULL AND json_type(slip_tax_details) = 'ARRAY'),
e AS (SELECT slip_id, tenant_id, slip_tax_details AS j,
             unnest(range(0, CAST(json_array_length(slip_tax_details) AS BIGINT))) AS i FROM s)
SELECT slip_id, tenant_id, CAST(i AS INTEGER) AS position,
       json_extract_string(j, '$[' || i || '].tax_code') AS tax_code,
       TRY_CAST(json_extract_string(j, '$[' || i || '].tax_percentage') AS DECIMAL(5,2)) AS tax_percentage,
       TRY_CAST(json_extract_string(j, '$[' || i || '].tax_amount') AS DECIMAL(18,2)) AS tax_amount
FROM e
"""


def invoice_balances(slip: DataFrame, bill: DataFrame) -> DataFrame:
    """One ledger of slip and bill invoices with payable and balance recomputed and disagreements flagged."""

    def ledger(df, kind, id_col, gross, discount, paid, payable, balance):
        rows = df.select(id_col, "tenant_id", gross, discount, paid, payable, balance).distinct()
        g, d, p = (null_as_zero(F.col(c)).cast("bigint") for c in (gross, discount, paid))
        pay = g - d
        bal = pay - p
        mismatch = (null_as_zero(F.col(payable)) != pay) | (null_as_zero(F.col(balance)) != bal)
        return rows.select(F.lit(kind).alias("kind"), F.col(id_col).alias("invoice_id"), "tenant_id",
                           g.alias("gross"), d.alias("discount"), p.alias("paid"), pay.alias("payable"),
                           bal.alias("balance"), F.when(mismatch, 1).otherwise(0).alias("mismatch"))

    return ledger(slip, "slip", "slip_id", "slip_fee", "slip_discount", "slip_paid", "slip_payable",
                  "slip_balance").unionByName(
        ledger(bill, "bill", "bill_id", "bill_total", "bill_discount", "bill_paid", "bill_payable", "bill_balance"))


INVOICE_BALANCES_SQL = """
WITH s AS (SELECT DISTINCT slip_id AS id, tenant_id, slip_fee AS g, slip_discount AS d, slip_paid AS p,
                           slip_payable AS sp, slip_balance AS sb FROM slip),
b AS (SELECT DISTINCT bill_id AS id, tenant_id, bill_total AS g, bill_discount AS d, bill_paid AS p,
                      bill_payable AS sp, bill_balance AS sb FROM bill),
u AS (SELECT 'slip' AS kind, * FROM s UNION ALL SELECT 'bill' AS kind, * FROM b)
SELECT kind, id AS invoice_id, tenant_id, CAST(coalesce(g, 0) AS BIGINT) AS gross,
       CAST(coalesce(d, 0) AS BIGINT) AS discount, CAST(coalesce(p, 0) AS BIGINT) AS paid,
       CAST(coalesce(g, 0) - coalesce(d, 0) AS BIGINT) AS payable,
       CAST(coalesce(g, 0) - coalesce(d, 0) - coalesce(p, 0) AS BIGINT) AS balance,
       CASE WHEN coalesce(sp, 0) <> coalesce(g, 0) - coalesce(d, 0)
              OR coalesce(sb, 0) <> coalesce(g, 0) - coalesce(d, 0) - coalesce(p, 0) THEN 1 ELSE 0 END AS mismatch
FROM u
"""


def _due_invoices(df: DataFrame, kind: str, id_col: str, max_retries: int, **more: F.Column) -> DataFrame:
    """The deciding version of each invoice still due, with the reason and the columns ``more`` of that same version."""
    rows = df.select(F.col(id_col).alias("invoice_id"), "tenant_id", "fbr_sync_status", "fbr_retry_count",
                     "created_at", "updated_at", *[column.alias(name) for name, column in more.items()])
    latest = latest_per_key(rows, ["invoice_id"], ["updated_at", "created_at"])
    st = canon_lower(F.col("fbr_sync_status"))
    tries = null_as_zero(F.col("fbr_retry_count"))
    reason = F.when(st == "pending", "pending").when((st == "failed") & (tries < max_retries), "retry")
    return latest.select(F.lit(kind).alias("kind"), "invoice_id", "tenant_id", reason.alias("reason"),
                         tries.cast("int").alias("attempts"), "created_at", *more).filter(F.col("reason").isNotNull())


def fiscal_sync_backlog(slip: DataFrame, bill: DataFrame, max_retries: int = 3) -> DataFrame:
    """Invoices still due for tax reporting: ``pending`` ones and ``failed`` ones with retries left.

    When an invoice id has several versions, the one with the latest ``updated_at`` decides (NULL
    lowest), then the latest ``created_at``.
    """
    return _due_invoices(slip, "slip", "slip_id", max_retries).unionByName(
        _due_invoices(bill, "bill", "bill_id", max_retries))


def fiscal_submission(slip: DataFrame, bill: DataFrame, entitlements: DataFrame, max_retries: int = 3) -> DataFrame:
    """The invoices due for reporting, of tenants whose ``modules`` include 'fiscal', numbered and with amount and tax.

    ``seq`` numbers each tenant's invoices by creation time, bills before slips. An invoice whose number a lower one of the tenant has
    already is ``held``: the authority takes each number once. Amounts are whole currency units after discount; tax is
    the sum of the slip's stored tax lines.
    """
    lines = F.when(F.try_parse_json("tax_details").isNotNull() & F.json_array_length("tax_details").isNotNull(),
                   F.from_json("tax_details", TAX_LINE_TYPE))
    amounts = F.transform(lines, lambda line: F.get_json_object(line, "$.tax_amount").try_cast("decimal(18,2)"))
    tax = F.aggregate(amounts, F.lit(0).cast("decimal(38,2)"), lambda total, x: (
        total + F.coalesce(x, F.lit(0).cast("decimal(18,2)"))).cast("decimal(38,2)"))

    def due(df: DataFrame, kind: str, gross: str, discount: str, details: F.Column) -> DataFrame:
        return _due_invoices(df, kind, f"{kind}_id", max_retries, invoice_number=F.col(f"{kind}_uuid"),
                             amount=(null_as_zero(F.col(gross)) - null_as_zero(F.col(discount))).cast("bigint"), tax_details=details)

    taxed = entitlements.filter(F.array_contains("modules", "fiscal")).select("tenant_id").distinct()
    rows = due(slip, "slip", "slip_fee", "slip_discount", F.col("slip_tax_details")).unionByName(
        due(bill, "bill", "bill_total", "bill_discount", F.lit(None).cast("string"))).join(taxed, "tenant_id", "left_semi").select(
        "kind", "invoice_id", "tenant_id", "created_at", "invoice_number", "amount",
        F.coalesce(tax, F.lit(0)).cast("decimal(38,2)").alias("tax"))
    numbered = ordered_number(rows, ["tenant_id"], ["created_at", "kind", "invoice_id"], out="seq")
    first = F.min("seq").over(Window.partitionBy("tenant_id", "invoice_number"))
    return numbered.select("kind", "invoice_id", "tenant_id", F.col("seq").cast("bigint").alias("seq"), "invoice_number", "amount", "tax",
                           (F.col("invoice_number").isNotNull() & (F.col("seq") > first)).alias("held"))


# {backlog} and {modules} stand for the SQL of the backlog and of the tenants' modules.
FISCAL_SUBMISSION_SQL = """
WITH due AS ({backlog}), allowed AS (SELECT tenant_id FROM ({modules}) WHERE list_contains(modules, 'fiscal')),
v AS (SELECT 'slip' AS kind, slip_id AS invoice_id, slip_uuid AS number, coalesce(slip_fee, 0) - coalesce(slip_discount, 0) AS amount,
             slip_tax_details AS j, row_number() OVER (PARTITION BY slip_id ORDER BY updated_at DESC NULLS LAST,
                                                       created_at DESC NULLS LAST) AS rn FROM slip
      UNION ALL SELECT 'bill', bill_id, bill_uuid, coalesce(bill_total, 0) - coalesce(bill_discount, 0), NULL,
             row_number() OVER (PARTITION BY bill_id ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST) FROM bill),
n AS (SELECT kind, invoice_id, tenant_id, number, amount, j,
             row_number() OVER (PARTITION BY tenant_id ORDER BY created_at, kind, invoice_id) AS seq
      FROM due JOIN v USING (kind, invoice_id) JOIN allowed USING (tenant_id) WHERE rn = 1),
l AS (SELECT kind, invoice_id, sum(TRY_CAST(json_extract_string(j, '$[' || i || '].tax_amount') AS DECIMAL(18,2))) AS tax
      FROM (SELECT kind, invoice_id, j, unnest(range(0, CAST(json_array_length(j) AS BIGINT))) AS i FROM n
            WHERE try(json(j)) IS NOT NULL AND json_type(j) = 'ARRAY') GROUP BY ALL)
SELECT kind, invoice_id, tenant_id, seq, number AS invoice_number, CAST(amount AS BIGINT) AS amount, coalesce(tax, 0) AS tax,
       seq > min(seq) OVER (PARTITION BY tenant_id, number) AS held
FROM n LEFT JOIN l USING (kind, invoice_id)
"""


def month_end_close(slip: DataFrame, bill: DataFrame, dispensing: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Income, open balances, medicine cost, goods bought and margin per tenant and month.

    Live slips and bills count in the month of their creation, dispensings and received orders in that of their date. Rows
    repeated whole count once: they meet by a hash of all their columns, so only the columns summed here are shuffled.
    """
    figures = ("slip_income", "bill_income", "receivable", "medicine_cost", "purchases")

    def booked(df: DataFrame, id_col: str, date: str, **sums: F.Column) -> DataFrame:
        money = [null_as_zero(sums[f]).cast("decimal(38,2)").alias(f) if f in sums else F.lit(0).cast("decimal(38,2)").alias(f)
                 for f in figures]
        return df.select("tenant_id", F.trunc(date, "month").alias("month"), id_col, F.xxhash64(*df.columns).alias("row"), *money).filter(
            "month is not null").distinct().select("tenant_id", "month", *figures)

    def value(c: str) -> F.Column:
        return null_as_zero(F.col(c)).cast("bigint")

    received = F.upper(F.trim("po_status")) == "RECEIVED"
    parts = [
        booked(slip.filter("slip_delete = 1"), "slip_id", "created_at", slip_income=F.col("slip_paid"),
               receivable=value("slip_fee") - value("slip_discount") - value("slip_paid")),
        booked(bill.filter("bill_delete = 1"), "bill_id", "created_at", bill_income=F.col("bill_paid"),
               receivable=value("bill_total") - value("bill_discount") - value("bill_paid")),
        booked(dispensing, "dispensing_id", "dispensed_at", medicine_cost=F.col("total_cost")),
        booked(purchase_orders.filter(received), "po_id", "po_date", purchases=F.col("grand_total")),
    ]
    totals = reduce(DataFrame.unionByName, parts).groupBy("tenant_id", "month").agg(*[
        F.sum(f).cast("bigint" if f in figures[:3] else "decimal(38,2)").alias(f) for f in figures])
    return totals.withColumn("margin", (F.col("slip_income") + F.col("bill_income") - F.col("medicine_cost")).cast("decimal(38,2)"))


MONTH_END_CLOSE_SQL = """
WITH r AS (
  SELECT tenant_id, date_trunc('month', created_at) AS m, coalesce(slip_paid, 0) AS s, 0 AS b,
         coalesce(slip_fee, 0) - coalesce(slip_discount, 0) - coalesce(slip_paid, 0) AS o, 0 AS c, 0 AS p
  FROM (SELECT DISTINCT * FROM slip) WHERE slip_delete = 1
  UNION ALL SELECT tenant_id, date_trunc('month', created_at), 0, coalesce(bill_paid, 0),
         coalesce(bill_total, 0) - coalesce(bill_discount, 0) - coalesce(bill_paid, 0), 0, 0
  FROM (SELECT DISTINCT * FROM bill) WHERE bill_delete = 1
  UNION ALL SELECT tenant_id, date_trunc('month', dispensed_at), 0, 0, 0, coalesce(total_cost, 0), 0
  FROM (SELECT DISTINCT * FROM pharmacy_dispensing)
  UNION ALL SELECT tenant_id, date_trunc('month', po_date), 0, 0, 0, 0, coalesce(grand_total, 0)
  FROM (SELECT DISTINCT * FROM purchase_orders) WHERE upper(trim(po_status)) = 'RECEIVED')
SELECT tenant_id, CAST(m AS DATE) AS month, CAST(sum(s) AS BIGINT) AS slip_income, CAST(sum(b) AS BIGINT) AS bill_income,
       CAST(sum(o) AS BIGINT) AS receivable, sum(c) AS medicine_cost, sum(p) AS purchases, sum(s) + sum(b) - sum(c) AS margin
FROM r GROUP BY ALL
"""


def match_tax_rules(invoices: DataFrame, slip_type: DataFrame, tax_settings: DataFrame) -> DataFrame:
    """Active tax rules matching each invoice whose slip type enables tax.

    A rule matches on the same tenant, slip type or ``*``, subtotal strictly above its floor and at
    most its ceiling, department and doctor type, and effective dates (inclusive); NULL limits are
    unrestricted. The join is an equality on tenant with the rest as a filter, so rules are only
    compared with invoices of their own tenant.
    """
    enabled = slip_type.filter(F.col("enable_tax") == 1).select("tenant_id", F.col("slip_type_name").alias("slip_type"))
    inv = invoices.join(enabled, ["tenant_id", "slip_type"], "left_semi")
    rules = tax_settings.filter(F.col("tax_status") == 1).select(
        "tenant_id", "tax_id", "tax_code", "tax_percentage", "is_compound", "calculation_order",
        "apply_to_slip_type", "applies_above_amount", "applies_below_amount", "department_specific",
        "doctor_type_specific", "effective_from", "effective_to")
    cond = (
        (F.col("apply_to_slip_type").isin("*") | (F.col("apply_to_slip_type") == F.col("slip_type")))
        & (F.col("applies_above_amount").isNull() | (F.col("subtotal") > F.col("applies_above_amount")))
        & (F.col("applies_below_amount").isNull() | (F.col("subtotal") <= F.col("applies_below_amount")))
        & (F.col("department_specific").isNull() | (F.col("department_specific") == F.col("department")))
        & (F.col("doctor_type_specific").isNull() | (F.col("doctor_type_specific") == F.col("doctor_type")))
        & (F.col("effective_from").isNull() | (F.col("invoice_date") >= F.col("effective_from")))
        & (F.col("effective_to").isNull() | (F.col("invoice_date") <= F.col("effective_to")))
    )
    return inv.join(rules, "tenant_id", "inner").filter(cond)


RULE = "struct<order:int,tax_id:bigint,code:string,pct:decimal(5,2),compound:int>"
STEP = "struct<base:decimal(18,2),tax:decimal(18,2),lines:array<struct<tax_code:string," \
       "tax_percentage:decimal(5,2),tax_amount:decimal(18,2)>>>"


def compute_taxes(invoices: DataFrame, matched_rules: DataFrame, inclusive: bool = False) -> DataFrame:
    """Apply matched rules in calculation order; a compound rule taxes the subtotal plus earlier taxes.

    Each step is rounded to cents, so the total is a fold over the invoice's ordered rules (an
    ``aggregate`` over a sorted array), not a sum. For tax-inclusive prices the subtotal is the
    gross: net = gross / combined factor and the rounding remainder stays in net.
    """
    per_invoice = matched_rules.groupBy("invoice_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("calculation_order").cast("int").alias("order"), F.col("tax_id").cast("bigint").alias("tax_id"),
        F.col("tax_code").alias("code"), F.col("tax_percentage").cast("decimal(5,2)").alias("pct"),
        F.col("is_compound").cast("int").alias("compound"),
    ))).alias("rules"))
    rows = invoices.join(per_invoice, "invoice_id", "left").withColumn(
        "rules", F.coalesce("rules", F.array().cast(f"array<{RULE}>")))

    def fold(base):
        start = F.struct(base.cast("decimal(18,2)").alias("base"), F.lit(0).cast("decimal(18,2)").alias("tax"),
                         F.array().cast("array<struct<tax_code:string,tax_percentage:decimal(5,2),"
                                        "tax_amount:decimal(18,2)>>").alias("lines"))

        def step(acc, r):
            taxable = F.when(r["compound"] == 1, acc["base"] + acc["tax"]).otherwise(acc["base"])
            amount = F.round(taxable * r["pct"] / F.lit(100), 2).cast("decimal(18,2)")
            line = F.struct(r["code"].alias("tax_code"), r["pct"].alias("tax_percentage"), amount.alias("tax_amount"))
            return F.struct(acc["base"].alias("base"), (acc["tax"] + amount).cast("decimal(18,2)").alias("tax"),
                            F.concat(acc["lines"], F.array(line)).alias("lines"))

        return F.aggregate("rules", start, step)

    subtotal = F.col("subtotal").cast("decimal(18,2)")
    if not inclusive:
        done = rows.withColumn("_r", fold(subtotal))
        return done.select("invoice_id", "tenant_id", F.col("_r.base").alias("net"), F.col("_r.tax").alias("tax"),
                           (F.col("_r.base") + F.col("_r.tax")).cast("decimal(18,2)").alias("gross"),
                           F.col("_r.lines").alias("tax_details"))
    # Tax-inclusive: the factor of one unit of net is 1 + its own taxes; net is the gross over that factor.
    unit = rows.withColumn("_u", fold(F.lit(1)))
    factor = F.aggregate("rules", F.struct(F.lit(0).cast("decimal(38,18)").alias("t")), lambda acc, r: F.struct(
        (acc["t"] + F.when(r["compound"] == 1, F.lit(1) + acc["t"]).otherwise(F.lit(1)) * r["pct"] / F.lit(100))
        .cast("decimal(38,18)").alias("t")))["t"]
    net = F.round(subtotal / (F.lit(1) + factor), 2).cast("decimal(18,2)")
    taxed = unit.withColumn("_r", fold(net))
    tax = F.col("_r.tax")
    return taxed.select("invoice_id", "tenant_id", (subtotal - tax).cast("decimal(18,2)").alias("net"),
                        tax.alias("tax"), subtotal.alias("gross"), F.col("_r.lines").alias("tax_details"))


def revenue_shares(slip: DataFrame, doctor: DataFrame, reception_percent: float = 10.0) -> DataFrame:
    """Doctor and reception shares of paid slip fees, per tenant, doctor and month.

    ``doctor`` maps (tenant_id, doctor_name) to ``doctor_share``, a percentage of ``slip_paid``;
    doctors without a row take 0. The reception share is ``reception_percent`` of the same amount.
    """
    paid = slip.select("slip_id", "tenant_id", F.col("slip_doctor").alias("doctor_name"), "slip_paid",
                       "created_at").distinct()
    monthly = paid.groupBy("tenant_id", "doctor_name", F.trunc("created_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("slips"), F.sum(null_as_zero(F.col("slip_paid"))).cast("bigint").alias("paid"))
    rows = monthly.join(doctor.select("tenant_id", "doctor_name", "doctor_share"), ["tenant_id", "doctor_name"],
                        "left")
    pct = F.coalesce(F.col("doctor_share").cast("decimal(5,2)"), F.lit(0).cast("decimal(5,2)"))
    return rows.select(
        "tenant_id", "doctor_name", "month", "slips", "paid", pct.alias("doctor_share_pct"),
        F.round(F.col("paid").cast("decimal(20,0)") * pct / 100, 2).cast("decimal(20,2)").alias("doctor_share"),
        F.round(F.col("paid").cast("decimal(20,0)") * F.lit(reception_percent).cast("decimal(5,2)") / 100, 2)
        .cast("decimal(20,2)").alias("reception_share"),
    )


def reconcile_payments(payment_transaction: DataFrame) -> DataFrame:
    """Billed, claimed and verified amounts compared per payment, with reused receipt references flagged.

    ``unverified`` without a verified amount, else ``matched``, ``underpaid`` or ``overpaid`` by
    verified against billed. Reference reuse is counted with an aggregate and joined back.
    """
    reuse = payment_transaction.filter(F.col("receipt_reference").isNotNull()).groupBy("receipt_reference").agg(
        F.count_distinct("transaction_id").alias("_uses"))
    rows = payment_transaction.join(reuse, "receipt_reference", "left")
    v, a = F.col("verified_amount"), F.col("amount")
    status = (F.when(v.isNull(), "unverified").when(v == a, "matched").when(v < a, "underpaid")
              .otherwise("overpaid"))
    return rows.select(
        "transaction_id", "tenant_id", "subscription_id", "amount", "claimed_amount", "verified_amount",
        status.alias("reconciliation"),
        F.when(F.col("claimed_amount").isNotNull() & (F.col("claimed_amount") != a), 1).otherwise(0)
        .alias("claim_differs"),
        F.when(F.coalesce("_uses", F.lit(0)) > 1, 1).otherwise(0).alias("reference_reused"),
        "receipt_reference",
    )


FISCAL_SYNC_BACKLOG_SQL = """
WITH s AS (SELECT 'slip' AS kind, slip_id AS invoice_id, tenant_id, fbr_sync_status, fbr_retry_count, created_at,
                  updated_at FROM slip
           UNION ALL
           SELECT 'bill', bill_id, tenant_id, fbr_sync_status, fbr_retry_count, created_at, updated_at FROM bill),
r AS (SELECT *, row_number() OVER (PARTITION BY kind, invoice_id
                                   ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
      FROM (SELECT DISTINCT * FROM s))
SELECT kind, invoice_id, tenant_id,
       CASE WHEN lower(trim(fbr_sync_status)) = 'pending' THEN 'pending' ELSE 'retry' END AS reason,
       CAST(coalesce(fbr_retry_count, 0) AS INTEGER) AS attempts, created_at
FROM r WHERE rn = 1 AND (lower(trim(fbr_sync_status)) = 'pending'
                          OR (lower(trim(fbr_sync_status)) = 'failed' AND coalesce(fbr_retry_count, 0) < 3))
"""
