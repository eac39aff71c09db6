"""Repeated registrations of one person, merged into the first one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import cnic13
from wardline.operators.common import latest_per_key, ordered_number
from wardline.operators.patients import PATIENT_KEYS_SQL

# The patient's MRID and the row's own id in each table that follows the master.
FOLLOWING = {"slip": ("slip_mrid", "slip_id"), "bill": ("patient_mrid", "bill_id"), "pharmacy_dispensing": ("patient_mrid", "dispensing_id")}


def masters(patient: DataFrame) -> DataFrame:
    """Every registration with its person's ``master_id`` and ``master_mrid``, and ``owns_mrid``.

    Registrations of a tenant with one national id are one person, whose master is the lowest patient id; an id of one digit
    repeated is nobody's. Of several versions of a registration the latest counts. An MRID that several registrations bear is owned by the lowest.
    """
    national_id = cnic13(F.col("patient_cnic"))
    placeholder = national_id == F.repeat(F.substring(national_id, 1, 1), F.lit(13))  # one digit over and over
    rows = latest_per_key(patient.select("patient_id", "tenant_id", "patient_mrid", "patient_cnic", "updated_at", "created_at"),
                          ["patient_id"], ["updated_at", "created_at"]).select(
        "patient_id", "tenant_id", "patient_mrid", F.coalesce(F.when(~placeholder, national_id), F.concat(
            F.lit("#"), F.col("patient_id").cast("string"))).alias("person"))
    first = rows.groupBy("tenant_id", "person").agg(F.min(F.struct("patient_id", "patient_mrid")).alias("master"))
    owner = rows.groupBy("tenant_id", "patient_mrid").agg(F.min("patient_id").alias("owner"))
    return rows.join(first, ["tenant_id", "person"]).join(owner, ["tenant_id", "patient_mrid"]).select(
        "patient_id", "tenant_id", "patient_mrid", F.col("master.patient_id").alias("master_id"),
        F.col("master.patient_mrid").alias("master_mrid"), (F.col("owner") == F.col("patient_id")).alias("owns_mrid"))


def follow_masters(df: DataFrame, mrid: str, registrations: DataFrame) -> DataFrame:
    """``df`` with the master's MRID in the column ``mrid``; all else, and rows of nobody, stay as they are."""
    owners = registrations.filter("owns_mrid").select("tenant_id", F.col("patient_mrid").alias("_old"), F.col("master_mrid").alias("_new"))
    return df.join(owners, (df["tenant_id"] == owners["tenant_id"]) & (F.col(mrid) == F.col("_old")), "left").select(*[
        F.coalesce("_new", df[c]).alias(c) if c == mrid else df[c] for c in df.columns])


def count_followers(registrations: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Each registration with its master and how many slips, bills and dispensings bore its MRID before the merge."""
    counted = registrations
    for name, column in {"slip": "slips", "bill": "bills", "pharmacy_dispensing": "dispensings"}.items():
        mrid, key = FOLLOWING[name]
        n = tables[name].groupBy("tenant_id", F.col(mrid).alias("patient_mrid")).agg(F.count_distinct(key).alias("n"))
        counted = counted.join(n, ["tenant_id", "patient_mrid"], "left").withColumn(
            column, F.when(F.col("owns_mrid"), F.coalesce("n", F.lit(0))).otherwise(0).cast("bigint")).drop("n")
    return counted.select("patient_id", "tenant_id", "patient_mrid", "master_id", "master_mrid", "slips", "bills", "dispensings")


def patient_timeline(registrations: DataFrame, slip: DataFrame, bill: DataFrame, prescriptions: DataFrame, dispensing: DataFrame
                     ) -> tuple[DataFrame, DataFrame]:
    """Every person's visits, bills, prescriptions and dispensings in order of time, and the entries that nobody owns.

    ``registrations`` comes from :func:`masters`. An entry belongs to the person who owns its MRID. Of several versions of an entry the
    latest counts; if that one is deleted, so is the entry.
    """
    none = F.lit(None).cast("timestamp_ntz")

    def entries(df: DataFrame, kind: str, key: str, mrid: str, at: str, label: str, live: str | None = None) -> DataFrame:
        rows = df.select(
            F.col(key).alias("entry_id"), (F.col("updated_at") if "updated_at" in df.columns else none).alias("updated_at"), "created_at",
            F.col(label).alias("label"), "tenant_id", F.col(mrid).alias("patient_mrid"), F.col(at).alias("at"),
            (F.col(live) == 1 if live else F.lit(True)).alias("live"))
        return latest_per_key(rows, ["entry_id"], ["updated_at", "created_at", "label"]).filter("live").select(
            F.lit(kind).alias("kind"), "entry_id", "tenant_id", "patient_mrid", "at", "label")

    every = entries(slip, "visit", "slip_id", "slip_mrid", "created_at", "slip_type", "slip_delete").unionByName(
        entries(bill, "bill", "bill_id", "patient_mrid", "created_at", "bill_type", "bill_delete")).unionByName(
        entries(prescriptions, "prescription", "prescription_id", "patient_mrid", "created_at", "diagnosis")).unionByName(
        entries(dispensing, "dispensing", "dispensing_id", "patient_mrid", "dispensed_at", "medicine_name"))
    owners = registrations.filter("owns_mrid").select("tenant_id", "patient_mrid", "master_id")
    owned = ordered_number(every.join(owners, ["tenant_id", "patient_mrid"]), ["master_id"], ["at", "kind", "entry_id"], out="seq")
    return owned.select("kind", "entry_id", "tenant_id", "master_id", F.col("seq").cast("bigint").alias("seq"), "at", "label"), every.join(
        owners, ["tenant_id", "patient_mrid"], "left_anti")


def research_extract(registrations: DataFrame, patient: DataFrame, prescriptions: DataFrame, secret: str, k: int = 10) -> DataFrame:
    """Prescriptions without identities, for research.

    A person is a code made from their master id and ``secret``, of which the extract holds neither. Birth dates become decades and
    dates months. A diagnosis or department that fewer than ``k`` persons have is hidden, and groups of fewer than ``k`` persons with one
    birth decade and gender are left out whole.
    """
    sex = F.upper(F.substring(F.ltrim("patient_gender"), 1, 1))
    born = patient.join(registrations.select("patient_id", "master_id"), "patient_id").groupBy("master_id").agg(
        (F.floor(F.year(F.min("patient_dob")) / 10) * 10).cast("int").alias("birth_decade"),
        F.min(F.when(sex.isin("F", "M"), sex).otherwise("O")).alias("gender"))

    def plain(column: str) -> Column:
        return F.nullif(F.lower(F.trim(column)), F.lit(""))

    owners = registrations.filter("owns_mrid").select("tenant_id", "patient_mrid", "master_id")
    rows = prescriptions.join(owners, ["tenant_id", "patient_mrid"]).select(
        "master_id", plain("diagnosis").alias("diagnosis"), plain("department_alias").alias("department"),
        F.trunc("created_at", "month").alias("month"))
    groups = rows.select("master_id").distinct().join(born, "master_id")
    large = groups.groupBy("birth_decade", "gender").agg(F.count(F.lit(1)).alias("persons")).filter(F.col("persons") >= k)
    kept = groups.join(large.select(F.col("birth_decade").alias("_decade"), F.col("gender").alias("_gender")),
                       F.col("birth_decade").eqNullSafe(F.col("_decade")) & (F.col("gender") == F.col("_gender")), "left_semi")
    for column in ("diagnosis", "department"):
        common = rows.groupBy(column).agg(F.count_distinct("master_id").alias("persons")).filter(F.col("persons") >= k).select(
            F.col(column).alias("_common"))
        rows = rows.join(common, F.col(column) == F.col("_common"), "left").withColumn(column, F.col("_common")).drop("_common")
    return rows.join(kept, "master_id").select(
        F.sha2(F.concat(F.lit(f"{secret}:"), F.col("master_id").cast("string")), 256).alias("person_code"), "birth_decade", "gender",
        "diagnosis", "department", "month")


PERSONS_SQL = f"""
WITH {PATIENT_KEYS_SQL},
p AS (SELECT k.patient_id, k.tenant_id, r.patient_mrid, coalesce(CASE WHEN k.cnic <> repeat(left(k.cnic, 1), 13) THEN k.cnic END, '#' || k.patient_id) AS person FROM k JOIN r USING (patient_id)),
m AS (SELECT *, min(patient_id) OVER (PARTITION BY tenant_id, person) AS master_id,
             arg_min(patient_mrid, patient_id) OVER (PARTITION BY tenant_id, person) AS master_mrid,
             min(patient_id) OVER (PARTITION BY tenant_id, patient_mrid) = patient_id AS owns FROM p)"""

PATIENT_TIMELINE_SQL = f"""
{PERSONS_SQL},
e AS (SELECT 'visit' AS kind, slip_id AS id, tenant_id, slip_mrid AS mrid, created_at AS t, slip_type AS label, slip_delete AS live, updated_at AS u,
             created_at AS c FROM slip
      UNION ALL SELECT 'bill', bill_id, tenant_id, patient_mrid, created_at, bill_type, bill_delete, updated_at, created_at FROM bill
      UNION ALL SELECT 'prescription', prescription_id, tenant_id, patient_mrid, created_at, diagnosis, 1, NULL, created_at FROM prescriptions
      UNION ALL SELECT 'dispensing', dispensing_id, tenant_id, patient_mrid, dispensed_at, medicine_name, 1, NULL, created_at
      FROM pharmacy_dispensing),
l AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY u DESC NULLS LAST, c DESC NULLS LAST, label DESC NULLS LAST) = 1)
SELECT kind, id AS entry_id, l.tenant_id, master_id, row_number() OVER (PARTITION BY master_id ORDER BY t, kind, id) AS seq, t AS "at", label
FROM l JOIN m ON m.owns AND m.tenant_id = l.tenant_id AND m.patient_mrid = l.mrid WHERE live = 1
"""

# Without the person codes, which a secret makes.
RESEARCH_EXTRACT_SQL = f"""
{PERSONS_SQL},
b AS (SELECT master_id, CAST(floor(year(min(patient_dob)) / 10) * 10 AS INTEGER) AS birth_decade,
             min(CASE WHEN upper(left(ltrim(patient_gender), 1)) IN ('F', 'M') THEN upper(left(ltrim(patient_gender), 1)) ELSE 'O' END) AS gender
      FROM patient JOIN m USING (patient_id) GROUP BY ALL),
s AS (SELECT master_id, nullif(lower(trim(diagnosis)), '') AS d, nullif(lower(trim(department_alias)), '') AS w,
             CAST(date_trunc('month', x.created_at) AS DATE) AS month
      FROM prescriptions x JOIN m ON m.owns AND m.tenant_id = x.tenant_id AND m.patient_mrid = x.patient_mrid),
g AS (SELECT master_id, birth_decade, gender, count(*) OVER (PARTITION BY birth_decade, gender) AS n
      FROM b WHERE master_id IN (SELECT master_id FROM s))
SELECT birth_decade, gender, CASE WHEN (SELECT count(DISTINCT master_id) FROM s t WHERE t.d = s.d) >= 10 THEN d END AS diagnosis,
       CASE WHEN (SELECT count(DISTINCT master_id) FROM s t WHERE t.w = s.w) >= 10 THEN w END AS department, month
FROM s JOIN g USING (master_id) WHERE n >= 10
"""

MERGE_DUPLICATES_SQL = f"""
{PERSONS_SQL},
s AS (SELECT tenant_id, slip_mrid AS mrid, count(DISTINCT slip_id) AS n FROM slip GROUP BY ALL),
b AS (SELECT tenant_id, patient_mrid AS mrid, count(DISTINCT bill_id) AS n FROM bill GROUP BY ALL),
d AS (SELECT tenant_id, patient_mrid AS mrid, count(DISTINCT dispensing_id) AS n FROM pharmacy_dispensing GROUP BY ALL)
SELECT m.patient_id, m.tenant_id, m.patient_mrid, master_id, master_mrid, CASE WHEN owns THEN coalesce(s.n, 0) ELSE 0 END AS slips,
       CASE WHEN owns THEN coalesce(b.n, 0) ELSE 0 END AS bills, CASE WHEN owns THEN coalesce(d.n, 0) ELSE 0 END AS dispensings
FROM m LEFT JOIN s ON s.tenant_id = m.tenant_id AND s.mrid = m.patient_mrid
LEFT JOIN b ON b.tenant_id = m.tenant_id AND b.mrid = m.patient_mrid
LEFT JOIN d ON d.tenant_id = m.tenant_id AND d.mrid = m.patient_mrid
"""
