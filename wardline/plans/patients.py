"""Patient and admission jobs: readmissions, stays, record matching, households and visit counts."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import DEFAULT_AS_OF, as_of_literal
from wardline.operators import patients as ops
from wardline.operators import readmissions, registrations, reports, wards
from wardline.operators.common import latest_per_key, rebalanced
from wardline.plans._io import tables
from wardline.session import fresh_dir


def readmission_analytics(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Visit slips of the last 365 days with their stored readmission flag."""
    (slip,) = tables(spark, root, "slip")
    return reports.readmission_analytics(slip, as_of)


def daily_readmission_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per day, tenant, slip type, department and doctor over the last 30 days: slips and readmissions."""
    (slip,) = tables(spark, root, "slip")
    return reports.daily_readmission_summary(slip, as_of)


def flag_readmissions(spark: SparkSession, root: str, days: int = 30, out: str | None = None) -> DataFrame:
    """Derive each admission's readmission flag and write the slip table with it as a new version.

    The new slip table (distinct rows, admissions carrying the derived flag) goes to ``out``
    (default: a new folder under the output root), partitioned by tenant. Returns the flags.
    """
    slip, bill = tables(spark, root, "slip", "bill")
    flags = ops.readmission_flags(slip, bill, days)
    flags = flags.checkpoint()
    path = out or fresh_dir(spark, "slip_flagged")
    rebalanced(ops.apply_readmission_flags(slip, flags), "tenant_id").write.mode("errorifexists").partitionBy(
        "tenant_id").parquet(path)
    return flags


def readmission_refresh(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 30,
                        out: str | None = None) -> DataFrame:
    """Recompute readmission flags, write the flagged slip table, then write and return the 30-day summary."""
    slip, bill = tables(spark, root, "slip", "bill")
    base = out or fresh_dir(spark, "readmission_refresh")
    flags = ops.readmission_flags(slip, bill, days)
    rebalanced(ops.apply_readmission_flags(slip, flags), "tenant_id").write.mode("errorifexists").partitionBy(
        "tenant_id").parquet(
        f"{base}/slip")
    flagged = spark.read.parquet(f"{base}/slip")
    reports.daily_readmission_summary(flagged, as_of).write.mode("errorifexists").parquet(f"{base}/summary")
    return spark.read.parquet(f"{base}/summary")


def readmission_risk(spark: SparkSession, root: str, cutoff="2025-07-01 00:00:00", as_of=DEFAULT_AS_OF, days: int = 30,
                     out: str | None = None) -> DataFrame:
    """Score the discharges since ``cutoff`` by their risk of a readmission within ``days`` days.

    The model learns from discharges whose ``days`` days were over by the cutoff and is saved under ``out`` (default: a
    new output folder); load it with ``PipelineModel.load`` to score later discharges. Those of the
    last ``days`` days before ``as_of`` have no outcome yet and are left out.
    """
    slip, bill = tables(spark, root, "slip", "bill")
    history = readmissions.discharge_history(slip, bill, days).checkpoint()
    wait = F.make_dt_interval(F.lit(days))
    model = readmissions.learn_risk(history.filter(F.col("discharge_date") <= as_of_literal(cutoff) - wait))
    model.save(out or fresh_dir(spark, "readmission_model"))
    return readmissions.readmission_risk(model, history.filter(
        F.col("discharge_date").between(as_of_literal(cutoff), as_of_literal(as_of) - wait)))


def admission_stays(spark: SparkSession, root: str) -> DataFrame:
    """Inpatient bills with length of stay, hours to death and the stay's outcome."""
    bill, slip = tables(spark, root, "bill", "slip")
    return ops.admission_stays(bill, slip)


def ward_daily_census(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Admissions, departures, deaths, patients overnight and room charges per tenant, room and day."""
    bill, slip = tables(spark, root, "bill", "slip")
    return wards.ward_daily_census(bill, slip, as_of)


def patient_match_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of registrations in one tenant that are likely the same person or family, with a score."""
    (patient,) = tables(spark, root, "patient")
    return ops.patient_match_pairs(patient)


def match_patients(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Registrations of the last ``days`` days before ``as_of``, each matched against the earlier register.

    A registration is incoming when its latest version was created at or after the cutoff; every
    other registration (including those without a creation time) is the register it is checked
    against.
    """
    (patient,) = tables(spark, root, "patient")
    latest = latest_per_key(patient, ["patient_id"], ["updated_at", "created_at"])
    recent = F.coalesce(F.col("created_at") >= as_of_literal(as_of) - F.make_interval(days=F.lit(days)),
                        F.lit(False))
    incoming = latest.filter(recent).withColumnRenamed("patient_id", "incoming_id")
    return ops.match_patients(incoming, latest.filter(~recent))


MATCH_PATIENTS_SQL = f"""
WITH {ops.PATIENT_KEYS_SQL},
s AS (SELECT *, coalesce(created_at >= TIMESTAMP '{{as_of}}' - INTERVAL 90 DAY, false) AS recent FROM k),
i AS (SELECT * FROM s WHERE recent), e AS (SELECT * FROM s WHERE NOT recent AND tenant_id IS NOT NULL),
p AS (SELECT i.patient_id AS incoming_id, e.patient_id,
             CASE WHEN i.cnic = e.cnic THEN 3
                  WHEN i.mobile = e.mobile AND levenshtein(i.name, e.name) <= 2 THEN 2
                  WHEN i.mobile = e.mobile OR i.gcnic = e.cnic OR e.gcnic = i.cnic THEN 1 END AS lvl,
             CASE WHEN i.mobile = e.mobile THEN 0 ELSE 1 END AS r
      FROM i JOIN e ON i.tenant_id = e.tenant_id),
top AS (SELECT incoming_id, max(lvl) AS lvl FROM p WHERE lvl IS NOT NULL GROUP BY 1),
best AS (SELECT p.incoming_id, p.lvl, min(p.patient_id) AS matched_patient_id,
                arg_min(p.r, (p.patient_id, p.r)) AS r, count(*) AS n
         FROM p JOIN top USING (incoming_id, lvl) GROUP BY 1, 2)
SELECT i.patient_id AS incoming_id, i.tenant_id, b.matched_patient_id,
       CAST(CASE b.lvl WHEN 3 THEN 1.00 WHEN 2 THEN 0.90 WHEN 1 THEN 0.60 ELSE 0.00 END AS DECIMAL(3,2))
         AS confidence,
       CASE WHEN b.lvl >= 2 AND b.n > 1 THEN 'ambiguous' WHEN b.lvl >= 2 THEN 'exact_match'
            WHEN b.lvl = 1 THEN 'family_member' ELSE 'new_patient' END AS decision,
       CASE b.lvl WHEN 3 THEN 'same_cnic' WHEN 2 THEN 'same_mobile_similar_name'
            WHEN 1 THEN CASE b.r WHEN 0 THEN 'shared_mobile' ELSE 'guardian_cnic' END END AS reason,
       CAST(CASE WHEN b.lvl >= 2 THEN b.n END AS INTEGER) AS tied_records
FROM i LEFT JOIN best b ON b.incoming_id = i.patient_id
"""


def patient_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Typed edges between patients: same national id, guardian to dependent, shared mobile."""
    (patient,) = tables(spark, root, "patient")
    return ops.patient_relationships(patient)


def family_groups(spark: SparkSession, root: str) -> DataFrame:
    """Households: connected components of the relationship graph, labelled by lowest patient id."""
    (patient,) = tables(spark, root, "patient")
    return ops.family_groups(patient)


def patient_golden_record(spark: SparkSession, root: str) -> DataFrame:
    """One master record per national id and tenant, merging repeated registrations."""
    (patient,) = tables(spark, root, "patient")
    return ops.patient_golden_record(patient)


def merge_duplicate_patients(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Move slips, bills and dispensings of repeated registrations to each person's master record.

    Writes these three tables with the master's MRID, by tenant, and the list of ``registrations`` under ``out`` (default: a new
    output folder). Returns the list: every registration, its master, and what bore its MRID before.
    """
    (patient,) = tables(spark, root, "patient")
    base = out or fresh_dir(spark, "merged_patients")
    registrations.masters(patient).write.mode("errorifexists").parquet(f"{base}/masters")
    merged = spark.read.parquet(f"{base}/masters")
    following = dict(zip(registrations.FOLLOWING, tables(spark, root, *registrations.FOLLOWING), strict=True))
    for name, df in following.items():
        rebalanced(registrations.follow_masters(df, registrations.FOLLOWING[name][0], merged), "tenant_id").write.mode(
            "errorifexists").partitionBy("tenant_id").parquet(f"{base}/{name}")
    registrations.count_followers(merged, following).write.mode("errorifexists").parquet(f"{base}/registrations")
    return spark.read.parquet(f"{base}/registrations")


def patient_timeline(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One chronological record per person, written by tenant; entries that nobody owns are written apart."""
    patient, *sources = tables(spark, root, "patient", "slip", "bill", "prescriptions", "pharmacy_dispensing")
    timeline, strays = registrations.patient_timeline(registrations.masters(patient).checkpoint(), *sources)
    base = out or fresh_dir(spark, "patient_timeline")
    rebalanced(timeline, "tenant_id").write.mode("errorifexists").partitionBy("tenant_id").parquet(f"{base}/timeline")
    strays.write.mode("errorifexists").parquet(f"{base}/owned_by_nobody")
    return spark.read.schema(timeline.schema).parquet(f"{base}/timeline").select(timeline.columns)


def research_extract(spark: SparkSession, root: str, k: int = 10, secret: str | None = None, out: str | None = None) -> DataFrame:
    """Prescription data for research without identities, written as a table.

    Two extracts have the same person codes only if they share a ``secret``; by default each run draws its own and forgets it.
    """
    patient, prescriptions = tables(spark, root, "patient", "prescriptions")
    path = out or fresh_dir(spark, "research_extract")
    registrations.research_extract(registrations.masters(patient).checkpoint(), patient, prescriptions, secret or token_hex(32), k).write.mode(
        "errorifexists").parquet(path)
    return spark.read.parquet(path)


def distinct_patients_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct persons per tenant and month seen in visit slips."""
    (slip,) = tables(spark, root, "slip")
    return reports.distinct_patients_approx(slip)


# The summary over the slip table with each admission's derived flag in place of the stored one.
READMISSION_REFRESH_SQL = f"""
WITH f AS ({ops.FLAG_READMISSIONS_SQL}),
s2 AS (SELECT s.* REPLACE (CASE WHEN upper(trim(s.slip_type)) = 'INDOOR' AND f.slip_id IS NOT NULL
                               THEN f.is_readmission ELSE s.is_readmission END AS is_readmission)
       FROM (SELECT DISTINCT * FROM slip) s LEFT JOIN f ON f.slip_id = s.slip_id)
{reports.DAILY_READMISSION_SUMMARY_SQL.replace("FROM slip WHERE", "FROM s2 WHERE")}
"""
