"""Table maintenance jobs: typed loads, scoping, ids, schema evolution, cascades, copies, snapshots, merges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import DEFAULT_AS_OF
from wardline.operators import maintenance as ops
from wardline.operators import tenant_store
from wardline.plans._io import tables
from wardline.session import fresh_dir, source_dir
from wardline.sources import CORE_TABLES, SPECS, conform, load_all_tables as _load_all_tables


def _db(spark: SparkSession, root: str, names=CORE_TABLES) -> dict[str, DataFrame]:
    return dict(zip(names, tables(spark, root, *names)))


def _count(df: DataFrame, **labels) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(*[F.lit(v).alias(k) for k, v in labels.items()], "rows")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def load_all_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Typed load of every table (Parquet, CSV or JSON); returns rows and declared columns per table."""
    loaded = _load_all_tables(spark, root, CORE_TABLES, fmt)
    return _union([_count(df, table_name=name).withColumn("columns", F.lit(len(df.columns)))
                   for name, df in loaded.items()])


def _tenants_with_status(spark: SparkSession, root: str, status: str) -> DataFrame:
    (tenant,) = tables(spark, root, "tenant")
    return tenant.filter(F.col("tenant_status") == status).select("tenant_id").distinct()


def tenant_scope(spark: SparkSession, root: str, tenant_ids=None) -> DataFrame:
    """Rows kept per table and tenant when every tenant-owned table is restricted to ``tenant_ids``.

    ``tenant_ids`` is a list of ids or a one-column DataFrame of them; by default the tenants whose
    status is 'active'. The plan catalog passes through unrestricted.
    """
    names = ("tenant", "patient", "slip", "bill", "subscription_plan")
    db = _db(spark, root, names)
    ids = tenant_ids if tenant_ids is not None else _tenants_with_status(spark, root, "active")
    scoped = ops.tenant_scope(db, ids)
    return ops.tenant_row_counts(scoped, ("tenant", "patient", "slip", "bill"))


def assign_ids(spark: SparkSession, root: str, tenant_id: str | None = None) -> DataFrame:
    """New ids above the current maximum for one tenant's patient rows, in order of creation then MRID.

    By default the tenant with the lowest id. Its distinct patient rows, without their ids, are the
    new rows; every stored patient row counts toward the current maximum.
    """
    (patient,) = tables(spark, root, "patient")
    if tenant_id is None:
        tenant_id = patient.agg(F.min("tenant_id")).first()[0]
    new_rows = patient.filter(F.col("tenant_id") == tenant_id).drop("patient_id").distinct()
    with_ids = ops.assign_ids(new_rows, patient, "patient_id", ["created_at", "patient_mrid"])
    return with_ids.select("patient_mrid", "created_at", F.col("patient_id").alias("new_id"))


def evolve_table(spark: SparkSession, root: str) -> DataFrame:
    """The tenant table with its later-added columns present, defaults filled where absent."""
    (tenant,) = tables(spark, root, "tenant")
    return ops.evolve_table(tenant, ops.TENANT_ADDED_COLUMNS)


def _measures(parts: list[tuple[str, str, DataFrame]], measures: list[str]) -> DataFrame:
    """Row counts as one row per table: each (table, measure, rows) count becomes a column of its table."""
    counted = _union([df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table).alias("table_name"), F.lit(measure).alias("measure"), "rows") for table, measure, df in parts])
    return counted.groupBy("table_name").pivot("measure", measures).agg(F.sum("rows")).na.fill(0, measures)


def _with_blocked(log: DataFrame, blocked: DataFrame) -> DataFrame:
    marker = blocked.select(F.lit(1).alias("_k")).distinct().withColumn("blocked", F.lit(True))
    return log.withColumn("_k", F.lit(1)).join(F.broadcast(marker), "_k", "left").select(
        *log.columns, F.coalesce(F.col("blocked"), F.lit(False)).alias("blocked"))


def cascade_delete(spark: SparkSession, root: str, status: str = "inactive") -> DataFrame:
    """Erase every tenant with ``status`` and its dependents along the declared delete rules.

    Returns rows before and after per table and whether a restricting reference blocked the delete.
    """
    names = ("tenant", "patient", "slip", "bill", "pharmacy_stock", "purchase_orders")
    db = _db(spark, root, names)
    doomed = db["tenant"].filter(F.col("tenant_status") == status).select("tenant_id")
    after, blocked = ops.cascade_delete(db, "tenant", doomed)
    parts = [(n, "rows_before", db[n]) for n in names] + [(n, "rows_after", after[n]) for n in names]
    log = _measures(parts, ["rows_before", "rows_after"])
    log = log.withColumn("rows_deleted", F.col("rows_before") - F.col("rows_after"))
    return _with_blocked(log, blocked)


def cascade_rekey(spark: SparkSession, root: str, status: str = "inactive", suffix: str = "-archived"
                  ) -> DataFrame:
    """Rename the ids of tenants with ``status`` (id + ``suffix``) and carry them into following children.

    Returns per table the rows carrying an old id before and a new id after the change, and whether
    a restricting reference blocked it.
    """
    db = _db(spark, root)
    mapping = db["tenant"].filter(F.col("tenant_status") == status).select(
        F.col("tenant_id").alias("old"), F.concat(F.col("tenant_id"), F.lit(suffix)).alias("new"))
    after, blocked = ops.cascade_rekey(db, "tenant", "tenant_id", mapping)
    parts = []
    for name in db:
        if "tenant_id" not in db[name].columns:
            continue
        olds = mapping.select(F.col("old").alias("tenant_id"))
        news = mapping.select(F.col("new").alias("tenant_id"))
        parts.append((name, "old_key_rows", db[name].join(F.broadcast(olds), "tenant_id", "left_semi")))
        parts.append((name, "new_key_rows", after[name].join(F.broadcast(news), "tenant_id", "left_semi")))
    return _with_blocked(_measures(parts, ["old_key_rows", "new_key_rows"]), blocked)


def copy_database(spark: SparkSession, root: str, target: str = "hospital_copy", target_root: str | None = None
                  ) -> DataFrame:
    """Copy every table into the database folder ``target`` (default under a new output folder)."""
    return ops.copy_database(spark, _db(spark, root), target_root or fresh_dir(spark, "databases"), target)


def export_snapshot(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, snapshot_root: str | None = None,
                    fmt: str = "parquet") -> DataFrame:
    """Compressed full export of every table (Parquet or gzip JSON) under a folder named by ``as_of``."""
    return ops.export_snapshot(spark, _db(spark, root), snapshot_root or fresh_dir(spark, "snapshots"), as_of,
                               fmt=fmt)


def restore_snapshot(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, folder: str | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Read a snapshot back with declared types and check it against its manifest.

    Without ``folder``, a snapshot of ``root`` is exported first to a new folder and then restored.
    """
    if folder is None:
        base = fresh_dir(spark, "snapshots")
        ops.export_snapshot(spark, _db(spark, root), base, as_of, fmt=fmt)
        folder = f"{base}/{ops.snapshot_name(as_of)}"
    _, check = ops.restore_snapshot(spark, folder, SPECS)
    return check


def tenant_backup(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, backup_root: str | None = None
                  ) -> DataFrame:
    """Each active tenant's patient, slip and bill rows exported to its own folders; returns a step log."""
    db = _db(spark, root, ("tenant", "patient", "slip", "bill"))
    return ops.tenant_backup(db, db["tenant"], backup_root or fresh_dir(spark, "tenant_backups"), as_of)


def tenant_offboarding(spark: SparkSession, root: str, tenant_id: str | None = None, store: str | None = None) -> DataFrame:
    """Back up a leaving tenant's rows in every table, then erase them and their dependents everywhere.

    Works on the tables kept by tenant under ``store``; where there are none yet (by default: a new output folder), the
    stored tables are first laid out so. By default the lowest-id tenant whose status is 'inactive' leaves. Returns per table
    the rows backed up, the tenant's rows left (0 when done), the rows kept and how many other tenants' folders had to change.
    """
    home = store or fresh_dir(spark, "tenant_store")
    if tenant_store.live_folders(spark, home)[1] < 0:
        tenant_store.publish(spark, _db(spark, root), home)
    if tenant_id is None:
        tenant_id = tenant_store.read_live(spark, home, "tenant").filter(F.col("tenant_status") == "inactive").agg(
            F.min("tenant_id")).first()[0]
    return tenant_store.offboard(spark, home, tenant_id, list(CORE_TABLES))


def bill_merge_latest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Upsert the bill feed into the current bill table (default: the lasting table of this source)."""
    (bill,) = tables(spark, root, "bill")
    return ops.merge_latest_into(spark, bill, target or source_dir(spark, "bill_current", root), "bill_id")


def ingest_slip_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed load of the raw slip feed into the clean slip table, with bad rows quarantined.

    The feed is read with the declared slip schema. The clean table (partitioned by tenant) and
    the quarantine table go to ``out`` (default: the fixed output folder of this source); a rerun over the
    same input replaces them with the same rows.
    """
    spec = SPECS["slip"]
    raw = conform(spark.read.schema(spec.schema).parquet(f"{root.rstrip('/')}/slip.parquet"), spec, canonicalize=False)
    base = out or source_dir(spark, "slip_ingest", root)
    clean, _ = ops.write_clean_slips(raw, f"{base}/clean", f"{base}/quarantine")
    return clean
