"""Tables kept in one folder per tenant, with a manifest that names the live folders.

A tenant leaves by a new manifest without its folders. Other tenants' files are neither moved nor rewritten, unless rows in
them depend on what is erased; then those tenants get new folders for that table. Folders that no manifest version in use names can go
whenever the storage's retention rules allow.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.common import rebalanced
from wardline.operators.maintenance import GLOBAL_TABLES, cascade_delete, run_side_by_side
from wardline.sources import SPECS
from wardline.streaming.common import read_or_empty

MANIFEST = "table_name string, part int, owner string"


def _owner(df: DataFrame) -> Column:
    """The folder of each row's tenant; tables without tenants are in one."""
    if "tenant_id" not in df.columns:
        return F.lit("all")
    return F.coalesce(F.concat(F.lit("of-"), F.col("tenant_id")), F.lit("none"))


def live_folders(spark: SparkSession, home: str) -> tuple[DataFrame, int]:
    """The latest manifest and its version, -1 if there is none."""
    versions = read_or_empty(spark, f"{home}/manifest", f"{MANIFEST}, version int")
    newest = versions.agg(F.max("version")).first()[0]
    return versions.filter(F.col("version") == F.lit(newest)).drop("version"), -1 if newest is None else newest


def _write(df: DataFrame, name: str, home: str, part: int) -> None:
    rebalanced(df.withColumn("owner", _owner(df)), "owner").write.mode("overwrite").partitionBy("owner").parquet(
        f"{home}/tables/{name}/part={part}")


def _name_folders(folders: DataFrame, home: str, version: int) -> None:
    folders.checkpoint().coalesce(1).write.mode("overwrite").parquet(f"{home}/manifest/version={version}")


def publish(spark: SparkSession, db: dict[str, DataFrame], home: str) -> None:
    """Write all tables by tenant, and the first manifest once they are complete."""
    run_side_by_side([lambda n=name, d=df: _write(d, n, home, 0) for name, df in db.items()])
    _name_folders(reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("table_name"), F.lit(0).alias("part"), _owner(df).alias("owner")).distinct()
        for name, df in db.items()]), home, 0)


def read_live(spark: SparkSession, home: str, name: str, folders: DataFrame | None = None) -> DataFrame:
    """One table's rows in the given folders, or in those that the latest manifest names."""
    folders = live_folders(spark, home)[0] if folders is None else folders
    return spark.read.parquet(f"{home}/tables/{name}").join(
        folders.filter(F.col("table_name") == name).select("part", "owner"), ["part", "owner"], "left_semi").drop("part", "owner")


def _footprint(df: DataFrame, name: str) -> DataFrame:
    """Rows per folder, and how many of them hold each reference: it changes when a cascade removes or clears any."""
    columns = sorted({c for fk in SPECS[name].foreign_keys for c in fk.columns if c in df.columns} if name in SPECS else ())
    return df.groupBy(_owner(df).alias("owner")).agg(F.count(F.lit(1)).alias("rows"), F.array(
        F.lit(0), *[F.count(c) for c in columns]).alias("held"))


def offboard(spark: SparkSession, home: str, tenant_id: str, names: list[str]) -> DataFrame:
    """Back up a tenant's rows of the tables ``names``, then erase them and their dependents from the live tables.

    The backup goes to ``<home>/backup/<table>``, one folder a tenant. References that forbid the removal are an error, and leave
    everything as it was. Returns per table the rows backed up, the tenant's rows left, those kept, and ``rewritten``: how many
    other tenants' folders were replaced.
    """
    folders, version = live_folders(spark, home)
    folders = folders.checkpoint()
    db = {name: read_live(spark, home, name, folders) for name in names}
    owned = [name for name, df in db.items() if "tenant_id" in df.columns and name not in GLOBAL_TABLES]
    mine = F.col("owner") == F.concat(F.lit("of-"), F.lit(tenant_id))
    after, blocked = cascade_delete(db, "tenant", db["tenant"].filter(F.col("tenant_id") == tenant_id).select("tenant_id"))
    if blocked.limit(1).count():
        raise RuntimeError(f"offboarding of {tenant_id} is blocked by restricting references")
    run_side_by_side([lambda n=name: db[n].withColumn("owner", _owner(db[n])).filter(mine).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("owner").parquet(f"{home}/backup/{n}") for name in owned])

    def compared(name: str) -> DataFrame:
        was, now = _footprint(db[name], name), _footprint(after[name], name)
        return was.join(now.select("owner", F.col("rows").alias("kept"), F.col("held").alias("still")), "owner", "left").select(
            F.lit(name).alias("table_name"), "owner", "rows", F.coalesce("kept", F.lit(0)).alias("kept"),
            (~F.col("held").eqNullSafe(F.col("still")) | ~F.col("rows").eqNullSafe(F.col("kept"))).alias("changed"))

    parts: list[DataFrame] = []
    run_side_by_side([lambda n=name: parts.append(compared(n).checkpoint()) for name in names])
    sizes = reduce(DataFrame.unionByName, parts).checkpoint()
    replaced = sizes.filter(F.col("changed") & ~mine & (F.col("kept") > 0))
    affected = [row[0] for row in replaced.select("table_name").distinct().collect()]
    for name in affected:
        rows = after[name].withColumn("_owner", _owner(after[name]))
        held = replaced.filter(F.col("table_name") == name).select(F.col("owner").alias("_owner"))
        _write(rows.join(held, "_owner", "left_semi").drop("_owner"), name, home, version + 1)
    renewed = replaced.select("table_name", F.lit(version + 1).alias("part"), "owner")
    _name_folders(folders.join(sizes.filter(F.col("changed") | mine), ["table_name", "owner"], "left_anti").select(
        "table_name", "part", "owner").unionByName(renewed), home, version + 1)
    return sizes.groupBy("table_name").agg(
        F.lit(tenant_id).alias("tenant_id"), F.coalesce(F.sum(F.when(mine, F.col("rows"))), F.lit(0)).alias("backed_up"),
        F.coalesce(F.sum(F.when(mine, F.col("kept"))), F.lit(0)).alias("tenant_rows_left"), F.sum("kept").alias("rows_kept"),
        F.count_if(F.col("changed") & ~mine & (F.col("kept") > 0)).alias("rewritten"))
