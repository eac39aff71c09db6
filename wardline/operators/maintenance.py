"""Table maintenance: scoping, merges, id assignment, schema evolution, cascades, copies and snapshots.

Parquet tables are immutable, so every change returns new DataFrames; writers
put them under new paths (or replace only the partitions they touch) and never
overwrite a path they are reading.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from wardline.functions import as_of_literal, canon_lower, canon_upper
from wardline.operators.common import latest_per_key, ordered_number, rebalanced
from wardline.session import checkpoint_dir
from wardline.sources.catalog import CORE_TABLES, SPECS, ForeignKey, TableSpec

GLOBAL_TABLES = ("subscription_plan",)


def run_side_by_side(actions: Sequence[Callable[[], None]], parallel: int = 8) -> None:
    """Run independent Spark actions (such as one write per table) as concurrent jobs.

    Many tables of a database are small next to the cluster; submitting their writes together lets
    the scheduler fill idle executors with the next table's tasks instead of running one job at a
    time. Every action runs to its end; the first failure is raised afterwards.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(actions)))) as pool:
        futures = [pool.submit(action) for action in actions]
    for f in futures:
        f.result()


def tenant_scope(db: dict[str, DataFrame], tenant_ids) -> dict[str, DataFrame]:
    """Every tenant-owned table restricted to the given tenants; global tables pass through.

    ``tenant_ids`` is a list of ids, which becomes an ``IN`` filter that Parquet scans push down and
    partitioned tables prune on, or a one-column DataFrame of ids, which becomes a broadcast
    semi-join (the tenant list is bounded by the number of tenants).
    """
    if isinstance(tenant_ids, DataFrame):
        ids = F.broadcast(tenant_ids.select(tenant_ids.columns[0]).toDF("tenant_id").distinct())

        def keep(df):
            return df.join(ids, "tenant_id", "left_semi")
    else:
        wanted = list(tenant_ids)

        def keep(df):
            return df.filter(F.col("tenant_id").isin(wanted))
    return {
        name: df if name in GLOBAL_TABLES or "tenant_id" not in df.columns else keep(df)
        for name, df in db.items()
    }


def tenant_row_counts(db: dict[str, DataFrame], names: Sequence[str]) -> DataFrame:
    """Rows per table and tenant, for the named tables."""
    parts = [db[n].groupBy("tenant_id").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(n).alias("table_name"), "tenant_id", "rows") for n in names]
    return reduce(DataFrame.unionByName, parts)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], update_cols: Sequence[str], as_of,
           order_col: str | None = None, updated_col: str = "updated_at") -> DataFrame:
    """Merge ``source`` into ``target`` by ``keys``.

    New keys are inserted whole; on a match only ``update_cols`` are overwritten and
    ``updated_col`` moves to ``as_of`` only if some overwritten value changed. When the source
    repeats a key, its last row by ``order_col`` wins. Rows of the target not in the source are
    kept. Running the same merge twice changes nothing more.
    """
    keys = list(keys)
    if order_col is not None:
        src = latest_per_key(source, keys, [order_col]).drop(order_col)
    else:
        src = source.dropDuplicates(keys)
    cols = target.columns
    s = src.select(*[F.col(c).alias(f"_s_{c}") if c in src.columns else F.lit(None).cast(target.schema[c].dataType)
                     .alias(f"_s_{c}") for c in cols], F.lit(True).alias("_in_src"))
    t = target.select(*cols, F.lit(True).alias("_in_tgt"))
    cond = reduce(lambda a, b: a & b, [t[k] == s[f"_s_{k}"] for k in keys])
    joined = t.join(s, cond, "full_outer")
    matched = F.col("_in_tgt").isNotNull() & F.col("_in_src").isNotNull()
    only_src = F.col("_in_tgt").isNull()
    changed = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in update_cols],
                     F.lit(False))
    out = []
    for c in cols:
        if c in update_cols:
            v = F.when(matched | only_src, F.col(f"_s_{c}")).otherwise(F.col(c))
        elif c == updated_col:
            v = F.when(only_src, F.coalesce(F.col(f"_s_{c}"), as_of_literal(as_of)).cast(target.schema[c].dataType)) \
                .when(matched & changed, as_of_literal(as_of).cast(target.schema[c].dataType)).otherwise(F.col(c))
        else:
            v = F.when(only_src, F.col(f"_s_{c}")).otherwise(F.col(c))
        out.append(v.alias(c))
    return joined.select(*out)


def assign_ids(new_rows: DataFrame, existing: DataFrame, id_col: str, order_by: Sequence[str],
               bucket=None) -> DataFrame:
    """New rows with consecutive ids above the current maximum, in ``order_by`` order.

    The maximum is one aggregate value. Rows are numbered by bucket offsets (by default buckets
    are sampled ranges of ``order_by``), so no single task sorts all new rows, even when a bulk
    load puts them all on one day.
    """
    top = existing.agg(F.max(id_col).alias("m")).first()["m"] or 0
    numbered = ordered_number(new_rows, [], [F.col(c) for c in order_by], bucket, out="_n")
    return numbered.withColumn(id_col, (F.lit(top) + F.col("_n")).cast("bigint")).drop("_n")


def evolve_table(df: DataFrame, added_columns: Sequence[tuple[str, str, str | None]]) -> DataFrame:
    """Add declared columns missing from ``df`` with their defaults, in declared order at the end.

    ``added_columns`` lists (name, type, default SQL literal or None). Present columns keep their
    values, NULL included; running it twice changes nothing.
    """
    names = [n for n, _, _ in added_columns]
    keep = [F.col(c) for c in df.columns if c not in names]
    added = []
    for name, dtype, default in added_columns:
        if name in df.columns:
            added.append(F.col(name).cast(dtype).alias(name))
        else:
            added.append((F.expr(default) if default is not None else F.lit(None)).cast(dtype).alias(name))
    return df.select(*keep, *added)


TENANT_ADDED_COLUMNS = (
    ("current_plan_id", "string", "'PL-TRIAL'"),
    ("license_key", "string", None),
    ("subscription_auto_renew", "int", "1"),
)


def _children(specs: dict[str, TableSpec], parent: str) -> list[tuple[str, ForeignKey]]:
    return [(name, fk) for name, sp in specs.items() for fk in sp.foreign_keys if fk.parent == parent]


def _matches(child: DataFrame, fk: ForeignKey, parents: DataFrame) -> DataFrame:
    keys = parents.select(*[F.col(p).alias(c) for c, p in zip(fk.columns, fk.parent_columns)]).distinct()
    return child.join(keys, list(fk.columns), "left_semi")


def _cascade_levels(specs: dict[str, TableSpec], root: str) -> list[list[str]] | None:
    """Tables reached from ``root`` along CASCADE edges, by longest distance; None if they form a cycle."""
    reach, todo = {root}, [root]
    while todo:
        for child, fk in _children(specs, todo.pop()):
            if fk.on_delete == "CASCADE" and child not in reach:
                reach.add(child)
                todo.append(child)
    parents = {n: {p for p in reach for c, fk in _children(specs, p) if c == n and fk.on_delete == "CASCADE"}
               for n in reach}
    levels, placed = [], set()
    while len(placed) < len(reach):
        level = sorted(n for n in reach - placed if parents[n] <= placed)
        if not level:
            return None
        levels.append(level)
        placed |= set(level)
    return levels


def _cascade_fixpoint(present: dict[str, TableSpec], db: dict[str, DataFrame], table: str, first: DataFrame,
                      key_set) -> dict[str, DataFrame]:
    """Deleted key sets when CASCADE edges form a cycle: a semi-naive fixpoint.

    Each round follows the edges from the rows deleted in the previous round only, keeps the keys
    not deleted before and checkpoints them; only the size of each new set reaches the driver.
    """
    def pk(name):
        return list(present[name].primary_key)

    deleted: dict[str, DataFrame] = {}
    new = {table: first}
    while new:
        written: dict[str, tuple[DataFrame, int]] = {}

        def materialize(name: str, keys: DataFrame) -> None:
            keys = keys.checkpoint()
            written[name] = (keys, keys.count())

        run_side_by_side([lambda n=n, k=k: materialize(n, k) for n, k in new.items()])
        found: dict[str, DataFrame] = {}
        for name, (keys, n) in written.items():
            if n == 0:
                continue
            deleted[name] = deleted[name].unionByName(keys) if name in deleted else keys
            for child, fk in _children(present, name):
                if fk.on_delete == "CASCADE":
                    hit = key_set(child, _matches(db[child], fk, keys))
                    found[child] = found[child].unionByName(hit) if child in found else hit
        new = {}
        for child, hit in found.items():
            hit = hit.distinct()
            if child in deleted:
                # NULL keys match NULL keys here, so a row without a key is added once, not every round.
                done = deleted[child].select(*[F.col(c).alias(f"_d_{c}") for c in pk(child)])
                cond = reduce(lambda a, b: a & b, [hit[c].eqNullSafe(done[f"_d_{c}"]) for c in pk(child)])
                hit = hit.join(done, cond, "left_anti")
            new[child] = hit
    return deleted


def upsert_by_either_key(target: DataFrame, batch: DataFrame, key: str, other: str, update_cols: Sequence[str],
                         order_col: str) -> DataFrame:
    """Merge ``batch`` into ``target``, which has two unique keys; a batch row may know a record by either.

    A batch row belongs to the record with its ``key``, else to the one with its ``other`` key (the lowest ``key`` if several have
    it). Both are looked up in ``target`` as it was before, so one batch row never decides where another belongs. A match overwrites
    ``update_cols`` only; of several rows for one record the last by ``order_col`` wins. Rows without a match are inserted
    whole, the last one of each ``key``. A NULL matches nothing.
    """
    by_key = target.select(F.col(key).alias("_key")).distinct()
    by_other = target.groupBy(F.col(other).alias("_other")).agg(F.min(key).alias("_owner"))
    found = batch.join(by_key, F.col(key) == F.col("_key"), "left").join(
        by_other, F.col(other) == F.col("_other"), "left").withColumn("_record", F.coalesce("_key", "_owner"))
    last = F.max_by(F.struct(*[F.col(c) for c in update_cols]), order_col).alias("_new")
    changes = found.filter("_record is not null").groupBy("_record").agg(last)
    inserted = latest_per_key(found.filter("_record is null").select(*target.columns, order_col), [key], [order_col])
    merged = target.join(changes, F.col(key) == F.col("_record"), "left")
    return merged.select(*[
        F.when(F.col("_record").isNotNull(), F.col("_new")[c]).otherwise(F.col(c)).alias(c) if c in update_cols else F.col(c)
        for c in target.columns]).unionByName(inserted.select(*target.columns))


def cascade_delete(db: dict[str, DataFrame], table: str, rows: DataFrame,
                   specs: dict[str, TableSpec] = SPECS) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete ``rows`` of ``table`` (matched on its primary key) and follow the foreign keys.

    CASCADE children are deleted with their parents, SET NULL children lose the reference, and a
    RESTRICT child that survives the delete blocks it. Returns (new db, blocked references); when
    anything blocks, the returned db is the input db unchanged. Deleted key sets travel between
    tables as semi-joins, and only the count of blocked references reaches the driver.
    """
    present = {n: s for n, s in specs.items() if n in db}

    def pk(name):
        return list(present[name].primary_key)

    def key_set(name: str, df: DataFrame) -> DataFrame:
        # A deleted row travels as its key and the columns its children refer to.
        needed = set(pk(name))
        for _, fk in _children(present, name):
            needed |= set(fk.parent_columns)
        return df.select(*sorted(needed)).distinct()

    checkpoint_dir(db[table].sparkSession)
    first = key_set(table, db[table].join(
        rows.select(*present[table].primary_key).distinct(), list(present[table].primary_key), "left_semi"))
    levels = _cascade_levels(present, table)
    deleted: dict[str, DataFrame] = {}
    if levels is not None:
        # Acyclic: a table's deleted keys are final once every parent's are, so each set is built
        # from its parents' written sets and checkpointed once; one level's tables run side by side.
        for level in levels:
            built = {}
            for name in level:
                parts = [first] if name == table else []
                for parent in deleted:
                    for child, fk in _children(present, parent):
                        if child == name and fk.on_delete == "CASCADE":
                            parts.append(key_set(name, _matches(db[name], fk, deleted[parent])))
                built[name] = reduce(DataFrame.unionByName, parts).distinct()

            def keep(name: str, keys: DataFrame) -> None:
                deleted[name] = keys.checkpoint()

            run_side_by_side([lambda n=n, k=k: keep(n, k) for n, k in built.items()])
    else:
        deleted = _cascade_fixpoint(present, db, table, first, key_set)

    def survivors(name):
        # A row goes when it is a deleted root row or any CASCADE reference of it names a deleted
        # parent, which also removes rows whose own key is NULL.
        df = db[name]
        if name == table:
            df = df.join(rows.select(*pk(name)).distinct(), pk(name), "left_anti")
        for parent, keys in deleted.items():
            for child, fk in _children(present, parent):
                if child == name and fk.on_delete == "CASCADE":
                    gone = keys.select(*[F.col(p).alias(c) for c, p in zip(fk.columns, fk.parent_columns)])
                    df = df.join(gone.distinct(), list(fk.columns), "left_anti")
        return df

    blocked_parts = []
    nulls: dict[str, list[ForeignKey]] = {}
    for parent in deleted:
        for child, fk in _children(present, parent):
            if fk.on_delete == "RESTRICT":
                hit = _matches(survivors(child), fk, deleted[parent])
                blocked_parts.append(hit.agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(child).alias("child_table"), F.lit(fk.name).alias("fk_name"),
                    F.lit(parent).alias("parent_table"), "rows").filter(F.col("rows") > 0))
            elif fk.on_delete == "SET NULL":
                nulls.setdefault(child, []).append((fk, parent))
    spark = db[table].sparkSession
    blocked = reduce(DataFrame.unionByName, blocked_parts) if blocked_parts else spark.createDataFrame(
        [], "child_table string, fk_name string, parent_table string, rows bigint")
    if blocked_parts and blocked.limit(1).count() > 0:
        return dict(db), blocked

    out = {}
    for name, df in db.items():
        if name not in present:
            out[name] = df
            continue
        kept = survivors(name)
        for fk, parent in nulls.get(name, []):
            gone = deleted[parent].select(*[F.col(p).alias(f"_g_{c}") for c, p in zip(fk.columns, fk.parent_columns)]) \
                .distinct().withColumn("_gone", F.lit(True))
            cond = reduce(lambda a, b: a & b, [kept[c] == gone[f"_g_{c}"] for c in fk.columns])
            kept = kept.join(gone, cond, "left").select(
                *[F.when(F.col("_gone"), F.lit(None).cast(kept.schema[c].dataType)).otherwise(F.col(c)).alias(c)
                  if c in fk.columns else F.col(c) for c in kept.columns])
        out[name] = kept
    return out, blocked


def cascade_rekey(db: dict[str, DataFrame], table: str, column: str, mapping: DataFrame,
                  specs: dict[str, TableSpec] = SPECS) -> tuple[dict[str, DataFrame], DataFrame]:
    """Rename keys of ``table.column`` by ``mapping`` (old, new) and carry them into ON UPDATE CASCADE children.

    The change follows ON UPDATE CASCADE references level by level, including the matching part of
    composite references, and renames each (table, column) once. A child that references a renamed
    key through a RESTRICT rule blocks the change; then the input db is returned unchanged with the
    blocking references.
    """
    present = {n: s for n, s in specs.items() if n in db}
    m = mapping.select(F.col("old").alias("_old"), F.col("new").alias("_new")).distinct()

    def rename(df, col):
        joined = df.join(m, df[col] == m["_old"], "left")
        return joined.select(*[F.coalesce(F.col("_new"), F.col(c)).alias(c) if c == col else F.col(c)
                               for c in df.columns])

    # Walk (table, column) pairs: a child column that follows the renamed one on update is renamed
    # too and passes the change on to its own children; composite references rename their part.
    blocked_parts, renamed = [], []
    todo, seen = [(table, column)], {(table, column)}
    while todo:
        parent, col = todo.pop(0)
        renamed.append((parent, col))
        for child, fk in _children(present, parent):
            if col not in fk.parent_columns:
                continue
            ref = fk.columns[fk.parent_columns.index(col)]
            if fk.on_update == "CASCADE":
                if (child, ref) not in seen:
                    seen.add((child, ref))
                    todo.append((child, ref))
            else:
                hit = db[child].join(m, db[child][ref] == m["_old"], "left_semi")
                blocked_parts.append(hit.agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(child).alias("child_table"), F.lit(fk.name).alias("fk_name"), "rows").filter(
                    F.col("rows") > 0))
    spark = db[table].sparkSession
    blocked = reduce(DataFrame.unionByName, blocked_parts) if blocked_parts else spark.createDataFrame(
        [], "child_table string, fk_name string, rows bigint")
    if blocked_parts and blocked.limit(1).count() > 0:
        return dict(db), blocked
    out = dict(db)
    for name, col in renamed:
        out[name] = rename(out[name], col)
    return out, blocked


TARGET_NAME = re.compile(r"[A-Za-z0-9_-]+")


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def copy_database(spark: SparkSession, db: dict[str, DataFrame], target_root: str, target: str) -> DataFrame:
    """Copy every table's structure and rows into ``target_root/target``; returns rows per table.

    The name must be 1 to 64 bytes of letters, digits, ``_`` and ``-``. If the target holds
    any table already, nothing is written and ``FileExistsError`` is raised.
    """
    if not TARGET_NAME.fullmatch(target or "") or len(target.encode("utf-8")) > 64:
        raise ValueError(f"invalid target database name: {target!r}")
    base = f"{target_root.rstrip('/')}/{target}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(base)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(folder) and len(files.listStatus(folder)):
        raise FileExistsError(f"target {target!r} already holds tables")
    written = write_observed(db, lambda name, df: df.write.mode("errorifexists").parquet(f"{base}/{name}"))
    return spark.createDataFrame([(n, written[n]["rows"]) for n in db], "table_name string, rows bigint")


def rows_and_checksum(name: str, df: DataFrame) -> list[F.Column]:
    return [F.count(F.lit(1)).alias("rows"), table_checksum(df).alias("checksum")]


def write_observed(db: dict[str, DataFrame], write: Callable[[str, DataFrame], None],
                   metrics: Callable[[str, DataFrame], list[F.Column]] = rows_and_checksum
                   ) -> dict[str, dict[str, object]]:
    """Write every table with ``write(name, df)`` side by side; per table the ``metrics`` of the rows written.

    The figures (by default row count and checksum) are aggregates observed on the rows as the
    write passes them, so no table is read a second time to count it. Only these few numbers per
    table reach the driver.
    """
    seen: dict[str, Observation] = {}

    def one(name: str, df: DataFrame) -> None:
        seen[name] = Observation(f"written_{name}")
        write(name, df.observe(seen[name], *metrics(name, df)))

    run_side_by_side([lambda n=n, d=d: one(n, d) for n, d in db.items()])
    return {name: obs.get for name, obs in seen.items()}


def table_checksum(df: DataFrame) -> F.Column:
    """Order-independent checksum of all rows: the exact sum of a 64-bit hash of each row, as text."""
    row_hash = F.xxhash64(*[part for c in df.columns for part in (F.col(c), F.col(c).isNull())]).cast("decimal(38,0)")
    return F.coalesce(F.sum(row_hash), F.lit(0).cast("decimal(38,0)")).cast("string")


def snapshot_name(as_of) -> str:
    stamp = str(as_of).replace("-", "").replace(":", "").replace(" ", "_").replace("T", "_")
    return stamp[:15]


SNAPSHOT_FORMATS = {"parquet": "zstd", "json": "gzip"}  # format -> default compression
# Text snapshots keep timestamps to the microsecond (the JSON default stops at milliseconds).
JSON_TIME_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                     "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def export_snapshot(spark: SparkSession, db: dict[str, DataFrame], root: str, as_of,
                    compression: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Write every table compressed under ``root/<yyyyMMdd_HHmmss>`` and a manifest last.

    ``fmt`` is ``parquet`` (zstd by default) or ``json`` (gzip by default, one JSON object per
    line). The manifest holds per table its row count, an order-independent checksum, the format
    and the table's exact schema, so text exports read back to the same types. Counts and
    checksums are observed while writing. Returns the manifest's table name, snapshot, rows and
    checksum. An existing snapshot folder is never overwritten (``FileExistsError``).
    """
    if fmt not in SNAPSHOT_FORMATS:
        raise ValueError(f"unknown snapshot format {fmt!r}; use one of {sorted(SNAPSHOT_FORMATS)}")
    codec = compression or SNAPSHOT_FORMATS[fmt]
    name = snapshot_name(as_of)
    folder = f"{root.rstrip('/')}/{name}"
    if _exists(spark, f"{folder}/_manifest"):
        raise FileExistsError(f"snapshot {folder} already exists")
    options = {"compression": codec, **(JSON_TIME_OPTIONS if fmt == "json" else {})}
    written = write_observed(db, lambda table, df: df.write.mode("errorifexists").options(**options).format(
        fmt).save(f"{folder}/{table}"))
    manifest = spark.createDataFrame(
        [(t, name, written[t]["rows"], written[t]["checksum"], fmt, db[t].schema.json()) for t in db],
        "table_name string, snapshot string, rows bigint, checksum string, format string, schema_json string")
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/_manifest")
    return spark.read.parquet(f"{folder}/_manifest").select("table_name", "snapshot", "rows", "checksum")


def restore_snapshot(spark: SparkSession, folder: str, specs: dict[str, TableSpec] = SPECS
                     ) -> tuple[dict[str, DataFrame], DataFrame]:
    """Read a snapshot back with declared types and check it against its manifest.

    Returns (tables, check) where check has per manifest table the manifest count, the count
    read and ``ok`` (counts and recomputed checksum equal). A missing table reads as NULL, not ok.
    JSON tables are read with the schema the manifest recorded, never by inference.
    """
    manifest = spark.read.parquet(f"{folder.rstrip('/')}/_manifest")
    described = "format" in manifest.columns
    listing = manifest.select("table_name", *(["format", "schema_json"] if described else [])).collect()
    tables, parts = {}, []
    for entry in listing:
        n = entry["table_name"]
        path = f"{folder.rstrip('/')}/{n}"
        try:
            if described and entry["format"] == "json":
                df = spark.read.schema(T.StructType.fromJson(json.loads(entry["schema_json"]))).options(
                    **JSON_TIME_OPTIONS).json(path)
            else:
                df = spark.read.parquet(path)
        except AnalysisException:
            parts.append(spark.range(1).select(F.lit(n).alias("table_name"), F.lit(None).cast("bigint")
                                               .alias("rows_read"), F.lit(None).cast("string").alias("_sum")))
            continue
        if n in specs:
            declared = {f.name: f.dataType for f in specs[n].schema.fields}
            df = df.select(*[F.col(c).cast(declared[c]).alias(c) if c in declared and df.schema[c].dataType !=
                             declared[c] else F.col(c) for c in df.columns])
        tables[n] = df
        parts.append(df.agg(F.count(F.lit(1)).alias("rows_read"), table_checksum(df).alias("_sum")).select(
            F.lit(n).alias("table_name"), "rows_read", "_sum"))
    read = reduce(DataFrame.unionByName, parts)
    check = manifest.join(read, "table_name", "left").select(
        "table_name", F.col("rows").alias("rows_manifest"), "rows_read",
        F.coalesce((F.col("rows") == F.col("rows_read")) & (F.col("checksum") == F.col("_sum")), F.lit(False))
        .alias("ok"))
    return tables, check


BACKUP_TABLES = ("patient", "slip", "bill")


def tenant_backup(db: dict[str, DataFrame], tenant: DataFrame, root: str, as_of,
                  tables: Sequence[str] = BACKUP_TABLES) -> DataFrame:
    """Export each active tenant's own rows of ``tables`` to a folder per tenant; returns a step log.

    Rows are written under ``root/<stamp>/tenant_id=<id>/table_name=<table>`` by one partitioned write per
    table. The log has one row per active tenant and table with the rows written (0 allowed). Another run with the same
    ``as_of`` replaces what it writes.
    """
    active = tenant.filter(F.col("tenant_status") == "active").select("tenant_id").distinct()
    folder = f"{root.rstrip('/')}/{snapshot_name(as_of)}"
    parts = []
    for name in tables:
        own = db[name].join(active, "tenant_id", "left_semi")
        rebalanced(own.withColumn("table_name", F.lit(name)), "tenant_id").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("tenant_id", "table_name").parquet(folder)
        counts = own.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(active.join(counts, "tenant_id", "left").select(
            "tenant_id", F.lit(name).alias("table_name"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.lit("ok").alias("status")))
    return reduce(DataFrame.unionByName, parts)


def latest_versions(df: DataFrame, key: str, order: Sequence[str] = ("updated_at", "created_at")) -> DataFrame:
    """One row per key: the latest by ``order`` (NULL lowest); rows equal in every column count once."""
    return latest_per_key(df, [key], list(order))


SLIP_TYPES = ("OPD", "INDOOR", "EMERGENCY", "PROCEDURE", "LAB")
SYNC_STATUSES = ("pending", "synced", "failed", "skipped", "disabled")
SLIP_REQUIRED = ("slip_id", "tenant_id", "slip_uuid", "slip_mrid", "created_at")


def clean_slips(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a raw slip feed into (clean, quarantine).

    Slip type is canonicalized upper-case and trimmed, sync status lower-case and trimmed. A row
    is quarantined, with its first broken rule as ``reason``, when a required column is NULL or an
    enum value is unknown. Clean rows keep one row per ``slip_id``: the latest ``updated_at``,
    then ``created_at``; exact repeats count once.
    """
    canon = raw.withColumns({
        "slip_type": canon_upper(F.col("slip_type")),
        "fbr_sync_status": canon_lower(F.col("fbr_sync_status")),
    })
    reason = None
    for c in SLIP_REQUIRED:
        cond = F.col(c).isNull()
        reason = F.when(cond, F.lit(f"null_{c}")) if reason is None else reason.when(cond, F.lit(f"null_{c}"))
    reason = reason.when(~F.coalesce(F.col("slip_type").isin(*SLIP_TYPES), F.lit(False)), F.lit("bad_slip_type")) \
        .when(~F.coalesce(F.col("fbr_sync_status").isin(*SYNC_STATUSES), F.lit(False)), F.lit("bad_sync_status"))
    tagged = canon.withColumn("_reason", reason)
    good = tagged.filter(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    clean = latest_versions(good, "slip_id")
    return clean, bad


PLAIN_IN_PATHS = " !$&()+,-.;<>@_`|}~"  # signs that Spark leaves as they are in a partition's folder name


def merge_latest_into(spark: SparkSession, feed: DataFrame, path: str, key: str,
                      order: Sequence[str] = ("updated_at", "created_at"), partition_col: str = "tenant_id"
                      ) -> DataFrame:
    """Upsert ``feed`` into the table at ``path``: one row per ``key``, the latest version by ``order`` winning.

    The table is partitioned by ``partition_col``. Partitions that the feed names, and those that hold an older
    version of one of its keys, are merged with the feed and replaced by a dynamic partition overwrite; other
    tenants are never rewritten. A partition whose last key moved away is left with no rows. The merged rows are first
    written to the shared checkpoint folder, so overwriting the partitions read is safe and a lost
    executor recomputes from the checkpoint, not from the half-replaced table.
    """
    stored = spark.read.schema(feed.schema)
    left_empty = []
    if _exists(spark, path):
        whole = stored.parquet(path)
        touched = feed.select(partition_col).union(
            whole.select(key, partition_col).join(feed.select(key), key, "left_semi").select(partition_col)).distinct().checkpoint()
        current = whole.join(touched, partition_col, "left_semi").select(*feed.columns)
        merged = latest_per_key(current.unionByName(feed), [key], list(order))
    else:
        merged = latest_per_key(feed, [key], list(order))
    merged = merged.checkpoint()
    if _exists(spark, path):
        filled = merged.select(F.col(partition_col).alias("_filled")).distinct()
        left_empty = [r[0] for r in touched.join(filled, F.col(partition_col) == F.col("_filled"), "left_anti").collect()]
    rebalanced(merged, partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_col).parquet(path)
    for value in left_empty:
        merged.drop(partition_col).limit(0).write.mode("overwrite").parquet(
            f"{path}/{partition_col}={quote(str(value), safe=PLAIN_IN_PATHS)}")
    return stored.parquet(path).select(*feed.columns)


def write_clean_slips(raw: DataFrame, clean_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean slip table (partitioned by tenant) and the quarantine table; rerunning replaces both."""
    clean, bad = clean_slips(raw)
    rebalanced(clean, "tenant_id").write.mode("overwrite").partitionBy("tenant_id").parquet(clean_path)
    bad.write.mode("overwrite").parquet(quarantine_path)
    spark = raw.sparkSession
    return spark.read.parquet(clean_path).select(*clean.columns), spark.read.parquet(quarantine_path)


ASSIGN_IDS_SQL = """
WITH n AS (SELECT DISTINCT * EXCLUDE (patient_id) FROM patient
           WHERE tenant_id = (SELECT min(tenant_id) FROM patient))
SELECT patient_mrid, created_at,
       (SELECT max(patient_id) FROM patient) + row_number() OVER (ORDER BY created_at, patient_mrid) AS new_id
FROM n
"""

EVOLVE_TABLE_SQL = """
SELECT tenant_id, current_plan_id, CAST(NULL AS VARCHAR) AS license_key, subscription_auto_renew FROM tenant
"""

TENANT_SCOPE_SQL = """
WITH ids AS (SELECT DISTINCT tenant_id FROM tenant WHERE tenant_status = 'active')
SELECT 'tenant' AS table_name, tenant_id, count(*) AS rows FROM tenant WHERE tenant_id IN (FROM ids) GROUP BY 2
UNION ALL SELECT 'patient', tenant_id, count(*) FROM patient WHERE tenant_id IN (FROM ids) GROUP BY 2
UNION ALL SELECT 'slip', tenant_id, count(*) FROM slip WHERE tenant_id IN (FROM ids) GROUP BY 2
UNION ALL SELECT 'bill', tenant_id, count(*) FROM bill WHERE tenant_id IN (FROM ids) GROUP BY 2
"""

BILL_MERGE_LATEST_SQL = """
SELECT bill_id, tenant_id, bill_uuid, slip_uuid, discharge_date, fbr_sync_status, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY bill_id ORDER BY updated_at DESC NULLS LAST,
                                                          created_at DESC NULLS LAST) AS rn
      FROM (SELECT DISTINCT * FROM bill))
WHERE rn = 1
"""

INGEST_SLIP_FEED_SQL = """
WITH c AS (SELECT * REPLACE (upper(trim(slip_type)) AS slip_type, lower(trim(fbr_sync_status)) AS fbr_sync_status)
           FROM slip),
g AS (SELECT DISTINCT * FROM c
      WHERE slip_id IS NOT NULL AND tenant_id IS NOT NULL AND slip_uuid IS NOT NULL AND slip_mrid IS NOT NULL
        AND created_at IS NOT NULL AND slip_type IN ('OPD', 'INDOOR', 'EMERGENCY', 'PROCEDURE', 'LAB')
        AND fbr_sync_status IN ('pending', 'synced', 'failed', 'skipped', 'disabled'))
SELECT slip_id, tenant_id, slip_uuid, slip_mrid, slip_type, fbr_sync_status, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY slip_id ORDER BY updated_at DESC NULLS LAST,
                                                          created_at DESC NULLS LAST) AS rn FROM g)
WHERE rn = 1
"""


def _per_table_counts_sql(names, extra: str = "") -> str:
    return "\nUNION ALL\n".join(f"SELECT '{n}' AS table_name, count(*) AS rows{extra} FROM {n}" for n in names)


COPY_DATABASE_SQL = _per_table_counts_sql(CORE_TABLES)

RESTORE_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows_manifest, count(*) AS rows_read, true AS ok FROM {n}"
    for n in CORE_TABLES)

TENANT_BACKUP_SQL = "\nUNION ALL\n".join(
    f"SELECT t.tenant_id, '{n}' AS table_name, (SELECT count(*) FROM {n} x WHERE x.tenant_id = t.tenant_id) AS rows, "
    f"'ok' AS status FROM tenant t WHERE t.tenant_status = 'active'" for n in BACKUP_TABLES)
