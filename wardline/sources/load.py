"""Reading tables: raw scans for reports and the typed, spec-driven load.

Reports read tables exactly as stored (their rules compare text as stored), so
``read_table`` is a plain Parquet scan that Catalyst prunes and filters. The
typed load (``load_table``) casts to the declared schema, canonicalizes enum
spelling and fills columns absent from the source with their declared defaults.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.sources.catalog import CORE_TABLES, SPECS, TableSpec


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table as written."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def canonical_enum(col: Column, allowed: tuple[str, ...]) -> Column:
    """Map any case or padding of an allowed value to its declared spelling; other values stay as they are."""
    pairs = []
    for value in allowed:
        pairs += [F.lit(value.lower()), F.lit(value)]
    return F.coalesce(F.create_map(*pairs)[F.lower(F.trim(col))], col)


def conform(df: DataFrame, spec: TableSpec, canonicalize: bool = True) -> DataFrame:
    """Cast present columns to their declared types, fill absent ones with defaults, order as declared.

    Values that cannot be cast become NULL (``try_cast``); present NULLs stay NULL. Columns the
    spec does not declare are kept after the declared ones.
    """
    present = set(df.columns)
    cols = []
    for field in spec.schema.fields:
        dtype = field.dataType.simpleString()
        if field.name in present:
            col = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                col = col.try_cast(dtype)
            if canonicalize and field.name in spec.enums:
                col = canonical_enum(col, spec.enums[field.name])
        else:
            default = spec.defaults.get(field.name)
            col = (F.expr(default) if default is not None else F.lit(None)).cast(dtype)
        cols.append(col.alias(field.name))
    extra = [F.col(c) for c in df.columns if c not in {f.name for f in spec.schema.fields}]
    return df.select(*cols, *extra)


def load_table(
    spark: SparkSession,
    source: str,
    spec: TableSpec,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    canonicalize: bool = True,
) -> DataFrame:
    """Typed scan of one table from Parquet, CSV, JSON or JDBC.

    CSV is read as text with a header and cast by name, so no type inference pass runs.
    JSON keeps only the field names it finds (values read as text) so that absent fields can
    take defaults while explicit nulls stay NULL. For JDBC, ``source`` is the table name and
    ``options`` carry the connection.
    """
    options = dict(options or {})
    reader = spark.read.options(**options)
    if fmt == "parquet":
        raw = reader.parquet(source)
    elif fmt == "csv":
        raw = reader.option("header", "true").option("inferSchema", "false").csv(source)
    elif fmt == "json":
        raw = reader.option("primitivesAsString", "true").json(source)
    elif fmt == "jdbc":
        raw = reader.format("jdbc").option("dbtable", source).load()
        raw = raw.toDF(*[c.lower() for c in raw.columns])
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return conform(raw, spec, canonicalize=canonicalize)


def load_all_tables(
    spark: SparkSession,
    root: str,
    names: Iterable[str] = CORE_TABLES,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Typed load of every named table found under ``root`` (``<root>/<name>.<fmt>``)."""
    ext = {"parquet": "parquet", "csv": "csv", "json": "json"}.get(fmt, fmt)
    return {
        name: load_table(spark, f"{root.rstrip('/')}/{name}.{ext}", SPECS[name], fmt, options)
        for name in names
    }
