"""Row-set comparison of a Spark result with DuckDB SQL over the same stored tables."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

TABLES = ("tenant", "subscription_plan", "tenant_subscription", "patient", "slip", "bill", "medicine",
          "pharmacy_stock", "pharmacy_dispensing", "purchase_orders", "campaign", "campaign_queue",
          "campaign_triggers", "patient_event", "prescriptions", "inventory_transactions", "events")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows(values) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in values), key=repr)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], rows(cur.fetchall())


def assert_same(df, root: str, sql: str) -> None:
    cols, want = duckdb_rows(root, sql)
    got = rows(df.select(*cols).collect())
    assert len(got) == len(want)
    assert got == want
