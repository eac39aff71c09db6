"""General store: the movement ledger and the stateful low-stock alert step.

The ledger carries each item's balance and last purchase through its signed movements.
Both are computed per sampled range of (item, time) (see :func:`running_sum` and
:func:`carry_forward`), so an item that moves a third of all stock, even on one day,
is still split across tasks.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.common import carry_forward, range_buckets, running_sum

PURCHASE = "PURCHASE"


def inventory_ledger(items: DataFrame, movements: DataFrame) -> DataFrame:
    """Quantity before and after each signed movement, with the item's last purchase date and price so far.

    ``items`` gives (tenant_id, item_id, item_quantity) as the opening balance; ``movements`` holds
    (movement_id, tenant_id, item_id, ts, transaction_type, quantity_change, unit_cost). Movements
    apply in order of ``ts`` then ``movement_id``; the last purchase is the latest PURCHASE movement
    at or before the row.
    """
    key = ["tenant_id", "item_id"]
    order = ["ts", "movement_id"]
    # One set of sampled ranges over (item, time), written once, serves both ordered passes.
    rows = range_buckets(movements, key, order).withColumnRenamed("_bucket", "_rb")
    summed = running_sum(rows, key, order, F.col("quantity_change").cast("bigint"), F.col("_rb"), "_cum")
    purchase = F.when(F.col("transaction_type") == PURCHASE, F.struct(
        F.col("ts").alias("at"), F.col("movement_id").cast("bigint").alias("movement_id"),
        F.col("unit_cost").cast("decimal(10,2)").alias("price")))
    rows = carry_forward(summed, key, order, purchase, F.col("_rb"), "_last").drop("_rb")
    last = F.col("_last")
    opening = items.select(*key, F.col("item_quantity").cast("bigint").alias("_open"))
    rows = rows.join(opening, key, "left")
    after = F.coalesce(F.col("_open"), F.lit(0)) + F.col("_cum")
    return rows.select(
        "movement_id", "tenant_id", "item_id", "ts", "transaction_type", "quantity_change",
        (after - F.col("quantity_change")).alias("quantity_before"), after.alias("quantity_after"),
        F.to_date(last.getField("at")).alias("last_purchase_date"), last.getField("price").alias("last_purchase_price"),
    )


ALERT_SCHEMA = ("tenant_id string, item_id bigint, alert_at timestamp_ntz, transaction_id bigint, balance bigint, "
                "reorder_level int")
# Times are microseconds; the arrays hold the movements that earlier ones may still come before.
ALERT_STATE = "balance long, last_alert long, at array<long>, ids array<long>, changes array<long>, levels array<int>"


def alert_step(cooldown: pd.Timedelta, wait: pd.Timedelta):
    """The per-item state step of the alert stream, for ``applyInPandasWithState`` with event-time timers.

    Movements wait in the state until the watermark, or a movement of the same item, is ``wait`` past them, and are then applied in
    order of time and id. One that leaves the balance at or below its reorder level raises an alert unless the last alert was
    less than ``cooldown`` earlier. A movement that comes too late to be put in order still changes the balance, but raises no
    alert in the past.
    """
    quiet, patience = (int(t.total_seconds() * 1e6) for t in (cooldown, wait))

    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        balance, last, *held = state.get if state.exists else (0, None, [], [], [], [])
        waiting = list(zip(*held, strict=True))
        for frame in batches:
            levels = frame["reorder_level"].astype(object).where(frame["reorder_level"].notna(), None)
            waiting += [(int(at), int(movement), int(change), None if level is None else int(level)) for at, movement, change, level
                        in zip(frame["at"], frame["transaction_id"], frame["quantity_change"], levels, strict=True)]
        waiting.sort(key=lambda m: m[:2])
        settled = max(state.getCurrentWatermarkMs() * 1000, waiting[-1][0] - patience if waiting else 0)
        ready = bisect_right(waiting, settled, key=lambda m: m[0])
        alerts = []
        for at, movement, change, level in waiting[:ready]:
            balance += change
            if level is not None and balance <= level and (last is None or at - last >= quiet):
                alerts.append((*key, pd.Timestamp(at, unit="us"), movement, balance, level))
                last = at
        rest = waiting[ready:]
        state.update((balance, last, *(list(column) for column in (zip(*rest, strict=True) if rest else ([],) * 4))))
        if rest:
            state.setTimeoutTimestamp(max(rest[0][0] // 1000, state.getCurrentWatermarkMs()) + 1)
        yield pd.DataFrame(alerts, columns=[field.split()[0] for field in ALERT_SCHEMA.split(", ")])

    return step
