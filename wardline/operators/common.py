"""DataFrame building blocks shared by the operators.

``latest_per_key`` keeps the newest row per key with an aggregate (``max`` over
a struct) rather than a sorted window: it combines map-side, so a key holding a
third of all rows is reduced on every executor before the shuffle instead of
landing whole on one task.

``ordered_number`` numbers rows within a group in a stated order without
sorting the whole group in one task: rows are counted per group and bucket (a
value that rises with the order, such as a date), a running total over those
counts gives each bucket its offset, and only the rows of one bucket are sorted
together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.session import checkpoint_dir


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest by ``order`` (NULL lowest), ties broken by the other columns."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]).alias("_row")
    best = df.groupBy(*keys).agg(F.max(packed).alias("_row"))
    return best.select(*keys, *[F.col("_row").getField(c).alias(c) for c in order + rest]).select(*df.columns)


def null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def ordered_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence,
    bucket: Column | None = None,
    out: str = "number",
) -> DataFrame:
    """Add ``out`` = 1, 2, ... within each group in ``order_cols`` order (ascending, NULL first).

    ``bucket`` must never decrease along ``order_cols`` within a group (for example the date of a
    leading timestamp). Only one bucket's rows are sorted together; bucket offsets come from a
    running total over per-bucket counts. Without a ``bucket``, rows are range-partitioned on
    the group and order columns from a sample, and the partition is the bucket: ranges are
    balanced even when one group or one day holds a third of all rows, as long as the order
    ends in a unique column. The rows with their partition are checkpointed (the session's
    checkpoint folder must be set), so counting and numbering read one fixed assignment.
    """
    group_cols = list(group_cols)
    if bucket is None:
        b = range_buckets(df, group_cols, order_cols)
    else:
        b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy(F.col("_bucket").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    keys = group_cols + ["_bucket"]
    o = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in keys], "_off")
    cond = F.lit(True)
    for c in keys:
        cond = cond & b[c].eqNullSafe(o[f"_o_{c}"])
    joined = b.join(o, cond, "inner").drop(*[f"_o_{c}" for c in keys])
    inner = Window.partitionBy(*keys).orderBy(*[_as_col(c) for c in order_cols])
    return joined.withColumn(out, F.row_number().over(inner) + F.col("_off")).drop("_bucket", "_off")


def _attach(b: DataFrame, per_bucket: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join per-(group, bucket) columns back onto rows, matching NULL keys to NULL keys."""
    o = per_bucket.select(*[F.col(c).alias(f"_o_{c}") for c in keys],
                          *[c for c in per_bucket.columns if c not in keys])
    cond = F.lit(True)
    for c in keys:
        cond = cond & b[c].eqNullSafe(o[f"_o_{c}"])
    return b.join(o, cond, "inner").drop(*[f"_o_{c}" for c in keys])


def carry_forward(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence,
    value: Column,
    bucket: Column | None,
    out: str,
) -> DataFrame:
    """Add ``out`` = the last non-NULL ``value`` among the group's rows up to and including this one.

    An as-of lookup without sorting a group whole: each bucket's last value comes from an
    aggregate, a small window over buckets carries it forward, and only one bucket's rows are
    sorted together. ``bucket`` must not decrease along ``order_cols`` within a group; None means
    sampled ranges, as in :func:`ordered_number`.
    """
    group_cols = list(group_cols)
    order = [_as_col(c).alias(f"_k{i}") for i, c in enumerate(order_cols)]
    if bucket is None:
        b = range_buckets(df.withColumn("_v", value), group_cols, order_cols)
    else:
        b = df.withColumns({"_bucket": bucket, "_v": value})
    keys = group_cols + ["_bucket"]
    lasts = b.groupBy(*keys).agg(
        F.max_by("_v", F.when(F.col("_v").isNotNull(), F.struct(*order))).alias("_last"))
    before = Window.partitionBy(*group_cols).orderBy(F.col("_bucket").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    carried = lasts.select(*keys, F.last("_last", ignorenulls=True).over(before).alias("_carry"))
    joined = _attach(b, carried, keys)
    inner = Window.partitionBy(*keys).orderBy(*[_as_col(c) for c in order_cols]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return joined.withColumn(out, F.coalesce(F.last("_v", ignorenulls=True).over(inner), F.col("_carry"))) \
        .drop("_bucket", "_v", "_carry")


def next_in_order(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence,
    values: dict[str, Column],
    bucket: Column | None,
) -> DataFrame:
    """Add each named expression of ``values`` as taken on the group's next row in order (NULL on the last).

    A ``lead`` without sorting a group whole: inside a bucket the next row comes from a window over
    that bucket; the last row of a bucket takes the first row of the next non-empty bucket, found
    with a small window over per-bucket minima. ``bucket`` must not decrease along ``order_cols``;
    None means sampled ranges, as in :func:`ordered_number`.
    """
    group_cols = list(group_cols)
    order = [_as_col(c).alias(f"_k{i}") for i, c in enumerate(order_cols)]
    b = range_buckets(df, group_cols, order_cols) if bucket is None else df.withColumn("_bucket", bucket)
    b = b.withColumn("_first", F.struct(*order, *[v.alias(k) for k, v in values.items()]))
    keys = group_cols + ["_bucket"]
    firsts = b.groupBy(*keys).agg(F.min("_first").alias("_first"))
    buckets = Window.partitionBy(*group_cols).orderBy(F.col("_bucket").asc_nulls_first())
    following = firsts.select(*keys, F.lead("_first").over(buckets).alias("_next_first"))
    joined = _attach(b.drop("_first"), following, keys)
    inner = Window.partitionBy(*keys).orderBy(*[_as_col(c) for c in order_cols])
    has_next = F.lead(F.lit(1)).over(inner).isNotNull()
    return joined.withColumns({
        k: F.when(has_next, F.lead(v).over(inner)).otherwise(F.col("_next_first").getField(k))
        for k, v in values.items()
    }).drop("_bucket", "_next_first")


def rebalanced(df: DataFrame, *cols: str) -> DataFrame:
    """``df`` redistributed by ``cols`` ahead of a write partitioned by them.

    Without it every task writes one file per partition value it holds (tasks x values files).
    The rebalance lets adaptive execution size the tasks and split a value holding many rows,
    so each folder gets a few full files and no task writes a hot tenant alone.
    """
    return df.hint("rebalance", *cols)


def range_buckets(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence) -> DataFrame:
    """``df`` range-partitioned on group and order columns from a sample, with the partition as ``_bucket``.

    Written once to the checkpoint folder, so every later use reads the same assignment.
    """
    checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*[_as_col(c) for c in group_cols], *[_as_col(c) for c in order_cols])
    return ranged.withColumn("_bucket", F.spark_partition_id()).checkpoint()


def running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence,
    value: Column,
    bucket: Column | None = None,
    out: str = "running",
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the group's rows up to and including this one, in ``order_cols`` order.

    Like :func:`ordered_number`, one group is never sorted whole: per-bucket totals are summed in a
    small window over buckets, and only one bucket's rows are sorted together. ``bucket`` must not
    decrease along ``order_cols`` within a group; without one, buckets are sampled ranges of the
    group and order columns, as in :func:`ordered_number`.
    """
    return running_sums(df, group_cols, order_cols, {out: value}, bucket)


def running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence,
    values: dict[str, Column],
    bucket: Column | None = None,
) -> DataFrame:
    """Several running sums over one order in one pass, each named by its key in ``values``; see :func:`running_sum`."""
    group_cols = list(group_cols)
    parts = {f"_v{i}": value for i, value in enumerate(values.values())}
    if bucket is None:
        b = range_buckets(df.withColumns(parts), group_cols, order_cols)
    else:
        b = df.withColumns({"_bucket": bucket, **parts})
    keys = group_cols + ["_bucket"]
    totals = b.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in parts])
    before = Window.partitionBy(*group_cols).orderBy(F.col("_bucket").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    joined = _attach(b, totals.select(*keys, *[F.sum(v).over(before).alias(f"_off{v}") for v in parts]), keys)
    inner = Window.partitionBy(*keys).orderBy(*[_as_col(c) for c in order_cols]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return joined.withColumns({
        out: F.coalesce(F.col(f"_off{v}"), F.lit(0)) + F.sum(v).over(inner) for out, v in zip(values, parts, strict=True)
    }).drop("_bucket", *parts, *[f"_off{v}" for v in parts])


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node of an undirected graph with the lowest node id reachable from it.

    Each round takes the lowest label among a node's neighbours, then jumps each label to its
    own label (pointer jumping), which roughly halves path lengths per round. The edge list is
    written to the checkpoint folder once and each round's labels are checkpointed, so a round
    reads two materialized tables instead of replaying the whole lineage, and a lost executor
    recomputes one round at most. The loop ends when no label changes; only that count reaches
    the driver.
    """
    checkpoint_dir(edges.sparkSession)
    both = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).unionByName(
        edges.select(F.col(dst).alias("u"), F.col(src).alias("v"))).distinct().checkpoint()
    labels = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("label")).withColumnRenamed(
        "u", "node").checkpoint()
    while True:
        neighbour = both.join(labels.withColumnRenamed("node", "v"), "v").groupBy("u").agg(
            F.min("label").alias("nl")).withColumnRenamed("u", "node")
        step = labels.join(neighbour, "node", "left").select(
            "node", F.least("label", F.coalesce("nl", "label")).alias("label"))
        jumped = step.join(step.select(F.col("node").alias("label"), F.col("label").alias("ll")), "label", "left")
        new = jumped.select("node", F.least("label", F.coalesce("ll", "label")).alias("label")).checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").filter(
            F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels
