"""How filters interact: what each removes, in every order in which they could run.

Documents with the same failures leave at the same step, so they are counted by their set of failures first. A mask
matrix (0 where a set fails a filter, infinite where it passes) and a matrix with each filter's position in each order
combine by minimum: the result is the step at which a set leaves under an order. Scattering the counts over these steps
gives all figures of all orders at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm._surface import INNER_BYTE, UPPER, distinct_in_row
from wardline.llm._text import SPACE, blocks, map_texts, row_sums, runs, text_bytes

SIGNS = np.zeros(256, dtype=bool)
SIGNS[list(b"#$%&*|")] = True
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_UPPER_PERCENT = 10
COPY = 1 << 4  # the bit of a text that a lower id has too; the bits before it are the surface filters'


def surface_failures(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The key, ``failed`` and ``content`` (the text's SHA-256) of every whole text; a null text reads as empty.

    Bits of ``failed``, from the lowest: under 100 words; under 80 % of the words distinct; over 10 % of the characters in
    A-Z; one of ``#$%&*|``.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            data, bounds = text_bytes(texts)
            words = runs(texts, SPACE)
            distinct = distinct_in_row(words.codes, words.rows, len(words.values))
            tests = [
                words.counts < MIN_WORDS,
                100 * distinct < MIN_DISTINCT_PERCENT * words.counts,
                100 * row_sums(UPPER[data], bounds) > MAX_UPPER_PERCENT * row_sums(~INNER_BYTE[data], bounds),
                row_sums(SIGNS[data], bounds) > 0,
            ]
            failed = sum(test.astype(np.int32) << i for i, test in enumerate(tests))
            content = [hashlib.sha256(data[a:b]).digest() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(failed, pa.int32()), pa.array(content, pa.binary())], ["id", "failed", "content"])

    return map_texts(docs, key, text, judge, "failed int, content binary")


def count_failures(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """How many documents of each part have each set of failures: ``part``, ``failed``, ``n``, ``good`` and ``toxic``.

    To the bits of ``surface_failures`` comes ``COPY``, for a text that a document with a lower id has too. A null part is
    the empty string. ``good`` and ``toxic`` count the documents labelled so. A null id is neither lower nor higher than
    another. Rows that share an id are all counted. Copies are counted by text before they meet, so a text that many documents
    share costs a few rows.
    """
    known = labels.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    keyed = docs.select(F.struct("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part")).alias("key"), "text")
    kind = ["part", "failed", "good", "toxic"]
    documents = surface_failures(keyed, "key").select("key.*", "failed", "content").join(known, "doc_id", "left").fillna(
        False, ["good", "toxic"]).groupBy("doc_id", "content", *kind).agg(F.count(F.lit(1)).alias("n"))
    texts = documents.groupBy("content", *kind, F.isnull("doc_id").alias("unnamed")).agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("first"), F.min_by("n", "doc_id").alias("of_first"))
    lowest = F.min("first").over(Window.partitionBy("content"))
    later = F.when(F.col("unnamed"), 0).when(F.col("first") == lowest, F.col("n") - F.col("of_first")).otherwise(F.col("n"))
    split = texts.withColumn("later", later).select(*kind, F.explode(F.array(
        F.struct((F.col("failed") + COPY).alias("set"), F.col("later").alias("n")),
        F.struct(F.col("failed").alias("set"), (F.col("n") - F.col("later")).alias("n")))).alias("c"))
    return split.groupBy("part", F.col("c.set").alias("failed")).agg(
        F.sum("c.n").alias("n"), F.sum(F.when(F.col("good"), F.col("c.n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("c.n")).otherwise(0)).alias("toxic"))


def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All orders, each filter's position in them, and ``steps[set, order]``, which is ``filters`` for a set never removed."""
    orders = np.array(list(permutations(range(filters))))
    position = np.argsort(orders, axis=1)
    fails = np.arange(1 << filters)[:, None] >> np.arange(filters) & 1
    mask = np.where(fails == 1, 0, filters)
    return orders, position, np.minimum((mask[:, None, :] + position[None]).min(axis=2), filters)


def audit_filters(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """What every filter does at its step, for each part and each order of the filters.

    ``counts`` has the columns of ``count_failures``, bit i of ``failed`` standing for ``names[i]``. The number of orders is
    the factorial of the number of filters, so this is for about seven at most. Returns ``part``, ``filter_order`` (the
    names joined), ``step`` from 1, and counts of documents: ``kept`` after the step, ``removed`` at it, ``redundant``
    (failing its filter but gone before), ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost``
    (removed here and labelled so), and ``shapley`` (what its filter removes, summed over all orders). An empty table gives
    no rows.
    """
    names = list(names)
    size = len(names)

    def work(rows: pa.Table) -> pa.Table:
        orders, position, steps = removal_steps(size)
        every = np.arange(len(orders))
        failed = rows.column("failed").to_numpy()

        def scatter(column: str) -> tuple[np.ndarray, np.ndarray]:
            weight = np.zeros(1 << size, dtype=np.int64)
            np.add.at(weight, failed, rows.column(column).to_numpy())
            removed = np.zeros((len(orders), size + 1), dtype=np.int64)
            np.add.at(removed, (every, steps), weight[:, None])
            return weight, removed[:, :size]

        weight, removed = scatter("n")
        failing = np.array([weight[np.arange(1 << size) >> f & 1 == 1].sum() for f in range(size)])
        shapley = np.array([removed[every, position[:, f]].sum() for f in range(size)])
        figures = {
            "kept": weight.sum() - removed.cumsum(axis=1), "removed": removed, "redundant": failing[orders] - removed,
            "unique_fails": weight[1 << orders], "good_lost": scatter("good")[1], "toxic_lost": scatter("toxic")[1],
            "shapley": shapley[orders],
        }
        return pa.table({
            "part": pa.array([rows.column("part")[0].as_py()] * orders.size, pa.string()),
            "filter_order": np.repeat(["".join(names[f] for f in order) for order in orders], size),
            "step": np.tile(np.arange(1, size + 1, dtype=np.int32), len(orders)),
            **{name: values.ravel() for name, values in figures.items()},
        })

    return counts.groupBy("part").applyInArrow(
        work, "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
              "good_lost long, toxic_lost long, shapley long")
