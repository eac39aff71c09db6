"""Exact top-k search by inner product, with score histograms that close in on each query's k-th best score.

Vectors are packed into blocks, and a tile of queries meets a block of candidates in a few matrix products. Each round
counts scores in bins, finds the bin that holds the k-th best score of each query over all blocks and splits that
bin, until a bin is a single score. One more pass keeps the rows that reach it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.session import checkpoint_dir

BLOCK_ROWS = 2048  # rows of candidates in a block, and of queries scored together
TILE_ROWS = 16_384  # queries that travel together, so candidates are copied once for so many
PARTS_TOGETHER = 4  # candidate blocks that one copy of a query tile meets
BIN_SHIFTS = (12, 0)  # a round's bins hold two to this power of neighbouring scores; the last holds one
EXACT = 1 << 53  # integers that a double holds exactly
ABSENT = np.iinfo(np.int64).min


def whole_vectors(vectors: DataFrame, key: str, vector: str, factor: int) -> DataFrame:
    """``id`` and ``x``, each component times ``factor`` and rounded down, of every complete vector.

    A vector that is null, or holds a null or a component that is not finite, is left out, as is one without a key.
    Of several vectors with one key the lowest is used.
    """
    good = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.filter(F.col(key).isNotNull() & F.col(vector).isNotNull() & good).select(
        F.col(key).cast("long").alias("id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * factor)).alias("x")).groupBy("id").agg(F.min("x").alias("x"))


def _packed_matrix(rows: list[list[int]]) -> bytes:
    """Vectors of any lengths as one matrix, filled with zeros, in the smallest integers that hold them."""
    width = max(map(len, rows))
    matrix = np.array([v + [0] * (width - len(v)) for v in rows], dtype=np.int64)
    lowest = min(int(matrix.min(initial=0)), -int(matrix.max(initial=0)) - 1)
    data = BytesIO()
    np.save(data, matrix.astype(np.min_scalar_type(lowest)))
    return data.getvalue()


def _packed(rows: DataFrame) -> DataFrame:
    """``ids`` and ``matrix`` in blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(first, BLOCK_ROWS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column("id").to_numpy().astype("<i8").tobytes()]),
                     pa.array([_packed_matrix(part.column("x").to_pylist())])],
                    ["ids", "matrix"])

    return rows.mapInArrow(run, "ids binary, matrix binary")


def _query_tile(rows: pa.Table) -> pa.Table:
    """One row for a tile of queries: ids, matrix and the bin that each is to look into."""
    packed = {name: [rows.column(c).to_numpy().astype("<i8").tobytes()] for name, c in (("query_ids", "id"), ("bins", "bin"))}
    return pa.table({"tile": rows.column("tile")[:1], **packed, "query_matrix": [_packed_matrix(rows.column("x").to_pylist())]})


class Scores(NamedTuple):
    """Scores of some queries against a block of candidates; a query's own row is ABSENT."""

    queries: np.ndarray
    bins: np.ndarray
    candidates: np.ndarray
    scores: np.ndarray


def _scored(row: dict) -> Iterator[Scores]:
    """A tile of queries against a block of candidates, some queries at a time."""
    ids, bins, others = (np.frombuffer(row[c], "<i8") for c in ("query_ids", "bins", "ids"))
    a, b = (np.load(BytesIO(row[c])).astype(np.int64) for c in ("query_matrix", "matrix"))
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(width, 1)
    if largest < EXACT:
        a, b = a.astype(float), b.astype(float)
    for first in range(0, len(ids), BLOCK_ROWS):
        some = slice(first, first + BLOCK_ROWS)
        scores = (a[some] @ b.T).astype(np.int64)
        scores[ids[some, None] == others] = ABSENT
        yield Scores(ids[some], bins[some], others, scores)


def _histogram(found: Scores, shift: int, last: int | None, k: int) -> dict:
    """(query, bin, n) for the scores in each query's current bin.

    Only a query's k highest scores are counted here: no lower one can be its k-th best over all blocks.
    """
    scores = found.scores
    if last is not None:
        scores[(scores >> last) != found.bins[:, None]] = ABSENT
    k = min(k, scores.shape[1])
    best = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k:]
    rows, columns = np.nonzero(best != ABSENT)
    counted, n = np.unique(np.column_stack([rows, best[rows, columns] >> shift]), axis=0, return_counts=True)
    return {"id": found.queries[counted[:, 0]], "bin": counted[:, 1], "n": n}


def _reaching(found: Scores, k: int) -> dict:
    """(query, vector, score) of the rows at or above each query's k-th best score, at most k from this block."""
    scores = found.scores
    rows, columns = np.nonzero((scores >= found.bins[:, None]) & (scores != ABSENT))
    value = scores[rows, columns]
    order = np.lexsort([found.candidates[columns], -value, rows])
    rows = rows[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    kept = order[place < k]
    return {"id": found.queries[rows[place < k]], "other": found.candidates[columns[kept]], "score": value[kept]}


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The k candidates with the highest inner product for each query, without the query's own id.

    Both inputs have ``id`` and whole-number vectors ``x`` (see ``whole_vectors``). Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; ties go to the lower id, and a query with fewer candidates gets them all. All
    scores are computed in each round, block by block; what a block sends on is at most k rows a query, so equal
    vectors in any number do no harm. Empty inputs give no rows.
    """
    checkpoint_dir(candidates.sparkSession)
    parts = _packed(candidates).checkpoint()
    queries = queries.checkpoint()
    tiles = max(1, -(-queries.count() // TILE_ROWS))
    copies = max(1, parts.count() // PARTS_TOGETHER)
    spread = parts.select("*", F.pmod(F.xxhash64("ids"), F.lit(copies)).cast("int").alias("copy"),
                          F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile"))

    def each_pair(state: DataFrame, work: Callable[[Scores], dict], schema: str) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    for found in _scored(batch.slice(i, 1).to_pylist()[0]):
                        yield pa.RecordBatch.from_pydict(work(found))

        packed = state.withColumn("tile", F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int")).groupBy(
            "tile").applyInArrow(_query_tile, "tile int, query_ids binary, bins binary, query_matrix binary")
        copied = packed.select("*", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"))
        return spread.join(copied, ["tile", "copy"]).drop("tile", "copy").mapInArrow(run, schema)

    state = queries.select("id", "x", F.lit(ABSENT).alias("bin"), F.lit(k).alias("need"))
    last = None
    for shift in BIN_SHIFTS:
        counts = each_pair(state, lambda found, s=shift, b=last: _histogram(found, s, b, k), "id long, bin long, n long")
        downward = Window.partitionBy("id").orderBy(F.desc("bin"))
        running = counts.groupBy("id", "bin").agg(F.sum("n").alias("n")).withColumn("upto", F.sum("n").over(downward))
        holding = running.join(state.select("id", "need"), "id").filter(
            (F.col("upto") >= F.col("need")) & (F.col("upto") - F.col("n") < F.col("need"))).select(
            "id", "bin", (F.col("need") - F.col("upto") + F.col("n")).alias("need"))
        state = queries.join(holding, "id", "left").select(
            "id", "x", F.coalesce("bin", F.lit(ABSENT)).alias("bin"), F.coalesce("need", F.lit(k)).alias("need")).checkpoint()
        last = shift
    best = Window.partitionBy("id").orderBy(F.desc("score"), "other")
    return each_pair(state, lambda found: _reaching(found, k), "id long, other long, score long").withColumn(
        "rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        F.col("id").alias("query_id"), "rank", F.col("other").alias("vec_id"), "score")
