"""Approximate nearest neighbours by inner product, with forests of random-projection trees.

Rows are indexed in blocks. Each block has several trees; a tree splits its vectors in halves along random directions
until the leaves are small. One queue over all trees of a block gives a query's most promising leaves, whose vectors are
then compared exactly. The best of all blocks are the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.session import checkpoint_dir

BLOCK_ROWS = 16_384  # rows in one forest
QUERY_ROWS = 4096  # queries that meet a forest together
TREES = 16
LEAF_ROWS = 512
VISITED = 0.07  # of the leaves of all trees; recall grows with it
BLOCKS_TOGETHER = 8  # forests that share one copy of the queries on a large table
ROUNDING = 1e-9  # of a score, beyond what differently ordered sums can differ by

FOREST = "ids binary, starts binary, matrix binary, single boolean, leaves binary, planes binary, cuts binary"


def clean_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``x`` of every vector that is whole: not null, not all zero, without null or infinite components.

    Of several vectors with one key the lowest is used; one without a key is left out.
    """
    good = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return vectors.filter(F.col(key).isNotNull() & F.col(vector).isNotNull() & good & F.exists(vector, lambda x: x != 0)).select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("x")).groupBy("id").agg(
        F.min("x").alias("x"))


def _gathered(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of up to ``size`` rows at a time; short vectors are filled with zeros."""

    def matrix(parts: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        rows = pa.Table.from_batches(parts).combine_chunks()
        x = rows.column("x").combine_chunks()
        lengths = np.diff(x.offsets.to_numpy())
        flat = x.flatten().to_numpy()
        filled = np.zeros((len(lengths), lengths.max()), dtype=flat.dtype)
        filled[np.arange(lengths.max()) < lengths[:, None]] = flat
        return rows.column("id").to_numpy(), filled

    waiting, held = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, size - held)
            batch = batch.slice(part.num_rows)
            waiting.append(part)
            held += part.num_rows
            if held == size:
                yield matrix(waiting)
                waiting, held = [], 0
    if held:
        yield matrix(waiting)


def _grow(x: np.ndarray, levels: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One tree: its rows leaf by leaf, and each inner node's direction and cut, nodes numbered level by level."""
    rows = np.arange(len(x))
    planes = rng.standard_normal(((1 << levels) - 1, x.shape[1]))
    cuts = np.zeros(len(planes))
    for level in range(levels):
        bounds = [i * len(x) >> level for i in range((1 << level) + 1)]
        halves = [i * len(x) >> level + 1 for i in range(1, 2 << level, 2)]
        for i, middle in enumerate(halves):
            node = (1 << level) - 1 + i
            own = rows[bounds[i]:bounds[i + 1]]
            place = x[own] @ planes[node]
            order = np.argpartition(place, middle - bounds[i])
            rows[bounds[i]:bounds[i + 1]] = own[order]
            cuts[node] = place[order[middle - bounds[i]]]
    return rows, planes, cuts


def build_forests(vectors: DataFrame) -> DataFrame:
    """One row for each block of up to 16,384 vectors: the distinct vectors with their ids, and the trees over them.

    Inner products are compared, not distances. So each vector gets one more component that makes all as long as the longest;
    the nearest in angle is then the one with the largest inner product. Equal vectors stand in the trees once, so any number
    of them can't fill the leaves that a query visits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in _gathered(batches, BLOCK_ROWS):
            distinct, code = np.unique(matrix, axis=0, return_inverse=True)
            order = np.lexsort([ids, code.ravel()])
            starts = np.concatenate([[0], np.cumsum(np.bincount(code.ravel()))])
            squares = (distinct.astype(float) ** 2).sum(axis=1)
            lifted = np.column_stack([distinct, np.sqrt(squares.max() - squares)])
            levels = max(0, int(np.ceil(np.log2(len(distinct) / LEAF_ROWS))))
            rng = np.random.default_rng(0)
            leaves, planes, cuts = zip(*(_grow(lifted, levels, rng) for _ in range(TREES if levels else 1)), strict=True)
            values = {
                "ids": ids[order], "starts": starts, "matrix": distinct, "leaves": np.array(leaves, dtype="<i4"),
                "planes": np.array(planes)[:, :, :-1], "cuts": np.array(cuts)}
            packed = {name: [np.ascontiguousarray(v).tobytes()] for name, v in values.items()}
            packed["single"] = [distinct.dtype == np.float32]
            yield pa.RecordBatch.from_pydict({name: packed[name] for name in (f.split()[0] for f in FOREST.split(", "))})

    return vectors.mapInArrow(run, FOREST)


def best_leaves(margins: list[list[float]], wanted: int) -> list[int]:
    """The first ``wanted`` leaves that one queue over all trees gives for a query, numbered through all trees.

    ``margins[t][node]`` is how far the query lies beyond the node's cut. A branch ranks by the worst margin on the way to it,
    so a branch across a near cut comes before one across a far cut, whatever tree it is in.
    """
    inner = len(margins[0])
    queue = [(-np.inf, t, 0) for t in range(len(margins))]
    found: list[int] = []
    while queue and len(found) < wanted:
        cost, tree, node = heappop(queue)
        if node >= inner:
            found.append(tree * (inner + 1) + node - inner)
            continue
        margin = margins[tree][node]
        heappush(queue, (max(cost, margin), tree, 2 * node + 1))
        heappush(queue, (max(cost, -margin), tree, 2 * node + 2))
    return found


def _matrix(packed: bytes, single: bool, rows: int) -> np.ndarray:
    """Vectors in double precision from the bytes of singles or doubles."""
    return np.frombuffer(packed, "<f4" if single else "<f8").reshape(rows, -1).astype(float)


def _search(row: dict, k: int) -> dict[str, np.ndarray]:
    """(query, vector, score) of up to k neighbours of each query in one forest."""
    ids, starts = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["starts"], "<i8")
    matrix = _matrix(row["matrix"], row["single"], len(starts) - 1)
    width = matrix.shape[1]
    asking = np.frombuffer(row["query_ids"], "<i8")
    given = _matrix(row["query_matrix"], row["query_single"], len(asking))[:, :width]
    queries = np.zeros((len(asking), width))
    queries[:, :given.shape[1]] = given
    leaves = np.frombuffer(row["leaves"], "<i4").reshape(-1, len(matrix))
    trees = len(leaves)
    cuts = np.frombuffer(row["cuts"]).reshape(trees, -1)
    per_tree = cuts.shape[1] + 1
    if per_tree > 1:
        planes = np.frombuffer(row["planes"]).reshape(-1, width)
        length = np.sqrt((planes ** 2).sum(axis=1))
        margins = ((queries @ planes.T - cuts.ravel()) / length).reshape(len(asking), trees, -1)
        wanted = max(trees, int(np.ceil(VISITED * trees * per_tree)))
        visits = np.array([best_leaves(m.tolist(), wanted) for m in margins])
    else:
        visits = np.zeros((len(asking), 1), dtype=np.int64)

    # Each leaf meets all queries that visit it in one product; a query keeps what reaches its k-th best score there.
    bounds = [i * len(matrix) // per_tree for i in range(per_tree + 1)]
    order = np.argsort(visits, axis=None, kind="stable")
    visitors = order // visits.shape[1]
    edges = np.searchsorted(visits.ravel()[order], np.arange(trees * per_tree + 1))
    pairs = []
    for leaf in np.flatnonzero(np.diff(edges)):
        tree, i = divmod(int(leaf), per_tree)
        own, who = leaves[tree, bounds[i]:bounds[i + 1]], visitors[edges[leaf]:edges[leaf + 1]]
        scores = queries[who] @ matrix[own].T
        keep = min(k + 1, len(own))
        least = np.partition(scores, len(own) - keep, axis=1)[:, len(own) - keep, None]
        a, b = np.nonzero(scores >= least - ROUNDING * (1 + np.abs(least)))
        pairs.append(who[a] * len(matrix) + own[b])
    query, vector = np.divmod(np.unique(np.concatenate(pairs)), len(matrix))
    score = (queries[query] * matrix[vector]).sum(axis=1)

    copies = np.minimum(np.diff(starts)[vector], k + 1)
    of = np.repeat(np.arange(len(vector)), copies)
    found = ids[starts[vector][of] + np.arange(len(of)) - np.repeat(np.cumsum(copies) - copies, copies)]
    other = found != asking[query[of]]
    of, found = of[other], found[other]
    order = np.lexsort([found, -score[of], query[of]])
    of, found = of[order], found[order]
    near = np.arange(len(of)) - np.searchsorted(query[of], query[of]) < k
    return {"query_id": asking[query[of[near]]], "vec_id": found[near], "score": score[of[near]]}


def nearest(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """About the k candidates with the largest inner product for each query, without the query's own id.

    Both inputs come from ``clean_vectors``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact inner
    product; ties go to the lower id, and a query with fewer candidates gets them all. Every candidate is indexed, and each
    forest is asked for its own k nearest, so recall doesn't fall as forests are added. Forests of up to 512 distinct vectors are
    searched whole. Empty inputs give no rows.
    """
    spark = candidates.sparkSession
    checkpoint_dir(spark)
    forests = build_forests(candidates).checkpoint()
    number = forests.count()
    copies = max(1, min(number, max(spark.sparkContext.defaultParallelism, number // BLOCKS_TOGETHER)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in _gathered(batches, QUERY_ROWS):
            yield pa.RecordBatch.from_pydict({
                "query_ids": [ids.tobytes()], "query_matrix": [matrix.tobytes()], "query_single": [matrix.dtype == np.float32]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield pa.RecordBatch.from_pydict(_search(batch.slice(i, 1).to_pylist()[0], k))

    asked = queries.mapInArrow(pack, "query_ids binary, query_matrix binary, query_single boolean").select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"))
    placed = forests.withColumn("copy", F.pmod(F.xxhash64("ids"), F.lit(copies)).cast("int"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return placed.join(asked, "copy").drop("copy").mapInArrow(run, "query_id long, vec_id long, score double").withColumn(
        "rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
