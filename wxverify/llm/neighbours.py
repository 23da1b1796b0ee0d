"""Nearest neighbours by largest inner product, as a block matrix join.

Query vectors and candidate vectors are each dealt into parts of bounded size, and every pair of parts is a cell that
one task works on.  Inside a cell, products of 8-bit codes give every inner product up to a known error.  Only pairs
that this error leaves a chance are worked out in double precision; each query keeps its best in a heap.  The heaps
of all cells are merged at the end, so the neighbours are exact.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Numbers in one part of the candidates and of the queries.  Every candidate goes to each part of the queries.
CANDIDATE_NUMBERS, QUERY_NUMBERS = 1 << 22, 1 << 21
#: Candidates and queries multiplied at once.
TILE, QUERY_TILE = 4096, 1024
#: A short vector counts as this many numbers, as each query has a heap of its own.
LEAST_NUMBERS = 64


def _codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, the scale of each vector, and the length of what its codes leave out."""
    scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
    codes = np.rint(vectors / scale).astype(np.int8)
    return codes, scale[:, 0], np.linalg.norm(vectors - codes * scale, axis=1)


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    lists = table.column("vector").combine_chunks()
    ids = table.column("id").to_numpy()
    return ids, lists.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)


def _cell(queries: pa.Table, candidates: pa.Table, k: int) -> list[tuple[int, float, int]]:
    """The best ``k`` candidates of each query in a cell, as (query, score, candidate)."""
    if not len(queries) or not len(candidates):
        return []
    (query_ids, q), (ids, c) = _matrix(queries), _matrix(candidates)
    best: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    for at in range(0, len(ids), TILE):
        tile, tile_ids = c[at : at + TILE].astype(np.float64), ids[at : at + TILE]
        coded = _codes(tile)
        for row in range(0, len(query_ids), QUERY_TILE):
            some = slice(row, row + QUERY_TILE)
            _meet(query_ids[some], q[some].astype(np.float64), tile_ids, tile, coded, best[some], k)
    return [(int(query), score, -other) for query, heap in zip(query_ids, best) for score, other in heap]


def _meet(
    query_ids: np.ndarray, q: np.ndarray, tile_ids: np.ndarray, tile: np.ndarray, coded: tuple[np.ndarray, ...], best: list[list[tuple[float, int]]], k: int
) -> None:
    """Put what a tile of candidates has to offer into the heaps ``best`` of some queries."""
    (q_codes, q_scale, q_lost), (codes, scale, lost) = _codes(q), coded
    q_length = np.linalg.norm(q, axis=1) + q_lost
    # Sums of products of codes are whole numbers that 32-bit floats hold exactly up to about a thousand terms.
    kind = np.float32 if q.shape[1] <= 1024 else np.float64
    rough = (q_codes.astype(kind) @ codes.astype(kind).T) * q_scale[:, None] * scale
    error = q_length[:, None] * lost + q_lost[:, None] * (np.linalg.norm(tile, axis=1) + lost) + 1e-9 * (1 + np.abs(rough))
    rough[query_ids[:, None] == tile_ids] = -np.inf
    sure = np.partition(rough - error, -k, axis=1)[:, -k] if len(tile_ids) > k else np.full(len(q), -np.inf)
    known = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in best])
    possible = (rough + error >= np.maximum(sure, known)[:, None]) & (rough > -np.inf)
    for i in np.flatnonzero(possible.any(axis=1)):
        chosen = np.flatnonzero(possible[i])
        scores = (tile[chosen] * q[i]).sum(axis=1)
        first = np.lexsort((tile_ids[chosen], -scores))[:k]
        for j in first:
            entry = (float(scores[j]), -int(tile_ids[chosen[j]]))
            if len(best[i]) < k:
                heapq.heappush(best[i], entry)
            elif entry > best[i][0]:
                heapq.heapreplace(best[i], entry)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not empty or zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``.  A query isn't its own neighbour.  Equal scores are ranked by
    smaller ``vec_id``.  Vectors that aren't ``usable`` or have no id take no part, and only vectors of equal
    dimension are compared.  A query id that occurs more than once is asked once, with its smallest vector.
    """
    def clean(df: DataFrame) -> DataFrame:
        rows = df.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
        return rows.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"), F.size("embedding").alias("dim"))

    # Vectors travel in the type they are stored in; only tasks turn them into double precision.
    asked = clean(queries).groupBy("id", "dim").agg(F.min("vector").alias("vector"))
    others = clean(candidates)
    parts = lambda df, numbers: max(1, math.ceil((df.agg(F.sum(F.greatest("dim", F.lit(LEAST_NUMBERS)))).first()[0] or 0) / numbers))
    q_parts, c_parts = parts(asked, QUERY_NUMBERS), parts(others, CANDIDATE_NUMBERS)
    part = lambda n: F.pmod(F.xxhash64("id", "vector"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.select("id", "vector", "dim", part(q_parts).cast("int").alias("row"), every(c_parts).alias("column"))
    right = others.select("id", "vector", "dim", every(q_parts).alias("row"), part(c_parts).cast("int").alias("column"))

    def cell(one: pa.Table, other: pa.Table) -> pa.Table:
        found = list(zip(*_cell(one, other, k))) or [(), (), ()]
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "score": pa.array(found[1], pa.float64()), "vec_id": pa.array(found[2], pa.int64())})

    cells = left.groupBy("dim", "row", "column").cogroup(right.groupBy("dim", "row", "column"))
    found = cells.applyInArrow(cell, "query_id long, score double, vec_id long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
