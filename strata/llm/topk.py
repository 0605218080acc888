"""Exact top-k search by inner product, with a ball tree per shard of vectors.

Every shard's vectors form a ball tree.  For a block of queries, nodes are visited
in the order of the largest inner product that any of their vectors could have, and
left out for each query whose kth score so far is higher.  A first pass over one
shard gives every query a kth score; all other shards start from it.

Queries travel to the shards in blocks, each of which gets its own copy of the shard, so
a task needs to hold one shard and one block only.  Blocks are small in the first pass,
where one shard has to serve many tasks, and as large as shards afterwards.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_root

SHARD_ROWS, QUERY_ROWS, LEAF_ROWS = 16_384, 1024, 256
#: Products and sums below this are exact in a double.
EXACT = 2.0**53
LEAST = np.iinfo(np.int64).min
RESULT = "query_id long, vec_id long, score long"


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of all rows; beyond 64 bits, the nearest long."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(1, a.shape[1]) < EXACT:
        return (a @ b.T).astype(np.int64)
    whole = lambda m: np.array([[int(x) for x in row] for row in m.tolist()], object).reshape(m.shape)
    return np.clip(whole(a) @ whole(b).T, LEAST + 1, np.iinfo(np.int64).max).astype(np.int64)


class BallTree:
    """Vectors in balls of balls; a leaf is a slice of ``ids`` and ``vectors``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids.copy(), vectors.copy()
        self.nodes: list[tuple[int, int, int, int]] = []  # first and last row, children
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        if len(ids):
            self._grow(0, len(ids))
        self.centre, self.radius = np.array(self.centres), np.array(self.radii)

    def _grow(self, a: int, z: int) -> int:
        rows = self.vectors[a:z]
        centre = rows.mean(axis=0)
        away = np.linalg.norm(rows - centre, axis=1)
        here = len(self.nodes)
        self.nodes.append((a, z, 0, 0))
        self.centres.append(centre)
        self.radii.append(float(away.max()))
        if z - a > LEAF_ROWS and away.max() > 0:
            one = rows[away.argmax()]
            other = rows[np.linalg.norm(rows - one, axis=1).argmax()]
            order = np.argsort(rows @ (other - one), kind="stable")
            self.vectors[a:z], self.ids[a:z] = rows[order], self.ids[a:z][order]
            middle = (a + z) // 2
            self.nodes[here] = (a, z, self._grow(a, middle), self._grow(middle, z))
        return here

    def search(self, ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of each query's best ``k``, none below its ``floor``."""
        best = np.full((len(ids), k), LEAST), np.full((len(ids), k), np.iinfo(np.int64).max)
        if not self.nodes:
            return best[1], best[0]
        floor, length = floor.astype(float), np.linalg.norm(queries, axis=1)
        slack = 1e-9 * length * (np.linalg.norm(self.centre, axis=1).max() + self.radius.max()) + 1

        def bound(node: int) -> np.ndarray:
            return queries @ self.centre[node] + length * self.radius[node] + slack

        heap = [(-np.inf, 0, bound(0))]
        while heap:
            _, node, most = heapq.heappop(heap)
            open_ = np.flatnonzero(most >= np.maximum(floor, best[0][:, -1]))
            if not len(open_):
                continue
            a, z, left, right = self.nodes[node]
            if left:
                for child in (left, right):
                    most = bound(child)
                    heapq.heappush(heap, (-most[open_].max(), child, most))
                continue
            scores = _products(queries[open_], self.vectors[a:z])
            scores[ids[open_, None] == self.ids[None, a:z]] = LEAST
            scores = np.hstack((best[0][open_], scores))
            found = np.hstack((best[1][open_], np.broadcast_to(self.ids[a:z], (len(open_), z - a))))
            order = np.lexsort((found, -scores.astype(float) if np.abs(scores[scores > LEAST]).max(initial=0) < EXACT else ~scores), axis=1)[:, :k]
            best[0][open_], best[1][open_] = (np.take_along_axis(x, order, 1) for x in (scores, found))
        return best[1], best[0]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), float).reshape(len(column), -1)


def _searched(k: int) -> object:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A shard's vectors come before the queries that are put to it."""
        shard, tree, ids, rows = None, None, [], []

        def answered(floors: np.ndarray, names: np.ndarray, queries: np.ndarray) -> pa.RecordBatch:
            found, scores = tree.search(names, queries, floors, k)
            there = scores > LEAST
            return pa.RecordBatch.from_pydict({"query_id": np.repeat(names, there.sum(axis=1)), "vec_id": found[there],
                                               "score": scores[there]})

        for b in batches:
            shards, asks, floors = (b.column(i).to_numpy(zero_copy_only=False) for i in (0, 1, 2))
            names, vectors = b.column(3).to_numpy(), b.column(4)
            turns = np.flatnonzero(np.diff(shards, prepend=-1) | np.diff(asks.astype(int), prepend=-1))
            for a, z in zip(turns, [*turns[1:], len(shards)], strict=True):
                if shards[a] != shard:
                    shard, tree, ids, rows = shards[a], None, [], []
                if not asks[a]:
                    ids.append(names[a:z])
                    rows.append(_matrix(vectors[a:z]))
                    continue
                if tree is None:
                    tree = BallTree(np.concatenate(ids), np.concatenate(rows)) if ids else BallTree(np.zeros(0, np.int64), np.zeros((0, 1)))
                    ids, rows = [], []
                for i in range(a, z, QUERY_ROWS):
                    j = min(z, i + QUERY_ROWS)
                    yield answered(floors[i:j], names[i:j], _matrix(vectors[i:j]))

    return search


def top_k(vectors: DataFrame, vec_id: str, vector: str, is_query: str, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's ``k`` largest inner
    products with any row but its own; ties go to the smaller id.

    ``vector`` holds whole numbers as doubles, ``is_query`` marks the queries.  Null
    vectors and those with null or non-finite components take no part; shorter
    vectors count as filled up with zeros.  Fewer rows give fewer ranks.
    """
    checkpoint_root(vectors.sparkSession)
    fit = F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("v"), F.col(is_query).alias("ask")).filter(fit)
    n, width, queries = rows.agg(F.count(F.lit(1)), F.max(F.size("v")), F.count_if("ask")).first()
    shards = max(2, -(-n // SHARD_ROWS))
    full = F.concat("v", F.array_repeat(F.lit(0.0), F.lit(width or 0) - F.size("v")))
    rows = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), "id", full.alias("v"), "ask")
    held = rows.select("shard", F.lit(False).alias("ask"), F.lit(LEAST).alias("floor"), "id", "v")
    asked = rows.filter("ask").select("id", "v")

    def search(candidates: DataFrame, asked: DataFrame, first: int, last: int, together: int) -> DataFrame:
        """Every query goes to each of the shards, with the score it must reach, and
        about ``together`` queries share a copy of a shard."""
        blocks = max(1, -(-queries // together))
        copies = candidates.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        put = asked.select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("shard"), F.lit(True).alias("ask"), "floor", "id", "v",
                           F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"))
        copy = F.col("shard").cast("long") * blocks + F.col("block")
        return (copies.unionByName(put).select(copy.alias("shard"), "ask", "floor", "id", "v")
                      .repartition((last - first + 1) * blocks, "shard").sortWithinPartitions("shard", "ask").mapInArrow(_searched(k), RESULT))

    start = search(held.filter("shard = 0"), asked.withColumn("floor", F.lit(LEAST)), 0, 0, QUERY_ROWS).checkpoint()
    floors = start.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("floor"))
    asked = asked.join(floors, F.col("id") == F.col("query_id"), "left").withColumn("floor", F.coalesce("floor", F.lit(LEAST)))
    rest = search(held.filter("shard > 0"), asked, 1, shards - 1, SHARD_ROWS)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (start.unionByName(rest).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
                 .select("query_id", "rank", "vec_id", "score"))
