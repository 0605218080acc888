"""Approximate nearest neighbours by inner product, with an adaptive scan of dimensions.

A bounded sample of the vectors gives the lists that all vectors are dealt to, and how
many of them a query has to visit.  Within a list, vectors are turned by a random
rotation and read one block of columns after the other.  After each block, the distance
so far estimates the whole one; a candidate whose estimate is too large to be among the
query's best, at a confidence that grows with the columns read, is abandoned.

The largest inner product is the smallest distance once the lengths are known: for a
vector of length b to reach the product s with a query of length a, its squared distance
has to be a^2 + b^2 - 2s or less.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.files import small_batches

#: The sample has this many rows or numbers at most, whichever is less.
SAMPLE_ROWS, SAMPLE_NUMBERS = 16_384, 1 << 22
#: Rows of a list on average, and the most lists there are.
LIST_ROWS, LISTS = 1024, 1024
#: Share of the sample's neighbours that visits have to reach.
REACHED = 0.98
#: One vector in so many is among the longest, which have a list that all queries visit.
LONGEST = 100
#: Rows and queries that meet in one task, and those whose distances are held at once.
SHARD_ROWS, QUERY_ROWS, TOGETHER = 16_384, 16_384, 1024
#: Columns of a block; how sure a test must be that a candidate is too far.
COLUMNS, CONFIDENCE = 16, 2.1
#: Below this share of candidates, the rest are compared one by one.
FEW = 0.1


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)


def _exact(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products row by row; equal rows give equal results wherever they stand."""
    return np.concatenate([np.zeros(0), *((a[i : i + 4096] * b[i : i + 4096]).sum(axis=1) for i in range(0, len(a), 4096))])


def _centres(sample: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    centres = sample[:lists].copy()
    for _ in range(rounds):
        nearest = _nearest(sample, centres)
        sums, n = np.zeros_like(centres), np.bincount(nearest, minlength=lists)
        np.add.at(sums, nearest, sample)
        centres[n > 0] = sums[n > 0] / n[n > 0, None]
    return centres


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


@dataclass
class Index:
    """What a sample tells about all vectors.  List 0 holds the longest ones."""

    centres: np.ndarray
    longest: float
    visits: int
    first: np.ndarray  # the first shard of each list
    parts: np.ndarray  # shards that each list is spread over
    turn: np.ndarray
    known: np.ndarray
    ids: np.ndarray

    @classmethod
    def fitted(cls, ids: np.ndarray, sample: np.ndarray, rows: int, k: int) -> Index:
        """From a sample of ``rows`` vectors, in random order.

        One half of it gives the lists, the other shows how many of them to visit.
        """
        half = -(-len(sample) // 2)
        lists = min(LISTS, half, max(1, rows // LIST_ROWS))
        centres = _centres(sample[:half], lists)
        longest = float(np.quantile(np.linalg.norm(sample, axis=1), 1 - 1 / LONGEST, method="higher"))
        home = _nearest(sample, centres)
        others, asked = sample[half:], sample[half:][:512]
        products = asked @ others.T
        products[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
        best = np.argsort(-products, axis=1)[:, : max(0, min(k, len(others) - 1))]
        turn_of = np.argsort(np.argsort(-(asked @ centres.T), axis=1), axis=1)
        needed = np.take_along_axis(turn_of, home[half:][best], axis=1)
        visits = 1 + int(np.quantile(needed, REACHED, method="higher")) if needed.size else lists
        # Small lists share a shard; large ones are spread over several.
        size = np.concatenate(([1 / LONGEST], np.bincount(home, minlength=lists) / len(sample))) * rows
        parts = np.maximum(1, np.ceil(size / SHARD_ROWS)).astype(int)
        first, used, filled = np.zeros(lists + 1, int), 0, 0.0
        for i in range(lists + 1):
            if filled and (parts[i] > 1 or filled + size[i] > SHARD_ROWS):
                used, filled = used + 1, 0.0
            first[i], filled = used, filled + size[i]
            if parts[i] > 1:
                used, filled = used + parts[i], 0.0
        width = sample.shape[1]
        turn = np.linalg.qr(np.random.default_rng(11).normal(size=(width, width)))[0]
        return cls(centres, longest, visits, first, parts, turn, sample[:4096], ids[:4096])

    @property
    def shards(self) -> int:
        return int((self.first + self.parts).max())

    def lists_of(self, rows: np.ndarray) -> np.ndarray:
        return np.where(np.linalg.norm(rows, axis=1) > self.longest, 0, 1 + _nearest(rows, self.centres))

    def visited(self, queries: np.ndarray) -> np.ndarray:
        """Whether each query visits each list, as a matrix."""
        order = np.argsort(np.argsort(-(queries @ self.centres.T), axis=1, kind="stable"), axis=1)
        return np.hstack((np.ones((len(queries), 1), bool), order < self.visits))

    def floors(self, ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """A product that the kth best of each query reaches at least."""
        products = queries @ self.known.T
        products[ids[:, None] == self.ids] = -np.inf
        if products.shape[1] < k:
            return np.full(len(ids), -np.inf)
        return np.partition(products, -k, axis=1)[:, -k]


def scan(queries: np.ndarray, rows: np.ndarray, need: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a row, both rotated, whose product may reach the query's ``need``."""
    width = rows.shape[1]
    limit = (queries**2).sum(axis=1)[:, None] + (rows**2).sum(axis=1) - 2 * need[:, None]
    # Room for rounding, as the last block has read everything.
    limit = limit + 1e-9 * (1 + np.abs(np.where(np.isfinite(limit), limit, 0)))
    apart, pairs = np.zeros((len(queries), len(rows))), None
    for a in range(0, width, COLUMNS):
        q, x, z = queries[:, a : a + COLUMNS], rows[:, a : a + COLUMNS], min(width, a + COLUMNS)
        sure = 1 if z == width else (z / width) * (1 + CONFIDENCE / np.sqrt(z)) ** 2
        if pairs is None:
            apart += (q**2).sum(axis=1)[:, None] + (x**2).sum(axis=1) - 2 * (q @ x.T)
            left = apart <= limit * sure
            if z == width or left.mean() < FEW:
                pairs = np.nonzero(left)
                apart, limit = apart[pairs], limit[pairs]
        else:
            apart += ((q[pairs[0]] - x[pairs[1]]) ** 2).sum(axis=1)
            left = apart <= limit * sure
            pairs, apart, limit = (pairs[0][left], pairs[1][left]), apart[left], limit[left]
    return pairs


def _distinct(ids: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Rows without those that ``k`` equal ones with smaller ids precede."""
    _, same = np.unique(rows, axis=0, return_inverse=True)
    order = np.lexsort((ids, same.ravel()))
    starts = np.flatnonzero(np.diff(same.ravel()[order], prepend=-1))
    place = np.arange(len(ids)) - np.repeat(starts, np.diff(np.append(starts, len(ids))))
    return np.sort(order[place < k])


class _Best:
    """The best ``k`` rows of each query so far."""

    def __init__(self, need: np.ndarray, k: int):
        self.need, self.k = need.copy(), k
        self.query, self.row, self.score = np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0)

    def add(self, query: np.ndarray, row: np.ndarray, score: np.ndarray) -> None:
        query, row, score = (np.concatenate(x) for x in ((self.query, query), (self.row, row), (self.score, score)))
        order = np.lexsort((row, -score, query))
        query, row, score = query[order], row[order], score[order]
        starts = np.flatnonzero(np.diff(query, prepend=-1))
        place = np.arange(len(query)) - np.repeat(starts, np.diff(np.append(starts, len(query))))
        kept = place < self.k
        self.query, self.row, self.score = query[kept], row[kept], score[kept]
        full = place == self.k - 1
        self.need[query[full]] = np.maximum(self.need[query[full]], score[full])


def _searched(index: Index, k: int, width: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        ids, rows, names, queries = held["id"].to_numpy(), _matrix(held["v"], width), asked["id"].to_numpy(), _matrix(asked["v"], width)
        best = _Best(asked["floor"].to_numpy(), k)
        if len(ids) and len(names):
            kept = _distinct(ids, rows, k + 1)
            ids, rows = ids[kept], rows[kept]
            lists, visited = index.lists_of(rows), index.visited(queries)
            here = np.unique(lists)
            near = here[np.argmax(np.hstack((np.full((len(names), 1), -np.inf), queries @ index.centres.T))[:, here], axis=1)]
            turned, asking = rows @ index.turn, queries @ index.turn
            # The nearest list comes first, as it raises what the others have to reach.
            for first in (True, False):
                for at in here:
                    members = np.flatnonzero(lists == at)
                    visitors = np.flatnonzero(visited[:, at] & ((near == at) == first))
                    for a in range(0, len(members), TOGETHER):
                        for b in range(0, len(visitors), TOGETHER):
                            m, v = members[a : a + TOGETHER], visitors[b : b + TOGETHER]
                            i, j = scan(asking[v], turned[m], best.need[v])
                            i, j = v[i], m[j]
                            other = names[i] != ids[j]
                            i, j = i[other], j[other]
                            scores = np.concatenate([np.zeros(0), *(_exact(queries[i[c : c + 4096]], rows[j[c : c + 4096]]) for c in range(0, len(i), 4096))])
                            good = scores >= best.need[i]
                            best.add(i[good], ids[j[good]], scores[good])
        return pa.table({"query_id": names[best.query], "vec_id": best.row, "score": best.score})

    return search


def _placed(index: Index, k: int, width: int, queries: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each vector with its shard, or each query with every shard that it visits."""
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, part, vectors = b.column(0).to_numpy(), b.column(1).to_numpy(), _matrix(b.column(2), width)
            if queries:
                goes = np.zeros((len(ids), index.shards), bool)
                for at, seen in enumerate(index.visited(vectors).T):
                    goes[:, index.first[at] : index.first[at] + index.parts[at]] |= seen[:, None]
                row, shard = np.nonzero(goes)
                slack = 1e-9 * (1 + np.linalg.norm(vectors, axis=1) * np.linalg.norm(index.known, axis=1).max())
                floor = (index.floors(ids, vectors, k) - slack)[row]
            else:
                at = index.lists_of(vectors)
                row, shard, floor = np.arange(len(ids)), index.first[at] + part % index.parts[at], np.zeros(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(shard.astype(np.int32)), pa.array(floor), b.column(0).take(pa.array(row)), b.column(2).take(pa.array(row))],
                                             ["shard", "floor", "id", "v"])

    return placed


def nearest(vectors: DataFrame, vec_id: str, vector: str, is_query: str, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query, ``k`` rows with large inner
    products with it, best first; ties go to the smaller id.

    Scores are exact; a few of the true neighbours may be missing.  ``is_query`` marks
    the queries.  Rows with a query's own id are none of its candidates.  Null and zero
    vectors, those with null or non-finite components, and queries marked null take no
    part; shorter vectors count as filled up with zeros.  Fewer rows give fewer ranks.
    """
    spark = vectors.sparkSession
    small_batches(spark)
    fit = (F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
           & F.exists("v", lambda x: x != 0))
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("v"), F.col(is_query).alias("ask")).filter(fit)
    n, width, queries = rows.agg(F.count(F.lit(1)), F.max(F.size("v")), F.count_if("ask")).first()
    if not queries:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    zero = F.lit(0).cast(rows.schema["v"].dataType.elementType)
    rows = rows.select("id", F.xxhash64("id", "v").alias("h"), F.concat("v", F.array_repeat(zero, F.lit(width) - F.size("v"))).alias("v"), "ask")
    size = min(SAMPLE_ROWS, max(1, SAMPLE_NUMBERS // width))
    # In the order of their hashes, so that a run gives the same sample again.
    drawn = rows.filter(F.pmod("h", F.lit(n)) < 2 * size).select("id", "v").orderBy(F.xxhash64("h"), "id").limit(size).toArrow()
    index = Index.fitted(drawn["id"].to_numpy(), _matrix(drawn["v"], width), n, k)

    part = F.shiftrightunsigned("h", 1).alias("part")
    schema = f"shard int, floor double, id long, v {rows.schema['v'].dataType.simpleString()}"
    held = rows.select("id", part, "v").mapInArrow(_placed(index, k, width, False), schema)
    asked = rows.filter("ask").select("id", part, "v").mapInArrow(_placed(index, k, width, True), schema)
    # Queries meet every shard in blocks, each with its own copy of the shard.
    blocks = -(-queries // QUERY_ROWS)
    held = held.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    tasks = min(index.shards * blocks, 20_000)
    held, asked = (x.repartition(tasks, "shard", "block").groupBy("shard", "block") for x in (held, asked))
    found = held.cogroup(asked).applyInArrow(_searched(index, k, width), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
