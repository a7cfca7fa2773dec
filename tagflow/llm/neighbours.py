"""Nearest vectors by counting collisions of query-centred windows on random projections."""

from __future__ import annotations

from collections.abc import Iterator
from math import erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.llm.common import read, stage

PROJECTIONS = 64
# Vectors indexed together; a task holds one such block and the queries pass by it.
BLOCK = 8192
# Each rehashing widens the windows by this factor.
WIDER = 1.25
# How many standard deviations a near vector's collisions may fall below their mean.
SLACK = 2.5


class CollisionIndex:
    """One sorted array per random projection over a block of vectors.

    The projections of two vectors at distance r differ by a normal variable
    of deviation r.  So a window of R on either side of the query's projection
    holds a vector at distance R or less with a known least probability, and
    such a vector collides on most projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projections: int = PROJECTIONS, seed: int = 11):
        self.ids, self.vectors = ids, vectors
        self.axes = np.random.default_rng(seed).normal(size=(vectors.shape[1], projections))
        placed = (vectors @ self.axes).T
        self.order = placed.argsort(axis=1).ravel()
        # One array for all projections: each is moved behind the one before it.
        self.low, self.high = placed.min(), placed.max()
        self.gap = 3 * (self.high - self.low) + 1.0
        self.base = np.arange(projections) * self.gap
        self.sorted = (np.sort(placed, axis=1) + self.base[:, None]).ravel()
        near = erf(1 / sqrt(2))
        self.needed = int(projections * near - SLACK * sqrt(projections * near * (1 - near)))

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k nearest ids found and their distances, nearest first; an id with several rows counts once."""
        n, centre = len(self.ids), query @ self.axes
        counts, tested = np.zeros(n, "int64"), self.ids == own
        found = np.full(n, np.inf)
        start = np.searchsorted(self.sorted, np.clip(centre, self.low, self.high) + self.base)
        left, right, reach = start, start, (self.high - self.low + 1e-9) / 64
        while True:
            ends = [np.clip(centre + s * reach, self.low - 1, self.high + 1) + self.base for s in (-1, 1)]
            new_left = np.minimum(left, np.searchsorted(self.sorted, ends[0], "left"))
            new_right = np.maximum(right, np.searchsorted(self.sorted, ends[1], "right"))
            first, size = np.concatenate([new_left, right]), np.concatenate([left - new_left, new_right - right])
            inside = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
            counts += np.bincount(self.order[inside], minlength=n)
            left, right = new_left, new_right
            test = np.flatnonzero((counts >= self.needed) & ~tested)
            found[test] = np.sqrt(((self.vectors[test] - query) ** 2).sum(axis=1))
            tested[test] = True
            if tested.all() or len(np.unique(self.ids[found <= reach])) >= k:
                break
            reach *= WIDER
        best: dict[int, int] = {}
        for i in np.lexsort((self.ids, found)):
            if len(best) == k or not np.isfinite(found[i]):
                break
            best.setdefault(int(self.ids[i]), i)
        best = np.array(list(best.values()), "int64")
        return self.ids[best], found[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance) of the k nearest vectors found for each query.

    Both tables have vec_id and embedding; a query's own row is no answer.
    Rows without id or vector, zero vectors and vectors with null or
    non-finite parts take no part; vectors of different lengths never meet.
    All vectors are indexed, in blocks, and every query visits every block
    that has its length.  Equal distances go to the smaller vec_id.

    Repeated rows change nothing: a vec_id is asked once and takes one rank.
    If its rows hold different vectors, the smallest is asked, and the one
    nearest to the query is ranked."""

    def usable(df: DataFrame) -> DataFrame:
        x = F.transform("embedding", lambda v: v.cast("double"))
        df = df.select(F.col("vec_id").cast("long"), x.alias("x")).where("vec_id is not null and x is not null")
        bad = F.exists("x", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
        return df.where(~bad & F.exists("x", lambda v: v != 0)).withColumn("dim", F.size("x"))

    stored = stage(usable(vectors), "vectors")
    blocks = {r["dim"]: -(-r["count"] // BLOCK) for r in stored.groupBy("dim").count().collect()}
    n_blocks = F.element_at(F.create_map(*(F.lit(v) for kv in (blocks or {0: 1}).items() for v in kv)), F.col("dim"))
    once = usable(queries).groupBy("vec_id").agg(F.min("x").alias("x")).withColumn("dim", F.size("x"))
    asked = once.withColumn("block", F.explode(F.sequence(F.lit(0), (n_blocks - 1).cast("int"))))
    kept = stored.withColumn("block", F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int"))
    together = kept.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)))
    dealt = together.repartitionByRange(max(1, sum(blocks.values())), "dim", "block").sortWithinPartitions("dim", "block", "asks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, parts, index = None, [], [], None
        for b in batches:
            x = b.column("x")
            flat, ends = x.flatten().to_numpy(), np.cumsum(x.value_lengths().to_numpy())
            out = []
            for i, (own, dim, at, asks) in enumerate(zip(*(b.column(c).to_pylist() for c in ("vec_id", "dim", "block", "asks")))):
                if (dim, at) != block:
                    block, ids, parts, index = (dim, at), [], [], None
                vector = flat[ends[i] - dim:ends[i]]
                if not asks:
                    ids.append(own)
                    parts.append(vector)
                elif ids:
                    index = index or CollisionIndex(np.array(ids), np.stack(parts))
                    found, score = index.search(own, vector, k)
                    out += [(own, v, s) for v, s in zip(found.tolist(), score.tolist())]
            columns = zip(*out) if out else [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                                             ["query_id", "vec_id", "score"])

    found = dealt.select("vec_id", "x", "dim", "block", "asks").mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth vector, among all."""
    vectors = read(spark, root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
