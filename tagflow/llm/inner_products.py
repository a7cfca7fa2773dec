"""Exact search for the greatest inner products, by branch and bound over ball trees."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.llm.common import read, stage
from tagflow.operators.lookup import small_side

# Vectors in one tree, and in one of its leaves.
SHARD, LEAF = 16384, 64
# Queries that pass through a tree together, and about as many as visit one copy of a shard.
TOGETHER, VISITORS = 1024, 65536
# Below this, sums of products of whole numbers are exact in floating point.
EXACT = 2.0 ** 53
_NONE = np.iinfo("int64").min


class BallTree:
    """Vectors in nested balls; a ball's centre and radius bound every inner product with its members."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.exact = ids, vectors, vectors.astype("float64")
        self.length = np.sqrt((self.exact ** 2).sum(axis=1).max())
        self.centres, self.radii, self.children, self.members = [], [], [], []
        todo = [(np.arange(len(ids)), -1)]
        for rows, above in todo:
            x = self.exact[rows]
            centre = x.mean(axis=0)
            distance = np.sqrt(((x - centre) ** 2).sum(axis=1))
            node = len(self.centres)
            self.centres.append(centre)
            self.radii.append(distance.max())
            self.children.append([])
            self.members.append(rows)
            if above >= 0:
                self.children[above].append(node)
            if len(rows) > LEAF and distance.max() > 0:
                # Split between the member farthest from the centre and the one farthest from that.
                one = x[distance.argmax()]
                other = x[((x - one) ** 2).sum(axis=1).argmax()]
                side = (x @ (other - one)).argsort(kind="stable")
                todo += [(rows[side[:len(rows) // 2]], node), (rows[side[len(rows) // 2:]], node)]
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def search(self, own: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best ids and scores of each query, best first, where they reach ``least``; no id is _NONE.

        The ball with the greatest bound is opened next.  Queries whose k-th
        score is above a ball's bound do not enter it."""
        asked = queries.astype("float64")
        norms = np.sqrt((asked ** 2).sum(axis=1))
        bounds = asked @ self.centres.T + norms[:, None] * self.radii
        # Room for rounding in the bounds.
        bounds += 1e-9 * (norms[:, None] * (self.length + self.radii) + 1)
        exact = norms.max() * self.length < EXACT
        best = np.full((len(asked), k), _NONE)
        best_ids = np.full((len(asked), k), np.iinfo("int64").max)
        floor = least.copy()
        heap = [(-bounds[:, 0].max(), 0)]
        while heap:
            bound, node = heappop(heap)
            if -bound < floor.min():
                break
            enter = np.flatnonzero(bounds[:, node] >= floor)
            if not len(enter):
                continue
            if self.children[node]:
                for child in self.children[node]:
                    heappush(heap, (-bounds[enter, child].max(), child))
                continue
            rows = self.members[node]
            score = (asked[enter] @ self.exact[rows].T).astype("int64") if exact else queries[enter] @ self.vectors[rows].T
            ids = np.broadcast_to(self.ids[rows], score.shape)
            score = np.where(ids == own[enter, None], _NONE, score)
            both, both_ids = np.hstack([best[enter], score]), np.hstack([best_ids[enter], ids])
            order = np.lexsort((both_ids, ~both))[:, :k]
            best[enter], best_ids[enter] = np.take_along_axis(both, order, 1), np.take_along_axis(both_ids, order, 1)
            floor[enter] = np.maximum(floor[enter], best[enter, k - 1])
        best_ids[best == _NONE] = _NONE
        return best_ids, best


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, parts, tree = None, [], [], None
        for b in batches:
            if not b.num_rows:
                continue
            flat = b.column("x").flatten().to_numpy()
            sizes = b.column("x").value_lengths().to_numpy()
            starts = np.cumsum(sizes) - sizes
            own, least = b.column("vec_id").to_numpy(), b.column("least").to_numpy()
            asks = b.column("asks").to_numpy(zero_copy_only=False)
            group = np.stack([sizes, b.column("cell").to_numpy(), asks], axis=1)
            cuts = [0, *(np.flatnonzero((group[1:] != group[:-1]).any(axis=1)) + 1), len(own)]
            for low, high in zip(cuts, cuts[1:]):
                if (sizes[low], group[low, 1]) != cell:
                    cell, ids, parts, tree = (sizes[low], group[low, 1]), [], [], None
                x = flat[starts[low]:starts[low] + (high - low) * sizes[low]].reshape(high - low, sizes[low])
                if not asks[low]:
                    ids.append(own[low:high])
                    parts.append(x)
                elif ids:
                    tree = tree or BallTree(np.concatenate(ids), np.concatenate(parts))
                    for at in range(0, high - low, TOGETHER):
                        some = slice(low + at, min(low + at + TOGETHER, high))
                        found, score = tree.search(own[some], x[at:at + TOGETHER], least[some], k)
                        keep = found != _NONE
                        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (np.repeat(own[some], keep.sum(axis=1)), found[keep], score[keep])],
                                                         ["query_id", "vec_id", "score"])
    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of the k greatest inner products of each query with the other vectors.

    Both tables have vec_id and ``x``, an array of whole numbers; scores must
    fit 64 bits.  Ties go to the smaller vec_id, and a query's own id is no
    answer.  Rows with a null take no part, arrays of different sizes never
    meet, and of rows that share a vec_id only the smallest array counts.
    Fewer vectors than k are all returned; empty tables give no rows.

    Vectors are sharded by length, longest first, with a ball tree for each
    shard.  Every query searches the longest vectors.  The k-th score found
    there goes with it, and it visits only shards whose longest vector could
    reach that score."""

    def usable(df: DataFrame) -> DataFrame:
        once = df.where("vec_id is not null and x is not null").groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("x").alias("x"))
        return once.where(~F.exists("x", F.isnull)).withColumn("dim", F.size("x")).where("dim > 0")

    squares = F.aggregate("x", F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double"))
    # Of equal vectors, only the k + 1 smallest ids can be among the k best.
    first = F.row_number().over(Window.partitionBy("x").orderBy("vec_id"))
    rivals = usable(vectors).withColumn("same", first).where(F.col("same") <= k + 1).drop("same").withColumn("norm", F.sqrt(squares))
    count = max(1, -(-rivals.count() // SHARD))
    ranged = rivals.repartitionByRange(count, F.desc("norm"), "vec_id").withColumn("shard", F.spark_partition_id())
    stored = stage(ranged, "product-shards")
    asked = stage(usable(queries).withColumn("norm", F.sqrt(squares)), "product-queries")
    shards = stored.groupBy("dim", "shard").agg(F.max("norm").alias("longest"))
    top = shards.groupBy("dim").agg(F.min("shard").alias("top"))

    parts = max(1, -(-asked.count() // VISITORS))

    def search(visits: DataFrame) -> DataFrame:
        """Queries with the shard that each visits; a shard is copied for each part of its visitors."""
        visits = visits.withColumn("cell", F.col("shard").cast("long") * parts + F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
        cells = small_side(visits.select("dim", "shard", "cell").distinct())
        sides = ["vec_id", "x", "dim", "cell"]
        held = stored.join(cells, ["dim", "shard"]).select(*sides, F.lit(_NONE).alias("least"), F.lit(False).alias("asks"))
        both = held.unionByName(visits.select(*sides, "least", F.lit(True).alias("asks")))
        dealt = both.repartition(count * parts, "dim", "cell").sortWithinPartitions("dim", "cell", "asks")
        return dealt.select("vec_id", "x", "cell", "least", "asks").mapInArrow(_search(k), "query_id long, vec_id long, score long")

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    begun = asked.join(F.broadcast(top), "dim").withColumn("shard", F.col("top")).withColumn("least", F.lit(_NONE))
    near = stage(search(begun), "product-first")
    kth = near.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("kth"))
    known = asked.join(kth.where(F.col("n") >= k), asked["vec_id"] == kth["query_id"], "left").withColumn("least", F.coalesce("kth", F.lit(_NONE)))
    rest = known.join(F.broadcast(shards.join(top, "dim").where("shard > top")), "dim")
    reach = F.col("norm") * F.col("longest") * (1 + 1e-9) + 1
    far = search(rest.where(reach >= F.col("least")))
    ranked = near.unionByName(far).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def whole_parts(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and ``x``, the vector's components times ``scale``, rounded down; vectors with null or non-finite ones are left out."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    bad = F.exists("x", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    d = vectors.select("vec_id", x.alias("x")).where(F.col("x").isNotNull() & ~bad)
    return d.select("vec_id", F.transform("x", lambda v: F.floor(v * scale)).alias("x"))


def greatest_products(spark: SparkSession, root: str) -> DataFrame:
    """The 5 greatest inner products of every fiftieth vector, among all."""
    vectors = whole_parts(read(spark, root, "embeddings"))
    return top_products(vectors, vectors.where("vec_id % 50 = 0"))
