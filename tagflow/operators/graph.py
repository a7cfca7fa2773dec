"""Connected components of tag link graphs, and the co-travel links themselves.

Components use the alternating large-star / small-star rounds of Kiveris et
al. (2014): each round is a few joins and aggregations over the edge list,
no group is ever collected, and the number of rounds grows with the log of
the component size.  Each round's edges are checkpointed to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.operators import sequence as seq


def _canonical(edges: DataFrame) -> DataFrame:
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node of u's neighbourhood."""
    sym = _both_ways(edges)
    m = sym.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
    return _canonical(sym.where(F.col("dst") > F.col("src")).join(m, "src")
                      .select(F.col("dst").alias("src"), F.col("m").alias("dst")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    down = edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    m = down.groupBy("u").agg(F.min("v").alias("m"))
    j = down.join(m, "u")
    return _canonical(j.select(F.col("v").alias("src"), F.col("m").alias("dst"))
                      .unionByName(j.select(F.col("u").alias("src"), F.col("m").alias("dst"))))


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(node, component) for every node of an undirected edge list
    (columns src, dst); the component id is its smallest node."""
    e = _canonical(edges).checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(e)).checkpoint()
        changed = nxt.join(e, ["src", "dst"], "left_anti").limit(1).count() + \
            e.join(nxt, ["src", "dst"], "left_anti").limit(1).count()
        e = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # After convergence every edge joins a node (dst) to its component's
    # smallest node (src).
    leaves = e.select(F.col("dst").alias("node"), F.col("src").alias("component"))
    roots = e.select(F.col("src").alias("node"), F.col("src").alias("component")).distinct()
    return leaves.unionByName(roots)


def co_travel_links(crossings: DataFrame, within_s: float = 2.0) -> DataFrame:
    """Links between tags crossing the same door (job name, threshold and
    direction equal and non-null) at most ``within_s`` apart.

    Only consecutive crossings of a door in time order are linked: any two
    crossings within the limit are joined through the chain between them, so
    the components equal those of all qualifying pairs while the link count
    stays linear in the crossings."""
    door = ["job_name", "threshold", "to_zone"]
    c = crossings.where(F.col("job_name").isNotNull() & F.col("threshold").isNotNull() & F.col("to_zone").isNotNull())
    c = c.select(*door, "epc_nbr", "observation_time")
    n = seq.neighbors(c, door, "observation_time", carry=[], tie=["epc_nbr"], next_=False)
    gap = F.unix_micros("observation_time") - F.unix_micros(F.col("_prev.observation_time"))
    return (n.where(F.col("_prev").isNotNull() & (gap <= F.lit(int(within_s * 1_000_000))))
            .select(F.col("_prev.epc_nbr").alias("src"), F.col("epc_nbr").alias("dst")))


def co_travel_groups(crossings: DataFrame, within_s: float = 2.0) -> DataFrame:
    """Tags in co-travel components of two or more tags, with the component's
    smallest tag id and size."""
    comp = connected_components(co_travel_links(crossings, within_s))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (comp.join(sizes, "component").where(F.col("group_size") >= 2)
            .select(F.col("node").alias("epc_nbr"), F.col("component").alias("group_id"), "group_size"))
