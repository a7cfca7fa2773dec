"""Move a stored corpus to shards of near equal size while moving few bytes."""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.llm.common import read
from tagflow.session import work_dir

SHARDS = 8
# Blocks per shard that can move on their own; the shards' sizes differ by about one block.
BLOCKS = 1024


def text_size() -> Column:
    """UTF-8 bytes of the text (null: none) plus one for its end."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def cheapest_transfers(sizes: list[int], capacities: list[int], cost=lambda a, b: int(a != b)) -> dict[tuple[int, int], int]:
    """Bytes that each old shard gives each new one, at the least total cost.

    A minimum-cost flow by cheapest augmenting paths: from old shards, which
    hold ``sizes``, to new shards, which take ``capacities``.  By default a
    byte costs 1 if it moves and nothing if it stays."""
    flow: dict[tuple[int, int], int] = {}
    supply, room = list(sizes), list(capacities)
    while sum(supply) and sum(room):
        # Cheapest path over old (0, i) and new (1, j) shards; going back along a flow returns its cost.
        dist = {(0, i): 0 for i, s in enumerate(supply) if s}
        came, queue = {}, deque(dist)
        while queue:
            node = side, i = queue.popleft()
            steps = ([((1, j), cost(i, j)) for j in range(len(room))] if side == 0 else
                     [((0, a), -cost(a, i)) for a in range(len(supply)) if flow.get((a, i))])
            for to, c in steps:
                if dist[node] + c < dist.get(to, float("inf")):
                    dist[to], came[to] = dist[node] + c, node
                    queue.append(to)
        end = min((n for n in dist if n[0] == 1 and room[n[1]]), key=dist.__getitem__)
        path = [end]
        while path[-1] in came:
            path.append(came[path[-1]])
        edges = [(b, a) for a, b in zip(path, path[1:])]
        amount = min(supply[path[-1][1]], room[end[1]], *(flow[b[1], a[1]] for a, b in edges if a[0] == 1))
        for a, b in edges:
            pair, sign = ((a[1], b[1]), 1) if a[0] == 0 else ((b[1], a[1]), -1)
            flow[pair] = flow.get(pair, 0) + sign * amount
        supply[path[-1][1]] -= amount
        room[end[1]] -= amount
    return {k: v for k, v in flow.items() if v}


def assign_blocks(blocks: dict[tuple[int, int], int], shards: int) -> dict[tuple[int, int], int]:
    """New shard of each (old shard, block), following the cheapest transfers.

    Each block, from the largest, goes where most bytes of its shard's
    planned transfers are still due."""
    sizes = [0] * shards
    for (shard, _), size in blocks.items():
        sizes[shard] += size
    total = sum(sizes)
    due = cheapest_transfers(sizes, [total * (i + 1) // shards - total * i // shards for i in range(shards)])
    out = {}
    for (shard, block), size in sorted(blocks.items(), key=lambda x: (-x[1], x[0])):
        to = max((j for j in range(shards)), key=lambda j: (due.get((shard, j), 0), j == shard))
        due[shard, to] = due.get((shard, to), 0) - size
        out[shard, block] = to
    return out


def reshard(docs: DataFrame, folder: str, shards: int = SHARDS) -> None:
    """Write the documents to ``folder``, one sub-folder per shard of near equal bytes.

    ``docs`` has a column old_shard.  Documents are dealt into blocks by a
    hash of doc_id and text; the driver sees one size per block, at most
    ``BLOCKS`` for each shard, and solves which blocks move.  Only new_shard
    and moved are added to the stored columns.  A null text counts 1 byte."""
    block = F.pmod(F.xxhash64("doc_id", F.col("text")), F.lit(BLOCKS)).cast("int")
    sizes = docs.groupBy("old_shard", block.alias("block")).agg(F.sum(text_size()).alias("size")).collect()
    to = assign_blocks({(r["old_shard"], r["block"]): r["size"] for r in sizes}, shards)
    table = F.lit([to.get((i // BLOCKS, i % BLOCKS), 0) for i in range(shards * BLOCKS)])
    placed = docs.withColumn("new_shard", F.element_at(table, F.col("old_shard") * BLOCKS + block + 1))
    placed.withColumn("moved", F.col("new_shard") != F.col("old_shard")).write.partitionBy("new_shard").parquet(folder)


def stored_rows(docs: DataFrame) -> DataFrame:
    """Add slot: the place of each row in its shard, counted through the shard's files."""
    docs = docs.withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")})
    files = docs.groupBy("new_shard", "_file").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("new_shard").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    return docs.join(files, "_file").withColumn("slot", F.col("_base") + F.col("_row")).drop("_file", "_row", "_base", "_n")


def balance_shards(spark: SparkSession, root: str) -> DataFrame:
    """Reshard the stored documents by bytes, then list every document from its shard's files.

    A document's old shard follows from the file that holds it."""
    docs = read(spark, root, "documents")
    name = F.element_at(F.split("_metadata.file_path", "/"), -1)
    folder = work_dir(spark, "shards")
    reshard(docs.select("doc_id", "text", F.pmod(F.crc32(name), F.lit(SHARDS)).cast("int").alias("old_shard")), folder)
    schema = "doc_id long, text string, old_shard int, moved boolean, new_shard int"
    stored = stored_rows(spark.read.schema(schema).parquet(folder))
    return stored.select("doc_id", text_size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                         F.lit("bytes").alias("law"), F.col("new_shard").alias("shard"), "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "old_shard", "moved")
