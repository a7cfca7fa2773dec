"""Prefix tree of conversations: what a model could reuse between conversations that begin alike."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.llm.common import read, stage, word_count
from tagflow.operators.lookup import small_side

# Bytes of one turn in a path: a hash of role and text, then the text's number of words.
HASH, TURN = 16, 20
# One tree holds up to this many paths or turns, and always room for some long paths.
PATHS, TURNS, LEAST_PATHS = 8192, 1 << 17, 16

_VALUES = "n:long,conv:long,kids:long,leaves:long,saved:long,ends:string"
_NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
          f"ends_sha256 string, key binary, parent_key binary, path binary, own array<struct<{_VALUES}>>")
_NOBODY = sha256(b"").hexdigest()


class TernaryTree:
    """Ternary search tree over sequences of turn codes.

    A node stands for one prefix.  Its children form a binary search tree,
    linked by ``low`` and ``high`` and reached through ``first``.  Node 0 is
    the empty prefix, and a node's number is above its parent's."""

    def __init__(self):
        self.code, self.parent, self.depth = [-1], [-1], [0]
        self.first, self.low, self.high = [-1], [-1], [-1]

    def add(self, path: list[int]) -> list[int]:
        """The nodes of a path, from the empty prefix on."""
        at, nodes = 0, [0]
        for code in path:
            link, last, child = self.first, at, self.first[at]
            while child >= 0 and self.code[child] != code:
                link, last = self.low if code < self.code[child] else self.high, child
                child = link[child]
            if child < 0:
                child = link[last] = len(self.code)
                for values, value in ((self.code, code), (self.parent, at), (self.depth, self.depth[at] + 1),
                                      (self.first, -1), (self.low, -1), (self.high, -1)):
                    values.append(value)
            at = child
            nodes.append(at)
        return nodes


def medians_first(n: int) -> Iterator[int]:
    """0 to n - 1, each range's middle before its halves, so that sorted paths make balanced trees."""
    ranges = [(0, n)]
    for low, high in ranges:
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def _grow(paths: list[bytes], own: list[list[dict]], whole: bool, keyed: bool) -> list[dict]:
    """Finished nodes of one range of sorted paths, and what is open at its ends.

    ``own`` holds, for the last nodes of each path, what is known of their
    members and subtrees.  A prefix of the first or the last path may go on in
    a neighbouring range, so it stays open unless this range is the ``whole``."""
    turns = np.frombuffer(b"".join(paths), f"S{TURN}")
    names, codes = np.unique(turns, return_inverse=True)
    names = [n.ljust(TURN, b"\0") for n in names.tolist()]
    words = [int.from_bytes(n[HASH:]) for n in names]
    ends = np.cumsum([len(p) // TURN for p in paths])
    tree, nodes = TernaryTree(), [[]] * len(paths)
    for i in medians_first(len(paths)):
        nodes[i] = tree.add(codes[ends[i] - len(paths[i]) // TURN:ends[i]].tolist())
    size = len(tree.code)
    n, kids, leaves, saved = ([0] * size for _ in range(4))
    conv: list[int | None] = [None] * size
    members: list[str | None] = [None] * size
    for path, values in zip(nodes, own):
        for node, v in zip(path[len(path) - len(values):], values):
            n[node] += v["n"]
            kids[node] += v["kids"]
            leaves[node] += v["leaves"]
            saved[node] += v["saved"]
            members[node] = v["ends"] or members[node]
            if v["conv"] is not None:
                conv[node] = v["conv"] if conv[node] is None else min(conv[node], v["conv"])
    is_open = [False] * size
    for node in [] if whole else [*nodes[0], *nodes[-1]]:
        is_open[node] = True
    for node in range(size - 1, -1, -1):
        if is_open[node]:
            continue
        up = tree.parent[node]
        leaves[node] += kids[node] == 0
        if up >= 0:
            saved[node] += (n[node] - 1) * words[tree.code[node]]
            n[up] += n[node]
            kids[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
            conv[up] = conv[node] if conv[up] is None else min(conv[up], conv[node])
    keys: list[bytes | None] = [None] * size
    for node in range(size):
        if keyed or is_open[node]:
            up = tree.parent[node]
            keys[node] = blake2b(keys[up] + names[tree.code[node]] if up >= 0 else b"", digest_size=16).digest()
    out = []
    for node in range(size):
        if not is_open[node]:
            up = tree.parent[node]
            waits = up >= 0 and is_open[up]
            out.append({"conv_id": conv[node], "depth": tree.depth[node], "parent_conv_id": None if waits or up < 0 else conv[up],
                        "n_convs": n[node], "n_children": kids[node], "n_leaves": leaves[node], "saved_tokens": saved[node],
                        "ends_sha256": members[node] or _NOBODY, "key": keys[node], "parent_key": keys[up] if waits else None})
    if not whole:
        told: set[int] = set()
        for i in dict.fromkeys((0, len(paths) - 1)):
            fresh = [v for v in nodes[i] if v not in told]
            told.update(fresh)
            out.append({"path": paths[i], "own": [{"n": n[v], "conv": conv[v], "kids": kids[v], "leaves": leaves[v],
                                                   "saved": saved[v], "ends": members[v]} for v in fresh]})
    return out


def _trees(whole: bool, keyed: bool, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, own, turns = [], [], 0
        for b in batches:
            for path, values in zip(b.column("path").to_pylist(), b.column("own").to_pylist()):
                paths.append(path)
                own.append(values)
                turns += len(path) // TURN
                if not whole and (len(paths) >= PATHS or turns >= TURNS and len(paths) >= LEAST_PATHS):
                    yield pa.RecordBatch.from_pylist(_grow(paths, own, whole, keyed), schema)
                    paths, own, turns = [], [], 0
        if paths:
            yield pa.RecordBatch.from_pylist(_grow(paths, own, whole, keyed), schema)
    return run


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per path, in one pass over its sorted parts: members, the first of them, and the hash of all their ids."""
    path, n, first, digest = None, 0, 0, sha256()
    for b in batches:
        out = []
        for p, count, low, ids in zip(*(b.column(c).to_pylist() for c in ("path", "n", "first", "ids"))):
            if p != path:
                if path is not None:
                    out.append((path, n, first, digest.hexdigest()))
                path, n, first, digest = p, 0, low, sha256()
            digest.update(("," * (n > 0) + ids).encode())
            n += count
        yield _ended(out)
    yield _ended([] if path is None else [(path, n, first, digest.hexdigest())])


def _ended(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64(), pa.string()))],
                                      ["path", "n", "conv", "ends"])


def _joined(keys: Column) -> Column:
    return F.unhex(F.array_join(keys, ""))


def turn_keys(turns: DataFrame) -> DataFrame:
    """conv_id and its turns in order, each as a hash of role and text with the text's number of words.

    Turns are ordered by turn, null first, then by role and text.  Null roles
    and texts count as empty, repeated rows as turns of their own, and rows
    without conv_id are left out.  A conversation's keys make one row."""
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", role, text)
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    said = F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    key = F.concat(F.substring(said, 1, 2 * HASH), F.lpad(F.hex(word_count(F.col("text"))), 2 * (TURN - HASH), "0"))
    placed = rows.select("conv_id", F.row_number().over(order).alias("at"), key.alias("key"))
    listed = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", "key"))).alias("keys"))
    return listed.select("conv_id", F.col("keys.key").alias("keys"))


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations (conv_id and ``keys``, see ``turn_keys``).

    A beginning's members are the conversations that start with it; the empty
    beginning has all.  conv_id: the smallest member; depth: its turns;
    parent_conv_id: conv_id of the beginning one turn shorter; n_convs:
    members; n_children: beginnings one turn longer; n_leaves: those in its
    subtree without a longer one; saved_tokens: words that its subtree would
    hold once instead of once per member; ends_sha256: SHA-256 of the ids of
    the members that end there, ascending, joined by commas.

    Equal conversations are counted before the trees see them.  Sorted paths
    are cut into ranges with one ternary search tree each; the beginnings that
    two ranges may share are merged by the same step over fewer paths, until
    one range holds all.  No conversations give no rows."""
    paths = conversations.select("conv_id", _joined(F.col("keys")).alias("path"))
    # Ids that share all but 12 bits: at most 4096 in a part.
    parts = paths.groupBy("path", F.shiftright("conv_id", 12).alias("part")).agg(F.sort_array(F.collect_set("conv_id")).alias("ids"))
    parts = parts.select("path", "part", F.size("ids").cast("long").alias("n"), F.col("ids")[0].alias("first"),
                         F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    ended = parts.repartition("path").sortWithinPartitions("path", "part").mapInArrow(_ends, "path binary, n long, conv long, ends string")
    zero = [F.lit(0).cast("long").alias(c) for c in ("kids", "leaves", "saved")]
    left = stage(ended.select("path", F.array(F.struct("n", "conv", *zero, "ends")).alias("own")), "conversation-paths")
    session, found = left.sparkSession, []
    schema = _arrow_schema()
    while True:
        count = left.count()
        whole = count <= PATHS
        if whole:
            ranged = left.coalesce(1)
        elif found:
            ranged = left.repartitionByRange(count // PATHS, "path")
        else:
            ranged = left.repartitionByRange("path")
        made = stage(ranged.sortWithinPartitions("path").mapInArrow(_trees(whole, bool(found), schema), _NODES), "conversation-tree")
        found.append(made.where("path is null"))
        if whole:
            break
        left = made.where("path is not null").select("path", "own")
    nodes = found[0]
    for more in found[1:]:
        nodes = nodes.unionByName(more)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    if len(found) == 1:
        return nodes.select(columns)
    merged = small_side(nodes.where("key is not null").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above")))
    waiting = nodes.where("parent_key is not null").join(merged, "parent_key").withColumn("parent_conv_id", F.col("above"))
    return nodes.where("parent_key is null").select(columns).unionByName(waiting.select(columns))


def _arrow_schema() -> pa.Schema:
    number, text, raw = pa.int64(), pa.string(), pa.binary()
    own = pa.struct([(c, text if c == "ends" else number) for c in ("n", "conv", "kids", "leaves", "saved", "ends")])
    names = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    return pa.schema([*((c, number) for c in names), ("ends_sha256", text), ("key", raw), ("parent_key", raw), ("path", raw),
                      ("own", pa.list_(own))])


def with_shared_openings(listed: DataFrame, family: int = 20, most: int = 3) -> DataFrame:
    """Conversations that begin with the opening turns of their family's first one.

    Of every ``family`` successive ids, each conversation takes 0 to ``most``
    turns from the one with the first id, as the CRC-32 of its own id says, in
    place of as many of its own.  A missing first conversation gives none."""
    base = F.col("conv_id") - F.col("conv_id") % family
    heads = listed.where(F.col("conv_id") % family == 0).select(F.col("conv_id").alias("base"), F.slice("keys", 1, most).alias("head"))
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (most + 1)).cast("int")
    d = listed.withColumn("base", base).withColumn("taken", taken).join(heads, "base", "left")
    head = F.coalesce("head", F.array().cast("array<string>"))
    own = F.slice("keys", F.col("taken") + 1, F.size("keys"))
    return d.select("conv_id", F.concat(F.slice(head, F.lit(1), F.col("taken")), own).alias("keys"))


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """The prefix tree of all conversations with shared openings."""
    return prefix_tree(with_shared_openings(turn_keys(read(spark, root, "conversations"))))
