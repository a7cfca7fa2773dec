"""Link documents whose sets of word n-grams are similar, by an LSH forest of MinHash signatures.

Each text has one signature per tree.  A tree is the sorted list of the
signatures; texts that share a prefix lie together in it.  Longer prefixes
find fewer false partners but miss more true ones, so the prefix is shortened
until a pair at the threshold is found with the wanted recall.  Texts are
linked to the first and last of their prefix when their sketches agree; the
groups that these links form are then compared exactly, all with all."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.llm.common import read, stage
from tagflow.llm.hashing import Rolling, mixed
from tagflow.operators.graph import connected_components

WORDS = 5
SIMILARITY = 0.8
TREES, DEPTH = 24, 8
RECALL = 0.999
# Sketches of one bit per hash that differ in more bits belong to texts of similarity under about a half.
SKETCH_DIFFERENCE = 48
# Texts and bytes of a group that are compared together; a larger group is compared part by part.
PART_TEXTS, PART_BYTES = 2048, 16_000_000
CHUNK = 1 << 20


def prefix_length(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """The longest prefix by which some tree still finds a pair of this similarity with this probability."""
    length = DEPTH
    while length > 1 and 1 - (1 - similarity ** length) ** TREES < recall:
        length -= 1
    return length


def _shingles(texts: list[bytes], words: int) -> tuple[np.ndarray, ...]:
    """Hashes of all word n-grams with their text's index, then words and word sequence hash per text.

    A text with fewer words has one n-gram of all of them; one without words has none."""
    data = np.frombuffer(b" ".join([*texts, b""]), "uint8")
    ends = np.cumsum([len(t) + 1 for t in texts])
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.flatnonzero(np.diff(np.concatenate([[True], blank, [True]]).astype("int8")))
    first, last = edge[::2], edge[1::2]
    rolling = Rolling(Rolling(data).of(first, last))
    doc = np.searchsorted(ends, first, "right")
    n = np.bincount(doc, minlength=len(texts))
    end = np.cumsum(n)
    at = np.arange(len(doc))
    full = at + words <= end[doc] if len(doc) else at.astype(bool)
    short = (n > 0) & (n < words)
    start, stop = np.concatenate([at[full], (end - n)[short]]), np.concatenate([at[full] + words, end[short]])
    owner = np.concatenate([doc[full], np.flatnonzero(short)])
    order = np.argsort(owner, kind="stable")
    return rolling.of(start, stop)[order], owner[order], n, rolling.of(end - n, end)


def _signatures(docs: DataFrame, words: int, prefix: int) -> DataFrame:
    """id, hash, size, n_words, text_id (equal for equal word sequences), a label per tree and a sketch."""
    rng = np.random.default_rng(3)
    factor = rng.integers(0, 1 << 31, TREES * DEPTH, "uint32") * np.uint32(2) + np.uint32(1)
    shift = rng.integers(0, 1 << 32, TREES * DEPTH, "uint32")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solve(rows: list[tuple]) -> pa.RecordBatch:
            grams, owner, n, text_id = _shingles([r[2] for r in rows], words)
            there, start = np.unique(owner, return_index=True)
            least = np.zeros((TREES * DEPTH, len(rows)), "uint32")
            if len(there):
                short = (grams >> np.uint64(32)).astype("uint32")
                for i, (a, b) in enumerate(zip(factor, shift)):
                    least[i, there] = np.minimum.reduceat(short * a + b, start)
            bits = (least * np.uint32(0x9E3779B1)) >> np.uint32(31)
            sketch = np.packbits(bits.astype("uint8"), axis=0).T.copy().view("int64")
            labels = np.zeros((len(rows), TREES), "uint64")
            for i in range(prefix):
                labels = mixed(labels + least[i::DEPTH].T + np.uint64(1))
            columns = [[r[0] for r in rows], [r[1] for r in rows], [len(r[2]) for r in rows], n, text_id.view("int64"),
                       list(labels.view("int64")), list(sketch)]
            kinds = [pa.int64()] * 5 + [pa.list_(pa.int64())] * 2
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              ["id", "hash", "size", "n_words", "text_id", "labels", "sketch"])

        rows, held = [], 0
        for b in batches:
            for row in zip(b.column("id").to_pylist(), b.column("hash").to_pylist(), b.column("data")):
                rows.append((*row[:2], row[2].as_py()))
                held += len(rows[-1][2])
                if held > CHUNK:
                    yield solve(rows)
                    rows, held = [], 0
        if rows:
            yield solve(rows)

    return docs.select("id", "hash", "data").mapInArrow(
        scan, "id long, hash long, size long, n_words long, text_id long, labels array<long>, sketch array<long>")


def _candidates(texts: DataFrame) -> DataFrame:
    """Links between texts that share a prefix in some tree, to the first and last text of that prefix."""
    rows = texts.select(F.struct("text_id", "sketch").alias("own"), F.posexplode("labels").alias("tree", "label"))
    ends = rows.groupBy("tree", "label").agg(F.min("own").alias("low"), F.max("own").alias("high")).where(
        F.col("low.text_id") != F.col("high.text_id"))
    met = rows.join(ends, ["tree", "label"]).select("own", F.explode(F.array("low", "high")).alias("other"))
    apart = sum(F.bit_count(F.get("own.sketch", F.lit(i)).bitwiseXOR(F.get("other.sketch", F.lit(i))))
                for i in range(TREES * DEPTH // 64))
    near = met.where((F.col("own.text_id") != F.col("other.text_id")) & (apart <= SKETCH_DIFFERENCE))
    return near.select(F.col("own.text_id").alias("src"), F.col("other.text_id").alias("dst"))


def _links(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, grams: np.ndarray, owner: np.ndarray,
           similarity: float) -> np.ndarray:
    """Which texts of ``left`` and ``right`` are similar, from (gram, owner) pairs sorted by gram without repeats."""
    new = np.append(True, grams[1:] != grams[:-1])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    common = np.zeros((len(left), len(right)), "float32")
    step = 2048
    for at in range(0, int(column.max(initial=-1)) + 1, step):
        i, j = np.searchsorted(column, [at, at + step])
        table = np.zeros((len(sizes), step), "float32")
        table[owner[i:j], column[i:j] - at] = 1
        common += table[left] @ table[right].T
    union = sizes[left][:, None] + sizes[right] - common
    return common >= similarity * union - 1e-3


def _compare(groups: DataFrame, words: int, similarity: float) -> DataFrame:
    """For each text of a group: how many other documents are similar, and the smallest text it is connected to."""

    def solve(rows: list[dict]) -> Iterator[dict]:
        rows = list({(r["text_id"], r["side"]): r for r in rows}.values())
        grams, owner, _, _ = _shingles([r["data"] for r in rows], words)
        order = np.lexsort((owner, grams))
        grams, owner = grams[order], owner[order]
        once = np.append(True, (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1]))
        grams, owner = grams[once], owner[once]
        side, ids = np.array([r["side"] for r in rows]), np.array([r["text_id"] for r in rows])
        within = rows[0]["a"] == rows[0]["b"]
        copies, sizes = np.array([r["copies"] for r in rows]), np.bincount(owner, minlength=len(rows))
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == (0 if within else 1))
        linked = _links(left, right, sizes, grams, owner, similarity)
        if within:
            np.fill_diagonal(linked, False)
        label, n = ids.copy(), np.zeros(len(rows), "int64")
        n[right] += copies[left] @ linked
        if not within:
            n[left] += linked @ copies[right]
        most = np.iinfo("int64").max
        while linked.any():
            before = label.copy()
            label[right] = np.minimum(label[right], np.where(linked, label[left][:, None], most).min(axis=0))
            label[left] = np.minimum(label[left], np.where(linked, label[right], most).min(axis=1))
            if (label == before).all():
                break
        return zip(ids.tolist(), n.tolist(), label.tolist(), [rows[0]["parts"]] * len(rows))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(out: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["text_id", "links", "label", "parts"])

        group, rows, out = None, [], []
        for b in batches:
            for r in b.to_pylist():
                if (r["component"], r["a"], r["b"]) != group:
                    out += solve(rows) if rows else []
                    group, rows = (r["component"], r["a"], r["b"]), []
                rows.append(r)
            if len(out) > 10_000:
                yield batch(out)
                out = []
        out += solve(rows) if rows else []
        if out:
            yield batch(out)

    return groups.mapInArrow(scan, "text_id long, links long, label long, parts long")


def _keyed(docs: DataFrame) -> DataFrame:
    text, least = F.coalesce("text", F.lit("")), F.lit(-(1 << 63)).cast("long")
    return docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), least).alias("id"),
                       F.xxhash64(text).alias("hash"), text.cast("binary").alias("data"))


def near_copy_classes(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: id, hash (of its text), class_id, class_hash, links.

    ``links`` counts the other documents at ``similarity`` or more, exact
    copies included.  Linked documents share a class, named by its first
    document (smallest id, then text hash).  A text of fewer words is one
    n-gram; texts without words are linked to none.  A null id counts as the
    smallest."""
    keyed = _keyed(docs)
    signed = stage(_signatures(keyed, words, prefix_length(similarity)), "signatures")
    own = F.struct("id", "hash")
    texts = stage(signed.where("n_words > 0").groupBy("text_id").agg(
        F.min(own).alias("first"), F.count("*").alias("copies"), F.min("size").alias("size"),
        F.min("labels").alias("labels"), F.min("sketch").alias("sketch")), "texts")
    components = connected_components(_candidates(texts)).select(F.col("node").alias("text_id"), "component")
    members = texts.select("text_id", "first", "copies", "size").join(components, "text_id")
    parts = members.groupBy("component").agg(F.ceil(F.greatest(
        F.count("*") / PART_TEXTS, F.sum("size") / PART_BYTES)).alias("parts"))
    members = members.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("text_id"), F.col("parts")))
    read_again = members.select("*", "first.*").join(keyed.select("id", "hash", "data"), ["id", "hash"])
    # Part a meets part b for all a <= b.
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    groups = read_again.select("component", "parts", "text_id", "copies", "data", "part", others).select(
        "component", "parts", "text_id", "copies", "data", F.least("part", "other").alias("a"),
        F.greatest("part", "other").alias("b"), F.when(F.col("part") > F.col("other"), 1).otherwise(0).alias("side"))
    groups = groups.repartition("component", "a", "b").sortWithinPartitions("component", "a", "b")
    compared = stage(_compare(groups, words, similarity), "compared")
    joined = compared.where("parts > 1").select(F.col("text_id").alias("src"), F.col("label").alias("dst"))
    labels = compared.where("parts = 1").select("text_id", "label")
    if joined.limit(1).count():
        labels = labels.unionByName(connected_components(joined).select(F.col("node").alias("text_id"),
                                                                        F.col("component").alias("label")))
    links = compared.groupBy("text_id").agg(F.sum("links").alias("near"))
    placed = texts.select("text_id", "first", "copies").join(labels, "text_id", "left").join(links, "text_id", "left")
    placed = stage(placed.withColumn("label", F.coalesce("label", "text_id")), "labels")
    heads = placed.groupBy("label").agg(F.min("first").alias("head"))
    classes = placed.join(heads, "label").select(
        "text_id", "head", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("links"))
    # Texts without words have a class of their own.
    known = signed.select("id", "hash", "text_id", "n_words").join(classes, "text_id", "left")
    head = F.when(F.col("n_words") > 0, F.col("head")).otherwise(own)
    return known.select("id", "hash", head["id"].alias("class_id"), head["hash"].alias("class_hash"),
                        F.when(F.col("n_words") > 0, F.col("links")).otherwise(0).alias("links"))


def without_near_copies(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """The first document of each class, whole; a row that is repeated in full stays once."""
    classes = near_copy_classes(docs, words, similarity)
    heads = classes.where((F.col("id") == F.col("class_id")) & (F.col("hash") == F.col("class_hash"))).select("id", "hash")
    kept = _keyed(docs).select("id", "hash", "row").join(heads.distinct(), ["id", "hash"])
    return kept.dropDuplicates(["id", "hash"]).select("row.*")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of links of every document."""
    classes = near_copy_classes(read(spark, root, "documents"))
    return classes.select(F.col("id").alias("doc_id"), "class_id", "links")
