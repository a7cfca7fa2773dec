"""Find and cut long passages that occur more than once in a corpus.

A passage counts if a string of ``LENGTH`` bytes starts at two places.  All
suffixes of a corpus can't be sorted together, so they are first dealt out:
each string of that length is represented by the smallest hash among its
short substrings, its mark.  Equal strings have equal marks, about one string
in 170 starts a new mark, and only marks that occur twice are looked at
again.  Suffixes that share a mark are sorted by their first ``LENGTH`` bytes
(by fingerprint, which puts equal ones side by side like letter order does)
and then by position.  There the previous smaller position tells whether the
longest previous factor of a suffix reaches ``LENGTH``.

Passages can also be measured in words.  Each word is then written as a hash
of ``CODE`` bytes, and the same search runs over these codes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.llm.common import read, stage
from tagflow.llm.hashing import Rolling

LENGTH = 400
GRAM = 64
# Bytes that stand for a word, and the length of the substrings hashed among them.
CODE, CODE_GRAM = 4, 32
# Bytes hashed at a time, and different surroundings of one mark that a task sorts together.
CHUNK = 1 << 20
SHARE = 2048
_RUN = "mark long, surroundings long, id long, hash long, lo long, hi long"
_KEY = ["id", "hash"]


def _marks(data: np.ndarray, ends: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one mark: mark, hash of the run's bytes, document, first start, end.

    ``data`` joins documents that end at ``ends``; no string crosses an end."""
    n = len(data) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, "int64") for _ in range(5))
    rolling = Rolling(data)
    hashes = rolling.all(gram)
    places = np.uint64((1 << 22) - 1)
    least = (hashes & ~places) | np.arange(len(hashes), dtype="uint64")
    width, have = length - gram + 1, 1
    while have * 2 <= width:
        least, have = np.minimum(least[:-have], least[have:]), have * 2
    least = np.minimum(least[:n], least[width - have:width - have + n])
    at = (least & places).astype("int64")
    doc = np.searchsorted(ends, np.arange(n), "right")
    inside = np.arange(n) + length <= ends[doc]
    new = np.ones(n, bool)
    new[1:] = (at[1:] != at[:-1]) | (doc[1:] != doc[:-1]) | ~inside[:-1]
    lo = np.flatnonzero(new & inside)
    stop = np.flatnonzero(np.append(new[1:] | ~inside[1:], True) & inside) + 1
    return hashes[at[lo]].view("int64"), rolling.of(lo, stop + length - 1).view("int64"), doc[lo], lo, stop


def _runs(docs: DataFrame, length: int, gram: int, searched: Callable[[bytes], bytes]) -> DataFrame:
    """The runs of each document's bytes as ``searched`` returns them."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solve() -> pa.RecordBatch:
            ends = np.cumsum([len(p[0]) for p in parts])
            mark, around, doc, lo, hi = _marks(np.frombuffer(b"".join(p[0] for p in parts), "uint8"), ends, length, gram)
            ids, hashes, shift = (np.array([p[i] for p in parts], "int64") for i in (1, 2, 3))
            shift -= ends - [len(p[0]) for p in parts]
            columns = (mark, around, ids[doc], hashes[doc], lo + shift[doc], hi + shift[doc])
            return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["mark", "surroundings", "id", "hash", "lo", "hi"])

        parts, held = [], 0
        for b in batches:
            for own, text_hash, text in zip(b.column("id").to_pylist(), b.column("hash").to_pylist(), b.column("data")):
                # Long texts go piece by piece; pieces overlap so that each string lies whole in one.
                data = searched(text.as_buffer())
                for at in range(0, max(len(data) - length + 1, 0), CHUNK):
                    parts.append((memoryview(data)[at:at + CHUNK + length - 1], own, text_hash, at))
                    held += len(parts[-1][0])
                    if held >= CHUNK:
                        yield solve()
                        parts, held = [], 0
        if parts:
            yield solve()

    return docs.select(*_KEY, "data").mapInArrow(scan, _RUN)


def _sorted_repeats(groups: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Spans of the strings that occur at another (with keep_first: an earlier) place of their group."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def fingerprints(rows: list[tuple]) -> np.ndarray:
            """Fingerprint, id, text hash and start of each suffix that belongs to this task's share."""
            ends = np.cumsum([len(r[0]) for r in rows])
            size = np.array([len(r[0]) - length + 1 for r in rows])
            row = np.repeat(np.arange(len(rows)), size)
            within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            at = within + (ends - size - length + 1)[row]
            prints = Rolling(np.frombuffer(b"".join(r[0] for r in rows), "uint8")).all(length)[at]
            ids, hashes, lo, share, shares = (np.array([r[i] for r in rows], "int64") for i in range(1, 6))
            mine = (prints % shares[row].astype("uint64")).astype("int64") == share[row]
            return np.stack([prints.view("int64"), ids[row], hashes[row], lo[row] + within])[:, mine]

        def solve(suffixes: list[np.ndarray]) -> pa.RecordBatch:
            prints, ids, hashes, at = np.concatenate(suffixes, axis=1)
            order = np.lexsort((at, hashes, ids, prints))
            same = prints[order[1:]] == prints[order[:-1]]
            repeated = np.zeros(len(order), bool)
            repeated[order[1:][same]] = True
            if not keep_first:
                repeated[order[:-1][same]] = True
            found = np.flatnonzero(repeated)
            i, h, p = ids[found], hashes[found], at[found]
            new = np.ones(len(found), bool)
            new[1:] = (i[1:] != i[:-1]) | (h[1:] != h[:-1]) | (p[1:] != p[:-1] + 1)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(found)) - 1 if len(found) else first
            return pa.RecordBatch.from_arrays([pa.array(i[first]), pa.array(h[first]), pa.array(p[first]),
                                               pa.array(p[last] + length)], ["id", "hash", "start", "end"])

        group, rows, held, suffixes, count = None, [], 0, [], 0
        for b in batches:
            for own, share, shares, *rest, data in zip(*(b.column(c).to_pylist() for c in (
                    "mark", "share", "shares", "id", "hash", "lo")), b.column("data")):
                if (own, share) != group and count + held > CHUNK:
                    yield solve([*suffixes, fingerprints(rows)] if rows else suffixes)
                    rows, held, suffixes, count = [], 0, [], 0
                group = own, share
                rows.append((data.as_py(), *rest, share, shares))
                held += len(rows[-1][0])
                if held > CHUNK:
                    suffixes.append(fingerprints(rows))
                    count += suffixes[-1].shape[1]
                    rows, held = [], 0
        if rows or suffixes:
            yield solve([*suffixes, fingerprints(rows)] if rows else suffixes)

    return groups.mapInArrow(scan, "id long, hash long, start long, end long")


def _keyed(docs: DataFrame) -> DataFrame:
    """The rows with their text as bytes and a key; rows equal in both are one document to this module."""
    text = F.coalesce("text", F.lit(""))
    least = F.lit(-(1 << 63)).cast("long")
    return docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), least).alias("id"),
                       F.xxhash64(text).alias("hash"), text.cast("binary").alias("data"))


def _word_edges(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word."""
    x = np.frombuffer(data, "uint8")
    blank = (x == 32) | ((x >= 9) & (x <= 13))
    edge = np.flatnonzero(np.diff(np.concatenate([[True], blank, [True]]).astype("int8")))
    return edge[::2], edge[1::2]


def _codes(data: bytes) -> bytes:
    """Each word as a hash of ``CODE`` bytes, with nothing between words."""
    return (Rolling(np.frombuffer(data, "uint8")).of(*_word_edges(data)) >> np.uint64(32)).astype("<u4").tobytes()


def _word_codes(keyed: DataFrame) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            coded = pa.array([_codes(d.as_buffer()) for d in b.column("data")], pa.binary())
            yield pa.RecordBatch.from_arrays([b.column("id"), b.column("hash"), coded], [*_KEY, "data"])

    return keyed.select(*_KEY, "data").mapInArrow(scan, "id long, hash long, data binary")


def _has_long_words(data: bytes, length: int, words: int) -> bool:
    """Whether some string of ``length`` bytes may hold fewer than ``words`` whole words."""
    first, last = _word_edges(data)
    n = min(words - 1, len(first))
    starts, ends = np.append(0, first), np.append(last, len(data))
    return bool((ends[n:] - starts[:len(starts) - n] >= length).any())


def _repeats(keyed: DataFrame, runs: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """id, hash, start and end of the repeated strings among the runs of these documents."""
    runs = stage(runs, "runs")
    where = F.struct("id", "hash", "lo", "hi")
    kinds = runs.groupBy("mark", "surroundings").agg(F.count("*").alias("n"), F.min(where).alias("first"))
    marks = kinds.groupBy("mark").agg(F.count("*").alias("kinds"), F.sum("n").alias("places")).where("places > 1")
    kinds = stage(kinds.join(marks, "mark"), "kinds")
    # Runs with equal bytes are repeated as a whole; one of them stands for all where surroundings differ.
    again = runs.join(kinds.where("n > 1").select("mark", "surroundings", "first"), ["mark", "surroundings"])
    if keep_first:
        again = again.where(where != F.col("first"))
    whole = again.select(*_KEY, F.col("lo").alias("start"), (F.col("hi") + length - 1).alias("end"))
    differ = kinds.where("kinds > 1").select("mark", "first.*", F.ceil(F.col("kinds") / SHARE).alias("shares"))
    data = F.substring("data", (F.col("lo") + 1).cast("int"), (F.col("hi") - F.col("lo") + length - 1).cast("int"))
    texts = differ.join(keyed.select(*_KEY, "data"), _KEY).select("mark", "shares", *_KEY, "lo", data.alias("data"))
    groups = texts.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
    groups = groups.repartition("mark", "share").sortWithinPartitions("mark", "share")
    return whole.unionByName(_sorted_repeats(groups, length, keep_first))


def repeated_spans(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, keep_first: bool = True,
                   words: int | None = None) -> DataFrame:
    """id, hash and the sorted spans of each document's repeated strings (start and end in bytes; they may overlap).

    With ``words``, strings of so many words count too; their spans have
    in_words set and count bytes of word codes."""
    keyed = _keyed(docs)
    # Where so many words always fit in the length, the search in words finds all.
    searched = lambda data: data if words is None or _has_long_words(data, length, words) else b""
    spans = _repeats(keyed, _runs(keyed, length, gram, searched), length, keep_first).withColumn("in_words", F.lit(False))
    if words is not None:
        size = words * CODE
        in_words = _repeats(_word_codes(keyed), _runs(keyed, size, CODE_GRAM, _codes), size, keep_first)
        spans = spans.unionByName(in_words.withColumn("in_words", F.lit(True)))
    return spans.groupBy(_KEY).agg(F.array_sort(F.collect_list(F.struct("start", "end", "in_words"))).alias("spans"))


def _in_bytes(data: bytes, spans: list[dict] | None) -> list[dict]:
    """The spans sorted by start, those in word codes changed to the bytes of their whole words."""
    if not any(s["in_words"] for s in spans or []):
        return spans or []
    first, last = _word_edges(data)
    out = [s if not s["in_words"] else {"start": int(first[-(-s["start"] // CODE)]), "end": int(last[s["end"] // CODE - 1])}
           for s in spans]
    return sorted(out, key=lambda s: s["start"])


def cut(data: bytes, spans: list[dict] | None) -> tuple[bytes, int]:
    """The bytes outside all spans, and how many runs were cut."""
    kept, at, runs = [], 0, 0
    for s in spans or []:
        if s["start"] > at or not runs:
            kept.append(data[at:s["start"]])
            runs += 1
        at = max(at, s["end"])
    return b"".join([*kept, data[at:]]), runs


def without_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = True, words: int | None = None) -> DataFrame:
    """Each row as a struct with its bytes before (data) and after (kept) the cut, kept_text and n_spans.

    A cut may fall inside a character; kept_text leaves out what remains of it.
    Later copies of a passage go and the first, by doc_id and position,
    stays; without ``keep_first`` every copy goes.  With ``words``, passages of
    so many words are cut as well as those of ``length`` bytes, whatever white
    space separates the words.  A null text is empty.
    Rows repeated in full are copies of each other, but as one document they
    keep the same first passages."""
    spans = repeated_spans(docs, length, keep_first=keep_first, words=words)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = ((d.as_py(), s.as_py()) for d, s in zip(b.column("data"), b.column("spans")))
            done = [cut(d, _in_bytes(d, s)) for d, s in rows]
            yield pa.RecordBatch.from_arrays(
                [b.column("row"), b.column("data"), pa.array([d for d, _ in done], pa.binary()),
                 pa.array([d.decode("utf-8", "ignore") for d, _ in done], pa.string()),
                 pa.array([n for _, n in done], pa.int64())], ["row", "data", "kept", "kept_text", "n_spans"])

    joined = _keyed(docs).select(*_KEY, "row").join(spans, _KEY, "left").select(
        "row", F.coalesce("row.text", F.lit("")).cast("binary").alias("data"), "spans")
    kind = joined.schema["row"].dataType.simpleString()
    return joined.mapInArrow(apply, f"row {kind}, data binary, kept binary, kept_text string, n_spans long")


def cut_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Cut all bytes of repeated passages from every document, and describe what is left."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    done = without_repeats(docs, keep_first=False)
    n, left = F.length("data").cast("long"), F.length("kept")
    return done.select("row.doc_id", n.alias("n_bytes"), (n - left).alias("n_removed"), "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"), F.col("kept_text").alias("text"))
