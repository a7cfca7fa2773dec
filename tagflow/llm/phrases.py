"""Phrases whose words belong together, per language, found best first."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.llm.common import arrow_rows, read, stage
from tagflow.llm.hashing import Rolling, mixed

TOP, LEAST, LONGEST = 2000, 100, 5
# Words are grown into phrases in steps: first those up to 2**BEGIN times as frequent as the rarest, then with MORE times the exponent.
BEGIN, MORE = 3, 2
LEVELS = 4
# Bytes of text and words handled together, and counts kept before they are handed on.
SLICE, WORDS, KEPT = 1 << 20, 1 << 16, 1 << 17
# Word ids in a stored row, and rows given to Python at once.
ROW, ROWS = 1024, 1000
# A set of phrases is sent to all tasks as one bit for each of 2**BITS hash values: 8 MB at most, packed.
BITS = 26
# Hashes travel in groups that share their first GROUP bits.
GROUP = 12
_TURN = 13

_LOWER = np.arange(256, dtype="uint8")
_LOWER[ord("A"):ord("Z") + 1] += 32
_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_GAP = _BREAK | np.isin(np.arange(256), list(b" \t"))
_PLACES = [f"w{i}" for i in range(1, LONGEST + 1)]


# ---------------------------------------------------------------- words

def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about SLICE bytes."""
    start = total = 0
    for i, size in enumerate(pc.binary_length(texts).to_numpy(zero_copy_only=False)):
        if total and total + size > SLICE:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(texts):
        yield start, len(texts)


def _words(texts: pa.Array, langs: pa.Array) -> tuple[np.ndarray, ...]:
    """Lower-case bytes of some texts and, for each word, its start, end, piece, text and id.

    An id is a hash of language and word.  Phrases do not leave their piece."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    offsets = np.frombuffer(texts.buffers()[1], "int32")[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = _LOWER[np.frombuffer(raw, "uint8")[offsets[0]:offsets[-1]]] if raw else np.zeros(0, "uint8")
    offsets = offsets - offsets[0]
    gap = _GAP[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = gap[:-1], gap[1:]
    before[edges], after[edges - 1] = True, True
    start, end = np.flatnonzero(~gap & before), np.flatnonzero(~gap & after) + 1
    text = np.searchsorted(offsets, start, "right") - 1
    piece = np.searchsorted(np.flatnonzero(_BREAK[data]), start) + text
    ids = np.empty(len(start), "uint64")
    for i in range(0, len(start), WORDS):
        some = slice(i, i + WORDS)
        low, high = start[i], end[some][-1]
        ids[some] = Rolling(data[low:high]).of(start[some] - low, end[some] - low)
    known = {name: np.frombuffer(blake2b(name.encode(), digest_size=8).digest(), "uint64")[0] for name in pc.unique(langs).to_pylist()}
    ids = mixed(ids ^ np.array([known[name] for name in langs.to_pylist()], "uint64")[text]) if len(ids) else ids
    return data, start, end, piece, text, np.maximum(ids, 1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for low, high in _slices(b.column("text")):
            langs = b.column("lang")[low:high]
            data, start, end, _, text, ids = _words(b.column("text")[low:high], langs)
            if not len(ids):
                continue
            ids, first, n = np.unique(ids, return_index=True, return_counts=True)
            # Words and what lies between them, in turn.
            order = first.argsort()
            bounds = np.stack([start[first[order]], end[first[order]]], axis=1).ravel().astype("int32")
            spans = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[order].view("int64")), langs.take(pa.array(text[first[order]])),
                 spans.take(pa.array(np.arange(0, len(bounds), 2))), pa.array(n[order])], ["id", "lang", "word", "n"])


def _encode(frequent: np.ndarray):
    """Texts as word ids, with a zero wherever phrases end: between pieces, and for words that are not frequent."""
    sent = _packed(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _unpacked(sent)
        for b in batches:
            for low, high in _slices(b.column("text")):
                *_, piece, _, ids = _words(b.column("text")[low:high], b.column("lang")[low:high])
                if not len(ids):
                    continue
                ids = np.where(_held(known, ids), ids, np.uint64(0))
                cut = np.flatnonzero(piece[1:] != piece[:-1]) + 1
                ids = np.pad(np.insert(ids, cut, 0), 1)
                # Single words between zeros are in no phrase, and one zero does for many.
                apart = np.ones(len(ids), bool)
                apart[1:-1] = (ids[:-2] == 0) & ((ids[2:] == 0) | (ids[1:-1] == 0))
                apart[[0, -1]] = False
                ids = ids[~apart]
                # A row also has the word before its own and those that phrases from its last word may need.
                around = np.pad(ids, (1, LONGEST))
                rows = [around[i:i + ROW + 1 + LONGEST].tobytes() for i in range(0, len(ids), ROW)]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["ids"])
    return run


# ---------------------------------------------------------------- sets of phrases

def _key(words: list) -> np.ndarray:
    """One hash per phrase from the ids of its words."""
    key = words[0]
    for i, w in enumerate(words[1:], 1):
        key = key ^ (w << np.uint64(_TURN * i) | w >> np.uint64(64 - _TURN * i))
    return key


def _key_column(words: Column) -> Column:
    """``_key`` of an array of ids."""
    def turned(w: Column, i: Column) -> Column:
        left, right = F.call_function("shiftleft", w, i * _TURN), F.call_function("shiftrightunsigned", w, 64 - i * _TURN)
        return F.when(i == 0, w).otherwise(left.bitwiseOR(right))
    return F.aggregate(F.transform(words, turned), F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))


def _bits(phrases: DataFrame) -> np.ndarray:
    """A set of phrases (column ``phrase``, or their ``key``) as bits; a few others seem to be in it."""
    key = F.col("key") if "key" in phrases.columns else _key_column(F.col("phrase"))
    slot = F.shiftrightunsigned(key, 64 - BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("slot", F.lit(64)).cast("int"))
    rows = phrases.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    held = np.zeros(1 << BITS - 6, "uint64")
    held[rows["at"].to_numpy()] = rows["bits"].to_numpy().view("uint64")
    return held


def _packed(bits: np.ndarray) -> bytes:
    """Bits as they travel with a job; few are set in a small set, which then takes little room."""
    return zlib.compress(bits, 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), "uint64")


def _held(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys >> np.uint64(64 - BITS)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


# ---------------------------------------------------------------- counting

def _merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Equal phrases as one: their words, count, and least and greatest neighbour on either side."""
    words, n, left, left2, right, right2 = (np.concatenate(p, axis=-1) for p in zip(*parts))
    key = np.zeros(words.shape[1], "uint64")
    for w in words:
        key = mixed(key + w)
    order = key.argsort()
    at = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1]))
    if not len(order):
        return words, n, left, left2, right, right2
    return (words[:, order[at]], np.add.reduceat(n[order], at), np.minimum.reduceat(left[order], at), np.maximum.reduceat(left2[order], at),
            np.minimum.reduceat(right[order], at), np.maximum.reduceat(right2[order], at))


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word ids, and the places in them where a phrase may begin."""
    for b in batches:
        column = b.column("ids")
        if not len(column):
            continue
        bounds = np.frombuffer(column.buffers()[1], "int32")[column.offset:column.offset + len(column) + 1]
        ids = np.frombuffer(column.buffers()[2], "uint64", (bounds[-1] - bounds[0]) // 8, bounds[0])
        starts, ends = (bounds[:-1] - bounds[0]) // 8, (bounds[1:] - bounds[0]) // 8
        own = ids != 0
        own[starts] = False
        for i in range(1, LONGEST + 1):
            own[ends - i] = False
        every = np.flatnonzero(own)
        for low in range(0, len(every), WORDS):
            yield ids, every[low:low + WORDS]


def _of_length(ids: np.ndarray, at: np.ndarray, length: int, head: int, held: np.ndarray) -> np.ndarray:
    """Those places that begin a phrase of this length whose first ``head`` words are in the set."""
    for i in range(1, length):
        at = at[ids[at + i] != 0]
    return at[_held(held, _key([ids[at + i] for i in range(head)]))]


def _grouped(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Sorted hashes and their counts, one row for each group: the 32 bits after the shared ones tell hashes apart."""
    group = (keys >> np.uint64(64 - GROUP)).astype("int32")
    at = np.flatnonzero(np.append(True, group[1:] != group[:-1])[:len(keys)])
    bounds = pa.py_buffer((np.append(at, len(keys)) * 4).astype("int32"))
    rest, times = (keys >> np.uint64(32 - GROUP)).astype("uint32"), np.minimum(n, (1 << 32) - 1).astype("uint32")
    columns = (pa.Array.from_buffers(pa.binary(), len(at), [None, bounds, pa.py_buffer(x)]) for x in (rest, times))
    return pa.RecordBatch.from_arrays([pa.array(group[at]), *columns], ["part", "keys", "n"])


def _often(least: int):
    """The hashes that occur ``least`` times or more, from rows sorted by group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solve() -> pa.RecordBatch:
            keys, times = (np.frombuffer(b"".join(x), "uint32") for x in (rest, n))
            order = keys.argsort()
            keys = keys[order]
            at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            found = keys[at[np.add.reduceat(times[order].astype("int64"), at) >= least]].astype("uint64")
            found = np.uint64(part) << np.uint64(64 - GROUP) | found << np.uint64(32 - GROUP)
            return pa.RecordBatch.from_arrays([pa.array(found.view("int64"))], ["key"])

        part, rest, n = None, [], []
        for b in batches:
            for own, *both in zip(*(b.column(c).to_pylist() for c in ("part", "keys", "n"))):
                if own != part and rest:
                    yield solve()
                    rest, n = [], []
                part = own
                rest.append(both[0])
                n.append(both[1])
        if rest:
            yield solve()
    return run


def _count_keys(length: int, held: np.ndarray):
    """Count the one-word extensions of phrases in a set, by hash."""
    sent = _packed(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begun = _unpacked(sent)
        keys, n = np.zeros(0, "uint64"), np.zeros(0, "int64")
        more, size = [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            every, times = np.concatenate([keys, *more]), np.concatenate([n, np.ones(size, "int64")])
            order = every.argsort()
            at = np.flatnonzero(np.append(True, every[order][1:] != every[order][:-1])[:len(every)])
            return every[order[at]], np.add.reduceat(times[order], at) if len(at) else times

        for ids, places in _places(batches):
            at = _of_length(ids, places, length, length - 1, begun)
            more.append(_key([ids[at + i] for i in range(length)]))
            size += len(at)
            if size > 2 * KEPT:
                keys, n = merged()
                more, size = [], 0
                if len(keys) > 4 * KEPT:
                    yield _grouped(keys, n)
                    keys, n = keys[:0], n[:0]
        yield _grouped(*merged())
    return run


def _count(sizes: dict[int, np.ndarray], last: np.ndarray | None = None):
    """Count the phrases of each size that are in its set, with their neighbours; their last words must be in ``last``."""
    # One set may serve several sizes; it is sent once.
    sent = {id(held): _packed(held) for held in sizes.values()}
    sent_of, sent_last = {length: id(held) for length, held in sizes.items()}, None if last is None else _packed(last)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = {name: _unpacked(data) for name, data in sent.items()}
        ends = None if sent_last is None else _unpacked(sent_last)
        kept, size = [], 0
        for ids, places in _places(batches):
            for length, name in sent_of.items():
                at = _of_length(ids, places, length, length, sets[name])
                at = at if ends is None else at[_held(ends, ids[at + length - 1])]
                words = np.zeros((LONGEST, len(at)), "uint64")
                for i in range(length):
                    words[i] = ids[at + i]
                left, right = ids[at - 1].view("int64"), ids[at + length].view("int64")
                kept.append(_merged([(words, np.ones(len(at), "int64"), left, left, right, right)]))
                size += len(kept[-1][1])
            if size > KEPT:
                kept = [_merged(kept)]
                size = len(kept[0][1])
                if size > KEPT // 2:
                    yield _counted(kept[0])
                    kept, size = [], 0
        if kept:
            yield _counted(_merged(kept))
    return run


def _counted(rows: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    words, n, *sides = rows
    return pa.RecordBatch.from_arrays([*(pa.array(w.view("int64")) for w in words), pa.array(n), *map(pa.array, sides)],
                                      [*_PLACES, "n", "l1", "l2", "r1", "r2"])


def _phrase_counts(runs: DataFrame, sizes: dict[int, np.ndarray], last: np.ndarray | None = None) -> DataFrame:
    """phrase (array of word ids), n, and whether one longer phrase has all its occurrences."""
    schema = ", ".join(f"{c} long" for c in [*_PLACES, "n", "l1", "l2", "r1", "r2"])
    counted = runs.mapInArrow(_count(sizes, last), schema).groupBy(_PLACES).agg(
        F.sum("n").alias("n"), F.min("l1").alias("l1"), F.max("l2").alias("l2"), F.min("r1").alias("r1"), F.max("r2").alias("r2"))
    phrase = F.filter(F.array(*_PLACES), lambda w: w != 0)
    inside = ((F.col("l1") == F.col("l2")) & (F.col("l1") != 0)) | ((F.col("r1") == F.col("r2")) & (F.col("r1") != 0))
    return counted.select(phrase.alias("phrase"), "n", (inside & (F.col(_PLACES[-1]) == 0)).alias("inside"))


# ---------------------------------------------------------------- search

def _level(bound: Column) -> Column:
    """Bounds in steps of about a fifth, LEVELS for each doubling."""
    return F.floor(F.log2(bound.cast("double")) * LEVELS).cast("int")


def _scores(grown: DataFrame, counts: DataFrame, words: DataFrame) -> DataFrame:
    """Each phrase with its weakest cut: l and r, the counts of both sides, and the score."""
    cut = grown.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)))
    sides = cut.withColumn("left", F.slice("phrase", F.lit(1), F.col("k"))).withColumn("right", F.slice("phrase", F.col("k") + 1, F.size("phrase")))
    sides = sides.join(counts.select(F.col("phrase").alias("left"), F.col("n").alias("l")), "left")
    sides = sides.join(counts.select(F.col("phrase").alias("right"), F.col("n").alias("r")), "right")
    of = words.select("id", "lang", "total")
    sides = sides.join(of, F.col("phrase")[0] == of["id"])
    exact = {c: f"cast({c} as decimal(18,0))" for c in ("n", "total", "l", "r")}
    score = F.expr(f"(cast(1000 as decimal(4,0)) * ({exact['n']} * {exact['total']})) div ({exact['l']} * {exact['r']})")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return sides.groupBy("lang", "phrase", "n", "inside", "total").agg(weakest).select(
        "lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score", "inside")


def _grow(runs: DataFrame, roots: DataFrame, ends: DataFrame, words: DataFrame, least: int) -> DataFrame | None:
    """Every frequent phrase from one of the words ``roots`` to one of ``ends``, scored; none if there is no such phrase."""
    grown, frontier, last = None, _bits(roots), _bits(ends)
    first = roots.select(F.col("id").alias("first"))
    for length in range(2, LONGEST + 1):
        # Most extensions are rare: hashes are counted first, and only phrases that occur often enough are spelled out.
        hashes = runs.mapInArrow(_count_keys(length, frontier), "part int, keys binary, n binary")
        frontier = _bits(hashes.repartition("part").sortWithinPartitions("part").mapInArrow(_often(least), "key long"))
        if not frontier.any():
            break
        counted = _phrase_counts(runs, {length: frontier}, last).where(F.col("n") >= least)
        found = stage(counted.join(first, F.col("phrase")[0] == F.col("first"), "left_semi"), "phrases")
        grown = found if grown is None else grown.unionByName(found)
    if grown is None:
        return None
    # Both parts of each cut; single words are known.
    inner = F.sequence(F.lit(2), F.size("phrase") - 1)
    parts = F.concat(F.transform(inner, lambda i: F.slice("phrase", F.lit(1), i)), F.transform(inner, lambda i: F.slice("phrase", i, F.size("phrase"))))
    held = _bits(grown.where(F.size("phrase") > 2).select(F.explode(parts).alias("phrase")).distinct())
    counts = words.select("phrase", "n")
    if held.any():
        counts = counts.unionByName(_phrase_counts(runs, {length: held for length in range(2, LONGEST)}).select("phrase", "n"))
    return stage(_scores(grown, counts, words), "phrase-scores")


def collocations(docs: DataFrame, top: int = TOP, least: int = LEAST) -> DataFrame:
    """The phrases of 2 to 5 words that say most about their language, the best ``top`` of each.

    ``docs`` has lang and text.  A-Z is lower-cased; phrases do not pass
    ``.,;:!?`` or a line break, and spaces and tabs separate words.  A phrase
    that occurs ``least`` times or more scores, in thousandths, how much more
    often it occurs than its two parts would together by chance, at the cut
    where that is least (the first such cut).  It is left out if one longer
    phrase has all its occurrences.

    Returned are lang (null: ``und``), rank, phrase, a, l and r (occurrences of
    the phrase and its parts), n (words of the language) and score.  Equal
    scores go to the more frequent phrase, then to the first by bytes.
    Languages without such phrases, and empty tables, give no rows.

    No phrase scores above 1000 * n / (count of its first word), nor above the
    same for its last word.  So words are grown into phrases from the highest
    bound down, and a language is done when no word left has a bound that
    reaches its last ranked score."""
    with arrow_rows(docs.sparkSession, ROWS):
        return _best_first(docs, top, least)


def _best_first(docs: DataFrame, top: int, least: int) -> DataFrame:
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = texts.mapInArrow(_count_words, "id long, lang string, word string, n long")
    counted = stage(counted.groupBy("id", "lang", "word").agg(F.sum("n").alias("n")), "phrase-words")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    bound = F.expr("(1000 * cast(total as decimal(18,0))) div n")
    frequent = counted.where(F.col("n") >= least).join(totals, "lang").withColumn("level", _level(bound))
    words = stage(frequent.withColumn("phrase", F.array("id")), "phrase-roots")
    runs = stage(texts.mapInArrow(_encode(_bits(words)), "ids binary"), "phrase-runs")

    levels = stage(words.select("lang", "level").distinct(), "phrase-levels")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    grown, doublings, done = None, BEGIN, levels.groupBy("lang").agg(F.max("level").alias("highest"), (F.max("level") + 1).alias("done"))
    while True:
        # Down to this level words are grown now, but not below the last ranked score.  Frequent words come late, as
        # they are in many phrases by chance, more in a larger corpus, and these score too low to be ranked.
        left = levels.join(done, "lang").where("level < done").groupBy("lang", "highest", "done").agg(F.max("level").alias("next"))
        goal, last = F.least(F.col("highest") - LEVELS * doublings, "next"), F.lit(None).cast("int")
        if grown is not None:
            ranked = grown.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == top)
            left, last = left.join(ranked.select("lang", _level(F.col("score")).alias("last")), "lang", "left"), F.col("last")
        steps = stage(left.select("lang", "highest", "done", F.greatest(goal, last).alias("goal"), last.alias("last")), "phrase-steps")
        placed = words.join(steps, "lang")
        roots = placed.where("level >= goal and level < done")
        if roots.isEmpty():
            break
        more = _grow(runs, roots, placed.where("last is null or level >= last"), words, least)
        if more is not None:
            more = more.where("not inside").drop("inside")
            grown = more if grown is None else grown.unionByName(more)
        done, doublings = steps.select("lang", "highest", F.least("done", "goal").alias("done")), doublings * MORE
    if grown is None:
        return docs.sparkSession.createDataFrame([], "lang string, rank int, phrase string, a long, l long, r long, n long, score long")
    near = grown.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= top)
    spelled = near.select("phrase", F.posexplode("phrase").alias("at", "id")).join(words.select("id", "word"), "id")
    spelled = spelled.groupBy("phrase").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("text"))
    named = near.join(spelled, "phrase").withColumn("phrase", F.array_join("text.word", " "))
    exact = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return named.withColumn("rank", F.row_number().over(exact)).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def top_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 best phrases of each language in the table documents."""
    return collocations(read(spark, root, "documents"))
