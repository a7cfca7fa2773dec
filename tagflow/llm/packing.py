"""Pack documents into token sequences of a fixed length with little waste."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.llm.common import read, running_totals, stage
from tagflow.llm.tokens import shared_encoder, vocabulary

CAPACITY = 2048
END_ID = 0
ROUNDS = 16
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, path: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 spaced: bool = True) -> DataFrame:
    """Tokenize documents and cut those longer than a sequence.

    Each document ends with ``end_id`` (a null text has only that).  Pieces
    of a cut document are full sequences but for the first."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = shared_encoder(path, spaced), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                data = encoder.encode(text.as_py()) + end
                n = len(data) // 4
                starts = [0, *range((n - 1) % capacity + 1, n, capacity)]
                rows += [(doc_id.as_py(), i, a, b - a, zlib.crc32(data[4 * a:4 * b]))
                         for i, (a, b) in enumerate(zip(starts, [*starts[1:], n]))]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, _PIECE)


def _fillings(price: np.ndarray) -> np.ndarray:
    """For each room, the length that the most valuable filling takes first (0: none), by dynamic programming."""
    n = len(price)
    value, first = np.zeros(n), np.zeros(n, "int64")
    for room in range(1, n):
        got = price[1:room + 1] + value[room - 1::-1]
        best = int(got.argmax())
        if got[best] > value[room - 1]:
            value[room], first[room] = got[best], best + 1 if price[best + 1] > 0 else first[room - 1 - best]
        else:
            value[room], first[room] = value[room - 1], first[room - 1]
    return first


def packing_patterns(counts: np.ndarray, rounds: int = ROUNDS) -> list[tuple[list[int], int]]:
    """Ways to fill a sequence and how often to use each, so that all pieces fit.

    ``counts[n]`` is the number of pieces of n tokens; the last index is the
    capacity.  This solves the linear program over all fillings by
    multiplicative weights: a piece is worth its length times a weight, a
    knapsack finds the most valuable fillings, and the weight of lengths that
    lag behind their share of each round grows.  Fillings are used whole
    times; best fit packs what is left over."""
    capacity, left, patterns = len(counts) - 1, counts.astype("int64").copy(), []
    weight, size = np.ones(capacity + 1), np.arange(capacity + 1) / capacity

    def use(items: list[int], most: int) -> int:
        need = Counter(items)
        times = min(most, *(int(left[n]) // k for n, k in need.items()))
        if times > 0:
            patterns.append((items, times))
            for n, k in need.items():
                left[n] -= k * times
        return times

    for t in range(rounds):
        first, goal = _fillings(np.where(left > 0, size * weight, 0.0)), left - left // (rounds - t)
        for n in np.flatnonzero(left)[::-1].tolist():
            if left[n] > goal[n]:
                items, room = [n], capacity - n
                while room and first[room]:
                    items.append(int(first[room]))
                    room -= items[-1]
                use(items, int(left[n] - goal[n]))
        weight *= np.exp(left / np.maximum(counts, 1) - (rounds - t - 1) / rounds)
    while (there := np.flatnonzero(left)).size:
        items, room, spare = [], capacity, left.copy()
        while (at := int(np.searchsorted(there, room, "right")) - 1) >= 0:
            while at >= 0 and not spare[there[at]]:
                at -= 1
            if at < 0:
                break
            items.append(int(there[at]))
            spare[items[-1]] -= 1
            room -= items[-1]
        use(items, int(left.max()))
    return patterns


def _places(patterns: list[tuple[list[int], int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of equally long pieces: their first (length, number) as one key, first sequence, offset."""
    seen, sequence, rows = Counter(), 0, []
    for items, times in patterns:
        offset = 0
        for n in items:
            rows.append(((n << 40) + seen[n], sequence, offset))
            seen[n] += times
            offset += n
        sequence += times
    keys, sequences, offsets = np.array(sorted(rows), "int64").reshape(-1, 3).T
    return keys, sequences, offsets


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece its sequence_id and offset.

    Only the number of pieces of each length reaches the driver: ``capacity``
    numbers at most.  Pieces of a length are numbered in order of doc_id, and
    each filling takes a run of these numbers, so repeated rows get places of
    their own.  An empty table gives an empty result."""
    pieces = stage(pieces, "pieces")
    counts = np.zeros(capacity + 1, "int64")
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    places = pieces.sparkSession.sparkContext.broadcast(_places(packing_patterns(counts)))
    numbered = running_totals(pieces.withColumn("one", F.lit(1).cast("long")), ["length"], ["doc_id", "piece"],
                              {"number": "one"}).drop("one")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sequences, offsets = places.value
        for b in batches:
            key = (b.column("length").to_numpy() << 40) + b.column("number").to_numpy()
            at = np.searchsorted(keys, key, "right") - 1
            added = [pa.array(sequences[at] + key - keys[at]), pa.array(offsets[at])] if len(key) else [pa.array([], pa.int64())] * 2
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], *added], [*b.schema.names[:-1], "sequence_id", "offset"])

    return numbered.mapInArrow(place, f"{_PIECE}, sequence_id long, offset long")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 2048 tokens."""
    return pack(token_pieces(read(spark, root, "documents"), vocabulary("byte_bpe_50k.json")))
