"""Score text quality: random Fourier features of document statistics, ridge regression, isotonic calibration."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.llm.common import read, stage

FEATURES = 300
WIDTH = 3.0
RIDGE = 1e-3
BINS = 500
THRESHOLD = 0.3
# The normal equations are summed in this many tasks.
SUMS = 24
_STATS = 16


def document_statistics(text: str) -> list[float]:
    """Sizes, shares and repetition of a text; zeros for an empty one."""
    words = text.split()
    if not words:
        return [0.0] * _STATS
    n, chars, ascii_text = len(words), len(text), text.encode("utf-8", "replace")
    lines = [x for x in text.split("\n") if x.strip()]
    counts, word_chars = Counter(words), sum(map(len, words))
    symbols = sum(map(ascii_text.count, b"#*$%&|<>"))
    lower = sum(w.islower() for w in counts)
    return [np.log1p(n), word_chars / n, len(counts) / n, max(counts.values()) / n, symbols / n,
            text.count("!") / n, (text.count(".") + text.count(",")) / n, sum(w.isupper() for w in words) / n,
            lower / len(counts), sum(map(ascii_text.count, b"0123456789")) / chars, len(lines) / n,
            1 - len(set(lines)) / len(lines), text.count("http") / n, (len(ascii_text) - chars) / chars,
            max(map(len, counts)) / 20, sum(v for v in counts.values() if v > 1) / n]


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of each whole text (null: empty), as array x."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [document_statistics(t.as_py() or "") for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "x"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id long, x array<double>")


class Fourier:
    """Random cosine features whose products approximate a Gaussian kernel."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, n: int = FEATURES, width: float = WIDTH, seed: int = 7):
        r = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1.0)
        self.w, self.b = r.normal(size=(len(mean), n)) / width, r.uniform(0, 2 * np.pi, n)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.spread, -8, 8)
        return np.hstack([np.cos(z @ self.w + self.b) * np.sqrt(2 / len(self.b)), np.ones((len(z), 1))])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit_ridge(rows: DataFrame, fourier: Fourier, ridge: float = RIDGE) -> np.ndarray:
    """Weights of the features from x and label, by normal equations summed per partition."""
    n = len(fourier.b) + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n, n + 1))
        for b in batches:
            if len(b):
                z = fourier(_matrix(b.column("x")))
                total += z.T @ np.column_stack([z, b.column("label").to_numpy()])
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    parts = rows.select("x", F.col("label").cast("double")).repartition(SUMS).mapInArrow(sums, "total binary")
    total = sum((np.frombuffer(r["total"]).reshape(n, n + 1) for r in parts.toLocalIterator()), np.zeros((n, n + 1)))
    rows_seen = max(total[-1, n - 1], 1.0)
    return np.linalg.solve(total[:, :n] + ridge * rows_seen * np.eye(n), total[:, n])


def isotonic(bins: list[tuple[float, float, float]]) -> tuple[np.ndarray, np.ndarray]:
    """Rising probabilities from (score, labels of 1, labels), pooling neighbours that fall."""
    pools: list[list[float]] = []
    for score, ones, n in sorted(bins):
        pools.append([score, ones, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            s, a, m = pools.pop()
            b = pools[-1]
            pools[-1] = [(b[0] * b[2] + s * m) / (b[2] + m), b[1] + a, b[2] + m]
    return np.array([p[0] for p in pools]), np.array([p[1] / p[2] for p in pools])


def _scored(rows: DataFrame, fourier: Fourier, weights: np.ndarray, curve=None) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            s = fourier(_matrix(b.column("x"))) @ weights if len(b) else np.zeros(0)
            if curve is not None:
                s = np.clip(np.interp(s, *curve), 0, 1)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(s, pa.float64())], [*b.schema.names, "score"])

    return rows.mapInArrow(score, ", ".join(f"`{c}` {t}" for c, t in rows.dtypes) + ", score double")


def held_out() -> Column:
    """A fifth of all documents, told by their id, takes no part in learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted for every document.

    Learns from the labels of documents that are not held out: three quarters
    fit the ridge scores, the rest their calibration.  Null labels and ids
    are not learned from; without any label every score is 0.5.  Documents
    without words are scored by their zero statistics, repeated rows each."""
    stats = stage(with_statistics(docs).withColumn("held_out", held_out()), "statistics")
    known = labels.select("doc_id", F.col("quality").cast("double").alias("label")).where("label is not null").distinct()
    fold = F.crc32(F.concat(F.lit("fold"), F.col("doc_id").cast("string"))) % 4
    train = stage(stats.where(~F.col("held_out")).join(known, "doc_id").withColumn("fold", fold), "labelled")
    moments = train.agg(*(f(F.get("x", F.lit(i))).alias(f"{n}{i}") for i in range(_STATS)
                          for n, f in (("m", F.avg), ("s", F.stddev_pop)))).first()
    if moments["m0"] is None:
        return stats.select("doc_id", "held_out", F.lit(0.5).alias("score"), F.lit(1).alias("predicted"))
    fourier = Fourier(*(np.array([moments[f"{n}{i}"] for i in range(_STATS)]) for n in "ms"))
    weights = fit_ridge(train.where("fold > 0"), fourier)
    tuned = _scored(train.select("x", "label", "fold").where("fold = 0"), fourier, weights)
    bins = tuned.groupBy(F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), "score")) * (BINS // 3)).alias("bin")).agg(
        F.avg("score").alias("score"), F.sum("label").alias("ones"), F.count("*").alias("n")).collect()
    curve = isotonic([(r["score"], r["ones"], r["n"]) for r in bins]) if bins else (np.array([0.0, 1.0]),) * 2
    scores = _scored(stats, fourier, weights, curve)
    return scores.select("doc_id", "held_out", "score", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0).alias("predicted"))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score the quality of every document from the labelled ones."""
    return score_quality(read(spark, root, "documents"), read(spark, root, "labels"))
