"""Greatest inner products against brute force, on small built vectors."""

import numpy as np
import pytest

from tagflow.llm import inner_products as ip

SCHEMA = "vec_id long, embedding array<float>, rank int"


def _rows():
    r = np.random.default_rng(5)
    rows = [(i, [float(v) for v in r.normal(size=8) * r.uniform(0.1, 2)], 1) for i in range(700)]
    rows += [(1000 + i, rows[3][1], None) for i in range(150)]
    rows += [(2000, None, 1), (2050, [1.0] * 7 + [None], 1), (2100, [1.0] * 7 + [float("nan")], 1), (2150, [float("inf")] * 8, 1),
             (2200, [0.0] * 8, 1), (2250, [0.5, 0.25], 1), (2251, [0.5, 0.5], 1), (2300, [], 1), rows[50], rows[51]]
    return rows


def _expected(rows, k=5):
    x = {i: np.floor(np.array(v, "float64") * 256).astype("int64") for i, v, _ in rows
         if v and None not in v and np.isfinite(v).all()}
    out = []
    for q in (i for i in x if i % 50 == 0):
        scores = sorted((-int(x[q] @ v), i) for i, v in x.items() if i != q and len(v) == len(x[q]))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard", [16384, 100])
def test_products_equal_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(ip, "SHARD", shard)
    monkeypatch.setattr(ip, "LEAF", 10)
    monkeypatch.setattr(ip, "VISITORS", 4 * shard // 100)
    rows = _rows()
    vectors = ip.whole_parts(spark.createDataFrame(rows, SCHEMA).repartition(3))
    got = ip.top_products(vectors, vectors.where("vec_id % 50 = 0"))
    assert sorted(map(tuple, got.collect())) == _expected(rows)


def test_large_numbers_stay_exact(spark):
    rows = [(i, [2 ** 30 + i, 2 ** 30 - 3 * i]) for i in range(20)]
    vectors = spark.createDataFrame(rows, "vec_id long, x array<long>")
    got = ip.top_products(vectors, vectors.where("vec_id = 7"), 3).collect()
    want = sorted((-(a * rows[7][1][0] + b * rows[7][1][1]), i) for i, (a, b) in rows if i != 7)[:3]
    assert [(-r.score, r.vec_id) for r in sorted(got, key=lambda r: r.rank)] == want


def test_no_vectors_give_no_rows(spark):
    empty = ip.whole_parts(spark.createDataFrame([], SCHEMA))
    assert ip.top_products(empty, empty).count() == 0
