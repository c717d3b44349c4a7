"""Vector searches against brute force on small made-up vectors: ties, copies, odd lengths, nulls."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from monokey.llm import negatives, topk, vectors

NAN, INF = float("nan"), float("inf")


def made_up_vectors(n: int = 400, dims: int = 6) -> list[tuple]:
    """Clusters, a third of all rows equal, zeros, short and empty vectors, and rows that take no part."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, dims))
    rows = [(i, (centres[i % 4] + rng.normal(size=dims) / 4).round(3).tolist(), int(rng.integers(3))) for i in range(n)]
    rows[::3] = [(i, [0.5] * dims, label) for i, _, label in rows[::3]]
    odd = [[0.0] * dims, [1.0, -1.0], [], None, [1.0, None], [NAN] * dims, [INF, 0.0], [3e5] * dims]
    return rows + [(n + i, v, i % 3) for i, v in enumerate(odd)] + [(None, [1.0] * dims, 1), (n + 50, [1.0] * dims, None)]


def integers(rows: list[tuple]) -> list[tuple]:
    """The rows that take part, with padded integer vectors."""
    taking_part = [r for r in rows if r[0] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    width = max((len(v) for _, v, _ in taking_part), default=0)
    step = lambda x: max(min(math.floor(256 * x), vectors.LARGEST), -vectors.LARGEST)
    return [(i, np.array([step(x) for x in v] + [0] * (width - len(v)), object), label) for i, v, label in taking_part]


def ranked(rows: list[tuple], query: tuple) -> list[tuple]:
    """(score, id, label) of all rows but those with the query's id, best first."""
    found = [(int((query[1] * v).sum()), i, label) for i, v, label in rows if i != query[0]]
    return sorted(found, key=lambda r: (-r[0], r[1]))


@pytest.fixture(scope="module")
def table(spark):
    """Further columns have the names that the searches use inside."""
    rows = [(*r, 1, "x", 2) for r in made_up_vectors()]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, score int, vector string, rank int").repartition(5)


@pytest.mark.parametrize("passed", [vectors.PASS, 100])
def test_highest_products(table, monkeypatch, passed):
    """Also with queries sent in several passes."""
    monkeypatch.setattr(vectors, "PASS", passed)
    rows, whole = integers(made_up_vectors()), vectors.integer_vectors(table)
    found = topk.highest_products(whole, whole.filter("vec_id % 7 = 0"), 5).collect()
    expected = [(q[0], n, i, s) for q in rows if q[0] % 7 == 0 for n, (s, i, _) in enumerate(ranked(rows, q)[:5], 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_hard_negatives(table, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK", 16)
    rows, whole = [r for r in integers(made_up_vectors()) if r[2] is not None], vectors.integer_vectors(table)
    expected = []
    for q in rows:
        if q[0] % 10 == 0:
            others = ranked(rows, q)
            for p, i, _ in [r for r in others if r[2] == q[2]][:5]:
                window = [r for r in others if r[2] != q[2] and 30 * p <= 100 * r[0] <= 90 * p][:10]
                expected += [(q[0], i, n, j, p, s) for n, (s, j, _) in enumerate(window, 1)]
    found = negatives.hard_negatives(whole, whole.filter("vec_id % 10 = 0")).collect()
    assert len(expected) > 500 and sorted(map(tuple, found)) == sorted(expected)


def test_few_or_no_rows(spark, table):
    whole = vectors.integer_vectors(table)
    none, one, two = whole.limit(0), whole.filter("vec_id = 7"), whole.filter("vec_id IN (7, 8)")
    empty = spark.createDataFrame([(1, [], 0), (2, [], 1)], "vec_id bigint, vector array<int>, label int")
    assert [topk.highest_products(t, t, 5).count() for t in (none, one, two, empty)] == [0, 0, 2, 2]
    assert topk.highest_products(whole, none, 5).isEmpty() and topk.highest_products(none, two, 5).isEmpty()
    assert [negatives.hard_negatives(t, t).count() for t in (none, one, empty)] == [0, 0, 0]
    assert negatives.hard_negatives(whole, none).isEmpty()


@pytest.mark.parametrize("dims, bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_neighbours(dims, bits):
    """Each step along the curve moves to a neighbouring cell, and it visits all of them."""
    cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * dims, indexing="ij"), -1).reshape(-1, dims)
    keys = [k.tobytes() for k in negatives.hilbert_keys(cells, bits)]
    steps = np.diff(cells[np.argsort(keys)], axis=0)
    assert len(set(keys)) == len(cells) and (np.abs(steps).sum(1) == 1).all()


def test_zone_maps_spare_blocks(monkeypatch):
    """An anchor reads no block whose zone map keeps every score out of its windows."""
    read = []
    monkeypatch.setattr(negatives, "products", lambda a, b: read.append(len(a)) or vectors.products(a, b))
    anchors = {"id": np.array([1, 2]), "label": np.array([0, 0]), "vector": np.array([[10, 0], [0, 10]]), "same": False}
    anchors |= {"from": np.array([[500], [500]]), "to": np.array([[900], [900]])}
    block = np.array([[60, 3], [70, 4]])
    best = [vectors.Best(2, 3)]
    negatives.read_block(best, anchors, np.array([8, 9]), np.array([1, 1]), block, block.min(0), block.max(0))
    assert read == [1] and best[0].scores[0].tolist() == [700, 600, vectors.NONE]


def test_large_components_score_exactly():
    rng = np.random.default_rng(0)
    for size in (3, 2**10, 2**20, 2**28):
        a, b = (rng.integers(-size, size + 1, (5, 8)) for _ in range(2))
        assert (vectors.products(a, b).astype(object) == a.astype(object) @ b.T.astype(object)).all()


def test_integer_steps(spark):
    df = spark.createDataFrame([(1, [0.5, -0.001, 1 / 256]), (2, [])], "vec_id int, embedding array<float>")
    assert [r.vector for r in vectors.integer_vectors(df).sort(F.col("vec_id")).collect()] == [[128, -1, 1], []]
