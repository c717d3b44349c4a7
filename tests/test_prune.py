"""Pruned split trees against a plain recursion over the same tree."""

from __future__ import annotations

import math
import random

import pytest

from brute import buckets, kept
from conftest import values_df
from monokey.operators.keys import build_keys
from monokey.operators.prune import prune
from monokey.plans import keyvariants


def cheapest(points, threshold, lo=0, hi=None):
    """(bits, tiles) of the segment from lo to hi, cut as the split tree cuts it."""
    hi = len(points) - 1 if hi is None else hi
    g = (points[hi] - points[lo]) / (hi - lo)
    b = points[lo] - g * lo
    off = {p: abs(g * p + b - points[p]) for p in range(lo + 1, hi)}
    own = 256 + sum(math.log2(1 + 100 * r) for r in off.values()), [(lo, hi)]
    if hi - lo + 1 <= threshold:
        return own
    pivot = min(off, key=lambda p: (-off[p], abs(2 * p - lo - hi), p))
    (left, tiles), (right, more) = cheapest(points, threshold, lo, pivot), cheapest(points, threshold, pivot, hi)
    return own if own[0] <= left + right else (left + right, tiles + more)


def shapes():
    rng = random.Random(4)
    return {
        "line": [float(x) for x in range(200)],
        "bent": [float(x) for x in range(150)] + [150 + 1e4 * x for x in range(1, 150)],
        "steps": sorted(1000.0 * (i // 40) + rng.random() for i in range(300)),
        "tail": sorted(math.exp(rng.gauss(3, 2)) for _ in range(400)) * 2,
        "two": [1.0, 5.0, 5.0],
    }


@pytest.mark.parametrize("local_limit", [10**6, 50])
def test_pruning_equals_plain_recursion(spark, local_limit):
    """Also with the upper part of the trees priced by Spark."""
    values = shapes()
    table = values_df(spark, [], "none")
    for name, v in values.items():
        table = table.union(values_df(spark, v, name))
    kb = build_keys(table, 4)
    tree, report = prune(kb.points, kb.tree, kb.store, local_limit)
    found, report = tree.segments.collect(), {r.dataset: r for r in report.collect()}
    for name, v in values.items():
        points = sorted(set(v))
        bits, tiles = cheapest(points, 4)
        assert sorted((r.lo, r.hi) for r in found if r.dataset == name) == tiles, name
        assert all(r.n == sum(points[r.lo] <= x <= points[r.hi] for x in v) for r in found if r.dataset == name)
        assert report[name].bits_after == pytest.approx(bits) and report[name].buckets_after == len(tiles)
        assert report[name].buckets_before == len(buckets(v, 4)[0]) and report[name].bits_before >= bits - 1e-6


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pruned_key_of_the_feed(spark, data_dir, tmp_path, scale):
    tables = f"{data_dir}/{scale}"
    key = keyvariants.build_pruned_key(spark, tables, out_dir=str(tmp_path)).orderBy("bucket_id").collect()
    feed = spark.read.parquet(f"{tables}/measurements.parquet").filter(f"dataset = '{keyvariants.DATASET}'")
    points = sorted({kept(r.value) for r in feed.collect()} - {None})
    assert [(r.min_id, r.max_id) for r in key] == cheapest(points, 16)[1]
    assert [r.bucket_id for r in key] == list(range(1, len(key) + 1))
    assert all(r.min_encrypted_value < r.max_encrypted_value for r in key)
    assert spark.read.option("header", True).csv(f"{tmp_path}/key").count() == len(key)
    assert spark.read.parquet(f"{tmp_path}/report").first().buckets_after == len(key)
