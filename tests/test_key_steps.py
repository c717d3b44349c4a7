"""Steps of a key build and keys for several thresholds, against the plain rules."""

from __future__ import annotations

import random

import brute
import pandas as pd
import pytest

from conftest import values_df
from monokey.operators import splittree
from monokey.operators.keys import build_key, build_keys, encrypt
from monokey.operators.splittree import cut_tree
from monokey.plans import compatjobs, keyjobs

SCALES = ["sf0.001", "odd"]


def values_of(data_dir, scale, dataset=keyjobs.DATASET):
    """(record_id, value) of a dataset's kept rows."""
    m = pd.read_parquet(f"{data_dir}/{scale}/measurements.parquet")
    kept = [(r.record_id, brute.kept(r.value)) for r in m[m.dataset == dataset].itertuples()]
    return [(i, v) for i, v in kept if v is not None]


@pytest.mark.parametrize("scale", SCALES)
def test_split_segments(spark, data_dir, scale):
    points = sorted({v for _, v in values_of(data_dir, scale)})
    last = len(points) - 1
    g = (points[-1] - points[0]) / last
    off = lambda p: abs(g * p + points[0] - points[p])
    pivot = min(range(1, last), key=lambda p: (-off(p), abs(2 * p - last), p))
    expected = [("lower", p, points[p], pivot) for p in range(pivot + 1)] + [("upper", p, points[p], pivot) for p in range(pivot, last + 1)]
    assert sorted(map(tuple, keyjobs.split_segments(spark, f"{data_dir}/{scale}").collect())) == expected


@pytest.mark.parametrize("scale", SCALES)
def test_prefix_widths(spark, data_dir, scale):
    key = brute.ordered_key([v for _, v in values_of(data_dir, scale)], 32)
    widths = [high - low for low, high, *_ in key]
    expected = [(i + 1, j + 1, widths[j]) for i in range(len(key)) for j in range(i + 1)]
    assert sorted(map(tuple, compatjobs.prefix_widths(spark, f"{data_dir}/{scale}", threshold=32).collect())) == expected


@pytest.mark.parametrize("scale", SCALES)
def test_threshold_sweep(spark, data_dir, scale):
    values = [v for _, v in values_of(data_dir, scale)]
    expected = []
    for t in (4, 16, 64, 10**6):
        leaves, _ = brute.buckets(values, t)
        sizes = [hi - lo + 1 for lo, hi, _ in leaves]
        expected.append((t, len(leaves), max(depth for *_, depth in leaves), min(sizes), max(sizes)))
    found = keyjobs.threshold_sweep(spark, f"{data_dir}/{scale}", thresholds=(64, 4, 10**6, 16))
    assert sorted(map(tuple, found.collect())) == expected


def test_levels_split_as_single_tasks_do(spark):
    """Ties, also between evenly spaced points, are broken alike; no point is sorted."""
    rng = random.Random(3)
    table = values_df(spark, [float(x) for x in range(40)], "even").union(values_df(spark, [round(rng.gauss(0, 9), 1) for _ in range(300)], "normal"))
    table = table.union(values_df(spark, [float(x // 5) ** 3 for x in range(90)] + [-5.0, 7.5], "steps"))
    columns = ["dataset", "lo", "hi", "depth", "is_leaf", "n", "pivot_id", "pivot_value", "pivot_cnt", "pivot_diff"]
    segments = lambda limit: sorted(map(str, build_keys(table, 3, local_limit=limit).tree.segments.select(columns).collect()))
    assert segments(0) == segments(10**6)
    kb = build_keys(table, 3)
    level = splittree.finish_level(roots := splittree.root_segments(kb.summary), splittree.tag_roots(kb.points, roots))
    assert "SortAggregate" not in level._jdf.queryExecution().executedPlan().toString()


def test_larger_thresholds_are_cut_from_one_tree(spark):
    values = [round(x**1.7, 2) for x in range(200)]
    kb = build_key(values_df(spark, values), 3)
    cuts = spark.createDataFrame([("d", f"t{t}", t) for t in (3, 9, 50, 500)], "dataset string, name string, threshold int")
    found = cut_tree(kb.tree, cuts).leaves().collect()
    for t in (3, 9, 50, 500):
        assert sorted((r.lo, r.hi, r.depth) for r in found if r.dataset == f"t{t}") == brute.buckets(values, t)[0]


def test_a_key_is_looked_up_without_further_jobs(spark):
    kb = build_key(values_df(spark, range(100)), 8)
    rows = values_df(spark, [3, 50])
    encrypt(rows, kb.key)
    spark.sparkContext.setJobGroup("second lookup", "second lookup")
    encrypt(rows, kb.key)
    assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("second lookup")) == []
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
