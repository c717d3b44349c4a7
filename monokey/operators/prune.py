"""Undoing splits of a finished tree that are not worth their space.

Each segment of the tree has a description length in bits: a fixed price for a bucket
plus, for every inner point, the bits that name how far it lies from the segment's chord.
Of all sets of segments that tile the ranks, the cheapest becomes the buckets.

A segment's best tiling is either itself or the best tilings of its two halves, so the
choice goes from the leaves up.  Subtrees of at most ``local_limit`` points are priced and
tiled in one task each.  The segments above them are few: Spark prices them with a
map-side combined sum, and one pass over them picks between them and the subtrees.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monokey.functions.keymath import chord_gradient, chord_intercept, chord_residual
from monokey.operators.localsplit import SEGMENT_SCHEMA
from monokey.operators.locate import MAX_SPLITS, locate
from monokey.operators.splittree import LOCAL_LIMIT, SplitTree, children

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bits that every bucket costs.
BUCKET_BITS = 256.0
#: A residual r costs log2(1 + RESOLUTION * r) bits.
RESOLUTION = 100.0

SEGMENT_COLUMNS = [c.split(" ")[0] for c in SEGMENT_SCHEMA.split(", ")]
PRICED_SCHEMA = f"{SEGMENT_SCHEMA}, part int, bits double, chosen boolean"


def cheapest_tiles(lo: np.ndarray, hi: np.ndarray, pivot: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which segments of one tree tile its ranks at the least total; on a tie, the fewest.

    ``pivot`` is below 0 for segments that were not split.  The largest segment is the root.
    """
    place = {pair: i for i, pair in enumerate(zip(lo.tolist(), hi.tolist()))}
    halves = lambda i: (place[int(lo[i]), int(pivot[i])], place[int(pivot[i]), int(hi[i])])
    best, whole = bits.copy(), np.ones(len(lo), bool)
    order = np.argsort(hi - lo, kind="stable")
    for i in order:
        if pivot[i] >= 0:
            split = sum(best[j] for j in halves(i))
            whole[i] = bits[i] <= split
            best[i] = min(bits[i], split)
    chosen, waiting = np.zeros(len(lo), bool), [order[-1]]
    while waiting:
        i = waiting.pop()
        if whole[i]:
            chosen[i] = True
        else:
            waiting += halves(i)
    return chosen


def _price_subtree(segments: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
    """Bits and row count of every segment of a subtree, and its cheapest tiles."""
    points = points.sort_values("id")
    ids, values = points["id"].to_numpy(np.int64), points["value"].to_numpy(np.float64)
    rows = np.concatenate([[0], np.cumsum(points["cnt"].to_numpy(np.int64))])
    lo, hi = segments["lo"].to_numpy(np.int64), segments["hi"].to_numpy(np.int64)
    first, last = np.searchsorted(ids, lo, "right"), np.searchsorted(ids, hi)
    gradient = (segments["hi_value"] - segments["lo_value"]).to_numpy() / (hi - lo)
    intercept = segments["lo_value"].to_numpy() - gradient * lo
    bits = np.full(len(lo), BUCKET_BITS)
    for i, (a, b) in enumerate(zip(first, last)):
        bits[i] += np.log2(1 + RESOLUTION * np.abs(gradient[i] * ids[a:b] + intercept[i] - values[a:b])).sum()
    pivot = segments["pivot_id"].fillna(-1).to_numpy(np.int64)
    n = rows[last] - rows[first] + segments["lo_cnt"].to_numpy(np.int64) + segments["hi_cnt"].to_numpy(np.int64)
    return segments.assign(bits=bits, n=n, chosen=cheapest_tiles(lo, hi, pivot, bits))


def _pick_top(segments: pd.DataFrame) -> pd.DataFrame:
    pivot = segments["pivot_id"].fillna(-1).to_numpy(np.int64)
    return segments.assign(chosen=cheapest_tiles(*(segments[c].to_numpy(np.int64) for c in ("lo", "hi")), pivot, segments["bits"].to_numpy()))


def _price_top(points: DataFrame, top: DataFrame, roots: DataFrame) -> DataFrame:
    """Bits and row counts of segments above the subtrees; a point meets only those around its subtree."""
    cover = top.select("dataset", "lo", "hi", "lo_value", "hi_value").join(
        roots.select("dataset", F.col("bucket_id").alias("part"), F.col("lo").alias("_lo"), F.col("hi").alias("_hi")), "dataset")
    cover = cover.filter((F.col("_lo") >= F.col("lo")) & (F.col("_hi") <= F.col("hi"))).drop("_lo", "_hi")
    inside = points.join(cover, ["dataset", "part"]).filter((F.col("id") > F.col("lo")) & (F.col("id") < F.col("hi")))
    gradient = chord_gradient("lo", "hi", "lo_value", "hi_value")
    residual = chord_residual("id", "value", gradient, chord_intercept("lo", "lo_value", gradient))
    sums = inside.groupBy("dataset", "lo", "hi").agg(
        (F.lit(BUCKET_BITS) + F.sum(F.log2(1 + RESOLUTION * residual))).alias("bits"), F.sum("cnt").alias("_inner"))
    priced = top.drop("n").join(sums, ["dataset", "lo", "hi"])
    return priced.withColumn("n", F.col("_inner") + F.col("lo_cnt") + F.col("hi_cnt"))


def prune(points: DataFrame, tree: SplitTree, store, local_limit: int = LOCAL_LIMIT) -> tuple[SplitTree, DataFrame]:
    """The tree's cheapest tiling, as a tree of leaves only, and a report on every dataset.

    ``points`` are the ranked points that the tree was grown on.  The report holds
    ``dataset, buckets_before, bits_before, buckets_after, bits_after``.  No bucket of the
    result is smaller than a leaf of the tree, so there are never more of them.
    """
    small = F.col("hi") - F.col("lo") < F.greatest(F.lit(local_limit), F.col("threshold"))
    top = tree.segments.filter(~small)
    roots = tree.segments.filter(small & (F.col("depth") == 0)).select("dataset", "lo", "hi")
    roots = roots.unionByName(children(top).filter(small).select("dataset", "lo", "hi"))
    numbered = F.row_number().over(Window.partitionBy("dataset").orderBy("lo"))
    roots = store.save("subtrees", roots.withColumn("bucket_id", numbered).withColumn("first", F.col("lo").cast("double")))
    within = lambda df, rank: locate(df.withColumn("_rank", F.col(rank).cast("double")), "_rank", roots, "first", "part").drop("_rank")
    points = within(points, "id")
    groups = within(tree.segments.filter(small), "lo").groupBy("dataset", "part").cogroup(points.groupBy("dataset", "part"))
    priced = store.save("priced", groups.applyInPandas(lambda s, p: _price_subtree(s, p) if len(s) else s.assign(bits=0.0, chosen=False), PRICED_SCHEMA))
    chosen, before = priced.filter("chosen"), priced.filter("is_leaf")
    if not top.isEmpty():
        best = chosen.groupBy("dataset", F.col("part").alias("bucket_id")).agg(F.sum("bits").alias("bits"))
        ends = roots.join(best, ["dataset", "bucket_id"]).withColumnRenamed("bucket_id", "part")
        both = _price_top(points, top, roots).unionByName(ends.drop("first"), allowMissingColumns=True)
        picked = store.save("picked", both.select(*SEGMENT_COLUMNS, "part", "bits").groupBy("dataset").applyInPandas(_pick_top, PRICED_SCHEMA)).filter("chosen")
        whole = picked.filter("part IS NOT NULL").select("dataset", "part")
        chosen = chosen.join(F.broadcast(whole) if roots.count() <= MAX_SPLITS else whole, ["dataset", "part"], "left_semi")
        chosen = chosen.unionByName(picked.filter("part IS NULL"))
    totals = [df.groupBy("dataset").agg(F.count("*").alias(f"buckets_{name}"), F.sum("bits").alias(f"bits_{name}"))
              for name, df in (("before", before), ("after", chosen))]
    leaves = chosen.select(*SEGMENT_COLUMNS).withColumn("is_leaf", F.lit(True))
    return SplitTree(store.save("pruned", leaves), tree.levels, True), totals[0].join(totals[1], "dataset")
