"""Recursive worst-fit splitting of ranked values into piecewise-linear buckets.

A segment is a closed range of ranks ``[lo, hi]`` of one dataset.  Its chord
is the line through its first and last point (rank on x, value on y).  A
segment with at most T points is a bucket (a leaf); any other segment is split
at the interior point farthest from its chord (ties: nearest the middle, then
lowest rank) into ``[lo, p]`` and ``[p, hi]``, which share the pivot.

The tree is grown breadth-first, one pass per level, for all datasets at
once.  Each pass works on the *tagged* points: every interior point of a
segment at the current level, carrying its segment and its residual under
that segment's chord.

* pass aggregate: group the tagged points by segment; partial (map-side) hash
  aggregates yield the worst-fit point and the interior row count.  A segment
  holding most of the data is thus never gathered into one task.
* routing: join the tagged points with the (small) table of pivots, move each
  point into the child it falls in and recompute its residual under the
  child's chord.  Points of leaves drop out, so each pass reads only the
  points that are still being split.

Both tables are saved through a store after every pass, which cuts the
lineage and, with a ``FolderStore``, lets an interrupted build resume after
its last completed level.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monokey.functions.keymath import chord_gradient, chord_intercept, chord_residual
from monokey.operators.localsplit import SEGMENT_SCHEMA, finisher, root_finisher

# Above this many open segments the pivot table is joined without a
# broadcast hint and Spark (with adaptive execution) picks the strategy.
BROADCAST_SEGMENTS = 250_000
# Split segments with at most this many points are finished in one task each.
LOCAL_LIMIT = 1_000_000

SEGMENT_COLS = ["dataset", "lo", "hi", "lo_value", "hi_value", "lo_cnt", "hi_cnt", "depth", "threshold"]


class InvalidThreshold(ValueError):
    """The bucket threshold is below 2, so splitting could never stop."""


@dataclass
class SplitTree:
    """All segments of the split trees of one or more datasets.

    ``segments`` has one row per segment: ``dataset, lo, hi, lo_value,
    hi_value, lo_cnt, hi_cnt, depth, is_leaf, n`` (rows inside the closed
    range), and for split segments ``pivot_id, pivot_value,
    pivot_cnt, pivot_diff``.  ``complete`` is false when the build stopped early.
    """

    segments: DataFrame
    levels: int
    complete: bool

    def leaves(self) -> DataFrame:
        return self.segments.filter(F.col("is_leaf"))


def check_threshold(threshold) -> int:
    if threshold is None or int(threshold) < 2:
        raise InvalidThreshold(f"threshold must be at least 2, got {threshold!r}")
    return int(threshold)


def _with_chord_residual(df: DataFrame) -> DataFrame:
    g = chord_gradient(F.col("lo"), F.col("hi"), F.col("lo_value"), F.col("hi_value"))
    b = chord_intercept(F.col("lo"), F.col("lo_value"), g)
    return df.withColumn("diff", chord_residual(F.col("id"), F.col("value"), g, b))


def root_segments(summary: DataFrame) -> DataFrame:
    """The root segment ``[0, N-1]`` of every dataset with at least two points.

    ``summary`` carries each dataset's bucket threshold in ``threshold``.
    """
    return summary.filter(F.col("points") >= 2).select(
        "dataset",
        F.col("first_id").alias("lo"),
        F.col("last_id").alias("hi"),
        F.col("first_value").alias("lo_value"),
        F.col("last_value").alias("hi_value"),
        F.col("first_cnt").alias("lo_cnt"),
        F.col("last_cnt").alias("hi_cnt"),
        F.lit(0).alias("depth"),
        F.col("threshold").cast("int").alias("threshold"),
    )


def tag_roots(points: DataFrame, roots: DataFrame) -> DataFrame:
    """Interior points of every root segment with their residual under the root chord."""
    r = F.broadcast(roots.select("dataset", "lo", "hi", "lo_value", "hi_value"))
    joined = points.join(r, "dataset").filter((F.col("id") > F.col("lo")) & (F.col("id") < F.col("hi")))
    return _with_chord_residual(joined).select("dataset", "lo", "hi", "id", "value", "cnt", "diff")


def finish_level(segments: DataFrame, tagged: DataFrame, count: int = 0) -> DataFrame:
    """Attach to each segment of a level its leaf status, row count and pivot.

    A segment is a leaf when it holds at most its dataset's ``threshold`` points.  The
    worst-fit point is found with plain maxima and minima, which Spark keeps in hash
    tables: first the largest residual, then, among the points that have it, the least
    ``place``, a number that ranks points by nearness to the middle, the lower one first.
    ``count`` is the number of segments, which decides how they are joined.
    """
    by = ["dataset", "lo", "hi"]
    send = F.broadcast if count <= BROADCAST_SEGMENTS else lambda df: df
    away = F.lit(2) * F.col("id") - F.col("lo") - F.col("hi")
    worst = tagged.groupBy(*by).agg(F.max("diff").alias("pivot_diff"), F.sum("cnt").alias("inner_cnt"))
    farthest = tagged.join(send(worst), by).filter(F.col("diff") == F.col("pivot_diff"))
    nearest = farthest.groupBy(*by).agg(F.min(F.abs(away) * 2 + (away > 0).cast("int")).alias("place"))
    pivot = F.expr("(lo + hi + IF(place % 2 = 1, place DIV 2, -(place DIV 2))) DIV 2")
    pivots = tagged.select(*by, "id", F.col("value").alias("pivot_value"), F.col("cnt").alias("pivot_cnt")).join(
        send(nearest.withColumn("id", pivot).drop("place")), [*by, "id"]).withColumnRenamed("id", "pivot_id")
    leaf = (F.col("hi") - F.col("lo") + F.lit(1)) <= F.col("threshold")
    joined = segments.join(worst, by, "left").join(pivots, by, "left")
    return joined.select(
        *SEGMENT_COLS,
        leaf.alias("is_leaf"),
        (F.col("lo_cnt") + F.col("hi_cnt") + F.coalesce(F.col("inner_cnt"), F.lit(0))).alias("n"),
        *[F.when(~leaf, F.col(c)).alias(c) for c in ("pivot_id", "pivot_value", "pivot_cnt", "pivot_diff")],
    )


def _open(segments: DataFrame) -> DataFrame:
    return segments.filter(~F.col("is_leaf"))


def children(segments: DataFrame) -> DataFrame:
    """The two halves of every split segment, sharing the pivot."""
    o = _open(segments)
    lower = F.struct(
        F.col("lo").alias("lo"),
        F.col("pivot_id").alias("hi"),
        F.col("lo_value").alias("lo_value"),
        F.col("pivot_value").alias("hi_value"),
        F.col("lo_cnt").alias("lo_cnt"),
        F.col("pivot_cnt").alias("hi_cnt"),
    )
    upper = F.struct(
        F.col("pivot_id").alias("lo"),
        F.col("hi").alias("hi"),
        F.col("pivot_value").alias("lo_value"),
        F.col("hi_value").alias("hi_value"),
        F.col("pivot_cnt").alias("lo_cnt"),
        F.col("hi_cnt").alias("hi_cnt"),
    )
    halves = o.select("dataset", "depth", "threshold", F.inline(F.array(lower, upper)))
    return halves.select(
        "dataset", "lo", "hi", "lo_value", "hi_value", "lo_cnt", "hi_cnt", (F.col("depth") + 1).alias("depth"),
        "threshold",
    )


def route(tagged: DataFrame, segments: DataFrame, open_count: int) -> DataFrame:
    """Move the tagged points of split segments into their children.

    The pivot itself becomes an end point of both children and leaves the
    tagged set; every other point gets the child's bounds and its residual
    under the child's chord.
    """
    piv = _open(segments).select(
        "dataset", "lo", "hi", "lo_value", "hi_value", "pivot_id", "pivot_value"
    )
    if open_count <= BROADCAST_SEGMENTS:
        piv = F.broadcast(piv)
    j = tagged.join(piv, ["dataset", "lo", "hi"])
    left = F.col("id") < F.col("pivot_id")
    moved = j.filter(F.col("id") != F.col("pivot_id")).select(
        "dataset",
        F.when(left, F.col("lo")).otherwise(F.col("pivot_id")).alias("lo"),
        F.when(left, F.col("pivot_id")).otherwise(F.col("hi")).alias("hi"),
        F.when(left, F.col("lo_value")).otherwise(F.col("pivot_value")).alias("lo_value"),
        F.when(left, F.col("pivot_value")).otherwise(F.col("hi_value")).alias("hi_value"),
        "id",
        "value",
        "cnt",
    )
    return _with_chord_residual(moved).select("dataset", "lo", "hi", "id", "value", "cnt", "diff")


def finish_small(tagged: DataFrame, small: DataFrame, small_count: int) -> DataFrame:
    """Grow the whole subtrees of small split segments, one task per segment."""
    attrs = small.select(*SEGMENT_COLS)
    if small_count <= BROADCAST_SEGMENTS:
        attrs = F.broadcast(attrs)
    rows = tagged.join(attrs, ["dataset", "lo", "hi"]).select(*SEGMENT_COLS, "id", "value", "cnt")
    return rows.groupBy("dataset", "lo", "hi").applyInArrow(finisher(), SEGMENT_SCHEMA)


def grow_split_tree(points: DataFrame, summary: DataFrame, store, max_new_levels: int | None = None,
                    local_limit: int = LOCAL_LIMIT) -> SplitTree:
    """Build the split trees of all datasets with at least two points.

    ``points`` is the ranked table ``(dataset, id, value, cnt)``, ``summary``
    its per-dataset summary.  Segments with more than ``local_limit`` points
    are split by Spark passes; smaller split segments are finished in one
    grouped pass (``localsplit``).  With a resumable store, a build that was
    stopped resumes after its last completed level; ``max_new_levels`` stops
    this call after that many new levels (``complete`` is then false when
    segments remain to be split).
    """
    size = F.col("hi") - F.col("lo") + F.lit(1)
    roots = root_segments(summary)
    counts = {r["big"]: r["c"] for r in roots.groupBy((size > F.lit(local_limit)).alias("big")).agg(
        F.count(F.lit(1)).alias("c")).collect()}
    history = []
    if counts.get(False, 0):
        if store.has("local-roots"):
            history.append(store.load("local-roots"))
        else:
            small = roots.filter(size <= F.lit(local_limit)).select("dataset", "threshold")
            mine = points.join(F.broadcast(small), "dataset")
            history.append(store.save("local-roots", mine.groupBy("dataset").applyInArrow(
                root_finisher(), SEGMENT_SCHEMA)))
    if not counts.get(True, 0):
        return SplitTree(segments=_union(history, points), levels=1, complete=True)
    level = 0
    while store.has(f"segments-{level + 1}"):
        level += 1
    if store.has("segments-0"):
        tagged = store.load(f"tagged-{level}")
        segs = store.load(f"segments-{level}")
        history += [store.load(f"segments-{k}") for k in range(level)] + [segs]
        history += [store.load(f"local-{k}") for k in range(level) if store.has(f"local-{k}")]
    else:
        big_roots = roots.filter(size > F.lit(local_limit))
        tagged = store.save("tagged-0", tag_roots(points, big_roots))
        segs = store.save("segments-0", finish_level(big_roots, tagged))
        history.append(segs)
    new_levels = 0
    complete = True
    while True:
        split = _open(segs)
        sizes = {r["big"]: r["c"] for r in split.groupBy((size > F.lit(local_limit)).alias("big")).agg(
            F.count(F.lit(1)).alias("c")).collect()}
        big_count, small_count = sizes.get(True, 0), sizes.get(False, 0)
        if small_count:
            name = f"local-{level}"
            if store.has(name):
                local = store.load(name)
            else:
                small = split.filter(size <= F.lit(local_limit))
                local = store.save(name, finish_small(tagged, small, small_count))
            history.append(local)
        if big_count == 0:
            break
        if max_new_levels is not None and new_levels >= max_new_levels:
            complete = False
            break
        big = split.filter(size > F.lit(local_limit))
        kids = children(big)
        tagged = store.save(f"tagged-{level + 1}", route(tagged, big, big_count))
        segs = store.save(f"segments-{level + 1}", finish_level(kids, tagged, 2 * big_count))
        history.append(segs)
        level += 1
        new_levels += 1
    return SplitTree(segments=_union(history, points), levels=level + 1, complete=complete)


def cut_tree(tree: SplitTree, cuts: DataFrame) -> SplitTree:
    """The buckets of larger thresholds, read off a finished tree.

    Where a segment is split does not depend on the threshold, only whether it is.  ``cuts``
    has ``dataset, name, threshold``, none below the one that the tree was grown with; each
    row's buckets come back as a dataset called ``name``.
    """
    halves = F.inline(F.array(F.struct("lo", F.col("pivot_id").alias("hi")), F.struct(F.col("pivot_id").alias("lo"), "hi")))
    parents = _open(tree.segments).select("dataset", (F.col("hi") - F.col("lo") + 1).alias("_parent"), halves)
    sized = tree.segments.drop("threshold").join(parents, ["dataset", "lo", "hi"], "left").join(F.broadcast(cuts), "dataset")
    small = F.col("hi") - F.col("lo") + 1 <= F.col("threshold")
    leaves = sized.filter(small & (F.col("_parent").isNull() | (F.col("_parent") > F.col("threshold"))))
    names = {"dataset": F.col("name"), "is_leaf": F.lit(True), "threshold": F.col("threshold").cast("int")}
    return SplitTree(leaves.select(*[names.get(c, F.col(c)).alias(c) for c in tree.segments.columns]), tree.levels, tree.complete)


def _union(parts: list[DataFrame], points: DataFrame) -> DataFrame:
    if not parts:
        return points.sparkSession.createDataFrame([], SEGMENT_SCHEMA)
    tree = parts[0]
    for h in parts[1:]:
        tree = tree.unionByName(h)
    return tree
