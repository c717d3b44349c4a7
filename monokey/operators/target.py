"""Keys that give one column's ciphertexts the distribution of another column.

A key maps a value to the share of rows at or below it, and another key's inverse maps a
share to a value of the other column.  Both maps are straight lines between knots, so
their composition is an ordered key like any other: buckets that ``encrypt`` and
``decrypt`` read.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monokey.operators.points import TooFewValues, distinct_points
from monokey.operators.running import in_blocks, running_sums

#: Equal shares that a distribution is cut into; a map is off by at most one of them.
STEPS = 400

KEY_SCHEMA = ("dataset string, bucket_id int, min_value double, max_value double, "
              "min_encrypted_value double, max_encrypted_value double")


def share_knots(values: DataFrame, store, steps: int = STEPS) -> dict[str, np.ndarray]:
    """Knots (share, value) of each dataset's distribution.

    The share counts the rows at or below the value.  The least and greatest value of every
    step are knots: no line then crosses a value that holds more than a step by itself.  So
    are those of every power of two: an outlier then doesn't press its neighbours together.
    There are at most two knots for each step and each power, however long the column is.
    """
    blocks = in_blocks(distinct_points(values), "dataset", ["value"], store, "shares")
    points = running_sums(blocks, "dataset", ["value"], {"upto": "cnt"})
    rows = points.groupBy("dataset").agg(F.max("upto").alias("rows"))
    share = points.join(F.broadcast(rows), "dataset").withColumn("share", F.col("upto") / F.col("rows"))
    power = F.when(F.col("value") != 0, F.floor(F.log2(F.abs("value"))))
    ends = share.groupBy("dataset", F.ceil(F.col("share") * steps).alias("step"), F.signum("value").alias("sign"), power.alias("power")).agg(
        *[end(F.struct("share", "value")).alias(name) for name, end in (("first", F.min), ("last", F.max))])
    knots: dict[str, set] = {}
    for row in ends.collect():
        knots.setdefault(row["dataset"], set()).update({tuple(row["first"]), tuple(row["last"])})
    return {name: np.array(sorted(k)) for name, k in knots.items()}


def composed_key(source: np.ndarray, target: np.ndarray, name: str) -> list[tuple]:
    """Buckets that lead from the source's values over shares to the target's values."""
    target = target.copy()
    target[0, 0] = 0.0
    if len(source) == 1:
        # A single value needs a bucket to lie in: one that ends with it.
        source = np.vstack([[0.0, source[0, 1] - max(1.0, abs(source[0, 1]) / 2)], source])
    shares = np.union1d(source[:, 0], target[target[:, 0] > source[0, 0], 0])
    plain, cipher = (np.interp(shares, k[:, 0], k[:, 1]) for k in (source, target))
    kept = [0]
    for i in range(1, len(shares)):
        # Bounds that rounding made equal to the one before are left out, but never the last.
        if plain[i] > plain[kept[-1]] and cipher[i] > cipher[kept[-1]]:
            kept.append(i)
    if kept[-1] != len(shares) - 1:
        kept = [*(kept[:-1] or kept), len(shares) - 1]
    return [(name, n, *map(float, (plain[a], plain[b], cipher[a], cipher[b]))) for n, (a, b) in enumerate(zip(kept, kept[1:]), 1)]


def key_like(values: DataFrame, source: str, target: str, store) -> DataFrame:
    """A key for dataset ``source`` whose ciphertexts are distributed like dataset ``target``."""
    knots = share_knots(values.filter(F.col("dataset").isin(source, target)), store)
    if len(knots.get(target, ())) < 2:
        raise TooFewValues(f"{target}: at least two distinct values are needed to follow its distribution")
    rows = composed_key(knots[source], knots[target], source) if source in knots else []
    return store.save("key", values.sparkSession.createDataFrame(rows, KEY_SCHEMA))


def distribution_distance(left: DataFrame, right: DataFrame, store) -> float:
    """The largest difference between two columns' shares at or below any number.

    Both tables have one column of numbers, repeats kept; 1 if only one of them has rows.
    """
    count = lambda df, a, b: df.toDF("x").groupBy("x").agg(F.count("*").alias(a)).withColumn(b, F.lit(0))
    both = count(left, "a", "b").unionByName(count(right, "b", "a")).groupBy(F.lit(0).alias("all"), "x").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    summed = running_sums(in_blocks(both, "all", ["x"], store, "both"), "all", ["x"], {"upto_a": "a", "upto_b": "b"})
    summed = store.save("summed", summed)
    total = summed.agg(F.max("upto_a").alias("a"), F.max("upto_b").alias("b")).first()
    if not total.a or not total.b:
        return float(bool(total.a) != bool(total.b))
    return summed.agg(F.max(F.abs(F.col("upto_a") / total.a - F.col("upto_b") / total.b))).first()[0]
