"""Finding the bucket of a value: a sorted-interval lookup keyed by dataset.

Buckets of a dataset are numbered 1..B and have strictly increasing lower
bounds.  ``locate`` gives a row the bucket i with the largest lower bound
not above its value (so a value on a shared boundary goes to the upper
bucket, and the top of the last bucket stays in the last bucket); values
below the first bound get bucket 1.  Whether a value lies inside the key's
range at all is a separate test against the key's first and last bounds.

Spark has no sorted-array search expression, so the lookup uses
``Bucketizer`` (a JVM binary search over a split array), one input column per
dataset.  The split arrays travel with the tasks, so their total length is
checked: beyond ``max_splits`` only every M-th bound is used, the Bucketizer
then yields a group of at most M candidate buckets, and an equi-join on
``(dataset, group)`` with a range condition picks the exact bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Most lower bounds passed to Bucketizer in one lookup.
MAX_SPLITS = 500_000
# Most datasets handled by one Bucketizer stage.
DATASETS_PER_STAGE = 64

_INF = float("inf")

# What lookups learned about a key table (its row count, its collected bounds), so that
# later lookups with the same table run no job for it.  Forgotten with the table.
_KNOWN: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


def _once(df: DataFrame, name: tuple, make: Callable):
    """The result of ``make``, computed once for each key table and name."""
    known = _KNOWN.setdefault(df, {})
    if name not in known:
        known[name] = make()
    return known[name]


def key_rows(df: DataFrame) -> int:
    """Row count of a (small) key table, computed once per DataFrame."""
    return _once(df, ("rows",), df.count)


def _bound_lists(bounds: DataFrame, bound_col: str, stride: int) -> dict[str, list[float]]:
    """Every ``stride``-th lower bound of every dataset, collected once for Bucketizer."""

    def collect() -> dict[str, list[float]]:
        picked = bounds.filter(((F.col("bucket_id") - 1) % stride) == 0).select("dataset", "bucket_id", bound_col)
        out: dict[str, list[float]] = {}
        for name, _, b in sorted((r[0], r[1], float(r[2])) for r in picked.collect()):
            out.setdefault(name, []).append(b)
        return out

    return _once(bounds, (bound_col, stride), collect)


def _bucketize(df: DataFrame, value_col: str, splits: dict[str, list[float]], out_col: str) -> DataFrame:
    """Index of the last split not above the value, per dataset (0 below the first).

    One input column per dataset holds the value on that dataset's rows only;
    all helper columns are added in one projection to keep plans shallow.
    """
    names = sorted(splits)
    if not names:
        return df.withColumn(out_col, F.lit(None).cast("int"))
    ins = [f"_lx{i}" for i in range(len(names))]
    outs = [f"_lb{i}" for i in range(len(names))]
    x = F.col(value_col)
    result = df.select("*", *[F.when(F.col("dataset") == F.lit(n), x).alias(c) for n, c in zip(names, ins)])
    for start in range(0, len(names), DATASETS_PER_STAGE):
        part = slice(start, start + DATASETS_PER_STAGE)
        arrays = [[-_INF, *splits[n], _INF] for n in names[part]]
        result = Bucketizer(splitsArray=arrays, inputCols=ins[part], outputCols=outs[part],
                            handleInvalid="keep").transform(result)
    idx = F.coalesce(*[F.col(c) for c in outs]) if len(outs) > 1 else F.col(outs[0])
    return result.select(*[F.col(c) for c in df.columns], idx.cast("int").alias(out_col))


def locate(df: DataFrame, value_col: str, bounds: DataFrame, bound_col: str, out_col: str = "bucket_id",
           max_splits: int = MAX_SPLITS) -> DataFrame:
    """Add ``out_col``: the bucket of each row's value under the upper-bucket rule.

    ``df`` needs ``dataset`` and ``value_col``; ``bounds`` holds ``dataset,
    bucket_id`` and the lower bound ``bound_col`` of every bucket.  Rows with a
    null value, or of a dataset without buckets, get null.
    """
    total = key_rows(bounds)
    stride = max(1, math.ceil(total / max_splits))
    splits = _bound_lists(bounds, bound_col, stride)
    located = _bucketize(df, value_col, splits, "_lidx")
    if stride == 1:
        return located.withColumn(out_col, F.greatest(F.col("_lidx"), F.lit(1))).drop("_lidx")
    # Coarse groups of `stride` buckets; the exact bucket is the candidate whose
    # [lower bound, next lower bound) holds the value.
    nxt = F.lead(bound_col).over(Window.partitionBy("dataset").orderBy("bucket_id"))
    cand = bounds.select(
        F.col("dataset").alias("_cd"),
        F.col("bucket_id").alias("_cb"),
        F.col(bound_col).alias("_clo"),
        F.coalesce(nxt, F.lit(_INF)).alias("_chi"),
        F.floor((F.col("bucket_id") - 1) / F.lit(stride)).cast("int").alias("_cg"),
    )
    keyed = located.withColumn("_lg", F.greatest(F.col("_lidx") - 1, F.lit(0)))
    v = F.col(value_col)
    cond = (
        (F.col("dataset") == F.col("_cd"))
        & (F.col("_lg") == F.col("_cg"))
        & ((v >= F.col("_clo")) | (F.col("_cb") == 1))
        & (v < F.col("_chi"))
    )
    joined = keyed.join(cand, cond, "left")
    return joined.withColumn(out_col, F.col("_cb")).drop("_lidx", "_lg", "_cd", "_cb", "_clo", "_chi", "_cg")


def attach(df: DataFrame, key: DataFrame, cols: list[str], on: str = "bucket_id", max_rows: int = MAX_SPLITS) -> DataFrame:
    """Left-join per-bucket columns of a key onto located rows.

    The key side is broadcast when its row count is within ``max_rows`` (its
    size is then bounded); otherwise Spark shuffles both sides.
    """
    side = key.select("dataset", F.col("bucket_id").alias(on), *cols)
    if key_rows(key) <= max_rows:
        side = F.broadcast(side)
    return df.join(side, ["dataset", on], "left")
