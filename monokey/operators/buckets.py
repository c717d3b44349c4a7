"""Bucket tables derived from the split tree, and per-bucket key arithmetic.

A bucket table has one row per leaf of a dataset's split tree.  All windows
here are partitioned by dataset and run over that dataset's buckets only: a
key has O(N/T) buckets, a small table next to the rows it encrypts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monokey.functions.keymath import (
    chord_gradient,
    chord_intercept,
    min_scale_factor,
    predict,
    quadratic_coefficient,
    quadratic_span,
    scale_factor,
    usable_k,
)

def by_bucket():
    """Window over a dataset's buckets in bucket order."""
    return Window.partitionBy("dataset").orderBy("bucket_id")


def whole_dataset():
    """Window over all buckets of a dataset."""
    return Window.partitionBy("dataset")


def bucket_bounds(tree) -> DataFrame:
    """One row per bucket: ids, values, width, chord, rows, depth and bucket id.

    ``(dataset, bucket_id, min_id, max_id, points, min_value, max_value,
    width, gradient, intercept, n, min_cnt, max_cnt, depth)``.  ``bucket_id``
    numbers a dataset's buckets 1..B by ascending ``min_id``; ``n`` counts the
    rows whose value lies in the closed range, so a shared boundary counts
    twice; ``min_cnt`` and ``max_cnt`` count the rows equal to each bound.
    """
    leaves = tree.leaves()
    g = chord_gradient(F.col("lo"), F.col("hi"), F.col("lo_value"), F.col("hi_value"))
    b = leaves.select(
        "dataset",
        F.col("lo").alias("min_id"),
        F.col("hi").alias("max_id"),
        (F.col("hi") - F.col("lo") + F.lit(1)).alias("points"),
        F.col("lo_value").alias("min_value"),
        F.col("hi_value").alias("max_value"),
        (F.col("hi_value") - F.col("lo_value")).alias("width"),
        g.alias("gradient"),
        "n",
        F.col("lo_cnt").alias("min_cnt"),
        F.col("hi_cnt").alias("max_cnt"),
        "depth",
    ).withColumn("intercept", chord_intercept(F.col("min_id"), F.col("min_value"), F.col("gradient")))
    numbered = b.withColumn(
        "bucket_id", F.row_number().over(Window.partitionBy("dataset").orderBy("min_id")).cast("int")
    )
    return numbered.select(
        "dataset",
        "bucket_id",
        "min_id",
        "max_id",
        "points",
        "min_value",
        "max_value",
        "width",
        "gradient",
        "intercept",
        "n",
        "min_cnt",
        "max_cnt",
        "depth",
    )


def bucket_scales(buckets: DataFrame) -> DataFrame:
    """Add the quadratic coefficient, minimum scale, K and scale factor.

    ``q`` from the chord, ``zmin`` and ``d = q*w*w + w``, ``minimum_width =
    zmin*d``, ``k`` = the largest non-null minimum width of the dataset, and
    ``z`` from K, the bucket's row count and its quadratic.
    """
    q = quadratic_coefficient(F.col("gradient"), F.col("intercept"))
    zmin = min_scale_factor(q, F.col("width"))
    s = buckets.select(
        "*",
        q.alias("q"),
        zmin.alias("zmin"),
        quadratic_span(q, F.col("width")).alias("d"),
        (zmin * quadratic_span(q, F.col("width"))).alias("minimum_width"),
    )
    s = s.withColumn("k", F.max("minimum_width").over(whole_dataset()))
    return s.withColumn("z", scale_factor(F.col("k"), F.col("n"), F.col("q"), F.col("width"), F.col("zmin")))


def anchor_columns(scaled: DataFrame) -> DataFrame:
    """Add ``min_plaintext`` (the dataset minimum) and its flat value.

    The minimum is the lower bound of bucket 1, so that bucket's ``q`` and
    ``z`` give ``flat_min_value = z*(q*pmin*pmin + pmin)``.
    """
    first = F.min_by(F.struct("min_value", "q", "z"), F.col("bucket_id")).over(whole_dataset())
    s = scaled.withColumn("_first", first)
    return s.select(
        *[c for c in scaled.columns],
        F.col("_first.min_value").alias("min_plaintext"),
        predict(F.col("_first.min_value"), F.col("_first.q"), F.col("_first.z")).alias("flat_min_value"),
    )


def ordered_bounds(scaled: DataFrame) -> DataFrame:
    """Add the monotone encrypted bounds of an ordered key.

    Bucket i gets the span ``K'*n_i`` (``K' = K`` when finite and positive,
    else 1).  ``max_encrypted_value_i = pmin + span_1 + ... + span_i`` added
    left to right, and each bucket starts where the previous one ends.
    """
    s = scaled.withColumn("_span", usable_k(F.col("k")) * F.col("n").cast("double"))
    term = F.when(F.col("bucket_id") == 1, F.col("min_plaintext") + F.col("_span")).otherwise(F.col("_span"))
    running = by_bucket().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = s.withColumn("max_encrypted_value", F.sum(term).over(running))
    s = s.withColumn(
        "min_encrypted_value",
        F.coalesce(F.lag("max_encrypted_value").over(by_bucket()), F.col("min_plaintext")),
    )
    return s.drop("_span")


def predicted_bounds(key: DataFrame) -> DataFrame:
    """Add ``min_predict`` and ``max_predict``: each bound through its bucket's quadratic."""
    return key.select(
        "*",
        predict(F.col("min_value"), F.col("q"), F.col("z")).alias("min_predict"),
        predict(F.col("max_value"), F.col("q"), F.col("z")).alias("max_predict"),
    )
