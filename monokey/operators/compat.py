"""The compat key: encrypted bounds computed the way the original job computes them.

For bucket i with widths ``w_1..w_i`` (its *prefix widths*) every width is
looked up *as if it were a value*: ``L(j)`` is the first bucket whose closed
value range contains the number ``w_j``.  Each bound x of bucket i is then
flattened by two literal walks over the prefix widths:

1. remainder: ``r = x``; for each j, ``r -= w_j`` when ``r - w_j >= pmin``;
   ``(q_r, z_r)`` are those of the first bucket whose range contains r;
2. flat value: ``p = x - pmin``, ``f = pmin``; for each j with
   ``p - w_j >= 0``: ``p -= w_j`` and ``f += z_L(j)*(q_L(j)*w_j*w_j + w_j)``;

and ``flat = f + z_r*(q_r*r*r + r)``.  The walks run as ``aggregate`` folds
over array columns, so they stay in the JVM.  A key of B buckets carries
O(B^2) list entries, so compat keys are limited to ``MAX_COMPAT_BUCKETS``.
Encrypted bounds of a compat key may go down between buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monokey.functions.keymath import predict
from monokey.operators.locate import attach, locate

# Above this many buckets a compat key is not built: its lists grow as B^2.
MAX_COMPAT_BUCKETS = 5_000

def prefix_window():
    """Buckets 1..i of a dataset, for the row of bucket i."""
    return Window.partitionBy("dataset").orderBy("bucket_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)


class CompatKeyError(ValueError):
    """A compat key cannot be built: a width lookup missed or a scale factor is null."""


def prefix_widths(scaled: DataFrame) -> DataFrame:
    """Add ``list_width``: the widths of buckets 1..i, in order, to bucket i."""
    return scaled.withColumn("list_width", F.collect_list("width").over(prefix_window()))


def first_containing(df: DataFrame, value_col: str, buckets: DataFrame, out_col: str) -> DataFrame:
    """Add ``out_col``: the smallest bucket id whose closed value range holds the value.

    A value on a shared boundary belongs to the lower bucket; values outside
    ``[first min_value, last max_value]`` get null (a miss).
    """
    upper = locate(df, value_col, buckets, "min_value", "_fc_b")
    j = attach(upper, buckets, [F.col("min_value").alias("_fc_min"), F.col("max_value").alias("_fc_max")], on="_fc_b")
    x = F.col(value_col)
    lower = F.when((x == F.col("_fc_min")) & (F.col("_fc_b") > 1), F.col("_fc_b") - 1).otherwise(F.col("_fc_b"))
    inside = (x >= F.col("_fc_min")) & (x <= F.col("_fc_max"))
    return j.withColumn(out_col, F.when(inside, lower).cast("int")).drop("_fc_b", "_fc_min", "_fc_max")


def lookup_by_width(scaled: DataFrame) -> DataFrame:
    """Add ``lookup_bucket_id``, ``lookup_q``, ``lookup_z`` for each bucket's width."""
    qz = scaled.select("dataset", "bucket_id", "q", "z")
    looked = first_containing(scaled, "width", scaled, "lookup_bucket_id")
    return attach(looked, qz, [F.col("q").alias("lookup_q"), F.col("z").alias("lookup_z")], on="lookup_bucket_id")


def _remainder(x, pmin) -> F.Column:
    return F.aggregate(
        F.col("list_width"), x, lambda r, w: F.when(r - w >= pmin, r - w).otherwise(r)
    )


def _walk(x, pmin) -> F.Column:
    start = F.struct((x - pmin).alias("p"), pmin.alias("f"))
    items = F.arrays_zip(F.col("list_width").alias("w"), F.col("list_q").alias("q"), F.col("list_z").alias("z"))

    def step(acc, e):
        fits = acc["p"] - e["w"] >= F.lit(0.0)
        moved = F.struct((acc["p"] - e["w"]).alias("p"), (acc["f"] + predict(e["w"], e["q"], e["z"])).alias("f"))
        return F.when(fits, moved).otherwise(acc)

    return F.aggregate(items, start, step)["f"]


def flatten_bounds(lists: DataFrame, buckets: DataFrame) -> DataFrame:
    """Remainder and flat value of both bounds of every bucket.

    ``lists`` has the prefix lists (``list_width``, ``list_q``, ``list_z``)
    and ``min_plaintext`` per bucket.  Returns one row per bucket and bound:
    ``dataset, bucket_id, bound, x, remainder, remainder_q, remainder_z, flat``.
    """
    pmin = F.col("min_plaintext")
    b = lists.select(
        "dataset", "bucket_id", "min_plaintext", "list_width", "list_q", "list_z",
        F.inline(F.array(
            F.struct(F.lit("min").alias("bound"), F.col("min_value").alias("x")),
            F.struct(F.lit("max").alias("bound"), F.col("max_value").alias("x")),
        )),
    )
    b = b.withColumn("remainder", _remainder(F.col("x"), pmin))
    b = first_containing(b, "remainder", buckets, "_rb")
    qz = buckets.select("dataset", "bucket_id", "q", "z")
    b = attach(b, qz, [F.col("q").alias("remainder_q"), F.col("z").alias("remainder_z")], on="_rb")
    b = b.withColumn("_f", _walk(F.col("x"), pmin))
    flat = F.col("_f") + predict(F.col("remainder"), F.col("remainder_q"), F.col("remainder_z"))
    b = b.withColumn("flat", flat).withColumn("remainder_bucket_id", F.col("_rb"))
    return b.select("dataset", "bucket_id", "bound", "x", "remainder", "remainder_q", "remainder_z", "flat",
                    "remainder_bucket_id")


def compat_lists(scaled: DataFrame) -> DataFrame:
    """Buckets with their prefix widths, lookups and the prefix lists of q and z."""
    looked = lookup_by_width(prefix_widths(scaled))
    return looked.withColumn("list_q", F.collect_list(F.coalesce("lookup_q", F.lit(float("nan")))).over(prefix_window())) \
        .withColumn("list_z", F.collect_list(F.coalesce("lookup_z", F.lit(float("nan")))).over(prefix_window()))


def compat_problems(lists: DataFrame) -> DataFrame:
    """Per dataset: buckets, width lookup misses and null scale factors."""
    return lists.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("buckets"),
        F.sum(F.col("lookup_bucket_id").isNull().cast("int")).alias("misses"),
        F.sum(F.col("z").isNull().cast("int")).alias("null_z"),
        F.min(F.when(F.col("lookup_bucket_id").isNull(), F.col("bucket_id"))).alias("first_miss_bucket"),
    )


def compat_key(scaled: DataFrame, lists: DataFrame | None = None) -> DataFrame:
    """The compat key of every dataset in ``scaled`` whose lookups all succeed.

    ``scaled`` holds scaled, anchored buckets (see ``keys.scaled_buckets``);
    ``lists`` may pass its ``compat_lists`` when already computed.  Datasets
    with a width lookup miss or a null scale factor are dropped here; callers
    report them with ``compat_problems``.  The bucket-sized intermediates
    are cached, since every lookup reads them several times.
    """
    lists = lists if lists is not None else compat_lists(scaled)
    problems = compat_problems(lists).filter((F.col("misses") == 0) & (F.col("null_z") == 0)).select("dataset")
    good = lists.join(F.broadcast(problems), "dataset", "left_semi").cache()
    table = good.select("dataset", "bucket_id", "min_value", "max_value", "q", "z").cache()
    flat = flatten_bounds(good, table).cache()
    fmin = flat.filter(F.col("bound") == "min").select(
        "dataset", "bucket_id", F.col("flat").alias("min_encrypted_value"),
        F.array("remainder", "remainder_q", "remainder_z").alias("min_remainder"),
        F.col("remainder_bucket_id").alias("_min_rb"),
    )
    fmax = flat.filter(F.col("bound") == "max").select(
        "dataset", "bucket_id", F.col("flat").alias("max_encrypted_value"),
        F.array("remainder", "remainder_q", "remainder_z").alias("max_remainder"),
        F.col("remainder_bucket_id").alias("_max_rb"),
    )
    key = good.join(fmin, ["dataset", "bucket_id"]).join(fmax, ["dataset", "bucket_id"])
    key = key.withColumn("min_predict", predict(F.col("min_value"), F.col("q"), F.col("z")))
    key = key.withColumn("max_predict", predict(F.col("max_value"), F.col("q"), F.col("z")))
    return key


def bucket_value_list(key: DataFrame) -> DataFrame:
    """``(dataset, list_bucket_value)``: 11 numbers per bucket, in bucket order.

    minId, maxId, minValue, maxValue, width, q, z, minimumWidth, K, n, bucketId.
    """
    fields = F.array(
        F.col("min_id").cast("double"), F.col("max_id").cast("double"), F.col("min_value"), F.col("max_value"),
        F.col("width"), F.col("q"), F.col("z"), F.col("minimum_width"), F.col("k"), F.col("n").cast("double"),
        F.col("bucket_id").cast("double"),
    )
    per = key.select("dataset", "bucket_id", fields.alias("_f"))
    agg = per.groupBy("dataset").agg(F.sort_array(F.collect_list(F.struct("bucket_id", "_f"))).alias("_l"))
    return agg.select("dataset", F.flatten(F.transform("_l", lambda s: s["_f"])).alias("list_bucket_value"))
