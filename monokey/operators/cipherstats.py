"""Order statistics answered on ciphertexts.

An ordered key splits the ciphertext line into bucket intervals, and each
ciphertext belongs to one of them (the upper one on a shared boundary).  So the
k-th smallest ciphertext is found on a running sum over the key's buckets, and
only the distinct ciphertexts of its own bucket (at most T of them) are ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monokey.operators.locate import locate

_INF = float("inf")


def cipher_counts(enc_rows: DataFrame, cipher_col: str = "encrypted_value") -> DataFrame:
    """``(dataset, c, cnt)``: every distinct ciphertext with its row count."""
    return enc_rows.filter(F.col(cipher_col).isNotNull()).groupBy("dataset", F.col(cipher_col).alias("c")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def bucketed(counts: DataFrame, key: DataFrame) -> DataFrame:
    """Distinct ciphertexts with the key bucket they fall in (upper-bucket rule)."""
    return locate(counts, "c", key, "min_encrypted_value", "bucket_id")


def bucket_prefix(located: DataFrame, key: DataFrame) -> DataFrame:
    """Per key bucket: rows in it and rows in all earlier buckets of the dataset."""
    per = located.groupBy("dataset", "bucket_id").agg(F.sum("cnt").alias("own"))
    full = key.select("dataset", "bucket_id").join(per, ["dataset", "bucket_id"], "left").fillna(0, ["own"])
    before = Window.partitionBy("dataset").orderBy("bucket_id").rowsBetween(Window.unboundedPreceding, -1)
    return full.withColumn("before", F.coalesce(F.sum("own").over(before), F.lit(0)))


def kth_smallest(located: DataFrame, prefix: DataFrame, ks: DataFrame) -> DataFrame:
    """The k-th smallest ciphertext (rows counted with repeats) per dataset.

    ``ks`` has ``dataset, k``.  The bucket holding rank k is found on the
    running sums; only that bucket's ciphertexts are then ordered.
    """
    pk = prefix.join(F.broadcast(ks), "dataset").filter(
        (F.col("before") < F.col("k")) & (F.col("k") <= F.col("before") + F.col("own"))
    )
    j = located.join(pk.select("dataset", "bucket_id", "before", "k"), ["dataset", "bucket_id"])
    w = Window.partitionBy("dataset", "bucket_id").orderBy("c").rowsBetween(Window.unboundedPreceding, 0)
    j = j.withColumn("_cum", F.col("before") + F.sum("cnt").over(w))
    return j.filter(F.col("_cum") >= F.col("k")).groupBy("dataset").agg(F.min("c").alias("c"))


def running_counts(points: DataFrame, block: int = 1_000_000) -> DataFrame:
    """Add ``cum``: rows at or below each ranked point, per dataset, exactly.

    Points are grouped in rank blocks of bounded size; each block's running
    sum is shifted by the totals of the dataset's earlier blocks.
    """
    p = points.withColumn("_blk", F.floor(F.col("id") / F.lit(block)).cast("bigint"))
    tot = p.groupBy("dataset", "_blk").agg(F.sum("cnt").alias("_t"))
    before = Window.partitionBy("dataset").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    tot = tot.withColumn("_off", F.coalesce(F.sum("_t").over(before), F.lit(0))).drop("_t")
    w = Window.partitionBy("dataset", "_blk").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    p = p.withColumn("_in", F.sum("cnt").over(w))
    p = p.join(F.broadcast(tot), ["dataset", "_blk"])
    return p.withColumn("cum", F.col("_off") + F.col("_in")).drop("_blk", "_off", "_in")
