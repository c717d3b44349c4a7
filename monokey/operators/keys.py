"""Building order-preserving keys and applying them to rows.

A key is a table with one row per bucket of a dataset.  The ordered key gives
bucket i the ciphertext interval ``[min_encrypted_value, max_encrypted_value]``
of length ``K'*n_i``; neighbouring intervals touch, so ciphertexts rise
strictly with the plaintext.  Encryption interpolates linearly inside the
value's bucket; decryption inverts it inside the ciphertext's bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monokey.functions.keymath import interpolate
from monokey.operators.buckets import anchor_columns, bucket_bounds, bucket_scales, ordered_bounds, predicted_bounds
from monokey.operators.locate import attach, locate
from monokey.operators.points import TooFewValues, dataset_summary, rank_values
from monokey.operators.splittree import LOCAL_LIMIT, InvalidThreshold, SplitTree, check_threshold, cut_tree, grow_split_tree
from monokey.operators.store import scratch_store

# Columns of an ordered key table, in order.
KEY_COLS = [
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
    "q",
    "zmin",
    "d",
    "minimum_width",
    "k",
    "z",
    "n",
    "min_cnt",
    "max_cnt",
    "depth",
    "min_encrypted_value",
    "max_encrypted_value",
    "min_predict",
    "max_predict",
    "min_plaintext",
    "flat_min_value",
]


@dataclass
class KeyBuild:
    """Everything a key build produced, for reuse by later steps.

    ``points``: ranked distinct values; ``summary``: one row per dataset
    (``points`` < 2 marks a dataset that cannot be keyed); ``tree``: the split
    tree; ``key``: the ordered key (``None`` until the tree is complete).
    """

    points: DataFrame
    summary: DataFrame
    tree: SplitTree
    key: DataFrame | None
    store: object

    def keyable(self) -> DataFrame:
        return self.summary.filter(F.col("points") >= 2)

    def unkeyable(self) -> DataFrame:
        return self.summary.filter(F.col("points") < 2)


def scaled_buckets(tree: SplitTree) -> DataFrame:
    """Buckets with chords, counts, quadratic coefficients, K and scale factors."""
    return anchor_columns(bucket_scales(bucket_bounds(tree)))


def with_thresholds(summary: DataFrame, threshold) -> DataFrame:
    """Attach each dataset's bucket threshold to its summary row.

    ``threshold`` is one number for every dataset, or a table ``(dataset,
    threshold)`` giving each dataset its own; every threshold must be at
    least 2.  Datasets without a threshold are left out.
    """
    if isinstance(threshold, DataFrame):
        low = threshold.agg(F.min("threshold").alias("t"), F.count(F.lit(1)).alias("c")).first()
        if low["c"] and (low["t"] is None or low["t"] < 2):
            raise InvalidThreshold(f"every threshold must be at least 2, got {low['t']!r}")
        per = threshold.select("dataset", F.col("threshold").cast("int").alias("threshold"))
        return summary.join(F.broadcast(per), "dataset")
    return summary.withColumn("threshold", F.lit(check_threshold(threshold)))


def build_keys(values: DataFrame, threshold, store=None, max_new_levels: int | None = None,
               blocks: int | None = None, local_limit: int | None = None) -> KeyBuild:
    """Build an ordered key for every dataset of ``values`` (``dataset, value``).

    ``values`` must hold kept values only.  ``threshold`` is the most distinct
    values per bucket: one number, or a ``(dataset, threshold)`` table.
    Datasets with fewer than two distinct values get no key and show in
    ``unkeyable()``.  With a ``store`` every split level is saved there, whatever
    the data's size, and the build continues where an earlier run stopped.
    Without one, segments of at most ``LOCAL_LIMIT`` values are finished in one
    step; ``local_limit`` sets another size in either case.
    """
    if local_limit is None:
        local_limit = 0 if store else LOCAL_LIMIT
    if not isinstance(threshold, DataFrame):
        check_threshold(threshold)
    spark = values.sparkSession
    store = store or scratch_store(spark)
    if store.has("points"):
        points = store.load("points")
    else:
        points = rank_values(values, store, blocks)
    if store.has("summary"):
        summary = store.load("summary")
    else:
        summary = store.save("summary", with_thresholds(dataset_summary(points), threshold))
    tree = grow_split_tree(points, summary, store, max_new_levels, local_limit)
    key = None
    if tree.complete:
        built = predicted_bounds(ordered_bounds(scaled_buckets(tree)))
        key = store.save("key", built.select(*KEY_COLS))
    return KeyBuild(points=points, summary=summary, tree=tree, key=key, store=store)


def cut_keys(kb: KeyBuild, cuts: DataFrame) -> KeyBuild:
    """Keys for several thresholds from one build with the least of them.

    ``cuts`` has ``dataset, name, threshold``; each row becomes a key for a dataset called
    ``name``.  The points stay under their own dataset.
    """
    tree = cut_tree(kb.tree, cuts)
    tree.segments = kb.store.save("cut", tree.segments)
    summary = kb.summary.drop("threshold").join(F.broadcast(cuts), "dataset").withColumn("dataset", F.col("name")).drop("name")
    key = kb.store.save("cut-key", predicted_bounds(ordered_bounds(scaled_buckets(tree))).select(*KEY_COLS))
    return KeyBuild(points=kb.points, summary=summary, tree=tree, key=key, store=kb.store)


def build_key(values: DataFrame, threshold: int, store=None, **kw) -> KeyBuild:
    """Build the ordered key of one dataset, failing clearly when it cannot be keyed."""
    kb = build_keys(values, threshold, store, **kw)
    summary = kb.summary.select("dataset", "points").collect()
    bad = [r for r in summary if r["points"] < 2]
    if bad or not summary:
        names = ", ".join(f"{r['dataset']} ({r['points']} distinct)" for r in bad) or "no values"
        raise TooFewValues(f"a key needs at least two distinct values: {names}")
    return kb


def encrypt(df: DataFrame, key: DataFrame, value_col: str = "value", out_col: str = "encrypted_value",
            bucket_col: str = "bucket_id", flag_out_of_range: bool = False) -> DataFrame:
    """Encrypt ``value_col`` of every row with its dataset's key.

    The bucket is the one whose closed range holds the value (a shared
    boundary goes to the upper bucket).  Values outside the key's range get a
    null ciphertext; with ``flag_out_of_range`` an ``out_of_range`` column says
    so.  Nulls pass through as nulls.
    """
    located = locate(df, value_col, key, "min_value", bucket_col)
    cols = ["min_value", "max_value", "min_encrypted_value", "max_encrypted_value"]
    j = attach(located, key, [F.col(c).alias(f"_k_{c}") for c in cols], on=bucket_col)
    x = F.col(value_col)
    outside = (x < F.col("_k_min_value")) | (x > F.col("_k_max_value"))
    enc = interpolate(x, F.col("_k_min_value"), F.col("_k_max_value"), F.col("_k_min_encrypted_value"),
                      F.col("_k_max_encrypted_value"))
    out = j.withColumn(out_col, F.when(~outside, enc))
    if flag_out_of_range:
        out = out.withColumn("out_of_range", F.when(x.isNotNull(), F.coalesce(outside, F.lit(True))))
    out = out.withColumn(bucket_col, F.when(~outside, F.col(bucket_col)))
    return out.drop(*[f"_k_{c}" for c in cols])


def decrypt(df: DataFrame, key: DataFrame, cipher_col: str = "encrypted_value", out_col: str = "decrypted_value",
            bucket_col: str = "_dbucket", clamp: bool = False) -> DataFrame:
    """Invert ``encrypt``: map each ciphertext back into its bucket's value range.

    The bucket is the one with ``min_encrypted_value <= c < max_encrypted_value``,
    the last one closed at its top.  Rounding can step one unit past the
    bucket; with ``clamp`` the result is held inside the bucket's value range,
    which matters when it is encrypted again under another key.
    """
    located = locate(df, cipher_col, key, "min_encrypted_value", bucket_col)
    cols = ["min_value", "max_value", "min_encrypted_value", "max_encrypted_value"]
    j = attach(located, key, [F.col(c).alias(f"_k_{c}") for c in cols], on=bucket_col)
    c = F.col(cipher_col)
    outside = (c < F.col("_k_min_encrypted_value")) | (c > F.col("_k_max_encrypted_value"))
    dec = interpolate(c, F.col("_k_min_encrypted_value"), F.col("_k_max_encrypted_value"), F.col("_k_min_value"),
                      F.col("_k_max_value"))
    if clamp:
        dec = F.least(F.greatest(dec, F.col("_k_min_value")), F.col("_k_max_value"))
    out = j.withColumn(out_col, F.when(~outside, dec))
    drop = [f"_k_{c}" for c in cols]
    if bucket_col == "_dbucket":
        drop.append(bucket_col)
    return out.drop(*drop)
