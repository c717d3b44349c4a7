"""Jobs over compat keys: the encrypted bounds as the original job computes them.

Compat keys flatten each bucket bound through width lookups and literal walks
(see ``operators.compat``).  They can fail (a width that lies in no bucket),
and their encrypted bounds can go down; these jobs build them, export them,
apply them, and measure where they break ordering.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monokey.operators.compat import (
    MAX_COMPAT_BUCKETS,
    CompatKeyError,
    bucket_value_list,
    compat_key,
    compat_lists,
    compat_problems,
    flatten_bounds,
)
from monokey.operators.keys import encrypt
from monokey.operators.locate import MAX_SPLITS, key_rows
from monokey.plans.common import dataset_rows, feed, key_for, keys_for, kept_rows, scaled
from monokey.session import work_dir
from monokey.sources.keyfile import export_key as write_key_file
from monokey.sources.keyfile import read_key_file, split_list

log = logging.getLogger(__name__)

DATASET = "store.qty"
THRESHOLD = 8
DEFAULT_DATASET = "billing.invoice_total"
DEFAULT_THRESHOLD = 256
ALL_THRESHOLD = 64

COMPAT_COLUMNS = [
    "bucket_id", "min_id", "max_id", "min_value", "max_value", "width", "q", "z", "n", "k",
    "list_width", "list_q", "list_z", "min_encrypted_value", "max_encrypted_value", "min_predict",
    "max_predict", "min_plaintext", "flat_min_value",
]


def _compat_for(spark, tables_dir, dataset, threshold):
    """Scaled buckets, lists and the compat key of one dataset; raises on failure."""
    rows = dataset_rows(spark, tables_dir, dataset)
    kb = key_for(rows, threshold)
    sc = scaled(kb)
    lists = kb.store.save("compat-lists", compat_lists(sc))
    prob = compat_problems(lists).first()
    if prob["misses"] or prob["null_z"]:
        raise CompatKeyError(
            f"{dataset}: {prob['misses']} width lookups miss (first in bucket {prob['first_miss_bucket']}), "
            f"{prob['null_z']} null scale factors"
        )
    key = kb.store.save("compat-key", compat_key(sc, lists))
    return rows, kb, sc, lists, key


def prefix_widths(spark: SparkSession, tables_dir: str, dataset: str = DEFAULT_DATASET,
                  threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """One row per bucket i and position j <= i with the width of bucket j."""
    rows = dataset_rows(spark, tables_dir, dataset)
    sc = scaled(key_for(rows, threshold))
    w = sc.select("bucket_id", "width").withColumnRenamed("bucket_id", "pos").withColumnRenamed("width", "w")
    # Pairs (i, j <= i) as an equi-join on a position sequence, not a theta join.
    per = sc.select("bucket_id", F.explode(F.sequence(F.lit(1), F.col("bucket_id"))).alias("pos"))
    return per.join(F.broadcast(w) if key_rows(sc) <= MAX_SPLITS else w, "pos").select(
        F.col("bucket_id").cast("int"), F.col("pos").cast("int"), F.col("w").alias("width"))


def lookup_by_width(spark: SparkSession, tables_dir: str, dataset: str = DEFAULT_DATASET,
                    threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """For each bucket's width, the first bucket whose value range holds that number."""
    rows = dataset_rows(spark, tables_dir, dataset)
    sc = scaled(key_for(rows, threshold))
    looked = compat_lists(sc)
    return looked.select("bucket_id", "width", F.col("lookup_bucket_id").cast("int"), "lookup_q", "lookup_z")


def flatten_values(spark: SparkSession, tables_dir: str, dataset: str = DATASET,
                   threshold: int = THRESHOLD) -> DataFrame:
    """Remainder and flat value of every bucket bound under the literal walks."""
    _, _, sc, lists, _ = _compat_for(spark, tables_dir, dataset, threshold)
    flat = flatten_bounds(lists, sc.select("dataset", "bucket_id", "min_value", "max_value", "q", "z"))
    if flat.filter(F.col("remainder_bucket_id").isNull()).limit(1).count():
        raise CompatKeyError(f"{dataset}: a remainder lies in no bucket")
    return flat.select("bucket_id", "bound", "x", "remainder", "remainder_q", "remainder_z", "flat")


def write_compat_key(key: DataFrame, path: str) -> None:
    """Write one dataset's compat key file, with the list of all bucket values on every row."""
    write_key_file(key, path, bucket_value_list(key))


def build_key_compat(spark: SparkSession, tables_dir: str, dataset: str = DATASET, threshold: int = THRESHOLD,
                     out_dir: str | None = None) -> DataFrame:
    """The whole compat key job: raw values in, the 20-column compat key out and written."""
    _, _, _, _, key = _compat_for(spark, tables_dir, dataset, threshold)
    write_compat_key(key, out_dir or work_dir(spark, "compat-key"))
    return key.select(*COMPAT_COLUMNS)


def export_compat_key(spark: SparkSession, tables_dir: str, dataset: str = DATASET, threshold: int = THRESHOLD,
                      out_dir: str | None = None) -> DataFrame:
    """Write the compat key file and read its list cells back as numbers."""
    _, _, _, _, key = _compat_for(spark, tables_dir, dataset, threshold)
    path = out_dir or work_dir(spark, "compat-key")
    write_compat_key(key, path)
    back = read_key_file(spark, path)
    return back.select(
        F.col("bucketId").alias("bucket_id"),
        split_list("listWidth").alias("list_width"),
        split_list("listQuadraticCoefficient").alias("list_q"),
        split_list("listScaleFactor").alias("list_z"),
        split_list("listBucketValue").alias("list_bucket_value"),
        split_list("minRemainListValue").alias("min_remainder"),
        split_list("maxRemainListValue").alias("max_remainder"),
    )


def bounds_increase(key: DataFrame) -> bool:
    """Whether every bucket's encrypted bounds rise and start at or above the previous top."""
    return descending_flags(key).filter(F.col("compat_descending")).limit(1).count() == 0


def descending_flags(key: DataFrame) -> DataFrame:
    """Flag buckets whose compat bounds go down, within the bucket or from the previous one."""
    w = Window.partitionBy("dataset").orderBy("bucket_id")
    prev = F.lag("max_encrypted_value").over(w)
    down = (F.col("max_encrypted_value") < F.col("min_encrypted_value")) | (
        prev.isNotNull() & (F.col("min_encrypted_value") < prev)
    )
    return key.withColumn("compat_descending", down)


def encrypt_compat_dataset(spark: SparkSession, tables_dir: str, dataset: str = DATASET,
                           threshold: int = THRESHOLD) -> DataFrame:
    """Encrypt a dataset's rows by interpolating in the compat key's flattened bounds."""
    rows, _, _, _, key = _compat_for(spark, tables_dir, dataset, threshold)
    rising = bounds_increase(key)
    log.warning("compat key of %s: encrypted bounds %s", dataset, "increase" if rising else "go down")
    enc = encrypt(rows.select("dataset", "record_id", "value"), key)
    return enc.select("record_id", "value", "bucket_id", "encrypted_value")


def key_compare_modes(spark: SparkSession, tables_dir: str, dataset: str = DATASET,
                      threshold: int = THRESHOLD) -> DataFrame:
    """Compat and ordered encrypted bounds side by side, flagging where compat goes down."""
    _, kb, _, _, key = _compat_for(spark, tables_dir, dataset, threshold)
    c = descending_flags(key).select(
        "dataset", "bucket_id", F.col("min_encrypted_value").alias("compat_min"),
        F.col("max_encrypted_value").alias("compat_max"), "compat_descending",
    )
    o = kb.key.select("dataset", "bucket_id", F.col("min_encrypted_value").alias("ordered_min"),
                      F.col("max_encrypted_value").alias("ordered_max"))
    return c.join(o, ["dataset", "bucket_id"]).select(
        "bucket_id", "compat_min", "compat_max", "ordered_min", "ordered_max", "compat_descending")


def consecutive_violations(enc_points: DataFrame, cipher_col: str = "encrypted_value") -> DataFrame:
    """Per dataset, pairs of neighbouring distinct values whose ciphertexts do not rise.

    ``enc_points`` has ``dataset, id, value`` and a ciphertext per distinct
    value.  Neighbours meet through an equi-join on ``id = id + 1``, which
    spreads over all partitions instead of one window per dataset.
    """
    a = enc_points.select("dataset", (F.col("id") + 1).alias("id"), F.col(cipher_col).alias("_prev"))
    b = enc_points.select("dataset", "id", F.col(cipher_col).alias("_cur"))
    j = b.join(a, ["dataset", "id"])
    bad = F.coalesce((F.col("_cur") <= F.col("_prev")).cast("int"), F.lit(1))
    return j.groupBy("dataset").agg(F.sum(bad).cast("bigint").alias("violations"))


def compat_order_violations(spark: SparkSession, tables_dir: str, threshold: int = ALL_THRESHOLD) -> DataFrame:
    """Per dataset: whether its compat key can be built, and where it breaks ordering."""
    raw = feed(spark, tables_dir)
    names = raw.select("dataset").distinct()
    kb = keys_for(kept_rows(raw, ()), threshold)
    sc = scaled(kb)
    sizes = sc.groupBy("dataset").agg(F.count(F.lit(1)).alias("buckets"))
    small = sizes.filter(F.col("buckets") <= MAX_COMPAT_BUCKETS).select("dataset")
    sc_small = sc.join(F.broadcast(small), "dataset", "left_semi")
    lists = kb.store.save("compat-lists", compat_lists(sc_small))
    prob = compat_problems(lists)
    key = kb.store.save("compat-key", compat_key(sc_small, lists))
    desc = descending_flags(key).groupBy("dataset").agg(
        F.sum(F.col("compat_descending").cast("int")).cast("bigint").alias("descending_buckets"))
    pts = kb.points.join(F.broadcast(key.select("dataset").distinct()), "dataset", "left_semi")
    enc = encrypt(pts, key)
    viol = consecutive_violations(enc).withColumnRenamed("violations", "value_violations")
    status = (
        F.when(F.col("points").isNull() | (F.col("points") < 2), F.lit("too_few_values"))
        .when(F.col("buckets") > MAX_COMPAT_BUCKETS, F.lit("too_large"))
        .when((F.col("misses") > 0) | (F.col("null_z") > 0), F.lit("lookup_miss"))
        .otherwise(F.lit("ok"))
    )
    out = (
        names.join(kb.summary.select("dataset", "points"), "dataset", "left")
        .join(sizes, "dataset", "left")
        .join(prob.select("dataset", "misses", "null_z"), "dataset", "left")
        .join(desc, "dataset", "left")
        .join(viol, "dataset", "left")
        .withColumn("status", status)
    )
    ok = F.col("status") == "ok"
    return out.select(
        "dataset", "status",
        F.when(ok, F.coalesce("descending_buckets", F.lit(0))).cast("bigint").alias("descending_buckets"),
        F.when(ok, F.coalesce("value_violations", F.lit(0))).cast("bigint").alias("value_violations"),
    )


def width_lookup_misses(spark: SparkSession, tables_dir: str, threshold: int = ALL_THRESHOLD) -> DataFrame:
    """Per keyable dataset: buckets whose width lies in no bucket's value range."""
    raw = feed(spark, tables_dir)
    kb = keys_for(kept_rows(raw, ()), threshold)
    lists = compat_lists(scaled(kb))
    return compat_problems(lists).select(
        "dataset", F.col("buckets").cast("bigint"), F.col("misses").cast("bigint"),
        F.col("first_miss_bucket").cast("int"))


def decrypt_compat_dataset(spark: SparkSession, tables_dir: str, dataset: str = DATASET,
                           threshold: int = THRESHOLD) -> DataFrame:
    """Turn compat ciphertexts back into plaintext where the key allows it.

    A compat ciphertext interval may overlap others when the key goes down,
    so a ciphertext can have several candidate buckets.  Each ciphertext is
    inverted in every bucket whose encrypted interval holds it; the result is
    ``exact`` when one candidate gives back a value inside its bucket,
    ``ambiguous`` when several do, and ``none`` when no bucket fits.  Works on
    distinct ciphertexts, then joins back to the rows.
    """
    from monokey.functions.keymath import interpolate

    rows, _, _, _, key = _compat_for(spark, tables_dir, dataset, threshold)
    enc = encrypt(rows.select("dataset", "record_id", "value"), key).select("dataset", "record_id", "encrypted_value")
    distinct = enc.select("dataset", "encrypted_value").distinct()
    lo = F.least("min_encrypted_value", "max_encrypted_value")
    hi = F.greatest("min_encrypted_value", "max_encrypted_value")
    iv = key.select("dataset", "bucket_id", "min_value", "max_value", "min_encrypted_value", "max_encrypted_value",
                    lo.alias("_lo"), hi.alias("_hi"))
    cand = distinct.join(iv, (distinct["dataset"] == iv["dataset"])
                         & (F.col("encrypted_value") >= F.col("_lo")) & (F.col("encrypted_value") <= F.col("_hi")))
    dec = interpolate(F.col("encrypted_value"), F.col("min_encrypted_value"), F.col("max_encrypted_value"),
                      F.col("min_value"), F.col("max_value"))
    cand = cand.select(distinct["dataset"], "encrypted_value", dec.alias("_v"))
    per = cand.groupBy("dataset", "encrypted_value").agg(
        F.count(F.lit(1)).alias("candidates"), F.min("_v").alias("_vmin"), F.max("_v").alias("_vmax"))
    out = enc.join(per, ["dataset", "encrypted_value"], "left")
    status = F.when(F.col("candidates").isNull(), F.lit("none")).when(
        (F.col("candidates") == 1) | (F.col("_vmin") == F.col("_vmax")), F.lit("exact")).otherwise(F.lit("ambiguous"))
    return out.select(
        "record_id", "encrypted_value",
        F.when(status == "exact", F.col("_vmin")).alias("decrypted_value"),
        F.coalesce("candidates", F.lit(0)).cast("int").alias("candidates"), status.alias("status"),
    )
