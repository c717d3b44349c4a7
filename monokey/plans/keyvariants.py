"""Keys made for a purpose: pruned ones, and keys that give ciphertexts another column's distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monokey.operators.buckets import ordered_bounds, predicted_bounds
from monokey.operators.keys import KEY_COLS, encrypt, scaled_buckets
from monokey.operators.prune import prune
from monokey.operators.store import FolderStore
from monokey.operators.target import distribution_distance, key_like
from monokey.plans.common import dataset_rows, feed, kept_rows, key_for
from monokey.session import work_dir
from monokey.sources.keyfile import export_key

DATASET = "billing.invoice_total"


def build_pruned_key(spark: SparkSession, tables_dir: str, dataset: str = DATASET, threshold: int = 16,
                     out_dir: str | None = None) -> DataFrame:
    """An ordered key with fewer buckets: cut finely, then undo every split that costs more than it saves.

    Writes the key file to ``key`` and, to ``report``, the bucket count and the bits
    before and after pruning.
    """
    kb = key_for(dataset_rows(spark, tables_dir, dataset, ()), threshold)
    tree, report = prune(kb.points, kb.tree, kb.store)
    key = kb.store.save("pruned-key", predicted_bounds(ordered_bounds(scaled_buckets(tree))).select(*KEY_COLS))
    path = out_dir or work_dir(spark, "pruned-key")
    export_key(key, f"{path}/key")
    report.write.mode("overwrite").parquet(f"{path}/report")
    return key.select("bucket_id", "min_id", "max_id", "min_value", "max_value", "n", "min_encrypted_value", "max_encrypted_value")


def encrypt_to_target_distribution(spark: SparkSession, tables_dir: str, dataset: str = DATASET,
                                   target: str = "shop.basket_total", out_dir: str | None = None) -> DataFrame:
    """Encrypt one dataset so that order is kept but the ciphertexts are distributed like another dataset.

    Writes the ciphertexts to ``rows``, the key that turns them back into values to ``key``
    and, to ``report``, the largest distance between the two distributions.
    """
    store = FolderStore(spark, out_dir or work_dir(spark, "target"))
    values = kept_rows(feed(spark, tables_dir).filter(F.col("dataset").isin(dataset, target)), ("record_id",))
    key = key_like(values, dataset, target, store)
    encrypted = encrypt(values.filter(F.col("dataset") == dataset), key).select("record_id", "value", "encrypted_value")
    merged = encrypted.groupBy("encrypted_value").agg(F.min("value").alias("low"), F.max("value").alias("high")).filter("low < high")
    if not merged.isEmpty():
        raise ValueError(f"{target} spans too few numbers to keep the values of {dataset} apart")
    store.save("rows", encrypted.drop("value"))
    distance = distribution_distance(store.load("rows").select("encrypted_value"), values.filter(F.col("dataset") == target).select("value"), store)
    store.save("report", spark.createDataFrame([(dataset, target, distance)], "dataset string, target string, distance double"))
    return encrypted
