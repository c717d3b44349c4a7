"""Jobs over keys stored earlier as text: validate them, and encrypt with one of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monokey.operators.keys import encrypt
from monokey.plans.common import dataset_rows
from monokey.sources.feed import load_table
from monokey.sources.storedkeys import usable_key, validate

KEY_NAME = "billing.invoice_total@t256:ordered"
DATASET = "billing.invoice_total"


def validate_stored_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every stored key for missing or repeated buckets, gaps, descending bounds, bad cells."""
    return validate(load_table(spark, tables_dir, "key_rows"))


def read_key_text(spark: SparkSession, path: str) -> DataFrame:
    """Stored key rows from headered text files, every cell as text."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def encrypt_with_key_rows(spark: SparkSession, tables_dir: str, key_rows: DataFrame, key_name: str = KEY_NAME,
                          dataset: str = DATASET) -> DataFrame:
    """Encrypt a dataset's kept rows with a stored key; out-of-range values are flagged.

    The key must pass validation; its repeated rows count once.
    """
    key = usable_key(key_rows, key_name, dataset)
    rows = dataset_rows(spark, tables_dir, dataset, ("record_id",))
    enc = encrypt(rows, key, flag_out_of_range=True)
    return enc.select("record_id", "value", "bucket_id", "encrypted_value", "out_of_range")


def encrypt_with_key_file(spark: SparkSession, tables_dir: str, key_path: str, key_name: str = KEY_NAME,
                          dataset: str = DATASET) -> DataFrame:
    """Encrypt a dataset's kept rows with a key loaded from its headered text file."""
    return encrypt_with_key_rows(spark, tables_dir, read_key_text(spark, key_path), key_name, dataset)
