"""Encrypting numeric columns of a typed table in place, and querying the result.

Each numeric column gets its own ordered key; both keys are built in one job
by treating the column name as the dataset.  Per-account questions (minimum,
maximum, ranks, equal pairs) are then answered on ciphertexts.  One account
can hold a large share of the entries, so per-account work uses map-side
combined aggregates or the block ranking of distinct values, never one group
per account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monokey.functions.numerals import finite_value
from monokey.operators.keys import build_keys, decrypt, encrypt
from monokey.operators.points import rank_values
from monokey.operators.store import scratch_store
from monokey.session import work_dir
from monokey.sources.feed import load_table
from monokey.sources.keyfile import export_keys_by_dataset

THRESHOLD = 256
COLUMNS = ("amount", "quantity")


def _ledger(spark, tables_dir):
    return load_table(spark, tables_dir, "ledger_entries")


def column_keys(ledger: DataFrame, threshold: int = THRESHOLD, columns: tuple[str, ...] = COLUMNS):
    """One ordered key per numeric column, built together (the column name is the dataset)."""
    long = None
    for c in columns:
        part = ledger.select(F.lit(c).alias("dataset"), finite_value(F.col(c)).alias("value")).filter(
            F.col("value").isNotNull())
        long = part if long is None else long.unionByName(part)
    return build_keys(long, threshold)


def encrypt_columns(ledger: DataFrame, key: DataFrame, columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """Replace each numeric column by ``<column>_encrypted`` using that column's key."""
    out = ledger
    for c in columns:
        out = out.withColumn("dataset", F.lit(c)).withColumn("_v", finite_value(F.col(c)))
        out = encrypt(out, key, "_v", f"{c}_encrypted", "_eb").drop("_v", "_eb", "dataset", c)
    return out


def encrypted_ledger(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD):
    """The ledger with encrypted amount and quantity, and the key build."""
    ledger = _ledger(spark, tables_dir)
    kb = column_keys(ledger, threshold)
    return encrypt_columns(ledger, kb.key), kb


def encrypt_ledger_columns(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD,
                           out_dir: str | None = None) -> DataFrame:
    """Encrypt amount and quantity in place and write the table with both keys beside it."""
    enc, kb = encrypted_ledger(spark, tables_dir, threshold)
    root = (out_dir or work_dir(spark, "ledger")).rstrip("/")
    enc.write.mode("overwrite").parquet(f"{root}/entries")
    export_keys_by_dataset(kb.key, f"{root}/keys")
    back = spark.read.parquet(f"{root}/entries")
    return back.select("entry_id", "account_id", "amount_encrypted", "quantity_encrypted")


def ledger_ciphertext_minmax(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Per account: the smallest and largest amount, aggregated on ciphertexts, then decrypted."""
    enc, kb = encrypted_ledger(spark, tables_dir, threshold)
    agg = enc.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("amount_encrypted").alias("finite_amounts"),
        F.min("amount_encrypted").alias("_emin"),
        F.max("amount_encrypted").alias("_emax"),
    ).withColumn("dataset", F.lit("amount"))
    d = decrypt(agg, kb.key, "_emin", "min_amount")
    d = decrypt(d, kb.key, "_emax", "max_amount")
    return d.select("account_id", "entries", "finite_amounts", "min_amount", "max_amount")


def ledger_rank_by_ciphertext(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Dense rank of each entry's encrypted amount within its account, largest first.

    Ranks come from the exact block ranking of distinct (account, -ciphertext)
    pairs, so a large account is ranked across many tasks.
    """
    enc, _ = encrypted_ledger(spark, tables_dir, threshold)
    enc = enc.cache()
    pairs = enc.filter(F.col("amount_encrypted").isNotNull()).select(
        F.col("account_id").cast("string").alias("dataset"), (-F.col("amount_encrypted")).alias("value"))
    ranked = rank_values(pairs, scratch_store(spark, "ledger-rank"))
    ranks = ranked.select(F.col("dataset").alias("_acct"), (-F.col("value")).alias("amount_encrypted"),
                          (F.col("id") + 1).alias("amount_rank"))
    j = enc.withColumn("_acct", F.col("account_id").cast("string")).join(
        ranks, ["_acct", "amount_encrypted"], "left")
    return j.select("entry_id", "account_id", F.col("amount_rank").cast("bigint"))


def ledger_equal_amount_pairs(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Per account: pairs of entries with equal encrypted amounts, counted without forming pairs."""
    enc, _ = encrypted_ledger(spark, tables_dir, threshold)
    per = enc.filter(F.col("amount_encrypted").isNotNull()).groupBy("account_id", "amount_encrypted").agg(
        F.count(F.lit(1)).alias("c"))
    return per.groupBy("account_id").agg(
        F.sum("c").cast("bigint").alias("finite_amounts"),
        F.sum(F.col("c") * (F.col("c") - 1) / 2).cast("bigint").alias("equal_pairs"),
    )
