"""Shared steps of the end-to-end jobs: loading a dataset's rows and keying them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monokey.operators.keys import KeyBuild, build_key, build_keys, scaled_buckets
from monokey.operators.points import clean_values
from monokey.sources.feed import load_table


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw measurements feed of a table folder."""
    return load_table(spark, tables_dir, "measurements")


def kept_rows(raw: DataFrame, keep: tuple[str, ...] = ("record_id", "loaded_at")) -> DataFrame:
    """Kept values of a feed, every dataset: ``(dataset, *keep, value)``."""
    return clean_values(raw, "value", ("dataset", *keep))


def dataset_rows(spark: SparkSession, tables_dir: str, dataset: str,
                 keep: tuple[str, ...] = ("record_id", "loaded_at")) -> DataFrame:
    """Kept values of one dataset (exact name): ``(dataset, *keep, value)``."""
    raw = feed(spark, tables_dir).filter(F.col("dataset") == F.lit(dataset))
    return kept_rows(raw, keep)


def key_for(rows: DataFrame, threshold: int, **kw) -> KeyBuild:
    """Ordered key of the single dataset in ``rows``; fails on too few values."""
    return build_key(rows.select("dataset", "value"), threshold, **kw)


def keys_for(rows: DataFrame, threshold: int, **kw) -> KeyBuild:
    """Ordered keys of every dataset in ``rows``; unkeyable ones are reported."""
    return build_keys(rows.select("dataset", "value"), threshold, **kw)


def scaled(kb: KeyBuild) -> DataFrame:
    """Saved scaled buckets of a key build (reused by several steps)."""
    return kb.store.save("scaled", scaled_buckets(kb.tree))


def strip_dataset(df: DataFrame) -> DataFrame:
    """Drop the dataset column of a single-dataset result."""
    return df.drop("dataset")
