"""Cleaning, ranking and summarising the plaintext values of one or more datasets.

Every table here is keyed by ``dataset`` so that keys for many numeric
columns are built in one job; a single column is simply one dataset.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monokey.functions.numerals import kept_value, reject_reason


# Most block offsets that ranking sends to every task; more are joined by shuffling.
BROADCAST_OFFSETS = 250_000


class TooFewValues(ValueError):
    """A dataset has fewer distinct kept values than a key needs."""


def clean_values(raw: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """Turn raw numeral text into doubles, dropping what cannot enter a key.

    One row per kept input row (repeats and corrections stay), with the
    columns in ``keep`` copied and ``value`` as the parsed double.
    """
    v = kept_value(F.col(value_col))
    return raw.select(*keep, v.alias("value")).filter(F.col("value").isNotNull())


def quarantine(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """Rows whose value cannot enter a key, each with its reason; value unchanged."""
    return raw.withColumn("reason", reject_reason(F.col(value_col))).filter(F.col("reason").isNotNull())


def distinct_points(values: DataFrame) -> DataFrame:
    """``(dataset, value, cnt)``: each distinct value with its row count.

    Counting is a map-side combined aggregate, so a value that holds a large
    share of the rows is reduced before the shuffle.
    """
    return values.groupBy("dataset", "value").agg(F.count(F.lit(1)).alias("cnt"))


def rank_values(values: DataFrame, store, blocks: int | None = None) -> DataFrame:
    """Dense 0-based ascending rank of every distinct value, per dataset.

    Returns ``(dataset, id, value, cnt)``.  Ranks are exact without a global
    window: the distinct values are range-partitioned on ``(dataset, value)``
    into ``blocks`` ranges (default: the session's shuffle partitions), sorted
    within each block (an external sort, so block size is not bounded by
    memory), numbered by position, and shifted by the sizes of the dataset's
    earlier blocks.  These offsets have a row per dataset and block; they are
    broadcast only up to ``BROADCAST_OFFSETS`` rows.  The result is saved
    through ``store`` so later passes read it instead of recomputing it.
    """
    spark = values.sparkSession
    blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pts = distinct_points(values).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        placed = (
            pts.repartitionByRange(blocks, "dataset", "value")
            .sortWithinPartitions("dataset", "value")
            .withColumn("_block", F.spark_partition_id())
            .withColumn("_pos", F.monotonically_increasing_id())
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            sizes = placed.groupBy("dataset", "_block").agg(
                F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_size")
            )
            before = Window.partitionBy("dataset").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
            offsets = sizes.select(
                "dataset", "_block", "_first", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
            )
            if offsets.limit(BROADCAST_OFFSETS + 1).count() <= BROADCAST_OFFSETS:
                offsets = F.broadcast(offsets)
            ranked = placed.join(offsets, ["dataset", "_block"]).select(
                "dataset",
                (F.col("_offset") + F.col("_pos") - F.col("_first")).alias("id"),
                "value",
                "cnt",
            )
            return store.save("points", ranked)
        finally:
            placed.unpersist()
    finally:
        pts.unpersist()


def dataset_summary(points: DataFrame) -> DataFrame:
    """Per dataset: distinct values, kept rows, and the first and last point.

    ``(dataset, points, rows, first_id, first_value, first_cnt, last_id,
    last_value, last_cnt)``; a small table with one row per dataset.
    """
    s = points.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("points"),
        F.sum("cnt").alias("rows"),
        F.min(F.struct("id", "value", "cnt")).alias("_first"),
        F.max(F.struct("id", "value", "cnt")).alias("_last"),
    )
    return s.select(
        "dataset",
        "points",
        "rows",
        F.col("_first.id").alias("first_id"),
        F.col("_first.value").alias("first_value"),
        F.col("_first.cnt").alias("first_cnt"),
        F.col("_last.id").alias("last_id"),
        F.col("_last.value").alias("last_value"),
        F.col("_last.cnt").alias("last_cnt"),
    )


def domain_min(values: DataFrame) -> DataFrame:
    """``(dataset, min_plaintext, rows)``: each dataset's smallest kept value and row count."""
    return values.groupBy("dataset").agg(F.min("value").alias("min_plaintext"), F.count(F.lit(1)).alias("rows"))
