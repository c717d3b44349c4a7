"""Keys exported earlier and read back as text: parsing, validation, use.

A stored key arrives as text cells, possibly damaged: repeated bucket rows,
missing bucket ids, gaps between neighbours, encrypted bounds that go down,
or cells that are not numbers.  Numbers are read by the same rule as raw
feed values, so ``1.0E7``, `` 5.0 `` and ``1.2e+05`` parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monokey.functions.numerals import kept_value

# Cells whose parse failures make a key unusable.
CHECKED_CELLS = ("bucketId", "minValue", "maxValue", "minEncryptedValue", "maxEncryptedValue")


def parse_key_rows(rows: DataFrame) -> DataFrame:
    """Distinct text rows of stored keys with the checked cells parsed.

    ``rows`` has ``key_name`` and the 20 key-file columns as text.  Returns
    ``key_name, bucket_id, min_value, max_value, min_encrypted_value,
    max_encrypted_value, bad_cells``.
    """
    d = rows.dropDuplicates()
    parsed = {c: kept_value(F.col(c)) for c in CHECKED_CELLS}
    bid = parsed["bucketId"]
    bid_ok = bid.isNotNull() & (bid == F.floor(bid))
    bad = sum((F.when(parsed[c].isNull(), 1).otherwise(0) for c in CHECKED_CELLS[1:]), F.when(bid_ok, 0).otherwise(1))
    return d.select(
        "key_name",
        F.when(bid_ok, bid.cast("bigint")).alias("bucket_id"),
        parsed["minValue"].alias("min_value"),
        parsed["maxValue"].alias("max_value"),
        parsed["minEncryptedValue"].alias("min_encrypted_value"),
        parsed["maxEncryptedValue"].alias("max_encrypted_value"),
        bad.alias("bad_cells"),
    )


def validate(rows: DataFrame) -> DataFrame:
    """Per stored key: buckets, repeated rows, missing ids, gaps, descending bounds, bad cells."""
    counts = rows.groupBy("key_name").agg(F.count(F.lit(1)).alias("_rows"))
    distinct = rows.dropDuplicates().groupBy("key_name").agg(F.count(F.lit(1)).alias("_distinct"))
    p = parse_key_rows(rows)
    per = p.groupBy("key_name").agg(
        F.countDistinct("bucket_id").alias("buckets"),
        F.max("bucket_id").alias("_max_id"),
        F.sum("bad_cells").alias("unparsable"),
        F.sum(F.when(F.col("max_encrypted_value") <= F.col("min_encrypted_value"), 1).otherwise(0)).alias("_down_in"),
    )
    a = p.select("key_name", "bucket_id", F.col("max_value").alias("_a_max"),
                 F.col("max_encrypted_value").alias("_a_emax"))
    b = p.select("key_name", (F.col("bucket_id") - 1).alias("bucket_id"), F.col("min_value").alias("_b_min"),
                 F.col("min_encrypted_value").alias("_b_emin"))
    pairs = a.join(b, ["key_name", "bucket_id"]).groupBy("key_name").agg(
        F.sum(F.when(F.col("_a_max") != F.col("_b_min"), 1).otherwise(0)).alias("gaps"),
        F.sum(F.when(F.col("_b_emin") < F.col("_a_emax"), 1).otherwise(0)).alias("_down_between"),
    )
    out = counts.join(distinct, "key_name").join(per, "key_name", "left").join(pairs, "key_name", "left")
    out = out.fillna(0, ["gaps", "_down_between", "_down_in", "unparsable"])
    missing = F.coalesce(F.col("_max_id") - F.col("buckets"), F.lit(0))
    descending = F.col("_down_in") + F.col("_down_between")
    return out.select(
        "key_name",
        F.col("buckets").cast("bigint"),
        (F.col("_rows") - F.col("_distinct")).cast("bigint").alias("repeated_rows"),
        missing.cast("bigint").alias("missing_ids"),
        F.col("gaps").cast("bigint"),
        descending.cast("bigint").alias("descending"),
        F.col("unparsable").cast("bigint"),
        ((missing == 0) & (F.col("gaps") == 0) & (descending == 0) & (F.col("unparsable") == 0)).alias("usable"),
    )


class UnusableKey(ValueError):
    """A stored key failed validation."""


def usable_key(rows: DataFrame, key_name: str, dataset: str) -> DataFrame:
    """A validated stored key as a key table for ``encrypt`` (dataset column set)."""
    one = rows.filter(F.col("key_name") == F.lit(key_name))
    check = validate(one).collect()
    if not check or not check[0]["usable"]:
        detail = check[0].asDict() if check else "no rows"
        raise UnusableKey(f"stored key {key_name!r} is not usable: {detail}")
    p = parse_key_rows(one)
    return p.select(
        F.lit(dataset).alias("dataset"), F.col("bucket_id").cast("int").alias("bucket_id"), "min_value",
        "max_value", "min_encrypted_value", "max_encrypted_value",
    )
