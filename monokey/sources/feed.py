"""Scanning raw numeric feeds and stored tables.

A feed is long-format: one row per delivered line, with the name of the
numeric column it belongs to (``dataset``) and the numeral as text
(``value``).  Feeds arrive as headered CSV drops or as Parquet; CSV is read
with every column as text, never with schema inference, so a numeral reaches
the cleaning rule exactly as the file held it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Typed columns of a measurements feed; CSV drops carry them as text.
FEED_TYPES = {
    "record_id": "bigint",
    "line_no": "bigint",
    "observed_at": "timestamp_ntz",
    "loaded_at": "timestamp_ntz",
}


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a table folder, such as ``measurements``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _is_parquet(path: str) -> bool:
    p = path.rstrip("/").lower()
    return p.endswith(".parquet") or p.endswith(".parq")


def read_feed(spark: SparkSession, path: str | list[str], fmt: str | None = None) -> DataFrame:
    """Scan a feed from a CSV file, folder or glob, or from Parquet.

    CSV is read with its header and every column as text.  Known bookkeeping
    columns (record id, line number, timestamps) are then cast to their types;
    ``value`` always stays text.  Quoted cells may hold line breaks and doubled
    quotes, so one CSV file is one split: deliver large feeds as several files.
    """
    paths = [path] if isinstance(path, str) else list(path)
    fmt = fmt or ("parquet" if all(_is_parquet(p) for p in paths) else "csv")
    if fmt == "parquet":
        return spark.read.parquet(*paths)
    if fmt != "csv":
        raise ValueError(f"unsupported feed format: {fmt!r}")
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(paths)
    )
    cols = []
    for name in raw.columns:
        kind = FEED_TYPES.get(name)
        cols.append(F.col(name).try_cast(kind).alias(name) if kind else F.col(name))
    return raw.select(*cols)


def feed_values(feed: DataFrame, dataset: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows of one dataset exactly as delivered: record id, load time, raw text.

    The dataset name must match exactly (case and spaces matter).  Repeats and
    corrections are all kept; the value is not trimmed or parsed.
    """
    wanted = ["record_id", "loaded_at", "value", *extra]
    return feed.filter(F.col("dataset") == F.lit(dataset)).select(*wanted)


def read_values(spark: SparkSession, path: str | list[str], dataset: str, fmt: str | None = None) -> DataFrame:
    """Scan one dataset's raw values as text from a CSV or Parquet feed."""
    return feed_values(read_feed(spark, path, fmt), dataset)
