"""Value profiles kept up to date from small mergeable summaries, one per dataset and load month.

A summary holds the number of kept values, a sketch of the distinct ones and a sketch of
their quantiles.  Summaries merge in any order, so a profile of all months so far needs no
earlier rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monokey.functions.numerals import kept_value
from monokey.operators.store import FolderStore, list_names

#: Base-2 logarithm of the distinct sketch's size: estimates are off by about 0.8 percent.
DISTINCT_SIZE = 14
#: Size of the quantile sketch: ranks are off by about 0.3 percent.
QUANTILE_SIZE = 1000


class MonthlySummaries:
    """The summaries in a folder.  Each load adds a table; of a month loaded again, the newest counts."""

    def __init__(self, spark: SparkSession, folder: str):
        self.store = FolderStore(spark, folder)

    def _loads(self) -> list[int]:
        names = list_names(self.store.spark, self.store.folder)
        return sorted(int(n[5:]) for n in names if n.startswith("load-") and self.store.has(n))

    def add(self, rows: DataFrame) -> None:
        """Summarise the raw rows (``dataset, loaded_at, value`` as text) of whole months."""
        values = rows.select("dataset", F.trunc("loaded_at", "month").alias("load_month"), kept_value(F.col("value")).alias("value"))
        summaries = values.groupBy("dataset", "load_month").agg(
            F.count("value").alias("kept_rows"),
            F.hll_sketch_agg(F.when(F.col("value").isNotNull(), F.xxhash64("value")), DISTINCT_SIZE).alias("distinct_values"),
            F.kll_sketch_agg_double("value", QUANTILE_SIZE).alias("quantiles"),
        )
        self.store.save(f"load-{max(self._loads(), default=-1) + 1}", summaries)

    def current(self) -> DataFrame:
        """One summary for each dataset and month."""
        loads = reduce(DataFrame.unionByName, [self.store.load(f"load-{n}").withColumn("load", F.lit(n)) for n in self._loads()])
        newest = loads.groupBy("load_month").agg(F.max("load").alias("load"))
        return loads.join(newest, ["load_month", "load"]).drop("load")

    def profiles(self, quantiles: dict[str, float]) -> DataFrame:
        """For each dataset and month, a profile of all values loaded up to that month's end."""
        so_far = Window.partitionBy("dataset").orderBy("load_month").rowsBetween(Window.unboundedPreceding, 0)
        merged = self.current().select(
            "dataset", "load_month", F.sum("kept_rows").over(so_far).alias("kept_rows"),
            F.hll_union_agg("distinct_values").over(so_far).alias("_distinct"), F.kll_merge_agg_double("quantiles").over(so_far).alias("_quantiles"))
        some = F.col("kept_rows") > 0
        return merged.select(
            "dataset", "load_month", "kept_rows",
            F.when(some, F.hll_sketch_estimate("_distinct").cast("double")).otherwise(0.0).alias("distinct_estimate"),
            *[F.when(some, F.kll_sketch_get_quantile_double("_quantiles", F.lit(p))).alias(name) for name, p in quantiles.items()])
