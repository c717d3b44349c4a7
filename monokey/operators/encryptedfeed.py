"""An encrypted copy of a feed that is brought up to date after every load.

Each load writes three tables into the feed's folder and changes none that exist:

* ``rows-n``: ciphertexts of the new rows; where a dataset's key changed, of all its rows;
* ``keys-n``: the keys made for this load;
* ``state-n``: for each dataset, how its key fared and the load from which its rows count.

The state is written last, so a load that broke off has no effect and can be repeated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monokey.operators.keys import build_keys, encrypt
from monokey.operators.store import FolderStore, list_names


class EncryptedFeed:
    """The feed in ``folder``; ``threshold`` is the most distinct values a bucket of its keys holds."""

    def __init__(self, spark: SparkSession, folder: str, threshold: int):
        self.store, self.threshold = FolderStore(spark, folder), threshold

    def loads(self) -> int:
        """Number of loads that were written whole."""
        numbers = {int(n[6:]) for n in list_names(self.store.spark, self.store.folder) if n.startswith("state-") and self.store.has(n)}
        return max(numbers, default=-1) + 1

    def _current(self, table: str) -> DataFrame | None:
        """Rows of a table that still count, with their dataset's ``key_status``; None before the first load."""
        if not (loads := self.loads()):
            return None
        state = self.store.load(f"state-{loads - 1}")
        first = state.agg(F.min("since")).first()[0]
        parts = [self.store.load(f"{table}-{n}").withColumn("_load", F.lit(n)) for n in range(loads if first is None else first, loads)]
        if not parts:
            parts = [self.store.load(f"{table}-{loads - 1}").limit(0).withColumn("_load", F.lit(0))]
        return reduce(DataFrame.unionByName, parts).join(state, "dataset").filter("_load >= since").drop("_load", "since")

    def rows(self) -> DataFrame:
        """All rows under their dataset's current key."""
        return self._current("rows")

    def keys(self) -> DataFrame:
        """The current keys."""
        return self._current("keys")

    def refresh(self, load: DataFrame, history: DataFrame) -> None:
        """Add newly loaded rows (``dataset, value`` and others, which are stored without the value).

        A dataset's key stays if it covers all new values.  If not, or if there is none, a
        key is made from ``history`` (all earlier rows) and the load.  Datasets with fewer
        than two distinct values wait for more.
        """
        n, current = self.loads(), self.keys()
        values = load.groupBy("dataset").agg(F.min("value").alias("low"), F.max("value").alias("high"))
        if current is None:
            changed, staying = values.select("dataset"), None
        else:
            span = current.groupBy("dataset").agg(F.min("min_value").alias("from"), F.max("max_value").alias("to"))
            fits = (F.col("low") >= F.col("from")) & (F.col("high") <= F.col("to"))
            changed = self.store.save(f"changed-{n}", values.join(span, "dataset", "left").filter(~F.coalesce(fits, F.lit(False))).select("dataset"))
            staying = encrypt(load.join(changed, "dataset", "left_anti"), self.store.save(f"staying-{n}", current.join(changed, "dataset", "left_anti")))
        renewed = load.unionByName(history).join(changed, "dataset", "left_semi")
        keys = self.store.save(f"keys-{n}", build_keys(renewed.select("dataset", "value"), self.threshold).key)
        keyed = keys.select("dataset").distinct()
        rows = encrypt(renewed.join(keyed, "dataset", "left_semi"), keys)
        if staying is not None:
            rows = rows.unionByName(staying)
        ordered = rows.drop("value", "bucket_id").repartitionByRange("dataset", "encrypted_value").sortWithinPartitions("dataset", "encrypted_value")
        self.store.save(f"rows-{n}", ordered)
        status = keyed.withColumn("since", F.lit(n))
        if current is None:
            state = status.withColumn("key_status", F.lit("new"))
        else:
            before = self.store.load(f"state-{n - 1}").select("dataset", F.col("since").alias("_since"))
            both = before.join(status, "dataset", "full")
            name = F.when(F.col("since").isNull(), "kept").when(F.col("_since").isNull(), "new").otherwise("rebuilt")
            state = both.select("dataset", F.coalesce("since", "_since").alias("since"), name.alias("key_status"))
        self.store.save(f"state-{n}", state)
