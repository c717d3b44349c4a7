"""Shards of near-equal size: records hash into fixed slots, and a versioned map gives each slot its shard.

Only the map changes when shards grow uneven or their number changes, so a rebalance
moves whole slots and leaves every other record where it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monokey.llm.texts import stored
from monokey.operators.store import scratch_store

#: Slots that all records hash into; fixed for the life of a data set.
SLOTS = 4096

# Greedy filling: the largest free slot goes to the shard with the fewest bytes.
FILL = """
aggregate(
  free,
  named_struct('loads', loads, 'placed', cast(array() as array<struct<slot: int, shard: int>>)),
  (done, next) -> named_struct(
    'loads', transform(done.loads, (load, i) ->
      if(i = array_position(done.loads, array_min(done.loads)) - 1, load + next.bytes, load)),
    'placed', concat(done.placed, array(named_struct(
      'slot', next.slot,
      'shard', cast(array_position(done.loads, array_min(done.loads)) - 1 as int)))))
).placed
"""


def with_slots(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """Id, ``size`` (UTF-8 bytes and one), ``text_crc32`` and ``hash_slot`` of each row.

    A null text counts as empty.  Rows without an id hash by their text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    crc = F.crc32(text.cast("binary"))
    return docs.select(
        F.col(id_col),
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        crc.alias("text_crc32"),
        F.pmod(F.when(F.col(id_col).isNull(), F.xxhash64(crc)).otherwise(F.xxhash64(id_col)), F.lit(slots)).cast("int").alias("hash_slot"),
    )


def slot_sizes(rows: DataFrame) -> DataFrame:
    """Bytes and rows of each slot that has any."""
    return rows.groupBy(F.col("hash_slot").alias("slot")).agg(F.sum("size").alias("bytes"), F.count("*").alias("n_rows"))


def assign_slots(sizes: DataFrame, shards: int, current: DataFrame | None = None, slack: float = 0.01) -> DataFrame:
    """A map (slot, shard) for the given slot sizes.

    With a ``current`` map, a shard keeps its largest slots as long as they fit into the
    mean size plus ``slack``; only the rest moves, as do slots of shards that are gone.
    All tables here have at most one row a slot.
    """
    if current is None:
        current = sizes.select("slot", F.lit(None).cast("int").alias("shard"))
    placed = sizes.join(F.broadcast(current.select("slot", "shard")), "slot", "left")
    placed = placed.withColumn("shard", F.when(F.col("shard") < shards, F.col("shard")))
    room = F.sum("bytes").over(Window.partitionBy(F.lit(1))) * (1 + slack) / shards
    filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot").rowsBetween(Window.unboundedPreceding, 0))
    placed = placed.withColumn("kept", F.col("shard").isNotNull() & (filled <= room))
    kept, slot = placed.filter("kept").select("slot", "shard"), F.struct("bytes", "slot")
    loads = [F.coalesce(F.sum(F.when(F.col("kept") & (F.col("shard") == i), F.col("bytes"))), F.lit(0)) for i in range(shards)]
    free = placed.agg(F.sort_array(F.collect_list(F.when(~F.col("kept"), slot)), asc=False).alias("free"), F.array(*loads).alias("loads"))
    return kept.unionByName(free.select(F.inline(F.expr(FILL))))


class SlotMaps:
    """Versions of a slot map in a folder; a rebalance adds a version and keeps the older ones."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def load(self, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/version={version}")

    def save(self, slot_map: DataFrame, version: int) -> DataFrame:
        """Write a new version; an existing one is never replaced."""
        slot_map.coalesce(1).write.mode("error").parquet(f"{self.folder}/version={version}")
        return self.load(version)


def place(rows: DataFrame, sizes: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a gapless position within the shard from 0.

    Rows are numbered inside their hash slot; the map has one row a slot and adds the
    number of rows in the shard's earlier slots.
    """
    before = F.sum("n_rows").over(Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))
    starts = slot_map.join(sizes, "slot").select(F.col("slot").alias("hash_slot"), "shard", F.coalesce(before, F.lit(0)).alias("first"))
    others = [c for c in rows.columns if c != "hash_slot"]
    inside = F.row_number().over(Window.partitionBy("hash_slot").orderBy(*others))
    return rows.withColumn("inside", inside).join(F.broadcast(starts), "hash_slot").withColumn("slot", F.col("first") + F.col("inside") - 1)


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Eight shards of documents with near-equal bytes."""
    rows = with_slots(spark.read.parquet(f"{tables}/documents.parquet"))
    sizes = stored(slot_sizes(rows), "slot-sizes")
    slot_map = SlotMaps(spark, scratch_store(spark, "slot-maps").folder).save(assign_slots(sizes, 8), 1)
    return place(rows, sizes, slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
