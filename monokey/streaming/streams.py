"""Structured Streaming jobs that apply a fixed key to a feed as it arrives.

The key is a small static table (built on an earlier snapshot); arriving
rows are cleaned, located in the key and encrypted in each micro-batch, with
no shuffle of the stream.  Every query keeps its progress in a checkpoint
folder, so a restart after a stop neither loses nor repeats rows: file sinks
commit per batch, and ``foreachBatch`` sinks write each batch id's output to
its own folder ``batch=<id>`` (a replayed batch overwrites its own output).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monokey.functions.numerals import kept_value
from monokey.operators.keys import decrypt, encrypt
from monokey.operators.store import FolderStore, list_names, path_exists
from monokey.plans.keyjobs import count_in_buckets


def feed_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = 1) -> DataFrame:
    """Stream a folder of Parquet feed files in arrival order, a few files per batch.

    With ``files_per_batch=None`` a batch takes all files that have arrived.

    Files may sit in partition folders (``arrival=<label>``); the schema then
    includes the partition column.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def event_time(col: str) -> F.Column:
    """A wall-clock timestamp column as the ``timestamp`` type watermarks need.

    Feed times carry no zone; they are read as UTC whatever the session's time zone,
    so that no hour is lost or doubled where clocks change.
    """
    return F.concat(F.col(col).cast("string"), F.lit("Z")).cast("timestamp")


def wall_clock(time: F.Column) -> F.Column:
    """The inverse of ``event_time``, to the second."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_seconds(time))


def kept_stream(stream: DataFrame, dataset: str, keep=("record_id", "loaded_at")) -> DataFrame:
    """Rows of one dataset whose value can enter a key, as doubles."""
    s = stream.filter(F.col("dataset") == F.lit(dataset))
    return s.select("dataset", *keep, kept_value(F.col("value")).alias("value")).filter(F.col("value").isNotNull())


def run_available(query_writer) -> None:
    """Run a stream writer over everything available now and wait for it to finish."""
    q = query_writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def encrypt_stream(stream: DataFrame, key: DataFrame, dataset: str, sink: str, checkpoint: str) -> None:
    """Encrypt a dataset's arriving rows with a fixed key and append them to a Parquet sink.

    Values outside the key's range get a null ciphertext and ``out_of_range``.
    """
    rows = kept_stream(stream, dataset)
    enc = encrypt(rows, key, flag_out_of_range=True).select(
        "record_id", "loaded_at", "value", "encrypted_value", "out_of_range")
    run_available(enc.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink))


def out_of_range_alerts(stream: DataFrame, key: DataFrame, dataset: str, sink: str, checkpoint: str) -> None:
    """Append one alert per arriving value below or above the range its key covers."""
    rows = kept_stream(stream, dataset)
    rng = key.groupBy("dataset").agg(F.min("min_value").alias("_lo"), F.max("max_value").alias("_hi"))
    j = rows.join(F.broadcast(rng), "dataset")
    side = F.when(F.col("value") < F.col("_lo"), F.lit("below")).when(F.col("value") > F.col("_hi"), F.lit("above"))
    alerts = j.select("record_id", "loaded_at", "value", side.alias("side")).filter(F.col("side").isNotNull())
    run_available(alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink))


def dedupe_encrypt_stream(stream: DataFrame, key: DataFrame, dataset: str, sink: str, checkpoint: str,
                          delay: str = "1 hour") -> None:
    """Encrypt arriving rows, dropping re-deliveries (same record id and load time).

    The load time is part of the duplicate key and carries a watermark, so
    the dedupe state only holds the last ``delay`` of load time.
    """
    rows = kept_stream(stream, dataset).withColumn("_lt", event_time("loaded_at"))
    unique = rows.withWatermark("_lt", delay).dropDuplicates(["record_id", "_lt"])
    enc = encrypt(unique, key, flag_out_of_range=True).select("record_id", "loaded_at", "encrypted_value",
                                                              "out_of_range")
    run_available(enc.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink))


def _epoch_writer(sink: str):
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch={epoch}")

    return write


def latest_by_epoch(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """Read an update-mode sink: for each key, the row of the latest batch."""
    d = spark.read.parquet(sink)
    w = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    return d.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", "batch")


def bucket_count_stream(stream: DataFrame, key: DataFrame, dataset: str, sink: str, checkpoint: str) -> None:
    """Running row counts per key bucket (boundary rows in both neighbours), kept across restarts.

    Rows outside the key count under a null bucket.  Each batch writes the
    buckets whose counts changed.
    """
    rows = kept_stream(stream, dataset, ())
    counts = count_in_buckets(rows, key)
    w = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    run_available(w.foreachBatch(_epoch_writer(sink)))


def bucket_count_result(spark: SparkSession, sink: str, key: DataFrame) -> DataFrame:
    """Final counts: every key bucket (zero when no row arrived) plus the outside-range row."""
    latest = latest_by_epoch(spark, sink, ["dataset", "bucket_id"])
    slots = key.select("dataset", F.col("bucket_id").cast("int")).unionByName(
        key.select("dataset", F.lit(None).cast("int").alias("bucket_id")).distinct())
    both = slots.join(latest, slots["dataset"].eqNullSafe(latest["dataset"])
                      & slots["bucket_id"].eqNullSafe(latest["bucket_id"]), "left")
    return both.select(slots["bucket_id"], F.coalesce(latest["n"], F.lit(0)).cast("bigint").alias("n"))


def hourly_max_stream(stream: DataFrame, key: DataFrame, dataset: str, sink: str, checkpoint: str,
                      lateness: str = "21 days") -> None:
    """Per hour of observation time, rows and the largest ciphertext, late rows included.

    The watermark allows ``lateness`` so rows loaded up to that long after
    they were observed still count; only ciphertexts are aggregated.
    """
    rows = kept_stream(stream, dataset, ("record_id", "observed_at"))
    enc = encrypt(rows, key, flag_out_of_range=True).filter(~F.col("out_of_range"))
    enc = enc.withColumn("_ot", event_time("observed_at"))
    agg = enc.withWatermark("_ot", lateness).groupBy(F.window("_ot", "1 hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("encrypted_value").alias("max_encrypted"))
    out = agg.select(wall_clock(F.col("window.start")).alias("window_start"), "rows", "max_encrypted")
    w = out.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    run_available(w.foreachBatch(_epoch_writer(sink)))


def hourly_max_result(spark: SparkSession, sink: str, key: DataFrame, dataset: str) -> DataFrame:
    """Final hourly rows and maxima, with only the maxima decrypted."""
    latest = latest_by_epoch(spark, sink, ["window_start"]).withColumn("dataset", F.lit(dataset))
    dec = decrypt(latest, key, "max_encrypted", "max_value")
    return dec.select(F.col("window_start").cast("timestamp_ntz"), "rows", "max_encrypted", "max_value")


def rolling_rekey_stream(stream: DataFrame, first_key: DataFrame, dataset: str, threshold: int, state_dir: str,
                         checkpoint: str, history, max_outside_share: float = 0.001) -> None:
    """Encrypt a stream with a key that is rebuilt when too many values fall outside it.

    Each micro-batch is encrypted with the current key version.  When the
    share of its kept rows outside the key's range exceeds
    ``max_outside_share``, a new key is built over every kept value loaded so
    far (``history(upto)`` returns those rows as ``dataset, record_id,
    loaded_at, value``), the
    stored ciphertexts are moved to it (decrypted and re-encrypted inside the
    tasks, never written as plaintext), and the batch is encrypted with it.
    Keys, table versions and a per-batch log live under ``state_dir``.  A batch
    and the key it brings count only once its log entry is written, which comes
    last; every write is keyed by the batch id, so a replayed batch rewrites the
    same folders.
    """
    from monokey.operators.keys import build_keys

    root = state_dir.rstrip("/")
    spark = stream.sparkSession
    if not path_exists(spark, f"{root}/keys/v=0/_SUCCESS"):
        first_key.write.mode("overwrite").parquet(f"{root}/keys/v=0")

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = logged_key_version(spark, root)
        marker = f"{root}/log/batch={batch_id}"
        if path_exists(spark, f"{marker}/_SUCCESS"):
            return
        key = spark.read.parquet(f"{root}/keys/v={version}")
        rows = kept_stream_batch(batch, dataset).cache()
        enc = encrypt(rows, key, flag_out_of_range=True)
        stats = enc.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("out_of_range").cast("int")).alias("o")).first()
        n, outside = stats["n"], stats["o"] or 0
        rekeyed = bool(n) and outside > max_outside_share * n
        if rekeyed:
            upto = rows.agg(F.max("loaded_at")).first()[0]
            seen = history(upto)
            new_key = build_keys(seen.select("dataset", "value"), threshold).key
            new_key.write.mode("overwrite").parquet(f"{root}/keys/v={version + 1}")
            new_key = spark.read.parquet(f"{root}/keys/v={version + 1}")
            if list_names(spark, f"{root}/table/v={version}"):
                old = spark.read.parquet(f"{root}/table/v={version}").drop("batch")
                old = old.withColumn("dataset", F.lit(dataset))
                have = decrypt(old.filter(F.col("encrypted_value").isNotNull()), key, "encrypted_value", "_p",
                               clamp=True)
                # Rows the old key could not encrypt take their value from the feed itself.
                feed_copy = seen.dropDuplicates(["record_id", "loaded_at"]).select(
                    "record_id", "loaded_at", F.col("value").alias("_p"))
                miss = old.filter(F.col("encrypted_value").isNull()).join(feed_copy, ["record_id", "loaded_at"])
                cols = ["dataset", "record_id", "loaded_at", "_p"]
                both = have.select(*cols).unionByName(miss.select(*cols))
                moved = encrypt(both, new_key, "_p", "encrypted_value", "_mb", flag_out_of_range=True).select(
                    "record_id", "loaded_at", "encrypted_value", "out_of_range")
                moved.write.mode("overwrite").parquet(f"{root}/table/v={version + 1}/batch=moved-{batch_id}")
            version, key = version + 1, new_key
            enc = encrypt(rows, key, flag_out_of_range=True)
        enc.select("record_id", "loaded_at", "encrypted_value", "out_of_range").write.mode("overwrite").parquet(
            f"{root}/table/v={version}/batch={batch_id}")
        spark.createDataFrame(
            [(batch_id, n, outside, rekeyed, version)],
            "batch_id long, rows long, outside long, rekeyed boolean, key_version int",
        ).write.mode("overwrite").parquet(marker)
        rows.unpersist()

    raw = stream.filter(F.col("dataset") == F.lit(dataset))
    run_available(raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle))


def kept_stream_batch(batch: DataFrame, dataset: str) -> DataFrame:
    """Kept rows of one micro-batch of the raw feed."""
    return batch.select("dataset", "record_id", "loaded_at", kept_value(F.col("value")).alias("value")).filter(
        F.col("value").isNotNull())


def logged_key_version(spark: SparkSession, state_dir: str) -> int:
    """Key version of the last batch that was finished; 0 before the first."""
    log = FolderStore(spark, f"{state_dir.rstrip('/')}/log")
    done = [int(n.split("=")[1]) for n in list_names(spark, log.folder) if n.startswith("batch=") and log.has(n)]
    return log.load(f"batch={max(done)}").first()["key_version"] if done else 0


def rolling_rekey_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """The encrypted table under the newest key, with the key version."""
    root = state_dir.rstrip("/")
    v = logged_key_version(spark, root)
    return spark.read.parquet(f"{root}/table/v={v}").drop("batch").withColumn("key_version", F.lit(v))
