"""Jobs over the whole raw feed: hygiene, profiles, keys for every dataset, requests.

The feed is skewed (one dataset can hold a large share of the rows), so
per-dataset work is expressed as map-side combined aggregates or as range
partitioning on ``(dataset, value)``, never as one group per dataset.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monokey.functions.numerals import kept_value, reject_reason, stripped
from monokey.operators.compat import MAX_COMPAT_BUCKETS, compat_key, compat_lists, compat_problems
from monokey.operators.encryptedfeed import EncryptedFeed
from monokey.operators.keys import build_keys, cut_keys, encrypt
from monokey.operators.running import in_blocks, running_sums
from monokey.operators.store import FolderStore, list_names, scratch_store
from monokey.operators.summaries import MonthlySummaries
from monokey.plans.common import dataset_rows, feed, key_for, keys_for, kept_rows, scaled
from monokey.plans.compatjobs import write_compat_key
from monokey.plans.keyjobs import count_in_buckets
from monokey.session import work_dir
from monokey.sources.feed import load_table
from monokey.sources.keyfile import export_key as write_key_file
from monokey.sources.keyfile import export_keys_by_dataset

ALL_THRESHOLD = 64
DATASET = "billing.invoice_total"
THRESHOLD = 256
CUT = "2026-04-01 00:00:00"


def dedupe_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every record, with its delivery count and correction flag."""
    m = feed(spark, tables_dir)
    g = m.groupBy("record_id").agg(
        F.max(F.struct("loaded_at", "dataset", "value")).alias("cur"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("loaded_at").alias("_first"),
    )
    return g.select(
        "record_id", F.col("cur.dataset").alias("dataset"), F.col("cur.loaded_at").alias("loaded_at"),
        F.col("cur.value").alias("value"), "deliveries", (F.col("_first") != F.col("cur.loaded_at")).alias("corrected"),
    )


def quarantine_rejected_values(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every raw row whose value cannot enter a key, with the reason.

    All rows are written unchanged: those set aside under ``rejected=true``, the others
    under ``rejected=false``, where later jobs read them.  Each part streams into its own
    folder; one write split by ``rejected`` would first sort whole rows in every task.
    """
    path = (out_dir or work_dir(spark, "quarantine")).rstrip("/")
    marked = feed(spark, tables_dir).withColumn("reason", reject_reason(F.col("value")))
    for rejected, part in (("false", marked.filter("reason IS NULL")), ("true", marked.filter("reason IS NOT NULL"))):
        part.write.mode("overwrite").parquet(f"{path}/rejected={rejected}")
    return spark.read.parquet(f"{path}/rejected=true").select("record_id", "dataset", "loaded_at", "value", "reason")


def dataset_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: rows, kept rows, distinct kept values, range and whether it can be keyed."""
    m = feed(spark, tables_dir).select("dataset", kept_value(F.col("value")).alias("v"))
    per_value = m.groupBy("dataset", "v").agg(F.count(F.lit(1)).alias("c"))
    prof = per_value.groupBy("dataset").agg(
        F.sum("c").alias("rows"),
        F.sum(F.when(F.col("v").isNotNull(), F.col("c")).otherwise(F.lit(0))).alias("kept_rows"),
        F.count("v").alias("distinct_values"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
    )
    return prof.select(
        "dataset", F.col("rows").cast("bigint"), F.col("kept_rows").cast("bigint"),
        F.col("distinct_values").cast("bigint"), "min_value", "max_value",
        (F.col("distinct_values") >= 2).alias("keyable"),
    )


def approx_distinct_values(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of each dataset's distinct kept values, in one pass."""
    m = feed(spark, tables_dir).select("dataset", kept_value(F.col("value")).alias("v"))
    return m.groupBy("dataset").agg(F.approx_count_distinct("v", rsd).cast("double").alias("distinct_estimate"))


QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_value_quantiles(spark: SparkSession, tables_dir: str, dataset: str = DATASET,
                           accuracy: int = 10_000) -> DataFrame:
    """Quantile sketch of one dataset's kept values; rank error at most 1/accuracy."""
    rows = dataset_rows(spark, tables_dir, dataset, ())
    ps = list(QUANTILES)
    q = rows.agg(F.percentile_approx("value", F.array(*[F.lit(p) for p in ps]), accuracy).alias("q"))
    z = q.select(F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("q").alias("value"))))
    return z.select(F.col("p").cast("double"), F.col("value").cast("double"))


def double_collisions(spark: SparkSession, tables_dir: str, ref_dataset: str = "ledger.ref_big") -> DataFrame:
    """Distinct integers that round to one double (and so would share one ciphertext)."""
    m = feed(spark, tables_dir).filter(F.col("dataset") == F.lit(ref_dataset))
    s = stripped(F.col("value"))
    ints = m.filter(s.rlike(r"^[+-]?[0-9]+$")).select(
        F.lit("measurements").alias("source"), s.try_cast("decimal(38,0)").alias("exact"))
    ledger = load_table(spark, tables_dir, "ledger_entries").select(
        F.lit("ledger").alias("source"), F.col("ref_number").cast("decimal(38,0)").alias("exact"))
    both = ints.unionByName(ledger).filter(F.col("exact").isNotNull())
    both = both.withColumn("as_double", F.col("exact").cast("double"))
    per = both.groupBy("source", "as_double", "exact").agg(F.count(F.lit(1)).alias("r"))
    g = per.groupBy("source", "as_double").agg(F.count(F.lit(1)).alias("distinct_integers"), F.sum("r").alias("rows"))
    return g.filter(F.col("distinct_integers") >= 2).select(
        "source", "as_double", F.col("distinct_integers").cast("bigint"), F.col("rows").cast("bigint"))


def build_keys_all_datasets(spark: SparkSession, tables_dir: str, threshold: int = ALL_THRESHOLD,
                            out_dir: str | None = None) -> DataFrame:
    """Ordered keys for every dataset of the feed in one job; unkeyable ones reported."""
    raw = feed(spark, tables_dir)
    names = raw.select("dataset").distinct()
    kb = keys_for(kept_rows(raw, ()), threshold)
    path = out_dir or work_dir(spark, "keys")
    export_keys_by_dataset(kb.key, path)
    ok = kb.key.select("dataset", F.lit("ok").alias("status"), "bucket_id", "min_value", "max_value", "n",
                       "min_encrypted_value", "max_encrypted_value")
    bad = names.join(kb.key.select("dataset").distinct(), "dataset", "left_anti").select(
        "dataset", F.lit("too_few_values").alias("status"), F.lit(None).cast("int").alias("bucket_id"),
        F.lit(None).cast("double").alias("min_value"), F.lit(None).cast("double").alias("max_value"),
        F.lit(None).cast("bigint").alias("n"), F.lit(None).cast("double").alias("min_encrypted_value"),
        F.lit(None).cast("double").alias("max_encrypted_value"))
    return ok.unionByName(bad)


MODES = ("ordered", "compat")


def run_key_requests(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Validate filed key requests, build each valid one, and report a status per request.

    Checks in order: the trimmed dataset name must exist exactly; the
    threshold must be at least 2; the trimmed, lower-cased mode must be
    ``ordered`` or ``compat`` (null means ordered).  One build grows a tree for
    each requested dataset, and every (dataset, threshold) pair is cut from it,
    under the name ``dataset@tT``; compat keys are derived for the pairs that ask for
    them.  Each built request then writes its key file under ``out_root``.
    """
    raw = feed(spark, tables_dir)
    names = raw.select("dataset").distinct().withColumn("_known", F.lit(True))
    req = load_table(spark, tables_dir, "key_requests")
    mode = F.coalesce(F.lower(F.trim(F.col("mode"))), F.lit("ordered"))
    r = req.withColumn("_ds", F.trim(F.col("dataset"))).join(
        F.broadcast(names.withColumnRenamed("dataset", "_ds")), "_ds", "left")
    status = (
        F.when(F.col("_known").isNull(), F.lit("unknown_dataset"))
        .when(F.col("threshold").isNull() | (F.col("threshold") < 2), F.lit("invalid_threshold"))
        .when(~mode.isin(*MODES), F.lit("invalid_mode"))
    )
    r = r.withColumn("_status", status).withColumn("mode_used", F.when(F.col("_status").isNull(), mode))
    r = r.withColumn("_name", F.concat(F.col("_ds"), F.lit("@t"), F.col("threshold").cast("string"))).cache()
    valid = r.filter(F.col("_status").isNull())
    pairs = valid.select("_ds", "_name", F.col("threshold").cast("int").alias("threshold")).distinct().cache()
    root = (out_root or work_dir(spark, "requests")).rstrip("/")
    out = r.select("request_id", "_status", "mode_used")
    if pairs.limit(1).count() == 0:
        return out.select("request_id", F.col("_status").alias("status"), "mode_used",
                          F.lit(None).cast("int").alias("buckets"))
    cuts = pairs.select(F.col("_ds").alias("dataset"), F.col("_name").alias("name"), "threshold")
    least = cuts.groupBy("dataset").agg(F.min("threshold").alias("threshold"))
    rows = kept_rows(raw, ()).join(F.broadcast(least.select("dataset")), "dataset")
    kb = cut_keys(build_keys(rows, least), cuts)
    sizes = kb.key.groupBy("dataset").agg(F.count(F.lit(1)).alias("buckets"))
    want_compat = valid.filter(F.col("mode_used") == "compat").select(F.col("_name").alias("dataset")).distinct()
    compat_ok = spark.createDataFrame([], "dataset string")
    ckey = None
    if want_compat.limit(1).count():
        small = sizes.filter(F.col("buckets") <= MAX_COMPAT_BUCKETS).join(want_compat, "dataset", "left_semi")
        sc = scaled(kb).join(F.broadcast(small.select("dataset")), "dataset", "left_semi")
        lists = kb.store.save("compat-lists", compat_lists(sc))
        compat_ok = compat_problems(lists).filter((F.col("misses") == 0) & (F.col("null_z") == 0)).select("dataset")
        ckey = kb.store.save("compat-key", compat_key(sc, lists))
    info = valid.select("request_id", "requested_at", "_name", "mode_used", "output_path") \
        .join(kb.summary.select(F.col("dataset").alias("_name"), "points"), "_name", "left") \
        .join(sizes.withColumnRenamed("dataset", "_name"), "_name", "left") \
        .join(compat_ok.withColumn("_cok", F.lit(True)).withColumnRenamed("dataset", "_name"), "_name", "left")
    built = (
        F.when(F.col("points").isNull() | (F.col("points") < 2), F.lit("too_few_values"))
        .when((F.col("mode_used") == "compat") & (F.col("buckets") > MAX_COMPAT_BUCKETS), F.lit("too_large"))
        .when((F.col("mode_used") == "compat") & F.col("_cok").isNull(), F.lit("lookup_miss"))
        .otherwise(F.lit("built"))
    )
    info = info.withColumn("_built", built).cache()
    failed = []
    for req_row in info.filter(F.col("_built") == "built").orderBy("requested_at", "request_id").collect():
        compat = req_row["mode_used"] == "compat"
        one = (ckey if compat else kb.key).filter(F.col("dataset") == F.lit(req_row["_name"]))
        write = write_compat_key if compat else write_key_file
        try:
            write(one, f"{root}/{req_row['output_path'].lstrip('/')}")
        except Exception:
            # One request's folder may be unwritable; the others are still built.
            logging.getLogger(__name__).exception("key request %s could not be written", req_row["request_id"])
            failed.append(req_row["request_id"])
    out = out.join(info.select("request_id", "_built", "buckets"), "request_id", "left")
    final = F.when(F.col("request_id").isin(failed), F.lit("write_failed")).otherwise(F.coalesce(F.col("_status"), F.col("_built")))
    return out.select("request_id", final.alias("status"), "mode_used",
                      F.when(final == "built", F.col("buckets")).cast("int").alias("buckets"))


def write_encrypted_partitions(spark: SparkSession, tables_dir: str, threshold: int = ALL_THRESHOLD,
                               out_dir: str | None = None, files_per_task_rows: int = 5_000_000) -> DataFrame:
    """Encrypt every keyable dataset and write ciphertexts partitioned by dataset.

    Rows are range-partitioned on ``(dataset, encrypted_value)`` and sorted
    within each task, so a large dataset is written by many tasks in
    ciphertext order and no task holds a whole dataset.
    """
    rows = kept_rows(feed(spark, tables_dir))
    kb = keys_for(rows, threshold)
    enc = encrypt(rows.join(F.broadcast(kb.keyable().select("dataset")), "dataset", "left_semi"), kb.key)
    enc = enc.select("dataset", "record_id", "loaded_at", "encrypted_value")
    total = kb.keyable().agg(F.sum("rows")).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-int(total) // files_per_task_rows))
    path = out_dir or work_dir(spark, "encrypted")
    enc.repartitionByRange(parts, "dataset", "encrypted_value").sortWithinPartitions("dataset", "encrypted_value") \
        .write.mode("overwrite").partitionBy("dataset").parquet(path)
    back = spark.read.parquet(path)
    return back.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("rows_written"), F.min("encrypted_value").alias("min_encrypted"),
        F.max("encrypted_value").alias("max_encrypted"))


def merge_latest(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch into a table keyed by record id, keeping each record's latest load.

    Re-applying a batch changes nothing, and an older row never replaces a
    newer one: the merge is the per-record maximum by ``loaded_at``.
    """
    both = batch if target is None else target.unionByName(batch)
    cols = [c for c in both.columns if c not in ("record_id", "loaded_at")]
    g = both.groupBy("record_id").agg(F.max(F.struct("loaded_at", *cols)).alias("_r"))
    return g.select("record_id", "_r.*")


def upsert_encrypted_measurements(spark: SparkSession, tables_dir: str, dataset: str = DATASET,
                                  threshold: int = THRESHOLD, out_dir: str | None = None,
                                  cut: str = CUT) -> DataFrame:
    """Keep an encrypted table of the current version of every record of one dataset.

    The feed is merged in two batches, loaded before and after ``cut``.  Each
    merge writes a new version of the target table.  Called again with the same
    ``out_dir``, the job goes on from the newest whole version, under the key
    that was stored for it.  If that key doesn't cover all new values, a new one
    does, and the stored rows are encrypted again.
    """
    raw = feed(spark, tables_dir).filter(F.col("dataset") == F.lit(dataset))
    store = FolderStore(spark, f"{(out_dir or work_dir(spark, 'upsert')).rstrip('/')}/{dataset}")
    whole = [int(n[1:]) for n in list_names(spark, store.folder) if n[1:].isdigit() and store.has(n)]
    version = max(whole, default=-1)
    target = store.load(f"v{version}") if whole else None
    staged = raw.select("dataset", "record_id", "loaded_at", kept_value(F.col("value")).alias("value"))
    columns = ["record_id", "loaded_at", "value", "encrypted_value"]
    # A key is named by the first version that it serves.
    key = next((store.load(f"key-{v}") for v in range(version, -1, -1) if store.has(f"key-{v}")), None)
    if key is None or not encrypt(staged, key).filter("value IS NOT NULL AND encrypted_value IS NULL").isEmpty():
        values = staged.select("dataset", "value")
        if target is not None:
            target = target.withColumn("dataset", F.lit(dataset))
            values = values.unionByName(target.select("dataset", "value"))
        key = store.save(f"key-{version + 1}", key_for(values.filter("value IS NOT NULL"), threshold).key)
        if target is not None:
            target = encrypt(target.drop("encrypted_value"), key).select(columns)
    enc = encrypt(staged, key).select(columns)
    c = F.to_timestamp_ntz(F.lit(cut))
    for batch in (enc.filter(F.col("loaded_at") < c), enc.filter(F.col("loaded_at") >= c)):
        version += 1
        target = store.save(f"v{version}", merge_latest(target, batch))
    return target.select("record_id", "loaded_at", "value", "encrypted_value")


def key_drift_report(spark: SparkSession, tables_dir: str, cut: str = CUT) -> DataFrame:
    """Per dataset, how many values loaded since ``cut`` lie outside the range that its earlier values span."""
    early = F.col("loaded_at") < F.to_timestamp_ntz(F.lit(cut))
    rows = feed(spark, tables_dir).select("dataset", early.alias("early"), kept_value(F.col("value")).alias("value"))
    old = F.when(F.col("early"), F.col("value"))
    spans = rows.groupBy("dataset").agg(F.min(old).alias("low"), F.max(old).alias("high"), F.count_if(~F.col("early") & F.col("value").isNotNull()).alias("new_rows"))
    new = rows.filter("NOT early AND value IS NOT NULL").join(spans.drop("new_rows"), "dataset")
    outside = new.groupBy("dataset").agg(F.count_if(F.col("value") < F.col("low")).alias("below"), F.count_if(F.col("value") > F.col("high")).alias("above"))
    keyed = lambda count: F.when(F.col("low") < F.col("high"), F.coalesce(count, F.lit(0))).alias(count)
    report = spans.join(outside, "dataset", "left").select("dataset", "new_rows", keyed("below"), keyed("above"))
    return report.withColumn("outside_share", F.try_divide(F.col("below") + F.col("above"), F.col("new_rows")))


def encrypt_hiding_frequencies(spark: SparkSession, tables_dir: str, out_dir: str | None = None, step: int = 16) -> DataFrame:
    """Encrypt every dataset so that order is kept but no two rows share a ciphertext.

    A row's ciphertext is its place among the dataset's rows, times ``step``; rows with
    equal values take their places in random order.  Writes the ciphertexts to ``rows`` and
    each distinct value's least and greatest ciphertext to ``key``.
    """
    order = ["value", "mix", "record_id", "loaded_at"]
    rows = kept_rows(feed(spark, tables_dir)).withColumn("mix", F.rand()).withColumn("one", F.lit(1))
    blocks = in_blocks(rows, "dataset", order, scratch_store(spark, "mixed"), "rows")
    placed = running_sums(blocks, "dataset", order, {"place": "one"})
    placed = placed.select("record_id", "dataset", "loaded_at", "value", (F.col("place") * step).alias("encrypted_value"))
    store = FolderStore(spark, out_dir or work_dir(spark, "one-to-one"))
    store.save("rows", placed.drop("value"))
    store.save("key", placed.groupBy("dataset", "value").agg(F.min("encrypted_value").alias("least"), F.max("encrypted_value").alias("greatest")))
    return placed


def running_value_profile(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """After each load month, every dataset's kept rows, distinct values, median and 99th percentile so far.

    Summaries of the months are added to ``out_dir``; the profiles are made from them alone.
    """
    summaries = MonthlySummaries(spark, out_dir or work_dir(spark, "summaries"))
    summaries.add(feed(spark, tables_dir))
    return summaries.profiles({"median": 0.5, "p99": 0.99})


def refresh_encrypted_feed(spark: SparkSession, tables_dir: str, threshold: int = ALL_THRESHOLD, cut: str = CUT,
                           out_dir: str | None = None) -> DataFrame:
    """Bring the encrypted feed of all datasets up to date after the load that began at ``cut``.

    Keys are renewed only where new values don't fit.  A folder that holds no feed yet
    first gets the rows loaded before ``cut``; later calls add their rows to it.
    """
    rows = kept_rows(feed(spark, tables_dir))
    early = F.col("loaded_at") < F.to_timestamp_ntz(F.lit(cut))
    encrypted = EncryptedFeed(spark, out_dir or work_dir(spark, "encrypted-feed"), threshold)
    if not encrypted.loads():
        encrypted.refresh(rows.filter(early), rows.limit(0))
    encrypted.refresh(rows.filter(~early), rows.filter(early))
    return encrypted.rows().select("record_id", "dataset", "loaded_at", "key_status", "encrypted_value")


def incremental_bucket_counts(spark: SparkSession, tables_dir: str, dataset: str = DATASET,
                              threshold: int = THRESHOLD, cut: str = CUT, out_dir: str | None = None) -> DataFrame:
    """Fold rows loaded after ``cut`` into a snapshot key's bucket counts without refitting.

    Keys and counts are stored by dataset, threshold and cut, so running again
    with the same ones returns the stored counts unchanged.
    """
    rows = dataset_rows(spark, tables_dir, dataset)
    c = F.to_timestamp_ntz(F.lit(cut))
    path = (out_dir or work_dir(spark, "bucket-counts")).rstrip("/")
    store = FolderStore(spark, f"{path}/{dataset}/t{threshold}-{cut.replace(' ', 'T').replace(':', '')}")
    name = "counts"
    if not store.has(name):
        early = rows.filter(F.col("loaded_at") < c)
        key = store.load("key") if store.has("key") else store.save("key", key_for(early, threshold).key)
        added = count_in_buckets(rows.filter(F.col("loaded_at") >= c), key).filter(F.col("bucket_id").isNotNull())
        t = key.select("dataset", "bucket_id", F.col("n").alias("n_before")).join(
            added.withColumnRenamed("n", "n_added"), ["dataset", "bucket_id"], "left")
        t = t.select("bucket_id", "n_before", F.coalesce("n_added", F.lit(0)).cast("bigint").alias("n_added"))
        store.save(name, t.withColumn("n_after", F.col("n_before") + F.col("n_added")))
    return store.load(name)


def resume_key_build(spark: SparkSession, tables_dir: str, dataset: str = DATASET, threshold: int = THRESHOLD,
                     state_dir: str | None = None, stop_after_levels: int = 1) -> DataFrame:
    """Build a key in a state folder, stop after some levels, restart and finish.

    The first run stops after ``stop_after_levels`` split levels; the second
    run with the same folder resumes after the last completed level.
    """
    rows = dataset_rows(spark, tables_dir, dataset, ())
    state = FolderStore(spark, state_dir or work_dir(spark, "key-state"))
    first = build_keys(rows, threshold, state, max_new_levels=stop_after_levels)
    kb = first if first.key is not None else build_keys(rows, threshold, state)
    write_key_file(kb.key, f"{state.folder}/key-file")
    return kb.key.select("bucket_id", "min_id", "max_id", "min_value", "max_value", "n", "min_encrypted_value",
                         "max_encrypted_value")


_KEPT = (
    "CASE WHEN regexp_full_match(trim(value, ' ' || chr(9) || chr(13) || chr(10)), "
    "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "AND isfinite(TRY_CAST(trim(value, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE)) "
    "THEN TRY_CAST(trim(value, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) + 0.0 END"
)
_TRIMMED = "trim(value, ' ' || chr(9) || chr(13) || chr(10))"

# Current version of every record with delivery counts.
DEDUPE_MEASUREMENTS_SQL = (
    "SELECT record_id, arg_max(dataset, loaded_at) AS dataset, max(loaded_at) AS loaded_at, "
    "arg_max(value, loaded_at) AS value, count(*) AS deliveries, count(DISTINCT loaded_at) > 1 AS corrected "
    "FROM measurements GROUP BY record_id"
)

# Rows that cannot enter a key, with the reason.
QUARANTINE_SQL = (
    "SELECT record_id, dataset, loaded_at, value, CASE WHEN value IS NULL THEN 'null' "
    f"WHEN {_TRIMMED} = '' THEN 'blank' "
    f"WHEN {_TRIMMED} IN ('NaN', 'Infinity', '-Infinity') THEN 'not_finite' "
    f"WHEN regexp_full_match({_TRIMMED}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    f"AND NOT isfinite(TRY_CAST({_TRIMMED} AS DOUBLE)) THEN 'not_finite' "
    "ELSE 'unparsable' END AS reason "
    f"FROM measurements WHERE ({_KEPT}) IS NULL"
)

# Per dataset: rows, kept rows, distinct kept values, range, keyable.
DATASET_VALUE_PROFILE_SQL = (
    "SELECT dataset, count(*) AS rows, count(v) AS kept_rows, count(DISTINCT v) AS distinct_values, "
    "min(v) AS min_value, max(v) AS max_value, count(DISTINCT v) >= 2 AS keyable "
    f"FROM (SELECT dataset, {_KEPT} AS v FROM measurements) GROUP BY dataset"
)

# Doubles that several distinct exact integers round to.
DOUBLE_COLLISIONS_SQL = (
    "WITH ints AS ("
    f"SELECT 'measurements' AS source, TRY_CAST({_TRIMMED} AS HUGEINT) AS exact FROM measurements "
    f"WHERE dataset = 'ledger.ref_big' AND regexp_full_match({_TRIMMED}, '[+-]?[0-9]+') "
    "UNION ALL SELECT 'ledger' AS source, CAST(ref_number AS HUGEINT) AS exact FROM ledger_entries) "
    "SELECT source, CAST(exact AS DOUBLE) AS as_double, count(DISTINCT exact) AS distinct_integers, "
    "count(*) AS rows FROM ints WHERE exact IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT exact) >= 2"
)
