"""Jobs over one dataset's ordered key: each step of the build, and the whole build.

Every job takes a session and the folder holding the tables, reads the
``measurements`` feed, and returns a DataFrame.  Parameters default to the
dataset and threshold a user would most often key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monokey.functions.keymath import chord_intercept, chord_residual, predict
from monokey.operators.buckets import bucket_bounds as leaves_of
from monokey.operators.keys import decrypt, encrypt, with_thresholds
from monokey.operators.locate import attach, locate
from monokey.operators.points import TooFewValues, dataset_summary, rank_values as rank_op
from monokey.operators.splittree import cut_tree, finish_level, grow_split_tree, root_segments, tag_roots
from monokey.operators.store import scratch_store
from monokey.plans.common import dataset_rows, feed, key_for, strip_dataset
from monokey.session import work_dir
from monokey.sources.feed import feed_values
from monokey.sources.keyfile import export_key as write_key_file
from monokey.sources.keyfile import load_buckets, read_key_file, save_buckets

DATASET = "billing.invoice_total"
THRESHOLD = 256


def read_values(spark: SparkSession, tables_dir: str, dataset: str = DATASET) -> DataFrame:
    """Raw rows of one dataset as delivered: record id, load time and value text."""
    return feed_values(feed(spark, tables_dir), dataset)


def clean_values(spark: SparkSession, tables_dir: str, dataset: str = DATASET) -> DataFrame:
    """Kept numeric values of one dataset, repeats kept."""
    return dataset_rows(spark, tables_dir, dataset, ("record_id",)).select("record_id", "value")


def _points(spark, tables_dir, dataset):
    rows = dataset_rows(spark, tables_dir, dataset, ())
    store = scratch_store(spark, "points")
    return rank_op(rows, store), store


def rank_values(spark: SparkSession, tables_dir: str, dataset: str = DATASET) -> DataFrame:
    """Dense ascending 0-based rank and row count of every distinct kept value."""
    points, _ = _points(spark, tables_dir, dataset)
    return points.select("id", "value", "cnt")


def _root(spark, tables_dir, dataset, need: int):
    points, store = _points(spark, tables_dir, dataset)
    summary = store.save("summary", dataset_summary(points))
    have = summary.select("points").collect()
    n = have[0]["points"] if have else 0
    if n < need:
        raise TooFewValues(f"{dataset}: {n} distinct values, at least {need} needed")
    return points, summary, store


def fit_chords(spark: SparkSession, tables_dir: str, dataset: str = DATASET) -> DataFrame:
    """Chord of the whole ranked domain; each point's prediction and residual."""
    points, summary, _ = _root(spark, tables_dir, dataset, 2)
    r = root_segments(summary.withColumn("threshold", F.lit(2)))
    g = F.try_divide(F.col("hi_value") - F.col("lo_value"), (F.col("hi") - F.col("lo")).cast("double"))
    line = r.select("dataset", g.alias("gradient"), "lo", "lo_value")
    line = line.withColumn("intercept", chord_intercept(F.col("lo"), F.col("lo_value"), F.col("gradient")))
    j = points.join(F.broadcast(line.select("dataset", "gradient", "intercept")), "dataset")
    pred = F.col("gradient") * F.col("id").cast("double") + F.col("intercept")
    return j.select(
        "id", "value", "gradient", "intercept", pred.alias("prediction"),
        chord_residual(F.col("id"), F.col("value"), F.col("gradient"), F.col("intercept")).alias("difference"),
    )


def split_segments(spark: SparkSession, tables_dir: str, dataset: str = DATASET) -> DataFrame:
    """The root segment split at its worst-fit point into halves sharing the pivot."""
    points, summary, store = _root(spark, tables_dir, dataset, 3)
    roots = root_segments(summary.withColumn("threshold", F.lit(2)))
    tagged = store.save("tagged-0", tag_roots(points, roots))
    seg = finish_level(roots, tagged)
    piv = seg.select("dataset", "pivot_id")
    j = points.join(F.broadcast(piv), "dataset")
    halves = F.filter(
        F.array(
            F.when(F.col("id") <= F.col("pivot_id"), F.lit("lower")),
            F.when(F.col("id") >= F.col("pivot_id"), F.lit("upper")),
        ),
        lambda h: h.isNotNull(),
    )
    return j.select(F.explode(halves).alias("half"), "id", "value", "pivot_id")


def _built(spark, tables_dir, dataset, threshold, **kw):
    rows = dataset_rows(spark, tables_dir, dataset)
    return rows, key_for(rows, threshold, **kw)


def worst_fit_points(spark: SparkSession, tables_dir: str, dataset: str = DATASET,
                     threshold: int = THRESHOLD) -> DataFrame:
    """Every split segment of the tree with its pivot and the pivot's residual."""
    _, kb = _built(spark, tables_dir, dataset, threshold)
    s = kb.tree.segments.filter(~F.col("is_leaf"))
    return s.select(
        F.col("lo").alias("min_id"), F.col("hi").alias("max_id"), "pivot_id", "pivot_value",
        F.col("pivot_diff").alias("difference"),
    )


def segment_endpoints(spark: SparkSession, tables_dir: str, dataset: str = DATASET,
                      threshold: int = THRESHOLD) -> DataFrame:
    """Every segment of the split tree with its end points, depth and leaf flag."""
    _, kb = _built(spark, tables_dir, dataset, threshold)
    return kb.tree.segments.select(
        F.col("lo").alias("min_id"), F.col("hi").alias("max_id"), F.col("lo_value").alias("min_value"),
        F.col("hi_value").alias("max_value"), F.col("depth").cast("int").alias("depth"), "is_leaf",
    )


def bucketize(spark: SparkSession, tables_dir: str, dataset: str = DATASET, threshold: int = THRESHOLD) -> DataFrame:
    """Buckets of at most T distinct values from recursive worst-fit splits."""
    _, kb = _built(spark, tables_dir, dataset, threshold)
    return kb.key.select("min_id", "max_id", "points", F.col("depth").cast("int").alias("depth"))


def number_buckets(spark: SparkSession, tables_dir: str, dataset: str = DATASET,
                   threshold: int = THRESHOLD) -> DataFrame:
    """Buckets numbered 1..B by ascending lowest rank."""
    _, kb = _built(spark, tables_dir, dataset, threshold)
    return kb.key.select("bucket_id", "min_id", "max_id")


def bucket_bounds(spark: SparkSession, tables_dir: str, dataset: str = DATASET,
                  threshold: int = THRESHOLD) -> DataFrame:
    """Each bucket's rank and value bounds, width and chord."""
    _, kb = _built(spark, tables_dir, dataset, threshold)
    return kb.key.select("min_id", "max_id", "min_value", "max_value", "width", "gradient", "intercept")


def count_in_buckets(rows: DataFrame, key: DataFrame, value_col: str = "value") -> DataFrame:
    """Rows per bucket, counting each value in every bucket whose closed range holds it.

    A value on a shared boundary counts in both neighbours.  Rows are located
    (upper-bucket rule) and, when they sit on their bucket's lower bound,
    counted in the bucket below as well.  Counting is map-side combined.
    Values outside the key's range get a null bucket.
    """
    located = locate(rows.select("dataset", value_col), value_col, key, "min_value", "_b")
    j = attach(located, key, [F.col("min_value").alias("_lo"), F.col("max_value").alias("_hi")], on="_b")
    x = F.col(value_col)
    inside = (x >= F.col("_lo")) & (x <= F.col("_hi"))
    also_below = inside & (x == F.col("_lo")) & (F.col("_b") > 1)
    hits = F.when(also_below, F.array(F.col("_b"), F.col("_b") - 1)).when(inside, F.array(F.col("_b"))).otherwise(
        F.array(F.lit(None).cast("int"))
    )
    return j.select("dataset", F.explode(hits).alias("bucket_id")).groupBy("dataset", "bucket_id").agg(
        F.count(F.lit(1)).alias("n")
    )


def bucket_counts(spark: SparkSession, tables_dir: str, dataset: str = DATASET,
                  threshold: int = THRESHOLD) -> DataFrame:
    """Kept rows in each bucket's closed value range (shared boundaries count twice)."""
    rows, kb = _built(spark, tables_dir, dataset, threshold)
    counts = count_in_buckets(rows, kb.key).filter(F.col("bucket_id").isNotNull())
    out = kb.key.select("dataset", "bucket_id", "min_value", "max_value").join(counts, ["dataset", "bucket_id"], "left")
    return out.select("bucket_id", "min_value", "max_value", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def domain_min(spark: SparkSession, tables_dir: str, dataset: str = DATASET) -> DataFrame:
    """The smallest kept value of a dataset and its kept row count."""
    rows = dataset_rows(spark, tables_dir, dataset, ())
    got = rows.agg(F.min("value").alias("min_plaintext"), F.count(F.lit(1)).alias("rows"))
    if got.first()["rows"] == 0:
        raise TooFewValues(f"{dataset}: no kept values")
    return got


def bucket_coefficients(spark: SparkSession, tables_dir: str, dataset: str = DATASET,
                        threshold: int = THRESHOLD) -> DataFrame:
    """Each bucket's quadratic coefficient from its chord."""
    _, kb = _built(spark, tables_dir, dataset, threshold)
    return kb.key.select("bucket_id", "gradient", "intercept", "q")


def bucket_min_scale(spark: SparkSession, tables_dir: str, dataset: str = DATASET,
                     threshold: int = THRESHOLD) -> DataFrame:
    """Each bucket's minimum scale factor, d = q*w*w + w, and minimum width."""
    _, kb = _built(spark, tables_dir, dataset, threshold)
    return kb.key.select("bucket_id", "zmin", "d", "minimum_width")


def global_min_width(spark: SparkSession, tables_dir: str, dataset: str = DATASET,
                     threshold: int = THRESHOLD) -> DataFrame:
    """K, the largest minimum width, and the number of buckets."""
    _, kb = _built(spark, tables_dir, dataset, threshold)
    return kb.key.agg(F.max("minimum_width").alias("k"), F.count(F.lit(1)).alias("buckets"))


def bucket_scale_factors(spark: SparkSession, tables_dir: str, dataset: str = DATASET,
                         threshold: int = THRESHOLD) -> DataFrame:
    """Each bucket's scale factor from K, its row count and its quadratic."""
    _, kb = _built(spark, tables_dir, dataset, threshold)
    return kb.key.select("bucket_id", "n", "k", "z")


def key_anchor(spark: SparkSession, tables_dir: str, dataset: str = DATASET, threshold: int = THRESHOLD) -> DataFrame:
    """The dataset minimum, the first bucket holding it, and its flat value."""
    _, kb = _built(spark, tables_dir, dataset, threshold)
    k = kb.key
    pmin = kb.summary.select("dataset", F.col("first_value").alias("pmin"))
    holds = k.join(F.broadcast(pmin), "dataset").filter(
        (F.col("min_value") <= F.col("pmin")) & (F.col("pmin") <= F.col("max_value"))
    )
    first = holds.groupBy("dataset").agg(F.min_by(F.struct("bucket_id", "q", "z", "pmin"), F.col("bucket_id")).alias("a"))
    return first.select(
        F.col("a.pmin").alias("min_plaintext"),
        F.col("a.bucket_id").cast("int").alias("anchor_bucket_id"),
        predict(F.col("a.pmin"), F.col("a.q"), F.col("a.z")).alias("flat_min_value"),
    )


def bucket_store(spark: SparkSession, tables_dir: str, dataset: str = DATASET, threshold: int = THRESHOLD,
                 out_dir: str | None = None) -> DataFrame:
    """Save the fitted buckets as a reusable table and load them back typed."""
    _, kb = _built(spark, tables_dir, dataset, threshold)
    path = out_dir or work_dir(spark, "buckets")
    save_buckets(kb.key, path)
    save_buckets(kb.key, path)
    return strip_dataset(load_buckets(spark, path))


def predict_values(spark: SparkSession, tables_dir: str, dataset: str = DATASET,
                   threshold: int = THRESHOLD) -> DataFrame:
    """Every kept value mapped through its bucket's quadratic, z*(q*x*x + x)."""
    rows, kb = _built(spark, tables_dir, dataset, threshold)
    located = locate(rows.select("dataset", "record_id", "value"), "value", kb.key, "min_value")
    j = attach(located, kb.key, ["q", "z"])
    return j.select("record_id", "value", "bucket_id", predict(F.col("value"), F.col("q"), F.col("z")).alias("predicted"))


ORDERED_COLUMNS = [
    "bucket_id", "min_id", "max_id", "min_value", "max_value", "width", "q", "z", "n", "k",
    "min_encrypted_value", "max_encrypted_value", "min_predict", "max_predict", "min_plaintext", "flat_min_value",
]


def build_key_ordered(spark: SparkSession, tables_dir: str, dataset: str = DATASET, threshold: int = THRESHOLD,
                      out_dir: str | None = None) -> DataFrame:
    """The whole ordered key job: raw values in, a monotone key table out and written."""
    _, kb = _built(spark, tables_dir, dataset, threshold)
    write_key_file(kb.key, out_dir or work_dir(spark, "key"))
    return kb.key.select(*ORDERED_COLUMNS)


def export_key(spark: SparkSession, tables_dir: str, dataset: str = DATASET, threshold: int = THRESHOLD,
               out_dir: str | None = None) -> DataFrame:
    """Write the ordered key as the 20-column CSV file and read it back."""
    _, kb = _built(spark, tables_dir, dataset, threshold)
    path = out_dir or work_dir(spark, "key")
    write_key_file(kb.key, path)
    back = read_key_file(spark, path)
    return back.select(
        "bucketId", "minId", "maxId", "minValue", "maxValue", "width", "quadraticCoefficient", "ScaleFactor",
        "minEncryptedValue", "maxEncryptedValue", "minPredict", "maxPredict", "minPlaintext", "flatMinValue",
    )


def encrypt_dataset(spark: SparkSession, tables_dir: str, dataset: str = DATASET,
                    threshold: int = THRESHOLD) -> DataFrame:
    """Build the ordered key and encrypt every kept row of the dataset."""
    rows, kb = _built(spark, tables_dir, dataset, threshold)
    enc = encrypt(rows.select("dataset", "record_id", "value"), kb.key)
    return enc.select("record_id", "value", "bucket_id", "encrypted_value")


def decrypt_dataset(spark: SparkSession, tables_dir: str, dataset: str = DATASET,
                    threshold: int = THRESHOLD) -> DataFrame:
    """Encrypt the dataset, then turn the ciphertexts back into plaintext."""
    rows, kb = _built(spark, tables_dir, dataset, threshold)
    enc = encrypt(rows.select("dataset", "record_id", "value"), kb.key).select("dataset", "record_id",
                                                                                 "encrypted_value")
    return decrypt(enc, kb.key).select("record_id", "encrypted_value", "decrypted_value")


def spline_fit_error(spark: SparkSession, tables_dir: str, dataset: str = DATASET,
                     threshold: int = THRESHOLD) -> DataFrame:
    """Largest and mean residual of each bucket's chord over its points, ends included."""
    _, kb = _built(spark, tables_dir, dataset, threshold)
    pts = kb.points
    # Interior points belong to one bucket; a shared end point to two.  Locate
    # each point by rank through the bucket lower ranks, and also credit end
    # points to the bucket below.
    pts_d = pts.withColumn("_rank", F.col("id").cast("double"))
    key_r = kb.key.withColumn("_lo_rank", F.col("min_id").cast("double"))
    located = locate(pts_d, "_rank", key_r, "_lo_rank", "_b")
    j = attach(located, kb.key, [F.col("min_id").alias("_lo_id")], on="_b")
    owners = F.when((F.col("id") == F.col("_lo_id")) & (F.col("_b") > 1), F.array(F.col("_b"), F.col("_b") - 1)) \
        .otherwise(F.array(F.col("_b")))
    per = j.select("dataset", "id", "value", F.explode(owners).alias("bucket_id"))
    per = attach(per, kb.key, ["gradient", "intercept"])
    res = chord_residual(F.col("id"), F.col("value"), F.col("gradient"), F.col("intercept"))
    return per.groupBy("bucket_id").agg(
        F.count(F.lit(1)).alias("points"), F.max(res).alias("max_residual"), F.avg(res).alias("mean_residual")
    )


def key_bucket_histogram(spark: SparkSession, tables_dir: str, dataset: str = DATASET,
                         threshold: int = THRESHOLD) -> DataFrame:
    """Each bucket's share of the rows and of the ciphertext range."""
    _, kb = _built(spark, tables_dir, dataset, threshold)
    k = kb.key
    tot = kb.summary.select("dataset", F.col("rows").alias("_r"))
    span = k.groupBy("dataset").agg(F.min("min_encrypted_value").alias("_lo"), F.max("max_encrypted_value").alias("_hi"))
    j = k.join(F.broadcast(tot), "dataset").join(F.broadcast(span), "dataset")
    return j.select(
        "bucket_id", "n", (F.col("n") / F.col("_r")).alias("row_share"),
        ((F.col("max_encrypted_value") - F.col("min_encrypted_value")) / (F.col("_hi") - F.col("_lo"))).alias(
            "span_share"),
    )


def threshold_sweep(spark: SparkSession, tables_dir: str, dataset: str = DATASET,
                    thresholds: tuple[int, ...] = (16, 32, 64, 128, 256, 512, 1024, 2048)) -> DataFrame:
    """Bucket count, depth and bucket sizes of the dataset's key for several thresholds.

    One tree, grown for the least threshold, gives the buckets of all of them.
    """
    points, summary, store = _root(spark, tables_dir, dataset, 2)
    tree = grow_split_tree(points, store.save("sweep-summary", with_thresholds(summary, min(thresholds))), store)
    cuts = spark.createDataFrame([(dataset, f"{dataset}@t{t}", int(t)) for t in thresholds], "dataset string, name string, threshold int")
    b = leaves_of(cut_tree(tree, cuts))
    per = cuts.select(F.col("name").alias("dataset"), "threshold")
    agg = b.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("buckets"), F.max("depth").cast("int").alias("max_depth"),
        F.min("points").alias("min_points"), F.max("points").alias("max_points"),
    )
    return agg.join(F.broadcast(per), "dataset").select(
        F.col("threshold").cast("int"), "buckets", "max_depth", "min_points", "max_points")


# DuckDB statement for the kept-value rule applied to a column named value.
KEPT_VALUE_SQL = (
    "CASE WHEN regexp_full_match(trim(value, ' ' || chr(9) || chr(13) || chr(10)), "
    "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "AND isfinite(TRY_CAST(trim(value, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE)) "
    "THEN TRY_CAST(trim(value, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) + 0.0 END"
)

# Raw rows of the default dataset, as delivered.
READ_VALUES_SQL = (
    "SELECT record_id, loaded_at, value FROM measurements WHERE dataset = 'billing.invoice_total'"
)

# Kept values of the default dataset, repeats kept.
CLEAN_VALUES_SQL = (
    f"SELECT record_id, v AS value FROM (SELECT record_id, {KEPT_VALUE_SQL} AS v FROM measurements "
    "WHERE dataset = 'billing.invoice_total') WHERE v IS NOT NULL"
)

# Dense 0-based ranks of the distinct kept values, with row counts.
RANK_VALUES_SQL = (
    "SELECT row_number() OVER (ORDER BY v) - 1 AS id, v AS value, count(*) AS cnt FROM "
    f"(SELECT {KEPT_VALUE_SQL} AS v FROM measurements WHERE dataset = 'billing.invoice_total') "
    "WHERE v IS NOT NULL GROUP BY v"
)

# Smallest kept value and kept row count.
DOMAIN_MIN_SQL = (
    f"SELECT min(v) AS min_plaintext, count(v) AS rows FROM (SELECT {KEPT_VALUE_SQL} AS v FROM measurements "
    "WHERE dataset = 'billing.invoice_total')"
)

# Root chord of the ranked values with each point's prediction and residual.
FIT_CHORDS_SQL = (
    "WITH p AS (" + RANK_VALUES_SQL + "), "
    "e AS (SELECT (max(value) - min(value)) / CAST(max(id) - min(id) AS DOUBLE) AS g, min(value) AS v0 FROM p) "
    "SELECT id, value, g AS gradient, v0 - g * 0.0 AS intercept, g * CAST(id AS DOUBLE) + (v0 - g * 0.0) AS prediction, "
    "abs(g * CAST(id AS DOUBLE) + (v0 - g * 0.0) - value) AS difference FROM p, e"
)


# DuckDB split tree of the default dataset at the default threshold: every
# segment with its pivot, grown by a recursive query with the same chord
# arithmetic and tie-break (largest residual, nearest the middle, lowest id).
SPLIT_TREE_SQL = (
    "WITH RECURSIVE pts AS (" + RANK_VALUES_SQL + "), "
    "seg(lo, hi, depth) AS ("
    "SELECT min(id), max(id), 0 FROM pts HAVING count(*) >= 2 "
    "UNION ALL "
    "SELECT CASE WHEN side = 0 THEN lo ELSE p END, CASE WHEN side = 0 THEN p ELSE hi END, depth + 1 FROM ("
    "SELECT s.lo, s.hi, s.depth, x.id AS p FROM seg s "
    "JOIN pts a ON a.id = s.lo JOIN pts b ON b.id = s.hi JOIN pts x ON x.id > s.lo AND x.id < s.hi "
    f"WHERE s.hi - s.lo + 1 > {THRESHOLD} "
    "QUALIFY row_number() OVER (PARTITION BY s.lo, s.hi ORDER BY "
    "abs(((b.value - a.value) / CAST(s.hi - s.lo AS DOUBLE)) * CAST(x.id AS DOUBLE) "
    "+ (a.value - ((b.value - a.value) / CAST(s.hi - s.lo AS DOUBLE)) * CAST(s.lo AS DOUBLE)) - x.value) DESC, "
    "abs(2 * x.id - s.lo - s.hi), x.id) = 1"
    ") piv, (VALUES (0), (1)) v(side)"
    "), "
    "leaf AS (SELECT lo AS min_id, hi AS max_id, depth FROM seg WHERE hi - lo + 1 <= " + str(THRESHOLD) + "), "
    "bkt AS (SELECT row_number() OVER (ORDER BY min_id) AS bucket_id, min_id, max_id, depth, "
    "a.value AS min_value, b.value AS max_value, b.value - a.value AS width, "
    "(b.value - a.value) / CAST(max_id - min_id AS DOUBLE) AS gradient FROM leaf "
    "JOIN pts a ON a.id = min_id JOIN pts b ON b.id = max_id), "
    "bb AS (SELECT *, min_value - gradient * CAST(min_id AS DOUBLE) AS intercept FROM bkt)"
)

# Buckets: rank bounds, point count and depth.
BUCKETIZE_SQL = SPLIT_TREE_SQL + (
    " SELECT min_id, max_id, max_id - min_id + 1 AS points, depth FROM bb"
)

# Buckets numbered by ascending lowest rank.
NUMBER_BUCKETS_SQL = SPLIT_TREE_SQL + " SELECT CAST(bucket_id AS INTEGER) AS bucket_id, min_id, max_id FROM bb"

# Bucket rank and value bounds, width and chord.
BUCKET_BOUNDS_SQL = SPLIT_TREE_SQL + (
    " SELECT min_id, max_id, min_value, max_value, width, gradient, intercept FROM bb"
)

# Kept rows inside each bucket's closed value range.
BUCKET_COUNTS_SQL = SPLIT_TREE_SQL + (
    ", v AS (" + CLEAN_VALUES_SQL + ") "
    "SELECT CAST(bucket_id AS INTEGER) AS bucket_id, min_value, max_value, "
    "(SELECT count(*) FROM v WHERE v.value >= bb.min_value AND v.value <= bb.max_value) AS n FROM bb"
)

# Quadratic coefficient per bucket.
BUCKET_COEFFICIENTS_SQL = SPLIT_TREE_SQL + (
    " SELECT CAST(bucket_id AS INTEGER) AS bucket_id, gradient, intercept, "
    "CASE WHEN intercept = 0 THEN 0.0 ELSE gradient / (2.0 * intercept) END AS q FROM bb"
)

# Minimum scale factor, d and minimum width per bucket.
BUCKET_MIN_SCALE_SQL = SPLIT_TREE_SQL + (
    ", qq AS (SELECT *, CASE WHEN intercept = 0 THEN 0.0 ELSE gradient / (2.0 * intercept) END AS q FROM bb), "
    "zz AS (SELECT *, CASE WHEN q >= 0 THEN 2.0 WHEN 1.0 + q * (2.0 * width - 1.0) = 0 THEN NULL "
    "ELSE 2.0 / (1.0 + q * (2.0 * width - 1.0)) END AS zmin, q * width * width + width AS d FROM qq) "
    "SELECT CAST(bucket_id AS INTEGER) AS bucket_id, zmin, d, zmin * d AS minimum_width FROM zz"
)

# Scaled buckets of the default key: q, zmin, d, minimum width, row count n,
# K and scale factor z, each in the same operation order as the Spark job.
SCALED_BUCKETS_SQL = SPLIT_TREE_SQL + (
    ", v AS (" + CLEAN_VALUES_SQL + "), "
    "qq AS (SELECT *, CASE WHEN intercept = 0 THEN 0.0 ELSE gradient / (2.0 * intercept) END AS q FROM bb), "
    "zz AS (SELECT *, CASE WHEN q >= 0 THEN 2.0 WHEN 1.0 + q * (2.0 * width - 1.0) = 0 THEN NULL "
    "ELSE 2.0 / (1.0 + q * (2.0 * width - 1.0)) END AS zmin, q * width * width + width AS d FROM qq), "
    "mw AS (SELECT *, zmin * d AS minimum_width, "
    "(SELECT count(*) FROM v WHERE v.value >= zz.min_value AND v.value <= zz.max_value) AS n FROM zz), "
    "kk AS (SELECT max(minimum_width) AS k FROM mw), "
    "sf AS (SELECT mw.*, kk.k, CASE WHEN d = 0 THEN NULL ELSE (kk.k * CAST(n AS DOUBLE)) / d END AS t FROM mw, kk), "
    "zf AS (SELECT *, CASE WHEN t IS NULL OR zmin IS NULL THEN NULL WHEN t > zmin THEN t ELSE zmin END AS z FROM sf)"
)

# K and the bucket count.
GLOBAL_MIN_WIDTH_SQL = SCALED_BUCKETS_SQL + " SELECT max(minimum_width) AS k, count(*) AS buckets FROM mw"

# Row count, K and scale factor per bucket.
BUCKET_SCALE_FACTORS_SQL = SCALED_BUCKETS_SQL + (
    " SELECT CAST(bucket_id AS INTEGER) AS bucket_id, n, k, z FROM zf"
)

# The dataset minimum, the first bucket holding it, and its flat value.
KEY_ANCHOR_SQL = SCALED_BUCKETS_SQL + (
    ", pm AS (SELECT min(value) AS pmin FROM v) "
    "SELECT pmin AS min_plaintext, CAST(bucket_id AS INTEGER) AS anchor_bucket_id, "
    "z * (q * pmin * pmin + pmin) AS flat_min_value FROM zf, pm "
    "WHERE min_value <= pmin AND pmin <= max_value ORDER BY bucket_id LIMIT 1"
)

# The ordered key: spans K'*n added left to right from the minimum.
ORDERED_KEY_SQL = SCALED_BUCKETS_SQL + (
    ", od AS (SELECT *, (CASE WHEN k IS NOT NULL AND isfinite(k) AND k > 0 THEN k ELSE 1.0 END) "
    "* CAST(n AS DOUBLE) AS span FROM zf), "
    "ls AS (SELECT list(span ORDER BY bucket_id) AS spans, min(min_value) AS pmin FROM od), "
    "fm AS (SELECT z * (q * ls.pmin * ls.pmin + ls.pmin) AS flat_min_value FROM od, ls WHERE bucket_id = 1), "
    "ek AS (SELECT od.*, ls.pmin AS min_plaintext, fm.flat_min_value, "
    "list_reduce(list_concat([ls.pmin], ls.spans[1:bucket_id]), lambda a, x: a + x) AS max_encrypted_value, "
    "CASE WHEN bucket_id = 1 THEN ls.pmin "
    "ELSE list_reduce(list_concat([ls.pmin], ls.spans[1:bucket_id - 1]), lambda a, x: a + x) END "
    "AS min_encrypted_value FROM od, ls, fm)"
)

# The whole ordered key table.
BUILD_KEY_ORDERED_SQL = ORDERED_KEY_SQL + (
    " SELECT CAST(bucket_id AS INTEGER) AS bucket_id, min_id, max_id, min_value, max_value, width, q, z, n, k, "
    "min_encrypted_value, max_encrypted_value, z * (q * min_value * min_value + min_value) AS min_predict, "
    "z * (q * max_value * max_value + max_value) AS max_predict, min_plaintext, flat_min_value FROM ek"
)

# Every kept row encrypted in its bucket (a shared boundary goes to the upper bucket).
ENCRYPT_DATASET_SQL = ORDERED_KEY_SQL + (
    " SELECT v.record_id, v.value, CAST(ek.bucket_id AS INTEGER) AS bucket_id, "
    "ek.min_encrypted_value + ((v.value - ek.min_value) / (ek.max_value - ek.min_value)) "
    "* (ek.max_encrypted_value - ek.min_encrypted_value) AS encrypted_value "
    "FROM v ASOF JOIN ek ON v.value >= ek.min_value"
)

# Every segment of the split tree with its end points, depth and leaf flag.
SEGMENT_ENDPOINTS_SQL = SPLIT_TREE_SQL + (
    " SELECT s.lo AS min_id, s.hi AS max_id, a.value AS min_value, b.value AS max_value, "
    f"CAST(s.depth AS INTEGER) AS depth, s.hi - s.lo + 1 <= {THRESHOLD} AS is_leaf "
    "FROM seg s JOIN pts a ON a.id = s.lo JOIN pts b ON b.id = s.hi"
)

# Every split segment with its pivot and the pivot's residual.
WORST_FIT_POINTS_SQL = SPLIT_TREE_SQL + (
    ", r AS (SELECT s.lo, s.hi, x.id, x.value, "
    "abs(((b.value - a.value) / CAST(s.hi - s.lo AS DOUBLE)) * CAST(x.id AS DOUBLE) "
    "+ (a.value - ((b.value - a.value) / CAST(s.hi - s.lo AS DOUBLE)) * CAST(s.lo AS DOUBLE)) - x.value) AS diff "
    "FROM seg s JOIN pts a ON a.id = s.lo JOIN pts b ON b.id = s.hi JOIN pts x ON x.id > s.lo AND x.id < s.hi "
    f"WHERE s.hi - s.lo + 1 > {THRESHOLD}) "
    "SELECT lo AS min_id, hi AS max_id, id AS pivot_id, value AS pivot_value, diff AS difference FROM r "
    "QUALIFY row_number() OVER (PARTITION BY lo, hi ORDER BY diff DESC, abs(2 * id - lo - hi), id) = 1"
)

# Every kept value through its bucket's quadratic (upper bucket on a shared boundary).
PREDICT_VALUES_SQL = SCALED_BUCKETS_SQL + (
    ", vr AS (SELECT record_id, value FROM v) "
    "SELECT vr.record_id, vr.value, CAST(zf.bucket_id AS INTEGER) AS bucket_id, "
    "zf.z * (zf.q * vr.value * vr.value + vr.value) AS predicted FROM vr ASOF JOIN zf ON vr.value >= zf.min_value"
)

# Each bucket's share of the rows and of the ciphertext range.
KEY_BUCKET_HISTOGRAM_SQL = ORDERED_KEY_SQL + (
    ", tot AS (SELECT count(*) AS r FROM v), "
    "sp AS (SELECT min(min_encrypted_value) AS lo, max(max_encrypted_value) AS hi FROM ek) "
    "SELECT CAST(bucket_id AS INTEGER) AS bucket_id, n, n / tot.r AS row_share, "
    "(max_encrypted_value - min_encrypted_value) / (sp.hi - sp.lo) AS span_share FROM ek, tot, sp"
)

# Saved buckets read back: the bucket bounds.
BUCKET_STORE_SQL = BUCKET_BOUNDS_SQL

# The ordered key file read back.
EXPORT_KEY_SQL = ORDERED_KEY_SQL + (
    " SELECT CAST(bucket_id AS INTEGER) AS bucketId, min_id AS minId, max_id AS maxId, min_value AS minValue, "
    "max_value AS maxValue, width, q AS quadraticCoefficient, z AS ScaleFactor, "
    "min_encrypted_value AS minEncryptedValue, max_encrypted_value AS maxEncryptedValue, "
    "z * (q * min_value * min_value + min_value) AS minPredict, z * (q * max_value * max_value + max_value) "
    "AS maxPredict, min_plaintext AS minPlaintext, flat_min_value AS flatMinValue FROM ek"
)

# Ciphertexts of every kept row turned back into plaintext with the same key.
DECRYPT_DATASET_SQL = ENCRYPT_DATASET_SQL.replace(" SELECT v.record_id, v.value,", " , enc AS (SELECT v.record_id, v.value,", 1) + (
    ") SELECT enc.record_id, enc.encrypted_value, ek.min_value + ((enc.encrypted_value - ek.min_encrypted_value) "
    "/ (ek.max_encrypted_value - ek.min_encrypted_value)) * (ek.max_value - ek.min_value) AS decrypted_value "
    "FROM enc ASOF JOIN ek ON enc.encrypted_value >= ek.min_encrypted_value"
)
