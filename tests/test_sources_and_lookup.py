"""Feed scanning from CSV and Parquet, key files, and the coarse interval lookup."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from conftest import values_df
from monokey.operators.keys import build_key, encrypt
from monokey.operators.locate import locate
from monokey.sources.feed import read_values


def _write_csv(path, lines):
    with open(path, "w", newline="") as fh:
        fh.write("".join(lines))


def test_csv_files_folders_and_globs_read_values_as_text(spark):
    root = tempfile.mkdtemp(prefix="run-csv-", dir="/tmp")
    os.makedirs(f"{root}/drop")
    # Made-up feed lines; the value cells keep spaces, signs and junk as delivered.
    header = "record_id,dataset,source_file,line_no,value,unit,observed_at,loaded_at,extra\n"
    _write_csv(f"{root}/drop/a.csv", [header,
                                      "1,x.m,a.csv,2, 1.50 ,u,2026-01-01 00:00:00,2026-01-01 00:01:00,\n",
                                      "2,y.m,a.csv,3,7,u,2026-01-01 00:00:00,2026-01-01 00:01:00,\n"])
    _write_csv(f"{root}/drop/b.csv", [header,
                                      "3,x.m,b.csv,2,n/a,u,2026-01-02 00:00:00,2026-01-02 00:01:00,\n",
                                      "4,x.m,b.csv,3,,u,2026-01-02 00:00:00,2026-01-02 00:01:00,\n"])
    for path in (f"{root}/drop", f"{root}/drop/*.csv", [f"{root}/drop/a.csv", f"{root}/drop/b.csv"]):
        got = sorted(read_values(spark, path, "x.m").collect(), key=lambda r: r["record_id"])
        assert [(r["record_id"], r["value"]) for r in got] == [(1, " 1.50 "), (3, "n/a"), (4, None)]
        assert str(read_values(spark, path, "x.m").schema["loaded_at"].dataType) == "TimestampNTZType()"
    one = read_values(spark, f"{root}/drop/a.csv", "x.m").collect()
    assert [r["record_id"] for r in one] == [1]


def test_parquet_feed_reads_the_same_rows(spark, data_dir):
    f = os.path.join(data_dir, "sf0.001", "measurements.parquet")
    got = read_values(spark, f, "billing.invoice_total")
    raw = spark.read.parquet(f).filter(F.col("dataset") == "billing.invoice_total")
    assert got.count() == raw.count()


def test_coarse_lookup_equals_direct_lookup(spark):
    import random

    rnd = random.Random(5)
    vals = [rnd.uniform(-1000, 1000) for _ in range(600)]
    kb = build_key(values_df(spark, vals), 4)
    probe = values_df(spark, vals + [-5000.0, 5000.0])
    direct = {r["value"]: r["bucket_id"] for r in locate(probe, "value", kb.key, "min_value").collect()}
    for limit in (1, 7, 50):
        coarse = {r["value"]: r["bucket_id"] for r in
                  locate(probe, "value", kb.key, "min_value", max_splits=limit).collect()}
        assert coarse == direct
    enc = encrypt(values_df(spark, vals), kb.key).collect()
    assert all(r["encrypted_value"] is not None for r in enc)
