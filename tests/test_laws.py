"""Laws of the end-to-end jobs on the given tables, checked against plain computations."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from brute import kept
from monokey.plans import feedjobs, keyjobs, ledgerjobs

SCALES = ["sf0.001", "odd"]
D = "billing.invoice_total"


def folder(data_dir, scale):
    return os.path.join(data_dir, scale)


def plain_values(data_dir, scale, dataset=D):
    m = pd.read_parquet(os.path.join(folder(data_dir, scale), "measurements.parquet"))
    m = m[m["dataset"] == dataset].copy()
    m["v"] = [kept(x) for x in m["value"]]
    return m[m["v"].notna()]


def in_range(x, lo, hi, lo_inc, hi_inc):
    if lo is not None and not (x >= lo if lo_inc else x > lo):
        return False
    if hi is not None and not (x <= hi if hi_inc else x < hi):
        return False
    return True


@pytest.mark.parametrize("scale", SCALES)
def test_ledger_queries_follow_plaintext_amounts(spark, data_dir, scale):
    f = folder(data_dir, scale)
    led = pd.read_parquet(os.path.join(f, "ledger_entries.parquet"))
    led["a"] = [None if (x is None or not math.isfinite(x)) else (0.0 if x == 0 else x) for x in led["amount"]]
    ranks = {r["entry_id"]: r["amount_rank"] for r in ledgerjobs.ledger_rank_by_ciphertext(spark, f).collect()}
    fin = led[led["a"].notna()].copy()
    fin["r"] = fin.groupby("account_id")["a"].rank(method="dense", ascending=False).astype(int)
    want = dict(zip(fin["entry_id"], fin["r"]))
    assert {k: v for k, v in ranks.items() if v is not None} == want
    assert all(ranks[e] is None for e in led[led["a"].isna()]["entry_id"])
    pairs = {r["account_id"]: (r["finite_amounts"], r["equal_pairs"]) for r in
             ledgerjobs.ledger_equal_amount_pairs(spark, f).collect()}
    c = fin.groupby(["account_id", "a"]).size().reset_index(name="c")
    exp = c.groupby("account_id").agg(n=("c", "sum"), p=("c", lambda s: int((s * (s - 1) // 2).sum())))
    assert pairs == {a: (int(r.n), int(r.p)) for a, r in exp.iterrows()}
    mm = {r["account_id"]: r for r in ledgerjobs.ledger_ciphertext_minmax(spark, f).collect()}
    for acct, g in fin.groupby("account_id"):
        assert math.isclose(mm[acct]["min_amount"], g["a"].min(), rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(mm[acct]["max_amount"], g["a"].max(), rel_tol=1e-9, abs_tol=1e-9)


def test_resumed_build_equals_uninterrupted(spark, data_dir):
    f = folder(data_dir, "sf0.01")
    full = keyjobs.build_key_ordered(spark, f).select(
        "bucket_id", "min_id", "max_id", "min_value", "max_value", "n", "min_encrypted_value",
        "max_encrypted_value").orderBy("bucket_id").collect()
    for stop in (0, 1, 2):
        again = feedjobs.resume_key_build(spark, f, stop_after_levels=stop).orderBy("bucket_id").collect()
        assert again == full


@pytest.mark.parametrize("scale", SCALES)
def test_partitioned_write_and_upsert_keep_every_row(spark, data_dir, scale):
    f = folder(data_dir, scale)
    prof = {r["dataset"]: r for r in feedjobs.dataset_value_profile(spark, f).collect()}
    written = {r["dataset"]: r["rows_written"] for r in feedjobs.write_encrypted_partitions(spark, f).collect()}
    assert written == {d: r["kept_rows"] for d, r in prof.items() if r["keyable"]}
    up = feedjobs.upsert_encrypted_measurements(spark, f)
    m = pd.read_parquet(os.path.join(f, "measurements.parquet"))
    m = m[m["dataset"] == D]
    latest = m.groupby("record_id")["loaded_at"].max()
    got = {r["record_id"]: r["loaded_at"] for r in up.collect()}
    assert got == {k: v.to_pydatetime() for k, v in latest.items()}
    assert up.filter(F.col("value").isNotNull() & F.col("encrypted_value").isNull()).count() == 0
