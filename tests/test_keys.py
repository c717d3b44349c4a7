"""Hand-derived goldens and laws for key building and encryption."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import values_df
from brute import buckets as brute_buckets
from brute import encrypt as brute_encrypt
from brute import kept, ordered_key
from monokey.functions.numerals import kept_value, reject_reason
from monokey.operators import points
from monokey.operators.compat import compat_key, compat_lists
from monokey.operators.keys import build_key, build_keys, decrypt, encrypt, scaled_buckets
from monokey.operators.points import TooFewValues
from monokey.operators.splittree import InvalidThreshold
from monokey.operators.store import FolderStore, scratch_store


def close(a, b, rel=1e-12):
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)


def key_rows(kb):
    return [r.asDict() for r in kb.key.orderBy("bucket_id").collect()]


def test_clean_rule_drops_bad_text_and_keeps_repeats(spark):
    # Made-up raw numerals covering every rejection reason.
    raw = ["1.5", " 2 ", "abc", "", None, "NaN", "Infinity", "-0.0", "0", "1e2", "1e400", "1e-400", "+5",
           "１２３", "0x1A", "12,50", "\t2\r\n", "5."]
    df = spark.createDataFrame([(r,) for r in raw], "value string")
    got = df.select(kept_value("value").alias("v"), reject_reason("value").alias("r")).collect()
    assert [g["v"] for g in got] == [kept(r) for r in raw]
    reasons = [g["r"] for g in got]
    assert reasons[raw.index(None)] == "null"
    assert reasons[raw.index("")] == "blank"
    assert reasons[raw.index("NaN")] == "not_finite"
    assert reasons[raw.index("1e400")] == "not_finite"
    assert reasons[raw.index("abc")] == "unparsable"
    assert all((g["v"] is None) != (g["r"] is None) for g in got)
    kept_distinct = {g["v"] for g in got[:10] if g["v"] is not None}
    assert kept_distinct == {0.0, 1.5, 2.0, 100.0}


def test_negative_coefficient_and_clamped_scale(spark):
    kb = build_key(values_df(spark, [1, 2, 4, 8, 16]), 3)
    rows = key_rows(kb)
    assert [(r["min_id"], r["max_id"]) for r in rows] == [(0, 2), (2, 4)]
    r1, r2 = rows
    assert (r1["width"], r1["gradient"], r1["intercept"], r1["q"], r1["zmin"]) == (3.0, 1.5, 1.0, 0.75, 2.0)
    assert close(r1["minimum_width"], 19.5) and r1["n"] == 3 and close(r1["z"], 6.0)
    assert (r2["width"], r2["gradient"], r2["intercept"], r2["q"]) == (12.0, 6.0, -8.0, -0.375)
    assert close(r2["zmin"], -16 / 61) and close(r2["minimum_width"], 672 / 61) and close(r2["z"], -16 / 61)
    assert close(r1["k"], 19.5) and close(r1["flat_min_value"], 10.5)
    assert close(r1["min_predict"], 10.5) and close(r1["max_predict"], 96.0)
    assert close(r2["min_predict"], 32 / 61) and close(r2["max_predict"], 1280 / 61)
    assert [(r["min_encrypted_value"], r["max_encrypted_value"]) for r in rows] == [(1.0, 59.5), (59.5, 118.0)]
    enc = encrypt(values_df(spark, [1, 2, 4, 8, 16]), kb.key).orderBy("value").collect()
    assert [e["encrypted_value"] for e in enc] == [1.0, 20.5, 59.5, 79.0, 118.0]


def test_compat_walks_match_hand_values(spark):
    kb = build_key(values_df(spark, [1, 2, 4, 8, 16]), 3)
    key = compat_key(scaled_buckets(kb.tree)).orderBy("bucket_id").collect()
    assert close(key[0]["min_encrypted_value"], 11.5) and close(key[0]["max_encrypted_value"], 70.0)
    assert close(key[1]["min_encrypted_value"], 70.0) and close(key[1]["max_encrypted_value"], 70 + 672 / 61)
    assert all(list(r["min_remainder"]) == [1.0, 0.75, 6.0] for r in key)


def test_duplicates_shared_boundary_and_width_in_other_bucket(spark):
    vals = [1, 2, 2, 10, 10, 10, 11, 13]
    kb = build_key(values_df(spark, vals), 3)
    rows = key_rows(kb)
    assert [r["n"] for r in rows] == [6, 5] and sum(r["n"] for r in rows) == 11
    assert close(rows[0]["k"], 382.5) and close(rows[0]["flat_min_value"], 39.0)
    assert close(rows[1]["q"], 3 / 28) and close(rows[1]["z"], 17850 / 37)
    assert [(r["min_encrypted_value"], r["max_encrypted_value"]) for r in rows] == [(1.0, 2296.0), (2296.0, 4208.5)]
    lists = compat_lists(scaled_buckets(kb.tree)).orderBy("bucket_id").collect()
    assert [r["lookup_bucket_id"] for r in lists] == [1, 1]
    key = compat_key(scaled_buckets(kb.tree)).orderBy("bucket_id").collect()
    assert [close(a, b) for a, b in zip(
        [key[0]["min_encrypted_value"], key[0]["max_encrypted_value"], key[1]["max_encrypted_value"]],
        [40.0, 2335.0, 2614.0])] == [True, True, True]
    enc = encrypt(values_df(spark, [1, 2, 10, 11, 13]), kb.key).orderBy("value").collect()
    assert [e["encrypted_value"] for e in enc] == [1.0, 256.0, 2296.0, 2933.5, 4208.5]
    cenc = encrypt(values_df(spark, [1, 2, 10, 11, 13]), compat_key(scaled_buckets(kb.tree))).orderBy("value")
    assert [round(e["encrypted_value"], 9) for e in cenc.collect()] == [40.0, 295.0, 2335.0, 2428.0, 2614.0]


def test_width_lookup_miss_is_reported(spark):
    kb = build_key(values_df(spark, [100, 101, 103, 110]), 3)
    lists = compat_lists(scaled_buckets(kb.tree)).collect()
    assert all(r["lookup_bucket_id"] is None for r in lists)
    assert compat_key(scaled_buckets(kb.tree)).count() == 0


def test_evenly_spaced_values_terminate_with_middle_pivots(spark):
    kb = build_key(values_df(spark, range(1, 9)), 3)
    got = [(r["min_id"], r["max_id"]) for r in key_rows(kb)]
    assert got == [(0, 1), (1, 3), (3, 5), (5, 7)]


def test_zero_intercept_gives_zero_coefficient(spark):
    rows = key_rows(build_key(values_df(spark, [0, 1, 2, 10]), 4))
    assert len(rows) == 1
    r = rows[0]
    assert (r["q"], r["k"], r["n"], r["z"]) == (0.0, 20.0, 4, 8.0)


@pytest.mark.parametrize("vals,threshold,err", [([], 3, TooFewValues), ([5, 5, 5], 3, TooFewValues),
                                                ([1, 2, 3], 1, InvalidThreshold)])
def test_unkeyable_inputs_fail_clearly(spark, vals, threshold, err):
    with pytest.raises(err):
        build_key(values_df(spark, vals), threshold)


def test_split_tree_matches_brute_force_in_both_paths(spark):
    import random

    rnd = random.Random(7)
    vals = [round(rnd.lognormvariate(3, 1.5), 2) for _ in range(3000)] + [5.0] * 400
    expect, _ = brute_buckets(vals, 16)
    for limit in (0, 1_000_000):
        kb = build_key(values_df(spark, vals), 16, local_limit=limit)
        got = sorted((r["min_id"], r["max_id"], r["depth"]) for r in kb.key.collect())
        assert got == expect


def test_ordered_key_and_ciphertexts_match_brute_force(spark):
    import random

    rnd = random.Random(11)
    vals = [rnd.choice([rnd.uniform(-50, 50), float(rnd.randint(1, 20))]) for _ in range(2000)]
    vals = [0.0 if v == 0 else v for v in vals]
    ref = ordered_key(vals, 32)
    kb = build_key(values_df(spark, vals), 32)
    rows = key_rows(kb)
    assert len(rows) == len(ref)
    for r, e in zip(rows, ref):
        assert (r["min_value"], r["max_value"], r["n"]) == e[:3]
        assert close(r["q"], e[3]) and close(r["z"], e[4]) and close(r["k"], e[5])
        assert r["min_encrypted_value"] == e[6] and r["max_encrypted_value"] == e[7]
    enc = encrypt(values_df(spark, vals), kb.key).collect()
    for row in enc:
        assert row["encrypted_value"] == brute_encrypt(row["value"], ref)


def test_ciphertexts_rise_strictly_and_decrypt_back(spark):
    import random

    rnd = random.Random(3)
    vals = [rnd.expovariate(0.01) for _ in range(1500)] + [1.0] * 300
    kb = build_key(values_df(spark, vals), 24)
    enc = encrypt(kb.points, kb.key).orderBy("id").collect()
    cs = [e["encrypted_value"] for e in enc]
    assert all(b > a for a, b in zip(cs, cs[1:]))
    dec = decrypt(encrypt(values_df(spark, vals), kb.key), kb.key).collect()
    for d in dec:
        assert math.isclose(d["decrypted_value"], d["value"], rel_tol=1e-9, abs_tol=1e-9)


def test_keys_for_many_datasets_equal_single_builds(spark):
    a = [1, 5, 9, 2, 2, 30, 31, 7, 8, 100, 3]
    b = [0.5 * i * i for i in range(40)]
    both = values_df(spark, a, "a").unionByName(values_df(spark, b, "b")).unionByName(values_df(spark, [4, 4], "c"))
    kb = build_keys(both, 4)
    assert [r["dataset"] for r in kb.unkeyable().collect()] == ["c"]
    for name, vals in (("a", a), ("b", b)):
        single = build_key(values_df(spark, vals, name), 4).key.orderBy("bucket_id").collect()
        multi = kb.key.filter(F.col("dataset") == name).orderBy("bucket_id").collect()
        assert single == multi


def test_out_of_range_values_are_flagged_not_encrypted(spark):
    kb = build_key(values_df(spark, [10, 20, 30, 40]), 3)
    probe = values_df(spark, [5, 10, 40, 41])
    got = {r["value"]: (r["encrypted_value"], r["out_of_range"]) for r in
           encrypt(probe, kb.key, flag_out_of_range=True).collect()}
    assert got[5.0] == (None, True) and got[41.0] == (None, True)
    assert got[10.0][1] is False and got[40.0][1] is False


def test_per_dataset_thresholds_equal_separate_builds(spark):
    a = [1, 5, 9, 2, 2, 30, 31, 7, 8, 100, 3, 44, 45, 46]
    b = [0.5 * i * i for i in range(40)]
    both = values_df(spark, a, "a").unionByName(values_df(spark, b, "b"))
    per = spark.createDataFrame([("a", 3), ("b", 7)], "dataset string, threshold int")
    kb = build_keys(both, per)
    for name, vals, t in (("a", a, 3), ("b", b, 7)):
        single = build_key(values_df(spark, vals, name), t).key.orderBy("bucket_id").collect()
        multi = kb.key.filter(F.col("dataset") == name).orderBy("bucket_id").collect()
        assert single == multi
    bad = spark.createDataFrame([("a", 1)], "dataset string, threshold int")
    with pytest.raises(InvalidThreshold):
        build_keys(values_df(spark, a, "a"), bad)


def test_stopped_build_saves_levels_and_resumes_at_any_size(spark, tmp_path):
    values = values_df(spark, [i * i for i in range(40)])
    store = FolderStore(spark, str(tmp_path / "state"))
    stopped = build_keys(values, 16, store, max_new_levels=1)
    assert stopped.key is None and store.has("segments-1") and not store.has("segments-2")
    resumed = build_keys(values, 16, store)
    assert store.has("segments-2")
    assert sorted(resumed.key.collect()) == sorted(build_keys(values, 16).key.collect())


@pytest.mark.parametrize("most", [5, 250_000])
def test_ranks_of_more_datasets_than_blocks(spark, monkeypatch, most):
    """Offsets that are too many to broadcast give the same ranks."""
    monkeypatch.setattr(points, "BROADCAST_OFFSETS", most)
    rows = [(f"d{i % 50}", float(i // 100)) for i in range(1000)]
    ranked = points.rank_values(spark.createDataFrame(rows, "dataset string, value double"), scratch_store(spark), blocks=4)
    assert {tuple(r) for r in ranked.select("dataset", "id", "value", "cnt").collect()} == {(f"d{d}", k, float(k), 2) for d in range(50) for k in range(10)}
