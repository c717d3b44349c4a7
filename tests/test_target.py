"""Ciphertexts that follow another column's distribution, and running sums over blocks."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from brute import kept
from conftest import values_df
from monokey.operators.keys import decrypt, encrypt
from monokey.operators.points import TooFewValues
from monokey.operators.store import scratch_store
from monokey.operators.target import distribution_distance, key_like
from monokey.plans import keyvariants


def within_error(pairs, target):
    """Order is kept, and each ciphertext's share of the target meets its value's share of the source."""
    source, target = sorted(x for x, _ in pairs), sorted(target)
    allowed = 0.01 + max(Counter(target).values()) / len(target)
    distinct = sorted(set(pairs))
    assert len(distinct) == len(set(source)) and all(a[1] < b[1] for a, b in zip(distinct, distinct[1:]))
    for x, c in distinct:
        assert target[0] <= c <= target[-1]
        assert bisect_left(target, c) / len(target) <= bisect_right(source, x) / len(source) + allowed
        assert bisect_right(target, c) / len(target) >= bisect_left(source, x) / len(source) - allowed


SHAPES = {
    "tail": lambda r: [round(r.lognormvariate(3, 2), 2) for _ in range(3000)],
    "heavy": lambda r: [r.choice([5.0, 5.0, 5.0, r.random() * 100]) for _ in range(2000)],
    "first": lambda r: [0.0] * 600 + [r.random() for _ in range(900)],
    "few": lambda r: [1.0, 2.0, 2.0, 9.0] * 50,
    "one": lambda r: [7.0, 7.0],
    "wide": lambda r: [-1e12, 1e12] + [r.gauss(0, 1) for _ in range(1500)],
}


def test_shapes_follow_each_other(spark):
    rng = random.Random(8)
    values = {name: make(rng) for name, make in SHAPES.items()}
    table = values_df(spark, [], "none")
    for name, v in values.items():
        table = table.union(values_df(spark, v, name))
    table = table.repartition(2).cache()
    for source, target in [("tail", "heavy"), ("heavy", "tail"), ("few", "first"), ("one", "tail"), ("wide", "heavy")]:
        key = key_like(table, source, target, scratch_store(spark))
        rows = encrypt(table.filter(F.col("dataset") == source), key)
        found = decrypt(rows, key).select("value", "encrypted_value", "decrypted_value").collect()
        assert len(found) == len(values[source])
        within_error([(r.value, r.encrypted_value) for r in found], values[target])
        assert all(r.decrypted_value == pytest.approx(r.value, rel=1e-6, abs=1e-9) for r in found)
    assert key_like(table, "missing", "tail", scratch_store(spark)).isEmpty()
    with pytest.raises(TooFewValues):
        key_like(table, "tail", "one", scratch_store(spark))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_invoice_totals_like_basket_totals(spark, data_dir, tmp_path, scale):
    found = keyvariants.encrypt_to_target_distribution(spark, f"{data_dir}/{scale}", out_dir=str(tmp_path)).collect()
    feed = spark.read.parquet(f"{data_dir}/{scale}/measurements.parquet").select("record_id", "dataset", "value").collect()
    of = lambda name: [(r.record_id, kept(r.value)) for r in feed if r.dataset == name and kept(r.value) is not None]
    assert sorted((r.record_id, r.value) for r in found) == sorted(of(keyvariants.DATASET))
    basket = [v for _, v in of("shop.basket_total")]
    within_error([(r.value, r.encrypted_value) for r in found], basket)
    cipher, basket = sorted(r.encrypted_value for r in found), sorted(basket)
    apart = max(abs(bisect_right(cipher, x) / len(cipher) - bisect_right(basket, x) / len(basket)) for x in cipher + basket)
    assert spark.read.parquet(f"{tmp_path}/report").first().distance == pytest.approx(apart)
    assert spark.read.parquet(f"{tmp_path}/rows").columns == ["record_id", "encrypted_value"]


def test_distance_of_empty_columns(spark):
    some, none = (spark.createDataFrame(rows, "x double") for rows in ([(1.0,), (2.0,)], []))
    assert [distribution_distance(a, b, scratch_store(spark)) for a, b in ((some, some), (some, none), (none, none))] == [0, 1, 0]
