"""Whole jobs compared with plain Python over the same small tables."""

from __future__ import annotations

import math
from collections import defaultdict

import brute
import pandas as pd
import pytest

from monokey.plans import compatjobs, ledgerjobs

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


def feed_values(data_dir, scale):
    """Kept rows of each dataset: (record_id, loaded_at, value)."""
    rows = defaultdict(list)
    for r in pd.read_parquet(f"{data_dir}/{scale}/measurements.parquet").itertuples():
        if (value := brute.kept(r.value)) is not None:
            rows[r.dataset].append((r.record_id, r.loaded_at, value))
    return rows


def keyable(data_dir, scale):
    values = {name: [v for *_, v in rows] for name, rows in feed_values(data_dir, scale).items()}
    return {name: v for name, v in values.items() if len(set(v)) > 1}


def lookups(key):
    """For each bucket the place of the first bucket whose value range holds its width, or None."""
    return [next((i for i, c in enumerate(key) if c[0] <= b[1] - b[0] <= c[1]), None) for b in key]


@SCALES
def test_ledger_columns(spark, data_dir, tmp_path, scale):
    ledger = pd.read_parquet(f"{data_dir}/{scale}/ledger_entries.parquet")
    expected = []
    for column in ledgerjobs.COLUMNS:
        values = [None if pd.isna(v) or math.isinf(v) else float(v) + 0.0 for v in ledger[column]]
        key = brute.ordered_key([v for v in values if v is not None], ledgerjobs.THRESHOLD)
        expected.append([None if v is None else brute.encrypt(v, key) for v in values])
    order = lambda rows: sorted(rows, key=lambda r: [(x is None, x or 0) for x in r])
    found = order(map(tuple, ledgerjobs.encrypt_ledger_columns(spark, f"{data_dir}/{scale}", out_dir=str(tmp_path)).collect()))
    ids = [[None if pd.isna(x) else int(x) for x in ledger[c]] for c in ("entry_id", "account_id")]
    plain = order(zip(*ids, *expected, strict=True))
    assert [r[:2] for r in found] == [r[:2] for r in plain]
    for k in (2, 3):
        assert [r[k] is None for r in found] == [r[k] is None for r in plain]
        assert [r[k] or 0.0 for r in found] == pytest.approx([r[k] or 0.0 for r in plain], rel=1e-9)
    stored = spark.read.parquet(f"{tmp_path}/entries").columns
    assert set(stored) == (set(ledger.columns) - {"amount", "quantity"}) | {"amount_encrypted", "quantity_encrypted"}


@SCALES
def test_width_lookups(spark, data_dir, scale):
    tables, values = f"{data_dir}/{scale}", keyable(data_dir, scale)
    expected = {}
    for name, kept in values.items():
        found = lookups(brute.ordered_key(kept, 64))
        misses = [i + 1 for i, at in enumerate(found) if at is None]
        expected[name] = len(found), len(misses), min(misses, default=None)
    assert {r.dataset: tuple(r)[1:] for r in compatjobs.width_lookup_misses(spark, tables).collect()} == expected

    key = brute.ordered_key(values[compatjobs.DEFAULT_DATASET], 32)
    for r, bucket, at in zip(compatjobs.lookup_by_width(spark, tables, threshold=32).orderBy("bucket_id").collect(), key, lookups(key), strict=True):
        assert r.width == bucket[1] - bucket[0]
        assert (r.lookup_bucket_id, r.lookup_q) == ((None, None) if at is None else (at + 1, pytest.approx(key[at][3])))
        assert r.lookup_z == (None if at is None else pytest.approx(key[at][4]))


@pytest.fixture(scope="module")
def compat(spark, data_dir, tmp_path_factory):
    """The tables and the compat key of their default dataset, by bucket."""
    tables = f"{data_dir}/sf0.001"
    key = compatjobs.build_key_compat(spark, tables, out_dir=str(tmp_path_factory.mktemp("key")))
    return tables, key.orderBy("bucket_id").collect()


def test_compat_bounds_beside_ordered_ones(spark, data_dir, compat):
    tables, key = compat
    ordered = brute.ordered_key(keyable(data_dir, "sf0.001")[compatjobs.DATASET], compatjobs.THRESHOLD)
    top = -math.inf
    for r, c, o in zip(compatjobs.key_compare_modes(spark, tables).orderBy("bucket_id").collect(), key, ordered, strict=True):
        assert (c.min_value, c.max_value, c.n) == o[:3]
        assert (r.compat_min, r.compat_max) == (c.min_encrypted_value, c.max_encrypted_value)
        assert (r.ordered_min, r.ordered_max) == pytest.approx(o[6:])
        assert r.compat_descending == (r.compat_max < r.compat_min or r.compat_min < top)
        top = r.compat_max


def test_compat_lists_survive_the_file(spark, compat, tmp_path):
    tables, key = compat
    for r, c in zip(compatjobs.export_compat_key(spark, tables, out_dir=str(tmp_path)).orderBy("bucket_id").collect(), key, strict=True):
        assert (r.list_width, r.list_q, r.list_z) == (c.list_width, c.list_q, c.list_z)
        assert [len(r.min_remainder), len(r.max_remainder)] == [3, 3]
        for i, b in enumerate(key):
            cells = r.list_bucket_value[11 * i : 11 * i + 11]
            assert cells[:7] + cells[8:] == [b.min_id, b.max_id, b.min_value, b.max_value, b.width, b.q, b.z, b.k, b.n, b.bucket_id]


def test_compat_ciphertexts(spark, data_dir, compat):
    """Rows are interpolated in their bucket; decrypting gives a value back only where one bucket fits."""
    tables, key = compat
    bounds = [(c.min_value, c.max_value, 0, 0, 0, 0, c.min_encrypted_value, c.max_encrypted_value) for c in key]
    rows = feed_values(data_dir, "sf0.001")[compatjobs.DATASET]
    expected = sorted((i, v, brute.encrypt(v, bounds)) for i, _, v in rows)
    found = sorted((r.record_id, r.value, r.encrypted_value) for r in compatjobs.encrypt_compat_dataset(spark, tables).collect())
    assert [r[:2] for r in found] == [r[:2] for r in expected]
    assert [r[2] for r in found] == pytest.approx([r[2] for r in expected])

    plain = defaultdict(set)
    for i, v, c in found:
        plain[i, c].add(v)
    back = compatjobs.decrypt_compat_dataset(spark, tables).collect()
    assert len(back) == len(rows) and all(r.candidates > 0 for r in back)
    for r in back:
        assert (r.decrypted_value is not None) == (r.status == "exact")
        if r.status == "exact":
            assert any(r.decrypted_value == pytest.approx(v) for v in plain[r.record_id, r.encrypted_value])


def test_compat_order_report(spark, data_dir):
    """A key fails where a width lookup misses; counts are given for the others only."""
    values = keyable(data_dir, "sf0.001")
    names = set(pd.read_parquet(f"{data_dir}/sf0.001/measurements.parquet").dataset)
    found = {r.dataset: r for r in compatjobs.compat_order_violations(spark, f"{data_dir}/sf0.001").collect()}
    assert found.keys() == names
    for name, r in found.items():
        missed = name in values and None in lookups(brute.ordered_key(values[name], 64))
        assert r.status == ("too_few_values" if name not in values else "lookup_miss" if missed else "ok"), name
        assert (r.descending_buckets is None) == (r.value_violations is None) == (r.status != "ok")
