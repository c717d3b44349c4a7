"""Encrypted tables that grow, are searched by range, or give values away by their ranks."""

from __future__ import annotations
from collections import defaultdict
from datetime import datetime

import brute
import pandas as pd
import pytest

from monokey.operators.encryptedfeed import EncryptedFeed
from monokey.operators.store import list_names
from monokey.plans import feedjobs

CUT = datetime(2026, 4, 1)


def by_dataset(data_dir, scale):
    """Kept rows of each dataset: (record_id, loaded_at, value)."""
    rows = defaultdict(list)
    for r in pd.read_parquet(f"{data_dir}/{scale}/measurements.parquet").itertuples():
        if (value := brute.kept(r.value)) is not None:
            rows[r.dataset].append((r.record_id, r.loaded_at, value))
    return rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_feed_is_refreshed(spark, data_dir, tmp_path, scale):
    """Statuses and ciphertexts equal those of keys built by the plain rules."""
    found = defaultdict(list)
    for r in feedjobs.refresh_encrypted_feed(spark, f"{data_dir}/{scale}", out_dir=str(tmp_path)).collect():
        found[r.dataset].append((r.record_id, r.loaded_at, r.encrypted_value, r.key_status))
    statuses = set()
    for name, rows in by_dataset(data_dir, scale).items():
        values, old = [v for *_, v in rows], [v for _, at, v in rows if at < CUT]
        new = [v for _, at, v in rows if at >= CUT]
        if len(set(values)) < 2:
            assert name not in found
            continue
        status = "new" if len(set(old)) < 2 else "kept" if all(min(old) <= v <= max(old) for v in new) else "rebuilt"
        key = brute.ordered_key(old if status == "kept" else values, 64)
        expected = sorted((i, at, brute.encrypt(v, key)) for i, at, v in rows)
        mine = sorted(found.pop(name))
        assert [(r[0], r[1], r[3]) for r in mine] == [(i, at, status) for i, at, _ in expected]
        assert [r[2] for r in mine] == pytest.approx([c for *_, c in expected], rel=1e-9)
        statuses.add(status)
    assert not found and "rebuilt" in statuses


def test_loads_leave_earlier_files_alone(spark, tmp_path):
    rows = lambda *r: spark.createDataFrame(r, "dataset string, record_id bigint, value double")
    feed = EncryptedFeed(spark, str(tmp_path), 4)
    first = rows(("a", 1, 1.0), ("a", 2, 9.0), ("b", 3, 1.0), ("b", 4, 2.0), ("c", 5, 3.0))
    second = rows(("a", 6, 5.0), ("b", 7, 8.0), ("c", 8, 3.0))
    third = rows(("c", 9, 4.0), ("a", 10, 9.0))
    feed.refresh(first, first.limit(0))
    stored = {n: list_names(spark, f"{tmp_path}/{n}") for n in list_names(spark, str(tmp_path))}
    before = {r.record_id: r.encrypted_value for r in feed.rows().collect()}
    feed.refresh(second, first)
    after = {r.record_id: (r.encrypted_value, r.key_status) for r in feed.rows().collect()}
    assert {n: list_names(spark, f"{tmp_path}/{n}") for n in stored} == stored
    assert set(before) == {1, 2, 3, 4} and set(after) == {1, 2, 3, 4, 6, 7}
    assert [after[i] for i in (1, 2)] == [(before[i], "kept") for i in (1, 2)] and after[7][1] == "rebuilt"
    feed.refresh(third, first.union(second))
    assert {r.record_id: r.key_status for r in feed.rows().collect()} == {i: "kept" for i in (1, 2, 3, 4, 6, 7, 10)} | {i: "new" for i in (5, 8, 9)}
    feed.refresh(first.limit(0), first.union(second).union(third))
    assert feed.loads() == 4 and feed.rows().count() == 10 and "value" not in feed.rows().columns


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_drift_equals_plain_counts(spark, data_dir, scale):
    rows, expected = by_dataset(data_dir, scale), {}
    for name in pd.read_parquet(f"{data_dir}/{scale}/measurements.parquet").dataset.unique():
        old, new = ([v for _, at, v in rows[name] if (at < CUT) == early] for early in (True, False))
        below = above = share = None
        if len(set(old)) > 1:
            below, above = sum(v < min(old) for v in new), sum(v > max(old) for v in new)
            share = (below + above) / len(new) if new else None
        expected[name] = (len(new), below, above, share)
    assert {r[0]: tuple(r)[1:] for r in feedjobs.key_drift_report(spark, f"{data_dir}/{scale}").collect()} == expected


def test_frequencies_are_hidden(spark, data_dir, tmp_path):
    found = feedjobs.encrypt_hiding_frequencies(spark, f"{data_dir}/sf0.01", str(tmp_path)).toPandas()
    plain = by_dataset(data_dir, "sf0.01")
    assert set(found.dataset) == {name for name, rows in plain.items() if rows}
    for name, rows in found.groupby("dataset"):
        rows = rows.sort_values("encrypted_value")
        assert rows.value.is_monotonic_increasing and set(rows.encrypted_value.diff()[1:]) <= {16}
        assert sorted(zip(rows.record_id, rows.value)) == sorted((i, v) for i, _, v in plain[name])
        for _, equal in rows.groupby("value"):
            if len(equal) >= 1000:
                assert abs(equal.encrypted_value.corr(equal.record_id, "spearman")) < 0.15
    written = spark.read.parquet(f"{tmp_path}/rows").toPandas()
    assert "value" not in written and set(zip(written.dataset, written.encrypted_value)) == set(zip(found.dataset, found.encrypted_value))
    assert spark.read.parquet(f"{tmp_path}/key").count() == len(found.groupby(["dataset", "value"]))
