"""Questions across tables under one key, and profiles from stored summaries, against plain computations."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pandas as pd
import pytest

from brute import kept
from monokey.operators.summaries import MonthlySummaries
from monokey.plans import feedjobs

SCALES = ["sf0.001", "odd"]


def finite(x):
    return x if x is not None and math.isfinite(x) else None


def holds(profile, values):
    """The profile's counts are right, its estimates within their stated error."""
    rows = len(values)
    assert profile.kept_rows == rows and abs(profile.distinct_estimate - len(set(values))) <= 0.05 * len(set(values))
    for p, x in ((0.5, profile.median), (0.99, profile.p99)):
        if not rows:
            assert x is None
        else:
            assert x in values and bisect_left(values, x) <= (p + 0.01) * rows and bisect_right(values, x) >= (p - 0.01) * rows


@pytest.mark.parametrize("scale", SCALES)
def test_running_profiles(spark, data_dir, tmp_path, scale):
    """Months summarised one by one, in any order and some again, give the same profiles."""
    tables = f"{data_dir}/{scale}"
    loaded = defaultdict(list)
    for r in pd.read_parquet(f"{tables}/measurements.parquet").itertuples():
        loaded[r.dataset].append((r.loaded_at.date().replace(day=1), kept(r.value)))
    feed = spark.read.parquet(f"{tables}/measurements.parquet")
    summaries = MonthlySummaries(spark, str(tmp_path))
    for months in ("> 3", "<= 3", "= 2"):
        summaries.add(feed.filter(f"month(loaded_at) {months}"))
    for found in (feedjobs.running_value_profile(spark, tables), summaries.profiles({"median": 0.5, "p99": 0.99})):
        found = {(r.dataset, r.load_month): r for r in found.collect()}
        assert set(found) == {(name, month) for name, rows in loaded.items() for month, _ in rows}
        for (name, month), profile in found.items():
            holds(profile, sorted(v for m, v in loaded[name] if m <= month and v is not None))
