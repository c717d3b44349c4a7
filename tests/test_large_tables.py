"""Work that must spread over tasks or stay small however large the tables get."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrameWriter

from monokey.plans import feedjobs


def test_quarantine_sorts_no_rows(spark, tmp_path, monkeypatch):
    """Each part has its own write, which needs no sort.  The rows are made up for the test."""
    writes, write = [], DataFrameWriter.partitionBy
    monkeypatch.setattr(DataFrameWriter, "partitionBy", lambda self, *cols: writes.append(cols) or write(self, *cols))
    rows = [(i, "d", datetime(2026, 1, 1), v) for i, v in enumerate(["1", "n/a", None, " ", "2.5", "1e400"])]
    feed = spark.createDataFrame(rows, "record_id bigint, dataset string, loaded_at timestamp_ntz, value string")
    feed.write.parquet(str(tmp_path / "measurements.parquet"))
    found = feedjobs.quarantine_rejected_values(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted((r.record_id, r.reason) for r in found.collect()) == [(1, "unparsable"), (2, "null"), (3, "blank"), (5, "not_finite")]
    assert not writes
    kept = spark.read.parquet(str(tmp_path / "out")).filter("rejected = 'false'")
    assert sorted(r.record_id for r in kept.collect()) == [0, 4]
