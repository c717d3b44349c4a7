"""CSV cells with line breaks, and key files written for filed requests."""

from __future__ import annotations

from monokey.plans import feedjobs
from monokey.sources.feed import read_feed


def test_csv_cells_keep_line_breaks(spark, tmp_path):
    (tmp_path / "feed.csv").write_bytes(b'record_id,value,loaded_at\n1,"12.5\r\n",2026-01-02 03:04:05\n2,"a ""b""",2026-01-02 03:04:05\n')
    rows = {r.record_id: r for r in read_feed(spark, str(tmp_path / "feed.csv")).collect()}
    assert rows[1].value.strip() == "12.5" and "\n" in rows[1].value and rows[2].value == 'a "b"'
    assert all(r.loaded_at is not None for r in rows.values())


def test_requested_compat_keys_list_all_bucket_values(spark, data_dir, tmp_path, monkeypatch):
    """One request that can't be written leaves the others built."""
    write, calls = feedjobs.write_compat_key, []

    def fail_once(key, path):
        calls.append(path)
        if len(calls) == 1:
            raise OSError("made up for the test")
        write(key, path)

    monkeypatch.setattr(feedjobs, "write_compat_key", fail_once)
    status = [r.status for r in feedjobs.run_key_requests(spark, f"{data_dir}/sf0.001", str(tmp_path)).collect()]
    assert status.count("write_failed") == 1 and status.count("built") > 1
    written = [p for p in calls[1:] if p != calls[0]]
    key = spark.read.option("header", True).csv(written[-1]).collect()
    assert all(len(r.listBucketValue.split(",")) == 11 * len(key) for r in key)
