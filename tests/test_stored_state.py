"""Jobs that go on from what an earlier call stored."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from monokey.operators.keys import build_key, decrypt
from monokey.plans import feedjobs
from monokey.streaming import streams


def test_upsert_goes_on_from_the_stored_table(spark, data_dir, tmp_path):
    """Calls that repeat or lack rows leave the stored ones as they are."""
    run = lambda **kw: sorted(feedjobs.upsert_encrypted_measurements(spark, f"{data_dir}/sf0.001", "store.qty", 8, str(tmp_path), **kw).collect())
    first = run()
    assert first and run() == first
    spark.read.parquet(f"{data_dir}/sf0.001/measurements.parquet").filter("dataset = 'store.qty'").limit(3).write.parquet(f"{tmp_path}/later/measurements.parquet")
    assert sorted(feedjobs.upsert_encrypted_measurements(spark, f"{tmp_path}/later", "store.qty", 8, str(tmp_path)).collect()) == first


def test_upsert_renews_a_key_that_new_values_leave(spark, tmp_path):
    """Stored rows move to the new key, so that all ciphertexts follow the values."""
    def load(name, rows):
        columns = "record_id bigint, dataset string, value string, loaded_at timestamp_ntz"
        table = spark.createDataFrame([(i, "d", v, datetime(2026, month, 1)) for i, v, month in rows], columns)
        table.write.parquet(f"{tmp_path}/{name}/measurements.parquet")
        found = feedjobs.upsert_encrypted_measurements(spark, f"{tmp_path}/{name}", "d", 4, f"{tmp_path}/out").collect()
        return sorted((r.value, r.encrypted_value, r.record_id) for r in found if r.value is not None), len(found)

    load("first", [(i, str(i), 1) for i in range(9)])
    rows, count = load("second", [(20, "99.5", 2), (3, "-7", 5), (4, "n/a", 5)])
    assert count == 10 and [r[2] for r in rows] == [3, 0, 1, 2, 5, 6, 7, 8, 20]
    assert all(a[1] < b[1] for a, b in zip(rows, rows[1:]))


def test_bucket_counts_are_stored_by_dataset(spark, data_dir, tmp_path):
    run = lambda name: sorted(feedjobs.incremental_bucket_counts(spark, f"{data_dir}/sf0.001", name, 8, out_dir=str(tmp_path)).collect())
    first, other = run("store.qty"), run("billing.invoice_total")
    assert first != other and run("store.qty") == first
    assert all(r.n_after == r.n_before + r.n_added for r in first + other)


def test_quarantine_keeps_all_rows(spark, data_dir, tmp_path):
    rejected = feedjobs.quarantine_rejected_values(spark, f"{data_dir}/sf0.001", str(tmp_path / "q"))
    feed = spark.read.parquet(f"{data_dir}/sf0.001/measurements.parquet")
    both = spark.read.parquet(str(tmp_path / "q"))
    assert 0 < rejected.count() == both.filter("rejected = 'true'").count() < feed.count()
    assert both.select(feed.columns).exceptAll(feed).count() == 0 and both.count() == feed.count()


def test_rekey_stopped_halfway_loses_no_rows(spark, tmp_path, monkeypatch):
    """The first attempt to move the old table fails, after the new key was written."""
    schema = "dataset string, record_id bigint, loaded_at timestamp_ntz, value string"
    rows = [("d", i, datetime(2026, 1, 1, 0, i), str(i if i < 40 else 10 * i)) for i in range(60)]
    feed = spark.createDataFrame(rows, schema)
    values = feed.withColumn("value", F.col("value").cast("double"))
    key = build_key(values.filter("record_id < 40").select("dataset", "value"), 8).key
    source, state, progress = (str(tmp_path / n) for n in ("source", "state", "progress"))

    def run():
        stream = streams.feed_stream(spark, source, feed.schema)
        history = lambda upto: values.filter(F.col("loaded_at") <= F.lit(upto))
        streams.rolling_rekey_stream(stream, key, "d", 8, state, progress, history)

    def stop(*args, **kw):
        raise OSError("made up for the test")

    feed.filter("record_id < 40").coalesce(1).write.mode("append").parquet(source)
    run()
    feed.filter("record_id >= 40").coalesce(1).write.mode("append").parquet(source)
    with monkeypatch.context() as patched, pytest.raises(Exception, match="made up"):
        patched.setattr(streams, "decrypt", stop)
        run()
    assert streams.rolling_rekey_result(spark, state).count() == 40
    run()
    found = streams.rolling_rekey_result(spark, state).withColumn("dataset", F.lit("d"))
    new_key = spark.read.parquet(f"{state}/keys/v=1")
    plain = {r.record_id: r.decrypted_value for r in decrypt(found, new_key).collect()}
    assert plain == pytest.approx({i: float(v) for _, i, _, v in rows})


def test_event_times_keep_their_hours_in_any_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = [datetime(2026, 3, 29, h, 30) for h in range(5)]
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
        assert [r[0] for r in df.select(streams.wall_clock(streams.event_time("t"))).collect()] == times
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
