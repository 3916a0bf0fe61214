"""Streaming jobs on small made-up deliveries, stopped and restarted between arrivals."""

import datetime as dt
import os

from pyspark.sql import functions as F

from gustline.model import LANDED_SCHEMA
from gustline.operators.power import power_anomalies, power_stats
from gustline.streaming import readings as streams
from gustline.streaming.common import with_marks
from tests.helpers import canon, ts


def _deliveries():
    def r(t, tid, po, fn, la):
        return (ts(t) if t else None, tid, 10.0, 100, po, fn, ts(la))

    return [
        [r("2025-03-01 00:00:00", 1, 2.0, "a", "2025-03-02 00:10:00"), r("2025-03-01 01:00:00", 1, 2.0, "a", "2025-03-02 00:10:00")],
        [r("2025-03-01 00:00:00", 1, 3.0, "b", "2025-03-02 00:20:00"), r("2099-12-31 23:00:00", 2, 1.0, "b", "2025-03-02 00:20:00")],
        [r("2025-03-05 00:00:00", 2, 2.0, "c", "2025-03-06 00:10:00"), r(None, 2, 1.0, "c", "2025-03-06 00:10:00")],
        [r("2025-03-02 23:00:00", 1, 4.0, "d", "2025-03-06 00:20:00"), r("2025-03-03 01:00:00", 1, 4.0, "d", "2025-03-06 00:20:00")],
        [r("2025-03-03 01:00:00", 1, 5.0, "e", "2025-03-07 00:10:00"), r("2025-03-06 01:00:00", None, 1.0, "e", "2025-03-07 00:10:00")],
    ]


def _arrive(spark, folder, deliveries, start):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(deliveries, start=start):
        path = os.path.join(folder, f"d{i:03d}")
        spark.createDataFrame(rows, LANDED_SCHEMA).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.rename(os.path.join(path, f), os.path.join(folder, f"d{i:03d}.parquet"))
                os.utime(os.path.join(folder, f"d{i:03d}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))


def _run_two_waves(spark, tmp, cls, **kw):
    d = _deliveries()
    incoming, state = f"{tmp}/incoming", f"{tmp}/state"
    _arrive(spark, incoming, d[:2], 0)
    cls(spark, incoming, state, files_per_batch=1, **kw).run()
    _arrive(spark, incoming, d[2:], 2)
    job = cls(spark, incoming, state, files_per_batch=2, **kw)
    job.run()
    return job


def test_quarantine_uses_latest_timestamp_of_earlier_deliveries(spark, tmp_folder):
    out = _run_two_waves(spark, tmp_folder, streams.LateRowQuarantine).result().collect()
    got = sorted((r["reason"], r["timestamp"]) for r in out if r["reason"] != "no_timestamp")
    # delivery 4 is judged against 2025-03-05 00:00: 03-02 23:00 is too late, 03-03 01:00 is not
    assert got == [("clock_fault", ts("2099-12-31 23:00:00")), ("too_late", ts("2025-03-02 23:00:00"))]


def test_dedupe_passes_first_delivery_of_each_key_once(spark, tmp_folder):
    out = _run_two_waves(spark, tmp_folder, streams.DedupeReadings).result().collect()
    got = sorted((r["timestamp"], r["turbine_id"], r["file_name"]) for r in out if r["turbine_id"] is not None)
    assert got == [
        (ts("2025-03-01 00:00:00"), 1, "a"),
        (ts("2025-03-01 01:00:00"), 1, "a"),
        (ts("2025-03-03 01:00:00"), 1, "d"),
        (ts("2025-03-05 00:00:00"), 2, "c"),
    ]


def test_insert_only_load_is_exactly_once_across_restart(spark, tmp_folder):
    job = _run_two_waves(spark, tmp_folder, streams.InsertOnlyLoad)
    rows = job.result().collect()
    assert len(rows) == 6
    job.run()
    assert canon(job.result().collect()) == canon(rows)


def test_outage_sessions_merge_across_batches(spark, tmp_folder):
    out = _run_two_waves(spark, tmp_folder, streams.OutageSessions, start=dt.date(2025, 3, 1), end=dt.date(2025, 4, 29)).result()
    got = sorted((r["turbine_id"], r["session_start"], r["session_end"], r["readings"]) for r in out.collect())
    assert got == [
        (1, ts("2025-03-01 00:00:00"), ts("2025-03-01 01:00:00"), 3),
        (1, ts("2025-03-02 23:00:00"), ts("2025-03-03 01:00:00"), 3),
        (2, ts("2025-03-05 00:00:00"), ts("2025-03-05 00:00:00"), 1),
    ]


def test_running_stats_survive_restart(spark, tmp_folder):
    out = {r["turbine_id"]: r for r in _run_two_waves(spark, tmp_folder, streams.RunningStats).result().collect()}
    assert out[1]["readings"] == 6 and out[1]["max_power"] == 4.5 and out[2]["readings"] == 3


def test_every_delivery_of_a_micro_batch_publishes_its_own_tables(spark, tmp_folder):
    d = _deliveries()
    _arrive(spark, f"{tmp_folder}/incoming", d[:3], 0)
    for cls in (streams.RunningStats, streams.AnomalyRefresh):
        job = cls(spark, f"{tmp_folder}/incoming", f"{tmp_folder}/{cls.__name__}", files_per_batch=3)
        job.run()
        assert job.deliveries().count() == 3 and job.log.last() == 0
        for i in range(3):
            so_far = spark.createDataFrame([r for rows in d[: i + 1] for r in rows], LANDED_SCHEMA)
            if cls is streams.RunningStats:
                want = power_stats(so_far).join(so_far.groupBy("turbine_id").agg(F.count("*").alias("readings")), "turbine_id")
                want = want.select("turbine_id", "readings", "min_power", "max_power", "avg_power")
            else:
                want = power_anomalies(so_far)
            assert canon(job.result(d[i][0][-1]).collect()) == canon(want.collect())
        assert canon(job.result().collect()) == canon(want.collect())


def test_repeated_micro_batch_counts_once(spark, tmp_folder):
    first, second = (spark.createDataFrame(rows, LANDED_SCHEMA) for rows in _deliveries()[:2])
    job = streams.RunningStats(spark, f"{tmp_folder}/incoming", f"{tmp_folder}/state")
    for i, batch in enumerate([first, second, second]):
        job.handle(batch, min(i, 1))
    assert {r["turbine_id"]: r["readings"] for r in job.result().collect()} == {1: 3, 2: 1}


def test_marks_of_deliveries_ignore_their_own_rows(spark, tmp_folder):
    out = _run_two_waves(spark, tmp_folder, streams.DeliveryMarks).result().orderBy("landed_at").collect()
    hour, later = ts("2025-03-01 01:00:00"), ts("2025-03-05 00:00:00")
    assert [r["mark"] for r in out] == [None, hour, hour, later, later]


def test_hourly_power_emits_closed_hours_once_with_final_values(spark, tmp_folder):
    job = _run_two_waves(spark, tmp_folder, streams.HourlyFleetPower)
    final = {r["hour_start"]: (r["readings"], r["avg_power"]) for r in job.result().collect()}
    emitted = spark.read.parquet(f"{tmp_folder}/state/hours_final").collect()
    hours = [r["hour_start"] for r in emitted]
    assert hours and len(hours) == len(set(hours))
    for r in emitted:
        assert final[r["hour_start"]] == (r["readings"], r["avg_power"])
    # 2025-03-02 23:00 arrived too late in delivery 4 and never counts
    assert ts("2025-03-02 23:00:00") not in final


def test_empty_later_fetch_removes_a_pages_records(spark, tmp_folder):
    import datetime as dt

    from gustline.streaming.feed import FEED_PAGES_SCHEMA, FeedRecords

    # Made-up feed responses.
    full = '{"info":{},"results":[{"timestamp":"2025-03-01T00:00:00","turbine_id":1}]}'
    job = FeedRecords(spark, f"{tmp_folder}/pages", f"{tmp_folder}/state", files_per_batch=1)
    for i, (body, left) in enumerate([(full, 1), ('{"info":{},"results":[]}', 0)]):
        row = (i, "http://feed.example/1", dt.datetime(2025, 3, 1, i), 200, body)
        spark.createDataFrame([row], FEED_PAGES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_folder}/pages")
        job.run()
        assert job.result().count() == left


def test_marks_take_one_pass_over_the_batch(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = [(dt.datetime(2025, 3, 1, h), dt.datetime(2025, 3, 2, h)) for h in range(3)]
    schema = "timestamp timestamp_ntz, landed_at timestamp_ntz"
    _, after, deliveries = with_marks(spark.createDataFrame(rows, schema).mapInArrow(count, schema), None)
    assert after == rows[-1][0]
    assert sorted((r["landed_at"], r["_mark"]) for r in deliveries.collect()) == [(rows[0][1], None), (rows[1][1], rows[0][0]), (rows[2][1], rows[1][0])]
    assert computed.value == 3
