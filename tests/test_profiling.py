import datetime as dt
import random
import re

from gustline.operators import profiling
from gustline.operators.sequence import with_previous
from tests.helpers import readings, ts


def _r(t, tid=1, ws=10.0, wd=100, po=2.0, fn="f", la="2025-03-10 00:00:00"):
    return (t, tid, ws, wd, po, fn, la)


def test_cadence_reports_irregular_steps_within_a_day(spark):
    rows = [
        _r("2025-03-01 00:00:00"),
        _r("2025-03-01 01:00:00"),
        _r("2025-03-01 03:00:00"),
        _r("2025-03-01 03:00:00"),
        _r("2025-03-02 05:00:00"),
    ]
    out = sorted((r["timestamp"], r["prev_ts"], r["diff_hrs"]) for r in profiling.cadence_audit(readings(spark, rows)).collect())
    assert out == [
        (ts("2025-03-01 03:00:00"), ts("2025-03-01 01:00:00"), 2.0),
        (ts("2025-03-01 03:00:00"), ts("2025-03-01 03:00:00"), 0.0),
    ]


def test_previous_element_matches_brute_force_across_bucket_edges(spark):
    random.seed(7)
    base = dt.datetime(2025, 3, 1)
    pts = []
    for tid in (1, 2, None):
        for _ in range(60):
            pts.append((base + dt.timedelta(minutes=random.randint(0, 3 * 24 * 60)), tid))
    pts.append((base, 1))
    pts.append((base, 1))
    df = spark.createDataFrame(pts, "timestamp timestamp_ntz, turbine_id bigint")
    got = sorted(((r["turbine_id"] is None, r["turbine_id"], r["timestamp"], r["prev_ts"]) for r in with_previous(df, ["turbine_id"]).collect()), key=str)
    expected = []
    for tid in (1, 2, None):
        series = sorted(t for t, k in pts if k == tid)
        for i, t in enumerate(series):
            expected.append((tid is None, tid, t, series[i - 1] if i else None))
    assert got == sorted(expected, key=str)


def test_fleet_gap_days_finds_runs(spark):
    rows = [_r("2025-03-01 00:00:00"), _r("2025-03-04 00:00:00"), _r("2025-03-06 00:00:00")]
    out = profiling.fleet_gap_days(readings(spark, rows), dt.date(2025, 3, 1), dt.date(2025, 3, 8)).collect()
    got = sorted((r["gap_start"], r["gap_end"], r["days"]) for r in out)
    assert got == [
        (dt.date(2025, 3, 2), dt.date(2025, 3, 3), 2),
        (dt.date(2025, 3, 5), dt.date(2025, 3, 5), 1),
        (dt.date(2025, 3, 7), dt.date(2025, 3, 8), 2),
    ]


def test_completeness_fills_days_between_first_and_last(spark):
    rows = [_r("2025-03-01 00:00:00"), _r("2025-03-01 00:30:00"), _r("2025-03-01 05:00:00"), _r("2025-03-03 01:00:00")]
    out = {r["reading_date"]: (r["present_hours"], r["missing_hours"], r["surplus"]) for r in profiling.data_completeness(readings(spark, rows), dt.date(2025, 3, 1), dt.date(2025, 4, 29)).collect()}
    assert out == {dt.date(2025, 3, 1): (2, 22, 1), dt.date(2025, 3, 2): (0, 24, 0), dt.date(2025, 3, 3): (1, 23, 0)}


def test_completeness_never_groups_by_the_hour(spark):
    """Hours hardly repeat, so tasks that group by them hold nearly every reading in memory."""
    counted = profiling.data_completeness(readings(spark, [_r("2025-03-01 00:00:00")]), dt.date(2025, 3, 1), dt.date(2025, 4, 29))
    groups = re.findall(r"Aggregate \[([^\]]*)\]", counted._jdf.queryExecution().optimizedPlan().toString())
    assert groups and all(len(g.split(",")) <= 2 for g in groups)


def test_latest_delivery_breaks_ties_with_nan_highest(spark):
    rows = [
        _r("2025-03-01 00:00:00", po=2.0, fn="a", la="2025-03-02 00:00:00"),
        _r("2025-03-01 00:00:00", po=3.0, fn="a", la="2025-03-03 00:00:00"),
        _r("2025-03-01 00:00:00", po=float("nan"), fn="a", la="2025-03-03 00:00:00"),
        _r("2025-03-01 00:00:00", po=None, fn="a", la="2025-03-03 00:00:00"),
        _r(None, tid=None, po=1.0),
        _r(None, tid=None, po=1.0),
    ]
    out = profiling.latest_delivery(readings(spark, rows)).collect()
    assert len(out) == 2
    kept = [r for r in out if r["timestamp"] is not None][0]
    assert kept["power_output"] != kept["power_output"]


def test_duplicate_keys_counts_versions_null_and_nan_equal(spark):
    rows = [
        _r("2025-03-01 00:00:00", po=float("nan"), fn="a"),
        _r("2025-03-01 00:00:00", po=float("nan"), fn="b"),
        _r("2025-03-01 00:00:00", po=None, fn="b"),
        _r("2025-03-01 01:00:00", po=None, fn="b"),
    ]
    (r,) = profiling.duplicate_keys(readings(spark, rows)).collect()
    assert (r["copies"], r["versions"], r["files"]) == (3, 2, 2)


def test_derived_bounds_use_nearest_rank(spark):
    rows = [_r("2025-03-01 00:00:00", ws=float(v), wd=v, po=float(v)) for v in range(1, 101)]
    rows.append(_r("2025-03-01 00:00:00", ws=float("nan"), wd=None, po=float("inf")))
    out = {r["measure"]: (r["lower"], r["upper"], r["n"]) for r in profiling.derive_bounds(readings(spark, rows)).collect()}
    assert out["wind_speed"] == (1.0, 99.0, 100)
    assert out["wind_direction"] == (1.0, 99.0, 100)
    assert out["power_output"] == (1.0, 99.0, 100)


def test_hour_buckets_ignore_the_session_time_zone(spark):
    from gustline.operators import power

    rows = [_r("2025-03-30 01:30:00.5", po=2.0), _r("2025-03-30 02:10:00", po=3.0)]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        got = sorted((r["hour_start"], r["turbines"]) for r in power.hourly_fleet_power(readings(spark, rows)).collect())
        cadence = profiling.cadence_audit(readings(spark, rows)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [(ts("2025-03-30 01:00:00"), 1), (ts("2025-03-30 02:00:00"), 1)]
    # whole seconds: 02:10:00 - 01:30:00 is 40 minutes
    assert [r["diff_hrs"] for r in cadence] == [2400.0 / 3600.0]


def test_exact_quantiles_match_sorting_on_random_values(spark):
    import math as _m

    from gustline.operators.profiling import exact_quantiles

    random.seed(3)
    vals = [("a", float(random.randint(0, 50))) for _ in range(3000)] + [("b", random.random()) for _ in range(2500)]
    vals.append(("c", 1.0))
    df = spark.createDataFrame(vals, "measure string, v double")
    probs = [0.0001, 0.01, 0.5, 0.99, 1.0]
    got = {r["measure"]: r for r in exact_quantiles(df, probs, accuracy=200).collect()}
    for m in ("a", "b", "c"):
        xs = sorted(v for k, v in vals if k == m)
        for i, p in enumerate(probs):
            assert got[m][f"q{i}"] == xs[max(_m.ceil(p * len(xs)), 1) - 1]
