"""The daily batch runner against its closed-form replays, on small made-up landings."""

import datetime as dt
from pathlib import Path
from gustline.operators.cleaning import to_fact
from gustline.plans.history import landing_log, late_rows, watermark_after_each_landing
from tests.helpers import raw, readings


def _landings(spark):
    rows = []
    # landing 03-02: days 03-01 for turbines 1 and 2, with a repeated row
    for t in (1, 2):
        for h in (0, 6, 12):
            rows.append((f"2025-03-01 {h:02d}:00:00", t, 10.0, 100, 2.0 + t, "a", "2025-03-02 00:30:00"))
    rows.append(("2025-03-01 06:00:00", 1, 10.0, 100, 3.0, "a", "2025-03-02 00:30:00"))
    # landing 03-03 is empty apart from a clock fault and a row without timestamp
    rows.append(("2099-12-31 23:00:00", 1, 10.0, 100, 2.0, "b", "2025-03-03 00:30:00"))
    rows.append((None, 2, 10.0, 100, 2.0, "b", "2025-03-03 00:30:00"))
    # landing 03-05: day 03-04 only (03-02 and 03-03 are missing fleet-wide)
    for t in (1, 2):
        rows.append(("2025-03-04 01:00:00", t, 10.0, 100, 4.0, "c", "2025-03-05 00:30:00"))
    # landing 03-06: day 03-05, plus a late row for 03-01 (key absent) and a correction (key present)
    rows.append(("2025-03-05 02:00:00", 1, 10.0, 100, 1.0, "d", "2025-03-06 00:30:00"))
    rows.append(("2025-03-01 18:00:00", 2, 10.0, 100, 2.2, "d", "2025-03-06 00:30:00"))
    rows.append(("2025-03-01 12:00:00", 1, 10.0, 100, 9.0, "d", "2025-03-06 00:30:00"))
    # landing 03-09: day 03-08, two days late rows for 03-06 (after the watermark) and a null turbine
    rows.append(("2025-03-08 03:00:00", 1, 10.0, 100, 2.0, "e", "2025-03-09 00:30:00"))
    rows.append(("2025-03-06 03:00:00", None, 10.0, 100, 2.0, "e", "2025-03-09 00:30:00"))
    return readings(spark, rows)


def test_log_tells_what_each_landing_loaded_skipped_and_imputed(spark):
    rows = landing_log(_landings(spark)).drop("first_date").orderBy("landing_date").collect()
    day = [None, *(dt.date(2025, 3, d) for d in range(1, 10))]
    assert [tuple(r) for r in rows] == [
        (day[2], 7, 7, 0, 0, 0, 0, None, day[1]),
        (day[3], 2, 0, 1, 1, 0, 0, day[1], day[1]),
        (day[5], 2, 2, 0, 0, 0, 14, day[1], day[4]),
        (day[6], 3, 1, 0, 0, 2, 0, day[4], day[5]),
        (day[9], 2, 2, 0, 0, 0, 0, day[5], day[8]),
    ]


def test_watermark_history_and_late_rows(spark):
    df = _landings(spark)
    marks = {r["landing_date"]: r["watermark_date"] for r in watermark_after_each_landing(df).collect()}
    assert marks[dt.date(2025, 3, 3)] == dt.date(2025, 3, 1)
    assert marks[dt.date(2025, 3, 9)] == dt.date(2025, 3, 8)
    reasons = sorted((r["reason"], r["watermark_date"]) for r in late_rows(df).collect())
    assert reasons == [
        ("future", dt.date(2025, 3, 1)),
        ("late", dt.date(2025, 3, 4)),
        ("late", dt.date(2025, 3, 4)),
        ("no_timestamp", dt.date(2025, 3, 1)),
    ]


def test_reclean_rewrites_only_dates_whose_values_change(spark, tmp_folder):
    from gustline.model import ranges_from_frame
    from gustline.plans.stores import FactTable

    fact = FactTable(spark, f"{tmp_folder}/wtdata")
    rows = [("2025-03-01 00:00:00", 1, 10.0, 5, 4.2), ("2025-03-02 00:00:00", 1, 10.0, 5, 2.0), (None, 1, 10.0, 5, 4.4)]
    fact.replace(to_fact(raw(spark, rows), is_missing=False))
    kept = sorted(Path(tmp_folder, "wtdata", "outputdate=2025-03-02").glob("*.parquet"))
    bounds = [("wind_speed", 9.0, 15.0, ""), ("wind_direction", 0.0, 359.0, ""), ("power_output", 1.5, 4.0, "")]
    fact.reclean(ranges_from_frame(spark.createDataFrame(bounds, "measure string, lower double, upper double, unit string")))
    assert sorted(r["power_output_cleaned"] for r in fact.read().collect()) == [2.0, 4.0, 4.0]
    assert kept and all(path.exists() for path in kept)
