import datetime as dt

from gustline.operators import cleaning
from tests.helpers import raw, readings, ts


def _day_rows(day, n_turbines=2, hours=(0, 12, 23)):
    return [(f"{day} {h:02d}:00:00", t, 10.0, 100, 2.0, "f", f"{day} 23:59:00") for t in range(1, n_turbines + 1) for h in hours]


def test_fleet_gap_fills_whole_days_with_raw_measures(spark):
    template = raw(spark, [(f"2025-03-02 {h:02d}:00:00", t, 10.0, 100, 2.0) for t in (1, 2) for h in (0, 12, 23)])
    batch = raw(spark, [("2025-03-05 00:00:00", 1, 10.0, 100, 2.0)])
    out = cleaning.fill_missing_days(template, batch).collect()
    assert len(out) == 12
    assert {r["outputdate"] for r in out} == {dt.date(2025, 3, 3), dt.date(2025, 3, 4)}
    assert all(r["is_missing"] for r in out)


def test_adjacent_or_empty_batches_add_nothing(spark):
    template = raw(spark, [("2025-03-02 10:00:00", 1, 10.0, 100, 2.0)])
    adjacent = raw(spark, [("2025-03-03 00:00:00", 1, 10.0, 100, 2.0)])
    empty = raw(spark, [])
    assert cleaning.fill_missing_days(template, adjacent).count() == 0
    assert cleaning.fill_missing_days(template, empty).count() == 0
    assert cleaning.fill_missing_days(raw(spark, []), adjacent).count() == 0


def test_copies_keep_fraction_of_second_and_raw_values(spark):
    template = raw(spark, [("2025-03-02 10:00:00.250000", 1, 10.0, 100, 9.9)])
    batch = raw(spark, [("2025-03-04 00:00:00", 1, 10.0, 100, 2.0)])
    (r,) = cleaning.fill_missing_days(template, batch).collect()
    assert r["timestamp"] == ts("2025-03-03 10:00:00.250000")
    assert r["power_output"] == 9.9
    fact = cleaning.clean(cleaning.fill_missing_days(template, batch)).first()
    assert fact["power_output_cleaned"] == 4.5


def test_one_turbine_resuming_late_is_not_filled_fleet_wide(spark):
    template = raw(spark, [("2025-03-02 10:00:00", 1, 10.0, 100, 2.0), ("2025-03-02 10:00:00", 2, 10.0, 100, 2.0)])
    batch = raw(spark, [("2025-03-03 00:00:00", 1, 10.0, 100, 2.0), ("2025-03-05 00:00:00", 2, 10.0, 100, 2.0)])
    assert cleaning.fill_missing_days(template, batch).count() == 0


def test_per_turbine_fill_repeats_each_turbines_last_day(spark):
    rows = readings(
        spark,
        [
            ("2025-03-01 05:00:00", 1, 10.0, 100, 2.0, "f", "2025-03-02 00:00:00"),
            ("2025-03-01 05:00:00", 1, 10.0, 100, 2.0, "f", "2025-03-02 00:00:00"),
            ("2025-03-04 05:00:00", 1, 10.0, 100, 2.0, "f", "2025-03-05 00:00:00"),
            ("2025-03-01 07:00:00", 2, 10.0, 100, 3.0, "f", "2025-03-02 00:00:00"),
            ("2025-03-02 07:00:00", 2, 10.0, 100, 3.0, "f", "2025-03-03 00:00:00"),
            ("2025-03-03 07:00:00", None, 10.0, 100, 3.0, "f", "2025-03-04 00:00:00"),
        ],
    )
    out = cleaning.fill_missing_days_per_turbine(rows, dt.date(2025, 3, 1), dt.date(2025, 4, 29)).collect()
    got = sorted((r["turbine_id"], r["timestamp"]) for r in out)
    assert got == [(1, ts("2025-03-02 05:00:00"))] * 2 + [(1, ts("2025-03-03 05:00:00"))] * 2


def test_validate_batch_first_run_takes_every_dated_row(spark):
    rows = readings(
        spark,
        [
            ("2025-03-01 05:00:00", 1, 20.0, 400, 9.0, "f", "2025-03-02 00:00:00"),
            (None, 1, 20.0, 400, 9.0, "f", "2025-03-02 00:00:00"),
        ],
    )
    out = cleaning.validate_batch(rows, None).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["is_missing"], r["wind_speed_cleaned"], r["wind_direction_cleaned"], r["power_output_cleaned"]) == (
        False,
        15.0,
        359,
        4.5,
    )


def test_validate_batch_after_watermark_adds_tagged_copies(spark):
    rows = readings(
        spark,
        [(f"2025-03-02 {h:02d}:00:00", t, 10.0, 100, 2.0, "f", "2025-03-03 00:00:00") for t in (1, 2, 3) for h in (1, 2)]
        + [("2025-03-05 00:00:00", 1, 10.0, 100, 2.0, "g", "2025-03-06 00:00:00")],
    )
    out = cleaning.validate_batch(rows, dt.date(2025, 3, 2)).collect()
    missing = [r for r in out if r["is_missing"]]
    assert len(missing) == 12 and len(out) == 13
    assert {r["outputdate"] for r in missing} == {dt.date(2025, 3, 3), dt.date(2025, 3, 4)}
