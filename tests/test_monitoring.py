"""Flag changes, energy losses, drift and version history on hand-worked rows."""

import datetime as dt
import random
import statistics

import pytest

from gustline.operators import curve, energy, medians, power, versions
from tests.helpers import readings, ts


def test_medians_of_large_and_small_groups(spark):
    rng = random.Random(3)
    rows = [(g, rng.choice([rng.random() * 9, 4.0, -1.5])) for g in ["a"] * 3000 + ["b"] * 10 + [None] * 7]
    rows += [("one", 2.0), ("two", 1.0), ("two", 2.0), ("same", 5.0), ("same", 5.0), ("none", None), ("a", None)]
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    found = medians.exact_medians(spark.createDataFrame(rows, "g string, v double"), ["g"], "v").collect()
    assert {r["g"]: (r["n"], r["median"]) for r in found} == {g: (len(v), pytest.approx(statistics.median(v))) for g, v in groups.items()}


def row(turbine, when, value, landed="2025-03-02 00:00:00", speed=10.0):
    return (when, turbine, speed, 5, value, "f", landed)


def test_flags_turn_on_and_off_between_landings(spark):
    steady = [row(i, "2025-03-01 00:00:00", 3.0) for i in range(1, 10)]
    high = [row(10, "2025-03-01 00:00:00", 4.5)]
    # Its next rows bring turbine 10 back to the others' mean, and two landings later turbine 1, long silent, stands out without a row of its own.
    back = [row(10, "2025-03-02 00:00:00", 1.5, "2025-03-03 00:00:00")]
    others = [row(i, "2025-03-03 00:00:00", 4.0, "2025-03-05 00:00:00") for i in range(2, 11)]
    told = power.anomaly_flag_changes(readings(spark, steady + high + back + others)).orderBy("landing_date", "turbine_id").collect()
    assert [(r["landing_date"].day, r["turbine_id"], r["is_anomaly"]) for r in told] == [(2, 10, 1), (3, 10, 0), (5, 1, 1)]
    assert told[0]["all_mean"] == pytest.approx(3.15) and told[2]["turbine_mean"] == 3.0
    assert power.anomaly_flag_changes(readings(spark, [])).count() == 0


def test_energy_lost_in_silent_hours(spark):
    rows = [
        row(1, "2025-03-31 22:00:00", 2.0), row(1, "2025-03-31 22:30:00", 4.0),  # one hour, mean 3
        row(2, "2025-03-31 22:10:00", 2.0), row(2, "2025-03-31 23:00:00", 9.0),  # 9 is cleaned to 4.5
        row(1, "2025-04-01 05:00:00", 2.5), row(3, "2025-04-01 06:00:00", None), row(None, "2025-04-01 06:00:00", 4.0), row(4, "2025-04-02 00:00:00", 4.0),
    ]
    told = energy.energy_losses(readings(spark, rows), dt.date(2025, 3, 31), dt.date(2025, 4, 1)).collect()
    assert {(r["turbine_id"], r["month"].month): tuple(r)[2:] for r in told} == {
        (1, 3): (3.0, 23, 4.5), (1, 4): (2.5, 23, 0.0),
        (2, 3): (6.5, 22, 0.0), (2, 4): (0.0, 24, 2.5),
        (3, 3): (0.0, 24, 7.0), (3, 4): (0.0, 24, 2.5),
    }


def test_weekly_drift_from_the_fleet_curve(spark):
    sunday, monday = "2025-03-09 23:00:00", "2025-03-10 00:00:00"
    rows = [row(1, sunday, 2.0), row(2, sunday, 3.0), row(3, sunday, 4.0), row(1, monday, 2.5), row(1, monday, 3.5), row(4, monday, 1.0, speed=20.0), row(4, monday, 1.0, speed=31.0)]
    told = curve.weekly_drift(readings(spark, rows), dt.date(2025, 3, 1), dt.date(2025, 3, 31)).collect()
    assert {(r["turbine_id"], r["week_start"].day): (r["readings"], r["median_residual"]) for r in told} == {
        (1, 3): (1, -1.0), (2, 3): (1, 0.0), (3, 3): (1, 1.0), (1, 10): (2, 0.0), (4, 10): (1, 0.0),
    }


def test_versions_of_a_reading(spark):
    when, nan = "2025-03-01 00:00:00", float("nan")
    days = [("2025-03-02", 2.0), ("2025-03-03", 2.0), ("2025-03-04", nan), ("2025-03-05", nan), ("2025-03-06", 2.0), ("2025-03-06", 1.0), ("2025-03-07", None)]
    rows = [row(1, when, value, f"{day} 00:00:00") for day, value in days] + [row(None, when, 1.0), row(1, None, 1.0)]
    history = versions.version_history(readings(spark, rows))
    told = [(r["version"], str(r["power_output"]), r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in history.orderBy("version").collect()]
    assert told == [(1, "2.0", 2, 4), (2, "nan", 4, 6), (3, "2.0", 6, 7), (4, "None", 7, None)]
    known = {at: [r["power_output"] for r in versions.as_of(history, ts(at)).collect()] for at in ("2025-03-01 12:00:00", "2025-03-03 12:00:00", "2025-03-06 00:00:00", "2025-04-01 00:00:00")}
    assert list(known.values()) == [[], [2.0], [2.0], [None]]
