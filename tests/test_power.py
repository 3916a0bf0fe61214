import pytest
from pyspark.sql import functions as F

from gustline.operators import power
from tests.helpers import readings


def _means(spark, values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "turbine_id bigint, turbine_mean double")


def _flags(df):
    return {r["turbine_id"]: r for r in df.collect()}


def test_nine_at_three_one_high_is_flagged(spark):
    out = _flags(power.anomalies_from_means(_means(spark, [3.0] * 9 + [4.5])))
    r = out[10]
    assert r["all_mean"] == pytest.approx(3.15)
    assert r["all_stddev"] == pytest.approx(0.474342, abs=1e-6)
    assert r["all_stddev_l2"] == pytest.approx(2.201317, abs=1e-6)
    assert r["all_stddev_h2"] == pytest.approx(4.098683, abs=1e-6)
    assert r["is_anomaly"] == 1 and sum(x["is_anomaly"] for x in out.values()) == 1


def test_low_outlier_is_flagged(spark):
    out = _flags(power.anomalies_from_means(_means(spark, [3.0] * 9 + [1.5])))
    assert out[10]["all_stddev_l2"] == pytest.approx(1.901317, abs=1e-6)
    assert out[10]["is_anomaly"] == 1


def test_small_fleets_cannot_be_flagged(spark):
    four = _flags(power.anomalies_from_means(_means(spark, [3.0] * 4 + [4.5])))
    assert four[5]["all_stddev_h2"] == pytest.approx(4.641641, abs=1e-6)
    assert sum(x["is_anomaly"] for x in four.values()) == 0
    five = _flags(power.anomalies_from_means(_means(spark, [3.0] * 5 + [4.5])))
    assert five[6]["all_stddev_h2"] == pytest.approx(4.474745, abs=1e-6)
    assert five[6]["is_anomaly"] == 1


def test_single_turbine_has_null_band_and_no_flag(spark):
    r = power.anomalies_from_means(_means(spark, [3.0])).first()
    assert r["all_stddev"] is None and r["all_stddev_h2"] is None and r["is_anomaly"] == 0


def test_stats_use_cleaned_power_and_skip_nulls(spark):
    df = readings(
        spark,
        [
            ("2025-03-01 00:00:00", 1, 10.0, 10, 1.0, "f", "2025-03-02 00:00:00"),
            ("2025-03-01 01:00:00", 1, 10.0, 10, 9.0, "f", "2025-03-02 00:00:00"),
            ("2025-03-01 02:00:00", 1, 10.0, 10, None, "f", "2025-03-02 00:00:00"),
            ("2025-03-01 02:00:00", None, 10.0, 10, 2.0, "f", "2025-03-02 00:00:00"),
        ],
    )
    got = {r["turbine_id"]: tuple(r)[1:] for r in power.power_stats(df).collect()}
    assert got[1] == (1.5, 4.5, 3.0)
    assert got[None] == (2.0, 2.0, 2.0)


def test_fleet_stddev_is_one_number_over_all_readings(spark):
    df = readings(
        spark,
        [(f"2025-03-01 0{i}:00:00", i % 2, 10.0, 10, float(v), "f", "2025-03-02 00:00:00") for i, v in enumerate([2, 3, 4, 9])],
    )
    out = power.fleet_stddev_per_reading(df)
    assert "Window" not in out._jdf.queryExecution().executedPlan().toString()
    vals = {r["fleet_stddev"] for r in out.collect()}
    expected = df.select(F.stddev_samp(F.when(F.col("power_output") > 4.5, 4.5).otherwise(F.col("power_output")))).first()[0]
    assert len(vals) == 1 and vals.pop() == pytest.approx(expected)


def test_lowest_power_turbines_ranks_ties_by_id(spark):
    rows = [("2025-03-01 00:00:00", t, 10.0, 10, p, "f", "2025-03-02 00:00:00") for t, p in [(3, 2.0), (1, 2.0), (2, 4.0), (4, None)]]
    out = power.lowest_power_turbines(readings(spark, rows), k=2).orderBy("rank").collect()
    assert [(r["rank"], r["turbine_id"]) for r in out] == [(1, 1), (2, 3)]
