"""Held-out accuracy of the learned power curve, and physical-plan checks."""

import datetime as dt

from pyspark.sql import functions as F

from gustline.functions.time import ntz
from gustline.jobs import inputs
from gustline.operators import curve, power, profiling
from gustline.operators.cleaning import validate_batch


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_learned_curve_beats_a_constant_on_held_out_days(spark, data_root):
    readings = inputs.readings(spark, f"{data_root}/sf0.01")
    split = ntz(dt.datetime(2025, 4, 10))
    train = readings.where(F.col("timestamp") < split)
    test = curve.clean_history(readings.where(F.col("timestamp") >= split))
    model = curve.fit_power_curve(train)
    scored = curve.score(test, model)
    mae = scored.agg(F.avg(F.abs("residual"))).first()[0]
    median = train.select(F.percentile_approx("power_output", 0.5)).first()[0]
    baseline = test.agg(F.avg(F.abs(F.col("power_output") - F.lit(median)))).first()[0]
    assert mae < 0.5 * baseline
    flagged = curve.underperforming(readings, curve.fit_power_curve(readings))
    low = power.lowest_power_turbines(readings, k=3).select("turbine_id")
    top = flagged.groupBy("turbine_id").count().orderBy(F.desc("count")).limit(3)
    assert top.join(low, "turbine_id").count() >= 1


def test_day_filter_reaches_the_parquet_scan(spark, small_folder):
    plan = _plan(profiling.day_drilldown(inputs.readings(spark, small_folder), dt.date(2025, 3, 30)))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan


def test_scans_read_only_needed_columns(spark, small_folder):
    plan = _plan(power.power_stats(inputs.readings(spark, small_folder)))
    assert "ReadSchema: struct<turbine_id:bigint,power_output:double>" in plan


def test_no_python_evaluation_in_core_plans(spark, small_folder):
    r = inputs.readings(spark, small_folder)
    for df in [
        power.power_anomalies(r),
        profiling.cadence_audit(r),
        validate_batch(r, dt.date(2025, 3, 17)),
        profiling.latest_delivery(r),
    ]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fleet_moments_are_a_subquery_not_a_window(spark, small_folder):
    plan = _plan(power.power_anomalies(inputs.readings(spark, small_folder)))
    assert "Window" not in plan and "Subquery" in plan
