"""Approximate queries against exact brute-force answers on the test tables."""

import math

import pytest
from pyspark.sql import functions as F

from gustline.jobs import inputs
from gustline.operators import power


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_active_turbines_within_bound(spark, data_root, scale):
    readings = inputs.readings(spark, f"{data_root}/{scale}")
    approx = power.approx_daily_active_turbines(readings)
    exact = (
        readings.where(F.col("timestamp").isNotNull() & F.col("turbine_id").isNotNull())
        .groupBy(F.to_date("timestamp").alias("reading_date"))
        .agg(F.count_distinct("turbine_id").alias("exact"))
    )
    rows = approx.join(exact, "reading_date", "full").collect()
    assert all(r["turbines"] is not None and r["exact"] is not None for r in rows)
    within = [abs(r["turbines"] - r["exact"]) <= 0.05 * r["exact"] for r in rows]
    assert sum(within) >= 0.95 * len(rows)
    assert all(r["turbines"] == r["exact"] for r in rows if r["exact"] < 100)


def test_power_percentiles_rank_error(spark, data_root):
    readings = inputs.readings(spark, f"{data_root}/sf0.01")
    approx = {r["turbine_id"]: r for r in power.approx_power_percentiles(readings).collect()}
    cleaned = power.with_cleaned_power(readings.where(F.col("turbine_id").isNotNull()))
    per = cleaned.where(F.col("power_output_cleaned").isNotNull()).groupBy("turbine_id").agg(
        F.sort_array(F.collect_list("power_output_cleaned")).alias("v")
    )
    for r in per.collect():
        values, n = r["v"], len(r["v"])
        got = approx[r["turbine_id"]]
        assert got["n"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
