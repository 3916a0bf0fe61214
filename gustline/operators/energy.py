"""Energy produced by each turbine, and lost while it was silent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.cleaning import cleaned_power, reading_date
from gustline.functions.time import hour_start
from gustline.model import DEFAULT_RANGES, ValidRanges
from gustline.operators.joins import materialised


def _months(start: dt.date, end: dt.date) -> list[tuple[dt.date, int]]:
    """The first day of every month of a period, and how many of its hours lie within the period."""
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    return [(m, 24 * sum(d.replace(day=1) == m for d in days)) for m in sorted({d.replace(day=1) for d in days})]


def energy_losses(readings: DataFrame, start: dt.date, end: dt.date, ranges: ValidRanges = DEFAULT_RANGES) -> DataFrame:
    """Per turbine and month from ``start`` to ``end``: energy produced, silent hours, and energy lost in them.

    A turbine's mean cleaned power in a clock hour is what it produced in that hour.  In an hour without one it
    lost the mean of the turbines that have one.  That is what the fleet's mean hours of the month add up to, less those in
    which the turbine reported, so no table of all turbines and hours is needed.  Turbines with any reading in the period have a row for each of its months.
    """
    dated = readings.where(F.col("turbine_id").isNotNull() & reading_date().between(F.lit(start), F.lit(end)))
    month = F.trunc(F.to_date("hour"), "month").alias("month")
    hours = materialised(dated.groupBy("turbine_id", hour_start("timestamp").alias("hour")).agg(F.avg(cleaned_power(ranges)).alias("power")))
    fleet = materialised(hours.groupBy("hour").agg(F.avg("power").alias("fleet_power")).where("fleet_power is not null"))
    produced = (
        hours.where("power is not null")
        .join(fleet, "hour")
        .groupBy("turbine_id", month)
        .agg(F.sum("power").alias("produced"), F.count(F.lit(1)).alias("reported"), F.sum("fleet_power").alias("fleet_reported"))
    )
    spark = readings.sparkSession
    months = spark.createDataFrame(_months(start, end), "month date, hours long").join(fleet.groupBy(month).agg(F.sum("fleet_power").alias("fleet")), "month", "left")
    per_month = [F.struct(F.lit(r["month"]).alias("month"), F.lit(r["hours"]).alias("hours"), F.lit(r["fleet"] or 0.0).alias("fleet")) for r in months.collect()]
    turbines = hours.select("turbine_id").distinct().select("turbine_id", F.inline(F.array(*per_month)))
    silent = F.col("hours") - F.coalesce("reported", F.lit(0))
    lost = F.when(silent > 0, F.greatest(F.col("fleet") - F.coalesce("fleet_reported", F.lit(0.0)), F.lit(0.0))).otherwise(0.0)
    return turbines.join(produced, ["turbine_id", "month"], "left").select(
        "turbine_id", "month", F.coalesce("produced", F.lit(0.0)).alias("produced_mwh"), silent.cast("long").alias("silent_hours"), lost.alias("lost_mwh")
    )
