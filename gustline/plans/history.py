"""Watermark history and late rows, computed for all landings at once.

The watermark after landing ``d`` is the latest reading date among rows
landed on or before ``d`` that are not dated after their own landing day:
a running maximum over per-landing maxima.  The per-landing table has one
row per landing day, so its window is bounded by the calendar, not by the
data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.model import LANDED_COLUMNS
from gustline.operators.joins import materialised


def landing_watermarks(readings: DataFrame) -> DataFrame:
    """One row per landing date: the watermark after it, and the one in force before it."""
    rows = readings.select(F.to_date("landed_at").alias("landing_date"), F.to_date("timestamp").alias("d"))
    per_landing = rows.where(F.col("landing_date").isNotNull()).groupBy("landing_date").agg(
        F.max(F.when(F.col("d") <= F.col("landing_date"), F.col("d"))).alias("_latest")
    )
    running = Window.orderBy("landing_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_landing.withColumn("watermark_date", F.max("_latest").over(running)).withColumn(
        "watermark_before", F.lag("watermark_date").over(Window.orderBy("landing_date"))
    ).drop("_latest")


def watermark_after_each_landing(readings: DataFrame) -> DataFrame:
    return landing_watermarks(readings).select("landing_date", "watermark_date")


def skip_reason(date: Column, landing: Column, watermark: Column) -> Column:
    """Why a daily run skips a row of this reading date; null for a row that it loads."""
    return (
        F.when(date.isNull(), F.lit("no_timestamp"))
        .when(date > landing, F.lit("future"))
        .when(date <= watermark, F.lit("late"))
    )


def landing_log(readings: DataFrame) -> DataFrame:
    """What each daily run did: one row per landing date, also where nothing was loaded.

    Columns: landing_date, first_date (the earliest date that it added to the fact table), landed_rows, loaded_rows,
    no_timestamp, future and late (rows skipped, by reason), imputed_rows, watermark_before and watermark_after.

    Readings are counted once per landing and date; all else follows from these counts.  The rows of the
    watermark's date are copied into each missing day, and no later landing adds to them, so
    their number is that of all rows ever loaded for the date.
    """
    dates = readings.select(F.to_date("landed_at").alias("landing_date"), F.to_date("timestamp").alias("date"))
    counts = materialised(dates.where("landing_date is not null").groupBy("landing_date", "date").agg(F.count(F.lit(1)).alias("rows")))
    marks = materialised(landing_watermarks(readings))
    judged = counts.join(marks, "landing_date").withColumn("reason", skip_reason(F.col("date"), F.col("landing_date"), F.col("watermark_before")))
    loaded = F.col("reason").isNull()

    def rows(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("rows"))), F.lit(0))

    runs = judged.groupBy("landing_date", "watermark_before", F.col("watermark_date").alias("watermark_after")).agg(
        F.sum("rows").alias("landed_rows"),
        rows(loaded).alias("loaded_rows"),
        *[rows(F.col("reason") == r).alias(r) for r in ("no_timestamp", "future", "late")],
        F.min(F.when(loaded, F.col("date"))).alias("first_new"),
    )
    templates = judged.where(loaded).groupBy(F.col("date").alias("template")).agg(F.sum("rows").alias("template_rows"))
    missing = F.greatest(F.datediff("first_new", "watermark_before") - 1, F.lit(0))
    imputed = F.coalesce(F.col("template_rows") * missing, F.lit(0)).alias("imputed_rows")
    first = F.when(missing > 0, F.date_add("watermark_before", 1)).otherwise(F.col("first_new")).alias("first_date")
    return runs.join(templates, F.col("watermark_before") == F.col("template"), "left").select(
        "landing_date", first, "landed_rows", "loaded_rows", "no_timestamp", "future", "late", imputed, "watermark_before", "watermark_after"
    )


def late_rows(readings: DataFrame) -> DataFrame:
    """Rows a watermark-driven daily run skips, with the reason and the watermark in force.

    The per-landing watermark table (one row per landing day) is broadcast to
    the readings, so the readings are not shuffled.
    """
    marks = landing_watermarks(readings).select("landing_date", F.col("watermark_before").alias("watermark_date"))
    rows = readings.withColumn("_landing", F.to_date("landed_at"))
    marks = materialised(marks)
    joined = rows.join(marks, rows["_landing"] == marks["landing_date"], "left")
    reason = skip_reason(F.to_date("timestamp"), F.col("_landing"), F.col("watermark_date"))
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        *LANDED_COLUMNS, "reason", "watermark_date"
    )
