"""History rebuilds as single Spark plans, equal to running the batches one by one.

Replaying years of landings through the daily runner costs a handful of
Spark jobs per landing.  The same final fact table follows in closed form,
because of how the watermark moves:

* the watermark after landing ``d`` is a running maximum of per-landing
  maxima (rows not dated after their own landing day), so it is known for
  every landing at once;
* a landing's new rows are dated after the watermark in force, and imputed
  copies fall strictly between it and the landing's first new date, while
  every stored row is dated at or before it, so the insert-only append never
  rejects one of them;
* the template day of a landing is therefore the set of rows loaded at the
  watermark date.

With a lookback, late rows dated up to ``L`` days before the watermark are
also offered; a key then keeps the rows of the earliest landing that offered
it, copies counting as offered by the landing that imputed them.

The per-landing table has one row per landing day, so it is broadcast (after
a size check); the readings are scanned once and shuffled only where rows
are grouped by key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.cleaning import reading_date
from gustline.model import DEFAULT_RANGES, EXTRACT_COLUMNS, FACT_COLUMNS, KEY_COLUMNS, READING_COLUMNS, ValidRanges
from gustline.operators.cleaning import clean, shift_days
from gustline.operators.joins import materialised
from gustline.plans.history import landing_watermarks


def _copies(template: DataFrame, gap: str) -> DataFrame:
    offsets = F.when(F.col(gap) >= 1, F.sequence(F.lit(1), F.col(gap))).otherwise(F.array().cast("array<int>"))
    return (
        template.select(*READING_COLUMNS, "_landing", F.explode(offsets).alias("_k"))
        .withColumn("timestamp", shift_days(F.col("timestamp"), F.col("_k")))
        .withColumn("outputdate", reading_date())
        .withColumn("is_missing", F.lit(True))
        .drop("_k")
    )


def replay_landings(
    readings: DataFrame,
    ranges: ValidRanges = DEFAULT_RANGES,
    lookback_days: int = 0,
    until: dt.date | None = None,
) -> DataFrame:
    """The fact table after running every daily landing (up to ``until``) in order."""
    marks = landing_watermarks(readings).select(
        F.col("landing_date").alias("_landing"), F.col("watermark_before").alias("_wprev")
    )
    if until is not None:
        marks = marks.where(F.col("_landing") <= F.lit(until))
        readings = readings.where(F.to_date("landed_at") <= F.lit(until))
    rows = readings.withColumn("_landing", F.to_date("landed_at")).withColumn("outputdate", reading_date())
    rows = rows.join(materialised(marks), "_landing")
    low = F.date_sub(F.col("_wprev"), lookback_days)
    eligible = rows.where(
        F.col("timestamp").isNotNull()
        & (F.col("outputdate") <= F.col("_landing"))
        & (F.col("_wprev").isNull() | (F.col("outputdate") > low))
    )
    after = eligible.where(F.col("_wprev").isNull() | (F.col("outputdate") > F.col("_wprev")))
    gaps = (
        after.where(F.col("_wprev").isNotNull())
        .groupBy("_landing", "_wprev")
        .agg((F.datediff(F.min("outputdate"), F.col("_wprev")) - F.lit(1)).alias("_gap"))
        .where(F.col("_gap") >= 1)
    )
    if lookback_days == 0:
        template = after.select(*READING_COLUMNS, "outputdate")
        real = after.withColumn("is_missing", F.lit(False)).select(*EXTRACT_COLUMNS, "is_missing")
    else:
        first_offer = Window.partitionBy(*KEY_COLUMNS)
        kept = eligible.withColumn("_first", F.min("_landing").over(first_offer)).where(
            F.col("_landing") == F.col("_first")
        )
        template = kept.select(*READING_COLUMNS, "outputdate", F.col("_landing").alias("_from"))
        real = kept
    g = materialised(gaps).alias("g")
    t = template.alias("t")
    on = F.col("t.outputdate") == F.col("g._wprev")
    if lookback_days != 0:
        on = on & (F.col("t._from") < F.col("g._landing"))
    joined = t.join(g, on).select(*[F.col(f"t.{c}") for c in READING_COLUMNS], "g._landing", "g._gap")
    copies = _copies(joined, "_gap")
    if lookback_days == 0:
        out = real.unionByName(copies.select(*EXTRACT_COLUMNS, "is_missing"))
    else:
        offered = real.withColumn("is_missing", F.lit(False)).select(*EXTRACT_COLUMNS, "is_missing", "_landing")
        offered = offered.unionByName(copies.select(*EXTRACT_COLUMNS, "is_missing", "_landing"))
        first_offer = Window.partitionBy(*KEY_COLUMNS)
        out = offered.withColumn("_first", F.min("_landing").over(first_offer)).where(
            F.col("_landing") == F.col("_first")
        )
    return clean(out.select(*EXTRACT_COLUMNS, "is_missing"), ranges).select(*FACT_COLUMNS)


def replay_days(readings: DataFrame, start: dt.date, end: dt.date, ranges: ValidRanges = DEFAULT_RANGES) -> DataFrame:
    """The fact table after loading reading dates ``start..end`` one day at a time.

    Each non-empty day follows the previous non-empty day, whose rows are
    copied into the empty days between them.
    """
    rows = readings.withColumn("outputdate", reading_date()).where(
        F.col("outputdate").between(F.lit(start), F.lit(end))
    )
    days = rows.select("outputdate").distinct()
    nxt = F.lead("outputdate").over(Window.orderBy("outputdate"))
    holes = days.withColumn("_gap", F.datediff(nxt, F.col("outputdate")) - F.lit(1)).where(F.col("_gap") >= 1)
    template = rows.join(materialised(holes), "outputdate").withColumn("_landing", F.lit(None).cast("date"))
    copies = _copies(template, "_gap").select(*EXTRACT_COLUMNS, "is_missing")
    real = rows.withColumn("is_missing", F.lit(False)).select(*EXTRACT_COLUMNS, "is_missing")
    return clean(real.unionByName(copies), ranges).select(*FACT_COLUMNS)
