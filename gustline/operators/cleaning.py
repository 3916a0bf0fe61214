"""Validation of a reading batch: dating, imputation of missing days, tagging, clamping.

The gap between the last loaded day and a new batch is one number for the
whole fleet.  It is computed from two global aggregates (the template's
latest timestamp and the batch's earliest) used as scalar subqueries, so no
cross join or driver round trip is needed, and the copies are generated with
``explode(sequence(1, gap))`` next to the template rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.cleaning import cleaned_columns, reading_date
from gustline.functions.time import ntz, on_day
from gustline.model import DEFAULT_RANGES, EXTRACT_COLUMNS, FACT_COLUMNS, READING_COLUMNS, ValidRanges


def with_outputdate(df: DataFrame) -> DataFrame:
    return df.withColumn("outputdate", reading_date())


def clean(df: DataFrame, ranges: ValidRanges = DEFAULT_RANGES) -> DataFrame:
    """Add the three cleaned measures; no row is dropped and the raw columns stay."""
    return df.withColumns(cleaned_columns(ranges))


def to_fact(df: DataFrame, ranges: ValidRanges = DEFAULT_RANGES, is_missing: bool | Column | None = None) -> DataFrame:
    """Readings (with or without ``is_missing``) as fact rows: dated, tagged and cleaned."""
    out = df.withColumn("outputdate", reading_date())
    if is_missing is not None:
        out = out.withColumn("is_missing", is_missing if isinstance(is_missing, Column) else F.lit(is_missing))
    return clean(out, ranges).select(*FACT_COLUMNS)


def shift_days(ts: Column, days: Column) -> Column:
    """Move a wall-clock timestamp by whole days, keeping time of day and fraction."""
    return ts + F.make_dt_interval(days=days)


def _copies(template: DataFrame, days: Column) -> DataFrame:
    """Each template row copied for offsets 1..days (none when days < 1 or NULL)."""
    offsets = F.when(days >= 1, F.sequence(F.lit(1), days)).otherwise(F.array().cast("array<int>"))
    return (
        template.select(*READING_COLUMNS, F.explode(offsets).alias("_k"))
        .withColumn("timestamp", shift_days(F.col("timestamp"), F.col("_k")))
        .withColumn("outputdate", reading_date())
        .withColumn("is_missing", F.lit(True))
        .select(*EXTRACT_COLUMNS, "is_missing")
    )


def copies_of(template: DataFrame, days: int) -> DataFrame:
    """Each template row copied for offsets 1..days, with a gap known in advance."""
    return _copies(template, F.lit(int(days)))


def fleet_gap(template: DataFrame, batch: DataFrame) -> Column:
    """Whole days between the template's latest reading and the batch's earliest, minus one."""
    last = template.select(F.max("timestamp")).scalar()
    first = batch.select(F.min("timestamp")).scalar()
    return (F.datediff(F.to_date(first), F.to_date(last)) - F.lit(1)).cast("int")


def fill_missing_days(template: DataFrame, batch: DataFrame) -> DataFrame:
    """Impute the whole days between the template day and the batch, fleet-wide.

    Every template row (repeats kept) is copied ``k = 1..gap`` days later with
    its raw measures and ``is_missing`` true.  Empty when the batch follows
    the template directly or either side is empty.  Gaps inside the batch and
    single-turbine outages are not filled.
    """
    return _copies(template, fleet_gap(template, batch))


def fill_missing_days_per_turbine(readings: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Impute each turbine's missing days between two of its reading days by repeating the earlier one.

    Per turbine the distinct reading dates form a short series (bounded by the
    period), so ``lead`` over them is cheap; the rows of each day that
    precedes a hole are then joined to that hole's length and exploded.
    """
    rows = readings.where(F.col("turbine_id").isNotNull()).withColumn("outputdate", reading_date())
    rows = rows.where(F.col("outputdate").between(F.lit(start), F.lit(end)))
    days = rows.select("turbine_id", "outputdate").distinct()
    nxt = F.lead("outputdate").over(Window.partitionBy("turbine_id").orderBy("outputdate"))
    holes = (
        days.withColumn("_missing", F.datediff(nxt, F.col("outputdate")) - F.lit(1))
        .where(F.col("_missing") >= 1)
    )
    template = rows.join(holes, ["turbine_id", "outputdate"])
    return _copies(template, F.col("_missing").cast("int"))


def validate_batch(
    readings: DataFrame,
    watermark: dt.date | None,
    ranges: ValidRanges = DEFAULT_RANGES,
    template: DataFrame | None = None,
) -> DataFrame:
    """New rows dated after the watermark, plus imputed copies of the watermark day, cleaned.

    ``template`` is the stored data of the watermark day (the fact table's
    rows of that date); by default the readings' own rows of that day.  On a
    first run (no watermark) every dated row is new and nothing is imputed.
    """
    dated = readings.withColumn("outputdate", reading_date())
    if watermark is None:
        batch = dated.where(F.col("outputdate").isNotNull()).withColumn("is_missing", F.lit(False))
        return clean(batch, ranges).select(*FACT_COLUMNS)
    after = F.col("timestamp") >= ntz(watermark + dt.timedelta(days=1))
    new = dated.where(after).withColumn("is_missing", F.lit(False))
    if template is None:
        template = dated.where(on_day(watermark))
    copies = fill_missing_days(template, new)
    batch = new.select(*EXTRACT_COLUMNS, "is_missing").unionByName(copies)
    return clean(batch, ranges).select(*FACT_COLUMNS)
