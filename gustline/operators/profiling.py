"""Profiles and quality checks of raw readings.

Each check is one aggregation (or one window over bounded groups), so it
reads the columns it needs once and combines partial results per task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.cleaning import cleaned_columns, hours_between, out_of_range, reading_date, seconds_between
from gustline.functions.time import hour_start, on_day, whole_second
from gustline.model import DEFAULT_RANGES, LANDED_COLUMNS, MEASURES, ValidRanges
from gustline.operators.joins import materialised
from gustline.operators.sequence import with_previous


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def range_profile(readings: DataFrame) -> DataFrame:
    """Row count and smallest and largest value of each raw measure (NaN ranks highest)."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for m in MEASURES:
        aggs += [F.min(m).alias(f"min_{m}"), F.max(m).alias(f"max_{m}")]
    return readings.agg(*aggs)


def range_violations(readings: DataFrame, ranges: ValidRanges = DEFAULT_RANGES) -> DataFrame:
    """Per measure: raw values below, above and missing, and cleaned values still outside.

    One pass computes all twelve counts; ``stack`` turns them into one row per
    measure.
    """
    clean = cleaned_columns(ranges)
    aggs = []
    for m in MEASURES:
        r = ranges.of(m)
        c, cc = F.col(m), clean[f"{m}_cleaned"]
        aggs += [
            _count_if(c < F.lit(r.lower)).alias(f"{m}_below"),
            _count_if(c > F.lit(r.upper)).alias(f"{m}_above"),
            _count_if(c.isNull()).alias(f"{m}_nulls"),
            _count_if(out_of_range(cc, r.lower, r.upper)).alias(f"{m}_cleaned_outside"),
        ]
    counts = readings.agg(*aggs)
    parts = ", ".join(
        f"'{m}', `{m}_below`, `{m}_above`, `{m}_nulls`, `{m}_cleaned_outside`" for m in MEASURES
    )
    return counts.selectExpr(f"stack({len(MEASURES)}, {parts}) AS (measure, below, above, nulls, cleaned_outside)")


def turbine_range_violations(readings: DataFrame, ranges: ValidRanges = DEFAULT_RANGES) -> DataFrame:
    """Per turbine: rows with each measure out of range, rows missing a measure, and the bad share."""
    outs = {m: out_of_range(m, ranges.of(m).lower, ranges.of(m).upper) for m in MEASURES}
    missing = reduce(lambda a, b: a | b, [F.col(m).isNull() for m in MEASURES])
    bad = reduce(lambda a, b: a | b, outs.values()) | missing
    agg = readings.groupBy("turbine_id").agg(
        F.count(F.lit(1)).alias("reading_count"),
        _count_if(outs["wind_speed"]).alias("speed_out"),
        _count_if(outs["wind_direction"]).alias("direction_out"),
        _count_if(outs["power_output"]).alias("power_out"),
        _count_if(missing).alias("any_missing"),
        _count_if(bad).alias("_bad"),
    )
    return agg.withColumn("bad_share", F.col("_bad") / F.col("reading_count")).drop("_bad")


def daily_reading_counts(readings: DataFrame) -> DataFrame:
    """Readings per turbine per calendar day; a day without readings has no row."""
    return readings.groupBy("turbine_id", reading_date().alias("reading_date")).agg(
        F.count(F.lit(1)).alias("reading_count")
    )


def day_filter(day: dt.date, ts: str = "timestamp") -> Column:
    """Rows of one calendar day, as a range on the timestamp so that Parquet can skip row groups."""
    return on_day(day, ts)


def day_drilldown(readings: DataFrame, day: dt.date) -> DataFrame:
    """All readings of one day in turbine and time order."""
    return (
        readings.where(day_filter(day))
        .select("turbine_id", "timestamp", "wind_speed", "wind_direction", "power_output", "file_name")
        .orderBy("turbine_id", "timestamp")
    )


def _whole_seconds(c: Column) -> Column:
    return whole_second(c)


def cadence_audit(readings: DataFrame, expected_hours: float = 1.0) -> DataFrame:
    """Readings that do not follow the previous reading of the same turbine and day by exactly an hour.

    The series restarts each day, so a day's first reading is never reported;
    a repeated timestamp is reported with ``diff_hrs`` 0.  Readings without a timestamp have no place in it.
    """
    dated = readings.where(F.col("timestamp").isNotNull())
    rows = dated.select("turbine_id", "timestamp", reading_date().alias("_day"))
    rows = with_previous(rows, ["turbine_id", "_day"], "timestamp", "prev_ts")
    diff = seconds_between(_whole_seconds(F.col("timestamp")), _whole_seconds(F.col("prev_ts"))) / F.lit(3600.0)
    return (
        rows.withColumn("diff_hrs", diff)
        .where(F.col("diff_hrs").isNotNull() & (F.col("diff_hrs") != F.lit(expected_hours)))
        .select("turbine_id", "timestamp", "prev_ts", "diff_hrs")
    )


def _in_period(start: dt.date, end: dt.date) -> Column:
    d = reading_date()
    return F.col("turbine_id").isNotNull() & d.between(F.lit(start), F.lit(end))


def data_completeness(readings: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per turbine and day, hourly slots with a reading, slots without, and surplus readings.

    Every date between a turbine's first and last reading date in the period
    gets a row, also dates without readings.
    """
    rows = readings.where(_in_period(start, end)).select(
        "turbine_id", reading_date().alias("reading_date"), F.hour("timestamp").alias("_hour")
    )
    slot = F.call_function("shiftleft", F.lit(1), F.col("_hour"))  # one bit for each hour of the day
    per_day = rows.groupBy("turbine_id", "reading_date").agg(
        F.bit_count(F.bit_or(slot)).cast("int").alias("present_hours"), F.count(F.lit(1)).alias("_rows")
    )
    spans = per_day.groupBy("turbine_id").agg(F.min("reading_date").alias("_a"), F.max("reading_date").alias("_b"))
    calendar = spans.select("turbine_id", F.explode(F.sequence("_a", "_b")).alias("reading_date"))
    return (
        calendar.join(per_day, ["turbine_id", "reading_date"], "left")
        .select(
            "turbine_id",
            "reading_date",
            F.coalesce("present_hours", F.lit(0)).alias("present_hours"),
            (F.lit(24) - F.coalesce("present_hours", F.lit(0))).cast("int").alias("missing_hours"),
            (F.coalesce("_rows", F.lit(0)) - F.coalesce("present_hours", F.lit(0))).cast("bigint").alias("surplus"),
        )
    )


def turbine_availability(readings: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per turbine, the share of the period's hourly slots holding at least one reading."""
    slots = ((end - start).days + 1) * 24
    hours = (
        readings.where(_in_period(start, end))
        .select("turbine_id", hour_start("timestamp").alias("_slot"))
        .groupBy("turbine_id", "_slot")
        .agg(F.lit(1).alias("_one"))
    )
    return hours.groupBy("turbine_id").agg(F.count(F.lit(1)).alias("hours_with_data")).withColumn(
        "availability", F.col("hours_with_data") / F.lit(float(slots))
    )


def outage_periods(readings: DataFrame, start: dt.date, end: dt.date, min_gap_hours: float = 3.0) -> DataFrame:
    """Each turbine's silences longer than ``min_gap_hours`` between consecutive distinct timestamps.

    Two readings in the same clock hour are less than an hour apart, so with a
    threshold of an hour or more a silence can only lie between the last
    reading of one non-empty hour and the first of the next.  Each
    (turbine, hour) is therefore collapsed to its first and last timestamp
    before the per-turbine ``lag``: that window sees at most one row per
    hour of the period, however many readings a high-rate logger sends.
    """
    rows = readings.where(_in_period(start, end)).select("turbine_id", "timestamp")
    if min_gap_hours < 1.0:
        seq = with_previous(rows.distinct(), ["turbine_id"], "timestamp", "last_seen", bucket="day")
        gap = hours_between(F.col("timestamp"), F.col("last_seen"))
        return seq.where(gap > F.lit(float(min_gap_hours))).select(
            "turbine_id", "last_seen", F.col("timestamp").alias("next_seen"), gap.alias("gap_hours")
        )
    hours = rows.groupBy("turbine_id", hour_start("timestamp").alias("_hour")).agg(
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")
    )
    w = Window.partitionBy("turbine_id").orderBy("_hour")
    seq = hours.withColumn("last_seen", F.lag("_last").over(w))
    gap = hours_between(F.col("_first"), F.col("last_seen"))
    return seq.where(gap > F.lit(float(min_gap_hours))).select(
        "turbine_id", "last_seen", F.col("_first").alias("next_seen"), gap.alias("gap_hours")
    )


def fleet_gap_days(readings: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Runs of consecutive days in ``[start, end]`` on which no reading of any turbine falls.

    The present dates are a distinct aggregate (one row per date); the
    calendar and the gaps-and-islands window are bounded by the period.
    """
    spark = readings.sparkSession
    present = readings.select(reading_date().alias("d")).where(F.col("d").between(F.lit(start), F.lit(end))).distinct()
    calendar = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("d"))
    gaps = calendar.join(present, "d", "left_anti")
    island = F.date_sub(F.col("d"), F.row_number().over(Window.orderBy("d")).cast("int"))
    return (
        gaps.withColumn("_island", island)
        .groupBy("_island")
        .agg(F.min("d").alias("gap_start"), F.max("d").alias("gap_end"), F.count(F.lit(1)).cast("int").alias("days"))
        .drop("_island")
    )


def duplicate_keys(readings: DataFrame) -> DataFrame:
    """Reading keys delivered more than once: copies, distinct versions, landing span and files.

    Versions compare (wind_speed, wind_direction, power_output) as a struct, so
    NULL equals NULL and NaN equals NaN.  Rows are first narrowed to keys
    with at least two copies (a count over each key's few rows), so the
    distinct aggregates, which expand their input, only see repeated keys.
    """
    version = F.struct("wind_speed", "wind_direction", "power_output")
    per_key = Window.partitionBy("timestamp", "turbine_id")
    repeated = (
        readings.select("timestamp", "turbine_id", version.alias("_v"), "landed_at", "file_name")
        .withColumn("_copies", F.count(F.lit(1)).over(per_key))
        .where(F.col("_copies") >= 2)
    )
    return repeated.groupBy("timestamp", "turbine_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("_v").alias("versions"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.count_distinct("file_name").alias("files"),
    )


def latest_delivery(readings: DataFrame) -> DataFrame:
    """One row per reading key: the latest delivered.

    Ties on ``landed_at`` go to the greatest file name, then the greatest
    power, speed and direction; struct ordering puts NULL lowest and NaN
    highest.  ``max`` of a struct is an ordinary aggregate with map-side
    partial results, so repeated keys never gather in one place.
    """
    ranked = F.struct("landed_at", "file_name", "power_output", "wind_speed", "wind_direction")
    best = readings.groupBy("timestamp", "turbine_id").agg(F.max(ranked).alias("_best"))
    return best.select(
        "timestamp",
        "turbine_id",
        "_best.wind_speed",
        "_best.wind_direction",
        "_best.power_output",
        "_best.file_name",
        "_best.landed_at",
    )


def misdated(readings: DataFrame, max_age_days: int = 30) -> DataFrame:
    """Readings dated after their file landed, or more than ``max_age_days`` before it."""
    after = F.col("timestamp") > F.col("landed_at")
    too_old = F.col("timestamp") < F.col("landed_at") - F.make_dt_interval(days=F.lit(max_age_days))
    reason = F.when(after, F.lit("after_landing")).when(too_old, F.lit("too_old"))
    return readings.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*LANDED_COLUMNS, "reason")


def landed_file_summary(readings: DataFrame) -> DataFrame:
    """Per landed file: rows, turbines, reading time range, landing time and delay."""
    agg = readings.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("turbine_id").alias("turbine_count"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.min("landed_at").alias("landed_at"),
    )
    return agg.withColumns(
        {
            "delay_hours": hours_between(F.col("landed_at"), F.col("last_ts")),
            "readable": F.col("file_name").endswith(".csv"),
        }
    )


# Rank accuracy of the quantile sketch that brackets an exact quantile.
QUANTILE_ACCURACY = 100_000


def _finite_values(readings: DataFrame) -> DataFrame:
    long = readings.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in MEASURES])
        ).alias("x")
    ).select("x.measure", "x.v")
    return long.where(F.col("v").isNotNull() & ~F.isnan("v") & (F.abs("v") < F.lit(float("inf"))))


def exact_quantiles(values: DataFrame, probabilities: list[float], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Nearest-rank quantiles per measure: the smallest v with at least ceil(p * n) values <= v.

    Exact without sorting a measure in one task.  A mergeable quantile
    sketch (``percentile_approx``, rank error at most n / accuracy) gives,
    per probability, two values whose ranks bracket the target rank; then
    the values below the bracket are counted and only the values inside it
    are ranked exactly.  A bracket holds about 4 n / accuracy values.
    Returns (measure, n, q0, q1, ...) with NULL quantiles when n is 0.
    """
    eps = 1.0 / accuracy
    lows = [max(p - 2 * eps, 0.0) for p in probabilities]
    highs = [min(p + 2 * eps, 1.0) for p in probabilities]
    sketch = values.groupBy("measure").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", F.array(*[F.lit(x) for x in lows + highs]), accuracy).alias("_b"),
        F.min("v").alias("_min"),
        F.max("v").alias("_max"),
    )
    k = len(probabilities)
    parts = []
    for i, p in enumerate(probabilities):
        rank = F.greatest(F.ceil(F.lit(p) * F.col("n")), F.lit(1))
        lo = F.when(F.lit(lows[i]) <= 0.0, F.col("_min")).otherwise(F.col("_b")[i])
        hi = F.when(F.lit(highs[i]) >= 1.0, F.col("_max")).otherwise(F.col("_b")[k + i])
        parts.append(sketch.select("measure", "n", F.lit(i).alias("q"), rank.alias("rank"), lo.alias("lo"), hi.alias("hi")))
    brackets = parts[0]
    for part in parts[1:]:
        brackets = brackets.unionByName(part)
    brackets = materialised(brackets)
    joined = values.join(brackets, "measure")
    below = joined.groupBy("measure", "q").agg(F.count(F.when(F.col("v") < F.col("lo"), 1)).alias("_below"))
    inside = (
        joined.where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
        .groupBy("measure", "q", "v")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    w = Window.partitionBy("measure", "q").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = inside.join(below, ["measure", "q"]).withColumn("_cum", F.col("_below") + F.sum("c").over(w))
    found = ranked.join(brackets.select("measure", "q", "rank"), ["measure", "q"]).groupBy("measure", "q").agg(
        F.min(F.when(F.col("_cum") >= F.col("rank"), F.col("v"))).alias("value")
    )
    wide = found.groupBy("measure").pivot("q", list(range(k))).agg(F.first("value"))
    counts = sketch.select("measure", "n")
    return counts.join(wide, "measure", "left").select(
        "measure", "n", *[F.col(str(i)).alias(f"q{i}") for i in range(k)]
    )


def derive_bounds(readings: DataFrame, p_low: float = 0.01, p_high: float = 0.99) -> DataFrame:
    """Valid ranges proposed from nearest-rank quantiles of the finite values of each measure."""
    spark = readings.sparkSession
    q = exact_quantiles(_finite_values(readings), [p_low, p_high])
    names = spark.createDataFrame([(m,) for m in MEASURES], "measure string")
    return names.join(q, "measure", "left").select(
        "measure",
        F.col("q0").alias("lower"),
        F.col("q1").alias("upper"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )
