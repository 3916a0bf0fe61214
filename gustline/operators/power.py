"""Per-turbine power statistics and fleet-relative anomaly flags.

All aggregates use cleaned power (``power_output`` clamped to its valid
range) and skip NULLs.  Turbine-level results are small (one row per
turbine), but the readings behind them are not, so every aggregate is a
``groupBy`` with map-side partial aggregation; fleet-wide moments are scalar
subqueries, computed once and inlined as literals instead of collecting the
fleet into one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.cleaning import clamp, cleaned_columns, reading_date
from gustline.functions.time import hour_start
from gustline.model import DEFAULT_RANGES, ValidRanges
from gustline.operators.joins import materialised


def with_cleaned_power(readings: DataFrame, ranges: ValidRanges = DEFAULT_RANGES) -> DataFrame:
    r = ranges.power_output
    return readings.withColumn("power_output_cleaned", clamp("power_output", r.lower, r.upper))


def power_stats(readings: DataFrame, ranges: ValidRanges = DEFAULT_RANGES, key: str = "turbine_id") -> DataFrame:
    """Minimum, maximum and mean cleaned power per turbine (NULL turbine is one group)."""
    p = F.col("power_output_cleaned")
    return (
        with_cleaned_power(readings, ranges)
        .groupBy(key)
        .agg(F.min(p).alias("min_power"), F.max(p).alias("max_power"), F.avg(p).alias("avg_power"))
    )


def power_totals_and_spread(readings: DataFrame, ranges: ValidRanges = DEFAULT_RANGES) -> DataFrame:
    """Count, sum, mean and sample standard deviation of cleaned power per turbine."""
    p = F.col("power_output_cleaned")
    return (
        with_cleaned_power(readings, ranges)
        .groupBy("turbine_id")
        .agg(
            F.count(p).alias("po_count"),
            F.sum(p).alias("po_sum"),
            F.avg(p).alias("po_avg"),
            F.stddev_samp(p).alias("po_stddev"),
        )
    )


def turbine_means(readings: DataFrame, ranges: ValidRanges = DEFAULT_RANGES, by: list[str] | None = None) -> DataFrame:
    """Mean cleaned power per turbine (and per any extra grouping columns)."""
    keys = (by or []) + ["turbine_id"]
    return with_cleaned_power(readings, ranges).groupBy(*keys).agg(F.avg("power_output_cleaned").alias("turbine_mean"))


def flag_two_sigma(mean: Column, all_mean: Column, all_stddev: Column, sigmas: float = 2.0) -> dict[str, Column]:
    """Band columns and the 0/1 flag: strictly outside ``all_mean +/- sigmas * all_stddev``."""
    high = all_mean + F.lit(sigmas) * all_stddev
    low = all_mean - F.lit(sigmas) * all_stddev
    flag = F.when((mean > high) | (mean < low), F.lit(1)).otherwise(F.lit(0)).cast("int")
    return {"all_stddev_h2": high, "all_stddev_l2": low, "is_anomaly": flag}


def anomalies_from_means(means: DataFrame, sigmas: float = 2.0) -> DataFrame:
    """Flag turbines whose mean lies outside the fleet's band.

    ``all_mean`` is the unweighted mean of the turbine means and
    ``all_stddev`` their sample standard deviation; each turbine counts
    towards its own baseline.  Both come from one global aggregate, run as a
    scalar subquery, so no window collects the fleet into one partition.
    """
    moments = means.select(
        F.struct(F.avg("turbine_mean").alias("m"), F.stddev_samp("turbine_mean").alias("s")).alias("fleet")
    ).scalar()
    flagged = means.select(
        "turbine_id",
        "turbine_mean",
        moments.getField("m").alias("all_mean"),
        moments.getField("s").alias("all_stddev"),
    )
    bands = flag_two_sigma(F.col("turbine_mean"), F.col("all_mean"), F.col("all_stddev"), sigmas)
    return flagged.withColumns(bands).select(
        "turbine_id", "turbine_mean", "all_mean", "all_stddev", "all_stddev_h2", "all_stddev_l2", "is_anomaly"
    )


def power_anomalies(readings: DataFrame, ranges: ValidRanges = DEFAULT_RANGES, sigmas: float = 2.0) -> DataFrame:
    """Every turbine with its mean cleaned power and two-sigma fleet flag."""
    return anomalies_from_means(turbine_means(readings, ranges), sigmas)


def daily_anomaly_flags(readings: DataFrame, ranges: ValidRanges = DEFAULT_RANGES, sigmas: float = 2.0) -> DataFrame:
    """The two-sigma rule applied per day: each turbine's daily mean against that day's fleet.

    Per-day moments are a second small aggregate joined back on the date; the
    per-(date, turbine) means are already one row per turbine-day, so the
    join's build side is bounded by the number of days.
    """
    rows = readings.where(F.col("timestamp").isNotNull() & F.col("turbine_id").isNotNull()).withColumn(
        "reading_date", reading_date()
    )
    means = turbine_means(rows, ranges, by=["reading_date"])
    moments = means.groupBy("reading_date").agg(
        F.avg("turbine_mean").alias("all_mean"), F.stddev_samp("turbine_mean").alias("all_stddev")
    )
    bands = flag_two_sigma(F.col("turbine_mean"), F.col("all_mean"), F.col("all_stddev"), sigmas)
    return (
        means.join(moments, "reading_date")
        .withColumn("is_anomaly", bands["is_anomaly"])
        .select("reading_date", "turbine_id", "turbine_mean", "all_mean", "all_stddev", "is_anomaly")
    )


def fleet_stddev_per_reading(readings: DataFrame, ranges: ValidRanges = DEFAULT_RANGES) -> DataFrame:
    """Every reading with the sample standard deviation of cleaned power over the whole fleet.

    The deviation is one global aggregate (partial per task, merged once) used
    as a scalar subquery, so no reading moves to a single partition.
    """
    cleaned = with_cleaned_power(readings, ranges)
    fleet = cleaned.select(F.stddev_samp("power_output_cleaned")).scalar()
    return cleaned.select("turbine_id", "timestamp", "power_output_cleaned", fleet.alias("fleet_stddev"))


def lowest_power_turbines(readings: DataFrame, ranges: ValidRanges = DEFAULT_RANGES, k: int = 10) -> DataFrame:
    """The ``k`` turbines with the lowest mean cleaned power, ranked 1..k.

    The limit is the feature here: a top-k report.  Spark plans it as
    per-task top-k then one merge of at most ``k`` rows per task.
    """
    p = F.col("power_output_cleaned")
    per_turbine = (
        with_cleaned_power(readings.where(F.col("turbine_id").isNotNull()), ranges)
        .groupBy("turbine_id")
        .agg(F.avg(p).alias("turbine_mean"), F.count(F.lit(1)).alias("readings"))
        .where(F.col("turbine_mean").isNotNull())
    )
    top = per_turbine.orderBy("turbine_mean", "turbine_id").limit(k)
    w = Window.orderBy("turbine_mean", "turbine_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "turbine_id", "turbine_mean", "readings")


def turbine_daily_summary(readings: DataFrame, ranges: ValidRanges = DEFAULT_RANGES) -> DataFrame:
    """Per turbine and day: reading count, min/max/mean cleaned power, mean cleaned wind speed."""
    clean = cleaned_columns(ranges)
    rows = readings.where(F.col("timestamp").isNotNull()).select(
        "turbine_id",
        reading_date().alias("reading_date"),
        clean["power_output_cleaned"].alias("p"),
        clean["wind_speed_cleaned"].alias("s"),
    )
    return rows.groupBy("turbine_id", "reading_date").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.min("p").alias("min_power"),
        F.max("p").alias("max_power"),
        F.avg("p").alias("avg_power"),
        F.avg("s").alias("avg_wind_speed"),
    )


def hourly_fleet_power(readings: DataFrame, ranges: ValidRanges = DEFAULT_RANGES) -> DataFrame:
    """Per clock hour: turbines reporting and the sum of their hourly mean cleaned power.

    Two aggregations: per (hour, turbine) first, so high-rate loggers and
    repeats count once per hour, then per hour.
    """
    rows = with_cleaned_power(
        readings.where(F.col("timestamp").isNotNull() & F.col("turbine_id").isNotNull()), ranges
    ).withColumn("hour_start", hour_start("timestamp"))
    per_turbine = rows.groupBy("hour_start", "turbine_id").agg(F.avg("power_output_cleaned").alias("hour_mean"))
    return per_turbine.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("turbines"), F.sum("hour_mean").alias("fleet_power")
    )


def power_curve_bins(readings: DataFrame, bin_width: float = 0.5, max_speed: float = 30.0) -> DataFrame:
    """Empirical power curve: raw power statistics per wind-speed bin.

    Raw power is used because clamping would flatten the curve.
    """
    finite_speed = ~F.isnan("wind_speed") & (F.col("wind_speed") >= 0) & (F.col("wind_speed") < max_speed)
    finite_power = ~F.isnan("power_output") & (F.abs(F.col("power_output")) < F.lit(float("inf")))
    rows = readings.where(finite_speed & finite_power).select(
        (F.floor(F.col("wind_speed") / bin_width) * F.lit(bin_width)).cast("double").alias("bin_low"), "power_output"
    )
    return rows.groupBy("bin_low").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("power_output").alias("avg_power"),
        F.min("power_output").alias("min_power"),
        F.max("power_output").alias("max_power"),
    )


def direction_sector_power(readings: DataFrame, ranges: ValidRanges = DEFAULT_RANGES, sector_degrees: int = 30) -> DataFrame:
    """Wind rose of production: readings and mean cleaned power per direction sector."""
    clean = cleaned_columns(ranges)
    rows = readings.where(F.col("wind_direction").isNotNull()).select(
        F.floor(clean["wind_direction_cleaned"] / F.lit(sector_degrees)).cast("int").alias("sector"),
        clean["power_output_cleaned"].alias("p"),
    )
    return rows.groupBy("sector").agg(F.count(F.lit(1)).alias("readings"), F.avg("p").alias("avg_power"))


def approx_power_percentiles(
    readings: DataFrame, ranges: ValidRanges = DEFAULT_RANGES, accuracy: int = 10_000
) -> DataFrame:
    """Median and 95th percentile of cleaned power per turbine, with bounded rank error.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a
    turbine holding a third of all rows is summarised task by task; its rank
    error is at most ``1 / accuracy`` of the group size.
    """
    p = F.col("power_output_cleaned")
    rows = with_cleaned_power(readings.where(F.col("turbine_id").isNotNull()), ranges)
    return (
        rows.groupBy("turbine_id")
        .agg(
            F.count(p).alias("n"),
            F.percentile_approx(p, F.array(F.lit(0.5), F.lit(0.95)), accuracy).alias("q"),
        )
        .where(F.col("n") > 0)
        .select("turbine_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )


def approx_daily_active_turbines(readings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct reporting turbines per day, estimated with an HLL sketch.

    ``hll_sketch_agg`` builds a mergeable sketch per day task by task.  Small
    counts stay in the sketch's coupon-list mode, which is exact barring
    26-bit hash collisions; large ones have a relative standard error of
    ``1.04 / sqrt(2 ** lg_config_k)`` (0.8% at the default).
    """
    rows = readings.where(F.col("timestamp").isNotNull() & F.col("turbine_id").isNotNull())
    return rows.groupBy(reading_date().alias("reading_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("turbine_id", lg_config_k)).alias("turbines")
    )


def power_after_each_landing(readings: DataFrame, ranges: ValidRanges = DEFAULT_RANGES) -> DataFrame:
    """The statistics and anomaly tables of every daily landing at once, as of all rows landed until then.

    Each landing's rows are summed per turbine once.  Running sums give every turbine's state after every landing, also after
    those that brought nothing for it, as the fleet's band moves all the same.
    """
    landed = F.to_date("landed_at").alias("landing_date")
    p = F.col("power_output_cleaned")
    partials = {"_sum": F.sum(p), "_count": F.count(p), "_min": F.min(p), "_max": F.max(p)}
    sums = with_cleaned_power(readings, ranges).groupBy(landed, "turbine_id").agg(*[a.alias(c) for c, a in partials.items()])
    sums = materialised(sums.where("landing_date is not null"))
    calendar = sums.select("landing_date").distinct()  # a row a day
    numbered = materialised(calendar.withColumn("landing", F.row_number().over(Window.orderBy("landing_date"))))
    last = numbered.agg(F.max("landing")).scalar()
    own = Window.partitionBy("turbine_id").orderBy("landing")
    total, count = F.sum("_sum").over(own), F.sum("_count").over(own)
    until = F.coalesce(F.lead("landing").over(own) - 1, last)
    changes = sums.join(numbered, "landing_date").select(
        "turbine_id",
        "landing",
        until.alias("_until"),
        F.min("_min").over(own).alias("min_power"),
        F.max("_max").over(own).alias("max_power"),
        F.when(count > 0, total / count).alias("turbine_mean"),
    )
    states = changes.withColumn("landing", F.explode(F.sequence("landing", "_until"))).drop("_until")
    moments = states.groupBy("landing").agg(F.avg("turbine_mean").alias("all_mean"), F.stddev_samp("turbine_mean").alias("all_stddev"))
    bands = flag_two_sigma(F.col("turbine_mean"), F.col("all_mean"), F.col("all_stddev"))
    return states.join(materialised(moments.join(numbered, "landing")), "landing").withColumns(bands).drop("landing")


def anomaly_flag_changes(readings: DataFrame, ranges: ValidRanges = DEFAULT_RANGES) -> DataFrame:
    """Turbines whose anomaly flag after a daily landing differs from that after the landing before.

    Turbines count as unflagged before their first row.
    """
    before = F.lag("is_anomaly", 1, 0).over(Window.partitionBy("turbine_id").orderBy("landing_date"))
    changes = power_after_each_landing(readings, ranges).withColumn("_before", before).where("is_anomaly != _before")
    return changes.select("landing_date", "turbine_id", "turbine_mean", "all_mean", "all_stddev", "is_anomaly")
