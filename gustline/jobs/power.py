"""Power statistics and anomaly jobs over landed readings.

The readings table stands in for the fact table: every row counts, repeats
included, and power is cleaned by clamping to the valid range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.jobs import inputs
from gustline.operators import power
from gustline.sources.tables import overwrite_parquet, read_back, work_folder

# Cleaned power in SQL: below the lower bound gives the lower, above the upper
# (NaN included) the upper, NULL stays NULL.
_CLEAN_POWER = """CASE WHEN power_output < (SELECT lower FROM valid_ranges WHERE measure = 'power_output')
            THEN (SELECT lower FROM valid_ranges WHERE measure = 'power_output')
          WHEN power_output > (SELECT upper FROM valid_ranges WHERE measure = 'power_output')
            THEN (SELECT upper FROM valid_ranges WHERE measure = 'power_output')
          ELSE power_output END"""

_CLEAN_SPEED = """CASE WHEN wind_speed < (SELECT lower FROM valid_ranges WHERE measure = 'wind_speed')
            THEN (SELECT lower FROM valid_ranges WHERE measure = 'wind_speed')
          WHEN wind_speed > (SELECT upper FROM valid_ranges WHERE measure = 'wind_speed')
            THEN (SELECT upper FROM valid_ranges WHERE measure = 'wind_speed')
          ELSE wind_speed END"""

_CLEAN_DIRECTION = """CASE WHEN wind_direction < (SELECT lower FROM valid_ranges WHERE measure = 'wind_direction')
            THEN CAST((SELECT lower FROM valid_ranges WHERE measure = 'wind_direction') AS INTEGER)
          WHEN wind_direction > (SELECT upper FROM valid_ranges WHERE measure = 'wind_direction')
            THEN CAST((SELECT upper FROM valid_ranges WHERE measure = 'wind_direction') AS INTEGER)
          ELSE wind_direction END"""

POWER_STATS_SQL = f"""
SELECT turbine_id, MIN(p) AS min_power, MAX(p) AS max_power, AVG(p) AS avg_power
FROM (SELECT turbine_id, {_CLEAN_POWER} AS p FROM readings) t
GROUP BY turbine_id
"""

POWER_TOTALS_AND_SPREAD_SQL = f"""
SELECT turbine_id, COUNT(p) AS po_count, SUM(p) AS po_sum, AVG(p) AS po_avg, STDDEV_SAMP(p) AS po_stddev
FROM (SELECT turbine_id, {_CLEAN_POWER} AS p FROM readings) t
GROUP BY turbine_id
"""

POWER_ANOMALIES_SQL = f"""
WITH means AS (
  SELECT turbine_id, AVG(p) AS turbine_mean
  FROM (SELECT turbine_id, {_CLEAN_POWER} AS p FROM readings) t
  GROUP BY turbine_id
), fleet AS (
  SELECT AVG(turbine_mean) AS all_mean, STDDEV_SAMP(turbine_mean) AS all_stddev FROM means
)
SELECT turbine_id, turbine_mean, all_mean, all_stddev,
       all_mean + 2 * all_stddev AS all_stddev_h2,
       all_mean - 2 * all_stddev AS all_stddev_l2,
       CAST(CASE WHEN turbine_mean > all_mean + 2 * all_stddev OR turbine_mean < all_mean - 2 * all_stddev
                 THEN 1 ELSE 0 END AS INTEGER) AS is_anomaly
FROM means, fleet
"""

DAILY_ANOMALY_FLAGS_SQL = f"""
WITH means AS (
  SELECT CAST(timestamp AS DATE) AS reading_date, turbine_id, AVG(p) AS turbine_mean
  FROM (SELECT timestamp, turbine_id, {_CLEAN_POWER} AS p FROM readings
        WHERE timestamp IS NOT NULL AND turbine_id IS NOT NULL) t
  GROUP BY 1, 2
), fleet AS (
  SELECT reading_date, AVG(turbine_mean) AS all_mean, STDDEV_SAMP(turbine_mean) AS all_stddev
  FROM means GROUP BY reading_date
)
SELECT m.reading_date, m.turbine_id, m.turbine_mean, f.all_mean, f.all_stddev,
       CAST(CASE WHEN m.turbine_mean > f.all_mean + 2 * f.all_stddev
                   OR m.turbine_mean < f.all_mean - 2 * f.all_stddev THEN 1 ELSE 0 END AS INTEGER) AS is_anomaly
FROM means m JOIN fleet f USING (reading_date)
"""

FLEET_STDDEV_PER_READING_SQL = f"""
SELECT turbine_id, timestamp, p AS power_output_cleaned, STDDEV_SAMP(p) OVER () AS fleet_stddev
FROM (SELECT turbine_id, timestamp, {_CLEAN_POWER} AS p FROM readings) t
"""

LOWEST_POWER_TURBINES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY turbine_mean, turbine_id) AS INTEGER) AS rank, turbine_id, turbine_mean, readings
FROM (SELECT turbine_id, AVG(p) AS turbine_mean, COUNT(*) AS readings
      FROM (SELECT turbine_id, {_CLEAN_POWER} AS p FROM readings WHERE turbine_id IS NOT NULL) t
      GROUP BY turbine_id) g
WHERE turbine_mean IS NOT NULL
ORDER BY turbine_mean, turbine_id
LIMIT 10
"""

TURBINE_DAILY_SUMMARY_SQL = f"""
SELECT turbine_id, CAST(timestamp AS DATE) AS reading_date, COUNT(*) AS reading_count,
       MIN(p) AS min_power, MAX(p) AS max_power, AVG(p) AS avg_power, AVG(s) AS avg_wind_speed
FROM (SELECT turbine_id, timestamp, {_CLEAN_POWER} AS p, {_CLEAN_SPEED} AS s FROM readings
      WHERE timestamp IS NOT NULL) t
GROUP BY 1, 2
"""

HOURLY_FLEET_POWER_SQL = f"""
SELECT hour_start, COUNT(*) AS turbines, SUM(hour_mean) AS fleet_power
FROM (SELECT date_trunc('hour', timestamp) AS hour_start, turbine_id, AVG(p) AS hour_mean
      FROM (SELECT timestamp, turbine_id, {_CLEAN_POWER} AS p FROM readings
            WHERE timestamp IS NOT NULL AND turbine_id IS NOT NULL) t
      GROUP BY 1, 2) h
GROUP BY hour_start
"""

POWER_CURVE_BINS_SQL = """
SELECT FLOOR(wind_speed / 0.5) * 0.5 AS bin_low, COUNT(*) AS readings, AVG(power_output) AS avg_power,
       MIN(power_output) AS min_power, MAX(power_output) AS max_power
FROM readings
WHERE isfinite(wind_speed) AND wind_speed >= 0 AND wind_speed < 30 AND isfinite(power_output)
GROUP BY 1
"""

DIRECTION_SECTOR_POWER_SQL = f"""
SELECT CAST(FLOOR(d / 30) AS INTEGER) AS sector, COUNT(*) AS readings, AVG(p) AS avg_power
FROM (SELECT {_CLEAN_DIRECTION} AS d, {_CLEAN_POWER} AS p FROM readings WHERE wind_direction IS NOT NULL) t
GROUP BY 1
"""


def power_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-turbine minimum, maximum and mean cleaned power over all readings."""
    return power.power_stats(inputs.readings(spark, folder), inputs.ranges(spark, folder))


def publish_power_stats(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Replace the statistics table (at ``location``, or a fresh job folder) and read it back."""
    location = location or work_folder(spark, "power_stats")
    overwrite_parquet(power_stats_job(spark, folder), location)
    return read_back(spark, location, ["turbine_id", "min_power", "max_power", "avg_power"])


def power_totals_and_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Per turbine: count, sum, mean and sample standard deviation of cleaned power."""
    return power.power_totals_and_spread(inputs.readings(spark, folder), inputs.ranges(spark, folder))


def power_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every turbine with its mean cleaned power, the fleet band and a 0/1 anomaly flag."""
    return power.power_anomalies(inputs.readings(spark, folder), inputs.ranges(spark, folder))


def publish_power_anomalies(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Replace the anomaly table (at ``location``, or a fresh job folder) and read it back."""
    location = location or work_folder(spark, "power_anomalies")
    overwrite_parquet(power_anomalies_job(spark, folder), location)
    cols = ["turbine_id", "turbine_mean", "all_mean", "all_stddev", "all_stddev_h2", "all_stddev_l2", "is_anomaly"]
    return read_back(spark, location, cols)


def daily_anomaly_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The two-sigma rule per day: each turbine's daily mean against that day's fleet."""
    return power.daily_anomaly_flags(inputs.readings(spark, folder), inputs.ranges(spark, folder))


def fleet_stddev_per_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with the fleet-wide sample standard deviation of cleaned power."""
    return power.fleet_stddev_per_reading(inputs.readings(spark, folder), inputs.ranges(spark, folder))


def lowest_power_turbines(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k turbines with the lowest mean cleaned power, first candidates for inspection."""
    return power.lowest_power_turbines(inputs.readings(spark, folder), inputs.ranges(spark, folder), k)


def turbine_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per turbine and day: reading count, cleaned power range and mean, mean cleaned wind speed."""
    return power.turbine_daily_summary(inputs.readings(spark, folder), inputs.ranges(spark, folder))


def hourly_fleet_power(spark: SparkSession, folder: str) -> DataFrame:
    """Per clock hour: turbines reporting and the sum of their hourly mean cleaned power."""
    return power.hourly_fleet_power(inputs.readings(spark, folder), inputs.ranges(spark, folder))


def power_curve_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Empirical power curve: raw power per half-metre-per-second wind-speed bin."""
    return power.power_curve_bins(inputs.readings(spark, folder))


def direction_sector_power(spark: SparkSession, folder: str) -> DataFrame:
    """Wind rose of production: readings and mean cleaned power per 30-degree sector."""
    return power.direction_sector_power(inputs.readings(spark, folder), inputs.ranges(spark, folder))


def approx_power_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per-turbine median and 95th percentile of cleaned power with bounded rank error."""
    return power.approx_power_percentiles(inputs.readings(spark, folder), inputs.ranges(spark, folder))


def approx_daily_active_turbines(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reporting turbines per day."""
    return power.approx_daily_active_turbines(inputs.readings(spark, folder))


def learned_power_curve_residuals(spark: SparkSession, folder: str, threshold: float = 3.0) -> DataFrame:
    """Readings producing far below a power curve learned from the clean history."""
    from gustline.operators import curve

    readings = inputs.readings(spark, folder)
    ranges = inputs.ranges(spark, folder)
    model = curve.fit_power_curve(readings, ranges)
    return curve.underperforming(readings, model, threshold)


def power_stats_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Per-turbine cleaned-power statistics written in Spark SQL over a temporary view of the readings."""
    from gustline.sources.tables import unique_table_name

    r = inputs.ranges(spark, folder).power_output
    view = unique_table_name("readings_view")
    inputs.readings(spark, folder).createOrReplaceTempView(view)
    return spark.sql(
        f"""
        SELECT turbine_id, MIN(p) AS min_power, MAX(p) AS max_power, AVG(p) AS avg_power
        FROM (SELECT turbine_id,
                     CASE WHEN power_output < {r.lower!r} THEN {r.lower!r}
                          WHEN power_output > {r.upper!r} THEN {r.upper!r}
                          ELSE power_output END AS p
              FROM {view}) t
        GROUP BY turbine_id
        """
    )
