"""Data-quality and profiling jobs over landed readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gustline.jobs import inputs
from gustline.jobs.power import _CLEAN_DIRECTION, _CLEAN_POWER, _CLEAN_SPEED
from gustline.operators import profiling
from gustline.sources.tables import overwrite_parquet, work_folder

# Period covered by the landed readings, used by the calendar-based checks.
PERIOD_START = dt.date(2025, 3, 1)
PERIOD_END = dt.date(2025, 4, 29)
DRILLDOWN_DAY = dt.date(2025, 3, 30)

RANGE_PROFILE_SQL = """
SELECT COUNT(*) AS row_count,
       MIN(wind_speed) AS min_wind_speed, MAX(wind_speed) AS max_wind_speed,
       MIN(wind_direction) AS min_wind_direction, MAX(wind_direction) AS max_wind_direction,
       MIN(power_output) AS min_power_output, MAX(power_output) AS max_power_output
FROM readings
"""


def _violations_sql(measure: str, cleaned: str) -> str:
    lo = f"(SELECT lower FROM valid_ranges WHERE measure = '{measure}')"
    hi = f"(SELECT upper FROM valid_ranges WHERE measure = '{measure}')"
    return f"""SELECT '{measure}' AS measure,
       COUNT(*) FILTER (WHERE {measure} < {lo}) AS below,
       COUNT(*) FILTER (WHERE {measure} > {hi}) AS above,
       COUNT(*) FILTER (WHERE {measure} IS NULL) AS nulls,
       COUNT(*) FILTER (WHERE ({cleaned}) < {lo} OR ({cleaned}) > {hi}) AS cleaned_outside
FROM readings"""


COUNT_RANGE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [
        _violations_sql("wind_speed", _CLEAN_SPEED),
        _violations_sql("wind_direction", _CLEAN_DIRECTION),
        _violations_sql("power_output", _CLEAN_POWER),
    ]
)


def _out_sql(measure: str) -> str:
    lo = f"(SELECT lower FROM valid_ranges WHERE measure = '{measure}')"
    hi = f"(SELECT upper FROM valid_ranges WHERE measure = '{measure}')"
    return f"COALESCE({measure} < {lo} OR {measure} > {hi}, false)"


TURBINE_RANGE_VIOLATIONS_SQL = f"""
SELECT turbine_id, COUNT(*) AS reading_count,
       COUNT(*) FILTER (WHERE {_out_sql('wind_speed')}) AS speed_out,
       COUNT(*) FILTER (WHERE {_out_sql('wind_direction')}) AS direction_out,
       COUNT(*) FILTER (WHERE {_out_sql('power_output')}) AS power_out,
       COUNT(*) FILTER (WHERE wind_speed IS NULL OR wind_direction IS NULL OR power_output IS NULL) AS any_missing,
       CAST(COUNT(*) FILTER (WHERE {_out_sql('wind_speed')} OR {_out_sql('wind_direction')} OR {_out_sql('power_output')}
             OR wind_speed IS NULL OR wind_direction IS NULL OR power_output IS NULL) AS DOUBLE) / COUNT(*) AS bad_share
FROM readings
GROUP BY turbine_id
"""

DAILY_READING_COUNTS_SQL = """
SELECT turbine_id, CAST(timestamp AS DATE) AS reading_date, COUNT(*) AS reading_count
FROM readings GROUP BY 1, 2
"""

DAY_DRILLDOWN_SQL = """
SELECT turbine_id, timestamp, wind_speed, wind_direction, power_output, file_name
FROM readings WHERE CAST(timestamp AS DATE) = DATE '2025-03-30'
ORDER BY turbine_id, timestamp
"""

AUDIT_READING_CADENCE_SQL = """
SELECT turbine_id, timestamp, prev_ts, diff_hrs FROM (
  SELECT turbine_id, timestamp, prev_ts,
         CAST(epoch(date_trunc('second', timestamp)) - epoch(date_trunc('second', prev_ts)) AS DOUBLE) / 3600 AS diff_hrs
  FROM (SELECT turbine_id, timestamp,
               LAG(timestamp) OVER (PARTITION BY turbine_id, CAST(timestamp AS DATE) ORDER BY timestamp) AS prev_ts
        FROM readings) a
) b
WHERE diff_hrs IS NOT NULL AND diff_hrs <> 1.0
"""

DATA_COMPLETENESS_SQL = """
WITH r AS (
  SELECT turbine_id, CAST(timestamp AS DATE) AS d, hour(timestamp) AS h FROM readings
  WHERE turbine_id IS NOT NULL AND CAST(timestamp AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-04-29'
), per_day AS (
  SELECT turbine_id, d, COUNT(DISTINCT h) AS present_hours, COUNT(*) AS n FROM r GROUP BY 1, 2
), spans AS (
  SELECT turbine_id, MIN(d) AS a, MAX(d) AS b FROM per_day GROUP BY 1
), cal AS (
  SELECT turbine_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS d FROM spans
)
SELECT c.turbine_id, c.d AS reading_date,
       CAST(COALESCE(p.present_hours, 0) AS INTEGER) AS present_hours,
       CAST(24 - COALESCE(p.present_hours, 0) AS INTEGER) AS missing_hours,
       CAST(COALESCE(p.n, 0) - COALESCE(p.present_hours, 0) AS BIGINT) AS surplus
FROM cal c LEFT JOIN per_day p ON c.turbine_id = p.turbine_id AND c.d = p.d
"""

TURBINE_AVAILABILITY_SQL = """
SELECT turbine_id, COUNT(DISTINCT date_trunc('hour', timestamp)) AS hours_with_data,
       COUNT(DISTINCT date_trunc('hour', timestamp)) / 1440.0 AS availability
FROM readings
WHERE turbine_id IS NOT NULL AND CAST(timestamp AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-04-29'
GROUP BY turbine_id
"""

TURBINE_OUTAGE_PERIODS_SQL = """
SELECT turbine_id, last_seen, next_seen, gap_hours FROM (
  SELECT turbine_id, LAG(ts) OVER (PARTITION BY turbine_id ORDER BY ts) AS last_seen, ts AS next_seen,
         (epoch(ts) - epoch(LAG(ts) OVER (PARTITION BY turbine_id ORDER BY ts))) / 3600.0 AS gap_hours
  FROM (SELECT DISTINCT turbine_id, timestamp AS ts FROM readings
        WHERE turbine_id IS NOT NULL AND CAST(timestamp AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-04-29') d
) g WHERE gap_hours > 3
"""

FLEET_GAP_DAYS_SQL = """
WITH cal AS (
  SELECT CAST(unnest(generate_series(DATE '2025-03-01', DATE '2025-04-29', INTERVAL 1 DAY)) AS DATE) AS d
), gaps AS (
  SELECT d FROM cal WHERE d NOT IN (SELECT CAST(timestamp AS DATE) FROM readings WHERE timestamp IS NOT NULL)
), isl AS (
  SELECT d, d - CAST(ROW_NUMBER() OVER (ORDER BY d) AS INTEGER) AS g FROM gaps
)
SELECT MIN(d) AS gap_start, MAX(d) AS gap_end, CAST(COUNT(*) AS INTEGER) AS days FROM isl GROUP BY g
"""

DUPLICATE_READING_KEYS_SQL = """
SELECT timestamp, turbine_id, COUNT(*) AS copies,
       COUNT(DISTINCT (wind_speed, wind_direction, power_output)) AS versions,
       MIN(landed_at) AS first_landed, MAX(landed_at) AS last_landed, COUNT(DISTINCT file_name) AS files
FROM readings GROUP BY timestamp, turbine_id HAVING COUNT(*) >= 2
"""

DEDUPE_READING_KEYS_SQL = """
SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, file_name, landed_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY timestamp, turbine_id
      ORDER BY landed_at DESC NULLS LAST, file_name DESC NULLS LAST, power_output DESC NULLS LAST,
               wind_speed DESC NULLS LAST, wind_direction DESC NULLS LAST) AS rn
  FROM readings) r
WHERE rn = 1
"""

MISDATED_READINGS_SQL = """
SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, file_name, landed_at,
       CASE WHEN timestamp > landed_at THEN 'after_landing' ELSE 'too_old' END AS reason
FROM readings
WHERE timestamp > landed_at OR timestamp < landed_at - INTERVAL 30 DAY
"""

LANDED_FILE_SUMMARY_SQL = """
SELECT file_name, COUNT(*) AS row_count, COUNT(DISTINCT turbine_id) AS turbine_count,
       MIN(timestamp) AS first_ts, MAX(timestamp) AS last_ts, MIN(landed_at) AS landed_at,
       (epoch(MIN(landed_at)) - epoch(MAX(timestamp))) / 3600.0 AS delay_hours,
       file_name LIKE '%.csv' AS readable
FROM readings GROUP BY file_name
"""

DERIVE_BOUNDS_FROM_PROFILE_SQL = """
WITH v AS (
  SELECT 'wind_speed' AS measure, wind_speed AS v FROM readings
  UNION ALL SELECT 'wind_direction', CAST(wind_direction AS DOUBLE) FROM readings
  UNION ALL SELECT 'power_output', power_output FROM readings
), f AS (
  SELECT measure, v FROM v WHERE v IS NOT NULL AND isfinite(v)
), r AS (
  SELECT measure, v, ROW_NUMBER() OVER (PARTITION BY measure ORDER BY v) AS rk, COUNT(*) OVER (PARTITION BY measure) AS n
  FROM f
), m AS (SELECT * FROM (VALUES ('wind_speed'), ('wind_direction'), ('power_output')) t(measure))
SELECT m.measure,
       MIN(CASE WHEN rk >= GREATEST(CEIL(0.01 * n), 1) THEN v END) AS lower,
       MIN(CASE WHEN rk >= GREATEST(CEIL(0.99 * n), 1) THEN v END) AS upper,
       CAST(COALESCE(MAX(n), 0) AS BIGINT) AS n
FROM m LEFT JOIN r USING (measure)
GROUP BY m.measure
"""


def range_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and smallest and largest value of each raw measure."""
    return profiling.range_profile(inputs.readings(spark, folder))


def count_range_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Per measure: raw values below, above and missing, and cleaned values still outside."""
    return profiling.range_violations(inputs.readings(spark, folder), inputs.ranges(spark, folder))


def turbine_range_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Per-turbine data-quality score: out-of-range and missing measures."""
    return profiling.turbine_range_violations(inputs.readings(spark, folder), inputs.ranges(spark, folder))


def daily_reading_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per turbine per calendar day."""
    return profiling.daily_reading_counts(inputs.readings(spark, folder))


def day_drilldown(spark: SparkSession, folder: str, day: dt.date = DRILLDOWN_DAY) -> DataFrame:
    """All readings of one day in turbine and time order."""
    return profiling.day_drilldown(inputs.readings(spark, folder), day)


def audit_reading_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Readings not exactly one hour after the previous reading of the same turbine and day."""
    return profiling.cadence_audit(inputs.readings(spark, folder))


def data_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per turbine and day: hourly slots present and missing, and surplus readings."""
    return profiling.data_completeness(inputs.readings(spark, folder), PERIOD_START, PERIOD_END)


def turbine_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Per turbine, the share of the period's hourly slots holding a reading."""
    return profiling.turbine_availability(inputs.readings(spark, folder), PERIOD_START, PERIOD_END)


def turbine_outage_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Each turbine's silences longer than three hours, across midnight too."""
    return profiling.outage_periods(inputs.readings(spark, folder), PERIOD_START, PERIOD_END)


def fleet_gap_days(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of days on which no turbine reported at all."""
    return profiling.fleet_gap_days(inputs.readings(spark, folder), PERIOD_START, PERIOD_END)


def duplicate_reading_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Reading keys delivered more than once, and whether the copies agree."""
    return profiling.duplicate_keys(inputs.readings(spark, folder))


def dedupe_reading_keys(spark: SparkSession, folder: str) -> DataFrame:
    """One row per reading key, the latest delivered."""
    return profiling.latest_delivery(inputs.readings(spark, folder))


def misdated_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings dated after their file landed or more than 30 days before it."""
    return profiling.misdated(inputs.readings(spark, folder))


def landed_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: rows, turbines, reading time range and landing delay."""
    return profiling.landed_file_summary(inputs.readings(spark, folder))


def derive_bounds_from_profile(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Propose valid ranges from the 1st and 99th percentiles, and store them as a valid-ranges table."""
    bounds = profiling.derive_bounds(inputs.readings(spark, folder)).cache()
    location = location or work_folder(spark, "proposed_ranges")
    units = {"wind_speed": "m/s", "wind_direction": "degree", "power_output": "MW"}
    from pyspark.sql import functions as F

    unit = F.create_map(*[F.lit(x) for kv in units.items() for x in kv])[F.col("measure")]
    overwrite_parquet(bounds.select("measure", "lower", "upper", unit.alias("unit")), location)
    return bounds
