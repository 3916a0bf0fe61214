"""Jobs that watch turbines over time: flag changes, energy losses, drift, and corrections to readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.jobs import inputs
from gustline.jobs.power import _CLEAN_POWER
from gustline.jobs.quality import PERIOD_END, PERIOD_START
from gustline.operators import curve, energy, power
from gustline.operators.versions import version_history
from gustline.plans.published import PublishedVersions
from gustline.plans.stores import ANOMALIES, STATS
from gustline.sources.tables import work_folder

ANOMALY_FLAG_CHANGES_SQL = f"""
WITH rows AS (SELECT CAST(landed_at AS DATE) AS landed, turbine_id, {_CLEAN_POWER} AS p FROM readings),
means AS (
  SELECT landing_date, turbine_id, AVG(p) AS turbine_mean
  FROM (SELECT DISTINCT landed AS landing_date FROM rows) d JOIN rows ON landed <= landing_date GROUP BY ALL
), fleet AS (
  SELECT landing_date, AVG(turbine_mean) AS all_mean, STDDEV_SAMP(turbine_mean) AS all_stddev FROM means GROUP BY landing_date
), flags AS (
  SELECT landing_date, turbine_id, turbine_mean, all_mean, all_stddev,
         CAST(CASE WHEN turbine_mean > all_mean + 2 * all_stddev OR turbine_mean < all_mean - 2 * all_stddev THEN 1 ELSE 0 END AS INTEGER) AS is_anomaly
  FROM means JOIN fleet USING (landing_date)
)
SELECT * FROM flags
QUALIFY is_anomaly <> COALESCE(LAG(is_anomaly) OVER (PARTITION BY turbine_id ORDER BY landing_date), 0)
"""

TURBINE_ENERGY_LOSSES_SQL = f"""
WITH rows AS (
  SELECT turbine_id, date_trunc('hour', timestamp) AS hour, {_CLEAN_POWER} AS p FROM readings
  WHERE turbine_id IS NOT NULL AND CAST(timestamp AS DATE) BETWEEN DATE '{PERIOD_START}' AND DATE '{PERIOD_END}'
), means AS (SELECT turbine_id, hour, AVG(p) AS p FROM rows GROUP BY ALL HAVING AVG(p) IS NOT NULL
), fleet AS (SELECT hour, AVG(p) AS f FROM means GROUP BY hour
), grid AS (
  SELECT turbine_id, hour FROM (SELECT DISTINCT turbine_id FROM rows) t,
         (SELECT unnest(generate_series(TIMESTAMP '{PERIOD_START} 00:00', TIMESTAMP '{PERIOD_END} 23:00', INTERVAL 1 HOUR)) AS hour) h
)
SELECT turbine_id, CAST(date_trunc('month', hour) AS DATE) AS month, COALESCE(SUM(p), 0) AS produced_mwh,
       COUNT(*) FILTER (p IS NULL) AS silent_hours, COALESCE(SUM(f) FILTER (p IS NULL), 0) AS lost_mwh
FROM grid LEFT JOIN means USING (turbine_id, hour) LEFT JOIN fleet USING (hour)
GROUP BY ALL
"""

TURBINE_POWER_CURVE_DRIFT_SQL = f"""
WITH rows AS (
  SELECT turbine_id, CAST(date_trunc('week', timestamp) AS DATE) AS week_start, floor(wind_speed / 0.5) AS bin, power_output FROM readings
  WHERE turbine_id IS NOT NULL AND CAST(timestamp AS DATE) BETWEEN DATE '{PERIOD_START}' AND DATE '{PERIOD_END}'
    AND wind_speed >= 0 AND wind_speed < 30 AND isfinite(power_output)
), expected AS (SELECT bin, MEDIAN(power_output) AS e FROM rows GROUP BY bin)
SELECT turbine_id, week_start, COUNT(*) AS readings, ROUND(MEDIAN(power_output - e), 6) AS median_residual
FROM rows JOIN expected USING (bin) GROUP BY ALL
"""

READING_VERSION_HISTORY_SQL = """
WITH deliveries AS (
  SELECT * FROM readings WHERE timestamp IS NOT NULL AND turbine_id IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY timestamp, turbine_id, landed_at ORDER BY file_name DESC NULLS LAST, power_output DESC NULLS LAST,
                             wind_speed DESC NULLS LAST, wind_direction DESC NULLS LAST) = 1
), compared AS (
  SELECT *, LAG(landed_at) OVER w IS NULL OR LAG(wind_speed) OVER w IS DISTINCT FROM wind_speed
         OR LAG(wind_direction) OVER w IS DISTINCT FROM wind_direction OR LAG(power_output) OVER w IS DISTINCT FROM power_output AS changed
  FROM deliveries WINDOW w AS (PARTITION BY timestamp, turbine_id ORDER BY landed_at)
)
SELECT timestamp, turbine_id, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version, wind_speed, wind_direction, power_output,
       landed_at AS valid_from, LEAD(landed_at) OVER w AS valid_to
FROM compared WHERE changed WINDOW w AS (PARTITION BY timestamp, turbine_id ORDER BY landed_at)
"""

ROLLED_BACK_TO = dt.date(2025, 4, 10)

ROLL_BACK_PUBLISHED_TABLES_SQL = f"""
WITH stats AS (
  SELECT turbine_id, MIN(p) AS min_power, MAX(p) AS max_power, AVG(p) AS avg_power
  FROM (SELECT turbine_id, {_CLEAN_POWER} AS p FROM readings WHERE CAST(landed_at AS DATE) <= DATE '{ROLLED_BACK_TO}') x GROUP BY turbine_id
), fleet AS (SELECT AVG(avg_power) AS all_mean, STDDEV_SAMP(avg_power) AS all_stddev FROM stats)
SELECT turbine_id, min_power, max_power, avg_power, all_mean, all_stddev,
       CAST(CASE WHEN avg_power > all_mean + 2 * all_stddev OR avg_power < all_mean - 2 * all_stddev THEN 1 ELSE 0 END AS INTEGER) AS is_anomaly
FROM stats, fleet
"""


def roll_back_published_tables(spark: SparkSession, folder: str, day: dt.date = ROLLED_BACK_TO) -> DataFrame:
    """Publish the tables of every landing as versions, return to that of ``day``, and read both current tables."""
    versions = PublishedVersions(spark, work_folder(spark, "published"))
    every = power.power_after_each_landing(inputs.readings(spark, folder), inputs.ranges(spark, folder)).withColumnRenamed("landing_date", "version")
    bands = ["all_mean", "all_stddev", "all_stddev_h2", "all_stddev_l2", "is_anomaly"]
    stats = every.select("version", "turbine_id", "min_power", "max_power", F.col("turbine_mean").alias("avg_power"))
    versions.publish({STATS: stats, ANOMALIES: every.select("version", "turbine_id", "turbine_mean", *bands)})
    versions.roll_back(day)
    now = versions.current()
    anomalies = versions.read(ANOMALIES, now).withColumnRenamed("turbine_id", "_turbine")
    joined = versions.read(STATS, now).join(anomalies, F.col("turbine_id").eqNullSafe(F.col("_turbine")))
    return joined.select("turbine_id", "min_power", "max_power", "avg_power", "all_mean", "all_stddev", "is_anomaly")


def anomaly_flag_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Turbines whose published anomaly flag turned on or off from one daily landing to the next."""
    return power.anomaly_flag_changes(inputs.readings(spark, folder), inputs.ranges(spark, folder))


def turbine_energy_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly energy of each turbine, and what it lost while it was silent."""
    return energy.energy_losses(inputs.readings(spark, folder), PERIOD_START, PERIOD_END, inputs.ranges(spark, folder))


def turbine_power_curve_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each turbine's median difference from the fleet's power curve, week by week."""
    return curve.weekly_drift(inputs.readings(spark, folder), PERIOD_START, PERIOD_END)


def reading_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each reading with the period in which it was current."""
    return version_history(inputs.readings(spark, folder))
