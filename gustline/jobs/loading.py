"""Validation, gap-fill, loading and watermark jobs over landed readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.jobs import inputs
from gustline.jobs.power import _CLEAN_DIRECTION, _CLEAN_POWER, _CLEAN_SPEED
from gustline.jobs.quality import PERIOD_END, PERIOD_START
from gustline.model import EXTRACT_COLUMNS, FACT_COLUMNS
from gustline.operators import cleaning
from gustline.operators.joins import materialised
from gustline.functions.time import ntz, on_day
from gustline.plans import history
from gustline.plans.batches import BatchRun, landing_dates
from gustline.plans.replay import replay_days, replay_landings
from gustline.plans.rollup import PowerRollup
from gustline.plans.stores import FactTable, WatermarkStore, read_or_empty
from gustline.sources.tables import overwrite_parquet, read_back, work_folder

# Watermark of the example gap fill: the day before the fleet-wide outage.
GAP_WATERMARK = dt.date(2025, 3, 17)
# Landings before this instant form the initial fact table of the insert-only load example.
INITIAL_LOAD_BEFORE = dt.datetime(2025, 4, 1)

_FACT_SELECT = f"""timestamp, turbine_id, wind_speed, wind_direction, power_output,
       CAST(timestamp AS DATE) AS outputdate, {{missing}} AS is_missing,
       {_CLEAN_SPEED} AS wind_speed_cleaned,
       {_CLEAN_DIRECTION} AS wind_direction_cleaned,
       {_CLEAN_POWER} AS power_output_cleaned"""

ADVANCE_WATERMARK_SQL = """
WITH per_landing AS (
  SELECT CAST(landed_at AS DATE) AS landing_date,
         MAX(CASE WHEN CAST(timestamp AS DATE) <= CAST(landed_at AS DATE) THEN CAST(timestamp AS DATE) END) AS latest
  FROM readings GROUP BY 1
)
SELECT landing_date, MAX(latest) OVER (ORDER BY landing_date ROWS UNBOUNDED PRECEDING) AS watermark_date
FROM per_landing
"""

LANDING_RUN_LOG_SQL = f"""
WITH marks AS (
  SELECT landing_date, watermark_date AS w, LAG(watermark_date) OVER (ORDER BY landing_date) AS wb FROM ({ADVANCE_WATERMARK_SQL}) x
), r AS (
  SELECT landing_date, w, wb, CAST(timestamp AS DATE) AS d FROM readings JOIN marks ON CAST(landed_at AS DATE) = landing_date
), runs AS (
  SELECT landing_date, wb, w, COUNT(*) AS landed_rows, COUNT(*) FILTER (d <= landing_date AND (wb IS NULL OR d > wb)) AS loaded_rows,
         COUNT(*) FILTER (d IS NULL) AS no_timestamp, COUNT(*) FILTER (d > landing_date) AS future,
         COUNT(*) FILTER (d <= landing_date AND d <= wb) AS late, MIN(d) FILTER (d <= landing_date AND d > wb) AS first_new
  FROM r GROUP BY ALL
)
SELECT landing_date, landed_rows, loaded_rows, no_timestamp, future, late,
       CASE WHEN first_new - wb > 1 THEN (first_new - wb - 1) * (
         SELECT COUNT(*) FROM r WHERE d = runs.wb AND d <= r.landing_date AND (r.wb IS NULL OR d > r.wb)) ELSE 0 END AS imputed_rows,
       wb AS watermark_before, w AS watermark_after
FROM runs
"""

LATE_ROWS_REPORT_SQL = f"""
WITH marks AS (
  SELECT landing_date, LAG(watermark_date) OVER (ORDER BY landing_date) AS watermark_date
  FROM ({ADVANCE_WATERMARK_SQL}) w
)
SELECT r.timestamp, r.turbine_id, r.wind_speed, r.wind_direction, r.power_output, r.file_name, r.landed_at,
       CASE WHEN r.timestamp IS NULL THEN 'no_timestamp'
            WHEN CAST(r.timestamp AS DATE) > CAST(r.landed_at AS DATE) THEN 'future'
            ELSE 'late' END AS reason,
       m.watermark_date
FROM readings r LEFT JOIN marks m ON CAST(r.landed_at AS DATE) = m.landing_date
WHERE r.timestamp IS NULL OR CAST(r.timestamp AS DATE) > CAST(r.landed_at AS DATE)
   OR CAST(r.timestamp AS DATE) <= m.watermark_date
"""

FILL_MISSING_DAYS_SQL = """
WITH t AS (SELECT * FROM readings WHERE CAST(timestamp AS DATE) = DATE '2025-03-17'),
     g AS (SELECT datediff('day', (SELECT CAST(MAX(timestamp) AS DATE) FROM t),
                          (SELECT CAST(MIN(timestamp) AS DATE) FROM readings
                           WHERE CAST(timestamp AS DATE) > DATE '2025-03-17')) - 1 AS gap)
SELECT timestamp + k * INTERVAL 1 DAY AS timestamp, turbine_id, wind_speed, wind_direction, power_output,
       CAST(timestamp + k * INTERVAL 1 DAY AS DATE) AS outputdate, true AS is_missing
FROM t, g, generate_series(1, g.gap) s(k)
WHERE g.gap >= 1
"""

FILL_MISSING_DAYS_PER_TURBINE_SQL = """
WITH r AS (
  SELECT *, CAST(timestamp AS DATE) AS d FROM readings
  WHERE turbine_id IS NOT NULL AND CAST(timestamp AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-04-29'
), days AS (
  SELECT turbine_id, d, LEAD(d) OVER (PARTITION BY turbine_id ORDER BY d) AS nxt
  FROM (SELECT DISTINCT turbine_id, d FROM r) x
), holes AS (
  SELECT turbine_id, d, datediff('day', d, nxt) - 1 AS missing FROM days WHERE datediff('day', d, nxt) > 1
)
SELECT r.timestamp + k * INTERVAL 1 DAY AS timestamp, r.turbine_id, r.wind_speed, r.wind_direction, r.power_output,
       CAST(r.timestamp + k * INTERVAL 1 DAY AS DATE) AS outputdate, true AS is_missing
FROM r JOIN holes h ON r.turbine_id = h.turbine_id AND r.d = h.d, generate_series(1, h.missing) s(k)
"""

VALIDATE_READING_BATCH_SQL = f"""
WITH fill AS ({FILL_MISSING_DAYS_SQL}),
batch AS (
  SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, false AS m FROM readings
  WHERE CAST(timestamp AS DATE) > DATE '2025-03-17'
  UNION ALL
  SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, true FROM fill
)
SELECT {_FACT_SELECT.format(missing="m")} FROM batch
"""

CLAMP_READINGS_SQL = f"""
SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, CAST(timestamp AS DATE) AS outputdate,
       {_CLEAN_SPEED} AS wind_speed_cleaned, {_CLEAN_DIRECTION} AS wind_direction_cleaned,
       {_CLEAN_POWER} AS power_output_cleaned
FROM readings
"""

FULL_REFRESH_LOAD_SQL = f"""
SELECT {_FACT_SELECT.format(missing="false")} FROM readings
WHERE timestamp IS NOT NULL AND CAST(timestamp AS DATE) <= CAST(landed_at AS DATE)
"""

LOAD_FACT_INSERT_ONLY_SQL = f"""
WITH target AS (SELECT {_FACT_SELECT.format(missing="false")} FROM readings WHERE landed_at < TIMESTAMP '2025-04-01 00:00:00'),
batch AS (SELECT {_FACT_SELECT.format(missing="false")} FROM readings WHERE NOT COALESCE(landed_at < TIMESTAMP '2025-04-01 00:00:00', false))
SELECT * FROM target
UNION ALL
SELECT * FROM batch b WHERE NOT EXISTS (
  SELECT 1 FROM target t WHERE t.timestamp IS NOT DISTINCT FROM b.timestamp AND t.turbine_id IS NOT DISTINCT FROM b.turbine_id)
"""

# The daily landing run has a closed form: every staged row is dated after
# the watermark in force, so the insert-only append never rejects one, and
# the template day of a landing is the set of rows loaded at that date.
RUN_TURBINE_BATCHES_SQL = f"""
WITH r AS (SELECT *, CAST(landed_at AS DATE) AS ld, CAST(timestamp AS DATE) AS d FROM readings),
lm AS (SELECT ld, MAX(CASE WHEN d <= ld THEN d END) AS latest FROM r GROUP BY ld),
wm AS (SELECT ld, MAX(latest) OVER (ORDER BY ld ROWS UNBOUNDED PRECEDING) AS w FROM lm),
wp AS (SELECT ld, LAG(w) OVER (ORDER BY ld) AS wprev FROM wm),
n AS (SELECT r.*, wp.wprev FROM r JOIN wp USING (ld)
      WHERE r.timestamp IS NOT NULL AND r.d <= r.ld AND (wp.wprev IS NULL OR r.d > wp.wprev)),
g AS (SELECT ld, wprev, MIN(d) AS mind FROM n WHERE wprev IS NOT NULL GROUP BY ld, wprev),
copies AS (
  SELECT n.timestamp + k * INTERVAL 1 DAY AS timestamp, n.turbine_id, n.wind_speed, n.wind_direction, n.power_output,
         true AS m
  FROM n JOIN g ON n.d = g.wprev, generate_series(1, datediff('day', g.wprev, g.mind) - 1) s(k)
  WHERE datediff('day', g.wprev, g.mind) > 1
),
allrows AS (
  SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, false AS m FROM n
  UNION ALL SELECT * FROM copies
)
SELECT {_FACT_SELECT.format(missing="m")} FROM allrows
"""

BACKFILL_BY_DAY_SQL = f"""
WITH r AS (SELECT *, CAST(timestamp AS DATE) AS d FROM readings
           WHERE CAST(timestamp AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-04-29'),
days AS (SELECT d, LEAD(d) OVER (ORDER BY d) AS nxt FROM (SELECT DISTINCT d FROM r) x),
copies AS (
  SELECT r.timestamp + k * INTERVAL 1 DAY AS timestamp, r.turbine_id, r.wind_speed, r.wind_direction, r.power_output,
         true AS m
  FROM r JOIN days USING (d), generate_series(1, datediff('day', days.d, days.nxt) - 1) s(k)
  WHERE datediff('day', days.d, days.nxt) > 1
),
allrows AS (
  SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, false AS m FROM r
  UNION ALL SELECT * FROM copies
)
SELECT {_FACT_SELECT.format(missing="m")} FROM allrows
"""

# With a lookback of 7 days: late rows are offered too, and a key keeps the
# rows of the earliest landing that offered it (imputed copies count as
# offered by the landing that imputed them).
LOOKBACK_LATE_ROWS_SQL = f"""
WITH r AS (SELECT *, CAST(landed_at AS DATE) AS ld, CAST(timestamp AS DATE) AS d FROM readings),
lm AS (SELECT ld, MAX(CASE WHEN d <= ld THEN d END) AS latest FROM r GROUP BY ld),
wm AS (SELECT ld, MAX(latest) OVER (ORDER BY ld ROWS UNBOUNDED PRECEDING) AS w FROM lm),
wp AS (SELECT ld, LAG(w) OVER (ORDER BY ld) AS wprev FROM wm),
e AS (SELECT r.*, wp.wprev FROM r JOIN wp USING (ld)
      WHERE r.timestamp IS NOT NULL AND r.d <= r.ld AND (wp.wprev IS NULL OR r.d > wp.wprev - 7)),
a AS (SELECT * FROM e WHERE wprev IS NULL OR d > wprev),
g AS (SELECT ld, wprev, MIN(d) AS mind FROM a WHERE wprev IS NOT NULL GROUP BY ld, wprev
      HAVING datediff('day', wprev, MIN(d)) > 1),
k AS (SELECT * FROM (SELECT *, MIN(ld) OVER (PARTITION BY timestamp, turbine_id) AS f FROM e) x WHERE ld = f),
copies AS (
  SELECT k.timestamp + s.n * INTERVAL 1 DAY AS timestamp, k.turbine_id, k.wind_speed, k.wind_direction,
         k.power_output, true AS m, g.ld AS ld
  FROM k JOIN g ON k.d = g.wprev AND k.ld < g.ld, generate_series(1, datediff('day', g.wprev, g.mind) - 1) s(n)
),
offered AS (
  SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, false AS m, ld FROM k
  UNION ALL SELECT * FROM copies
),
kept AS (SELECT * FROM (SELECT *, MIN(ld) OVER (PARTITION BY timestamp, turbine_id) AS f FROM offered) y WHERE ld = f)
SELECT {_FACT_SELECT.format(missing="m")} FROM kept
"""

INCREMENTAL_POWER_STATS_SQL = f"""
SELECT turbine_id, COUNT(p) AS po_count, SUM(p) AS po_sum, MIN(p) AS min_power, MAX(p) AS max_power, AVG(p) AS avg_power
FROM (SELECT turbine_id, {_CLEAN_POWER} AS p FROM readings) t
GROUP BY turbine_id
"""


def load_history(spark: SparkSession, folder: str, root: str) -> tuple[FactTable, WatermarkStore]:
    """Replace the fact table under ``root`` by that of all daily landings at once, then store their watermarks.

    A stop in between leaves the earlier watermark in force, and a rerun starts afresh.
    The daily run can go on from what this leaves.
    """
    readings = inputs.readings(spark, folder)
    fact, watermark = FactTable(spark, f"{root}/wtdata"), WatermarkStore(spark, f"{root}/watermark")
    fact.replace(replay_landings(readings, inputs.ranges(spark, folder)))
    watermark.rebuild(history.landing_log(readings))
    return fact, watermark


def replay_landings_history(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table rebuilt from all daily landings in one plan, as running them one by one would leave it."""
    return load_history(spark, folder, work_folder(spark, "replay"))[0].read()


def advance_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """The stored log of watermarks after all landings are loaded: the latest reading date after each of them.

    An empty landing leaves the watermark unchanged; before the first load there is none.
    """
    _, watermark = load_history(spark, folder, work_folder(spark, "watermarks"))
    return watermark.log().select("landing_date", "watermark_date")


def landing_run_log(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The stored log of daily runs: what landed, what was loaded, skipped or imputed, and how the watermark moved.

    Landings that the log at ``path`` does not hold yet are added to it; those that it holds stay as they were.
    """
    path = path or work_folder(spark, "run_log")
    runs = history.landing_log(inputs.readings(spark, folder)).drop("first_date")
    logged = read_or_empty(spark, path, runs.schema)
    materialised(runs.join(logged, "landing_date", "left_anti")).coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(runs.schema).parquet(path)


def late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Readings a watermark-driven daily run skips, with the reason and the watermark in force."""
    return history.late_rows(inputs.readings(spark, folder))


def fill_missing_days(spark: SparkSession, folder: str, watermark: dt.date = GAP_WATERMARK) -> DataFrame:
    """Fleet-wide imputed copies of the watermark day for the whole days before the next batch."""
    readings = inputs.readings(spark, folder)
    template = readings.where(on_day(watermark))
    batch = readings.where(F.col("timestamp") >= ntz(watermark + dt.timedelta(days=1)))
    return cleaning.fill_missing_days(template, batch)


def fill_missing_days_per_turbine(spark: SparkSession, folder: str) -> DataFrame:
    """Per-turbine imputed copies for whole days missing between two of its reading days."""
    return cleaning.fill_missing_days_per_turbine(inputs.readings(spark, folder), PERIOD_START, PERIOD_END)


def validate_reading_batch(spark: SparkSession, folder: str, watermark: dt.date | None = GAP_WATERMARK) -> DataFrame:
    """Readings after the watermark plus imputed days, tagged and cleaned, staged as Parquet."""
    batch = cleaning.validate_batch(inputs.readings(spark, folder), watermark, inputs.ranges(spark, folder))
    stage = work_folder(spark, "validated")
    overwrite_parquet(batch, stage)
    return read_back(spark, stage, FACT_COLUMNS)


def clamp_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with its date and cleaned measures recomputed from the current valid ranges.

    The fact table is first stored as cleaned by the default ranges; the dates on
    which the current ranges give other values are then rewritten.
    """
    fact = FactTable(spark, f"{work_folder(spark, 'cleaned')}/wtdata")
    fact.replace(cleaning.to_fact(inputs.readings(spark, folder), is_missing=False))
    fact.reclean(inputs.ranges(spark, folder))
    return fact.read().select(*EXTRACT_COLUMNS, "wind_speed_cleaned", "wind_direction_cleaned", "power_output_cleaned")


def credible(readings: DataFrame) -> DataFrame:
    """Readings with a timestamp that is not dated after their landing."""
    return readings.where(F.col("timestamp").isNotNull() & (F.to_date("timestamp") <= F.to_date("landed_at")))


def full_refresh_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the fact table from all landed readings in one first-run load and reset the watermark."""
    loadable = credible(inputs.readings(spark, folder))
    root = work_folder(spark, "full_refresh")
    fact = FactTable(spark, f"{root}/wtdata")
    fact.replace(cleaning.to_fact(loadable, inputs.ranges(spark, folder), is_missing=False))
    loaded = fact.read()
    WatermarkStore(spark, f"{root}/watermark").reset(loaded.agg(F.max("outputdate")).first()[0])
    return loaded


def load_fact_insert_only(spark: SparkSession, folder: str) -> DataFrame:
    """Two insert-only loads into a new fact table: landings before April, then the rest, rows without a landing time included.

    Each load appends only rows whose key the table lacks, so loading the
    same batch again would find every key present and append nothing.
    """
    readings = inputs.readings(spark, folder)
    ranges = inputs.ranges(spark, folder)
    cut = ntz(INITIAL_LOAD_BEFORE)
    fact = FactTable(spark, f"{work_folder(spark, 'insert_only')}/wtdata")
    fact.ensure()
    stage_root = work_folder(spark, "insert_only_stage")
    early = F.coalesce(F.col("landed_at") < cut, F.lit(False))
    batches = [readings.where(early), readings.where(~early)]
    for i, part in enumerate(batches):
        stage = f"{stage_root}/{i}"
        overwrite_parquet(cleaning.to_fact(part, ranges, is_missing=False), stage)
        fact.append_absent(read_back(spark, stage, FACT_COLUMNS))
    return fact.read()


def run_turbine_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Run every daily landing in order through validate, gap-fill, load, advance and publish."""
    readings = inputs.readings(spark, folder)
    run = BatchRun(spark, work_folder(spark, "landing_run"), inputs.ranges(spark, folder))
    run.run_landings(readings, landing_dates(readings))
    return run.fact.read()


def backfill_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Load the history in whole-day batches by reading date, in order, into a new fact table.

    The day-by-day result is computed as one plan (``replay_days``), equal to
    running ``BatchRun.run_days`` over the period, and written as the fact table.
    """
    readings = inputs.readings(spark, folder)
    fact = FactTable(spark, f"{work_folder(spark, 'backfill')}/wtdata")
    fact.replace(replay_days(readings, PERIOD_START, PERIOD_END, inputs.ranges(spark, folder)))
    return fact.read()


def lookback_late_rows(spark: SparkSession, folder: str, lookback_days: int = 7) -> DataFrame:
    """The daily landing run with a lookback, so rows landing a few days late still load when absent.

    Rebuilt as one plan (``replay_landings``), equal to running
    ``BatchRun(lookback_days=...)`` over every landing, and written as the fact table.
    """
    readings = inputs.readings(spark, folder)
    fact = FactTable(spark, f"{work_folder(spark, 'lookback')}/wtdata")
    fact.replace(replay_landings(readings, inputs.ranges(spark, folder), lookback_days=lookback_days))
    return fact.read()


def incremental_power_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-turbine power statistics kept as per-landing partial aggregates.

    The landings before the newest are folded in one write, which gives the same
    partitions as one by one.  The newest is then folded in as a daily run does
    it, reading that landing and the stored aggregates only.
    """
    readings = inputs.readings(spark, folder)
    rollup = PowerRollup(spark, work_folder(spark, "power_rollup"), inputs.ranges(spark, folder))
    newest = landing_dates(readings)[-1:]
    earlier = [~F.coalesce(on_day(day, "landed_at"), F.lit(False)) for day in newest]
    rollup.fold(readings.where(earlier[0]) if earlier else readings)
    for day in newest:
        rollup.fold_landing(readings, day)
    return rollup.stats()
