"""Loading only those landed files that pass a quality check."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.jobs import inputs
from gustline.jobs.loading import credible
from gustline.model import DEFAULT_RANGES, LANDED_COLUMNS, ValidRanges
from gustline.operators.cleaning import to_fact
from gustline.operators.joins import materialised
from gustline.plans.stores import FactTable, Publication
from gustline.sources.tables import overwrite_parquet, work_folder

BAD_PERCENT = 2

QUALITY_GATED_LOAD_SQL = f"""
WITH files AS (
  SELECT file_name, COUNT(*) AS row_count,
         COUNT(*) FILTER (timestamp IS NULL OR turbine_id IS NULL OR CAST(timestamp AS DATE) > CAST(landed_at AS DATE) OR wind_direction IS NULL
                          OR wind_speed IS NULL OR NOT isfinite(wind_speed) OR power_output IS NULL OR NOT isfinite(power_output)) AS bad_rows,
         COUNT(*) FILTER (CAST(timestamp AS DATE) <= CAST(landed_at AS DATE)) AS loadable
  FROM readings GROUP BY file_name
)
SELECT file_name, row_count, bad_rows, 100 * bad_rows <= {BAD_PERCENT} * row_count AS accepted,
       CASE WHEN 100 * bad_rows <= {BAD_PERCENT} * row_count THEN loadable ELSE 0 END AS loaded_rows
FROM files
"""


def file_quality(readings: DataFrame, percent: int = BAD_PERCENT) -> DataFrame:
    """Per landed file its rows, the bad ones, whether it is accepted, and how many rows it then loads.

    A row is bad when it lacks a timestamp, a turbine or a finite measure, or is dated after its landing.
    A file is accepted with at most ``percent`` bad rows in a hundred.
    """
    future = F.to_date("timestamp") > F.to_date("landed_at")
    lacking = [F.col(c).isNull() for c in ("timestamp", "turbine_id", "wind_speed", "wind_direction", "power_output")]
    endless = [F.col(c).isin(float("nan"), float("inf"), float("-inf")) for c in ("wind_speed", "power_output")]
    files = readings.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(reduce(or_, [*lacking, *endless, future])).alias("bad_rows"),
        F.count_if(~future).alias("loadable"),
    )
    accepted = F.col("bad_rows") * 100 <= F.col("row_count") * percent
    return files.select("file_name", "row_count", "bad_rows", accepted.alias("accepted"), F.when(accepted, F.col("loadable")).otherwise(0).alias("loaded_rows"))


def load_good_files(readings: DataFrame, root: str, ranges: ValidRanges = DEFAULT_RANGES, percent: int = BAD_PERCENT) -> DataFrame:
    """Replace the fact table under ``root`` by the readings of accepted files and publish from it; returns the files.

    All rows of the other files go to ``root/quarantine`` as they landed.
    """
    spark = readings.sparkSession
    files = materialised(file_quality(readings, percent))
    verdicts = files.select(F.col("file_name").alias("_file"), "accepted")
    judged = readings.join(verdicts, F.col("file_name").eqNullSafe(F.col("_file")))
    overwrite_parquet(judged.where("not accepted").select(*LANDED_COLUMNS), f"{root}/quarantine")
    fact, publication = FactTable(spark, f"{root}/wtdata"), Publication(spark, root)
    fact.replace(to_fact(credible(judged.where("accepted")), ranges, is_missing=False))
    first, last = fact.read().agg(F.min("outputdate"), F.max("outputdate")).first()
    if last is not None:
        publication.refresh_dates(fact, [(first, last)])
        publication.publish(last)
    return files


def quality_gated_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the files that pass the quality check, quarantine the others whole, and report on every file."""
    return load_good_files(inputs.readings(spark, folder), work_folder(spark, "gated"), inputs.ranges(spark, folder))
