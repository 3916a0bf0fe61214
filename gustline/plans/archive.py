"""Archiving: move fact rows dated before a cutoff from the live table to an archive table.

Both tables are Parquet folders partitioned by reading date.  The archive
records, for every row, the live file it came from, which makes a rerun
safe: rows from files already archived are not appended again.  Only then are
the live table's old dates emptied, one by one; later dates are not touched.  A stop
at any point loses nothing, and the next run finishes the rest.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATE_COLUMN = "outputdate"


def _archived_sources(spark: SparkSession, archive_path: str) -> DataFrame:
    try:
        return spark.read.parquet(archive_path).select("source_file").distinct()
    except AnalysisException:
        return spark.createDataFrame([], "source_file string")


def archive_before(spark: SparkSession, live_path: str, archive_path: str, cutoff: dt.date) -> None:
    """Append live rows dated before ``cutoff`` to the archive and remove them from the live table.

    Rows without a date stay live.  A rerun moves nothing twice: archived
    source files are skipped, and rows already removed are no longer live.
    """
    try:
        live = spark.read.parquet(live_path)
    except AnalysisException:  # the table never got a row
        return
    moving = live.withColumn("source_file", F.col("_metadata.file_path")).where(F.col(DATE_COLUMN) < F.lit(cutoff))
    fresh = moving.join(_archived_sources(spark, archive_path), "source_file", "left_anti")
    fresh.write.mode("append").partitionBy(DATE_COLUMN).parquet(archive_path)
    nothing = spark.createDataFrame([], live.drop(DATE_COLUMN).schema)
    for (day,) in moving.select(DATE_COLUMN).distinct().collect():  # one value a day
        nothing.write.mode("overwrite").parquet(f"{live_path}/{DATE_COLUMN}={day}")


def tiered(spark: SparkSession, live_path: str, archive_path: str, columns: list[str]) -> DataFrame:
    """Rows of both tables with their tier, 'live' or 'archive'."""
    tables = []
    for path, tier in ((live_path, "live"), (archive_path, "archive")):
        try:
            tables.append(spark.read.parquet(path).select(*columns).withColumn("tier", F.lit(tier)))
        except AnalysisException:  # a table that never got a row has no files to tell its columns
            continue
    return reduce(DataFrame.unionByName, tables)
