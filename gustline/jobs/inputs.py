"""Loading a job's input tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.model import ValidRanges
from gustline.sources.tables import read_ranges, read_readings, table_path


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_readings(spark, table_path(folder, "readings"))


def ranges(spark: SparkSession, folder: str) -> ValidRanges:
    return read_ranges(spark, table_path(folder, "valid_ranges"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))
