"""Landed CSV files: folder scans, line parsing and quarantine of malformed lines.

A landed file is headered CSV: its first line is a header (skipped whatever
it holds), blank lines are skipped, and every other line is one reading with
fields bound by position to timestamp, turbine_id, wind_speed,
wind_direction and power_output.  Fields are split on commas and stripped of
white space and one pair of enclosing quotes; a field that is not a valid
value of its type becomes NULL, missing fields are NULL and extra ones are
ignored.

Files are read in splits, so one large file spreads over many tasks.  A line's
number follows from its place in its split and the lines of the splits before.  The lines are written
out once with their places, because a second scan may cut the files elsewhere.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.text import (
    parse_double_text,
    parse_int_text,
    parse_long_text,
    parse_timestamp_text,
    strip_field,
)
from gustline.model import EXTRACT_COLUMNS, READING_COLUMNS, READING_SCHEMA
from gustline.operators.joins import materialised
from gustline.sources.tables import setting

CSV_GLOB = "*.csv"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_BLANK = r"^[\s\x1c-\x1f\x85\xa0\ufeff]*$"


def _uri_path(path: str) -> str:
    """The path part of a local path or file URI, without a trailing slash."""
    p = re.sub(r"^file:(//)?", "", path)
    return p.rstrip("/")


def file_path() -> Column:
    """The path of the file that a row came from, as it is named on disk; Spark reports it percent-encoded."""
    return F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))


def landed_files(spark: SparkSession, folders: list[str] | str) -> DataFrame:
    """The paths of the ``*.csv`` files directly inside ``folders``, without reading them."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", CSV_GLOB).option("recursiveFileLookup", False).load(folders)
    return found.select("path")


def read_landed_lines(spark: SparkSession, paths: list[str] | str, root: str | None = None) -> DataFrame:
    """Numbered lines of the given ``*.csv`` files, and of those directly inside the given folders.

    The name match is case-sensitive and sub-folders are not searched.
    ``file_name`` is the file's path relative to ``root`` (default: the full
    path).  Returns (file_name, line_no, line) with lines numbered from 1; what follows a file's last line break is a line if it is not empty.
    """
    with setting(spark, LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism)):  # else each path is looked up in a task of its own
        text = spark.read.option("pathGlobFilter", CSV_GLOB).option("recursiveFileLookup", False).option("lineSep", "\n").text(paths)
    placed = materialised(
        text.select(
            file_path().alias("_path"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_place"),
            F.col("value").alias("line"),
        )
    )
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = placed.groupBy("_path", "_split").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = splits.select("_path", "_split", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first")).alias("_before"))
    if root is None:
        name = F.col("_path")
    else:
        prefix = re.escape(_uri_path(root)) + "/"
        name = F.regexp_extract(F.col("_path"), f"^(?:file:)?/*{prefix.lstrip('/')}(.*)$", 1)
    numbered = placed.join(materialised(before), ["_path", "_split"])
    return numbered.select(name.alias("file_name"), (F.col("_place") + F.col("_before") + 1).cast("int").alias("line_no"), "line")


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that carry a reading: not a file's first (header) line, not blank."""
    return lines.where((F.col("line_no") > 1) & ~F.col("line").rlike(_BLANK))


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def _field(fields: Column, i: int) -> Column:
    return strip_field(F.get(fields, i))


def parsed_fields(lines: DataFrame) -> DataFrame:
    """Add the stripped text fields and their typed values to data lines."""
    f = _fields(F.col("line"))
    texts = {f"_t{i}": _field(f, i) for i in range(len(READING_COLUMNS))}
    out = lines.withColumn("_n", F.size(f)).withColumns(texts)
    return out.withColumns(
        {
            "timestamp": parse_timestamp_text(F.col("_t0")),
            "turbine_id": parse_long_text(F.col("_t1")),
            "wind_speed": parse_double_text(F.col("_t2")),
            "wind_direction": parse_int_text(F.col("_t3")),
            "power_output": parse_double_text(F.col("_t4")),
        }
    )


def parse_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed readings from (file_name, line_no, line): one row per data line, none dropped."""
    out = parsed_fields(data_lines(lines))
    cols = [F.col(c).cast(READING_SCHEMA[c].dataType) for c in READING_COLUMNS]
    return out.select(*cols, *(keep or []))


def with_outputdate(readings: DataFrame) -> DataFrame:
    return readings.withColumn("outputdate", F.to_date("timestamp"))


def read_landed_folder(
    spark: SparkSession, paths: list[str] | str, root: str | None = None, with_file_name: bool = False
) -> DataFrame:
    """Typed readings of the given landed ``*.csv`` files and folders, optionally with ``file_name``."""
    lines = read_landed_lines(spark, paths, root)
    return parse_lines(lines, ["file_name"] if with_file_name else None)


def extract(readings: DataFrame) -> DataFrame:
    """The dated extract: readings plus the date of their timestamp."""
    return with_outputdate(readings).select(*EXTRACT_COLUMNS)


def quarantine_reasons(lines: DataFrame) -> DataFrame:
    """Each data line of ``*.csv`` files with ``ok`` and the first failing check.

    Checks, in order: exactly five fields; then each field parsing by its
    type.  An empty measure field is a valid missing value; an empty
    timestamp or turbine_id fails.
    """
    csv = lines.where(F.col("file_name").endswith(".csv"))
    p = parsed_fields(data_lines(csv))

    def bad(typed: str, text: str, required: bool) -> Column:
        empty = F.col(text) == F.lit("")
        failed = F.col(typed).isNull()
        return failed if required else failed & ~empty

    reason = (
        F.when(F.col("_n") != F.lit(5), F.lit("field_count"))
        .when(bad("timestamp", "_t0", True), F.lit("timestamp"))
        .when(bad("turbine_id", "_t1", True), F.lit("turbine_id"))
        .when(bad("wind_speed", "_t2", False), F.lit("wind_speed"))
        .when(bad("wind_direction", "_t3", False), F.lit("wind_direction"))
        .when(bad("power_output", "_t4", False), F.lit("power_output"))
    )
    return p.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())


def read_csv_typed(spark: SparkSession, path: str, options: dict[str, str] | None = None) -> DataFrame:
    """A CSV file or folder with the fixed reading schema and caller options (header, separator, ...)."""
    reader = spark.read.schema(READING_SCHEMA).option("header", "true")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.csv(path)


def read_csv_inferred(spark: SparkSession, path: str, options: dict[str, str] | None = None) -> DataFrame:
    """A CSV file with column names from its header and types inferred from its values, for exploration."""
    reader = spark.read.option("header", "true").option("inferSchema", "true")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.csv(path)
