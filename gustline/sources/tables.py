"""Parquet and catalog tables: reading the inputs and replacing outputs.

Writers replace whole folders or tables, never edit files in place, and
always select columns by name, because partition columns come back last
when a partitioned folder is read.
"""

from __future__ import annotations

import uuid
from bisect import bisect_right
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.model import (
    DEFAULT_RANGES,
    FACT_SCHEMA,
    LANDED_COLUMNS,
    VALID_RANGES_SCHEMA,
    ValidRanges,
    ranges_from_frame,
)


def table_path(folder: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Landed readings (timestamp, turbine_id, measures, file_name, landed_at)."""
    return spark.read.parquet(path).select(*LANDED_COLUMNS)


def read_ranges(spark: SparkSession, path: str | None) -> ValidRanges:
    """Valid ranges from a (measure, lower, upper, unit) table; defaults when no path is given."""
    if path is None:
        return DEFAULT_RANGES
    return ranges_from_frame(spark.read.parquet(path))


def ranges_frame(spark: SparkSession, ranges: ValidRanges) -> DataFrame:
    """Valid ranges in the form of the valid-ranges table."""
    return spark.createDataFrame(ranges.as_rows(), VALID_RANGES_SCHEMA)


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's tables, on storage that all executors share.

    It lies in the folder named by ``spark.checkpoint.dir`` or the context's
    checkpoint directory.  When neither is set, the session's warehouse folder
    takes the tables and the checkpoints.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/gustline/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Hold a Spark setting while a block runs."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def overwrite_parquet(df: DataFrame, path: str) -> None:
    """Replace a Parquet folder with a DataFrame."""
    df.write.mode("overwrite").parquet(path)


CLUSTER_COLUMNS = ["turbine_id", "timestamp"]


def clustered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows dealt out by the partition columns and sorted by turbine and time.

    Spark divides the shuffled rows by their measured bytes, so a large date is split over
    several tasks (no task holds a whole day) while small dates share one.  Unlike ranges, this needs no
    sample, for which the rows would be computed once more.  Each task writes few partition folders, and
    sorting within tasks by turbine and time gives Parquet row groups tight statistics for filters.
    """
    keys = list(partition_by) + [c for c in CLUSTER_COLUMNS if c in df.columns and c not in partition_by]
    return df.hint("rebalance", *partition_by).sortWithinPartitions(*keys)


def overwrite_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace a partitioned Parquet folder; every earlier partition goes."""
    (
        clustered(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def overwrite_repartitioned(df: DataFrame, path: str, files: int) -> None:
    """Replace a Parquet folder with ``files`` data files of equal size, give or take a row.

    The rows are first written out as they come, with their places.  Each data file then takes a run of
    neighbouring rows from that copy.  So no row is shuffled, and the task that writes a file reads
    little more than the file's own columns.  Fewer rows than files give a file for each row.
    """
    from gustline.operators.joins import materialised

    placed = materialised(df.withColumn("_place", F.monotonically_increasing_id()))
    counts = sorted(placed.groupBy(F.shiftright("_place", 33)).count().collect())
    before = list(accumulate((n for _, n in counts), initial=0))
    files = min(files, before[-1])
    if not files:
        df.limit(0).write.mode("overwrite").parquet(path)
        return

    def place(number: int) -> int:
        i = bisect_right(before, number) - 1
        return (counts[i][0] << 33) + number - before[i]

    starts = [place(i * before[-1] // files) for i in range(files)]
    runs = [F.col("_place") >= a if b is None else F.col("_place").between(a, b - 1) for a, b in zip(starts, [*starts[1:], None], strict=True)]
    parts = [placed.where(run).drop("_place").coalesce(1) for run in runs]
    with setting(df.sparkSession, "spark.sql.unionOutputPartitioning", "false"):  # else all parts join in one task
        reduce(DataFrame.unionAll, parts).write.mode("overwrite").parquet(path)


def read_back(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a Parquet folder and put its columns in the declared order."""
    return spark.read.parquet(path).select(*columns)


def overwrite_table(df: DataFrame, name: str, path: str | None = None, fmt: str = "parquet") -> None:
    """Replace a catalog table with a DataFrame, optionally stored at ``path``."""
    writer = df.write.format(fmt).mode("overwrite")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def overwrite_path(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table stored at a path."""
    df.write.format(fmt).mode("overwrite").save(path)


def fact_table_ddl(name: str, location: str, partitioned: bool = True) -> str:
    """DDL of the external fact table; partitioned by reading date by default."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in FACT_SCHEMA.fields)
    part = " PARTITIONED BY (outputdate)" if partitioned else ""
    return f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{part} LOCATION '{location}'"


def create_fact_table(spark: SparkSession, name: str, location: str, partitioned: bool = True) -> None:
    """Create the external fact table at ``location`` unless the name exists.

    Files already at the location are kept; for a partitioned table their
    partitions are registered so that their rows are visible (a table newly
    registered over existing partition folders otherwise reads as empty).
    """
    spark.sql(fact_table_ddl(name, location, partitioned))
    if partitioned:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def describe_columns(spark: SparkSession, name: str) -> DataFrame:
    """Columns of a catalog table with their Spark SQL types, by declared position."""
    from pyspark.sql import types as T

    schema = spark.table(name).schema
    declared = [f.name for f in FACT_SCHEMA.fields]
    order = {n: i for i, n in enumerate(declared)}
    fields = sorted(schema.fields, key=lambda f: order.get(f.name, len(declared)))
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    out = T.StructType(
        [
            T.StructField("position", T.IntegerType(), False),
            T.StructField("col_name", T.StringType(), False),
            T.StructField("data_type", T.StringType(), False),
        ]
    )
    return spark.createDataFrame(rows, out)


def unique_table_name(prefix: str) -> str:
    """A catalog table name unused by earlier calls."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """A ``file:`` URI or plain path as a local file-system path."""
    return path[len("file:") :] if path.startswith("file:") else path
