"""Newly landed CSV files ingested as a stream into the dated extract, each file exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.model import EXTRACT_COLUMNS
from gustline.sources.landed import CSV_GLOB, parse_lines
from gustline.sources.tables import setting
from gustline.streaming.common import run_available

# Text that one micro-batch takes, and so the most that one task writes for a date.
BYTES_PER_BATCH = 256 * 1024 * 1024
# Tasks that look up a micro-batch's files. Spark would start one for each file, up to 10,000.
LISTING_TASKS = "64"


class LandedFiles:
    """Stream ``*.csv`` files of a landing folder into a Parquet extract partitioned by reading date.

    Each file is read whole and parsed by the landed-file rules.  The file
    source's checkpoint remembers which files were taken and the file sink's
    log which output belongs to a committed batch, so a restart neither skips
    nor repeats a file.

    Landed files are small and many, so a micro-batch takes files by their bytes,
    not by their number, and brings its readings together by date before it
    writes them: each date gets one file a micro-batch, not one for each landed file.
    """

    def __init__(self, spark: SparkSession, folder: str, state: str, bytes_per_batch: int = BYTES_PER_BATCH):
        self.spark = spark
        self.folder = folder
        self.state = state.rstrip("/")
        self.bytes_per_batch = bytes_per_batch
        self.output = f"{self.state}/extract"

    def parsed(self) -> DataFrame:
        files = (
            self.spark.readStream.option("pathGlobFilter", CSV_GLOB)
            .option("maxBytesPerTrigger", self.bytes_per_batch)
            .text(self.folder, wholetext=True)
            .select(F.col("_metadata.file_path").alias("file_name"), "value")
        )
        lines = files.select("file_name", F.posexplode(F.split("value", "\n", -1)).alias("_pos", "line")).select(
            "file_name", (F.col("_pos") + 1).alias("line_no"), "line"
        )
        dated = parse_lines(lines).withColumn("outputdate", F.to_date("timestamp")).select(*EXTRACT_COLUMNS)
        return dated.repartition("outputdate")

    def run(self) -> None:
        with setting(self.spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", LISTING_TASKS):
            run_available(
                self.parsed(), f"{self.state}/checkpoint", format="parquet", partitionBy="outputdate", outputMode="append",
                option=("path", self.output),
            )

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.output).select(*EXTRACT_COLUMNS)
