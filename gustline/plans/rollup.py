"""Per-turbine power statistics kept current by folding in each landing.

The state is a table of partial aggregates (count, sum, min, max of cleaned
power per turbine) partitioned by landing date.  Folding a landing in reads
only that landing's rows and overwrites only its own partition, so a rerun
of the same landing is harmless; the current statistics merge the partials,
whose size is turbines times landings, not readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.functions.time import on_day
from gustline.model import DEFAULT_RANGES, ValidRanges
from gustline.operators.power import with_cleaned_power
from gustline.plans.stores import read_or_empty, merge_partials, partial_power

ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("turbine_id", T.LongType(), True),
        T.StructField("po_count", T.LongType(), True),
        T.StructField("po_sum", T.DoubleType(), True),
        T.StructField("min_power", T.DoubleType(), True),
        T.StructField("max_power", T.DoubleType(), True),
        T.StructField("landing_date", T.DateType(), True),
    ]
)


class PowerRollup:
    def __init__(self, spark: SparkSession, path: str, ranges: ValidRanges = DEFAULT_RANGES):
        self.spark = spark
        self.path = path
        self.ranges = ranges

    def fold(self, landed: DataFrame) -> None:
        """Fold in the rows of one or more landings, replacing those landings' partials."""
        rows = with_cleaned_power(landed, self.ranges).withColumn("landing_date", F.to_date("landed_at"))
        partials = partial_power(rows, by=["landing_date"]).select(*[f.name for f in ROLLUP_SCHEMA.fields])
        (
            partials.repartition("landing_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("landing_date")
            .parquet(self.path)
        )

    def fold_landing(self, readings: DataFrame, landing: dt.date) -> None:
        self.fold(readings.where(on_day(landing, "landed_at")))

    def stats(self) -> DataFrame:
        merged = merge_partials(read_or_empty(self.spark, self.path, ROLLUP_SCHEMA))
        return merged.select(
            "turbine_id",
            "po_count",
            F.when(F.col("po_count") > 0, F.col("po_sum")).alias("po_sum"),
            "min_power",
            "max_power",
            "avg_power",
        )
