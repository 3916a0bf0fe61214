"""Stored state of the incremental load: fact table, watermark, publication tables.

All state lives in Parquet folders on shared storage, so a run can stop at
any point and a new run, on any machine, resumes from it.  The fact table is
partitioned by reading date, which lets each landing read only the dates it
can touch.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.model import FACT_COLUMNS, FACT_SCHEMA, ValidRanges
from gustline.operators.cleaning import clean
from gustline.operators.joins import materialised
from gustline.operators.loading import absent_keys, batch_dates, target_keys_for_dates
from gustline.operators.power import anomalies_from_means
from gustline.plans.published import PublishedVersions
from gustline.plans.rewrites import DateRewrites
from gustline.sources.tables import clustered, overwrite_parquet


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


class FactTable:
    """The insert-only fact table: a Parquet folder partitioned by ``outputdate``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, FACT_SCHEMA).select(*FACT_COLUMNS)

    def ensure(self) -> None:
        """Create the folder with the fact schema when it does not exist, and complete what a stopped rewrite has left."""
        try:
            self.spark.read.schema(FACT_SCHEMA).parquet(self.path)
        except AnalysisException:
            self.spark.createDataFrame([], FACT_SCHEMA).write.mode("append").partitionBy("outputdate").parquet(
                self.path
            )
        DateRewrites(self.spark, self.path).finish()

    def rows_on(self, day: dt.date) -> DataFrame:
        """Fact rows of one date; a partition filter, so only that folder is read."""
        return self.read().where(F.col("outputdate") == F.lit(day))

    def append_absent(self, batch: DataFrame, dates: list[dt.date] | None = None) -> tuple[dt.date | None, dt.date | None]:
        """Append the rows of a (staged) batch whose key the table lacks; return the batch's first and last date.

        Of the table, only the keys of the dates that occur in the batch (and
        undated ones) are read, so one misdated row adds one date, not all
        between.  They are looked up unless given in ``dates``, in order.  New rows are clustered by date: each date gets few files.
        """
        if dates is None:
            dates = batch_dates(batch)
        keys = target_keys_for_dates(self.read(), dates)
        if keys.isEmpty():
            keys = keys.limit(0)  # known when the join is planned, so the batch is not shuffled for it
        new = absent_keys(batch, keys).select(*FACT_COLUMNS)
        clustered(new, ["outputdate"]).write.mode("append").partitionBy("outputdate").parquet(self.path)
        return (dates[0], dates[-1]) if dates else (None, None)

    def reclean(self, ranges: ValidRanges) -> None:
        """Recompute the cleaned columns after the valid ranges changed.

        Only dates on which a value changes are rewritten, each as a whole.
        """
        stored = self.read()
        cleaned = [c for c in FACT_COLUMNS if c.endswith("_cleaned")]
        before = stored.withColumns({f"{c}_before": F.col(c) for c in cleaned})
        after = clean(before, ranges)
        moved = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"{c}_before")) for c in cleaned])
        dates = materialised(after.where(moved).select(F.col("outputdate").alias("changed")).distinct())
        fresh = after.join(dates, F.col("outputdate").eqNullSafe(F.col("changed")), "left_semi").select(*FACT_COLUMNS)
        DateRewrites(self.spark, self.path).replace(fresh)

    def replace_copies(self, late: DataFrame) -> None:
        """Let late real rows take the place of imputed copies.

        Of each turbine and date in ``late`` all copies go, and the late rows come in whose key no real row has.
        Only the dates of late rows are rewritten, in one step, so a rerun finds them either as they were or done.
        """
        dates = batch_dates(late)
        stored = self.read().where(F.col("outputdate").isin(dates))
        met = late.select(F.col("turbine_id").alias("_turbine"), F.col("outputdate").alias("_date")).distinct()
        same = F.col("turbine_id").eqNullSafe(F.col("_turbine")) & (F.col("outputdate") == F.col("_date"))
        copies = stored.where("is_missing").join(met, same, "left_anti")
        real = stored.where("not is_missing")
        DateRewrites(self.spark, self.path).replace(copies.unionByName(real).unionByName(absent_keys(late, real)))

    def replace(self, df: DataFrame) -> None:
        """Replace the whole table."""
        (
            clustered(df.select(*FACT_COLUMNS), ["outputdate"])
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("outputdate")
            .parquet(self.path)
        )


WATERMARK_SCHEMA = T.StructType(
    [
        T.StructField("watermark_date", T.DateType(), True),
        T.StructField("landing_date", T.DateType(), True),
        T.StructField("first_date", T.DateType(), True),
        T.StructField("last_date", T.DateType(), True),
        T.StructField("entry", T.LongType(), True),
        T.StructField("published_entry", T.LongType(), True),
    ]
)


class WatermarkStore:
    """The high-water reading date, kept as an append-only log of advances.

    The current watermark is the latest date in the log; an empty or missing
    log means a first run.  Appending a row is the commit point of a landing;
    the row also records the reading dates the landing loaded, its own number
    in the log and the last entry whose publication had completed, so that
    publications can catch up on every date loaded since they last ran,
    in whatever order days are loaded.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def log(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, WATERMARK_SCHEMA)

    def current(self) -> dt.date | None:
        return self.log().agg(F.max("watermark_date")).first()[0]

    def advance(
        self,
        watermark: dt.date | None,
        landing: dt.date | None = None,
        first: dt.date | None = None,
        last: dt.date | None = None,
        entry: int | None = None,
        published_entry: int | None = None,
    ) -> None:
        values = [watermark, landing, first, last, entry, published_entry]
        row = self.spark.range(1).select(
            *[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, WATERMARK_SCHEMA.fields)]
        )
        row.write.mode("append").parquet(self.path)

    def state(self) -> tuple[dt.date | None, int, int]:
        """The current watermark, the last entry's number and that of the last one known to be published."""
        row = self.log().agg(F.max("watermark_date"), F.max("entry"), F.max("published_entry")).first()
        return row[0], row[1] or 0, row[2] or 0

    def loaded_after(self, entry: int) -> list[tuple[dt.date, dt.date]]:
        """Date ranges loaded by later entries than this one: a few rows at most."""
        log = self.log().where(F.col("first_date").isNotNull() & (F.col("entry") > entry))
        return [(r["first_date"], r["last_date"]) for r in log.select("first_date", "last_date").distinct().collect()]

    def rebuild(self, runs: DataFrame) -> None:
        """Replace the log by that of a whole history of landings, given as landing_date, first_date and watermark_after.

        Nothing counts as published, so the next run publishes every date.
        """
        entry = F.row_number().over(Window.orderBy("landing_date"))
        values = {
            "watermark_date": F.col("watermark_after"),
            "landing_date": F.col("landing_date"),
            "first_date": F.col("first_date"),
            "last_date": F.when(F.col("first_date").isNotNull(), F.col("watermark_after")),
            "entry": entry,
            "published_entry": F.lit(None),
        }
        log = runs.select(*[values[f.name].cast(f.dataType).alias(f.name) for f in WATERMARK_SCHEMA.fields])
        log.coalesce(1).write.mode("overwrite").parquet(self.path)

    def reset(self, watermark: dt.date | None, landing: dt.date | None = None) -> None:
        """Replace the log, e.g. after a full refresh."""
        rows = [] if watermark is None else [(watermark, landing, None, None, None, None)]
        self.spark.createDataFrame(rows, WATERMARK_SCHEMA).coalesce(1).write.mode("overwrite").parquet(self.path)


PARTIALS_SCHEMA = T.StructType(
    [
        T.StructField("turbine_id", T.LongType(), True),
        T.StructField("po_count", T.LongType(), True),
        T.StructField("po_sum", T.DoubleType(), True),
        T.StructField("min_power", T.DoubleType(), True),
        T.StructField("max_power", T.DoubleType(), True),
        T.StructField("outputdate", T.DateType(), True),
    ]
)


def partial_power(rows: DataFrame, power_col: str = "power_output_cleaned", by: list[str] | None = None) -> DataFrame:
    """Mergeable per-turbine aggregates of cleaned power: count, sum, min, max."""
    p = F.col(power_col)
    return rows.groupBy(*(by or []), "turbine_id").agg(
        F.count(p).alias("po_count"), F.sum(p).alias("po_sum"), F.min(p).alias("min_power"), F.max(p).alias("max_power")
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine partial aggregates into per-turbine totals with the mean."""
    return partials.groupBy("turbine_id").agg(
        F.sum("po_count").alias("po_count"),
        F.sum("po_sum").alias("po_sum"),
        F.min("min_power").alias("min_power"),
        F.max("max_power").alias("max_power"),
    ).withColumn("avg_power", F.when(F.col("po_count") > 0, F.col("po_sum") / F.col("po_count")))


STATS, ANOMALIES = "stats_wt_power", "anomalies_wt_power"


class Publication:
    """Per-turbine statistics and anomaly tables, republished from per-day partial aggregates.

    The partials are partitioned by reading date; after a load only the
    dates it touched are recomputed from the fact table (an idempotent
    dynamic partition overwrite), so republishing never rescans all history.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.partials_path = f"{root}/power_partials"
        self.versions = PublishedVersions(spark, f"{root}/published")

    def partials(self) -> DataFrame:
        return read_or_empty(self.spark, self.partials_path, PARTIALS_SCHEMA)

    def refresh_dates(self, fact: FactTable, ranges: list[tuple[dt.date, dt.date]]) -> None:
        """Recompute the partial aggregates of the dates in ``ranges`` from the fact table."""
        ranges = [(a, b) for a, b in ranges if a is not None and b is not None]
        if not ranges:
            return
        wanted = reduce(lambda x, y: x | y, [F.col("outputdate").between(F.lit(a), F.lit(b)) for a, b in ranges])
        rows = fact.read().where(wanted)
        fresh = partial_power(rows, by=["outputdate"]).select(*[f.name for f in PARTIALS_SCHEMA.fields])
        (
            fresh.repartition("outputdate")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("outputdate")
            .parquet(self.partials_path)
        )

    def publish(self, day: dt.date) -> None:
        """Publish both tables as the version of ``day``."""
        totals = merge_partials(self.partials())
        stats = totals.select("turbine_id", "min_power", "max_power", "avg_power")
        anomalies = anomalies_from_means(totals.select("turbine_id", F.col("avg_power").alias("turbine_mean")))
        version = F.lit(day).alias("version")
        self.versions.publish({STATS: stats.select("*", version), ANOMALIES: anomalies.select("*", version)})

    def stats(self) -> DataFrame:
        return self.versions.read(STATS)

    def anomalies(self) -> DataFrame:
        return self.versions.read(ANOMALIES)
