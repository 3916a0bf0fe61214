"""Shared pieces of the streaming jobs: delivery source, batch log, lateness marks, idempotent writes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.functions.time import ntz
from gustline.model import LANDED_SCHEMA
from gustline.operators.joins import materialised

# Lateness limit of the streaming jobs: rows older than the latest timestamp
# of earlier deliveries minus this many hours are too late.
LATENESS_HOURS = 48


def delivery_stream(spark: SparkSession, folder: str, files_per_batch: int = 4, schema: T.StructType = LANDED_SCHEMA) -> DataFrame:
    """Readings arriving as Parquet files in a landing folder, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Reliable checkpoints go to the cluster's shared folder; a local session without one gets a temporary folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        from gustline.sources.tables import work_folder

        work_folder(spark, "checkpoints")


def run_available(
    stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None] | None = None, **writer
) -> None:
    """Process everything available now, then stop; the checkpoint makes the next run resume."""
    ensure_checkpoint_dir(stream.sparkSession)
    w = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if handler is not None:
        w = w.foreachBatch(handler)
    for k, v in writer.items():
        w = getattr(w, k)(*v) if isinstance(v, tuple) else getattr(w, k)(v)
    q = w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's output into its own ``batch_id`` partition, replacing an earlier attempt."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


BATCH_LOG_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType(), False), T.StructField("mark", T.TimestampNTZType(), True)]
)


class BatchLog:
    """Carried value of a streaming job per micro-batch (the latest kept timestamp).

    The value in force for batch ``N`` is the one logged by the latest batch
    before ``N``, so a replayed batch sees the same value as its first try.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def mark_before(self, batch_id: int):
        df = read_or_none(self.spark, self.path)
        if df is None:
            return None
        row = df.where(F.col("batch_id") < batch_id).orderBy(F.col("batch_id").desc()).limit(1).collect()
        return row[0]["mark"] if row else None

    def last(self) -> int | None:
        """The latest micro-batch whose output is complete."""
        df = read_or_none(self.spark, self.path)
        return None if df is None else df.agg(F.max("batch_id")).first()[0]

    def record(self, batch_id: int, mark) -> None:
        row = self.spark.createDataFrame([(int(batch_id), mark)], BATCH_LOG_SCHEMA)
        write_batch_partition(row.drop("batch_id"), self.path, batch_id)


def kept_for_mark(ts: str = "timestamp") -> Column:
    """Rows that can move the lateness mark: dated, and not after their own landing."""
    return F.col(ts).isNotNull() & (F.col(ts) <= F.col("landed_at"))


def with_marks(batch: DataFrame, previous, kept: Column | None = None) -> tuple[DataFrame, object, DataFrame]:
    """Add ``_mark``: the latest kept timestamp of all earlier deliveries, this batch's included.

    Deliveries inside the micro-batch are ordered by ``landed_at``; the
    per-delivery table has one row per delivery, so its window and the
    broadcast back to the rows are small.  One pass over the batch makes it.  Returns the marked rows, the
    mark after the whole batch, and the per-delivery table.
    """
    kept = kept if kept is not None else kept_for_mark()
    deliveries = batch.groupBy("landed_at").agg(F.max(F.when(kept, F.col("timestamp"))).alias("_dmax"))
    before = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    prev = ntz(previous)
    marks = materialised(deliveries.withColumn("_mark", F.greatest(F.max("_dmax").over(before), prev)))
    after = marks.agg(F.greatest(F.max("_dmax"), prev).alias("m")).first()["m"]
    small = marks.select("landed_at", "_mark")
    return batch.join(small, "landed_at"), after, small


def too_late(mark: Column, hours: int = LATENESS_HOURS) -> Column:
    """True when a row's timestamp is before the mark minus the lateness limit."""
    return F.coalesce(F.col("timestamp") < mark - F.make_dt_interval(hours=F.lit(hours)), F.lit(False))


def first_delivery_only(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the earliest delivery (by ``landed_at``) holding each key; keys compare null-safely."""
    w = Window.partitionBy(*keys)
    return df.withColumn("_first", F.min("landed_at").over(w)).where(F.col("landed_at") == F.col("_first")).drop("_first")
