"""Streaming jobs over delivered readings.

Each job owns a state folder: the stream checkpoint, a batch log where
needed, and its output tables.  ``run`` processes what has arrived and
stops; calling it again later (or after a crash) continues from the
checkpoint.  ``result`` reads the job's current output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.functions.cleaning import clamp
from gustline.functions.time import hour_start, ntz
from gustline.model import DEFAULT_RANGES, FACT_COLUMNS, KEY_COLUMNS, LANDED_COLUMNS, LANDED_SCHEMA, ValidRanges
from gustline.operators.cleaning import to_fact
from gustline.operators.joins import materialised
from gustline.operators.power import anomalies_from_means
from gustline.plans.stores import FactTable, read_or_empty
from gustline.streaming.common import (
    LATENESS_HOURS,
    BatchLog,
    delivery_stream,
    first_delivery_only,
    kept_for_mark,
    run_available,
    too_late,
    with_marks,
    write_batch_partition,
)


class StreamJob:
    """Base of a delivery-driven streaming job with a state folder."""

    name = "stream"

    def __init__(self, spark: SparkSession, source: str, state: str, files_per_batch: int = 4):
        self.spark = spark
        self.source = source
        self.state = state.rstrip("/")
        self.files_per_batch = files_per_batch
        self.checkpoint = f"{self.state}/checkpoint"

    def stream(self) -> DataFrame:
        return delivery_stream(self.spark, self.source, self.files_per_batch)

    def run(self) -> None:
        run_available(self.stream(), self.checkpoint, self._process)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        self._cached: list[DataFrame] = []
        try:
            self.handle(batch, batch_id)
        finally:
            for df in self._cached:
                df.unpersist()

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError


class LatenessJob(StreamJob):
    """A job whose rows are judged against the latest kept timestamp of earlier deliveries.

    Spark's own event-time watermark moves once per micro-batch and drops
    late rows per aggregation window; the rule here moves per delivery and
    judges each row, and a micro-batch may hold many deliveries.  So the mark
    is computed inside ``foreachBatch`` from a per-delivery maximum (one row
    per delivery) and carried between micro-batches in the batch log.
    """

    def __init__(self, spark, source, state, files_per_batch=4, lateness_hours: int = LATENESS_HOURS):
        super().__init__(spark, source, state, files_per_batch)
        self.lateness_hours = lateness_hours
        self.log = BatchLog(spark, f"{self.state}/marks")

    def marked(self, batch: DataFrame, previous):
        """The batch with each row's mark, and the mark after the batch; ``previous`` is the mark before it."""
        rows, mark, cached = with_marks(batch, previous)
        self._cached.append(cached)
        return rows, mark


HOURS_SCHEMA = T.StructType(
    [
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("n", T.LongType()),
        T.StructField("p_sum", T.DoubleType()),
        T.StructField("p_n", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


class HourlyFleetPower(LatenessJob):
    """Hourly event-time windows of fleet power, dropping rows that arrive too late.

    Each micro-batch adds per-hour partial sums of its accepted rows.  An hour
    is emitted to ``hours_final`` once no later row can fall into it (its end
    is at or before the mark minus the lateness limit).  Each micro-batch merges only the
    hours that close between the mark before it and the mark after it, so
    none is emitted twice; ``result`` merges all partials, emitted or not.
    """

    def __init__(self, spark, source, state, ranges: ValidRanges = DEFAULT_RANGES, **kw):
        super().__init__(spark, source, state, **kw)
        self.ranges = ranges

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        previous = self.log.mark_before(batch_id)
        marked, mark = self.marked(batch, previous)
        accepted = marked.where(kept_for_mark() & ~too_late(F.col("_mark"), self.lateness_hours))
        r = self.ranges.power_output
        partial = (
            accepted.withColumn("hour_start", hour_start("timestamp"))
            .withColumn("p", clamp("power_output", r.lower, r.upper))
            .groupBy("hour_start")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("p").alias("p_sum"), F.count("p").alias("p_n"))
        )
        write_batch_partition(partial, f"{self.state}/partials", batch_id)
        if mark is not None:
            closing = F.col("hour_start") <= self._last_closed(mark)
            if previous is not None:
                closing &= F.col("hour_start") > self._last_closed(previous)
            partials = self._partials().where(F.col("batch_id") <= batch_id).where(closing)
            write_batch_partition(self._merge(partials), f"{self.state}/hours_final", batch_id)
        self.log.record(batch_id, mark)

    def _last_closed(self, mark) -> Column:
        """The latest time at which an hour may start to be closed at a mark."""
        return ntz(mark) - F.make_dt_interval(hours=F.lit(self.lateness_hours + 1))

    def _partials(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.state}/partials", HOURS_SCHEMA)

    @staticmethod
    def _merge(partials: DataFrame) -> DataFrame:
        agg = partials.groupBy("hour_start").agg(
            F.sum("n").alias("readings"), F.sum("p_sum").alias("_s"), F.sum("p_n").alias("_c")
        )
        return agg.select(
            "hour_start", "readings", F.when(F.col("_c") > 0, F.col("_s") / F.col("_c")).alias("avg_power")
        )

    def result(self) -> DataFrame:
        return self._merge(self._partials())


PASSED_SCHEMA = T.StructType([*LANDED_SCHEMA.fields, T.StructField("batch_id", T.LongType())])


class DedupeReadings(LatenessJob):
    """Pass each reading key once: the first delivery holding it wins, too-late rows are dropped.

    Keys passed before are looked up in the job's own output, as far back as
    the lateness limit reaches; an older row is dropped as too late anyway.
    So the job keeps no state besides its output and the mark.  Of each key the rows are put in order, those
    passed before in front: one shuffle finds the row to pass, if it is new.
    """

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        previous = self.log.mark_before(batch_id)
        marked, mark = self.marked(batch, previous)
        candidates = marked.where(kept_for_mark() & ~too_late(F.col("_mark"), self.lateness_hours))
        passed = read_or_empty(self.spark, f"{self.state}/passed", PASSED_SCHEMA).where(F.col("batch_id") < batch_id)
        if previous is not None:
            passed = passed.where(~too_late(ntz(previous), self.lateness_hours))
        rows = candidates.select(*LANDED_COLUMNS, F.lit(True).alias("_new")).unionByName(
            passed.select(*KEY_COLUMNS, F.lit(False).alias("_new")), allowMissingColumns=True
        )
        best = [F.desc_nulls_last(c) for c in ("file_name", "power_output", "wind_speed", "wind_direction")]
        before = F.lag(F.lit(True)).over(Window.partitionBy(*KEY_COLUMNS).orderBy("_new", "landed_at", *best))
        first = rows.withColumn("_before", before).where(F.col("_new") & F.col("_before").isNull())
        write_batch_partition(first.select(*LANDED_COLUMNS), f"{self.state}/passed", batch_id)
        self.log.record(batch_id, mark)

    def result(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.state}/passed", LANDED_SCHEMA).select(*LANDED_COLUMNS)


QUARANTINE_SCHEMA = T.StructType([*LANDED_SCHEMA.fields, T.StructField("reason", T.StringType())])


class LateRowQuarantine(LatenessJob):
    """Route rows that event-time windows cannot accept to a quarantine table with the reason.

    Accepted rows continue to the ``accepted`` table in the same micro-batch.
    """

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        marked, mark = self.marked(batch, self.log.mark_before(batch_id))
        reason = (
            F.when(F.col("timestamp").isNull(), F.lit("no_timestamp"))
            .when(F.col("timestamp") > F.col("landed_at"), F.lit("clock_fault"))
            .when(too_late(F.col("_mark"), self.lateness_hours), F.lit("too_late"))
        )
        tagged = marked.withColumn("reason", reason)
        out = tagged.where(F.col("reason").isNotNull()).select(*LANDED_COLUMNS, "reason")
        write_batch_partition(out, f"{self.state}/quarantine", batch_id)
        write_batch_partition(tagged.where(F.col("reason").isNull()).select(*LANDED_COLUMNS), f"{self.state}/accepted", batch_id)
        self.log.record(batch_id, mark)

    def result(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.state}/quarantine", QUARANTINE_SCHEMA).select(*LANDED_COLUMNS, "reason")


class InsertOnlyLoad(StreamJob):
    """Load each delivery into the fact table insert-only; a replayed batch adds nothing.

    Within a micro-batch, a key's rows from its earliest delivery are the
    candidates (all of them, repeats included); they are appended when the
    fact table lacks the key.
    """

    def __init__(self, spark, source, state, ranges: ValidRanges = DEFAULT_RANGES, **kw):
        super().__init__(spark, source, state, **kw)
        self.ranges = ranges
        self.fact = FactTable(spark, f"{self.state}/wtdata")
        self.fact.ensure()

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        valid = batch.where(F.col("timestamp").isNotNull() & (F.to_date("timestamp") <= F.to_date("landed_at")))
        firsts = first_delivery_only(valid, KEY_COLUMNS)
        facts = materialised(to_fact(firsts, self.ranges, is_missing=False))
        self.fact.append_absent(facts)

    def result(self) -> DataFrame:
        return self.fact.read().select(*FACT_COLUMNS)


ACTIVE_HOURS_SCHEMA = T.StructType(
    [
        T.StructField("turbine_id", T.LongType()),
        T.StructField("session_start", T.TimestampNTZType()),
        T.StructField("session_end", T.TimestampNTZType()),
        T.StructField("readings", T.LongType()),
    ]
)


class OutageSessions(StreamJob):
    """Per-turbine activity sessions separated by silences longer than a gap.

    Each micro-batch appends its readings as short sessions, one per turbine
    and clock hour (readings within an hour are closer than any gap of an hour
    or more), and leaves earlier ones as they are.  ``result`` merges a turbine's
    short sessions where one starts no later than ``gap`` after everything
    before it ended (gaps-and-islands over session intervals, per turbine).
    """

    def __init__(self, spark, source, state, start, end, gap_hours: float = 3.0, **kw):
        super().__init__(spark, source, state, **kw)
        if gap_hours < 1.0:
            raise ValueError("sessions collapse readings per clock hour, so the gap must be at least an hour")
        self.start, self.end, self.gap_hours = start, end, gap_hours

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        d = F.to_date("timestamp")
        rows = batch.where(F.col("turbine_id").isNotNull() & d.between(F.lit(self.start), F.lit(self.end)))
        points = rows.groupBy("turbine_id", hour_start("timestamp").alias("_hour")).agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            F.count(F.lit(1)).alias("readings"),
        ).drop("_hour")
        write_batch_partition(points, f"{self.state}/hours", batch_id)

    def result(self) -> DataFrame:
        points = read_or_empty(self.spark, f"{self.state}/hours", ACTIVE_HOURS_SCHEMA)
        w = Window.partitionBy("turbine_id").orderBy("session_start", "session_end").rowsBetween(
            Window.unboundedPreceding, -1
        )
        gap = F.make_dt_interval(secs=F.lit(float(self.gap_hours) * 3600.0))
        new_island = F.coalesce(F.col("session_start") > F.max("session_end").over(w) + gap, F.lit(True))
        island = F.sum(new_island.cast("int")).over(
            Window.partitionBy("turbine_id").orderBy("session_start", "session_end").rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
        )
        return (
            points.withColumn("_island", island)
            .groupBy("turbine_id", "_island")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("readings").alias("readings"),
            )
            .drop("_island")
        )


MARKS_SCHEMA = T.StructType([T.StructField("landed_at", T.TimestampNTZType()), T.StructField("mark", T.TimestampNTZType())])


class DeliveryMarks(LatenessJob):
    """Per delivery the mark that lateness is judged by: the latest kept timestamp of all earlier deliveries."""

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        _, mark, deliveries = with_marks(batch, self.log.mark_before(batch_id))
        write_batch_partition(deliveries.select("landed_at", F.col("_mark").alias("mark")), f"{self.state}/deliveries", batch_id)
        self.log.record(batch_id, mark)

    def result(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.state}/deliveries", MARKS_SCHEMA)


TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("turbine_id", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("readings", T.LongType()),
        T.StructField("po_count", T.LongType()),
        T.StructField("po_sum", T.DoubleType()),
        T.StructField("min_power", T.DoubleType()),
        T.StructField("max_power", T.DoubleType()),
    ]
)


class RunningStats(StreamJob):
    """Per-turbine power statistics, published as a new version of the table after every delivery.

    A micro-batch may hold many deliveries.  Their partial sums are added up in the order of landing, on top of
    the totals that the micro-batch before left, so each delivery gets its own version however the deliveries are batched.
    A version is stored as the rows that its delivery changed: storage grows with the readings, not with
    deliveries times turbines, and ``result`` shows the whole table as of the last delivery or any earlier one.

    The totals lie in two folders that take turns: a micro-batch reads one and replaces the other, so it can be repeated
    after a stop, and readers of the current table never meet a folder that is being written.
    """

    def __init__(self, spark, source, state, ranges: ValidRanges = DEFAULT_RANGES, **kw):
        super().__init__(spark, source, state, **kw)
        self.ranges = ranges
        self.log = BatchLog(spark, f"{self.state}/published")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        r = self.ranges.power_output
        p = clamp("power_output", r.lower, r.upper)
        delivered = batch.groupBy("turbine_id", "landed_at").agg(
            F.count(F.lit(1)).alias("readings"), F.count(p).alias("po_count"), F.sum(p).alias("po_sum"), F.min(p).alias("min_power"), F.max(p).alias("max_power")
        )
        before = self._totals(batch_id - 1)
        rows = delivered.withColumn("new", F.lit(True)).unionByName(before.withColumn("new", F.lit(False)))
        so_far = Window.partitionBy("turbine_id").orderBy("new", "landed_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        sums = [F.sum(c).over(so_far).alias(c) for c in ("readings", "po_count", "po_sum")]
        running = rows.select("turbine_id", "landed_at", "new", *sums, F.min("min_power").over(so_far).alias("min_power"), F.max("max_power").over(so_far).alias("max_power"))
        write_batch_partition(running.where("new").drop("new"), f"{self.state}/versions", batch_id)
        changed = self._versions().where(F.col("batch_id") == batch_id).drop("batch_id")
        self._latest(before.unionByName(changed)).write.mode("overwrite").parquet(self._folder(batch_id))
        self.log.record(batch_id, None)

    def _folder(self, batch_id: int) -> str:
        return f"{self.state}/totals-{batch_id % 2}"

    def _totals(self, batch_id: int) -> DataFrame:
        """Every turbine's totals after a micro-batch, this one or the one before it."""
        return read_or_empty(self.spark, self._folder(batch_id), TOTALS_SCHEMA)

    def _versions(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.state}/versions", T.StructType([*TOTALS_SCHEMA.fields, T.StructField("batch_id", T.LongType())]))

    @staticmethod
    def _latest(totals: DataFrame) -> DataFrame:
        """The last totals of each turbine: those that count most readings, as every delivery adds some."""
        names = [f.name for f in TOTALS_SCHEMA.fields if f.name != "turbine_id"]
        return totals.groupBy("turbine_id").agg(F.max_by(F.struct(*names), "readings").alias("last")).select("turbine_id", "last.*")

    def published(self, totals: DataFrame) -> DataFrame:
        """The published table as the totals of all turbines give it."""
        mean = F.when(F.col("po_count") > 0, F.col("po_sum") / F.col("po_count"))
        return totals.select("turbine_id", "readings", "min_power", "max_power", mean.alias("avg_power"))

    def deliveries(self) -> DataFrame:
        """The deliveries after which the table was published."""
        return self._versions().select("landed_at").distinct()

    def result(self, delivery: dt.datetime | None = None) -> DataFrame:
        """The table after the last delivery, or as it was after an earlier one."""
        if delivery is None:
            return self.published(self._totals(self.log.last() or 0))
        earlier = F.col("landed_at").isNull() | (F.col("landed_at") <= ntz(delivery))
        return self.published(self._latest(self._versions().drop("batch_id").where(earlier)))


class AnomalyRefresh(RunningStats):
    """The fleet two-sigma anomaly table, published as a new version after every delivery."""

    def published(self, totals: DataFrame) -> DataFrame:
        return anomalies_from_means(super().published(totals).select("turbine_id", F.col("avg_power").alias("turbine_mean")))
