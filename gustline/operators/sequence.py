"""Previous-element lookups over per-key time series without hot partitions.

A window partitioned by turbine alone sends all of one turbine's readings to
one task; a high-rate logger can hold a large share of all rows.  Here the
series is cut into clock buckets (hours by default) and ``lag`` runs within
(key, bucket).  The first row of a bucket needs the last timestamp of the
key's previous non-empty bucket: a per-bucket summary (one row per bucket,
its size set by the time span, not by the number of readings) supplies it as
one extra "carry" row per bucket, dated at that previous timestamp, so a
single window over rows plus carry rows answers every row with one shuffle
of the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.time import truncate


def with_previous(
    df: DataFrame, keys: list[str], ts: str = "timestamp", prev: str = "prev_ts", bucket: str = "hour"
) -> DataFrame:
    """Add ``prev``: the ``ts`` of the preceding row in ``ts`` order within ``keys``.

    Ties keep their order unspecified, as in a window; a tie's predecessor is
    the other tied value.  Rows with NULL ``ts`` get NULL.  Key columns may be
    NULL and then form their own series.
    """
    rows = df.withColumn("_bucket", truncate(ts, bucket)).withColumn("_carry_row", F.lit(False))
    last_before = F.lag("_last").over(Window.partitionBy(*keys).orderBy("_bucket"))
    carries = (
        rows.where(F.col(ts).isNotNull())
        .groupBy(*keys, "_bucket")
        .agg(F.max(ts).alias("_last"))
        .select(*keys, "_bucket", last_before.alias(ts), F.lit(True).alias("_carry_row"))
    )
    together = rows.unionByName(carries, allowMissingColumns=True)
    # a carry row is dated before every row of its bucket (or NULL for a key's first bucket), so it sorts first
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(F.col(ts).asc_nulls_first(), F.col("_carry_row").desc())
    return (
        together.withColumn(prev, F.when(F.col(ts).isNotNull(), F.lag(ts).over(in_bucket)))
        .where(~F.col("_carry_row"))
        .drop("_bucket", "_carry_row")
    )
