"""Exact medians of many groups, also of groups too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.operators.joins import materialised


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group its number of values and their median; of an even number, the mean of the two in the middle.

    Equal values are counted first.  The counted values are then cut into ranges by group and value, so a large
    group lies in many ranges and small ones share one.  A value's ranks in its group are its place
    in the range, after all that earlier ranges hold of the group.  Null values are left out, and groups without others too.
    """
    counted = rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_count"))
    ranges = materialised(counted.repartitionByRange(*keys, "_value").withColumn("_range", F.spark_partition_id()))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    held = ranges.groupBy(*keys, "_range").agg(F.sum("_count").alias("_held"))
    held = held.withColumns({"_before": F.coalesce(F.sum("_held").over(earlier), F.lit(0)), "_all": F.sum("_held").over(group)})
    # Only the range that holds a middle value is ranked.
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    middle = held.where((F.col("_before") < high) & (F.col("_before") + F.col("_held") >= low)).select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_range").alias("_in"), "_before", "_all")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    found = ranges.join(middle, [F.col("_range") == F.col("_in"), *same])
    upto = F.col("_before") + F.sum("_count").over(Window.partitionBy(*keys, "_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0))
    ranked = found.withColumn("_last", upto).withColumn("_first", F.col("_last") - F.col("_count") + 1)
    times = F.when(low.between(F.col("_first"), F.col("_last")), 1).otherwise(0) + F.when(high.between(F.col("_first"), F.col("_last")), 1).otherwise(0)
    chosen = ranked.withColumn("_times", times).where("_times > 0")
    return chosen.groupBy(*keys).agg(F.first("_all").alias("n"), (F.sum(F.col("_value") * F.col("_times")) / 2).alias("median"))
