"""Shared helpers: input tables, intermediate tables on shared storage, and connected components."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.sources.tables import table_path, work_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of a folder."""
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to the shared work folder, or a folder in it, and read it back.

    Later steps start from the files: a lost executor costs no recomputation
    of what came before, and every reader sees the same rows.
    """
    path = f"{folder}/{name}" if folder else work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder for tables that nothing reads any more when the block ends; their space is then free again."""
    folder = work_folder(spark, name)
    yield folder
    spark.range(0).write.mode("overwrite").parquet(folder)  # takes the place of all tables in it


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph: (node, root), root the smallest node reachable.

    ``edges`` has two columns (a, b) of one orderable type.  Each pass links every node's
    larger neighbours, then its smaller ones, to the smallest node it knows
    (the alternating star method), which ends after a number of passes
    logarithmic in the longest path.  No pass gathers a node's neighbours in
    one place: both are aggregates followed by a join, so a hub with many links
    is reduced where its links lie.
    """
    a, b = edges.columns
    now = stored(
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where("node != to").distinct(), "links"
    )
    while True:
        both = reduce(DataFrame.union, [now, now.select(F.col("to").alias("node"), F.col("node").alias("to"))])
        least = both.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = (
            both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("low").alias("to")).distinct()
        )
        low = large.groupBy("node").agg(F.min("to").alias("low"))
        small = large.join(low, "node").select(F.explode(F.array("node", "to")).alias("node"), F.col("low").alias("to"))
        after = stored(small.where("node != to").distinct(), "links")
        # A forest of stars has no node that is both a leaf and a root; equal link sets mean nothing moved.
        roots = after.select(F.col("to").alias("node")).distinct()
        if after.join(roots, "node", "left_semi").isEmpty() and _one_root_each(after):
            return after.select("node", F.col("to").alias("root"))
        now = after


def _one_root_each(links: DataFrame) -> bool:
    return links.groupBy("node").count().where("count > 1").isEmpty()


def numbered(df: DataFrame, *order: Column) -> DataFrame:
    """Rows with their place (``number``, from 0) in the given order, numbered without one task seeing them all.

    Rows are cut into ranges; each range's rows are numbered on their own, and
    the rows of earlier ranges, one count a range, are added.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(ranges.select("*", F.monotonically_increasing_id().alias("place")), "numbered")
    part = F.shiftright("place", 33)
    counts = placed.groupBy(part.alias("part")).count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select("part", before.alias("before"))
    within = F.col("place").bitwiseAND(F.lit(2**33 - 1))
    return placed.join(offsets, part == F.col("part")).select(*df.columns, (within + F.col("before")).alias("number"))
