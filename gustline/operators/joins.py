"""Small join sides, written out once so that Spark knows their size.

A side made by aggregation has no size that the planner can rely on.  Once
written, it has: Spark then broadcasts it or shuffles both sides by the bytes it
measures, every join that uses the side reads the same rows, and nothing
stays cached when the job is over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gustline.sources.tables import work_folder


def materialised(df: DataFrame) -> DataFrame:
    """``df`` written to the shared work folder and read back."""
    path = work_folder(df.sparkSession, "side")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
