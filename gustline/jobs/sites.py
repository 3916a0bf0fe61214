"""One fact table from several sources of readings, and what is published from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.jobs.feed import INGEST_PAGED_FEED_SQL
from gustline.jobs.landed import EXTRACT_LANDED_READINGS_SQL
from gustline.jobs.loading import _FACT_SELECT, FULL_REFRESH_LOAD_SQL
from gustline.model import DEFAULT_RANGES, FACT_COLUMNS, FACT_SCHEMA, ValidRanges
from gustline.operators.cleaning import to_fact
from gustline.operators.loading import absent_keys
from gustline.operators.power import anomalies_from_means
from gustline.plans.published import PublishedVersions
from gustline.plans.stores import ANOMALIES, STATS, merge_partials, partial_power, read_or_empty
from gustline.sources.tables import clustered

SITES_SCHEMA = T.StructType([*FACT_SCHEMA.fields, T.StructField("source", T.StringType())])

LOAD_ALL_SOURCES_SQL = f"""
WITH offered AS (
  SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, 1 AS place, 'readings' AS source FROM ({FULL_REFRESH_LOAD_SQL}) a
  UNION ALL SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, 2, 'files' FROM ({EXTRACT_LANDED_READINGS_SQL}) b
  UNION ALL SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, 3, 'feed' FROM ({INGEST_PAGED_FEED_SQL}) c
), kept AS (
  SELECT * FROM offered WHERE timestamp IS NOT NULL QUALIFY place = MIN(place) OVER (PARTITION BY timestamp, turbine_id)
)
SELECT {_FACT_SELECT.format(missing="false")}, source FROM kept
"""


class SiteFacts:
    """A fact table over several sources under ``root``, partitioned by source and reading date."""

    def __init__(self, spark: SparkSession, root: str, ranges: ValidRanges = DEFAULT_RANGES):
        self.spark, self.path, self.ranges = spark, f"{root}/wtdata", ranges
        self.versions = PublishedVersions(spark, f"{root}/published")

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, SITES_SCHEMA).select(*FACT_COLUMNS, "source")

    def load(self, sources: dict[str, DataFrame]) -> None:
        """Replace the table by the readings of all sources, given in the order of their precedence.

        A dated reading comes in when no source before its own has its time and turbine; repeats
        within a source all come in.  Each source is replaced as a whole, so a load that was stopped is simply run again.
        """
        names = list(sources)
        for name, readings in sources.items():
            facts = to_fact(readings.where(F.col("timestamp").isNotNull()), self.ranges, is_missing=False)
            new = absent_keys(facts, self.read().where(F.col("source").isin(names[: names.index(name)]))).select(*FACT_COLUMNS)
            clustered(new, ["outputdate"]).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
                "outputdate"
            ).parquet(f"{self.path}/source={name}")

    def publish(self) -> None:
        """Publish statistics and anomalies of all turbines, each compared with the fleet of all sources."""
        version = F.lit(dt.date.today()).alias("version")
        totals = merge_partials(partial_power(self.read()))
        anomalies = anomalies_from_means(totals.select("turbine_id", F.col("avg_power").alias("turbine_mean")))
        stats = totals.select("turbine_id", "min_power", "max_power", "avg_power", version)
        self.versions.publish({STATS: stats, ANOMALIES: anomalies.select("*", version)})


def load_all_sources(spark: SparkSession, sources: dict[str, DataFrame], root: str, ranges: ValidRanges = DEFAULT_RANGES) -> DataFrame:
    """Load readings of several sources into one fact table, publish its results, and return its rows with their source."""
    facts = SiteFacts(spark, root, ranges)
    facts.load(sources)
    facts.publish()
    return facts.read()
