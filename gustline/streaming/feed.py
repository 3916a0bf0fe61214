"""Feed pages turned into reading records as the fetches are saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.model import READING_SCHEMA
from gustline.plans.stores import read_or_empty
from gustline.sources.feed import counting_fetches, records
from gustline.streaming.common import run_available, write_batch_partition

FEED_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType(), True),
        T.StructField("page_url", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampNTZType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)
RECORD_COLUMNS = ["page_url", "timestamp", "turbine_id", "wind_speed", "wind_direction", "power_output"]
_VERSION = T.StructType([T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("fetch_id", T.LongType())])
FETCHES_SCHEMA = T.StructType([T.StructField("page_url", T.StringType()), T.StructField("_v", _VERSION)])
RECORDS_SCHEMA = T.StructType([*FETCHES_SCHEMA.fields, *READING_SCHEMA.fields])


class FeedRecords:
    """Records of each micro-batch's counting fetches, tagged with the fetch that delivered them.

    A page fetched again later replaces its earlier records: ``result`` keeps,
    per page URL, only the records of its latest counting fetch, which may hold none.  Failed and
    unparsable fetches are skipped without stopping the stream.
    """

    def __init__(self, spark: SparkSession, source: str, state: str, files_per_batch: int = 4):
        self.spark = spark
        self.source = source
        self.state = state.rstrip("/")
        self.files_per_batch = files_per_batch

    def run(self) -> None:
        stream = (
            self.spark.readStream.schema(FEED_PAGES_SCHEMA)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(self.source)
        )
        run_available(stream, f"{self.state}/checkpoint", self.handle)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        fetches = counting_fetches(batch).select("page_url", F.col("version").alias("_v"))
        write_batch_partition(fetches, f"{self.state}/fetches", batch_id)
        write_batch_partition(records(batch).join(fetches, "page_url"), f"{self.state}/records", batch_id)

    def result(self) -> DataFrame:
        fetches = read_or_empty(self.spark, f"{self.state}/fetches", FETCHES_SCHEMA)
        saved = read_or_empty(self.spark, f"{self.state}/records", RECORDS_SCHEMA)
        newest = fetches.groupBy("page_url").agg(F.max("_v").alias("_v"))
        return saved.join(newest, ["page_url", "_v"]).select(*RECORD_COLUMNS)
