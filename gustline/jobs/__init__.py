"""Ready-made jobs over a folder of input tables.

Each job takes a ``SparkSession`` and the folder holding the input Parquet
tables (``readings.parquet``, ``valid_ranges.parquet``, ``landed_lines.parquet``,
``feed_pages.parquet``) and returns a DataFrame.  Jobs that write take a fresh
folder under the session's checkpoint directory, so the lazily returned
DataFrame stays readable after the call.  Where a job's result can be stated
in SQL, the module holds that SQL as a constant named for what it computes;
it runs in DuckDB over views named after the input tables.
"""
