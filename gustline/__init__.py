"""gustline: Spark-native processing of wind-turbine telemetry.

The package turns landed turbine readings into a clean, incrementally loaded
fact table and publishes per-turbine statistics and fleet-relative anomaly
flags.  Every operator is a function from DataFrames to a DataFrame built on
Spark's own functions, so Catalyst plans the work and it scales with the
cluster.

Subpackages:
    functions  column expressions (clamping, text parsing, URL handling)
    sources    readers and writers (Parquet, CSV folders, JSON feed pages, tables)
    operators  DataFrame-to-DataFrame building blocks (cleaning, gap fill,
               insert-only load, statistics, profiling, quality checks)
    plans      multi-step batch jobs (daily landing runs, backfills, refreshes)
    streaming  Structured Streaming versions of the incremental jobs
    jobs       ready-made jobs over a folder of input tables
"""

__version__ = "0.1.0"
