"""Structured Streaming versions of the incremental jobs.

Readings arrive as deliveries: all rows sharing a ``landed_at`` form one
delivery, and deliveries arrive in ``landed_at`` order as files in a landing
folder.  A file stream with ``Trigger.AvailableNow`` turns newly arrived
files into micro-batches; the checkpoint remembers which files were taken,
so a stopped stream resumes where it stopped.

Two kinds of streaming jobs live here:

* landed CSV files into a partitioned file sink, where Spark's sink log gives exactly-once results;
* ``foreachBatch`` jobs whose rules depend on the order of deliveries inside
  a micro-batch (lateness against the latest timestamp of earlier
  deliveries, first delivery of a key wins, statistics and anomalies published
  after every delivery).  Their outputs are written into
  ``batch_id=N`` partitions with dynamic partition overwrite and their
  carried values into a per-batch log, so a micro-batch replayed after a
  failure rewrites exactly what it wrote before.
"""
