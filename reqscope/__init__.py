"""reqscope: HTTP request-log analytics and alerting on Apache Spark.

The package loads request logs from CSV files into a partitioned Parquet table,
reports error rates, exact latency percentiles, hourly error spikes and daily
trends, builds the datasets behind a monitoring dashboard, and evaluates
threshold alert rules once, over history, or continuously with Structured
Streaming. Every operator is a DataFrame-to-DataFrame function built from
Spark's own operators, so Catalyst plans, prunes and distributes the work.

Layout:

* ``functions``  -- column expressions shared by all operators (status classes,
  exact rounding, time buckets, percentiles, labels, alert text).
* ``sources``    -- readers and writers: the stored table, incoming CSV log
  files, CSV export, relational databases.
* ``operators``  -- reports, dashboard panels, alert rules, rollups, ids.
* ``plans``      -- runnable jobs that read a folder of tables, run operators
  and write results.
* ``streaming``  -- Structured Streaming versions of the alert rules, rollups
  and file ingest.
"""

__version__ = "0.1.0"
