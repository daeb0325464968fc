"""clicklens: clickstream analytics on Spark DataFrames.

Every report is a lazy DataFrame-to-DataFrame function built from Spark
built-ins, so Catalyst can prune columns, push filters into the Parquet
scan and plan partial aggregation before every shuffle.

Subpackages:

- ``functions``: column expressions (sentinels, action kinds, percent text).
- ``sources``: readers and writers (raw log parsing with quarantine, tables,
  JSON and text round trips).
- ``operators``: the reports themselves, grouped by subject.
- ``plans``: runnable jobs that read a folder of tables and write results.
- ``streaming``: Structured Streaming versions of the ingest and reports.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
