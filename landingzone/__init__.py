"""landingzone: turn landed delimited files into typed, partitioned Spark tables.

The package covers three kinds of data work, all expressed with built-in
DataFrame and Spark SQL operations:

* a student-records summary ETL (header CSV -> tolerant casts -> grouped
  summary -> table replaced and partitioned by the group maximum), with its
  snapshot, point-in-time, incremental and streaming refresh variants;
* a delimited-text warehouse load (create database and table, append landed
  files, route partitions from the data), with batch and streaming loaders;
* audits and reports over the archive of landed intake files.

Sub-packages:

``functions``  column expressions (legacy tolerant casts, text helpers)
``sources``    readers for archive tables, header CSV and delimited text
``operators``  DataFrame -> DataFrame building blocks (current uploads,
               summaries, merges, audits) and table sinks
``plans``      end-to-end jobs, each callable as ``job(spark, data_dir)``
``streaming``  Structured Streaming versions of the refresh and load jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
