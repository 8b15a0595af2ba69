"""End-to-end jobs.  Functions taking ``(spark, data_dir)`` read the archive tables in ``data_dir``."""
