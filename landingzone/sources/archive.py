"""Readers for the archive tables kept by the landing process.

Each archive table is one Parquet dataset named ``<table>.parquet`` under a
data directory.  Reads are lazy, so Catalyst prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession


def archive_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_archive(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one archive table (``student_intake``, ``intake_files``, ...)."""
    return spark.read.parquet(archive_path(data_dir, table))


def intake_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The intake line archive and its upload log: ``(student_intake, intake_files)``."""
    return read_archive(spark, data_dir, "student_intake"), read_archive(spark, data_dir, "intake_files")


def archive_database(data_dir: str, prefix: str = "lz") -> str:
    """The warehouse database that holds the stateful tables kept for one archive.

    Load logs, merge logs and partial aggregates record upload and request
    ids, which are unique only within one archive.  Giving every archive its
    own database keeps one archive's state from ever being read as another's.
    """
    folder = data_dir.rstrip("/")
    # An address such as hdfs://... is complete; only a local path depends on the working folder.
    digest = hashlib.sha1((folder if "://" in folder else os.path.abspath(folder)).encode()).hexdigest()[:12]
    return f"{prefix}_{digest}"
