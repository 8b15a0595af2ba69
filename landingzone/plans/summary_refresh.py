"""Keeping the field-of-study summary current.

Two ways, with different costs:

* :func:`refresh_summary` rebuilds the table from scratch: every run re-reads
  the current uploads, caches nothing, and replaces the table (staged, so a
  failing run leaves the previous table readable).  Edits, deletions and
  header-only re-uploads show up at the next run.  :func:`run_every` repeats
  it on a fixed schedule in one thread, so runs never overlap.

* :func:`incremental_summary` processes only uploads not seen before.  It
  keeps, per landed path, the partial aggregates (counts, sums, minima,
  maxima) of that path's current upload.  A newer upload of a path replaces
  the path's partials, a header-only one removes them, an older one is
  ignored.  The summary is then re-derived from the partials, which are small
  (paths x groups), never from the raw lines.  Partials of replaced uploads are
  dropped from time to time, so their number follows the landing folder.  Every run is idempotent: a run
  that stops before recording its uploads is simply repeated.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from landingzone.operators.current import current_uploads, distinct_lines
from landingzone.operators.summary import (
    PARTITION_COLUMN,
    SUMMARY_INPUT_TYPES,
    SUMMARY_KEY,
    finish_partials,
    student_partials,
)
from landingzone.operators.tables import append_rows, create_database, create_table, open_replaceable, replace_table, stage
from landingzone.plans.student_summary import SUMMARY_TABLE, student_summary_etl
from landingzone.sources.archive import archive_database, intake_tables

PARTIALS_TABLE = "test.summary_partials_by_path"
PROCESSED_LOG = "test.summary_processed_uploads"
# Partials of replaced uploads are dropped when all partials are more than this many times those of current uploads.
KEPT_PARTIALS = 2

_PARTIALS_DDL = (
    "file_path string, landing_id bigint, landed_at timestamp_ntz, Field_of_Study string, "
    "n_age bigint, gpa_n bigint, gpa_sum double, gpa_min float, gpa_max float, wlb_n bigint, wlb_sum bigint"
)
_PROCESSED_DDL = "landing_id bigint, file_path string, landed_at timestamp_ntz"


def refresh_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One refresh: re-read the current landing content and replace the summary table.

    Nothing is cached: each call builds a new reader, so files are listed and
    read again.
    """
    return student_summary_etl(spark, data_dir, show=0)


def run_every(job: Callable[[], object], every_seconds: float = 60.0, runs: int | None = None) -> None:
    """Run ``job`` every ``every_seconds`` (``runs`` times, or until interrupted).

    Runs are sequential in the calling thread, so two runs never overlap and
    there is one writer at a time.  A run that raises is reported, and the
    next one starts on time; the table it was replacing is untouched.
    """
    done = 0
    while runs is None or done < runs:
        started = time.monotonic()
        try:
            job()
        except Exception:
            logging.getLogger(__name__).exception("a scheduled run failed")
        done += 1
        if runs is not None and done >= runs:
            break
        time.sleep(max(0.0, every_seconds - (time.monotonic() - started)))


def student_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary table after one scheduled refresh over ``data_dir``."""
    return refresh_summary(spark, data_dir)


def incremental_summary(
    intake: DataFrame,
    files: DataFrame,
    table: str = SUMMARY_TABLE,
    partials_table: str = PARTIALS_TABLE,
    processed_log: str = PROCESSED_LOG,
) -> DataFrame:
    """Fold uploads not processed before into the summary; return the summary table."""
    spark = intake.sparkSession
    create_database(spark, partials_table.rsplit(".", 1)[0])
    open_replaceable(spark, partials_table, _PARTIALS_DDL)
    create_table(spark, processed_log, _PROCESSED_DDL)

    processed = spark.table(processed_log)
    new = stage(
        files.select("landing_id", "file_path", "landed_at").join(processed.select("landing_id"), "landing_id", "left_anti"),
        processed_log + "_batch",
    )
    if new.limit(1).count():
        lines = distinct_lines(
            intake.join(new.select("landing_id"), "landing_id", "left_semi"), [SUMMARY_KEY, *SUMMARY_INPUT_TYPES]
        ).join(new, "landing_id")
        fresh = student_partials(lines, keys=("file_path", "landing_id", "landed_at", SUMMARY_KEY))
        append_rows(fresh, partials_table)
        append_rows(new, processed_log)
        for name in (partials_table, processed_log):
            spark.catalog.refreshTable(name)

    # A run that stopped before it logged its uploads left partials that the next run wrote again.
    current = current_uploads(spark.table(processed_log).dropDuplicates(["landing_id"])).select("landing_id")
    partials = spark.table(partials_table).join(current, "landing_id", "left_semi").dropDuplicates(["landing_id", SUMMARY_KEY])
    if spark.table(partials_table).count() > KEPT_PARTIALS * partials.count():
        partials = replace_table(partials, partials_table)
    return replace_table(finish_partials(partials), table, partition_by=(PARTITION_COLUMN,))


def student_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold every unprocessed upload into the summary table and return it.

    The partials and the processed-upload log live in the archive's own
    database; the summary table is ``test.partitioned_data``.
    """
    intake, files = intake_tables(spark, data_dir)
    db = archive_database(data_dir)
    return incremental_summary(
        intake, files, partials_table=f"{db}.summary_partials_by_path", processed_log=f"{db}.summary_processed_uploads"
    )
