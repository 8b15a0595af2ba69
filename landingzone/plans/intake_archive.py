"""The archive of all uploaded intake files, parsed into one table of string rows.

Uploads are kept byte for byte.  This job reads those not archived yet, current or not, and appends their records.  A log
names the uploads that are done; those of a run that stopped are finished by the next one, and none comes twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landingzone.functions.intake import INTAKE_COLUMNS
from landingzone.operators.tables import append_once, batches, create_database, create_table
from landingzone.sources.archive import archive_database, read_archive
from landingzone.sources.csv import parse_csv_files

_ARCHIVE_DDL = "landing_id bigint, line_no int, " + ", ".join(f"{c} string" for c in INTAKE_COLUMNS)


def archive_uploads(uploads: DataFrame, table: str, log: str) -> DataFrame:
    """Append the records of uploads ``(landing_id, content)`` that ``log`` doesn't name to ``table``; return the table."""
    spark = uploads.sparkSession
    create_database(spark, table.rsplit(".", 1)[0])
    create_table(spark, table, _ARCHIVE_DDL)
    create_table(spark, log, "landing_id bigint")
    for batch, name in batches(uploads.select("landing_id"), log, "landing_id"):
        # Whole files are few rows, often all in one split: deal them out before they are parsed.
        new = uploads.join(batch, "landing_id", "left_semi").repartition("landing_id")
        append_once(parse_csv_files(new, INTAKE_COLUMNS, "landing_id"), table, name)
        append_once(batch, log, name)
    return spark.table(table)


def intake_archive_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every uploaded intake file, as strings, with its upload and its place there."""
    database = archive_database(data_dir)
    return archive_uploads(read_archive(spark, data_dir, "intake_raw"), f"{database}.intake_archive", f"{database}.intake_archived")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, archive tables registered as views) for tests
# ---------------------------------------------------------------------------

ARCHIVED_LINES_SQL = f"SELECT DISTINCT landing_id, line_no, {', '.join(INTAKE_COLUMNS)} FROM student_intake"
