"""Per-student tables built from intake uploads.

``students_current`` holds one current record per student, maintained by upsert: each run merges only the uploads not merged
before, inserting new students and replacing existing ones when the upload is later.

``students_history`` keeps every version of each record with its validity period (a type-2 history). Uploads may land late
(an older ``landed_at`` after newer ones), and a late observation can split an existing version, so versions are derived
from the full list of observations (one per student and upload) of the students that a run's uploads name.

Both are :mod:`keyed tables <landingzone.operators.keyed>`: a run writes only the students that it changes. It folds its
changes into the base when they have outgrown it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landingzone.functions.casts import cast_columns
from landingzone.functions.intake import MEASURE_TYPES, student_key
from landingzone.functions.sql import typed_columns_sql
from landingzone.operators.keyed import KeyedTable, fold, open_keyed, replace_keys
from landingzone.operators.merge import KEY, MERGE_ORDER, RECORD_COLUMNS, keyed_lines, latest_per_key, observations, typed_observations, versions
from landingzone.operators.tables import append_once, batches, create_table
from landingzone.sources.archive import archive_database, intake_tables

CURRENT_TABLE = "test.students_current"
MERGE_LOG = "test.students_current_merged"
HISTORY_TABLE = "test.students_history"

_TYPED_RECORD = ", ".join(f"{c} {MEASURE_TYPES.get(c, 'string')}" for c in RECORD_COLUMNS)
_CURRENT_DDL = f"{KEY} string, landed_at timestamp_ntz, landing_id bigint, line_no int, {_TYPED_RECORD}"
_HISTORY_DDL = f"{KEY} string, valid_from timestamp_ntz, valid_to timestamp_ntz, landing_id bigint, line_no int, {_TYPED_RECORD}"
_OBSERVATIONS_DDL = f"{KEY} string, landed_at timestamp_ntz, landing_id bigint, line_no int, " + ", ".join(
    f"{c} string" for c in RECORD_COLUMNS
)
CURRENT_COLUMNS = [KEY, "landed_at", "landing_id", "line_no", *RECORD_COLUMNS]


def merge_uploads(intake: DataFrame, files: DataFrame, table: str = CURRENT_TABLE, merge_log: str = MERGE_LOG) -> DataFrame:
    """Upsert every upload not yet merged into ``table``; return the table."""
    spark = intake.sparkSession
    current = KeyedTable(table, _CURRENT_DDL, KEY, merge_log)
    open_keyed(spark, current)
    for uploads, name in batches(files.select("landing_id", "landed_at"), merge_log, "landing_id"):
        # Typed records are smaller to move than their strings.
        batch = latest_per_key(cast_columns(keyed_lines(intake, uploads).select(*CURRENT_COLUMNS), MEASURE_TYPES))
        merged = F.struct(*MERGE_ORDER)
        known = spark.table(table).select(KEY, merged.alias("known"))
        newer = F.col("known").isNull() | (merged > F.col("known"))
        replace_keys(batch.join(known, KEY, "left").where(newer).drop("known"), uploads, current, name)
    fold(spark, current)
    return spark.table(table)


def student_current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all pending uploads into ``students_current``; one row per student.

    The table and its merge log live in the archive's own database.
    """
    intake, files = intake_tables(spark, data_dir)
    db = archive_database(data_dir)
    return merge_uploads(intake, files, table=f"{db}.students_current", merge_log=f"{db}.students_current_merged")


def record_history(intake: DataFrame, files: DataFrame) -> DataFrame:
    """Every version of every student's record, typed, with ``valid_from``/``valid_to``."""
    return versions(typed_observations(observations(keyed_lines(intake, files))))


def maintain_history(intake: DataFrame, files: DataFrame, table: str = HISTORY_TABLE) -> DataFrame:
    """Add the uploads not merged before to the history; return the history table.

    The observations of an upload are appended once, and the versions of the students in it are derived again from all of
    their observations. Merging an upload again changes nothing.
    """
    spark = intake.sparkSession
    history = KeyedTable(table, _HISTORY_DDL, KEY, f"{table}_merged")
    open_keyed(spark, history)
    seen = f"{table}_observations"
    create_table(spark, seen, _OBSERVATIONS_DDL)
    for uploads, name in batches(files.select("landing_id", "landed_at"), history.log, "landing_id"):
        append_once(observations(keyed_lines(intake, uploads)), seen, name)
        students = spark.table(seen).join(uploads, "landing_id", "left_semi").select(KEY).distinct()
        # An inner join, since Spark would move the strings for a semi-join and type them after it.
        replace_keys(versions(typed_observations(spark.table(seen)).join(students, KEY)), uploads, history, name)
    fold(spark, history)
    return spark.table(table)


def student_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring ``students_history`` (in the archive's own database) up to date with all uploads."""
    intake, files = intake_tables(spark, data_dir)
    return maintain_history(intake, files, table=f"{archive_database(data_dir)}.students_history")


def removed_students(intake: DataFrame, files: DataFrame) -> DataFrame:
    """Students that some upload held and no current one does, with the last upload that held them and the one that replaced it.

    One partial and final aggregation per student, so a placeholder on many lines costs a row per task.
    """
    order = Window.partitionBy("file_path").orderBy("landed_at", "landing_id")
    uploads = files.select(
        "landing_id",
        F.lead("landing_id").over(order).alias("removed_by"),
        F.lead("landed_at").over(order).alias("removed_at"),
    )
    lines = intake.select("landing_id", student_key("Student_ID").alias(KEY)).where(F.col(KEY).isNotNull())
    removal = F.when(F.col("removed_by").isNotNull(), F.struct("removed_at", "removed_by", "landing_id"))
    last = lines.join(uploads, "landing_id").groupBy(KEY).agg(
        F.max(removal).alias("last"), F.count_if(F.col("removed_by").isNull()).alias("n_current")
    )
    return last.where("n_current = 0").select(KEY, F.col("last.landing_id").alias("last_landing_id"), "last.removed_by", "last.removed_at")


def student_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students whom re-uploads dropped from the landing folder, to clean up records merged from older uploads."""
    return removed_students(*intake_tables(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, archive tables registered as views) for tests
# ---------------------------------------------------------------------------

_KEYED_LINES_SQL = (
    "SELECT upper(trim(l.Student_ID)) AS student_key, f.landed_at, l.* FROM (SELECT DISTINCT * FROM student_intake) l "
    "JOIN intake_files f USING (landing_id) WHERE upper(trim(l.Student_ID)) <> ''"
)
_TYPED_RECORD_SQL = typed_columns_sql(RECORD_COLUMNS)

LATEST_RECORD_PER_STUDENT_SQL = (
    f"SELECT student_key, landed_at, landing_id, line_no, {_TYPED_RECORD_SQL} FROM ({_KEYED_LINES_SQL}) "
    "QUALIFY row_number() OVER (PARTITION BY student_key ORDER BY landed_at DESC, landing_id DESC, line_no DESC) = 1"
)

_OBSERVATIONS_SQL = (
    f"SELECT * FROM ({_KEYED_LINES_SQL}) "
    "QUALIFY row_number() OVER (PARTITION BY student_key, landing_id ORDER BY line_no DESC) = 1"
)
_SAME_AS_PREVIOUS = " AND ".join(
    f'"{c}" IS NOT DISTINCT FROM lag("{c}") OVER w' for c in RECORD_COLUMNS
)
RECORD_VERSIONS_SQL = (
    f"SELECT student_key, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to, landing_id, line_no, "
    f"{_TYPED_RECORD_SQL} FROM ("
    f"SELECT * FROM (SELECT *, row_number() OVER w = 1 OR NOT ({_SAME_AS_PREVIOUS}) AS is_new "
    f"FROM ({_OBSERVATIONS_SQL}) WINDOW w AS (PARTITION BY student_key ORDER BY landed_at, landing_id)) WHERE is_new"
    ") WINDOW w AS (PARTITION BY student_key ORDER BY landed_at, landing_id)"
)

REMOVED_STUDENTS_SQL = (
    "WITH u AS (SELECT landing_id, lead(landing_id) OVER w AS removed_by, lead(landed_at) OVER w AS removed_at FROM intake_files "
    "WINDOW w AS (PARTITION BY file_path ORDER BY landed_at, landing_id)), "
    "k AS (SELECT DISTINCT upper(trim(Student_ID)) AS student_key, landing_id FROM student_intake WHERE trim(Student_ID) <> '') "
    "SELECT student_key, landing_id AS last_landing_id, removed_by, removed_at FROM k JOIN u USING (landing_id) "
    "WHERE student_key NOT IN (SELECT student_key FROM k JOIN u USING (landing_id) WHERE removed_by IS NULL) "
    "QUALIFY row_number() OVER (PARTITION BY student_key ORDER BY removed_at DESC, removed_by DESC) = 1"
)
