"""Reports, audits and typed copies of the intake archive.

Each ``name(spark, data_dir)`` job reads ``student_intake`` and
``intake_files`` from ``data_dir``.  "Current records" are the lines of each
path's latest upload, each landed line once (see
:mod:`landingzone.operators.current`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landingzone.functions.casts import cast_columns, cast_expr
from landingzone.functions.intake import INTAKE_COLUMNS, LINE_KEY, MEASURE_TYPES, student_key
from landingzone.functions.sql import cast_sql, current_lines_sql, strip_sql, typed_columns_sql
from landingzone.operators import audit
from landingzone.operators.correlation import correlations
from landingzone.operators.current import current_lines
from landingzone.operators.tables import replace_table, stage
from landingzone.operators.work import scratch_path
from landingzone.sources.archive import archive_database, intake_tables, read_archive
from landingzone.sources.csv import land_csv, read_landed_csv

SNAPSHOT_TABLE = "test.intake_snapshot"
GOOD_TABLE = "test.intake_good"
QUARANTINE_TABLE = "test.intake_quarantine"
# The day that file names count from.
FIRST_FILE_DAY = "2024-01-01"


def typed_intake(intake: DataFrame) -> DataFrame:
    """Every intake row with its 15 measures cast by the tolerant rules."""
    return cast_columns(intake, MEASURE_TYPES)


def intake_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All archived intake rows, repeats kept, measures typed in place."""
    return typed_intake(read_archive(spark, data_dir, "student_intake"))


def intake_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measure column: raw values and values lost by the cast, over every archived row."""
    return audit.cast_audit(read_archive(spark, data_dir, "student_intake"))


def _current(spark: SparkSession, data_dir: str, columns=None, with_upload: bool = False) -> DataFrame:
    intake, files = intake_tables(spark, data_dir)
    return current_lines(intake, files, columns=columns, with_upload=with_upload)


def intake_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, max and mean of each measure over current records."""
    return audit.numeric_profile(_current(spark, data_dir, columns=list(MEASURE_TYPES)))


def intake_current_snapshot(spark: SparkSession, data_dir: str, table: str = SNAPSHOT_TABLE) -> DataFrame:
    """Write the current landing content as one typed table, replacing the previous one."""
    current = _current(spark, data_dir, with_upload=True)
    typed = cast_columns(current, MEASURE_TYPES).select("file_path", "landed_at", *LINE_KEY, *INTAKE_COLUMNS)
    return replace_table(typed, table)


def intake_quarantine(
    spark: SparkSession,
    data_dir: str,
    good_table: str = GOOD_TABLE,
    quarantine_table: str = QUARANTINE_TABLE,
) -> DataFrame:
    """Split current lines into typed good rows and quarantined bad rows.

    A row is bad when a measure holds a non-blank value that its cast turns
    into NULL.  Rows are cast and classified once into a staging copy; both tables are
    written from it, so every current row lands in exactly one of them.
    Returns the quarantined rows' keys, failed columns and raw values.
    """
    classified = stage(audit.with_failed_casts(_current(spark, data_dir).select(*LINE_KEY, *INTAKE_COLUMNS)), "intake_classified")
    is_bad = F.size("bad_columns") > 0
    values = [F.col("typed")[c].alias(c) if c in MEASURE_TYPES else F.col(c) for c in INTAKE_COLUMNS]
    replace_table(classified.where(~is_bad).select(*LINE_KEY, *values), good_table)
    bad = replace_table(classified.where(is_bad).drop("typed"), quarantine_table)
    return bad.select(*LINE_KEY, "bad_columns", "raw_values")


def intake_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag uploads whose header line is not the expected one."""
    return audit.header_check(read_archive(spark, data_dir, "intake_files"))


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: data lines, repeated lines, version number and current flag."""
    intake, files = intake_tables(spark, data_dir)
    return audit.landing_audit(intake, files)


def late_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after the day in its name each intake file landed.

    ``intake_DDD_N.csv`` carries the day ``DDD`` days after 2024-01-01; other names carry none, and their columns are NULL. A
    file that lands before its day has negative ``days_late`` and 0 ``weeks_late``.
    """
    name = F.substring_index("file_path", "/", -1)
    day = F.regexp_extract(name, r"\Aintake_([0-9]{3})_[0-9]+\.csv\z", 1).try_cast("int")
    dated = read_archive(spark, data_dir, "intake_files").select(
        "landing_id", "file_path", "landed_at", F.date_add(F.lit(FIRST_FILE_DAY).cast("date"), day).alias("file_day")
    )
    days = F.date_diff(F.col("landed_at").cast("date"), "file_day")
    dated = dated.withColumn("days_late", days)
    weeks = F.when(F.col("days_late") < 0, 0).otherwise(F.floor(F.col("days_late") / 7)).cast("int")
    return dated.withColumn("weeks_late", weeks)


def relanding_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines added and removed by each re-upload against the previous upload of its path."""
    intake, files = intake_tables(spark, data_dir)
    return audit.relanding_diff(intake, files)


def uploader_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploading account: uploads, current uploads, header-only uploads, bad headers, landed lines.

    Points at the accounts whose uploads need attention (empty files, headers
    that do not match the expected column list).
    """
    intake, files = intake_tables(spark, data_dir)
    return audit.uploader_activity(intake, files)


def field_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field names that differ only in case or surrounding whitespace."""
    return audit.name_variants(_current(spark, data_dir, columns=["Field_of_Study"]))


def intake_csv_roundtrip(spark: SparkSession, data_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Land current rows as one header CSV file per path and read them back as strings.

    The landing folder (default: under the session's checkpoint folder) is
    replaced on every run.
    """
    target = landing_dir or scratch_path(spark, "landing", archive_database(data_dir), "intake")
    current = _current(spark, data_dir, with_upload=True).select("file_path", *INTAKE_COLUMNS)
    land_csv(current, target, file_column="file_path")
    back = read_landed_csv(spark, target, INTAKE_COLUMNS, "file_path")
    return back.select("file_path", *INTAKE_COLUMNS)


def career_outcomes_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and mean career outcomes per field of study over current records."""
    measures = ["Starting_Salary", "Job_Offers", "Internships_Completed", "Career_Satisfaction", "Years_to_Promotion"]
    records = _current(spark, data_dir, columns=["Field_of_Study", *measures])
    typed = cast_columns(records, {m: MEASURE_TYPES[m] for m in measures})
    return typed.groupBy("Field_of_Study").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.col("Starting_Salary").cast("double")).alias("avg_starting_salary"),
        F.avg("Job_Offers").alias("avg_job_offers"),
        F.avg("Internships_Completed").alias("avg_internships"),
        F.avg("Career_Satisfaction").alias("avg_career_satisfaction"),
        F.avg("Years_to_Promotion").alias("avg_years_to_promotion"),
    )


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which measures of current records go together: Pearson's coefficient of each pair, over the rows that have both."""
    current = cast_columns(_current(spark, data_dir, columns=list(MEASURE_TYPES)), MEASURE_TYPES)
    return correlations(current.select([F.col(c).cast("double").alias(c) for c in MEASURE_TYPES]), list(MEASURE_TYPES))


def gpa_quantiles_by_field(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of GPA per field of study.

    ``percentile_approx`` keeps a mergeable sketch per group (partial
    aggregation before the shuffle); with ``accuracy`` 10000 the rank error is
    at most n/10000.
    """
    records = _current(spark, data_dir, columns=["Field_of_Study", "University_GPA"])
    gpa = cast_expr("University_GPA", "float")
    q = F.percentile_approx(gpa, [0.5, 0.9], accuracy)
    return (
        records.groupBy("Field_of_Study")
        .agg(F.count(gpa).alias("n_values"), q.alias("q"))
        .select(
            "Field_of_Study",
            "n_values",
            F.col("q")[0].cast("float").alias("median_gpa"),
            F.col("q")[1].cast("float").alias("p90_gpa"),
        )
    )


def distinct_students_by_field(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct students per field of study (HyperLogLog++)."""
    records = _current(spark, data_dir, columns=["Field_of_Study", "Student_ID"])
    return records.groupBy("Field_of_Study").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(student_key("Student_ID"), rsd).alias("approx_students"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, archive tables registered as views) for tests
# ---------------------------------------------------------------------------


def _per_measure_sql(select: str, source: str) -> str:
    parts = []
    for name, target in MEASURE_TYPES.items():
        value = cast_sql(name, target)
        parts.append(select.format(name=name, target=target, value=value, raw=f'"{name}"') + f" FROM ({source})")
    return " UNION ALL ".join(parts)


INTAKE_TYPED_SQL = f"SELECT landing_id, line_no, {typed_columns_sql()} FROM student_intake"

CAST_LOSSES_SQL = _per_measure_sql(
    "SELECT '{name}' AS column_name, '{target}' AS target_type, count({raw}) AS raw_values, "
    "count(*) FILTER (WHERE {raw} IS NOT NULL AND ({value}) IS NULL) AS lost_values",
    "SELECT * FROM student_intake",
)

MEASURE_PROFILE_SQL = _per_measure_sql(
    "SELECT '{name}' AS column_name, count({value}) AS n_values, min(CAST({value} AS DOUBLE)) AS min_value, "
    "max(CAST({value} AS DOUBLE)) AS max_value, avg(CAST({value} AS DOUBLE)) AS mean_value",
    current_lines_sql(),
)

CURRENT_TYPED_LINES_SQL = (
    f"SELECT file_path, landed_at, landing_id, line_no, {typed_columns_sql()} FROM ({current_lines_sql()})"
)

_SORTED_EXPECTED = ", ".join(f"'{n}'" for n in sorted(INTAKE_COLUMNS))
HEADER_CHECK_SQL = (
    f"SELECT landing_id, file_path, header_line = '{','.join(INTAKE_COLUMNS)}' AS header_ok, "
    "CAST(len(string_split(header_line, ',')) AS INTEGER) AS n_fields, "
    "list_sort(string_split(CASE WHEN starts_with(header_line, chr(65279)) THEN substr(header_line, 2) "
    f"ELSE header_line END, ',')) = [{_SORTED_EXPECTED}] AS same_names FROM intake_files"
)

_VALUES = ", ".join(f'"{c}"' for c in INTAKE_COLUMNS)

UPLOAD_LINE_COUNTS_SQL = (
    "WITH lines AS (SELECT DISTINCT * FROM student_intake), "
    "per AS (SELECT landing_id, count(*) AS data_lines FROM lines GROUP BY landing_id), "
    f"tuples AS (SELECT landing_id, count(*) AS n_tuples FROM (SELECT DISTINCT landing_id, {_VALUES} FROM lines) GROUP BY landing_id) "
    "SELECT f.landing_id, f.file_path, f.landed_at, CAST(coalesce(per.data_lines, 0) AS BIGINT) AS data_lines, "
    "CAST(coalesce(per.data_lines - tuples.n_tuples, 0) AS BIGINT) AS repeated_lines, "
    "CAST(row_number() OVER (PARTITION BY f.file_path ORDER BY f.landed_at, f.landing_id) AS INTEGER) AS version, "
    "row_number() OVER (PARTITION BY f.file_path ORDER BY f.landed_at, f.landing_id) = count(*) OVER (PARTITION BY f.file_path) AS is_current "
    "FROM intake_files f LEFT JOIN per USING (landing_id) LEFT JOIN tuples USING (landing_id)"
)

RELANDING_LINE_CHANGES_SQL = (
    "WITH f AS (SELECT landing_id, lag(landing_id) OVER (PARTITION BY file_path ORDER BY landed_at, landing_id) AS prev "
    "FROM intake_files), "
    "lines AS (SELECT DISTINCT * FROM student_intake), "
    f"t AS (SELECT landing_id, {_VALUES}, count(*) AS n FROM lines GROUP BY ALL), "
    f"sides AS (SELECT f.landing_id AS pair, {', '.join('t.' + v for v in _VALUES.split(', '))}, t.n AS n_new, 0 AS n_old "
    "FROM f JOIN t ON t.landing_id = f.landing_id WHERE f.prev IS NOT NULL "
    f"UNION ALL SELECT f.landing_id, {', '.join('t.' + v for v in _VALUES.split(', '))}, 0, t.n FROM f JOIN t ON t.landing_id = f.prev), "
    f"per AS (SELECT pair, sum(n_new) AS a, sum(n_old) AS b FROM sides GROUP BY pair, {_VALUES}) "
    "SELECT f.landing_id, f.prev AS previous_landing_id, "
    "CAST(coalesce(sum(greatest(a - b, 0)), 0) AS BIGINT) AS lines_added, "
    "CAST(coalesce(sum(greatest(b - a, 0)), 0) AS BIGINT) AS lines_removed "
    "FROM f LEFT JOIN per ON per.pair = f.landing_id WHERE f.prev IS NOT NULL GROUP BY f.landing_id, f.prev"
)

FIELD_SPELLINGS_SQL = (
    f"WITH c AS (SELECT Field_of_Study AS f FROM ({current_lines_sql()}) WHERE Field_of_Study IS NOT NULL), "
    "s AS (SELECT lower(trim(f)) AS nn, f, count(*) AS n FROM c GROUP BY 1, 2) "
    "SELECT nn AS normalized_name, CAST(count(*) AS INTEGER) AS n_spellings, list_sort(list(f)) AS spellings, "
    "CAST(sum(n) AS BIGINT) AS n_rows FROM s GROUP BY nn HAVING count(*) >= 2"
)

CAREER_OUTCOMES_SQL = (
    "SELECT Field_of_Study, count(*) AS n_rows, "
    f"avg(CAST({cast_sql('Starting_Salary', 'float')} AS DOUBLE)) AS avg_starting_salary, "
    f"avg({cast_sql('Job_Offers', 'int')}) AS avg_job_offers, "
    f"avg({cast_sql('Internships_Completed', 'int')}) AS avg_internships, "
    f"avg({cast_sql('Career_Satisfaction', 'int')}) AS avg_career_satisfaction, "
    f"avg({cast_sql('Years_to_Promotion', 'int')}) AS avg_years_to_promotion "
    f"FROM ({current_lines_sql()}) GROUP BY Field_of_Study"
)

_BAD_CELLS = ", ".join(
    f"{{'name': '{n}', 'raw': \"{n}\", 'bad': NOT coalesce({strip_sql(chr(34) + n + chr(34))} = '', true) "
    f"AND ({cast_sql(n, t)}) IS NULL}}"
    for n, t in MEASURE_TYPES.items()
)
QUARANTINED_LINES_SQL = (
    f"SELECT landing_id, line_no, list_transform(bad, lambda x: x.name) AS bad_columns, "
    f"list_transform(bad, lambda x: x.raw) AS raw_values FROM (SELECT landing_id, line_no, "
    f"list_filter([{_BAD_CELLS}], lambda x: x.bad) AS bad FROM ({current_lines_sql()})) WHERE len(bad) > 0"
)

CURRENT_RAW_LINES_SQL = (
    f"SELECT file_path, {', '.join(chr(34) + c + chr(34) for c in INTAKE_COLUMNS)} FROM ({current_lines_sql()})"
)

UPLOADER_ACTIVITY_SQL = (
    "WITH per AS (SELECT landing_id, count(*) AS n FROM (SELECT DISTINCT landing_id, line_no FROM student_intake) "
    "GROUP BY landing_id), "
    "u AS (SELECT f.uploaded_by, coalesce(per.n, 0) AS n, "
    "row_number() OVER (PARTITION BY f.file_path ORDER BY f.landed_at DESC, f.landing_id DESC) = 1 AS is_current, "
    f"f.header_line <> '{','.join(INTAKE_COLUMNS)}' AS bad_header FROM intake_files f LEFT JOIN per USING (landing_id)) "
    "SELECT uploaded_by, count(*) AS uploads, count(*) FILTER (WHERE is_current) AS current_uploads, "
    "count(*) FILTER (WHERE n = 0) AS header_only_uploads, count(*) FILTER (WHERE bad_header) AS bad_headers, "
    "CAST(sum(n) AS BIGINT) AS data_lines FROM u GROUP BY uploaded_by"
)

LATE_UPLOADS_SQL = (
    "SELECT landing_id, file_path, landed_at, file_day, CAST(d AS INTEGER) AS days_late, CAST(greatest(d, 0) // 7 * (d - d + 1) AS INTEGER) "
    "AS weeks_late FROM (SELECT *, CAST(landed_at AS DATE) - file_day AS d FROM (SELECT landing_id, file_path, landed_at, "
    f"DATE '{FIRST_FILE_DAY}' + TRY_CAST(regexp_extract(file_path, '(^|/)intake_([0-9]{{3}})_[0-9]+[.]csv$', 2) AS INTEGER) "
    "AS file_day FROM intake_files))"
)

_MEASURES = list(MEASURE_TYPES)
_FINITE_MEASURES = ", ".join(f"CASE WHEN isfinite({c}) THEN CAST({c} AS DOUBLE) END AS {c}" for c in _MEASURES)
MEASURE_CORRELATIONS_SQL = (
    f"WITH t AS MATERIALIZED (SELECT {_FINITE_MEASURES} FROM (SELECT {typed_columns_sql(_MEASURES)} FROM ({current_lines_sql()}))) "
    + " UNION ALL ".join(
        f"SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS n_values, CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) "
        f"THEN corr({a}, {b}) END AS correlation FROM t WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
        for i, a in enumerate(_MEASURES)
        for b in _MEASURES[i + 1 :]
    )
)
