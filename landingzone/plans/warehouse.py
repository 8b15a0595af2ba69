"""Delimited-text warehouse loads.

Two tables are loaded from landed text files on request (the jobs over an
archive keep them, with their load logs, in that archive's own database):

* ``grades``: ``c1 string, c2..c7 float``, comma-delimited, unpartitioned;
* ``cohort_scores``: ``c1 string, c2 float`` partitioned by
  ``partition_col int``, tab-delimited; each row's partition comes from its
  own last field (dynamic partitions, no static partition value).

A load request names a landed file; applying it appends one row per line of
that file.  Requests are applied in ``requested_at`` order (ties by
``request_id``).  A request naming a file that does not exist fails and adds
nothing; a file requested twice is appended twice.

Applied requests are recorded in a load log table.  Pending requests are
applied together as one append (one Spark write job) and then logged with
their outcome and the table's row count after each of them.  Before the
append the batch is written as a manifest; a run that finds a manifest not yet
logged completes it first, and appending the same batch again adds nothing
twice.  So no request is ever applied twice or skipped, and landed files are
left in place.

The archive tables ``grade_lines`` / ``score_lines`` hold the landed files'
raw lines (``source_file, line_no, line``); ``load_requests`` holds requests.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landingzone.functions.casts import is_blank, to_float
from landingzone.functions.sql import float_sql, int_sql, strip_sql
from landingzone.operators.tables import append_once, append_rows, create_database, create_table
from landingzone.operators.work import scratch_path
from landingzone.sources.archive import archive_database, read_archive
from landingzone.sources.delimited import NULL_MARKER, parse_lines, read_delimited

WAREHOUSE_DATABASE = "test"


@dataclass(frozen=True)
class DelimitedTable:
    """A warehouse table loaded from delimited text."""

    name: str
    schema: str
    sep: str
    partition_by: tuple[str, ...] = ()
    lines_table: str = ""

    @property
    def short_name(self) -> str:
        return self.name.rsplit(".", 1)[-1]


GRADES = DelimitedTable(
    name=f"{WAREHOUSE_DATABASE}.grades",
    schema="c1 string, c2 float, c3 float, c4 float, c5 float, c6 float, c7 float",
    sep=",",
    lines_table="grade_lines",
)

COHORT_SCORES = DelimitedTable(
    name=f"{WAREHOUSE_DATABASE}.cohort_scores",
    schema="c1 string, c2 float, partition_col int",
    sep="\t",
    partition_by=("partition_col",),
    lines_table="score_lines",
)

TARGETS = {GRADES.short_name: GRADES, COHORT_SCORES.short_name: COHORT_SCORES}

LOG_SCHEMA = (
    "request_id bigint, target_table string, source_file string, requested_at timestamp_ntz, "
    "status string, rows_added bigint, cumulative_rows bigint"
)


def log_table_for(table: DelimitedTable) -> str:
    return f"{table.name}_load_log"


# ---------------------------------------------------------------------------
# Scans
# ---------------------------------------------------------------------------


def scan_lines(lines: DataFrame, table: DelimitedTable) -> DataFrame:
    """Parse raw lines into the table's typed columns, keeping their origin."""
    return parse_lines(lines, table.schema, table.sep, keep=("source_file", "line_no"))


def grade_lines_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw grade line parsed into ``c1`` and six float grades."""
    return scan_lines(read_archive(spark, data_dir, "grade_lines"), GRADES)


def score_lines_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw score line parsed into ``c1``, a float score and its cohort year."""
    return scan_lines(read_archive(spark, data_dir, "score_lines"), COHORT_SCORES)


def file_quality(lines: DataFrame, sep: str = ",", n_fields: int = 7) -> DataFrame:
    """Per landed file: lines, blank lines, short and long lines, header-like lines, failed values.

    A line is blank when only characters up to U+0020 remain; short or long
    when a non-blank line has fewer or more than ``n_fields`` fields.  Value
    fields (2 to ``n_fields``) fail when they are neither empty nor ``\\N``
    nor blank, yet the float rule gives NULL.  A header-like line is a
    non-blank line whose every value field fails.  One partial/final
    aggregation per file.
    """
    parts = F.split(F.col("line"), re.escape(sep), -1)
    blank = is_blank("line")
    size = F.size(parts)
    failed = [
        F.when(~is_blank(F.get(parts, k)) & (F.get(parts, k) != F.lit(NULL_MARKER)) & to_float(F.get(parts, k)).isNull(), 1)
        .otherwise(0)
        for k in range(1, n_fields)
    ]
    failed_count = sum(failed[1:], failed[0])
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(blank).alias("blank_lines"),
        F.count_if(~blank & (size < n_fields)).alias("short_lines"),
        F.count_if(~blank & (size > n_fields)).alias("long_lines"),
        F.count_if(~blank & (failed_count == n_fields - 1)).alias("header_like_lines"),
        F.sum(failed_count).cast("bigint").alias("failed_values"),
    )


def grade_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every landed grade file, to judge it before its load request is applied."""
    return file_quality(read_archive(spark, data_dir, "grade_lines"), GRADES.sep, 7)


def cohort_year_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per cohort year in every landed score file.

    ``partition_col`` is the year each line would be loaded into; NULL
    collects the lines whose year is missing or junk, which a load would put
    in the default partition.  Shown before loading, it catches files that
    would fill that partition.
    """
    parsed = scan_lines(read_archive(spark, data_dir, "score_lines"), COHORT_SCORES)
    return parsed.groupBy("source_file", "partition_col").agg(F.count(F.lit(1)).alias("n_lines"))


# ---------------------------------------------------------------------------
# Request outcomes
# ---------------------------------------------------------------------------


def _request_order() -> list:
    return [F.col("requested_at"), F.col("request_id")]


def request_outcomes(requests: DataFrame, lines_by_target: dict[str, DataFrame]) -> DataFrame:
    """Status, rows added and cumulative table size for each request.

    Line counts per file are one partial/final aggregation per lines table;
    the running total is a window over each target's requests (the request
    log, not the data).
    """
    sizes = None
    for target, lines in lines_by_target.items():
        per_file = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("file_lines")).withColumn(
            "target_table", F.lit(target)
        )
        sizes = per_file if sizes is None else sizes.unionByName(per_file)
    joined = requests.join(sizes, ["target_table", "source_file"], "left")
    rows_added = F.coalesce(F.col("file_lines"), F.lit(0)).cast("bigint")
    running = Window.partitionBy("target_table").orderBy(*_request_order()).rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "request_id",
        "target_table",
        "source_file",
        "requested_at",
        F.when(F.col("file_lines") > 0, F.lit("loaded")).otherwise(F.lit("missing")).alias("status"),
        rows_added.alias("rows_added"),
        F.sum(rows_added).over(running).cast("bigint").alias("cumulative_rows"),
    )


def load_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each load request: whether its file existed, rows appended, table size after it."""
    requests = read_archive(spark, data_dir, "load_requests")
    lines = {t.short_name: read_archive(spark, data_dir, t.lines_table) for t in TARGETS.values()}
    return request_outcomes(requests, lines).select(
        "request_id", "target_table", "status", "rows_added", "cumulative_rows"
    )


def reconcile(requests: DataFrame, lines_by_target: dict[str, DataFrame]) -> DataFrame:
    """Per target table and file, landed or requested: its lines, its requests, and what became of it.

    A file without lines is ``missing``; one that landed is ``never loaded``, ``loaded`` or ``repeated``.
    """
    rows = requests.select("target_table", "source_file", F.lit(0).alias("line"), F.lit(1).alias("request"))
    for target, lines in lines_by_target.items():
        rows = rows.unionAll(lines.select(F.lit(target), "source_file", F.lit(1), F.lit(0)))
    counted = rows.groupBy("target_table", "source_file").agg(F.sum("line").alias("n_lines"), F.sum("request").alias("n_requests"))
    status = (
        F.when(F.col("n_lines") == 0, "missing")
        .when(F.col("n_requests") == 0, "never loaded")
        .when(F.col("n_requests") == 1, "loaded")
        .otherwise("repeated")
    )
    return counted.withColumn("status", status)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed grade and score files against the load requests: never loaded, loaded repeatedly, or requested but missing."""
    lines = {t.short_name: read_archive(spark, data_dir, t.lines_table) for t in TARGETS.values()}
    return reconcile(read_archive(spark, data_dir, "load_requests"), lines)


# ---------------------------------------------------------------------------
# Loader
# ---------------------------------------------------------------------------


def ensure_table(spark: SparkSession, table: DelimitedTable) -> None:
    """Create database, table and load log if missing; existing definitions are kept."""
    create_database(spark, table.name.rsplit(".", 1)[0])
    create_table(spark, table.name, table.schema, partition_by=table.partition_by, sep=table.sep)
    create_table(spark, log_table_for(table), LOG_SCHEMA)


def _read_manifest(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(path)
    except AnalysisException:
        return None


def _batch_name(batch: DataFrame) -> str:
    """A name that only these requests have."""
    ids = F.col("request_id")
    first, last, n, mix = batch.agg(F.min(ids), F.max(ids), F.count("*"), F.bit_xor(F.xxhash64(ids))).first()
    return f"requests-{first}-{last}-{n}-{mix & (1 << 64) - 1:016x}"


def _load_batch(table: DelimitedTable, batch: DataFrame, lines: DataFrame, name: str) -> None:
    """Append one copy of each loaded file's lines per request naming it, once for the batch of that name."""
    loaded = batch.where(F.col("status") == F.lit("loaded")).select("source_file")
    append_once(parse_lines(lines.join(loaded, "source_file"), table.schema, table.sep), table.name, name)


def _commit_batch(table: DelimitedTable, batch: DataFrame, lines: DataFrame) -> None:
    """Load a batch, then log it. A run that stops in between finishes the same batch at the next call."""
    name = _batch_name(batch)
    _load_batch(table, batch, lines, name)
    append_once(batch, log_table_for(table), name)


def apply_requests(
    spark: SparkSession,
    table: DelimitedTable,
    requests: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Apply every request for ``table`` not yet in its load log; return the log.

    ``requests`` has ``request_id, requested_at, target_table, source_file``;
    ``lines`` has ``source_file, line_no, line`` for the landed files.

    The batch about to be applied is first written as a manifest.  A run
    that finds a manifest not yet logged finishes that batch before taking new
    requests, so a stop at any point neither loses nor repeats a request.
    """
    ensure_table(spark, table)
    log_name = log_table_for(table)
    manifest_path = scratch_path(spark, "loads", log_name, "manifest")

    def logged_total() -> int:
        return spark.table(log_name).agg(F.coalesce(F.max("cumulative_rows"), F.lit(0))).first()[0]

    manifest = _read_manifest(spark, manifest_path)
    if manifest is not None:
        unlogged = manifest.join(spark.table(log_name).select("request_id"), "request_id", "left_anti")
        if unlogged.limit(1).count():
            _commit_batch(table, manifest, lines)

    base = logged_total()
    mine = requests.where(F.col("target_table") == F.lit(table.short_name))
    pending = mine.join(spark.table(log_name).select("request_id"), "request_id", "left_anti")
    # Only the requested files' lines are counted and shuffled, not every landed file.
    requested_lines = lines.join(pending.select("source_file").distinct(), "source_file", "left_semi")
    outcomes = request_outcomes(pending, {table.short_name: requested_lines}).select(
        "request_id",
        "target_table",
        "source_file",
        "requested_at",
        "status",
        "rows_added",
        (F.col("cumulative_rows") + F.lit(base)).cast("bigint").alias("cumulative_rows"),
    )
    outcomes.write.mode("overwrite").parquet(manifest_path)
    batch = spark.read.schema(LOG_SCHEMA).parquet(manifest_path)
    if batch.limit(1).count():
        _commit_batch(table, batch, lines)
    return spark.table(log_name)


def in_database(table: DelimitedTable, database: str) -> DelimitedTable:
    """The same table definition placed in ``database``."""
    return replace(table, name=f"{database}.{table.short_name}")


def _ingest(spark: SparkSession, data_dir: str, table: DelimitedTable) -> DataFrame:
    table = in_database(table, archive_database(data_dir))
    requests = read_archive(spark, data_dir, "load_requests")
    lines = read_archive(spark, data_dir, table.lines_table)
    apply_requests(spark, table, requests, lines)
    return spark.table(table.name)


def grades_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the grades table if needed and apply every pending grade-file request."""
    return _ingest(spark, data_dir, GRADES)


def cohort_scores_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the partitioned cohort score table if needed and apply pending requests."""
    return _ingest(spark, data_dir, COHORT_SCORES)


def ingest_files(
    spark: SparkSession,
    table: str,
    schema: str,
    paths: str | list[str],
    sep: str,
    partition_by: tuple[str, ...] = (),
) -> DataFrame:
    """Create the database and table if missing, then append the landed files.

    Lines are bound to ``schema`` by position (partition columns last, taken
    from each line's own fields).  Repeating the call keeps the definition
    and appends the rows again; the landed files are left in place.
    """
    if "." in table:
        create_database(spark, table.rsplit(".", 1)[0])
    create_table(spark, table, schema, partition_by=partition_by, sep=sep)
    append_rows(read_delimited(spark, paths, schema, sep), table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


# ---------------------------------------------------------------------------
# Reports over the loaded tables
# ---------------------------------------------------------------------------


def summarize_grades(grades: DataFrame) -> DataFrame:
    """Rows and mean module grades per distinct first field."""
    return grades.groupBy("c1").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.avg(F.col(f"c{k}").cast("double")).alias(f"avg_c{k}") for k in range(2, 8)],
    )


def grade_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the grades table as loaded by :func:`grades_ingest`."""
    return summarize_grades(grades_ingest(spark, data_dir))


def partition_counts(scores: DataFrame) -> DataFrame:
    """Rows, scores, mean and maximum score per cohort partition."""
    return scores.groupBy("partition_col").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("c2").alias("n_scores"),
        F.avg(F.col("c2").cast("double")).alias("avg_score"),
        F.max("c2").alias("max_score"),
    )


def cohort_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-partition counts of the cohort score table as loaded by :func:`cohort_scores_ingest`."""
    return partition_counts(cohort_scores_ingest(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, archive tables registered as views) for tests
# ---------------------------------------------------------------------------


def _field(parts: str, k: int) -> str:
    return f"nullif({parts}[{k}], '\\N')"


GRADE_LINES_PARSED_SQL = (
    "SELECT source_file, line_no, " + _field("p", 1) + " AS c1, "
    + ", ".join(f"{float_sql(_field('p', k))} AS c{k}" for k in range(2, 8))
    + " FROM (SELECT source_file, line_no, string_split(line, ',') AS p FROM grade_lines)"
)

SCORE_LINES_PARSED_SQL = (
    "SELECT source_file, line_no, " + _field("p", 1) + " AS c1, "
    + f"{float_sql(_field('p', 2))} AS c2, {int_sql(_field('p', 3))} AS partition_col"
    + " FROM (SELECT source_file, line_no, string_split(line, chr(9)) AS p FROM score_lines)"
)

REQUEST_OUTCOMES_SQL = (
    "WITH sizes AS (SELECT 'grades' AS target_table, source_file, count(*) AS n FROM grade_lines GROUP BY source_file "
    "UNION ALL SELECT 'cohort_scores', source_file, count(*) FROM score_lines GROUP BY source_file) "
    "SELECT r.request_id, r.target_table, CASE WHEN s.n > 0 THEN 'loaded' ELSE 'missing' END AS status, "
    "CAST(coalesce(s.n, 0) AS BIGINT) AS rows_added, "
    "CAST(sum(coalesce(s.n, 0)) OVER (PARTITION BY r.target_table ORDER BY r.requested_at, r.request_id "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_rows "
    "FROM load_requests r LEFT JOIN sizes s USING (target_table, source_file)"
)

LOADED_GRADES_SQL = (
    "SELECT g.c1, g.c2, g.c3, g.c4, g.c5, g.c6, g.c7 FROM load_requests r "
    f"JOIN ({GRADE_LINES_PARSED_SQL}) g USING (source_file) WHERE r.target_table = 'grades'"
)

LOADED_COHORT_SCORES_SQL = (
    "SELECT s.c1, s.c2, s.partition_col FROM load_requests r "
    f"JOIN ({SCORE_LINES_PARSED_SQL}) s USING (source_file) WHERE r.target_table = 'cohort_scores'"
)

GRADES_BY_FIRST_FIELD_SQL = (
    "SELECT c1, count(*) AS n_rows, "
    + ", ".join(f"avg(CAST(c{k} AS DOUBLE)) AS avg_c{k}" for k in range(2, 8))
    + f" FROM ({LOADED_GRADES_SQL}) GROUP BY c1"
)

SCORES_BY_PARTITION_SQL = (
    "SELECT partition_col, count(*) AS n_rows, count(c2) AS n_scores, avg(CAST(c2 AS DOUBLE)) AS avg_score, "
    f"max(c2) AS max_score FROM ({LOADED_COHORT_SCORES_SQL}) GROUP BY partition_col"
)

_FIELD_FAILS = [
    f"CASE WHEN NOT coalesce({strip_sql(f'p[{k}]')} = '', true) AND p[{k}] <> '\\N' AND ({float_sql(f'p[{k}]')}) IS NULL "
    "THEN 1 ELSE 0 END"
    for k in range(2, 8)
]
GRADE_FILE_QUALITY_SQL = (
    "SELECT source_file, count(*) AS n_lines, count(*) FILTER (WHERE blank) AS blank_lines, "
    "count(*) FILTER (WHERE NOT blank AND len(p) < 7) AS short_lines, "
    "count(*) FILTER (WHERE NOT blank AND len(p) > 7) AS long_lines, "
    "count(*) FILTER (WHERE NOT blank AND fails = 6) AS header_like_lines, "
    "CAST(sum(fails) AS BIGINT) AS failed_values FROM ("
    f"SELECT source_file, p, coalesce({strip_sql('line')} = '', true) AS blank, {' + '.join(_FIELD_FAILS)} AS fails "
    "FROM (SELECT source_file, line, string_split(line, ',') AS p FROM grade_lines)) GROUP BY source_file"
)

COHORT_YEAR_LINES_SQL = (
    f"SELECT source_file, partition_col, count(*) AS n_lines FROM ({SCORE_LINES_PARSED_SQL}) "
    "GROUP BY source_file, partition_col"
)

RECONCILED_FILES_SQL = (
    "WITH l AS (SELECT 'grades' AS target_table, source_file, count(*) AS n FROM grade_lines GROUP BY source_file "
    "UNION ALL SELECT 'cohort_scores', source_file, count(*) FROM score_lines GROUP BY source_file), "
    "r AS (SELECT target_table, source_file, count(*) AS n FROM load_requests GROUP BY ALL) "
    "SELECT target_table, source_file, coalesce(l.n, 0) AS n_lines, coalesce(r.n, 0) AS n_requests, "
    "CASE WHEN l.n IS NULL THEN 'missing' WHEN r.n IS NULL THEN 'never loaded' WHEN r.n = 1 THEN 'loaded' ELSE 'repeated' END "
    "AS status FROM l FULL JOIN r USING (target_table, source_file)"
)
