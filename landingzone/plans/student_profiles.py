"""What all landed files say of each student: the current record, module grades and cohort scores in one table.

Only student numbers (``S`` and ten digits) join the sources; placeholders and header lines have none. Grade and score lines
are reduced to one row per student before they meet the records, in one partial and final aggregation for both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landingzone.functions.intake import student_key
from landingzone.operators.merge import KEY
from landingzone.operators.tables import replace_table
from landingzone.plans.students import LATEST_RECORD_PER_STUDENT_SQL, student_current_records
from landingzone.plans.warehouse import GRADE_LINES_PARSED_SQL, SCORE_LINES_PARSED_SQL, grade_lines_scan, score_lines_scan
from landingzone.sources.archive import archive_database

STUDENT_NUMBER = r"\AS[0-9]{10}\z"
GRADES = [f"c{k}" for k in range(2, 8)]


def _number(c: str) -> Column:
    """The value as a double, NULL for NaN."""
    return F.when(~F.isnan(c), F.col(c).cast("double"))


def profiles(records: DataFrame, grades: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per student number in any source.

    ``records`` has one row per student; ``grades`` and ``scores`` are parsed lines, and repeated lines count each time. Means
    skip NULL and NaN.
    """
    values = [_number(c) for c in GRADES]
    grade_lines = grades.select(
        student_key("c1").alias(KEY),
        F.lit(1).alias("grade_line"),
        reduce(Column.__add__, [F.coalesce(v, F.lit(0.0)) for v in values]).alias("grade_sum"),
        reduce(Column.__add__, [v.isNotNull().cast("int") for v in values]).alias("grade_values"),
    )
    score_lines = scores.select(student_key("c1").alias(KEY), F.lit(1).alias("score_line"), _number("c2").alias("score"), "partition_col")
    lines = grade_lines.unionByName(score_lines, allowMissingColumns=True).where(F.col(KEY).rlike(STUDENT_NUMBER))
    per_student = lines.groupBy(KEY).agg(
        F.count("grade_line").alias("n_grade_lines"),
        F.try_divide(F.sum("grade_sum"), F.sum("grade_values")).alias("avg_grade"),
        F.count("score_line").alias("n_score_lines"),
        F.avg("score").alias("avg_score"),
        F.max("partition_col").alias("last_cohort"),
    )
    known = records.where(F.col(KEY).rlike(STUDENT_NUMBER)).select(KEY, F.lit(True).alias("has_record"), "Field_of_Study", "University_GPA")
    return known.join(per_student, KEY, "full").select(
        KEY,
        F.coalesce("has_record", F.lit(False)).alias("has_record"),
        "Field_of_Study",
        "University_GPA",
        F.coalesce("n_grade_lines", F.lit(0)).alias("n_grade_lines"),
        "avg_grade",
        F.coalesce("n_score_lines", F.lit(0)).alias("n_score_lines"),
        "avg_score",
        "last_cohort",
    )


def student_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the archive's table of profiles, after merging all pending uploads into the current records."""
    found = profiles(student_current_records(spark, data_dir), grade_lines_scan(spark, data_dir), score_lines_scan(spark, data_dir))
    return replace_table(found, f"{archive_database(data_dir)}.student_profiles")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, archive tables registered as views) for tests
# ---------------------------------------------------------------------------

_GRADE_VALUES = " UNION ALL ".join(f"SELECT c1, c{k} AS v FROM g" for k in range(2, 8))
_LINE_KEY = "upper(trim(c1))"
STUDENT_PROFILES_SQL = (
    f"WITH g AS ({GRADE_LINES_PARSED_SQL}), s AS ({SCORE_LINES_PARSED_SQL}), r AS ({LATEST_RECORD_PER_STUDENT_SQL}), "
    f"gn AS (SELECT {_LINE_KEY} AS k, count(*) AS n FROM g GROUP BY 1), "
    f"gv AS (SELECT {_LINE_KEY} AS k, avg(CAST(v AS DOUBLE)) AS a FROM ({_GRADE_VALUES}) WHERE NOT isnan(v) GROUP BY 1), "
    f"sn AS (SELECT {_LINE_KEY} AS k, count(*) AS n, avg(CAST(c2 AS DOUBLE)) FILTER (WHERE NOT isnan(c2)) AS a, "
    "max(partition_col) AS last FROM s GROUP BY 1), "
    "k AS (SELECT student_key AS k FROM r UNION SELECT k FROM gn UNION SELECT k FROM sn) "
    "SELECT k.k AS student_key, r.student_key IS NOT NULL AS has_record, r.Field_of_Study, r.University_GPA, "
    "coalesce(gn.n, 0) AS n_grade_lines, gv.a AS avg_grade, coalesce(sn.n, 0) AS n_score_lines, sn.a AS avg_score, "
    "sn.last AS last_cohort FROM k LEFT JOIN r ON r.student_key = k.k LEFT JOIN gn ON gn.k = k.k LEFT JOIN gv ON gv.k = k.k "
    "LEFT JOIN sn ON sn.k = k.k WHERE regexp_full_match(k.k, 'S[0-9]{10}')"
)
