"""The tolerant casts and current-line selection written as DuckDB SQL.

These builders produce reference SQL that states what several jobs return,
independently of Spark, so tests can compare a job with a second engine over
the same Parquet tables (registered as views under their table names).
"""

from __future__ import annotations

from collections.abc import Sequence

from landingzone.functions.intake import INTAKE_COLUMNS, MEASURE_TYPES


def _q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def strip_sql(expr: str) -> str:
    """Remove characters up to U+0020 at both ends."""
    return f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def int_sql(expr: str) -> str:
    """Legacy int cast: sign, digits, optional fraction (truncated); else NULL."""
    t = strip_sql(expr)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]*)') "
        f"THEN TRY_CAST(regexp_replace({t}, '^([+-]?)([0-9]*)[.][0-9]*$', '\\10\\2') AS INTEGER) END"
    )


def float_sql(expr: str) -> str:
    """Legacy float cast: decimal/exponent with optional f/d suffix, NaN, inf, infinity."""
    t = strip_sql(expr)
    number = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return (
        f"CASE WHEN regexp_full_match({t}, '{number}[fFdD]?') "
        f"THEN TRY_CAST(regexp_replace({t}, '[fFdD]$', '') AS FLOAT) "
        f"WHEN regexp_full_match({t}, '[+-]?NaN') THEN 'NaN'::FLOAT "
        f"WHEN lower({t}) = 'nan' THEN 'NaN'::FLOAT "
        f"WHEN regexp_full_match(lower({t}), '[+]?inf(inity)?') THEN 'inf'::FLOAT "
        f"WHEN regexp_full_match(lower({t}), '-inf(inity)?') THEN '-inf'::FLOAT END"
    )


def cast_sql(name: str, target: str) -> str:
    return int_sql(_q(name)) if target == "int" else float_sql(_q(name))


def typed_columns_sql(columns: Sequence[str] = INTAKE_COLUMNS) -> str:
    """Select list with each measure cast in place and other columns unchanged."""
    parts = []
    for c in columns:
        parts.append(f"{cast_sql(c, MEASURE_TYPES[c])} AS {_q(c)}" if c in MEASURE_TYPES else _q(c))
    return ", ".join(parts)


def current_uploads_sql(as_of: str | None = None) -> str:
    """For each path the upload with the latest landed_at (ties: larger landing_id)."""
    where = f"WHERE landed_at <= TIMESTAMP '{as_of}'" if as_of else ""
    return (
        "SELECT file_path, landing_id, landed_at FROM intake_files "
        f"{where} QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, landing_id DESC) = 1"
    )


def current_lines_sql(as_of: str | None = None) -> str:
    """Current lines, each (landing_id, line_no) once, with their upload's path and time."""
    return (
        "SELECT DISTINCT u.file_path, u.landed_at, i.* FROM student_intake i "
        f"JOIN ({current_uploads_sql(as_of)}) u USING (landing_id)"
    )


def summary_sql(source: str, keys: Sequence[str] = ("Field_of_Study",)) -> str:
    """The five student measures per key over string records in ``source``."""
    key_list = ", ".join(_q(k) for k in keys)
    age, gpa, wlb = cast_sql("Age", "int"), cast_sql("University_GPA", "float"), cast_sql("Work_Life_Balance", "int")
    return (
        f"SELECT {key_list}, count({age}) AS Number_of_records, min({gpa}) AS Min_University_GPA, "
        f"avg(CAST({gpa} AS DOUBLE)) AS Avg_University_GPA, avg({wlb}) AS Avg_Work_Life_Balance, "
        f"max({gpa}) AS Max_University_GPA FROM ({source}) GROUP BY {key_list}"
    )
