"""Column expressions: tolerant casts and intake-record helpers."""

from landingzone.functions.casts import cast_columns, cast_expr, to_float, to_int
from landingzone.functions.intake import EXPECTED_HEADER, INTAKE_COLUMNS, MEASURE_TYPES, student_key

__all__ = [
    "cast_columns",
    "cast_expr",
    "to_float",
    "to_int",
    "EXPECTED_HEADER",
    "INTAKE_COLUMNS",
    "MEASURE_TYPES",
    "student_key",
]
