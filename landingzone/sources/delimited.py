"""Plain delimited text: fields bound to a declared schema by position.

This is the text-table dialect of a warehouse load, not CSV: quotes are
ordinary characters, a header line is a data row, the field ``\\N`` is NULL,
an empty field stays an empty string for text columns, short lines are padded
with NULLs and extra fields are dropped.  Each line is split with the
built-in ``split`` (one pass, no Python), then every field is typed with the
tolerant casts, so a junk number becomes NULL instead of failing the load.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landingzone.functions.casts import cast_expr

NULL_MARKER = "\\N"

_NUMERIC = {
    T.IntegerType: "int",
    T.FloatType: "float",
}


def parse_schema(schema: str | T.StructType) -> T.StructType:
    """Accept a DDL string (``"c1 string, c2 float"``) or a ``StructType``."""
    if isinstance(schema, T.StructType):
        return schema
    return T.StructType.fromDDL(schema)


def _typed_field(raw: Column, dtype: T.DataType) -> Column:
    """Bind one raw field to its declared type."""
    for spark_type, target in _NUMERIC.items():
        if isinstance(dtype, spark_type):
            return cast_expr(raw, target)
    if isinstance(dtype, T.StringType):
        return raw
    # Other scalar types use Spark's own tolerant conversion.
    return raw.try_cast(dtype)


def split_line(line: str | Column, sep: str, schema: str | T.StructType) -> list[Column]:
    """Columns for one delimited line, one per field of ``schema``, in order.

    The line is split on every ``sep``; field k binds to the k-th column.
    """
    struct = parse_schema(schema)
    col = F.col(line) if isinstance(line, str) else line
    parts = F.split(col, re.escape(sep), -1)
    out = []
    for i, field in enumerate(struct.fields):
        raw = F.get(parts, i)
        raw = F.when(raw != F.lit(NULL_MARKER), raw)
        out.append(_typed_field(raw, field.dataType).alias(field.name))
    return out


def parse_lines(
    lines: DataFrame,
    schema: str | T.StructType,
    sep: str,
    line_column: str = "line",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse a DataFrame of raw lines into the columns of ``schema``.

    ``keep`` names columns of ``lines`` (such as the source file and line
    number) that are carried in front of the parsed fields.
    """
    return lines.select(*[F.col(k) for k in keep], *split_line(line_column, sep, schema))


def read_delimited(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: str | T.StructType,
    sep: str,
) -> DataFrame:
    """Scan delimited text files under ``path`` with a declared schema.

    Lines are read with ``spark.read.text`` so nothing is unquoted and blank
    lines stay rows.  A trailing carriage return is left in the last field,
    where the casts ignore it.
    """
    paths = [path] if isinstance(path, str) else list(path)
    lines = spark.read.option("lineSep", "\n").text(paths).withColumnRenamed("value", "line")
    return parse_lines(lines, schema, sep)


def land_lines(lines: DataFrame, landing_dir: str, file_column: str = "source_file", order_column: str = "line_no") -> None:
    """Land raw lines as text files, one file per ``file_column`` value, in line order.

    Each file goes under ``<landing_dir>/<file_column>=<value>/``, so reading
    the folder back recovers the value as a column.  An earlier landing in
    the folder is replaced.
    """
    (
        lines.repartition(file_column)
        .sortWithinPartitions(file_column, order_column)
        .select(file_column, "line")
        .write.mode("overwrite")
        .option("lineSep", "\n")
        .partitionBy(file_column)
        .text(landing_dir)
    )
