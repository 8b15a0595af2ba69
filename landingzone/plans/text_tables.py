"""Landed text files as a table, without parsing or rewriting them.

On a session with a Hive catalog the table is declared as delimited text, so every client of that catalog can query it, and
values are parsed when they are read.  Other catalogs can't declare such a table: there it holds the lines, and this module
parses them.  Either way the table's data files are the landed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landingzone.functions.sql import float_sql
from landingzone.operators.tables import append_once, batches, create_database, create_table, quote_ident, quote_table, table_folder
from landingzone.operators.work import move_data_files, path_exists, scratch_path
from landingzone.plans.warehouse import GRADES
from landingzone.sources.archive import archive_database, read_archive
from landingzone.sources.delimited import land_lines, parse_lines, parse_schema


def has_hive_catalog(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation") == "hive"


def create_text_table(spark: SparkSession, name: str, schema: str, sep: str) -> None:
    """Declare a table of delimited text if it is missing; an existing definition is kept."""
    create_database(spark, name.rsplit(".", 1)[0])
    if not has_hive_catalog(spark):
        create_table(spark, name, "value string", sep=sep, fmt="text")
        return
    columns = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in parse_schema(schema))
    end = sep.encode("unicode_escape").decode()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_table(name)} ({columns}) ROW FORMAT DELIMITED FIELDS TERMINATED BY '{end}' "
        f"STORED AS TEXTFILE LOCATION '{table_folder(spark, name)}'"
    )


def load_text_files(lines: DataFrame, name: str, schema: str, sep: str) -> DataFrame:
    """Land each file of ``lines`` that the table lacks, move it under the table, and return the table's typed rows.

    ``lines`` has ``source_file, line_no, line``.  Every file is loaded once; a run that stopped is finished by the next.
    """
    spark, log = lines.sparkSession, f"{name}_files"
    create_text_table(spark, name, schema, sep)
    create_table(spark, log, "source_file string")
    for batch, batch_name in batches(lines.select("source_file").distinct(), log, "source_file"):
        # A path isn't fit for a name; the digest at the end of the batch's name is.
        batch_name = "files-" + batch_name.rsplit("-", 1)[1]
        landed = scratch_path(spark, "landing", name, batch_name)
        if not path_exists(spark, f"{landed}/_SUCCESS"):
            land_lines(lines.join(batch, "source_file", "left_semi"), landed)
        move_data_files(spark, landed, table_folder(spark, name), batch_name, flat=True)
        append_once(batch, log, batch_name)
    spark.catalog.refreshTable(name)
    table = spark.table(name)
    if has_hive_catalog(spark):
        return table
    # As in a delimited text table, a carriage return before a newline belongs to the line end.
    return parse_lines(table, schema, sep, line_column="value")


def grades_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed grade files as a comma-delimited text table, read back; load requests play no part."""
    lines = read_archive(spark, data_dir, "grade_lines")
    return load_text_files(lines, f"{archive_database(data_dir)}.mytable", GRADES.schema, GRADES.sep)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, archive tables registered as views) for tests
# ---------------------------------------------------------------------------

_FIELDS = "string_split(regexp_replace(line, '\\r$', ''), ',')"


def _field(k: int) -> str:
    return f"nullif({_FIELDS}[{k}], '\\N')"


GRADE_FILES_READ_SQL = (
    f"SELECT {_field(1)} AS c1, " + ", ".join(f"{float_sql(_field(k))} AS c{k}" for k in range(2, 8)) + " FROM grade_lines"
)
