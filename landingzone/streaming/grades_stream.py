"""Grade files appended to the grades table as they land.

The landing folder is read as a file stream, line by line, so a large file is
many tasks.  A line's number is its place in its part of the file plus the
lines of the parts before it.  Lines are parsed by the grades table's
delimited-line rule, and each micro-batch is appended to the table together
with ``source_file`` and ``line_no``.

Exactly-once: the stream's checkpoint records which files each micro-batch
took, and a micro-batch that is replayed after a stop is appended only as far
as it wasn't before.  So after a restart no file is appended twice or skipped.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landingzone.operators.tables import append_once, create_database, create_table
from landingzone.sources.delimited import split_line

GRADES_SCHEMA = "c1 string, c2 float, c3 float, c4 float, c5 float, c6 float, c7 float"
STREAM_TABLE = "test.grades_stream"


def numbered_lines(lines: DataFrame) -> DataFrame:
    """``(source_file, line_no, line)`` of lines ``(source_file, line, part)``, where ``part`` is where a task's part begins.

    Rows of a part come in the order of the file, so a part's smallest generated id is that of its first line.  Only one
    row for each part is ordered and sent to the others.
    """
    placed = lines.withColumn("at", F.monotonically_increasing_id())
    parts = placed.groupBy("source_file", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("source_file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source_file", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return placed.join(parts, ["source_file", "part"]).select(
        "source_file", (F.col("at") + F.col("shift")).cast("int").alias("line_no"), "line"
    )


def parse_grade_lines(lines: DataFrame) -> DataFrame:
    return lines.select("source_file", "line_no", *split_line("line", ",", GRADES_SCHEMA))


def read_grade_file_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the lines of landed grade files, each with its path and the part of the file it was read in.

    Files are landed under ``source_file=<path>`` folders, so the original
    path comes back as a partition column.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.text(landing_dir)
    return lines.select("source_file", F.col("value").alias("line"), F.col("_metadata.file_block_start").alias("part"))


def write_batch(batch: DataFrame, batch_id: int, table: str, stream: str) -> None:
    """Append a micro-batch of the stream named ``stream`` to ``table``, once however often it is replayed."""
    append_once(parse_grade_lines(numbered_lines(batch)), table, f"{stream}-{batch_id}")


def start_grades_stream(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    table: str = STREAM_TABLE,
    every: str | None = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending landed grade files to ``table``; the caller owns the query."""
    create_database(spark, table.rsplit(".", 1)[0])
    create_table(spark, table, f"source_file string, line_no int, {GRADES_SCHEMA}")
    # Batches are numbered within a checkpoint.
    name = "stream-" + hashlib.sha1(checkpoint_dir.encode()).hexdigest()[:12]
    stream = read_grade_file_stream(spark, landing_dir, max_files_per_trigger)
    writer = (
        stream.writeStream.queryName(f"grades_stream_{table.replace('.', '_')}")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda df, batch_id: write_batch(df, batch_id, table, name))
    )
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()
