"""The field-of-study summary kept current from a stream of landed uploads.

Each upload arrives as a new CSV file in a folder.  A file holds the landed
lines of one upload with their archive bookkeeping columns (``landing_id``,
``line_no``) and the 20 intake columns, all read as strings with an explicit
schema (a file stream needs one; nothing is inferred).

Every micro-batch is folded into a state table of mergeable partial
aggregates, and the summary table is replaced from it (staged, so a failing
batch leaves the previous table readable):

* copies of a landed line share ``(landing_id, line_no)`` and the same file,
  so they always arrive in the same micro-batch and are removed there; no
  de-duplication state grows across batches;
* the state holds one row per group, so its size and the cost of a batch
  follow the number of groups and the batch, never the history;
* the state is stamped with the last batch id folded into it; a replayed
  micro-batch (after a failure) is recognized and adds nothing, so restarts
  neither lose nor double count uploads.  A new checkpoint needs a new state
  table.

A re-upload of a known path arrives as a new file and counts in addition to
the earlier upload: a file stream has no notion of one file replacing
another.  Use the snapshot or incremental refresh for replace semantics.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landingzone.functions.intake import INTAKE_COLUMNS, LINE_KEY
from landingzone.operators.summary import (
    PARTIAL_COLUMNS,
    PARTITION_COLUMN,
    SUMMARY_INPUT_TYPES,
    SUMMARY_KEY,
    finish_partials,
    merge_partials,
    student_partials,
)
from landingzone.operators.tables import create_database, create_table, replace_table
from landingzone.operators.work import scratch_path
from landingzone.sources.csv import EMPTY_MARK, csv_options, restore_empty, string_schema

SUMMARY_TABLE = "test.partitioned_data"
STREAM_PARTIALS_TABLE = "test.summary_stream_partials"
UPLOAD_COLUMNS = [*LINE_KEY, *INTAKE_COLUMNS]

_PARTIALS_DDL = (
    "batch_id bigint, Field_of_Study string, n_age bigint, gpa_n bigint, gpa_sum double, "
    "gpa_min float, gpa_max float, wlb_n bigint, wlb_sum bigint"
)


def read_upload_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed upload files (header CSV, every column a string)."""
    reader = spark.readStream.schema(string_schema(UPLOAD_COLUMNS)).options(
        **csv_options(",", multiLine="true", enforceSchema="false", emptyValue=EMPTY_MARK)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return restore_empty(reader.csv(source_dir), UPLOAD_COLUMNS)


def _staged_state(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(_PARTIALS_DDL).parquet(path)
    except AnalysisException:
        return None


def fold_batch(
    batch: DataFrame,
    batch_id: int,
    table: str = SUMMARY_TABLE,
    partials_table: str = STREAM_PARTIALS_TABLE,
) -> None:
    """Fold one micro-batch into the state and replace the summary table.

    The state holds one row of partial aggregates per group, stamped with
    the last micro-batch folded into it.  The new state is written completely
    to a staging copy before it replaces the state table, so a run that
    stopped while replacing it is repaired from the copy on replay.  Batch
    ids of one checkpoint only grow, so a state stamped with this batch id or
    a later one already contains the batch.
    """
    spark = batch.sparkSession
    stage_path = scratch_path(spark, "stream_state", partials_table)
    state = spark.table(partials_table)
    folded = state.agg(F.max("batch_id"), F.count(F.lit(1))).first()
    staged = _staged_state(spark, stage_path)
    if staged is not None:
        staged_batch, staged_rows = staged.agg(F.max("batch_id"), F.count(F.lit(1))).first()
        if staged_batch == batch_id and (folded[0] != batch_id or folded[1] != staged_rows):
            staged.write.mode("overwrite").insertInto(partials_table)
            spark.catalog.refreshTable(partials_table)
            folded = (batch_id, staged_rows)
    if folded[0] is None or folded[0] < batch_id:
        lines = batch.select(*LINE_KEY, SUMMARY_KEY, *SUMMARY_INPUT_TYPES).distinct()
        fresh = student_partials(lines).select(SUMMARY_KEY, *PARTIAL_COLUMNS)
        merged = merge_partials(state.select(SUMMARY_KEY, *PARTIAL_COLUMNS).unionByName(fresh))
        merged.select(F.lit(batch_id).cast("bigint").alias("batch_id"), SUMMARY_KEY, *PARTIAL_COLUMNS).write.mode(
            "overwrite"
        ).parquet(stage_path)
        spark.read.schema(_PARTIALS_DDL).parquet(stage_path).write.mode("overwrite").insertInto(partials_table)
        spark.catalog.refreshTable(partials_table)
    replace_table(finish_partials(spark.table(partials_table)), table, partition_by=(PARTITION_COLUMN,))


def publish_summary(spark: SparkSession, table: str = SUMMARY_TABLE, partials_table: str = STREAM_PARTIALS_TABLE) -> DataFrame:
    """Replace the summary table from the state as it is, such as after another job has replaced it; return the table."""
    spark.catalog.refreshTable(partials_table)
    return replace_table(finish_partials(spark.table(partials_table)), table, partition_by=(PARTITION_COLUMN,))


def read_summary(spark: SparkSession, table: str = SUMMARY_TABLE) -> DataFrame:
    """Read the summary table from a session other than the stream's own.

    Micro-batches replace the table from the stream's session; another
    session must drop its cached file listing of the table before reading.
    """
    spark.catalog.refreshTable(table)
    return spark.table(table)


def start_summary_stream(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    table: str = SUMMARY_TABLE,
    partials_table: str = STREAM_PARTIALS_TABLE,
    every: str | None = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start keeping ``table`` current from upload files landing in ``source_dir``.

    ``every`` is the trigger interval; ``None`` processes the files available
    now (in as many micro-batches as ``max_files_per_trigger`` asks for) and
    stops.  The caller owns the returned query.
    """
    create_database(spark, partials_table.rsplit(".", 1)[0])
    create_table(spark, partials_table, _PARTIALS_DDL)
    stream = read_upload_stream(spark, source_dir, max_files_per_trigger)
    writer = (
        stream.writeStream.queryName(f"summary_stream_{table.replace('.', '_')}")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda df, batch_id: fold_batch(df, batch_id, table, partials_table))
    )
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()
