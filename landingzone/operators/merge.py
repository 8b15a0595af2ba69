"""Per-student merges of intake uploads.

A student is identified by a normalized ``Student_ID`` (trimmed,
upper-cased; empty and NULL ids are skipped).  Uploads are merged in
``landed_at`` order; inside an upload the line with the largest ``line_no``
wins.

Both merges pick rows with ``row_number() = 1`` over a window, so whole rows
are never packed into wide aggregate buffers.

* The history lets Spark plan a partial group limit before the shuffle (each
  task keeps one row per group) and a final one after it.  It orders per key
  only the observations, at most one per upload containing the key.
* For current records that limit would sort every input split to drop next to
  nothing, and spill it where it is large.  Only keys on very many lines (a
  placeholder id, say) need it: they are found first by a sketch, and of their
  lines only the latest move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landingzone.functions.casts import cast_columns
from landingzone.functions.intake import INTAKE_COLUMNS, LINE_KEY, MEASURE_TYPES, student_key, tuple_digest
from landingzone.operators.current import spread

KEY = "student_key"
# Of a key on more lines than this, only the latest line moves.
FREQUENT = 50_000
RECORD_COLUMNS = [c for c in INTAKE_COLUMNS if c != "Student_ID"]
# Of two lines of a student, the larger by these replaces the other.
MERGE_ORDER = ["landed_at", "landing_id", "line_no"]


def keyed_lines(intake: DataFrame, uploads: DataFrame) -> DataFrame:
    """Archive lines with their student key and upload time; keyless lines dropped.

    ``uploads`` provides ``landing_id, landed_at``.  Archive copies of a line
    are equal rows, so they need no removal here: every later step picks one
    row per (student, upload) by line number, and copies tie with themselves.
    """
    lines = intake.select(*LINE_KEY, *INTAKE_COLUMNS)
    with_key = lines.withColumn(KEY, student_key("Student_ID")).where(F.col(KEY).isNotNull())
    return with_key.join(uploads.select("landing_id", "landed_at"), "landing_id", "inner")


def _first_per_group(rows: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each group by ``order``.

    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle (each task keeps one row per group), so a group holding a large
    share of the rows costs one row per task, like a partial aggregate.
    """
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def observations(keyed: DataFrame, columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """One row per (student, upload): the upload's line with the largest line number."""
    last = _first_per_group(keyed, [KEY, "landing_id"], [F.col("line_no").desc()])
    return last.select(KEY, "landed_at", "landing_id", "line_no", *columns)


def latest_per_key(rows: DataFrame) -> DataFrame:
    """The row of the last-merged upload per key, at its largest line number.

    Uploads merge in ``landed_at`` order, ties by ``landing_id``; inside the
    winning upload the largest ``line_no`` wins.
    """
    # The sketch misses no key on more than a thousandth of the lines.
    n_rows, top = rows.agg(F.count("*"), F.expr(f"approx_top_k({KEY}, 1000, 10000)")).first()
    frequent = [item for item, count in top or [] if count > FREQUENT]
    if frequent:
        order = F.struct(*MERGE_ORDER)
        latest = rows.where(F.col(KEY).isin(frequent)).groupBy(KEY).agg(F.max(order).alias("_latest"))
        known = rows.join(F.broadcast(latest), KEY, "left")
        rows = known.where(F.col("_latest").isNull() | (order == F.col("_latest"))).select(rows.columns)
    return _first_per_group(spread(rows, n_rows, KEY), [KEY], [F.col(c).desc() for c in MERGE_ORDER])


def typed_observations(obs: DataFrame) -> DataFrame:
    """Observations with typed measures, and the digest ``record`` of their raw strings: less to move than the strings."""
    return cast_columns(obs.withColumn("record", tuple_digest(RECORD_COLUMNS)), MEASURE_TYPES)


def versions(obs: DataFrame, columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """Collapse typed observations into versions with their validity period.

    A new version starts when a student's record differs from the previous
    observation (raw strings compared exactly, NULL equal to NULL).  Ties in
    ``landed_at`` are taken smaller ``landing_id`` first.  ``valid_to`` is the
    next version's ``valid_from``; NULL for the last one.
    """
    order = Window.partitionBy(KEY).orderBy("landed_at", "landing_id")
    changed = ~F.col("record").eqNullSafe(F.lag("record").over(order))
    starts = obs.withColumn("_new", changed).where("_new").drop("_new")
    return starts.select(
        KEY,
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(order).alias("valid_to"),
        "landing_id",
        "line_no",
        *columns,
    )
