"""Which landed lines are current.

The landing directory keeps one file per path; a new upload of a path
replaces the previous one.  The archive keeps every upload, so the current
content is, for each ``file_path``, the upload with the latest ``landed_at``
(ties go to the larger ``landing_id``), and of that upload each landed line
once: the archive may have recorded a line twice, and rows equal in
``(landing_id, line_no)`` are copies.  Lines repeated inside a file have
different line numbers and stay.

Plan shape: the upload log is reduced with a partial/final aggregate (one row
per path, never a window over all uploads); the line archive is semi-joined
to it on ``landing_id``.  With adaptive execution the joined side is
broadcast only when its measured size is under the broadcast threshold,
otherwise it is a shuffle join whose skewed partitions are split.  The
de-duplication shuffles on ``(landing_id, line_no)``, which is near-unique,
so no single upload lands in one task.  It comes after that shuffle only: to
look for copies in each input split first finds next to none, and holds the
whole split in memory.  A larger archive is dealt to more tasks, each of which
holds no more lines than before (:func:`spread`).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landingzone.functions.intake import LINE_KEY

_UPLOAD_ORDER = ["landed_at", "landing_id"]
# How many lines one task should hold at most. With all values as strings they take some 300 MB.
LINES_PER_TASK = 500_000


def _as_timestamp(value: str | _dt.datetime) -> F.Column:
    return F.lit(value).cast("timestamp_ntz")


def current_uploads(files: DataFrame, as_of: str | _dt.datetime | None = None) -> DataFrame:
    """One row per ``file_path``: the upload current at ``as_of`` (default: now).

    Returns ``file_path, landing_id, landed_at``.  Paths first uploaded after
    ``as_of`` are absent.
    """
    if as_of is not None:
        files = files.where(F.col("landed_at") <= _as_timestamp(as_of))
    latest = F.max_by(F.struct(*_UPLOAD_ORDER), F.struct(*_UPLOAD_ORDER))
    return files.groupBy("file_path").agg(latest.alias("u")).select(
        "file_path", F.col("u.landing_id").alias("landing_id"), F.col("u.landed_at").alias("landed_at")
    )


def distinct_lines(intake: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each archived line once per ``(landing_id, line_no)``.

    Rows equal in ``(landing_id, line_no)`` are copies, so a ``distinct`` over
    the line key and the wanted columns removes them.  It plans as a hash
    aggregate on the selected columns only (no sort, no unused columns).
    """
    cols = _value_columns(intake, columns)
    return without_copies(intake.select(*LINE_KEY, *cols), intake.count())


def spread(lines: DataFrame, n_lines: int, *keys: str) -> DataFrame:
    """Deal ``lines`` out by ``keys``, to more tasks than the session asks for where ``n_lines`` are too many for those."""
    tasks = -(-n_lines // LINES_PER_TASK)
    # Without a number of its own, adaptive execution may merge small partitions.
    enough = tasks <= int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(*keys) if enough else lines.repartition(tasks, *keys)


def without_copies(lines: DataFrame, n_lines: int) -> DataFrame:
    """``lines``, at most ``n_lines``, once per line key.  Copies are looked for after the shuffle only, where they meet."""
    return spread(lines, n_lines, *LINE_KEY).distinct()


def _value_columns(intake: DataFrame, columns: Sequence[str] | None) -> list[str]:
    if columns is None:
        return [c for c in intake.columns if c not in LINE_KEY]
    return [c for c in columns if c not in LINE_KEY]


def current_lines(
    intake: DataFrame,
    files: DataFrame,
    as_of: str | _dt.datetime | None = None,
    with_upload: bool = False,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Current landed lines: rows of each path's current upload, each line once.

    Returns ``landing_id, line_no`` and ``columns`` (default: all archive
    columns).  ``with_upload`` prepends ``file_path`` and ``landed_at`` of the
    upload.  Header-only uploads have no lines, so their paths contribute
    nothing.
    """
    uploads = current_uploads(files, as_of)
    cols = _value_columns(intake, columns)
    if with_upload:
        joined = intake.join(uploads, "landing_id", "inner")
        return without_copies(joined.select("file_path", "landed_at", *LINE_KEY, *cols), intake.count())
    current = intake.join(uploads.select("landing_id"), "landing_id", "left_semi")
    return without_copies(current.select(*LINE_KEY, *cols), intake.count())
