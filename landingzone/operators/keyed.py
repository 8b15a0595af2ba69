"""Tables that hold the newest rows of each key and are written by small changes.

The table's name is a view. Below it lie a base table, a table of changes and a log of what was merged. A run appends the
rows of the keys that it changes, with its number, and then logs what it took; only logged runs count. In the view, a key's
rows are those of its last run, or the base's when no run changed it. So the cost of a run follows its own size, a stop at
any point leaves the rows of the runs before, and the same batch again adds nothing.

Folding writes the view's rows as the new base and drops the changes in it. The rows of a first run are copied as they are. A fold that stops between the two leaves changes
that say the same as the base.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landingzone.operators.tables import (
    append_once,
    create_table,
    ensure_database_of,
    open_replaceable,
    quote_table,
    replace_table,
)


@dataclass(frozen=True)
class KeyedTable:
    """A table of ``schema`` with all rows of a ``key`` replaced together; ``log`` names what was merged, by ``landing_id``."""

    name: str
    schema: str
    key: str
    log: str

    @property
    def base(self) -> str:
        return f"{self.name}_base"

    @property
    def changes(self) -> str:
        return f"{self.name}_changes"


def open_keyed(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """Create what is missing of the table; return its rows."""
    ensure_database_of(spark, table.name)
    create_table(spark, table.log, "landing_id bigint, run bigint")
    base = open_replaceable(spark, table.base, table.schema)
    open_replaceable(spark, table.changes, f"{table.schema}, run bigint")
    columns = ", ".join(base.columns)
    logged = f"{quote_table(table.changes)} WHERE run <= (SELECT max(run) FROM {quote_table(table.log)})"
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_table(table.name)} AS "
        f"SELECT {columns} FROM {quote_table(table.base)} LEFT ANTI JOIN (SELECT {table.key} FROM {logged}) USING ({table.key}) "
        f"UNION ALL SELECT {columns} FROM (SELECT *, rank() OVER (PARTITION BY {table.key} ORDER BY run DESC) AS place "
        f"FROM {logged}) WHERE place = 1"
    )
    return spark.table(table.name)


def _last_run(spark: SparkSession, table: KeyedTable) -> int:
    return spark.table(table.log).agg(F.coalesce(F.max("run"), F.lit(0))).first()[0]


def replace_keys(rows: DataFrame, uploads: DataFrame, table: KeyedTable, batch: str) -> None:
    """Let ``rows`` be all rows of the keys in them, and log the ``uploads`` they come from, once for the batch of that name."""
    run = F.lit(_last_run(rows.sparkSession, table) + 1).cast("long").alias("run")
    append_once(rows.select("*", run), table.changes, batch)
    append_once(uploads.select("landing_id", run), table.log, batch)


def fold(spark: SparkSession, table: KeyedTable) -> bool:
    """Fold the changes into the base if they have more rows, so that each row is rewritten rarely; return whether they had."""
    changes, last = spark.table(table.changes), _last_run(spark, table)
    n_changes, first = changes.agg(F.count("*"), F.min("run")).first()
    n_base = spark.table(table.base).count()
    if n_changes <= n_base:
        return False
    only_run = n_base == 0 and first == last
    rows = changes.where(F.col("run") == last).drop("run") if only_run else spark.table(table.name)
    replace_table(rows, table.base)
    # A batch that is still being applied keeps what it has appended so far.
    replace_table(changes.where(F.col("run") > last), table.changes)
    return True
