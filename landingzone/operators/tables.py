"""Catalog tables: create, append, replace, read back.

All statements go through the session catalog, so they work with the
in-memory catalog and with a Hive metastore alike.  Data-source tables
(Parquet by default) are used; identifiers are quoted in generated DDL.

Every table names its own folder, so its files outlive a session whose catalog
forgets it, and a later session that creates the table again finds its rows.

Replacing a table writes the new content completely into another folder, then
a note there that says so, and only then points the table at it.  A query that
fails (missing input, missing column, bad data) or stops therefore never
touches the rows that readers see.  When a run stops while it points the table
there, :func:`read_table` finds the newest complete version and declares the
table over it again.  The last few versions stay for readers that still use
them; the folders of older ones are used again.  Several runs may replace a
table at once: each claims a folder of its own, and the last to finish wins.
What a run wrote last also stays for an hour, since it may still read it.

Appending a batch (:func:`append_once`) moves finished files under the table,
so a batch that is applied again after a stop adds nothing twice.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landingzone.operators.work import claim, file_names, move_data_files, path_exists, read_note, scratch_path, write_note

# How many versions of a replaced table are kept, the current one included.
KEPT_VERSIONS = 3
# For how many seconds the last version of each other run stays besides.
READ_FOR = 3600
_NOTE = "_version.json"


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_table(name: str) -> str:
    return ".".join(quote_ident(part) for part in name.split("."))


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the database if it is missing; an existing one is left alone."""
    stmt = f"CREATE DATABASE IF NOT EXISTS {quote_ident(name)}"
    if location:
        stmt += f" LOCATION {_sql_string(location)}"
    spark.sql(stmt)


def ensure_database_of(spark: SparkSession, table: str) -> None:
    if "." in table:
        create_database(spark, table.rsplit(".", 1)[0])


def table_folder(spark: SparkSession, name: str) -> str:
    """The fixed folder of a table's files, inside its database's folder."""
    database, _, table = name.rpartition(".")
    root = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    return f"{root.rstrip('/')}/{table}.files"


def _declare(
    spark: SparkSession, name: str, struct: T.StructType, parts: list[str], fmt: str, location: str, sep: str | None = None
) -> None:
    """Create a table over a folder, with the partitions that the folder holds."""
    fields = [f for f in struct.fields if f.name not in parts] + [struct[p] for p in parts]
    cols = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in fields)
    # An overwrite replaces the partitions that it brings and keeps all others.
    stmt = f"CREATE TABLE IF NOT EXISTS {quote_table(name)} ({cols}) USING {fmt} OPTIONS (partitionOverwriteMode 'dynamic')"
    if parts:
        stmt += " PARTITIONED BY (" + ", ".join(quote_ident(p) for p in parts) + ")"
    stmt += f" LOCATION {_sql_string(location)}"
    if sep is not None:
        stmt += f" TBLPROPERTIES ('field.delim' = {_sql_string(sep)})"
    spark.sql(stmt)
    if parts and path_exists(spark, location):
        spark.sql(f"MSCK REPAIR TABLE {quote_table(name)}")


def create_table(
    spark: SparkSession,
    name: str,
    schema: str | T.StructType,
    partition_by: Sequence[str] = (),
    sep: str | None = None,
    fmt: str = "parquet",
) -> None:
    """Declare a typed table if it does not exist; an existing one is kept.

    ``schema`` lists every column, partition columns included (they are
    stored last).  ``sep`` records the delimiter of the landed text files the
    table is loaded from as a table property.
    """
    struct = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    parts = list(partition_by)
    missing = [p for p in parts if p not in struct.fieldNames()]
    if missing:
        raise ValueError(f"partition columns not in schema: {missing}")
    if not spark.catalog.tableExists(name):
        _declare(spark, name, struct, parts, fmt, table_folder(spark, name), sep)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def append_rows(df: DataFrame, name: str) -> None:
    """Append rows to an existing table, binding columns by the table's order.

    Partition values of a partitioned table come from the data (dynamic
    partitions); no static partition is given.
    """
    spark = df.sparkSession
    table_cols = spark.table(name).columns
    df.select(*[F.col(quote_ident(c)) for c in table_cols]).write.insertInto(name, overwrite=False)


def append_once(df: DataFrame, name: str, batch: str) -> None:
    """Append the rows of ``batch`` to an existing Parquet table: once, however often this is called for that batch.

    The rows are first written to a folder of the batch.  Their files then move under the table, so a call that finds that
    folder complete only moves what an earlier call left there, whatever ``df`` holds now.
    """
    spark = df.sparkSession
    about = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {quote_table(name)}").collect()}
    parts = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    staged = scratch_path(spark, "appends", name, batch)
    if not path_exists(spark, f"{staged}/_SUCCESS"):
        rows = df.select(*[F.col(quote_ident(c)) for c in spark.table(name).columns])
        writer = (rows.hint("rebalance", *parts) if parts else rows).write.mode("overwrite")
        (writer.partitionBy(*parts) if parts else writer).parquet(staged)
    move_data_files(spark, staged, about["Location"], batch)
    if parts:
        spark.sql(f"MSCK REPAIR TABLE {quote_table(name)}")
    spark.catalog.refreshTable(name)


def batches(pending: DataFrame, log: str, key: str) -> Iterator[tuple[DataFrame, str]]:
    """The rows of ``pending`` whose ``key`` the table ``log`` lacks, as batches to apply, each with a name for it.

    First comes a batch that an earlier run took and didn't finish, just as it was then; what else is new comes second.
    Append the results and then the batch to ``log``, both by :func:`append_once` with its name, before the next one.
    """
    spark, manifest = pending.sparkSession, scratch_path(pending.sparkSession, "batches", log)
    for taken in (True, False):
        if not taken:
            pending.join(spark.table(log).select(key), key, "left_anti").select(pending.columns).write.mode("overwrite").parquet(manifest)
        elif not path_exists(spark, f"{manifest}/_SUCCESS"):
            continue
        batch = spark.read.schema(pending.schema).parquet(manifest)
        if batch.join(spark.table(log).select(key), key, "left_anti").limit(1).count():
            first, last, n, mix = batch.agg(F.min(key), F.max(key), F.count("*"), F.bit_xor(F.xxhash64(key))).first()
            yield batch, f"batch-{first}-{last}-{n}-{mix & (1 << 64) - 1:016x}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` into a staging directory and return a reader over it.

    The staging directory for a table is fixed, so a later run replaces the
    previous staging copy.  Reading it back cuts the lineage: the write that
    follows reads finished files, not the query.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "staging", name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def replace_table(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> DataFrame:
    """Create or entirely replace a table with ``df``; return the table.

    Old rows, partitions and schema are gone afterwards.  With
    ``partition_by`` each distinct value gets its own directory (NULL goes to
    the default partition).  Rows are clustered by those columns with a
    rebalance, so a small partition is written as one file while adaptive
    execution splits a partition value holding a large share of the rows
    over several tasks.
    """
    spark = df.sparkSession
    ensure_database_of(spark, name)
    parts = list(partition_by)
    writer = (df.hint("rebalance", *parts) if parts else df).write.format(fmt).mode("overwrite")
    if parts:
        writer = writer.partitionBy(*parts)
    with claim(spark, f"{table_folder(spark, name)}.claims", lambda: _kept_folders(spark, name)) as place:
        folder = _version_folder(spark, name, place)
        writer.save(folder)
        last = _newest_version(spark, name)
        number = last["number"] + 1 if last else 0
        note = {"number": number, "schema": df.schema.json(), "partition_by": parts, "format": fmt}
        note |= {"run": _run_name(spark), "written": time.time()}
        write_note(spark, f"{folder}/{_NOTE}", json.dumps(note))
    spark.sql(f"DROP TABLE IF EXISTS {quote_table(name)}")
    _declare(spark, name, df.schema, parts, fmt, folder)
    return spark.table(name)


def _run_name(spark: SparkSession) -> str:
    return spark.conf.get("spark.app.id", "")


def _version_folder(spark: SparkSession, name: str, place: int) -> str:
    return f"{table_folder(spark, name)}.{place}"


def _versions(spark: SparkSession, name: str) -> list[dict]:
    """What the notes of a replaced table's complete versions say, and each one's ``place``; the newest comes first."""
    database, _, start = f"{table_folder(spark, name)}.".rpartition("/")
    places = [f.removeprefix(start) for f in file_names(spark, database) if f.startswith(start)]
    notes = {int(k): read_note(spark, f"{_version_folder(spark, name, k)}/{_NOTE}") for k in places if k.isdigit()}
    found = [json.loads(note) | {"place": place} for place, note in notes.items() if note]
    return sorted(found, key=lambda version: (version["number"], version["place"]), reverse=True)


def _newest_version(spark: SparkSession, name: str) -> dict | None:
    return next(iter(_versions(spark, name)), None)


def _kept_folders(spark: SparkSession, name: str) -> set[int]:
    """The places of versions that stay when one more is written."""
    versions = _versions(spark, name)
    last_of_run = {version.get("run"): version for version in reversed(versions)}
    last_of_run.pop(_run_name(spark), None)
    read = [version for version in last_of_run.values() if version.get("written", 0) > time.time() - READ_FOR]
    return {version["place"] for version in versions[: KEPT_VERSIONS - 1] + read}


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """All columns of a catalog table, partition columns included (last).

    A replaced table that the catalog doesn't know (another session wrote it, or a run stopped while it replaced it) is
    declared again over its newest complete version.
    """
    if not spark.catalog.tableExists(name):
        ensure_database_of(spark, name)
        last = _newest_version(spark, name)
        if last:
            schema = T.StructType.fromJson(json.loads(last["schema"]))
            _declare(spark, name, schema, last["partition_by"], last["format"], _version_folder(spark, name, last["place"]))
    return spark.table(name)


def open_replaceable(spark: SparkSession, name: str, schema: str) -> DataFrame:
    """The table that :func:`replace_table` keeps under that name; without any version of it, a new empty one."""
    if not spark.catalog.tableExists(name) and _newest_version(spark, name) is None:
        return replace_table(spark.createDataFrame([], schema), name)
    return read_table(spark, name)


def preview(spark: SparkSession, name: str, n: int = 10) -> DataFrame:
    """Up to ``n`` rows of a table, in no particular order (not a top-k)."""
    return read_table(spark, name).limit(n)
