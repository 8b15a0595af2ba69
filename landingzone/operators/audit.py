"""Audits of landed intake files and of the tolerant casts.

Every audit is a handful of grouped aggregations; nothing is collected to the
driver and no group is gathered into one task (per-upload counts are
partial-aggregated before their shuffle).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landingzone.functions.casts import NOT_BLANK, cast_expr, lost_by_cast
from landingzone.functions.intake import EXPECTED_HEADER, INTAKE_COLUMNS, LINE_KEY, MEASURE_TYPES, normalized_name, tuple_digest
from landingzone.operators.current import without_copies

BOM = "\ufeff"  # byte-order mark some editors put before a header


def _unpivot(wide: DataFrame, names: Sequence[str], fields: Sequence[str], name_column: str = "column_name") -> DataFrame:
    """Turn one wide row of ``<name>__<field>`` columns into one row per name."""
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(n).alias(name_column), *[F.col(f"{n}__{f}").alias(f) for f in fields])
                for n in names
            ]
        )
    ).alias("r")
    return wide.select(rows).select("r.*")


def cast_audit(intake: DataFrame, types: Mapping[str, str] = MEASURE_TYPES) -> DataFrame:
    """Per measure column: non-NULL raw values and how many the cast turns into NULL.

    One pass over the data: all counters are computed in a single global
    aggregation and then unpivoted.
    """
    aggs = []
    for name, target in types.items():
        aggs.append(F.count(name).alias(f"{name}__raw_values"))
        aggs.append(F.count_if(lost_by_cast(name, target)).alias(f"{name}__lost_values"))
    wide = intake.agg(*aggs)
    out = _unpivot(wide, list(types), ["raw_values", "lost_values"])
    target_type = F.create_map(*[x for n, t in types.items() for x in (F.lit(n), F.lit(t))])
    return out.select("column_name", target_type[F.col("column_name")].alias("target_type"), "raw_values", "lost_values")


def numeric_profile(records: DataFrame, types: Mapping[str, str] = MEASURE_TYPES) -> DataFrame:
    """Per measure column after casting: count, min, max and mean as double.

    NaN ranks above every number and makes the mean NaN.
    """
    aggs = []
    for name, target in types.items():
        value = cast_expr(name, target).cast("double")
        aggs += [
            F.count(value).alias(f"{name}__n_values"),
            F.min(value).alias(f"{name}__min_value"),
            F.max(value).alias(f"{name}__max_value"),
            F.avg(value).alias(f"{name}__mean_value"),
        ]
    wide = records.agg(*aggs)
    return _unpivot(wide, list(types), ["n_values", "min_value", "max_value", "mean_value"])


def with_failed_casts(lines: DataFrame, types: Mapping[str, str] = MEASURE_TYPES) -> DataFrame:
    """``lines`` with the names (``bad_columns``) and ``raw_values`` of the columns whose non-blank value fails its cast.

    Both arrays follow table column order.  The struct ``typed`` has the results of the casts, so each value is cast once: the
    check only looks at what they gave.
    """
    typed = lines.withColumn("typed", F.struct(*[cast_expr(c, kind).alias(c) for c, kind in types.items()]))
    cells = F.array(
        *[F.struct(F.lit(c).alias("name"), F.col(c).alias("raw"), F.col("typed")[c].isNull().alias("lost")) for c in types]
    )
    failed = F.filter(cells, lambda cell: cell["lost"] & F.coalesce(cell["raw"].rlike(NOT_BLANK), F.lit(False)))
    return typed.withColumn("_bad", failed).select(
        *lines.columns,
        "typed",
        F.transform("_bad", lambda cell: cell["name"]).alias("bad_columns"),
        F.transform("_bad", lambda cell: cell["raw"]).alias("raw_values"),
    )


def header_check(files: DataFrame, expected: Sequence[str] = INTAKE_COLUMNS) -> DataFrame:
    """Compare each upload's header line with the expected column list.

    ``header_ok``: exact match.  ``n_fields``: comma-separated fields, an
    empty last field included.  ``same_names``: after one leading byte-order
    mark is removed, the fields are exactly the expected names, each once, in
    any order (case-sensitive).
    """
    expected_line = ",".join(expected)
    fields = F.split(F.col("header_line"), ",", -1)
    unmarked = F.when(F.col("header_line").startswith(BOM), F.expr("substring(header_line, 2)")).otherwise(
        F.col("header_line")
    )
    names = F.split(unmarked, ",", -1)
    expected_sorted = F.array(*[F.lit(n) for n in sorted(expected)])
    return files.select(
        "landing_id",
        "file_path",
        (F.col("header_line") == F.lit(expected_line)).alias("header_ok"),
        F.size(fields).alias("n_fields"),
        (F.array_sort(names) == expected_sorted).alias("same_names"),
    )


def _upload_order() -> Window:
    return Window.partitionBy("file_path").orderBy("landed_at", "landing_id")


def tuple_counts(intake: DataFrame, value_columns: Sequence[str] = INTAKE_COLUMNS) -> DataFrame:
    """Per upload and distinct value tuple (named by its digest ``tuple``), the number ``n`` of lines holding it.

    Lines are taken once per ``(landing_id, line_no)``.  Only digests are moved between tasks, never the values.
    """
    lines = without_copies(intake.select(*LINE_KEY, tuple_digest(value_columns).alias("tuple")), intake.count())
    return lines.groupBy("landing_id", "tuple").agg(F.count(F.lit(1)).alias("n"))


def landing_audit(intake: DataFrame, files: DataFrame) -> DataFrame:
    """Per upload: data lines, repeated lines, version of its path, current flag."""
    per_upload = tuple_counts(intake).groupBy("landing_id").agg(
        F.sum("n").alias("data_lines"), F.count(F.lit(1)).alias("distinct_tuples")
    )
    order = _upload_order()
    versions = files.select(
        "landing_id",
        "file_path",
        "landed_at",
        F.row_number().over(order).cast("int").alias("version"),
        F.count(F.lit(1)).over(Window.partitionBy("file_path")).alias("n_versions"),
    )
    joined = versions.join(per_upload, "landing_id", "left")
    return joined.select(
        "landing_id",
        "file_path",
        "landed_at",
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce(F.col("data_lines") - F.col("distinct_tuples"), F.lit(0)).cast("bigint").alias("repeated_lines"),
        "version",
        (F.col("version") == F.col("n_versions")).alias("is_current"),
    )


def uploader_activity(intake: DataFrame, files: DataFrame) -> DataFrame:
    """Per uploading account: uploads, current ones, header-only ones, bad headers, landed lines.

    Lines are counted once per ``(landing_id, line_no)``.  Line counts are
    aggregated per upload first (partial aggregation), so only one row per
    upload meets the upload log.
    """
    per_upload = (
        intake.select(*LINE_KEY).distinct().groupBy("landing_id").agg(F.count(F.lit(1)).alias("data_lines"))
    )
    latest = F.row_number().over(Window.partitionBy("file_path").orderBy(F.col("landed_at").desc(), F.col("landing_id").desc()))
    uploads = files.select(
        "landing_id",
        "uploaded_by",
        (latest == 1).alias("is_current"),
        (F.col("header_line") != F.lit(EXPECTED_HEADER)).alias("bad_header"),
    ).join(per_upload, "landing_id", "left")
    lines = F.coalesce(F.col("data_lines"), F.lit(0))
    return uploads.groupBy("uploaded_by").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.count_if(F.col("is_current")).alias("current_uploads"),
        F.count_if(lines == 0).alias("header_only_uploads"),
        F.count_if(F.col("bad_header")).alias("bad_headers"),
        F.sum(lines).cast("bigint").alias("data_lines"),
    )


def relanding_diff(intake: DataFrame, files: DataFrame) -> DataFrame:
    """For each re-upload, lines added and removed against the previous upload of its path.

    Each upload is a multiset of value tuples.  Its counts go to the pair in which it is the new upload and, with the opposite
    sign, to the one in which it is the old; one grouping on ``(pair, tuple)`` then has the differences.
    """
    pairs = files.select(
        "landing_id", F.lag("landing_id").over(_upload_order()).alias("previous_landing_id")
    ).where(F.col("previous_landing_id").isNotNull())
    new = F.struct("landing_id", F.col("landing_id").alias("pair_id"), F.lit(1).alias("sign"))
    old = F.struct(F.col("previous_landing_id").alias("landing_id"), F.col("landing_id").alias("pair_id"), F.lit(-1).alias("sign"))
    sides = pairs.select(F.inline(F.array(new, old)))
    per_tuple = tuple_counts(intake).join(sides, "landing_id").groupBy("pair_id", "tuple").agg(
        F.sum(F.col("sign") * F.col("n")).alias("more")
    )
    per_pair = per_tuple.groupBy("pair_id").agg(
        F.sum(F.greatest(F.col("more"), F.lit(0))).alias("lines_added"),
        F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("lines_removed"),
    )
    return pairs.join(per_pair.withColumnRenamed("pair_id", "landing_id"), "landing_id", "left").select(
        "landing_id",
        "previous_landing_id",
        F.coalesce("lines_added", F.lit(0)).cast("bigint").alias("lines_added"),
        F.coalesce("lines_removed", F.lit(0)).cast("bigint").alias("lines_removed"),
    )


def name_variants(records: DataFrame, name_column: str = "Field_of_Study") -> DataFrame:
    """Names that differ only in case or surrounding whitespace.

    Spellings are counted first (one row per spelling), then gathered per
    normalized name, so the gathered lists hold spellings, never rows.
    """
    per_spelling = (
        records.where(F.col(name_column).isNotNull())
        .groupBy(name_column)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("normalized_name", normalized_name(name_column))
    )
    grouped = per_spelling.groupBy("normalized_name").agg(
        F.array_sort(F.collect_list(name_column)).alias("spellings"), F.sum("n").alias("n_rows")
    )
    return grouped.where(F.size("spellings") >= 2).select(
        "normalized_name", F.size("spellings").cast("int").alias("n_spellings"), "spellings", F.col("n_rows").cast("bigint")
    )


__all__ = [
    "EXPECTED_HEADER",
    "cast_audit",
    "numeric_profile",
    "with_failed_casts",
    "header_check",
    "tuple_counts",
    "landing_audit",
    "relanding_diff",
    "name_variants",
    "uploader_activity",
]
