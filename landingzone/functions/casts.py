"""Tolerant string-to-number casts.

Landed files hold every value as text.  The summary job was written for a
Spark whose casts never fail: junk becomes NULL and integers keep the whole
part of a decimal ("3.7" -> 3).  Spark 4 runs with ANSI casts by default, so a
plain ``cast`` raises on junk and ``try_cast`` nulls "3.7".  The expressions
below restore the legacy rules with built-in functions only, so they stay
inside whole-stage code generation and behave the same whatever the session's
ANSI setting is.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters from U+0000 to U+0020 are ignored at both ends of a value.
EDGE_CHARS = "".join(chr(code) for code in range(0x21))
# Text with a character other than those.
NOT_BLANK = r"[^\x00-\x20]"
# A decimal with a fraction: keep the sign and the whole part, drop the rest.
_DECIMAL_WITH_POINT = r"^([\x00-\x20]*[+-]?)([0-9]*)\.[0-9]*[\x00-\x20]*$"

INT = "int"
FLOAT = "float"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: str | Column) -> Column:
    """Remove characters up to U+0020 (spaces, tabs, CR, LF, ...) at both ends."""
    return F.btrim(_col(c), F.lit(EDGE_CHARS))


def to_int(c: str | Column) -> Column:
    """Legacy string -> int cast.

    Optional sign, digits and an optional fraction, which is truncated
    ("3.7" -> 3, "-3.7" -> -3, ".5" -> 0, "." -> 0).  Out-of-range values,
    exponents, hex, underscores, commas and anything else give NULL.
    """
    # The regular expression runs only for values with a point. One that it doesn't match keeps its point, so it is NULL.
    # The built-in cast also drops U+007F at the edges, which is no part of a number. The expression is kept short: Java
    # compiles no method over 8000 bytes, and the casts of all columns of a table go into one.
    text = _col(c)
    whole = F.regexp_replace(text, _DECIMAL_WITH_POINT, "$10$2")
    return F.when(text.contains("."), whole).otherwise(F.replace(text, F.lit("\x7f"), F.lit("x"))).try_cast("int")


def to_float(c: str | Column) -> Column:
    """Legacy string -> float cast.

    Decimal or exponent numbers with an optional sign and an optional f/d
    suffix, and NaN / inf / infinity, rounded to the nearest 32-bit float.
    Anything else gives NULL.
    """
    text = _col(c)  # The built-in cast ignores the edges.
    # Hexadecimal literals ("0x1p3") are not numbers here; no valid value has an x.
    return F.when(~F.lower(text).contains("x"), text.try_cast("float"))


_CASTERS = {INT: to_int, FLOAT: to_float}


def cast_expr(c: str | Column, target: str) -> Column:
    """Tolerant cast of ``c`` to ``target`` ('int' or 'float')."""
    try:
        return _CASTERS[target](c)
    except KeyError:
        raise ValueError(f"unsupported cast target {target!r}; use 'int' or 'float'") from None


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Retype the named columns in place, keeping names and positions.

    Columns not named in ``types`` pass through unchanged.  All casts happen
    in a single projection.  A named column that does not exist raises before
    anything runs.
    """
    missing = [name for name in types if name not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.withColumns({name: cast_expr(name, target).alias(name) for name, target in types.items()})


def lost_by_cast(c: str | Column, target: str) -> Column:
    """True when a non-NULL raw value becomes NULL after the tolerant cast."""
    return _col(c).isNotNull() & cast_expr(c, target).isNull()


def is_blank(c: str | Column) -> Column:
    """True for NULL, empty or whitespace-only text."""
    return F.coalesce(strip_edges(c) == F.lit(""), F.lit(True))
