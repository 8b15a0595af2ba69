"""Tolerant casts: golden cases and a property test against a plain-Python statement of the rules."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landingzone.functions.casts import cast_columns, to_float, to_int

# Raw values made up for the test, junk included on purpose.
GOLDEN = [
    ("12", 12, 12.0),
    (" 12 ", 12, 12.0),
    ("007", 7, 7.0),
    ("\t7\n", 7, 7.0),
    ("+5", 5, 5.0),
    ("3.7", 3, float(np.float32(3.7))),
    ("-3.7", -3, float(np.float32(-3.7))),
    (".5", 0, 0.5),
    ("5.", 5, 5.0),
    (".", 0, None),
    ("-.", 0, None),
    ("1e2", None, 100.0),
    ("2147483647", 2147483647, 2147483648.0),
    ("2147483648", None, 2147483648.0),
    ("1.5f", None, 1.5),
    ("NaN", None, math.nan),
    ("inf", None, math.inf),
    ("1_000", None, None),
    ("0x10", None, None),
    ("abc", None, None),
    ("", None, None),
    ("-", None, None),
    ("1,5", None, None),
    ("1.2.3", None, None),
    (None, None, None),
]


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_golden_cases(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in GOLDEN], "s string")
    got = df.select(to_int("s").alias("i"), to_float("s").alias("f")).collect()
    for (value, want_int, want_float), row in zip(GOLDEN, got):
        assert row.i == want_int, value
        assert _same(row.f, want_float), value


def test_casts_ignore_session_ansi_setting(spark):
    df = spark.createDataFrame([("3.7",), ("junk",)], "s string")
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            assert [r.i for r in df.select(to_int("s").alias("i")).collect()] == [3, None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_cast_columns_keeps_names_and_positions(spark):
    df = spark.createDataFrame([("a", "1", "2.5", "x")], "k string, i string, f string, other string")
    out = cast_columns(df, {"i": "int", "f": "float"})
    assert out.columns == ["k", "i", "f", "other"]
    assert [t for _, t in out.dtypes] == ["string", "int", "float", "string"]
    with pytest.raises(ValueError):
        cast_columns(df, {"missing": "int"})


# Plain-Python statement of the rules, used as the brute-force reference.
_EDGE = "".join(chr(c) for c in range(0x21))
_INT_SHAPE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]*)")
_FLOAT_SHAPE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?")


def reference_int(value):
    if value is None:
        return None
    t = value.strip(_EDGE)
    if not _INT_SHAPE.fullmatch(t):
        return None
    sign = -1 if t.startswith("-") else 1
    whole = t.lstrip("+-").split(".")[0] or "0"
    n = sign * int(whole)
    return n if -(2**31) <= n < 2**31 else None


def reference_float(value):
    if value is None:
        return None
    t = value.strip(_EDGE)
    if _FLOAT_SHAPE.fullmatch(t):
        with np.errstate(over="ignore"):
            return float(np.float32(float(t.rstrip("fFdD"))))
    low = t.lower()
    if low in ("nan",) or t in ("NaN", "+NaN", "-NaN"):
        return math.nan
    if low in ("inf", "+inf", "infinity", "+infinity") or t == "Infinity":
        return math.inf
    if low in ("-inf", "-infinity"):
        return -math.inf
    return None


_ALPHABET = st.sampled_from(list("0123456789+-.eEfdxX _,\t\n aNnIi") + ["\x0b", " "])
numbers_like = st.one_of(
    st.text(_ALPHABET, max_size=8),
    st.integers(min_value=-(2**33), max_value=2**33).map(str),
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(lambda x: f"{x:.6g}"),
    st.none(),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(numbers_like, min_size=200, max_size=200))
def test_casts_match_reference_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", to_int("s").alias("i"), to_float("s").alias("f")).collect()
    for r in rows:
        assert r.i == reference_int(r.s), repr(r.s)
        assert _same(r.f, reference_float(r.s)), repr(r.s)
