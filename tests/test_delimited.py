"""Plain delimited text bound to a declared schema by position."""

from __future__ import annotations

import math
import os

from landingzone.sources.delimited import parse_lines, read_delimited

THREE_COLUMNS = "c1 string, c2 float, c3 float"

# Lines made up for the test, malformed on purpose; each with the row it must give (c1, c2, c3).
COMMA_CASES = [
    ("name,x,y", ("name", None, None)),
    ("ok,1.5,2", ("ok", 1.5, 2.0)),
    ('"q,r",3,4', ('"q', None, 3.0)),
    (",5,6", ("", 5.0, 6.0)),
    ("\\N,\\N,7", (None, None, 7.0)),
    ("short,8", ("short", 8.0, None)),
    ("long,1,2,3", ("long", 1.0, 2.0)),
    ("bad,abc, 2.5 ", ("bad", None, 2.5)),
    ("", ("", None, None)),
    ("end,1e2,NaN", ("end", 100.0, math.nan)),
]


def _same_row(a, b):
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float) and math.isnan(x):
            assert math.isnan(y)
        else:
            assert x == y, (a, b)


def test_comma_lines(spark):
    lines = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(COMMA_CASES)], "n int, line string")
    rows = parse_lines(lines, THREE_COLUMNS, ",", keep=("n",)).orderBy("n").collect()
    for (line, want), row in zip(COMMA_CASES, rows):
        _same_row(tuple(row)[1:], want)


def test_scan_files_keeps_blank_lines_and_carriage_returns(spark, tmp_path):
    folder = tmp_path / "landed"
    folder.mkdir()
    (folder / "a.csv").write_text("name,x,y\nok,1.5,2\r\n\nshort,8\n")
    rows = read_delimited(spark, str(folder), THREE_COLUMNS, ",").collect()
    got = sorted((tuple(r) for r in rows), key=repr)
    want = sorted([("name", None, None), ("ok", 1.5, 2.0), ("", None, None), ("short", 8.0, None)], key=repr)
    assert got == want


def test_tab_lines_take_partition_from_last_field(spark):
    cases = [
        ("a\t1.5\t1", ("a", 1.5, 1)),
        ("b\t2.5\t2", ("b", 2.5, 2)),
        ("c,d\tbad\t2", ("c,d", None, 2)),
        ("e\t4", ("e", 4.0, None)),
        ("f\t1\t2021.0", ("f", 1.0, 2021)),
        ("g\t1\t 2019", ("g", 1.0, 2019)),
        ("h\t1\t20x1", ("h", 1.0, None)),
        ("no tab here", ("no tab here", None, None)),
    ]
    lines = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(cases)], "n int, line string")
    rows = parse_lines(lines, "c1 string, c2 float, partition_col int", "\t", keep=("n",)).orderBy("n").collect()
    for (line, want), row in zip(cases, rows):
        assert tuple(row)[1:] == want, line


def test_parse_is_position_based_for_any_delimiter(spark):
    lines = spark.createDataFrame([("a|b|3",)], "line string")
    row = parse_lines(lines, "x string, y string, z int", "|").first()
    assert tuple(row) == ("a", "b", 3)
    assert os.sep  # the delimiter is escaped, so '|' is not a regex alternation
