"""Building blocks of the streaming jobs, checked on static DataFrames."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from landingzone.streaming.grades_stream import numbered_lines, parse_grade_lines


def _lines(spark, folder):
    """Lines as the stream reads them, from ``source_file=`` folders."""
    lines = spark.read.option("lineSep", "\n").text(str(folder))
    return lines.select("source_file", F.col("value").alias("line"), F.col("_metadata.file_block_start").alias("part"))


def _land(folder, files: dict[str, str]) -> None:
    for name, text in files.items():
        (folder / f"source_file={name}").mkdir()
        (folder / f"source_file={name}" / "data.txt").write_bytes(text.encode())


def test_lines_keep_their_numbers(spark, tmp_path):
    # File contents made up for the test: a header, a CR line ending, a blank line, a short line.
    _land(
        tmp_path,
        {"a.csv": "id,m1,m2,m3,m4,m5,m6\nS1,1,2,3,4,5,6\r\n\nS2,7\n", "b.csv": "S3,\\N,1e2,NaN,,x,9", "c.csv": ""},
    )
    rows = {(r.source_file, r.line_no): r for r in parse_grade_lines(numbered_lines(_lines(spark, tmp_path))).collect()}
    assert sorted(k for k in rows if k[0] == "a.csv") == [("a.csv", 1), ("a.csv", 2), ("a.csv", 3), ("a.csv", 4)]
    assert rows[("a.csv", 1)].c1 == "id" and rows[("a.csv", 1)].c2 is None
    assert rows[("a.csv", 2)].c7 == 6.0
    assert rows[("a.csv", 3)].c1 == "" and rows[("a.csv", 3)].c2 is None
    assert rows[("a.csv", 4)].c2 == 7.0 and rows[("a.csv", 4)].c3 is None
    b = rows[("b.csv", 1)]
    assert (b.c1, b.c2, b.c3, b.c5, b.c6, b.c7) == ("S3", None, 100.0, None, None, 9.0)
    assert b.c4 != b.c4  # NaN
    assert [k for k in rows if k[0] == "c.csv"] == []


@pytest.fixture
def small_parts(spark):
    names = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_a_large_file_is_read_in_parts(spark, tmp_path, small_parts):
    """Lines of all lengths, also longer than a part, so that parts begin in, before and after line ends."""
    files = {f"f{k}.csv": "".join(f"{i}{'x' * (i * k % 97)}\n" for i in range(700)) for k in range(1, 4)}
    files["long.csv"] = f"0\n1{'y' * 5000}\n2\n\n4"
    _land(tmp_path, files)
    lines = _lines(spark, tmp_path)
    assert lines.select("source_file", "part").distinct().count() > 20
    found = sorted(map(tuple, numbered_lines(lines).collect()))
    want = [(name, i + 1, line) for name, text in files.items() for i, line in enumerate(text.removesuffix("\n").split("\n"))]
    assert found == sorted(want)
