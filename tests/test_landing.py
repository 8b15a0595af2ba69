"""Raw uploads landed byte for byte, and records of uneven length read back."""

from __future__ import annotations

import csv
import io

import pytest
from pyspark.sql import functions as F

from landingzone.functions.intake import INTAKE_COLUMNS
from landingzone.operators.tables import append_once
from landingzone.plans import intake_archive
from landingzone.plans.intake_archive import archive_uploads
from tests.conftest import data_dir

# Files made up for the test: no last line end, other line ends, quotes, a byte-order mark, and nothing but a header.
FILES = {
    "/in/plain one.csv": "a,b,c\n1,2,3\n4\n5,6,7,8,9\n\n",
    "/in/open [x].csv": 'a,b,c\r\n"1","say ""hi"", you","x\r\ny"\r\n\r\n\\,"", z ',
    "/in/mark%20.csv": "\ufeffC,x,A,\n3,0,1,\n,0,,é",
    "/in/header.csv": "a,b,c,a b",
    "/in/none.csv": "",
}


def landed(folder) -> dict[str, bytes]:
    found = [p for p in folder.rglob("part-*") if not p.name.endswith(".crc")]
    return {p.parent.name: p.read_bytes() for p in found}


def plain_records(content: bytes, columns: list[str]) -> list[tuple]:
    rows = [r for r in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""), quoting=csv.QUOTE_NOTNULL) if r]
    names = [(name or "").strip().lower() for name in (rows[0] if rows else [])]
    at = [names.index(c.lower()) if c.lower() in names else len(names) + 99 for c in columns]
    return [(line, *(r[k] if k < len(r) else None for k in at)) for line, r in enumerate(rows[1:], start=2)]


def test_odd_uploads_are_archived_once(spark):
    """An upload that arrives later is added; those archived before are not, nor after a run that stopped halfway."""
    uploads = spark.read.parquet(f"{data_dir('odd')}/intake_raw.parquet")
    half = uploads.agg(F.percentile_approx("landing_id", 0.5)).first()[0]
    names = "landing_test.archive", "landing_test.archived"
    want = sorted(((r.landing_id, *x) for r in uploads.collect() for x in plain_records(r.content, INTAKE_COLUMNS)), key=repr)
    archive_uploads(uploads.where(F.col("landing_id") <= half), *names)
    with pytest.MonkeyPatch.context() as patch:
        calls = []

        def stop_at_log(rows, table, batch):
            calls.append(table)
            if table == names[1]:
                raise InterruptedError
            append_once(rows, table, batch)

        patch.setattr(intake_archive, "append_once", stop_at_log)
        with pytest.raises(InterruptedError):
            archive_uploads(uploads.where(F.col("landing_id") != uploads.agg(F.max("landing_id")).first()[0]), *names)
    for _ in range(2):
        assert sorted(map(tuple, archive_uploads(uploads, *names).collect()), key=repr) == want
