"""Jobs compared with their reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from landingzone.plans import (
    intake_reports,
    student_profiles,
)
from tests.compare import assert_matches_sql
from tests.conftest import data_dir


def test_csv_roundtrip_returns_current_rows_unchanged(spark):
    folder = data_dir("odd")
    assert_matches_sql(intake_reports.intake_csv_roundtrip(spark, folder), intake_reports.CURRENT_RAW_LINES_SQL, folder)
