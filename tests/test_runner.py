"""The schedule runner and the command-line job lookup."""

from __future__ import annotations

import pytest
from landingzone.plans.summary_refresh import run_every


def test_run_every_runs_sequentially_the_given_number_of_times():
    calls = []
    run_every(lambda: calls.append(len(calls)), every_seconds=0.0, runs=3)
    assert calls == [0, 1, 2]


def test_run_every_goes_on_after_a_failing_run():
    calls = []

    def job():
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("input missing")

    run_every(job, every_seconds=0, runs=3)
    assert len(calls) == 3
