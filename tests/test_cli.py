"""The command-line runner."""

from __future__ import annotations

import os

from topupflow.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    names = available_jobs()
    assert len(names) >= 60 and all(name in out for name in names)


def test_runs_a_job_to_parquet(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "daily")
    assert main(["daily_overview", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 30
