"""The command-line entry point lists the jobs and runs one."""

from __future__ import annotations

from tastegraph.__main__ import jobs, main


def test_runs_a_job(spark, small_dir, scratch):
    out = f"{scratch}/pair_counts"
    assert main(["pair_counts", small_dir, out]) == 0
    row = spark.read.parquet(out).first()
    assert row.n_pairs == row.n_items * (row.n_items + 1) // 2


def test_unknown_job_is_refused(small_dir, scratch):
    assert main(["no_such_job", small_dir, f"{scratch}/x"]) == 2
