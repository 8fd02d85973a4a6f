"""The command line runs a job and writes its result."""

import uuid

from tarmac.__main__ import job_names, main
from tarmac.session import shared_dir


def test_lists_jobs():
    names = job_names()
    assert "delayed_airport_months" in names and "feed_topic" not in names


def test_runs_a_job(spark, data_root):
    out = f"{shared_dir(spark)}/tests/cli-{uuid.uuid4().hex[:8]}"
    assert main(["cleaning_counts", f"{data_root}/sf0.01", out]) == 0
    row = spark.read.parquet(out).first()
    assert row["raw_rows"] == row["kept_rows"] + row["dropped_rows"]
