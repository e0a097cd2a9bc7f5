import os

from vitalis import jobs
from vitalis.__main__ import job_names, main


def test_lists_jobs(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "health_score_report" in listed


def test_runs_a_job(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    main(["recent_registrations", sf001, out])
    assert spark.read.parquet(out).count() == jobs.recent_registrations(spark, sf001).count()
    assert os.path.isdir(out)
