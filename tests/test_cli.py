"""The command-line runner."""

import os
import tempfile

from ledgerlens.__main__ import available_jobs, main


def test_list_names_every_job(capsys):
    main(["--list"])
    out = capsys.readouterr().out
    assert all(name in out for name in available_jobs())
    assert "user_features" in out and "csv_ingest_transactions" in out


def test_runs_a_job_to_parquet(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="ledgerlens-cli-"), "summary")
    main(["monthly_ledger_summary", f"{data_root}/sf0.001", out])
    assert spark.read.parquet(out).count() > 0
