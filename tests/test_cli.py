"""The command-line job runner."""

from __future__ import annotations

from marketlens import __main__ as cli


def test_list_names_every_job_with_its_purpose(capsys):
    assert cli.main(["--list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(cli.available_jobs()) >= 90
    assert all(len(line.split(None, 1)) == 2 for line in lines)


def test_run_writes_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "status")
    assert cli.main(["status_distribution", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
