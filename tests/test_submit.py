"""The command line runs a job over given tables and returns its report."""

from __future__ import annotations

import pytest

from peerwatch import submit


def test_prepare_job_from_the_command_line(spark, data_root, capsys):
    folder = f"{data_root}/sf0.001"
    report = submit.main(["prepare", "--trips", f"{folder}/trip_records.parquet", "--zones", f"{folder}/taxi_zones.parquet"])
    raw = spark.read.parquet(f"{folder}/trip_records.parquet").count()
    written = [spark.read.parquet(report[name]).count() for name in ("silver_path", "quarantine_path")]
    assert sum(written) == raw and min(written) > 0
    assert report["silver_path"] in capsys.readouterr().out


def test_an_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        submit.main(["polish", "--trips", "trips", "--zones", "zones"])
