"""Run a job from the command line or with spark-submit.

    PYTHONPATH=. spark-submit peerwatch/submit.py prepare --trips TRIPS --zones ZONES [--start DATE --end DATE]

``prepare`` checks and splits the trips, ``dense`` and ``sparse`` look for anomalies in the prepared ones (and prepare
them first where that is still to do). Outputs go to the folder that --output or ``spark.checkpoint.dir`` names. The job's report is
printed as JSON; a failed check ends the job with an error.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from pyspark.sql import SparkSession

from peerwatch.plans.detectors import run_dense, run_sparse
from peerwatch.plans.prepare import PrepareInputs, run_preparation
from peerwatch.presets import DEFAULT_PERIOD, Period


def main(arguments: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="peerwatch", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    parser.add_argument("job", choices=["prepare", "dense", "sparse"])
    parser.add_argument("--trips", required=True, help="Parquet file or folder of trip records")
    parser.add_argument("--zones", required=True, help="Parquet or CSV zone lookup")
    parser.add_argument("--cases", help="Parquet file of scoring cases, for the sparse job")
    parser.add_argument("--start", type=dt.date.fromisoformat, default=DEFAULT_PERIOD.start, help="first day of the period")
    parser.add_argument("--end", type=dt.date.fromisoformat, default=DEFAULT_PERIOD.end, help="first day after the period")
    parser.add_argument("--output", help="shared folder for outputs")
    chosen = parser.parse_args(arguments)

    builder = SparkSession.builder.appName(f"peerwatch {chosen.job}")
    if chosen.output:
        builder = builder.config("spark.checkpoint.dir", chosen.output)
    spark = builder.getOrCreate()
    inputs = PrepareInputs(
        chosen.trips,
        chosen.zones,
        period=Period(chosen.start, chosen.end),
        zones_format="csv" if chosen.zones.lower().endswith(".csv") else "parquet",
    )
    if chosen.job == "prepare":
        report = run_preparation(spark, inputs)
    elif chosen.job == "dense":
        report = run_dense(spark, inputs)
    else:
        report = run_sparse(spark, inputs, spark.read.parquet(chosen.cases) if chosen.cases else None)
    print(json.dumps(report, indent=2, sort_keys=True, default=str))
    return report


if __name__ == "__main__":
    main()
