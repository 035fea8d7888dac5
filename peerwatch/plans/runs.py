"""Where job runs live and how a finished run is published.

Every run writes into its own fresh folder ``<job>/runs/<run id>/``; readers follow the job's
``CURRENT`` pointer, which is replaced only after the run has written and verified everything. A
run that stops part way leaves an unreferenced folder, never a table that mixes two runs.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import SparkSession

from peerwatch.session import work_root
from peerwatch.sources import storage
from peerwatch.sources.fingerprints import manifest_key


def inputs_root(spark: SparkSession, *identity: str) -> str:
    """The folder that holds the manifest and all runs over one set of inputs and settings."""
    return f"{work_root(spark)}/peerwatch/{manifest_key(*identity)}"


def new_run_dir(root: str, job: str) -> tuple[str, str]:
    run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    return run_id, f"{root}/{job}/runs/{run_id}"


def publish(spark: SparkSession, root: str, job: str, run_id: str, report: dict) -> None:
    """Write the run report, then point CURRENT at the run."""
    run_dir = f"{root}/{job}/runs/{run_id}"
    storage.write_text(spark, f"{run_dir}/run_report.json", json.dumps(report, sort_keys=True, default=str, indent=2))
    storage.write_pointer(spark, f"{root}/{job}", run_id)


def current_run(spark: SparkSession, root: str, job: str) -> dict | None:
    """The report of the last published run of a job, or None."""
    run_id = storage.read_pointer(spark, f"{root}/{job}")
    if not run_id:
        return None
    text = storage.read_text(spark, f"{root}/{job}/runs/{run_id}/run_report.json")
    return json.loads(text) if text else None
