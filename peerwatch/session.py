"""Where jobs keep their outputs: the shared folder the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and lineage cuts.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint directory). Only a
    local-mode session without that setting gets a folder of its own, created here once per session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="peerwatch-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[key] + "/checkpoints")
    return _LOCAL_ROOTS[key]
