"""Where lineage is cut: the checkpoint folder the cluster names."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    It comes from ``spark.checkpoint.dir`` or the SparkContext. On a cluster it must be set to a
    shared folder; only a local-mode session without one gets a private temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="tradebook-checkpoint-")
    sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return sc.getCheckpointDir() or _LOCAL_FALLBACK[key]


def work_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job that stores tables, inside the shared checkpoint folder."""
    import uuid

    return f"{checkpoint_dir(spark).rstrip('/')}/tradebook-runs/{job}-{uuid.uuid4().hex}"
