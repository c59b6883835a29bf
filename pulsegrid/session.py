"""Spark session defaults and the shared working folder for stateful jobs.

Jobs that keep state (stream checkpoints, published topics, lake tables) write
under one root: the folder the cluster names in ``spark.checkpoint.dir``. On a
cluster that setting points at shared storage, so a job that loses an executor
or restarts on another machine finds its offsets, state and output again.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every job relies on: event times are UTC instants, adaptive execution
# re-plans joins and coalesces small shuffle partitions at run time, and skewed
# shuffle partitions are split.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A little data can still go to hundreds of folders, which one task would write in turn.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.json.enablePartialResults": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "pulsegrid", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder). Only when neither is set and the session is local, a fresh folder
    is made and registered; on a cluster, machines would not share it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    local = tempfile.mkdtemp(prefix="pulsegrid-")
    log.warning("spark.checkpoint.dir is unset; using %s", local)
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A folder for one run of a named job under the work root.

    Passing the same ``run_id`` again resumes that run from its checkpoints.
    """
    return f"{work_root(spark)}/{name}/{run_id or uuid.uuid4().hex}"
