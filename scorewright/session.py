"""Spark session settings and the shared working folder.

The plans key every join and aggregate by the application id.  A table that was
hash-partitioned by that id once keeps that partitioning up to the final join,
whatever the session's settings.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Session settings the plans are tuned for.  The time zone decides how zoned times
# are read; the others change no result.
RECOMMENDED_CONF = {
    # Runtime re-planning: coalesce small shuffle partitions, split skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let row-level joins on (application_id, family, contract_code) reuse a partitioning
    # on application_id alone instead of shuffling both sides again.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Naive local timestamps throughout; pin the zone so nothing shifts.
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "scorewright",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage that
    every executor can reach.  Only when the session names none (a local run or
    a test) is a fresh folder created under the system temp directory and set
    as the checkpoint folder.
    """
    context = spark.sparkContext
    folder = context.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = context.getCheckpointDir()
    if not folder:
        if context.master != "local" and not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="scorewright-"))
        folder = context.getCheckpointDir()
    return folder


def job_folder(spark: SparkSession, name: str, root: str | None = None, source: str = "") -> str:
    """A per-job output folder, stable across reruns, that the library owns.

    It lies under ``root`` when given, else under the shared folder, where jobs
    over different ``source`` folders have different output.  Jobs
    replace only the contents of such folders, never ``root`` itself.
    """
    if root:
        return os.path.join(root, "scorewright", name)
    digest = hashlib.sha1(source.encode()).hexdigest()[:16]
    return os.path.join(shared_folder(spark), "scorewright", f"{name}-{digest}")

