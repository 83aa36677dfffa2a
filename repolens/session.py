"""Session settings the jobs rely on, and the shared folder for durable state."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings that suit these jobs: adaptive execution re-plans joins and
# coalesces shuffle partitions at run time, and splits skewed join keys
# (a hot untracked story such as JPN-0 is one).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def with_recommended_conf(builder: SparkSession.Builder) -> SparkSession.Builder:
    """A session builder with the settings above added."""
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job state.

    Uses the session's checkpoint directory, or the ``spark.checkpoint.dir``
    setting. Only a local-mode session without either gets a fresh temporary
    folder, since there the local disk is the whole cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_CONF) or spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="repolens-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")


def state_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, for job state that must outlive a task."""
    return "/".join([shared_dir(spark).rstrip("/"), "repolens", *parts])
