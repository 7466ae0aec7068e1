"""Session helpers: time zone, adaptive execution and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Adaptive execution re-plans joins at run
# time (broadcast when a side turns out small, split skewed partitions) and
# coalesces small shuffle partitions.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def builder(app: str = "rivulet", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings the jobs expect."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in JOB_CONF.items():
        b = b.config(k, v)
    return b.config("spark.ui.enabled", "false")


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC: window bounds, day buckets and rendered
    times are all defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local-mode session without one gets a fresh private
    folder, since there every task runs on this machine.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="rivulet-")
    spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


__all__ = ["JOB_CONF", "builder", "use_utc", "shared_dir", "scratch_path"]
