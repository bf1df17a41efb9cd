"""Session helpers: recommended settings and the shared working folder.

Jobs that must materialise intermediate results (destination tables written by a job
that also returns them, staging folders, streaming checkpoints) put them under the
folder the cluster names in ``spark.checkpoint.dir``.  That folder is shared storage
on a real cluster, so the files survive the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit these jobs at any scale: adaptive execution re-plans joins and
# coalesces shuffle partitions at run time, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, as configured on the session."""
    try:
        configured = spark.sparkContext.getCheckpointDir()
    except Exception:
        configured = None
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running this job"
        )
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/reviewhouse/{label}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the file or folder exists on its file system."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in a folder."""
    fs, hpath = _hadoop_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size in bytes of the files under a folder, from file-system metadata."""
    fs, hpath = _hadoop_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself in the same run (staging, scratch)."""
    fs, hpath = _hadoop_path(spark, path)
    fs.delete(hpath, True)
