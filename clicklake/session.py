"""Session settings and shared folders the library relies on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All event times are UTC; parse and date them in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints: the cluster's
    ``spark.checkpoint.dir`` when set, else ``/tmp`` of its default file
    system."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    return (root or spark._jsc.hadoopConfiguration().get("fs.defaultFS").rstrip("/") + "/tmp").rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared root for one run's outputs."""
    return f"{shared_root(spark)}/clicklake/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the cluster's checkpoint folder; only when none is set, pick a
    unique folder below the shared root."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_folder(spark, "checkpoints"))
