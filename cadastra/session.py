"""Session helpers: shared work folder and recommended settings."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

_shipped: set[str] = set()

# Settings the jobs are tuned for: adaptive execution re-plans joins and
# partition counts at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    Taken from the session's checkpoint folder (spark.checkpoint.dir).  Only a
    local session without one gets a fresh folder of its own."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if not d:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job under the shared folder."""
    path = f"{shared_dir(spark)}/cadastra/{name}/{uuid.uuid4().hex}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path


def ship_library(spark: SparkSession) -> None:
    """Send this package to the executors once per application, so that their Python
    workers can import it wherever the driver found it."""
    context, package = spark.sparkContext, os.path.dirname(os.path.abspath(__file__))
    if context.applicationId in _shipped or not os.path.isdir(package):
        return
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="run-"), "library"), "zip",
                                  os.path.dirname(package), os.path.basename(package))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)
