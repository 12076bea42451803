"""Versioned Parquet tables.

Overwriting a Parquet folder that the same plan reads fails and can leave it
empty, so every change writes a new version folder '<table>/v=<n>' and readers
take the newest version that holds a '_SUCCESS' marker.  Old versions stay
untouched, which keeps stored rows immutable and replays idempotent: writing
version n twice writes the same rows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION_RE = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def list_versions(spark: SparkSession, table_dir: str) -> list[int]:
    fs, p, jvm = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        m = _VERSION_RE.match(st.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def latest_version(spark: SparkSession, table_dir: str, before: int | None = None) -> int | None:
    vs = [v for v in list_versions(spark, table_dir) if before is None or v < before]
    return vs[-1] if vs else None


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/v={version}"


def read_latest(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    v = latest_version(spark, table_dir, before)
    return None if v is None else spark.read.parquet(version_path(table_dir, v))


def read_changes(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    """The rows of all versions (below `before`), for tables whose versions hold changes only;
    column v tells the version."""
    paths = [version_path(table_dir, v) for v in list_versions(spark, table_dir) if before is None or v < before]
    return spark.read.option("basePath", table_dir).parquet(*paths) if paths else None


def write_version(df: DataFrame, table_dir: str, version: int | None = None,
                  partition_by: list[str] | None = None) -> int:
    """Write df as version `version` (default: newest + 1) and return the version number."""
    spark = df.sparkSession
    if version is None:
        last = latest_version(spark, table_dir)
        version = 0 if last is None else last + 1
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(version_path(table_dir, version))
    return version
