"""What the text operators share: the definition of a word, and stage tables.

A word is a longest run of characters other than space and the control
characters tab to carriage return.  Python's bytes.split() cuts at exactly these
characters, so Spark expressions and Arrow functions see the same words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.session import job_dir

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"

#: Bytes of text that a task gets after a shuffle, at most on average.
PARTITION_BYTES = 256 << 20

_noted: ContextVar[list[str] | None] = ContextVar("noted", default=None)


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def partitions_for(docs: DataFrame, text_col: str = "text") -> int:
    """Partitions for a shuffle of whole texts: the session's number, or more if there is more text."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // PARTITION_BYTES + 1)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a stage's rows to the cluster's shared folder and read them back.

    Later steps then start from the written rows: nothing is computed twice, and
    a lost executor costs the running stage only."""
    folder = job_dir(df.sparkSession, name)
    df.write.parquet(f"{folder}/rows")
    noted = _noted.get()
    if noted is not None:
        noted.append(folder)
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


@contextmanager
def noting_folders() -> Iterator[list[str]]:
    """The folders that `stored` makes inside the block, in order, so that the caller can
    remove those that are no longer read."""
    noted: list[str] = []
    token = _noted.set(noted)
    try:
        yield noted
    finally:
        _noted.reset(token)


def remove_folders(spark: SparkSession, noted: Iterable[str]) -> None:
    """Remove folders that `noting_folders` gave."""
    for folder in noted:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def sample_of_ids(ids: DataFrame, most: int) -> DataFrame:
    """Up to `most` distinct ids (column doc_id), the same ones each time, to be sent to all
    tasks; the bound keeps that cheap.  Null ids are left out."""
    distinct = ids.select("doc_id").where("doc_id is not null").distinct()
    return F.broadcast(distinct.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table, stored as '<root>/<name>.parquet'."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
