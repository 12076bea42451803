"""Order-dependent steps: keep the first or last row per key, and gap-free ids.

Spark rows have no order, so "first" always means smallest by explicit order
columns.  Keep-first and keep-last are aggregations of min/max over a struct of
(order columns, payload): Spark combines partially before the shuffle, so a hot
key costs one row per map task instead of all of its rows in one task.
Dense ids use a range-partitioned sort plus per-partition offsets, never a
single-partition window; the partitioned rows are checkpointed so that the
counts and the numbering see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.session import shared_dir

EXPORT_ORDER = ("exported_at", "export_file", "seq")


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], agg) -> DataFrame:
    keys = list(keys)
    order = list(order)
    payload = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])
    picked = df.groupBy(*keys).agg(agg(packed).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in order + payload]).select(*df.columns)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str] = EXPORT_ORDER) -> DataFrame:
    """One row per key (NULLs equal): the one smallest in `order`."""
    return _pick(df, keys, order, F.min)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str] = EXPORT_ORDER) -> DataFrame:
    """One row per key (NULLs equal): the one greatest in `order`."""
    return _pick(df, keys, order, F.max)


def first_position(df: DataFrame, keys: Sequence[str], order: Sequence[str] = EXPORT_ORDER,
                   name: str = "_first") -> DataFrame:
    """Distinct keys with the struct of their smallest order values (for ordering groups)."""
    return df.groupBy(*keys).agg(F.min(F.struct(*[F.col(c) for c in order])).alias(name))


def assign_dense_ids(df: DataFrame, order: Sequence[str], name: str = "id",
                     start: int = 0, partitions: int | None = None) -> DataFrame:
    """Number rows start, start+1, ... without gaps in `order` (ties broken by all
    order columns, which should form a key).

    The frame is range-partitioned and sorted on `order`; each row's position in
    its partition comes from monotonically_increasing_id, and a small table of
    per-partition counts (one row per partition) gives each partition's offset.
    Range bounds are sampled anew on every execution, so the partitioned rows are
    checkpointed once and both the counts and the numbering read that one copy;
    the checkpoint also lets a lost executor's work be recovered from the shared
    folder.  The result does not depend on the input partitioning."""
    order = [F.col(c) for c in order]
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    ).checkpoint(eager=True)
    sizes = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_base"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", "_base", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    out = ranked.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_mono") - F.col("_base") + F.col("_offset") + F.lit(start)).cast("bigint")) \
        .drop("_pid", "_mono", "_base", "_offset")
