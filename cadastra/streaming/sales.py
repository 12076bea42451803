"""Running yearly sale counts and value sums per commune over a stream of sale features.

A sale counts once when it is first seen, and adds its value once when a row
first gives one, which may be a later repeat.  Both are kept apart by streaming
deduplication, then a stateful aggregation keeps one row per (commune, year).
No watermark is set on purpose: sales of old years arriving late must still
update their row, so the deduplication state keeps every sale id (use the
RocksDB state store on a cluster).  Each micro-batch writes the complete
running table as version <batch id>; offsets, state and versions make a
restart resume without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadastra.sources import versioned


def running_sales(stream: DataFrame) -> DataFrame:
    seen = F.struct(F.lit(1).alias("n"), F.lit(None).cast("double").alias("value"))
    valued = F.struct(F.lit(0).alias("n"), F.col("valeur_fonciere").alias("value"))
    parts = stream.select("idmutinvar", "code_insee", "anneemut", F.explode(
        F.when(F.col("valeur_fonciere").isNull(), F.array(seen)).otherwise(F.array(seen, valued))).alias("part"))
    once = parts.select("idmutinvar", "code_insee", "anneemut", "part.*").dropDuplicates(["idmutinvar", "code_insee", "anneemut", "n"])
    return once.groupBy("code_insee", "anneemut").agg(F.sum("n").alias("n"), F.sum("value").alias("value_sum"))


def stream_sales_by_year(spark: SparkSession, source: str, schema: StructType, table_dir: str,
                         checkpoint_dir: str, max_files_per_trigger: int | None = None):
    """Start the running aggregation over all files available now; returns the query.
    `source` is a Parquet file or a folder of them."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    agg = running_sales(reader.parquet(source))

    def write(df: DataFrame, batch_id: int) -> None:
        versioned.write_version(df.select("code_insee", "anneemut", F.col("n").cast("bigint"), "value_sum"),
                                table_dir, batch_id)

    return (agg.writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def read_running_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    return versioned.read_latest(spark, table_dir)


# DuckDB statement over land_sale_feature (registered as a view under its own
# name) stating the running table's final state; tests compare the stream with it.
SALES_BY_YEAR_SQL = """
WITH sales AS (
  SELECT idmutinvar, code_insee, anneemut, any_value(valeur_fonciere) AS valeur_fonciere
  FROM land_sale_feature GROUP BY ALL)
SELECT code_insee, anneemut, count(*) AS n, sum(valeur_fonciere) AS value_sum FROM sales GROUP BY ALL
"""
