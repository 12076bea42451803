"""Streams give the batch answer in any batching and after a restart.
Sale ids and values below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType
from cadastra.session import job_dir
from cadastra.sources.listing_csv import LISTING_FILE_COLUMNS, listing_file_schema
from cadastra.streaming import sales as SS

SCHEMA = StructType([StructField("idmutinvar", StringType()), StructField("code_insee", StringType()),
                     StructField("anneemut", IntegerType()), StructField("valeur_fonciere", DoubleType())])


def _land(spark, folder, rows, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _expected(rows):
    values = {}
    for *sale, v in rows:
        if values.get(tuple(sale)) is None:
            values[tuple(sale)] = v
    out = {}
    for (_, code, year), v in values.items():
        n, s = out.get((code, year), (0, None))
        out[(code, year)] = (n + 1, s if v is None else (v if s is None else s + v))
    return out


def test_running_sales_survive_restart_without_double_counting(spark):
    base = job_dir(spark, "stream_test")
    landing, table, ckpt = f"{base}/landing", f"{base}/table", f"{base}/checkpoint"
    first = [("s1", "35000", 2020, 100.0), ("s2", "35000", 2020, 50.0), ("s1", "35000", 2020, 100.0),
             ("s3", "22000", 2019, None)]
    second = [("s4", "35000", 2014, 10.0), ("s2", "35000", 2020, 50.0), ("s5", "22000", 2019, 7.0),
              ("s3", "22000", 2019, 30.0), ("s3", "22000", 2019, 30.0)]
    _land(spark, landing, first[:2], "a")
    _land(spark, landing, first[2:], "b")
    SS.stream_sales_by_year(spark, landing, SCHEMA, table, ckpt, max_files_per_trigger=1).awaitTermination()
    # a restart with nothing new changes nothing
    SS.stream_sales_by_year(spark, landing, SCHEMA, table, ckpt, max_files_per_trigger=1).awaitTermination()
    mid = {(r.code_insee, r.anneemut): (r.n, r.value_sum) for r in SS.read_running_table(spark, table).collect()}
    assert mid == _expected(first)
    # late sales of an old year, repeated ids and a value missing so far arrive after the restart
    _land(spark, landing, second, "c")
    SS.stream_sales_by_year(spark, landing, SCHEMA, table, ckpt).awaitTermination()
    got = {(r.code_insee, r.anneemut): (r.n, r.value_sum) for r in SS.read_running_table(spark, table).collect()}
    assert got == _expected(first + second)


def _listings(spark, day, *rows):
    """Made-up export rows of one day: reference, town and long description, the rest alike."""
    fixed = {"type_bien": "maison", "code_postal": "35000", "prix": "100 000 €", "nombre_pieces": "4", "surface_habitable": "90 m2",
             "ville_annonceur": "rosnac", "nom_annonceur": "Agence", "mise_a_jour": "02/03/2024 à 09:05"}
    types = {f.name: f.dataType for f in listing_file_schema()}
    given = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "seq bigint, ref_annonce string, ville string, long_description string")
    rest = [F.lit(fixed.get(c)).cast(types[c]).alias(c) for c in LISTING_FILE_COLUMNS if c not in given.columns]
    return given.select("*", *rest, F.lit(f"day-{day}").alias("export_file"), F.lit(dt.datetime(2024, 3, day)).cast("timestamp_ntz").alias("exported_at"))
