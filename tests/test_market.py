"""Sales around communes against plain Python, and small made-up cases of the other market jobs."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from statistics import median

import numpy as np
from pyspark.sql import functions as F

from cadastra.functions.geo import decode_point, distance_between, kilometres_to, lambert_distance
from cadastra.plans import jobs
from cadastra.sources.snapshots import line_url
from cadastra.sources.tables import read_table

SALE = "code_insee string, libelle_geo string, datemut string, anneemut int, codtypbien string, valeur_fonciere double, surface_batie bigint, coordinates string"


def kilometres(a: tuple, b: tuple) -> float:
    """Distance on a sphere of the ellipsoid's local radius, exact to a few metres at 10 km."""
    lat = math.radians((a[0] + b[0]) / 2)
    e = 1 - (1 - 1 / 298.257223563) ** 2
    w = math.sqrt(1 - e * math.sin(lat) ** 2)
    north = math.radians(b[0] - a[0]) * 6378.137 * (1 - e) / w**3
    east = math.radians(b[1] - a[1]) * 6378.137 * math.cos(lat) / w
    return math.hypot(north, east)


def test_distance_between_points(spark):
    rows = [(48.0, -1.6, 48.117266, -1.6777926), (48.117266, -1.6777926, 48.117266, -1.6777926), (-33.9, 151.2, 48.117266, -1.6777926), (None, 1.0, 2.0, 3.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    for r in df.select(distance_between("a", "b", "c", "d").alias("x"), lambert_distance(F.col("a"), F.col("b")).alias("y")).collect():
        assert r.x == r.y or math.isclose(r.x, r.y, rel_tol=1e-9, abs_tol=1e-6)
    for (a, b, c, d), r in zip(rows[:3], df.select(distance_between("a", "b", "c", "d").alias("x")).collect()):
        assert math.isclose(kilometres_to(a, b, np.array([c]), np.array([d]))[0], r.x, rel_tol=1e-9, abs_tol=1e-6)


def test_points_need_both_brackets_or_none(spark):
    texts = [("(48.1, -1.6)",), ("48.1, -1.6",), ("(48.1, -1.6",), ("48.1, -1.6)",)]
    found = [r.p for r in spark.createDataFrame(texts, "t string").select(decode_point("t").alias("p")).collect()]
    assert [p is not None for p in found] == [True, True, False, False]


def test_urls_lose_all_white_space_around(spark):
    lines = ["http://a/1;", "\thttp://a/1 ; \r", "http://a/1\t", "http://a/1;\r", " ", ";"]
    found = [r.u for r in spark.createDataFrame([(x,) for x in lines], "l string").select(line_url(F.col("l")).alias("u")).collect()]
    assert found == ["http://a/1"] * 4 + ["", ""]


def test_failed_import_of_town_profiles_leaves_the_table(spark):
    import tempfile
    folder = tempfile.mkdtemp(prefix="run-")
    with open(f"{folder}/towns.csv", "w", encoding="utf-8") as f:
        f.write('id,name,coordinates,distance_km,population,area_km2,density,public_facilities,total_public_facilities,zone_type\n'
                'Q1,"L\'Île, haute","( 48.1 , -1.6 )",1.5,,2.0,,"{""l\'école"": 2}",2,Rurale\nQ2,,inconnu,,,,,{},0,\n')
    store = f"{folder}/store"
    rows = sorted(jobs.import_town_profiles_job(spark, f"{folder}/towns.csv", store).collect())
    assert [r.coordinates and tuple(r.coordinates) for r in rows] == [(48.1, -1.6), None]
    assert rows[0].name == "L'Île, haute" and rows[0].public_facilities == {"l'école": 2} and rows[1].name is None and rows[1].public_facilities == {}
    assert jobs.import_town_profiles_job(spark, f"{folder}/missing.csv", store).count() == 2
    assert jobs.import_town_profiles_job(spark, f"{folder}/towns.csv", store).count() == 4
    assert jobs.import_town_profiles_job(spark, f"{folder}/towns.csv", store, replace=True).count() == 2
