"""The official commune and postal-code registry: typed reading, radius search and
postal-code lookup by routing label."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.functions.geo import (
    CENTRE,
    decode_point,
    lambert_distance_sql,
    lat_band,
    point_sql,
    round_half_up,
    round_half_up_sql,
    with_lambert_distance,
)


# The official file's columns, in its order.
REGISTRY_FILE_SCHEMA = ("code_commune_insee string, nom_commune string, code_postal string, libelle_acheminement string, "
                        "ligne_5 string, coordonnees_gps string")
REGISTRY_FILE_OPTIONS = {"sep": ";", "encoding": "ISO-8859-1", "header": "true", "quote": '"', "escape": '"'}


def read_registry_file(spark: SparkSession, path: str) -> DataFrame:
    """The official commune and postal-code file (or a folder of its parts) as a typed table.

    Codes stay text, names lose outer spaces, empty text is NULL, repeated rows stay.  An
    unreadable point is NULL.  Quoted fields may hold ';', quotes and line breaks."""
    rows = spark.read.options(**REGISTRY_FILE_OPTIONS, multiLine="true", lineSep="\n").schema(REGISTRY_FILE_SCHEMA).csv(path)

    def text(name: str, trimmed: bool = True):
        value = F.trim(F.col(name)) if trimmed else F.col(name)
        return F.nullif(value, F.lit("")).alias(name)
    return rows.select(text("code_commune_insee", False), text("nom_commune"), text("code_postal", False),
                       text("libelle_acheminement"), text("ligne_5"),
                       decode_point(F.regexp_replace("coordonnees_gps", r"\r$", "")).alias("point"))


def read_postal_registry(registry: DataFrame) -> DataFrame:
    """Codes stay text (leading zeros, '2A004'); names trimmed, empty text NULL; point decoded."""
    def trimmed(c):
        t = F.trim(F.col(c))
        return F.when(t != "", t)
    return registry.select(
        F.col("code_commune_insee").cast("string").alias("code_commune_insee"),
        trimmed("nom_commune").alias("nom_commune"),
        F.col("code_postal").cast("string").alias("code_postal"),
        trimmed("libelle_acheminement").alias("libelle_acheminement"),
        decode_point("coordonnees_gps").alias("point"),
    )


def with_distance(df: DataFrame, lat_col: str = "lat", lon_col: str = "lon",
                  centre: tuple[float, float] = CENTRE, out: str = "distance") -> DataFrame:
    return with_lambert_distance(df, lat_col, lon_col, centre, out)


def towns_within_radius(registry: DataFrame, centre: tuple[float, float] = CENTRE, km: float = 50.0) -> DataFrame:
    """Registry rows within `km` of the centre (unrounded), with distance_km rounded half-up."""
    pts = registry.select("code_commune_insee", "code_postal", decode_point("coordonnees_gps").alias("p")) \
        .where(F.col("p").isNotNull()).select("code_commune_insee", "code_postal",
                                              F.col("p.lat").alias("lat"), F.col("p.lon").alias("lon"))
    near = with_distance(pts.where(lat_band("lat", centre[0], km)), centre=centre)
    return near.where(F.col("distance") <= km).select(
        "code_commune_insee", "code_postal", round_half_up(F.col("distance"), 2).alias("distance_km"))


def first_code_per_label(registry: DataFrame) -> DataFrame:
    """One row per routing label: the lowest commune code, then lowest postal code."""
    return registry.groupBy("libelle_acheminement").agg(
        F.min(F.struct("code_commune_insee", "code_postal")).alias("_first")
    ).select("libelle_acheminement", F.col("_first.code_postal").alias("code_postal"))


def lookup_postal_codes(towns: DataFrame, registry: DataFrame, town_col: str = "town",
                        overrides: Mapping[str, str] | None = None) -> DataFrame:
    """A postal code for each distinct town: upper-cased town with hyphens as spaces
    equals the routing label; else the override; else ''."""
    t = towns.where(F.col(town_col).isNotNull()).select(F.col(town_col).alias("town")).distinct() \
        .withColumn("_label", F.upper(F.replace(F.col("town"), F.lit("-"), F.lit(" "))))
    codes = first_code_per_label(registry).withColumnRenamed("libelle_acheminement", "_label")
    out = t.join(codes, "_label", "left")
    fallback = F.lit("")
    if overrides:
        m = F.create_map(*[x for k, v in overrides.items() for x in (F.lit(k), F.lit(v))])
        fallback = F.coalesce(F.try_element_at(m, F.col("town")), F.lit(""))
    return out.select("town", F.coalesce(F.col("code_postal"), fallback).alias("code_postal"))


# ------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered as views under their own
# names) that state what the registry jobs return; tests compare the jobs with them.
_LAT, _LON = point_sql("coordonnees_gps")

POSTAL_REGISTRY_SQL = f"""
SELECT code_commune_insee, nullif(trim(nom_commune), '') AS nom_commune, code_postal,
  nullif(trim(libelle_acheminement), '') AS libelle_acheminement,
  CASE WHEN ({_LAT}) IS NOT NULL AND ({_LON}) IS NOT NULL THEN {{'lat': {_LAT}, 'lon': {_LON}}} END AS point
FROM commune_registry
"""

REGISTRY_TOWNS_WITHIN_50_KM_SQL = f"""
WITH pts AS (
  SELECT code_commune_insee, code_postal, {_LAT} AS lat, {_LON} AS lon FROM commune_registry)
SELECT code_commune_insee, code_postal, {round_half_up_sql('distance')} AS distance_km
FROM {lambert_distance_sql('(SELECT * FROM pts WHERE lat IS NOT NULL AND lon IS NOT NULL)')}
WHERE distance <= 50
"""

def restored_town_sql(town: str, link: str = "lien_annonceur") -> str:
    slug = f"regexp_extract(regexp_extract({link}, '[^/]*$', 0), '^[^-]+-(.+)-[^-]+-[^-]+$', 1)"
    return f"CASE WHEN ends_with({slug}, '-' || {town}) THEN {slug} ELSE {town} END"


ADVERTISER_TOWNS_SQL_CTE = f"""
tokens AS (
  SELECT *, CASE WHEN len(string_split(lien_annonceur, '-')) >= 4 THEN string_split(lien_annonceur, '-')[-3] END AS token
  FROM listing_export),
listing_advertisers AS (SELECT *, {restored_town_sql('token')} AS town FROM tokens),
advertiser_towns AS (SELECT DISTINCT town FROM listing_advertisers WHERE town IS NOT NULL)"""

ADVERTISER_TOWN_POSTAL_CODES_SQL = "WITH " + ADVERTISER_TOWNS_SQL_CTE + """,
codes AS (
  SELECT libelle_acheminement, arg_min(code_postal, (code_commune_insee, code_postal)) AS code_postal
  FROM commune_registry GROUP BY libelle_acheminement)
SELECT t.town, coalesce(c.code_postal, '') AS code_postal
FROM advertiser_towns t LEFT JOIN codes c ON upper(replace(t.town, '-', ' ')) = c.libelle_acheminement
"""

# Letters strip_accents leaves alone, with their ASCII spelling.
_SQL_ASCII_SPECIALS = (("œ", "oe"), ("Œ", "OE"), ("æ", "ae"), ("Æ", "AE"), ("ß", "ss"), ("°", "deg"))


def _sql_ascii(c: str) -> str:
    out = f"strip_accents({c})"
    for k, v in _SQL_ASCII_SPECIALS:
        out = f"replace({out}, '{k}', '{v}')"
    return out


ADVERTISER_TOWN_OF_LISTINGS_SQL = "WITH " + ADVERTISER_TOWNS_SQL_CTE + f"""
SELECT export_file, seq, {_sql_ascii('nom_annonceur')} AS nom_ascii,
  CASE WHEN token IS NOT NULL THEN lien_annonceur END AS lien_annonceur, town
FROM listing_advertisers
"""
