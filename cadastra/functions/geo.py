"""Geodesy and point-text expressions."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from cadastra.functions.text import col_of

# Town centre used by the radius searches (latitude, longitude).
CENTRE = (48.117266, -1.6777926)

# WGS-84 ellipsoid: semi-major axis in km and flattening.
WGS84_A_KM = 6378.137
WGS84_F = 1 / 298.257223563

_NUM = r"\s*([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)\s*"
POINT_WKT_RE = r"^\s*Point\(" + _NUM + r"\s" + _NUM + r"\)\s*$"
LAT_LON_RE = r"^\s*\(?" + _NUM + r"," + _NUM + r"\)?\s*$"


def point_struct(lat: Column, lon: Column) -> Column:
    return F.when(lat.isNotNull() & lon.isNotNull(), F.struct(lat.alias("lat"), lon.alias("lon")))


def decode_point(c) -> Column:
    """'Point(lon lat)' or '(lat, lon)' / 'lat, lon' as struct<lat,lon>; other text gives NULL."""
    s = col_of(c)
    wkt_lon = F.regexp_extract(s, POINT_WKT_RE, 1).try_cast("double")
    wkt_lat = F.regexp_extract(s, POINT_WKT_RE, 2).try_cast("double")
    pair_lat = F.regexp_extract(s, LAT_LON_RE, 1).try_cast("double")
    pair_lon = F.regexp_extract(s, LAT_LON_RE, 2).try_cast("double")
    return (
        F.when(s.rlike(POINT_WKT_RE), point_struct(wkt_lat, wkt_lon))
        .when(s.rlike(LAT_LON_RE) & (s.contains("(") == s.contains(")")), point_struct(pair_lat, pair_lon))
    )


def bound(value: Column, body) -> Column:
    """body(value) with `value` evaluated once per row (bound to a lambda variable)."""
    return F.element_at(F.transform(F.array(value), body), 1)


def lambert_distance(lat: Column, lon: Column, centre: tuple[float, float] = CENTRE) -> Column:
    """Ellipsoidal WGS-84 distance in km from `centre` by Lambert's formula
    (within a metre of the geodesic at regional distances; 0 for the same point).

    Each intermediate term is bound once.  A filter on the distance is
    pushed below the projection that computes it, and the optimizer then inlines
    the projection's aliases: without the bindings every reference to a term
    would be copied into the filter, and the generated code would outgrow the
    JVM's method size limit."""
    f = WGS84_F
    lat0, lon0 = centre
    b0 = math.atan((1 - f) * math.tan(math.radians(lat0)))
    b2 = F.atan((1 - f) * F.tan(F.radians(lat)))
    dlon = F.radians(lon) - F.lit(math.radians(lon0))

    def terms(b):
        h = F.pow(F.sin((b - F.lit(b0)) / 2), 2) + F.lit(math.cos(b0)) * F.cos(b) * F.pow(F.sin(dlon / 2), 2)
        sigma = 2 * F.asin(F.sqrt(F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0))))
        return F.struct(sigma.alias("s"), ((b + F.lit(b0)) / 2).alias("p"), ((b - F.lit(b0)) / 2).alias("q"))

    def distance(t):
        s, p, q = t["s"], t["p"], t["q"]
        x = (s - F.sin(s)) * F.pow(F.sin(p), 2) * F.pow(F.cos(q), 2) / F.pow(F.cos(s / 2), 2)
        y = (s + F.sin(s)) * F.pow(F.cos(p), 2) * F.pow(F.sin(q), 2) / F.pow(F.sin(s / 2), 2)
        return F.when(s == 0, F.lit(0.0)).otherwise(WGS84_A_KM * (s - f / 2 * (x + y)))

    return F.when(lat.isNotNull() & lon.isNotNull(), bound(bound(b2, terms), distance))


def with_lambert_distance(df, lat_col: str = "lat", lon_col: str = "lon", centre: tuple[float, float] = CENTRE,
                          out: str = "distance"):
    """df with column `out`: the Lambert distance in km from `centre`."""
    return df.withColumn(out, lambert_distance(F.col(lat_col), F.col(lon_col), centre))


def distance_between(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Ellipsoidal WGS-84 distance in km between the points in four columns, by Lambert's formula."""
    f, here, there = WGS84_F, F.radians(F.col(lat)), F.radians(F.col(other_lat))

    def distance(t: Column) -> Column:
        p, q = (t["b"] + t["a"]) / 2, (t["b"] - t["a"]) / 2
        h = F.pow(F.sin(q), 2) + F.cos(t["a"]) * F.cos(t["b"]) * F.pow(F.sin(t["l"] / 2), 2)

        def from_angle(s: Column) -> Column:
            x = (s - F.sin(s)) * F.pow(F.sin(p) * F.cos(q) / F.cos(s / 2), 2)
            y = (s + F.sin(s)) * F.pow(F.cos(p) * F.sin(q) / F.sin(s / 2), 2)
            return F.when(s == 0, F.lit(0.0)).otherwise(WGS84_A_KM * (s - f / 2 * (x + y)))
        return bound(2 * F.asin(F.sqrt(F.least(h, F.lit(1.0)))), from_angle)

    reduced = F.struct(F.atan((1 - f) * F.tan(here)).alias("a"), F.atan((1 - f) * F.tan(there)).alias("b"),
                       F.radians(F.col(other_lon) - F.col(lon)).alias("l"))
    return bound(reduced, distance)


def kilometres_to(lat: float, lon: float, lats: np.ndarray, lons: np.ndarray) -> np.ndarray:
    """distance_between from one point to many, for functions over arrays."""
    f = WGS84_F
    a, b = np.arctan((1 - f) * np.tan(np.radians(lat))), np.arctan((1 - f) * np.tan(np.radians(lats)))
    p, q = (a + b) / 2, (b - a) / 2
    h = np.sin(q) ** 2 + np.cos(a) * np.cos(b) * np.sin(np.radians(lons - lon) / 2) ** 2
    s = 2 * np.arcsin(np.sqrt(np.minimum(h, 1.0)))
    x = (s - np.sin(s)) * (np.sin(p) * np.cos(q) / np.cos(s / 2)) ** 2
    y = np.divide((s + np.sin(s)) * (np.cos(p) * np.sin(q)) ** 2, np.sin(s / 2) ** 2, out=np.zeros_like(s), where=s > 0)
    return WGS84_A_KM * (s - f / 2 * (x + y))


def round_half_up(c: Column, digits: int = 2) -> Column:
    """Half-up rounding on the decimal value (Spark's round is HALF_UP on decimals)."""
    return F.round(c.cast("decimal(38,12)"), digits).cast("double")


def lat_band(lat_col, centre_lat: float, km: float) -> Column:
    """Cheap latitude prefilter: a degree of latitude is at least 110.5 km."""
    deg = km / 110.5 + 0.01
    c = col_of(lat_col)
    return c.between(centre_lat - deg, centre_lat + deg)


def lambert_distance_sql(source: str, lat: str = "lat", lon: str = "lon",
                         centre: tuple[float, float] = CENTRE) -> str:
    """DuckDB subquery over `source` adding column `distance`: the same Lambert
    formula as with_lambert_distance, for the reference SQL of the tests."""
    f = WGS84_F
    b0 = math.atan((1 - f) * math.tan(math.radians(centre[0])))
    lon0 = math.radians(centre[1])
    return f"""(SELECT *, CASE WHEN s = 0 THEN 0.0 ELSE {WGS84_A_KM} * (s - {f / 2!r} * (
      (s - sin(s)) * pow(sin(p), 2) * pow(cos(q), 2) / pow(cos(s / 2), 2)
      + (s + sin(s)) * pow(cos(p), 2) * pow(sin(q), 2) / pow(sin(s / 2), 2))) END AS distance
  FROM (SELECT *, 2 * asin(sqrt(least(greatest(h, 0.0), 1.0))) AS s, (b2 + {b0!r}) / 2 AS p, (b2 - {b0!r}) / 2 AS q
    FROM (SELECT *, pow(sin((b2 - {b0!r}) / 2), 2)
                    + {math.cos(b0)!r} * cos(b2) * pow(sin((radians({lon}) - {lon0!r}) / 2), 2) AS h
      FROM (SELECT *, atan({1 - f!r} * tan(radians({lat}))) AS b2 FROM {source}))))"""


def point_sql(text: str) -> tuple[str, str]:
    """DuckDB (lat, lon) expressions decoding point text as decode_point does."""
    wkt, pair = POINT_WKT_RE.replace("'", "''"), LAT_LON_RE.replace("'", "''")
    paired = f"regexp_matches({text}, '{pair}') AND contains({text}, '(') = contains({text}, ')')"
    lat = (f"CASE WHEN regexp_matches({text}, '{wkt}') THEN TRY_CAST(regexp_extract({text}, '{wkt}', 2) AS DOUBLE) "
           f"WHEN {paired} THEN TRY_CAST(regexp_extract({text}, '{pair}', 1) AS DOUBLE) END")
    lon = (f"CASE WHEN regexp_matches({text}, '{wkt}') THEN TRY_CAST(regexp_extract({text}, '{wkt}', 1) AS DOUBLE) "
           f"WHEN {paired} THEN TRY_CAST(regexp_extract({text}, '{pair}', 2) AS DOUBLE) END")
    return lat, lon


def round_half_up_sql(x: str, digits: int = 2) -> str:
    return f"CAST(round(CAST({x} AS DECIMAL(38,12)), {digits}) AS DOUBLE)"
