"""Saved market-indicator responses to yearly indicator rows, and the reports on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CATEGORIES = ("cod1", "cod2", "cod11", "cod111", "cod1111", "cod1112", "cod1113")
DETAILED = ("cod111", "cod1111", "cod1112", "cod1113")
STATS = ("q25", "median", "q75")


def measure_names() -> list[str]:
    """The 47 measures of a yearly result: counts and value sums per category, the
    mixed-use count, and quartiles of value, price per m2 and built area for the
    four detailed categories."""
    names = []
    for c in CATEGORIES:
        names += [f"nbtrans_{c}", f"valeurfonc_sum_{c}"]
    names.append("nbtrans_mp1")
    for c in DETAILED:
        names += [f"valeurfonc_{s}_{c}" for s in STATS]
        names += [f"pxm2_{s}_{c}" for s in STATS]
        names += [f"sbati_sum_{c}", f"sbati_median_{c}"]
    return names


MEASURES = tuple(measure_names())
_PREFIXES = (("nbtrans_", "nombre_transactions_"), ("valeurfonc_", "valeur_fonciere_"),
             ("pxm2_", "prix_m2_"), ("sbati_", "surface_batie_"))


def renamed(measure: str) -> str:
    for a, b in _PREFIXES:
        if measure.startswith(a):
            return b + measure[len(a):]
    return measure


RESULT_FIELDS = ("annee", "anneemut", "annee_mutation", "codgeo", "libgeo") + MEASURES
BODY_SCHEMA = ("array<struct<code_insee:string,codinsee:string,results:array<struct<"
               + ",".join(f"{f}:string" for f in RESULT_FIELDS) + ">>>>")


def coerce_number(c: Column) -> Column:
    """A measure given as a number, numeric text or {"value": x}; NaN and failures are NULL."""
    inner = F.get_json_object(c, "$.value")
    v = F.coalesce(F.when(c.startswith("{"), inner), c).try_cast("double")
    return F.when(~F.isnan(v), v)


def explode_results(responses: DataFrame) -> DataFrame:
    """One row per yearly result element, carrying the commune code and all raw fields."""
    objs = responses.select("request_code", F.explode(F.from_json("body", BODY_SCHEMA)).alias("o"))
    rows = objs.select(
        "request_code",
        F.coalesce(F.col("o.code_insee"), F.col("o.codinsee"), F.col("request_code")).alias("code_insee"),
        F.explode(F.col("o.results")).alias("r"))

    def nonempty(f):
        return F.when(F.col(f"r.{f}") != "", F.col(f"r.{f}"))
    return rows.select(
        "request_code", "code_insee",
        F.coalesce(nonempty("annee"), nonempty("anneemut"), nonempty("annee_mutation")).alias("year_text"),
        F.col("r.codgeo").alias("codgeo"), F.col("r.libgeo").alias("libgeo"),
        *[F.col(f"r.{m}").alias(m) for m in MEASURES])


def explode_indicator_results(responses: DataFrame) -> DataFrame:
    return explode_results(responses).select("request_code", "code_insee", "year_text", "codgeo", "libgeo")


def year_of(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(r"^[-+]?[0-9]+$"), t.try_cast("int"))


def filter_year_range(results: DataFrame, start: int = 2018, end: int = 2023) -> DataFrame:
    y = year_of(F.col("year_text"))
    return results.withColumn("annee_mutation", y).where(F.col("annee_mutation").between(start, end))


def coerce_measure(results: DataFrame, measure: str = "pxm2_median_cod111") -> DataFrame:
    return results.select("request_code", "year_text", coerce_number(F.col(measure)).alias("value")) \
        .where(F.col("value").isNotNull())


def market_indicators(responses: DataFrame, registry: DataFrame, start: int = 2018, end: int = 2023) -> DataFrame:
    """Yearly indicator rows of registry communes, measures renamed and typed."""
    rows = filter_year_range(explode_results(responses), start, end)
    codes = registry.select(F.col("code_commune_insee").alias("code_insee")).distinct()
    rows = rows.join(codes, "code_insee", "left_semi")
    typed = []
    for m in MEASURES:
        v = coerce_number(F.col(m))
        typed.append((v.cast("bigint") if m.startswith("nbtrans_") else v).alias(renamed(m)))
    return rows.select("code_insee", "annee_mutation", F.col("codgeo").alias("code_geo"),
                       F.col("libgeo").alias("libelle_geo"), *typed)


KEY_COLUMNS = ("code_insee", "annee_mutation", "code_geo", "libelle_geo", "nombre_transactions_cod111",
               "valeur_fonciere_sum_cod111", "valeur_fonciere_median_cod111", "prix_m2_median_cod111",
               "surface_batie_median_cod111", "nombre_transactions_mp1")


def indicators_for_codes(indicators: DataFrame, matched: DataFrame) -> DataFrame:
    codes = matched.select("code_insee").distinct()
    return indicators.join(codes, "code_insee", "left_semi").select(
        "code_insee", "annee_mutation", "code_geo", "prix_m2_median_cod111")


def search_indicators(indicators: DataFrame, annee_mutation: int | None = None, code_geo=None,
                      libelle_geo: str | None = None) -> DataFrame:
    cond = F.lit(True)
    if annee_mutation:
        cond &= F.col("annee_mutation") == int(annee_mutation)
    if code_geo is not None and code_geo != "":
        code = f"{int(code_geo):05d}" if isinstance(code_geo, int) else str(code_geo)
        cond &= F.col("code_geo") == code
    if libelle_geo:
        cond &= F.col("libelle_geo").rlike("(?iu)" + libelle_geo)
    return indicators.where(F.coalesce(cond, F.lit(False))).select(
        "annee_mutation", "code_geo", "libelle_geo", "valeur_fonciere_median_cod111",
        "prix_m2_median_cod111", "surface_batie_median_cod111")


def usable_price(c: str = "prix_m2_median_cod111") -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def top_towns_by_price(indicators: DataFrame, year: int = 2023, k: int = 50) -> DataFrame:
    """The k communes with the highest median price per m2 in `year`; ranks 1..k.
    The limit runs as a per-partition top-k before the rank, so only k rows move."""
    rows = search_indicators(indicators, annee_mutation=year).where(usable_price())
    top = rows.orderBy(F.desc("prix_m2_median_cod111"), "code_geo", "libelle_geo").limit(k)
    w = Window.orderBy(F.desc("prix_m2_median_cod111"), "code_geo", "libelle_geo")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "code_geo", "libelle_geo",
                      "prix_m2_median_cod111")


def price_history(indicators: DataFrame, town: str = "rosnac") -> DataFrame:
    rows = indicators.where(F.col("libelle_geo").rlike("(?iu)" + town) & usable_price())
    return rows.select("annee_mutation", "code_geo", "libelle_geo", "prix_m2_median_cod111") \
        .orderBy("annee_mutation", "code_geo")


def most_reported_names(indicators: DataFrame, n: int = 4) -> list[str]:
    """The n commune names with most indicator rows, ties by name (a bounded list)."""
    rows = indicators.where(F.col("libelle_geo").isNotNull()).groupBy("libelle_geo").count() \
        .orderBy(F.desc("count"), "libelle_geo").limit(n).collect()
    return [r["libelle_geo"] for r in rows]


def pivot_price_by_year(indicators: DataFrame, names: Sequence[str]) -> DataFrame:
    """Long form of the year x commune table: mean median price per m2 per cell."""
    rows = indicators.where(F.col("libelle_geo").isin(*names) & usable_price())
    return rows.groupBy("annee_mutation", "libelle_geo").agg(F.avg("prix_m2_median_cod111").alias("price"))


def pivot_price_wide(indicators: DataFrame, names: Sequence[str]) -> DataFrame:
    """The same table with one column per commune (names given, so no extra pass)."""
    return pivot_price_by_year(indicators, names).groupBy("annee_mutation").pivot("libelle_geo", list(names)) \
        .agg(F.first("price")).orderBy("annee_mutation")


def compare_towns(indicators: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Name searches for several patterns in one scan; a row matching two patterns
    appears twice, tagged by pattern."""
    tagged = indicators.withColumn("pattern", F.explode(F.array(*[F.lit(p) for p in patterns])))
    hit = F.regexp_like(F.col("libelle_geo"), F.concat(F.lit("(?iu)"), F.col("pattern")))
    return tagged.where(F.coalesce(hit, F.lit(False))).select(
        "pattern", "annee_mutation", "code_geo", "libelle_geo", "prix_m2_median_cod111")


# ------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered as views under their own
# names) that state what the indicator jobs return; tests compare the jobs
# with them.
def _sql_number(text: str) -> str:
    return (f"TRY_CAST(CASE WHEN starts_with({text}, '{{') AND json_valid({text}) "
            f"THEN json_extract_string({text}, '$.value') ELSE {text} END AS DOUBLE)")


_SQL_RESULTS = """
objs AS (
  SELECT request_code, unnest(CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
                                   ELSE [body::JSON] END) AS o
  FROM indicator_response),
res AS (
  SELECT request_code,
    coalesce(json_extract_string(o, '$.code_insee'), json_extract_string(o, '$.codinsee'), request_code) AS code_insee,
    unnest(json_extract(o, '$.results[*]')) AS r
  FROM objs),
exploded AS (
  SELECT request_code, code_insee,
    coalesce(nullif(json_extract_string(r, '$.annee'), ''), nullif(json_extract_string(r, '$.anneemut'), ''),
             nullif(json_extract_string(r, '$.annee_mutation'), '')) AS year_text,
    json_extract_string(r, '$.codgeo') AS codgeo, json_extract_string(r, '$.libgeo') AS libgeo, r
  FROM res)"""


def _sql_measure(name: str) -> str:
    v = _sql_number(f"json_extract_string(r, '$.{name}')")
    v = f"(CASE WHEN NOT isnan({v}) THEN {v} END)"
    return f"CAST(trunc({v}) AS BIGINT)" if name.startswith("nbtrans_") else v


MARKET_INDICATOR_ROWS_SQL_CTE = _SQL_RESULTS + f""",
years AS (
  SELECT *, CASE WHEN regexp_full_match(trim(year_text), '[-+]?[0-9]+') THEN TRY_CAST(trim(year_text) AS INTEGER) END
    AS annee_mutation
  FROM exploded),
indicators AS (
  SELECT code_insee, annee_mutation, codgeo AS code_geo, libgeo AS libelle_geo,
    {_sql_measure('nbtrans_cod111')} AS nombre_transactions_cod111,
    {_sql_measure('valeurfonc_sum_cod111')} AS valeur_fonciere_sum_cod111,
    {_sql_measure('valeurfonc_median_cod111')} AS valeur_fonciere_median_cod111,
    {_sql_measure('pxm2_median_cod111')} AS prix_m2_median_cod111,
    {_sql_measure('sbati_median_cod111')} AS surface_batie_median_cod111,
    {_sql_measure('nbtrans_mp1')} AS nombre_transactions_mp1
  FROM years
  WHERE annee_mutation BETWEEN 2018 AND 2023
    AND code_insee IN (SELECT code_commune_insee FROM commune_registry))"""

EXPLODED_INDICATOR_RESULTS_SQL = "WITH " + _SQL_RESULTS + """
SELECT request_code, code_insee, year_text, codgeo, libgeo FROM exploded
"""

INDICATOR_RESULTS_2018_2023_SQL = "WITH " + _SQL_RESULTS + """,
years AS (
  SELECT *, CASE WHEN regexp_full_match(trim(year_text), '[-+]?[0-9]+') THEN TRY_CAST(trim(year_text) AS INTEGER) END
    AS annee_mutation
  FROM exploded)
SELECT request_code, code_insee, annee_mutation, codgeo FROM years WHERE annee_mutation BETWEEN 2018 AND 2023
"""

MEDIAN_PRICE_MEASURE_SQL = "WITH " + _SQL_RESULTS + f"""
SELECT request_code, year_text, v AS value FROM (
  SELECT request_code, year_text, {_sql_number("json_extract_string(r, '$.pxm2_median_cod111')")} AS v FROM exploded)
WHERE v IS NOT NULL AND NOT isnan(v)
"""

MARKET_INDICATORS_SQL = "WITH " + MARKET_INDICATOR_ROWS_SQL_CTE + """
SELECT * FROM indicators
"""

INDICATORS_OF_2023_SQL = "WITH " + MARKET_INDICATOR_ROWS_SQL_CTE + """
SELECT annee_mutation, code_geo, libelle_geo, valeur_fonciere_median_cod111, prix_m2_median_cod111,
  surface_batie_median_cod111
FROM indicators WHERE annee_mutation = 2023
"""

TOP_50_TOWNS_BY_PRICE_2023_SQL = "WITH " + MARKET_INDICATOR_ROWS_SQL_CTE + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY prix_m2_median_cod111 DESC, code_geo ASC NULLS FIRST,
                                 libelle_geo ASC NULLS FIRST) AS INTEGER) AS rank,
    code_geo, libelle_geo, prix_m2_median_cod111
  FROM indicators WHERE annee_mutation = 2023 AND prix_m2_median_cod111 IS NOT NULL)
WHERE rank <= 50
"""

ROSNAC_PRICE_HISTORY_SQL = "WITH " + MARKET_INDICATOR_ROWS_SQL_CTE + """
SELECT annee_mutation, code_geo, libelle_geo, prix_m2_median_cod111 FROM indicators
WHERE regexp_matches(libelle_geo, 'rosnac', 'i') AND prix_m2_median_cod111 IS NOT NULL
ORDER BY annee_mutation, code_geo
"""

_SQL_TOP_NAMES = """,
names AS (
  SELECT libelle_geo AS name FROM indicators WHERE libelle_geo IS NOT NULL
  GROUP BY libelle_geo ORDER BY count(*) DESC, libelle_geo LIMIT 4)"""

PRICE_BY_YEAR_OF_BUSIEST_TOWNS_SQL = "WITH " + MARKET_INDICATOR_ROWS_SQL_CTE + _SQL_TOP_NAMES + """
SELECT annee_mutation, libelle_geo, avg(prix_m2_median_cod111) AS price FROM indicators
WHERE libelle_geo IN (SELECT name FROM names) AND prix_m2_median_cod111 IS NOT NULL
GROUP BY annee_mutation, libelle_geo
"""

BUSIEST_TOWNS_COMPARED_SQL = "WITH " + MARKET_INDICATOR_ROWS_SQL_CTE + _SQL_TOP_NAMES + """
SELECT n.name AS pattern, i.annee_mutation, i.code_geo, i.libelle_geo, i.prix_m2_median_cod111
FROM indicators i JOIN names n ON regexp_matches(i.libelle_geo, n.name, 'i')
"""
