"""Search and report queries over the relational model and the listing exports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastra.functions.text import integer_text
from cadastra.operators.indicators import usable_price
from cadastra.operators.model import KINDS
from cadastra.operators.ordering import keep_last
from cadastra.sources.snapshots import TIME_ON_MARKET_SQL_BODY

PROPERTY_COLUMNS = ("type_bien", "id_bien", "ref_annonce", "prix", "prix_au_m2", "surf_hab_m2", "nb_piece", "lien")


def all_properties(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Bag union by name of the fact tables, with the kind and a common id and link."""
    out = None
    for kind, df in facts.items():
        id_col, link_col = KINDS[kind]
        part = df.select(F.lit(kind).alias("type_bien"), F.col(id_col).alias("id_bien"), "ref_annonce", "prix",
                         "prix_au_m2", "surf_hab_m2", "nb_piece", F.col(link_col).alias("lien"))
        out = part if out is None else out.unionByName(part)
    return out


def properties_by_price(props: DataFrame, prix_min: int = 0, prix_max: int = 1_000_000) -> DataFrame:
    return props.where(F.col("prix").between(prix_min, prix_max))


def properties_by_area(props: DataFrame, surface_min: int = 0, surface_max: int = 500) -> DataFrame:
    return props.where(F.col("surf_hab_m2").between(surface_min, surface_max))


def properties_by_agency(facts: Mapping[str, DataFrame], bridges: Mapping[str, DataFrame], id_agence: int = 0) -> DataFrame:
    """Properties whose id appears with `id_agence` in their kind's bridge, each once."""
    picked = {}
    for kind, df in facts.items():
        id_col, _ = KINDS[kind]
        ids = bridges[kind].where(F.col("id_agence") == id_agence).select(id_col)
        picked[kind] = df.join(ids, id_col, "left_semi")
    return all_properties(picked)


def preview(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first n rows in `order`, each carrying the total row count of df.
    The count is a scalar aggregate and the head a top-k, so no row beyond n moves."""
    total = df.count()
    return df.orderBy(*order).limit(n).withColumn("total", F.lit(total).cast("bigint"))


def listing_price_history(raw: DataFrame) -> DataFrame:
    """Each listing's asking price per export (last seq of the export), with the
    previous export's price and the change.  The window is per listing link, whose
    rows are one per export, so no partition grows with the data."""
    rows = raw.where(F.col("lien").isNotNull()).select(
        "lien", "export_file", "exported_at", "seq", integer_text("prix").alias("prix")).where(F.col("prix").isNotNull())
    last = keep_last(rows, ["lien", "export_file"], ["seq", "exported_at"])
    w = Window.partitionBy("lien").orderBy("exported_at", "export_file")
    out = last.withColumn("prev_prix", F.lag("prix").over(w))
    return out.select("lien", "export_file", "exported_at", "prix", "prev_prix",
                      (F.col("prix") - F.col("prev_prix")).alias("change"))


def approx_distinct_listings_by_town(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per listing town: exact rows and HyperLogLog++ estimate of distinct links
    (sketches merge map-side, so a hot town costs one sketch per task)."""
    return raw.where(F.col("ville").isNotNull()).groupBy("ville").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("lien", rsd).alias("distinct_links"))


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Exact median of `value` per key (mean of the two middle values).

    Rows are first counted per (key, value) with a map-side combine, and the
    weighted percentile runs over those counts: a hot key holding a third of
    the rows costs one row per distinct value in the final task, not one per
    input row."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(*keys).agg(
        F.percentile(F.col(value).cast("double"), F.lit(0.5), F.col("_n")).alias(name))


def town_asking_vs_sold(clean: DataFrame, registry: DataFrame, indicators: DataFrame) -> DataFrame:
    """Median asking price per m2 per town against its commune's latest market median."""
    asking = exact_median(clean.where(F.col("prix_au_m2").isNotNull() & F.col("ville").isNotNull())
                          .select(F.upper("ville").alias("ville"), "prix_au_m2"),
                          ["ville"], "prix_au_m2", "asking_median")
    codes = registry.groupBy(F.col("nom_commune").alias("_nom")).agg(F.min("code_commune_insee").alias("code_insee"))
    asking = asking.withColumn("_nom", F.replace(F.col("ville"), F.lit("-"), F.lit(" "))).join(codes, "_nom")
    sold = indicators.where(usable_price()).groupBy("code_insee").agg(
        F.max(F.struct("annee_mutation", "prix_m2_median_cod111")).alias("_s"))
    out = asking.join(sold, "code_insee")
    return out.select("ville", "code_insee", "asking_median", F.col("_s.annee_mutation").alias("annee_mutation"),
                      F.col("_s.prix_m2_median_cod111").alias("sold_median"),
                      F.try_divide("asking_median", F.col("_s.prix_m2_median_cod111")).alias("ratio"))


def micros_since_epoch(c: str | Column = "exported_at") -> Column:
    """Wall-clock microseconds of a timestamp_ntz column (no time zone involved)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, (F.col(c) if isinstance(c, str) else c).cast("timestamp_ntz"))


def median_export_micros(raw: DataFrame) -> int:
    """Median export time of the landed rows in wall-clock microseconds (a scalar),
    used to split older and newer loads."""
    p = exact_median(raw.select(micros_since_epoch("exported_at").alias("t")), [], "t", "p").first()["p"]
    return int(p or 0)  # no rows, no time


def lower_median(df: DataFrame, value: Column) -> Column:
    """The least of the values that at least half of them don't exceed, as a literal."""
    ordered = df.select(value.alias("_v"))
    return F.lit(ordered.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _v)")).first()[0])


#: Width of the price and area cells by which searches meet properties.
PRICE_CELL, AREA_CELL = 20_000, 10


def answer_searches(searches: DataFrame, props: DataFrame, cheapest: int = 5) -> DataFrame:
    """Each search's `cheapest` properties and the number of all its matches.

    searches: search_id, prix_min, prix_max, surface_min and surface_max, bounds included; a
    NULL bound matches nothing.  Equal ranges are searched once.  Properties of one price and
    area are counted first, and only the first of them go on, so the join between searches
    and these pairs, by cells of price and area, grows with neither.  Ties go by type and id."""
    bounds = ["prix_min", "prix_max", "surface_min", "surface_max"]
    ranges = searches.select(*bounds).where("prix_min <= prix_max and surface_min <= surface_max").distinct()

    def cells(low: str, high: str, width: int) -> Column:
        return F.explode(F.sequence(F.floor(F.col(low) / width), F.floor(F.col(high) / width)))

    found = props.where("prix is not null and surf_hab_m2 is not null")
    pair = ["prix", "surf_hab_m2"]
    first = found.withColumn("_n", F.row_number().over(Window.partitionBy(*pair).orderBy("type_bien", "id_bien"))).where(F.col("_n") <= cheapest)
    homes = F.sort_array(F.collect_list(F.struct("prix", "type_bien", "id_bien", "surf_hab_m2", "lien")))  # `cheapest` at most
    pairs = found.groupBy(*pair).count().join(first.groupBy(*pair).agg(homes.alias("homes")), pair)
    pairs = pairs.withColumns({"_price": F.floor(F.col("prix") / PRICE_CELL), "_area": F.floor(F.col("surf_hab_m2") / AREA_CELL)})

    dealt = ranges.withColumn("_price", cells("prix_min", "prix_max", PRICE_CELL)).withColumn("_area", cells("surface_min", "surface_max", AREA_CELL))
    met = dealt.join(pairs, ["_price", "_area"]).where("prix between prix_min and prix_max and surf_hab_m2 between surface_min and surface_max")
    totals = met.groupBy(*bounds).agg(F.sum("count").alias("total"))
    ranked = met.select(*bounds, F.explode("homes").alias("_home")).withColumn(
        "rank", F.row_number().over(Window.partitionBy(*bounds).orderBy("_home"))).where(F.col("rank") <= cheapest)
    answers = ranked.join(totals, bounds)
    return searches.select("search_id", *bounds).join(answers, bounds).select(
        "search_id", "rank", "_home.type_bien", "_home.id_bien", "_home.prix", "_home.surf_hab_m2", "_home.lien", "total")


# ------------------------------------------------------------- reference SQL
# DuckDB statement over listing_export (registered as a view under its own name)
# stating what listing_price_history returns; tests compare the job with it.
def _listing_price_sql() -> str:
    from cadastra.operators.listings import _sql_integer
    return f"""
WITH priced AS (
  SELECT lien, export_file, exported_at, seq, {_sql_integer('prix')} AS prix FROM listing_export
  WHERE lien IS NOT NULL),
last AS (
  SELECT lien, export_file, arg_max(exported_at, (seq, exported_at)) AS exported_at,
    arg_max(prix, (seq, exported_at)) AS prix
  FROM priced WHERE prix IS NOT NULL GROUP BY lien, export_file)
SELECT lien, export_file, exported_at, prix,
  lag(prix) OVER (PARTITION BY lien ORDER BY exported_at, export_file) AS prev_prix,
  prix - lag(prix) OVER (PARTITION BY lien ORDER BY exported_at, export_file) AS change
FROM last
"""


LISTING_PRICE_HISTORY_SQL = _listing_price_sql()
TIME_ON_MARKET_SQL = f"WITH listing_prices AS ({LISTING_PRICE_HISTORY_SQL})," + TIME_ON_MARKET_SQL_BODY


def _asking_vs_sold_sql() -> str:
    from cadastra.operators.indicators import MARKET_INDICATOR_ROWS_SQL_CTE
    from cadastra.operators.listings import CLEAN_LISTING_ROWS_SQL_CTE
    return "WITH " + CLEAN_LISTING_ROWS_SQL_CTE + ", " + MARKET_INDICATOR_ROWS_SQL_CTE + """,
asking AS (
  SELECT upper(ville) AS ville, median(prix_au_m2) AS asking_median FROM clean
  WHERE ville IS NOT NULL AND prix_au_m2 IS NOT NULL GROUP BY upper(ville)),
codes AS (SELECT nom_commune, min(code_commune_insee) AS code_insee FROM commune_registry GROUP BY nom_commune),
sold AS (
  SELECT code_insee, max(annee_mutation) AS annee_mutation,
    arg_max(prix_m2_median_cod111, (annee_mutation, prix_m2_median_cod111)) AS sold_median
  FROM indicators WHERE prix_m2_median_cod111 IS NOT NULL AND NOT isnan(prix_m2_median_cod111)
  GROUP BY code_insee)
SELECT a.ville, c.code_insee, a.asking_median, s.annee_mutation, s.sold_median,
  a.asking_median / s.sold_median AS ratio
FROM asking a JOIN codes c ON c.nom_commune = replace(a.ville, '-', ' ') JOIN sold s ON s.code_insee = c.code_insee
"""


ASKING_VS_SOLD_BY_TOWN_SQL = _asking_vs_sold_sql()
