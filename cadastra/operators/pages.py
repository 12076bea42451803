"""Fetched listing pages to listing rows and link sets.

One pass over a page gives the raw texts of its elements (see functions/markup); the
rules that make fields of them are Spark expressions.  Each field is NULL alone when
its element is absent; unclosed tags elsewhere do not matter.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.functions.markup import read_links, read_page
from cadastra.functions.text import squeeze_text
from cadastra.operators.listings import title_location, town_token
from cadastra.operators.ordering import assign_dense_ids
from cadastra.session import ship_library

LISTING_PREFIX = "https://annonces.example.net/immobilier/vente/"
RESULT_PATH = "/immobilier/vente/"


def with_page_fields(pages: DataFrame) -> DataFrame:
    """The pages with the raw texts of their elements in the column `_page`.  Spark would copy a
    deterministic function into every filter on the column, and read each page again there."""
    ship_library(pages.sparkSession)
    return pages.withColumn("_page", read_page.asNondeterministic()("html"))


# ------------------------------------------------------------------- page text
def page_text_columns() -> dict[str, Column]:
    return {"title": F.col("_page.title"), "short_description": F.col("_page.short_description"),
            "long_description": squeeze_text("_page.long_description")}


def extract_page_text(pages: DataFrame) -> DataFrame:
    return with_page_fields(pages).select("page_id", *[c.alias(n) for n, c in page_text_columns().items()])


# ------------------------------------------------------------------ advertiser
def advertiser_columns() -> dict[str, Column]:
    name = F.regexp_replace("_page.nom_annonceur", r"[\r\n]", "")
    return {"nom_annonceur": F.trim(F.regexp_replace(name, " {2,}", " ")), "lien_annonceur": F.col("_page.lien_annonceur")}


def extract_advertiser(pages: DataFrame) -> DataFrame:
    return with_page_fields(pages).select("page_id", *[c.alias(n) for n, c in advertiser_columns().items()])


# ---------------------------------------------------------------------- energy
def energy_columns() -> dict[str, Column]:
    return {n: F.col(f"_page.{n}") for n in ("lab_dpe", "conso", "lab_gpe", "emission")} | {
        "date_dpe": F.trim(F.replace(F.col("_page.date_dpe"), F.lit("Fait le :"), F.lit("")))}


def extract_energy(pages: DataFrame) -> DataFrame:
    return with_page_fields(pages).select("page_id", *[c.alias(n) for n, c in energy_columns().items()])


# -------------------------------------------------------------------- criteria
CRITERIA_FIELDS = ("nombre_pieces", "surface_habitable", "nombre_chambres", "surface_terrain",
                   "annexes", "dependance", "ref_annonce", "mise_a_jour")


def _classify(it: Column) -> Column:
    """(key, value) of one criteria item by the first matching rule; general
    attributes and amenity flags are kept in their own lists."""
    text, cls, spans = F.trim(it["text"]), it["cls"], it["spans"]
    first_span = F.try_element_at(spans, F.lit(1))
    after_colon = F.regexp_replace(F.substring_index(first_span, ":", -1), r"\s", "")
    key = (
        F.when(cls == "nbp", F.lit("nombre_pieces"))
        .when(cls != "", F.lit("surface_habitable"))
        .when(text.contains("chambres") & ~text.contains("Agencement"), F.lit("nombre_chambres"))
        .when(text.contains("Extérieur"), F.lit("surface_terrain"))
        .when(text.contains("Annexes"), F.lit("annexes"))
        .when(text.contains("Dépendance"), F.lit("dependance"))
        .when(text.contains("Général"), F.lit("general"))
        .when(text.contains("Réf. annonce"), F.lit("ref_annonce"))
        .when(text.contains("Mise à jour"), F.lit("mise_a_jour"))
        .when(~text.contains("Agencement"), F.lit("flag"))
    )
    value = (
        F.when(key.isin("nombre_pieces", "nombre_chambres"), F.nullif(F.regexp_extract(text, r"^\s*([0-9]+)", 1), F.lit("")))
        .when(key == "surface_habitable", text)
        .when(key == "surface_terrain", after_colon)
        .when(key.isin("annexes", "dependance", "ref_annonce", "mise_a_jour"), F.trim(first_span))
        .when(key == "flag", text)
    )
    general = F.when(key == "general", F.transform(spans, lambda s: F.struct(
        F.regexp_replace(F.regexp_extract(s, r"(?s)^(.*):", 1), r"\s", "").alias("key"),
        F.trim(F.substring_index(s, ":", -1)).alias("value"))))
    return F.struct(key.alias("key"), value.alias("value"), general.alias("general"))


def _last_value(classified: Column, name: str) -> Column:
    hits = F.filter(classified, lambda c: c["key"] == F.lit(name))
    return F.try_element_at(F.transform(hits, lambda c: c["value"]), F.lit(-1))


def classified_criteria() -> Column:
    """The page's criteria items as an array of (key, value, general) structs."""
    return F.transform(F.col("_page.criteria"), _classify)


def criteria_columns(classified: Column) -> dict[str, Column]:
    """The criteria fields from the classified items.  Select the classified
    array as a column of its own first: every field reads it, and a separate
    projection keeps the optimizer from parsing the list once per field."""
    out: dict[str, Column] = {}
    for name in CRITERIA_FIELDS:
        out[name] = _last_value(classified, name)
    general = F.flatten(F.transform(F.filter(classified, lambda c: c["key"] == "general"), lambda c: c["general"]))
    general = F.filter(general, lambda e: e["key"] != "")
    # later items overwrite earlier ones with the same key
    keys = F.array_distinct(F.transform(general, lambda e: e["key"]))
    values = F.transform(keys, lambda k: F.try_element_at(
        F.transform(F.filter(general, lambda e: e["key"] == k), lambda e: e["value"]), F.lit(-1)))
    out["general"] = F.map_from_arrays(keys, values)
    out["flags"] = F.array_distinct(F.transform(F.filter(classified, lambda c: c["key"] == "flag"),
                                                lambda c: c["value"]))
    return out


def extract_criteria(pages: DataFrame) -> DataFrame:
    items = with_page_fields(pages).select("page_id", classified_criteria().alias("_criteria"))
    cols = criteria_columns(F.col("_criteria"))
    return items.select("page_id", *[c.alias(n) for n, c in cols.items()])


# ------------------------------------------------------------- whole listings
AMENITY_FLAG_TEXT = {
    "parking": "Parking", "jardin": "Jardin", "balcon": "Balcon", "ascenseur": "Ascenseur",
    "proximite": "Proximité",
}


def _has_flag(flags: Column, text: str) -> Column:
    return F.coalesce(F.exists(flags, lambda f: f.contains(text)), F.lit(False)).cast("int")


def extract_listing_pages(pages: DataFrame) -> DataFrame:
    """Raw listing rows from detail pages (those with a title, status below 400 or unknown):
    title parts, price, criteria, advertiser and energy fields."""
    found = with_page_fields(pages.where(F.col("http_status").isNull() | (F.col("http_status") < 400)))
    parsed = found.where(F.col("_page.title").isNotNull()).select(
        "page_id", F.col("url").alias("lien"), "fetched_at",
        *[c.alias(n) for n, c in page_text_columns().items()],
        F.trim(F.coalesce("_page.prix", "_page.prix_offer")).alias("prix"),
        classified_criteria().alias("_criteria"),
        *[c.alias(n) for n, c in (advertiser_columns() | energy_columns()).items()],
    )
    crit = criteria_columns(F.col("_criteria"))
    base = parsed.select("*", *[c.alias(n) for n, c in crit.items()]).drop("_criteria")
    town, code = title_location("title")
    kind = F.regexp_extract(F.col("title"), r"^Vente (\S+) ", 1)
    flags = {k: _has_flag(F.col("flags"), t) for k, t in AMENITY_FLAG_TEXT.items()}
    general = F.col("general")
    return base.select(
        "page_id", "lien", "fetched_at", F.when(kind != "", kind).alias("type_bien"),
        town.alias("ville"), code.alias("code_postal"), "title", "short_description", "long_description",
        "prix", "nombre_pieces", "nombre_chambres", "surface_habitable", "surface_terrain", "ref_annonce",
        "mise_a_jour", F.try_element_at(general, F.lit("Etage")).alias("etage"),
        F.try_element_at(general, F.lit("Chauffage")).alias("chauffage"),
        F.try_element_at(general, F.lit("Exposition")).alias("exposition"),
        "annexes", "dependance", *[v.alias(k) for k, v in flags.items()],
        F.col("lab_dpe").alias("etiquette_dpe"), F.col("conso").alias("consommation_energetique"),
        F.col("lab_gpe").alias("etiquette_gpe"), F.col("emission").alias("emission_gpe"),
        F.col("date_dpe").alias("date_bilan_dpe"), "nom_annonceur", "lien_annonceur",
        town_token("lien_annonceur").alias("ville_annonceur"),
    )


# ----------------------------------------------------------------------- links
def page_links(pages: DataFrame, prefix: str = LISTING_PREFIX) -> DataFrame:
    """(page_id, url) for every anchor of result-path pages, resolved against the page's
    address and starting with `prefix`."""
    ship_library(pages.sparkSession)
    links = pages.where(F.col("url").contains(RESULT_PATH)).select("page_id", F.explode(read_links("html", "url")).alias("url"))
    return links.where(F.col("url").startswith(prefix))


def harvest_ad_links(pages: DataFrame, prefix: str = LISTING_PREFIX) -> DataFrame:
    """Distinct listing links without a query string, with first page, id and kind."""
    links = page_links(pages, prefix).where(~F.col("url").contains("?"))
    first = links.groupBy("url").agg(F.min("page_id").alias("first_page_id"))
    return first.select(
        "url",
        F.replace(F.substring_index(F.col("url"), "/", -1), F.lit(";"), F.lit("")).alias("ad_id"),
        F.when(F.col("url").contains("maison"), F.lit("maison")).otherwise(F.lit("appartement")).alias("kind"),
        "first_page_id",
    )


def new_links_per_page(pages: DataFrame, prefix: str = LISTING_PREFIX) -> DataFrame:
    """Per result-path page, how many listing links (query strings kept) were first seen there."""
    first = page_links(pages, prefix).groupBy("url").agg(F.min("page_id").alias("page_id"))
    counts = first.groupBy("page_id").agg(F.count(F.lit(1)).alias("new_links"))
    result_pages = pages.where(F.col("url").contains(RESULT_PATH)).select("page_id")
    return result_pages.join(counts, "page_id", "left").select(
        "page_id", F.coalesce(F.col("new_links"), F.lit(0)).cast("bigint").alias("new_links"))


# ------------------------------------------------------------ amenity columns
# Criteria items that are counts, not amenities.
NOT_AMENITIES = ("nombre de pièces", "nombre de chambres", "chambre")


def discover_flags(criteria: DataFrame, excluded=NOT_AMENITIES) -> DataFrame:
    """Distinct amenity names of the pages' criteria lists in first-seen order
    (by page id, then position in the list), numbered from 0.  The first-seen
    position is a min over (page_id, position) combined map-side, so a common
    amenity costs one row per task."""
    items = criteria.select("page_id", F.posexplode("flags").alias("pos", "flag")) \
        .where(~F.lower(F.trim(F.col("flag"))).isin(*excluded))
    first = items.groupBy("flag").agg(F.min(F.struct("page_id", "pos")).alias("_first"))
    return assign_dense_ids(first.select("flag", F.col("_first.page_id").alias("first_page_id"),
                                         F.col("_first.pos").alias("first_pos")),
                            ["first_page_id", "first_pos", "flag"], "rank").select("rank", "flag", "first_page_id")


def column_name(label: str) -> str:
    """A column name for an amenity or attribute label: ASCII, lower case, words joined by '_'."""
    import re
    import unicodedata
    ascii_text = unicodedata.normalize("NFKD", label).encode("ascii", "ignore").decode()
    return re.sub(r"[^0-9a-z]+", "_", ascii_text.lower()).strip("_") or "attribute"


def column_names(labels: Sequence[str]) -> list[str]:
    """A column name for each label; labels that would share one get it with a number."""
    out: list[str] = ["page_id"]
    for name in map(column_name, labels):
        n = next(n for n in count(1) if (name if n == 1 else f"{name}_{n}") not in out)
        out.append(name if n == 1 else f"{name}_{n}")
    return out[1:]


#: Columns that a wide table gets at most; more labels mean that free text was taken for labels.
MOST_LABELS = 5000


def labels_in_order(labels: DataFrame, most: int = MOST_LABELS) -> list[str]:
    """The first column of a sorted table, to name columns by; an error if there are over `most`."""
    rows = labels.limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"over {most} different labels; name the wanted ones instead")
    return [r[0] for r in rows]


def widen_attributes(criteria: DataFrame, flags, keys) -> DataFrame:
    """One 0/1 column per amenity in `flags` (absent means 0) and one nullable
    text column per free attribute in `keys`, in one projection."""
    cols = [F.coalesce(F.array_contains("flags", f), F.lit(False)).cast("int") for f in flags]
    cols += [F.try_element_at("general", F.lit(k)) for k in keys]
    return criteria.select("page_id", *(c.alias(n) for c, n in zip(cols, column_names([*flags, *keys]))))


def attribute_keys(criteria: DataFrame, most: int = MOST_LABELS) -> list[str]:
    """The distinct free-attribute names of the criteria lists, sorted (the
    vocabulary of the site's criteria, a short list)."""
    return labels_in_order(criteria.select(F.explode(F.map_keys("general")).alias("k")).distinct().orderBy("k"), most)


# ------------------------------------------------------------- reference SQL
# DuckDB statements over listing_page (registered as a view under its own name)
# stating what the link jobs return; tests compare the jobs with them.
_SQL_LINKS_CTE = f"""
hrefs AS (
  SELECT page_id, url, unnest(regexp_extract_all(
      regexp_replace(html, '(?is)<script\\b.*?(</script>|$)', '', 'g'),
      '(?is)<a\\b[^>]*?\\bhref\\s*=\\s*["'']([^"'']*)["'']', 1)) AS href
  FROM listing_page WHERE contains(url, '{RESULT_PATH}')),
parts AS (
  SELECT page_id, url, trim(replace(href, '&amp;', '&'), ' ') AS h,
    regexp_extract(url, '^([a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*)', 1) AS origin,
    regexp_extract(url, '^([a-zA-Z][a-zA-Z0-9+.-]*):', 1) AS scheme,
    regexp_replace(url, '[?#].*$', '') AS no_query
  FROM hrefs),
links AS (
  SELECT page_id, CASE
      WHEN regexp_matches(h, '^[a-zA-Z][a-zA-Z0-9+.-]*:') THEN h
      WHEN starts_with(h, '//') THEN scheme || ':' || h
      WHEN starts_with(h, '/') THEN origin || h
      WHEN starts_with(h, '?') THEN no_query || h
      WHEN starts_with(h, '#') THEN regexp_replace(url, '#.*$', '') || h
      ELSE regexp_replace(no_query, '[^/]*$', '') || regexp_replace(h, '^\\./', '')
    END AS link
  FROM parts),
listing_links AS (SELECT page_id, link AS url FROM links WHERE starts_with(link, '{LISTING_PREFIX}'))"""

HARVESTED_AD_LINKS_SQL = "WITH " + _SQL_LINKS_CTE + """
SELECT url, replace(regexp_extract(url, '[^/]*$', 0), ';', '') AS ad_id,
  CASE WHEN contains(url, 'maison') THEN 'maison' ELSE 'appartement' END AS kind, min(page_id) AS first_page_id
FROM listing_links WHERE NOT contains(url, '?') GROUP BY url
"""

NEW_LINKS_PER_PAGE_SQL = "WITH " + _SQL_LINKS_CTE + f""",
firsts AS (SELECT url, min(page_id) AS page_id FROM listing_links GROUP BY url)
SELECT p.page_id, (SELECT count(*) FROM firsts f WHERE f.page_id = p.page_id) AS new_links
FROM listing_page p WHERE contains(p.url, '{RESULT_PATH}')
"""

LINK_SNAPSHOT_LINES_SQL = "WITH " + _SQL_LINKS_CTE + """
SELECT DISTINCT url || ';' AS line FROM listing_links WHERE NOT contains(url, '?')
"""
