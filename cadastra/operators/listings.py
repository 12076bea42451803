"""From landed listing exports to one clean, typed, deduplicated listing table.

The chain is drop -> normalise -> keep first per listing identity -> resolve
the agency.  Every step is a narrow projection except the keep-first, which is
one partially-combined aggregation on the identity key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.functions.text import (
    fill_blank,
    integer_text,
    parse_day_first_time,
    UNIT_TEXTS,
    postal_code_text,
    to_ascii,
    zero_as_null,
)
from cadastra.operators.ordering import EXPORT_ORDER, keep_first

# Agency networks recognised inside advertiser names; when several occur, the
# one latest in this list wins.
NETWORKS = (
    "IMMOLIA", "KERIMMO", "CASAVIA", "HABITAT PLUS", "OUEST LOGIS",
    "MAISONEO", "DOMIVAL", "TERRA NOVA IMMO", "LOGIA",
)

# Independent agencies of the listing site (advertisers that are agencies but
# belong to no network).
STANDALONE_AGENCIES = (
    "Agence Bellevue", "Patrimoine & Co", "L'Atelier Immobilier", "Le Comptoir Immo",
    "Maison & Pierre", "Étude Notariale Kervoz", "Pierre d'Armor", "Clé de Voûte",
    "Vilaine Immobilier", "Breizh Habitat Conseil", "Agence du Parc", "Agence Saint-Mélaine",
    "Les Toits Bleus", "Immo des Halles", "Agence Centrale", "Horizon Habitat",
    "Cabinet Tal", "Côté Ouest Transactions", "Cabinet Morvan Immobilier", "Agence des Lices",
)

IDENTITY_KEY = ("type_bien", "ville", "surf_hab_m2", "nb_piece", "nom_annonceur")

CLEAN_COLUMNS = (
    "export_file", "seq", "type_bien", "ville", "code_postal", "ref_annonce", "lien", "prix",
    "prix_au_m2", "surf_hab_m2", "surf_terrain_m2", "nb_piece", "nb_chambre", "date_maj",
    "lab_dpe", "conso_elec", "lab_gpe", "emis_gpe", "agence", "nom_contact",
    "ville_annonceur", "lien_annonceur",
)

# Raw columns the clean table is computed from.  Jobs that need no description
# text select these before the keep-first, so long descriptions never travel
# through its shuffle.
CLEAN_INPUT_COLUMNS = (
    "export_file", "seq", "exported_at", "type_bien", "ville", "code_postal", "ref_annonce", "lien", "prix",
    "surface_habitable", "surface_terrain", "nombre_pieces", "nombre_chambres", "mise_a_jour", "etiquette_dpe",
    "consommation_energetique", "etiquette_gpe", "emission_gpe", "nom_annonceur", "ville_annonceur",
    "lien_annonceur",
)

DESCRIPTION_TEXT = ("chauffage", "exposition", "dependance")
AMENITY_FLAGS = ("parking", "jardin", "balcon", "ascenseur", "proximite")


# --------------------------------------------------------------------- filters
def incomplete_rule_columns() -> dict[str, Column]:
    """One boolean per drop rule, true when the row breaks it."""
    return {
        "price_missing_or_starred": F.col("prix").isNull() | F.col("prix").contains("*"),
        "postal_code_missing": F.col("code_postal").isNull(),
        "rooms_missing": F.col("nombre_pieces").isNull(),
        "advertiser_town_missing": F.col("ville_annonceur").isNull(),
    }


def drop_incomplete_listings(raw: DataFrame) -> DataFrame:
    """Keep rows with a price without '*', a postal code, a room count and an
    advertiser town; blank text passes, exact repeats stay."""
    bad = None
    for c in incomplete_rule_columns().values():
        bad = c if bad is None else (bad | c)
    return raw.where(~bad)


def drop_counts(raw: DataFrame) -> DataFrame:
    """Rows breaking each drop rule (a row may break several), in one pass."""
    rules = incomplete_rule_columns()
    rules["price_unreadable"] = ~rules["price_missing_or_starred"] & integer_text("prix", "bigint").isNull()
    return raw.agg(*[F.count_if(c).alias(name) for name, c in rules.items()],
                   F.count(F.lit(1)).alias("rows"))


# --------------------------------------------------------------- normalisation
def with_quantities(df: DataFrame) -> DataFrame:
    """Typed quantities: price, areas, rooms, energy use, emissions, postal code,
    and the truncated price per square metre."""
    prix = integer_text("prix", "bigint")
    surf = integer_text("surface_habitable", "int")
    return df.withColumns({
        "prix": prix,
        "surf_hab_m2": surf,
        "surf_terrain_m2": zero_as_null(integer_text("surface_terrain", "int")),
        "nb_piece": integer_text("nombre_pieces", "int"),
        "nb_chambre": F.coalesce(integer_text("nombre_chambres", "int"), F.lit(0)),
        "code_postal": postal_code_text("code_postal"),
        "conso_elec": zero_as_null(integer_text("consommation_energetique", "int")),
        "emis_gpe": zero_as_null(integer_text("emission_gpe", "int")),
    }).withColumn(
        "prix_au_m2",
        F.when(F.col("surf_hab_m2") != 0,
               F.floor(F.col("prix") / F.col("surf_hab_m2")).cast("bigint")),
    )


def normalize_quantities(raw: DataFrame) -> DataFrame:
    return with_quantities(raw).select(
        "export_file", "seq", "prix", "surf_hab_m2", "surf_terrain_m2", "nb_piece",
        "nb_chambre", "code_postal", "conso_elec", "emis_gpe", "prix_au_m2",
    )


def parse_update_time(raw: DataFrame) -> DataFrame:
    return raw.select("export_file", "seq", parse_day_first_time("mise_a_jour").alias("date_maj"))


# --------------------------------------------------------------------- agencies
def agency_columns(name_col: str = "nom_annonceur", networks: Sequence[str] = NETWORKS,
                   standalone: Sequence[str] = STANDALONE_AGENCIES) -> tuple[Column, Column]:
    """(agence, nom_contact) from an advertiser name.

    The network latest in `networks` found in the name wins and is removed from
    it to give the contact; other names are their own (trimmed) agency.  An unset
    contact is 'NC'; a name that is neither a network nor a standalone agency is
    its own contact.  The contact loses every '*'; the agency keeps it."""
    name = F.col(name_col)
    nets = F.array(*[F.lit(n) for n in networks])
    found = F.try_element_at(F.filter(nets, lambda n: name.contains(n)), F.lit(-1))
    agence = F.when(found.isNotNull(), found).otherwise(F.trim(name))
    contact = F.when(found.isNotNull(), F.replace(name, found, F.lit(""))).otherwise(F.lit("NC"))
    known = F.array(*[F.lit(n) for n in list(networks) + list(standalone)])
    contact = F.when(F.array_contains(known, agence), contact).otherwise(name)
    contact = F.trim(F.replace(contact, F.lit("*"), F.lit("")))
    return (F.when(name.isNotNull(), agence), F.when(name.isNotNull(), contact))


def resolve_agency(raw: DataFrame, networks: Sequence[str] = NETWORKS,
                   standalone: Sequence[str] = STANDALONE_AGENCIES) -> DataFrame:
    agence, contact = agency_columns("nom_annonceur", networks, standalone)
    return raw.where(F.col("nom_annonceur").isNotNull()).select(
        "export_file", "seq", "nom_annonceur", agence.alias("agence"), contact.alias("nom_contact"))


# ----------------------------------------------------------- advertiser towns
def advertiser_slug(link_col: str = "lien_annonceur") -> Column:
    """Town slug of a profile link '.../<kind>-<town words>-<postcode>-<number>'."""
    last = F.substring_index(F.col(link_col), "/", -1)
    return F.regexp_extract(last, r"^[^-]+-(.+)-[^-]+-[^-]+$", 1)


def town_token(link_col: str = "lien_annonceur") -> Column:
    """Third-last '-'-separated token of the link when it has at least four tokens."""
    parts = F.split(F.col(link_col), "-")
    return F.when(F.size(parts) >= 4, F.try_element_at(parts, F.lit(-3)))


def restored_town(town_col: str, link_col: str = "lien_annonceur", aliases: Mapping[str, str] | None = None) -> Column:
    """An advertiser town whose link names more words before it ('prefo' in
    'agence-sainte-prefo-35000-7') in full.  Towns in `aliases` take their alias instead."""
    town, slug = F.col(town_col), advertiser_slug(link_col)
    full = F.when(slug.endswith(F.concat(F.lit("-"), town)), slug).otherwise(town)
    if not aliases:
        return full
    known = F.create_map(*[F.lit(x) for pair in aliases.items() for x in pair])
    return F.coalesce(F.try_element_at(known, town), full)


def normalize_advertiser_town(raw: DataFrame, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """ASCII advertiser name and the advertiser town from the listing's own profile link."""
    rows = raw.select("export_file", "seq", to_ascii("nom_annonceur").alias("nom_ascii"), "lien_annonceur", town_token().alias("_token"))
    return rows.select("export_file", "seq", "nom_ascii", F.when(F.col("_token").isNotNull(), F.col("lien_annonceur")).alias("lien_annonceur"),
                       restored_town("_token", aliases=aliases).alias("town"))


# ----------------------------------------------------------------- title parts
def title_location(title_col: str = "title") -> tuple[Column, Column]:
    """(town, code) from 'Vente KIND à TOWN (CODE)'; both NULL without both parentheses."""
    t = F.col(title_col)
    open_at = F.instr(t, "(")
    rest = F.substr(t, open_at + 1)
    close_rel = F.instr(rest, ")")
    ok = (open_at > 0) & (close_rel > 0)
    code = F.substr(rest, F.lit(1), close_rel - 1)
    a_rel = F.instr(F.substr(t, F.lit(2)), "à")
    start = F.when(a_rel > 0, a_rel + 2).otherwise(F.lit(1))
    town = F.trim(F.substr(t, start, open_at - start), F.lit(" "))
    return F.when(ok, town), F.when(ok, code)


def locate_from_title(raw: DataFrame) -> DataFrame:
    town, code = title_location("title")
    return raw.select("export_file", "seq", town.alias("town"), code.alias("code"))


# ---------------------------------------------------------------- clean table
def clean_listings_full(raw: DataFrame, networks: Sequence[str] = NETWORKS,
                        standalone: Sequence[str] = STANDALONE_AGENCIES) -> DataFrame:
    """The clean listing table with every raw descriptive column kept (etage,
    heating, amenity flags, descriptions) for the model and description jobs."""
    kept = with_quantities(drop_incomplete_listings(raw)).where(F.col("prix").isNotNull())
    first = keep_first(kept, IDENTITY_KEY, EXPORT_ORDER)
    agence, contact = agency_columns("nom_annonceur", networks, standalone)
    return first.withColumns({
        "date_maj": parse_day_first_time("mise_a_jour"),
        "lab_dpe": F.col("etiquette_dpe"),
        "lab_gpe": F.col("etiquette_gpe"),
        "agence": agence,
        "nom_contact": contact,
    })


def clean_listings(raw: DataFrame, networks: Sequence[str] = NETWORKS,
                   standalone: Sequence[str] = STANDALONE_AGENCIES) -> DataFrame:
    """The clean listing table (CLEAN_COLUMNS), computed from the raw columns it needs only."""
    return clean_listings_full(raw.select(*CLEAN_INPUT_COLUMNS), networks, standalone).select(*CLEAN_COLUMNS)


def dedupe_listings_keep_first(raw: DataFrame) -> DataFrame:
    kept = with_quantities(drop_incomplete_listings(raw))
    return keep_first(kept.select(*IDENTITY_KEY, *EXPORT_ORDER), IDENTITY_KEY, EXPORT_ORDER) \
        .select("export_file", "seq")


def advertiser_only_rows(clean: DataFrame) -> DataFrame:
    """Listings whose advertiser town is never a listing town (exact, case-sensitive)."""
    towns = clean.where(F.col("ville").isNotNull()).select(F.col("ville").alias("ville_annonceur")).distinct()
    return clean.where(F.col("ville_annonceur").isNotNull()).select("ville_annonceur", "lien_annonceur").distinct() \
        .join(towns, "ville_annonceur", "left_anti")


def advertiser_only_towns(clean: DataFrame) -> DataFrame:
    """Advertiser towns never used as a listing town."""
    return advertiser_only_rows(clean).select("ville_annonceur").distinct()


def project_descriptions(clean_full: DataFrame) -> DataFrame:
    """The fifteen description fields with blanks filled."""
    text = {c: F.coalesce(F.col(c), F.lit("")) for c in
            ("type_bien", "ville", "title", "short_description", "long_description", "ref_annonce")}
    return clean_full.select(
        text["type_bien"].alias("type_bien"), text["ville"].alias("ville"), text["title"].alias("title"),
        text["short_description"].alias("short_description"),
        text["long_description"].alias("long_description"),
        fill_blank("chauffage").alias("chauffage"), fill_blank("exposition").alias("exposition"),
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("parking", "jardin", "balcon", "ascenseur")],
        fill_blank("dependance").alias("dependance"),
        F.coalesce(F.col("proximite"), F.lit(0)).alias("proximite"),
        text["ref_annonce"].alias("ref_annonce"),
        F.col("date_maj"),
    )


# ------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered as views under their own
# names) that state what some of the jobs above return; tests compare the jobs
# with them.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{180E}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"


def _sql_integer(column: str, dtype: str = "BIGINT") -> str:
    text = column
    for unit in UNIT_TEXTS:
        text = f"replace({text}, '{unit}', '')"
    text = f"regexp_replace({text}, '{_WS}', '', 'g')"
    return f"(CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS {dtype}) END)"


DROP_INCOMPLETE_LISTINGS_SQL = """
SELECT export_file, seq, prix FROM listing_export
WHERE prix IS NOT NULL AND strpos(prix, '*') = 0 AND code_postal IS NOT NULL
  AND nombre_pieces IS NOT NULL AND ville_annonceur IS NOT NULL
"""

NORMALIZED_QUANTITIES_SQL = f"""
WITH q AS (
  SELECT export_file, seq,
    {_sql_integer('prix')} AS prix,
    {_sql_integer('surface_habitable', 'INTEGER')} AS surf_hab_m2,
    {_sql_integer('surface_terrain', 'INTEGER')} AS surf_terrain_raw,
    {_sql_integer('nombre_pieces', 'INTEGER')} AS nb_piece,
    {_sql_integer('nombre_chambres', 'INTEGER')} AS nb_chambre_raw,
    TRY_CAST(code_postal AS DOUBLE) AS cp,
    {_sql_integer('consommation_energetique', 'INTEGER')} AS conso_raw,
    {_sql_integer('emission_gpe', 'INTEGER')} AS emis_raw
  FROM listing_export)
SELECT export_file, seq, prix, surf_hab_m2, NULLIF(surf_terrain_raw, 0) AS surf_terrain_m2, nb_piece,
  COALESCE(nb_chambre_raw, 0) AS nb_chambre,
  CASE WHEN cp IS NOT NULL AND NOT isnan(cp) THEN lpad(CAST(CAST(trunc(cp) AS BIGINT) AS VARCHAR), 5, '0') END
    AS code_postal,
  NULLIF(conso_raw, 0) AS conso_elec, NULLIF(emis_raw, 0) AS emis_gpe,
  CASE WHEN surf_hab_m2 <> 0 THEN CAST(floor(prix / surf_hab_m2) AS BIGINT) END AS prix_au_m2
FROM q
"""

FIRST_LISTING_PER_IDENTITY_SQL = f"""
WITH kept AS (
  SELECT export_file, seq, exported_at, type_bien, ville, nom_annonceur,
    {_sql_integer('surface_habitable', 'INTEGER')} AS surf_hab_m2,
    {_sql_integer('nombre_pieces', 'INTEGER')} AS nb_piece
  FROM listing_export
  WHERE prix IS NOT NULL AND strpos(prix, '*') = 0 AND code_postal IS NOT NULL
    AND nombre_pieces IS NOT NULL AND ville_annonceur IS NOT NULL),
ranked AS (
  SELECT export_file, seq, row_number() OVER (
    PARTITION BY type_bien, ville, surf_hab_m2, nb_piece, nom_annonceur
    ORDER BY exported_at, export_file, seq) AS rn
  FROM kept)
SELECT DISTINCT export_file, seq FROM ranked WHERE rn = 1
"""

TITLE_LOCATION_SQL = """
WITH t AS (
  SELECT export_file, seq, title, strpos(title, '(') AS o,
    strpos(substr(title, strpos(title, '(') + 1), ')') AS c,
    strpos(substr(title, 2), 'à') AS a
  FROM listing_export)
SELECT export_file, seq,
  CASE WHEN o > 0 AND c > 0 THEN trim(substr(title, CASE WHEN a > 0 THEN a + 2 ELSE 1 END,
       o - CASE WHEN a > 0 THEN a + 2 ELSE 1 END), ' ') END AS town,
  CASE WHEN o > 0 AND c > 0 THEN substr(title, o + 1, c - 1) END AS code
FROM t
"""

_UPDATE_TIME_RE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?)?$"


def _sql_update_time(column: str) -> str:
    """DuckDB expression: day-first update text as a timestamp; impossible dates NULL."""
    s = f"replace({column}, ' à ', ' ')"
    parts = [f"regexp_extract({s}, '{_UPDATE_TIME_RE}', {i})" for i in range(1, 7)]
    d, m, y, h, mi, se = parts
    text = (f"{y} || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0') || ' ' || "
            f"lpad(coalesce(nullif({h}, ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif({mi}, ''), '0'), 2, '0')"
            f" || ':' || lpad(coalesce(nullif({se}, ''), '0'), 2, '0')")
    return f"(CASE WHEN regexp_full_match({s}, '{_UPDATE_TIME_RE}') THEN TRY_CAST({text} AS TIMESTAMP) END)"


def _sql_agency(name: str = "nom_annonceur") -> tuple[str, str]:
    """DuckDB (agence, nom_contact) expressions over an advertiser name."""
    found = "CASE " + " ".join(f"WHEN contains({name}, '{n}') THEN '{n}'" for n in reversed(NETWORKS)) + " END"
    known = ", ".join("'" + n.replace("'", "''") + "'" for n in NETWORKS + STANDALONE_AGENCIES)
    agence = f"coalesce({found}, trim({name}))"
    contact = f"CASE WHEN {found} IS NOT NULL THEN replace({name}, {found}, '') ELSE 'NC' END"
    contact = f"CASE WHEN {agence} IN ({known}) THEN {contact} ELSE {name} END"
    contact = f"trim(replace({contact}, '*', ''))"
    return (f"CASE WHEN {name} IS NOT NULL THEN {agence} END",
            f"CASE WHEN {name} IS NOT NULL THEN {contact} END")


_SQL_AGENCE, _SQL_CONTACT = _sql_agency()

UPDATE_TIME_SQL = f"""
SELECT export_file, seq, {_sql_update_time('mise_a_jour')} AS date_maj FROM listing_export
"""

AGENCY_OF_ADVERTISER_SQL = f"""
SELECT export_file, seq, nom_annonceur, {_SQL_AGENCE} AS agence, {_SQL_CONTACT} AS nom_contact
FROM listing_export WHERE nom_annonceur IS NOT NULL
"""

# The clean listing table, every raw column kept (as the model and description
# jobs use it), as CTEs ending in one named 'clean'.
def clean_listing_rows_sql_cte(source: str = "listing_export", prefix: str = "") -> str:
    """The clean listing CTEs over `source`, the last one named '<prefix>clean'."""
    return f"""
{prefix}normalized AS (
  SELECT *, {_sql_integer('prix')} AS prix_i,
    {_sql_integer('surface_habitable', 'INTEGER')} AS surf_hab_m2,
    NULLIF({_sql_integer('surface_terrain', 'INTEGER')}, 0) AS surf_terrain_m2,
    {_sql_integer('nombre_pieces', 'INTEGER')} AS nb_piece,
    COALESCE({_sql_integer('nombre_chambres', 'INTEGER')}, 0) AS nb_chambre,
    TRY_CAST(code_postal AS DOUBLE) AS cp,
    NULLIF({_sql_integer('consommation_energetique', 'INTEGER')}, 0) AS conso_elec,
    NULLIF({_sql_integer('emission_gpe', 'INTEGER')}, 0) AS emis_gpe
  FROM {source}
  WHERE prix IS NOT NULL AND strpos(prix, '*') = 0 AND code_postal IS NOT NULL
    AND nombre_pieces IS NOT NULL AND ville_annonceur IS NOT NULL),
{prefix}ranked AS (
  SELECT *, row_number() OVER (PARTITION BY type_bien, ville, surf_hab_m2, nb_piece, nom_annonceur
                               ORDER BY exported_at, export_file, seq) AS rn
  FROM {prefix}normalized WHERE prix_i IS NOT NULL),
{prefix}clean AS (
  SELECT * EXCLUDE (prix, code_postal, cp, prix_i, rn), prix_i AS prix,
    CASE WHEN cp IS NOT NULL AND NOT isnan(cp) THEN lpad(CAST(CAST(trunc(cp) AS BIGINT) AS VARCHAR), 5, '0') END
      AS code_postal,
    CASE WHEN surf_hab_m2 <> 0 THEN CAST(floor(prix_i / surf_hab_m2) AS BIGINT) END AS prix_au_m2,
    {_sql_update_time('mise_a_jour')} AS date_maj,
    etiquette_dpe AS lab_dpe, etiquette_gpe AS lab_gpe,
    {_SQL_AGENCE} AS agence, {_SQL_CONTACT} AS nom_contact
  FROM {prefix}ranked WHERE rn = 1)"""


CLEAN_LISTING_ROWS_SQL_CTE = clean_listing_rows_sql_cte()

CLEAN_LISTINGS_SQL = "WITH " + CLEAN_LISTING_ROWS_SQL_CTE + """
SELECT export_file, seq, type_bien, ville, code_postal, ref_annonce, lien, prix, prix_au_m2, surf_hab_m2,
  surf_terrain_m2, nb_piece, nb_chambre, date_maj, lab_dpe, conso_elec, lab_gpe, emis_gpe, agence,
  nom_contact, ville_annonceur, lien_annonceur
FROM clean
"""

ADVERTISER_ONLY_TOWNS_SQL = "WITH " + CLEAN_LISTING_ROWS_SQL_CTE + """
SELECT DISTINCT ville_annonceur FROM clean
WHERE ville_annonceur IS NOT NULL
  AND ville_annonceur NOT IN (SELECT ville FROM clean WHERE ville IS NOT NULL)
"""

APARTMENT_IDS_SQL = "WITH " + CLEAN_LISTING_ROWS_SQL_CTE + """
SELECT export_file, seq, row_number() OVER (ORDER BY exported_at, export_file, seq) - 1 AS id
FROM clean WHERE type_bien = 'appartement'
"""



def _sql_filled(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR regexp_replace({c}, '{_WS}', '', 'g') = '' THEN 'NC' ELSE {c} END"


DESCRIPTION_FIELDS_SQL = "WITH " + CLEAN_LISTING_ROWS_SQL_CTE + f"""
SELECT coalesce(type_bien, '') AS type_bien, coalesce(ville, '') AS ville, coalesce(title, '') AS title,
  coalesce(short_description, '') AS short_description, coalesce(long_description, '') AS long_description,
  {_sql_filled('chauffage')} AS chauffage, {_sql_filled('exposition')} AS exposition,
  coalesce(parking, 0) AS parking, coalesce(jardin, 0) AS jardin, coalesce(balcon, 0) AS balcon,
  coalesce(ascenseur, 0) AS ascenseur, {_sql_filled('dependance')} AS dependance,
  coalesce(proximite, 0) AS proximite, coalesce(ref_annonce, '') AS ref_annonce, date_maj
FROM clean
"""
