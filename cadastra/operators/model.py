"""The six-table relational model built from clean listings.

ville (towns), agence (agency and contact), appartement and maison (facts) and
the two bridges appartement_agence and maison_agence.  Ids are 0-based and
gap-free in export order; lookups by name take the lowest id, so every join
right side is first reduced to one row per key and no join multiplies rows.
Dimension tables are bounded by the number of towns and agencies, so adaptive
execution broadcasts them; nothing forces a broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.operators.listings import (
    CLEAN_INPUT_COLUMNS,
    CLEAN_LISTING_ROWS_SQL_CTE,
    advertiser_only_rows,
    restored_town,
)
from cadastra.operators.ordering import EXPORT_ORDER, assign_dense_ids, keep_first
from cadastra.operators.registry import lookup_postal_codes, restored_town_sql
from cadastra.sources.loads import Store

APARTMENT_COLUMNS = (
    "id_appartement", "ref_annonce", "prix", "prix_au_m2", "surf_hab_m2", "num_etage", "nb_piece",
    "nb_chambre", "lab_dpe", "conso_elec", "lab_gpe", "emis_gpe", "lien_appartement", "date_maj", "id_locale",
)
HOUSE_COLUMNS = (
    "id_maison", "ref_annonce", "prix", "prix_au_m2", "surf_hab_m2", "surf_terrain_m2", "nb_piece",
    "nb_chambre", "lab_dpe", "conso_elec", "lab_gpe", "emis_gpe", "lien_maison", "date_maj", "id_locale",
)
FACT_COLUMNS = {"appartement": APARTMENT_COLUMNS, "maison": HOUSE_COLUMNS}
KINDS = {"appartement": ("id_appartement", "lien_appartement"), "maison": ("id_maison", "lien_maison")}

# Raw listing columns the model is built from: the clean table's inputs plus the floor.
MODEL_INPUT_COLUMNS = (*CLEAN_INPUT_COLUMNS, "etage")


def town_candidates(clean: DataFrame, registry: DataFrame,
                    aliases: Mapping[str, str] | None = None,
                    overrides: Mapping[str, str] | None = None) -> DataFrame:
    """Listing towns (ville, code_postal) with their first row's place in export order, then
    advertiser-only towns (named in full, postal code looked up).  TOWN_ORDER numbers them."""
    listing = clean.groupBy(F.col("ville").alias("nom"), "code_postal").agg(
        F.min(F.struct(*[F.col(c) for c in EXPORT_ORDER])).alias("_o"))
    adv = advertiser_only_rows(clean).select(restored_town("ville_annonceur", aliases=aliases).alias("nom")).distinct()
    adv = adv.join(lookup_postal_codes(adv, registry, "nom", overrides).withColumnRenamed("town", "nom"), "nom", "left")
    adv = adv.join(listing.select("nom", "code_postal"), ["nom", "code_postal"], "left_anti")
    return listing.select(F.lit(0).alias("_part"), *[F.col(f"_o.{c}").alias(f"_o_{c}") for c in EXPORT_ORDER],
                          "nom", "code_postal").unionByName(
        adv.select(F.lit(1).alias("_part"), *[F.lit(None).cast(t).alias(f"_o_{c}") for c, t in
                                              zip(EXPORT_ORDER, ("timestamp_ntz", "string", "bigint"))],
                   "nom", "code_postal"))


TOWN_ORDER = ("_part", *[f"_o_{c}" for c in EXPORT_ORDER], "nom", "code_postal")


def build_town_dim(clean: DataFrame, registry: DataFrame,
                   aliases: Mapping[str, str] | None = None,
                   overrides: Mapping[str, str] | None = None) -> DataFrame:
    """Listing towns numbered by their first row in export order, then advertiser-only towns by name."""
    both = town_candidates(clean, registry, aliases, overrides)
    return assign_dense_ids(both, TOWN_ORDER, "id_locale").select("id_locale", "nom", "code_postal")


def lowest_town_id_by_name(ville: DataFrame) -> DataFrame:
    return ville.groupBy("nom").agg(F.min("id_locale").alias("id_locale"))


def first_agencies(clean: DataFrame) -> DataFrame:
    """The first listing of each (agence, nom_contact), NULLs equal."""
    return keep_first(clean.select("agence", "nom_contact", "ville_annonceur", "lien_annonceur", *EXPORT_ORDER),
                      ["agence", "nom_contact"], EXPORT_ORDER)


def number_agencies(first: DataFrame, ville: DataFrame, aliases: Mapping[str, str] | None = None, start: int = 0) -> DataFrame:
    """Agency rows with the lowest id of their town's name, numbered from `start` in export order."""
    first = first.withColumn("ville_annonceur", restored_town("ville_annonceur", aliases=aliases))
    town_ids = lowest_town_id_by_name(ville).withColumnRenamed("nom", "ville_annonceur")
    with_town = first.join(town_ids, "ville_annonceur", "left")
    ids = assign_dense_ids(with_town, list(EXPORT_ORDER), "id_agence", start=start)
    return ids.select("id_agence", F.col("agence").alias("nom_agence"), "nom_contact", "ville_annonceur",
                      "lien_annonceur", "id_locale")


def build_agency_dim(clean: DataFrame, ville: DataFrame,
                     aliases: Mapping[str, str] | None = None) -> DataFrame:
    """One row per (agence, nom_contact), NULLs equal, from its first listing."""
    return number_agencies(first_agencies(clean), ville, aliases)


def attach_town_id(df: DataFrame, ville: DataFrame) -> DataFrame:
    """Lowest id_locale with the row's own (ville, code_postal), else the lowest with that name."""
    by_pair = ville.groupBy("nom", "code_postal").agg(F.min("id_locale").alias("_id_pair"))
    by_name = lowest_town_id_by_name(ville).withColumnRenamed("id_locale", "_id_name")
    out = df.join(by_pair, (df["ville"] == by_pair["nom"]) & (df["code_postal"] == by_pair["code_postal"]), "left") \
        .drop(by_pair["nom"]).drop(by_pair["code_postal"])
    out = out.join(by_name, out["ville"] == by_name["nom"], "left").drop(by_name["nom"])
    return out.withColumn("id_locale", F.coalesce("_id_pair", "_id_name")).drop("_id_pair", "_id_name")


def numbered_properties(clean: DataFrame, kind: str, start: int = 0) -> DataFrame:
    """Fact rows of one kind with their ids from `start` and every listing column."""
    id_col, link_col = KINDS[kind]
    rows = assign_dense_ids(clean.where(F.col("type_bien") == kind), list(EXPORT_ORDER), id_col, start=start)
    return rows.withColumn(link_col, F.col("lien"))


def numbered_by_kind(clean: DataFrame) -> DataFrame:
    """Listings of all kinds with `id_bien`, the same ids as in their kind's table, in one pass."""
    rows = assign_dense_ids(clean.where(F.col("type_bien").isin(*KINDS)), ["type_bien", *EXPORT_ORDER], "_n")
    first = {r[0]: r[1] for r in rows.groupBy("type_bien").agg(F.min("_n")).collect()}  # a row for each kind
    start = F.coalesce(*[F.when(F.col("type_bien") == kind, n) for kind, n in first.items()], F.lit(0))
    return rows.withColumn("id_bien", F.col("_n") - start).drop("_n")


def build_fact_full(clean: DataFrame, ville: DataFrame, kind: str, start: int = 0) -> DataFrame:
    """Fact rows of one kind with ids, town ids, and the listing's agency kept."""
    return attach_town_id(numbered_properties(clean, kind, start), ville).withColumn("num_etage", F.col("etage"))


def build_agency_bridge(fact_full: DataFrame, agence: DataFrame, kind: str) -> DataFrame:
    """(property id, id_agence): the lowest agency id with the listing's agency name."""
    id_col, _ = KINDS[kind]
    by_name = agence.groupBy("nom_agence").agg(F.min("id_agence").alias("id_agence"))
    return fact_full.where(F.col("agence").isNotNull()).join(
        by_name, fact_full["agence"] == by_name["nom_agence"]).select(id_col, "id_agence")


def build_agency_bridges(bridges: Mapping[str, DataFrame]) -> DataFrame:
    """Both bridges in one frame: (kind, id_bien, id_agence)."""
    out = None
    for kind, df in bridges.items():
        id_col, _ = KINDS[kind]
        part = df.select(F.lit(kind).alias("kind"), F.col(id_col).alias("id_bien"), "id_agence")
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------------ constraints
def _violations(df: DataFrame, table: str, rule: str, key: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     F.col(key).cast("string").alias("key_value"))


def _key_rules(df: DataFrame, table: str, key: str) -> DataFrame:
    """'unique' and 'not_null' breaks of one id column in a single aggregation:
    a repeated id gives one 'unique' row, NULL ids one 'not_null' row."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    broken = counts.where(F.col(key).isNull() | (F.col("_n") > 1))
    return broken.select(F.lit(table).alias("table_name"),
                         F.when(F.col(key).isNull(), F.lit("not_null")).otherwise(F.lit("unique")).alias("rule"),
                         F.col(key).cast("string").alias("key_value"))


def _is_null(df: DataFrame, table: str, col: str, rule: str, key: str) -> DataFrame:
    """Rows where `col` is NULL, reported by the row's own key."""
    return _violations(df.where(F.col(col).isNull()), table, rule, key)


def _missing_refs(refs: list[tuple[DataFrame, str, str]], ref: DataFrame, ref_col: str, rule: str) -> DataFrame:
    """Non-null references (table, column) absent from ref[ref_col], all tables
    checked in one anti join."""
    values = None
    for df, table, col in refs:
        part = df.where(F.col(col).isNotNull()).select(F.lit(table).alias("table_name"), F.col(col).alias("_ref"))
        values = part if values is None else values.unionByName(part)
    keys = ref.select(F.col(ref_col).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    miss = values.join(keys, "_ref", "left_anti")
    return miss.select("table_name", F.lit(rule).alias("rule"), F.col("_ref").cast("string").alias("key_value"))


def check_model_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every row breaking a primary-key, unique, not-null or foreign-key rule,
    one row per (table, rule, key value).  Key rules take one aggregation per
    table and each referenced table one anti join for all its references."""
    v, a = tables["ville"], tables["agence"]
    apt, mai = tables["appartement"], tables["maison"]
    aa, ma = tables["appartement_agence"], tables["maison_agence"]
    parts = [
        _key_rules(v, "ville", "id_locale"),
        _key_rules(a, "agence", "id_agence"),
        _key_rules(apt, "appartement", "id_appartement"),
        _key_rules(mai, "maison", "id_maison"),
        _key_rules(aa, "appartement_agence", "id_appartement"),
        _key_rules(ma, "maison_agence", "id_maison"),
        _is_null(mai, "maison", "id_locale", "id_locale_not_null", "id_maison"),
        _is_null(aa, "appartement_agence", "id_agence", "id_agence_not_null", "id_appartement"),
        _is_null(ma, "maison_agence", "id_agence", "id_agence_not_null", "id_maison"),
        _missing_refs([(a, "agence", "id_locale"), (apt, "appartement", "id_locale"), (mai, "maison", "id_locale")],
                      v, "id_locale", "foreign_key_ville"),
        _missing_refs([(aa, "appartement_agence", "id_appartement")], apt, "id_appartement",
                      "foreign_key_appartement"),
        _missing_refs([(ma, "maison_agence", "id_maison")], mai, "id_maison", "foreign_key_maison"),
        _missing_refs([(aa, "appartement_agence", "id_agence"), (ma, "maison_agence", "id_agence")],
                      a, "id_agence", "foreign_key_agence"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


# ---------------------------------------------------------------- incremental
def insert_ignore(target: DataFrame, batch: DataFrame, key: str, id_col: str,
                  order=EXPORT_ORDER) -> DataFrame:
    """Target rows unchanged, plus batch rows whose key is absent from the target:
    the first per key in `order`, numbered from max(target id) + 1."""
    new = keep_first(batch.where(F.col(key).isNotNull()), [key], order).join(
        target.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")
    start = target.agg(F.max(id_col)).first()[0]
    start = 0 if start is None else int(start) + 1
    numbered = assign_dense_ids(new, list(order), id_col, start=start)
    return target.unionByName(numbered.select(*target.columns))


def next_id(table: DataFrame | None, id_col: str) -> int:
    """The id after a table's highest; 0 for an empty one."""
    highest = None if table is None else table.agg(F.max(id_col)).first()[0]
    return 0 if highest is None else int(highest) + 1


def _absent(rows: DataFrame, stored: DataFrame | None, keys: Mapping[str, str]) -> DataFrame:
    """Rows whose keys (column in `rows`: column in `stored`) aren't stored, NULLs equal."""
    if stored is None:
        return rows
    held = stored.select(*[F.col(c).alias(f"_held_{c}") for c in keys.values()]).distinct()
    equal = [F.col(a).eqNullSafe(F.col(f"_held_{b}")) for a, b in keys.items()]
    return rows.join(held, equal, "left_anti")


MODEL_TABLES = ("ville", "agence", *KINDS, *[f"{kind}_agence" for kind in KINDS])


def load_listings(store: Store, clean: DataFrame, registry: DataFrame) -> dict[str, DataFrame]:
    """Load clean listings into the six stored tables, which may be empty; returns the new rows.

    The first load takes every listing.  After it, stored rows and ids stay, and new
    ids continue each table's highest.  A listing is new if its
    kind's table doesn't hold its link; of several with one link the first in export order
    counts.  Towns and agencies of all listings are added, so that loading the same listings
    again adds nothing.  All six tables change in one commit."""
    stored, load = {t: store.read(t) for t in MODEL_TABLES}, store.new_load()

    def both(table: str, new: DataFrame) -> DataFrame:
        return new if stored[table] is None else stored[table].unionByName(new)

    towns = _absent(town_candidates(clean, registry), stored["ville"], {"nom": "nom", "code_postal": "code_postal"})
    if stored["ville"] is not None:  # a town that only advertisers name is new if no stored town has its name
        known = stored["ville"].select("nom").distinct()
        towns = towns.where("_part = 0").unionByName(towns.where("_part = 1").join(known, "nom", "left_anti").select(*towns.columns))
    towns = assign_dense_ids(towns, TOWN_ORDER, "id_locale", start=next_id(stored["ville"], "id_locale"))
    new = {"ville": load.write("ville", towns.select("id_locale", "nom", "code_postal"))}
    ville = both("ville", new["ville"])

    agencies = _absent(first_agencies(clean), stored["agence"], {"agence": "nom_agence", "nom_contact": "nom_contact"})
    new["agence"] = load.write("agence", number_agencies(agencies, ville, start=next_id(stored["agence"], "id_agence")))
    agence = both("agence", new["agence"])

    for kind, (id_col, link_col) in KINDS.items():
        # Numbering stores its rows once more, so they bring only what the tables keep.
        kept = {*EXPORT_ORDER, "type_bien", "ville", "code_postal", "lien", "etage", "agence", *FACT_COLUMNS[kind]}
        rows = _absent(clean.select(*[c for c in clean.columns if c in kept]).where(F.col("type_bien") == kind), stored[kind], {"lien": link_col})
        if stored[kind] is not None:
            rows = keep_first(rows, ["lien"], EXPORT_ORDER)
        facts = build_fact_full(rows, ville, kind, next_id(stored[kind], id_col))
        new[kind] = load.write(kind, facts.select(*FACT_COLUMNS[kind], "agence"))
        new[f"{kind}_agence"] = load.write(f"{kind}_agence", build_agency_bridge(new[kind], agence, kind))
    load.commit()
    return new


def stored_properties(store: Store, since: int) -> DataFrame:
    """All stored apartments and houses with the name of their town and the id of their agency.
    is_new marks those loaded after the first `since` loads."""
    towns, out = store.read("ville").select("id_locale", F.col("nom").alias("ville")), None
    for kind, (id_col, link_col) in KINDS.items():
        bridge, old = store.read(f"{kind}_agence"), next_id(store.read(kind, since), id_col)
        part = store.read(kind).join(towns, "id_locale", "left").join(bridge, id_col, "left").select(
            F.lit(kind).alias("type_bien"), F.col(id_col).alias("id_bien"), F.col(link_col).alias("lien"), "prix", "ville",
            "id_agence", (F.col(id_col) >= old).alias("is_new"))
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------- reference SQL
# DuckDB statements over listing_export and commune_registry (registered as
# views under their own names) stating the model's tables and the searches on
# them; tests compare the jobs with them.
_EXPORT_ORDER_SQL = "exported_at ASC NULLS FIRST, export_file ASC NULLS FIRST, seq ASC NULLS FIRST"


def _fact_sql(kind: str, id_col: str) -> str:
    return f"""
{kind}_rows AS (
  SELECT c.*, row_number() OVER (ORDER BY {_EXPORT_ORDER_SQL}) - 1 AS {id_col},
    coalesce((SELECT min(v.id_locale) FROM ville v WHERE v.nom = c.ville AND v.code_postal = c.code_postal),
             (SELECT min(v.id_locale) FROM ville v WHERE v.nom = c.ville)) AS id_locale
  FROM clean c WHERE type_bien = '{kind}')"""


PROPERTY_MODEL_SQL_CTE = CLEAN_LISTING_ROWS_SQL_CTE + f""",
listing_towns AS (
  SELECT ville AS nom, code_postal, exported_at AS o_t, export_file AS o_f, seq AS o_s FROM (
    SELECT *, row_number() OVER (PARTITION BY ville, code_postal ORDER BY {_EXPORT_ORDER_SQL}) AS k FROM clean)
  WHERE k = 1),
adv_names AS (
  SELECT DISTINCT {restored_town_sql('ville_annonceur')} AS nom FROM clean
  WHERE ville_annonceur IS NOT NULL AND ville_annonceur NOT IN (SELECT ville FROM clean WHERE ville IS NOT NULL)),
label_codes AS (
  SELECT libelle_acheminement, arg_min(code_postal, (code_commune_insee, code_postal)) AS code_postal
  FROM commune_registry GROUP BY libelle_acheminement),
adv_towns AS (
  SELECT n.nom, coalesce(l.code_postal, '') AS code_postal
  FROM adv_names n LEFT JOIN label_codes l ON upper(replace(n.nom, '-', ' ')) = l.libelle_acheminement),
town_rows AS (
  SELECT 0 AS part, o_t, o_f, o_s, nom, code_postal FROM listing_towns
  UNION ALL
  SELECT 1, NULL, NULL, NULL, nom, code_postal FROM adv_towns a
  WHERE NOT EXISTS (SELECT 1 FROM listing_towns t WHERE t.nom = a.nom AND t.code_postal = a.code_postal)),
ville AS (
  SELECT row_number() OVER (ORDER BY part, o_t NULLS FIRST, o_f NULLS FIRST, o_s NULLS FIRST,
                                     nom NULLS FIRST, code_postal NULLS FIRST) - 1 AS id_locale, nom, code_postal
  FROM town_rows),
agency_first AS (
  SELECT *, {restored_town_sql('ville_annonceur')} AS town FROM (
    SELECT *, row_number() OVER (PARTITION BY agence, nom_contact ORDER BY {_EXPORT_ORDER_SQL}) AS k FROM clean)
  WHERE k = 1),
agence AS (
  SELECT row_number() OVER (ORDER BY {_EXPORT_ORDER_SQL}) - 1 AS id_agence, f.agence AS nom_agence, f.nom_contact,
    f.town AS ville_annonceur, f.lien_annonceur,
    (SELECT min(v.id_locale) FROM ville v WHERE v.nom = f.town) AS id_locale
  FROM agency_first f),
{_fact_sql('appartement', 'id_appartement').strip()},
{_fact_sql('maison', 'id_maison').strip()},
agency_ids AS (SELECT nom_agence, min(id_agence) AS id_agence FROM agence GROUP BY nom_agence),
properties AS (
  SELECT 'appartement' AS type_bien, id_appartement AS id_bien, ref_annonce, prix, prix_au_m2, surf_hab_m2,
    nb_piece, lien, agence FROM appartement_rows
  UNION ALL
  SELECT 'maison', id_maison, ref_annonce, prix, prix_au_m2, surf_hab_m2, nb_piece, lien, agence
  FROM maison_rows)"""

TOWN_DIMENSION_SQL = "WITH " + PROPERTY_MODEL_SQL_CTE + """
SELECT id_locale, nom, code_postal FROM ville
"""

AGENCY_DIMENSION_SQL = "WITH " + PROPERTY_MODEL_SQL_CTE + """
SELECT id_agence, nom_agence, nom_contact, ville_annonceur, lien_annonceur, id_locale FROM agence
"""

APARTMENT_TABLE_SQL = "WITH " + PROPERTY_MODEL_SQL_CTE + """
SELECT id_appartement, ref_annonce, prix, prix_au_m2, surf_hab_m2, etage AS num_etage, nb_piece, nb_chambre,
  lab_dpe, conso_elec, lab_gpe, emis_gpe, lien AS lien_appartement, date_maj, id_locale
FROM appartement_rows
"""

HOUSE_TABLE_SQL = "WITH " + PROPERTY_MODEL_SQL_CTE + """
SELECT id_maison, ref_annonce, prix, prix_au_m2, surf_hab_m2, surf_terrain_m2, nb_piece, nb_chambre,
  lab_dpe, conso_elec, lab_gpe, emis_gpe, lien AS lien_maison, date_maj, id_locale
FROM maison_rows
"""

AGENCY_BRIDGES_SQL = "WITH " + PROPERTY_MODEL_SQL_CTE + """
SELECT p.type_bien AS kind, p.id_bien, a.id_agence
FROM properties p JOIN agency_ids a ON a.nom_agence = p.agence
"""

PROPERTIES_PRICED_150K_TO_300K_SQL = "WITH " + PROPERTY_MODEL_SQL_CTE + """
SELECT type_bien, id_bien, ref_annonce, prix, prix_au_m2, surf_hab_m2, nb_piece, lien FROM properties
WHERE prix BETWEEN 150000 AND 300000
"""

PROPERTIES_OF_50_TO_150_M2_SQL = "WITH " + PROPERTY_MODEL_SQL_CTE + """
SELECT type_bien, id_bien, ref_annonce, prix, prix_au_m2, surf_hab_m2, nb_piece, lien FROM properties
WHERE surf_hab_m2 BETWEEN 50 AND 150
"""

PROPERTIES_OF_FIRST_AGENCY_SQL = "WITH " + PROPERTY_MODEL_SQL_CTE + """
SELECT p.type_bien, p.id_bien, p.ref_annonce, p.prix, p.prix_au_m2, p.surf_hab_m2, p.nb_piece, p.lien
FROM properties p JOIN agency_ids a ON a.nom_agence = p.agence WHERE a.id_agence = 0
"""

FIRST_FIVE_PRICED_PROPERTIES_SQL = "WITH " + PROPERTY_MODEL_SQL_CTE + """,
priced AS (SELECT * FROM properties WHERE prix BETWEEN 150000 AND 300000)
SELECT type_bien, id_bien, prix, (SELECT count(*) FROM priced) AS total FROM priced
ORDER BY type_bien, id_bien LIMIT 5
"""

MODEL_TABLE_COUNTS_SQL = "WITH " + PROPERTY_MODEL_SQL_CTE + """
SELECT 'ville' AS table_name, count(*) AS rows FROM ville
UNION ALL SELECT 'agence', count(*) FROM agence
UNION ALL SELECT 'appartement', count(*) FROM appartement_rows
UNION ALL SELECT 'maison', count(*) FROM maison_rows
UNION ALL SELECT 'appartement_agence', count(*) FROM appartement_rows p JOIN agency_ids a ON a.nom_agence = p.agence
UNION ALL SELECT 'maison_agence', count(*) FROM maison_rows p JOIN agency_ids a ON a.nom_agence = p.agence
"""

# Ids, keys and bridges hold by construction; the one rule the built model can
# break is a house without a town (its title names none), reported by its id.
HOUSES_WITHOUT_TOWN_SQL = "WITH " + PROPERTY_MODEL_SQL_CTE + """
SELECT 'maison' AS table_name, 'id_locale_not_null' AS rule, CAST(id_maison AS VARCHAR) AS key_value
FROM maison_rows WHERE id_locale IS NULL
"""


def _insert_ignore_sql() -> str:
    from cadastra.operators.listings import clean_listing_rows_sql_cte
    return f"""
WITH cut AS (SELECT CAST(trunc(quantile_cont(epoch_us(exported_at), 0.5)) AS BIGINT) AS us FROM listing_export),
before_rows AS (SELECT * FROM listing_export WHERE epoch_us(exported_at) < (SELECT us FROM cut)),
{clean_listing_rows_sql_cte('before_rows', 'old_').strip()},
{clean_listing_rows_sql_cte().strip()},
target AS (
  SELECT row_number() OVER (ORDER BY {_EXPORT_ORDER_SQL}) - 1 AS id_appartement, lien AS lien_appartement, prix
  FROM old_clean WHERE type_bien = 'appartement'),
batch AS (
  SELECT * FROM clean
  WHERE type_bien = 'appartement' AND epoch_us(exported_at) >= (SELECT us FROM cut) AND lien IS NOT NULL
    AND lien NOT IN (SELECT lien_appartement FROM target WHERE lien_appartement IS NOT NULL)),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY lien ORDER BY {_EXPORT_ORDER_SQL}) AS k FROM batch)
  WHERE k = 1)
SELECT id_appartement, lien_appartement, prix FROM target
UNION ALL
SELECT (SELECT coalesce(max(id_appartement) + 1, 0) FROM target)
         + row_number() OVER (ORDER BY {_EXPORT_ORDER_SQL}) - 1, lien, prix
FROM firsts
"""


# The stored apartments of the exports before the median export time, then the
# later apartments appended by link, as insert_ignore_listings returns them.
APARTMENTS_AFTER_INSERT_IGNORE_SQL = _insert_ignore_sql()
