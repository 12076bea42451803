"""Runnable jobs over a folder of input tables.

Every function takes (spark, root) where root is the folder holding the input
tables as '<name>.parquet', and returns a DataFrame.  Jobs that produce a
stored table write it under the session's shared folder (spark.checkpoint.dir)
and return the rows read back from what was written.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadastra.operators import descriptions as D
from cadastra.operators import estimator as E
from cadastra.operators import indicators as I
from cadastra.operators import listings as L
from cadastra.operators import market as K
from cadastra.operators import matching as H
from cadastra.operators import model as M
from cadastra.operators import pages as P
from cadastra.operators import registry as R
from cadastra.operators import reports as T
from cadastra.operators import sales as S
from cadastra.operators import towns as W
from cadastra.session import job_dir
from cadastra.sources import csv_exports as C
from cadastra.sources import responses as Q
from cadastra.sources import snapshots as N
from cadastra.sources import versioned
from cadastra.sources.loads import Store
from cadastra.sources.tables import read_table, scan_table as _scan, table_path
from cadastra.streaming import sales as SS

log = logging.getLogger("cadastra")


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _written(df: DataFrame, spark: SparkSession, name: str, partition_by=None) -> DataFrame:
    """Write df as version 0 of a new table folder and return the rows read back."""
    d = job_dir(spark, name)
    versioned.write_version(df, d, 0, partition_by)
    return spark.read.parquet(versioned.version_path(d, 0))


# ------------------------------------------------------------------ listings
def clean_listings_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean listing table, written once; drop counts per rule are logged."""
    raw = _t(spark, root, "listing_export")
    counts = L.drop_counts(raw).first().asDict()
    log.info("listing rows dropped per rule: %s", counts)
    return _written(L.clean_listings(raw), spark, "clean_listings")


def clean_full(spark: SparkSession, root: str) -> DataFrame:
    return L.clean_listings_full(_t(spark, root, "listing_export"))


def drop_incomplete_listings_job(spark, root):
    return L.drop_incomplete_listings(_t(spark, root, "listing_export")).select("export_file", "seq", "prix")


def normalize_quantities_job(spark, root):
    return L.normalize_quantities(_t(spark, root, "listing_export"))


def parse_update_time_job(spark, root):
    return L.parse_update_time(_t(spark, root, "listing_export"))


def dedupe_listings_keep_first_job(spark, root):
    return L.dedupe_listings_keep_first(_t(spark, root, "listing_export"))


def resolve_agency_job(spark, root):
    return L.resolve_agency(_t(spark, root, "listing_export"))


def normalize_advertiser_town_job(spark, root):
    return L.normalize_advertiser_town(_t(spark, root, "listing_export"))


def locate_from_title_job(spark, root):
    return L.locate_from_title(_t(spark, root, "listing_export"))


def lookup_postal_code_job(spark, root):
    towns = L.normalize_advertiser_town(_t(spark, root, "listing_export"))
    return R.lookup_postal_codes(towns, _t(spark, root, "commune_registry"), "town")


def advertiser_only_towns_job(spark, root):
    return L.advertiser_only_towns(L.clean_listings(_t(spark, root, "listing_export")))


def assign_dense_ids_job(spark, root, type_bien: str = "appartement"):
    from cadastra.operators.ordering import EXPORT_ORDER, assign_dense_ids
    raw = _t(spark, root, "listing_export").select(*L.CLEAN_INPUT_COLUMNS)
    clean = L.clean_listings_full(raw).where(F.col("type_bien") == type_bien)
    return assign_dense_ids(clean.select("export_file", "seq", "exported_at"), list(EXPORT_ORDER), "id") \
        .select("export_file", "seq", "id")


def project_descriptions_job(spark, root):
    return L.project_descriptions(clean_full(spark, root))


# --------------------------------------------------------------------- model
def _model_listings(spark: SparkSession, root: str) -> DataFrame:
    """The clean listings that the model is built from, written once."""
    raw = _t(spark, root, "listing_export").select(*M.MODEL_INPUT_COLUMNS)
    return _written(L.clean_listings_full(raw), spark, "clean_listings")


def property_store(spark: SparkSession, root: str, folder: str | None = None) -> Store:
    """The stored property model in `folder`; without one, a new store built from the exports."""
    store = Store(spark, folder or job_dir(spark, "property_model"))
    if not folder:
        M.load_listings(store, _model_listings(spark, root), _t(spark, root, "commune_registry"))
    return store


def _model(spark: SparkSession, root: str, folder: str | None = None) -> dict[str, DataFrame]:
    """The six stored tables of the relational model, by table name."""
    store = property_store(spark, root, folder)
    tables = {name: store.read(name) for name in M.MODEL_TABLES}
    return tables | {kind: tables[kind].select(*M.FACT_COLUMNS[kind]) for kind in M.KINDS}


def build_property_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the six tables of the model; returns one row per table with its row count."""
    out = None
    for name, df in _model(spark, root).items():
        part = df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
        out = part if out is None else out.unionByName(part)
    return out


def _towns_of(spark, root, clean: DataFrame) -> DataFrame:
    return _written(M.build_town_dim(clean, _t(spark, root, "commune_registry")), spark, "ville")


def build_town_dim_job(spark, root):
    return _towns_of(spark, root, _model_listings(spark, root))


def build_agency_dim_job(spark, root):
    clean = _model_listings(spark, root)
    return _written(M.build_agency_dim(clean, _towns_of(spark, root, clean)), spark, "agence")


def _fact_table(spark, root, kind: str) -> DataFrame:
    clean = _model_listings(spark, root)
    return _written(M.build_fact_full(clean, _towns_of(spark, root, clean), kind).select(*M.FACT_COLUMNS[kind]), spark, kind)


def build_apartment_table_job(spark, root):
    return _fact_table(spark, root, "appartement")


def build_house_table_job(spark, root):
    return _fact_table(spark, root, "maison")


def build_agency_bridges_job(spark, root, store: str | None = None):
    tables = _model(spark, root, store)
    return M.build_agency_bridges({k: tables[f"{k}_agence"] for k in M.KINDS})


def check_model_constraints_job(spark, root, store: str | None = None):
    """Check the stored model in the folder `store`; without one, a new model."""
    return M.check_model_constraints(_model(spark, root, store))


def refresh_property_model_job(spark, root, cut: dt.datetime | None = None):
    """Store the model of the exports before `cut` (by default the median export time), then
    load the others into it; returns every property, with the newly loaded ones marked."""
    raw, registry = _t(spark, root, "listing_export").select(*M.MODEL_INPUT_COLUMNS), _t(spark, root, "commune_registry")
    time = T.micros_since_epoch("exported_at")
    at = T.lower_median(raw, time) if cut is None else T.micros_since_epoch(F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz"))
    before = F.coalesce(time < at, F.lit(False))
    store = Store(spark, job_dir(spark, "property_model"))
    for part in (raw.where(before), raw.where(~before)):
        M.load_listings(store, _written(L.clean_listings_full(part), spark, "clean_listings"), registry)
    return M.stored_properties(store, since=1)


def _properties(spark, root, store: str | None = None) -> DataFrame:
    """Stored apartments and houses, so that searches filter in the scan.  Without a `store`
    they are made from the exports; town and agency tables are not needed for that."""
    if store:
        tables = _model(spark, root, store)
        return T.all_properties({kind: tables[kind] for kind in M.KINDS})
    clean = L.clean_listings_full(_t(spark, root, "listing_export").select(*L.CLEAN_INPUT_COLUMNS))
    return _written(M.numbered_by_kind(clean).select(*T.PROPERTY_COLUMNS), spark, "properties")


def properties_by_price_job(spark, root, prix_min: int = 150000, prix_max: int = 300000, store: str | None = None):
    return T.properties_by_price(_properties(spark, root, store), prix_min, prix_max)


def properties_by_area_job(spark, root, surface_min: int = 50, surface_max: int = 150, store: str | None = None):
    return T.properties_by_area(_properties(spark, root, store), surface_min, surface_max)


def properties_by_agency_job(spark, root, id_agence: int = 0, store: str | None = None):
    tables = _model(spark, root, store)
    facts = {"appartement": tables["appartement"], "maison": tables["maison"]}
    bridges = {"appartement": tables["appartement_agence"], "maison": tables["maison_agence"]}
    return T.properties_by_agency(facts, bridges, id_agence)


def preview_result_job(spark, root, n: int = 5, store: str | None = None):
    props = properties_by_price_job(spark, root, store=store)
    return T.preview(props, ["type_bien", "id_bien"], n).select("type_bien", "id_bien", "prix", "total")


def answer_searches_job(spark, root, searches: DataFrame, cheapest: int = 5, store: str | None = None):
    """Answer all saved searches from the stored model in the folder `store`; without one, from a new model."""
    tables = _model(spark, root, store)
    return T.answer_searches(searches, T.all_properties({kind: tables[kind] for kind in M.KINDS}), cheapest)


def insert_ignore_listings_job(spark, root):
    """Stored apartments from exports before the median export time, then the later
    exports appended by link (insert-ignore); each step writes a new table version."""
    raw = _t(spark, root, "listing_export")
    cut = T.median_export_micros(raw)
    before = raw.where(T.micros_since_epoch("exported_at") < cut)
    old_clean = L.clean_listings_full(before.select(*M.MODEL_INPUT_COLUMNS))
    old_ville = M.build_town_dim(old_clean, _t(spark, root, "commune_registry"))
    target = M.build_fact_full(old_clean, old_ville, "appartement").select("id_appartement", "lien_appartement", "prix")
    d = job_dir(spark, "appartement_store")
    versioned.write_version(target, d, 0)
    stored = spark.read.parquet(versioned.version_path(d, 0))
    batch = L.clean_listings_full(raw.select(*M.MODEL_INPUT_COLUMNS)).where((F.col("type_bien") == "appartement")
                                             & (T.micros_since_epoch("exported_at") >= cut)) \
        .select(F.col("lien").alias("lien_appartement"), "prix", "exported_at", "export_file", "seq")
    merged = M.insert_ignore(stored, batch, "lien_appartement", "id_appartement")
    versioned.write_version(merged, d, 1)
    return spark.read.parquet(versioned.version_path(d, 1))


def listing_price_history_job(spark, root):
    return T.listing_price_history(_t(spark, root, "listing_export"))


def approx_distinct_listings_by_town_job(spark, root):
    return T.approx_distinct_listings_by_town(_t(spark, root, "listing_export"))


def price_estimation_model_job(spark, root):
    return E.estimate_prices(L.clean_listings_full(_t(spark, root, "listing_export").select(*L.CLEAN_INPUT_COLUMNS)))


# --------------------------------------------------------------- descriptions
def upsert_descriptions_job(spark, root):
    """Merge the cleaned batch into the store and write the result as a new store version."""
    store = _t(spark, root, "stored_description")
    merged = D.upsert_descriptions(store, clean_full(spark, root))
    return _written(merged, spark, "stored_description")


def search_descriptions_job(spark, root, type_bien=None, ville="rosnac", parking=1, jardin=None):
    return D.search_descriptions(_t(spark, root, "stored_description"), type_bien, ville, parking, jardin)


def column_quality_counts_job(spark, root):
    feats = S.load_sale_geometries(_t(spark, root, "land_sale_feature"))
    return D.column_quality_counts(_t(spark, root, "stored_description"), feats)


def scan_table_job(spark, root, name: str = "stored_description"):
    return _scan(spark, root, name)


# ---------------------------------------------------------------------- pages
def extract_listing_pages_job(spark, root):
    return P.extract_listing_pages(_t(spark, root, "listing_page"))


def extract_page_text_job(spark, root):
    return P.extract_page_text(_t(spark, root, "listing_page"))


def extract_criteria_job(spark, root):
    return P.extract_criteria(_t(spark, root, "listing_page"))


def extract_advertiser_job(spark, root):
    return P.extract_advertiser(_t(spark, root, "listing_page"))


def extract_energy_job(spark, root):
    return P.extract_energy(_t(spark, root, "listing_page"))


def discover_flags_job(spark, root):
    return P.discover_flags(P.extract_criteria(_t(spark, root, "listing_page")))


def widen_attributes_job(spark, root):
    """Criteria of every page as one 0/1 column per discovered amenity (first-seen
    order) and one column per free attribute.  The column lists are the site's
    amenity and attribute vocabularies, read first as short lists."""
    criteria = P.extract_criteria(_t(spark, root, "listing_page"))
    flags = P.labels_in_order(P.discover_flags(criteria).orderBy("rank").select("flag"))
    return P.widen_attributes(criteria, flags, P.attribute_keys(criteria))


def harvest_ad_links_job(spark, root):
    return P.harvest_ad_links(_t(spark, root, "listing_page"))


def new_links_per_page_job(spark, root):
    return P.new_links_per_page(_t(spark, root, "listing_page"))


def load_latest_link_snapshot_job(spark, root):
    return N.latest_snapshot_links(_t(spark, root, "link_snapshot"))


SNAPSHOT_TS = dt.datetime(2025, 1, 1, 0, 0, 0, 4200)


def match_same_homes_job(spark, root):
    return H.match_same_homes(_t(spark, root, "listing_export"))


def listing_time_on_market_job(spark, root):
    """Every link's time in the snapshot archive, with its first and last asking price."""
    return N.time_on_market(_t(spark, root, "link_snapshot"), T.listing_price_history(_t(spark, root, "listing_export")))


def write_link_snapshot_job(spark, root, ts: dt.datetime = SNAPSHOT_TS):
    """Archive the harvested links as one snapshot and return its lines read back."""
    links = P.harvest_ad_links(_t(spark, root, "listing_page")).select("url")
    archive = job_dir(spark, "link_archive")
    N.write_snapshot(links, archive, ts)
    return N.read_snapshot_archive(spark, archive).select("line")


# ---------------------------------------------------------------------- towns
def towns_from_triples_job(spark, root):
    return W.towns_from_triples(_t(spark, root, "wiki_triple"))


def facilities_from_triples_job(spark, root):
    triples = _t(spark, root, "wiki_triple")
    return W.facilities_from_triples(triples, W.towns_from_triples(triples))


def count_town_facilities_job(spark, root):
    triples = _t(spark, root, "wiki_triple")
    towns = W.towns_from_triples(triples)
    return W.count_town_facilities(towns, W.facilities_from_triples(triples, towns))


def classify_zone_job(spark, root):
    triples = _t(spark, root, "wiki_triple")
    towns = W.towns_from_triples(triples)
    return W.classify_zone(towns, W.count_town_facilities(towns, W.facilities_from_triples(triples, towns)))


def build_town_profiles_job(spark, root):
    return _written(W.build_town_profiles(_t(spark, root, "wiki_triple")), spark, "town_profiles")


def profiles_from_results_job(spark, root_of_results: str):
    """Town profiles from saved graph query results: towns under `towns`, and under `facilities`
    a folder 'town=<id>' for each town."""
    towns = Q.read_bindings(spark, f"{root_of_results}/towns", ("city", "cityLabel", "coordinates", "population", "area"))
    facilities = Q.read_bindings(spark, f"{root_of_results}/facilities", ("facility", "facilityLabel", "facilityType", "facilityTypeLabel"), "town")
    return W.profiles_from_results(towns, facilities.withColumnRenamed("town", "town_id"))


def import_town_profiles_job(spark, path: str, store: str | None = None, replace: bool = False):
    """Import a CSV of town profiles into the stored table in the folder `store`, by default a
    new one, and return the table.  Rows with a valid point are logged against all."""
    table = Store(spark, store or job_dir(spark, "town_profiles"))
    try:
        counts = C.add_import(table, W.read_town_profiles(spark, path), path.rstrip("/").rsplit("/", 1)[-1], replace, points=F.col("coordinates").isNotNull())
    except AnalysisException as err:  # no such file, or other columns
        log.warning("import of %s failed: %s", path, err)
        counts = {"rows": 0, "points": 0}
    log.info("imported %s town profiles from %s, %s with a valid point", counts["rows"], path, counts["points"])
    return table.read(C.ROWS)


def search_towns_job(spark, root, distance_max=30, population_min=None, zone_type="urbaine", services=("mairie",)):
    return W.search_towns(W.build_town_profiles(_t(spark, root, "wiki_triple")), distance_max, population_min,
                          zone_type, list(services))


def towns_within_radius_job(spark, root, km: float = 50.0):
    return R.towns_within_radius(_t(spark, root, "commune_registry"), km=km)


def decode_points_job(spark, root):
    from cadastra.functions.geo import decode_point
    tri = _t(spark, root, "wiki_triple").where(F.col("predicate") == "P625").select(
        F.lit("triple").alias("source"), F.col("object").alias("text"))
    reg = _t(spark, root, "commune_registry").select(F.lit("registry").alias("source"),
                                                    F.col("coordonnees_gps").alias("text"))
    both = tri.unionByName(reg)
    return both.select("source", "text", decode_point("text").alias("point"))


def match_insee_codes_job(spark, root):
    return W.match_insee_codes(W.towns_from_triples(_t(spark, root, "wiki_triple")),
                               _t(spark, root, "commune_registry"))


def read_postal_registry_job(spark, root):
    return R.read_postal_registry(_t(spark, root, "commune_registry"))


def containment_closure_job(spark, root):
    return W.containment_closure(_t(spark, root, "wiki_triple"))


# ----------------------------------------------------------------- indicators
def _indicators(spark, root) -> DataFrame:
    return I.market_indicators(_t(spark, root, "indicator_response"), _t(spark, root, "commune_registry"))


def load_market_indicators_job(spark, root):
    """Write the indicator table (all 47 measures, partitioned by year); return its key columns."""
    written = _written(_indicators(spark, root), spark, "market_indicators", ["annee_mutation"])
    return written.select(*I.KEY_COLUMNS)


def explode_indicator_results_job(spark, root):
    return I.explode_indicator_results(_t(spark, root, "indicator_response"))


def filter_indicator_years_job(spark, root, start: int = 2018, end: int = 2023):
    rows = I.filter_year_range(I.explode_indicator_results(_t(spark, root, "indicator_response")), start, end)
    return rows.select("request_code", "code_insee", "annee_mutation", "codgeo")


def coerce_measure_job(spark, root, measure: str = "pxm2_median_cod111"):
    return I.coerce_measure(I.explode_results(_t(spark, root, "indicator_response")), measure)


def indicators_for_towns_job(spark, root):
    matched = W.match_insee_codes(W.towns_from_triples(_t(spark, root, "wiki_triple")),
                                  _t(spark, root, "commune_registry"))
    return I.indicators_for_codes(_indicators(spark, root), matched)


def search_indicators_job(spark, root, annee_mutation=2023, code_geo=None, libelle_geo=None):
    return I.search_indicators(_indicators(spark, root), annee_mutation, code_geo, libelle_geo)


def top_towns_by_price_job(spark, root, year: int = 2023, k: int = 50):
    return I.top_towns_by_price(_indicators(spark, root), year, k)


def price_history_job(spark, root, town: str = "rosnac"):
    return I.price_history(_indicators(spark, root), town)


def pivot_price_by_year_job(spark, root, names=None):
    ind = _indicators(spark, root)
    names = names or I.most_reported_names(ind, 4)
    return I.pivot_price_by_year(ind, names)


def compare_towns_job(spark, root, patterns=None):
    ind = _indicators(spark, root)
    patterns = patterns or I.most_reported_names(ind, 4)
    return I.compare_towns(ind, patterns)


def town_asking_vs_sold_job(spark, root):
    return T.town_asking_vs_sold(L.clean_listings(_t(spark, root, "listing_export")),
                                 _t(spark, root, "commune_registry"), _indicators(spark, root))


# ---------------------------------------------------------------------- sales
def import_sales_job(spark, path: str):
    """Write the land sales of saved GeoJSON responses as a table with repaired polygons."""
    features = Q.read_features(spark, path, S.SALE_PROPERTIES)
    return _written(S.load_sale_geometries(features).drop("coordinates"), spark, "imported_sales")


def sales_around_communes_job(spark, root, km: float = 10.0):
    return K.sales_around_communes(_t(spark, root, "commune_registry"), _t(spark, root, "land_sale_feature"), km)


def market_trend_by_commune_job(spark, root):
    return K.market_trend_by_commune(_t(spark, root, "land_sale_feature"))


def value_listings_by_comparables_job(spark, root):
    clean = L.clean_listings_full(_t(spark, root, "listing_export").select(*L.CLEAN_INPUT_COLUMNS))
    return K.value_by_comparables(_written(clean, spark, "clean_listings"), _t(spark, root, "land_sale_feature"))


def load_sale_geometries_job(spark, root):
    """Write the geometry table; log valid polygons against all rows; return the key columns."""
    geoms = S.load_sale_geometries(_t(spark, root, "land_sale_feature"))
    written = _written(geoms.drop("coordinates"), spark, "sale_geometries")
    stats = written.agg(F.count_if(F.col("polygons").isNotNull()).alias("valid"), F.count(F.lit(1)).alias("rows")).first()
    log.info("sale features with a valid polygon: %s of %s", stats["valid"], stats["rows"])
    return written.select("idmutinvar", "code_insee", "anneemut", "polygons", "geometry")


def filter_sales_bbox_job(spark, root, code_insee: str | None = None, box=None):
    feats = _t(spark, root, "land_sale_feature")
    code = code_insee or S.busiest_commune(feats)
    return S.filter_bbox(S.load_sale_geometries(feats), code, box or S.default_box()) \
        .select("idmutinvar", "code_insee", "geometry")


def market_indicators_from_sales_job(spark, root):
    return S.market_indicators_from_sales(_t(spark, root, "land_sale_feature"))


def approx_price_quantiles_by_commune_job(spark, root):
    return S.approx_price_quantiles_by_commune(_t(spark, root, "land_sale_feature"))


SALE_FEATURE_SCHEMA = ("idmutinvar string, idopendata string, datemut string, anneemut int, code_insee string, "
                       "libelle_geo string, nature_mutation string, valeur_fonciere double, surface_batie bigint, "
                       "codtypbien string, libtypbien string, geometry_type string, coordinates string")


def stream_sales_by_year_job(spark, root, max_files_per_trigger: int | None = None):
    """Run the running sale aggregation over the sale feature table read as a stream."""
    base = job_dir(spark, "sales_by_year")
    q = SS.stream_sales_by_year(spark, table_path(root, "land_sale_feature"), StructType.fromDDL(SALE_FEATURE_SCHEMA), f"{base}/table",
                                f"{base}/checkpoint", max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return SS.read_running_table(spark, f"{base}/table")


GEOMETRY_EXPORT_SCHEMA = "row_index bigint, idmutinvar string, polygons array<array<array<array<double>>>>, geometry string"


def write_csv_export_job(spark, root):
    """Export the geometries to CSV and return the file read back."""
    geoms = S.load_sale_geometries(_t(spark, root, "land_sale_feature")).select("idmutinvar", "polygons", "geometry")
    path = job_dir(spark, "geometry_export") + "/geometries.csv"
    C.write_csv_export(geoms, path, ["idmutinvar", "polygons", "geometry"])
    return C.read_csv_export(spark, path, StructType.fromDDL(GEOMETRY_EXPORT_SCHEMA))


def import_csv_exports_job(spark, root, replace: bool = False):
    """Export town profiles, indicators and geometries to CSV, then import each
    export as a typed table with import time and source file, through one
    import manifest.  Returns, per table, the export file and the rows imported."""
    base = job_dir(spark, "csv_imports")
    exports = {
        "town_profiles": (W.build_town_profiles(_t(spark, root, "wiki_triple")), ["id", "population", "area_km2"]),
        "market_indicators": (_indicators(spark, root), ["code_insee", "annee_mutation", "code_geo"]),
        "sale_geometries": (S.load_sale_geometries(_t(spark, root, "land_sale_feature"))
                            .select("idmutinvar", "code_insee", "anneemut", "polygons", "geometry"),
                            ["idmutinvar", "polygons"]),
    }
    entries = []
    for name, (df, order) in exports.items():
        path = f"{base}/exports/{name}.csv"
        C.write_csv_export(df, path, order)
        full = StructType([*StructType.fromDDL("row_index bigint").fields, *df.schema.fields])
        entries.append(C.ImportEntry(path, full, f"{base}/tables/{name}", name, replace))
    report = C.import_manifest(spark, entries)
    return report.select("table_name", F.col("source").alias("source_file"), "rows")
