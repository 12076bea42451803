"""Each job with a reference SQL statement gives the same rows as DuckDB running
that statement over the same Parquet tables: on the smallest scale and on the
small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

import oracle
from cadastra.operators import listings, model
from cadastra.plans import jobs
from cadastra.sources import tables


@pytest.fixture(scope="module")
def ducks(small_root, odd_root):
    return {"small": (small_root, oracle.duck(small_root)), "odd": (odd_root, oracle.duck(odd_root))}


LISTING_CASES = {
    "parse_update_time": (jobs.parse_update_time_job, listings.UPDATE_TIME_SQL),
    "resolve_agency": (jobs.resolve_agency_job, listings.AGENCY_OF_ADVERTISER_SQL),
    "clean_listings": (jobs.clean_listings_job, listings.CLEAN_LISTINGS_SQL),
    "advertiser_only_towns": (jobs.advertiser_only_towns_job, listings.ADVERTISER_ONLY_TOWNS_SQL),
    "assign_dense_ids": (jobs.assign_dense_ids_job, listings.APARTMENT_IDS_SQL),
    "project_descriptions": (jobs.project_descriptions_job, listings.DESCRIPTION_FIELDS_SQL),
}


@pytest.mark.parametrize("data", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(LISTING_CASES))
def test_listing_job_matches_reference_sql(spark, ducks, name, data):
    job, sql = LISTING_CASES[name]
    root, con = ducks[data]
    report = oracle.diff(job(spark, root), con, sql)
    assert report == "", f"{name} on {data}:\n{report}"


MODEL_CASES = {
    "build_town_dim": (jobs.build_town_dim_job, model.TOWN_DIMENSION_SQL),
    "build_agency_dim": (jobs.build_agency_dim_job, model.AGENCY_DIMENSION_SQL),
    "build_apartment_table": (jobs.build_apartment_table_job, model.APARTMENT_TABLE_SQL),
    "build_house_table": (jobs.build_house_table_job, model.HOUSE_TABLE_SQL),
    "build_agency_bridges": (jobs.build_agency_bridges_job, model.AGENCY_BRIDGES_SQL),
    "properties_by_price": (jobs.properties_by_price_job, model.PROPERTIES_PRICED_150K_TO_300K_SQL),
    "properties_by_area": (jobs.properties_by_area_job, model.PROPERTIES_OF_50_TO_150_M2_SQL),
    "properties_by_agency": (jobs.properties_by_agency_job, model.PROPERTIES_OF_FIRST_AGENCY_SQL),
    "preview_result": (jobs.preview_result_job, model.FIRST_FIVE_PRICED_PROPERTIES_SQL),
    "insert_ignore_listings": (jobs.insert_ignore_listings_job, model.APARTMENTS_AFTER_INSERT_IGNORE_SQL),
}


@pytest.mark.parametrize("data", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(MODEL_CASES))
def test_model_jobs_match_reference_sql(spark, ducks, name, data):
    job, sql = MODEL_CASES[name]
    root, con = ducks[data]
    report = oracle.diff(job(spark, root), con, sql)
    assert report == "", f"{name} on {data}:\n{report}"
