"""Jobs without a reference statement, checked against a brute-force answer
computed here, an exact round trip or held-out accuracy."""

from __future__ import annotations

import collections
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cadastra.operators import pages as P
from cadastra.operators import reports as T
from cadastra.plans import jobs


def _rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("data", ["small_root", "odd_root"])
def test_approx_distinct_links_within_five_percent(spark, request, data):
    root = request.getfixturevalue(data)
    got = {r.ville: (r.rows, r.distinct_links) for r in jobs.approx_distinct_listings_by_town_job(spark, root).collect()}
    rows, links = collections.Counter(), collections.defaultdict(set)
    for r in _rows(root, "listing_export"):
        if r["ville"] is not None:
            rows[r["ville"]] += 1
            if r["lien"] is not None:
                links[r["ville"]].add(r["lien"])
    assert set(got) == set(rows)
    for v, (n, d) in got.items():
        assert n == rows[v]
        exact = len(links[v])
        assert abs(d - exact) <= max(0.05 * exact, 0) or d == exact


def test_approx_distinct_on_a_hot_town(spark):
    rows = [("Rosnac", f"https://a/{i % 40000}") for i in range(120000)] + [("Vern", "https://a/x"), ("Vern", None)]
    df = spark.createDataFrame(rows, "ville string, lien string")
    got = {r.ville: (r.rows, r.distinct_links) for r in T.approx_distinct_listings_by_town(df).collect()}
    assert got["Vern"] == (2, 1)
    assert got["Rosnac"][0] == 120000 and abs(got["Rosnac"][1] - 40000) <= 0.05 * 40000


def test_column_quality_counts_match_a_count_by_hand(spark, odd_root):
    got = {r.column_name: (r.blank, r.nulls, r.total) for r in jobs.column_quality_counts_job(spark, odd_root).collect()}
    store = _rows(odd_root, "stored_description")
    schema = pq.read_schema(f"{odd_root}/stored_description.parquet")
    text_cols = [f.name for f in schema if str(f.type) == "string"]
    for c in text_cols:
        assert got[c] == (sum(r[c] == "" for r in store), sum(r[c] is None for r in store), len(store))
    feats = _rows(odd_root, "land_sale_feature")
    geoms = jobs.load_sale_geometries_job(spark, odd_root)
    assert got["coordinates"] == (geoms.where(F.col("polygons").isNull()).count(),
                                  sum(r["coordinates"] is None for r in feats), len(feats))
    assert set(got) == set(text_cols) | {"coordinates"}


ENERGY_HTML = """<div class="DPE_greyPadd"><div class="x DPE_ng_flex"><span>A</span><span class="NoteActive">C</span>
</div></div><div class="DPE_consEnerTxt newDPE"><span>145 kWh/m².an</span><span>x</span></div>
<div class="DPE_effSerreGlob newDPE_glob"><div>D</div></div><div class="DPE_effSerreTxt"><span>12 kgCO2/m².an</span></div>
<p class="mentions_detailimmo m-0 text-center">Fait le : 04/07/2023</p>"""


def test_energy_fields_and_absent_blocks(spark):
    pages = spark.createDataFrame([(1, ENERGY_HTML), (2, "<html><body><p>404</p>")], "page_id long, html string")
    got = {r.page_id: tuple(r)[1:] for r in P.extract_energy(pages).collect()}
    assert got[1] == ("C", "145 kWh/m².an", "D", "12 kgCO2/m².an", "04/07/2023")
    assert got[2] == (None, None, None, None, None)


def test_link_snapshot_job_archives_the_harvested_links(spark, small_root):
    lines = sorted(r.line for r in jobs.write_link_snapshot_job(spark, small_root).collect())
    urls = sorted(r.url for r in jobs.harvest_ad_links_job(spark, small_root).collect())
    assert lines == sorted(u + ";" for u in urls)


def test_csv_export_job_round_trip(spark, small_root):
    back = jobs.write_csv_export_job(spark, small_root)
    geoms = jobs.load_sale_geometries_job(spark, small_root).select("idmutinvar", "polygons", "geometry")
    assert sorted(r.row_index for r in back.collect()) == list(range(geoms.count()))
    assert back.drop("row_index").exceptAll(geoms).count() == 0
    assert geoms.exceptAll(back.drop("row_index")).count() == 0


def test_price_estimator_beats_the_median_on_held_out_rows(spark):
    """Listings made up for the test, priced by area, kind and town with noise:
    the fitted model must beat the training median on the held-out split."""
    import random
    from cadastra.operators import estimator as E
    rnd = random.Random(11)
    towns = {"Rosnac": 3500, "Vern": 2200, "Plouzic": 1500}
    rows = []
    for i in range(3000):
        town = rnd.choice(list(towns))
        kind = rnd.choice(["maison", "appartement"])
        surf = rnd.randint(20, 200)
        price = int(towns[town] * surf * (1.15 if kind == "maison" else 1.0) * math.exp(rnd.gauss(0, 0.1)))
        rows.append((f"f{i % 7}", i, f"https://a/{i}", kind, town, surf, rnd.randint(1, 6), rnd.choice("ABCDEFG"), price))
    clean = spark.createDataFrame(rows, "export_file string, seq long, lien string, type_bien string, ville string, "
                                        "surf_hab_m2 int, nb_piece int, lab_dpe string, prix long")
    pred = E.estimate_prices(clean).collect()
    test = [r for r in pred if r.split == "test"]
    train = sorted(r.prix for r in pred if r.split == "train")
    assert 0.1 < len(test) / len(pred) < 0.3
    med = train[len(train) // 2]
    model_err = sum(abs(math.log(r.prix_estime / r.prix)) for r in test) / len(test)
    base_err = sum(abs(math.log(med / r.prix)) for r in test) / len(test)
    assert model_err < 0.5 * base_err


def test_price_estimator_covers_every_usable_listing(spark, small_root):
    pred = jobs.price_estimation_model_job(spark, small_root)
    clean = jobs.clean_listings_job(spark, small_root).where(
        (F.col("prix") > 0) & (F.col("surf_hab_m2") > 0) & F.col("nb_piece").isNotNull())
    assert pred.count() == clean.count()
    assert pred.where(F.col("prix_estime").isNull()).count() == 0


def test_approx_price_quantiles_are_input_values_near_the_exact_rank(spark, odd_root):
    got = jobs.approx_price_quantiles_by_commune_job(spark, odd_root).collect()
    groups = collections.defaultdict(list)
    seen = set()
    for r in _rows(odd_root, "land_sale_feature"):
        key = tuple(sorted((k, str(v)) for k, v in r.items()))
        if key in seen:
            continue
        seen.add(key)
        if (r["codtypbien"] or "").startswith("111") and (r["surface_batie"] or 0) > 0 \
                and r["valeur_fonciere"] is not None:
            groups[(r["code_insee"], r["anneemut"])].append(r["valeur_fonciere"] / r["surface_batie"])
    assert {(r.code_insee, r.anneemut) for r in got} == set(groups)
    for r in got:
        vals = sorted(groups[(r.code_insee, r.anneemut)])
        n = len(vals)
        assert r.n == n
        for p, v in ((0.25, r.q25), (0.5, r.median), (0.75, r.q75)):
            ranks = [i for i, x in enumerate(vals) if math.isclose(x, v)]
            assert ranks, "the estimate is one of the group's values"
            assert min(abs(i - p * (n - 1)) for i in ranks) <= math.ceil(0.01 * n) + 1


def test_csv_import_job_imports_every_exported_row(spark, small_root):
    got = {r.table_name: r.rows for r in jobs.import_csv_exports_job(spark, small_root).collect()}
    assert got == {
        "town_profiles": jobs.build_town_profiles_job(spark, small_root).count(),
        "market_indicators": jobs.load_market_indicators_job(spark, small_root).count(),
        "sale_geometries": jobs.load_sale_geometries_job(spark, small_root).count(),
    }
