"""The stored property model: loads against plain Python, repeated loads, and searches on it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cadastra.operators import listings, model, reports
from cadastra.plans import jobs
from cadastra.sources.tables import read_table


def expected_properties(old: list, new: list) -> set[tuple]:
    """The properties after loading `new` into the model of `old`, both clean rows in export order."""
    agencies, out = {}, set()
    for rows in (old, new):
        for r in rows:
            agencies.setdefault((r.agence, r.nom_contact), len(agencies))
    lowest = {}
    for (name, _), i in agencies.items():
        lowest[name] = min(i, lowest.get(name, i))
    for kind in model.KINDS:
        kept = [(r, False) for r in old if r.type_bien == kind]
        held = {r.lien for r, _ in kept}
        for r in (r for r in new if r.type_bien == kind):
            if r.lien not in held:
                held.add(r.lien)
                kept.append((r, True))
        out |= {(kind, i, r.lien, r.prix, r.ville, None if r.agence is None else lowest[r.agence], is_new) for i, (r, is_new) in enumerate(kept)}
    return out


@pytest.mark.parametrize("root, marks", [("small_root", {True}), ("odd_root", {False, True})])  # the small table has one export
def test_refresh_equals_plain_python(spark, request, root, marks):
    root = request.getfixturevalue(root)
    raw = read_table(spark, root, "listing_export")
    times = sorted(r[0] for r in raw.select("exported_at").collect())
    cut = times[(len(times) - 1) // 2]
    rows = lambda part: listings.clean_listings_full(part).orderBy("exported_at", "export_file", "seq").collect()
    expected = expected_properties(rows(raw.where(F.col("exported_at") < F.lit(cut))), rows(raw.where(F.col("exported_at") >= F.lit(cut))))
    found = [tuple(r) for r in jobs.refresh_property_model_job(spark, root).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert {r[-1] for r in found} == marks


def test_searches_of_a_stored_model_filter_in_the_scan(spark, small_root):
    folder = jobs.property_store(spark, small_root).folder
    found = jobs.properties_by_price_job(spark, small_root, 100_000, 200_000, store=folder)
    assert "GreaterThanOrEqual(prix,100000)" in found._jdf.queryExecution().toString()
    assert set(found.collect()) == set(jobs.properties_by_price_job(spark, small_root, 100_000, 200_000).collect())


def test_saved_searches_equal_brute_force(spark):
    props = [("maison" if i % 3 else "appartement", i, None if i % 17 == 0 else 100_000 + i % 7 * 5_000, None if i % 19 == 0 else 40 + i % 23, f"l{i}") for i in range(300)]
    searches = [(1, 0, 10**6, 0, 500), (2, 100_000, 110_000, 45, 50), (3, 100_000, 110_000, 45, 50), (4, 1, 2, 3, 4), (5, None, 10**6, 0, 500), (6, 130_000, 100_000, 0, 500), (7, 115_000, 115_000, 41, 41)]
    expected = []
    for search, low, high, small, large in searches:
        hits = sorted((p[2], p[0], p[1], p[3], p[4]) for p in props if None not in (low, p[2], p[3]) and low <= p[2] <= high and small <= p[3] <= large)
        expected += [(search, rank, kind, i, price, area, link, len(hits)) for rank, (price, kind, i, area, link) in enumerate(hits[:3], 1)]
    found = reports.answer_searches(spark.createDataFrame(searches, "search_id bigint, prix_min bigint, prix_max bigint, surface_min bigint, surface_max bigint"),
                                    spark.createDataFrame(props, "type_bien string, id_bien bigint, prix bigint, surf_hab_m2 int, lien string"), cheapest=3)
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_loads_of_empty_exports(spark, small_root, tmp_path):
    for name in ("listing_export", "commune_registry"):
        read_table(spark, small_root, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.refresh_property_model_job(spark, str(tmp_path)).count() == 0
    assert jobs.insert_ignore_listings_job(spark, str(tmp_path)).count() == 0
    assert jobs.properties_by_price_job(spark, str(tmp_path)).count() == 0
