"""Same homes: relisted copies are found among real-looking listings, and nothing else."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cadastra.operators import matching
from cadastra.sources.tables import read_table


def relisted(raw, link: str, file: str, agency: str):
    """Made-up copies of listings, as another agency would write them."""
    return raw.withColumns({
        "lien": F.concat("lien", F.lit(link)), "export_file": F.lit(file), "nom_annonceur": F.lit(agency), "ville": F.upper("ville"),
        "prix": F.concat((F.regexp_replace("prix", r"\D", "").cast("bigint") * 1.02).cast("bigint"), F.lit(" €")),
        "surface_habitable": F.replace("surface_habitable", F.lit("m2 environ"), F.lit("m2 Loi Carrez")), "ref_annonce": F.lit(None).cast("string")})


def test_relisted_homes_are_found_and_others_stay_apart(spark, small_root):
    raw = read_table(spark, small_root, "listing_export")
    rich = raw.where("ville is not null and lien is not null and date_bilan_dpe is not null and prix rlike '^[0-9]' and prix not like '%*%' and surface_habitable rlike '^[0-9]'"
                     " and consommation_energetique rlike '^[1-9]' and nombre_pieces is not null")
    once = rich.groupBy("lien").count().where("count = 1").orderBy("lien").limit(20)
    chosen = rich.join(once.select("lien"), "lien").select(*raw.columns)
    links = {r.lien for r in chosen.collect()}
    assert len(links) > 10
    before = {r.listing: r.home_id for r in matching.match_same_homes(raw).collect()}
    both = raw.union(relisted(chosen, "-x", "annonces_2024-12-30-1-1-1-1.csv", "Agence X")).union(relisted(chosen, "-y", "annonces_2024-12-30-1-1-1-2.csv", "Agence Y"))
    found = {r.listing: r for r in matching.match_same_homes(both).collect()}
    assert len(found) == len(before) + 2 * len(links)
    last = {r.listing: r for r in matching.listing_traits(raw).collect()}
    for link in links & last.keys():
        home = found[link]
        assert home.home_id == found[link + "-x"].home_id == found[link + "-y"].home_id
        assert home.home_listings >= 3 and home.home_agencies >= 2
    copies = {link + x for link in links for x in ("", "-x", "-y")}
    assert all(r.home_listings == 1 for name, r in found.items() if name not in copies and before[name] == name)


def test_rows_that_say_too_little_stay_apart(spark, small_root):
    raw = read_table(spark, small_root, "listing_export")
    bare = raw.limit(3).select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name not in ("export_file", "exported_at", "seq", "type_bien", "ville") else F.col(f.name) for f in raw.schema])
    found = matching.match_same_homes(bare).collect()
    assert len(found) == 3 and all(r.home_id == r.listing and r.home_listings == 1 for r in found)
    assert matching.match_same_homes(raw.limit(0)).count() == 0


def test_candidates_hold_every_close_pair(spark, odd_root):
    traits = matching.listing_traits(read_table(spark, odd_root, "listing_export")).withColumn("town", F.substring("town", 1, 2))
    rows = traits.withColumnRenamed("listing", "profile").select("profile", *matching.PLACE, *matching.TRAITS).checkpoint()
    found = {(r.a.profile, r.b.profile) for r in matching.candidates(rows).collect()}
    rows = sorted(rows.collect())
    same = lambda a, b, *names: all(a[n] is not None and a[n] == b[n] for n in names)
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if same(a, b, "kind", "town"):
                close = same(a, b, "rooms") and None not in (a.area, b.area, a.price, b.price) and abs(a.area - b.area) <= 1 \
                    and abs(a.price - b.price) <= 0.05 * max(a.price, b.price)
                assert (a.profile, b.profile) in found or not (close or same(a, b, "certified", "energy"))


def test_connected_equals_plain_search(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(160)] + [(i, i + 1) for i in range(1000, 1040)] + [(7, 7)]
    root = {x: x for pair in links for x in pair}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = matching.connected(spark.createDataFrame(links, "a bigint, b bigint"))
    assert {r.node: r.root for r in found.collect()} == root
