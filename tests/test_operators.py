"""Unit tests of the operators on small rows built here, odd rows included
(NULL keys, repeated rows, a hot key, impossible dates, malformed text).
Listing names, links and prices below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadastra.functions.text import integer_text, parse_day_first_time
from cadastra.operators import listings as L
from cadastra.operators import model as M
from cadastra.operators import pages as P
from cadastra.operators.ordering import assign_dense_ids, keep_first, keep_last
from cadastra.sources import snapshots as N
from cadastra.session import job_dir


# ------------------------------------------------------------------ ordering
def test_keep_first_and_last_treat_nulls_as_equal(spark):
    rows = [("a", None, 3), ("a", None, 1), ("a", None, 2), (None, None, 5), (None, None, 4), ("b", 1, 9)]
    df = spark.createDataFrame(rows, "k1 string, k2 int, o int")
    first = {(r.k1, r.k2): r.o for r in keep_first(df, ["k1", "k2"], ["o"]).collect()}
    last = {(r.k1, r.k2): r.o for r in keep_last(df, ["k1", "k2"], ["o"]).collect()}
    assert first == {("a", None): 1, (None, None): 4, ("b", 1): 9}
    assert last == {("a", None): 3, (None, None): 5, ("b", 1): 9}


def test_dense_ids_are_gap_free_and_independent_of_partitioning(spark):
    rnd = random.Random(7)
    rows = [(f"f{rnd.randint(0, 50)}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "export_file string, seq long")
    expected = {(f, s): i for i, (f, s) in enumerate(sorted(rows))}
    for parts in (1, 3, 13):
        got = assign_dense_ids(df.repartition(parts), ["export_file", "seq"], "id", partitions=parts + 2).collect()
        assert {(r.export_file, r.seq): r.id for r in got} == expected


def test_dense_ids_stay_gap_free_when_written_with_payload(spark):
    # The counting pass reads only the order columns while the written rows carry
    # a payload, so the two passes plan different range shuffles.
    rnd = random.Random(3)
    rows = [(f"f{rnd.randint(0, 300)}", i, "x" * rnd.randint(0, 50)) for i in range(20000)]
    df = spark.createDataFrame(rows, "export_file string, seq long, payload string").repartition(6)
    path = job_dir(spark, "dense_ids_test") + "/ids"
    assign_dense_ids(df, ["export_file", "seq"], "id", partitions=8).write.parquet(path)
    got = {(r.export_file, r.seq): r.id for r in spark.read.parquet(path).collect()}
    assert got == {(f, s): i for i, (f, s, _) in enumerate(sorted(rows))}


def test_dense_ids_start_offset(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "o int")
    ids = sorted(r.id for r in assign_dense_ids(df, ["o"], "id", start=100).collect())
    assert ids == list(range(100, 110))


# ---------------------------------------------------------------- listings
@pytest.mark.parametrize("text, want", [
    ("250 000 €", 250000), ("250 000 €", 250000), ("199 000 €*", None), ("250 000 € HAI", None),
    ("72 m2 environ", 72), ("65 m2 Loi Carrez", 65), ("450m2environ", 450), ("145 kWh/m².an", 145),
    ("12 kgCO2/m².an", 12), ("\t", None), (None, None), ("-5", -5), ("abc", None),
])
def test_integer_text(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(integer_text("t").alias("v")).first().v == want


@pytest.mark.parametrize("text, want", [
    ("02/03/2025 à 09:05", dt.datetime(2025, 3, 2, 9, 5)),
    ("2/3/2025 à 9:05:07", dt.datetime(2025, 3, 2, 9, 5, 7)),
    ("02/03/2025", dt.datetime(2025, 3, 2)),
    ("31/02/2025 à 10:00", None), ("2025-03-02", None), ("", None), (None, None),
])
def test_day_first_update_time(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_day_first_time("t").alias("v")).first().v == want


def test_agency_resolution(spark):
    # Advertiser names are made up for the test.
    names = ["KERIMMO Jean Dupont", "IMMOLIA LOGIA Anne*", "LOGIA", "Agence Bellevue",
             "Marie Martin*", "  Agence du Parc  ", None]
    df = spark.createDataFrame([(f"f{i}", i, n) for i, n in enumerate(names)],
                               "export_file string, seq long, nom_annonceur string")
    got = {r.seq: (r.agence, r.nom_contact) for r in L.resolve_agency(df).collect()}
    assert got == {
        0: ("KERIMMO", "Jean Dupont"),
        1: ("LOGIA", "IMMOLIA  Anne"),
        2: ("LOGIA", ""),
        3: ("Agence Bellevue", "NC"),
        4: ("Marie Martin*", "Marie Martin"),
        5: ("Agence du Parc", "NC"),
    }


def test_title_location(spark):
    titles = ["Vente maison à Rosnac (35000)", "Vente appartement à Saint-Brieuc-la-Forêt (22000)",
              "Vente maison sans lieu", "àVente x à Ville (1", None]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    town, code = L.title_location("title")
    got = [tuple(r) for r in df.select(town, code).collect()]
    assert got == [("Rosnac", "35000"), ("Saint-Brieuc-la-Forêt", "22000"), (None, None), (None, None),
                   (None, None)]


# ------------------------------------------------------------ descriptions
STORE_DDL = ("doc_id string, ref_annonce string, type_bien string, ville string, title string, "
             "short_description string, long_description string, chauffage string, exposition string, "
             "parking int, jardin int, balcon int, ascenseur int, dependance string, proximite int, "
             "date_maj timestamp_ntz")


def _doc(doc_id, ref, ville="Rosnac", parking=0):
    return (doc_id, ref, "maison", ville, "t", "s", "l", "NC", "NC", parking, 0, 0, 0, "NC", 0,
            dt.datetime(2024, 1, 1))


# ------------------------------------------------------------------- model
def test_insert_ignore_adds_new_keys_once(spark):
    target = spark.createDataFrame([(0, "u1", 10), (1, "u2", 20)], "id long, lien string, prix long")
    batch = spark.createDataFrame(
        [("u2", 99, dt.datetime(2024, 1, 2), "f2", 1), ("u3", 30, dt.datetime(2024, 1, 3), "f3", 1),
         ("u3", 31, dt.datetime(2024, 1, 2), "f2", 2), ("u4", 40, dt.datetime(2024, 1, 1), "f1", 1),
         (None, 50, dt.datetime(2024, 1, 1), "f1", 2)],
        "lien string, prix long, exported_at timestamp_ntz, export_file string, seq long")
    once = M.insert_ignore(target, batch, "lien", "id")
    assert sorted(map(tuple, once.collect())) == [(0, "u1", 10), (1, "u2", 20), (2, "u4", 40), (3, "u3", 31)]
    twice = M.insert_ignore(once, batch, "lien", "id")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_constraint_check_reports_broken_rows(spark):
    ville = spark.createDataFrame([(0, "A", "1"), (0, "B", "2")], "id_locale long, nom string, code_postal string")
    agence = spark.createDataFrame([(0, "X", "c", "A", "l", 7)], "id_agence long, nom_agence string, "
                                   "nom_contact string, ville_annonceur string, lien_annonceur string, id_locale long")
    apt = spark.createDataFrame([(0, 0), (1, 5)], "id_appartement long, id_locale long")
    mai = spark.createDataFrame([(0, None)], "id_maison long, id_locale long")
    aa = spark.createDataFrame([(0, 0), (9, 0)], "id_appartement long, id_agence long")
    ma = spark.createDataFrame([(0, 3)], "id_maison long, id_agence long")
    got = {tuple(r) for r in M.check_model_constraints(
        {"ville": ville, "agence": agence, "appartement": apt, "maison": mai,
         "appartement_agence": aa, "maison_agence": ma}).collect()}
    assert ("ville", "unique", "0") in got
    assert ("agence", "foreign_key_ville", "7") in got
    assert ("appartement", "foreign_key_ville", "5") in got
    assert ("maison", "id_locale_not_null", "0") in got
    assert ("appartement_agence", "foreign_key_appartement", "9") in got
    assert ("maison_agence", "foreign_key_agence", "3") in got
    assert len(got) == 6


# ------------------------------------------------------------------- pages
PAGE_HTML = """<html><head><meta property="og:title" content="Vente maison à Rosnac (35000)">
<meta property="og:description" content="Belle&nbsp;maison &amp; jardin"></head><body>
<script>var a = '<a href="/immobilier/vente/rosnac/maison/99;">';</script>
<a href="/immobilier/vente/rosnac/maison/1;">one</a>
<a href='https://annonces.example.net/immobilier/vente/rosnac/appartement/2;'>two</a>
<a href="/immobilier/vente/rosnac/maison/3;?ref=x">three</a>
<a href="https://other.example.org/immobilier/vente/x/4">foreign</a>
<div class="txt_annonceauto txt_annoncetrunc">Une  maison
lumineuse</div>
<p class="ba-nameannonceur"> KERIMMO
  Jean </p><div class="blocannonceur_linklist"><a href="https://annonces.example.net/agence-rosnac-35000-12">x</a></div>
</body></html>"""


def test_page_text_and_links(spark):
    pages = spark.createDataFrame([(1, "https://annonces.example.net/immobilier/vente/rosnac/page-2", PAGE_HTML)],
                                  "page_id long, url string, html string")
    t = P.extract_page_text(pages).first()
    assert t.title == "Vente maison à Rosnac (35000)"
    assert t.short_description == "Belle maison & jardin"
    assert t.long_description == "Une maisonlumineuse"
    a = P.extract_advertiser(pages).first()
    assert a.nom_annonceur == "KERIMMO Jean"
    assert a.lien_annonceur == "https://annonces.example.net/agence-rosnac-35000-12"
    links = {r.url: (r.ad_id, r.kind) for r in P.harvest_ad_links(pages).collect()}
    base = "https://annonces.example.net/immobilier/vente/rosnac/"
    assert links == {base + "maison/1;": ("1", "maison"), base + "appartement/2;": ("2", "appartement")}
    assert P.new_links_per_page(pages).first().new_links == 3


# --------------------------------------------------------- files and exports
def test_snapshot_round_trip_keeps_microseconds(spark):
    archive = job_dir(spark, "snapshot_test")
    links = spark.createDataFrame([("https://a/1;",), ("https://a/2",), ("https://a/2",)], "url string")
    old = dt.datetime(2024, 5, 6, 7, 8, 9, 999999)
    new = dt.datetime(2024, 5, 6, 7, 8, 10, 852)
    N.write_snapshot(links.limit(1), archive, old)
    N.write_snapshot(links, archive, new)
    got = N.latest_snapshot_links(N.read_snapshot_archive(spark, archive)).collect()
    assert sorted(r.url for r in got) == ["https://a/1;", "https://a/2"]
    assert {r.snapshot_ts for r in got} == {new}


def test_snapshot_time_of_unpadded_names(spark):
    names = ["liens_annonces_2025-1-2-3-4-5-852.txt", "liens_annonces_2025-13-2-3-4-5-1.txt", "notes.txt"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.t for r in df.select(N.snapshot_time(F.col("n")).alias("t")).collect()]
    assert got == [dt.datetime(2025, 1, 2, 3, 4, 5, 852), None, None]


def test_discover_flags_in_first_seen_order_and_widen(spark):
    criteria = spark.createDataFrame(
        [(3, ["Jardin", "Parking / Garage"], {"Chauffage": "gaz"}),
         (1, ["Balcon / Terrasse", "Nombre de pièces"], {}),
         (2, ["Parking / Garage", "Balcon / Terrasse"], {"Exposition": "Sud", "Chauffage": "fioul"}),
         (4, None, None)],
        "page_id long, flags array<string>, general map<string,string>")
    flags = [r.flag for r in P.discover_flags(criteria).orderBy("rank").collect()]
    assert flags == ["Balcon / Terrasse", "Parking / Garage", "Jardin"]
    assert P.labels_in_order(P.discover_flags(criteria).orderBy("rank").select("flag"), len(flags)) == flags
    with pytest.raises(ValueError, match="different labels"):
        P.labels_in_order(P.discover_flags(criteria).orderBy("rank").select("flag"), len(flags) - 1)
    wide = {r.page_id: r.asDict() for r in P.widen_attributes(criteria, flags, P.attribute_keys(criteria)).collect()}
    assert list(wide[3]) == ["page_id", "balcon_terrasse", "parking_garage", "jardin", "chauffage", "exposition"]
    assert wide[3]["jardin"] == 1 and wide[1]["jardin"] == 0 and wide[4]["parking_garage"] == 0
    assert wide[2]["exposition"] == "Sud" and wide[1]["chauffage"] is None
