"""Values at the edge of what a rule accepts.  All inputs are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from cadastra.functions.text import postal_code_text, to_ascii
from cadastra.operators import pages as P
from cadastra.operators.listings import normalize_advertiser_town
from cadastra.operators.pages import column_names
from cadastra.operators.registry import read_registry_file
from cadastra.plans import jobs
from cadastra.session import job_dir


def _texts(spark, column, values):
    rows = spark.createDataFrame(list(enumerate(values)), "i int, t string").select("i", column("t").alias("v")).orderBy("i")
    return [r.v for r in rows.collect()]


def test_postal_codes_of_more_than_five_digits_are_null(spark):
    assert _texts(spark, postal_code_text, ["35000.0", "1000", "350001", "2e9", "-5", None]) == ["35000", "01000", None, None, None, None]


def test_accents_of_all_latin_letters(spark):
    assert _texts(spark, to_ascii, ["Nguyễn", "Ploieștș", "été", "Œuvre"]) == ["Nguyen", "Ploiests", "ete", "OEuvre"]


def test_labels_that_share_a_column_name_are_numbered():
    assert column_names(["Balcon / Terrasse", "Balcon - Terrasse", "Page id"]) == ["balcon_terrasse", "balcon_terrasse_2", "page_id_2"]


def test_sale_stream_reads_a_file_and_a_folder_alike(spark, small_root):
    root = job_dir(spark, "sale_folder")
    spark.read.parquet(f"{small_root}/land_sale_feature.parquet").repartition(3).write.parquet(f"{root}/land_sale_feature.parquet")
    rows = [sorted(map(str, jobs.stream_sales_by_year_job(spark, r).select("code_insee", "anneemut", "n", F.round("value_sum", 2)).collect()))
            for r in (small_root, root)]
    assert rows[0] and rows[0] == rows[1]


# A made-up detail page with elements inside elements.
NESTED_PAGE = """<meta property="og:title" content="Vente maison &agrave; Rosnac (35000)">
<div class="txt_annonceauto txt_annoncetrunc">un <div>deux</div> trois&nbsp;l&rsquo;&#233;t&#xE9;</div>
<div class="prixactionalerte-box"><div>250 000 &euro;</div></div>
<ul class="crit-alignbloc"><li class="nbp">100 pi&egrave;ces<li class="surf">72 m2</li><li>12 chambres</li>
<li>Ext&eacute;rieur <span>Terrain : 450 m2</span></li><li>G&eacute;n&eacute;ral <span>Etage : 2</span><span>Chauffage : gaz</span></li>
<li>R&eacute;f. annonce <span>A-1</span></li><li>Parking</li></ul>
<div class="blocannonceur_linklist"><div>x</div><a href="https://a.example.net/agence-sainte-hees-35000-7">y</a></div>
<div class="DPE_greyPadd"><div>x</div><div class="DPE_ng_flex"><div>y</div><span class="NoteActive">C</span></div></div>"""


def test_pages_are_read_as_their_elements_nest(spark):
    pages = spark.createDataFrame([(1, "u", NESTED_PAGE, None, None), (2, "u", None, None, None), (3, "u", NESTED_PAGE, 404, None)],
                                  "page_id long, url string, html string, http_status int, fetched_at timestamp")
    (row,) = P.extract_listing_pages(pages).collect()
    assert (row.title, row.long_description, row.prix) == ("Vente maison à Rosnac (35000)", "un deux trois l’été", "250 000 €")
    assert (row.nombre_pieces, row.nombre_chambres, row.surface_habitable, row.surface_terrain) == ("100", "12", "72 m2", "450m2")
    assert (row.etage, row.chauffage, row.ref_annonce, row.parking, row.jardin) == ("2", "gaz", "A-1", 1, 0)
    assert (row.ville_annonceur, row.etiquette_dpe, row.ville, row.code_postal) == ("hees", "C", "Rosnac", "35000")
    criteria = {r.page_id: r for r in P.extract_criteria(pages).collect()}
    assert criteria[1].general == {"Etage": "2", "Chauffage": "gaz"} and criteria[1].flags == ["Parking"]
    assert criteria[2].nombre_pieces is None and criteria[2].flags == []


def test_links_are_resolved_as_a_browser_does(spark):
    base = "https://annonces.example.net/immobilier/vente/rosnac/"
    html = """<a href="../acrou/maison/1;">a</a><a href="#top">b</a><a data-href="x/2">c</a><!-- <a href="x/3">d</a> --><a href="?page=3">e</a>"""
    pages = spark.createDataFrame([(1, base + "page-2", html)], "page_id long, url string, html string")
    assert sorted(r.url for r in P.page_links(pages).collect()) == [
        "https://annonces.example.net/immobilier/vente/acrou/maison/1;", base + "page-2#top", base + "page-2?page=3"]


def test_towns_come_from_the_listings_own_link(spark):
    links = ["https://a.example.net/agence-hees-35000-1", "https://a.example.net/agence-sainte-hees-35000-2", "short-link", None]
    raw = spark.createDataFrame([("f", i, "n", x) for i, x in enumerate(links)], "export_file string, seq long, nom_annonceur string, lien_annonceur string")
    assert [r.town for r in normalize_advertiser_town(raw).orderBy("seq").collect()] == ["hees", "sainte-hees", None, None]
    assert [r.town for r in normalize_advertiser_town(raw, {"hees": "x"}).orderBy("seq").collect()] == ["x", "x", None, None]


def test_registry_file_keeps_codes_accents_and_quoted_breaks(spark, tmp_path):
    path = str(tmp_path / "registry.csv")
    # Made-up rows of the official file.
    text = ('#Code_commune_INSEE;Nom_de_la_commune;Code_postal;Libellé_d_acheminement;Ligne_5;coordonnees_gps\r\n'
            '2A004; ÉTEL ;01000;"A;""B""\nC";;48.5, -1.5\r\n01001;X;00100;  ;L5;nowhere\r\n')
    with open(path, "w", encoding="latin-1", newline="") as f:
        f.write(text)
    rows = [tuple(r)[:5] + (r.point and tuple(r.point),) for r in read_registry_file(spark, path).collect()]
    assert rows == [("2A004", "ÉTEL", "01000", 'A;"B"\nC', None, (48.5, -1.5)), ("01001", "X", "00100", None, "L5", None)]


def test_pages_are_read_once(spark, capsys):
    from cadastra.operators import pages
    pages.extract_listing_pages(spark.range(3).selectExpr("id as page_id", "'' as url", "string(id) as html", "timestamp_ntz'2024-01-01' as fetched_at", "200 as http_status")).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
