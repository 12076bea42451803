"""Find listings that offer the same home under different links, often from different agencies.

Record matching in four steps.  Each link's last row gives its traits; listings with equal
traits are compared as one.  Candidates share a certificate, or their rooms, area and price.
A pair's score adds up evidence in bits: agreeing on a trait that few listings share weighs
much, disagreeing counts against it, and an unknown trait says nothing.  Pairs above the
threshold are connected into homes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.functions.text import is_blank, to_ascii
from cadastra.operators.listings import with_quantities
from cadastra.operators.ordering import EXPORT_ORDER, keep_last
from cadastra.session import shared_dir

#: Areas agree within one square metre, prices within five percent; the rest agree when equal.
AREA_CELL, PRICE_CELL = 3, 0.1

#: How often two listings of one home agree on a trait that both give.
AGREEMENT = 0.95

#: Emissions follow from energy use, so they would count the same evidence twice.
TRAITS = ("area", "price", "rooms", "bedrooms", "land", "energy", "certified", "floor")
PLACE = ("kind", "town")


def area_cell(area: Column) -> Column:
    return F.floor(area / AREA_CELL)


def price_cell(price: Column) -> Column:
    return F.floor(F.log(price.cast("double")) / PRICE_CELL)


def listing_traits(raw: DataFrame) -> DataFrame:
    """The last row of each link, with the traits that are compared.  Rows without a link are
    listings of their own, named after their file and place in it."""
    name = F.when(~is_blank("lien"), F.col("lien")).otherwise(F.concat_ws("#", "export_file", "seq"))
    known = lambda c: F.when(~is_blank(c), F.trim(c))
    rows = with_quantities(raw).select(
        name.alias("listing"), *EXPORT_ORDER, "lien", "nom_annonceur", F.col("type_bien").alias("kind"),
        F.trim(F.regexp_replace(F.lower(to_ascii("ville")), r"[\s'-]+", " ")).alias("town"),
        F.when(F.col("surf_hab_m2") > 0, F.col("surf_hab_m2")).alias("area"), F.when(F.col("prix") > 0, F.col("prix")).alias("price"),
        F.col("nb_piece").alias("rooms"), F.when(F.col("nb_chambre") > 0, F.col("nb_chambre")).alias("bedrooms"), F.col("surf_terrain_m2").alias("land"),
        F.col("conso_elec").alias("energy"), known("date_bilan_dpe").alias("certified"), known("etage").alias("floor"))
    return keep_last(rows, ["listing"])


def trait_chances(listings: DataFrame) -> dict[str, float]:
    """For each trait, the chance that two listings which both give it agree on it."""
    cells = {"area": area_cell(F.col("area")), "price": price_cell(F.col("price"))}
    values = F.array(*[F.struct(F.lit(t).alias("trait"), cells.get(t, F.col(t)).cast("string").alias("value")) for t in TRAITS])
    counts = listings.select(F.inline(values)).where("value is not null").groupBy("trait", "value").count()
    share = F.col("count").cast("double")
    return {r.trait: r.chance for r in counts.groupBy("trait").agg((F.sum(share * share) / F.pow(F.sum(share), F.lit(2.0))).alias("chance")).collect()}


def evidence(chances: dict[str, float]) -> Column:
    """Bits in favour of columns a.* and b.* describing one home."""
    score = F.lit(0.0)
    for trait in TRAITS:
        a, b = F.col(f"a.{trait}"), F.col(f"b.{trait}")
        agree = {"area": F.abs(a - b) <= 1, "price": F.abs(a - b) <= F.greatest(a, b) * (PRICE_CELL / 2)}.get(trait, a == b)
        chance = F.lit(min(chances.get(trait, AGREEMENT), AGREEMENT))
        score += F.when(a.isNull() | b.isNull(), 0.0).when(agree, F.log2(AGREEMENT / chance)).otherwise(F.log2((1 - AGREEMENT) / (1 - chance)))
    return score


def connected(links: DataFrame) -> DataFrame:
    """Columns node and root for links (a, b): root is the smallest node that node reaches.

    Every round a node takes the smallest root among its neighbours and then that root's own
    root, so that long chains shorten quickly.  Rounds are checkpointed and end when no root changes."""
    shared_dir(links.sparkSession)
    edges = links.select("a", "b").union(links.select("b", "a")).toDF("node", "near").distinct().checkpoint()
    roots = edges.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root")).checkpoint()
    while True:
        near = edges.join(roots.toDF("near", "near_root"), "near").groupBy("node").agg(F.min("near_root").alias("near_root"))
        hooked = roots.join(near, "node").select("node", F.col("root").alias("was"), F.least("root", "near_root").alias("mid"))
        step = hooked.join(roots.toDF("mid", "root"), "mid").select("node", "was", F.least("mid", "root").alias("root")).checkpoint()
        roots = step.select("node", "root")
        if step.where("was <> root").isEmpty():
            return roots


def match_same_homes(raw: DataFrame, margin: float = 7.0) -> DataFrame:
    """One row per listing with its home: home_id is the smallest listing name of the home,
    home_listings and home_agencies count its listings and their different advertisers.

    Only homes of one kind and town match.  The more listings these have, the more evidence a
    pair needs: it must be 2^margin times less likely to agree by chance than one listing among
    them.  Listings without kind, town or enough traits stay homes of their own."""
    shared_dir(raw.sparkSession)
    listings = listing_traits(raw).checkpoint()
    places = listings.where("kind is not null and town <> ''")
    needed = places.groupBy(*PLACE).agg((F.log2(F.count(F.lit(1))) + margin).alias("needed"))
    score = evidence(trait_chances(places))

    traits = F.struct(*PLACE, *TRAITS)
    profiles = places.groupBy(traits.alias("t")).agg(F.min("listing").alias("profile")).select("profile", "t.*").join(needed, list(PLACE)).checkpoint()
    members = places.select("listing", traits.alias("t")).join(profiles.select("profile", "needed", traits.alias("t")), "t")
    # Listings of equal traits are one home if these traits say enough.
    same = members.select(F.col("t").alias("a"), F.col("t").alias("b"), "listing", "profile", "needed").where(score >= F.col("needed")).select("listing", "profile")

    pairs = candidates(profiles).where(score >= F.col("a.needed")).select(F.col("a.profile").alias("a"), F.col("b.profile").alias("b"))
    homes = listings.join(same, "listing", "left").join(connected(pairs).toDF("profile", "root"), "profile", "left") \
        .withColumn("home_id", F.coalesce("root", "profile", "listing"))
    sizes = homes.groupBy("home_id").agg(F.count(F.lit(1)).alias("home_listings"), F.count_distinct("nom_annonceur").alias("home_agencies"))
    return homes.join(sizes, "home_id").select("listing", "export_file", "seq", "lien", "nom_annonceur", "price", "home_id", "home_listings", "home_agencies")


def candidates(profiles: DataFrame) -> DataFrame:
    """Pairs a, b of profiles, a's name before b's, that share their energy certificate, or
    their rooms with an area and a price close by.  A pair may come twice, and more pairs may come."""
    a, b = profiles.alias("a"), profiles.alias("b")
    equal = lambda *columns: [F.col(f"a.{c}") == F.col(f"b.{c}") for c in columns]
    ordered = F.col("a.profile") < F.col("b.profile")
    certified = a.join(b, [*equal(*PLACE, "certified", "energy"), ordered])

    area, price = F.col("area"), F.col("price").cast("double")
    dealt = profiles.where("price is not null").withColumn("_area", F.explode(F.sequence(area_cell(area - 1), area_cell(area + 1)))) \
        .withColumn("_price", F.explode(F.sequence(price_cell(price * (1 - PRICE_CELL / 2)), price_cell(price / (1 - PRICE_CELL / 2)))))
    own = profiles.withColumns({"_area": area_cell(area), "_price": price_cell(price)})
    close = dealt.alias("a").join(own.alias("b"), [*equal(*PLACE, "rooms", "_area", "_price"), ordered])
    columns = [F.struct(*[F.col(f"{side}.{c}") for c in profiles.columns]).alias(side) for side in ("a", "b")]
    return certified.select(*columns).union(close.select(*columns))
