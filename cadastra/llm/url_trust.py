"""Judging pages by url rules and, where none fits, by the link graph between hosts.

Trust flows from the hosts of allowed pages along links; distrust flows from the hosts of
blocked pages against them, to those that link there.  Both are personalised PageRanks.
A host whose distrust exceeds its trust is blocked.  All steps are Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.llm.text import stored

Rule = tuple[str, str, str]  # verdict (allow or block), host, path

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first '://' and the next '/', '?', '#' or the end, A-Z in
    lower case; empty for null and for texts without '://'."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to '?', '#' or the end; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule, as a struct of rule and verdict, whose host is the url's or a parent
    of it and with whose path the url's begins; null if none fits."""
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    fits = lambda h, p: ((host == h) | host.endswith(f".{h}")) & path.startswith(p)
    return F.coalesce(*(F.when(fits(h, p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for v, h, p in ordered),
                      F.lit(None).cast("struct<rule:string,verdict:string>"))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts, with their number: source, target, links.
    pages: host and html.  Links within a host carry nothing between hosts."""
    targets = F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1))
    links = pages.select(F.col("host").alias("source"), targets.alias("target"))
    return (links.select("source", F.translate("target", _UPPER, _LOWER).alias("target"))
            .where("source <> target and source <> ''").groupBy("source", "target").agg(F.count(F.lit(1)).alias("links")))


def propagate(links: DataFrame, seeds: DataFrame, damping: float = 0.85, least: float = 1e-3) -> DataFrame:
    """Trust and distrust of every host that any reaches: host, trust, distrust.

    links: source, target, links.  seeds: host, trusted and blocked, its pages of each kind.
    A host keeps 1 - damping of what arrives and passes the rest on by link counts.  It
    ends when less than `least` of all trust or distrust is still on its way; a damping
    below 1 makes sure of that."""
    ways = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("next"), "links").union(
        links.select(F.lit("distrust"), "target", "source", "links"))
    out = ways.groupBy("kind", "host").agg(F.sum("links").alias("all"))
    ways = stored(ways.join(out, ["kind", "host"]).select("kind", "host", "next", (F.col("links") / F.col("all")).alias("part")), "host_links")
    total = seeds.agg(F.sum("trusted").alias("t"), F.sum("blocked").alias("b")).first()
    moving = seeds.select("host", F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), (F.col("trusted") / float(total["t"] or 1)).alias("mass")),
        F.struct(F.lit("distrust").alias("kind"), (F.col("blocked") / float(total["b"] or 1)).alias("mass")))).alias("s"))
    moving = stored(moving.select("s.kind", "host", "s.mass").where("mass > 0"), "host_trust")
    arrived = [moving]
    while (moving.agg(F.sum("mass")).first()[0] or 0.0) >= least:
        moving = stored(moving.join(ways, ["kind", "host"]).groupBy("kind", F.col("next").alias("host"))
                        .agg((damping * F.sum(F.col("mass") * F.col("part"))).alias("mass")), "host_trust")
        arrived.append(moving)
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("mass"))), F.lit(0.0)) * (1 - damping)
    return reduce(DataFrame.union, arrived).groupBy("host").agg(of("trust").alias("trust"), of("distrust").alias("distrust"))


def judge_pages(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                tolerance: float = 1.0) -> DataFrame:
    """Judge every page: page_id, host, path, rule, verdict, trust and distrust.

    The fitting rule's verdict holds.  Pages without one are blocked if their host's distrust
    exceeds `tolerance` times its trust; hosts that neither reaches are allowed.  Pages
    without a url count as a host of their own, which has no links."""
    read = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"), F.col(html_col).alias("html"))
    ruled = read.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    seeds = ruled.groupBy("host").agg(F.count_if(F.col("match.verdict") == "allow").alias("trusted"), F.count_if(F.col("match.verdict") == "block").alias("blocked"))
    hosts = stored(propagate(host_links(read), seeds), "host_verdicts")
    judged = ruled.drop("html").join(hosts, "host", "left").fillna(0.0, ["trust", "distrust"])
    by_host = F.when(F.col("distrust") > tolerance * F.col("trust"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "match.rule", F.coalesce("match.verdict", by_host).alias("verdict"), "trust", "distrust")
