"""Allow and block rules for web pages, carried over to pages that lead to one another."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..operators.components import components
from ..session import stored

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """Holds for the host and all its subdomains, where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"
CANONICAL_TAG = r"""(?is)(<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>)"""
REFRESH_TAG = r"""(?is)(<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>)"""
LINK_TARGET = r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH_TARGET = r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)"""


def address_parts(url: Column) -> tuple[Column, Column, Column]:
    """Lower-cased host, path and query; all empty for null and for a URL without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, ADDRESS, n), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2), part(3)


def longest_rule(host: Column, path: Column, rules: tuple[UrlRule, ...] = RULES) -> Column:
    """``(rule, verdict)`` of the longest fitting rule, or null; of equally long rules the one with the longer host."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def without_dots(address: Column) -> Column:
    """An address from its path on, with the steps ``.`` and ``..`` of the path taken."""
    path = F.regexp_replace(F.regexp_extract(address, r"(?s)^([^?#]*)", 1), r"/(\.\.?)$", "/$1/")
    step = lambda done, name: (
        F.when(name == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))).when(name == ".", done).otherwise(F.concat(done, F.array(name)))
    )
    steps = F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), step)
    return F.concat(F.array_join(steps, "/"), F.regexp_extract(address, r"(?s)^[^?#]*(.*)$", 1))


def full_address(link: Column, host: Column, path: Column) -> Column:
    """The full URL of a link on a page, or null if it is empty or leads to no web address."""
    link = F.replace(link, F.lit("&amp;"), F.lit("&"))
    on_host = lambda address: F.concat(F.lit("http://"), host, without_dots(address))
    folder = F.when(path.contains("/"), F.regexp_replace(path, "[^/]*$", "")).otherwise(F.lit("/"))
    return (
        F.when((link == "") | link.startswith("#"), F.lit(None))
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), on_host(link))
        .when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(link.contains("://"), link))
        .when(link.startswith("?"), on_host(F.concat(path, link)))
        .otherwise(on_host(F.concat(folder, link)))
    )


def link_targets(html: Column, host: Column, path: Column) -> Column:
    """The full URLs that a page names as its canonical address and redirects to, as far as it does."""
    canonical = F.regexp_extract(F.regexp_extract(html, CANONICAL_TAG, 1), LINK_TARGET, 1)
    redirect = F.regexp_extract(F.regexp_extract(html, REFRESH_TAG, 1), REFRESH_TARGET, 1)
    return F.array_compact(F.array(full_address(canonical, host, path), full_address(redirect, host, path)))


def judge_pages(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    The longest fitting rule decides. Pages without a rule follow the
    addresses that redirects and canonical links connect them with, in any
    number of steps: one that a rule allows lets the page pass, else one that
    a rule blocks blocks it. All other pages pass. An address is host, path
    and query; pages with the same address are judged alike, and linked
    addresses count even if they are no rows of ``pages``.
    """
    host, path, query = address_parts(F.col("url"))
    own = pages.select("page_id", host.alias("host"), path.alias("path"), query.alias("query"), "html")
    address = lambda url: F.struct(*[part.alias(name) for part, name in zip(address_parts(url), ("host", "path", "query"))])
    known = stored(
        own.select(
            "page_id", F.struct("host", "path", "query").alias("address"),
            F.transform(link_targets(F.col("html"), F.col("host"), F.col("path")), address).alias("targets"),
        ),
        "page_links",
    )
    name = lambda at: F.concat(at["host"], at["path"], at["query"])
    # Pages without an address share nothing, so their links say nothing about one another.
    links = known.select("address", F.explode("targets").alias("target")).where((name(F.col("address")) != "") & (name(F.col("target")) != ""))
    groups = components(links.select(name(F.col("address")).alias("a"), name(F.col("target")).alias("b")), "a", "b")
    ends = links.select(F.explode(F.array("address", "target")).alias("at")).distinct()
    verdict = longest_rule(F.col("at.host"), F.col("at.path"), rules)["verdict"]
    ruled = ends.select(name(F.col("at")).alias("node"), verdict.alias("verdict")).where("verdict IS NOT NULL")
    # "allow" comes before "block", so the least verdict of a group is the one that counts.
    decided = groups.join(ruled, "node").groupBy("component").agg(F.min("verdict").alias("shared"))
    followed = groups.join(decided, "component").select("node", "shared")
    judged = known.select("page_id", "address", name(F.col("address")).alias("node"), longest_rule(F.col("address.host"), F.col("address.path"), rules).alias("own"))
    return judged.join(followed, "node", "left").select(
        "page_id", "address.host", "address.path", "own.rule", F.coalesce("own.verdict", "shared", F.lit(ALLOW)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages the URL rules allow or block."""
    return judge_pages(read_table(spark, sf_dir, "pages"))
