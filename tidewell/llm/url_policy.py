"""Allow and block decisions for web addresses, carried over to their aliases.

A rule names a host and the start of a path and holds for the host's subdomains too; the longest
rule that fits an address decides.  Addresses that no rule fits take part in redirects, canonical
links and spellings of the same address: where any address of such a group is blocked, its
aliases without a rule of their own are blocked as well.  An explicit allow always stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.components import connected_components
from tidewell.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

RULES = "host string, path string, verdict string"

_CANONICAL = r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
_REFRESH = r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
_HREF = r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)"""
_BASE = r"""(?is)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_TARGET = r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)"""


def host(url: Column | str) -> Column:
    """What follows the first ``://``, in lower case; empty without one."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path(url: Column | str) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def same_address(url: str) -> Column:
    """One spelling for addresses that servers answer alike: http for https, host in lower case,
    no fragment and no slash at the end.  NULL where there is no ``://``."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    plain = F.concat(F.lit("http://"), host(url), F.rtrim(path(url), F.lit("/")), query)
    return F.when(F.contains(url, F.lit("://")), plain)


def _without_dots(place: Column) -> Column:
    """An absolute path whose ``.`` and ``..`` segments are followed."""

    def step(done: Column, part: Column) -> Column:
        up = F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(part == "..", up).when(part == ".", done).otherwise(F.concat(done, F.array(part)))

    parts = F.split(F.regexp_replace(place, r"/(\.\.?)$", "/$1/"), "/")
    followed = F.array_join(F.aggregate(parts, F.array().cast("array<string>"), step), "/")
    return F.when(F.rlike(place, F.lit(r"/\.\.?(/|$)")), followed).otherwise(place)


def resolved(base: str, target: str) -> Column:
    """The full address that a link to ``target`` has on a page at ``base``; NULL if there is none."""
    base, target = F.col(base), F.col(target)
    origin, scheme = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0), F.regexp_extract(base, r"(?s)^(.*?:)//", 1)
    place, rest = F.regexp_extract(target, r"(?s)^[^?#]*", 0), F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.regexp_extract(path(base), r"(?s)^.*/", 0)
    inside = F.concat(F.when(folder == "", "/").otherwise(folder), place)
    whole = F.when(F.startswith(place, F.lit("/")), place).when(place == "", path(base)).otherwise(inside)
    return (
        F.when(F.rlike(target, F.lit(r"^[A-Za-z][A-Za-z0-9+.-]*:")), target)
        .when((target == "") | (origin == ""), None)
        .when(F.startswith(target, F.lit("#")), base)
        .when(F.startswith(target, F.lit("//")), F.concat(scheme, target))
        .otherwise(F.concat(origin, _without_dots(whole), rest))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """Redirects and canonical links that ``pages(url, html)`` declare: a, b.  Relative targets
    start from the page's address, or from the base that the page names."""
    tag = F.regexp_extract("html", _CANONICAL, 0), F.regexp_extract("html", _REFRESH, 0)
    targets = F.array(F.regexp_extract(tag[0], _HREF, 1), F.regexp_extract(tag[1], _TARGET, 1))
    base = F.regexp_extract("html", _BASE, 1).alias("base")
    links = pages.where("url is not null").select(F.col("url").alias("a"), base, F.explode(targets).alias("target"))
    links = links.where("target <> ''").withColumn("base", F.coalesce(resolved("a", "base"), "a"))
    return links.select("a", resolved("base", "target").alias("b")).where(F.contains("b", F.lit("://")))


def apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls(url, ...)`` with the longest rule that fits each: host, path, rule and verdict are added.

    Hosts are matched by equality of their suffixes, one row for each level of the name; of two
    equally long rules an allow wins.
    """
    parts = urls.withColumns({"host": host("url"), "path": path("url")})
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = parts.select("host").distinct().select("host", F.explode(suffixes).alias("suffix"))
    own = rules.select(
        F.col("host").alias("suffix"),
        F.struct(
            F.char_length(F.concat("host", "path")).alias("size"),
            (F.col("verdict") == "allow").alias("allow"),
            F.concat("host", "path").alias("rule"),
            F.col("path").alias("start"),
            "verdict",
        ).alias("fit"),
    )
    by_host = hosts.join(own, "suffix").groupBy("host").agg(F.collect_list("fit").alias("fits"))
    fit = F.array_max(F.filter("fits", lambda rule: F.startswith("path", rule["start"])))
    judged = parts.join(by_host, "host", "left").withColumn("fit", fit)
    return judged.select(*urls.columns, "host", "path", "fit.rule", "fit.verdict")


def judge_urls(urls: DataFrame, links: DataFrame, rules: DataFrame) -> DataFrame:
    """Verdict for each distinct address of ``urls(url)``: url, host, path, rule, verdict.

    ``links(a, b)`` say that two addresses lead to the same page.  An address that no rule fits
    is blocked if an alias is, and else allowed.  A NULL url has an empty host and path and is
    allowed.

    Spellings of an address are one node of the graph, so only redirects and canonical links
    between different addresses are edges.
    """
    urls = urls.select("url", F.lit(True).alias("asked"))
    ends = links.select(F.explode(F.array("a", "b")).alias("url"), F.lit(False).alias("asked"))
    known = urls.unionByName(ends).groupBy("url").agg(F.max("asked").alias("asked"))
    judged = stored(apply_rules(known.withColumn("node", same_address("url")), rules), "judged-urls")
    groups = connected_components(links.select(same_address("a").alias("a"), same_address("b").alias("b")))
    judged = judged.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    blocked = judged.where("verdict = 'block'").select("group", F.lit("block").alias("by_alias")).distinct()
    verdict = F.coalesce("verdict", "by_alias", F.lit("allow")).alias("verdict")
    return judged.where("asked").join(blocked, "group", "left").select("url", "host", "path", "rule", verdict)
