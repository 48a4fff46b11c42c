"""URL allow and block rules, carried over to other addresses of the same page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.graph import components
from crashlens.llm.storage import written

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, _CAPITALS, _SMALL)


def url_path(url: Column) -> Column:
    """What follows the host up to a query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def url_address(url: Column) -> Column:
    """Host, path and query of a url: what tells one page from another."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^?#]*(\?[^#]*)", 1)
    return F.concat(url_host(url), url_path(url), query)


def canonical_address(url: Column) -> Column:
    """The address that a site's own variants lead to: no www or mobile host, index page or last slash."""
    path = F.regexp_replace(F.regexp_replace(url_path(url), r"(/index)?\.html?$", ""), "/+$", "")
    host = F.regexp_replace(url_host(url), r"^(www|m)\.(?=[^.]+\.)", "")
    return F.concat(host, path, F.regexp_extract(url_address(url), r"(?s)\?.*", 0))


def resolved_url(link: Column, page: Column) -> Column:
    """The url that a page's link leads to, relative links included; null for one that is no web address."""
    site, path = F.concat(F.lit("http://"), url_host(page)), url_path(page)
    folder = F.regexp_extract(path, r"(?s)^.*/", 0)
    near = (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(site, link))
        .when(link.startswith("?"), F.concat(site, path, link))
        .when(link.startswith("#") | (link == ""), F.lit(None))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), link))
    )
    # "." and ".." name the folder itself and the one above.
    steps = F.split(url_path(near), "/")
    ends_open = F.when(F.element_at(steps, -1).isin(".", ".."), F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
    kept = F.aggregate(
        steps, F.array().cast("array<string>"),
        lambda above, step: F.when(step == "..", F.slice(above, F.lit(1), F.greatest(F.size(above) - 1, F.lit(1))))
        .when(step == ".", above).otherwise(F.concat(above, F.array(step))),
    )
    query = F.regexp_extract(url_address(near), r"(?s)\?.*", 0)
    return F.concat(F.lit("http://"), url_host(near), F.array_join(F.concat(kept, ends_open), "/"), query)


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(source, target) addresses that the pages declare equal.

    These are each page's canonical link and immediate redirect, and the
    canonical form of its own address.  Addresses keep their query, since it
    can tell pages apart.
    """
    html, url = F.coalesce(html_col, F.lit("")), F.col(url_col)
    link = F.regexp_extract(html, r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", 0)
    canonical = F.regexp_extract(link, r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    meta = F.regexp_extract(html, r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*>""", 0)
    refresh = F.regexp_extract(meta, r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    # Each link is a column of its own, so that the page is searched once however often the link is used.
    found = pages.select(url.alias("page"), *[F.replace(x, F.lit("&amp;"), F.lit("&")).alias(n) for n, x in (("canonical", canonical), ("refresh", refresh))])
    page = F.col("page")
    targets = [F.when(F.col(n) != "", url_address(resolved_url(F.col(n), page))) for n in ("canonical", "refresh")]
    links = found.select(url_address(page).alias("source"), F.explode(F.array_distinct(F.array(*targets, canonical_address(page)))).alias("target"))
    return links.where("source != '' and target != '' and source != target")


def judge_urls(
    pages: DataFrame, rules: DataFrame, links: DataFrame, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """Allow or block each page by the longest rule that fits, else by its other addresses.

    ``rules`` has (host, path, verdict).  A rule fits its host and all
    subdomains where the path begins with the rule's; of two rules of one
    length the one with the longer host wins.  ``links`` has (source, target)
    addresses, host, path and query joined, that stand for one page.  An address
    without a rule is blocked when links connect it, over any number of
    steps, with an address that a rule blocks, be it among ``pages`` or not; a
    rule that allows an address always outranks that.  All else is allowed, a null url too.

    Returns (id, host, path, rule, verdict), one row for each row of
    ``pages``.  Other columns are ignored.
    """
    url = F.col(url_col)
    seen = pages.select(
        F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"), url_address(url).alias("address")
    )
    links = written(links.select("source", "target"), "address_links")
    ends = links.select(F.explode(F.array("source", "target")).alias("node")).where("node is not null").distinct().select(
        "node", F.regexp_extract("node", "^[^/?]*", 0).alias("host"), F.regexp_extract("node", r"(?s)^[^/?]*(/[^?]*)", 1).alias("path")
    )
    ruled = written(_fitting_rules(seen.select("host", "path").union(ends.select("host", "path")).distinct(), rules), "ruled_addresses")

    linked = components(links, "source", "target").withColumnRenamed("component", "group")
    blocked = ends.join(ruled.where("verdict = 'block'"), ["host", "path"]).select("node")
    blocked_groups = linked.join(blocked, "node").select("group").distinct()
    aliases = linked.join(blocked_groups, "group", "left_semi").select(F.col("node").alias("address"), F.lit(True).alias("alias"))
    return (
        seen.join(ruled, ["host", "path"], "left")
        .join(aliases, "address", "left")
        .select(
            F.col("id").alias(id_col), "host", "path", "rule",
            F.coalesce("verdict", F.when(F.col("alias"), "block").otherwise("allow")).alias("verdict"),
        )
    )


def _fitting_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, verdict) of the addresses that a rule fits."""
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rules = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    length = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"))
    best = F.max_by(F.struct("rule_host", "rule_path", "verdict"), length)
    return (
        addresses.select("host", "path", F.explode(above).alias("rule_host")).join(rules, "rule_host")
        .where(F.col("path").startswith(F.col("rule_path")))
        .groupBy("host", "path").agg(best.alias("best"))
        .select("host", "path", F.concat("best.rule_host", "best.rule_path").alias("rule"), "best.verdict")
    )
