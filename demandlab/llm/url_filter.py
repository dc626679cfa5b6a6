"""URL filtering by host and path rules, carried over to aliases of a page.

Redirects and canonical links say that two URLs name the same page. URLs that
hang together this way form a class, and what the rules say of one of them
holds for those that no rule names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlab.llm.components import connected_components

ALLOW, BLOCK = "allow", "block"
_CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def declared_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """a, b: each page's URL and the absolute URL that its canonical link or refresh redirect names."""
    html, url = F.coalesce(F.col(html_col), F.lit("")), F.col(url_col)
    targets = F.array(*[F.when(html.rlike(f"(?i){word}"), F.regexp_extract(html, pattern, 1))
                        for word, pattern in (("canonical", _CANONICAL), ("refresh", _REFRESH))])
    site = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^(.*?://[^/?#]*)", 1)
    target = F.col("target")
    absolute = (F.when(target.contains("://"), target).when(target.startswith("//"), F.concat(F.regexp_extract("a", r"^([^:]*:)", 1), target))
                .when(target.startswith("/"), F.concat("site", target)))
    return (pages.select(url.alias("a"), site.alias("site"), F.explode(targets).alias("target"))
            .where("target != ''").select("a", absolute.alias("b")).where("a is not null and b is not null and a != b"))


def usual_redirects(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """a, b: each page's URL and the form to which sites commonly redirect it.

    That is https, without ``www.`` or ``m.``, campaign parameters, fragment,
    ``.html`` and a closing slash.
    """
    url = F.col(url_col)
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1), r"(?<=[?&])(utm_[a-z]+|ref)=[^&]*(&|$)", "")
    form = F.concat(F.lit("https://"), F.regexp_replace(host_of(url), r"^(www|m)\.", ""),
                    F.regexp_replace(path_of(url), r"(\.html?|/)$", ""), F.regexp_replace(query, "[?&]$", ""))
    return pages.where(host_of(url) != "").select(url.alias("a"), form.alias("b")).where("a != b")


def match_rules(urls: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """url, rule and verdict of every distinct URL that a rule fits; of several rules the longest.

    ``rules`` has host, path and verdict. A rule fits its host and all
    subdomains if the URL's path starts with the rule's. URLs meet rules by
    equal host endings and path beginnings of the lengths that rules have, so
    a long rule list is joined, not scanned for each URL.
    """
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).distinct().collect()
    if not shapes:
        return urls.select(F.col(url_col).alias("url"), F.lit("").alias("rule"), F.lit("").alias("verdict")).limit(0)
    ending = lambda n: F.substring_index("host", ".", -n)
    beginning = lambda n: F.substring("path", 1, n)
    ways = F.array(*[F.struct(ending(x.labels).alias("host"), beginning(x.length).alias("path")) for x in shapes])
    named = rules.select("host", "path", F.concat("host", "path").alias("rule"), "verdict").where("host != ''")
    return (urls.select(F.col(url_col).alias("url")).where("url is not null").distinct()
            .withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
            .select("url", F.explode(F.array_distinct(ways)).alias("way")).select("url", "way.*")
            .join(named, ["host", "path"])
            .groupBy("url").agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
            .select("url", "best.rule", "best.verdict"))


def filter_urls(pages: DataFrame, rules: DataFrame, links: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    A page's own rule decides. Else its class does: an explicit allow of any
    alias comes before a block of any other, and without either the page is
    allowed. ``links`` has two URLs, a and b, that name the same page; either
    may be absent from ``pages``. Null URLs and those without ``://`` have an
    empty host and path, fit no rule and are allowed. Repeated pages are judged
    alike.
    """
    urls = pages.select(F.col(url_col).alias("url"))
    linked = links.select(F.explode(F.array("a", "b")).alias("url"))
    ruled = match_rules(urls.unionByName(linked), rules).checkpoint()
    members = connected_components(links).select(F.col("node").alias("url"), "component")
    decided = (members.join(ruled, "url").groupBy("component").agg(F.min("verdict").alias("inherited")))  # allow sorts before block
    inherited = members.join(decided, "component").select("url", "inherited")
    own = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    return own.join(ruled, "url", "left").join(inherited, "url", "left").select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule",
        F.coalesce("verdict", "inherited", F.lit(ALLOW)).alias("verdict"))
