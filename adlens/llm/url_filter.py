"""Allow and block decisions for web pages, shared by all addresses of one page.

A page is often reached by several addresses: redirects and canonical links
say so. A block rule written for one of them should hold for the others too,
unless a rule allows one of them explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.components import connected_components

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent\s*=\s*["']?[^"'>]*?url\s*=\s*["']?([^"'\s>]+)"""
AMPERSAND = "(?i)&(amp|#38|#x26);"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end; A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def _without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` steps carried out; none leads above the host."""
    steps = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    kept = lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).when(step == ".", done).otherwise(F.concat(done, F.array(step)))
    return F.array_join(F.aggregate(F.slice(steps, 2, F.size(steps)), F.array(F.lit("")), kept), "/")


def page_links(pages: DataFrame) -> DataFrame:
    """(a, b): each page's url and the address its html redirects to or names as canonical.

    Relative targets are taken from the page's own host and folder. Targets
    that are no web addresses, such as mail addresses, are left out.
    """
    target = F.explode(F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1)))
    found = pages.where(F.col("html").rlike("(?i)canonical|refresh")).select("url", target.alias("target"))
    found = found.withColumn("target", F.regexp_replace("target", AMPERSAND, "&")).where("target <> ''")
    scheme, host = F.regexp_extract("url", "^([^:/?#]*:)//", 1), F.regexp_extract("url", "^([^:/?#]*://[^/?#]*)", 1)
    own, path, rest = path_of(F.col("url")), F.regexp_extract("target", "^[^?#]*", 0), F.regexp_extract("target", "[?#].*$", 0)
    folder = F.concat(F.lit("/"), F.regexp_extract(own, "(?s)^/(.*/)", 1))
    whole = (
        F.when(F.col("target").rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.col("target"))
        .when(F.col("target").startswith("//"), F.concat(scheme, "target"))
        .when(path == "", F.concat(host, own, rest))
        .otherwise(F.concat(host, _without_dots(F.when(path.startswith("/"), path).otherwise(F.concat(folder, path))), rest))
    )
    return found.select(F.col("url").alias("a"), whole.alias("b")).where(F.col("b").rlike("^[^/?#]*://"))


def matched_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of each distinct url in ``urls``: (url, rule, verdict), urls without one left out.

    A rule (host, path, verdict) fits its host and all hosts below it if the
    url's path starts with the rule's. Each url looks up its host and the
    hosts above it, so the cost does not depend on the number of rules. Of
    equally long rules, allow goes before block.
    """
    labels = F.split("host", r"\.")
    above = F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    asked = urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    known = rules.select(F.col("host").alias("above"), F.col("path").alias("start"), F.col("verdict"))
    fitting = asked.select("url", "path", above.alias("above")).join(known, "above").where(F.col("path").startswith(F.col("start")))
    rule = F.concat("above", "start")
    best = F.max(F.struct(F.length(rule).alias("size"), (F.col("verdict") == "allow").alias("allows"), rule.alias("rule"), "verdict"))
    return fitting.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict")


def judge_pages(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """(page_id, url, host, path, rule, verdict) for each row of ``pages`` (page_id, url, html).

    A page is judged by the longest rule that fits its url. Without one, it is
    blocked if a rule blocks some other address of the same page and no rule
    allows any; otherwise it is allowed. Addresses belong together if chains
    of ``links`` (a, b) join them: by default, the redirects and canonical
    links in ``html``; a crawler's redirect log can be added. A null url has
    no host, path or rule and is allowed. Repeated rows give repeated results.
    """
    groups = connected_components(page_links(pages) if links is None else links)
    urls = pages.select("url").union(groups.select("node")).where("url is not null").distinct()
    direct = matched_rules(urls, rules)
    shared = groups.join(direct, groups.node == direct.url).groupBy("component").agg(
        F.bool_or(F.col("verdict") == "allow").alias("allowed"), F.bool_or(F.col("verdict") == "block").alias("blocked")
    )
    aliases = groups.join(shared.where("blocked and not allowed"), "component").select(F.col("node").alias("url"), F.lit("block").alias("shared"))
    return pages.select("page_id", "url").join(direct, "url", "left").join(aliases, "url", "left").select(
        "page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule",
        F.coalesce("verdict", "shared", F.lit("allow")).alias("verdict"),
    )
