"""URL filtering where a decision also reaches a page's aliases.

Explicit rules decide first.  Pages without a rule take the decision of the
pages they are redirect-equivalent to: pages connected by redirects, canonical
links, or addresses that differ only in parts that name the same page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.components import components

RULES = "verdict string, host string, path string"


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; A to Z in lower case."""
    found = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def plain_address(url: str) -> Column:
    """The address without scheme, fragment, tracking parameters and a last slash."""
    short = F.regexp_replace(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    short = F.regexp_replace(short, r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid|ref)=[^&]*&?", "")
    return F.regexp_replace(short, r"/?[?&]*$", "")


def declared_links(pages: DataFrame) -> DataFrame:
    """Links from ``url`` to ``target`` that a page declares: canonical and refresh tags."""
    tags = F.expr(r"regexp_extract_all(html, r'(?is)<(?:link|meta)\b[^>]*>', 0)")
    wanted = pages.where(F.col("html").rlike(r"(?i)canonical|http-equiv"))
    tag = wanted.select("url", F.explode(tags).alias("tag"))
    target = F.when(F.col("tag").rlike(r"(?i)\brel\s*=\s*[\"']?canonical"),
                    F.regexp_extract("tag", r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
                    ).when(F.col("tag").rlike(r"(?i)http-equiv\s*=\s*[\"']?refresh"),
                           F.regexp_extract("tag", r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1))
    return tag.select("url", target.alias("target")).where("target like '%://%'")


def matching_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``url``, ``rule`` and ``verdict`` of the longest rule that fits each url.

    A rule fits its host and every subdomain when the path starts with the
    rule's path.  Of equally long rules, allow wins.
    """
    parts = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)),
                           lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    wanted = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"),
                          F.col("verdict").alias("rule_verdict"))
    fits = (pages.select("url", "host", "path").distinct()
            .select("url", "path", F.explode(suffixes).alias("suffix"))
            .join(wanted, (F.col("suffix") == F.col("rule_host"))
                  & F.expr("startswith(path, rule_path)")))
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule).alias("n"),
                          (F.col("rule_verdict") == "allow").alias("allows"), rule.alias("rule"),
                          F.col("rule_verdict").alias("verdict"))).alias("best")
    return fits.groupBy("url").agg(best).select("url", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    Needs ``page_id``, ``url`` and ``html``; ``redirects`` may add links with
    columns ``url`` and ``target``.  A rule that fits decides.  Otherwise an
    alias with an allow rule allows the page, else an alias with a block rule
    blocks it, else it is allowed.  A null url has no host, path or alias.
    """
    known = pages.select("page_id", "url", host_of("url").alias("host"), path_of("url").alias("path"))
    links = declared_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    ends = (pages.select("url").unionByName(links.select("url"))
            .unionByName(links.select(F.col("target").alias("url"))).where("url is not null").distinct())
    # Targets count too: a page may point to an address that is blocked itself.
    ruled = matching_rules(ends.withColumns({"host": host_of("url"), "path": path_of("url")})
                           .where("host != ''"), rules)
    links = links.unionByName(ends.select("url", F.concat(F.lit("="), plain_address("url")).alias("target")))
    alias = components(links)
    spoken = (alias.join(ruled, F.col("id") == F.col("url")).groupBy("component")
              .agg(F.min("verdict").alias("passed_on")))   # allow comes before block
    passed = alias.join(spoken, "component").select(F.col("id").alias("url"), "passed_on")
    return (known.join(ruled, "url", "left").join(passed, "url", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("verdict", "passed_on", F.lit("allow")).alias("verdict")))
