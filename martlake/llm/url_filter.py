"""URL filter: site rules first, then pattern rules found through a token index.

A site rule names a host and a start of the path; the longest one that fits
decides.  Urls without a site rule go to pattern rules.  Each pattern rule is
filed under the rarest of its literal tokens, so a url fetches only the rules
filed under its own tokens and runs only their regular expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.sources.extracts import read_extract

# Host and path start, and what happens to urls of the host and its subdomains.
SITE_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)

# Pattern rules.  "||" starts in the host, "|" at the url's start; "^" is any
# separator or the end, "*" any text; "@@" makes an exception that allows.
PATTERN_RULES = (
    "||casino^", "||poker^", "||slots^", "||free-bets^", "||sports-bets^", "||betting^",
    "||adult^", "||porn^", "||xxx^", "||escort^",
    "||cheap-pills^", "||online-pharmacy^", "||viagra^", "||cialis^",
    "||ads-track^", "||adserver^", "||doubleclick^", "||click-track^", "||popunder^",
    "||spam-farm^", "||spam^", "||link-farm^", "||malware^", "||phishing^", "||warez^", "||torrent^",
    "^affiliate^*^click^", "^payday-loan^", "^wp-login.php^",
    "@@||gambling-help^", "@@||anti-spam^", "@@||anti-malware^",
)


def pattern_regex(rule: str) -> str:
    """The regular expression of one pattern rule, for lower-cased urls."""
    body = rule.removeprefix("@@")
    start = ""
    if body.startswith("||"):
        start, body = r"^[^:]*://([^/?#]*[^a-z0-9/?#])?", body[2:]
    elif body.startswith("|"):
        start, body = "^", body[1:]
    return start + "".join({"*": ".*", "^": r"(?:[^a-z0-9]|$)"}.get(c) or re.escape(c) for c in body)


def rule_tokens(rule: str) -> list[str]:
    """Literal tokens that stand whole in every url that the rule fits.

    A token at the end of a rule or beside ``*`` may go on in the url, so only
    tokens between separators or anchors count.
    """
    body = rule.removeprefix("@@")
    body = "^" + body.lstrip("|") if body.startswith("|") else body
    return re.findall(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", body)


def url_tokens(url: Column) -> Column:
    return F.array_distinct(F.array_remove(F.split(F.lower(url), "[^a-z0-9]+"), ""))


def rule_index(urls: DataFrame, rules: tuple[str, ...], url: str = "url") -> dict[str, list[str]]:
    """File each rule under its rarest token, counted over all urls.

    Only counts of tokens that stand in rules reach the driver.
    """
    known = sorted({t for rule in rules for t in rule_tokens(rule)})
    counts = (urls.select(F.explode(url_tokens(urls[f"`{url}`"])).alias("token"))
              .where(F.col("token").isin(known)).groupBy("token").count().collect())
    seen = {r["token"]: r["count"] for r in counts}
    index: dict[str, list[str]] = {}
    for rule in rules:
        tokens = rule_tokens(rule)
        if not tokens:
            raise ValueError(f"no whole literal token in rule {rule!r}")
        index.setdefault(min(tokens, key=lambda t: (seen.get(t, 0), -len(t), t)), []).append(rule)
    return index


def pattern_verdict(url: Column, index: dict[str, list[str]]) -> Column:
    """``block`` if a blocking rule fits and no exception does, else ``allow``."""
    entries = [x for token, rules in index.items() for x in (F.lit(token), F.array(*[
        F.struct(F.lit(pattern_regex(r)).alias("regex"), F.lit(r.startswith("@@")).alias("exception")) for r in rules]))]
    low, table = F.lower(url), F.create_map(*entries)
    candidates = F.flatten(F.transform(
        F.filter(url_tokens(url), lambda t: t.isin(list(index))), lambda t: F.try_element_at(table, t)))
    hits = F.filter(candidates, lambda r: F.regexp_like(low, r["regex"]))
    return F.when((F.size(hits) > 0) & ~F.exists(hits, lambda r: r["exception"]), "block").otherwise("allow")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(pages: DataFrame, patterns: tuple[str, ...] = PATTERN_RULES,
                sites: tuple[tuple[str, str], ...] = SITE_RULES, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the site rule, else NULL) and ``verdict`` to every row.

    NULL and texts without ``://`` have an empty host and path and fit no site
    rule.  Columns of these four names are replaced.
    """
    index = rule_index(pages, patterns, url)
    place = pages[f"`{url}`"]
    host, path = host_of(place), path_of(place)
    rule = None
    verdict = None
    for site, action in sorted(sites, key=lambda s: (-len(s[0]), s[0])):
        name, slash, start = site.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule = F.when(fits, site) if rule is None else rule.when(fits, site)
        verdict = F.when(fits, action) if verdict is None else verdict.when(fits, action)
    return pages.withColumns({"host": host, "path": path, "rule": rule,
                              "verdict": verdict.otherwise(F.coalesce(pattern_verdict(place, index), F.lit("allow")))})


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Site rule and verdict for the url of every page of the folder."""
    pages = read_extract(spark, folder, "pages").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict")
