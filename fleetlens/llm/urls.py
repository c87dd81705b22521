"""Allow and block rules for URLs, carried over to the other addresses of a page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.staging import stage

CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A to Z in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What stands between the host and ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def page_address(url: Column) -> Column:
    """One form for the usual addresses of a page.

    It has no scheme, fragment or tracking parameters, no ``www.`` or ``m.`` before the host and no
    ``.html``, ``index.html`` or slash at the path's end: sites redirect these to each other.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    query = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(r"^(utm_\w*|ref|fbclid|gclid)(=|$)")), "&")
    host = F.regexp_replace(host_of(url), r"^(www|m)\.(?=.*\.)", "")
    return F.concat(host, F.regexp_replace(path_of(url), r"(/index)?(\.html?)?/*$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _without_dots(path: Column) -> Column:
    """The path with its ``.`` and ``..`` steps taken."""
    steps = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    up = lambda done: F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))
    step = lambda done, s: F.when(s == "..", up(done)).when(s == ".", done).otherwise(F.concat(done, F.array(s)))
    return F.when(path.contains("/."), F.array_join(F.aggregate(steps, F.array().cast("array<string>"), step), "/")).otherwise(path)


def declared_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Redirects and canonical links that pages declare: ``source`` and ``target`` as full URLs."""
    text = F.col(html)
    targets = F.array(
        F.when(text.rlike("(?i)canonical"), F.regexp_extract(text, CANONICAL, 1)),
        F.when(text.rlike("(?i)http-equiv"), F.regexp_extract(text, REFRESH, 1)),
    )
    x = pages.select(F.col(url).alias("source"), F.explode(targets).alias("target")).where("source is not null and target <> ''")
    site = F.regexp_extract("source", r"(?s)^(.*?://[^/?#]*)", 1)
    target, page = F.col("target"), path_of(F.col("source"))
    path, rest = (F.regexp_extract(target, r"(?s)^([^?#]*)(.*)", i) for i in (1, 2))
    folder = F.concat(F.regexp_extract(page, r"(?s)^(.*)/", 1), F.lit("/"))
    path = F.when(path == "", page).when(path.startswith("/"), path).otherwise(F.concat(folder, path))
    full = F.when(target.startswith("//"), F.concat(F.lit("http:"), target)).when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
    full = full.when(target.startswith("#"), F.col("source")).otherwise(F.concat(site, _without_dots(path), rest))
    return x.where(site != "").select("source", full.alias("target")).where(host_of(F.col("target")) != "")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` of the longest rule that fits, null if none does.

    ``urls`` has unique ``url``, ``host`` and ``path``; ``rules`` has ``rule_host``, ``rule_path``
    and ``verdict``. A rule fits its host and all subdomains if the path starts with its path. Each
    host is looked up by its own name and each parent domain's, so any number of rules can be used.
    Of a rule given twice with different verdicts, allow counts.
    """
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    x = urls.where("host <> ''").select("url", "path", F.explode(parents).alias("rule_host")).join(rules, "rule_host")
    x = x.where(F.col("path").startswith(F.col("rule_path"))).withColumn("rule", F.concat("rule_host", "rule_path"))
    best = F.max(F.struct(F.length("rule").alias("size"), (F.col("verdict") == "allow").alias("allow"), "rule", "verdict"))
    best = x.groupBy("url").agg(best.alias("best")).select("url", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("rule_verdict"))
    return urls.join(best, "url", "left")


def judge(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None, key: str = "page_id", url: str = "url") -> DataFrame:
    """Give every page a verdict, ``allow`` or ``block``.

    A rule that fits a page's own URL decides. Other pages follow the pages they are the same as:
    pages with one :func:`page_address`, and those tied to them by ``links`` (``source`` and
    ``target``), over any number of steps. If any URL of such a class is allowed by a rule, the
    class is allowed; else if any is blocked, it is blocked; else it is allowed. Link targets
    that are not pages themselves are judged too, so a page that redirects to a blocked site is blocked.
    Returns the key, ``host``, ``path``, ``rule`` and ``verdict`` of every row. A null URL or one
    without ``://`` has no host and no path, belongs to no class and is allowed.
    """
    named = pages.select(F.col(key).alias("_key"), F.coalesce(url, F.lit("")).alias("url"))
    urls = named.select("url")
    if links is not None:
        links = links.where((host_of(F.col("source")) != "") & (host_of(F.col("target")) != ""))
        links = stage(links.distinct(), "links")
        urls = urls.union(links.select("target"))
    address = page_address(F.col("url"))
    urls = urls.distinct().select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = stage(match_rules(urls, rules).withColumn("address", F.when(F.col("host") != "", address)), "urls")
    classes = urls.groupBy("address").agg(F.max((F.col("rule_verdict") == "allow").cast("int")).alias("allow"), F.max((F.col("rule_verdict") == "block").cast("int")).alias("block"))
    classes = classes.where("address is not null")
    if links is not None:
        edges = links.select(page_address(F.col("source")).alias("u"), page_address(F.col("target")).alias("v"))
        parts = connected_components(edges)
        classes = classes.join(parts, F.col("address") == F.col("node"), "left").withColumn("part", F.coalesce("component", "address"))
        decided = classes.groupBy("part").agg(F.max("allow").alias("allow"), F.max("block").alias("block"))
        classes = classes.select("address", "part").join(decided, "part")
    blocked = classes.where("block = 1 and coalesce(allow, 0) = 0").select("address", F.lit("block").alias("alias_verdict"))
    known = urls.join(blocked, "address", "left").select("url", "host", "path", "rule", F.coalesce("rule_verdict", "alias_verdict", F.lit("allow")).alias("verdict"))
    return named.join(known, "url").select(F.col("_key").alias(key), "host", "path", "rule", "verdict")
