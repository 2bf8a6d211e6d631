"""Block and allow lists for URLs that also reach their aliases.

A rule names a host and the beginning of a path, and fits the host's
subdomains too. URLs joined by redirects or canonical links are the same page:
one that no rule fits takes the decision of its group, where an allowed member
outranks blocked ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlens.llm.components import connected_components

ALLOW, BLOCK = "allow", "block"
#: Most rules that are sent to every task.
RULES_IN_HAND = 10_000

#: Scheme and host, path, and query of a URL.
PARTS = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)(\?[^#]*)?"


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z as lower case; empty if there is none."""
    return F.coalesce(_lower(F.regexp_extract(url, r"^[\s\S]*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _walk(path: Column) -> Column:
    """The path that is left after taking the steps ``.`` and ``..`` of ``path``."""
    taken = F.aggregate(
        F.split(F.substr(path, F.lit(2)), "/"), F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(step == ".", done).otherwise(F.array_append(done, step)),
    )
    folder = F.when(path.rlike(r"/\.\.?$") & (F.size(taken) > 0), "/").otherwise("")
    return F.when(path.rlike(r"^/(?:[\s\S]*/)?\.\.?(?:/|$)"), F.concat(F.lit("/"), F.array_join(taken, "/"), folder)).otherwise(path)


def page_of(url: Column) -> Column:
    """The URL as all its spellings share it: scheme and host in lower case, no ``.`` or ``..`` steps, ``/`` for no path.

    The fragment is left out; it names a place in the page and not another page.
    """
    site, path, query = (F.regexp_extract(url, PARTS, i) for i in (1, 2, 3))
    return F.concat(_lower(site), F.when((path == "") & (site != ""), "/").otherwise(_walk(path)), query)


def resolve(base: Column, target: Column) -> Column:
    """The URL that ``target`` means in a page at ``base``; NULL if it is empty or names no page (``mailto:``)."""
    site, path, query = (F.regexp_extract(base, PARTS, i) for i in (1, 2, 3))
    folder = F.when(path == "", "/").otherwise(F.regexp_extract(path, r"^[\s\S]*/", 0))
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when((target == "") | target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:") | (site == ""), None)
        .when(target.startswith("//"), F.concat(F.regexp_extract(site, r"^[^:]*:", 0), target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.startswith("?"), F.concat(site, path, target))
        .when(target.startswith("#"), F.concat(site, path, query))
        .otherwise(F.concat(site, folder, target))
    )


#: How characters that URLs hold are written in HTML attributes.
ENTITIES = {"/": "&(?:#47|#x2f|sol);", ":": "&(?:#58|#x3a|colon);", "&": "&(?:#38|#x26|amp);"}


def _attribute(text: Column) -> Column:
    """The URL that an HTML attribute spells."""
    return reduce(lambda t, e: F.regexp_replace(t, f"(?i){e[1]}", e[0]), ENTITIES.items(), text)


def page_links(pages: DataFrame, url: str, html: str) -> DataFrame:
    """Canonical links and immediate redirects that pages declare, as ``a`` and ``b``.

    Reads ``<link rel="canonical">`` and ``<meta http-equiv="refresh">``. A
    relative target starts from the page's URL, or from its ``<base>`` if it has one.
    """
    tags = F.regexp_extract_all(F.col(html), F.lit(r"(?i)<(?:link|meta)\s[^>]*>"), F.lit(0))
    declared = F.filter(tags, lambda t: t.rlike(r"""(?i)\s(?:rel\s*=\s*["']?canonical\b|http-equiv\s*=\s*["']?refresh\b)"""))
    base = F.regexp_extract(F.col(html), r"""(?i)<base\s(?:[^>]*\s)?href\s*=\s*["']?([^"'\s>]+)""", 1)
    found = pages.select(F.col(url).alias("a"), base.alias("base"), F.explode(declared).alias("tag"))
    target = F.regexp_extract("tag", r"""(?i)(?:\shref\s*=\s*|;\s*url\s*=\s*)["']?\s*([^"'\s>]+)""", 1)
    placed = found.select("a", target.alias("target"), F.coalesce(resolve(F.col("a"), _attribute(F.col("base"))), "a").alias("base"))
    return placed.select("a", resolve(F.col("base"), _attribute(F.col("target"))).alias("b")).where("b IS NOT NULL")


def _with_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and the longest fitting rule as ``best`` to rows with a ``url``.

    Up to ``RULES_IN_HAND`` rules go to every task as one map, so URLs are judged
    where they lie. More are joined to the distinct hosts first.
    """
    rule = F.struct(F.length("rule").alias("length"), "rule", "action", F.regexp_extract("rule", r"/[\s\S]*", 0).alias("start"))
    by_suffix = rules.groupBy(F.substring_index("rule", "/", 1).alias("suffix")).agg(F.collect_list(rule).alias("own"))
    urls = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    parts = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    if rules.count() <= RULES_IN_HAND:
        known = by_suffix.agg(F.map_from_entries(F.collect_list(F.struct("suffix", "own")))).scalar()
        found = F.transform(suffixes, lambda s: F.try_element_at(F.col("known"), s))
        urls = urls.withColumn("known", known).withColumn("fitting", F.flatten(F.filter(found, lambda own: own.isNotNull()))).drop("known")
    else:
        hosts = urls.select("host").distinct().select("host", F.explode(suffixes).alias("suffix"))
        urls = urls.join(hosts.join(by_suffix, "suffix").groupBy("host").agg(F.flatten(F.collect_list("own")).alias("fitting")), "host", "left")
    best = F.array_max(F.filter("fitting", lambda r: F.startswith(F.col("path"), r.start)))
    return urls.withColumn("best", best).drop("fitting")


def judge(pages: DataFrame, key: str, url: str, links: DataFrame, rules: DataFrame) -> DataFrame:
    """Decide for every page whether its URL is allowed.

    ``links`` has pairs of aliases (``a``, ``b``); ``rules`` has ``rule`` (host
    and path beginning, like ``example.net/en/``) and ``action`` (``allow`` or
    ``block``). Returns ``key``, ``host``, ``path``, ``rule`` (the longest that
    fits, or NULL) and ``verdict``: the rule's, else that of the page's aliases
    (allow if one is allowed, block if one is blocked), else allow. NULL URLs
    have no aliases.
    """
    groups = connected_components(links.select(page_of(F.col("a")).alias("a"), page_of(F.col("b")).alias("b")), "a", "b")
    members = groups.select(F.col("node").alias("url"), "component").union(
        groups.select("component", "component").distinct()
    )
    action = F.col("best.action")
    decided = (
        _with_rule(members, rules).where("best IS NOT NULL").groupBy("component")
        .agg(F.when(F.max(action == ALLOW), ALLOW).otherwise(BLOCK).alias("by_alias"))
    )
    aliases = members.join(decided, "component").select(F.col("url").alias("page"), "by_alias")
    judged = _with_rule(pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url")), rules)
    return judged.join(aliases, page_of(F.col("url")) == F.col("page"), "left").select(
        F.col("key").alias(key), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce(action, "by_alias", F.lit(ALLOW)).alias("verdict"),
    )
