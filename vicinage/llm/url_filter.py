"""Allow or block pages by URL rules and propagate blocks to their aliases, using only DataFrame operations.

Redirects and canonical links indicate that two URLs serve the same page. The connected components of these edges are
groups of equivalent URLs. Blocking any URL in a component, crawled or not, blocks the whole component, except for URLs
that are explicitly allowed by their own matching rule.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vicinage.llm.components import connected_components, with_component
from vicinage.operators.skew import broadcast_or_salted_join, checkpoint_with_size
from vicinage.session import checkpoint

RULES_SCHEMA = "action string, host string, path string"

# Subdomains that conventionally redirect to the bare host or declare it as canonical.
MIRROR_SUBDOMAINS = ("www", "m")

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid)=[^&]*&?"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_CANONICAL_TAG_PATTERN = r"""<(?i:link\s[^<>]*?\brel\s*=\s*["']?canonical\b)[^<>]*"""
_REFRESH_TAG_PATTERN = r"""<(?i:meta\s[^<>]*?\bhttp-equiv\s*=\s*["']?refresh\b)[^<>]*"""


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group_index), F.lit(""))


def url_host(url: Column) -> Column:
    """Return the host (after the first ``://``, up to ``/``, ``?`` or ``#``) with A-Z lowercased, or "" if absent."""
    return F.translate(_extract_url_part(url, 1), _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def _normalize_url(url: Column) -> Column:
    """Strip the URL parts that do not identify the page: scheme, trailing slash, tracking parameters and fragment."""
    query = F.rtrim(
        F.regexp_replace(_extract_url_part(url, 3), _TRACKING_PARAM_PATTERN, ""),
        F.lit("?&"),
    )
    return F.when(
        url_host(url) != "",
        F.concat(url_host(url), F.rtrim(url_path(url), F.lit("/")), query),
    )


def _extract_tag_url(tag_pattern: str, attribute: str) -> Column:
    url = F.regexp_extract(
        F.regexp_extract("html", tag_pattern, 0),
        rf"""(?i)\b{attribute}\s*=\s*["']?([^"'\s]+)""",
        1,
    )
    return F.replace(url, F.lit("&amp;"), F.lit("&"))


def _resolve_url(base_url: Column, target: Column) -> Column:
    """Resolve a link target to an absolute URL. Parent directory segments (``../``) are not collapsed."""
    prefix = (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), "")
        .when(target.startswith("//"), F.regexp_extract(base_url, "^[^:]*:", 0))
        .when(target.startswith("/"), F.regexp_extract(base_url, "^[^:]*://[^/?#]*", 0))
        .when(target.startswith("?"), F.regexp_extract(base_url, "^[^?#]*", 0))
        .when(target.startswith("#"), F.regexp_extract(base_url, "^[^#]*", 0))
        .otherwise(
            F.concat(
                F.regexp_extract(base_url, "^[^:]*://[^/?#]*(?:[^?#]*(?=/))?", 0),
                F.lit("/"),
            )
        )
    )
    return F.concat(prefix, F.regexp_replace(target, r"^\./", ""))


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``action`` for each ``host`` and ``path`` that has a match.

    Each path is truncated to every prefix length in its domains' rules, then matched with an equi-join. The cost
    therefore does not grow with the number of rules, even if rules and pages are heavily skewed toward one host.
    """
    host = F.translate("host", _UPPER, _UPPER.lower())
    path = F.coalesce("path", F.lit(""))
    valid_rules = rules.where("action in ('allow', 'block') and host != ''")
    rules, size = checkpoint_with_size(
        valid_rules.groupBy(host.alias("domain"), path.alias("prefix")).agg(
            F.min("action")
        )
    )
    rules = rules.toDF("domain", "prefix", "action")
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1

    domains = F.array_distinct(
        F.array(
            *(
                F.substring_index("host", ".", -depth)
                for depth in range(1, max_depth + 1)
            )
        )
    )
    url_domains = urls.select("host", "path", F.explode(domains).alias("domain"))
    candidates = broadcast_or_salted_join(
        url_domains, prefix_lengths, ["domain"], size=size
    )
    prefixes = F.expr(
        "explode(array_distinct(transform(lengths, n -> left(path, n)))) as prefix"
    )
    matches = broadcast_or_salted_join(
        candidates.select("host", "path", "domain", prefixes),
        rules,
        ["domain", "prefix"],
        size=size,
    )
    precedence = "struct(length(domain || prefix), action = 'allow', length(domain), domain || prefix as rule, action)"
    best_matches = matches.groupBy("host", "path").agg(
        F.expr(f"max({precedence}) as best")
    )
    return best_matches.select("host", "path", "best.rule", "best.action")


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    mirrors: Sequence[str] = MIRROR_SUBDOMAINS,
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` for each page.

    A rule (``action``, ``host``, ``path``) matches URLs on its host or any subdomain by path prefix. The longest rule
    takes precedence, with "allow" winning ties. A page with no matching rule is allowed unless an equivalent URL is
    blocked, in which case ``blocked_alias`` is the first such URL in sort order. Equivalence is symmetric and derived
    from the canonical link and refresh tag in a page's ``html``, the crawl's ``redirects`` (``url``, ``target``), and
    the subdomains in ``mirrors``.

    A URL that is null or lacks ``://`` has an empty host and path, no rule and no aliases. The full HTML is searched
    regardless of length; null HTML has no links. Rules with an unknown action or no host are ignored, and a null rule
    path matches every path. Duplicate rows get the same verdict. Other columns are ignored, and an empty input returns
    no rows.
    """
    url, target = F.col("url"), F.col("target")
    targets = F.array_remove(
        F.array(
            _extract_tag_url(_CANONICAL_TAG_PATTERN, "href"),
            _extract_tag_url(_REFRESH_TAG_PATTERN, "url"),
        ),
        "",
    )
    crawled = checkpoint(pages.select("page_id", "url", targets.alias("targets")))
    links = crawled.select("url", F.explode("targets").alias("target")).withColumn(
        "target", _resolve_url(url, target)
    )
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    links = links.dropna()

    link_urls = links.selectExpr(
        "explode(array(url, target)) as url", "false as is_page"
    )
    all_urls = crawled.selectExpr("page_id", "url", "true as is_page").unionByName(
        link_urls, allowMissingColumns=True
    )
    urls = checkpoint(
        all_urls.withColumns(
            {
                "host": url_host(url),
                "path": url_path(url),
                "address": _normalize_url(url),
            }
        )
    )

    edges = links.select(
        _normalize_url(url).alias("a"), _normalize_url(target).alias("b")
    )
    if mirrors:
        mirror_pattern = rf"^(?:{'|'.join(map(re.escape, mirrors))})\.(?=[^/?.]+\.)"
        edges = edges.union(
            urls.select("address", F.regexp_replace("address", mirror_pattern, ""))
        )
    url_components = checkpoint(
        with_component(urls, "address", connected_components(edges)).drop("address")
    )

    matches, size = checkpoint_with_size(_match_rules(urls, rules))
    with_rules = checkpoint(
        broadcast_or_salted_join(
            url_components, matches, ["host", "path"], "left", size
        )
    )
    blocked, size = checkpoint_with_size(
        with_rules.where("action = 'block'").groupBy("component").agg(F.min("url"))
    )
    with_aliases = broadcast_or_salted_join(
        with_rules.where("is_page"),
        blocked.toDF("component", "alias"),
        ["component"],
        "left",
        size,
    )
    verdict = "coalesce(action, if(alias is null, 'allow', 'block')) as verdict"
    blocked_alias = "if(action is null, alias, null) as blocked_alias"
    return with_aliases.selectExpr(
        "page_id", "url", "host", "path", "rule", verdict, blocked_alias
    )
