import random
import re

from tests.conftest import configured
from tests.frames import frame, physical_plan
from tests.llm.corpora import (
    sort_rows,
    run_reference_sql,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.llm.test_components import reference_components
from vicinage import settings
from vicinage.llm import queries, recipe
from vicinage.llm.url_filter import RULES_SCHEMA, filter_urls

PAGES_SCHEMA = "page_id long, url string, html string"


def reference_verdict(url: str | None, rules) -> tuple:
    host, path = re.match(r"(?s)(?:.*?://([^/?#]*)([^?#]*))?", url or "").groups("")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(domain + prefix), action == "allow", domain + prefix, action)
        for action, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_longest_matching_rule_takes_precedence(spark):
    rules = [*recipe.URL_RULES, ("block", "tie.net", "/"), ("allow", "tie.net", "/")]
    urls = [
        *(
            "https://A.Example.ORG/en/19?x=/es/",
            "http://example.org/en/2",
            "http://example.org",
            "http://org/",
        ),
        *(
            "http://notexample.org/es/",
            "http://example.org/ES/",
            "http://example.org:80/es/",
            "http://x.com#/de/",
        ),
        *(
            "http://x.com/de/a#b",
            "http://x.com/fr/",
            "a://b://x.com/de/",
            "http://İ.COM/de/\n",
            "http://tie.net/",
        ),
        *(
            "x.com/de/",
            "",
            None,
            "://",
            f"http://{'a.' * 50_000}com/de/{'b' * 100_000}",
        ),
    ]
    rows = [*enumerate(urls), (0, urls[0], "<" * 200_000), (None, urls[8], "")]
    invalid_rules = [
        (None, "org", "/en/2"),
        ("block", None, "/"),
        ("maybe", "example.org", "/"),
    ]
    verdicts = filter_urls(
        with_conflicting_columns(frame(spark, PAGES_SCHEMA, rows)),
        frame(spark, RULES_SCHEMA, rules + invalid_rules),
    )
    expected = sort_rows((row[0], *reference_verdict(row[1], rules)) for row in rows)
    assert collect_sorted_tuples(verdicts.drop("url", "blocked_alias")) == expected
    assert "Python" not in physical_plan(verdicts)


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark, any_limits):
    def make_canonical_html(target: str) -> str:
        return f"<head><LINK href='{target}' REL=canonical></head>"

    blocked_url = "https://bad.test/offer?a=1&b=2"
    expected = {
        (blocked_url, None): ("block", None),
        (
            "http://copy.test/1",
            make_canonical_html("//bad.test/offer/?a=1&amp;b=2&amp;utm_source=x#top"),
        ): ("block", "alias"),
        ("http://www.copy.test/1/", None): ("block", "alias"),
        ("http://copy.test/dir/2", '<meta http-equiv="refresh" content="0; url=/1">'): (
            "block",
            "alias",
        ),
        ("http://copy.test/dir/3", make_canonical_html("2")): ("block", "alias"),
        ("http://short.test/0", None): ("block", "alias"),
        ("http://trusted.test/mirror", make_canonical_html(blocked_url)): (
            "allow",
            None,
        ),
        (
            "http://other.test/uncrawled",
            make_canonical_html("http://bad.test/never-fetched"),
        ): ("block", "alias"),
        ("http://copy.test/1?page=2", f'<a href="{blocked_url}">a plain link</a>'): (
            "allow",
            None,
        ),
        ("http://fine.test/a", make_canonical_html("http://fine.test/b")): (
            "allow",
            None,
        ),
        (None, make_canonical_html(blocked_url)): ("allow", None),
    }
    hops = [(f"http://short.test/{n}", f"http://short.test/{n + 1}") for n in range(6)]
    redirects = frame(
        spark,
        "url string, target string",
        [*hops, ("http://short.test/6", blocked_url), (None, blocked_url)],
    )
    rules = frame(
        spark,
        RULES_SCHEMA,
        [("block", "BAD.test", None), ("allow", "trusted.test", "/")],
    )
    pages = frame(
        spark, PAGES_SCHEMA, [(page_id, *page) for page_id, page in enumerate(expected)]
    )
    verdicts = filter_urls(pages, rules, redirects).orderBy("page_id").collect()
    assert [(row.verdict, row.blocked_alias and "alias") for row in verdicts] == list(
        expected.values()
    )
    assert all(
        "://bad.test/" in row.blocked_alias for row in verdicts if row.blocked_alias
    )


def test_block_propagation_matches_reference_on_random_graph(spark):
    rng = random.Random(0)
    prefixes = rng.choices(
        ["a.net/", "b.com/de/", "b.com/fr/", "example.org/es/"], [20, 1, 2, 1], k=400
    )
    urls = [f"http://{prefix}{i}" for i, prefix in enumerate(prefixes)]
    canonicals = {url: rng.choice(urls) for url in rng.sample(urls[:300], 120)}
    redirects = [tuple(rng.sample(urls, 2)) for _ in range(70)]
    html = {
        url: f'<link rel="canonical" href="{target}">'
        for url, target in canonicals.items()
    }

    aliases = {
        url: component
        for component in reference_components([*canonicals.items(), *redirects])
        for url in component
    }
    expected = []
    for page_id, url in enumerate(urls[:300]):
        *_, rule, action = reference_verdict(url, recipe.URL_RULES)
        blocked_aliases = [
            alias_url
            for alias_url in aliases.get(url, ())
            if reference_verdict(alias_url, recipe.URL_RULES)[3] == "block"
        ]
        expected.append(
            (page_id, "block", min(blocked_aliases))
            if blocked_aliases and not rule
            else (page_id, action, None)
        )
    pages = frame(
        spark,
        PAGES_SCHEMA,
        [(page_id, url, html.get(url)) for page_id, url in enumerate(urls[:300])],
    )
    verdicts = filter_urls(
        pages,
        recipe.url_rules(spark),
        frame(spark, "url string, target string", redirects),
    )
    assert collect_sorted_tuples(
        verdicts.select("page_id", "verdict", "blocked_alias")
    ) == sort_rows(expected)
    assert 20 < sum(alias is not None for *_, alias in expected) < 200


def test_block_propagates_through_chain_of_100_000_canonical_links(spark):
    url_expr = "'http://chain.test/' || id as url"
    html_expr = "'<link rel=canonical href=/' || (id + 1) || '>' as html"
    pages = spark.range(100_000).selectExpr("id as page_id", url_expr, html_expr)
    # At this threshold, early iterations use shuffle joins and later ones use broadcast joins.
    with configured(spark, {settings.BROADCAST_BYTES: 1 << 20}):
        verdicts = filter_urls(
            pages, frame(spark, RULES_SCHEMA, [("block", "chain.test", "/0")])
        )
        verdict_counts = collect_sorted_tuples(
            verdicts.groupBy("verdict", "blocked_alias").count()
        )
    assert verdict_counts == [
        ("block", "http://chain.test/0", 99_999),
        ("block", None, 1),
    ]


def test_empty_pages_and_empty_rules(spark):
    assert filter_urls(
        frame(spark, PAGES_SCHEMA, []), recipe.url_rules(spark)
    ).isEmpty()
    (row,) = filter_urls(
        frame(spark, PAGES_SCHEMA, [(1, "http://a.org/")]),
        frame(spark, RULES_SCHEMA, []),
    ).collect()
    assert (row.rule, row.verdict) == (None, "allow")


def test_query_matches_brute_force(spark, data_dir):
    pages = run_reference_sql(data_dir, "SELECT page_id, url FROM pages")
    expected = sort_rows(
        (page_id, *reference_verdict(url, recipe.URL_RULES), None)
        for page_id, url in pages
    )
    assert collect_sorted_tuples(queries.url_verdicts(spark, data_dir)) == expected
