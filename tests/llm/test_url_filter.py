"""Test URL filter rules and the propagation of blocks to aliases. All URLs are synthetic."""

import random

from hourcast.llm.url_filter import evaluate_page_urls
from tests.llm.corpus import find_connected_components, make_df
from tests.outcomes import listed

RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("Example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
    ("a.org", "/f", "block"),
    ("whole.test", None, "block"),
    (None, "/", "block"),
    ("com", "/", "ponder"),
]


def collect_url_verdicts(spark, pages, redirects=()):
    rows = [(page_id, url, html) for page_id, (url, html) in enumerate(pages)]
    verdicts_df = evaluate_page_urls(
        make_df(spark, rows, "page_id long, url string, html string").selectExpr(
            "*", "1 AS host"
        ),
        make_df(spark, RULES * 2, "host string, path string, action string"),
        make_df(spark, redirects, "url string, target string"),
    )
    return [row[1:] for row in listed(verdicts_df, *verdicts_df.columns)]


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_host = "a." * 20_000 + "net"
    cases = {
        "http://M.Example.NET/en/?q=/de/#f": (
            "m.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "https://example.com/de/1": (
            "example.com",
            "/de/1",
            "example.com/de/",
            "block",
        ),
        "https://example.com/de": ("example.com", "/de", None, "allow"),
        "https://a.org/fr/tie": ("a.org", "/fr/tie", "org/fr/", "allow"),
        "https://a.org/fi/": ("a.org", "/fi/", "a.org/f", "block"),
        "http://bare.net?x=/": ("bare.net", "", None, "allow"),
        "http://whole.test": ("whole.test", "", "whole.test", "block"),
        "http://port.net:80/": ("port.net:80", "/", None, "allow"),
        "x://É.com/a://b.net/\n": ("É.com", "/a://b.net/\n", None, "allow"),
        f"http://{long_host}/": (long_host, "/", "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = collect_url_verdicts(
        spark, [(url, None) for url in cases] * 2, [(None, "http://x.net/"), ("", None)]
    )
    assert [row[:4] for row in actual] == list(cases.values()) * 2


def test_extracts_aliases_from_canonical_and_meta_refresh_variants(spark):
    def make_canonical_link(target):
        return f'<head><link rel="canonical" href="{target}">'

    alias_pages = [
        ("http://one.test/", make_canonical_link("https://spam.net/1")),
        ("http://two.test/", "<LINK HREF='//spam.net/2' REL=canonical />"),
        (
            "http://three.test/",
            '<meta content="0; URL=http://one.test#top" http-equiv="Refresh">',
        ),
        ("http://example.com/en/a/b", make_canonical_link("/de/1")),
        ("http://example.com/en/a/c", make_canonical_link("./../../de/2")),
        ("http://four.test/p?a=1&b=2", make_canonical_link("http://two.test/")),
        ("http://four.test/p?old", make_canonical_link("?a=1&amp;b=2")),
    ]
    non_alias_pages = [
        ("http://five.test/", f"<!-- {make_canonical_link('http://spam.net/1')} -->"),
        (
            "http://six.test/",
            f"<script>'{make_canonical_link('http://spam.net/1')}'</script>",
        ),
        (
            "http://seven.test/",
            '<link rel="stylesheet" href="http://spam.net/1"> canonical',
        ),
        ("http://eight.test/", make_canonical_link("mailto:x://spam.net/1")),
        ("http://four.test/p?other", "<link " * 20_000 + "refresh"),
    ]
    verdicts = [
        row[3] for row in collect_url_verdicts(spark, alias_pages + non_alias_pages)
    ]
    assert verdicts == ["block"] * len(alias_pages) + ["allow"] * len(non_alias_pages)


def test_blocks_propagate_within_component_unless_an_alias_is_allowed(spark):
    rng = random.Random(1)
    site_rules = {
        "x.net": ("net/", "block"),
        "x.org/fr": ("org/fr/", "allow"),
        "x.test": None,
    }
    sites = rng.choices(list(site_rules), [2, 1, 12], k=600)
    direct_rules = {
        f"http://{site}/{i}": site_rules[site] for i, site in enumerate(sites)
    }
    redirects = [tuple(rng.sample(list(direct_rules), 2)) for _ in range(280)]
    component_rules = {
        url: min(
            filter(None, map(direct_rules.get, component)),
            key=lambda rule: rule[1],
            default=None,
        )
        for component in find_connected_components(redirects)
        for url in component
    }
    crawled_urls = list(direct_rules)[:400]
    inherited = [
        (None, *reversed(component_rules.get(url) or (None, "allow")))
        for url in crawled_urls
    ]
    expected = [
        (*direct_rules[url], None) if direct_rules[url] else verdict
        for url, verdict in zip(crawled_urls, inherited)
    ]
    assert [
        row[2:]
        for row in collect_url_verdicts(
            spark, [(url, "") for url in crawled_urls], redirects
        )
    ] == expected
    assert {(None, "block", "net/"), (None, "allow", "org/fr/")} <= set(expected)


def test_empty_input_returns_no_verdicts(spark):
    assert collect_url_verdicts(spark, []) == []
