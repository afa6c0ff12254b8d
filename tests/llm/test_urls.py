"""All URLs and pages in these tests are synthetic."""

import random
from itertools import product

from hazecast.llm.queries import URL_RULES
from hazecast.llm.urls import extract_alias_links, apply_url_rules
from hazecast.session import create_small_df
from tests.llm.corpus import sort_rows, with_clashing_columns


def make_pages_df(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, rows, "page_id long, url string, html string")
    )


def run_url_filter(spark, rows, rules=URL_RULES, redirects=None):
    rules = create_small_df(spark, rules, "verdict string, host string, path string")
    redirects = redirects and create_small_df(
        spark, redirects, "source string, target string"
    )
    return apply_url_rules(make_pages_df(spark, rows), rules, redirects)


def make_canonical_html(url):
    return f'<head><link rel="canonical" href="{url}"></head>'


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://a.example.com/en/1?x=/y#z": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://WWW.Example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/1": ("badexample.com", "/en/1", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?u=http://a.net/es/": ("example.com", "", None, "allow"),
        "x://net/es/": ("net", "/es/", "net/es/", "block"),
        "http://É.net:80/fr/": ("É.net:80", "/fr/", None, "allow"),
        "http://tie.org/a": ("tie.org", "/a", "tie.org/", "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [
        *URL_RULES,
        ("block", "tie.org", "/"),
        ("allow", "TIE.org", "/"),
        ("block", None, "/"),
    ]
    rows = [
        (None, url, html)
        for url in expected
        for html in (None, None, "<link " * 50_000)
    ]
    result = (
        run_url_filter(spark, rows, rules)
        .select("host", "path", "rule", "verdict")
        .collect()
    )
    assert sort_rows(result) == sort_rows(list(expected.values()) * 3)


def test_many_rules_for_one_host_match_brute_force(spark):
    paths = [
        "/" + "".join(chars) for n in range(7) for chars in product("aé/", repeat=n)
    ]
    rng = random.Random(0)
    verdicts = {
        path: rng.choice(["allow", "block"]) for path in rng.sample(paths[4:], 300)
    }
    rules = [(verdict, "big.org", path) for path, verdict in verdicts.items()]
    rows = [(n, f"http://www.big.org{path}", None) for n, path in enumerate(paths)]

    def get_expected_row(path):
        longest_prefix = max(filter(path.startswith, verdicts), key=len, default=None)
        return (
            path,
            longest_prefix and f"big.org{longest_prefix}",
            verdicts.get(longest_prefix, "allow"),
        )

    result = (
        run_url_filter(spark, rows, rules * 2)
        .select("path", "rule", "verdict")
        .collect()
    )
    assert sort_rows(result) == sort_rows(map(get_expected_row, paths))


def test_block_propagates_to_aliases_and_stops_at_explicit_allow(spark):
    rows = [
        (1, "http://a.net/es/x", make_canonical_html("https://mirror.org/x#top")),
        (2, "http://mirror.org/x", ""),
        (
            3,
            "http://far.org/",
            "<META HTTP-EQUIV=Refresh CONTENT=\"0; URL='//hop.org/0'\">",
        ),
        (4, "http://shop.com/x", make_canonical_html("http://mirror.org/x")),
        (5, "http://friend.org/", make_canonical_html("http://shop.com/x")),
        (6, "http://mirror.org/x?page=2", f"<!-- {make_canonical_html('/x')} -->"),
        (7, "http://copy.org/", make_canonical_html("http://uncrawled.net/fr/")),
        (8, None, make_canonical_html("http://a.net/es/x")),
    ]
    redirect_chain = [f"http://hop.org/{n}" for n in range(3)] + [
        "http://mirror.org/x",
        None,
    ]
    result = run_url_filter(
        spark, rows, redirects=list(zip(redirect_chain, redirect_chain[1:]))
    )
    assert sort_rows(
        result.select("page_id", "verdict", "blocked_alias").collect()
    ) == [
        (1, "block", None),
        (2, "block", "a.net/es/x"),
        (3, "block", "a.net/es/x"),
        (4, "allow", None),
        (5, "allow", None),
        (6, "allow", None),
        (7, "block", "uncrawled.net/fr/"),
        (8, "allow", None),
    ]


def test_resolves_relative_links_against_page_url(spark):
    expected = {
        "other": "https://h.org/a/b/other",
        "../.././c?x=1&amp;y=2": "https://h.org/c?x=1&y=2",
        "/root/": "https://h.org/root/",
        "?q=2": "https://h.org/a/b/page?q=2",
        "//g.org/": "https://g.org/",
    }
    base_url = "https://h.org/a/b/page?q=1/2"
    rows = [(1, base_url, f"<link href={href} rel='canonical'>") for href in expected]
    targets = [
        link.target
        for link in extract_alias_links(make_pages_df(spark, rows)).collect()
    ]
    assert sorted(targets) == sorted(expected.values())


def test_handles_empty_pages_or_rules(spark):
    assert run_url_filter(spark, []).collect() == []
    assert (
        run_url_filter(spark, [(1, "http://a.net/es/", None)], rules=[]).first().verdict
        == "allow"
    )
