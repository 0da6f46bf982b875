"""Tests for URL filter rules and block propagation across aliases. All URLs are synthetic."""

import re
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import jobs, urls
from tallyhouse.llm.url_filter import alias_edges, classify_urls
from tallyhouse.operators import joins
from tests.llm.support import get_executed_plan, with_clashing_columns
from tests.support import make_df, read_input, get_sample_folder, to_sorted_tuples


def run_url_filter(spark, pages, rules=jobs.URL_RULES, redirects=None):
    pages_df = with_clashing_columns(
        make_df(spark, pages, page_id="bigint", url="string", html="string")
    )
    redirects = redirects and make_df(spark, redirects, url="string", target="string")
    return classify_urls(
        pages_df,
        make_df(spark, rules, host="string", path="string", verdict="string"),
        redirects,
    )


def reference_verdict(url: str | None) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (host_suffix + path_prefix, verdict)
        for host_suffix, path_prefix, verdict in jobs.URL_RULES
        if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def make_canonical_html(target: str) -> str:
    return f'<html><head><LINK href="{target}" REL=canonical></head></html>'


def test_url_verdicts_applies_rules_without_python_udfs(spark):
    folder = get_sample_folder("sf0.01")
    verdicts_df = jobs.url_verdicts(spark, folder)
    expected = sorted(
        (page["page_id"], *reference_verdict(page["url"]))
        for page in read_input(folder, "pages")
    )
    assert (
        to_sorted_tuples(verdicts_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(verdicts_df))


def test_edge_case_urls_match_reference(spark):
    edge_case_urls = [
        *(
            None,
            "",
            "example.net/x",
            "://",
            "http:///x",
            "http://net/",
            "http://a.net",
            "http://a.net?q=/x",
        ),
        *(
            "HTTP://WWW.Example.NET/en/1#x",
            "http://example.net/EN/",
            "http://badexample.net/en/",
            "http://planet/",
        ),
        *(
            "http://example.com:80/de/",
            "http://É.org/fr/\n",
            "a://b.org/fr/?u=c://d.net/",
            f"x://{'a.' * 50_000}net/",
        ),
    ]
    pages = [(page_id, url, None) for page_id, url in enumerate(edge_case_urls)]
    actual = to_sorted_tuples(
        run_url_filter(spark, pages + pages[:3]),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == [
        (page_id, *reference_verdict(url)) for page_id, url in enumerate(edge_case_urls)
    ]


def test_allow_rule_wins_ties_and_invalid_rules_are_ignored(spark):
    rules = [
        ("A.test", None, "block"),
        ("a.test", "", "allow"),
        (None, "/", "block"),
        ("b.test", "/", None),
    ]
    pages = [(1, "http://a.test", ""), (None, "http://b.test/", "")]
    assert to_sorted_tuples(run_url_filter(spark, pages, rules), "rule", "verdict") == [
        (None, "allow"),
        ("a.test", "allow"),
    ]


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, -1])
def test_blocks_propagate_to_aliases_unless_allowlisted(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 10)
    blocked_link_html = make_canonical_html("http://bad.net/x")
    cases = [
        (
            "http://a.test/1",
            "x" * 1_000_000 + make_canonical_html("https://BAD.net/x#top"),
            "block",
            "bad.net/x",
        ),
        (
            "http://a.test/dir/2",
            "<meta http-equiv='Refresh' content='0; URL=../1'>",
            "block",
            "bad.net/x",
        ),
        (
            "http://example.net/en/",
            make_canonical_html("//a.test/dir/2"),
            "allow",
            None,
        ),
        (
            "http://b.test",
            make_canonical_html("http://example.net/en/"),
            "block",
            "bad.net/x",
        ),
        (
            "http://example.com/de/",
            make_canonical_html("http://c.test/?a=1&amp;b=2"),
            "block",
            None,
        ),
        ("http://c.test/?a=1&b=2", None, "block", "example.com/de/"),
        (
            "http://c.test/?a=1",
            make_canonical_html("http://c.test/?a=1"),
            "allow",
            None,
        ),
        (
            "http://d.test/",
            f"<!--{blocked_link_html}--><script>{blocked_link_html}</script><link rel=next href=//bad.net/x>",
            "allow",
            None,
        ),
        (
            "http://e.test/",
            make_canonical_html("https://bad.net:443/x"),
            "block",
            "bad.net/x",
        ),
        ("http://f.test/", make_canonical_html("http://a.test:8080/1"), "allow", None),
        (
            "http://g.test/",
            '<base href="//a.test/dir/">' + make_canonical_html("2"),
            "block",
            "bad.net/x",
        ),
        (None, blocked_link_html, "allow", None),
        *((f"http://short.test/{n}", None, "block", "bad.net/x") for n in range(40)),
    ]
    redirects = [(f"http://short.test/{n}", "http://b.test/") for n in range(40)] + [
        (None, "http://d.test/")
    ]
    verdicts_df = run_url_filter(
        spark,
        [(page_id, *case[:2]) for page_id, case in enumerate(cases)],
        redirects=redirects,
    )
    assert to_sorted_tuples(verdicts_df, "page_id", "verdict", "blocked_alias") == [
        (page_id, *case[2:]) for page_id, case in enumerate(cases)
    ]


def test_relative_links_resolve_against_first_base_href(spark):
    expected_targets = {
        "": "http://a.test/dir/next",
        '<base href="">': "http://a.test/dir/next",
        '<!--<base href="http://b.test/">-->': "http://a.test/dir/next",
        '<base target="_top"><BASE HREF=../up/><base href="http://b.test/">': "http://a.test/up/next",
        '<base href="https://b.test/x/y">': "https://b.test/x/next",
    }
    pages = [
        (f"http://a.test/dir/{n}", head + make_canonical_html("next"))
        for n, head in enumerate(expected_targets)
    ]
    edges_df = alias_edges(make_df(spark, pages, url="string", html="string"))
    assert [target for _, target in to_sorted_tuples(edges_df)] == list(
        expected_targets.values()
    )


def test_resolve_url_matches_urljoin(spark):
    references = "g ./g g/ /g //g/h ?y g?y#s #s . .. ../g ../../../g g/../h /./g https://x/y".split()
    pairs = [
        (base, reference)
        for base in ("http://a/b/c/d?q", "http://a/")
        for reference in references
    ]
    df = make_df(spark, pairs, base="string", reference="string")
    actual = to_sorted_tuples(
        df.withColumn("url", urls.resolve_url(F.col("base"), F.col("reference")))
    )
    assert actual == sorted((*pair, urljoin(*pair)) for pair in pairs)


def test_handles_empty_pages_and_empty_rules(spark):
    assert to_sorted_tuples(run_url_filter(spark, [])) == []
    assert to_sorted_tuples(
        run_url_filter(spark, [(1, "http://a.net/", "")], rules=[]), "verdict"
    ) == [("allow",)]
