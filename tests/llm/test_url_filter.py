"""Test URL rules and block propagation to aliases. All hosts and pages are synthetic."""

from __future__ import annotations

import random
import re
from urllib.parse import urljoin

from pyspark.sql.functions import col

from tests.llm.support import sort_rows, read_table_rows, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from wardhouse.llm import queries
from wardhouse.llm.corpus import SCHEMAS
from wardhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    RULE_SCHEMA,
    classify_urls,
    extract_page_links,
    create_rules_df,
)
from wardhouse.llm.urls import normalise_url, resolve_url

LINKS_SCHEMA = "source string, target string"


def expected_verdict(page_id, url):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        rule
        for rule in queries.URL_RULES
        if f".{host}".endswith("." + rule.split("/")[0])
        and path.startswith(rule[rule.find("/") :])
    ]
    rule = max(matching_rules, key=len, default=None)
    return page_id, host, path, rule, queries.URL_RULES.get(rule, ALLOW)


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id bigint, url string", rows)
    )


def test_sample_page_verdicts_match_reference(spark, larger_folder):
    expected = [
        expected_verdict(*row)
        for row in read_table_rows(larger_folder, "pages", "page_id", "url")
    ]
    actual_df = queries.url_verdicts(spark, larger_folder).drop("inherited_rule")
    assert collect_sorted_rows(actual_df) == sort_rows(expected)


def test_edge_case_urls_use_longest_matching_rule(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "x://Example.ORG/es/",
        "http://example.org",
    ]
    urls += [
        "http://badexample.org/es/",
        "http://a.example.org/ES/",
        "http://a.com?/de/#/fr/",
    ]
    urls += [
        "http://example.org/en/10?u=http://b.com/fr/",
        "http://É..com/de/\n",
        "http://org/",
    ]
    urls += [f"http://{'a.' * 50_000}com/de/{'b/' * 50_000}"]
    rows = [*enumerate(urls), (4, urls[4]), (None, urls[4])]
    rules_df = create_rules_df(spark, queries.URL_RULES)
    actual_df = classify_urls(
        create_pages_df(spark, rows), rules_df, create_df(spark, LINKS_SCHEMA, [])
    )
    assert collect_sorted_rows(actual_df.drop("inherited_rule")) == sort_rows(
        expected_verdict(*row) for row in rows
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    rules = [("bad.test", None, BLOCK), ("Good.test", "/", ALLOW), (None, "/", BLOCK)]
    rules += [
        ("tie.test", "/", BLOCK),
        ("tie.test", "/", ALLOW),
        ("free.test", "/", "ignore"),
    ]
    links = [
        ("http://short.test/1", "http://unseen.test/hop"),
        ("https://unseen.test/hop#top", "http://bad.test/x"),
        ("http://bad.test/x", "http://good.test/"),
        ("http://bad.test/x", "http://mirror.test/?id=1"),
        ("http://free.test/", "http://tie.test/"),
        ("http://free.test/", None),
        ("nowhere", "http://bad.test/x"),
    ]
    verdicts = {
        "http://short.test/1": (BLOCK, "bad.test"),
        "https://MIRROR.test?utm_source=feed&id=1": (BLOCK, "bad.test"),
        "http://mirror.test/?id=2": (ALLOW, None),
        "http://me@bad.test.:443/other": (BLOCK, "bad.test"),
        "http://good.test/": (ALLOW, None),
        "http://tie.test/": (ALLOW, None),
        "http://free.test/": (ALLOW, None),
        "nowhere": (ALLOW, None),
    }
    tables = create_df(spark, RULE_SCHEMA, rules), create_df(spark, LINKS_SCHEMA, links)
    actual_df = classify_urls(create_pages_df(spark, enumerate(verdicts)), *tables)
    assert [row[4:] for row in collect_sorted_rows(actual_df)] == list(
        verdicts.values()
    )


def test_block_propagation_through_chains_and_hubs_matches_brute_force(
    spark, as_if_large
):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(12)] + [(n, 20) for n in range(21, 150)]
    edges += [(rng.randrange(150, 300), rng.randrange(150, 300)) for _ in range(70)]
    blocked = {12, 149, *rng.sample(range(150, 300), 10)}
    rules_df = create_rules_df(spark, {f"h{n}.test/": BLOCK for n in blocked})
    for _ in edges:
        blocked |= {
            node for edge in edges if blocked.intersection(edge) for node in edge
        }
    format_url = "http://h{}.test/".format
    links_df = create_df(spark, LINKS_SCHEMA, [map(format_url, edge) for edge in edges])
    actual_df = classify_urls(
        create_pages_df(spark, [(n, format_url(n)) for n in range(300)]),
        rules_df,
        links_df,
    )
    expected = [(n, BLOCK if n in blocked else ALLOW) for n in range(300)]
    assert collect_sorted_rows(actual_df, "page_id", "verdict") == expected


def test_extracts_canonical_and_refresh_links_from_html(spark):
    targets = {
        '<link rel="canonical" href="http://b.test/?x=1&amp;y=2">': "http://b.test/?x=1&y=2",
        "<LINK\nHREF='/top' REL=Canonical />": "https://a.test/top",
        """<meta content="0; URL='next'" http-equiv="Refresh">""": "https://a.test/dir/next",
        '<meta http-equiv="refresh" content="30">': None,
        '<link rel="stylesheet" href="canonical.css"><link rel="canonical">': None,
        '<!-- <link rel="canonical" href="/old"> -->': None,
        '<script>"<link rel=canonical href=/code>"</script>': None,
        "<link " * 100_000: None,
        None: None,
    }
    rows = [(n, f"https://a.test/dir/{n}", html) for n, html in enumerate(targets)]
    pages_df = with_conflicting_columns(
        create_df(spark, SCHEMAS["pages"], [*rows, (9, None, rows[0][2])])
    )
    expected = [(url, targets[html]) for _, url, html in rows if targets[html]]
    assert collect_sorted_rows(extract_page_links(pages_df)) == expected


def test_relative_url_resolution_matches_urljoin(spark):
    references = "g ./g g/ /g //g/h ?y #s .. ../g ../../../g g/./h/..".split()
    bases = ["http://a/b/c/d?q", "http://a"]
    rows = [(base, ref, urljoin(base, ref)) for base in bases for ref in references]
    links_df = create_df(spark, "base string, reference string, expected string", rows)
    target = normalise_url(resolve_url(col("base"), col("reference")))
    assert (
        collect_sorted_rows(
            links_df.filter(~target.eqNullSafe(normalise_url(col("expected"))))
        )
        == []
    )


def test_handles_empty_tables(spark):
    rules_df = create_rules_df(spark, {})
    links_df = create_df(spark, LINKS_SCHEMA, [])
    assert classify_urls(create_pages_df(spark, []), rules_df, links_df).isEmpty()
    unmatched_df = classify_urls(
        create_pages_df(spark, [(1, "http://a.test/")]), rules_df, links_df
    )
    assert collect_sorted_rows(unmatched_df, "rule", "verdict") == [(None, ALLOW)]
