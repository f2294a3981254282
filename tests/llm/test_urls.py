import re
from urllib.parse import urlsplit

import pytest

from quadrant.llm import queries
from quadrant.llm.urls import DEFAULT_VOCABULARY, SiteRule, UrlVocabulary, classify_urls
from quadrant.sources.tables import create_local_dataframe
from tests.compare import assert_rows_equal, to_rows, run_sql


def pages(spark, cases: list[tuple]):
    return create_local_dataframe(
        spark, [(case[0], "extra") for case in cases], "url string, host string"
    )


def test_longest_matching_rule_takes_precedence(spark):
    # All URLs are synthetic.
    cases = [
        (
            "http://A.Example.ORG/es/x?q#f",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/porn", "example.org", "/ES/porn", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        ("a://É.com/de/\n://b", "É.com", "/de/\n://b", "com/de/", "block"),
        (
            "x://" + "a." * 50_000 + "com/fr/",
            "a." * 50_000 + "com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        ("example.com/de/", "", "", None, "allow"),
        *[(None, "", "", None, "allow"), ("", "", "", None, "allow")] * 2,
    ]
    classified_df = classify_urls(pages(spark, cases), queries.SITE_RULES)
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), cases
    )


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    cases = [
        ("http://example.net/XXX", "block", 1, 0),
        ("http://example.net/?q=%70orn4", "block", 1, 0),
        ("http://casino.example.net/poker-night", "block", 0, 2),
        ("http://casino.example.net/casino/casino", "allow", 0, 1),
        ("http://essex.example.net/alphabet/adulthood/sexé", "allow", 0, 0),
        ("warez", "block", 1, 0),
    ]
    classified_df = classify_urls(pages(spark, cases))
    assert_rows_equal(
        classified_df.select("url", "verdict", "n_strict", "n_soft"), cases
    )


def test_conflicting_rules_empty_inputs_and_invalid_verdict(spark):
    rules = [SiteRule("allow", "net"), SiteRule("block", "NET")]
    classified_df = classify_urls(
        pages(spark, [("a://b.net",)]), rules, UrlVocabulary((), ())
    )
    assert to_rows(classified_df.select("rule", "verdict")) == [("net", "block")]
    assert classify_urls(pages(spark, []), rules).isEmpty()
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(pages(spark, []), [SiteRule("maybe", "net")])


def test_url_verdicts_classifies_every_page(spark, larger_tables):
    expected = []
    for page_id, url in to_rows(
        run_sql("SELECT page_id, url FROM pages", larger_tables)
    ):
        _, host, path, *_ = urlsplit(url)
        matching_rules = [
            (rule.host + rule.path, rule.verdict)
            for rule in queries.SITE_RULES
            if f".{host.lower()}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        ]
        words = set(re.findall("[a-z]+", url.lower()))
        n_strict, n_soft = (
            len(words.intersection(terms)) for terms in DEFAULT_VOCABULARY[:2]
        )
        term_verdict = "block" if n_strict or n_soft > 1 else "allow"
        best_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, term_verdict)
        )
        expected.append((page_id, host.lower(), path, *best_match, n_strict, n_soft))
    assert_rows_equal(queries.url_verdicts(spark, larger_tables), expected)
