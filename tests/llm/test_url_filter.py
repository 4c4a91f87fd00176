"""Tests for URL rules and path templates against hand-computed results."""

import pytest
from pyspark.sql import functions as F

from nextread.llm import queries
from nextread.llm.url_filter import (
    TemplateSettings,
    UrlRule,
    has_unwanted_word,
    classify_urls,
)
from tests.llm.corpus import with_conflicting_columns

LONG_PATH = "/a" * 20_000
# Maps each URL to its expected (host, path, rule, verdict).
URL_RULE_CASES = {
    "https://WWW.Example.org/es/1?x=/en/": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/17#top": (
        "example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/en/27": ("example.org", "/en/27", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "x://com/de/?to=http://a.org/": ("com", "/de/", "com/de/", "block"),
    "http://a.com/DE/": ("a.com", "/DE/", None, "allow"),
    "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
    "http://É.org?q": ("É.org", "", None, "allow"),
    f"http://a.net{LONG_PATH}\n": ("a.net", f"{LONG_PATH}\n", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_longest_matching_rule_applies_to_edge_case_and_duplicate_rows(spark):
    rows = [*enumerate(URL_RULE_CASES), *enumerate(URL_RULE_CASES), (None, None)]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )
    classified = classify_urls(
        pages, queries.URL_RULES, settings=TemplateSettings(depth=2)
    ).collect()
    assert sorted((row[:5] for row in classified), key=repr) == sorted(
        ((page_id, *URL_RULE_CASES[url]) for page_id, url in rows), key=repr
    )


def test_templates_propagate_labels_to_unlabelled_pages(spark):
    def make_pages(pattern, label, num_pages=40):
        names = [chr(97 + i // 26) + chr(97 + i % 26) for i in range(num_pages)]
        return [
            (pattern.format(name=name, number=n), label if n % 2 else None)
            for n, name in enumerate(names)
        ]

    labelled = [
        *make_pages("http://a.net/user/{name}/links", True),
        *make_pages("http://a.net/user/{name}/posts", False),
        *make_pages("http://b.net/user/{name}/links", None),
        *make_pages("http://c.net/tags/{number}", True, 4),
        *make_pages("http://c.net/search/{number}", True, 4),
        *make_pages("http://c.net/about/{number}", None, 4),
        *make_pages("http://d.net/{number}", True, 2),
    ]
    pages = spark.createDataFrame(labelled, "url string, bad boolean").withColumn(
        "page_id", F.hash("url")
    )
    grouped = classify_urls(pages, unwanted=F.col("bad")).groupBy(
        "host", "template", "verdict", F.round("purity", 3)
    )
    assert sorted(grouped.count().collect()) == [
        ("a.net", "/user/*/links", "block", 0.957, 40),
        ("a.net", "/user/*/posts", "allow", 0.005, 40),
        ("b.net", "/user/*/links", "allow", 0.1, 40),
        ("c.net", "/about/*", "allow", 0.1, 4),
        ("c.net", "/{similar}/*", "block", 0.82, 8),
        ("d.net", "/*", "allow", 0.55, 2),
    ]


def test_sample_pages_are_classified_by_rules_and_templates(spark, data_dir):
    sample_dir = str(data_dir / "sf0.1")
    classified = (
        queries.url_verdicts(spark, sample_dir)
        .withColumn("suspect", has_unwanted_word(F.col("host")))
        .collect()
    )
    assert len(classified) == queries.read_table(spark, sample_dir, "pages").count()
    for row in classified:
        host_rules = [
            rule
            for rule in queries.URL_RULES
            if f".{row.host}".endswith(f".{rule.host}")
        ]
        matches = [
            (rule.host + rule.path, rule.verdict)
            for rule in host_rules
            if row.path.startswith(rule.path)
        ]
        assert (row.rule, row.verdict) == max(
            matches, key=lambda rule: len(rule[0]), default=(None, row.verdict)
        )
    blocked = [
        row.suspect for row in classified if row.rule is None and row.verdict == "block"
    ]
    assert len(blocked) > 50 and all(blocked)


def test_handles_empty_input_and_rejects_unknown_verdict(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert classify_urls(pages, queries.URL_RULES).collect() == []
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(pages, [UrlRule("deny", "org", "/")])
