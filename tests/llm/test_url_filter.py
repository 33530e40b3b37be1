import pytest

from frota.llm import jobs
from frota.llm.sql import URL_VERDICTS
from frota.llm.url_filter import classify_urls
from frota.sources.scratch import create_small_dataframe
from tests.llm.support import (
    run_reference_sql,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, executed_plan, records

# All URLs are synthetic.
CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.net/en/", "", "", None, "allow"),
    ("HTTP://WWW.Example.NET/De/É?x=/y#z", "www.example.net", "/De/É", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    (
        "http://xxx.example.net/en/1",
        "xxx.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("http://example.com/de/#x", "example.com", "/de/", "example.com/de/", "block"),
    ("http://a.example?to=ftp://b.net/", "a.example", "", None, "allow"),
    ("http://a.example/%58XX9", "a.example", "/%58XX9", None, "block"),
    (
        "http://essex.example/specialist/hotel",
        "essex.example",
        "/specialist/hotel",
        None,
        "allow",
    ),
    ("http://casino.example/casino", "casino.example", "/casino", None, "allow"),
    ("http://casino.example/?big_win", "casino.example", "/", None, "block"),
    (f"http://a.example/?{'long-' * 200_000}warez", "a.example", "/", None, "block"),
]


def test_job_matches_reference_sql(spark, source):
    classified_df = jobs.url_verdicts(spark, source)
    assert_same_rows(classified_df, run_reference_sql(source, URL_VERDICTS))
    assert "html" not in executed_plan(
        classified_df
    ) and "Exchange" not in executed_plan(classified_df)


def test_applies_site_rules_and_default_terms(spark):
    pages_df = create_small_dataframe(
        spark, [case[:1] for case in CASES * 2], "url string"
    )
    rows = records(
        classify_urls(
            with_conflicting_columns(pages_df, "host", "verdict", "soft_hits"),
            jobs.SITE_RULES,
        )
    )
    assert preserves_conflicting_columns(rows)
    columns = ["url", "host", "path", "rule", "verdict"]
    assert_same_rows([[row[name] for name in columns] for row in rows], CASES * 2)


def test_counts_overlapping_custom_terms(spark):
    pages_df = create_small_dataframe(
        spark, [("x://get-rich-quick",), ("x://get-rich",)], "url string"
    )
    terms = ["Get-Rich", "rich", "rich-quick"]
    classified_df = classify_urls(
        pages_df, strict_terms=[], soft_terms=terms, soft_limit=3
    )
    assert_same_rows(
        classified_df.select("weight", "verdict"), [(1.0, "block"), (2 / 3, "allow")]
    )
    assert (
        classify_urls(pages_df, strict_terms=[], soft_terms=[])
        .filter("weight > 0")
        .count()
        == 0
    )


def test_handles_empty_input_and_rejects_invalid_rules(spark):
    pages_df = create_small_dataframe(spark, [], "url string")
    assert classify_urls(pages_df).collect() == []
    with pytest.raises(ValueError, match="deny"):
        classify_urls(pages_df, {"net/": "deny"})
