"""Tests for the URL trie, using brute-force rule matching as the reference."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, assert_same_table, get_physical_plan
from tests.llm.corpus import frame, run_reference_sql, with_conflicting_columns
from tillroll.llm.jobs import url_verdicts
from tillroll.llm.url_filter import (
    RULES_SCHEMA,
    build_trie,
    find_matching_rules,
    apply_url_rules,
)
from tillroll.operators.skew import BROADCAST_SETTING
from tillroll.sources.tables import inline_table

HOSTS = st.text("ab.", max_size=4)
PATHS = st.text("ab/", max_size=4)


@settings(max_examples=500, deadline=None)
@given(st.sets(st.tuples(HOSTS, PATHS), max_size=30), HOSTS, PATHS)
def test_trie_lookup_matches_brute_force(rules, host, path):
    matches = find_matching_rules(
        build_trie(("block", *rule) for rule in rules), host, path
    )
    assert set(matches) == {
        (len(domain + prefix), len(domain), "block", domain + prefix)
        for domain, prefix in rules
        if (not domain or f".{host}".endswith(f".{domain}")) and path.startswith(prefix)
    }


def test_url_verdicts_match_reference_sql_without_shuffle(spark, any_corpus):
    verdicts_df = url_verdicts(spark, any_corpus)
    assert (
        "Exchange" not in get_physical_plan(verdicts_df)
        and get_physical_plan(verdicts_df).count("ArrowEvalPython") == 1
    )
    assert_same_table(verdicts_df, run_reference_sql("url_verdicts", any_corpus))


@pytest.mark.parametrize("broadcast_bytes", [2**20, 400])
def test_rule_precedence_is_independent_of_broadcast_size(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_SETTING, broadcast_bytes)
    rules = [
        ("block", "Example.org", None),
        ("allow", "example.org", "/docs/"),
        ("block", "example.org", "/docs/old"),
        ("allow", "tie.net", "/"),
        ("block", "tie.net", "/"),
        ("allow", "a.io", "/"),
        ("block", "io", "/xy"),
        ("allow", None, "/robots.txt"),
    ]
    expected = [
        ("http://EXAMPLE.org", "example.org", "block"),
        ("http://www.example.org/docs/a?x", "example.org/docs/", "allow"),
        ("http://example.org/docs", "example.org", "block"),
        ("http://example.org/docs/older/1", "example.org/docs/old", "block"),
        ("http://notexample.org/docs/", None, "block"),
        ("http://tie.net/", "tie.net/", "block"),
        ("http://a.io/xy", "a.io/", "allow"),
        ("http://any.com/robots.txt", "/robots.txt", "allow"),
        ("example.org/docs/", None, "block"),
        (None, None, "block"),
    ]
    pages_df = with_conflicting_columns(
        frame(spark, [(1, url) for url, *_ in expected], "pages")
    )
    pages_df = pages_df.withColumnRenamed("html", "host")
    verdicts_df = apply_url_rules(
        pages_df, inline_table(spark, rules * 2, RULES_SCHEMA), default="block"
    )
    assert verdicts_df.columns == [*pages_df.columns, "path", "rule", "verdict"]
    assert_same_rows(verdicts_df.select("url", "rule", "verdict"), expected)


def test_empty_rules_use_default_and_invalid_verdict_raises(spark):
    pages_df = frame(spark, [(1, "http://a.org/")], "pages")
    assert (
        apply_url_rules(pages_df, inline_table(spark, [], RULES_SCHEMA)).first().verdict
        == "allow"
    )
    with pytest.raises(ValueError, match="deny"):
        apply_url_rules(
            pages_df, inline_table(spark, [("deny", "org", "/")], RULES_SCHEMA)
        )
