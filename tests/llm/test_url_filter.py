"""Tests for explicit and mined URL rules. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

from blotter.llm import queries
from blotter.llm.url_filter import classify_urls
from blotter.llm.url_rules import RuleThresholds, mine_rules
from blotter.session import create_local_df
from tests.llm.support import random_text, read_records, with_conflicting_columns
from tests.support import assert_same_rows


def make_pages_df(spark, urls):
    return create_local_df(spark, enumerate(urls), "page_id long, url string")


def make_rules_df(spark, rules):
    return create_local_df(spark, rules, "rule string, verdict string")


def make_labels_df(spark, labels):
    return create_local_df(spark, labels, "url string, blocked boolean")


def test_longest_matching_explicit_rule_takes_precedence(spark):
    expected = {
        "HTTPS://WWW.Example.COM/en/A?x=/y#z": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "://É.net/fr/\n/x://y": ("É.net", "/fr/\n/x://y", "net/fr/", "block"),
        "ftp://tie/": ("tie", "/", "tie/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        f"x://{'a.' * 50_000}net/es/": (
            f"{'a.' * 50_000}net",
            "/es/",
            "net/es/",
            "block",
        ),
    }
    rules_df = make_rules_df(
        spark,
        [
            *queries.URL_RULES.items(),
            ("tie/", "allow"),
            ("tie/", "block"),
            (None, "block"),
        ],
    )
    pages_df = with_conflicting_columns(make_pages_df(spark, [*expected] * 2))
    classified_df = classify_urls(pages_df, rules_df)
    assert classified_df.columns == [
        *pages_df.columns,
        "path",
        "rule",
        "mined_rule",
        "confidence",
    ]
    expected_rows = [(url, *outcome) for url, outcome in expected.items()]
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"),
        expected_rows * 2,
    )


def test_mined_rule_requires_all_tokens_and_explicit_rule_overrides_it(
    spark, as_on_a_cluster
):
    patterns = [
        ("free", "spins", True),
        ("free", "books", False),
        ("gym", "spins", False),
    ]
    labels = [
        (f"http://{host}.test/{path}/{i}", blocked)
        for host, path, blocked in patterns
        for i in range(10)
    ]
    urls = [
        "http://FREE.other/spins",
        "http://free.other/",
        "http://other/spins",
        "http://free.ok/spins",
    ]
    labels_df = make_labels_df(spark, [*labels, (None, None)])
    classified_df = classify_urls(
        make_pages_df(spark, urls), make_rules_df(spark, [("ok/", "allow")]), labels_df
    )
    expected = [
        (0, "block", "host:free path:spins"),
        (1, "allow", None),
        (2, "allow", None),
        (3, "allow", None),
    ]
    assert_same_rows(classified_df.select("page_id", "verdict", "mined_rule"), expected)


def test_rules_from_long_urls_match_brute_force(spark):
    rng = random.Random(0)
    common_tokens = random_text("tracking", 12).split()
    baskets = {
        tuple(sorted(rng.sample("abcdefghijkl", 6) + common_tokens)) for _ in range(150)
    }
    blocked = {
        tokens: {*"ab"} <= {*tokens} or {*"cgl"} <= {*tokens} or rng.random() < 0.1
        for tokens in baskets
    }
    totals, support = Counter(), Counter()
    for tokens in baskets:
        subsets = [
            subset for size in (1, 2, 3) for subset in combinations(tokens, size)
        ]
        totals.update(subsets)
        support.update(subsets * blocked[tokens])
    candidates = [
        items
        for items in support
        if support[items] >= 5 and support[items] / totals[items] >= 0.9
    ]
    minimal = [
        items
        for items in candidates
        if not any({*other} < {*items} for other in candidates)
    ]

    labels_df = make_labels_df(
        spark,
        [("x:///" + "/".join(tokens), label) for tokens, label in blocked.items()] * 2,
    )
    rules_df = mine_rules(labels_df, RuleThresholds(min_confidence=0.9)).select(
        "items", "support", "confidence"
    )
    assert {("a", "b"), ("c", "g", "l")} <= {*minimal}
    expected = [
        (
            [f"path:{token}" for token in items],
            support[items],
            support[items] / totals[items],
        )
        for items in minimal
    ]
    assert_same_rows(rules_df, expected)


def test_empty_tables(spark):
    assert (
        classify_urls(make_pages_df(spark, []), make_rules_df(spark, [])).collect()
        == []
    )


def test_query_classifies_every_page_using_explicit_then_mined_rules(
    spark, medium_data
):
    rows = queries.url_verdicts(spark, medium_data).collect()
    assert len(rows) == len(read_records(medium_data, "pages")) and any(
        row.mined_rule for row in rows
    )
    for row in rows:
        matching_rules = [
            rule for rule in queries.URL_RULES if f".{rule}" in f".{row.host}{row.path}"
        ]
        assert row.rule == max(matching_rules, key=len, default=None)
        assert row.verdict == queries.URL_RULES.get(
            row.rule, "block" if row.mined_rule else "allow"
        )
