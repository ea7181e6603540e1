"""Tests that hash-join URL filtering matches brute-force rule evaluation. All URLs are synthetic."""

import re
from collections import Counter
from itertools import product
from random import Random

import pytest

from tests.comparison import to_multiset
from tillhouse.llm.url_filter import apply_url_rules

RULES_SCHEMA = "host string, path string, verdict string"


def compute_expected_verdict(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = "".join(char.lower() if char.isascii() else char for char in host)
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), rule[2] == "block", len(rule[0])),
        default=None,
    )
    return (
        host,
        path,
        best_rule and best_rule[0] + best_rule[1],
        best_rule[2] if best_rule else "allow",
    )


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_verdicts_match_brute_force_despite_hash_prefix_collisions(spark, prefix_bytes):
    rng = Random(1)
    hosts = [
        ".".join(labels)
        for depth in (1, 2, 3)
        for labels in product(["a", "ba", "c"], repeat=depth)
    ]
    paths = ["", "/", "/x", "/x/", "/xy", "/x/y/", "/x/y/z.html", "/X/"]
    rules = [
        (rng.choice(hosts), rng.choice(paths), rng.choice(["allow", "block"]))
        for _ in range(90)
    ]
    urls = [
        f"https://{host}{path}{rng.choice(['', '?q=/x/', '#/x/'])}"
        for host, path in product(hosts, paths)
    ]
    urls += [
        None,
        "",
        "a.c/x/",
        "://",
        "HTTP://WWW.BA.C/x/",
        "http://É.a/x",
        "http://a.c:80/",
        "http://a?u=http://c/",
    ]
    urls += [urls[0], "http://a.c/x/\ny", f"http://{'a.' * 20_000}c{'/x' * 20_000}"]
    pages_df = spark.createDataFrame(zip(urls), "url string").selectExpr(
        "*", "1 AS host", "2 AS digest"
    )
    result_df = apply_url_rules(
        pages_df, spark.createDataFrame(rules, RULES_SCHEMA), prefix_bytes=prefix_bytes
    )
    assert to_multiset(result_df) == Counter(
        (url, 2, *compute_expected_verdict(url, rules)) for url in urls
    )


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        ([], {(None, "review"): 2}),
        (
            [
                ("A.org", None, "block"),
                ("b.org", "x/", "allow"),
                (None, "/", "block"),
                ("b.org", "/x/y", None),
            ],
            {("a.org", "block"): 1, ("b.org/x/", "allow"): 1},
        ),
    ],
)
def test_handles_missing_and_malformed_rules(spark, rules, expected):
    pages_df = spark.createDataFrame(
        [("http://a.org",), ("http://b.org/x/y",)], "url string"
    )
    assert (
        to_multiset(
            apply_url_rules(
                pages_df, spark.createDataFrame(rules, RULES_SCHEMA), default="review"
            ),
            "rule",
            "verdict",
        )
        == expected
    )
