"""Tests for URL filter rules, checked against a brute-force matcher. All URLs are synthetic."""

import random
import re
from fnmatch import fnmatchcase

from pyspark.sql import functions as F

from tests.llm.corpora import internal_columns_preserved, with_internal_columns
from tests.support.compare import assert_same_rows
from tripmart.llm import url_filters
from tripmart.llm.frames import Steps
from tripmart.llm.url_filters import classify_urls, rule_table
from tripmart.sources.literal import create_literal_df


def pages(spark, urls):
    return create_literal_df(spark, [(url,) for url in urls], "url string")


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    rules = {
        "org/": "allow",
        "example.org/es/": "block",
        "example.org/en/1": "block",
        "A+B.net": "block",
    }
    expected = [
        (
            "http://WWW.Example.ORG/es/x?q=/en/#top",
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/15",
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org/x/es/", "example.org", "/x/es/", "org/", "allow"),
        ("http://my-example.org/es/", "my-example.org", "/es/", "org/", "allow"),
        ("http://example.org", "example.org", "", None, "review"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "review"),
        ("http://example.org.evil/es/", "example.org.evil", "/es/", None, "review"),
        ("http://É.com?to=http://example.org/es/", "É.com", "", None, "review"),
        (
            "http://x.com/a.example.org/es/",
            "x.com",
            "/a.example.org/es/",
            None,
            "review",
        ),
        ("x\n://a+b.net", "a+b.net", "", "A+B.net", "block"),
        ("http://aab.net/", "aab.net", "/", None, "review"),
        ("example.org/es/", "", "", None, "review"),
        (
            f"http://a.org/{'x/' * 50_000}",
            "a.org",
            f"/{'x/' * 50_000}",
            "org/",
            "allow",
        ),
        ("", "", "", None, "review"),
        (None, "", "", None, "review"),
        (None, "", "", None, "review"),
    ]
    classified_df = classify_urls(
        pages(spark, [row[0] for row in expected]),
        rule_table(spark, rules),
        default="review",
    )
    assert_same_rows(classified_df, expected)


def test_indexed_lookup_matches_brute_force(spark, many_tasks):
    rng = random.Random(1)
    segments = ["a", "ab", "b", "ads", "x-a"]

    def random_url(choices):
        host = ".".join(rng.choices(choices, k=rng.randint(1, 3)))
        return "/".join([host, *rng.choices(choices, k=rng.randint(0, 3))])

    rules = [
        (random_url([*segments, "a*", "*b", "*"]), rng.choice(["allow", "block"]))
        for _ in range(120)
    ]
    rules = [rule for rule in rules if len(rule[0]) > 4] + [
        ("/ads/", "block"),
        ("*/*/*/*", "block"),
    ]
    urls = [random_url(segments) for _ in range(1_000)]

    def matches(rule, url):
        (rule_host, rule_path), (host, path) = (
            re.match("([^/]*)(.*)", text).groups() for text in (rule, url)
        )
        return fnmatchcase(f".{host}", f"*.{rule_host or '*'}") and fnmatchcase(
            path, f"{rule_path}*"
        )

    def find_best_rule(url):
        matching_rules = [rule for rule in rules if matches(rule[0], url)]
        return max(
            matching_rules,
            key=lambda rule: (len(rule[0]), rule[1] == "block", rule),
            default=(None, "allow"),
        )

    rules_df = create_literal_df(
        spark,
        [*rules, *rules, (None, "block"), ("a", None)],
        "rule string, verdict string",
    )
    classified_df = classify_urls(
        pages(spark, [f"http://{url}" for url in urls]), rules_df
    )
    assert_same_rows(
        classified_df.select("url", "rule", "verdict"),
        [(f"http://{url}", *find_best_rule(url)) for url in urls],
    )


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    tokens_df = create_literal_df(
        spark,
        [("*",)] * 9 + [(".org",)] * 9 + [(".example",)] * 5 + [("/en",)] * 2,
        "token string",
    )
    rules_df = rule_table(
        spark,
        dict.fromkeys(
            ["example.org/en/1", "example.org/en", "ex*.org/", "*/"], "block"
        ),
    )
    with Steps(spark, "test") as workspace:
        token_by_rule = dict(
            url_filters._index_rules(rules_df, tokens_df, workspace)
            .select("rule", "token")
            .collect()
        )
    assert token_by_rule == {
        "example.org/en/1": "/en",
        "example.org/en": ".example",
        "ex*.org/": ".org",
        "*/": "*",
    }


def test_empty_inputs_and_column_name_collisions(spark):
    assert classify_urls(
        pages(spark, []), rule_table(spark, {"org/": "block"})
    ).isEmpty()
    colliding_df = with_internal_columns(pages(spark, ["http://a.org/"])).withColumns(
        {"verdict": F.lit(1), "host": F.lit(2)}
    )
    (row,) = classify_urls(colliding_df, rule_table(spark, {})).collect()
    assert (row.host, row.rule, row.verdict) == (
        "a.org",
        None,
        "allow",
    ) and internal_columns_preserved([row])
