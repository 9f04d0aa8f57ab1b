import re

import pytest

from lakewarden.llm.url_filter import RULE_SCHEMA, judge_urls
from tests.builders import make_df, physical_plan
from tests.compare import assert_rows
from tests.llm.corpus import collect_sorted_by_id, lower


def run_url_filter(spark, urls, rules, **options):
    pages_df = make_df(spark, "page_id bigint, url string", enumerate(urls))
    return judge_urls(pages_df, make_df(spark, RULE_SCHEMA, rules), **options).drop(
        "url"
    )


def brute_force_url_verdict(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        (len(rule_host + prefix), len(rule_host), rule_host + prefix, verdict)
        for rule_host, prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        ("org", "/", "allow"),
        ("Example.org", "/es/", "block"),
        ("ads.net", None, "block"),
    ]
    cases = {
        "https://A.Example.ORG/es/x?y#z": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "https://example.org?to=/es/": ("example.org", "", None, "review"),
        "x://ads.net": ("ads.net", "", "ads.net", "block"),
        "http://É.com/a://ads.net/": ("É.com", "/a://ads.net/", None, "review"),
        "example.org/es/": ("", "", None, "review"),
        None: ("", "", None, "review"),
    }
    invalid_rules = [(None, "/", "block"), ("", "", "block"), ("com", "/", None)]
    verdicts_df = run_url_filter(spark, cases, rules + invalid_rules, default="review")
    rows = collect_sorted_by_id(
        verdicts_df.select("page_id", "host", "path", "rule", "verdict")
    )
    assert [row[1:] for row in rows] == [*cases.values()]


@pytest.mark.parametrize("partitions", [1, 9])
def test_many_nested_and_conflicting_rules_match_brute_force(
    spark, configure, rng, partitions
):
    configure("spark.sql.shuffle.partitions", partitions)

    def make_host(max_labels):
        return ".".join(
            rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )

    def make_path():
        return "".join(
            ["/", *rng.choices(["/", "a", "b", "\U0010ffff"], k=4)][: rng.randint(0, 5)]
        )

    rules = [
        (make_host(3), make_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    urls = [f"http://{make_host(4)}{make_path()}" for _ in range(1000)] + [
        "http://ab.a/ab"
    ] * 500
    assert_rows(
        run_url_filter(spark, urls, rules).select(
            "page_id", "host", "path", "rule", "verdict"
        ),
        [
            (page_id, *brute_force_url_verdict(url, rules))
            for page_id, url in enumerate(urls)
        ],
    )


def test_empty_rules_yield_default_verdict(spark):
    assert_rows(
        run_url_filter(spark, ["http://a/"], []).select("rule", "verdict"),
        [(None, "allow")],
    )


def test_plan_has_no_python_udfs_or_nested_loop_joins(spark):
    plan = physical_plan(run_url_filter(spark, ["http://a/"], [("a", "/", "block")]))
    assert "Window" in plan and not re.search("Python|Arrow|NestedLoop|Cartesian", plan)
