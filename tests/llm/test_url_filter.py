"""Tests for URL filtering against brute-force rule matching. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.errors import PySparkException

from landfall.llm import queries, url_filter
from tests.llm.corpus import check_and_drop_colliding_columns, with_colliding_columns
from tests.support import assert_rows, create_df

RULES_SCHEMA = "host string, path string, verdict string"


def pages(spark, rows):
    return with_colliding_columns(create_df(spark, "page_id bigint, url string", rows))


def apply_reference_rules(page_id, url, rules):
    host, path = re.search(r"://([^/?#]*)([^?#]*)", (url or "") + "#://").groups()
    host = host.encode().lower().decode()
    matches = [
        (len(rule_host + prefix), len(rule_host), verdict, rule_host + prefix)
        for rule_host, prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matches, default=("allow", None))
    return page_id, host, path, rule, verdict


def test_edge_case_urls(spark):
    urls = [
        None,
        "",
        "a.net/x",
        "http://a.net",
        "http://A.NET/",
        "http://internet/",
        "x://net/?q",
    ]
    urls += [
        "http://example.net/en",
        "http://É.example.net/en/#x",
        "http://example.net:80/en/",
    ]
    urls += [
        "http://a.org?u=http://b.net/",
        "http:///en/",
        "http://" + "a." * 9000 + "net/" * 9000,
    ]
    rows = [*enumerate(urls), (4, urls[4]), (None, "http://m.example.com/de/1\n2")]
    rules = url_filter.create_rules_df(spark, queries.URL_RULES)
    expected = [apply_reference_rules(*row, rules.collect()) for row in rows]
    assert_rows(url_filter.classify_urls(pages(spark, rows), rules), expected)

    allowed = [row for row, verdict in zip(rows, expected) if verdict[-1] == "allow"]
    filtered = url_filter.drop_blocked(pages(spark, rows), rules)
    assert check_and_drop_colliding_columns(filtered, pages(spark, rows)) == sorted(
        allowed, key=repr
    )


def test_hash_prefix_collisions_do_not_cause_false_matches(spark):
    rng = random.Random(3)

    def generate_url_parts():
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("xy/", k=5)))[: rng.randrange(7)]

    rules = [
        (*generate_url_parts(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    rows = [
        (page_id, "http://" + "".join(generate_url_parts())) for page_id in range(1000)
    ]
    result = url_filter.classify_urls(
        pages(spark, rows), create_df(spark, RULES_SCHEMA, rules), prefix_bytes=1
    )
    assert_rows(result, [apply_reference_rules(*row, rules) for row in rows])


def test_allowlist_with_edge_case_rules(spark):
    rules = create_df(
        spark,
        RULES_SCHEMA,
        [("A.org", None, "allow"), (None, "/", "allow"), ("", "", "allow")],
    )
    df = pages(spark, [(1, "http://a.org"), (2, "http://b.org/"), (3, None)])
    assert_rows(
        url_filter.drop_blocked(df, rules, url_filter.BLOCK).select("page_id"), [(1,)]
    )
    with pytest.raises(PySparkException, match="neither allow nor block"):
        url_filter.classify_urls(
            df, create_df(spark, RULES_SCHEMA, [("a.org", "/", "maybe")])
        )


def test_no_rules(spark):
    result = url_filter.classify_urls(
        pages(spark, [(1, "x://a/b")]), create_df(spark, RULES_SCHEMA, [])
    )
    assert_rows(result, [(1, "a", "/b", None, "allow")])
