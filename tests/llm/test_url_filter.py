import random

import pytest

from sheafmill.llm.url_filter import apply_url_rules
from sheafmill.session import settings
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan

RULES_SCHEMA = "host string, path string, verdict string"


def test_host_and_path_matching_and_rule_precedence(table):
    rules = [
        ("net", "/", "block"),
        ("Example.net", "/en/", "allow"),
        ("a.test", None, "block"),
        ("test", "/ab", "allow"),
        ("b.test", "/", "block"),
        ("b.test", "/", "allow"),
        (None, "/", "block"),
        ("example.co", "m/", "block"),
        ("com", "/", None),
    ]
    expected = [
        (
            "HTTP://WWW.Example.NET/en/A?x#y",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://example.com/?u=http://x.net/", "example.com", "/", None, "allow"),
        ("x://É.a.test#/", "É.a.test", "", "a.test", "block"),
        ("x://a.test/abc", "a.test", "/abc", "test/ab", "allow"),
        ("x://b.test/abc", "b.test", "/abc", "b.test/", "block"),
        ("x://b.test/abc", "b.test", "/abc", "b.test/", "block"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = with_conflicting_columns(
        table("url string", *(row[:1] for row in expected))
    )
    actual = apply_url_rules(pages, table(RULES_SCHEMA, *rules))
    assert_rows_equal(actual.select("url", "host", "path", "rule", "verdict"), expected)
    assert_conflicting_columns_preserved(actual)
    assert "Python" not in get_physical_plan(
        actual
    ) and "Arrow" not in get_physical_plan(actual)


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_hash_prefix_collisions_do_not_change_results(spark, table, broadcast_bytes):
    rng = random.Random(1)

    def random_host_and_path():
        host = ".".join(rng.choices("abcd", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, 5)))

    rules = {random_host_and_path(): rng.choice(["allow", "block"]) for _ in range(300)}
    url_parts = [random_host_and_path() for _ in range(500)]
    expected = []
    for host, path in url_parts:
        matches = [
            (h, p)
            for h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        best_match = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        expected.append(
            (
                host,
                path,
                best_match and "".join(best_match),
                rules.get(best_match, "review"),
            )
        )
    pages = table("url string", *((f"s://{host}{path}",) for host, path in url_parts))
    rules_df = table(
        RULES_SCHEMA, *((*rule, verdict) for rule, verdict in rules.items())
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        assert_rows_equal(
            apply_url_rules(pages, rules_df, "review", prefix_bytes=1).drop("url"),
            expected,
        )


def test_very_long_url_is_matched_without_truncation(table):
    host = "a." * 200_000 + "net"
    path = "/b" * 200_000
    pages = table("url string", (f"http://{host}{path}",))
    actual = apply_url_rules(pages, table(RULES_SCHEMA, ("net", "/", "block")))
    assert_rows_equal(actual.drop("url"), [(host, path, "net/", "block")])


def test_empty_tables(table):
    assert (
        apply_url_rules(
            table("url string"), table(RULES_SCHEMA, ("net", "/", "block"))
        ).collect()
        == []
    )
    actual = apply_url_rules(table("url string", ("a://b/",)), table(RULES_SCHEMA))
    assert_rows_equal(actual, [("a://b/", "b", "/", None, "allow")])
