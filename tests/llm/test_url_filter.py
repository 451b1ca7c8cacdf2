"""Test URL verdicts against brute-force rule matching. The hosts are synthetic."""

import random
import re

import pytest

from straintrace.errors import InputError
from straintrace.llm import corpus, queries, queries_sql
from straintrace.llm.url_filter import (
    RULE_SCHEMA,
    evaluate_url_rules,
    filter_allowed_urls,
)
from tests.llm.texts import with_clashing_columns
from tests.support import assert_matches_sql, assert_same_rows

PAGE_SCHEMA = "page_id long, url string"


def test_verdicts_match_brute_force_with_hash_prefix_collisions(table, any_size):
    rng = random.Random(8)

    def generate_host_and_path():
        host = ".".join(
            rng.choices(["a", "b", "ab", ""], (3, 3, 3, 1), k=rng.randint(1, 4))
        )
        return host, ("/" + "".join(rng.choices("xy/", k=4)))[: rng.randint(0, 5)]

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(200)
    ]
    pages = [
        (i, "http://{}{}".format(*generate_host_and_path()) + rng.choice(["", "?/x"]))
        for i in range(400)
    ]
    expected = []
    for page_id, url in pages:
        host, path = re.match(r"http://([^/?]*)([^?]*)", url).groups()
        matching_rules = [
            (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
            for verdict, domain, path_prefix in rules
            if domain
            and f".{host}".endswith(f".{domain}")
            and path.startswith(path_prefix)
        ]
        expected.append(
            (
                page_id,
                url,
                host,
                path,
                *max(matching_rules, default=(None, "block"))[-2:],
            )
        )
    verdicts = evaluate_url_rules(
        table(pages, PAGE_SCHEMA),
        table(rules, RULE_SCHEMA),
        default="block",
        prefix_bytes=1,
    )
    assert_same_rows(verdicts, expected)


def test_handles_edge_case_urls(table):
    long_host = "x." * 5000 + "example.net"
    long_path = "/en/" + "y/" * 50_000
    expected = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "HTTP://WWW.ÉXAMPLE.NET/En/?q=/en/": (
            "www.Éxample.net",
            "/En/",
            "net/",
            "block",
        ),
        "ftp://example.net": ("example.net", "", None, "allow"),
        "x://example.net:80/": ("example.net:80", "/", None, "allow"),
        "x://badexample.com/de/#top": ("badexample.com", "/de/", None, "allow"),
        "x://a.org/fr/\n://b.net/": ("a.org", "/fr/\n://b.net/", "org/fr/", "allow"),
        f"x://{long_host}{long_path}": (
            long_host,
            long_path,
            "example.net/en/",
            "allow",
        ),
    }
    pages = with_clashing_columns(
        table([(None, url) for url in expected] * 2, PAGE_SCHEMA)
    )
    rules = table(
        [*queries.URL_RULES, (None, "org", "/fr/\n"), ("block", None, "/")], RULE_SCHEMA
    )
    assert_same_rows(
        evaluate_url_rules(pages, rules),
        [(None, url, *fields) for url, fields in expected.items()],
    )
    allowed = [row for row in pages.collect() if expected[row.url][3] == "allow"]
    assert_same_rows(filter_allowed_urls(pages, rules), allowed)


def test_handles_empty_tables_and_rejects_unknown_verdicts(table):
    pages = table([(1, "http://a.net/")], PAGE_SCHEMA)
    assert evaluate_url_rules(pages, table([], RULE_SCHEMA)).first()[-2:] == (
        None,
        "allow",
    )
    assert not evaluate_url_rules(
        pages.limit(0), table(queries.URL_RULES, RULE_SCHEMA)
    ).collect()
    with pytest.raises(InputError, match="deny"):
        evaluate_url_rules(pages, table([("deny", "net", "/")], RULE_SCHEMA))


def test_query_matches_brute_force_on_sample_corpus(spark, medium_dir):
    expected = []
    for page in (
        corpus.read_table(spark, medium_dir, "pages").select("page_id", "url").collect()
    ):
        parsed = re.search(r"://([^/?#]*)([^?#]*)", page.url or "")
        host, path = (
            (parsed[1].encode().lower().decode(), parsed[2]) if parsed else ("", "")
        )
        matching_rules = [
            (len(domain + path_prefix), domain + path_prefix, verdict)
            for verdict, domain, path_prefix in queries.URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        expected.append(
            (
                page.page_id,
                host,
                path,
                *max(matching_rules, default=(None, "allow"))[-2:],
            )
        )
    assert_same_rows(queries.url_verdicts(spark, medium_dir), expected)


def test_query_matches_reference_sql(spark, medium_dir):
    verdicts = queries.url_verdicts(spark, medium_dir)
    assert_matches_sql(verdicts, queries_sql.URL_VERDICTS, medium_dir)
