import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from modelyard.llm import queries, queries_sql, url_rules
from modelyard.runtime import create_small_df
from tests.helpers import assert_same_rows, read_raw_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    run_sql,
    add_conflicting_columns,
)

HOSTS = st.text("ab.", max_size=5)
PATHS = st.text("ab/", max_size=5)


def test_query_matches_sql_reference(spark, any_dir):
    assert_same_rows(
        queries.url_verdicts(spark, any_dir),
        run_sql(any_dir, queries_sql.URL_VERDICTS_SQL),
    )


@given(
    st.lists(st.tuples(HOSTS, PATHS, st.sampled_from(url_rules.VERDICTS)), max_size=30),
    HOSTS,
    PATHS,
)
def test_trie_lookup_matches_brute_force(rules, host, path):
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if (not domain or f".{host}".endswith(f".{domain}"))
        and path.startswith(path_prefix)
    ]
    assert url_rules.find_longest_match(url_rules.build_trie(rules), host, path) == max(
        matching_rules, default=None
    )


@pytest.mark.parametrize("trie_bytes", [1 << 20, 40], ids=["trie", "joins"])
def test_longest_match_takes_precedence_and_ties_resolve_to_block(
    spark, monkeypatch, trie_bytes
):
    monkeypatch.setattr(url_rules, "MAX_TRIE_RULE_BYTES", trie_bytes)
    rules = [
        ("Example.org", None, "allow"),
        ("example.org", "/ad", "block"),
        ("example.org", "/ads/ok/", "allow"),
    ]
    rules += [
        ("tie.example", "/", "allow"),
        ("tie.example", "/", "block"),
        ("example.net", "/", None),
    ]
    expected = [
        ("http://a.example.org", "example.org", "allow"),
        ("http://example.org/admin", "example.org/ad", "block"),
        ("http://example.org/ads/ok/" + "x/" * 50_000, "example.org/ads/ok/", "allow"),
        ("http://tie.example/", "tie.example/", "block"),
        ("http://example.net/", None, "block"),
    ]
    pages = add_conflicting_columns(
        create_small_df(spark, expected, "url string"), "host", "verdict"
    )
    result = url_rules.apply_url_rules(
        pages, create_small_df(spark, rules, url_rules.RULE_SCHEMA), default="block"
    )
    assert_same_rows(result.select("url", "rule", "verdict"), expected)
    assert_extra_columns_preserved(result)


def test_join_fallback_matches_broadcast_trie(spark, monkeypatch, without_broadcasts):
    rng = random.Random(0)

    def random_string(alphabet: str) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(0, 4)))

    rule_rows = [
        (
            random_string("aé."),
            f"/{random_string('a😀/')}",
            rng.choice(url_rules.VERDICTS),
        )
        for _ in range(60)
    ]
    rule_rows += [("a", None, "block")]
    urls = [
        f"x://{random_string('aé.')}/{random_string('a😀/')}" for _ in range(300)
    ] + [None, "x://a", "x://a.a/a"] * 50
    pages = create_small_df(spark, zip(urls), "url string")
    rules = create_small_df(spark, rule_rows, url_rules.RULE_SCHEMA)
    trie_result = url_rules.apply_url_rules(pages, rules)
    assert trie_result.select("rule").distinct().count() > 10
    monkeypatch.setattr(url_rules, "MAX_TRIE_RULE_BYTES", 0)
    assert_same_rows(url_rules.apply_url_rules(pages, rules), trie_result)
    assert url_rules.apply_url_rules(pages.limit(0), rules).isEmpty()


@pytest.mark.parametrize(
    ("verdict", "default"), [("maybe", "allow"), ("block", "maybe")]
)
def test_unknown_verdict_raises_value_error(spark, verdict, default):
    rules = create_small_df(spark, [("com", "/", verdict)], url_rules.RULE_SCHEMA)
    with pytest.raises(ValueError, match="maybe"):
        url_rules.apply_url_rules(
            create_small_df(spark, [], "url string"), rules, default=default
        )


def reference_classify_url(url: str | None) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (domain + path_prefix, verdict)
        for domain, path_prefix, verdict in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def test_query_matches_brute_force(spark, any_dir):
    expected = [
        (page["page_id"], *reference_classify_url(page["url"]))
        for page in read_raw_rows(any_dir, "pages")
    ]
    assert_same_rows(queries.url_verdicts(spark, any_dir), expected)


def test_long_urls_are_classified_without_truncation(spark):
    urls = [
        f"http://{'a.' * 100_000}example.com/en/",
        f"http://x.net/fr/{'b/' * 100_000}?{'c' * 100_000}",
    ]
    pages = create_small_df(spark, zip(urls), "url string")
    rules = create_small_df(spark, queries.URL_RULES, url_rules.RULE_SCHEMA)
    assert_same_rows(
        url_rules.apply_url_rules(pages, rules),
        [(url, *reference_classify_url(url)) for url in urls],
    )
