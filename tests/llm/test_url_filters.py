"""Tests for URL classification, checked against a brute-force reference. All URLs are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql.functions import lit

from tallyhouse.llm import queries, url_filters
from tallyhouse.llm.url_filters import ALLOW, BLOCK
from tests.llm.support import create_typed_df, with_conflicting_columns
from tests.support import to_multiset, get_final_plan, rows, read_stored_rows

COLUMNS = "page_id host path rule pattern verdict"


def lower(text: str) -> str:
    return text.encode().lower().decode()


def fits(pattern: str, url: str) -> bool:
    start, body, end = re.fullmatch(r"(\|{0,2})(.*?)(\|?)", lower(pattern)).groups()
    wildcards = {"*": ".*", "^": r"([^a-z0-9_.%-]|\Z)"}
    anchor = {"": "", "|": r"\A", "||": r"\A[^:/?#]*://([^/?#]*[.@])?"}[start]
    regex = (
        anchor
        + "".join(wildcards.get(char, re.escape(char)) for char in body)
        + (r"\Z" if end else "")
    )
    return bool(re.search(regex, lower(url), re.DOTALL))


def reference_verdict(url: str | None, sites, patterns) -> tuple:
    host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = lower(host), slash + rest
    site_matches = [
        (len(domain + prefix), verdict, domain + prefix)
        for verdict, domain, prefix in sites
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    pattern_matches = [
        (verdict == ALLOW, len(text), text, verdict)
        for verdict, text in patterns
        if fits(text, url or "")
    ]
    _, site_verdict, rule = max(site_matches, default=(0, None, None))
    _, _, pattern, pattern_verdict = max(pattern_matches, default=(0, 0, None, ALLOW))
    return host, path, rule, pattern, site_verdict or pattern_verdict


def compile_rules(spark, sites, patterns):
    site_rules_df = url_filters.compile_site_rules(
        create_typed_df(spark, "verdict string, host string, path string", sites)
    )
    return site_rules_df.unionByName(
        url_filters.compile_pattern_rules(
            create_typed_df(spark, "verdict string, pattern string", patterns)
        )
    )


def pages(spark, urls):
    return with_conflicting_columns(
        create_typed_df(spark, "page_id long, url string", enumerate(urls))
    ).withColumn("verdict", lit(1))


def test_longest_site_rule_takes_precedence_over_patterns(spark):
    cases = {
        "http://A.Example.NET/en/login?x": (
            "a.example.net",
            "/en/login",
            "example.net/en/",
            "/login^",
            ALLOW,
        ),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", None, BLOCK),
        "http://myexample.net/en/1#top": (
            "myexample.net",
            "/en/1",
            "net/",
            None,
            BLOCK,
        ),
        "http://example.net?next=/en/": ("example.net", "", None, None, ALLOW),
        "http://example.com/cart": ("example.com", "/cart", None, "/cart^", BLOCK),
        "http://example.com/cartography": (
            "example.com",
            "/cartography",
            None,
            None,
            ALLOW,
        ),
        "http://example.com/wiki/cart": (
            "example.com",
            "/wiki/cart",
            None,
            "/wiki/",
            ALLOW,
        ),
        "example.net/": ("", "", None, None, ALLOW),
        None: ("", "", None, None, ALLOW),
    }
    classified_df = url_filters.classify_urls(
        pages(spark, cases),
        compile_rules(spark, queries.SITE_RULES, queries.URL_PATTERNS),
    )
    assert rows(classified_df, f"{COLUMNS} winners") == to_multiset(
        (i, *case, "mine") for i, case in enumerate(cases.values())
    )


def test_indexed_classification_matches_brute_force(spark):
    rng = random.Random(0)

    def random_text(parts: list[str], max_parts: int) -> str:
        return "".join(rng.choices(parts, k=rng.randint(1, max_parts)))

    fragments = ["a", "b", "ab", "A", "1", "é", *"..//?#-=$(\\"]
    urls = [
        f"http://{random_text(['a', 'b', 'B', '.'], 5)}{random_text([*fragments, '://', ' ', chr(10)], 8)}"
        for _ in range(600)
    ]
    urls += ["", None, urls[0], "http://a/" + "ba" * 500]
    sites = [
        (
            rng.choice([ALLOW, BLOCK]),
            random_text(["a", "b", "a.b"], 2),
            f"/{random_text(fragments[:8], 3)}"[: n % 4],
        )
        for n in range(40)
    ]
    prefixes = ["", "", "||", "|http"]
    pattern_fragments = [*fragments, *"**^^"]
    patterns = [
        (
            ALLOW if n % 15 == 0 else BLOCK,
            rng.choice(prefixes)
            + random_text(fragments, 3)
            + random_text(pattern_fragments, 4)
            + "|" * (n % 7 == 0),
        )
        for n in range(300)
    ]
    classified_df = url_filters.classify_urls(
        pages(spark, urls),
        compile_rules(spark, sites, [*patterns, patterns[0], (BLOCK, None)]),
    )
    assert rows(classified_df, COLUMNS) == to_multiset(
        (i, *reference_verdict(url, sites, patterns)) for i, url in enumerate(urls)
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    rules_df = compile_rules(
        spark,
        [(BLOCK, "rare.common", "/par")],
        [(BLOCK, "par/common/par*"), (BLOCK, "par*")],
    )
    tokens_df = create_typed_df(
        spark, "token string", [("common",), ("common",), ("rare",)]
    )
    expected = [
        ("rare.common/par", "rare"),
        ("par/common/par*", "common"),
        ("par*", ""),
    ]
    assert rows(
        url_filters.index_rules(rules_df, tokens_df), "name token"
    ) == to_multiset(expected)


def test_query_classifies_every_page_without_python_udfs_or_cross_join(spark, archive):
    classified_df = queries.url_verdicts(spark, archive)
    assert rows(classified_df, COLUMNS) == to_multiset(
        (
            row["page_id"],
            *reference_verdict(row["url"], queries.SITE_RULES, queries.URL_PATTERNS),
        )
        for row in read_stored_rows(archive, "pages")
    )
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_final_plan(classified_df)
    )


def test_handles_empty_pages_or_rules(spark):
    assert url_filters.classify_urls(
        pages(spark, []), compile_rules(spark, queries.SITE_RULES, [])
    ).isEmpty()
    assert rows(
        url_filters.classify_urls(
            pages(spark, ["a://b"]), compile_rules(spark, [], [])
        ),
        "verdict",
    ) == {(ALLOW,): 1}
