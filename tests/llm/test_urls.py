"""Tests for URL rules and learned templates. All URLs are synthetic."""

from urllib.parse import urlsplit

import pytest

from sparkrisk.frames import create_local_dataframe
from sparkrisk.llm.queries import URL_RULES, url_verdicts
from sparkrisk.llm.urls import ALLOW, BLOCK, RULE_SCHEMA, classify_urls, learn_templates
from tests.compare import get_physical_plan, to_sorted_rows
from tests.llm.corpus import read_rows, with_extra_columns, write_corpus

LABELLED_URLS_SCHEMA = "url string, is_bad boolean"


def make_labelled_urls(pattern: str, n_bad: int, n_good: int) -> list[tuple]:
    return [
        (f"http://{pattern.format(index)}", index < n_bad)
        for index in range(n_bad + n_good)
    ]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, tmp_path):
    expected = {
        "https://WWW.Example.COM/en/A?x=/y#z": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", BLOCK),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
        "http://example.com?/en/": ("example.com", "", None, ALLOW),
        "ftp://net/es/a://b/c": ("net", "/es/a://b/c", "net/es/", BLOCK),
        "http://É.planet/fr/\n": ("É.planet", "/fr/\n", None, ALLOW),
        "://a.net:80/fr/": ("a.net:80", "/fr/", None, ALLOW),
        "http://a.net/fr"
        + "/x" * 50_000: ("a.net", "/fr" + "/x" * 50_000, "net/fr/", BLOCK),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    result_df = url_verdicts(
        spark,
        write_corpus(
            tmp_path,
            pages=[(page_id, url, None) for page_id, url in enumerate(expected)],
        ),
    )
    assert [row[1:5] for row in to_sorted_rows(result_df)] == list(expected.values())
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas")
        if node in get_physical_plan(result_df)
    ]


def test_url_verdicts_classifies_every_page(spark, small):
    urls = {row["page_id"]: urlsplit(row["url"]) for row in read_rows(small, "pages")}
    rows = url_verdicts(spark, small).collect()
    verdict_by_rule = {host + path: verdict for verdict, host, path in URL_RULES}
    assert sorted(row[:3] for row in rows) == sorted(
        (page_id, url.hostname, url.path) for page_id, url in urls.items()
    )
    assert all(
        row.verdict
        == verdict_by_rule.get(row.rule, BLOCK if (row.purity or 0) >= 0.7 else ALLOW)
        for row in rows
    )
    assert any(row.purity for row in rows)


def test_templates_generalise_merge_and_block_bad_urls(spark, any_size):
    labelled_urls = [
        *(
            page
            for lang in ("de", "en", "fr")
            for page in make_labelled_urls(f"shop.test/{lang}/item/{{}}", 0, 40)
        ),
        *(
            page
            for lang in ("de", "en", "fr")
            for page in make_labelled_urls(f"shop.test/{lang}/tag/{{}}", 6, 0)
        ),
        *make_labelled_urls("blog.test/spam/{}.html", 30, 0),
        *make_labelled_urls("blog.test/junk/{}.html", 28, 2),
        *make_labelled_urls("blog.test/post/{}.html", 2, 98),
        *make_labelled_urls("tiny.test/{}", 2, 0),
        *((f"http://new.test/a/{index}", None) for index in range(20)),
    ]
    prior_bad_rate = 80 / 300
    expected = {
        # Tag pages only reach the minimum count for a branch when pooled across languages.
        "http://shop.test/fr/tag/777": (
            "/de|?/tag/#",
            pytest.approx((18 + 5 * prior_bad_rate) / 23),
            BLOCK,
        ),
        "http://shop.test/en/item/777": (
            "/de|?/item/#",
            pytest.approx(5 * prior_bad_rate / 125),
            ALLOW,
        ),
        "http://blog.test/spam/777.html": (
            "/junk|?/#",
            pytest.approx((58 + 5 * prior_bad_rate) / 65),
            BLOCK,
        ),
        "http://blog.test/junk/1.html": (
            "/junk|?/#",
            pytest.approx((58 + 5 * prior_bad_rate) / 65),
            ALLOW,
        ),
        "http://blog.test/post/777.html": (
            "/post/#",
            pytest.approx((2 + 5 * prior_bad_rate) / 105),
            ALLOW,
        ),
        "http://tiny.test/1": (
            "/#",
            pytest.approx((2 + 5 * prior_bad_rate) / 7),
            ALLOW,
        ),
        "http://shop.test/spam/777.html": ("/?/#", None, ALLOW),
        "http://new.test/a/1/": ("/a/#/", None, ALLOW),
        "http://new.test/a/1/c/d/e/f/g/h": ("/a/#/?/?/?/?/?", None, ALLOW),
    }
    template_tree = learn_templates(
        create_local_dataframe(spark, labelled_urls, LABELLED_URLS_SCHEMA)
    )
    allow_rule_df = create_local_dataframe(
        spark, [(ALLOW, "blog.test", "/junk/1.")], RULE_SCHEMA
    )
    classified_df = classify_urls(
        create_local_dataframe(spark, zip(expected), "url string"),
        template_tree,
        allow_rule_df,
    )
    assert {
        row.url: (row.template, row.purity, row.verdict)
        for row in classified_df.collect()
    } == expected


def test_uses_path_suffix_beyond_max_depth_and_large_rule_set_takes_precedence(spark):
    labelled_df = create_local_dataframe(
        spark,
        make_labelled_urls("a.test/x/ads/{}", 40, 0)
        + make_labelled_urls("a.test/x/news/{}", 0, 40),
        LABELLED_URLS_SCHEMA,
    )
    block_rules_df = spark.range(50_000).selectExpr(
        "'block' AS verdict", "id || '.test' AS host", "'/' AS path"
    )
    edge_case_rules = [
        (ALLOW, "7.test", "/"),
        (ALLOW, "8.test", "/ok"),
        (BLOCK, None, "/"),
        (None, "a.test", "/x/ads/"),
    ]
    expected = {
        "a.test/x/ads/99": BLOCK,
        "a.test/x/news/99": ALLOW,
        "www.7.test/": BLOCK,
        "8.test/ok": ALLOW,
    }
    urls_df = create_local_dataframe(
        spark, [(f"http://{url}",) for url in expected], "url string"
    )
    classified_df = classify_urls(
        urls_df,
        learn_templates(labelled_df, max_depth=1),
        block_rules_df.union(
            create_local_dataframe(spark, edge_case_rules, RULE_SCHEMA)
        ),
    )
    assert {
        row.host + row.path: row.verdict for row in classified_df.collect()
    } == expected


@pytest.mark.parametrize(
    "rows", [[], [(None, True)] * 30], ids=["empty", "repeated nulls"]
)
def test_handles_empty_input_and_null_urls_with_column_name_collisions(spark, rows):
    labelled_df = with_extra_columns(
        create_local_dataframe(spark, rows, LABELLED_URLS_SCHEMA),
        "HOST",
        "page",
        "rest",
        "verdict",
    )
    classified_df = classify_urls(
        labelled_df,
        learn_templates(labelled_df),
        create_local_dataframe(spark, [], RULE_SCHEMA),
    )
    assert to_sorted_rows(classified_df.select("page", "rest", "host", "verdict")) == [
        ("mine", "mine", "", BLOCK)
    ] * len(rows)
