"""Tests for URL filtering. All hosts are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, floor, format_string, lit, translate, when

from tallyhouse.llm import queries
from tallyhouse.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls, is_likely_spam
from tallyhouse.operators import joins
from tests.support import assert_rows_equal, collect_rows

LABELLED_URLS_SCHEMA = "url string, bad boolean"


def null_label():
    return lit(None).cast("boolean")


def make_slugs(count):
    return [
        "".join("abcdefghij"[int(digit)] for digit in f"{n:03}") + "-x"
        for n in range(count)
    ]


def test_parses_host_and_path_and_applies_longest_matching_rule(frame):
    cases = {
        "HTTP://M.Example.NET/en/A?x=/de/#y": (
            "m.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "http://example.net?/x": ("example.net", "", None, ALLOW),
        "x://net/a://b\n": ("net", "/a://b\n", "net/", BLOCK),
        "://É.example.com/de/": ("É.example.com", "/de/", "example.com/de/", BLOCK),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, ALLOW),
        "http://internet/": ("internet", "/", None, ALLOW),
        **dict.fromkeys(["example.net/x", "", None], ("", "", None, ALLOW)),
    }
    result_df = filter_urls(
        frame("url string", zip(cases)), queries.URL_RULES, null_label()
    )
    expected = [(url, *outcome) for url, outcome in cases.items()]
    assert_rows_equal(
        result_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_equal_length_rules_prefer_longer_host_then_block(frame):
    rules = [
        UrlRule(BLOCK, "b", "/xy"),
        UrlRule(ALLOW, "a.b", "/"),
        UrlRule(ALLOW, "c", "/"),
    ]
    urls_df = frame("url string", zip(["s://a.b/xy", "s://c/"]))
    result_df = filter_urls(urls_df, [*rules, UrlRule(BLOCK, "c", "/")], null_label())
    assert_rows_equal(
        result_df.select("rule", "verdict"), [("a.b/", ALLOW), ("c/", BLOCK)]
    )


@pytest.mark.parametrize("hot_keys", [joins.HOT_KEYS, 1])
def test_templates_generalize_merge_and_classify_unlabelled_urls(
    frame, monkeypatch, hot_keys
):
    monkeypatch.setattr(joins, "HOT_KEYS", hot_keys)
    paths = [
        (f"{section}/{n}", False) for section in ("news", "blog") for n in range(20)
    ]
    paths += [(f"tag/{slug}/feed", True) for slug in make_slugs(20)]
    paths += [(f"tag/{slug}/about", False) for slug in make_slugs(20)]
    paths += [("tag/unseen/feed", None), ("news/777", None), ("a/b/c/d/e/f/g/h", True)]
    rows = [(f"https://big.example/{path}", is_bad) for path, is_bad in paths]
    rows += [("https://other.example/tag/unseen/feed", None)]

    result_df = filter_urls(frame(LABELLED_URLS_SCHEMA, rows), [], col("bad"))

    host_bad_rate = (21 + 4 * 0.1) / (81 + 4)
    assert_rows_equal(
        result_df.groupBy("template", "verdict", "bad_share").count(),
        [
            ("big.example/{blog|news}/{n}", ALLOW, 4 * host_bad_rate / 44, 41),
            ("big.example/tag/*/feed", BLOCK, (20 + 4 * host_bad_rate) / 24, 21),
            ("big.example/tag/*/about", ALLOW, 4 * host_bad_rate / 24, 20),
            ("big.example/*/*/*/*/*", ALLOW, (1 + 4 * host_bad_rate) / 5, 1),
            ("other.example/*/*/*", ALLOW, 0.1, 1),
        ],
    )


def test_blocks_small_bad_section_of_large_host(spark):
    row_id = col("id")
    slug = translate(floor(row_id / 100).cast("string"), "0123456789", "ghijklmnop")
    section = when(row_id < 190, "casino").otherwise(slug)
    url = format_string("s://big.example/%s/%d", section, row_id)
    urls_df = spark.range(100_000).select(url.alias("url"), (row_id < 190).alias("bad"))
    assert_rows_equal(
        filter_urls(urls_df, [], col("bad")).groupBy("template", "verdict").count(),
        [
            ("big.example/casino/{n}", BLOCK, 190),
            ("big.example/{h|...|ppp}/{n}", ALLOW, 99_810),
        ],
    )


def test_small_mixed_sections_do_not_transitively_merge_bad_and_clean_sections(frame):
    sections = {"news": (100, 1000), "casino": (85, 100)}
    sections |= {slug: (bad_count, 5) for bad_count, slug in enumerate(make_slugs(6))}
    rows = [
        (f"s://a.example/{section}/{n}", n < bad_count)
        for section, (bad_count, url_count) in sections.items()
        for n in range(url_count)
    ]
    result_df = filter_urls(frame(LABELLED_URLS_SCHEMA, rows), [], col("bad"))
    expected = {"/news/0": ALLOW, "/casino/0": BLOCK}
    assert_rows_equal(
        result_df.filter(col("path").isin(*expected)).select("path", "verdict"),
        expected.items(),
    )


@pytest.mark.parametrize("depth", [4, 2000])
def test_distinguishes_sections_at_any_path_depth(frame, depth):
    prefix = "a.example" + "/x" * depth
    section_labels = {"casino": True, "news": False}
    rows = [
        (f"s://{prefix}/{section}/{slug}", is_bad)
        for section, is_bad in section_labels.items()
        for slug in make_slugs(20)
    ]
    rows += [
        (f"s://{prefix}{suffix}", None)
        for suffix in ("", "/casino/unseen", "/news/one/of/few")
    ]
    assert_rows_equal(
        filter_urls(frame(LABELLED_URLS_SCHEMA, rows), [], col("bad"))
        .groupBy("template", "verdict")
        .count(),
        [
            (prefix, ALLOW, 1),
            (f"{prefix}/casino/*", BLOCK, 21),
            (f"{prefix}/news/*", ALLOW, 20),
            (f"{prefix}/news/*/*", ALLOW, 1),
        ],
    )


def test_rules_override_templates(frame):
    urls_df = frame(
        LABELLED_URLS_SCHEMA,
        [(f"s://a.example/{section}/{n}", True) for section in "xy" for n in range(9)],
    )
    result_df = filter_urls(urls_df, [UrlRule(ALLOW, "example", "/x/")], col("bad"))
    assert_rows_equal(
        result_df.select("rule", "verdict").distinct(),
        [("example/x/", ALLOW), (None, BLOCK)],
    )


def test_derives_weak_labels_from_url_or_html(frame):
    pages = [
        ("s://best-casino.example/", None),
        (
            "s://roads.example/",
            "<style>#a{b:0!important}</style><p>Fine &#38; plain words</p>",
        ),
        ("s://roads.example/", "<p>WIN!!! $$$ now</p>"),
        (None, None),
    ]
    labels_df = frame("url string, html string", pages).select(
        is_likely_spam(col("url"), col("html"))
    )
    assert collect_rows(labels_df) == [(True,), (False,), (True,), (None,)]


def test_handles_long_urls_duplicates_column_collisions_and_empty_input(frame):
    schema = "url string, host int, verdict int, shape int, `is.bad` int"
    for rows in ([("s://a.net" + "/x1" * 50_000, 1, 2, 3, None)] * 2, []):
        result_df = filter_urls(frame(schema, rows), queries.URL_RULES, null_label())
        assert [row[1:5] for row in result_df.collect()] == [
            ("a.net", BLOCK, 3, None)
        ] * len(rows)


def test_url_verdicts_query_covers_every_page_without_plan_hazards(
    spark, sample_dir, hazards
):
    result_df = queries.url_verdicts(spark, str(sample_dir))
    pages = pq.read_table(sample_dir / "pages.parquet").to_pylist()
    expected = [(page["page_id"], page["url"].split("/")[2]) for page in pages]
    assert_rows_equal(result_df.select("page_id", "host"), expected)
    assert hazards(result_df) == []
