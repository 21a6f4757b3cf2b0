"""Tests that URL verdicts match brute-force rule evaluation regardless of Bloom filter saturation."""

import itertools
import re

import pytest
from pyspark.sql.functions import col

from tests.llm import corpora, plain
from tests.llm.corpora import sort_rows
from vitalstream.frames import create_local_df
from vitalstream.llm.queries import URL_RULES, page_verdicts
from vitalstream.llm.url_filter import BlockedBloomFilter, filter_urls

# Synthetic URLs.
HOSTS = [
    "com",
    "Example.COM",
    "www.example.com",
    "a.www.example.com",
    "badexample.com",
    "x.net",
]
HOSTS += ["x.net:80", "x.net.", ".net", "u@www.example.com", "É.org", "a.b.org", ""]
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/1",
    "/es/x?y=/fr/",
    "/fr/#z",
    "?/en/",
    "/a\nb",
    "/x/y",
]
URLS = [f"https://{host}{path}" for host, path in itertools.product(HOSTS, PATHS)]
URLS += [
    None,
    "",
    "example.com/en/",
    "x?u=ftp://a.net/es/://b",
    "://a.com/" + "p" * 100_000,
]
URLS += URLS[:20]

RULES = [*URL_RULES, *URL_RULES, ("allow", "b.org", "/"), ("block", "org", "/x/")]
INVALID_RULES = [
    ("block", None, "/"),
    ("block", "com", None),
    (None, "com", "/"),
    ("block", "", ""),
]


def make_urls_df(spark, urls):
    return create_local_df(spark, [(url,) for url in urls], "url STRING").repartition(3)


def make_rules_df(spark, rules):
    return create_local_df(spark, rules, "verdict STRING, host STRING, path STRING")


def get_expected_verdict(url, rules):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = plain.ascii_lower(host), slash + path
    matching_rules = [
        (len(domain + path_prefix), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if (host == domain or host.endswith(f".{domain}"))
        and path.startswith(path_prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize(
    "options", [{}, {"bits_per_entry": 0, "max_broadcast_bytes": 0}], ids=len
)
def test_handles_edge_case_urls(spark, options):
    rules = RULES + [("block", f"other{i}.org", "/") for i in range(100)]
    result = filter_urls(
        make_urls_df(spark, URLS),
        make_rules_df(spark, rules + INVALID_RULES),
        **options,
    )
    assert sort_rows(result.collect()) == sort_rows(
        (url, *get_expected_verdict(url, rules)) for url in URLS
    )


def test_blocklist_matches_normalized_urls_and_rules_take_precedence(spark):
    blocklist_df = make_urls_df(
        spark, ["http://a.example.org/p/?y=2&x=1", "http://a.example.com/p", None, "p"]
    )
    expected_verdicts = {
        "https://me@A.example.org.:443/p?utm_source=feed&x=1&y=2#top": "block",
        "http://a.example.org/p?x=1": "allow",
        "http://a.example.org/P?x=1&y=2": "allow",
        "http://a.example.com/p": "allow",
        None: "allow",
    }
    result = filter_urls(
        make_urls_df(spark, expected_verdicts),
        make_rules_df(spark, URL_RULES),
        blocklist_df,
    )
    assert dict(result.select("url", "verdict").collect()) == expected_verdicts


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(110_000).select("id", col("id").cast("string").alias("key"))
    bloom = BlockedBloomFilter(keys_df.filter("id < 10000"), size_bytes=20_000)
    matched_df = keys_df.filter(bloom.might_contain(col("key")))
    assert matched_df.filter("id < 10000").count() == 10_000
    assert matched_df.filter("id >= 10000").count() < 1_000


def test_handles_empty_inputs(spark):
    assert (
        filter_urls(make_urls_df(spark, []), make_rules_df(spark, RULES)).collect()
        == []
    )
    result = filter_urls(
        make_urls_df(spark, ["http://a.net/es/"]), make_rules_df(spark, [])
    )
    assert tuple(result.first())[1:] == ("a.net", "/es/", None, "allow")


def test_handles_conflicting_columns(spark):
    urls_df = corpora.with_conflicting_columns(
        make_urls_df(spark, URLS[:5]), "host", "verdict"
    )
    result = filter_urls(
        urls_df, corpora.with_conflicting_columns(make_rules_df(spark, RULES), "url")
    )
    corpora.assert_conflicting_columns_preserved(
        result, "url", "host", "path", "rule", "verdict"
    )


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    pages = corpora.read_table_rows(sample_dir, "pages", "page_id", "url")
    expected = [
        (page_id, *get_expected_verdict(url, URL_RULES)) for page_id, url in pages
    ]
    assert sort_rows(page_verdicts(spark, sample_dir).collect()) == sort_rows(expected)
