"""Test URL rules on hand-written cases and character n-gram models against a Python reference. All URLs are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dealdesk.llm.jobs import URL_RULES
from dealdesk.llm.urls import Rule, classify_urls
from dealdesk.operators.sizing import create_local_dataframe
from tests.llm.corpora import assert_no_python_udfs, with_conflicting_columns

RULES = [Rule("allow", "good.test"), Rule("block", "bad.test")]


def pages(spark, urls):
    return create_local_dataframe(spark, enumerate(urls), "page_id bigint, url string")


def generate_urls(domain, is_spam, count):
    rng = random.Random(f"{domain}{is_spam}")
    words = (
        "casino bets win free pills bonus".split()
        if is_spam
        else "news garden history science recipes travel".split()
    )
    return [
        f"https://{rng.choice(words)}.{domain}/{'-'.join(rng.sample(words, 2))}/{n}"
        for n in range(count)
    ]


def char_ngrams(url):
    padded = "\x02" * 4 + re.sub("^[a-z]+://", "", url).lower() + "\x03"
    return [padded[start : start + 5] for start in range(len(padded) - 4)]


def fit_reference_model(urls):
    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for url in urls for ngram in char_ngrams(url)):
        for start in range(5):
            counts_by_context[ngram[start:4]][ngram[4]] += 1

    def log_probability(ngram):
        probability = 1 / 256
        for start in reversed(range(5)):
            if counts := counts_by_context.get(ngram[start:4]):
                probability = (counts[ngram[4]] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        return math.log(probability)

    return lambda url: sum(map(log_probability, char_ngrams(url))) / len(
        char_ngrams(url)
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.COM/x?y=/z": ("a.com", "/x", "com/", "allow"),
        "http://m.example.com/en/1#top": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x?u=ftp://net/fr/\n://b": ("net", "/fr/\n://b", "net/fr/", "block"),
        "http://a.com": ("a.com", "", None),
        "http://É.com:80/": ("É.com:80", "/", None),
        "http://a.net/es": ("a.net", "/es", None),
        "a.com/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
        "http://a.org/" + "é" * 200_000: ("a.org", "/" + "é" * 200_000, None),
    }
    pages_df = with_conflicting_columns(
        pages(spark, [*cases, *cases]),
        "host",
        "verdict",
        "log_ratio",
        "url_key",
        "salt",
        "gram",
    )
    classified = classify_urls(
        pages_df.withColumn("page_id", F.nullif("page_id", F.lit(0))), URL_RULES
    )
    assert_no_python_udfs(classified)
    rows = classified.collect()
    assert len(rows) == 2 * len(cases)
    for row in rows:
        assert (row.host, row.path, row.rule, row.verdict)[
            : len(cases[row.url])
        ] == cases[row.url]
        assert row.verdict in ("allow", "block") and row.url_key == row.salt == "mine"


@pytest.mark.parametrize("broadcast_grams", [500_000, 300])
def test_unmatched_urls_are_classified_by_ngram_models(
    spark, monkeypatch, broadcast_grams
):
    monkeypatch.setattr("dealdesk.llm.urls.MOST_BROADCAST_GRAMS", broadcast_grams)
    allowed = generate_urls("good.test", False, 150)
    blocked = generate_urls("bad.test", True, 100)
    benign = generate_urls("other.test", False, 50)
    spam = generate_urls("other.test", True, 50)
    classified = classify_urls(
        pages(
            spark,
            [
                *allowed,
                *blocked,
                *benign,
                *spam,
                *[blocked[0]] * 200,
                "http://😀.test/😀",
            ],
        ),
        RULES,
    )
    rows_by_url = {
        row.url: row
        for row in classified.withColumn(
            "taught", F.expr("pmod(xxhash64(url), 5) > 0")
        ).collect()
    }
    allow_model, block_model = (
        fit_reference_model([url for url in urls if rows_by_url[url].taught])
        for urls in (allowed, blocked)
    )
    assert [row.log_ratio for row in rows_by_url.values()] == pytest.approx(
        [block_model(url) - allow_model(url) for url in rows_by_url]
    )
    assert {rows_by_url[url].verdict for url in benign} == {"allow"} and {
        rows_by_url[url].verdict for url in spam
    } == {"block"}
    assert (
        max(rows_by_url[url].p_block for url in allowed) < 0.1
        and min(rows_by_url[url].p_block for url in blocked) > 0.9
    )


def test_falls_back_to_rules_without_examples_of_both_classes(spark):
    urls = generate_urls("bad.test", True, 20) + generate_urls("other.test", True, 20)
    actual = {
        (row.rule, row.verdict, row.p_block)
        for row in classify_urls(pages(spark, urls), RULES).collect()
    }
    assert actual == {("bad.test/", "block", None), (None, "allow", None)}
    assert classify_urls(pages(spark, []), []).collect() == []
