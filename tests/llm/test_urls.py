"""Tests for rule-based and model-based URL classification, using synthetic URLs."""

import math
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql_definition
from tests.llm.made_up import table, words
from waybill.llm.queries import url_verdicts
from waybill.llm.urls import ALLOW, BLOCK, UrlRule, apply_url_rules, classify_urls

PAGE_SCHEMA = "page_id long, url string"
RULES = [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "bad.test")]
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://example.com?x=/en/",
    "http://EXAMPLE.Com/en/A#b?c",
    "http://ÉX.example.com/EN/",
    "https://a.www.example.com/en/",
    "https://notexample.com/en/",
    "https://example.com:8080/en/",
    "http://net/es/😀\n/x",
    "http://internet/fr/",
    "x?to=ftp://a.net/fr/b://c.com/",
    "http://a.org/" + "long/" * 20_000,
]


def make_urls(host: str, language: str, seed: int, count: int) -> list[str]:
    return [
        f"https://{host}/{'/'.join(words(3, seed + n, language))}" for n in range(count)
    ]


def train_reference_witten_bell(training_urls: list[str], order: int):
    def extract_transitions(url: str) -> list[tuple[list[str], str]]:
        padded = "\x02" * order + url + "\x03"
        positions = range(order, len(padded))
        return [
            ([padded[pos - n : pos] for n in range(order + 1)], padded[pos])
            for pos in positions
        ]

    transition_counts = defaultdict(Counter)
    for contexts, character in (
        transition for url in training_urls for transition in extract_transitions(url)
    ):
        for context in contexts:
            transition_counts[context][character] += 1

    def log_probability(contexts: list[str], character: str) -> float:
        probability = 1 / 128
        for counts in filter(None, map(transition_counts.get, contexts)):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        return math.log(probability)

    return lambda url: mean(
        log_probability(*transition) for transition in extract_transitions(url)
    )


def test_rules_match_sql_definition_without_python_udfs(
    spark, sample_dir, tmp_path, capsys
):
    table(spark, enumerate(EDGE_CASE_URLS), PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    for input_dir in (sample_dir, str(tmp_path)):
        classified = url_verdicts(spark, input_dir)
        rule_verdict = F.when(F.col("rule").isNotNull(), F.col("verdict")).alias(
            "verdict"
        )
        assert_matches_sql_definition(
            classified.select(*classified.columns[:4], rule_verdict),
            "url_rule_matches",
            input_dir,
        )
        assert {row.verdict for row in classified.collect()} == {ALLOW, BLOCK}
        classified.explain()
        assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize("max_grams", [500_000, 40])
def test_log_ratios_match_reference_markov_models(spark, max_grams):
    urls = [
        *make_urls("good.test", "aa", 0, 30) * 2,
        *make_urls("bad.test", "bb", 0, 30),
        *EDGE_CASE_URLS,
    ]
    pages = table(spark, enumerate(urls), PAGE_SCHEMA)
    classified = classify_urls(pages, RULES, order=3, max_grams=max_grams)
    rows = classified.withColumn(
        "trains", F.pmod(F.xxhash64("url"), F.lit(5)) != 0
    ).collect()
    allow_model, block_model = (
        train_reference_witten_bell(
            list({r.url for r in rows if r.rule and r.trains and r.verdict == verdict}),
            3,
        )
        for verdict in (ALLOW, BLOCK)
    )
    expected = [block_model(row.url or "") - allow_model(row.url or "") for row in rows]
    assert len(rows) == len(urls)
    assert [row.log_ratio for row in rows] == pytest.approx(expected)


@pytest.mark.parametrize("max_grams", [500_000, 400])
def test_unmatched_urls_get_verdict_of_similar_urls(spark, max_grams):
    matched = make_urls("good.test", "aa", 0, 150) + make_urls("bad.test", "bb", 0, 50)
    unmatched = {
        ALLOW: make_urls("new.test", "aa", 500, 40),
        BLOCK: make_urls("new.test", "bb", 500, 40),
    }
    pages = table(
        spark, enumerate(matched + unmatched[ALLOW] + unmatched[BLOCK]), PAGE_SCHEMA
    )
    rows = (
        classify_urls(pages, RULES, max_grams=max_grams)
        .filter("rule IS NULL")
        .collect()
    )
    assert len(rows) == 80 and all(row.url in unmatched[row.verdict] for row in rows)


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [UrlRule(ALLOW, "a.test"), UrlRule(BLOCK, "test", "/bc")]
    pages = table(spark, [(1, "x://a.test/bc")], PAGE_SCHEMA)
    assert apply_url_rules(pages, rules).first().verdict == BLOCK


def test_handles_column_collisions_single_class_and_empty_input(spark):
    rows = [
        (None, url, *"abcd")
        for url in [*make_urls("bad.test", "bb", 0, 9), "x://other.test/"]
    ]
    pages = table(
        spark,
        rows,
        f"{PAGE_SCHEMA}, host string, verdict string, address string, row string",
    )
    unmatched = classify_urls(pages, RULES).filter("rule IS NULL")
    assert unmatched.select(
        "host", "verdict", "address", "row", "block_probability"
    ).collect() == [("other.test", ALLOW, "c", "d", 0.5)]
    assert classify_urls(pages.limit(0), []).count() == 0
