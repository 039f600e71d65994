"""Tests for URL rule matching on hand-written cases, and character n-gram models against a reference implementation."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, count_if, explode, lit

from inventmap.llm import markov
from inventmap.llm.jobs import URL_RULES, page_url_verdicts
from inventmap.llm.url_filter import FOLDS, classify_urls
from tests.support import assert_same_rows, input_rows, records, sorted_tuples


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.org/en/2?x=/es/": ("www.example.org", "/en/2", "org/"),
        "https://example.org/en/15#top": ("example.org", "/en/15", "example.org/en/1"),
        "http://a.b.example.org/es/": ("a.b.example.org", "/es/", "example.org/es/"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/"),
        "http://example.org?/es/": ("example.org", "", None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None),
        "ftp://ÉCOLE.com/de/x://y": ("École.com", "/de/x://y", "com/de/"),
        "://com/fr/\n😀": ("com", "/fr/\n😀", "com/fr/"),
        "http://telecom/fr/": ("telecom", "/fr/", None),
        "http://long.net/" + "ab" * 50_000: ("long.net", "/" + "ab" * 50_000, None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages_df = pages(spark, cases).withColumns(
        {name: lit("extra") for name in ("host", "rule", "number", "gram")}
    )
    result = classify_urls(pages_df.union(pages_df), URL_RULES).toArrow()
    expected = [(page_id, *parts) for page_id, parts in enumerate(cases.values())]
    assert sorted_tuples(result, "page_id", "host", "path", "rule") == sorted_tuples(
        expected * 2
    )
    for row in records(result):
        model_verdict = "block" if row["block_probability"] > 0.5 else "allow"
        assert row["verdict"] == URL_RULES.get(row["rule"], model_verdict)


def grams(text: str, order: int) -> list[str]:
    padded = "\x02" * order + text + "\x03"
    return [padded[start : start + order + 1] for start in range(len(text) + 1)]


def reference_model(train_texts: list[str], order: int):
    transition_counts = defaultdict(Counter)
    for gram in (gram for text in train_texts for gram in grams(text, order)):
        for start in range(order + 1):
            transition_counts[gram[start:-1]][gram[-1]] += 1

    def probability(gram):
        if not gram:
            return 1 / markov.ALPHABET_SIZE
        counts = transition_counts[gram[:-1]]
        backoff_prob = probability(gram[1:])
        return (
            (counts[gram[-1]] + len(counts) * backoff_prob)
            / (counts.total() + len(counts))
            if counts.total() >= 2
            else backoff_prob
        )

    return probability


def test_smoothed_probabilities_match_reference_model(spark):
    train_texts = ["abracadabra", "abba", "cab😀"]
    eval_texts = ["dabz", ""]
    order = 2
    probability = reference_model(train_texts, order)
    texts_df = spark.createDataFrame(
        [(text, text in train_texts) for text in train_texts + eval_texts],
        "text string, taught boolean",
    )
    ngrams_df = texts_df.withColumn("gram", explode(markov.grams(col("text"), order)))
    counts_df = ngrams_df.groupBy("gram").agg(count_if("taught").alias("model"))
    expected = {
        (gram, math.log(probability(gram)))
        for text in train_texts + eval_texts
        for gram in grams(text, order)
    }
    assert_same_rows(
        markov.log_probabilities(counts_df, ["model"], order, min_context=2),
        list(expected),
    )


def test_unmatched_urls_get_verdict_of_similar_rule_matched_urls(spark):
    rng = random.Random(7)
    topics = {
        "allow": ["library", "science", "history", "archive"],
        "block": ["casino", "jackpot", "pills", "xxx"],
    }

    def make_url(verdict, tld):
        first, second, third = rng.choices(topics[verdict], k=3)
        return f"https://{first}-{second}.{tld}/{third}/{rng.randrange(10_000)}"

    unmatched_cases = [
        (make_url(verdict, "test"), verdict) for verdict in topics for _ in range(50)
    ]
    matched_urls = [make_url("allow", "example") for _ in range(300)] + [
        make_url("block", "invalid") for _ in range(100)
    ]
    pages_df = pages(spark, [url for url, _ in unmatched_cases] + matched_urls)
    rows = sorted(
        records(classify_urls(pages_df, {"example/": "allow", "invalid/": "block"})),
        key=lambda r: r["page_id"],
    )
    assert [row["verdict"] for row in rows[:100]] == [
        verdict for _, verdict in unmatched_cases
    ]
    assert sum(row["block_probability"] for row in rows[100:]) == pytest.approx(
        100, abs=2
    )


@pytest.mark.parametrize("examples", [1, 4])
def test_models_predict_both_verdicts_from_few_training_examples(spark, examples):
    sites = "library.example/archive", "casino.invalid/pills"
    matched_urls = [f"http://{site}/{i}" for site in sites for i in range(examples)]
    pages_df = pages(
        spark,
        ["http://library.test/archive", "http://casino.test/pills", *matched_urls],
    )
    unmatched_df = classify_urls(
        pages_df, {"example/": "allow", "invalid/": "block"}
    ).filter("rule IS NULL")
    assert sorted_tuples(unmatched_df, "page_id", "verdict") == [
        (0, "allow"),
        (1, "block"),
    ]


def test_supports_large_rules_table(spark):
    rule_expr = (
        "if(id % 2 = 0, concat('site', id, '.test/'), concat('big.test/', id)) AS rule"
    )
    allow_rules_df = spark.createDataFrame(
        [("test/", "allow"), ("big.test/123", "allow"), (None, "allow")]
    )
    rules_df = (
        spark.range(100_000)
        .selectExpr(rule_expr, "'block' AS verdict")
        .union(allow_rules_df)
    )
    pages_df = pages(
        spark,
        [
            "http://a.site42.test/",
            "http://site43.test/",
            "http://big.test/1234",
            "http://big.test/2",
        ],
    )
    expected = [
        ("site42.test/", "block"),
        ("test/", "allow"),
        ("big.test/123", "block"),
        ("test/", "allow"),
    ]
    assert [
        row[1:]
        for row in sorted_tuples(
            classify_urls(pages_df, rules_df), "page_id", "rule", "verdict"
        )
    ] == expected


def test_unmatched_urls_default_to_allow_without_training_examples(spark):
    assert sorted_tuples(
        classify_urls(pages(spark, ["http://a.net/"]), {}),
        "verdict",
        "block_probability",
    ) == [("allow", 0.5)]
    assert sorted_tuples(classify_urls(pages(spark, []), URL_RULES)) == []
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(pages(spark, []), {"net/": "maybe"})


def test_job_classifies_every_page_and_models_agree_with_rules(spark, data_dir):
    rows = records(page_url_verdicts(spark, data_dir))
    assert sorted(row["page_id"] for row in rows) == sorted(
        row["page_id"] for row in input_rows(data_dir, "pages")
    )

    urls = {row["page_id"]: row["url"] or "" for row in input_rows(data_dir, "pages")}
    labels = {urls[row["page_id"]]: row["verdict"] for row in rows if row["rule"]}
    folds = {
        url: zlib.crc32(hashlib.md5(url.encode()).hexdigest().encode()) % FOLDS
        for url in labels
    }
    normalized = {url: re.sub("^[a-z]+://", "", url.lower()) for url in urls.values()}
    models = {
        (fold, label): reference_model(
            [
                normalized[url]
                for url in folds
                if folds[url] != fold and labels[url] == label
            ],
            4,
        )
        for fold in (None, *range(FOLDS))
        for label in ("block", "allow")
    }
    for row in rows:
        url = urls[row["page_id"]]
        block_model, allow_model = (
            models[folds.get(url), verdict] for verdict in ("block", "allow")
        )
        log_ratios = [
            math.log(block_model(gram) / allow_model(gram))
            for gram in grams(normalized[url], 4)
        ]
        assert row["log_ratio"] == pytest.approx(
            sum(log_ratios) / len(log_ratios), abs=1e-6
        )
    agrees_with_rule = [
        (row["block_probability"] > 0.5) == (row["verdict"] == "block")
        for row in rows
        if row["rule"]
    ]
    assert sum(agrees_with_rule) >= 0.85 * len(agrees_with_rule)
