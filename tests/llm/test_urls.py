"""Tests for URL rules and the URL classifier. All URLs are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from starsieve.llm.urls import UrlModel, UrlRule, classify_urls, train_url_model
from starsieve.sources.inputs import create_small_df
from tests.helpers import get_physical_plan, to_records, to_sorted_tuples
from tests.llm.corpus import make_random_text

RULES = [
    UrlRule("block", "example.test", "/en/"),
    UrlRule("allow", "test", "/"),
    UrlRule("allow", "www.example.test", "/en/"),
    UrlRule("allow", "tie.test", "/"),
    UrlRule("block", "tie.test", "/"),
]
BLOCK_ALL = UrlModel((0.0,), 5.0)
CASES = [
    (
        "https://A.Example.TEST/en/X?q=/1#f",
        "a.example.test",
        "/en/X",
        "example.test/en/",
        "block",
    ),
    (
        "http://m.www.example.test/en/",
        "m.www.example.test",
        "/en/",
        "www.example.test/en/",
        "allow",
    ),
    ("http://badexample.test/en/", "badexample.test", "/en/", "test/", "allow"),
    ("http://example.test/EN/", "example.test", "/EN/", "test/", "allow"),
    ("http://example.test?a=/en/", "example.test", "", None, "block"),
    ("http://example.test:80/en/", "example.test:80", "/en/", None, "block"),
    ("x://É.test/a\nb://c#d", "É.test", "/a\nb://c", "test/", "allow"),
    ("://tie.test/", "tie.test", "/", "tie.test/", "block"),
    ("http://test/" + "é" * 300_000, "test", "/" + "é" * 300_000, "test/", "allow"),
    ("example.test/en/", "", "", None, "block"),
    ("", "", "", None, "block"),
    (None, "", "", None, "block"),
]


def make_labelled_df(spark, rows):
    return create_small_df(spark, rows, "url string, blocked boolean")


def make_training_examples(spark, seeds):
    """Generate URLs labelled as blocked only if "casino" is in the host or "pills" in the path."""
    templates = [
        ("casino", "", True),
        ("", "pills", True),
        ("pills", "casino", False),
        ("", "", False),
    ]
    rows = []
    for seed in seeds:
        host_keyword, path_keyword, blocked = random.Random(seed).choice(templates)
        a, b, c = make_random_text(seed, 3).split()
        rows.append((f"https://{a}{host_keyword}.test/{b}{path_keyword}/{c}", blocked))
    return make_labelled_df(spark, rows)


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    pages_df = create_small_df(spark, [(case[0],) for case in CASES * 2], "url string")
    classified_df = classify_urls(
        pages_df.withColumns({"host": F.lit(1), "rule": F.lit(2)}), BLOCK_ALL, RULES
    )
    actual = to_sorted_tuples(
        classified_df.select("url", "host", "path", "rule", "verdict")
    )
    assert len(actual) == 2 * len(CASES) and set(actual) == set(CASES)


def test_classifier_meets_holdout_accuracy_without_python_udf_or_shuffle(spark):
    train_df = make_training_examples(spark, range(400)).union(
        make_labelled_df(spark, [(None, True), ("x", None)])
    )
    classified_df = classify_urls(
        make_training_examples(spark, range(400, 700)), train_url_model(train_df)
    )
    assert (
        sum(
            (row["verdict"] == "block") == row["blocked"]
            for row in to_records(classified_df)
        )
        >= 294
    )
    assert not any(
        node in get_physical_plan(classified_df) for node in ("Python", "Exchange")
    )


@pytest.mark.parametrize(
    ("known", "verdict"),
    [([], "allow"), ([("a", False)], "allow"), ([("a", True)], "block")],
)
def test_empty_or_single_class_training_data_gives_constant_prediction(
    spark, known, verdict
):
    model = train_url_model(make_labelled_df(spark, known))
    classified_df = classify_urls(make_training_examples(spark, range(5)), model)
    assert {row["verdict"] for row in to_records(classified_df)} == {verdict}
    assert classify_urls(make_labelled_df(spark, []), model, RULES).count() == 0
