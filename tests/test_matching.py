"""Tests that fuzzy matching returns the same results as brute-force scoring of every pair."""

import random

import pytest
from pyspark.sql import functions as F

from starsieve.functions.similarity import prepare_text
from starsieve.operators import matching
from starsieve.operators.matching import best_matches
from starsieve.operators.scorers import (
    EditSimilarity,
    NegativeEditDistance,
    WeightedSimilarity,
)
from starsieve.sources.inputs import create_small_df
from tests import brute_force
from tests.helpers import get_physical_plan, to_sorted_tuples

SCORERS = {
    "edit": (EditSimilarity(), brute_force.edit_score, 60),
    "weighted": (WeightedSimilarity(), brute_force.weighted_score, 59.5),
    "weighted, lax": (WeightedSimilarity(), brute_force.weighted_score, 25),
    "distance": (
        NegativeEditDistance(),
        lambda a, b: -brute_force.edit_distance(a, b),
        float("-inf"),
    ),
}
EDGE_CASE_TEXTS = [
    "x",
    "ñ",
    "--",
    "a a a a a a",
    "ab   cd",
    "cd-ab",
    "🚗 ab",
    "zq",
    "ab\ncd",
    "q" * 40,
]


def generate_random_texts(seed: int, count: int, letters: str) -> list[str]:
    """Generate distinct random names from a small alphabet to produce many near matches and ties."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return "".join(rng.choices(letters, k=rng.randint(1, 7)))

    texts = (
        " ".join(generate_word() for _ in range(rng.choice([1, 1, 2, 2, 3, 6])))
        for _ in range(count)
    )
    return list(dict.fromkeys(texts))


def search(spark, texts, choices, scorer, threshold):
    return best_matches(
        create_small_df(spark, [(text,) for text in texts], "text string"),
        create_small_df(
            spark, list(enumerate(choices)), "preference int, choice string"
        ),
        scorer,
        threshold,
    )


@pytest.mark.parametrize("letters", ["abcd", "abcdefghijklmné"])
@pytest.mark.parametrize(
    ("scorer", "score", "threshold"), SCORERS.values(), ids=SCORERS
)
def test_search_matches_brute_force(spark, scorer, score, threshold, letters):
    texts = sorted({*generate_random_texts(1, 120, letters), *EDGE_CASE_TEXTS, " "})
    choices = list(
        dict.fromkeys([*generate_random_texts(2, 50, letters), *EDGE_CASE_TEXTS[1::2]])
    )
    result = search(spark, texts, choices, scorer, threshold)
    expected = [
        (text, *brute_force.best_match(text, choices, score, threshold))
        for text in texts
    ]
    assert to_sorted_tuples(result) == [row for row in expected if row[1] is not None]
    assert "Cartesian" not in get_physical_plan(result)
    assert "NestedLoop" not in get_physical_plan(result)


@pytest.mark.parametrize(("scorer", "score", "_"), SCORERS.values(), ids=SCORERS)
def test_pairwise_scores_match_reference_implementation(spark, scorer, score, _):
    long_text = " ".join(generate_random_texts(6, 40, "abcde"))
    texts = [
        *generate_random_texts(3, 40, "abcde"),
        *EDGE_CASE_TEXTS,
        "b" * 64,
        long_text[:66],
        long_text[9:120],
    ]
    pairs = sorted((left, right) for left in texts for right in texts)
    prepared_cols = (prepare_text(scorer.form(F.col(side))) for side in "ab")
    scored = create_small_df(spark, pairs, "a string, b string").select(
        "*", scorer.score(*prepared_cols)
    )
    assert to_sorted_tuples(scored) == [
        (*pair, pytest.approx(score(*pair), abs=1.5e-6)) for pair in pairs
    ]


def test_best_match_is_found_regardless_of_first_token(spark):
    choices = ["alpha gamma one", "omega alpha"]
    result = search(spark, ["alpha omega"], choices, EditSimilarity(), 60)
    assert to_sorted_tuples(result) == [("alpha omega", "omega alpha", 100.0)]


def test_matches_only_within_group_regardless_of_distance(spark):
    texts = create_small_df(
        spark, [(1, "abc"), (2, "abc"), (3, "abc")], "area int, text string"
    )
    choice_rows = [(1, "abd", 1), (2, "wxyz", 1), (2, "zz", 3), (2, "y", 2)]
    choices = create_small_df(
        spark, choice_rows, "area int, choice string, preference int"
    )
    result = best_matches(texts, choices, NegativeEditDistance(), within=["area"])
    assert to_sorted_tuples(result) == [(1, "abc", "abd", -1), (2, "abc", "y", -3)]


def test_search_matches_brute_force_without_broadcast(spark, as_if_large):
    texts = sorted(generate_random_texts(4, 40, "abcde"))
    choices = generate_random_texts(5, 30, "abcde")
    scorer, score, threshold = SCORERS["weighted"]
    expected = [
        (text, *brute_force.best_match(text, choices, score, threshold))
        for text in texts
    ]
    result = search(spark, texts, choices, scorer, threshold)
    assert to_sorted_tuples(result) == [row for row in expected if row[1] is not None]


def test_empty_choices_return_no_matches(spark):
    assert (
        to_sorted_tuples(search(spark, ["abc"], [], WeightedSimilarity(), 59.5)) == []
    )


def test_cached_matches_are_updated_incrementally(spark, out, monkeypatch):
    scorer, score, threshold = SCORERS["weighted"]
    all_texts = generate_random_texts(7, 60, "abcde")
    all_choices = generate_random_texts(8, 60, "abcde")
    search_sizes = []

    def spy_best_matches(texts, choices, *args):
        search_sizes.append((texts.count(), choices.count()))
        return best_matches(texts, choices, *args)

    monkeypatch.setattr(matching, "best_matches", spy_best_matches)
    for texts, choice_indices in [
        (all_texts[:40], range(3, 40)),
        (all_texts[2:45], range(37)),
    ]:
        choice_rows = [(index, all_choices[index]) for index in choice_indices]
        result = matching.remembered_matches(
            create_small_df(spark, [(text,) for text in texts], "text string"),
            create_small_df(spark, choice_rows, "preference int, choice string"),
            *(scorer, threshold, out.warehouse()),
        )
        choices = [choice for _, choice in choice_rows]
        expected = [
            (text, *brute_force.best_match(text, choices, score, threshold))
            for text in texts
        ]
        assert to_sorted_tuples(result) == sorted(
            row for row in expected if row[1] is not None
        )
    _, (n_cached, n_new_choices), (n_uncached, _) = search_sizes
    assert n_new_choices == 3 and n_cached + n_uncached == 43 and n_uncached < 15
