"""Test benchmark overlap detection against a brute-force comparison of all windows."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starsieve.llm import decontamination, jobs
from starsieve.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tests.helpers import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    make_random_text,
    read_sample_texts,
)


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def brute_force_overlaps(texts, items):
    overlaps = {}
    for item_id, item_words in reversed(list(enumerate(map(words, items)))):
        length, max_substitutions = min(len(item_words), 13), (
            2 if len(item_words) >= 13 else 0
        )
        windows = {
            tuple(item_words[start : start + length])
            for start in range(len(item_words) - length + 1)
        }
        for doc_id, doc_words in enumerate(map(words, texts if length >= 8 else [])):
            for start in range(len(doc_words) - length + 1):
                if any(
                    sum(map(str.__ne__, window, doc_words[start : start + length]))
                    <= max_substitutions
                    for window in windows
                ):
                    overlaps[doc_id, start] = item_id
    return sorted((*location, item_id) for location, item_id in overlaps.items())


def replace_words(text, positions):
    return " ".join(
        "swapped" if i in positions else word for i, word in enumerate(text.split())
    )


@pytest.mark.parametrize(("filter_bits", "contexts"), [(23, 64), (2, 1), (23, 0)])
def test_finds_exactly_the_windows_within_two_substitutions(
    spark, salted, monkeypatch, filter_bits, contexts
):
    monkeypatch.setattr(decontamination, "MAX_CONTEXTS", contexts)
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    rng = random.Random(1)
    items = [
        make_random_text(1, 13),
        make_random_text(2, 40),
        make_random_text(3, 10),
        make_random_text(4, 8),
        make_random_text(5, 7),
        make_random_text(2, 30),
        None,
        "",
    ]
    texts = [
        replace_words(items[0], positions)
        for count in (2, 3)
        for positions in combinations(range(13), count)
    ]
    for seed in range(100, 160):
        item = replace_words(
            rng.choice(items[:6]), rng.sample(range(40), rng.randrange(12))
        )
        texts.append(
            f"{make_random_text(seed, seed % 7)} {item.upper().replace(' ', ',\n')}! {make_random_text(-seed, seed % 3)}"
        )
    texts += [
        " ".join(items[0].split()[:9]),
        " ".join(items[0].split()[9:]),
        *EDGE_CASE_TEXTS,
    ]
    overlaps_df = find_overlaps(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    )
    assert to_sorted_tuples(overlaps_df) == brute_force_overlaps(texts, items)


def test_job_flags_benchmark_quotes_but_not_unrelated_documents(spark, sample):
    items = [
        words(text)
        for text in sample.query("SELECT text FROM benchmark")["text"].to_pylist()
    ]
    benchmark_ngrams = {
        tuple(item[i : i + 4]) for item in items for i in range(len(item) - 3)
    }
    flags = by_id(jobs.benchmark_overlaps(spark, sample.dir))
    exact_match_count = 0
    for doc_id, text in read_sample_texts(sample).items():
        doc_words = words(text)
        if any(" ".join(item) in " ".join(doc_words) for item in items):
            exact_match_count += 1
            assert flags[doc_id]["contaminated"]
        elif benchmark_ngrams.isdisjoint(
            zip(doc_words, doc_words[1:], doc_words[2:], doc_words[3:])
        ):
            assert not flags[doc_id]["contaminated"]
    assert exact_match_count > 5


def test_handles_long_documents_duplicates_and_null_ids(spark):
    item = make_random_text(1, 20)
    docs_df = make_documents_df(
        spark,
        [
            f"{make_random_text(2, 400_000)} {item}",
            None,
            (2, "ok"),
            (2, "ok"),
            (None, item),
        ],
    )
    docs_df = docs_df.withColumn("item_id", F.lit("own"))
    benchmark_df = make_benchmark_df(spark, [item, item])
    assert to_sorted_tuples(flag_contamination(docs_df, benchmark_df)) == [
        (0, True, 8, 0, 400_000),
        *[(doc_id, False, 0, None, None) for doc_id in (1, 2, 2)],
        (None, True, 8, 0, 0),
    ]
    assert to_sorted_tuples(drop_contaminated(docs_df, benchmark_df)) == [
        (1, None, "own"),
        *[(2, "ok", "own")] * 2,
    ]


def test_handles_empty_inputs(spark):
    clean_df = drop_contaminated(
        make_documents_df(spark, EDGE_CASE_TEXTS), make_benchmark_df(spark, [])
    )
    assert clean_df.count() == len(EDGE_CASE_TEXTS)
    assert (
        flag_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, EDGE_CASE_TEXTS)
        ).count()
        == 0
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask fits"):
        SpacedSeeds(substitutions=3)
    SpacedSeeds(substitutions=3, masks=("##-###", "###-##", "##----#-##"))
