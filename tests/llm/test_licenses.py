"""Test license scanning against a reference alignment matrix and texts with known notices."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as effort
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starsieve.llm import jobs
from starsieve.llm.license_texts import TEMPLATES, LicenseTemplate
from starsieve.llm.licenses import WINNOW_WINDOW, align, scan_licenses, winnow
from tests.helpers import to_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    make_random_text,
    read_sample_texts,
)

WORD_LISTS = st.lists(st.integers(1, 4), min_size=1, max_size=25)
MIT_GRANT = next(
    template.text for template in TEMPLATES if template.license_id == "MIT"
)


def scan(spark, texts):
    results = by_id(
        scan_licenses(
            make_documents_df(spark, texts).withColumn("licenses", F.lit("old"))
        )
    )
    return [results[doc_id]["licenses"] for doc_id in range(len(texts))]


@effort(deadline=None, database=None, max_examples=300)
@given(WORD_LISTS, WORD_LISTS, st.integers(-25, 10), st.integers(1, 50))
def test_banded_alignment_score_matches_reference(
    template, text, band_start, band_width
):
    band = range(band_start, band_start + band_width)
    scores = {}
    for i, template_word in enumerate(template):
        for j, word in enumerate(text):
            if j - i in band:
                diagonal_score = scores.get((i - 1, j - 1), 0) + (
                    2 if word == template_word else -1
                )
                scores[i, j] = max(
                    0,
                    diagonal_score,
                    scores.get((i - 1, j), 0) - 1,
                    scores.get((i, j - 1), 0) - 1,
                )
    alignments = align(np.array(template), np.array(text), band)
    assert max((a.score for a in alignments), default=0) == max(
        scores.values(), default=0
    )
    assert all(
        0 <= a.first <= a.stop - a.matched and a.stop <= len(text) for a in alignments
    )


@effort(deadline=None, database=None)
@given(WORD_LISTS)
def test_every_window_contains_a_fingerprint(hashes):
    assert np.diff([-1, *winnow(np.array(hashes)), len(hashes)]).max() <= WINNOW_WINDOW


def test_uniquely_identifies_and_locates_every_template(spark):
    texts = [
        f"🙂 {make_random_text(i, i)}\n{template.text.upper()}\n{make_random_text(-i, 9)}"
        for i, template in enumerate(TEMPLATES)
    ]
    for template, text, (notice,) in zip(TEMPLATES, texts, scan(spark, texts)):
        assert (notice["license_id"], notice["coverage"]) == (template.license_id, 1.0)
        assert text[notice["start"] : notice["end"]] == template.text.upper().rstrip(
            "."
        )


def test_edits_reduce_coverage(spark):
    words = MIT_GRANT.split()
    # Synthetic edit of the notice: one word replaced, three deleted and five inserted.
    edited_text = " ".join(
        [
            *words[:10],
            "changed",
            *words[11:30],
            *words[33:60],
            make_random_text(1, 5),
            *words[60:],
        ]
    )
    (notice,), truncated_matches, unknown_license_matches = scan(
        spark, [edited_text, " ".join(words[:40]), "Released under the Zed License"]
    )
    total_words = len(MIT_GRANT.replace("/", " ").split())
    assert notice == {
        "license_id": "MIT",
        "coverage": (total_words - 4) / total_words,
        "start": 0,
        "end": len(edited_text) - 1,
    }
    assert truncated_matches == unknown_license_matches == []


def test_handles_edge_case_long_and_repetitive_texts(spark):
    long_text = f"{make_random_text(1, 400_000)} Released under the MIT License. All rights reserved."
    *edge_case_notices, trailing_notices, repeated_notices = scan(
        spark,
        [
            *EDGE_CASE_TEXTS,
            "All rights",
            "reserved",
            long_text,
            "All rights reserved. " * 25_000,
        ],
    )
    assert not any(edge_case_notices) and len(repeated_notices) == 25_000
    assert [
        long_text[notice["start"] : notice["end"]] for notice in trailing_notices
    ] == [
        "Released under the MIT License",
        "All rights reserved",
    ]
    assert scan(spark, []) == [] and scan(spark, [None]) == [[]]


def test_job_finds_notices_in_sample(spark, sample):
    notices = to_records(jobs.license_notices(spark, sample.dir))
    texts = read_sample_texts(sample)
    assert {row["doc_id"] for row in notices} == texts.keys()
    license_names = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache License",
        "GPL-3.0": "GNU General",
        "CC-BY-NC-4.0": "BY-NC 4.0",
    }
    for license_id, name in license_names.items():
        expected_ids = {doc_id for doc_id, text in texts.items() if name in text}
        actual_ids = {
            row["doc_id"] for row in notices if row["license_id"] == license_id
        }
        assert expected_ids and actual_ids == expected_ids


def test_rejects_template_too_short_to_fingerprint(spark):
    with pytest.raises(ValueError, match="words"):
        scan_licenses(make_documents_df(spark, []), [LicenseTemplate("X", "too short")])
