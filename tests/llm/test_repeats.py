"""Test suffix-array substring deduplication against brute-force search."""

import hashlib
import os
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as effort
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starsieve.llm import jobs, repeats
from starsieve.llm.arrays import lengths_to_offsets
from starsieve.llm.fragments import find_anchored_runs
from starsieve.llm.suffixes import build_lcp_array, build_suffix_array
from tests.helpers import assert_same_rows, get_physical_plan, to_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    make_random_text,
    read_sample_texts,
)


def brute_force_deduplicate(rows, window_size):
    """Yield the remaining bytes and removed spans of each (id, text) by indexing all windows."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(encoded_docs):
        for start in range(len(data) - window_size + 1):
            first_doc_ids.setdefault(data[start : start + window_size], doc_id)
    for doc_id, data in encoded_docs:
        removal_mask = [False] * len(data)
        for start in range(len(data) - window_size + 1):
            if first_doc_ids[data[start : start + window_size]] < doc_id:
                removal_mask[start : start + window_size] = [True] * window_size
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        yield {
            "doc_id": doc_id,
            "text": bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
            "removed": [{"start": run[0], "end": run[-1] + 1} for run in runs],
        }


def make_overlapping_documents():
    """Build documents from overlapping slices of one text, plus edge cases and a duplicate ID."""
    rng = random.Random(1)
    source = make_random_text(1, 300)
    texts = [
        "".join(
            source[(start := rng.randrange(1500)) : start + rng.randint(30, 120)]
            for _ in range(4)
        )
        for _ in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 49,
        "a" * 50,
        make_random_text(2, 30_000),
        make_random_text(2, 30_000)[70_000:],
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    return [*rows, rows[0], (2**62, source), (-(2**62), source[:200])]


@effort(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=150).map(bytes),
    st.integers(1, 60),
)
def test_lcp_array_matches_brute_force(data, max_length):
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text, max_length)
    suffixes = [
        (data * (max_length + 1))[start : start + max_length] for start in suffix_array
    ]
    assert suffixes == sorted(suffixes)
    expected = [len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])]
    assert build_lcp_array(text[suffix_array - 1], max_length).tolist() == [
        0,
        *expected,
    ]


def test_runs_cover_each_window_once_and_equal_windows_share_a_key():
    texts = [(text or "").encode() for _, text in make_overlapping_documents()]
    data = b"".join(texts)
    offsets = lengths_to_offsets(list(map(len, texts)))
    key_by_window, window_starts = {}, []
    for start, count, key in zip(
        *find_anchored_runs(np.frombuffer(data, np.uint8), offsets, 50, 20)
    ):
        for pos in range(start, start + count):
            assert key_by_window.setdefault(data[pos : pos + 50], key) == key
            window_starts.append(pos)
    assert window_starts == [
        pos
        for doc_start, doc_end in zip(offsets, offsets[1:])
        for pos in range(doc_start, doc_end - 49)
    ]


@pytest.mark.parametrize(
    ("length", "block_bytes", "hot"),
    [
        (50, 1 << 22, 20_000),
        (50, 30_000, 4),
        (7, 90_000, 50),
        (100, 90_000, 2),
    ],
)
def test_deduplication_is_exact_regardless_of_partitioning(
    spark, monkeypatch, length, block_bytes, hot
):
    monkeypatch.setattr(repeats, "HOT_OCCURRENCES", hot)
    rows = make_overlapping_documents()
    deduplicated_df = repeats.remove_duplicate_substrings(
        make_documents_df(spark, rows).fillna(""),
        length,
        whole_characters=False,
        block_bytes=block_bytes,
    )
    assert_same_rows(deduplicated_df, list(brute_force_deduplicate(rows, length)))


def test_job_hashes_remaining_text_and_scans_input_once(spark, tiny):
    texts = read_sample_texts(tiny)
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": len(texts[row["doc_id"]].encode()),
            "n_removed": sum(span["end"] - span["start"] for span in row["removed"]),
            "n_spans": len(row["removed"]),
            "kept_sha256": hashlib.sha256(row["text"]).hexdigest(),
        }
        for row in brute_force_deduplicate(texts.items(), 50)
    ]
    result_df = jobs.repeated_passages(spark, tiny.dir)
    assert_same_rows(result_df, expected)
    assert (
        get_physical_plan(result_df)
        .partition("== Initial Plan ==")[0]
        .count("FileScan")
        == 1
    )


def test_preserves_character_boundaries_and_extra_columns(spark):
    passage = make_random_text(3, 20)
    docs_df = make_documents_df(
        spark, [(1, f"ũ{passage}é"), (2, f"é{passage}è"), (3, None), (None, passage)]
    )
    extra_columns = {
        name: F.lit(name) for name in ("block", "owner", "rest", "a.b", "removed")
    }
    results = by_id(
        repeats.remove_duplicate_substrings(docs_df.withColumns(extra_columns))
    )
    assert [results[doc_id]["text"] for doc_id in (1, 2, 3, None)] == [
        f"ũ{passage}é",
        "éè",
        None,
        "",
    ]
    assert all(results[2][name] == name for name in ("block", "owner", "rest", "a.b"))
    assert results[2]["removed"] == [{"start": 2, "end": 2 + len(passage.encode())}]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_text(spark, texts):
    deduplicated_df = repeats.remove_duplicate_substrings(
        make_documents_df(spark, texts)
    )
    assert [row["removed"] for row in to_records(deduplicated_df)] == [[]] * len(texts)
