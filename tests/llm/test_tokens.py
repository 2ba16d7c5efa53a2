"""Test token counting and sequence packing against the tokenizers library."""

import json
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as effort
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starsieve.llm import chunks, jobs
from starsieve.llm.chunks import ChunkCache, resolve_tokenizer_path
from starsieve.llm.packing import bucket_by_length, tokenize_and_split
from starsieve.llm.token_counts import count_merges, count_tokens
from tests.helpers import assert_same_rows, get_physical_plan, to_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    read_sample_texts,
)

TEXTS = [*EDGE_CASE_TEXTS, make_random_text(1, 40_000), "z" * 50_000]


@pytest.fixture(
    scope="module", params=[jobs.COUNTING_TOKENIZER, jobs.PACKING_TOKENIZER, "prefixed"]
)
def path(request, tmp_path_factory):
    """Return the path of either public tokenizer, or of a variant that does not allow chunking."""
    if request.param != "prefixed":
        return resolve_tokenizer_path(request.param)
    config = json.loads(
        Path(resolve_tokenizer_path(jobs.COUNTING_TOKENIZER)).read_text("utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    variant_path = tmp_path_factory.mktemp("tokenizer") / "prefixed.json"
    variant_path.write_text(json.dumps(config))
    return str(variant_path)


def make_reference_encoder(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_chunked_tokenization_matches_full_text_tokenization(path, monkeypatch):
    encode = make_reference_encoder(path)
    monkeypatch.setattr(chunks, "MAX_REMEMBERED_BYTES", 5000)
    cache = ChunkCache(
        Path(path).read_text("utf-8"),
        lambda uncached: pa.array(map(encode, uncached), pa.list_(pa.int32())),
    )
    fragments = [*" \n\t\u00a0\u2009\u0085.,;!'aSé1İΣ\u0301漢", "'s", "<|endoftext|>"]

    @effort(deadline=None, database=None, max_examples=500)
    @given(
        st.lists(
            st.sampled_from(fragments) | st.characters(codec="utf-8"), max_size=30
        ).map("".join)
    )
    def assert_tokens_match(text):
        results, _ = cache(pa.array([text.encode()]))
        assert results.flatten().to_pylist() == encode(text)

    assert_tokens_match()


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    )
    assert count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges([], {}) == 0


def test_token_counts_match_reference_tokenizer(spark, path):
    docs_df = make_documents_df(spark, [*TEXTS, (None, "no id"), (3, "x")]).withColumn(
        "n_tokens", F.lit("old")
    )
    results = to_records(count_tokens(docs_df, path))
    encode = make_reference_encoder(path)
    assert len(results) == len(TEXTS) + 2
    assert [row["n_tokens"] for row in results] == [
        len(encode(row["text"])) for row in results
    ]


def test_token_count_job_matches_reference_without_shuffle(spark, tiny):
    encode = make_reference_encoder(resolve_tokenizer_path(jobs.COUNTING_TOKENIZER))
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(text.encode()),
            "n_tokens": (n := len(encode(text))),
            "over_limit": n > 1024,
        }
        for doc_id, text in read_sample_texts(tiny).items()
    ]
    counts_df = jobs.token_counts(spark, tiny.dir)
    assert_same_rows(counts_df, expected)
    assert "Exchange" not in get_physical_plan(counts_df)


def test_splits_documents_into_power_of_two_sequences(spark, path):
    docs_df = make_documents_df(spark, [*TEXTS, (None, "no id")]).withColumn(
        "length", F.lit("other")
    )
    sequences_by_doc = defaultdict(list)
    encode = make_reference_encoder(path)
    for seq in sorted(
        to_records(tokenize_and_split(docs_df, path, 2, 256)),
        key=lambda seq: seq["start"],
    ):
        sequences_by_doc[seq["doc_id"]].append(seq)
    for doc_id, text in [*enumerate(TEXTS), (None, "no id")]:
        token_ids, sequences = [*encode(text), 2], sequences_by_doc[doc_id]
        assert b"".join(seq["ids"] for seq in sequences) == struct.pack(
            f"<{len(token_ids)}I", *token_ids
        )
        remainder_lengths = [
            1 << bit for bit in reversed(range(8)) if len(token_ids) >> bit & 1
        ]
        assert [seq["length"] for seq in sequences] == [256] * (
            len(token_ids) // 256
        ) + remainder_lengths
        assert {seq["doc_tokens"] for seq in sequences} == {len(token_ids)}


def test_sequences_are_numbered_by_bucket_and_batches_are_full(spark, as_if_large):
    docs_df = make_documents_df(
        spark,
        [
            *(make_random_text(seed, seed) for seed in range(90)),
            (5, "twice"),
            (5, "twice"),
        ],
    )
    sequences_df = tokenize_and_split(
        docs_df, resolve_tokenizer_path(jobs.PACKING_TOKENIZER), 2, 64
    )
    bucketed_df = bucket_by_length(sequences_df, 128)
    assert_same_rows(bucketed_df.select(sequences_df.columns), sequences_df)
    sequences = sorted(to_records(bucketed_df), key=lambda row: row["sequence_id"])
    assert [row["sequence_id"] for row in sequences] == list(range(len(sequences)))
    batch_keys = [(-row["length"], row["batch_no"]) for row in sequences]
    assert batch_keys == sorted(batch_keys)
    for (neg_length, batch_no), count in Counter(batch_keys).items():
        assert (
            -neg_length * count == 128 or (neg_length, batch_no + 1) not in batch_keys
        )


def test_packing_job_covers_every_token_once(spark, tiny):
    encode = make_reference_encoder(resolve_tokenizer_path(jobs.PACKING_TOKENIZER))
    tokens_by_doc = {
        doc_id: [*encode(text), 2] for doc_id, text in read_sample_texts(tiny).items()
    }
    packed_counts = Counter()
    for seq in sorted(
        to_records(jobs.packing_plan(spark, tiny.dir)), key=lambda row: row["start"]
    ):
        token_ids = tokens_by_doc[seq["doc_id"]][seq["start"] :][: seq["length"]]
        assert seq["ids_crc32"] == zlib.crc32(
            struct.pack(f"<{seq['length']}I", *token_ids)
        )
        assert (seq["start"], seq["offset"]) == (packed_counts[seq["doc_id"]], 0)
        packed_counts[seq["doc_id"]] += seq["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_input_without_text(spark, texts):
    docs_df = make_documents_df(spark, texts)
    path = resolve_tokenizer_path(jobs.COUNTING_TOKENIZER)
    assert [row["n_tokens"] for row in to_records(count_tokens(docs_df, path))] == [
        0
    ] * len(texts)
    sequences_df = bucket_by_length(tokenize_and_split(docs_df, path, 2))
    assert [row["ids"] for row in to_records(sequences_df)] == [b"\2\0\0\0"] * len(
        texts
    )
