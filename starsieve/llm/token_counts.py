"""Count byte-pair encoding (BPE) tokens by counting merges, without looking up token IDs."""

import heapq
import json
import re
from collections.abc import Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starsieve.llm import chunks
from starsieve.llm.arrays import lengths_to_offsets
from starsieve.llm.tasks import make_text_udf_column


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text``, using a byte-level BPE ``tokenizers`` file.

    No special tokens are added, and there is no truncation or padding. A special token in the
    text counts as one token. Null and empty texts have zero tokens. Rows are processed
    independently, without a shuffle. An existing ``n_tokens`` is replaced; other columns are kept.
    """
    tokenizer = chunks.broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    _validate_tokenizer(json.loads(tokenizer.value))

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        counts, offsets = _get_token_counter(tokenizer.value)(texts)
        return pa.array(np.diff(lengths_to_offsets(counts.to_numpy())[offsets]))

    n_tokens = make_text_udf_column(
        documents, count_batch_tokens, "bigint", chunks.BATCH_BYTES
    )
    return documents.withColumn("n_tokens", n_tokens)


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count BPE merges, always merging the lowest-ranked adjacent pair (leftmost on ties).

    The symbols form a doubly linked list, and a heap holds the candidate pairs. Stale heap
    entries are skipped when popped, so n symbols take O(n log n).
    """
    symbols = [None, *symbols, None]
    prev_links = list(range(-1, len(symbols)))
    next_links = list(range(1, len(symbols) + 1))
    get_rank, n_merges = ranks.get, 0
    pair_ranks = map(get_rank, zip(symbols, symbols[1:]))
    heap = [(rank, left) for left, rank in enumerate(pair_ranks) if rank is not None]
    heapq.heapify(heap)
    while heap:
        rank, left = heapq.heappop(heap)
        right = next_links[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right], n_merges = None, n_merges + 1
        prev_index = prev_links[left]
        next_index = next_links[right]
        next_links[left], prev_links[next_index] = next_index, left
        if (rank := get_rank((symbols[prev_index], merged))) is not None:
            heapq.heappush(heap, (rank, prev_index))
        if (rank := get_rank((merged, symbols[next_index]))) is not None:
            heapq.heappush(heap, (rank, left))
    return n_merges


def _validate_tokenizer(config: dict) -> None:
    model = config["model"]
    is_byte_level = any(
        step["type"] == "ByteLevel"
        for step in chunks.get_tokenizer_steps(config, "pre_tokenizer")
    )
    is_bpe_variant = any(
        map(model.get, ("dropout", "ignore_merges", "continuing_subword_prefix"))
    )
    options = ("lstrip", "rstrip", "single_word", "normalized")
    has_token_options = any(
        token[option] for token in config["added_tokens"] for option in options
    )
    if (
        model["type"] != "BPE"
        or not is_byte_level
        or is_bpe_variant
        or has_token_options
    ):
        raise ValueError(
            "Tokens can be counted for plain byte-level BPE tokenizers only."
        )


@lru_cache(maxsize=1)
def _get_token_counter(tokenizer_json: str) -> chunks.ChunkCache:
    """Return the worker's cached token counter.

    The ``tokenizers`` library only handles normalisation and splitting; merging is done here.
    """
    config = json.loads(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    word_suffix = config["model"].get("end_of_word_suffix") or ""
    ranks = {
        tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
        for rank, pair in enumerate(config["model"]["merges"])
    }
    special_tokens = sorted(
        (token["content"] for token in config["added_tokens"]), key=len
    )
    special_pattern = re.compile(
        "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
    )

    def count_chunk_tokens(chunk: str) -> int:
        segments = special_pattern.split(chunk)
        total = len(segments) - 1
        for text in segments:
            for word, _ in pre_tokenize(normalize(text)):
                total += len(word) - count_merges(
                    [*word[:-1], word[-1] + word_suffix], ranks
                )
        return total

    return chunks.ChunkCache(
        tokenizer_json,
        lambda uncached: pa.array(map(count_chunk_tokens, uncached), pa.int64()),
    )
