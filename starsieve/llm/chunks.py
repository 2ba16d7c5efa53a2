"""Split texts at safe token boundaries and cache results to tokenize each distinct word once."""

import json
import os
import re
import unicodedata
from collections.abc import Callable
from functools import cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from starsieve.llm.arrays import to_binary_column, flatten_binary_column, span_hashes
from starsieve.llm.tasks import release_memory

BATCH_BYTES = 1 << 22
MAX_TOKENIZER_BYTES = 64 << 20
MAX_REMEMBERED_BYTES = 64 << 20
_CHUNK_BATCH_SIZE = 1000
_SPACES, _STOPS = b" \n", b".,;:!?"
# Pre-tokenizer pattern for vocabularies that use end-of-word markers and drop whitespace.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a tokenizer's path in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a size-limited ``tokenizers`` JSON file so executors need no access to its path."""
    if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes.")
    return spark.sparkContext.broadcast(Path(path).read_text("utf-8"))


def get_tokenizer_steps(config: dict, stage: str) -> list[dict]:
    """Return the steps of a tokenizer's ``normalizer`` or ``pre_tokenizer``."""
    step = config.get(stage)
    return step.get(stage.replace("_", "") + "s", [step]) if step else []


def _splits_at_words(config: dict) -> bool:
    """Return whether the tokenizer is known to process the chunks of a text independently."""
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    word_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    first_step, *other_steps = get_tokenizer_steps(config, "pre_tokenizer") or [
        {"type": None}
    ]
    uses_byte_regex = first_step["type"] == "ByteLevel" and first_step.get(
        "use_regex", True
    )
    return (
        all(
            step in (collapse_whitespace, {"type": "NFC"}, {"type": "Lowercase"})
            for step in get_tokenizer_steps(config, "normalizer")
        )
        and (
            first_step == word_split
            or uses_byte_regex
            and not first_step["add_prefix_space"]
        )
        and all(step["type"] == "ByteLevel" for step in other_steps)
        and not any(
            token["rstrip"]
            or token["single_word"]
            or re.search(r"[\s.,;:!?]", token["content"])
            for token in config["added_tokens"]
        )
    )


@cache
def _build_boundary_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for byte classes and chunk boundaries.

    The boundary table is indexed by a byte's class and the two preceding bytes. Whitespace starts
    a chunk unless it follows whitespace, and punctuation starts a chunk after a letter.
    """
    byte_classes = np.zeros(256, np.uint8)
    can_split = np.zeros((3, 256, 256), bool)
    byte_classes[list(_SPACES)], byte_classes[list(_STOPS)] = 1, 2
    can_split[1] = True
    for character in map(chr, range(0x3001)):
        encoded = character.encode()
        suffix = (slice(None), *encoded)[-2:]
        if character.isspace():
            can_split[1][suffix] = False
        elif (
            len(encoded) <= 2
            and unicodedata.normalize("NFC", character).lower().isalpha()
        ):
            can_split[2][suffix] = True
    return byte_classes, can_split


class ChunkCache:
    """Apply a function to text chunks, storing the results in a size-bounded cache.

    Chunks and results are stored in flat arrays with a sorted hash index, which uses a third of
    the memory of a dictionary.
    """

    def __init__(self, tokenizer_json: str, compute: Callable[[list[str]], pa.Array]):
        self._may_cut = _splits_at_words(json.loads(tokenizer_json))
        self._compute = compute
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the per-chunk results and each text's offset into them."""
        data, offsets = flatten_binary_column(texts)
        chunk_offsets = self._cuts(data, offsets)
        encoded = to_binary_column(data, chunk_offsets).dictionary_encode()
        results = self._results_of(encoded.dictionary).take(encoded.indices)
        if self._chunks.nbytes + self._results.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        release_memory()
        return results, np.searchsorted(chunk_offsets, offsets)

    def _forget(self) -> None:
        """Reset the cache to a single sentinel entry: the empty chunk with the maximum hash."""
        self._chunks, self._results = pa.array([b""], pa.large_binary()), self._compute(
            [""]
        )
        self._hashes, self._places = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )

    def _results_of(self, unique_chunks: pa.Array) -> pa.Array:
        data, offsets = flatten_binary_column(unique_chunks)
        hashes = span_hashes(data, offsets[:-1], offsets[1:])
        insertion_points = np.searchsorted(self._hashes, hashes)
        slots = self._places[insertion_points]
        misses = np.flatnonzero(
            np.asarray(pc.not_equal(self._chunks.take(slots), unique_chunks))
        )
        misses = misses[np.argsort(hashes[misses])]
        slots[misses] = len(self._chunks) + np.arange(len(misses))

        uncached_chunks = unique_chunks.take(misses)
        decoded = (
            chunk.decode(errors="replace") for chunk in np.asarray(uncached_chunks)
        )
        computed = [
            self._compute(list(batch)) for batch in batched(decoded, _CHUNK_BATCH_SIZE)
        ]
        self._results = pa.concat_arrays([self._results, *computed])
        self._chunks = pa.concat_arrays([self._chunks, uncached_chunks])
        self._hashes = np.insert(self._hashes, insertion_points[misses], hashes[misses])
        self._places = np.insert(self._places, insertion_points[misses], slots[misses])
        return self._results.take(slots)

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            byte_classes, can_split = _build_boundary_tables()
            pos = np.flatnonzero((byte_classes > 0).take(data[2:])) + 2
            is_boundary[pos] = can_split[
                byte_classes[data[pos]], data[pos - 2], data[pos - 1]
            ]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)
