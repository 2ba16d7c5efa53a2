"""Test SimHash clustering and connected components against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from starsieve.llm import components, jobs, simhash
from starsieve.sources.inputs import create_small_df
from tests.helpers import assert_same_rows, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_components,
    make_documents_df,
    make_random_text,
    read_sample_texts,
)


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_clusters(fingerprints, max_distance=4):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return find_components(fingerprints, edges)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_job_matches_brute_force(spark, sample):
    fingerprints = {
        doc_id: fingerprint(text) for doc_id, text in read_sample_texts(sample).items()
    }
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprints[doc_id]:016x}",
            "component_id": component_id,
        }
        for doc_id, component_id in brute_force_clusters(fingerprints).items()
    ]
    assert_same_rows(jobs.simhash_duplicates(spark, sample.dir), expected)


def test_handles_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "A b C d E", "a B c D e", make_random_text(1, 400_000)]
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    docs_df = make_documents_df(
        spark, [*texts, (4, texts[4]), (None, "no id")]
    ).withColumn("words", F.lit(1))
    expected = [
        (doc_id, to_signed_int64(fingerprints[doc_id]), component_id)
        for doc_id, component_id in brute_force_clusters(fingerprints).items()
    ]
    assert to_sorted_tuples(simhash.cluster_by_simhash(docs_df)) == expected


@pytest.mark.parametrize(
    ("distance", "key_bytes"), [(4, 2), (4, 3), (1, 2), (6, 2), (7, 2)]
)
def test_finds_all_near_duplicates_in_skewed_shards(
    spark, monkeypatch, distance, key_bytes
):
    monkeypatch.setattr(simhash, "PART_ROWS", 16)
    rng, values = random.Random(distance), []
    for _ in range(250):
        base = rng.getrandbits(rng.choice([28, 64]))
        byte_positions = rng.sample(range(8), rng.choice([distance, distance + 1]))
        values += [
            base,
            base ^ sum(1 << 8 * byte + rng.randrange(8) for byte in byte_positions),
        ]
    fingerprints = dict(enumerate(values + values[:1] * 250))
    rows = [(doc_id, to_signed_int64(value)) for doc_id, value in fingerprints.items()]
    fingerprints_df = create_small_df(spark, rows, "doc_id bigint, fingerprint bigint")
    clusters_df = simhash.cluster_fingerprints(fingerprints_df, distance, key_bytes)
    assert dict(
        clusters_df.select("doc_id", "component_id").collect()
    ) == brute_force_clusters(fingerprints, distance)


def test_keeps_one_document_per_cluster(spark, salted):
    text = make_random_text(1, 2000)
    docs_df = make_documents_df(
        spark, [make_random_text(2, 50), *[text] * 40, f"{text} more", (None, text)]
    )
    deduplicated_df = simhash.drop_near_duplicates(
        docs_df.withColumn("component_id", F.lit("own"))
    )
    assert to_sorted_tuples(deduplicated_df.drop("text")) == [
        (0, "own"),
        (1, "own"),
        (None, "own"),
    ]


def test_handles_empty_input_and_rejects_invalid_distance(spark):
    assert simhash.cluster_by_simhash(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="distance"):
        simhash.cluster_by_simhash(make_documents_df(spark, []), max_distance=8)


@pytest.mark.parametrize("links_per_task", [1_000_000, 25])
def test_finds_connected_components_in_chain_and_star_graphs(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 700)),
        (1001, 1000),
        (1000, 1001),
    ]
    components_df = components.connected_components(
        create_small_df(spark, edges, "node bigint, other bigint")
    )
    assert to_sorted_tuples(components_df) == sorted(
        find_components({node for edge in edges for node in edge}, edges).items()
    )
