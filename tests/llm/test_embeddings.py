"""Test the grid order join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsieve.llm import embeddings, jobs
from starsieve.sources.inputs import create_small_df
from tests.helpers import to_records, to_sorted_tuples
from tests.llm.corpus import find_components

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_clusters(rows, threshold=0.98):
    unit_vectors = [
        (vec_id, (label, len(vector)), np.array(vector) / np.linalg.norm(vector))
        for vec_id, vector, label in rows
        if label is not None and vector and None not in vector
        if np.isfinite(vector).all() and any(vector)
    ]
    edges = [
        (a[0], b[0])
        for a, b in combinations(unit_vectors, 2)
        if a[1] == b[1] and a[2] @ b[2] >= threshold
    ]
    degrees = Counter(node for edge in edges for node in edge)
    clusters = find_components([row[0] for row in rows], edges)
    return sorted(
        (vec_id, degrees[vec_id], cluster_id, vec_id == cluster_id)
        for vec_id, cluster_id in clusters.items()
    )


@pytest.mark.parametrize(("block_rows", "leaf_rows"), [(4096, 256), (24, 5)])
def test_finds_all_similar_pairs_regardless_of_block_and_leaf_size(
    spark, monkeypatch, block_rows, leaf_rows
):
    for name, value in {
        "BLOCK_ROWS": block_rows,
        "LEAF_ROWS": leaf_rows,
        "FAN_OUT": 4,
    }.items():
        monkeypatch.setattr(embeddings, name, value)
    rng = np.random.default_rng(1)
    random_vectors = rng.normal(size=(500, 6)) * [1, 1, 1, 0.3, 0.1, 0.1]
    cluster = random_vectors[0] + rng.normal(size=(150, 6)) * 0.06
    edge_cases = [
        None,
        [],
        [0.0] * 6,
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [3.0, 4.0],
        [3.1, 4.0],
        [1.0] * 9,
    ]
    vectors = [
        *random_vectors.tolist(),
        *cluster.tolist(),
        *[cluster[0].tolist()] * 150,
        *edge_cases * 8,
    ]
    rows = [
        (i * 7 % len(vectors), vector, [0, 0, 1, None][i % 4])
        for i, vector in enumerate(vectors)
    ]
    vectors_df = create_small_df(spark, rows, SCHEMA).withColumns(
        {"node": F.lit("x"), "kept": F.lit(1)}
    )
    assert to_sorted_tuples(
        embeddings.cluster_embeddings(vectors_df, grid_axes=3)
    ) == brute_force_clusters(rows)


def test_prunes_distant_intervals_from_candidate_pairs(spark):
    points = np.linspace(-1, 1, 4096)[:, None]
    full_range = slice(0, len(points))
    assert (
        len(
            list(
                embeddings.find_candidate_leaf_pairs(
                    points, full_range, full_range, 0.01, 64
                )
            )
        )
        == 64 + 63
    )
    blocks_df = spark.range(300).selectExpr(
        "0L AS space", "id AS block", "array(id / 10) AS position"
    )
    assert (
        embeddings.find_candidate_block_pairs(blocks_df, 1, 0.15).count() == 300 + 299
    )


def test_job_matches_brute_force(spark, tiny):
    rows = [
        tuple(row.values())
        for row in to_records(
            tiny.query("SELECT vec_id, embedding, label FROM embeddings")
        )
    ]
    assert to_sorted_tuples(
        jobs.embedding_duplicates(spark, tiny.dir)
    ) == brute_force_clusters(rows)


@pytest.mark.parametrize(
    ("rows", "wanted"),
    [
        ([], []),
        ([(1, None, 1), (None, [1.0], 1)], [(1, 0, 1, True), (None, 0, None, True)]),
        (
            [(1, [1e300], 1), (1, [1e300], 1), (2, [1e-300], 1)],
            [*[(1, 2, 1, True)] * 2, (2, 2, 1, False)],
        ),
    ],
)
def test_handles_empty_input_nulls_duplicates_and_extreme_values(spark, rows, wanted):
    assert (
        to_sorted_tuples(
            embeddings.cluster_embeddings(create_small_df(spark, rows, SCHEMA))
        )
        == wanted
    )
