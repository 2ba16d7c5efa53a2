"""Cluster vectors by cosine similarity using an exact epsilon grid order join.

Unit vectors with cosine similarity of at least ``t`` are within ``epsilon = sqrt(2 - 2t)`` of each
other, including after projection onto any orthonormal axes. Vectors are sorted by their cell in a
grid of that width over the leading principal axes. Pairs of intervals in this order are split
recursively and pruned when their bounding boxes are more than epsilon apart. Spark joins split
intervals down to blocks, and each block pair is then processed within a task.
See Böhm et al., "Epsilon Grid Order" (2001).
"""

from collections import Counter
from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.llm import arrays
from starsieve.llm.components import connected_components, find_local_components
from starsieve.llm.tasks import make_table_builder
from starsieve.operators.joins import join_lookup
from starsieve.operators.ordering import add_row_numbers
from starsieve.sources.scratch import materialize
from starsieve.workers import ship_package

BLOCK_ROWS = 4096
LEAF_ROWS = 256
FAN_OUT = 16
# Added to epsilon so that floating-point error never prunes a matching pair.
_TOLERANCE = 1e-6
_EDGE_SCHEMA = "node bigint, other bigint, partners bigint"


def cluster_embeddings(
    vectors_df: DataFrame,
    threshold: float = 0.98,
    grid_axes: int = 12,
    sample_rows: int = 4096,
) -> DataFrame:
    """Link same-``label`` rows whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns each ``vec_id`` with ``n_links`` (number of directly linked rows), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether the two ids are equal). The
    ``grid_axes`` principal axes are estimated from at most ``sample_rows`` vectors and only affect
    performance. Identical vectors are deduplicated before the join.

    A row has no links if its id or label is null, or its vector is null, empty, all zeros or has a
    null or non-finite element. Vectors of different dimensions are never linked. Duplicate rows are
    linked to each other, other columns are ignored, and empty input returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = F.isnotnull("vec_id") & F.isnotnull("label") & is_finite
    is_valid &= F.exists("embedding", lambda value: value != 0)
    digest = F.struct(
        *(F.xxhash64(F.lit(salt), "label", "embedding") for salt in (0, 1))
    )
    hashed_df = vectors_df.select(
        F.col("vec_id").cast("long"),
        F.when(is_valid, digest).alias("digest"),
        F.xxhash64("label", F.size("embedding")).alias("space"),
        "embedding",
    )
    rows_by_digest = hashed_df.where(F.isnotnull("digest")).groupBy("digest", "space")
    points_df = materialize(
        rows_by_digest.agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
    )

    edges_df = materialize(
        _similarity_join(points_df.drop("digest"), threshold, grid_axes, sample_rows)
    )
    degrees_df = edges_df.groupBy("node").agg(F.sum("partners").alias("partners"))
    components_df = degrees_df.join(connected_components(edges_df), "node")
    clusters_df = points_df.join(components_df, "node", "left").select(
        "digest",
        (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"),
    )
    component_id = F.coalesce("component", "vec_id")
    return join_lookup(
        hashed_df.select("vec_id", "digest"), clusters_df, "digest"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _similarity_join(
    points_df: DataFrame, threshold: float, grid_axes: int, sample_rows: int
) -> DataFrame:
    """Return each matched node with its local component root and neighbour count per block pair."""
    epsilon = sqrt(2 - 2 * threshold) + _TOLERANCE
    axes = _principal_axes(points_df, grid_axes, sample_rows)
    ship_package(points_df.sparkSession)

    @F.arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        return arrays.to_list_column(_normalise_vectors(embeddings, len(axes)) @ axes)

    grid_cell = F.transform("position", lambda value: F.floor(value / epsilon))
    projected_df = points_df.withColumn("position", project("embedding"))
    ordered_df = add_row_numbers(
        projected_df, "rank", ["space", grid_cell, "node"], start=0
    )
    ordered_df = ordered_df.withColumn("block", F.expr(f"rank DIV {BLOCK_ROWS}"))

    pairs_df = find_candidate_block_pairs(ordered_df, axes.shape[1], epsilon)
    pair_blocks_df = pairs_df.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )
    tiles = join_lookup(
        ordered_df, pair_blocks_df, ["space", "block"], "inner"
    ).groupBy("space", "left", "right")
    build_table = make_table_builder(points_df, _EDGE_SCHEMA)
    leaf_rows = LEAF_ROWS
    return tiles.applyInArrow(
        lambda tile: build_table(_join_blocks(tile, threshold, epsilon, leaf_rows)),
        _EDGE_SCHEMA,
    )


def _normalise_vectors(embeddings: pa.Array, dim: int) -> np.ndarray:
    """L2-normalise the vectors, then truncate or zero-pad them to ``dim`` dimensions."""
    lengths = embeddings.value_lengths().to_numpy()
    starts = arrays.lengths_to_offsets(lengths)[:-1]
    values = embeddings.flatten().to_numpy().astype(np.float64)
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), lengths)
    matrix = np.zeros((len(lengths), dim))
    matrix[np.arange(dim) < lengths[:, None]] = values[
        arrays.concat_ranges(0, lengths) < dim
    ]
    return matrix


def _principal_axes(points_df: DataFrame, n_axes: int, sample_rows: int) -> np.ndarray:
    """Run PCA on a bounded sample of unit vectors and return the leading axes as columns."""
    sample = (
        points_df.orderBy(F.xxhash64("node")).limit(sample_rows).toArrow()["embedding"]
    )
    if not len(sample):
        return np.ones((1, 1))
    sample = sample.combine_chunks()
    ((dim, _),) = Counter(sample.value_lengths().to_pylist()).most_common(1)
    normalised = _normalise_vectors(sample, dim)
    return (
        np.linalg.svd(normalised - normalised.mean(axis=0), full_matrices=False)
        .Vh[:n_axes]
        .T
    )


def find_candidate_block_pairs(
    ordered_df: DataFrame, n_axes: int, epsilon: float
) -> DataFrame:
    """Search top-down for the block pairs ``left <= right`` per space that may contain a match."""

    def compute_bounds(
        df: DataFrame, interval_expr: str, low_col: str, high_col: str
    ) -> DataFrame:
        return df.groupBy("space", F.expr(interval_expr).alias("interval")).agg(
            F.array(*(F.min(F.col(low_col)[axis]) for axis in range(n_axes))).alias(
                "low"
            ),
            F.array(*(F.max(F.col(high_col)[axis]) for axis in range(n_axes))).alias(
                "high"
            ),
        )

    blocks_df = materialize(compute_bounds(ordered_df, "block", "position", "position"))
    last_block = blocks_df.agg(F.max("interval")).first()[0] or 0
    widths = [1]
    while widths[-1] * FAN_OUT <= last_block:
        widths.append(widths[-1] * FAN_OUT)

    gaps = (
        f"greatest(left_low[{axis}] - right_high[{axis}], right_low[{axis}] - left_high[{axis}], 0)"
        for axis in range(n_axes)
    )
    in_range = sum(F.expr(gap) ** 2 for gap in gaps) <= epsilon**2
    pairs_df = blocks_df.selectExpr("space", "0L AS left", "0L AS right").distinct()
    for width in reversed(widths):
        level_df = (
            compute_bounds(blocks_df, f"interval DIV {width}", "low", "high")
            if width > 1
            else blocks_df
        )
        for side in ("left", "right"):
            children_df = level_df.toDF("space", side, f"{side}_low", f"{side}_high")
            children_df = children_df.withColumn(
                "whole", F.expr(f"`{side}` DIV {FAN_OUT}")
            )
            pairs_df = pairs_df.withColumnRenamed(side, "whole")
            pairs_df = pairs_df.join(children_df, ["space", "whole"]).drop("whole")
        pairs_df = (
            pairs_df.where(in_range)
            .where("left <= right")
            .select("space", "left", "right")
        )
    return pairs_df


def find_candidate_leaf_pairs(
    positions: np.ndarray, left: slice, right: slice, epsilon: float, leaf_rows: int
) -> Iterator[tuple[slice, slice]]:
    """Recursively bisect two equal or disjoint intervals, yielding leaf pairs that may match."""
    left_pos = positions[left]
    right_pos = positions[right]
    gaps = np.maximum(
        left_pos.min(axis=0) - right_pos.max(axis=0),
        right_pos.min(axis=0) - left_pos.max(axis=0),
    )
    if np.linalg.norm(gaps.clip(min=0)) > epsilon:
        return
    if max(len(left_pos), len(right_pos)) <= leaf_rows:
        yield left, right
        return

    def split_interval(parent: slice) -> list[slice]:
        middle = (parent.start + parent.stop) // 2
        is_leaf = parent.stop - parent.start <= leaf_rows
        return (
            [parent]
            if is_leaf
            else [slice(parent.start, middle), slice(middle, parent.stop)]
        )

    for first in split_interval(left):
        for second in split_interval(right):
            if first.start <= second.start:
                yield from find_candidate_leaf_pairs(
                    positions, first, second, epsilon, leaf_rows
                )


def _join_blocks(
    tile: pa.Table, threshold: float, epsilon: float, leaf_rows: int
) -> tuple:
    """Count the edges between two blocks, or within one, and reduce them to a spanning forest."""
    tile = tile.sort_by("rank")
    embeddings = tile["embedding"].combine_chunks()
    normalised = _normalise_vectors(embeddings, len(embeddings[0]))
    positions = (
        tile["position"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    nodes = tile["node"].to_numpy()
    row_counts = tile["copies"].to_numpy()
    block_offsets = arrays.run_offsets(tile["block"].to_numpy())

    degrees = np.zeros(len(tile), np.int64)
    forests = [np.empty((2, 0), np.int64)]
    blocks = slice(*block_offsets[:2]), slice(*block_offsets[-2:])
    for left, right in find_candidate_leaf_pairs(
        positions, *blocks, epsilon, leaf_rows
    ):
        adjacency = normalised[left] @ normalised[right].T >= threshold
        if left == right:
            adjacency = np.triu(adjacency, 1)
        if adjacency.any():
            degrees[left] += adjacency @ row_counts[right]
            degrees[right] += row_counts[left] @ adjacency
            left_idx, right_idx = np.nonzero(adjacency)
            forests.append(
                find_local_components(left_idx + left.start, right_idx + right.start)
            )
    members, roots = find_local_components(*np.concatenate(forests, axis=1))
    return nodes[members], nodes[roots], degrees[members]
