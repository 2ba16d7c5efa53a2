"""Find the connected components of an arbitrarily large graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.llm.tasks import make_table_builder
from starsieve.operators.joins import join_lookup
from starsieve.sources.scratch import materialize

# Contract the graph until at most this many edges (16 MB) remain for a single task to resolve.
LINKS_PER_TASK = 1_000_000
_COMPONENT_SCHEMA = "node bigint, component bigint"


def find_local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the smallest node reachable from each."""
    nodes, node_indices = np.unique(np.concatenate((left, right)), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, ancestors := roots[roots]):
            roots = ancestors
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[roots]


def connected_components(edges_df: DataFrame, depth: int = 0) -> DataFrame:
    """Label each node with its ``component``, the smallest node id reachable from it.

    Edges are (``node``, ``other``) pairs. Each iteration merges a node into the lowest-hashing of
    itself and its neighbours, which shrinks the graph by a constant factor. Neighbours are
    aggregated rather than collected, and joins are salted, so component sizes can be arbitrarily
    skewed. Each iteration is materialized.
    """
    edges_df = materialize(
        edges_df.select("node", "other").where("node != other").distinct()
    )
    if edges_df.count() <= LINKS_PER_TASK:
        return materialize(_resolve_in_single_partition(edges_df))

    endpoints_df = edges_df.select(
        F.explode(F.array("node", "other")).alias("member"), "node", "other"
    )
    ranks = (
        F.struct(F.xxhash64(col, F.lit(depth)), F.col(col).alias("id"))
        for col in edges_df.columns
    )
    leaders_df = materialize(
        endpoints_df.groupBy("member").agg(F.min(F.least(*ranks))["id"].alias("leader"))
    )
    for col in edges_df.columns:
        joined_df = join_lookup(
            edges_df, leaders_df.withColumnRenamed("member", col), col, stored=True
        )
        edges_df = joined_df.withColumn(col, F.col("leader")).drop("leader")

    leader_groups_df = connected_components(edges_df, depth + 1).toDF("leader", "group")
    members_df = join_lookup(leaders_df, leader_groups_df, "leader", stored=True)
    members_df = materialize(
        members_df.select(
            F.col("member").alias("node"), F.coalesce("group", "leader").alias("group")
        )
    )
    component_ids_df = members_df.groupBy("group").agg(F.min("node").alias("component"))
    return materialize(join_lookup(members_df, component_ids_df, "group").drop("group"))


def _resolve_in_single_partition(edges_df: DataFrame) -> DataFrame:
    build_table = make_table_builder(edges_df, _COMPONENT_SCHEMA)

    def resolve_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            endpoints = (
                column.to_numpy() for column in pa.Table.from_batches(batches).columns
            )
            yield from build_table(find_local_components(*endpoints)).to_batches()

    return edges_df.coalesce(1).mapInArrow(resolve_components, _COMPONENT_SCHEMA)
