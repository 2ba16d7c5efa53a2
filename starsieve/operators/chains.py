"""Traverse directed graphs in which every node has at most one successor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.operators.joins import join_lookup
from starsieve.sources.scratch import materialize


def traverse_links(
    start_nodes: DataFrame, edges: DataFrame, max_steps: int
) -> DataFrame:
    """Return the path from each ``start`` as rows of ``start``, 1-based ``step_no`` and ``node``.

    ``edges`` holds ``node`` and its ``successor``. A path ends at a node with no successor or
    after ``max_steps`` nodes, so cycles are safe. Pointer jumping doubles both the path length and
    the jump distance with each join, so only O(log ``max_steps``) joins are needed.
    """
    paths = start_nodes.select(
        "start", F.lit(1).alias("step_no"), F.col("start").alias("node")
    )
    # Rows with a null ``step_no`` are jump pointers from ``start`` to ``node``.
    jumps = edges.select(F.col("node").alias("start"), F.col("successor").alias("node"))
    state = materialize(paths.unionByName(jumps.dropna(), allowMissingColumns=True))
    is_jump = F.isnull("step_no")
    distance = 1
    while distance < max_steps:
        successors = state.where(is_jump).selectExpr(
            "start AS node", "node AS successor"
        )
        has_next_iteration = F.lit(2 * distance < max_steps)
        should_advance = F.when(is_jump, has_next_iteration).otherwise(
            F.col("step_no") + distance <= max_steps
        )
        advanced = join_lookup(
            state.where(should_advance), successors, "node", "inner", stored=True
        ).select("start", F.col("step_no") + distance, "successor")
        state = materialize(state.where(~is_jump).union(advanced))
        distance *= 2
    return state.where(~is_jump)
