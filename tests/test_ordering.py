"""Tests for row numbering, ranking, moving averages, link traversal and column ordering."""

import random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from starsieve.operators import columns, ordering
from starsieve.operators.chains import traverse_links
from starsieve.sources.delimited import CsvFormat
from starsieve.sources.inputs import create_small_df
from starsieve.sources.scratch import materialize
from tests.helpers import get_physical_plan, to_sorted_tuples


def test_row_numbers_follow_sort_order_across_partitions(spark, as_if_large):
    values = random.Random(2).sample(range(10_000), 500)
    df = create_small_df(spark, [(value,) for value in values], "value int")
    numbered = ordering.add_row_numbers(df, "n", [F.desc("value")], start=10)
    assert to_sorted_tuples(numbered) == list(
        enumerate(sorted(values, reverse=True), 10)
    )
    assert "SinglePartition" not in get_physical_plan(numbered)


def test_duplicate_rows_get_consecutive_row_numbers(spark):
    skewed_df = spark.range(0, 1000, numPartitions=7).where("id < 200 OR id > 700")
    df = skewed_df.selectExpr("1 AS one")
    assert to_sorted_tuples(ordering.add_row_numbers(df, "n")) == [
        (n, 1) for n in range(1, 500)
    ]


def test_stored_row_numbering_reuses_files_and_rejects_filtered_input(spark):
    materialized = materialize(spark.range(0, 100, numPartitions=5))
    numbered = ordering.add_stored_row_numbers(materialized, "n", start=3)
    assert to_sorted_tuples(numbered) == [(value + 3, value) for value in range(100)]
    assert set(numbered.inputFiles()) == set(materialized.inputFiles())
    with pytest.raises(ValueError, match="Only some rows"):
        ordering.add_stored_row_numbers(materialized.where("id <> 7"), "n")


def test_row_numbering_handles_empty_input(spark):
    assert (
        to_sorted_tuples(
            ordering.add_row_numbers(
                create_small_df(spark, [], "value int"), "n", ["value"]
            )
        )
        == []
    )


@pytest.mark.parametrize("line_breaks", [True, False])
def test_file_order_is_by_name_then_line_even_if_files_are_split(
    spark, settings, tmp_path, line_breaks
):
    settings({"spark.sql.files.maxPartitionBytes": "500"})
    files = {
        "b.csv": range(3, 900),
        "a.csv": range(3),
        "c.csv": (),
        "d.csv": range(900, 950),
    }
    for name, values in files.items():
        (tmp_path / name).write_text(
            "".join(f"{value}\n" for value in ("value", *values))
        )
    df = CsvFormat(line_breaks=line_breaks).read(spark, str(tmp_path), "value int")
    assert to_sorted_tuples(ordering.add_row_numbers_in_file_order(df, "n")) == [
        (n + 1, n) for n in range(950)
    ]


def test_top_and_bottom_n_skips_nulls_breaks_ties_and_allows_overlap(spark):
    df = create_small_df(
        spark, [("b", 1), ("a", 1), ("c", 5), ("d", None)], "name string, value int"
    )
    result = ordering.top_and_bottom_n(df, 2, "value", "name").drop("value")
    bottom = [("bottom", 1, "a"), ("bottom", 2, "b")]
    top = [("top", 1, "c"), ("top", 2, "a")]
    assert to_sorted_tuples(result) == bottom + top


@pytest.mark.parametrize("block_rows", [1, 10, 1000])
def test_moving_average_spans_block_boundaries(spark, block_rows):
    values = [float(n * n % 17) for n in range(45)]
    df = create_small_df(spark, list(enumerate(values)), "position int, value double")
    result = to_sorted_tuples(
        ordering.add_moving_average(df, "position", "value", 7, "mean", block_rows)
    )
    expected = [fmean(values[max(0, end - 7) : end]) for end in range(1, 46)]
    assert [row[2] for row in result] == pytest.approx(expected)


@pytest.mark.parametrize("max_steps", [1, 4, 11])
def test_traverse_links_handles_cycles_merges_and_dead_ends(spark, max_steps):
    successors = {n: n + 1 for n in range(20)} | {
        30: 30,
        40: 41,
        41: 40,
        50: 15,
        60: None,
    }
    start_nodes = [0, 15, 30, 40, 50, 60, 70]
    expected = []
    for start in start_nodes:
        node = start
        for step in range(1, max_steps + 1):
            if node is not None:
                expected.append((start, step, node))
                node = successors.get(node)
    result = traverse_links(
        create_small_df(spark, [(start,) for start in start_nodes], "start int"),
        create_small_df(spark, list(successors.items()), "node int, successor int"),
        max_steps,
    )
    assert to_sorted_tuples(result) == expected


def test_missing_columns_are_ignored_on_move_and_rejected_on_drop(spark):
    df = create_small_df(spark, [], "a int, b int, c int")
    assert columns.move_columns_after(df, "a", ["c", "absent"]).columns == [
        "a",
        "c",
        "b",
    ]
    assert columns.move_columns_after(df, "absent", ["c"]).columns == ["a", "b", "c"]
    assert columns.drop_columns_strict(df, ["b"]).columns == ["a", "c"]
    with pytest.raises(columns.MissingColumnsError, match="absent"):
        columns.drop_columns_strict(df, ["b", "absent"])
