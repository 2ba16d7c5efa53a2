"""Tests for broadcast and salted lookup joins and for deduplication."""

import random

import pytest
from pyspark.sql import functions as F

from starsieve.operators.duplicates import first_per_key, last_per_key, mark_duplicates
from starsieve.operators.joins import join_lookup
from starsieve.sources.inputs import estimate_plan_bytes, create_small_df
from starsieve.sources.scratch import materialize
from tests.helpers import get_physical_plan, to_sorted_tuples


@pytest.fixture
def skewed(spark):
    rng = random.Random(1)
    keys = [rng.choice(["hot", None, f"k{rng.randrange(60)}"]) for _ in range(600)]
    df = create_small_df(
        spark, [(key, n % 2) for n, key in enumerate(keys)], "key string, n int"
    )
    lookup_rows = [("hot", 1), (None, 2), *((f"k{n}", n) for n in range(30))]
    return df, create_small_df(spark, lookup_rows, "key string, value int")


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(salted, skewed, how, null_safe):
    df, lookup_df = skewed
    result = join_lookup(df, lookup_df, "key", how, null_safe=null_safe)
    condition = (
        df.key.eqNullSafe(lookup_df.key) if null_safe else df.key == lookup_df.key
    )
    assert "_salt" in get_physical_plan(result)
    assert to_sorted_tuples(result) == to_sorted_tuples(
        df.join(lookup_df, condition, how).drop(lookup_df.key)
    )


def test_small_lookup_is_broadcast_without_shuffle(skewed):
    plan = get_physical_plan(join_lookup(*skewed, "key"))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_identical_hot_key_rows_are_spread_across_partitions(spark, as_if_large):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key")
    df = spark.range(0, 900_000, numPartitions=32).select(key)
    lookup_df = spark.range(-1, 900_000).select(
        F.col("id").alias("key"), F.lit(1).alias("value")
    )
    joined = join_lookup(df, lookup_df, "key").withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = [
        size for _, size in joined.groupBy("task").agg(F.count("value")).collect()
    ]
    assert sum(partition_sizes) == 900_000
    assert max(partition_sizes) < 900_000 / 5


@pytest.mark.parametrize("is_large", [False, True])
def test_mixed_type_join_keys_match_with_and_without_salting(spark, request, is_large):
    if is_large:
        request.getfixturevalue("salted")
    df = create_small_df(spark, [(1,)] * 50, "key int").repartition(4)
    result = join_lookup(
        df, create_small_df(spark, [(1, 7)], "key bigint, value int"), "key"
    )
    assert to_sorted_tuples(result) == [(1, 7)] * 50
    assert ("_salt" in get_physical_plan(result)) == is_large


def test_large_lookup_with_small_parquet_size_is_not_broadcast(spark):
    lookup_df = materialize(spark.range(30_000).withColumn("text", F.lit("x" * 1000)))
    result = join_lookup(spark.range(3_000_000), lookup_df, "id", stored=True)
    assert estimate_plan_bytes(lookup_df) < 1 << 20
    assert "Broadcast" not in get_physical_plan(result)


def test_deduplication_keeps_one_whole_row_per_key_including_null(spark):
    records = [
        (3, "a", "x"),
        (1, "a", None),
        (2, None, "y"),
        (4, None, "z"),
        (5, "b", "w"),
    ]
    df = create_small_df(spark, records, "id int, key string, value string")
    first_df = first_per_key(df, ["key"], ["id"], n=F.count("*"))
    assert to_sorted_tuples(first_df) == [
        (1, "a", None, 2),
        (2, None, "y", 2),
        (5, "b", "w", 1),
    ]
    assert [row[0] for row in to_sorted_tuples(last_per_key(df, ["key"], ["id"]))] == [
        3,
        4,
        5,
    ]
    assert "Window" not in get_physical_plan(first_df)


def test_mark_duplicates_flags_every_occurrence(spark):
    df = create_small_df(spark, [(1, None), (2, None), (3, "a")], "id int, key string")
    marked = mark_duplicates(df, ["key"], first=F.min("id"))
    assert to_sorted_tuples(marked) == [
        (1, None, 2, 1),
        (2, None, 2, 1),
        (3, "a", None, None),
    ]


def test_key_skewed_only_on_lookup_side_is_salted(spark, salted):
    df = spark.range(4).withColumn("key", F.lit(1))
    lookup_df = spark.range(50).selectExpr("int(id >= 0) AS key", "id AS value")
    result = join_lookup(df, lookup_df, "key", "inner", fans_out=True)
    assert "_salt" in get_physical_plan(result)
    assert to_sorted_tuples(result) == [
        (row_id, 1, value) for row_id in range(4) for value in range(50)
    ]
