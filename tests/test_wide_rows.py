"""Tests that wide rows are computed and written efficiently, even with Spark's default config."""

from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrameWriter

from starsieve.operators.variance import compute_explained_variance
from starsieve.session import wide_rows
from starsieve.sources.batches import AppendTable
from starsieve.sources.delimited import SEMICOLON_SEPARATED
from starsieve.sources.outputs import OutputFolder
from tests.helpers import get_physical_plan, to_sorted_tuples

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def plain(spark, settings):
    """Return the session with its wide-row config unset for the duration of one test."""
    for key in (MAX_CONCURRENT_WRITERS_KEY, "spark.sql.codegen.hugeMethodLimit"):
        settings({key: spark.conf.get(key)})
        spark.conf.unset(key)
    return spark


@pytest.fixture
def writes(monkeypatch):
    """Record each write's physical plan and how many files a task can write without sorting."""
    recorded_writes = []

    def spy_on(write):
        def wrapper(writer, *args, **kwargs):
            df = writer._df.select("*")
            recorded_writes.append(
                (
                    get_physical_plan(df),
                    int(df.sparkSession.conf.get(MAX_CONCURRENT_WRITERS_KEY)),
                )
            )
            write(writer, *args, **kwargs)

        return wrapper

    for name in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter, name, spy_on(getattr(DataFrameWriter, name))
        )
    return recorded_writes


def test_wide_table_writes_skip_whole_stage_codegen(plain, writes, tmp_path):
    df = plain.range(5).selectExpr(*(f"id + {i} AS c{i}" for i in range(50)))
    assert get_physical_plan(df).startswith("*(1) Project")
    out = OutputFolder(plain, str(tmp_path))
    assert to_sorted_tuples(out.write_parquet("wide", df)) == to_sorted_tuples(df)
    assert to_sorted_tuples(
        out.warehouse().write("wide", df, "replace")
    ) == to_sorted_tuples(df)
    assert [plan.split()[0] for plan, _ in writes] == ["Project", "Project"]


def test_config_is_restored_only_after_last_overlapping_context_exits(plain):
    original_conf = plain.conf.getAll
    first_context = ExitStack()
    first_context.enter_context(wide_rows(plain))
    with pytest.raises(KeyError), wide_rows(plain):
        first_context.close()
        assert int(plain.conf.get(MAX_CONCURRENT_WRITERS_KEY)) > 0
        raise KeyError
    assert plain.conf.getAll == original_conf


def test_wide_rows_preserves_explicit_session_config(plain):
    plain.conf.set(MAX_CONCURRENT_WRITERS_KEY, "3")
    with wide_rows(plain):
        assert plain.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "3"
    assert plain.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "3"


def test_partitioned_batch_write_avoids_sort(plain, writes, folder):
    df = plain.range(0, 20, 1, 2).selectExpr(
        "id", "if(id % 3 = 0, 'bad', 'good') AS verdict"
    )
    table = AppendTable(folder, df.schema, partition_by="verdict")
    assert to_sorted_tuples(table.write(0, df)) == to_sorted_tuples(df)
    assert [max_writers > 2 for _, max_writers in writes] == [True]


def test_partitioned_csv_write_avoids_sort(plain, writes, folder):
    df = plain.range(0, 48, 1, 2).selectExpr("id", "id % 12 AS period")
    SEMICOLON_SEPARATED.write(df, folder.uri, partition_by=["period"])
    assert to_sorted_tuples(
        SEMICOLON_SEPARATED.read(plain, folder.uri, df.schema)
    ) == to_sorted_tuples(df)
    assert [max_writers > 12 for _, max_writers in writes] == [True]


def test_aggregation_over_many_factors_uses_whole_stage_codegen(
    plain, settings, writes
):
    settings({"spark.sql.adaptive.enabled": "false"})
    factors = [f"f{i}" for i in range(15)]
    factor_exprs = (f"pmod(hash(id, '{name}'), 3) AS {name}" for name in factors)
    compute_explained_variance(
        plain.range(100).selectExpr("id AS y", *factor_exprs), factors, "y"
    )
    (_, max_writers), (aggregation_plan, _) = writes
    assert (
        max_writers > 0
    ), "The factors are computed without the settings for wide rows."
    generate_nodes = [
        node for node in aggregation_plan.splitlines() if "Generate" in node
    ]
    assert generate_nodes and all("*(1) Generate" in node for node in generate_nodes)
