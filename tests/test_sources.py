"""Tests for file I/O, table stores and batch tables."""

import uuid
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starsieve.exams.jobs import read_exams
from starsieve.session import run_concurrently
from starsieve.sources import delimited
from starsieve.sources.batches import AppendTable
from starsieve.sources.delimited import COMMA_SEPARATED, SEMICOLON_SEPARATED, CsvFormat
from starsieve.sources.files import Location
from starsieve.sources.inputs import create_small_df
from starsieve.sources.jdbc import JdbcStore
from starsieve.sources.scratch import (
    run_materialized_steps,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from starsieve.sources.stores import copy_table
from starsieve.sources.upserts import UpsertTable
from starsieve.sources.warehouse import Warehouse
from tests.helpers import get_physical_plan, to_sorted_tuples

# Synthetic values that tend to break CSV handling.
EDGE_CASE_STRINGS = [
    " padded ",
    "007",
    "NA",
    'say "hi"',
    '"',
    "a\\",
    "a;b,c",
    "a\nb",
    "a\r\nb",
    "#x",
    "é€🚗",
]
SCHEMA = "id int, name string"


def test_single_task_csv_write_limits_file_size_and_preserves_order(
    spark, out, monkeypatch
):
    monkeypatch.setattr(delimited, "VALUES_PER_FILE", 20, raising=False)
    rows = [(i, f"line\n{i}") for i in range(35)]
    written_df = out.write_csv("long", create_small_df(spark, rows, SCHEMA).coalesce(1))
    files = sorted(written_df.inputFiles())
    rows_by_file = [
        to_sorted_tuples(COMMA_SEPARATED.read(spark, file, SCHEMA)) for file in files
    ]
    assert rows_by_file == [rows[:10], rows[10:20], rows[20:30], rows[30:]]


def test_csv_round_trip_converts_only_empty_strings_to_null(spark, folder):
    df = create_small_df(spark, list(enumerate([*EDGE_CASE_STRINGS, None, ""])), SCHEMA)
    SEMICOLON_SEPARATED.write(df, folder.uri)
    actual_df = SEMICOLON_SEPARATED.read(spark, folder.uri, SCHEMA)
    assert to_sorted_tuples(actual_df) == list(
        enumerate([*EDGE_CASE_STRINGS, None, None])
    )


def test_csv_round_trip_preserves_special_characters_in_first_and_last_columns(
    spark, out, folder
):
    characters = ["", *'",;\\#\r\n\t \x00\ufeff\u2028a']
    texts = sorted({"".join(chars) for chars in product(characters, repeat=3)} - {""})
    schema = "first string, last string"
    df = create_small_df(spark, [(text, text) for text in (*texts, None)], schema)
    SEMICOLON_SEPARATED.write(df, folder.uri)
    assert to_sorted_tuples(
        SEMICOLON_SEPARATED.read(spark, folder.uri, schema)
    ) == to_sorted_tuples(df)
    assert to_sorted_tuples(out.write_csv("texts", df)) == to_sorted_tuples(df)


def test_csv_export_preserves_empty_strings_and_replaces_previous_export(spark, out):
    rows = list(enumerate([*EDGE_CASE_STRINGS, None, ""]))
    assert (
        to_sorted_tuples(out.write_csv("names", create_small_df(spark, rows, SCHEMA)))
        == rows
    )
    out.write_csv("names", create_small_df(spark, [], SCHEMA))
    assert to_sorted_tuples(out.read_csv("names", SCHEMA)) == []
    with pytest.raises(FileNotFoundError):
        out.read_parquet("absent")


def test_csv_read_skips_bom_and_supports_optional_null_tokens(spark, tmp_path):
    file = tmp_path / "marked.csv"
    file.write_bytes('id,name\r\n1,NA\r\n2,""\r\n3, NA\r\n'.encode("utf-8-sig"))
    default_df = COMMA_SEPARATED.read(spark, str(file), SCHEMA)
    na_as_null_df = CsvFormat(null_tokens=("NA",)).read(spark, str(file), SCHEMA)
    assert to_sorted_tuples(default_df) == [(1, "NA"), (2, None), (3, " NA")]
    assert to_sorted_tuples(na_as_null_df) == [(1, None), (2, None), (3, " NA")]


# Synthetic malformed input: swapped headers, a non-numeric ID, an extra field, a missing field.
@pytest.mark.parametrize(
    "text", ["name,id\n1,2", "id,name\nx,a", "id,name\n1,a,b", "id,name\n1"]
)
def test_csv_read_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "damaged.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        COMMA_SEPARATED.read(spark, str(tmp_path), SCHEMA).collect()


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(
        get_shared_folder(spark).uri.removeprefix("file:") in file for file in files
    )


def test_read_exams_leaves_session_config_unchanged(spark, tiny):
    session = spark.newSession()
    session.conf.unset("spark.sql.codegen.hugeMethodLimit")
    original_conf = session.conf.getAll
    read_exams(session, tiny.dir)
    assert session.conf.getAll == original_conf


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture(params=["parquet", "jdbc"])
def store(request, spark, folder, tmp_path):
    """Return a Parquet or JDBC store. JDBC uses the embedded Derby database bundled with Spark."""
    if request.param == "parquet":
        return Warehouse(folder)
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return JdbcStore(spark, url, split_by={"people": "id"}, connections=2)


@pytest.mark.parametrize(
    ("mode", "copies"), [("append", 2), ("replace", 1), ("truncate", 1)]
)
def test_repeated_copy_respects_write_mode(spark, out, store, mode, copies):
    rows = [(1, ""), (2, None), (9, " é "), (None, "no id")]
    source = out.warehouse()
    source.replace("people", create_small_df(spark, rows, SCHEMA))
    assert not store.exists("people")
    assert [copy_table(source, store, "people", mode) for _ in range(2)] == [4, 4]
    assert to_sorted_tuples(store.read("people")) == [
        row for row in rows for _ in range(copies)
    ]


def test_truncate_preserves_schema_and_replace_overwrites_it(spark, store):
    store.create("people", SCHEMA)
    new_df = create_small_df(
        spark, [("x", 5, True)], "name string, id bigint, extra boolean"
    )
    assert store.write("people", new_df, "truncate").dtypes == [
        ("id", "int"),
        ("name", "string"),
    ]
    assert store.write("people", new_df, "replace").dtypes == new_df.dtypes


def test_ensure_column_is_idempotent_and_refill_can_read_target_table(spark, store):
    store.replace("people", create_small_df(spark, [(1, "a"), (2, "b")], SCHEMA))
    assert store.ensure_column("people", "flag", "int", 0)
    assert not store.ensure_column("people", "FLAG", "int", 5)
    assert to_sorted_tuples(store.read("people")) == [(1, "a", 0), (2, "b", 0)]
    store.refill("people", store.read("people").withColumn("flag", F.col("id") * 10))
    assert to_sorted_tuples(store.read("people")) == [(1, "a", 10), (2, "b", 20)]


def test_append_fills_missing_column_with_default(spark, folder):
    store = Warehouse(folder)
    store.replace("people", create_small_df(spark, [(1, "a")], SCHEMA))
    store.add_column("people", "flag", "int", 7)
    store.append("people", create_small_df(spark, [(2, "b")], SCHEMA))
    assert to_sorted_tuples(store.read("people")) == [(1, "a", 7), (2, "b", 7)]


def test_failed_write_preserves_existing_rows(spark, store):
    store.replace("people", create_small_df(spark, [(1, "a")], SCHEMA))
    failing_df = spark.range(2).selectExpr(
        "int(id)", "string(raise_error('broken')) AS name"
    )
    with pytest.raises(Exception, match="broken"):
        store.refill("people", failing_df)
    assert to_sorted_tuples(store.read("people")) == [(1, "a")]


def test_multi_table_writes_are_visible_to_other_readers_only_after_commit(
    spark, folder
):
    writer = Warehouse(folder)
    reader = Warehouse(folder)
    writer.replace("first", spark.range(1))
    with writer.together():
        writer.refill("first", spark.range(2))
        writer.replace("second", writer.read("first"))
        assert (reader.read("first").count(), reader.table_names()) == (1, ["first"])
    assert [reader.read(name).count() for name in reader.table_names()] == [2, 2]


def test_new_session_discovers_existing_tables(spark, folder):
    warehouse = Warehouse(folder / "it's here")
    warehouse.replace(
        "people",
        create_small_df(spark, [(1, "a"), (2, "b")], SCHEMA),
        partition_by="id",
    )
    warehouse.replace_partition(
        "people", 2, create_small_df(spark, [(2, "c"), (2, "d")], SCHEMA)
    )
    warehouse.replace("plain", create_small_df(spark, [(1, "a")], SCHEMA))
    warehouse.add_column("plain", "flag", "int", 7)
    warehouse.create("empty", SCHEMA)

    reopened = Warehouse(Location(spark.newSession(), folder.uri) / "it's here")
    assert reopened.table_names() == ["empty", "people", "plain"]
    assert to_sorted_tuples(reopened.read("plain")) == [(1, "a", 7)]
    assert to_sorted_tuples(reopened.read("empty")) == []
    actual_df = reopened.sql(
        "SELECT id, name FROM people WHERE name <> :name", {"name": "d"}
    )
    assert to_sorted_tuples(actual_df) == [(1, "a"), (2, "c")]
    assert not reopened.spark.catalog.tableExists("people")


def test_batch_writes_are_idempotent_and_atomic(spark, folder):
    table = AppendTable(folder, SCHEMA)
    assert to_sorted_tuples(table.read()) == []
    for batch_id, name in [(0, "a"), (1, "first try"), (1, "b")]:
        table.write(batch_id, create_small_df(spark, [(batch_id, name)], SCHEMA))
    with pytest.raises(Exception, match="broken"):
        table.write(
            2, spark.range(2).selectExpr("id", "string(raise_error('broken')) AS name")
        )
    assert to_sorted_tuples(table.read()) == [(0, "a"), (1, "b")]


def test_lists_batches_from_any_start_id(folder):
    batch_ids = [0, 8, 9, 10, 19, 99, 100, 109, 1000]
    for batch_id in batch_ids:
        (folder / f"{batch_id:010d}/v000001/_SUCCESS").write_text("")
    for start_id in (*batch_ids, 11, 1001):
        batches = AppendTable(folder, SCHEMA).batches(start_id)
        assert list(batches) == [
            batch_id for batch_id in batch_ids if batch_id >= start_id
        ]


def test_upserts_match_dict_updates_across_compactions(spark, folder):
    table = UpsertTable(folder, SCHEMA, ["id"], compact_every=3)
    expected_states = [{}]
    for batch_id in range(8):
        updates = {batch_id: f"new in {batch_id}", batch_id // 2: f"set in {batch_id}"}
        table.upsert(
            table.next_batch(), create_small_df(spark, list(updates.items()), SCHEMA)
        )
        expected_states.append(expected_states[-1] | updates)
    for before_batch_id, state in enumerate(expected_states):
        assert to_sorted_tuples(table.read(before_batch_id)) == sorted(state.items())
    keys_df = create_small_df(spark, [(0,), (3,), (3,), (99,)], "id int")
    assert to_sorted_tuples(table.read(keys_of=keys_df)) == [
        (0, "set in 1"),
        (3, "set in 7"),
    ]


def test_key_lookup_pushes_down_range_predicate(spark, settings, folder):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    table = UpsertTable(folder, SCHEMA, ["id"])
    table.upsert(0, create_small_df(spark, [(n, "x") for n in range(10)], SCHEMA))
    plan = get_physical_plan(
        table.read(keys_of=create_small_df(spark, [(7,), (9,)], "id int"))
    )
    assert "GreaterThanOrEqual(id,7), LessThanOrEqual(id,9)" in plan
    assert (
        to_sorted_tuples(
            table.read(keys_of=create_small_df(spark, [(None,)], "id int"))
        )
        == []
    )


def test_small_upsert_reads_and_rewrites_only_affected_key_ranges(spark, folder):
    table = UpsertTable(folder, SCHEMA, ["id"], compact_every=3, range_rows=100)
    table.upsert(0, spark.range(2000).selectExpr("id", "'first' AS name"))
    initial_files = set(table.read().inputFiles())
    assert len(initial_files) >= 20

    for batch_id in (1, 2, 3):
        updates_df = create_small_df(
            spark, [(7, f"late {batch_id}"), (5000 + batch_id, "new")], SCHEMA
        )
        assert (
            len(initial_files & set(table.read(keys_of=updates_df).inputFiles())) <= 2
        )
        table.upsert(batch_id, updates_df, last_key=batch_id)
    current_files = set(table.read().inputFiles())
    assert len(initial_files - current_files) == 2
    expected = dict.fromkeys(range(2000), "first") | dict.fromkeys(
        range(5001, 5004), "new"
    )
    assert to_sorted_tuples(table.read()) == sorted((expected | {7: "late 3"}).items())
    assert table.notes() == {"last_key": 3}

    expired_dirs = [Path(uri.removeprefix("file:")) for uri in table.expired_folders()]
    active_paths = [Path(uri.removeprefix("file://")) for uri in current_files]
    assert expired_dirs and not any(
        file.is_relative_to(expired_dir)
        for file in active_paths
        for expired_dir in expired_dirs
    )


def test_range_partitioning_handles_null_and_skewed_date_keys(spark, folder):
    table = UpsertTable(
        folder, "day date, n bigint, batch int", ["day", "n"], 2, range_rows=20
    )
    day_expr = "CASE WHEN id % 10 > 0 THEN date_add(DATE '2025-01-01', int(id * sign(id % 3))) END"
    df = spark.range(300).selectExpr(f"{day_expr} AS day", "id AS n")
    for batch_id, condition in enumerate(["n < 200", "n >= 100", "n % 50 = 0"]):
        table.upsert(batch_id, df.where(condition).withColumn("batch", F.lit(batch_id)))
    expected_df = df.selectExpr(
        "*", "CASE WHEN n % 50 = 0 THEN 2 ELSE int(n >= 100) END"
    )
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(expected_df)


def test_only_unreferenced_versions_expire(spark, folder):
    store = Warehouse(folder)
    for write in (store.replace, store.replace, store.append):
        write("numbers", spark.range(2))
    assert store.expired_folders() == [(store.folder / "numbers/v000001").uri]


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(outer_df)])
        files = [Location(spark, uri) for uri in scoped_df.inputFiles()]
    assert files and not any(file.exists() for file in files)
    assert outer_df.count() == 3


def test_step_output_is_deleted_after_next_step_is_materialized(spark):
    input_files, exists_by_step = [], []

    def double_ids(df):
        input_files.append(Location(spark, df.inputFiles()[0]))
        exists_by_step.append([file.exists() for file in input_files])
        return materialize(df).selectExpr("2 * id AS id")

    result_df = run_materialized_steps(materialize(spark.range(3)), [double_ids] * 3)
    assert to_sorted_tuples(result_df) == [(0,), (8,), (16,)]
    assert exists_by_step == [[True], [True, True], [True, False, True]]
    assert [file.exists() for file in input_files] == [True, False, False]
