"""Helpers for comparing results and building small test inputs."""

import math
import os
import time
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from starsieve.crosscheck import expected_sql
from starsieve.sources.inputs import create_small_df


class Dataset:
    """A directory of Parquet input tables, each registered as a DuckDB view."""

    def __init__(self, data_dir: Path):
        self.dir = str(data_dir)
        self.duck = duckdb.connect()
        self.duck.execute("SET TimeZone = 'UTC'")
        for file in data_dir.glob("*.parquet"):
            self.duck.read_parquet(str(file)).create_view(file.stem)

    def query(self, sql: str) -> pa.Table:
        """Run DuckDB SQL on the tables."""
        return self.duck.sql(sql).to_arrow_table()

    def expected(self, name: str) -> pa.Table:
        """Return the result of the library's cross-check query with the given name."""
        return self.query(expected_sql(name))


def to_records(table: DataFrame | pa.Table | list[dict]) -> list[dict]:
    """Return the rows of a result as a list of dictionaries."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return table.to_pylist() if isinstance(table, pa.Table) else table


def _sort_records(records: list[dict]) -> list[dict]:
    """Sort by non-float columns first, so rounding errors cannot change which rows are compared."""
    float_columns = {
        name
        for row in records
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row):
        columns = sorted(row, key=lambda name: (name in float_columns, name))
        return [
            f"{row[c]:.6e}" if isinstance(row[c], float) else str(row[c])
            for c in columns
        ]

    return sorted(records, key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that both results have the same rows, ignoring order and float rounding errors."""
    actual = _sort_records(to_records(actual))
    expected = _sort_records(to_records(expected))
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert (
            row.keys() == expected_row.keys()
        ), f"columns differ: {row.keys() ^ expected_row.keys()}"
        mismatches = {
            key: (row[key], expected_row[key])
            for key in row
            if not _values_match(row[key], expected_row[key])
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {expected_row}"


def assert_surrogate_key(rows, key: str, attributes) -> None:
    """Assert that keys are consecutive from 1 and map one-to-one to attribute combinations."""
    members = {(row[key], tuple(row[name] for name in attributes)) for row in rows}
    assert sorted(key_value for key_value, _ in members) == list(
        range(1, len(members) + 1)
    )
    assert len({values for _, values in members}) == len(members)


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls last."""
    rows = (tuple(row) for row in df.collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def apply(spark, column_fn, values, data_type="string") -> list:
    """Apply a column function to the values and return the results in input order."""
    df = create_small_df(spark, [(value,) for value in values], f"value {data_type}")
    return [
        row["result"]
        for row in to_records(df.select(column_fn("value").alias("result")))
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def backdate(path: Path) -> None:
    """Set a file's timestamps to a year ago, simulating a backfill that preserves mtimes."""
    os.utime(path, (time.time() - 366 * 24 * 3600,) * 2)
