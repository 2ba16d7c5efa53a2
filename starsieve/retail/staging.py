"""Read the five retail sources and stage their files as Parquet."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starsieve.session import run_concurrently
from starsieve.sources.delimited import CsvFormat
from starsieve.sources.inputs import read_table, text_schema
from starsieve.sources.outputs import OutputFolder

MESSAGES_TABLE = "retail_transactions"

# The columns of the source files. The first column of each lookup table is its join key.
SOURCE_COLUMNS = {
    MESSAGES_TABLE: (
        "txn_id",
        "customer_id",
        "product_id",
        "ts",
        "amount",
        "currency",
        "status",
    ),
    "retail_customers": ("customer_id", "signup_ts", "country"),
    "retail_products": ("product_id", "category", "price_list"),
    "exchange_rates": ("currency", "rate_to_usd"),
    "country_regions": ("country", "region"),
}

# In the stored tables, each message also has a load sequence number and an arrival timestamp.
TABLE_SCHEMAS = {
    name: text_schema(columns) for name, columns in SOURCE_COLUMNS.items()
} | {
    MESSAGES_TABLE: f"row_id bigint, {text_schema(SOURCE_COLUMNS[MESSAGES_TABLE])}, received_at timestamp"
}

# Tokens parsed as null in addition to the empty string. NA is also a valid country and region code.
NULL_MODES = {"keep_na": (), "na_is_null": ("NA",)}


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the five stored retail tables."""
    return read_table(spark, data_dir, name, TABLE_SCHEMAS[name])


def stage_tables(
    tables: Mapping[str, DataFrame], out: OutputFolder
) -> dict[str, DataFrame]:
    """Write each table as a new version of ``staging/<name>`` and return the staged DataFrames."""
    writes = (
        partial(out.write_parquet, f"staging/{name}", df) for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(out.spark, writes)))


def read_source_files(
    spark: SparkSession,
    source_dir: str,
    null_mode: str = "keep_na",
    line_breaks: bool = True,
) -> dict[str, DataFrame]:
    """Read the five ``<name>.csv`` sources (files or folders) with all columns as strings."""
    csv_format = CsvFormat(null_tokens=NULL_MODES[null_mode], line_breaks=line_breaks)
    return {
        name: csv_format.read(spark, f"{source_dir}/{name}.csv", text_schema(columns))
        for name, columns in SOURCE_COLUMNS.items()
    }
