"""Jobs that ingest files and copy tables between stores.

A store is addressed by either a JDBC URL or the folder that holds its Parquet tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.operators.ordering import add_row_numbers
from starsieve.sources.delimited import CsvFormat
from starsieve.sources.files import Location
from starsieve.sources.inputs import create_small_df
from starsieve.sources.jdbc import JdbcStore
from starsieve.sources.stores import TableStore, WriteMode, copy_table
from starsieve.sources.warehouse import Warehouse


def _store(
    spark: SparkSession, address: str, split_by: dict[str, str] | None = None
) -> TableStore:
    if address.startswith("jdbc:"):
        return JdbcStore(spark, address, split_by)
    return Warehouse(Location(spark, address))


def copy(
    spark: SparkSession,
    source: str,
    target: str,
    table: str,
    mode: WriteMode = "replace",
    split_by: str | None = None,
) -> DataFrame:
    """Copy a whole table from one store to another, and report the number of rows copied."""
    source_store = _store(spark, source, {table: split_by} if split_by else None)
    row_count = copy_table(source_store, _store(spark, target), table, mode)
    return create_small_df(
        spark, [(table, row_count)], "table_name string, rows_copied bigint"
    )


def csv_files(
    spark: SparkSession,
    source: str,
    target: str,
    table: str,
    mode: WriteMode = "replace",
    separator: str = ",",
    schema: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Load delimited files with a header into a table, inferring the schema if none is given."""
    df = CsvFormat(separator, line_breaks=line_breaks).read(spark, source, schema)
    return _store(spark, target).write(table, df, mode)


def saved_pages(spark: SparkSession, source: str) -> DataFrame:
    """Build the table of fetched pages from UTF-8 files saved as ``<kind>/<host>/<path>``.

    URLs are prefixed with ``https://``, and page IDs are assigned in order of modification time.
    """
    root = Location(spark, source).absolute().uri
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    kind_and_address = F.split(F.substr("path", F.lit(len(f"{root}/") + 1)), "/", 2)
    pages_df = files_df.select(
        F.concat(F.lit("https://"), F.get(kind_and_address, 1)).alias("url"),
        kind_and_address[0].alias("page_kind"),
        F.col("modificationTime").alias("fetched_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("html"),
    )
    return add_row_numbers(pages_df, "page_id", ["fetched_at", "url"])
