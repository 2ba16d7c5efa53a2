"""Load the semicolon-separated application files into a typed raw table."""

from pyspark.sql import DataFrame

from starsieve.operators.ordering import (
    get_next_sequence_value,
    add_row_numbers_in_file_order,
)
from starsieve.sources.delimited import CsvFormat
from starsieve.sources.stores import TableStore, WriteMode

RAW_TABLE = "applications_raw"

# Map each source file header to its target column name and data type.
SOURCE_COLUMNS = {
    "First Name": ("first_name", "string"),
    "Last Name": ("last_name", "string"),
    "Email": ("email", "string"),
    "Application Date": ("application_date", "string"),
    "Country": ("country", "string"),
    "YOE": ("years_of_experience", "int"),
    "Seniority": ("seniority", "string"),
    "Technology": ("technology", "string"),
    "Code Challenge Score": ("code_challenge_score", "double"),
    "Technical Interview Score": ("technical_interview_score", "double"),
}
_SOURCE_SCHEMA = ", ".join(
    f"`{header}` {dtype}" for header, (_, dtype) in SOURCE_COLUMNS.items()
)
FIELDS = ", ".join(f"{name} {dtype}" for name, dtype in SOURCE_COLUMNS.values())


def ingest_application_files(
    source: str | list[str],
    store: TableStore,
    line_breaks: bool = True,
    mode: WriteMode = "append",
) -> DataFrame:
    """Load files into the raw table and return it.

    ``id`` is assigned in file name and line order. Appends continue from the highest existing ID.
    """
    store.create(RAW_TABLE, f"id bigint, {FIELDS}")
    source_df = CsvFormat(";", line_breaks=line_breaks).read(
        store.spark, source, _SOURCE_SCHEMA
    )
    start_id = (
        get_next_sequence_value(store.read(RAW_TABLE), "id") if mode == "append" else 1
    )
    column_mapping = {header: name for header, (name, _) in SOURCE_COLUMNS.items()}
    numbered_df = add_row_numbers_in_file_order(source_df, "id", start_id)
    return store.write(RAW_TABLE, numbered_df.withColumnsRenamed(column_mapping), mode)
