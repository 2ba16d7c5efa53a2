"""Load and clean the used-car listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.functions.dates import parse_date
from starsieve.functions.text import lower_trimmed
from starsieve.operators.duplicates import last_per_key, mark_duplicates
from starsieve.sources.delimited import CsvFormat
from starsieve.sources.outputs import OutputFolder
from starsieve.sources.stores import TableStore

RAW_TABLE = "listings_raw"
CLEAN_TABLE = "listings_clean"
RAW_SCHEMA = (
    "row_id bigint, listing_id bigint, brand string, model string, model_year int, mileage_km int, "
    "price_usd double, city string, state string, fuel string, transmission string, "
    "seller_type string, listing_date string, url string, source_site string"
)

_TEXT_COLUMNS = (
    "brand",
    "model",
    "city",
    "state",
    "fuel",
    "transmission",
    "seller_type",
)


def ingest_listing_files(
    source: str | list[str], store: TableStore, line_breaks: bool = True
) -> DataFrame:
    """Overwrite the raw table with the contents of the CSV files and return it."""
    raw = CsvFormat(line_breaks=line_breaks).read(store.spark, source, RAW_SCHEMA)
    return store.write(RAW_TABLE, raw, "replace")


def _parse_listing_dates(raw: DataFrame) -> DataFrame:
    return raw.drop("url", "source_site").withColumn(
        "listing_date", parse_date("listing_date")
    )


def _normalise_text_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lower_trimmed(name) for name in _TEXT_COLUMNS})


def clean(raw: DataFrame) -> DataFrame:
    """Parse listing dates, normalise text columns and drop ``url`` and ``source_site``."""
    return _normalise_text_columns(_parse_listing_dates(raw))


def clean_and_flag_duplicates(raw: DataFrame) -> DataFrame:
    """Clean listings, flagging exact duplicates of earlier rows before text is normalised."""
    parsed = _parse_listing_dates(raw)
    dedup_columns = [name for name in parsed.columns if name != "row_id"]
    marked = mark_duplicates(parsed, dedup_columns, first_row_id=F.min("row_id"))
    is_duplicate = F.coalesce(F.col("row_id") > F.col("first_row_id"), F.lit(False))
    return _normalise_text_columns(
        marked.select(*parsed.columns, is_duplicate.alias("is_duplicate"))
    )


def publish_clean(raw: DataFrame, store: TableStore, out: OutputFolder) -> DataFrame:
    """Overwrite the clean table, export it as CSV and report the duplicate count."""
    stored = store.write(CLEAN_TABLE, clean_and_flag_duplicates(raw), "replace")
    out.write_csv(f"exports/{CLEAN_TABLE}", stored)
    n_duplicates = stored.where("is_duplicate").count()
    out.write_report("reports/listing_cleaning", {"duplicate_rows": n_duplicates})
    return stored


def listing_key() -> Column:
    """Concatenate brand and model into the join key used to match new-car titles."""
    return F.concat("brand", F.lit(" "), "model")


def has_required_fields() -> Column:
    """Return a predicate that checks the fields required by the warehouse are non-null."""
    return F.isnotnull("listing_id") & F.isnotnull("brand") & F.isnotnull("model")


def get_latest_listings(listings: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row per listing by ``row_id``, ignoring rows missing required fields.

    If ``columns`` are given, select only those plus ``listing_id`` and ``row_id``.
    """
    valid = listings.where(has_required_fields())
    projected = valid.select("listing_id", "row_id", *columns) if columns else valid
    return last_per_key(projected, ["listing_id"], ["row_id"])
