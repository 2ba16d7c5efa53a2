"""Build the enriched transaction fact table and daily paid totals from raw messages."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.functions.dates import month_label, parse_instant, utc_date
from starsieve.functions.numbers import money_amount, plain_decimal
from starsieve.functions.text import empty_to_null, remap_strict
from starsieve.operators.columns import with_column_once
from starsieve.operators.duplicates import first_per_key, repeated_keys
from starsieve.operators.joins import join_lookup
from starsieve.operators.keys import validate_keys
from starsieve.sources.outputs import OutputFolder
from starsieve.sources.stores import TableStore

FACT_TABLE = "fact_transactions"
DAILY_TABLE = "daily_totals"
FACT_COLUMNS = {
    "txn_id": "string",
    "customer_id": "string",
    "product_id": "string",
    "ts": "timestamp",
    "txn_date": "date",
    "txn_month": "string",
    "country": "string",
    "region": "string",
    "category": "string",
    "status": "string",
    "currency": "string",
    "amount": "double",
    "amount_usd": "double",
}
FACT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in FACT_COLUMNS.items())
DAILY_KEY = ("txn_date", "region", "country", "category")
DAILY_KEY_SCHEMA = ", ".join(f"{name} {FACT_COLUMNS[name]}" for name in DAILY_KEY)
DAILY_SCHEMA = f"{DAILY_KEY_SCHEMA}, total_usd double, n bigint"

# Maps accepted status spellings to canonical values. Any other status makes a message invalid.
STATUS_MAPPING = {
    "paid": "paid",
    "Paid": "paid",
    "PAID": "paid",
    "cancelled": "cancelled",
    "refunded": "refunded",
    "Refunded": "refunded",
}
# Deduplication keeps the first valid message per transaction, in ascending order of these columns.
DEDUP_ORDER = ("ts", "row_id")
# Message columns carried into the fact table, in addition to the transaction ID and timestamp.
SALE_COLUMNS = ("customer_id", "product_id", "status", "currency", "amount")
_REQUIRED_COLUMNS = ("txn_id", "customer_id", "product_id", "ts")


def _rejection_reason() -> Column:
    """Return the first validation failure for a raw message, or null if it is valid."""
    missing = (
        F.when(empty_to_null(name).isNull(), f"missing_{name}")
        for name in _REQUIRED_COLUMNS
    )
    return F.coalesce(
        *missing,
        F.when(parse_instant("ts").isNull(), "invalid_ts"),
        F.when(remap_strict("status", STATUS_MAPPING).isNull(), "unknown_status"),
    )


def _parse_valid_messages(messages_df: DataFrame) -> DataFrame:
    """Return valid messages with parsed timestamp and status. Cheap filters are pushed down."""
    non_empty_filter = " AND ".join(f"{name} <> ''" for name in _REQUIRED_COLUMNS)
    filtered_df = messages_df.where(non_empty_filter).where(
        F.col("status").isin(*STATUS_MAPPING)
    )
    parsed_df = with_column_once(filtered_df, "ts", parse_instant("ts")).dropna(
        subset=["ts"]
    )
    return parsed_df.withColumn("status", remap_strict("status", STATUS_MAPPING))


def build_transactions(messages_df: DataFrame, *columns: str) -> DataFrame:
    """Return the earliest valid message per transaction, parsed and with its UTC date and month.

    If ``columns`` are given, all others except the IDs and timestamp are pruned before the shuffle.
    """
    valid_df = _parse_valid_messages(messages_df)
    projected_df = (
        valid_df.select("txn_id", *DEDUP_ORDER, *columns) if columns else valid_df
    )
    txn_date = utc_date("ts")
    derived_cols = {"txn_date": txn_date, "txn_month": month_label(txn_date)}
    if "amount" in projected_df.columns:
        derived_cols["amount"] = money_amount("amount")
    return first_per_key(projected_df, ["txn_id"], DEDUP_ORDER).withColumns(
        derived_cols
    )


def get_rejected_messages(messages_df: DataFrame) -> DataFrame:
    """Return the messages ``build_transactions`` drops, with their raw values and a ``reason``."""
    kept_row_id = F.min_by("row_id", F.struct(*DEDUP_ORDER))
    duplicates_df = repeated_keys(
        _parse_valid_messages(messages_df), ["txn_id"], kept_row_id=kept_row_id
    ).drop("n_copies")
    checked_df = messages_df.select(
        "row_id", "txn_id", "ts", "status", _rejection_reason().alias("reason")
    )
    is_duplicate = F.isnull("reason") & (F.col("row_id") != F.col("kept_row_id"))
    annotated_df = join_lookup(checked_df, duplicates_df, "txn_id").withColumns(
        {
            "reason": F.when(is_duplicate, "duplicate").otherwise(F.col("reason")),
            "kept_row_id": F.when(is_duplicate, F.col("kept_row_id")),
        }
    )
    return annotated_df.dropna(subset=["reason"])


@dataclass(frozen=True)
class Lookups:
    """The four lookup tables, loaded lazily by name through ``read``.

    Lookups are left joins on exact string keys, so unmatched rows are kept with nulls.
    """

    read: Callable[[str], DataFrame]
    messages: DataFrame | None = None

    KEYS = {
        "retail_customers": "customer_id",
        "retail_products": "product_id",
        "exchange_rates": "currency",
        "country_regions": "country",
    }

    def for_messages(self, messages_df: DataFrame) -> "Lookups":
        """Return a copy that detects skewed keys from the raw messages, which are cheap to scan."""
        return replace(self, messages=messages_df)

    def require_unique_keys(self) -> None:
        """Raise QualityError if a table has duplicate join keys, which would fan out fact rows."""
        key_dfs = {
            name: self.read(name).select(key).dropna()
            for name, key in self.KEYS.items()
        }
        validate_keys(key_dfs)

    def _attach(
        self, df: DataFrame, table_name: str, *columns: Column | str
    ) -> DataFrame:
        join_key = self.KEYS[table_name]
        lookup_df = self.read(table_name).select(join_key, *columns)
        key_in_messages = (
            self.messages is not None and join_key in self.messages.columns
        )
        return join_lookup(
            df,
            lookup_df,
            join_key,
            stored=True,
            skewed_like=self.messages if key_in_messages else None,
        )

    def with_country(self, df: DataFrame) -> DataFrame:
        """Add the customer's ``country``."""
        return self._attach(df, "retail_customers", "country")

    def with_region(self, df: DataFrame) -> DataFrame:
        """Add the customer's ``country`` and its ``region``."""
        return self._attach(self.with_country(df), "country_regions", "region")

    def with_category(self, df: DataFrame) -> DataFrame:
        """Add the product's ``category``."""
        return self._attach(df, "retail_products", "category")

    def with_dollars(self, df: DataFrame) -> DataFrame:
        """Add ``amount_usd``, which is null without an amount or a parseable exchange rate."""
        joined_df = self._attach(
            df, "exchange_rates", plain_decimal("rate_to_usd").alias("rate")
        )
        return joined_df.withColumn("amount_usd", F.col("amount") * F.col("rate")).drop(
            "rate"
        )

    def enrich(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Join transactions to all lookups and select the fact columns plus any ``extra_cols``."""
        enriched_df = self.with_dollars(self.with_category(self.with_region(df)))
        return enriched_df.select(*FACT_COLUMNS, *extra_cols)


def is_paid() -> Column:
    """Return a predicate that is true for paid (not cancelled or refunded) transactions."""
    return F.col("status") == "paid"


def filter_for_daily_totals(fact_df: DataFrame) -> DataFrame:
    """Filter to paid transactions with a non-null date, region, country and category."""
    return fact_df.where(is_paid()).dropna(subset=list(DAILY_KEY))


def sum_usd() -> Column:
    """Return an aggregate that sums the non-null USD amounts, or gives 0 if there are none."""
    return F.coalesce(F.sum("amount_usd"), F.lit(0.0)).alias("total_usd")


def daily_totals(fact_df: DataFrame) -> DataFrame:
    """Compute the USD total and count of paid transactions by day, region, country and category."""
    return (
        filter_for_daily_totals(fact_df)
        .groupBy(*DAILY_KEY)
        .agg(sum_usd(), F.count("*").alias("n"))
    )


def publish(
    table_name: str, df: DataFrame, store: TableStore, out: OutputFolder
) -> DataFrame:
    """Overwrite a warehouse table, export it as CSV under the same name, and return it."""
    stored_df = store.write(table_name, df, "replace")
    out.write_csv(f"exports/{table_name}", stored_df)
    return stored_df
