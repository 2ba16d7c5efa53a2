"""Used-car snowflake schema: one fact per listing; model, brand, location and date dimensions."""

from pyspark.sql import DataFrame

from starsieve.cars import listings
from starsieve.functions.dates import calendar_parts
from starsieve.functions.numbers import MONEY, to_money
from starsieve.operators.dimensions import Dimension
from starsieve.operators.joins import join_lookup
from starsieve.operators.keys import validate_keys
from starsieve.operators.ordering import add_row_numbers
from starsieve.session import run_concurrently
from starsieve.sources.stores import TableStore

BRAND = Dimension("dim_brand", "brand_id", {"brand": "string", "country": "string"})
MODEL = Dimension("dim_model", "model_id", {"brand_id": "bigint", "model": "string"})
LOCATION = Dimension(
    "dim_location",
    "location_id",
    {"city": "string", "state": "string", "country": "string"},
)
DATE_TABLE = "dim_date"
FACT_TABLE = "fact_listings"

SCHEMAS = {
    **{dimension.table: dimension.schema for dimension in (BRAND, MODEL, LOCATION)},
    DATE_TABLE: (
        "date_id bigint, full_date date, calendar_year int, calendar_quarter int, "
        "calendar_month int, day_of_month int, day_name string, week_of_year int"
    ),
    FACT_TABLE: (
        "listing_sk bigint, listing_id bigint, listing_key string, model_id bigint, "
        "location_id bigint, date_id bigint, seller_type string, fuel string, transmission string, "
        f"model_year int, mileage_km int, price_usd {MONEY}, price_clean {MONEY}, currency string"
    ),
}


def build_date_dimension(facts: DataFrame) -> DataFrame:
    """Return the distinct listing dates with ascending surrogate keys and calendar attributes."""
    dates = facts.selectExpr("listing_date AS full_date").dropna().distinct()
    return add_row_numbers(dates, "date_id", ["full_date"]).withColumns(
        calendar_parts("full_date")
    )


def _read_date_keys(store: TableStore) -> DataFrame:
    return store.read(DATE_TABLE).selectExpr("date_id", "full_date AS listing_date")


def check_keys(store: TableStore) -> None:
    """Raise QualityError if any of the five tables violates a unique or foreign key constraint."""
    brands, models, locations, dates, facts = map(store.read, SCHEMAS)
    validate_keys(
        unique={
            "brand_id": brands.select("brand_id"),
            "brand": brands.select("brand"),
            "model_id": models.select("model_id"),
            "model": models.select(*MODEL.attributes),
            "location_id": locations.select("location_id"),
            "date_id": dates.select("date_id"),
            "listing_sk": facts.select("listing_sk"),
            "listing_id": facts.select("listing_id"),
        },
        foreign={
            "brand_id": models.select("brand_id"),
            "model_id": facts.select("model_id"),
            "location_id": facts.select("location_id"),
            "date_id": facts.select("date_id").dropna(),
        },
    )


def _load_dimensions(facts: DataFrame, store: TableStore) -> None:
    def load_brands_and_models() -> None:
        store.refill(BRAND.table, BRAND.members_of(facts))
        store.refill(MODEL.table, MODEL.members_of(BRAND.attach_key(store, facts)))

    run_concurrently(
        store.spark,
        [
            load_brands_and_models,
            lambda: store.refill(LOCATION.table, LOCATION.members_of(facts)),
            lambda: store.refill(DATE_TABLE, build_date_dimension(facts)),
        ],
    )


def _load_facts(facts: DataFrame, store: TableStore) -> None:
    with_keys = join_lookup(facts, _read_date_keys(store), "listing_date", stored=True)
    for dimension in (BRAND, MODEL, LOCATION):
        with_keys = dimension.attach_key(store, with_keys)
    price_columns = {name: to_money(name) for name in ("price_usd", "price_clean")}
    store.refill(FACT_TABLE, with_keys.withColumns(price_columns))


def load_snowflake(enriched: DataFrame, store: TableStore) -> None:
    """Create any missing tables, load all five from the enriched listings and validate keys."""
    facts = add_row_numbers(listings.get_latest_listings(enriched), "listing_sk")
    with store.together():
        for name, schema in SCHEMAS.items():
            store.create(name, schema)
        _load_dimensions(facts, store)
        _load_facts(facts, store)
        check_keys(store)


def read_snowflake(store: TableStore) -> DataFrame:
    """Read the facts with their dimension attributes, joining brand through the model dimension."""
    store = store.snapshot()
    joined = LOCATION.attach_attributes(store, store.read(FACT_TABLE)).drop("country")
    joined = BRAND.attach_attributes(store, MODEL.attach_attributes(store, joined))
    return join_lookup(joined, _read_date_keys(store), "date_id", stored=True).select(
        *("listing_id", "listing_sk", "brand_id", "model_id", "location_id", "date_id"),
        *("brand", "model", "country", "city", "state", "listing_date"),
        *("seller_type", "fuel", "transmission", "model_year", "mileage_km"),
        *("price_usd", "price_clean", "currency"),
    )


def read_for_reports(store: TableStore) -> DataFrame:
    """Read the facts with their model's brand and their location's country."""
    store = store.snapshot()
    facts = store.read(FACT_TABLE)
    models = BRAND.attach_attributes(store, store.read(MODEL.table)).select(
        MODEL.key, "brand"
    )
    return join_lookup(
        LOCATION.attach_attributes(store, facts), models, MODEL.key, skewed_like=facts
    )
