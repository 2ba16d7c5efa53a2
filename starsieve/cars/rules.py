"""Data quality rules for enriched listings and column constraints for the warehouse."""

from starsieve.operators.quality import (
    FitsLength,
    InRange,
    NotNull,
    RowCount,
    Suite,
    Unique,
)

LISTING_SUITE = Suite(
    "enriched_listings",
    (
        NotNull("not_null_listing_id", "listing_id"),
        NotNull("not_null_price_clean", "price_clean"),
        NotNull("not_null_currency", "currency"),
        NotNull("not_null_model", "model"),
        InRange("min_price_clean_0", "price_clean", low=0),
        InRange("range_model_year_1980_2030", "model_year", 1980, 2030),
        Unique("unique_listing_id", "listing_id"),
        RowCount("row_count_1_300", 1, 300),
    ),
)

# Maximum length of each text column in a relational copy of the warehouse.
_TEXT_LIMITS = {
    "brand": 100,
    "model": 120,
    "city": 120,
    "state": 120,
    "country": 80,
    "fuel": 30,
    "transmission": 30,
    "seller_type": 30,
}

WAREHOUSE_CONSTRAINTS = Suite(
    "warehouse_constraints",
    (
        NotNull("listing_id_not_null", "listing_id"),
        NotNull("brand_not_null", "brand"),
        NotNull("model_not_null", "model"),
        NotNull("country_not_null", "country"),
        NotNull("listing_date_not_null", "listing_date"),
        Unique("listing_id_unique", "listing_id"),
        FitsLength("text_fits", _TEXT_LIMITS),
        FitsLength("listing_key_fits", {"listing_key": 64}),
    ),
)
