"""Incrementally upsert batches of listings into the advert warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.cars import listings
from starsieve.cars.snowflake import MODEL
from starsieve.operators.dimensions import Dimension
from starsieve.operators.ordering import add_row_numbers
from starsieve.session import run_concurrently
from starsieve.sources.scratch import materialize
from starsieve.sources.upserts import UpsertTable
from starsieve.sources.warehouse import Warehouse

BRAND = Dimension("dim_brand", "brand_id", {"brand": "string"})

_FACT_SCHEMA = (
    "listing_id bigint, listing_sk bigint, model_id bigint, row_id bigint, mileage_km int, "
    "price_usd double, listing_date date, first_year int"
)
_VALUES = ("brand", "model", "mileage_km", "price_usd", "listing_date")


class AdvertWarehouse:
    """Brand and model dimensions with one fact row per listing. Surrogate keys never change."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.facts = UpsertTable(
            warehouse.folder / "fact_adverts", _FACT_SCHEMA, ["listing_id"]
        )
        for dimension in (BRAND, MODEL):
            warehouse.create(dimension.table, dimension.schema)

    def merge(self, batch: DataFrame, year: int | None) -> None:
        """Insert new listings and update existing ones where the batch has a higher ``row_id``.

        Facts are committed last and atomically, so a batch can safely be replayed or resumed.
        """
        incoming = listings.get_latest_listings(batch, *_VALUES)
        existing = self.facts.read(keys_of=batch).selectExpr(
            "listing_id", "listing_sk", "first_year", "row_id AS stored_row_id"
        )
        is_new = F.isnull("listing_sk")
        joined = incoming.join(existing, "listing_id", "left")
        changes = materialize(
            joined.where(is_new | (F.col("row_id") > F.col("stored_row_id")))
        )
        n_changes, n_new = changes.agg(F.count("*"), F.count_if(is_new)).first()
        if not n_changes:
            return
        last_key = self.facts.notes().get("last_key", 0)

        def add_brands_and_models() -> None:
            BRAND.extend(self.warehouse, changes)
            MODEL.extend(self.warehouse, BRAND.attach_key(self.warehouse, changes))

        def assign_surrogate_keys() -> DataFrame:
            new_rows = changes.where(is_new).withColumn(
                "first_year", F.lit(year).cast("int")
            )
            return add_row_numbers(
                new_rows.drop("listing_sk"), "listing_sk", start=last_key + 1
            )

        _, inserts = run_concurrently(
            self.warehouse.spark, [add_brands_and_models, assign_surrogate_keys]
        )
        upserts = inserts.unionByName(changes.where(~is_new))
        with_keys = MODEL.attach_key(
            self.warehouse, BRAND.attach_key(self.warehouse, upserts)
        )
        self.facts.upsert(self.facts.next_batch(), with_keys, last_key=last_key + n_new)

    def read(self) -> DataFrame:
        """Return the current facts joined to the brand and model dimensions."""
        with_models = MODEL.attach_attributes(self.warehouse, self.facts.read())
        joined = BRAND.attach_attributes(self.warehouse, with_models)
        return joined.select(
            "listing_id", "listing_sk", "model_id", "row_id", *_VALUES, "first_year"
        )
