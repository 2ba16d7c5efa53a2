"""Incrementally update the new-car price list as fetched pages arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsieve.cars.extract import extract_offer_cards
from starsieve.cars.pricing import clean_offers
from starsieve.session import temporary_setting
from starsieve.sources.files import Location
from starsieve.sources.pages import PAGE_SCHEMA
from starsieve.sources.upserts import UpsertTable
from starsieve.streaming.feed import Feed

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_KEY = ("title", "currency")
_SCHEMA = (
    "title string, currency string, latest_price bigint, latest_at timestamp, "
    "min_price bigint, max_price bigint, n_cards bigint"
)


class PriceFeed(Feed):
    """Maintain the latest, minimum and maximum price per title and currency.

    The latest price is chosen by fetch time, so a late-arriving page never overrides a newer one.
    The streaming state is one row per title and currency, regardless of the page count. The number
    of state partitions is fixed on first start: ``state_partitions``, or by default the session's
    shuffle partition count, which does not depend on the executors available at the time.
    """

    source_schema = PAGE_SCHEMA

    def __init__(self, folder: Location, state_partitions: int | None = None):
        super().__init__(folder)
        self.state_partitions = state_partitions or folder.spark.conf.get(
            _SHUFFLE_PARTITIONS_CONF
        )
        self.prices = UpsertTable(folder / "price_list", _SCHEMA, _KEY)

    def start(
        self, source_dir: str, files_per_batch: int = 1000, **trigger
    ) -> StreamingQuery:
        with temporary_setting(
            self.folder.spark, _SHUFFLE_PARTITIONS_CONF, self.state_partitions
        ):
            return super().start(source_dir, files_per_batch, **trigger)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        recency = F.struct("fetched_at", "page_id", -F.col("card_no"))
        grouped_offers = clean_offers(extract_offer_cards(stream_df)).groupBy(*_KEY)
        return grouped_offers.agg(
            F.max_by("price_clean", recency).alias("latest_price"),
            F.max("fetched_at").alias("latest_at"),
            F.min("price_clean").alias("min_price"),
            F.max("price_clean").alias("max_price"),
            F.count("*").alias("n_cards"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.prices.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.prices.read()
