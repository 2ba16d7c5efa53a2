"""Reports on the used-car market.

``facts`` has one row per listing, as returned by ``listings.get_latest_listings`` or
``snowflake.read_snowflake``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.functions.numbers import MONEY, exact_mean, to_money
from starsieve.operators.columns import unpivot
from starsieve.operators.ordering import add_row_numbers


def _listing_count() -> Column:
    return F.count("*").alias("total_listings")


def _mean_price() -> Column:
    return exact_mean(to_money("price_usd"), 2).cast(MONEY).alias("avg_price_usd")


def _mean_mileage() -> Column:
    return exact_mean("mileage_km", 0).cast("bigint").alias("avg_mileage")


def brand_ranking(facts: DataFrame) -> DataFrame:
    """Rank all brands by listing count and compute their mean asking price."""
    brand_stats = facts.groupBy("brand").agg(_listing_count(), _mean_price())
    ranked = add_row_numbers(
        brand_stats, "rank_no", [F.desc("total_listings"), "brand"]
    )
    return ranked.select(*brand_stats.columns, F.col("rank_no").cast("int"))


def price_by_feature(facts: DataFrame) -> DataFrame:
    """Compute the listing count and mean asking price by fuel and by transmission."""
    features = {name: name for name in ("fuel", "transmission")}
    unpivoted = unpivot(facts, features, "breakdown", "label", ["price_usd"])
    return unpivoted.groupBy("breakdown", "label").agg(_listing_count(), _mean_price())


def mileage_by_year(facts: DataFrame) -> DataFrame:
    """Compute the listing count and mean mileage by model year."""
    return facts.groupBy("model_year").agg(_listing_count(), _mean_mileage())


def listings_by_country(facts: DataFrame) -> DataFrame:
    """Count listings by the brand's country of origin."""
    return facts.groupBy("country").agg(_listing_count())


def market_overview(facts: DataFrame) -> DataFrame:
    """Compute all reports in one scan, with a row per ``breakdown`` and ``label`` and no ranks."""
    price_breakdowns = ("brand", "fuel", "transmission")
    breakdown = F.col("breakdown")
    labels = {
        name: F.col(name).cast("string")
        for name in (*price_breakdowns, "model_year", "country")
    }
    unpivoted = unpivot(
        facts, labels, "breakdown", "label", ["price_usd", "mileage_km"]
    ).withColumns(
        {
            "price_usd": F.when(breakdown.isin(*price_breakdowns), F.col("price_usd")),
            "mileage_km": F.when(breakdown == "model_year", F.col("mileage_km")),
        }
    )
    return unpivoted.groupBy(breakdown, "label").agg(
        _listing_count(), _mean_price(), _mean_mileage()
    )
