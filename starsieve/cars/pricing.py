"""Enrich listings with new-car prices by exact title match, falling back to fuzzy matching.

Fuzzy matching runs once per distinct unmatched key, regardless of how many listings share it.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.cars.listings import listing_key
from starsieve.functions.numbers import digits_within
from starsieve.functions.text import lower_trimmed
from starsieve.operators.columns import pre_aggregate, move_columns_after
from starsieve.operators.duplicates import first_per_key
from starsieve.operators.joins import join_lookup
from starsieve.operators.matching import best_matches, remembered_matches
from starsieve.operators.scorers import EditSimilarity, Scorer, WeightedSimilarity
from starsieve.session import run_concurrently
from starsieve.sources.scratch import materialize
from starsieve.sources.stores import TableStore

EDIT_THRESHOLD = 60.0
# The lowest weighted score that rounds to 60.
WEIGHTED_THRESHOLD = 59.5


def clean_offers(offers: DataFrame) -> DataFrame:
    """Normalise offers and drop any without a title or price. Currency is COP unless marked USD."""
    is_usd = lower_trimmed("price_raw").startswith("us")
    normalised = offers.withColumns(
        {
            "title": lower_trimmed("title"),
            "price_clean": digits_within("price_raw"),
            "currency": F.when(is_usd, "USD").otherwise("COP"),
        }
    )
    return normalised.where((F.col("title") != "") & F.isnotnull("price_clean"))


def price_list(offers: DataFrame) -> DataFrame:
    """Return one price per title, taken from its first valid offer."""
    valid_offers = clean_offers(offers).select(
        "title", "offer_id", "price_clean", "currency"
    )
    return first_per_key(valid_offers, ["title"], ["offer_id"], n_offers=F.count("*"))


def build_price_list_from_cards(cards: DataFrame) -> DataFrame:
    """Build a price list from scraped offer cards, prioritised by page and then card position."""
    return price_list(cards.withColumn("offer_id", F.struct("page_id", "card_no")))


def _find_closest_titles(
    listings: DataFrame,
    prices: DataFrame,
    scorer: Scorer,
    threshold: float,
    memory: TableStore | None = None,
) -> DataFrame:
    keys = listings.select(listing_key().alias("text"))
    key_counts = pre_aggregate(keys, ["text"], n_listings=F.count("*"))
    titles = prices.selectExpr("title AS choice", "offer_id AS preference")
    unmatched = materialize(
        key_counts.dropna().join(titles, F.col("text") == F.col("choice"), "anti")
    )
    match_fn = partial(remembered_matches, memory=memory) if memory else best_matches
    matches = unmatched.join(
        match_fn(unmatched, titles, scorer, threshold), "text", "left"
    )
    return matches.selectExpr(
        "text AS listing_key", "n_listings", "choice AS matched_title", "score"
    )


def match_by_edit_distance(listings: DataFrame, prices: DataFrame) -> DataFrame:
    """Find the closest title by edit distance for each cleaned listing key with no exact match."""
    return _find_closest_titles(listings, prices, EditSimilarity(), EDIT_THRESHOLD)


def match_by_weighted_score(
    listings: DataFrame, prices: DataFrame, memory: TableStore | None = None
) -> DataFrame:
    """Find the best title by weighted score for each cleaned listing key with no exact match."""
    return _find_closest_titles(
        listings, prices, WeightedSimilarity(), WEIGHTED_THRESHOLD, memory
    )


def with_country(listings: DataFrame, brands: DataFrame) -> DataFrame:
    """Add the brand's ``country`` of origin to each listing."""
    return join_lookup(listings, brands.select("brand", "country"), "brand")


def with_new_price(
    listings: DataFrame, prices: DataFrame, memory: TableStore | None = None
) -> DataFrame:
    """Add the matched title, its new-car price and the match type to cleaned listings."""
    exact = prices.selectExpr("title AS listing_key", "'exact' AS match_kind", "title")
    fuzzy = match_by_weighted_score(listings, prices, memory).selectExpr(
        "listing_key", "'fuzzy' AS match_kind", "matched_title AS title"
    )
    price_lookup = prices.select("title", "price_clean", "currency")
    offers = join_lookup(exact.unionByName(fuzzy), price_lookup, "title", "inner")
    with_key = listings.withColumn("listing_key", listing_key())
    priced = join_lookup(with_key, materialize(offers), "listing_key", stored=True)
    return priced.withColumnRenamed("title", "matched_title").fillna(
        "none", ["match_kind"]
    )


def enrich(
    listings: DataFrame,
    prices: DataFrame,
    brands: DataFrame,
    memory: TableStore | None = None,
) -> DataFrame:
    """Add brand country and new-car price to cleaned listings. The joins never fan out.

    Fuzzy matches are cached in ``memory``, if given, so later runs only score new keys and titles.
    """
    tasks = partial(with_new_price, listings, prices, memory), partial(
        materialize, brands
    )
    priced, materialized_brands = run_concurrently(listings.sparkSession, tasks)
    return move_columns_after(
        with_country(priced, materialized_brands), listings.columns[-1], ["country"]
    )
