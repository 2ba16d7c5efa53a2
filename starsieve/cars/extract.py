"""Extract brand origins and new-car offers from fetched pages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsieve.functions.markup import (
    attribute,
    find,
    find_all,
    explode_with_position,
    text_of,
    with_elements,
)
from starsieve.functions.text import trim
from starsieve.operators.chains import traverse_links
from starsieve.operators.duplicates import last_per_key
from starsieve.operators.joins import join_lookup
from starsieve.sources.pages import filter_successful_fetches
from starsieve.sources.scratch import materialize

# CSS classes and URL suffix that identify offer cards, prices, first pages and next-page links.
CARD_CLASSES = ("card", "listing-card")
PRICE_CLASS = "listing-card__price-value"
FIRST_PAGE_SUFFIX = "pidx=1"
NEXT_LINK_CLASSES = ("pagenav", "btn", "m-next")
MAX_LIST_PAGES = 50


def _extract_section(heading: Column) -> Column:
    """Return a struct of the heading's text, its position and its next sibling list's items."""

    def follows_heading(element: Column) -> Column:
        return (element["family"] == heading["family"]) & (
            element["place"] > heading["place"]
        )

    items = find_all("li", inside=find("ul", where=follows_heading))
    return F.struct(
        F.lower(text_of(heading)).alias("country"),
        heading["place"].alias("place"),
        F.transform(items, lambda item: F.lower(text_of(item))).alias("brands"),
    )


def extract_brand_countries(pages: DataFrame) -> DataFrame:
    """Map brands to the country heading above their list, keeping each brand's last mention."""
    parsed = with_elements(
        filter_successful_fetches(pages, "brand_list"), ["ul"], text_of=["h3", "li"]
    )
    sections = parsed.select(
        "page_id", F.inline(F.transform(find_all("h3"), _extract_section))
    )
    brand = F.explode(F.array_remove("brands", "")).alias("brand")
    mentions = sections.select(brand, "country", "page_id", "place")
    latest = last_per_key(
        mentions, ["brand"], ["page_id", "place"], n_mentions=F.count("*")
    )
    return latest.drop("place")


def extract_offer_cards(pages: DataFrame) -> DataFrame:
    """Extract the title, raw price and link from each offer card. Missing fields are null."""
    parsed = with_elements(
        filter_successful_fetches(pages, "price_list"),
        ["article", "meta", "a"],
        ["span"],
    )

    def extract_fields(card: Column) -> Column:
        name_tag = find(
            "meta", inside=card, where=lambda tag: attribute(tag, "itemprop") == "name"
        )
        return F.struct(
            trim(attribute(name_tag, "content")).alias("title"),
            text_of(find("span", [PRICE_CLASS], inside=card)).alias("price_raw"),
            find("a", inside=card)["link"].alias("detail_url"),
        )

    cards = F.transform(find_all("article", CARD_CLASSES), extract_fields)
    exploded = explode_with_position(parsed, cards, "card_no", "card")
    return exploded.select("page_id", "fetched_at", "card_no", "card.*")


def follow_pagination(pages: DataFrame, max_pages: int = MAX_LIST_PAGES) -> DataFrame:
    """Number each price list's pages in link order and record why pagination stopped."""
    parsed = with_elements(
        filter_successful_fetches(pages, "price_list"), ["article", "a"]
    ).select(
        F.col("url").alias("node"),
        "page_id",
        find("a", NEXT_LINK_CLASSES)["link"].alias("successor"),
        F.size(find_all("article", CARD_CLASSES)).cast("bigint").alias("n_cards"),
    )
    latest = materialize(last_per_key(parsed, ["node"], ["page_id"]))
    start_urls = latest.where(F.col("node").endswith(FIRST_PAGE_SUFFIX)).selectExpr(
        "node AS start"
    )
    steps = join_lookup(
        traverse_links(start_urls, latest, max_pages),
        latest,
        "node",
        "inner",
        stored=True,
    )

    page_window = Window.partitionBy("start").orderBy("step_no")
    stored_urls = latest.selectExpr("node AS successor", "true AS next_is_stored")
    stop_reason = (
        F.when(F.isnull("successor"), "last_page")
        .when(F.isnull("next_is_stored"), "missing_page")
        .when(F.col("step_no") == max_pages, "limit")
    )
    return join_lookup(steps, stored_urls, "successor", stored=True).select(
        F.col("start").alias("start_url"),
        "step_no",
        "page_id",
        F.col("successor").alias("next_url"),
        "n_cards",
        F.sum("n_cards").over(page_window).alias("cards_so_far"),
        stop_reason.alias("stop_reason"),
    )
