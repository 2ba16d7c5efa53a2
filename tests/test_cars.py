"""Tests for the used-car jobs against reference SQL and brute-force key-to-title matching."""

from collections import Counter
from datetime import date
from decimal import Decimal
from functools import cache

import pytest

from starsieve.cars import jobs, listings, publishing, snowflake
from starsieve.cars.deliveries import AdvertWarehouse
from starsieve.sources.delimited import COMMA_SEPARATED
from starsieve.sources.inputs import create_small_df
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    assert_surrogate_key,
    to_records,
    to_sorted_tuples,
)

REFERENCE_QUERIES = {
    jobs.clean_load: "cars/clean_listings",
    jobs.brand_country_extract: "cars/brand_countries",
    jobs.price_card_extract: "cars/offer_cards",
    jobs.pagination_walk: "cars/list_walks",
    jobs.offer_prices: "cars/price_list",
    jobs.constraint_audit: "cars/constraint_audit",
    jobs.date_dimension: "cars/calendar",
    jobs.warehouse_sql: "cars/brand_quarters",
    jobs.warehouse_reports: "cars/market_overview",
    jobs.brand_report: "cars/brand_ranking",
    jobs.price_by_feature: "cars/price_by_feature",
    jobs.mileage_by_year: "cars/mileage_by_year",
    jobs.listings_by_country: "cars/listings_by_country",
}


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_jobs_match_reference_sql(spark, data, job):
    assert_same_rows(job(spark, data.dir), data.expected(REFERENCE_QUERIES[job]))


def key_of(listing):
    parts = listing["brand"], listing["model"]
    return None if None in parts else " ".join(parts)


def get_offers_by_title(data):
    prices = data.expected("cars/price_list").sort_by("offer_id")
    return {row["title"]: row for row in to_records(prices)}


@cache
def all_pairs_matches(data, score, threshold):
    offers = get_offers_by_title(data)
    key_counts = Counter(map(key_of, to_records(data.expected("cars/clean_listings"))))
    columns = ("listing_key", "n_listings", "matched_title", "score")
    return [
        dict(
            zip(
                columns,
                (key, n, *brute_force.best_match(key, offers, score, threshold)),
            )
        )
        for key, n in key_counts.items()
        if key is not None and key not in offers
    ]


@pytest.fixture(scope="module")
def enriched(odd):
    offers = get_offers_by_title(odd)
    matches = all_pairs_matches(odd, brute_force.weighted_score, 59.5)
    fuzzy_titles = {row["listing_key"]: row["matched_title"] for row in matches}
    brands = to_records(odd.expected("cars/brand_countries"))
    country_by_brand = {row["brand"]: row["country"] for row in brands}
    rows = to_records(odd.expected("cars/clean_listings").drop_columns("is_duplicate"))
    for row in rows:
        key = key_of(row)
        offer = offers.get(key) or offers.get(fuzzy_titles.get(key), {})
        row.update(
            country=country_by_brand.get(row["brand"]),
            listing_key=key,
            match_kind="exact" if key in offers else "fuzzy" if offer else "none",
            matched_title=offer.get("title"),
            price_clean=offer.get("price_clean"),
            currency=offer.get("currency"),
        )
    return rows


@pytest.mark.parametrize(
    ("job", "score", "threshold"),
    [
        (jobs.edit_match, brute_force.edit_score, 60),
        (jobs.weighted_match, brute_force.weighted_score, 59.5),
    ],
)
def test_fuzzy_matches_equal_brute_force_results(spark, odd, job, score, threshold):
    assert_same_rows(job(spark, odd.dir), all_pairs_matches(odd, score, threshold))


def test_every_listing_is_enriched_once(spark, odd, out, enriched):
    assert_same_rows(jobs.price_enrich(spark, odd.dir, out.root.uri), enriched)
    match_counts = Counter(row["match_kind"] for row in enriched)
    assert match_counts.keys() == {"exact", "fuzzy", "none"}
    assert out.read_report("reports/price_matches") == match_counts
    expected_rates = [
        (kind, n, pytest.approx(100 * n / len(enriched)))
        for kind, n in sorted(match_counts.items())
    ]
    assert to_sorted_tuples(jobs.match_rate(spark, odd.dir)) == expected_rates


def test_quality_suite_reports_results_and_failure_samples(spark, odd, enriched):
    id_counts = Counter(
        row["listing_id"] for row in enriched if row["listing_id"] is not None
    )
    violations = {
        f"not_null_{column}": [row for row in enriched if row[column] is None]
        for column in ("listing_id", "price_clean", "currency", "model")
    }
    violations["min_price_clean_0"] = []
    violations["range_model_year_1980_2030"] = [
        row for row in enriched if row["model_year"] not in (None, *range(1980, 2031))
    ]
    violations["unique_listing_id"] = [
        row for row in enriched if id_counts[row["listing_id"]] > 1
    ]

    null_skipping_rules = {
        "min_price_clean_0": "price_clean",
        "range_model_year_1980_2030": "model_year",
        "unique_listing_id": "listing_id",
    }
    expected_results = [
        ("row_count_1_300", len(enriched), None, None, len(enriched) <= 300)
    ]
    for rule, rows in violations.items():
        n_checked = sum(
            row[null_skipping_rules.get(rule, "row_id")] is not None for row in enriched
        )
        violation_pct = pytest.approx(100 * len(rows) / n_checked)
        expected_results.append((rule, n_checked, len(rows), violation_pct, not rows))
    assert to_sorted_tuples(jobs.quality_suite(spark, odd.dir)) == sorted(
        expected_results
    )

    sample_columns = (
        "row_id",
        "listing_id",
        "model",
        "model_year",
        "price_clean",
        "currency",
    )
    expected_samples = [
        {"rule_name": rule, "n_violations": len(rows)}
        | {name: row[name] for name in sample_columns}
        for rule, rows in violations.items()
        for row in sorted(rows, key=lambda row: row["row_id"])[:10]
    ]
    assert_same_rows(jobs.quality_failure_samples(spark, odd.dir), expected_samples)


def test_snowflake_load_stores_current_adverts_and_is_idempotent(
    spark, odd, out, enriched
):
    jobs.snowflake_load(spark, odd.dir, out.root.uri)
    stored = to_records(jobs.snowflake_load(spark, odd.dir, out.root.uri))
    surrogate_keys = {
        "listing_sk": ["listing_id"],
        "brand_id": ["brand"],
        "model_id": ["brand", "model"],
        "location_id": ["city", "state", "country"],
    }
    for surrogate_key, natural_key in surrogate_keys.items():
        assert_surrogate_key(stored, surrogate_key, natural_key)

    rows_by_id = {row["row_id"]: row for row in enriched}
    date_ids = {
        row["full_date"]: row["date_id"]
        for row in to_records(odd.expected("cars/calendar"))
    }
    expected = []
    for advert in to_records(odd.expected("cars/current_adverts")):
        row, cents = rows_by_id[advert["row_id"]], advert["cents"]
        typed_values = {
            "date_id": date_ids.get(row["listing_date"]),
            "price_usd": None if cents is None else Decimal(cents) / 100,
            "price_clean": (
                None if row["price_clean"] is None else Decimal(row["price_clean"])
            ),
        }
        expected.append(row | typed_values)
    columns = [name for name in stored[0] if name not in surrogate_keys]
    actual, expected = (
        Counter(tuple(row[c] for c in columns) for row in rows)
        for rows in (stored, expected)
    )
    assert actual == expected
    assert_same_rows(
        out.warehouse().read(snowflake.DATE_TABLE), odd.expected("cars/calendar")
    )
    null_key_rows = [
        row for row in enriched if None in (row["listing_id"], row["listing_key"])
    ]
    assert out.read_parquet(publishing.QUARANTINE_TABLE).count() == len(null_key_rows)


def test_listing_ingest_preserves_rows_and_overwrites_previous_load(
    spark, odd, out, folder
):
    raw_df = jobs.read_listings(spark, odd.dir)
    COMMA_SEPARATED.write(raw_df, folder.uri)
    listings.ingest_listing_files(folder.uri, out.warehouse())
    stored_df = listings.ingest_listing_files(folder.uri, out.warehouse())
    assert_same_rows(stored_df, raw_df.replace("", None))


def test_upsert_updates_adverts_and_preserves_surrogate_keys(spark, out):
    def upsert_batch(year, *rows):
        schema = (
            "row_id bigint, listing_id bigint, brand string, model string, mileage_km int, "
            "price_usd double, listing_date date"
        )
        batch = [(*row, 10, 1.5, year and date(year, 1, 1)) for row in rows]
        warehouse = AdvertWarehouse(out.warehouse())
        warehouse.merge(create_small_df(spark, batch, schema), year)
        return {row.pop("listing_id"): row for row in to_records(warehouse.read())}

    first_batch = [
        (5, 1, "a", "x"),
        (6, 2, "a", "x"),
        (2, 2, "a", "old"),
        (9, 9, None, "x"),
    ]
    initial = upsert_batch(2023, *first_batch)
    upsert_batch(2024, (7, 1, "b", "x"), (3, 2, "c", "stale"), (8, 3, "a", "x"))
    final = upsert_batch(None, (1, 4, "b", "x"))
    assert upsert_batch(2023, *first_batch) == final
    assert {
        key: (row["row_id"], row["brand"], row["first_year"])
        for key, row in final.items()
    } == {
        1: (7, "b", 2023),
        2: (6, "a", 2023),
        3: (8, "a", 2024),
        4: (1, "b", None),
    }
    assert all(
        final[key]["listing_sk"] == row["listing_sk"] for key, row in initial.items()
    )
    assert final[2]["model_id"] == initial[2]["model_id"]
    assert_surrogate_key(final.values(), "listing_sk", ["row_id"])
    assert_surrogate_key(final.values(), "model_id", ["brand", "model"])
