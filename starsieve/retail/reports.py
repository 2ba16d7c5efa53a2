"""Reports on the retail fact table (all statuses) and on the daily paid totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.operators import distributions
from starsieve.operators.columns import unpivot, union_all
from starsieve.operators.ordering import add_moving_average, add_row_numbers, top_n
from starsieve.retail.facts import DAILY_KEY, Lookups, sum_usd
from starsieve.sources.scratch import materialize

TOP_N = 10
MOVING_AVERAGE_WINDOW = 7

# 2^15 HyperLogLog registers give a 0.6% standard error and near-exact counts for small groups.
_SKETCH_BITS = 15
_CELLS_PER_BANDWIDTH = 64
_TICKET_AGGREGATES = {
    "n": F.count,
    "mean_usd": F.avg,
    "std_usd": F.stddev_samp,
    "min_usd": F.min,
    "max_usd": F.max,
}


def _build_ticket_aggregates() -> list[Column]:
    return [
        agg_func("amount_usd").alias(name)
        for name, agg_func in _TICKET_AGGREGATES.items()
    ]


def aggregate_facts(facts: DataFrame) -> DataFrame:
    """Aggregate facts by (region, country, category), by category and by currency in one scan.

    Each row has ``n_facts``, the total ``amount_usd`` and ticket size statistics. Dimensions outside
    its grouping set are null; ``all_places`` distinguishes a rolled-up location from an unknown one.
    """
    detail_cols = ["region", "country", "category"]
    grouped = facts.groupingSets(
        [detail_cols, ["category"], ["currency"]], *detail_cols, "currency"
    )
    return grouped.agg(
        (F.grouping("country") == 1).alias("all_places"),
        F.count("*").alias("n_facts"),
        *_build_ticket_aggregates(),
        F.sum("amount_usd").alias("amount_usd"),
    )


def top_regions(facts: DataFrame) -> DataFrame:
    """Return the top regions by total USD amount, from fact rows or ``aggregate_facts`` output."""
    totals = facts.dropna(subset=["region"]).groupBy("region").agg(sum_usd())
    return top_n(totals, TOP_N, [F.desc("total_usd"), "region"])


def rare_pairs(facts: DataFrame, tallied: bool = False) -> DataFrame:
    """Return the least frequent observed combinations of country and category.

    Set ``tallied`` if ``facts`` is the output of ``aggregate_facts``.
    """
    group_cols = ["country", "category"]
    count_expr = F.sum("n_facts") if tallied else F.count("*")
    counts = (
        facts.dropna(subset=group_cols).groupBy(*group_cols).agg(count_expr.alias("n"))
    )
    return top_n(counts, TOP_N, ["n", *group_cols])


def ticket_sizes(facts: DataFrame, tallied: bool = False) -> DataFrame:
    """Return the count, mean, standard deviation, min and max of USD amounts per category.

    Set ``tallied`` if ``facts`` is the output of ``aggregate_facts``.
    """
    categorized_df = facts.dropna(subset=["category"])
    if tallied:
        return categorized_df.where("all_places").select(
            "category", *_TICKET_AGGREGATES
        )
    return categorized_df.groupBy("category").agg(*_build_ticket_aggregates())


def count_active_customers(facts: DataFrame) -> DataFrame:
    """Return exact distinct customer counts per month and per region."""
    dimensions = {"month": "txn_month", "region": "region"}
    distinct_customers = (
        unpivot(facts, dimensions, "breakdown", "label", ["customer_id"])
        .dropna()
        .distinct()
    )
    return distinct_customers.groupBy("breakdown", "label").agg(
        F.count("*").alias("n_customers")
    )


def monthly_customers(active_counts: DataFrame) -> DataFrame:
    """Return the monthly rows of ``count_active_customers`` output, sorted by month."""
    monthly_counts = active_counts.where(F.col("breakdown") == "month")
    return monthly_counts.selectExpr("label AS txn_month", "n_customers").orderBy(
        "txn_month"
    )


def estimate_active_customers(facts: DataFrame) -> DataFrame:
    """Estimate distinct customers per (month, region), per month, per region and overall.

    One HyperLogLog sketch is built per (month, region); the rollups merge those sketches.
    """
    group_cols = ["txn_month", "region"]
    sketch = F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch")
    sketches_df = materialize(
        facts.groupBy(*group_cols).agg(F.count("*").alias("n"), sketch)
    )
    rollup_exprs = (
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_facts"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_customers"),
    )
    grains = F.lit(["month_region", "month", "region"])
    by_grain = sketches_df.groupingSets(
        [group_cols, ["txn_month"], ["region"]], *group_cols
    )
    subtotals_df = by_grain.agg(
        grains[F.grouping_id().cast("int")].alias("grain"), *rollup_exprs
    )
    filtered_df = subtotals_df.where(
        F.isnotnull("region") | (F.col("grain") == "month")
    )
    grand_total_df = sketches_df.agg(F.lit("all").alias("grain"), *rollup_exprs)
    breakdown_df = filtered_df.select(
        "grain", *group_cols, "n_facts", "approx_customers"
    )
    return breakdown_df.unionByName(grand_total_df, allowMissingColumns=True)


def find_orphan_keys(transactions: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the transactions' foreign key values that have no match in the lookup tables."""
    keys = {key: key for key in Lookups.KEYS.values()}
    unpivoted_df = unpivot(
        lookups.with_country(transactions), keys, "key_name", "key_value", ["ts"]
    )
    referenced_keys = (
        unpivoted_df.dropna(subset=["key_value"])
        .groupBy("key_name", "key_value")
        .agg(F.count("*").alias("n_facts"), F.min("ts").alias("first_ts"))
    )
    lookup_keys = union_all(
        lookups.read(name).select(
            F.lit(key).alias("key_name"), F.col(key).alias("key_value")
        )
        for name, key in Lookups.KEYS.items()
    )
    return referenced_keys.join(lookup_keys, ["key_name", "key_value"], "anti")


def find_amount_outliers(facts: DataFrame) -> DataFrame:
    """Return the transactions whose USD amount falls outside the IQR fences."""
    amounts = materialize(facts.select("txn_id", "amount_usd"))
    quartiles = distributions.compute_quantiles(
        distributions.count_frequencies(amounts, [], "amount_usd"), []
    )
    fences = quartiles.select(*distributions.outlier_fences().values()).first()
    low, high = (F.lit(fence).cast("double") for fence in fences)
    amount = F.col("amount_usd")
    outliers = amounts.where((amount < low) | (amount > high))
    side = F.when(amount < low, "low").otherwise("high")
    return outliers.withColumns({"side": side, "fence_low": low, "fence_high": high})


def _amount_frequencies(facts: DataFrame) -> DataFrame:
    unpivoted_df = facts.unpivot([], ["amount", "amount_usd"], "measure_name", "value")
    return distributions.count_frequencies(unpivoted_df, ["measure_name"])


def amount_box_statistics(facts: DataFrame) -> DataFrame:
    """Compute box plot statistics of amounts before and after conversion to USD."""
    return distributions.compute_box_statistics(
        _amount_frequencies(facts), ["measure_name"]
    )


def amount_histograms(facts: DataFrame) -> DataFrame:
    """Compute histograms of amounts before and after conversion to USD."""
    return distributions.compute_histogram(_amount_frequencies(facts), ["measure_name"])


def amount_densities(facts: DataFrame) -> DataFrame:
    """Estimate the density curves of amounts before and after conversion to USD."""
    curves = distributions.estimate_density(
        _amount_frequencies(facts),
        ["measure_name"],
        cells_per_bandwidth=_CELLS_PER_BANDWIDTH,
    )
    return curves.drop("scaled_count")


def smooth_daily_totals(daily_df: DataFrame) -> DataFrame:
    """Return the daily totals with a trailing seven-row moving average, ordered by key."""
    numbered_df = add_row_numbers(
        daily_df.select(*DAILY_KEY, "total_usd"), "position", DAILY_KEY
    )
    smoothed_df = add_moving_average(
        numbered_df, "position", "total_usd", MOVING_AVERAGE_WINDOW, "rolling7"
    )
    return smoothed_df.drop("position")


def weekly_trend(daily_df: DataFrame) -> DataFrame:
    """Return totals per date with a seven-day moving average, zero-filling dates without sales."""
    date = F.col("txn_date")
    sum_exprs = [F.sum(name).alias(name) for name in ("total_usd", "n")]
    totals_by_date = materialize(daily_df.groupBy(date).agg(*sum_exprs))
    date_range = totals_by_date.agg(F.sequence(F.min(date), F.max(date)).alias("dates"))
    date_spine = date_range.select(F.posexplode("dates").alias("day_no", "txn_date"))
    filled_df = date_spine.join(totals_by_date, "txn_date", "left").fillna(0)
    return add_moving_average(
        filled_df, "day_no", "total_usd", MOVING_AVERAGE_WINDOW, "rolling7"
    ).drop("day_no")
