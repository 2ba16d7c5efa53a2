"""Jobs on the retail transactions. Each report joins only the lookup tables that it needs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.operators.columns import union_all
from starsieve.operators.profiling import compute_control_totals, compute_value_shares
from starsieve.retail import facts, reports
from starsieve.retail.profile import profile_exports
from starsieve.retail.staging import (
    MESSAGES_TABLE,
    read_source,
    read_source_files,
    stage_tables,
)
from starsieve.sources.inputs import repartition_small_input
from starsieve.sources.outputs import OutputFolder
from starsieve.sources.scratch import materialize

QUARANTINE_TABLE = "rejected_messages"


def read_lookups(spark: SparkSession, data_dir: str) -> facts.Lookups:
    """Return the customer, product, exchange rate and region lookup tables."""
    return facts.Lookups(partial(read_source, spark, data_dir))


def _read_inputs(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFrame, facts.Lookups]:
    """Read the transactions and lookup tables. ``columns`` defaults to ``facts.SALE_COLUMNS``."""
    messages = read_source(spark, data_dir, MESSAGES_TABLE)
    sales = facts.build_transactions(
        repartition_small_input(messages), *(columns or facts.SALE_COLUMNS)
    )
    return sales, read_lookups(spark, data_dir).for_messages(messages)


def _read_sales_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, lookups = _read_inputs(spark, data_dir, "currency", "amount")
    return lookups.with_dollars(sales)


def _build_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, lookups = _read_inputs(spark, data_dir)
    return facts.daily_totals(lookups.enrich(sales.where(facts.is_paid())))


def stage_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    null_mode: str = "keep_na",
    line_breaks: bool = True,
) -> DataFrame:
    """Stage the five CSV sources in ``data_dir`` as Parquet and return their control totals."""
    sources = read_source_files(spark, data_dir, null_mode, line_breaks)
    staged = stage_tables(sources, OutputFolder(spark, out_dir))
    return union_all(
        compute_control_totals(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in staged.items()
    )


def fact_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the transaction fact table, enriched with country, region, category and USD amount."""
    out = OutputFolder(spark, out_dir)
    sales, lookups = _read_inputs(spark, data_dir)
    lookups.require_unique_keys()
    return facts.publish(facts.FACT_TABLE, lookups.enrich(sales), out.warehouse(), out)


def profile_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the fact table and daily totals as CSV, then profile the exported files."""
    out = OutputFolder(spark, out_dir)
    sales, lookups = _read_inputs(spark, data_dir)
    exported_df = out.write_csv(f"exports/{facts.FACT_TABLE}", lookups.enrich(sales))
    out.write_csv(f"exports/{facts.DAILY_TABLE}", facts.daily_totals(exported_df))
    return profile_exports(out)


def rejected_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the messages excluded from the fact table, with their rejection reasons."""
    out = OutputFolder(spark, out_dir)
    rejected_df = facts.get_rejected_messages(
        repartition_small_input(read_source(spark, data_dir, MESSAGES_TABLE))
    )
    quarantine_df = out.warehouse().write(QUARANTINE_TABLE, rejected_df, "replace")
    out.write_report(
        "reports/rejections", dict(quarantine_df.groupBy("reason").count().collect())
    )
    return quarantine_df


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, product, currency and country keys missing from the lookup tables."""
    return reports.find_orphan_keys(
        *_read_inputs(spark, data_dir, "customer_id", "product_id", "currency")
    )


def currency_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of transactions made in each currency."""
    sales, _ = _read_inputs(spark, data_dir, "currency")
    return compute_value_shares(sales, "currency")


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten regions by transaction value in USD."""
    sales, lookups = _read_inputs(spark, data_dir, "customer_id", "currency", "amount")
    return reports.top_regions(lookups.with_dollars(lookups.with_region(sales)))


def active_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count distinct active customers per month and per region, and export the monthly counts."""
    sales, lookups = _read_inputs(spark, data_dir, "customer_id")
    active_counts = materialize(
        reports.count_active_customers(lookups.with_region(sales))
    )
    monthly_counts = reports.monthly_customers(active_counts)
    OutputFolder(spark, out_dir).write_csv("reports/monthly_customers", monthly_counts)
    return active_counts


def active_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active customers per month and region, with totals."""
    sales, lookups = _read_inputs(spark, data_dir, "customer_id")
    return reports.estimate_active_customers(lookups.with_region(sales))


def category_tickets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export ticket size (USD per transaction) statistics for each product category."""
    sales, lookups = _read_inputs(spark, data_dir, "product_id", "currency", "amount")
    ticket_stats = reports.ticket_sizes(
        lookups.with_dollars(lookups.with_category(sales))
    )
    return OutputFolder(spark, out_dir).write_csv(
        "reports/category_tickets", ticket_stats
    )


def rare_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the ten least frequent combinations of country and product category."""
    sales, lookups = _read_inputs(spark, data_dir, "customer_id", "product_id")
    pairs = reports.rare_pairs(lookups.with_category(lookups.with_country(sales)))
    return OutputFolder(spark, out_dir).write_csv("reports/rare_pairs", pairs)


def rolling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the daily totals with a seven-row moving average."""
    return reports.smooth_daily_totals(_build_daily_totals(spark, data_dir))


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily paid revenue and its seven-day moving average."""
    return reports.weekly_trend(_build_daily_totals(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transactions whose USD amount is an outlier by the IQR rule."""
    return reports.find_amount_outliers(_read_sales_in_usd(spark, data_dir))


def amount_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of amounts before and after conversion to USD."""
    return reports.amount_box_statistics(_read_sales_in_usd(spark, data_dir))


def amount_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of amounts before and after conversion to USD."""
    return reports.amount_histograms(_read_sales_in_usd(spark, data_dir))


def amount_density_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density curves of amounts before and after conversion to USD."""
    return reports.amount_densities(_read_sales_in_usd(spark, data_dir))
