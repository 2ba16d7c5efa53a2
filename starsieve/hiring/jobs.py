"""Spark jobs for the hiring pipeline."""

from pyspark.sql import DataFrame, SparkSession

from starsieve.hiring import cleaning, reports
from starsieve.hiring.ingest import FIELDS, RAW_TABLE, ingest_application_files
from starsieve.operators import profiling
from starsieve.sources.inputs import read_table
from starsieve.sources.outputs import OutputFolder


def read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw applications."""
    return read_table(spark, data_dir, "candidates", f"candidate_id bigint, {FIELDS}")


def ingest_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Append the application files in ``data_dir`` to the raw table, with sequential IDs."""
    working_store = OutputFolder(spark, out_dir).warehouse("working")
    return ingest_application_files(data_dir, working_store, line_breaks)


def clean_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the applications, deduplicate by email, flag hires and publish the table."""
    output = OutputFolder(spark, out_dir)
    working_store = output.warehouse("working")
    reporting_store = output.warehouse("reporting")
    return cleaning.publish_clean(
        read_applications(spark, data_dir), working_store, reporting_store, output
    )


def add_hired_column(
    spark: SparkSession, out_dir: str, table: str = RAW_TABLE
) -> DataFrame:
    """Add the hired flag to a stored working table if it is missing, then populate it."""
    return cleaning.add_hired_column(
        OutputFolder(spark, out_dir).warehouse("working"), table
    )


def dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hires by technology, by year and by seniority."""
    columns = ("technology", "seniority", "application_date")
    return reports.hires_by_breakdown(
        cleaning.clean(read_applications(spark, data_dir), *columns)
    )


def country_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot yearly hire counts by the four focus countries."""
    candidates = cleaning.clean(
        read_applications(spark, data_dir), "country", "application_date"
    )
    return reports.hires_by_country_and_year(candidates)


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of duplicates removed and the percentage of candidates hired."""
    return reports.cleaning_summary(read_applications(spark, data_dir))


def duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all applications with a duplicate email, for review before deduplication."""
    return reports.duplicate_applications(read_applications(spark, data_dir))


def date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the date formats in use and count unparseable dates."""
    return reports.date_format_profile(read_applications(spark, data_dir))


def country_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the spelling variants of the four focus countries."""
    return reports.country_spellings(read_applications(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile experience and both test scores: counts, spread, quartiles and outliers."""
    return reports.numeric_profile(read_applications(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the raw applications."""
    return profiling.profile_nulls(read_applications(spark, data_dir))


def correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of experience and the two test scores."""
    return profiling.compute_correlations(
        read_applications(spark, data_dir), reports.NUMERIC_COLUMNS
    )
