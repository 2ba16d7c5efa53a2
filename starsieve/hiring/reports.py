"""Hiring reports and data profiles of the raw applications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.functions.dates import DAY_FIRST_DATE, ISO_DATE, date_form, parse_date
from starsieve.functions.numbers import nan_to_null, percent
from starsieve.functions.text import contains_phrase
from starsieve.hiring import cleaning
from starsieve.operators import distributions, profiling
from starsieve.operators.columns import unpivot
from starsieve.operators.duplicates import mark_duplicates

NUMERIC_COLUMNS = ("years_of_experience", *cleaning.SCORES)

# Countries tracked on the dashboard, with the aliases applicants use for them.
FOCUS_COUNTRIES = {
    "USA": ("USA", "United States", "U.S.A.", "U.S.", "Estados Unidos"),
    "Brazil": ("Brazil", "Brasil"),
    "Colombia": ("Colombia", "Columbia"),
    "Ecuador": ("Ecuador",),
}


def hires_by_breakdown(candidates: DataFrame) -> DataFrame:
    """Compute hire counts and shares by technology, seniority and year from cleaned rows."""
    dimensions = {
        "technology": "technology",
        "seniority": "seniority",
        "year": F.year("application_date").cast("string"),
    }
    unpivoted_df = unpivot(
        candidates.where("hired = 1"), dimensions, "breakdown", "label"
    )
    return profiling.compute_value_shares(
        unpivoted_df, "label", ["breakdown"]
    ).withColumnRenamed("n", "n_hires")


def hires_by_country_and_year(candidates: DataFrame) -> DataFrame:
    """Pivot cleaned rows to yearly hire counts, with a column per focus country and a grand total."""
    hires = candidates.where(
        (F.col("hired") == 1) & F.col("country").isin(*FOCUS_COUNTRIES)
    )
    dated_hires = hires.where(F.isnotnull("application_date"))
    yearly_hires = dated_hires.groupBy(
        F.year("application_date").alias("application_year")
    ).agg(
        *(
            F.count_if(F.col("country") == name).alias(name.lower())
            for name in FOCUS_COUNTRIES
        )
    )
    year_total = sum(F.col(name.lower()) for name in FOCUS_COUNTRIES)
    return yearly_hires.withColumn(
        "grand_total", yearly_hires.agg(F.sum(year_total)).scalar()
    )


def cleaning_summary(applications: DataFrame) -> DataFrame:
    """Return a one-row summary of duplicates removed and the percentage of candidates hired."""
    candidates = (
        cleaning.lowercase_emails(applications)
        .groupBy("email")
        .agg(
            F.count("*").alias("n"),
            F.min_by(cleaning.hired_flag(), "candidate_id").alias("hired"),
        )
    )
    rows_before = F.coalesce(F.sum("n"), F.lit(0))
    rows_after = F.count("*")
    hired_count = F.count_if(F.col("hired") == 1)
    return candidates.agg(
        rows_before.alias("rows_before"),
        (rows_before - rows_after).alias("rows_removed"),
        rows_after.alias("rows_after"),
        hired_count.alias("n_hired"),
        (rows_after - hired_count).alias("n_not_hired"),
        F.bround(percent(hired_count, rows_after), 2).alias("hired_pct"),
        F.bround(percent(rows_after - hired_count, rows_after), 2).alias(
            "not_hired_pct"
        ),
    )


def duplicate_applications(applications: DataFrame) -> DataFrame:
    """Return all applications with a duplicate email, flagging those that deduplication keeps."""
    contacts = applications.select("candidate_id", "email", "first_name", "last_name")
    first_id = F.min("candidate_id")
    return mark_duplicates(
        cleaning.lowercase_emails(contacts), ["email"], "inner", first_id=first_id
    ).select(
        "candidate_id",
        "email",
        cleaning.normalise_text("first_name").alias("first_name"),
        cleaning.normalise_text("last_name").alias("last_name"),
        F.col("n_copies").alias("n_applications"),
        (F.col("candidate_id") == F.col("first_id")).alias("is_kept"),
    )


def date_format_profile(applications: DataFrame) -> DataFrame:
    """Return the counts and date range for each application date format."""
    date_counts = (
        applications.dropna(subset=["application_date"])
        .groupBy("application_date")
        .count()
    )
    parsed_date = parse_date("application_date", (ISO_DATE, DAY_FIRST_DATE))
    return date_counts.groupBy(date_form("application_date").alias("date_form")).agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_distinct"),
        F.min(parsed_date).alias("first_date"),
        F.max(parsed_date).alias("last_date"),
    )


def country_spellings(applications: DataFrame) -> DataFrame:
    """Count candidates for each spelling variant of each focus country."""
    spellings = (
        cleaning.deduplicate_applications(
            applications.select("candidate_id", "email", "country")
        )
        .groupBy("country")
        .count()
        .groupBy(cleaning.normalise_text("country").alias("spelling"))
        .agg(F.sum("count").alias("n_candidates"))
    )
    match_exprs = {
        name: contains_phrase("spelling", FOCUS_COUNTRIES[name])
        for name in FOCUS_COUNTRIES
    }
    unpivoted_df = unpivot(
        spellings, match_exprs, "focus_country", "belongs", spellings.columns
    )
    return unpivoted_df.where("belongs").select("focus_country", *spellings.columns)


def numeric_profile(applications: DataFrame) -> DataFrame:
    """Compute summary statistics and outlier counts for experience and scores. NaN counts as null."""
    numeric_exprs = {
        name: nan_to_null(F.col(name).cast("double")) for name in NUMERIC_COLUMNS
    }
    column_counts = profiling.profile_columns(
        applications,
        NUMERIC_COLUMNS,
        lambda name: {
            "n": F.count(numeric_exprs[name]),
            "n_null": profiling.null_count(numeric_exprs[name]),
        },
    )
    unpivoted_df = unpivot(applications, numeric_exprs, "column_name", "value")
    frequencies = distributions.count_frequencies(unpivoted_df, ["column_name"])
    box_stats = distributions.compute_box_statistics(frequencies, ["column_name"]).drop(
        "n"
    )
    return column_counts.join(box_stats, "column_name", "left").select(
        "column_name",
        "n",
        "n_null",
        "mean_value",
        "std_value",
        "min_value",
        *distributions.QUARTILES,
        "max_value",
        "whisker_low",
        "whisker_high",
        F.coalesce("n_outliers", F.lit(0)).alias("n_outliers"),
    )
