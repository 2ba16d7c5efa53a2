"""Clean applications, deduplicate them by email and flag hired candidates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.functions.dates import DAY_FIRST_DATE, ISO_DATE, parse_date
from starsieve.functions.numbers import nan_to_null
from starsieve.functions.text import collapse_spaces, remap_keep, title_case
from starsieve.operators.columns import get_existing_columns
from starsieve.operators.duplicates import first_per_key
from starsieve.sources.outputs import OutputFolder
from starsieve.sources.stores import TableStore, copy_table

CLEAN_TABLE = "applications_clean"
SCORES = ("code_challenge_score", "technical_interview_score")
PASSING_SCORE = 7

# Map title-cased country names to the canonical names used in reports.
_COUNTRY_NAMES = {
    "United States Of America": "USA",
    "United States Minor Outlying Islands": "USA",
}


def normalise_text(column: str) -> Column:
    """Collapse whitespace and apply title case, skipping already normalised values (most are)."""
    is_normalised = F.col(column).rlike(r"\A\p{Lu}\p{Ll}*+(?: \p{Lu}\p{Ll}*+){0,5}\z")
    return F.when(is_normalised, F.col(column)).otherwise(
        title_case(collapse_spaces(column))
    )


def hired_flag() -> Column:
    """Return 1 if both scores are at least ``PASSING_SCORE``, else 0. A missing score fails."""
    passed_challenge, passed_interview = (
        nan_to_null(score) >= PASSING_SCORE for score in SCORES
    )
    return F.when(passed_challenge & passed_interview, 1).otherwise(0)


def lowercase_emails(applications: DataFrame) -> DataFrame:
    """Lowercase the emails, which identify candidates. Surrounding whitespace is significant."""
    return applications.withColumn("email", F.lower("email"))


def deduplicate_applications(
    applications: DataFrame, order: str = "candidate_id"
) -> DataFrame:
    """Keep the earliest application per email. All null emails count as one candidate."""
    return first_per_key(lowercase_emails(applications), ["email"], [order])


def clean(
    applications: DataFrame, *columns: str, order: str = "candidate_id"
) -> DataFrame:
    """Return one cleaned row per candidate, with a parsed date and the ``hired`` flag.

    If ``columns`` is given, only those and the columns the hiring rule needs are kept.
    ``order`` names the column that holds the load order of the applications.
    """
    if columns:
        applications = applications.select(order, "email", *SCORES, *columns)
    cleaning_exprs = {
        **{
            name: normalise_text(name)
            for name in ("first_name", "last_name", "technology")
        },
        "country": remap_keep(normalise_text("country"), _COUNTRY_NAMES),
        "application_date": parse_date("application_date", (ISO_DATE, DAY_FIRST_DATE)),
    }
    updates = {
        name: cleaning_exprs[name]
        for name in get_existing_columns(applications, cleaning_exprs)
    }
    return deduplicate_applications(applications, order).withColumns(
        updates | {"hired": hired_flag()}
    )


def publish_clean(
    applications: DataFrame,
    working_store: TableStore,
    reporting_store: TableStore,
    output: OutputFolder,
    order: str = "candidate_id",
) -> DataFrame:
    """Truncate and reload the working table with cleaned rows, then replace the reporting copy."""
    input_count = applications.count()
    working_store.write(CLEAN_TABLE, clean(applications, order=order), "truncate")
    clean_count = copy_table(working_store, reporting_store, CLEAN_TABLE, "replace")
    output.write_report(
        "reports/hiring_cleaning",
        {"kept": clean_count, "repeats_removed": input_count - clean_count},
    )
    return reporting_store.read(CLEAN_TABLE)


def add_hired_column(store: TableStore, table: str) -> DataFrame:
    """Add the ``hired`` column to a stored table if it is missing, then populate it."""
    store.ensure_column(table, "hired", "int", default=0)
    store.refill(table, store.read(table).withColumn("hired", hired_flag()))
    return store.read(table)
