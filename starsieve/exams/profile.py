"""Null profiling of the exam data, used to maintain the cleaning rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.context.places import ABROAD, INDICATOR_COLUMNS, PlaceFigures
from starsieve.exams import cleaning, curation, imputation, layout
from starsieve.exams.typed import TYPED_COLUMNS, typed_value
from starsieve.functions.numbers import percent, rounded_percent
from starsieve.operators.columns import with_column_once
from starsieve.operators.ordering import top_n
from starsieve.operators.profiling import null_count, profile_columns


def rank_columns_by_nulls(raw_df: DataFrame) -> DataFrame:
    """Rank columns with nulls after casting by descending null count, including raw null counts."""
    counts_df = profile_columns(
        raw_df,
        TYPED_COLUMNS,
        lambda column: {
            "n_null": null_count(typed_value(column)),
            "n_raw_null": null_count(column),
        },
    )
    ranked_df = top_n(
        counts_df.where("n_null > 0"),
        len(TYPED_COLUMNS),
        [F.desc("n_null"), "column_name"],
    )
    null_pct = percent("n_null", "n_rows").alias("null_pct")
    return ranked_df.select("column_name", "n_null", "n_raw_null", null_pct, "rank_no")


def profile_enriched_nulls(typed_df: DataFrame, indicators: PlaceFigures) -> DataFrame:
    """Profile nulls in cleaned, enriched exams before and after zero-filling indicators abroad.

    Cleaning removes all nulls, so only blank place names and unmatched indicators can be null. The
    rows it retains do not depend on predicted values, so no model is fitted.
    """
    retained_df = with_column_once(typed_df, "kept", cleaning.survives(typed_df)).where(
        "kept"
    )
    places_df = retained_df.select(*layout.PLACE_LEVELS).fillna(
        imputation.UNKNOWN_LABEL
    )
    enriched_df = curation.join_residence_indicators(places_df, indicators)

    def count_nulls(column: str) -> dict[str, Column]:
        is_zero_filled = F.col(layout.HOME_DEPARTMENT).eqNullSafe(ABROAD) & F.lit(
            column in INDICATOR_COLUMNS
        )
        return {
            "before": F.count_if(F.isnull(column)),
            "after": F.count_if(F.isnull(column) & ~is_zero_filled),
        }

    def build_output_columns(stage: str) -> tuple[Column, Column]:
        null_pct = rounded_percent(stage, "n_rows")
        return F.col(stage).alias(f"n_null_{stage}"), null_pct.alias(
            f"null_pct_{stage}"
        )

    counts_df = profile_columns(enriched_df, enriched_df.columns, count_nulls).where(
        F.col("before") > 0
    )
    return counts_df.select(
        "column_name", *build_output_columns("before"), *build_output_columns("after")
    )
