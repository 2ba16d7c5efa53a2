"""Reports on exam performance.

``facts_df`` holds exams with their attributes: either curated rows that are valid to load or the
output of ``star.read_star``. Geographic reports take ``residence_df``: sums and counts per place of
residence, which can be pre-aggregated before names are normalised or indicators joined. Rounding
is half away from zero.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.context.places import ABROAD, INDICATOR_COLUMNS
from starsieve.exams import layout
from starsieve.functions.numbers import percent, rate_per_1000
from starsieve.functions.text import fold_name
from starsieve.operators.columns import pre_aggregate, get_existing_columns, unpivot
from starsieve.operators.ordering import top_and_bottom_n
from starsieve.operators.profiling import profile_columns

HIGH_SCORE = 300
# This many high performers per 1000 inhabitants indicates that the town's population is incorrect.
IMPLAUSIBLE_TOWN_RATE = 50
TOP_N = 10

# Maps the output alias of each mean to its source score column.
_HEADINGS = {
    "puntaje_global": "punt_global",
    "matematicas": "punt_matematicas",
    "lectura_critica": "punt_lectura_critica",
    "naturales": "punt_c_naturales",
    "sociales": "punt_sociales_ciudadanas",
    "ingles": "punt_ingles",
}
_CORE_SUBJECTS = ("matematicas", "lectura_critica", "naturales", "sociales")


def aggregate_by_residence(facts_df: DataFrame) -> DataFrame:
    """Count students and high performers per residence, with partial aggregates for each mean.

    Groups by whichever residence and indicator columns are present in ``facts_df``.
    """
    group_columns = get_existing_columns(
        facts_df, (layout.HOME_DEPARTMENT, layout.HOME_TOWN, *INDICATOR_COLUMNS)
    )
    aggregations = {
        "n_students": F.count("*"),
        "n_high": F.count_if(F.col("punt_global") >= HIGH_SCORE),
    }
    for column in get_existing_columns(
        facts_df, (*layout.SCORES, "estu_nse_individual")
    ):
        aggregations[f"sum_{column}"] = F.sum(F.col(column).cast("double"))
        aggregations[f"n_{column}"] = F.count(column)
    return pre_aggregate(facts_df, group_columns, **aggregations)


def _mean_from_totals(column: str) -> Column:
    return F.round(F.try_divide(F.sum(f"sum_{column}"), F.sum(f"n_{column}")), 2)


def _means_from_totals(aliases: Iterable[str]) -> list[Column]:
    return [_mean_from_totals(_HEADINGS[alias]).alias(alias) for alias in aliases]


def _sum_student_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_students", "n_high")]


def _mean(column: str) -> Column:
    return F.round(F.avg(column), 2)


def subject_means(facts_df: DataFrame) -> DataFrame:
    """Return a single row with the mean score for each subject."""
    aliases = ("lectura_critica", "matematicas", "sociales", "naturales", "ingles")
    return facts_df.agg(*(_mean(_HEADINGS[alias]).alias(alias) for alias in aliases))


def means_by_background(facts_df: DataFrame) -> DataFrame:
    """Compute mean global score and percentile by housing stratum and by socioeconomic level."""
    breakdowns = {
        "estrato": F.col(layout.STRATUM).cast("double"),
        "nse": "estu_nse_individual",
    }
    unpivoted_df = unpivot(
        facts_df,
        breakdowns,
        "breakdown",
        "level_value",
        ["punt_global", "percentil_global"],
    )
    return unpivoted_df.groupBy("breakdown", "level_value").agg(
        F.count("*").alias("n_students"),
        _mean("punt_global").alias("promedio_global"),
        _mean("percentil_global").alias("promedio_percentil"),
    )


def means_by_development(residence_df: DataFrame) -> DataFrame:
    """Compute mean subject scores by the Human Development Index of the department of residence."""
    hdi = F.round("idh_depto", 3).alias("idh")
    return residence_df.groupBy("idh_depto").agg(
        hdi, *_means_from_totals(_CORE_SUBJECTS)
    )


def means_by_poverty(residence_df: DataFrame) -> DataFrame:
    """Compute mean global and subject scores by the poverty rate of the department of residence."""
    poverty_rate = F.round("pobreza_monetaria_depto", 1).alias("pobreza")
    means = _means_from_totals(("puntaje_global", *_CORE_SUBJECTS))
    return residence_df.groupBy("pobreza_monetaria_depto").agg(poverty_rate, *means)


def _aggregate_by_department(
    residence_df: DataFrame, *extra_aggregations: Column
) -> DataFrame:
    by_department = residence_df.groupBy(
        F.col(layout.HOME_DEPARTMENT).alias("departamento"),
        F.col("idh_depto").alias("idh"),
        F.col("pobreza_monetaria_depto").alias("pobreza"),
        F.col("poblacion_depto").alias("poblacion"),
    )
    student_count, high_performer_count = _sum_student_counts()
    counts_df = by_department.agg(
        student_count, *extra_aggregations, high_performer_count
    )
    return counts_df.withColumn("rate_per_1000", rate_per_1000("n_high", "poblacion"))


def department_summary(residence_df: DataFrame) -> DataFrame:
    """Summarise indicators, student counts and high-performer rate by department of residence."""
    town_matched_count = F.when(F.isnull("poblacion_mcpio"), 0).otherwise(
        F.col("n_students")
    )
    return _aggregate_by_department(
        residence_df, F.sum(town_matched_count).alias("n_town_matched")
    )


def department_rates(residence_df: DataFrame) -> DataFrame:
    """Compute high performers per 1000 inhabitants by department, with rounded indicators."""
    rounded_indicators = {"idh": F.round("idh", 3), "pobreza": F.round("pobreza", 2)}
    return _aggregate_by_department(residence_df).withColumns(rounded_indicators)


def department_extremes(residence_df: DataFrame) -> DataFrame:
    """Return the top and bottom departments by rate of high performers."""
    rates_df = department_rates(residence_df).select(
        "departamento", "idh", "pobreza", "rate_per_1000"
    )
    return top_and_bottom_n(rates_df, TOP_N, "rate_per_1000", "departamento")


def town_rates(residence_df: DataFrame) -> DataFrame:
    """Compute high-performer rate and mean socioeconomic level by town; drop implausible rates."""
    by_town = residence_df.groupBy(
        F.col(layout.HOME_TOWN).alias("municipio"),
        F.col("poblacion_mcpio").alias("poblacion"),
    )
    mean_level = _mean_from_totals("estu_nse_individual").alias("nse_promedio")
    counts_df = by_town.agg(mean_level, *_sum_student_counts())
    rates_df = counts_df.withColumn(
        "rate_per_1000", rate_per_1000("n_high", "poblacion")
    )
    return rates_df.where(F.col("rate_per_1000") < IMPLAUSIBLE_TOWN_RATE)


def indicator_match_rates(residence_df: DataFrame) -> DataFrame:
    """Count matched, unmatched and foreign-resident exams per indicator, with the match rate."""
    is_abroad = F.col(layout.HOME_DEPARTMENT).eqNullSafe(ABROAD)

    def count_students(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n_students"))), F.lit(0))

    counts_df = profile_columns(
        residence_df,
        INDICATOR_COLUMNS,
        lambda indicator: {
            "n_foreign": count_students(is_abroad),
            "n_matched": count_students(~is_abroad & F.isnotnull(indicator)),
            "n_missing": count_students(~is_abroad & F.isnull(indicator)),
        },
    )
    total_count = F.col("n_foreign") + F.col("n_matched") + F.col("n_missing")
    renamed_df = counts_df.withColumnRenamed("column_name", "figure_name")
    return renamed_df.withColumns(
        {"n_rows": total_count, "match_pct": percent("n_matched", total_count)}
    )


def venue_extremes(typed_df: DataFrame) -> DataFrame:
    """Return the top and bottom exam towns by mean global score, across all typed exams."""
    town_column = "estu_mcpio_presentacion"
    score = F.col("punt_global").cast("double")
    raw_totals_df = pre_aggregate(
        typed_df, [town_column], total=F.sum(score), n=F.count(score)
    )
    towns_df = raw_totals_df.groupBy(fold_name(town_column).alias("municipio")).agg(
        F.try_divide(F.sum("total"), F.sum("n")).alias("mean_score"),
        F.sum("n").alias("n_students"),
    )
    valid_towns_df = towns_df.where(F.col("municipio") != "")
    return top_and_bottom_n(valid_towns_df, TOP_N, "mean_score", "municipio")
