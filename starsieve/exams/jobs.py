"""Spark jobs for the exam results dataset."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.context import upkeep
from starsieve.context.places import (
    INDICATOR_LEVELS,
    read_indicators,
    read_spelling_map,
    read_staged_indicators,
)
from starsieve.exams import (
    charts,
    cleaning,
    codes,
    curation,
    imputation,
    layout,
    reports,
    star,
)
from starsieve.exams.factors import FACTORS, select_factors_and_results
from starsieve.exams.ingest import ingest_exam_files
from starsieve.exams.profile import profile_enriched_nulls, rank_columns_by_nulls
from starsieve.exams.standing import unpivot_reports, write_reports
from starsieve.exams.typed import cast_exam_columns, typed_value
from starsieve.operators import profiling, variance
from starsieve.sources.inputs import read_table, repartition_small_input
from starsieve.sources.outputs import OutputFolder
from starsieve.sources.scratch import materialize
from starsieve.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ENRICHED_TABLE = "exams_clean_enriched"
SCHOOL_TYPE_TREND = """
    SELECT periodo, cole_naturaleza, count(*) AS n_students,
           round(avg(punt_global), 2) AS mean_global
    FROM fact_exams
    JOIN dim_fecha USING (id_fecha)
    JOIN dim_colegio USING (id_colegio)
    GROUP BY periodo, cole_naturaleza
"""

_RESIDENCE_COLUMNS = (layout.HOME_DEPARTMENT, layout.HOME_TOWN)


def read_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw exam table with all columns as strings."""
    return read_table(spark, data_dir, "exam_results")


def _read_typed_exams(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return cast_exam_columns(
        repartition_small_input(read_exams(spark, data_dir)), columns
    )


def _prepare_model_input(
    spark: SparkSession, data_dir: str, *targets: str
) -> DataFrame:
    return materialize(
        _read_typed_exams(
            spark, data_dir, layout.EXAM_ID, *imputation.PREDICTORS, *targets
        )
    )


def read_curated(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Curate the given raw exam columns (default: all) and join the staged residence indicators."""
    raw_df = repartition_small_input(read_exams(spark, data_dir))
    return curation.curate(
        raw_df.select(*columns) if columns else raw_df, read_indicators(spark, data_dir)
    )


def _read_residence_aggregates(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Pre-aggregate the facts by raw residence name, so only the aggregates need enrichment."""
    facts_df = curation.select_valid_scores(read_exams(spark, data_dir), columns)
    enriched_df = curation.enrich_with_indicators(
        reports.aggregate_by_residence(facts_df), read_indicators(spark, data_dir)
    )
    return enriched_df.dropna(subset=[layout.HOME_DEPARTMENT])


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = (typed_value(score).alias(score) for score in layout.SCORES)
    return repartition_small_input(read_exams(spark, data_dir)).select(
        layout.PERIOD, *scores
    )


def _stage_facts(spark: SparkSession, data_dir: str, out: OutputFolder) -> DataFrame:
    curation.stage_exams(
        read_curated(spark, data_dir, layout.EXAM_ID, *star.SOURCE_COLUMNS), out
    )
    return curation.read_staged_exams(out)


def _load_warehouse(spark: SparkSession, data_dir: str, out: OutputFolder) -> Warehouse:
    warehouse = out.warehouse()
    star.load_star(_stage_facts(spark, data_dir, out), warehouse, stored=True)
    return warehouse


def _get_or_load_warehouse(
    spark: SparkSession, data_dir: str, out: OutputFolder
) -> Warehouse:
    fact_table_exists = out.warehouse().exists(star.FACT_TABLE)
    return (
        out.warehouse() if fact_table_exists else _load_warehouse(spark, data_dir, out)
    )


def _read_factors(spark: SparkSession, data_dir: str, *results: str) -> DataFrame:
    raw_df = repartition_small_input(read_exams(spark, data_dir))
    return select_factors_and_results(
        raw_df, read_spelling_map(spark, data_dir), results
    )


def ingest_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Incrementally append new result files in ``data_dir`` to the raw table."""
    return ingest_exam_files(data_dir, OutputFolder(spark, out_dir), line_breaks)


def typed_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the analysis columns as numbers, ordinal categories, strata and binary flags."""
    return cleaning.publish_typed(
        repartition_small_input(read_exams(spark, data_dir)),
        OutputFolder(spark, out_dir),
    )


def clean_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cast the exam columns, impute nulls, drop rows still incomplete and publish the result."""
    out = OutputFolder(spark, out_dir)
    raw_df = repartition_small_input(read_exams(spark, data_dir))
    return cleaning.publish_clean(raw_df, out, out.warehouse("reporting"))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the columns and rows dropped by cleaning, and the rows retained by imputation."""
    return cleaning.cleaning_balance(
        repartition_small_input(read_exams(spark, data_dir))
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns by null count, distinguishing missing values from unparseable ones."""
    return rank_columns_by_nulls(repartition_small_input(read_exams(spark, data_dir)))


def value_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw value in the analysis columns to find spellings that fail to parse."""
    return profiling.count_column_values(
        repartition_small_input(read_exams(spark, data_dir)), layout.ANALYSIS_COLUMNS
    )


def ordinal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the codebook for the ordinal columns, with the frequency of each category."""
    return codes.code_book(_read_typed_exams(spark, data_dir, *codes.ORDERED_COLUMNS))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature matrix for the imputation models, filling nulls with medians."""
    return imputation.feature_matrix(_prepare_model_input(spark, data_dir))


def nominal_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing nominal values with a constant and missing grades with the mode."""
    typed_df = _read_typed_exams(
        spark, data_dir, layout.EXAM_ID, *imputation.NOMINAL_COLUMNS
    )
    return imputation.fill_nominal(typed_df)


def binary_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the missing bilingual school, computer and internet flags."""
    return imputation.predicted_answers(
        _prepare_model_input(spark, data_dir, *layout.YES_NO_COLUMNS)
    )


def ordinal_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the missing ordinal answers and socioeconomic levels."""
    typed_df = _prepare_model_input(spark, data_dir, *imputation.ORDERED_TARGETS)
    return imputation.predicted_categories(typed_df)


def index_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the missing socioeconomic indices."""
    return imputation.predicted_indices(
        _prepare_model_input(spark, data_dir, layout.SOCIOECONOMIC_INDEX)
    )


def imputation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare group sizes and mean scores before and after cleaning to detect bias."""
    return cleaning.cleaning_bias(
        materialize(_read_typed_exams(spark, data_dir, *cleaning.DECISIVE_COLUMNS))
    )


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw size-capped training samples, stratified by target class."""
    typed_df = cast_exam_columns(
        read_exams(spark, data_dir), (layout.EXAM_ID, *imputation.TRAINING_CAPS)
    )
    return imputation.training_samples(typed_df)


def context_enrich(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the exams to CSV with normalised place names and residence indicators."""
    curated_df = read_curated(spark, data_dir)
    return OutputFolder(spark, out_dir).write_csv(
        f"exports/{curation.CURATED_TABLE}", curated_df
    )


def clean_enrich(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the cleaned exams with residence indicators, building the clean table if missing."""
    out = OutputFolder(spark, out_dir)
    warehouse = out.warehouse("reporting")
    if not warehouse.exists(cleaning.CLEAN_TABLE):
        clean_table(spark, data_dir, out.root.uri)
    clean_df = warehouse.read(cleaning.CLEAN_TABLE)
    indicators = read_indicators(spark, data_dir)
    return warehouse.write(
        ENRICHED_TABLE, curation.curate_typed(clean_df, indicators), "replace"
    )


def context_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the join match rate between exams and each residence indicator."""
    residence_df = reports.aggregate_by_residence(
        cast_exam_columns(
            read_exams(spark, data_dir), (*_RESIDENCE_COLUMNS, "punt_global")
        )
    )
    return reports.indicator_match_rates(
        curation.enrich_with_indicators(residence_df, read_indicators(spark, data_dir))
    )


def unmatched_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List towns of residence missing from the population file, each with its closest match."""
    spelling_map = read_spelling_map(spark, data_dir)
    place_counts_df = upkeep.count_rows_by_place(
        read_exams(spark, data_dir), *_RESIDENCE_COLUMNS, spelling_map
    )
    return upkeep.find_unmatched_towns(
        read_staged_indicators(spark, data_dir), place_counts_df, spelling_map
    )


def place_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate join keys in the indicator files, and the exams a join would fan out."""
    spelling_map = read_spelling_map(spark, data_dir)
    place_counts_df = upkeep.count_rows_by_place(
        read_exams(spark, data_dir), *_RESIDENCE_COLUMNS, spelling_map
    )
    return upkeep.find_duplicate_keys(
        read_staged_indicators(spark, data_dir), place_counts_df, spelling_map
    )


def place_remap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how the spelling maps change place names in the exam and indicator tables."""
    tables = {
        "place_figures": (read_staged_indicators(spark, data_dir), INDICATOR_LEVELS),
        "exam_results": (read_exams(spark, data_dir), layout.PLACE_LEVELS),
    }
    return upkeep.summarise_remapping(tables, read_spelling_map(spark, data_dir))


def quality_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate all curated exams, and load the warehouse only if every critical rule passes."""
    out = OutputFolder(spark, out_dir)
    curated_df = read_curated(spark, data_dir)
    report = curation.validate(curated_df, out)
    if report.critical_failures:
        log.warning(
            "The warehouse load is refused: %s", ", ".join(report.critical_failures)
        )
    else:
        star.load_star(curated_df, out.warehouse())
    results_df = report.as_frame(spark).drop("observed_value")
    return results_df.withColumn("load_allowed", F.lit(not report.critical_failures))


def star_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the star schema, quarantining exams that fail a critical rule."""
    return star.read_star(
        _load_warehouse(spark, data_dir, OutputFolder(spark, out_dir))
    )


def star_append(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Append the single period in ``data_dir`` to the star schema and report dimension growth."""
    out = OutputFolder(spark, out_dir)
    warehouse = out.warehouse()
    star.append_period(_stage_facts(spark, data_dir, out), warehouse, stored=True)
    return star.member_growth(warehouse)


def warehouse_sql(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sql: str = SCHOOL_TYPE_TREND,
) -> DataFrame:
    """Run SQL against the star schema tables by name, loading them first if missing."""
    return _get_or_load_warehouse(spark, data_dir, OutputFolder(spark, out_dir)).sql(
        sql
    )


def warehouse_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the standard reports from the star schema, loading it first if missing."""
    out = OutputFolder(spark, out_dir)
    return unpivot_reports(
        write_reports(_get_or_load_warehouse(spark, data_dir, out), out)
    )


def enriched_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls in cleaned, enriched exams before and after zero-filling indicators abroad."""
    typed_df = _read_typed_exams(spark, data_dir, *layout.ANALYSIS_COLUMNS)
    return profile_enriched_nulls(typed_df, read_indicators(spark, data_dir))


def factor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one-way ANOVA to measure each factor's effect size and significance for each score."""
    exams_df = _read_factors(spark, data_dir, *layout.SCORES)
    return variance.compute_one_way_anova(exams_df, FACTORS, layout.SCORES)


def percentile_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global percentile variance each factor explains, controlling for the others."""
    target = "percentil_global"
    return variance.compute_explained_variance(
        _read_factors(spark, data_dir, target), FACTORS, target
    )


def subject_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nationwide mean score for each subject."""
    raw_df = repartition_small_input(read_exams(spark, data_dir))
    return reports.subject_means(curation.select_valid_scores(raw_df, layout.SCORES))


def scores_by_hdi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean subject scores by the Human Development Index of the department of residence."""
    return reports.means_by_development(
        _read_residence_aggregates(spark, data_dir, *layout.SCORES)
    )


def scores_by_poverty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean scores by the poverty rate of the department of residence."""
    return reports.means_by_poverty(
        _read_residence_aggregates(spark, data_dir, *layout.SCORES)
    )


def scores_by_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean global score and percentile by housing stratum and by socioeconomic level."""
    columns = (layout.STRATUM, "estu_nse_individual", "percentil_global")
    raw_df = repartition_small_input(read_exams(spark, data_dir))
    return reports.means_by_background(curation.select_valid_scores(raw_df, columns))


def department_high_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high performers per 1000 inhabitants in each department."""
    return reports.department_rates(_read_residence_aggregates(spark, data_dir))


def department_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten departments by rate of high performers."""
    return reports.department_extremes(_read_residence_aggregates(spark, data_dir))


def town_high_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each town's rate of high performers and mean socioeconomic level."""
    return reports.town_rates(
        _read_residence_aggregates(
            spark, data_dir, layout.HOME_TOWN, "estu_nse_individual"
        )
    )


def town_top_bottom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten exam towns by mean global score."""
    typed_df = cast_exam_columns(
        read_exams(spark, data_dir), ("estu_mcpio_presentacion", "punt_global")
    )
    return reports.venue_extremes(typed_df)


def score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of each score, and of the global score per period."""
    return charts.score_histograms(_read_scores(spark, data_dir))


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smooth density curve for each score histogram."""
    return charts.score_densities(_read_scores(spark, data_dir))


def score_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the scores by period, school and household attributes."""
    return charts.score_boxes(
        _read_typed_exams(spark, data_dir, *charts.BOX_PANELS, *layout.SCORES)
    )


def town_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the global score and the socioeconomic index in every town."""
    columns = (charts.TOWN_CODE, "punt_global", layout.SOCIOECONOMIC_INDEX)
    return charts.town_quartiles(
        cast_exam_columns(read_exams(spark, data_dir), columns)
    )
