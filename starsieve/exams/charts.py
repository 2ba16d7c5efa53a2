"""Aggregations for the score charts. All typed exams are included, even with out-of-range scores."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.exams import layout
from starsieve.functions.text import remap_keep
from starsieve.operators import distributions
from starsieve.operators.columns import unpivot
from starsieve.operators.joins import join_lookup
from starsieve.sources.scratch import materialize

ALL_PERIODS = "all"
TOWN_CODE = "estu_cod_reside_mcpio"

# Box plot panels: maps each grouping factor to the scores plotted against it.
BOX_PANELS = {
    layout.PERIOD: ("punt_global",),
    "cole_area_ubicacion": ("punt_global",),
    "cole_naturaleza": tuple(
        score for score in layout.SCORES if score != "punt_ingles"
    ),
    "fami_numlibros": ("punt_lectura_critica",),
    "fami_tieneinternet": ("punt_matematicas", "punt_c_naturales"),
    "cole_bilingue": ("punt_ingles",),
}
_SCHOOL_TYPE_CAPTIONS = {"OFICIAL": "Público", "NO OFICIAL": "Privado"}

_SERIES = ["score_name", layout.PERIOD]


def _score_frequencies(scores: DataFrame) -> DataFrame:
    """Count value frequencies for each score across all periods, and the global score per period."""
    unpivoted = unpivot(
        scores, {s: s for s in layout.SCORES}, "score_name", "value", [layout.PERIOD]
    )
    period_counts = distributions.count_frequencies(unpivoted, _SERIES)
    global_score_period = F.when(
        F.col("score_name") == "punt_global", F.col(layout.PERIOD)
    )
    series_period = F.explode(
        F.array_distinct(
            F.array_compact(F.array(F.lit(ALL_PERIODS), global_score_period))
        )
    )
    exploded = period_counts.withColumn(layout.PERIOD, series_period)
    return exploded.groupBy(*_SERIES, "value").agg(F.sum("n").alias("n"))


def score_histograms(scores: DataFrame) -> DataFrame:
    """Compute histograms of typed scores. The period column must still be a string."""
    return distributions.compute_histogram(_score_frequencies(scores), _SERIES)


def score_densities(scores: DataFrame) -> DataFrame:
    """Estimate a density curve for each histogram in ``score_histograms``."""
    return distributions.estimate_density(_score_frequencies(scores), _SERIES).drop(
        "bandwidth"
    )


def _panel_frequencies(typed: DataFrame) -> DataFrame:
    """Count score frequencies per panel and label in a single scan, including null labels."""
    school_type = remap_keep("cole_naturaleza", _SCHOOL_TYPE_CAPTIONS)
    labelled = typed.withColumn("cole_naturaleza", school_type)

    def get_grouping_column_name(columns: Iterable[str]) -> Column:
        return F.coalesce(
            *(F.when(F.grouping(column) == 0, column) for column in columns)
        )

    grouping_sets = [
        [factor, score] for factor, scores in BOX_PANELS.items() for score in scores
    ]
    counts = labelled.groupingSets(grouping_sets, *BOX_PANELS, *layout.SCORES).agg(
        get_grouping_column_name(BOX_PANELS).alias("factor_name"),
        get_grouping_column_name(layout.SCORES).alias("score_name"),
        F.count("*").alias("n"),
    )
    label = F.coalesce(*(F.col(factor).cast("string") for factor in BOX_PANELS)).alias(
        "label"
    )
    value = F.coalesce(*layout.SCORES).cast("double").alias("value")
    return counts.select("factor_name", "score_name", label, value, "n").dropna(
        subset=["value"]
    )


def score_boxes(typed: DataFrame) -> DataFrame:
    """Compute box plot statistics per panel and label, with the overall mean as a reference line."""
    panel_keys = ["factor_name", "score_name"]
    box_keys = [*panel_keys, "label"]
    counts = materialize(_panel_frequencies(typed))
    overall_means = counts.groupBy(*panel_keys).agg(
        distributions.weighted_mean().alias("overall_mean")
    )
    box_stats = distributions.compute_box_statistics(
        counts.dropna(subset=["label"]), box_keys
    )
    return join_lookup(box_stats, overall_means, panel_keys).select(
        *box_keys,
        "n",
        F.col("mean_value").alias("mean_score"),
        *distributions.QUARTILES,
        "whisker_low",
        "whisker_high",
        "n_outliers",
        "overall_mean",
    )


def town_quartiles(typed: DataFrame) -> DataFrame:
    """Compute approximate quartiles of the global score and socioeconomic index per town code."""
    measures = {
        name: F.col(name).cast("double")
        for name in ("punt_global", layout.SOCIOECONOMIC_INDEX)
    }
    unpivoted = unpivot(
        typed.dropna(subset=[TOWN_CODE]), measures, "measure_name", "value", [TOWN_CODE]
    )
    return distributions.approximate_quartiles(unpivoted, [TOWN_CODE, "measure_name"])
