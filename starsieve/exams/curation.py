"""Curate exams for the warehouse: enrich them with residence indicators and validate them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.context.places import PlaceFigures, zero_indicators_abroad
from starsieve.exams import layout
from starsieve.exams.typed import cast_exam_columns
from starsieve.functions.text import empty_to_null, trim
from starsieve.operators.columns import (
    with_column_once,
    move_columns_after,
    get_existing_columns,
)
from starsieve.operators.quality import (
    ACCEPTED,
    VERDICT,
    AtLeastColumn,
    HasType,
    InRange,
    NotNull,
    Report,
    Suite,
)
from starsieve.sources.outputs import OutputFolder

CURATED_TABLE = "exams_curated"
VALIDATION_REPORT = "reports/exam_validation"

# Raw columns kept in the curated table, in output order. Questionnaire columns are excluded.
CURATED_COLUMNS = (
    layout.EXAM_ID,
    layout.PERIOD,
    "estu_estudiante",
    "cole_area_ubicacion",
    "cole_bilingue",
    "cole_calendario",
    "cole_naturaleza",
    *layout.PLACE_LEVELS,
    "estu_nacionalidad",
    "estu_pais_reside",
    layout.SOCIOECONOMIC_INDEX,
    *layout.SOCIOECONOMIC_LEVELS,
    layout.STRATUM,
    *(f"desemp_{subject}" for subject in layout.SUBJECTS),
    *layout.PERCENTILES,
    *layout.SCORES,
)

HAS_SCORE = NotNull("not_null_punt_global", "punt_global", critical=True)
SCORE_IN_RANGE = InRange(
    "range_punt_global_0_500", "punt_global", 0, 500, critical=True
)
HAS_DEPARTMENT = NotNull("not_null_depto_reside", layout.HOME_DEPARTMENT, critical=True)
GLOBAL_AT_LEAST_MATHS = AtLeastColumn(
    "rule_global_ge_math", "punt_global", "punt_matematicas"
)
EXAM_SUITE = Suite(
    "curated_exams",
    (
        HAS_SCORE,
        SCORE_IN_RANGE,
        HAS_DEPARTMENT,
        InRange("range_pobreza_0_100", "pobreza_monetaria_depto", 0, 100),
        InRange("range_idh_0_1", "idh_depto", 0, 1),
        HasType("type_periodo_int64", layout.PERIOD, "bigint"),
        HasType("type_pais_str", "estu_pais_reside", "string"),
        GLOBAL_AT_LEAST_MATHS,
    ),
)


def join_residence_indicators(df: DataFrame, indicators: PlaceFigures) -> DataFrame:
    """Normalise the available place columns to keys and join indicators on the place of residence."""
    levels = {
        name: layout.PLACE_LEVELS[name]
        for name in get_existing_columns(df, layout.PLACE_LEVELS)
    }
    keyed = indicators.spellings.to_keys(df, levels)
    return indicators.attach(keyed, layout.HOME_DEPARTMENT, layout.HOME_TOWN)


def enrich_with_indicators(df: DataFrame, indicators: PlaceFigures) -> DataFrame:
    """Apply ``join_residence_indicators`` and set the indicators to 0 for students living abroad."""
    return zero_indicators_abroad(
        join_residence_indicators(df, indicators), layout.HOME_DEPARTMENT
    )


def curate_typed(typed: DataFrame, indicators: PlaceFigures) -> DataFrame:
    """Drop questionnaire columns from typed or cleaned exams, add indicators and reorder columns.

    No rows are dropped. Only the department of residence is required; other columns may be absent.
    """
    df = enrich_with_indicators(
        typed.select(*get_existing_columns(typed, CURATED_COLUMNS)), indicators
    )
    df = move_columns_after(
        df, layout.HOME_TOWN, ["poblacion_depto", "poblacion_mcpio"]
    )
    return move_columns_after(
        df, "estu_pais_reside", ["idh_depto", "pobreza_monetaria_depto"]
    )


def curate(raw: DataFrame, indicators: PlaceFigures) -> DataFrame:
    """Cast and curate raw exams without imputing missing values."""
    return curate_typed(
        cast_exam_columns(raw, get_existing_columns(raw, CURATED_COLUMNS)), indicators
    )


def filter_valid_exams(curated: DataFrame) -> DataFrame:
    """Return the rows that pass all critical rules and so belong in the fact table."""
    flagged = with_column_once(curated, "is_sound", EXAM_SUITE.passes_critical())
    return flagged.where("is_sound").drop("is_sound")


def select_valid_scores(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select typed columns of the valid exams, for reports that need no place indicators."""
    typed = cast_exam_columns(
        raw, dict.fromkeys((*columns, "punt_global", layout.HOME_DEPARTMENT))
    )
    department = empty_to_null(trim(layout.HOME_DEPARTMENT))
    return filter_valid_exams(typed.withColumn(layout.HOME_DEPARTMENT, department))


def stage_exams(curated: DataFrame, out: OutputFolder) -> None:
    """Write the exams in one pass, quarantining critical rule failures in a separate partition."""
    validated = EXAM_SUITE.with_verdict(curated)
    out.warehouse("curated").replace(CURATED_TABLE, validated, partition_by=VERDICT)


def read_staged_exams(out: OutputFolder, status: str = ACCEPTED) -> DataFrame:
    """Read staged exams by validation status. Quarantined rows keep their ``faults`` column."""
    df = out.warehouse("curated").read(CURATED_TABLE).where(F.col(VERDICT) == status)
    return df.drop(VERDICT, "faults") if status == ACCEPTED else df.drop(VERDICT)


def validate(curated: DataFrame, out: OutputFolder) -> Report:
    """Save, reload and run the validation suite, then write its report even if checks fail."""
    report = Suite.load(EXAM_SUITE.save(out.root / "suites")).run(curated)
    out.write_report(VALIDATION_REPORT, report.as_dict())
    return report
