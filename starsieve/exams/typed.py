"""Cast the raw string exam columns to their target types. Unparseable values become null."""

import functools
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.exams import layout
from starsieve.functions.numbers import plain_decimal, whole_number
from starsieve.functions.text import SPACE, answer_key, remap_strict

TYPED_COLUMNS = (layout.EXAM_ID, *layout.ANALYSIS_COLUMNS)

_INTEGER_COLUMNS = {layout.PERIOD, layout.GRADE, *layout.SCORES, *layout.PERCENTILES}
_DECIMAL_COLUMNS = {
    layout.SOCIOECONOMIC_INDEX,
    *layout.SOCIOECONOMIC_LEVELS,
    *layout.PERFORMANCE_LEVELS,
}

# Lookups keyed by normalised answer: yes/no flags, housing strata and spelled-out room counts.
_YES_NO_VALUES = {"SI": 1, "S": 1, "NO": 0, "N": 0}
_STRATUM_VALUES = {
    **{f"ESTRATO {stratum}": stratum for stratum in layout.STRATA[1:]},
    "SIN ESTRATO": 0,
    **{str(stratum): stratum for stratum in layout.STRATA},
}
_ROOM_WORDS = {
    "UNO": "1",
    "DOS": "2",
    "TRES": "3",
    "CUATRO": "4",
    "CINCO": "5",
    "SEIS": "6",
    "SEIS O MAS": "6 O MAS",
}


def _answer(
    column: str, normalised: Column, mapping: Mapping[str, str | int]
) -> Column:
    """Look up an answer by its exact questionnaire spelling, then fall back to normalising it."""
    exact_mapping = {
        convert_case(answer.replace("MAS", "MÁS").replace("DIAS", "DÍAS")): value
        for convert_case in (str.capitalize, str.upper)
        for answer, value in mapping.items()
    }
    return F.coalesce(
        remap_strict(column, exact_mapping), remap_strict(normalised, mapping)
    )


def yes_or_no(column: str) -> Column:
    """Encode yes as 1, no as 0 and any other answer as null."""
    return _answer(column, answer_key(column), _YES_NO_VALUES)


@functools.cache
def typed_value(column: str) -> Column:
    """Cast a raw column to its type. Ranges are not validated and nominal values are unchanged."""
    if column in _INTEGER_COLUMNS:
        return whole_number(column)
    if column in _DECIMAL_COLUMNS:
        return plain_decimal(column)
    if column in layout.YES_NO_COLUMNS:
        return yes_or_no(column)
    if column == layout.STRATUM:
        single_spaced = F.regexp_replace(
            answer_key(column), rf"\A(SIN|ESTRATO){SPACE}*", "$1 "
        )
        return _answer(column, single_spaced, _STRATUM_VALUES)
    if column in layout.ORDERED_LABELS:
        number_words = _ROOM_WORDS if column == "fami_cuartoshogar" else {}
        labels = {label: label for label in layout.ORDERED_LABELS[column]}
        return _answer(column, answer_key(column), number_words | labels)
    return F.col(column)


def cast_exam_columns(
    raw_df: DataFrame, columns: Iterable[str] = TYPED_COLUMNS
) -> DataFrame:
    """Select and cast ``columns`` (default: the id and analysis columns). No rows are dropped."""
    return raw_df.select(*(typed_value(column).alias(column) for column in columns))
