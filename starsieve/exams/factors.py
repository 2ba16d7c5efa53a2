"""School, location and household factors used to compare exam results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starsieve.context.places import DEPARTMENT, SpellingMap
from starsieve.exams import layout
from starsieve.exams.typed import typed_value, yes_or_no

_POSSESSIONS = (
    "fami_tieneserviciotv",
    "fami_tieneconsolavideojuegos",
    "fami_tienemotocicleta",
)
FACTORS = (
    "cole_naturaleza",
    "cole_area_ubicacion",
    *layout.YES_NO_COLUMNS,
    layout.STRATUM,
    "fami_numlibros",
    "fami_personashogar",
    "estu_dedicacioninternet",
    "estu_dedicacionlecturadiaria",
    "estu_horassemanatrabaja",
    layout.HOME_DEPARTMENT,
    *_POSSESSIONS,
)


def select_factors_and_results(
    raw: DataFrame, spellings: SpellingMap, result_columns: Sequence[str]
) -> DataFrame:
    """Select and cast each raw exam's factors and results, normalising the department to its key."""
    typed_columns = (
        (yes_or_no if name in _POSSESSIONS else typed_value)(name).alias(name)
        for name in (*FACTORS, *result_columns)
    )
    return spellings.to_keys(
        raw.select(*typed_columns), {layout.HOME_DEPARTMENT: DEPARTMENT}
    )
