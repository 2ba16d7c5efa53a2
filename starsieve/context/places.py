"""Normalise place names into join keys and build indicator lookup tables."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.functions.numbers import all_digits, nan_to_null
from starsieve.functions.text import empty_to_null, fold_name, remap_strict, trim
from starsieve.operators.columns import get_existing_columns
from starsieve.operators.duplicates import first_per_key
from starsieve.operators.joins import join_lookup
from starsieve.sources.inputs import read_table

DEPARTMENT = "depto"
TOWN = "mcpio"
ABROAD = "EXTRANJERO"
INDICATOR_LEVELS = {"departamento": DEPARTMENT, "municipio": TOWN}
INDICATOR_COLUMNS = (
    "idh_depto",
    "pobreza_monetaria_depto",
    "poblacion_depto",
    "poblacion_mcpio",
)

# Values of ``fuente``, which identifies the staged source file of an indicator row.
INDEX_FILE = "idh"
POVERTY_FILE = "pobreza"
TOWN_FILE = "municipios"


class SpellingMap:
    """Manual mapping from a normalised ``spelling`` to its ``canonical`` name, per ``place_level``.

    Maps with up to ``inline_limit`` entries are inlined in the query; larger maps are joined.
    """

    def __init__(self, aliases: DataFrame, inline_limit: int = 500):
        self._known = aliases.select("place_level", "spelling", "canonical").dropna()
        entries = sorted(self._known.take(inline_limit + 1), reverse=True)
        self._is_short = len(entries) <= inline_limit
        self._inline = {
            level: {
                spelling: name
                for entry_level, spelling, name in entries
                if entry_level == level
            }
            for level in (DEPARTMENT, TOWN)
        }

    @property
    def table(self) -> DataFrame:
        """Lookup table of canonical names, deduplicated by level and spelling."""
        return first_per_key(self._known, ["place_level", "spelling"], ["canonical"])

    def _inline_key(self, column: str, level: str) -> Column:
        """Build the place key expression. Map lookups are linear, so check set membership first."""
        mapping = {"": None} | {
            spelling: name or None for spelling, name in self._inline[level].items()
        }
        name = F.col(column)
        return F.when(name.isin(*mapping), remap_strict(name, mapping)).otherwise(name)

    def _canonical(self, df: DataFrame, levels: Mapping[str, str]) -> DataFrame:
        if self._is_short:
            return df.withColumns(
                {name: self._inline_key(name, levels[name]) for name in levels}
            )
        for column, level in levels.items():
            aliases = self.table.where(F.col("place_level") == level)
            joined = join_lookup(
                df, aliases.select(F.col("spelling").alias(column), "canonical"), column
            )
            key = empty_to_null(F.coalesce("canonical", column))
            df = joined.withColumn(column, key).drop("canonical")
        return df

    def to_keys(self, df: DataFrame, levels: Mapping[str, str]) -> DataFrame:
        """Replace place names with place keys. ``levels`` maps each column to its place level.

        A key is the normalised name, or its canonical name if it has one. Aliases are not resolved
        recursively, and empty keys become null.
        """
        normalised = df.withColumns({column: fold_name(column) for column in levels})
        return self._canonical(normalised, levels)


def read_spelling_map(spark: SparkSession, data_dir: str) -> SpellingMap:
    """Read the spelling map from the ``place_aliases`` table."""
    schema = "spelling string, place_level string, canonical string"
    return SpellingMap(read_table(spark, data_dir, "place_aliases", schema))


def read_staged_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of the three staged indicator files."""
    schema = (
        "row_id bigint, fuente string, departamento string, municipio string, idh double, "
        "pobreza_2023 double, pobreza_2024 double, poblacion string"
    )
    return read_table(spark, data_dir, "place_figures", schema)


@dataclass(frozen=True)
class PlaceFigures:
    """Indicator lookup tables with one row per place key, so joins never fan out.

    The keys were built with ``spellings``, which must also be applied to the other side of a join.
    """

    departments: DataFrame
    towns: DataFrame
    spellings: SpellingMap

    @classmethod
    def of(
        cls,
        sources: Iterable[DataFrame],
        spellings: SpellingMap,
        precedence: Sequence[Column | str],
    ) -> "PlaceFigures":
        """Build the lookups from raw development, poverty and town indicators.

        Each source is deduplicated by place key, keeping the row with the lowest ``precedence``.
        """
        development, poverty, towns = sources

        def build_ranked_struct(**indicators: Column) -> Column:
            fields = (indicator.alias(name) for name, indicator in indicators.items())
            return F.struct(F.struct(*precedence).alias("precedence"), *fields)

        def deduplicate(df: DataFrame, *keys: str) -> DataFrame:
            struct_columns = [name for name in df.columns if name not in keys]
            keyed = spellings.to_keys(
                df, {column: INDICATOR_LEVELS[column] for column in keys}
            )
            deduplicated = keyed.groupBy(*keys).agg(
                *(F.min(name).alias(name) for name in struct_columns)
            )
            return deduplicated.select(
                *keys, *(f"{name}.*" for name in struct_columns)
            ).drop("precedence")

        population = F.col("poblacion")
        hdi = build_ranked_struct(
            idh_depto=nan_to_null("idh"), poblacion_depto=population
        ).alias("index")
        poverty_rate = build_ranked_struct(
            pobreza_monetaria_depto=nan_to_null("pobreza_2024")
        ).alias("rate")
        departments = development.select("departamento", hdi).unionByName(
            poverty.select("departamento", poverty_rate), allowMissingColumns=True
        )
        town_populations = towns.select(
            *INDICATOR_LEVELS,
            build_ranked_struct(poblacion_mcpio=population).alias("size"),
        )
        return cls(
            deduplicate(departments, "departamento"),
            deduplicate(town_populations, *INDICATOR_LEVELS),
            spellings,
        )

    @classmethod
    def from_staged(cls, staged: DataFrame, spellings: SpellingMap) -> "PlaceFigures":
        """Build the lookups from the staged files, keeping the first row per place in each file."""
        population = all_digits(
            trim(F.regexp_replace("poblacion", r"Población|\.", ""))
        )
        typed = staged.withColumn("poblacion", population)
        sources = (
            typed.where(F.col("fuente") == f)
            for f in (INDEX_FILE, POVERTY_FILE, TOWN_FILE)
        )
        return cls.of(sources, spellings, ["row_id"])

    @classmethod
    def from_extracts(
        cls,
        development: DataFrame,
        poverty: DataFrame,
        towns: DataFrame,
        spellings: SpellingMap,
    ) -> "PlaceFigures":
        """Build the lookups from page extracts, keeping each place's first row on its latest page."""
        sources = (
            development.withColumnRenamed("entidad", "departamento"),
            poverty,
            towns,
        )
        return cls.of(sources, spellings, [-F.col("page_id"), "item_no"])

    def attach(
        self, df: DataFrame, department_column: str, town_column: str
    ) -> DataFrame:
        """Join the indicators on the given department and town key columns.

        If ``df`` lacks ``town_column``, only department indicators are added.
        """
        renames = {"departamento": department_column, "municipio": town_column}
        df = join_lookup(
            df, self.departments.withColumnsRenamed(renames), department_column
        )
        if town_column in df.columns:
            df = join_lookup(
                df,
                self.towns.withColumnsRenamed(renames),
                [department_column, town_column],
            )
        return df


def zero_indicators_abroad(df: DataFrame, department_column: str) -> DataFrame:
    """Set the indicators to 0 for rows whose department is ``ABROAD``."""
    is_abroad = F.col(department_column) == ABROAD
    indicators = get_existing_columns(df, INDICATOR_COLUMNS)
    return df.withColumns(
        {name: F.when(is_abroad, 0).otherwise(F.col(name)) for name in indicators}
    )


def read_indicators(spark: SparkSession, data_dir: str) -> PlaceFigures:
    """Read the staged indicators into lookup tables keyed with the stored spelling map."""
    staged = read_staged_indicators(spark, data_dir)
    spellings = read_spelling_map(spark, data_dir)
    return PlaceFigures.from_staged(staged, spellings)
