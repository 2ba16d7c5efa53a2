"""Maintenance reports for the spelling maps and indicator files.

Large tables are first reduced to their distinct spellings, so each is normalised only once.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.context.places import ABROAD, INDICATOR_LEVELS, TOWN_FILE, SpellingMap
from starsieve.functions.text import fold_name, remap_strict
from starsieve.operators.columns import pre_aggregate, union_all
from starsieve.operators.duplicates import repeated_keys
from starsieve.operators.joins import join_lookup
from starsieve.operators.matching import best_matches
from starsieve.operators.profiling import count_column_values
from starsieve.operators.scorers import NegativeEditDistance
from starsieve.sources.inputs import create_small_df, text_schema
from starsieve.sources.scratch import materialize

_PLACE_COLUMNS = list(INDICATOR_LEVELS)


def summarise_remapping(
    tables: Mapping[str, tuple[DataFrame, Mapping[str, str]]], spellings: SpellingMap
) -> DataFrame:
    """Summarise how normalisation and the spelling maps affect each place name column.

    ``tables`` maps each table name to its DataFrame and the place levels of its name columns.
    """
    raw_counts = union_all(
        count_column_values(df, list(levels)).withColumns(
            {
                "table_name": F.lit(name),
                "place_level": remap_strict("column_name", levels),
            }
        )
        for name, (df, levels) in tables.items()
    )
    normalised = raw_counts.withColumn("spelling", fold_name("raw_value")).where(
        F.col("spelling") != ""
    )
    group_keys = ["table_name", "column_name"]
    spelling_counts = normalised.groupBy(*group_keys, "place_level", "spelling").agg(
        F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_raw")
    )
    n_changed = F.when(
        F.col("canonical") != F.col("spelling"), F.col("n_rows")
    ).otherwise(0)
    key_counts = (
        join_lookup(spelling_counts, spellings.table, ["place_level", "spelling"])
        .groupBy(*group_keys, F.coalesce("canonical", "spelling"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(n_changed).alias("n_changed"),
            F.sum("n_raw").alias("n_raw"),
            F.count("*").alias("n_folded"),
        )
    )
    summary = key_counts.groupBy(*group_keys).agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_rows", "n_changed", "n_raw", "n_folded")
        ),
        F.count("*").alias("n_keys"),
        F.count_if(F.col("n_rows") > 1).alias("n_repeated_keys"),
    )
    all_columns = [
        (name, column) for name, (_, levels) in tables.items() for column in levels
    ]
    all_columns_df = create_small_df(
        summary.sparkSession, all_columns, text_schema(group_keys)
    )
    return all_columns_df.join(summary, group_keys, "left").fillna(0)


def count_rows_by_place(
    df: DataFrame, department_column: str, town_column: str, spellings: SpellingMap
) -> DataFrame:
    """Return the row count (``n_rows``) for each department and town key."""
    places = df.select(department_column, town_column).toDF(*_PLACE_COLUMNS)
    keyed = spellings.to_keys(
        pre_aggregate(places, _PLACE_COLUMNS, n_rows=F.count("*")), INDICATOR_LEVELS
    )
    return pre_aggregate(keyed, _PLACE_COLUMNS, n_rows=F.sum("n_rows"))


def find_duplicate_keys(
    staged: DataFrame, place_counts: DataFrame, spellings: SpellingMap
) -> DataFrame:
    """Find duplicate place keys in each staged file and count the rows a plain join would add.

    ``place_counts`` is the output of ``count_rows_by_place``.
    """
    is_town_level = F.col("fuente") == TOWN_FILE
    keyed = (
        spellings.to_keys(staged, INDICATOR_LEVELS)
        .where(
            F.col("departamento").isNotNull()
            & (~is_town_level | F.col("municipio").isNotNull())
        )
        .withColumn("municipio", F.when(is_town_level, F.col("municipio")))
    )
    duplicates = repeated_keys(
        keyed, ["fuente", *_PLACE_COLUMNS], first_row_id=F.min("row_id")
    )
    department_counts = place_counts.groupBy("departamento").agg(
        F.sum("n_rows").alias("n_rows")
    )
    key_counts = place_counts.dropna(subset=["municipio"]).unionByName(
        department_counts, True
    )
    n_affected = F.coalesce("n_rows", F.lit(0))
    return join_lookup(duplicates, key_counts, _PLACE_COLUMNS, null_safe=True).select(
        "fuente",
        *_PLACE_COLUMNS,
        F.col("n_copies").alias("n_figures"),
        "first_row_id",
        n_affected.alias("n_exam_rows"),
        (n_affected * (F.col("n_copies") - 1)).alias("extra_rows"),
    )


def find_unmatched_towns(
    staged: DataFrame, place_counts: DataFrame, spellings: SpellingMap
) -> DataFrame:
    """Find towns missing from the population file, with the closest name in the same department.

    ``place_counts`` is the output of ``count_rows_by_place``.
    """
    staged_towns = staged.where(F.col("fuente") == TOWN_FILE).select(*_PLACE_COLUMNS)
    known_towns = materialize(
        spellings.to_keys(staged_towns, INDICATOR_LEVELS).dropna().distinct()
    )
    domestic_towns = place_counts.dropna(subset=_PLACE_COLUMNS).where(
        F.col("departamento") != ABROAD
    )
    unmatched = materialize(domestic_towns.join(known_towns, _PLACE_COLUMNS, "anti"))
    nearest = best_matches(
        unmatched.withColumnRenamed("municipio", "text"),
        known_towns.selectExpr(
            "departamento", "municipio AS choice", "municipio AS preference"
        ),
        NegativeEditDistance(),
        within=["departamento"],
    ).selectExpr(
        "departamento", "text AS municipio", "choice AS nearest", "-score AS distance"
    )
    return unmatched.join(nearest, _PLACE_COLUMNS, "left")
