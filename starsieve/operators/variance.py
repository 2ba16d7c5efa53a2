"""Variance of a numeric column explained by categorical factors, individually and jointly."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.operators.columns import unpivot
from starsieve.operators.joins import join_lookup
from starsieve.operators.profiling import profile_columns
from starsieve.session import wide_rows
from starsieve.sources.inputs import create_small_df
from starsieve.sources.scratch import materialize

# Maximum number of categories in the linear system, excluding the highest-cardinality factor.
MAX_CATEGORIES = 2_000
_TOLERANCE = 1e-11
_EXPLAINED_VARIANCE_SCHEMA = (
    "factor_name string, n bigint, r2_alone double, r2_without double, r2_full double"
)


def compute_one_way_anova(
    df: DataFrame, factors: Sequence[str], scores: Sequence[str]
) -> DataFrame:
    """Compute a one-way ANOVA for every factor and score pair in a single scan.

    Each pair uses the rows where both are non-null. The result includes the groups with the highest
    and lowest means (ties go to the first label in code point order), the difference between those
    means, the proportion of variance explained and the F-statistic.
    """
    labels = {factor: F.col(factor).cast("string") for factor in factors}
    unpivoted_df = unpivot(df, labels, "factor_name", "label", scores)

    def build_moment_exprs(score: str) -> dict:
        return {
            "size": F.count(score),
            "mean": F.avg(score),
            "variance": F.var_pop(score),
        }

    stats_df = profile_columns(
        unpivoted_df, scores, build_moment_exprs, ["factor_name", "label"]
    )
    stats_df = materialize(
        stats_df.withColumnRenamed("column_name", "score_name")
    ).dropna()
    keys = ["factor_name", "score_name"]
    size = F.col("size")
    mean = F.col("mean")
    grand_means_df = stats_df.groupBy(keys).agg(
        (F.sum(size * mean) / F.sum(size)).alias("overall")
    )

    raw_ss_between = F.sum(size * (mean - F.col("overall")) ** 2)
    ss_between = F.when(F.max(mean) > F.min(mean), raw_ss_between).otherwise(0.0)
    ss_within = F.sum(size * F.col("variance"))
    n = F.sum(size)
    n_groups = F.count("*")
    mean_squares = F.try_divide(ss_between, n_groups - 1), F.try_divide(
        ss_within, n - n_groups
    )
    grouped = join_lookup(stats_df, grand_means_df, keys).groupBy(keys)
    return grouped.agg(
        n.alias("n"),
        n_groups.alias("n_groups"),
        F.min_by("label", F.struct(-mean, "label")).alias("best_label"),
        F.min_by("label", F.struct(mean, "label")).alias("worst_label"),
        (F.max(mean) - F.min(mean)).alias("mean_gap"),
        F.try_divide(ss_between, ss_between + ss_within).alias("explained_share"),
        F.try_divide(*mean_squares).alias("f_statistic"),
    )


def compute_explained_variance(
    df: DataFrame, factors: Sequence[str], target: str
) -> DataFrame:
    """Compute R-squared for each factor alone, for all other factors, and for the full model.

    The models are additive least-squares fits. Rows with a missing target are dropped, and a null
    factor value is its own category. R-squared is null if the target is constant. Spark aggregates
    the normal equations and absorbs the highest-cardinality factor, so only a small, possibly
    singular, system is collected to the driver.
    """
    category_hashes = {
        name: F.xxhash64(F.lit(name), name, F.isnull(name)) for name in factors
    }
    encoded_df = df.select(
        F.col(target).cast("double").alias("y"), *factors
    ).withColumns(category_hashes)
    with wide_rows(df.sparkSession):
        encoded_df = materialize(encoded_df).dropna(subset=["y"])
    cardinalities = F.array(*map(F.approx_count_distinct, factors))
    summary_df = encoded_df.agg(
        F.count("*"), F.avg("y"), F.min("y") < F.max("y"), cardinalities
    )
    n, mean, has_variance, cardinalities = summary_df.first()
    if not has_variance:
        null_results = [(name, n, None, None, None) for name in factors if n]
        return create_small_df(
            df.sparkSession, null_results, _EXPLAINED_VARIANCE_SCHEMA
        )

    absorbed_factor = factors[np.argmax(cardinalities)]
    other_factors = [name for name in factors if name != absorbed_factor]
    centred_df = encoded_df.withColumn("y", F.col("y") - mean)
    factor_ids, gram, absorbed_gram = _build_normal_equations(
        centred_df, absorbed_factor, other_factors
    )

    def compute_r2(subset: set[str]) -> float:
        products = gram - absorbed_gram if absorbed_factor in subset else gram
        indices = np.flatnonzero(
            np.isin(
                factor_ids,
                [other_factors.index(name) for name in subset - {absorbed_factor}],
            )
        )
        scale = np.sqrt(np.diag(gram)[indices])
        eigvals, eigvecs = np.linalg.eigh(
            products[np.ix_(indices, indices)] / np.outer(scale, scale)
        )
        projections = eigvecs.T @ (products[indices, -1] / scale)
        is_nonzero = eigvals > _TOLERANCE
        ss_residual = products[-1, -1] - np.sum(
            projections[is_nonzero] ** 2 / eigvals[is_nonzero]
        )
        return float(np.clip(1 - ss_residual / gram[-1, -1], 0, 1))

    r2_full = compute_r2({*factors})
    results = [
        (
            name,
            n,
            min(compute_r2({name}), r2_full),
            min(compute_r2({*factors} - {name}), r2_full),
            r2_full,
        )
        for name in factors
    ]
    return create_small_df(df.sparkSession, results, _EXPLAINED_VARIANCE_SCHEMA)


def _build_normal_equations(
    df: DataFrame, absorbed_factor: str, other_factors: list[str]
) -> tuple:
    """Build the Gram matrix of the one-hot encoded ``other_factors``, with ``y`` as the last term.

    Returns the factor index of each matrix column, the Gram matrix, and the component of that
    matrix explained by ``absorbed_factor``.
    """
    cell_keys = ["factor", "category", "other_factor", "other_category"]
    # Terms are indexed from -1 (the absorbed factor) up to y, which has a single category.
    pairs_df = df.select(
        "y", F.array(absorbed_factor, *other_factors, F.lit(0)).alias("terms")
    )
    # Two explodes compile to two short loops, whereas stack() skips codegen above 50 rows.
    for factor, category in (cell_keys[:2], cell_keys[2:]):
        pairs_df = pairs_df.select("*", F.posexplode("terms").alias(factor, category))
        pairs_df = pairs_df.withColumn(factor, F.col(factor) - 1)
    left, right = (
        F.expr(f"if({factor} = {len(other_factors)}, y, 1D)")
        for factor in cell_keys[::2]
    )
    grouped = pairs_df.where("factor <= other_factor").groupBy(cell_keys)
    sums_df = materialize(grouped.agg(F.sum(left * right).alias("value")))

    diagonal_df = sums_df.where("factor = other_factor AND factor >= 0").select(
        cell_keys[:2]
    )
    index_by_key = {
        key: i for i, key in enumerate(sorted(diagonal_df.take(MAX_CATEGORIES + 2)))
    }
    if len(index_by_key) > MAX_CATEGORIES + 1:
        raise ValueError(
            f"Factors besides {absorbed_factor} have over {MAX_CATEGORIES} categories."
        )

    row_entry = F.when(F.col("other_factor") >= 0, F.struct(*cell_keys[2:], "value"))
    per_category_df = (
        sums_df.where("factor < 0")
        .groupBy("category")
        .agg(
            F.collect_list(row_entry).alias("row"),
            F.min_by("value", "other_factor").alias("size"),
        )
    )
    outer_df = per_category_df.select(
        "row", "size", F.inline("row").alias(*cell_keys[:2], "weight")
    )
    outer_df = outer_df.selectExpr(
        *cell_keys[:2], "weight / size AS weight", "inline(row)"
    )
    absorbed_df = outer_df.groupBy(cell_keys).agg(
        F.sum(F.col("weight") * F.col("value"))
    )

    def collect_matrix(entries_df: DataFrame) -> np.ndarray:
        matrix = np.zeros((len(index_by_key), len(index_by_key)))
        for entry in entries_df.collect():
            row = index_by_key[entry[:2]]
            column = index_by_key[entry[2:4]]
            matrix[row, column] = matrix[column, row] = entry[4]
        return matrix

    factor_ids = [factor for factor, _ in index_by_key]
    return (
        factor_ids,
        collect_matrix(sums_df.where("factor >= 0")),
        collect_matrix(absorbed_df),
    )
