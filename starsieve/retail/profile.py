"""Profile the exported retail tables as downstream consumers read them."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.operators.profiling import replace_nan_with_null
from starsieve.retail.facts import DAILY_SCHEMA, DAILY_TABLE, FACT_SCHEMA, FACT_TABLE
from starsieve.session import run_concurrently
from starsieve.sources.inputs import create_small_df
from starsieve.sources.outputs import OutputFolder

SUMMARY_REPORT = "reports/retail_summary"
_NULL_COUNTS_SHOWN = 10


def profile_exports(out: OutputFolder) -> DataFrame:
    """Report table shapes, duplicates, invalid timestamps and nulls; return one row per metric."""
    fact_df = out.read_csv(f"exports/{FACT_TABLE}", FACT_SCHEMA)
    daily_df = out.read_csv(f"exports/{DAILY_TABLE}", DAILY_SCHEMA)
    # Single scan: encode each row's nulls as a bitmask, then group by txn_id and by mask separately.
    null_mask = sum(
        F.isnull(name).cast("int") * (1 << index)
        for index, name in enumerate(fact_df.columns)
    )
    masks_df = replace_nan_with_null(fact_df).select("txn_id", null_mask.alias("gaps"))
    group_counts = masks_df.groupingSets(
        [["txn_id"], ["gaps"]], "txn_id", "gaps"
    ).count()
    mask_stats = group_counts.groupBy("gaps").agg(
        F.count("*").alias("groups"), F.sum("count").alias("rows")
    )
    mask_stats, daily_row_count = run_concurrently(
        out.spark, [mask_stats.collect, daily_df.count]
    )
    distinct_txn_count = sum(row.groups for row in mask_stats if row.gaps is None)
    counts_by_mask = {row.gaps: row.rows for row in mask_stats if row.gaps is not None}
    fact_row_count = sum(counts_by_mask.values())
    null_counts = Counter()
    for index, name in enumerate(fact_df.columns):
        null_counts[name] = sum(
            count for mask, count in counts_by_mask.items() if mask >> index & 1
        )
    quality_metrics = {
        "duplicates_txn_id": fact_row_count - distinct_txn_count,
        "invalid_ts": null_counts["ts"],
    }

    null_counts_df = create_small_df(
        out.spark, list(null_counts.items()), "column_name string, n_null bigint"
    )
    out.write_csv(
        "reports/fact_nulls", null_counts_df.orderBy(F.desc("n_null"), "column_name")
    )
    out.write_report(
        SUMMARY_REPORT,
        {
            "fact_shape": [fact_row_count, len(fact_df.columns)],
            "daily_shape": [daily_row_count, len(daily_df.columns)],
            **quality_metrics,
            "top_nulls": dict(null_counts.most_common(_NULL_COUNTS_SHOWN)),
        },
    )
    metrics = {
        "fact_rows": fact_row_count,
        "daily_rows": daily_row_count,
        **quality_metrics,
    }
    metrics |= {f"nulls_{name}": count for name, count in null_counts.items()}
    return create_small_df(out.spark, list(metrics.items()), "metric string, n bigint")
