"""Validate primary, unique and foreign key constraints, which Spark tables do not enforce."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.operators.columns import union_all
from starsieve.operators.quality import QualityError


def _encode_key_occurrences(name: str, df: DataFrame, is_definition: bool) -> DataFrame:
    """Encode key values in a common schema: a ``block`` or ``text``, and a ``bit`` within it.

    Surrogate keys are consecutive, so packing them into 64-bit bitmaps reduces the shuffle. Any
    other key is serialized as JSON with a single bit.
    """
    block = "bigint(NULL)"
    bit = "1L"
    text = "to_json(struct(*))"
    if [dtype for _, dtype in df.dtypes] == ["bigint"]:
        key_col = f"`{df.columns[0]}`"
        block = f"shiftright({key_col}, 6)"
        text = "string(NULL)"
        bit = f"shiftleft(1L, int(coalesce({key_col} & 63, 0)))"
    encoded = df.selectExpr(f"{block} AS block", f"{text} AS text", f"{bit} AS bit")
    return encoded.withColumns({"key": F.lit(name), "defining": F.lit(is_definition)})


def validate_keys(
    unique: Mapping[str, DataFrame], foreign: Mapping[str, DataFrame] | None = None
) -> None:
    """Check all key constraints in one aggregation and raise QualityError on any violation.

    ``unique`` maps each key name to its columns in the parent table: values must be unique, and
    surrogate keys must be non-null. ``foreign`` maps some of those names to columns whose values
    must exist in the parent. The error counts null rows, extra duplicate rows and orphaned values.
    """
    encoded = [_encode_key_occurrences(name, df, True) for name, df in unique.items()]
    encoded += [
        _encode_key_occurrences(name, df, False) for name, df in (foreign or {}).items()
    ]
    is_definition = F.col("defining")
    is_null = F.isnull("block") & F.isnull("text")
    parent_count = F.sum(is_definition.cast("int"))
    parent_bitmap = F.bit_or(F.when(is_definition, F.col("bit")).otherwise(0))
    checks = {
        "null": F.when(is_null, parent_count),
        "repeated": F.when(~is_null, parent_count - F.bit_count(parent_bitmap)),
        "undefined": F.bit_count(F.bit_or("bit")) - F.bit_count(parent_bitmap),
    }
    blocks = union_all(encoded).groupBy("key", "block", "text")
    block_counts = blocks.agg(*(count.alias(check) for check, count in checks.items()))
    violations = [
        f"{key}: {count} {check}"
        for key, *counts in sorted(block_counts.groupBy("key").sum(*checks).collect())
        for check, count in zip(checks, counts)
        if count
    ]
    if violations:
        raise QualityError(f"Broken keys. {'; '.join(violations)}")
