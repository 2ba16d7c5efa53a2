"""Parse numeric strings and compute exact ratios and means. Unparseable strings become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsieve.functions.text import SPACE, as_column, built_once, trim

MONEY = "decimal(12,2)"

_PLAIN_DECIMAL = rf"\A{SPACE}*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++){SPACE}*+\z"


@built_once
def plain_decimal(text: Column | str) -> Column:
    """Parse an optionally signed decimal string as a double; reject commas, exponents and NaN."""
    return F.when(as_column(text).rlike(_PLAIN_DECIMAL), trim(text).cast("double"))


def whole_number(text: Column | str) -> Column:
    """Parse a plain decimal string as a bigint, rounding half to even."""
    value = as_column(text)
    rounded = F.rint(plain_decimal(text)).try_cast("bigint")
    return F.when(value.rlike(r"\A[0-9]{1,18}\z"), value.cast("bigint")).otherwise(
        rounded
    )


def all_digits(text: Column | str) -> Column:
    """Parse a string containing only ASCII digits as a bigint."""
    text = as_column(text)
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def digits_within(text: Column | str) -> Column:
    """Strip non-digit characters and cast to bigint; return null unless 1 to 18 digits remain."""
    digits = F.regexp_replace(text, "[^0-9]+", "")
    return F.when(F.length(digits).between(1, 18), digits.cast("bigint"))


@built_once
def money_amount(text: Column | str, thousands: str = "") -> Column:
    """Parse an amount that may contain a dollar or euro sign and a decimal comma.

    An amount with both a comma and a point is ambiguous and returns null, unless ``thousands``
    specifies the thousands separator.
    """
    without_symbols = F.translate(text, f"$€{thousands}", "")
    amount = plain_decimal(F.replace(without_symbols, F.lit(","), F.lit(".")))
    return amount if thousands else F.coalesce(plain_decimal(text), amount)


@built_once
def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return F.when(~F.isnan(number), as_column(number))


def to_money(number: Column | str) -> Column:
    """Cast to ``decimal(12,2)``, rounding half away from zero; return null on NaN or overflow."""
    return as_column(number).try_cast(MONEY)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``100 * part / total``, or null if ``total`` is zero or null."""
    return F.try_divide(as_column(part) * 100.0, as_column(total))


def rounded_percent(part: Column | str, total: Column | str) -> Column:
    """Compute ``100 * part / total`` exactly for two counts, rounded half-even to 2 decimals."""
    scaled = as_column(part) * 10_000
    total = F.nullif(as_column(total), F.lit(0))
    quotient = F.call_function("div", scaled, total)
    rounds_up = 2 * (scaled % total) + quotient % 2 > total
    return (quotient + rounds_up.cast("int")) / 100


def rate_per_1000(count: Column | str, population: Column | str) -> Column:
    """Return the rate per 1000 inhabitants to 3 decimals, or null if population is zero or null."""
    return F.round(F.try_divide(as_column(count) * 1000.0, as_column(population)), 3)


def exact_mean(number: Column | str, scale: int) -> Column:
    """Aggregate values with ``scale`` decimal places to their mean, rounded half away from zero.

    Integer arithmetic avoids the intermediate rounding in ``avg``, which can incorrectly round up
    a result just below the midpoint.
    """
    scale_factor = 10**scale
    total = F.sum((as_column(number) * scale_factor).cast("decimal(20,0)"))
    count = F.nullif(F.count(number), F.lit(0))
    rounded_magnitude = F.call_function("div", F.abs(total) * 2 + count, count * 2)
    return (F.signum(total).cast("bigint") * rounded_magnitude).cast(
        "decimal(20,0)"
    ) / scale_factor
