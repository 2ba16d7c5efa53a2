"""Strict date and timestamp parsing, independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsieve.functions.text import as_column, built_once

ISO_DATE = "yyyy-MM-dd"
DAY_FIRST_DATE = "dd/MM/yyyy"
UNRECOGNISED = "unrecognised"

_YEAR_PATTERN = r"(?!0000)\d{4}"
_SECONDS_PER_DAY = 86400


def _parse_iso_date(text: Column) -> Column:
    return F.when(text.rlike(rf"\A{_YEAR_PATTERN}-\d\d-\d\d\z"), text.try_cast("date"))


def _parse_day_first_date(text: Column) -> Column:
    pattern = rf"\A(\d\d)/(\d\d)/({_YEAR_PATTERN})\z"
    return F.when(
        text.rlike(pattern),
        F.regexp_replace(text, pattern, "$3-$2-$1").try_cast("date"),
    )


_DATE_PARSERS = {ISO_DATE: _parse_iso_date, DAY_FIRST_DATE: _parse_day_first_date}


def parse_date(text: Column | str, forms: Sequence[str] = (ISO_DATE,)) -> Column:
    """Parse a valid date that exactly matches a format in ``forms``; otherwise return null."""
    return F.coalesce(*(_DATE_PARSERS[fmt](as_column(text)) for fmt in forms))


def date_form(text: Column | str) -> Column:
    """Return the format in which the string parses as a valid date, or ``unrecognised``."""
    format_matches = (
        F.when(parser(as_column(text)).isNotNull(), fmt)
        for fmt, parser in _DATE_PARSERS.items()
    )
    return F.coalesce(*format_matches, F.lit(UNRECOGNISED))


@built_once
def parse_instant(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (also with T, Z or an offset) or ``yyyy/MM/dd HH:mm``.

    Timestamps without an offset are treated as UTC. Other formats and invalid values return null.
    """
    text = as_column(text)
    timestamp_pattern = rf"\A{_YEAR_PATTERN}-\d\d-\d\d[ T]\d\d:\d\d:\d\d"
    with_zone = (
        F.when(text.rlike(rf"{timestamp_pattern}(?:Z|[+-]\d\d:\d\d)\z"), text)
        .when(text.rlike(rf"{timestamp_pattern}\z"), F.concat(text, F.lit("Z")))
        .when(
            text.rlike(rf"\A{_YEAR_PATTERN}/\d\d/\d\d \d\d:\d\d\z"),
            F.concat(F.translate(text, "/", "-"), F.lit(":00Z")),
        )
    )
    return with_zone.try_cast("timestamp")


@built_once
def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def month_label(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring_index(as_column(date).cast("string"), "-", 2)


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """Return the date dimension attributes, keyed by column name. Weeks are ISO weeks."""
    return {
        "calendar_year": F.year(date),
        "calendar_quarter": F.quarter(date),
        "calendar_month": F.month(date),
        "day_of_month": F.dayofmonth(date),
        "day_name": F.date_format(date, "EEEE"),
        "week_of_year": F.weekofyear(date),
    }
