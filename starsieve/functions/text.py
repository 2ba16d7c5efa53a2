"""Text normalisation as built-in expressions. Null stays null throughout."""

import functools
import json
import re
import unicodedata
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"

_WORD = r"[\p{L}\p{Nd}_]"
_WORD_BOUNDARY = f"(?:(?<={_WORD})(?!{_WORD})|(?<!{_WORD})(?={_WORD}))"


def as_column(value: Column | str) -> Column:
    """Accept a column or its name, as the built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Reuse the expression built for a column name; each of its parts costs a call to the JVM."""
    for_name = functools.lru_cache(maxsize=256)(build)

    @functools.wraps(build)
    def expression(value: Column | str, *options, **named) -> Column:
        return (for_name if isinstance(value, str) else build)(value, *options, **named)

    return expression


@built_once
def trim(text: Column | str) -> Column:
    """Remove Unicode white space, not only blanks, from both ends.

    A named column skips that work for the usual value, which starts and ends in visible ASCII.
    """
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    if not isinstance(text, str):
        return trimmed
    starts_visibly = f"`{text}` BETWEEN '!' AND '~'"
    ends_visibly = f"substr(binary(`{text}`), -1) BETWEEN binary('!') AND binary('~')"
    return F.when(
        F.expr(f"{starts_visibly} AND {ends_visibly}"), F.col(text)
    ).otherwise(trimmed)


@built_once
def lower_trimmed(text: Column | str) -> Column:
    """Trim and lower-case; accents and inner spaces stay."""
    return F.lower(trim(text))


def empty_to_null(text: Column | str) -> Column:
    """Turn empty text into null."""
    return F.when(as_column(text) != "", as_column(text))


def collapse_spaces(text: Column | str) -> Column:
    """Trim, and reduce each run of white space to one blank."""
    return F.trim(F.regexp_replace(text, f"{SPACE}+", " "))


def title_case(text: Column | str) -> Column:
    """Capitalise each run of letters, also after apostrophes, hyphens and digits."""
    runs = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    capitalised = F.transform(
        runs,
        lambda run: F.concat(
            F.upper(F.substring(run, 1, 1)), F.lower(F.substr(run, F.lit(2)))
        ),
    )
    return F.array_join(capitalised, "")


@built_once
def answer_key(text: Column | str) -> Column:
    """Normalise a questionnaire answer: upper case, trimmed, acute vowels made plain."""
    return F.translate(F.upper(trim(as_column(text))), "ÁÉÍÓÚ", "AEIOU")


@functools.cache
def _build_accent_table() -> tuple[str, str]:
    """All precomposed characters that carry a combining mark, and their bare forms."""
    bare_of = {}
    for character in filter(unicodedata.decomposition, map(chr, range(0x80, 0x20000))):
        parts = unicodedata.normalize("NFD", character)
        bare = [
            part for part in parts if not unicodedata.category(part).startswith("M")
        ]
        if len(bare) == 1 < len(parts):
            bare_of[character] = bare[0]
    return "".join(bare_of), "".join(bare_of.values())


def strip_accents(text: Column | str) -> Column:
    """Remove all combining marks, whether precomposed or not; Ñ becomes N."""
    return F.regexp_replace(F.translate(text, *_build_accent_table()), r"\p{M}+", "")


@built_once
def fold_name(text: Column | str) -> Column:
    """The spelling of a name in upper case, without padding and accents."""
    upper = F.upper(trim(text))
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, upper).otherwise(strip_accents(upper))


def words(text: Column | str) -> Column:
    """The blank-separated words of a text, as an array."""
    return F.array_remove(F.split(text, " "), "")


def sort_words(text: Column | str) -> Column:
    """The words of a text in code point order, single-spaced."""
    return F.array_join(F.sort_array(words(text)), " ")


def contains_phrase(text: Column | str, phrases: Iterable[str]) -> Column:
    """True if one of the phrases occurs, in any case, with a word boundary at both ends."""
    choices = "|".join(map(re.escape, phrases))
    found = as_column(text).rlike(f"(?iu){_WORD_BOUNDARY}(?:{choices}){_WORD_BOUNDARY}")
    return F.coalesce(found, F.lit(False))


def remap_strict(
    value: Column | str, mapping: Mapping[str, str | int | None]
) -> Column:
    """Translate texts through a short fixed map, to texts or integers; others become null."""
    kind = (
        "int"
        if any(isinstance(target, int) for target in mapping.values())
        else "string"
    )
    constant = F.from_json(F.lit(json.dumps(dict(mapping))), f"map<string,{kind}>")
    return F.try_element_at(constant, as_column(value))


def remap_keep(value: Column | str, mapping: Mapping[str, str | None]) -> Column:
    """Translate texts through a short fixed map; those it lacks or maps to None stay."""
    return F.coalesce(remap_strict(value, mapping), value)
