"""Query fetched HTML pages with array expressions.

``with_elements`` flattens each page into an array of its elements in document order. That is the
only step in Python; filtering and extraction use native Spark expressions. Element fields:

``tag``, ``attributes``  lowercase tag name, and a map of decoded attribute values
``text_start``, ``_end`` offsets of its text in ``page_text``, if text was requested
``link``                 its ``href`` or ``src``, resolved against the page URL
``place``, ``size``      1-based array position, and the number of descendants that follow it
``owner``                position of its nearest ancestor in the array, or 0 if there is none
``family``               sibling group id, shared only by elements with the same parent
"""

from collections.abc import Callable, Collection, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from starsieve.functions.outline import Outline
from starsieve.functions.text import trim
from starsieve.workers import ship_package

_ELEMENT_SCHEMA = (
    "tag string, attributes map<string,string>, link string, text_start int, text_end int, "
    "place int, size int, owner int, family int"
)
# Parse in small batches: as Python objects, elements use far more memory than the source HTML.
_PAGE_BATCH_SIZE = 200


def with_elements(
    pages_df: DataFrame, tags: Collection[str] = (), text_of: Collection[str] = ()
) -> DataFrame:
    """Replace the ``html`` column with ``elements`` and ``page_text``. Requires a ``url`` column.

    The array holds elements matching ``tags`` or ``text_of``; text is extracted for the latter.
    Content in comments, scripts and templates yields no elements. Null HTML yields an empty array.
    """
    ship_package(pages_df.sparkSession)
    selected_tags, text_of = frozenset((*tags, *text_of)), frozenset(text_of)
    array_type = ArrayType(StructType.fromDDL(_ELEMENT_SCHEMA))
    arrow_type = to_arrow_type(array_type)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _PAGE_BATCH_SIZE):
                chunk = batch.slice(start, _PAGE_BATCH_SIZE)
                parsed_pages = [
                    Outline(url, html or "", selected_tags, text_of)
                    for url, html in zip(
                        chunk["url"].to_pylist(), chunk["html"].to_pylist()
                    )
                ]
                elements = pa.array(
                    [page.elements for page in parsed_pages], arrow_type
                )
                texts = pa.array([page.text for page in parsed_pages], pa.binary())
                passthrough = chunk.drop_columns("html")
                yield passthrough.append_column("elements", elements).append_column(
                    "page_text", texts
                )

    schema = StructType([*pages_df.drop("html").schema])
    return pages_df.mapInArrow(
        parse_batches, schema.add("elements", array_type).add("page_text", "binary")
    )


def attribute(element: Column, name: str) -> Column:
    """Return the value of an attribute, or null if it is missing."""
    return F.try_element_at(element["attributes"], F.lit(name))


def untrimmed_text(element: Column) -> Column:
    """Return the element's text content without tags."""
    start = element["text_start"]
    end = element["text_end"]
    return F.substring("page_text", start + 1, end - start).cast("string")


def text_of(element: Column) -> Column:
    """Return the element's trimmed text content."""
    return trim(untrimmed_text(element))


def find_all(
    tag: str,
    classes: Collection[str] = (),
    inside: Column | None = None,
    where: Callable[[Column], Column] | None = None,
) -> Column:
    """Return elements matching ``tag`` and all ``classes``, in the page or within ``inside``."""

    def matches(element: Column) -> Column:
        condition = element["tag"] == tag
        for class_name in classes:
            condition &= attribute(element, "class").rlike(
                rf"(?<!\S)\Q{class_name}\E(?!\S)"
            )
        return condition if where is None else condition & where(element)

    if inside is None:
        return F.filter("elements", matches)
    # Index lookups read only the descendants, whereas ``slice`` would unpack the whole page.
    starts = F.array_repeat(inside["place"], inside["size"])
    descendants = F.transform(
        starts, lambda start, offset: F.get("elements", start + offset)
    )
    return F.filter(descendants, matches)


def find(
    tag: str,
    classes: Collection[str] = (),
    inside: Column | None = None,
    where: Callable[[Column], Column] | None = None,
) -> Column:
    """Return the first element matched by ``find_all``, or null if there is none."""
    return F.get(find_all(tag, classes, inside, where), 0)


def explode_with_position(
    df: DataFrame, items: Column, position_column: str, value_column: str
) -> DataFrame:
    """Explode ``items`` into ``value_column``, with 1-based positions in ``position_column``."""
    exploded_df = df.select(
        "*", F.posexplode(items).alias(position_column, value_column)
    )
    return exploded_df.withColumn(position_column, F.col(position_column) + 1)
