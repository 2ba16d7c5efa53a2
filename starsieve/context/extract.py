"""Extract department and town indicators from fetched pages.

Linked pages are parsed in the scan stage, so HTML is never shuffled for a join. If a linked URL
was fetched successfully more than once, the latest stored fetch is used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.functions.markup import (
    attribute,
    find,
    find_all,
    explode_with_position,
    text_of,
    untrimmed_text,
    with_elements,
)
from starsieve.functions.numbers import all_digits, plain_decimal
from starsieve.functions.text import SPACE
from starsieve.operators.duplicates import last_per_key
from starsieve.operators.joins import join_lookup
from starsieve.sources.pages import filter_successful_fetches

# Selectors for the HTML elements that contain the indicators on the source sites.
INDEX_TABLE_CLASS = "wikitable"
CHART_URL_FRAGMENT = "gra-PMDepartamental"
DEPARTMENT_CLASS = "departamento_slide"
TOWN_LIST_CLASS = "municipiosDepartamento"
FACT_BOX_CLASSES = ("col-6", "col-md-4", "py-4")
POVERTY_YEARS = (2023, 2024)

_QUOTED_STRING_PATTERN = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""
_ARRAY_PATTERN = rf"""\[((?:{_QUOTED_STRING_PATTERN}|[^\]'"]++)*+)\]"""


def extract_development_index(pages: DataFrame) -> DataFrame:
    """Extract department, HDI and population from each three-cell row of a page's HDI table."""
    parsed = with_elements(
        filter_successful_fetches(pages, "hdi_table"), ["table", "tr"], text_of=["td"]
    )

    def find_children(tag: str, parent: Column) -> Column:
        return find_all(
            tag, inside=parent, where=lambda child: child["owner"] == parent["place"]
        )

    cells_by_row = F.transform(
        find_children("tr", F.col("table")), lambda row: find_children("td", row)
    )
    tables = parsed.withColumn("table", find("table", [INDEX_TABLE_CLASS]))
    complete_rows = F.filter(cells_by_row, lambda cells: F.size(cells) == 3)
    department, hdi, population = (text_of(F.col("cells")[i]) for i in range(3))
    return explode_with_position(tables, complete_rows, "item_no", "cells").select(
        "page_id",
        "item_no",
        department.alias("entidad"),
        plain_decimal(F.translate(hdi, ",", ".")).alias("idh"),
        all_digits(F.translate(population, " \xa0\u202f", "")).alias("poblacion"),
    )


def _chart_labels(script: Column) -> Column:
    array_text = F.regexp_extract(script, rf"labels\s*:\s*{_ARRAY_PATTERN}", 1)
    return F.transform(
        F.regexp_extract_all(array_text, F.lit(_QUOTED_STRING_PATTERN), 0),
        lambda quoted: F.regexp_replace(quoted, r"""\A['"]|\\(['"\\])|['"]\z""", "$1"),
    )


def _chart_series(script: Column, year: int) -> Column:
    label_pattern = rf"""label\s*:\s*['"]{year}['"]"""
    array_text = F.regexp_extract(
        script, rf"(?s){label_pattern}.*?data\s*:\s*{_ARRAY_PATTERN}", 1
    )
    entries = F.split(F.regexp_replace(array_text, _QUOTED_STRING_PATTERN, "null"), ",")
    return F.transform(entries, lambda entry: plain_decimal(entry))


def extract_portal_charts(pages: DataFrame) -> DataFrame:
    """Extract the URL, labels and yearly series of the chart embedded in each statistics portal."""
    iframe = find(
        "iframe", where=lambda tag: attribute(tag, "src").contains(CHART_URL_FRAGMENT)
    )
    portals = with_elements(
        filter_successful_fetches(pages, "poverty_portal"), ["iframe"]
    ).select("page_id", "url", iframe["link"].alias("chart_url"))

    # Keep fetches without a chart, since they still supersede earlier ones, but skip parsing them.
    html = F.col("html")
    candidate_pages = pages.where(html.isNotNull()).select(
        "page_id", "url", F.when(html.contains("labels"), html).alias("html")
    )
    script = untrimmed_text(
        find("script", where=lambda tag: untrimmed_text(tag).contains("labels"))
    )
    charts = (
        with_elements(candidate_pages, text_of=["script"])
        .withColumn("script", script)
        .select(
            F.col("url").alias("chart_url"),
            F.col("page_id").alias("chart_page_id"),
            _chart_labels(F.col("script")).alias("names"),
            *(
                _chart_series(F.col("script"), y).alias(f"series_{y}")
                for y in POVERTY_YEARS
            ),
        )
    )
    return join_lookup(
        portals, last_per_key(charts, ["chart_url"], ["chart_page_id"]), "chart_url"
    )


def extract_poverty_rates(charts: DataFrame) -> DataFrame:
    """Return one row per portal and department, with a poverty rate column for each year.

    ``charts`` is the output of ``extract_portal_charts``.
    """
    rates = (
        F.try_element_at(f"series_{year}", F.col("item_no")).alias(f"pobreza_{year}")
        for year in POVERTY_YEARS
    )
    departments = explode_with_position(
        charts, F.col("names"), "item_no", "departamento"
    )
    return departments.select("page_id", "item_no", "chart_url", "departamento", *rates)


def portals_without_rates(charts: DataFrame) -> DataFrame:
    """Return the portals that yield no rates, with the absent element named in ``missing``.

    ``charts`` is the output of ``extract_portal_charts``.
    """
    missing = (
        F.when(F.isnull("chart_url"), "iframe")
        .when(F.isnull("chart_page_id"), "chart")
        .when(F.get("names", 0).isNull(), "labels")
    )
    flagged = charts.select("page_id", "url", "chart_url", missing.alias("missing"))
    return flagged.dropna(subset=["missing"])


def _extract_town_links(pages: DataFrame) -> DataFrame:
    def find_link_positions(town_list: Column) -> Column:
        items = find_all("li", inside=town_list)
        return F.flatten(
            F.transform(items, lambda item: find_all("a", inside=item)["place"])
        )

    def find_towns(department: Column) -> Column:
        town_lists = find_all("ul", [TOWN_LIST_CLASS], inside=department)
        positions = F.array_distinct(
            F.flatten(F.transform(town_lists, find_link_positions))
        )
        anchors = F.transform(
            positions, lambda position: F.element_at("elements", position)
        )
        heading = F.array_repeat(
            text_of(find("h3", inside=department)), F.size(positions)
        )
        return F.arrays_zip(heading.alias("heading"), anchors.alias("anchor"))

    parsed = with_elements(
        filter_successful_fetches(pages, "town_directory"),
        ["div", "ul", "li"],
        ["h3", "a"],
    )
    towns = F.flatten(F.transform(find_all("div", [DEPARTMENT_CLASS]), find_towns))
    anchor = F.col("town.anchor")
    return explode_with_position(parsed, towns, "item_no", "town").select(
        "page_id",
        "item_no",
        F.col("town.heading").alias("departamento"),
        text_of(anchor).alias("municipio"),
        anchor["link"].alias("town_url"),
    )


def _extract_page_populations(pages: DataFrame) -> DataFrame:
    html = F.col("html")
    is_candidate = (F.col("page_kind") == "town_detail") | html.contains(
        FACT_BOX_CLASSES[1]
    )
    candidate_pages = pages.withColumn(
        "html", F.when(is_candidate, html).when(html.isNotNull(), "")
    )
    fact_box = find(
        "div",
        FACT_BOX_CLASSES,
        where=lambda tag: untrimmed_text(tag).ilike("%habitantes%"),
    )
    digits = F.regexp_replace(
        untrimmed_text(fact_box), rf"(?i:habitantes)|Población|\.|{SPACE}", ""
    )
    populations = with_elements(
        filter_successful_fetches(candidate_pages, F.lit(True)), text_of=["div"]
    ).select(
        F.col("url").alias("town_url"), "page_id", all_digits(digits).alias("poblacion")
    )
    return last_per_key(populations, ["town_url"], ["page_id"]).drop("page_id")


def extract_town_populations(pages: DataFrame) -> DataFrame:
    """Extract each town linked from a directory page, with the population from its detail page."""
    return join_lookup(
        _extract_town_links(pages), _extract_page_populations(pages), "town_url"
    )
