"""Jobs that extract place indicators from fetched pages."""

from pyspark.sql import DataFrame, SparkSession

from starsieve.context import extract
from starsieve.sources.outputs import OutputFolder
from starsieve.sources.pages import read_pages
from starsieve.sources.scratch import materialize

INDEX_STAGE = "staging/development_index"
POVERTY_STAGE = "staging/poverty_rates"
TOWN_STAGE = "staging/town_populations"
STAGE_SCHEMAS = {
    INDEX_STAGE: "page_id bigint, item_no int, entidad string, idh double, poblacion bigint",
    POVERTY_STAGE: (
        "page_id bigint, item_no int, chart_url string, departamento string, "
        "pobreza_2023 double, pobreza_2024 double"
    ),
    TOWN_STAGE: (
        "page_id bigint, item_no int, departamento string, municipio string, town_url string, "
        "poblacion bigint"
    ),
}


def hdi_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage each department's development index and population, extracted from HTML tables."""
    indicators = extract.extract_development_index(read_pages(spark, data_dir))
    return OutputFolder(spark, out_dir).write_csv(INDEX_STAGE, indicators)


def poverty_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage poverty rates from portal charts and report the portals that have no rates."""
    out = OutputFolder(spark, out_dir)
    charts = materialize(extract.extract_portal_charts(read_pages(spark, data_dir)))
    out.write_csv(
        "reports/portals_without_rates", extract.portals_without_rates(charts)
    )
    return out.write_csv(POVERTY_STAGE, extract.extract_poverty_rates(charts))


def poverty_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the portals to refetch because their iframe, chart or labels are missing."""
    return extract.portals_without_rates(
        extract.extract_portal_charts(read_pages(spark, data_dir))
    )


def town_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the towns listed in directory pages, with populations from their detail pages."""
    towns = extract.extract_town_populations(read_pages(spark, data_dir))
    return OutputFolder(spark, out_dir).write_csv(TOWN_STAGE, towns)
