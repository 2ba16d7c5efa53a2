"""Pipeline that builds the hiring reports from application files."""

from pyspark.sql import DataFrame, SparkSession

from starsieve.hiring import cleaning, reports
from starsieve.hiring.ingest import RAW_TABLE, ingest_application_files
from starsieve.plans.stages import run_stages
from starsieve.sources.outputs import OutputFolder


def run_hiring_files(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Reload all application files, clean, publish and report; return the reporting table."""
    out = OutputFolder(spark, out_dir)
    working_store = out.warehouse("working")
    reporting_store = out.warehouse("reporting")

    def ingest() -> None:
        ingest_application_files(source_dir, working_store, line_breaks, "truncate")

    def clean() -> None:
        cleaning.publish_clean(
            working_store.read(RAW_TABLE),
            working_store,
            reporting_store,
            out,
            order="id",
        )

    def report() -> None:
        candidates_df = reporting_store.read(cleaning.CLEAN_TABLE)
        out.write_reports(
            {
                "hires_by_breakdown": reports.hires_by_breakdown(candidates_df),
                "hires_by_country_and_year": reports.hires_by_country_and_year(
                    candidates_df
                ),
            }
        )

    stages = {"ingest": ingest, "clean": clean, "report": report}
    run_stages(out.root / "runs" / "hiring_files", stages)
    return reporting_store.read(cleaning.CLEAN_TABLE)
