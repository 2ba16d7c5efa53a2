"""Standard exam reports, computed entirely from the persisted star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.exams import reports, star
from starsieve.operators.columns import unpivot, union_all
from starsieve.sources.outputs import OutputFolder
from starsieve.sources.scratch import materialize
from starsieve.sources.warehouse import Warehouse

# The (string, numeric) key columns of each report; None where the report has no such key.
_REPORT_KEYS = {
    "exam_subject_means": (None, None),
    "exam_scores_by_hdi": (None, "idh_depto"),
    "exam_scores_by_poverty": (None, "pobreza_monetaria_depto"),
    "exam_scores_by_background": ("breakdown", "level_value"),
    "exam_department_high_rate": ("departamento", None),
    "exam_town_high_rate": ("municipio", "poblacion"),
}


def write_reports(warehouse: Warehouse, out: OutputFolder) -> dict[str, DataFrame]:
    """Write each report to ``reports/<name>`` from one snapshot and return the written reports."""
    snapshot = warehouse.snapshot()
    facts_df = star.read_star(snapshot, [star.DEPARTMENT, star.TOWN, star.BACKGROUND])
    residence_df = materialize(reports.aggregate_by_residence(facts_df))
    report_dfs = {
        "exam_subject_means": reports.subject_means(snapshot.read(star.FACT_TABLE)),
        "exam_scores_by_hdi": reports.means_by_development(residence_df),
        "exam_scores_by_poverty": reports.means_by_poverty(residence_df),
        "exam_scores_by_background": reports.means_by_background(
            star.read_star(snapshot, [star.BACKGROUND])
        ),
        "exam_department_high_rate": reports.department_rates(residence_df),
        "exam_department_extremes": reports.department_extremes(residence_df),
        "exam_town_high_rate": reports.town_rates(residence_df),
    }
    return out.write_reports(report_dfs)


def unpivot_reports(report_dfs: dict[str, DataFrame]) -> DataFrame:
    """Unpivot the reports into one long-format table, with a row per report row and measure."""

    def unpivot_report(
        name: str, text_key: str | None, numeric_key: str | None
    ) -> DataFrame:
        df = report_dfs[name]
        keys = {
            "report_name": F.lit(name),
            "key_text": (df[text_key] if text_key else F.lit(None)).cast("string"),
            "key_number": (df[numeric_key] if numeric_key else F.lit(None)).cast(
                "double"
            ),
        }
        measures = {
            column: df[column].cast("double")
            for column in df.columns
            if column not in (text_key, numeric_key)
        }
        return unpivot(
            df.withColumns(keys), measures, "measure_name", "measure_value", [*keys]
        )

    return union_all(
        unpivot_report(name, *key_columns) for name, key_columns in _REPORT_KEYS.items()
    )
