"""Validate exam results as their files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.exams import curation, layout
from starsieve.exams.typed import typed_value
from starsieve.functions.text import empty_to_null, trim
from starsieve.operators.quality import ACCEPTED, QUARANTINED, VERDICT
from starsieve.sources.batches import AppendTable
from starsieve.sources.files import Location
from starsieve.sources.upserts import UpsertTable
from starsieve.streaming.feed import Feed

_COUNTED_RULES = {
    "n_null_score": curation.HAS_SCORE,
    "n_out_of_range": curation.SCORE_IN_RANGE,
    "n_no_department": curation.HAS_DEPARTMENT,
    "n_below_math": curation.GLOBAL_AT_LEAST_MATHS,
}
_COUNT_COLUMNS = ("n_rows", *_COUNTED_RULES, "n_quarantined", "n_accepted")


def _prepare_rule_inputs(df: DataFrame) -> DataFrame:
    """Select the typed columns the rules check, keeping the original row in a ``raw`` struct."""
    return df.select(
        F.struct("*").alias("raw"),
        *(
            typed_value(score).alias(score)
            for score in ("punt_global", "punt_matematicas")
        ),
        empty_to_null(trim(layout.HOME_DEPARTMENT)).alias(layout.HOME_DEPARTMENT),
    )


class ExamQualityFeed(Feed):
    """Validate rows, quarantine those that violate a critical rule, and keep counts per period.

    Raw values are stored unchanged. Rows are appended in a single pass, partitioned by verdict,
    and the counts then read only the few columns they need.
    """

    source_schema = layout.RAW_SCHEMA

    def __init__(self, folder: Location):
        super().__init__(folder)
        validated_schema = (
            f"{layout.RAW_SCHEMA}, faults array<string>, {VERDICT} string"
        )
        self.exams = AppendTable(
            folder / "exams", validated_schema, partition_by=VERDICT
        )
        counts_schema = ", ".join(
            [f"{layout.PERIOD} string", *(f"{name} bigint" for name in _COUNT_COLUMNS)]
        )
        self.counts = UpsertTable(folder / "counts", counts_schema, [layout.PERIOD])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        validated_df = curation.EXAM_SUITE.with_verdict(_prepare_rule_inputs(stream_df))
        return validated_df.select("raw.*", "faults", VERDICT)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_df = _prepare_rule_inputs(self.exams.write(batch_id, batch_df))
        verdict = F.col("raw")[VERDICT]
        counts_df = stored_df.groupBy(f"raw.{layout.PERIOD}").agg(
            F.count("*").alias("n_rows"),
            *(
                F.count_if(rule.violated()).alias(name)
                for name, rule in _COUNTED_RULES.items()
            ),
            F.count_if(verdict == QUARANTINED).alias("n_quarantined"),
            F.count_if(verdict == ACCEPTED).alias("n_accepted"),
        )
        grouped_counts = counts_df.unionByName(
            self.counts.read(before=batch_id)
        ).groupBy(layout.PERIOD)
        self.counts.upsert(
            batch_id,
            grouped_counts.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS)),
        )

    def accepted(self) -> DataFrame:
        """Return the rows accepted by validation."""
        return (
            self.exams.read().where(F.col(VERDICT) == ACCEPTED).drop("faults", VERDICT)
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows, with the rules they violate in ``faults``."""
        return self.exams.read().where(F.col(VERDICT) == QUARANTINED).drop(VERDICT)

    def result(self) -> DataFrame:
        return self.counts.read()
