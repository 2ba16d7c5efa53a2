"""Declarative data quality rules that serialize to JSON and are evaluated in a single pass."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import KW_ONLY, asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.operators.columns import MissingColumnsError, union_all
from starsieve.operators.duplicates import repeated_keys
from starsieve.operators.joins import join_lookup
from starsieve.sources.files import Location
from starsieve.sources.inputs import create_small_df

# Name and values of the status column that records whether a row passes all critical rules.
VERDICT = "verdict"
ACCEPTED = "accepted"
QUARANTINED = "set_aside"


class QualityError(RuntimeError):
    """Raised when data fails a required quality check."""


@dataclass(frozen=True)
class Outcome:
    """The result of one rule. ``success`` is None if the rule was skipped for a missing column."""

    rule_name: str
    critical: bool
    n_checked: int | None = None
    unexpected_count: int | None = None
    unexpected_percent: float | None = None
    success: bool | None = None
    observed_value: str | None = None


@dataclass(frozen=True)
class Rule:
    """A named expectation. A critical rule blocks the load when it fails."""

    name: str
    _: KW_ONLY
    critical: bool = False

    def needs(self) -> Sequence[str]:
        """Return the columns required by the rule."""
        return ()

    def counters(self, df: DataFrame) -> tuple[Column, Column]:
        """Return aggregate expressions for the checked row count and the violation count."""
        return F.count("*"), F.count_if(self.violated())

    def violated(self) -> Column:
        """Return a predicate that is true for rows that violate the rule."""
        return F.lit(False)

    def offenders(self, df: DataFrame) -> DataFrame:
        """Return the rows that violate the rule."""
        return df.where(self.violated())

    def findings(self, df: DataFrame, id_col: str) -> Column:
        """Return an aggregate struct of the violation count and the lowest violating row ID."""
        violating_id = F.when(self.violated(), F.col(id_col))
        return F.struct(
            F.count(violating_id).alias("n"), F.min(violating_id).alias("first")
        )

    def judge(self, df: DataFrame, n_checked: int, n_unexpected: int) -> Outcome:
        """Build the rule's result from the aggregated counts."""
        percent = 100 * n_unexpected / n_checked if n_checked else None
        return Outcome(
            self.name,
            self.critical,
            n_checked,
            n_unexpected,
            percent,
            n_unexpected == 0,
        )


@dataclass(frozen=True)
class ColumnRule(Rule):
    """Base class for rules that validate a single column."""

    column: str

    def needs(self) -> Sequence[str]:
        return (self.column,)


@dataclass(frozen=True)
class NotNull(ColumnRule):
    """Check that the column contains no nulls."""

    def violated(self) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True)
class InRange(ColumnRule):
    """Check that values are within the inclusive bounds. Nulls are ignored."""

    low: float | None = None
    high: float | None = None

    def violated(self) -> Column:
        return (F.col(self.column) < F.lit(self.low)) | (
            F.col(self.column) > F.lit(self.high)
        )

    def counters(self, df: DataFrame) -> tuple[Column, Column]:
        return F.count(self.column), F.count_if(self.violated())


@dataclass(frozen=True)
class AtLeastColumn(ColumnRule):
    """Check that ``column >= other``. A null in either column is a violation."""

    other: str

    def needs(self) -> Sequence[str]:
        return self.column, self.other

    def violated(self) -> Column:
        return F.coalesce(F.col(self.column) < F.col(self.other), F.lit(True))


@dataclass(frozen=True)
class Unique(ColumnRule):
    """Check that non-null values are unique. Every row with a duplicated value is a violation."""

    def _repeated(self, df: DataFrame, **aggregations: Column) -> DataFrame:
        return repeated_keys(
            df.where(F.isnotnull(self.column)), [self.column], **aggregations
        )

    @staticmethod
    def _copies() -> Column:
        return F.coalesce(F.sum("n_copies"), F.lit(0)).alias("n")

    def counters(self, df: DataFrame) -> tuple[Column, Column]:
        return F.count(self.column), self._repeated(df).agg(self._copies()).scalar()

    def findings(self, df: DataFrame, id_col: str) -> Column:
        duplicates_df = self._repeated(df, first=F.min(id_col))
        return duplicates_df.agg(
            F.struct(self._copies(), F.min("first").alias("first"))
        ).scalar()

    def offenders(self, df: DataFrame) -> DataFrame:
        return join_lookup(df, self._repeated(df), self.column, "semi")


@dataclass(frozen=True)
class HasType(ColumnRule):
    """Check the column's Spark data type, e.g. ``bigint``. On a mismatch, every row fails."""

    expected: str

    def judge(self, df: DataFrame, n_checked: int, n_unexpected: int) -> Outcome:
        actual_type = dict(df.dtypes)[self.column]
        success = actual_type == self.expected
        result = super().judge(df, n_checked, 0 if success else n_checked)
        return Outcome(
            **asdict(result) | {"success": success, "observed_value": actual_type}
        )


@dataclass(frozen=True)
class FitsLength(Rule):
    """Check strings against per-column length limits. Each row counts as at most one violation."""

    limits: Mapping[str, int]

    def needs(self) -> Sequence[str]:
        return tuple(self.limits)

    def violated(self) -> Column:
        too_long = (F.length(column) > limit for column, limit in self.limits.items())
        return F.greatest(F.lit(False), *too_long)


@dataclass(frozen=True)
class RowCount(Rule):
    """Check that the row count is between ``low`` and ``high``, inclusive."""

    low: int
    high: int

    def judge(self, df: DataFrame, n_checked: int, n_unexpected: int) -> Outcome:
        success = self.low <= n_checked <= self.high
        return Outcome(
            self.name, self.critical, n_checked, None, None, success, str(n_checked)
        )


_RULE_TYPES = {
    rule_type.__name__: rule_type
    for rule_type in (
        NotNull,
        InRange,
        AtLeastColumn,
        Unique,
        HasType,
        FitsLength,
        RowCount,
    )
}


@dataclass(frozen=True)
class Report:
    """The results of running a suite against one table."""

    suite: str
    n_rows: int
    n_columns: int
    outcomes: Sequence[Outcome]

    @property
    def critical_failures(self) -> list[str]:
        """The names of the critical rules that failed."""
        return [
            result.rule_name
            for result in self.outcomes
            if result.critical and not result.success
        ]

    def enforce(self) -> None:
        """Raise QualityError if any critical rule failed."""
        if self.critical_failures:
            raise QualityError(
                f"{self.suite}: failed {', '.join(self.critical_failures)}"
            )

    def as_dict(self) -> dict:
        """Return the report as a JSON-serializable dict."""
        return {
            "suite": self.suite,
            "shape": {"rows": self.n_rows, "cols": self.n_columns},
            "load_allowed": not self.critical_failures,
            "rules": [
                asdict(result) | {"skipped": result.success is None}
                for result in self.outcomes
            ],
        }

    def as_frame(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per rule."""
        schema = (
            "rule_name string, critical boolean, n_checked bigint, unexpected_count bigint, "
            "unexpected_percent double, success boolean, observed_value string"
        )
        return create_small_df(
            spark, [tuple(asdict(result).values()) for result in self.outcomes], schema
        )


@dataclass(frozen=True)
class Suite:
    """A named list of rules."""

    name: str
    rules: tuple[Rule, ...]

    def save(self, folder: Location) -> Location:
        """Write the suite to ``<name>.json`` in ``folder`` and return the file's location."""
        rules = [{"kind": type(rule).__name__, **asdict(rule)} for rule in self.rules]
        file = folder / f"{self.name}.json"
        file.write_text(json.dumps({"name": self.name, "rules": rules}, indent=2))
        return file

    @classmethod
    def load(cls, file: Location) -> "Suite":
        """Load a suite from a JSON file."""
        config = json.loads(file.read_text())
        rules = tuple(_RULE_TYPES[rule.pop("kind")](**rule) for rule in config["rules"])
        return cls(config["name"], rules)

    def run(self, df: DataFrame) -> Report:
        """Evaluate all rules in a single aggregation.

        Non-critical rules with missing columns are skipped; critical ones raise
        MissingColumnsError.
        """
        runnable = [rule for rule in self.rules if set(rule.needs()) <= set(df.columns)]
        unrunnable = [
            rule.name for rule in self.rules if rule.critical and rule not in runnable
        ]
        if unrunnable:
            raise MissingColumnsError(
                f"Critical rules lack their columns: {', '.join(unrunnable)}"
            )
        count_exprs = (F.struct(*rule.counters(df)) for rule in runnable)
        n_rows, *counts = df.agg(F.count("*"), *count_exprs).first()
        evaluated = {
            rule.name: rule.judge(df, *pair) for rule, pair in zip(runnable, counts)
        }
        results = [
            evaluated.get(rule.name, Outcome(rule.name, rule.critical))
            for rule in self.rules
        ]
        return Report(self.name, n_rows, len(df.columns), results)

    def passes_critical(self) -> Column:
        """Return a predicate that is true for rows that pass all critical row-level rules."""
        violations = (rule.violated() for rule in self.rules if rule.critical)
        return ~F.greatest(F.lit(False), F.lit(False), *violations)

    def with_verdict(self, df: DataFrame) -> DataFrame:
        """Add ``faults``, the names of the critical rules each row violates, and ``verdict``."""
        critical_rules = [rule for rule in self.rules if rule.critical]
        failed_names = [
            F.when(rule.violated(), rule.name).otherwise("") for rule in critical_rules
        ]
        is_valid = self.passes_critical()
        return df.withColumns(
            {
                "faults": F.when(
                    ~is_valid, F.array_remove(F.array(F.lit(""), *failed_names), "")
                ),
                VERDICT: F.when(is_valid, ACCEPTED).otherwise(QUARANTINED),
            }
        )

    def first_offenders(
        self, df: DataFrame, order_by: str, limit: int = 10
    ) -> DataFrame:
        """Return each row-level rule's first violating rows, with its total ``n_violations``."""
        results = self.run(df).outcomes
        samples = [
            (
                rule.offenders(df).orderBy(order_by).limit(limit),
                rule.name,
                result.unexpected_count,
            )
            for rule, result in zip(self.rules, results)
            if result.unexpected_count
        ]
        return union_all(
            sample_df.select(
                F.lit(name).alias("rule_name"),
                "*",
                F.lit(n).cast("bigint").alias("n_violations"),
            )
            for sample_df, name, n in samples or [(df.limit(0), "", 0)]
        )

    def audit(self, df: DataFrame, id_col: str) -> DataFrame:
        """Return the violation count and the lowest violating row ID for each rule."""
        rule_names = F.lit([rule.name for rule in self.rules])
        findings = F.array(*(rule.findings(df, id_col) for rule in self.rules))
        findings_df = df.agg(F.map_from_arrays(rule_names, findings).alias("findings"))
        return findings_df.select(F.explode("findings")).selectExpr(
            "key AS rule_name",
            "value.n AS n_violations",
            f"value.first AS first_{id_col}",
        )
