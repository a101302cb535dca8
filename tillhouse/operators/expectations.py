"""Data quality rules, each with a name, a SQL condition and a severity that determines how failing rows are handled.

A row passes a rule only if the condition is true; a condition that evaluates to null counts as a
failure. All of a table's rules are evaluated in one pass over the same rows, before any are dropped.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAILED_RULES_COL = "reglas"
EVALUATED_COL = "_judged"
METRICS_SCHEMA = (
    "tabla string, regla string, severidad string, cumplidas bigint, incumplidas bigint"
)


class Severity(StrEnum):
    WARN = "warn"  # the row is counted and kept
    DROP = "drop"  # the row is counted and quarantined
    FAIL = "fail"  # the whole update is aborted


@dataclass(frozen=True)
class Rule:
    name: str
    condition: str
    severity: Severity

    def broken(self) -> Column:
        return F.expr(f"({self.condition}) IS NOT TRUE")


class RuleViolationError(RuntimeError):
    """Raised to abort an update when rows violate FAIL rules. `broken` maps rule names to violation counts."""

    def __init__(self, table: str, violation_counts: Mapping[str, int]):
        details = ", ".join(
            f"{rule_name} ({count} rows)"
            for rule_name, count in violation_counts.items()
        )
        super().__init__(f"update of {table} aborted, broken fail rules: {details}")
        self.table = table
        self.broken = dict(violation_counts)


@dataclass(frozen=True, kw_only=True, eq=False)
class TableSpec:
    """A table's metadata and data quality rules. `name` is unique across layers; `table` is its name within its layer."""

    name: str
    table: str
    comment: str
    properties: Mapping[str, str]
    key: str | None = None
    rules: Sequence[Rule] = ()

    def __post_init__(self):
        if len({rule.name for rule in self.rules}) < len(self.rules):
            raise ValueError(f"{self.name} has two rules of the same name")

    @property
    def layer(self) -> str:
        return self.properties["quality"]

    def rules_of(self, severity: Severity) -> list[Rule]:
        return sorted(
            (rule for rule in self.rules if rule.severity == severity),
            key=lambda rule: rule.name,
        )

    def kept(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass every DROP rule."""
        conditions = [f"({rule.condition})" for rule in self.rules_of(Severity.DROP)]
        return df.filter(" AND ".join(conditions)) if conditions else df

    def broken_drop_rules(self) -> Column:
        """Return the sorted, comma-separated names of the DROP rules a row violates, or null if there are none."""
        rule_names = [
            F.when(rule.broken(), rule.name) for rule in self.rules_of(Severity.DROP)
        ]
        return F.nullif(F.concat_ws(",", *rule_names), F.lit(""))

    def dropped(self, df: DataFrame) -> DataFrame:
        """Return the rows that violate any DROP rules, with the names of those rules in `reglas`."""
        return df.withColumn(FAILED_RULES_COL, self.broken_drop_rules()).dropna(
            subset=FAILED_RULES_COL
        )

    def warnings(self, df: DataFrame) -> DataFrame:
        """Return one (tabla, clave, regla) row per WARN rule violation."""
        rule_names = F.array(
            *(F.when(rule.broken(), rule.name) for rule in self.rules_of(Severity.WARN))
        )
        return df.select(
            F.lit(self.name).alias("tabla"),
            F.col(self.key).cast("bigint").alias("clave"),
            F.explode(rule_names.cast("array<string>")).alias("regla"),
        ).dropna(subset="regla")

    def counters(self) -> list[Column]:
        """Return aggregates for the evaluated row count and each rule's violation count, aliased to the rule name."""
        return [
            F.count("*").alias(EVALUATED_COL),
            *(F.count_if(rule.broken()).alias(rule.name) for rule in self.rules),
        ]

    def metrics(self, df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
        """Count passed and failed rows for each rule, optionally grouped by `group_cols`."""
        rule_metrics = [
            F.struct(
                F.lit(self.name).alias("tabla"),
                F.lit(rule.name).alias("regla"),
                F.lit(rule.severity.value).alias("severidad"),
                (F.col(EVALUATED_COL) - F.col(rule.name)).alias("cumplidas"),
                F.col(rule.name).alias("incumplidas"),
            )
            for rule in self.rules
        ]
        return (
            df.groupBy(*group_cols)
            .agg(*self.counters())
            .select(*group_cols, F.inline(F.array(*rule_metrics)))
        )

    def metric_rows(self, counts: Mapping[str, int]) -> list[tuple]:
        """Build the same rows as `metrics` from the `counters` values observed during a write."""
        return [
            (
                self.name,
                rule.name,
                rule.severity.value,
                counts[EVALUATED_COL] - counts[rule.name],
                counts[rule.name],
            )
            for rule in self.rules
        ]

    def raise_if_failed(self, counts: Mapping[str, int]) -> None:
        """Raise `RuleViolationError` if the `counters` values show any FAIL rule violations."""
        violation_counts = {
            rule.name: counts[rule.name]
            for rule in self.rules_of(Severity.FAIL)
            if counts[rule.name]
        }
        if violation_counts:
            raise RuleViolationError(self.name, violation_counts)
