"""Named data-quality rules that warn or drop, and their pass/fail counts.

A rule is a SQL predicate with a name and an action.  A row passes when the
predicate is true; a null result fails; NaN compares above every number, so
NaN passes lower bounds.  Every rule is judged on every input row before any
row is dropped, so one row can fail several rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WARN = "warn"
DROP = "drop"


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    action: str = DROP

    def condition(self) -> Column:
        """The predicate as a filter condition (null drops the row)."""
        return F.expr(self.predicate)

    def passed(self) -> Column:
        """True when the row passes; a null predicate counts as a failure."""
        return F.coalesce(F.expr(self.predicate), F.lit(False))


# Rules of the silver trips table.
TRIP_RULES: tuple[Rule, ...] = (
    Rule("valid_pickup_dropoff", "tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL", WARN),
    Rule("valid_trip_distance", "trip_distance > 0.0", DROP),
    Rule("valid_fare_amount", "fare_amount >= 0.0", DROP),
)

# Rules of the silver vendor lookup.
VENDOR_RULES: tuple[Rule, ...] = (Rule("valid_vendor_id", "vendor_id IS NOT NULL", DROP),)


def drop_rules(rules: Sequence[Rule]) -> tuple[Rule, ...]:
    return tuple(r for r in rules if r.action == DROP)


def keep_passing(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep rows passing every drop rule; warn rules never remove rows.

    The conditions are plain predicates, so Catalyst pushes them to the scan.
    """
    out = df
    for rule in drop_rules(rules):
        out = out.filter(rule.condition())
    return out


def failing_any(df: DataFrame, rules: Sequence[Rule], column: str = "failed_rules") -> DataFrame:
    """Rows failing at least one drop rule, with the failed rule names in rule order."""
    drops = drop_rules(rules)
    names = F.array(*[F.when(~r.passed(), F.lit(r.name)) for r in drops])
    return df.withColumn(column, F.filter(names, lambda x: x.isNotNull())).filter(F.size(column) > 0)


def rule_count_columns(rules: Sequence[Rule]) -> list[Column]:
    """Aggregate columns: one failure count per rule, named after the rule."""
    return [F.count_if(~r.passed()).alias(r.name) for r in rules]


def counts_to_rows(counts: DataFrame, rules: Sequence[Rule], total: str = "rows") -> DataFrame:
    """Turn one wide row of failure counts into (rule, action, passed, failed) rows."""
    entries = [
        F.struct(
            F.lit(r.name).alias("rule"),
            F.lit(r.action).alias("action"),
            (F.col(total) - F.col(r.name)).alias("passed"),
            F.col(r.name).alias("failed"),
        )
        for r in rules
    ]
    keep = [c for c in counts.columns if c not in {total, *(r.name for r in rules)}]
    return counts.select(*keep, F.inline(F.array(*entries)))


def expectation_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Passed and failed counts per rule over all rows, from one scan."""
    counts = df.agg(F.count(F.lit(1)).alias("rows"), *rule_count_columns(rules))
    return counts_to_rows(counts, rules)
