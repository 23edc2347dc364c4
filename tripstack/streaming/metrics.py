"""Rule counts of stored batches, each written with its batch.

Counts are a part of the batch that they describe, and are replaced with it, so
totals hold over any number of batches, restarts and crashes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.operators.quality import Rule, expectation_counts

METRICS = "silver_rule_metrics"


def rule_counts(rows: DataFrame, rules: Sequence[Rule], table: str) -> DataFrame:
    """The rows of `table` that pass and fail each rule."""
    return expectation_counts(rows, rules).select(F.lit(table).alias("table_name"), "*").coalesce(1)


def summed_counts(counts: DataFrame) -> DataFrame:
    """(table_name, rule, action, passed, failed) over the counts of all batches."""
    return counts.groupBy("table_name", "rule", "action").agg(
        F.sum("passed").cast("bigint").alias("passed"), F.sum("failed").cast("bigint").alias("failed")
    )


def rule_totals(spark: SparkSession, counts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Totals of the given rules over all batches, in their order."""
    order = spark.createDataFrame([(r.name, i) for i, r in enumerate(rules)], "rule string, pos int")
    return summed_counts(counts).join(order, "rule").orderBy("pos").select("rule", "action", "passed", "failed")
