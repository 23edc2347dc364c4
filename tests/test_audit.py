"""The audit of stored layer tables finds lost, repeated and outdated rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripstack.plans import refresh
from tripstack.plans.audit import audit_layers, compare_rows
from tripstack.plans.environment import Environment
from tripstack.plans.layers import LAYER_TABLES
from tripstack.sinks.tables import replace_table


def test_rows_are_compared_as_multisets(spark):
    kind = "a int, b int"
    stored = spark.createDataFrame([(1, None), (1, None), (2, 2), (None, 3)], kind)
    expected = spark.createDataFrame([(1, None), (None, 1), (2, 2), (None, 3), (None, 3)], kind)
    assert compare_rows(stored, expected).first().asDict() == {"stored_rows": 4, "expected_rows": 5, "missing_rows": 2, "extra_rows": 1}
    assert compare_rows(stored.limit(0), expected.limit(0)).first().asDict() == {"stored_rows": 0, "expected_rows": 0, "missing_rows": 0, "extra_rows": 0}


def test_audit_passes_a_whole_refresh_and_finds_a_lost_day(spark, odd):
    env = Environment.scratch(spark)
    refresh.triggered_refresh(spark, env, odd)
    found = {r.table_name: r for r in audit_layers(spark, env, odd).collect()}
    assert set(found) == {name for name, _, _ in LAYER_TABLES}
    assert all(r.stored_rows == r.expected_rows > 0 and r.missing_rows == r.extra_rows == 0 for r in found.values())

    daily = spark.table(env.table(refresh.GOLD_DAILY))
    lost = daily.agg(F.max("trip_date")).first()[0]
    replace_table(spark, env, refresh.GOLD_DAILY, daily.where(~F.col("trip_date").eqNullSafe(F.lit(lost))), "gold", "operations")
    after = {r.table_name: r for r in audit_layers(spark, env, odd).collect()}[refresh.GOLD_DAILY]
    assert (after.missing_rows, after.extra_rows) == (1, 0)
