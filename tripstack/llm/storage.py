"""Cutting a plan's lineage through the folder that driver and executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripstack.plans.environment import ensure_checkpoint_dir


def stored(rows: DataFrame) -> DataFrame:
    """Write the rows to the checkpoint folder and go on from there."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()
