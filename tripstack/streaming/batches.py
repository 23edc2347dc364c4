"""Replay-safe micro-batch output: one folder per batch id.

`foreachBatch` may run a batch again after a failure.  Writing each batch to
its own `batch_id=N` folder in overwrite mode makes a replay replace exactly
what the first attempt wrote, so every batch lands once.  Readers see the
union of all batch folders (the `batch_id` column tells them apart).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchTable:
    def __init__(self, path: str):
        self.path = path

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self.path, f"batch_id={batch_id}"))

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """All stored rows (with batch_id), or those of batches before `before`; None if empty."""
        try:
            df = spark.read.parquet(self.path)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        if before is not None:
            df = df.filter(F.col("batch_id") < before)
        return df

    def rows(self, spark: SparkSession) -> DataFrame:
        df = self.read(spark)
        if df is None:
            raise ValueError(f"no batches stored under {self.path}")
        return df.drop("batch_id")


def start_batches(stream: DataFrame, handler, checkpoint: str, trigger: dict, name: str | None = None):
    """Start a foreachBatch query with its own checkpoint."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()
