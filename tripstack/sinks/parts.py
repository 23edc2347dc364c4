"""Tables that grow by parts.

A part holds the rows of one batch, or of one day, and is written once, as partition
`part=...` of its table's folder.  A log of small files says which parts make up each
table; one log file can add, replace and drop parts of several tables, and takes
effect as a whole.  So readers see a batch entirely or not at all, a part is replaced
without touching the others, and the log itself can be read as a stream.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.sinks import versions

T = TypeVar("T")
LOG_SCHEMA = "table_name string, part string, folder string, at bigint"
#: The partition of rows without a pickup day.
UNDATED = "trip_date=__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Part:
    """A named part of a table, and the pattern of its folders below the table's; without one, the part is dropped."""

    table: str
    name: str
    folder: str | None
    at: int = 0

    @property
    def value(self) -> str:
        """The part's value of the partition column `part`."""
        return self.folder.rpartition("=")[2]


def together(*jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark jobs at the same time and return their results in order."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [done.result() for done in [pool.submit(job) for job in jobs]]


def _fresh(name: str) -> str:
    return f"{name}-{uuid.uuid4().hex[:10]}"


def current_parts(recorded: Iterable[Part]) -> dict[str, dict[str, Part]]:
    """Per table, the last recorded part of each name that was not dropped."""
    tables: dict[str, dict[str, Part]] = {}
    for part in recorded:
        held = tables.setdefault(part.table, {})
        held.pop(part.name, None)
        if part.folder is not None:
            held[part.name] = part
    return tables


@dataclass(frozen=True)
class PartLog:
    """The parts of some tables under `root`, as recorded in the log called `name`."""

    root: str
    name: str

    @property
    def log_path(self) -> str:
        return f"{self.root}/log/{self.name}"

    def path(self, part: Part) -> str:
        return f"{self.root}/{part.table}/{part.folder}"

    def _new(self, table: str, name: str, folder: str) -> Part:
        part = Part(table, name, folder)
        versions.written(self.path(part))
        return part

    def write(self, rows: DataFrame, table: str, name: str) -> Part:
        """Write the rows to a new folder; they belong to the table once the part is committed."""
        part = self._new(table, name, f"part={_fresh(name)}")
        rows.write.parquet(self.path(part))
        return part

    def write_days(self, rows: DataFrame, table: str, name: str) -> Part:
        """The same for a table with a folder for every `trip_date`; each takes a part's rows of that day."""
        part = self._new(table, name, f"trip_date=*/part={_fresh(name)}")
        rows.withColumn("part", F.lit(part.value)).write.mode("append").parquet(f"{self.root}/{table}", partitionBy=["trip_date", "part"])
        return part

    def write_columns(self, rows: DataFrame, part: Part) -> None:
        """Give a part by days that has no rows a file that holds its columns."""
        rows.drop("trip_date").limit(0).write.parquet(f"{self.root}/{part.table}/{UNDATED}/part={part.value}")

    def write_each(self, rows: DataFrame, table: str, name: str, names: list[str]) -> list[Part]:
        """Write a part for each of the values `names` of the column `name`, all in one go."""
        token = uuid.uuid4().hex[:10]
        parts = [self._new(table, x, f"part=at-{x}-{token}") for x in names]
        placed = rows.withColumn("part", F.concat(F.lit("at-"), F.col(name), F.lit(f"-{token}"))).drop(name)
        placed.repartition(min(16, max(1, len(names))), "part").write.mode("append").parquet(f"{self.root}/{table}", partitionBy=["part"])
        return parts

    def commit(self, spark: SparkSession, parts: Iterable[Part], before: dict[str, dict[str, Part]]) -> None:
        """Add the parts, in place of those with the same names in `before`, the state that they follow from."""
        parts = list(parts)
        rows = [(p.table, p.name, p.folder, time.time_ns()) for p in parts]
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        for part in parts:
            if old := before.get(part.table, {}).get(part.name):
                versions.superseded(self.path(old))

    def recorded(self, spark: SparkSession) -> list[Part]:
        """Every part ever recorded, oldest first."""
        try:
            rows = spark.read.schema(LOG_SCHEMA).parquet(self.log_path).collect()
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted((Part(*r) for r in rows), key=lambda p: p.at)

    def current(self, spark: SparkSession) -> dict[str, dict[str, Part]]:
        """Per table, the parts that make it up, by name."""
        return current_parts(self.recorded(spark))

    def read(self, spark: SparkSession, parts: Iterable[Part]) -> DataFrame:
        """The rows of some parts of one table."""
        parts = list(parts)
        if "*" not in parts[0].folder:
            return spark.read.parquet(*[self.path(p) for p in parts])
        rows = spark.read.parquet(f"{self.root}/{parts[0].table}")
        return rows.where(F.col("part").isin([p.value for p in parts])).drop("part")

    def query(self, parts: Iterable[Part]) -> str:
        """SQL for the same rows: over the parts' folders, or over a table by days, of which it chooses the parts."""
        parts = list(parts)
        table = f"{self.root}/{parts[0].table}"
        if "*" not in parts[0].folder:
            return f"SELECT * FROM parquet.`{table}/{{{','.join(p.folder for p in parts)}}}`"
        chosen = ", ".join(f"'{p.value}'" for p in parts)
        return f"SELECT * EXCEPT (part) FROM parquet.`{table}` WHERE part IN ({chosen})"

    def retire(self, spark: SparkSession) -> None:
        """Note that no table uses these parts any more."""
        for parts in self.current(spark).values():
            for part in parts.values():
                versions.superseded(self.path(part))
