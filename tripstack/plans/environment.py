"""Where an environment keeps its tables, checkpoints and catalog schema.

Stored tables and stream checkpoints live under the shared folder that the
cluster names in `spark.checkpoint.dir`; each environment (dev, staging,
prod) has its own folder and its own catalog schema, so environments never
share tables or checkpoints.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

ENVIRONMENTS = ("dev", "staging", "prod")


def shared_root(spark: SparkSession) -> str:
    """The shared storage folder the cluster names.

    `spark.checkpoint.dir` first (or the checkpoint folder set on the
    context); without one, the catalog's warehouse folder, which is where the
    cluster keeps its tables anyway.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if not warehouse:
        raise RuntimeError("neither spark.checkpoint.dir nor spark.sql.warehouse.dir is set")
    return os.path.join(warehouse, "_tripstack")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the context a checkpoint folder under the shared root if it has none,
    so `DataFrame.checkpoint()` writes to shared storage."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(shared_root(spark), "checkpoints"))


@dataclass(frozen=True)
class Environment:
    """One deployment: a catalog schema and a storage folder.

    `schema` is prefixed with the environment name.  `root` holds one folder
    per table and one checkpoint folder per stream hop.
    """

    name: str
    root: str
    schema: str

    @classmethod
    def create(cls, spark: SparkSession, name: str = "dev", root: str | None = None, schema: str | None = None) -> "Environment":
        if name not in ENVIRONMENTS:
            raise ValueError(f"environment must be one of {ENVIRONMENTS}, not {name!r}")
        base = root or os.path.join(shared_root(spark), "tripstack")
        schema = schema or f"{name}_nyctaxi"
        return cls(name, os.path.join(base, schema), schema)

    @classmethod
    def scratch(cls, spark: SparkSession, name: str = "dev") -> "Environment":
        """A fresh, empty environment for one run of a report job."""
        token = uuid.uuid4().hex[:10]
        return cls.create(spark, name, schema=f"{name}_nyctaxi_{token}")

    def table(self, name: str) -> str:
        return f"`{self.schema}`.`{name}`"

    def data_dir(self, name: str, version: str = "v0") -> str:
        return os.path.join(self.root, "tables", name, version)

    def checkpoint_dir(self, name: str, version: str = "v0") -> str:
        return os.path.join(self.root, "checkpoints", name, version)

    def ensure_schema(self, spark: SparkSession) -> None:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{self.schema}` LOCATION '{os.path.join(self.root, 'schema')}'")
