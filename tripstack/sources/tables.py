"""Batch and streaming reads of the source tables.

Source tables are Parquet, one dataset per name under a source directory
(`<dir>/<name>.parquet`, a file or a folder).  Streams read the same dataset
with its schema fixed up front, so no inference runs per micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TRIP_RECORDS = "trip_records"
TRIP_CHANGE_LOG = "trip_change_log"
TRIP_CSV_LINES = "trip_csv_lines"
VENDOR_MASTER = "vendor_master"
ZIP_ZONES = "zip_zones"
VENDOR_HISTORY = "vendor_history"
#: Bytes of source files that a stream takes in one batch; a batch holds one file at least.
BYTES_PER_BATCH = 256 << 30


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The whole current contents of a source table."""
    return spark.read.parquet(table_path(source_dir, name))


def stream_table(spark: SparkSession, source_dir: str, name: str, batch_bytes: int = BYTES_PER_BATCH) -> DataFrame:
    """A source table as an append-only stream: existing files, then new ones.

    Each new file is one delivery; files are picked up in arrival order, about
    `batch_bytes` at a time, so a first run over a large table takes many batches.  A
    file stream needs a directory.  When the table is a single Parquet file,
    the stream watches its directory with a glob that matches that file only;
    when it is a folder, every Parquet file added to it is a new delivery.
    """
    path = table_path(source_dir, name)
    folder = not _is_single_file(spark, path)
    schema = spark.read.option("recursiveFileLookup", folder).parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if folder:
        return reader.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").parquet(path)
    parent, _, base = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", base).parquet(parent or ".")


def _is_single_file(spark: SparkSession, path: str) -> bool:
    """True when `path` names one file rather than a folder, on any file system that Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isFile()


def stream_catalog_table(spark: SparkSession, table_name: str) -> DataFrame:
    """A catalog table as a stream (`readStream.table`): existing rows, then appends.

    Defining the stream raises AnalysisException at once when the table is
    missing or unreadable, which is what the CSV fallback catches.  Formats that
    record changes skip the commits that update or delete rows.
    """
    return spark.readStream.option("skipChangeCommits", True).option("maxBytesPerTrigger", BYTES_PER_BATCH).table(table_name)
