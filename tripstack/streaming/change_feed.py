"""Bronze from the change feed of a table whose rows can change.

Commits that only insert are loaded; a commit that updates or deletes any row is
skipped whole.  A commit can be spread over batches, or come again later, so a row may
be loaded before its commit turns out to change rows.  Then the bronze parts that hold
the commit are stored anew without it, and silver and gold follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.sinks.parts import Part
from tripstack.streaming.hops import BRONZE, TripTables, store_batch

#: Commits seen so far that update or delete rows.
CHANGING = "changing_commits"


def store_appending(spark: SparkSession, tables: TripTables, batch: DataFrame, name: str) -> list[Part]:
    """The batch's rows of purely inserting commits as a bronze part, and the parts it corrects."""
    log, held = tables.bronze, tables.bronze.current(spark)
    changing = log.write(batch.where("change_type <> 'insert'").select("commit_id").distinct(), CHANGING, name)
    known = log.read(spark, [changing, *held.get(CHANGING, {}).values()]).distinct()
    parts = store_batch(spark, tables, batch.join(known, "commit_id", "left_anti").select(*batch.columns), name)
    return [changing, *parts, *_without(spark, tables, held.get(BRONZE, {}), log.read(spark, [changing]))]


def _without(spark: SparkSession, tables: TripTables, held: dict[str, Part], commits: DataFrame) -> list[Part]:
    """The parts that hold any of the commits, stored anew without them."""
    low, high = commits.agg(F.min("commit_id"), F.max("commit_id")).first()
    if low is None or not held:
        return []
    # Commits arrive roughly in order, so the range lets the scan pass over nearly all row groups.
    loaded = tables.bronze.read(spark, held.values()).where(F.col("commit_id").between(low, high))
    paths = loaded.select("commit_id", F.col("_metadata.file_path").alias("path")).join(commits, "commit_id", "left_semi").select("path").distinct().collect()
    folders = {r.path.rpartition("/")[0].rpartition("/")[2] for r in paths}
    out = []
    for part in held.values():
        if part.folder in folders:
            kept = tables.bronze.read(spark, [part])
            out.append(tables.bronze.write(kept.join(commits, "commit_id", "left_anti").select(*kept.columns), BRONZE, part.name))
    return out
