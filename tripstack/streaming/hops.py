"""The streaming hops of the trip branch: source -> bronze -> silver -> gold.

Two queries, each with its own progress.  The first stores every batch of the source
as a part of bronze.  The second reads the log of bronze parts and derives from each
new one its silver rows, quarantined rows, rule counts and partial sums, which appear
together.  So silver can stop, start again and catch up while bronze goes on.

A bronze part that is replaced is derived again, and what was derived from a dropped
part is dropped: silver always follows from the bronze parts there are.  Gold is kept
by pickup day: only days whose partial sums changed are computed and stored again.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripstack.functions import trip_date
from tripstack.operators import summaries
from tripstack.operators.quality import TRIP_RULES, failing_any
from tripstack.plans import layers
from tripstack.plans.environment import Environment
from tripstack.sinks.parts import LOG_SCHEMA, Part, PartLog, current_parts, together
from tripstack.sinks.tables import publish
from tripstack.streaming.metrics import METRICS, rule_counts

BRONZE = "bronze_nyctaxi_trips"
SILVER = "silver_nyctaxi_trips"
QUARANTINE = "silver_nyctaxi_trips_quarantine"
GOLD_REVENUE = "gold_integrated_revenue"
GOLD_DAILY = "gold_daily_trip_summary"
#: Partial sums per batch, pickup day and zip.
PIECES = "gold_pieces"
#: Pickup days marked with the time at which their partial sums last changed.
DAYS = "changed_days"
DERIVED = (SILVER, QUARANTINE, METRICS, PIECES)
GOLD_BUILDS = {GOLD_REVENUE: summaries.merged_revenue, GOLD_DAILY: summaries.merged_daily_summary}
DOMAINS = {BRONZE: ("bronze", "trips"), SILVER: ("silver", "trips"), QUARANTINE: ("silver", "trips"), GOLD_REVENUE: ("gold", "finance"), GOLD_DAILY: ("gold", "operations")}
#: Bronze parts that silver takes in one step when it catches up.
PARTS_PER_STEP = 16
NO_DAY = "none"


@dataclass(frozen=True)
class TripTables:
    """The trip tables of an environment: one generation of them, fed by one source."""

    env: Environment
    generation: str = "v0"
    origin: str | None = None

    @property
    def root(self) -> str:
        return os.path.join(self.env.root, "trips", self.generation)

    @property
    def bronze(self) -> PartLog:
        return PartLog(self.root, "bronze")

    @property
    def derived(self) -> PartLog:
        return PartLog(self.root, "derived")

    def checkpoint(self, name: str) -> str:
        return self.env.checkpoint_dir(name, self.generation)

    @classmethod
    def new(cls, env: Environment, origin: str) -> TripTables:
        return cls(env, f"r_{uuid.uuid4().hex[:10]}", origin)

    @classmethod
    def in_use(cls, spark: SparkSession, env: Environment) -> TripTables:
        """The generation that was recorded last, whatever job chose it."""
        try:
            last = spark.read.parquet(_record_path(env)).orderBy(F.desc("at")).first()
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return cls(env)
        return cls(env, last.generation, last.origin)

    def use(self, spark: SparkSession) -> None:
        """Record this generation for all later jobs."""
        row = [(self.generation, self.origin, time.time_ns())]
        spark.createDataFrame(row, "generation string, origin string, at bigint").coalesce(1).write.mode("append").parquet(_record_path(self.env))

    def stored(self, spark: SparkSession, table: str) -> DataFrame:
        """All rows of one of the tables as they are now."""
        log = self.bronze if table == BRONZE else self.derived
        return log.read(spark, log.current(spark)[table].values())

    def retire(self, spark: SparkSession) -> None:
        """Let all parts of this generation expire."""
        self.bronze.retire(spark)
        self.derived.retire(spark)

    def publish(self, spark: SparkSession) -> None:
        """Point the catalog entries to the parts that there are now."""

        def show(table: str, query: str) -> None:
            publish(spark, self.env, table, f"{self.root}/{table}", *DOMAINS[table], ["trip_date"] if table == SILVER else [], query)

        current = [(log, *held) for log in (self.bronze, self.derived) for held in log.current(spark).items()]
        together(*[partial(show, table, log.query(parts.values())) for log, table, parts in current if table in DOMAINS and parts])


def _record_path(env: Environment) -> str:
    return env.data_dir("trip_tables", "log")


def store_batch(spark: SparkSession, tables: TripTables, batch: DataFrame, name: str) -> list[Part]:
    """Write the batch's bronze rows as a part."""
    return [tables.bronze.write(layers.bronze_trips(batch), BRONZE, name)]


def store_once(spark: SparkSession, tables: TripTables, batch: DataFrame, name: str, store: Callable = store_batch) -> None:
    """Add the batch to bronze, unless a batch of that name was ever added."""
    known = tables.bronze.recorded(spark)
    if all((p.table, p.name) != (BRONZE, name) for p in known):
        before = current_parts(known)
        tables.bronze.commit(spark, store(spark, tables, batch, name), before)


def start_bronze(source: DataFrame, tables: TripTables, trigger: dict, store: Callable = store_batch) -> StreamingQuery:
    """Store new source rows in bronze.  Each source has its own progress, and all add to the same table.

    A batch that was stored before a crash but not yet marked as done is passed over
    when it comes again.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        store_once(batch.sparkSession, tables, batch, f"{tables.origin}-{batch_id}", store)

    checkpoint = tables.checkpoint(f"bronze-{tables.origin}")
    return source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def _with_day(pieces: DataFrame) -> DataFrame:
    """Partial sums with their pickup day as text."""
    return pieces.withColumn("day", F.coalesce(F.col("trip_date").cast("string"), F.lit(NO_DAY)))


def _days(pieces: DataFrame) -> set[str]:
    """The pickup days of partial sums; the calendar bounds them."""
    return {r.day for r in _with_day(pieces).select("day").distinct().collect()}


def derive(spark: SparkSession, tables: TripTables, names: Iterable[str]) -> None:
    """Derive the named bronze parts anew, and drop what belongs to none."""
    log, sources = tables.derived, tables.bronze.current(spark)[BRONZE]
    before = log.current(spark)
    held = before.get(PIECES, {})
    gone = [name for name in held if name not in sources]
    for name in dict.fromkeys(names):
        if name not in sources:  # replaced by another part meanwhile
            continue
        stored = tables.bronze.read(spark, [sources[name]])
        rows = layers.silver_trips(stored).withColumn("trip_date", trip_date("tpep_pickup_datetime"))
        # Days are kept together in files of a good size, and a very large day is split.
        parts = silver, pieces, *_ = together(
            partial(log.write_days, rows.hint("rebalance", "trip_date"), SILVER, name),
            partial(log.write, summaries.partial_sums(rows, ["trip_date", "pickup_zip"]), PIECES, name),
            partial(log.write, failing_any(stored, TRIP_RULES), QUARANTINE, name),
            partial(log.write, rule_counts(stored, TRIP_RULES, SILVER), METRICS, name),
        )
        days = _days(log.read(spark, [pieces]))
        if not days:
            log.write_columns(rows, silver)
        if old := [held[x] for x in (name, *gone) if x in held]:
            days |= _days(log.read(spark, old))
        drops = [Part(table, x, None) for x in gone for table in DERIVED]
        log.commit(spark, [*parts, *drops, *[Part(DAYS, day, "") for day in sorted(days)]], before)
        gone = []


def start_silver(spark: SparkSession, tables: TripTables, trigger: dict, then: Callable[[SparkSession], None] | None = None) -> StreamingQuery:
    """Derive silver from bronze parts as they appear; `then` is called after each step."""
    # A pattern, because the stream may start before the first part is there.
    records = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", PARTS_PER_STEP).parquet(f"{tables.bronze.log_path}*")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = batch.where((F.col("table_name") == BRONZE) & F.col("folder").isNotNull()).orderBy("at").select("part").collect()
        if rows:
            derive(session, tables, [r.part for r in rows])
            if then:
                then(session)

    return records.writeStream.foreachBatch(handle).option("checkpointLocation", tables.checkpoint("silver")).trigger(**trigger).start()


def refresh_gold(spark: SparkSession, tables: TripTables) -> None:
    """Compute and store anew the gold rows of the days that changed since they were stored; other days stay as they are."""
    log, state = tables.derived, tables.derived.current(spark)
    changed, known = state.get(DAYS, {}), state.get(GOLD_REVENUE, {})
    days = [day for day, mark in changed.items() if day not in known or known[day].at < mark.at]
    if not days and known:
        return
    pieces = _with_day(log.read(spark, state[PIECES].values()))
    if len(days) < len(changed):
        pieces = pieces.where(F.col("day").isin(days))
    present = sorted(_days(pieces))
    parts = [Part(table, day, None) for day in days if day not in present for table in (DAYS, *GOLD_BUILDS)]

    def write(table: str, gold: DataFrame) -> list[Part]:
        return log.write_each(_with_day(gold), table, "day", present) if present else [log.write(gold, table, "empty")]

    for written in together(*[partial(write, table, build(pieces)) for table, build in GOLD_BUILDS.items()]):
        parts += written
    log.commit(spark, parts, state)
