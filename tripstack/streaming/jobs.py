"""Streaming jobs beyond the layer hops.

dedup         pass on only the first delivery of each trip, forever
changes       apply the change feed as upserts (merge on read)
append-only   forward only commits that purely insert
enrich        label silver trips with vendor names, lookup re-read per batch
daily totals  running per-day trips and revenue, late rows included
hourly        watermarked hourly counts per zip, each hour final once
landing       new CSV files parsed with a declared schema, rejects quarantined
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.functions import any_nan, exact, nan_where, round_half_up, trip_date
from tripstack.operators import changes, lookups
from tripstack.plans import layers
from tripstack.schema import CHANGE_LOG_TYPES, struct_type
from tripstack.sources import landing
from tripstack.streaming.batches import BatchTable, start_batches


def start_dedup(stream: DataFrame, out: BatchTable, checkpoint: str, trigger: dict):
    """Append each trip's first delivery (smallest landed_at) to `out`.

    Within a batch the earliest copy wins; trips already stored by an earlier
    batch are dropped, so re-deliveries are never passed on, however late.
    The stored first deliveries double as the set of seen trip ids.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        firsts = changes.earliest_per_key(batch, "trip_id", "landed_at")
        seen = out.read(batch.sparkSession, before=batch_id)
        if seen is not None:
            firsts = firsts.join(seen.select("trip_id"), "trip_id", "left_anti")
        out.write(firsts, batch_id)

    return start_batches(stream, handle, checkpoint, trigger)


def start_change_feed(stream: DataFrame, out: BatchTable, checkpoint: str, trigger: dict):
    """Store each batch's last change per trip; state is merged on read.

    Deliver each commit in one file so a commit never spans batches.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        out.write(changes.latest_per_key(batch.dropDuplicates(), "trip_id", "commit_id"), batch_id)

    return start_batches(stream, handle, checkpoint, trigger)


def current_trips(spark: SparkSession, start: DataFrame, out: BatchTable) -> DataFrame:
    """Current-trips table: start rows with every stored change applied."""
    stored = out.read(spark)
    if stored is None:
        empty = spark.createDataFrame([], struct_type(CHANGE_LOG_TYPES))
        return changes.apply_changes(start, empty)
    return changes.apply_changes(start, stored.drop("batch_id"))


def start_append_only(stream: DataFrame, out: BatchTable, changing: BatchTable, checkpoint: str, trigger: dict):
    """Store the rows of every batch, and in `changing` the commits that updated or deleted any.

    A commit can be spread over batches or be delivered again, so whether it only
    inserts is known only from all batches: read the feed with `append_only_rows`.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        changing.write(batch.where("change_type <> 'insert'").select("commit_id").distinct(), batch_id)
        out.write(changes.append_only_commits(batch), batch_id)

    return start_batches(stream, handle, checkpoint, trigger)


def append_only_rows(spark: SparkSession, out: BatchTable, changing: BatchTable) -> DataFrame:
    """The stored rows of commits that, over all batches so far, only insert."""
    return out.rows(spark).join(changing.rows(spark).distinct(), "commit_id", "left_anti").select(*out.rows(spark).columns)


def start_enrich(silver_stream: DataFrame, vendors_table: str, out: BatchTable, checkpoint: str, trigger: dict):
    """Silver trips with vendor names; the lookup table is looked up again for every batch,
    so a refreshed vendor table is picked up by the next batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        vendors = batch.sparkSession.table(vendors_table)
        out.write(lookups.enrich_trips(batch, vendors), batch_id)

    return start_batches(silver_stream, handle, checkpoint, trigger)


def start_daily_totals(silver_stream: DataFrame, out: BatchTable, checkpoint: str, trigger: dict):
    """Running trips and exact revenue per pickup day, no watermark.

    Spark keeps one state row per day; each batch emits the days it changed
    (update mode), stored per batch; readers take each day's latest row.
    """
    totals = (
        silver_stream.withColumn("trip_date", trip_date("tpep_pickup_datetime"))
        .groupBy("trip_date")
        .agg(F.count(F.lit(1)).alias("total_trips"), F.sum(exact("fare_amount")).alias("fare"), any_nan("fare_amount").alias("nan"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        out.write(batch, batch_id)

    writer = totals.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**trigger).start()


def daily_totals(spark: SparkSession, out: BatchTable) -> DataFrame:
    latest = changes.latest_per_key(out.read(spark).select("trip_date", "batch_id", "total_trips", "fare", "nan"), "trip_date", "batch_id")
    return latest.select("trip_date", "total_trips", nan_where("nan", round_half_up("fare")).alias("total_fare_revenue"))


def hourly_zip_counts(silver_stream: DataFrame, delay: str = "1 day") -> DataFrame:
    """Hourly trips per pickup zip; an hour is emitted once the watermark
    (latest pickup seen minus `delay`) passes its end, and rows older than
    the watermark are dropped.

    Watermarks need a zoned timestamp, so the wall-clock pickup is mapped to
    the instant with the same UTC reading; hour windows are UTC-aligned, so
    they are exactly the wall-clock hours, and their starts map back.
    """
    event = F.timestamp_seconds(F.unix_timestamp("tpep_pickup_datetime"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    start_ntz = epoch + F.make_dt_interval(secs=F.unix_seconds(F.col("window.start")).cast("decimal(18,6)"))
    return (
        silver_stream.withColumn("event_time", event)
        .withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 hour"), "pickup_zip")
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(start_ntz.alias("pickup_hour"), "pickup_zip", "trips")
    )


def start_landing_ingest(
    spark: SparkSession, folder: str, accepted: BatchTable, rejected: BatchTable, checkpoint: str, trigger: dict
):
    """Parse each new CSV file once: accepted rows and quarantined lines per batch."""
    stream = landing.raw_lines(spark, folder, stream=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = landing.parse_lines(landing.numbered_lines(batch)).persist()
        accepted.write(landing.accepted_rows(parsed), batch_id)
        rejected.write(landing.quarantined_rows(parsed), batch_id)
        parsed.unpersist()

    return start_batches(stream, handle, checkpoint, trigger)


def silver_of(stream: DataFrame) -> DataFrame:
    """Silver rows of a source stream (duration added, drop rules applied)."""
    return layers.silver_trips(stream)
