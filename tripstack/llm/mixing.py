"""Mixing the sources of a corpus to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstack.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source whose hash keys are sorted together.
RANGE_DOCS = 4096


def word_count(text: Column) -> Column:
    """Words of a text, separated by white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Give the sources, by code point with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add `target`: each source's part of `share` times all sizes, by weight.

    No target exceeds `most` times its source's size; what is cut off goes to the
    others by weight, until none exceeds its bound.  That fixes one level per unit
    of weight: taking sources in the order in which they reach their bound, the
    level is what the full ones leave, divided by the weight of the rest.

    Works on one row per source: `source`, `source_size` and `weight`.
    """
    reach = F.col("source_size") * most / F.col("weight")
    order = Window.orderBy(reach, F.col("source").asc_nulls_first())
    everything = Window.partitionBy()
    full_before = F.coalesce(F.sum(F.col("source_size") * most).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - full_before) / weight_left
    ranked = sources.withColumns({"reach": reach, "level": level})
    common = F.max(F.when(F.col("level") <= F.col("reach"), F.col("level"))).over(everything)
    return ranked.withColumn("target", F.least(F.col("source_size") * most, F.coalesce(common, F.col("reach")) * F.col("weight"))).drop("reach", "level")


def mix(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """How many words of each document a mix takes to give every source its target.

    Each document gets a hash-random key.  A source's documents are cut into key
    ranges; sums over the ranges, then within each, give every document the number
    of its source's words before it.  A source is taken in full as often as its
    target allows; the next epoch ends in the document where the target is reached,
    so the words taken equal the target, rounded to whole words.  The order depends
    on `seed`, `doc_id` and the size alone, so reruns agree.

    Takes `doc_id`, `text` and `source`, ignoring other columns.  Returns per row
    `doc_id`, `size` (words), `source_size`, `target` (both of its source) and
    `taken` (words, repeats counted).  A null source is a source of its own.  Null
    and empty texts have no words, and none are taken.  Repeated rows count as
    documents of their own.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).withColumn("key", F.xxhash64(F.lit(seed), "doc_id", "size")).transform(stored)
    return _taken(sized, weights, share, most).select("doc_id", "size", "source_size", "target", "taken")


def _taken(sized: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Adds the targets and `taken` to rows with `source`, `size` and `key`."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    targets = source_targets(cycled_weights(totals, weights), share, most).withColumn("ranges", F.ceil(F.col("docs") / RANGE_DOCS)).drop("docs", "weight").withColumnRenamed("source", "_source")
    ranged = sized.join(targets, sized["source"].eqNullSafe(targets["_source"])).drop("_source")
    ranged = ranged.withColumn("range", F.floor((F.shiftrightunsigned("key", 11) / F.lit(2.0**53)) * F.col("ranges")))

    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    before = F.sum("range_size").over(Window.partitionBy("source").orderBy("range")) - F.col("range_size")
    starts = sums.select(F.col("source").alias("_source"), F.col("range").alias("_range"), before.alias("before"))
    placed = ranged.join(starts, ranged["source"].eqNullSafe(starts["_source"]) & (ranged["range"] == starts["_range"]))
    within = F.sum("size").over(Window.partitionBy("source", "range").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1))
    placed = placed.withColumn("before", F.col("before") + F.coalesce(within, F.lit(0)))
    goal = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(goal / F.greatest("source_size", F.lit(1)))).otherwise(0)
    last = F.least(F.col("size"), F.greatest(F.lit(0), goal - epochs * F.col("source_size") - F.col("before")))
    return placed.withColumn("taken", (epochs * F.col("size") + last).cast("long"))


def mixed_documents(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """The mix itself: documents repeated as often as they are taken, with their columns.

    The document in which a source reaches its target is cut after the last word
    taken, so that every source meets its budget exactly.  Equal rows are taken
    equally often.
    """
    named = {"_mix_size": word_count(F.col("text")), "_mix_text": F.xxhash64("text")}
    keyed = docs.withColumns(named)
    key = F.xxhash64(F.lit(seed), "doc_id", "_mix_size", "_mix_text")
    sized = keyed.select("doc_id", "source", F.col("_mix_size").alias("size"), key.alias("key")).transform(stored)
    chosen = _taken(sized, weights, share, most).where("taken > 0").select(F.col("key").alias("_mix_key"), F.col("taken").alias("_mix_taken")).dropDuplicates(["_mix_key"])
    joined = keyed.join(chosen, key == chosen["_mix_key"])
    copies = joined.withColumn("_mix_words", F.explode(F.expr("transform(sequence(0L, (_mix_taken - 1) div _mix_size), i -> least(_mix_size, _mix_taken - i * _mix_size))")))
    first_words = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)), F.lit(1), F.col("_mix_words").cast("int")), "")
    return copies.withColumn("text", F.when(F.col("_mix_words") < F.col("_mix_size"), first_words).otherwise(F.col("text"))).select(docs.columns)
