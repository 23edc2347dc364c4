"""Removal of boilerplate: lines that stand on many distinct sites."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstack.llm.arrays import slabs
from tripstack.llm.storage import stored

#: Sketches have 2^10 registers: a relative error of about 3 percent.
SKETCH_BITS = 10
#: Estimates this close to the threshold, as a part of it, are counted exactly.
MARGIN = 0.15


def _line_rows(docs: DataFrame) -> DataFrame:
    """Each line that is not blank: its document, site, number and the hash of its trimmed text."""
    lines = docs.select("doc_id", F.col("source").alias("site"), F.posexplode(F.split("text", "\n")).alias("number", "line"))
    trimmed = lines.withColumn("line", F.trim(F.regexp_replace("line", "[\r\t]", " "))).where("line <> ''")
    return trimmed.select("doc_id", "site", "number", F.xxhash64("line").alias("line"))


def spread_lines(docs: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of the lines that stand on at least `min_sites` distinct sites, with their first place.

    One sketch of sites per line is merged by aggregation, so the copies of a
    frequent line are combined before they move.  Where the estimate is near the
    threshold, the line's sites are counted exactly.
    """
    rows = _line_rows(docs)
    sketched = rows.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
        F.min(F.struct("doc_id", "number")).alias("first"),
    ).where(F.col("sites") >= min_sites * (1 - MARGIN)).transform(stored)
    near = sketched.where(F.col("sites") <= min_sites * (1 + MARGIN))
    counted = rows.join(near.select(F.bitwise_not("line").alias("turned")), F.bitwise_not("line") == F.col("turned")).groupBy("line").agg(F.count_distinct("site").alias("exact")).where(F.col("exact") >= min_sites)
    sure = sketched.where(F.col("sites") > min_sites * (1 + MARGIN))
    return sure.union(near.join(counted, "line", "left_semi").select(sketched.columns)).select("line", "first")


def _without_lines(batches: Iterator[pa.RecordBatch], counts: bool) -> Iterator[pa.RecordBatch]:
    for batch in slabs(batches):
        texts, totals, removed = [], [], []
        for text, numbers in zip(batch.column("text").to_pylist(), batch.column("_lines_removed").to_pylist()):
            lines = [] if text is None else text.split("\n")
            gone = set(numbers or ())
            texts.append("\n".join(x for i, x in enumerate(lines) if i not in gone) if gone and lines else text)
            totals.append(len(lines))
            removed.append(sum(x < len(lines) for x in gone))
        out = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string())).drop_columns(["_lines_removed"])
        yield out.append_column("n_lines", pa.array(totals, pa.int64())).append_column("n_removed", pa.array(removed, pa.int64())) if counts else out


def remove_boilerplate(docs: DataFrame, min_sites: int = 10, counts: bool = False) -> DataFrame:
    """The documents without the lines that stand on at least `min_sites` distinct sites.

    `source` is the site.  The first occurrence of such a line, by `doc_id` and line
    number, stays, so no content vanishes from the corpus; all others go.  Blank
    lines stay, and lines are compared without white space at their ends.

    Takes `doc_id`, `text` and `source` and returns all columns with the shortened
    `text`; with `counts` also `n_lines` and `n_removed`, in place of columns of these names.  A null source is no site.
    A null text stays null.  A row with a null `doc_id` counts for the spread but is
    not changed.  Rows that repeat a `doc_id` are taken for copies of one document.
    """
    if counts:
        docs = docs.drop("n_lines", "n_removed")
    spread = spread_lines(docs, min_sites)
    turned = spread.select(F.bitwise_not("line").alias("turned"), "first")
    rows = _line_rows(docs)
    again = rows.join(turned, F.bitwise_not(rows["line"]) == turned["turned"]).where(F.struct("doc_id", "number") != F.col("first"))
    removed = again.groupBy(F.col("doc_id").alias("_lines_doc")).agg(F.collect_set("number").alias("_lines_removed"))
    joined = docs.join(removed, docs["doc_id"] == removed["_lines_doc"], "left").drop("_lines_doc")
    schema = docs.schema
    if counts:
        schema = docs.select("*", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_removed")).schema
    return joined.mapInArrow(lambda batches: _without_lines(batches, counts), schema)
