"""The CSV landing folder: reading, header checks and schema-enforced parsing.

Landing files carry a header line and comma-separated fields, some quoted.
Lines are handled as rows `(file_name, line_no, line)`: read from a folder
(in blocks, so that one large file is read by many tasks) or given as a table.  Parsing
is plain column expressions (regular expressions, array functions and
`try_cast`), so it runs in the JVM and scales with the number of lines.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstack.schema import CSV_COLUMN_TYPES, CSV_HEADER_COLUMNS, CSV_TO_SOURCE_NAMES
from tripstack.sources.tables import BYTES_PER_BATCH

# A field (quoted with "" escapes, or unquoted) followed by its comma.  \G
# anchors each field at the end of the previous one and the possessive
# quantifiers never backtrack, so splitting is linear in the line length.
FIELD_PATTERN = '\\G("(?:[^"]|"")*+"|[^,"]*+),'
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A URI scheme and authority ("file:", "hdfs://host:port"), stripped before comparing paths.
URI_PREFIX = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"


def strip_cr(c: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(c, "\r$", "")


def raw_lines(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """The lines of every CSV file under `folder` (batch or stream), each with its file and the block that it starts in.

    Large files are split into blocks that are read by different tasks.  `file_name`
    is the path relative to `folder`.  `numbered_lines` puts the lines in order.
    """
    reader = spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH) if stream else spark.read
    files = reader.format("text").option("lineSep", "\n").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(folder)
    prefix = re.sub(URI_PREFIX, "", folder).rstrip("/") + "/"
    name = F.regexp_replace(F.regexp_replace("_metadata.file_path", URI_PREFIX, ""), "^" + _regex_quote(prefix), "")
    return files.select(name.alias("file_name"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


def numbered_lines(raw: DataFrame) -> DataFrame:
    """`raw_lines` with their line numbers and their file's header (line 1, carriage return removed).

    A task meets the lines of a block in order, so a line's place in its block follows
    from a running number, and the lines before the block from a sum over the file's
    earlier blocks.  Only one row per block is shuffled; the lines stay where they are.
    """
    rows = raw.withColumn("row", F.monotonically_increasing_id())
    blocks = rows.groupBy("file_name", "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("lines"), F.min_by("line", "row").alias("head"))
    earlier = Window.partitionBy("file_name").orderBy("block")
    places = blocks.select(
        "file_name", "block", "first",
        F.coalesce(F.sum("lines").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        strip_cr(F.first("head").over(earlier)).alias("header"),
    )
    number = (F.col("row") - F.col("first") + F.col("before") + 1).cast("int")
    return rows.join(places, ["file_name", "block"]).select("file_name", number.alias("line_no"), "line", "header")


def lines_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered lines, with their headers, of every CSV file under `folder`."""
    return numbered_lines(raw_lines(spark, folder))


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch not in "/_" else ch for ch in s)


def with_headers(lines: DataFrame) -> DataFrame:
    """Attach each file's header line (line 1, carriage return removed)."""
    headers = lines.filter(F.col("line_no") == 1).select("file_name", strip_cr(F.col("line")).alias("header"))
    return lines.join(headers, "file_name", "left")


def _is_blank(c: Column) -> Column:
    return F.regexp_like(c, F.lit(r"^\s*$"))


def header_drift(lines: DataFrame, expected=CSV_HEADER_COLUMNS) -> DataFrame:
    """Per file: header size, missing and unexpected column names, CRLF style, data lines."""
    want = F.array(*[F.lit(c) for c in expected])
    stripped = strip_cr(F.col("line"))
    per_file = with_headers(lines).groupBy("file_name").agg(
        F.max("header").alias("header"),
        F.max(F.when(F.col("line_no") == 1, F.col("line").endswith("\r"))).alias("crlf"),
        F.count_if((F.col("line_no") != 1) & ~_is_blank(stripped) & (stripped != F.coalesce(F.col("header"), F.lit("\u0000")))).alias("data_lines"),
    )
    fields = F.split("header", ",", -1)
    return per_file.select(
        "file_name",
        F.size(fields).cast("int").alias("header_columns"),
        F.array_except(want, fields).alias("missing_columns"),
        F.filter(fields, lambda f: ~F.array_contains(want, f)).alias("unexpected_columns"),
        F.coalesce("crlf", F.lit(False)).alias("crlf"),
        "data_lines",
    )


def _unquote(f: Column) -> Column:
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    return F.when(quoted, F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')).otherwise(f)


def _parse_value(raw: Column, kind: str) -> tuple[Column, Column]:
    """(typed value, is-bad flag) for one raw field; empty is null, not bad."""
    empty = raw.isNull() | (raw == "")
    if kind in ("bigint", "int"):
        value = F.when(F.regexp_like(raw, F.lit(INTEGER_PATTERN)), raw.try_cast(kind))
    elif kind == "double":
        value = F.when(F.regexp_like(raw, F.lit(DECIMAL_PATTERN)), raw.try_cast("double"))
    elif kind == "timestamp_ntz":
        value = F.when(F.regexp_like(raw, F.lit(TIMESTAMP_PATTERN)), F.regexp_replace(raw, "T", " ").try_cast("timestamp_ntz"))
    else:
        value = raw
    typed = F.when(~empty, value).cast(kind)
    return typed, ~empty & value.isNull()


def parse_lines(lines_with_headers: DataFrame, columns=CSV_HEADER_COLUMNS) -> DataFrame:
    """Classify every line as 'skipped', 'accepted' or 'rejected', with typed values.

    Skipped: the header line, blank lines and repeats of the header.  A line
    is accepted when it has as many fields as its header and every non-empty
    field parses for its column; columns absent from the header are null.
    Rejected lines carry the first reason found.

    The work is staged (split once, pick and unquote each column's field
    once, then type it) so that no intermediate is recomputed per column, and
    every step is a code-generated expression (no lambda functions).
    """
    text = strip_cr(F.col("line"))
    split = lines_with_headers.select(
        "file_name",
        "line_no",
        "line",
        text.alias("text"),
        "header",
        F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(FIELD_PATTERN), 1).alias("raw_fields"),
        F.split("header", ",", -1).alias("header_fields"),
    )
    picked = split.select(
        "file_name",
        "line_no",
        "line",
        "text",
        "header",
        F.size("raw_fields").alias("n_fields"),
        F.size("header_fields").alias("n_header"),
        (F.concat_ws(",", "raw_fields") == F.col("text")).alias("well_quoted"),
        *[
            _unquote(F.get("raw_fields", F.array_position("header_fields", F.lit(name)).cast("int") - 1)).alias(f"_raw_{i}")
            for i, name in enumerate(columns)
        ],
    )
    parsed: dict[str, Column] = {}
    bad: list[Column] = []
    for i, name in enumerate(columns):
        value, is_bad = _parse_value(F.col(f"_raw_{i}"), CSV_COLUMN_TYPES[name])
        parsed[name] = value
        bad.append(F.when(is_bad, F.lit(f"bad_value:{name}")))
    skipped = (F.col("line_no") == 1) | _is_blank(F.col("text")) | (F.col("text") == F.col("header"))
    reason = (
        F.when(F.col("header").isNull(), F.lit("no_header"))
        .when(~F.col("well_quoted"), F.lit("unbalanced_quotes"))
        .when(F.col("n_fields") != F.col("n_header"), F.lit("field_count"))
        .otherwise(F.coalesce(*bad))
    )
    status = F.when(skipped, F.lit("skipped")).when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    # One generated row per line: a later filter on `status` stays above the
    # generator instead of being inlined (and re-evaluated) per column.
    row = F.struct(
        "file_name",
        "line_no",
        "line",
        status.alias("status"),
        F.when(~skipped, reason).alias("reason"),
        *[v.alias(k) for k, v in parsed.items()],
    )
    return picked.select(F.inline(F.array(row)))


def accepted_rows(parsed: DataFrame, columns=CSV_HEADER_COLUMNS) -> DataFrame:
    return parsed.filter(F.col("status") == "accepted").select("file_name", "line_no", *columns)


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("status") == "rejected").select("file_name", "line_no", F.col("line").alias("text"), "reason")


def as_trip_rows(accepted: DataFrame) -> DataFrame:
    """Accepted CSV rows under the trip source's column names; landed_at is unknown (null)."""
    out = accepted.drop("file_name", "line_no")
    for old, new in CSV_TO_SOURCE_NAMES.items():
        out = out.withColumnRenamed(old, new)
    return out.withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))


def read_csv_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """The landing folder through Spark's CSV reader: header row, inferred types.

    Inference costs an extra pass over the files and reads zero-padded zips
    as numbers; `parse_lines` is the schema-enforced alternative.  The reader takes
    columns by place, so files whose headers differ in more than columns missing at
    the end are an error.
    """
    rows = raw_lines(spark, folder).where("block = 0").withColumn("row", F.monotonically_increasing_id())
    heads = rows.groupBy("file_name").agg(strip_cr(F.min_by("line", "row")).alias("header")).select("header").distinct().collect()
    headers = sorted((r.header.split(",") for r in heads), key=len)
    for shorter, longer in zip(headers, headers[1:]):
        if longer[: len(shorter)] != shorter:
            raise ValueError(f"landing files name their columns differently: {','.join(shorter)} and {','.join(longer)}")
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .csv(folder)
    )
