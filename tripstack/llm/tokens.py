"""Token counts of documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstack.llm.arrays import slabs
from tripstack.llm.encoding import text_encoder


def _count_rows(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    encoder = text_encoder(tokenizer)
    for batch in slabs(batches):
        _, bounds = encoder.encode(batch.column("text"))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "n_bytes": pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64()),
            "n_tokens": np.diff(bounds),
        })


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it has over `limit` tokens.

    `tokenizer` is a byte-level `tokenizers` file that every executor can open.
    No begin, end or other special token is added; a special token's string inside
    a text is read as that token, as the library does by default.  Only counts
    leave the Arrow function.  Texts are encoded in batches of about equal bytes,
    and long ones in sections cut where no token can cross.

    Takes `doc_id` and `text`, ignoring other columns, and returns one row per
    input row, repeated ones too.  A null text counts as empty: no bytes, no tokens.
    """
    counted = docs.select("doc_id", "text").mapInArrow(partial(_count_rows, tokenizer=tokenizer), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
