"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of the source tables).  All but the last
return the columns of `documents`; `run` writes each stage's result as Parquet
under the shared storage folder and hands the reread table to the next.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.llm import language, lines, mixing, packing, queries, simhash
from tripstack.plans.environment import shared_root


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents in no recognisable language, and keep those in several.

    Documents without an id are judged like all others.  If no document has a language
    to learn from, all with a letter are kept.
    """
    return language.recognised(docs, language.train(docs.where(~queries.held_out())))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove lines that stand on ten or more sources, all but their first occurrence."""
    return lines.remove_boilerplate(docs, min_sites=10).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take each source's share of one and a half times the corpus, repeating documents if needed."""
    mixed = mixing.mixed_documents(docs, queries.SOURCE_WEIGHTS, share=1.5, most=2.0)
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), capacity=2048, end=0)


STAGES = [
    ("language", identify_language),
    ("boilerplate lines", drop_boilerplate),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to `documents` and return the packed pieces."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
