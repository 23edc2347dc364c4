"""The operators of this package applied to whole tables; each takes (spark, folder of Parquet tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.llm import embeddings, language, lines, mixing, packing, simhash, substrings, tokens, toxicity, vector_codes, winnowing

#: Weights given to the sources in turn.
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def substring_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: words, words that repeat 50 words of an earlier one, checksum of the rest."""
    return substrings.remove_repeats(_documents(spark, source_dir), window=50, digest=True).withColumnRenamed("kept", "kept_sha256")


def embedding_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vector: links to others of its label at cosine 0.98 or more, and its group."""
    return embeddings.near_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"), threshold=0.98)


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it has over 512 tokens."""
    return tokens.count_tokens(_documents(spark, source_dir), _tokenizer(), limit=512)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return packing.pack(_documents(spark, source_dir), _tokenizer(), capacity=2048, end=0)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: the words that a mix of one and a half times the corpus takes from it."""
    return mixing.mix(_documents(spark, source_dir), SOURCE_WEIGHTS, share=1.5, most=2.0)


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its fingerprint and the group of near-duplicates that it belongs to."""
    found = simhash.near_duplicates(_documents(spark, source_dir), shingle=4, max_distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def boilerplate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without lines that stand on ten or more sources, with counts of its lines."""
    found = lines.remove_boilerplate(_documents(spark, source_dir), min_sites=10, counts=True)
    return found.select("doc_id", "n_lines", "n_removed", "text")


def fingerprint_resistance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its fingerprint, that of an edited copy, and their likeness."""
    return winnowing.edit_resistance(_documents(spark, source_dir))


def held_out() -> Column:
    """A third of the documents, chosen by checksum, from which no language is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: the language predicted from its text, and whether it was held out of training."""
    docs = _documents(spark, source_dir)
    found = language.identify(docs, language.train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def compressed_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vector: its code of four codebook entries, and what the code loses."""
    return vector_codes.compress(spark.read.parquet(f"{source_dir}/embeddings.parquet"), parts=4, size=256, rounds=4)


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: how likely its text is toxic, learned from four fifths of the labels, and whether it was held out."""
    docs = _documents(spark, source_dir)
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~apart)
    found = toxicity.score(docs, toxicity.train(docs, labels))
    return found.select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
