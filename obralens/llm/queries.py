"""Corpus jobs over a folder of ``<name>.parquet`` tables, one function for each.

Each reads a whole table, applies one operator of this package with production
parameters and returns one row for every document, vector or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obralens.llm import (
    embedding_neighbours, importance_resampling, line_frequency, line_windows, packing,
    piece_transducer, quality_model, sharding, simhash, token_counts, toxicity,
)
from obralens.llm.columns import held_out, read


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages of three lines or sentences or more that an earlier document or place holds."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return line_windows.drop_repeated_windows(docs)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether the quality rules keep it."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return line_frequency.apply_quality_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_words_left")


def uniform_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in eight uniformly shuffled shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shuffle_into_shards(docs, ["doc_id", "text_crc32"], 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies that it belongs to."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents").select("doc_id", "text"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of every embedding with others at a cosine of 0.95 or more, and the group they make."""
    return embedding_neighbours.near_duplicate_vectors(read(spark, tables_dir, "embeddings").select("vec_id", "embedding"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is good text, learnt from trusted documents and unlabelled ones."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", held_out("doc_id", 4, 2).alias("held_out"))
    trusted = read(spark, tables_dir, "labels").filter((F.col("quality") == 1) & ~held_out("doc_id", 4, 2))
    model = quality_model.train_quality(docs.filter("not held_out"), trusted)
    return quality_model.score_quality(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic, learnt from labelled documents outside one fold in three."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", held_out("doc_id", 3, 1).alias("held_out"))
    labels = read(spark, tables_dir, "labels").filter(~held_out("doc_id", 3, 1))
    model = toxicity.train_toxicity(docs, labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of documents in training sequences of 2048 tokens, similar documents near each other."""
    return packing.pack_documents(read(spark, tables_dir, "documents").select("doc_id", "text"))


def piece_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document and whether they decode to its text."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return piece_transducer.encode_pieces(docs).select("doc_id", "piece_ids", "round_trip")


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance score of every document against the benchmark texts, and the rank of the tenth that is drawn."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return importance_resampling.resample(docs, read(spark, tables_dir, "benchmark").select("text"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document and whether it exceeds a context of 4096 tokens."""
    return token_counts.count_tokens(read(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
