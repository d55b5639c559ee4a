"""The text operators applied to a folder of tables, one function per question."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlane.llm import (
    html_text,
    importance,
    jaccard_join,
    language_model,
    nearest,
    packing,
    quality_model,
    quality_rules,
    repeated_text,
    source_mix,
    toxicity,
    whitening,
)
from cartlane.sources.tables import read_input


def held_out(parts: int = 3, part: int = 1) -> Column:
    """One part of the documents, by a checksum of doc_id, whose labels only measure the model."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How fluent is each document? Its words' log-probabilities, summed and per word."""
    return language_model.score_documents(read_input(spark, tables, "documents"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are near copies of each other? Each document with its group."""
    return jaccard_join.near_duplicates(read_input(spark, tables, "documents"))


def repeated_text_removed(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats text found elsewhere, and what is left of it?"""
    kept = repeated_text.remove_repeats(read_input(spark, tables, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How good is each document, judged by a model of the labelled ones?"""
    docs, labels = (read_input(spark, tables, name) for name in ("documents", "labels"))
    model = quality_model.fit(docs, labels.where(~held_out()))
    return quality_model.score_quality(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents fail the quality rules or are outliers among their like?"""
    return quality_rules.judge_quality(read_input(spark, tables, "documents"))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How many words does a balanced mix take from each document?"""
    mix = source_mix.mix_sources(read_input(spark, tables, "documents"))
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """What is the main text of each web page?"""
    return html_text.extract_pages(read_input(spark, tables, "pages"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where does each piece of each document lie in the training sequences?"""
    return packing.pack_documents(read_input(spark, tables, "documents"), packing.default_vocabulary())


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Which five vectors score highest with every fiftieth vector?"""
    return nearest.nearest_by_product(read_input(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Where does each vector lie on the four main directions, each with unit variance?"""
    whitened = whitening.whiten_embeddings(read_input(spark, tables, "embeddings"))
    # Beyond a long, a deviation has no place in this column.
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely is each document toxic, judged by the labelled ones?"""
    docs, labels = (read_input(spark, tables, name) for name in ("documents", "labels"))
    unseen = held_out(4, 2)
    model = toxicity.fit(docs, labels.where(~unseen))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", F.coalesce(unseen, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents would a sample that reads like the benchmark texts take?"""
    docs, target = (read_input(spark, tables, name) for name in ("documents", "benchmark"))
    return importance.resample(docs, target)
