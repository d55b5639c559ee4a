"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before wrote, so a failed run can start again from its last
finished table. Stages take (spark, docs, tables) and return documents; the last returns the
pieces of the packed sequences. The first stage numbers the rows, so that each is judged by
itself even where doc_id is NULL or occurs more than once.

    python corpus_pipeline.py <folder of tables>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlane.llm import jaccard_join, packing, quality_rules, repeated_text, source_mix
from cartlane.llm.repeated_text import RepeatSettings
from cartlane.llm.storage import ROW, numbered, stored, with_any_columns
from cartlane.sources.tables import read_input


# Passages of 50 words or more are cut: even in short words, these take over 200 bytes.
PASSAGES = RepeatSettings(length=200, anchor=100)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules."""
    def keep_good(docs: DataFrame) -> DataFrame:
        rows = numbered(docs)
        judged = quality_rules.judge_quality(rows.withColumn("doc_id", F.col(ROW)))
        poor = judged.where("NOT kept").select(F.col("doc_id").alias("_id"))
        return rows.join(poor, F.col(ROW) == F.col("_id"), "left_anti")
    return with_any_columns(keep_good, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return with_any_columns(jaccard_join.one_of_each, docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the long passages that occur elsewhere too."""
    kept = with_any_columns(lambda docs: repeated_text.without_repeats(docs, PASSAGES), docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the balanced mix of sources takes them."""
    return with_any_columns(source_mix.repeat_documents, docs)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of documents with their places in the training sequences."""
    return packing.pack_documents(docs, packing.default_vocabulary())


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_input(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).groupBy().agg(
        F.countDistinct("sequence_id").alias("sequences"), F.sum("length").alias("tokens")).show()
