"""Intermediate tables in the session's shared folder.

An operator that reads a result several times writes it once and reads it back, which
also cuts the lineage: a lost executor costs the tasks it ran, not the whole plan.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlane.sources.workspace import Workspace


# Number of a row, for tables whose doc_id may be NULL or occur more than once. The mark tells it
# from a column of the same name that came with the table.
ROW = "_row"
MARK = {"numbers": "rows"}

DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet under the session's workspace and read it back.

    Later reads need only the table, so the write's shuffle files go as soon as it ends.
    """
    spark = df.sparkSession
    path = Workspace.fresh(spark, "llm").path(name)
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def bitmap(places: DataFrame, words: int) -> np.ndarray:
    """A map of `words` 64-bit words in which the bits numbered in column `place` are set."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int"))
    table = places.groupBy(F.floor(F.col("place") / 64).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(words, np.uint64)
    bits[table.column("word").to_numpy()] = table.column("bits").to_numpy().view(np.uint64)
    return bits


def is_set(bits: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Whether each place's bit is set in a bitmap."""
    return (bits[place // 64] >> (place % 64).astype(np.uint64)) & np.uint64(1) == 1


def numbered(docs: DataFrame) -> DataFrame:
    """`docs` with a number per row that every later read gives again; numbered rows keep theirs."""
    if is_numbered(docs):
        return docs
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id().alias(ROW, metadata=MARK)), "numbered")


def is_numbered(docs: DataFrame) -> bool:
    return ROW in docs.columns and docs.schema[ROW].metadata == MARK


def with_any_columns(step: Callable[[DataFrame], DataFrame], docs: DataFrame) -> DataFrame:
    """Apply a step that keeps documents' columns to a table with further columns of any name.

    The further columns travel as one, so none can clash with a name that the step uses itself.
    """
    known = [c for c in docs.columns if c in DOCUMENT or (c == ROW and is_numbered(docs))]
    further = [c for c in docs.columns if c not in known]
    if not further:
        return step(docs)
    done = step(docs.select(*known, F.struct(*[F.col(f"`{c}`") for c in further]).alias("further")))
    return done.select(*[F.col("further")[c].alias(c) if c in further else F.col(c)
                         for c in [*docs.columns, *(c for c in done.columns if c == ROW and c not in docs.columns)]
                         if c in further or c in done.columns])
