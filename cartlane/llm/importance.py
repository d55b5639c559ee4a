"""Importance resampling: draw documents so that the sample reads like a target corpus.

Features are runs of words, hashed into buckets. A bucket's gain is the logarithm of how much
more often the target uses it than the documents do; a document's weight is the sum of its
features' gains. Adding Gumbel noise to the weights and taking the highest scores draws
documents without replacement, with chances in proportion to their weights' exponentials.

1. Counts per bucket are summed over both whole corpora. The resulting array of gains, whose
   size is the number of buckets, scores every text in one pass.
2. The k-th highest score is found by quickselect over the stored scores: a few random keys
   are the pivots of a round, exact counts of the rows above and at each pivot tell between
   which two the k-th lies, and the next round looks only there.
3. Only the winners are sorted, over all tasks, and numbered.

Defined cases: NULL and empty texts have no features and weight 0; a NULL doc_id draws its
noise like an empty one and comes last in ties; repeated rows are drawn one by one; extra
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlane.llm.batches import texts
from cartlane.llm.storage import stored

# Words are runs of digits, letters and anything beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


@dataclass(frozen=True)
class ResampleSettings:
    longest: int = 1           # words of the longest run that is a feature
    buckets: int = 10_000
    least_words: int = 20      # shorter documents are never drawn
    percent: int = 10          # of the others are drawn
    seed: int = 2024
    pivots: int = 32           # keys compared in one round of the selection


class Buckets(dict):
    """Bucket of each feature, remembered while the task's vocabulary stays small."""

    LIMIT = 400_000

    def __init__(self, count: int):
        super().__init__()
        self.count = count

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        self[feature] = value = crc32(feature) % self.count
        return value

    def of(self, text: bytes, longest: int) -> tuple[int, np.ndarray]:
        """Number of words, and the bucket of every feature."""
        words = WORD.findall(text.lower())
        found = list(map(self.__getitem__, words))
        for n in range(2, longest + 1):
            found += [self[b" ".join(words[i:i + n])] for i in range(len(words) - n + 1)]
        return len(words), np.array(found, np.int64)


def bucket_counts(docs: DataFrame, s: ResampleSettings) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, total = Buckets(s.buckets), np.zeros(s.buckets, np.int64)
        for batch in batches:
            for text in texts(batch):
                total += np.bincount(buckets.of(text, s.longest)[1], minlength=s.buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["bucket", "n"])
    rows = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect()
    counts = np.zeros(s.buckets, np.int64)
    for bucket, n in rows:  # at most one row per bucket
        counts[bucket] = n
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's smoothed share in the target over that in the documents."""
    size, s_all, t_all = len(documents), int(documents.sum()), int(target.sum())
    return np.array([floor(1000 * log(float((t + 1) * (s_all + size)) / float((s + 1) * (t_all + size))))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def gumbel(doc_id: Column, seed: int) -> Column:
    """1000 times a document's noise, from a hash of its id, so that reruns agree."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def weigh_documents(docs: DataFrame, gain: np.ndarray, s: ResampleSettings) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of every document."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = Buckets(s.buckets)
        for batch in batches:
            rows = []
            for text in texts(batch):
                n_words, found = buckets.of(text, s.longest)
                rows.append((n_words, len(found), int(gain[found].sum())))
            columns = np.array(rows, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c) for c in columns.T.copy())],
                                             names=["doc_id", "n_words", "n_features", "weight"])
    weighed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")
    return weighed.withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), s.seed))


def highest_first() -> Column:
    """A row's place in the draw as one value: smaller is drawn earlier, and no two rows are equal."""
    return F.struct((-F.col("score")).alias("down"), F.col("doc_id").isNull().alias("unnamed"),
                    F.col("doc_id").alias("doc_id"), F.col("row").alias("row"))


def kth_key(keys: DataFrame, k: int, pivots: int):
    """The k-th smallest `key` of a stored table with the columns key and row (k from 1)."""
    left, rest, turn = keys, k, 0
    while True:
        turn += 1
        # Random keys among those left: the rows whose hash is smallest this time.
        chosen = left.orderBy(F.xxhash64("row", F.lit(turn)), "row").limit(pivots).select("key").collect()
        marks = sorted((tuple(row.key) for row in chosen), key=lambda m: (m[0], m[1], m[2] or 0, m[3]))
        literals = [F.struct(F.lit(d).cast("long").alias("down"), F.lit(u).alias("unnamed"),
                             F.lit(i).cast("long").alias("doc_id"), F.lit(r).cast("long").alias("row"))
                    for d, u, i, r in marks]
        key = F.col("key")
        # Twice the number of smaller pivots, and one more for the pivot itself.
        place = sum(((key > m).cast("int") + (key >= m).cast("int") for m in literals), F.lit(0))
        counts = dict(left.groupBy(place.alias("place")).count().collect())  # at most 2 x pivots + 1 rows
        before = 0
        for at in range(2 * len(marks) + 1):
            if before + counts.get(at, 0) >= rest:
                break
            before += counts.get(at, 0)
        if at % 2:
            return literals[at // 2]
        rest -= before
        if at > 0:
            left = left.where(key > literals[at // 2 - 1])
        if at < 2 * len(marks):
            left = left.where(key < literals[at // 2])


def ranked(winners: DataFrame) -> DataFrame:
    """row and rank (from 1) of every winner, sorted over all tasks by `key`."""
    order = winners.select("key", "row").repartitionByRange("key").sortWithinPartitions("key")
    # The number counts up inside a task and starts at the task's number times 2 to the 33.
    numbered = stored(order.select("row", F.monotonically_increasing_id().alias("place")), "ranks")
    task = F.shiftright("place", 33)
    sizes = sorted(numbered.groupBy(task.alias("task")).count().collect())  # one row per task
    starts, total = [], 0
    for number, size in sizes:
        starts.append((number, total + 1))
        total += size
    offsets = winners.sparkSession.createDataFrame(starts, "task long, start long")
    return numbered.withColumn("task", task).join(F.broadcast(offsets), "task").select(
        F.col("row").alias("_row_drawn"), (F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, settings: ResampleSettings = ResampleSettings()) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document; rank is NULL where it is not drawn.

    Both tables have a column `text`; `docs` also has doc_id.
    """
    s = settings
    gain = gains(bucket_counts(docs, s), bucket_counts(target, s))
    scored = stored(weigh_documents(docs, gain, s).withColumn("row", F.monotonically_increasing_id()), "scores")
    columns = ["doc_id", "n_features", "weight", "score"]
    eligible = scored.where(F.col("n_words") >= s.least_words).select(highest_first().alias("key"), "row")
    k = s.percent * eligible.count() // 100
    if k == 0:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    drawn = ranked(eligible.where(F.col("key") <= kth_key(eligible, k, s.pivots)))
    return scored.join(drawn, F.col("row") == F.col("_row_drawn"), "left").select(*columns, "rank")
