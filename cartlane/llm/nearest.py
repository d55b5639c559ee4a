"""Exact top-k search by inner product, as a Voronoi join.

A few data vectors serve as pivots. Every vector belongs to its nearest pivot, and each
group keeps a summary: its size and its radius. A query first looks through its own group,
which gives a score that its k-th best match reaches at least. By the Cauchy-Schwarz
inequality no member of another group scores above query . pivot + |query| x radius, so the
query is sent only to groups where that bound reaches the score it already has.

Components are turned into whole numbers first, floor(256 x), so that scores are exact and
ties are real. Vectors that are NULL or hold NULL or non-finite components take no part;
shorter vectors count as padded with zeros. Equal scores go to the smaller vec_id, extra
columns are ignored, an empty table gives an empty result, and a query with fewer than k
candidates gets them all. Repeated rows count each time as matches, but ask only once; each
of several vectors under one vec_id asks for itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlane.llm.batches import map_batches
from cartlane.llm.storage import stored


@dataclass(frozen=True)
class SearchSettings:
    pivots: int = 64
    block_rows: int = 20_000   # vectors of a group solved together
    query_rows: int = 20_000   # queries solved together with them


def best_matches(queries: pd.DataFrame, data: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows of `data` for every query, the query's own vec_id left out.

    Both have vec_id and vector; queries also have `twin`, which tells vectors of one vec_id
    apart, and `least`, a score below which no match counts. Repeated queries are answered once.
    """
    queries = queries.drop_duplicates(["vec_id", "twin"])
    left, right = (np.stack([np.frombuffer(v) for v in side["vector"]]) for side in (queries, data))
    # Every partial sum of a product is a whole number below this bound; 2^24 is float32's.
    largest = np.sqrt((left ** 2).sum(1).max() * (right ** 2).sum(1).max())
    if largest < 2 ** 24:
        left, right = left.astype(np.float32), right.astype(np.float32)
    query_ids, ids, least = queries["vec_id"].to_numpy(), data["vec_id"].to_numpy(), queries["least"].to_numpy()
    twins = queries["twin"].to_numpy()
    found = []
    for start in range(0, len(left), 256):
        part = slice(start, start + 256)
        scores = left[part] @ right.T
        scores[query_ids[part, None] == ids] = -np.inf
        bar = least[part]
        if scores.shape[1] > k:
            bar = np.maximum(bar, np.partition(scores, -k, axis=1)[:, -k])
        rows, columns = np.nonzero((scores >= bar[:, None]) & (scores > -np.inf))
        found.append(pd.DataFrame({"query_id": query_ids[part][rows], "twin": twins[part][rows], "vec_id": ids[columns],
                                   "score": scores[rows, columns].astype(np.int64)}))
    table = pd.concat(found).sort_values(["query_id", "twin", "score", "vec_id"],
                                        ascending=[True, True, False, True])
    return table.groupby(["query_id", "twin"]).head(k)


def whole_vectors(column: pa.ListArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """floor(256 x) of every vector, padded to `size`, and which vectors are sound."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    lengths = np.diff(column.offsets.to_numpy()) * column.is_valid().to_numpy(zero_copy_only=False)
    table = np.zeros((len(column), size))
    table[np.arange(size) < lengths[:, None]] = values
    sound = np.isfinite(table).all(1) & column.is_valid().to_numpy(zero_copy_only=False)
    return np.floor(256 * table), sound


def nearest_by_product(vectors: DataFrame, queries: Column, k: int = 5,
                       settings: SearchSettings = SearchSettings()) -> DataFrame:
    """query_id, rank, vec_id and score of the k best matches of every query.

    `vectors` has vec_id and embedding; `queries` is a condition that marks its query rows.
    """
    rows = vectors.select("vec_id", "embedding", F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.where("vec_id IS NOT NULL AND embedding IS NOT NULL")
    size = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    first = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(settings.pivots).toArrow()
    pivots = np.zeros((1, size))
    if first.num_rows:
        found, sound = whole_vectors(first.column("embedding").combine_chunks(), size)
        pivots = found[sound] if sound.any() else pivots

    def assign(batch: pa.RecordBatch) -> pa.RecordBatch:
        table, sound = whole_vectors(batch.column("embedding"), size)
        table = table[sound]
        squares = (table ** 2).sum(1)[:, None] - 2 * table @ pivots.T + (pivots ** 2).sum(1)
        return pa.RecordBatch.from_arrays(
            [batch.column("vec_id").filter(pa.array(sound)), batch.column("asks").filter(pa.array(sound)),
             pa.array(squares.argmin(1), pa.int32()), pa.array(np.sqrt(np.maximum(squares.min(1), 0))),
             pa.array([v.tobytes() for v in table], pa.binary())],
            names=["vec_id", "asks", "cell", "distance", "vector"])
    placed = stored(map_batches(rows, assign, "vec_id long, asks boolean, cell int, distance double, "
                                              "vector binary"), "cells")
    # One row per pivot.
    summary = {r["cell"]: r for r in placed.groupBy("cell").agg(
        F.count(F.lit(1)).alias("n"), F.max("distance").alias("radius")).collect()}
    cells = sorted(summary)
    if not cells:
        return placed.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id",
                             F.lit(0).cast("long").alias("score"))
    blocks = [-(-summary[c]["n"] // settings.block_rows) if c in summary else 1 for c in range(len(pivots))]
    block = F.pmod(F.xxhash64("vec_id"), F.get(F.array(*map(F.lit, blocks)), F.col("cell"))).cast("int")
    placed = placed.withColumn("block", block).withColumn("twin", F.xxhash64("vector"))
    matches = "query_id long, twin long, vec_id long, score long"
    none = pd.DataFrame({"query_id": [], "twin": [], "vec_id": [], "score": []}).astype(np.int64)

    def within(group: pd.DataFrame) -> pd.DataFrame:
        asking = group[group["asks"]].assign(least=-np.inf)
        return best_matches(asking, group, k) if len(asking) else none
    own = stored(placed.groupBy("cell", "block").applyInPandas(within, matches), "own")
    reached = own.groupBy(F.col("query_id").alias("_q"), F.col("twin").alias("_t")).agg(
        F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("least"))

    def send(batches):
        """A row for each query and block that may hold a better match."""
        for batch in batches:
            asking = batch.to_pandas()
            if not len(asking):
                continue
            table = np.stack([np.frombuffer(v) for v in asking["vector"]])
            least = asking["least"].astype(float).fillna(-np.inf).to_numpy()
            # One more than the bound, for the rounding of the distances.
            reach = (table @ pivots[cells].T + 1 + np.sqrt((table ** 2).sum(1))[:, None]
                     * np.array([summary[c]["radius"] for c in cells]))
            targets = [(c, b) for c in cells for b in range(blocks[c])]
            for cell, part in targets:
                go = reach[:, cells.index(cell)] >= least
                go &= ~((asking["cell"] == cell) & (asking["block"] == part)).to_numpy()
                if go.any():
                    yield pa.RecordBatch.from_pandas(
                        asking[go].assign(cell=np.int32(cell), block=np.int32(part), least=least[go])
                        [["vec_id", "twin", "vector", "least", "cell", "block"]], preserve_index=False)
    asking = placed.where("asks").join(
        reached, (F.col("vec_id") == F.col("_q")) & (F.col("twin") == F.col("_t")), "left").drop("_q", "_t")
    sent = asking.select("vec_id", "twin", "vector", "least", "cell", "block").mapInArrow(
        send, "vec_id long, twin long, vector binary, least double, cell int, block int")
    # A block is copied once for every `query_rows` queries sent to it, and not at all if none are.
    parts = stored(sent.groupBy("cell", "block").agg(
        F.ceil(F.count(F.lit(1)) / settings.query_rows).cast("int").alias("parts")), "parts")
    sent = sent.join(parts, ["cell", "block"]).withColumn(
        "part", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.col("parts")).cast("int")).drop("parts")
    offered = placed.join(parts, ["cell", "block"]).select(
        "vec_id", "vector", "cell", "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))

    def across(asked: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        return best_matches(asked, data, k) if len(asked) and len(data) else none
    keys = ("cell", "block", "part")
    other = sent.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInPandas(across, matches)
    best = Window.partitionBy("query_id", "twin").orderBy(F.desc("score"), "vec_id")
    return (own.unionByName(other).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
