"""Mixing sources to target weights by balanced sampling.

Every source gets a target number of words. Dividing it by the source's size gives how
often each of its documents should be taken on average: the whole part is taken for
certain, the fraction is an inclusion probability. The cube method turns those
probabilities into yes or no while holding two totals of the source, its words and its
documents: it moves probabilities along directions that change neither total until they
reach 0 or 1. At most two documents of a group stay undecided.

The flight runs in bounded groups of documents in parallel. What stays undecided meets in
new groups, far fewer each time, until one small group per source is left. Its last two
documents are landed on the side that brings the words nearest to the target, and a few
swaps within the group close what gap remains.

Defined cases: NULL and blank texts have size 0 and take nothing; a NULL source is a
source of its own, last in order; repeated rows count each time; an empty table gives an
empty result; extra columns are ignored. Reruns give the same result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlane.llm.storage import ROW, numbered, stored
from cartlane.llm.text_columns import word_count

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
GROUP = 2000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source: shares of all words by weight, at most `max_repeats` x its size.

    `sizes` has source and source_size. Sources take the weights in turn in code-point
    order. What capped sources cannot take goes to the others by weight. With sources
    sorted by cap per unit of weight, the capped ones come first, so running sums find
    the common level of the rest.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    filled = Window.orderBy("reach", F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    onward = filled.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy(F.lit(1))
    turn = (F.row_number().over(order) - 1) % len(weights)
    df = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    df = df.withColumn("cap", max_repeats * F.col("source_size").cast("double"))
    df = df.withColumn("reach", F.col("cap") / F.col("weight"))
    df = df.withColumn("level", (F.sum("source_size").over(whole)
                                 - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                       / F.sum("weight").over(onward))
    # The first source that the level does not fill sets the level of all after it.
    level = F.min(F.when(F.col("level") <= F.col("reach"), F.struct("reach", "level"))).over(whole)
    df = df.withColumn("level", level["level"])
    target = F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return df.select("source", "source_size", target.alias("target"))


def balance(sizes: np.ndarray, shares: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move probabilities to 0 or 1, keeping sum(p) and sum(p * size); two or fewer stay open.

    Three open documents at a time span one direction that changes neither total. Going up or
    down it with odds that favour the shorter way keeps every document's expectation.
    """
    p = shares.astype(float).tolist()
    size = sizes.astype(float).tolist()
    open_ = [i for i, x in enumerate(p) if 1e-9 < x < 1 - 1e-9]
    active, rest = open_[:3], open_[3:][::-1]
    draws = iter(rng.random(len(open_)).tolist())  # every step decides a document at least
    while len(active) == 3:
        a, b, c = active
        move = (size[c] - size[b], size[a] - size[c], size[b] - size[a])
        if not any(move):
            move = (1.0, -1.0, 0.0)
        up = min((1 - p[i] if m > 0 else p[i]) / abs(m) for i, m in zip(active, move) if m)
        down = min((p[i] if m > 0 else 1 - p[i]) / abs(m) for i, m in zip(active, move) if m)
        step = up if next(draws) * (up + down) < down else -down
        still = []
        for i, m in zip(active, move):
            p[i] = min(1.0, max(0.0, p[i] + step * m))
            if p[i] <= 1e-9 or p[i] >= 1 - 1e-9:
                p[i] = round(p[i])
            else:
                still.append(i)
        while len(still) < 3 and rest:
            still.append(rest.pop())
        active = still
    return np.array(p)


def land(sizes: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Decide the last open documents: the choice whose words come nearest to expectation."""
    p = shares.copy()
    last = np.flatnonzero((p > 0) & (p < 1))
    if len(last) == 0:
        return p
    choices = (np.arange(1 << len(last))[:, None] >> np.arange(len(last))) & 1
    miss = np.abs(choices @ sizes[last] - p[last] @ sizes[last])
    p[last] = choices[int(np.argmin(miss))]
    return p


def exchange(sizes: np.ndarray, taken: np.ndarray, words: float, swaps: int = 20) -> np.ndarray:
    """Swap taken documents for others, one for one, while that brings the total nearer to `words`."""
    taken = taken.copy()
    for _ in range(swaps):
        inside, outside = np.flatnonzero(taken == 1), np.flatnonzero(taken == 0)
        if not len(inside) or not len(outside):
            break
        miss = words - taken @ sizes
        outside = outside[np.argsort(sizes[outside], kind="stable")]
        # For each taken document, the two others nearest to the size that would be exact.
        at = np.searchsorted(sizes[outside], sizes[inside] + miss)
        near = np.clip(np.stack([at - 1, at]), 0, len(outside) - 1)
        left = np.abs(miss - (sizes[outside][near] - sizes[inside]))
        side, i = np.unravel_index(np.argmin(left), left.shape)
        if left[side, i] >= abs(miss):
            break
        taken[inside[i]], taken[outside[near[side, i]]] = 0, 1
    return taken


def _flight(last: bool):
    def fly(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["mix", "doc_id", "size"], kind="stable")
        sizes = group["size"].to_numpy(float)
        shares = group["share"].to_numpy()
        # Seeded by the hashes of the doc_ids, so that reruns agree.
        p = balance(sizes, shares, np.random.default_rng(group["mix"].to_numpy(np.int64).view(np.uint32)))
        if last:
            p = exchange(sizes, land(sizes, p), shares @ sizes) if (shares > 0).any() else p
        return group.assign(share=p)
    return fly


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                max_repeats: int = MAX_REPEATS, keep: tuple[str, ...] = ()) -> DataFrame:
    """How often the mix takes each document, with its sizes and its source's target.

    Returns doc_id, source, size, source_size, target and copies, plus the columns in `keep`.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *keep), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count(F.lit(1)).alias("n"))
    targets = stored(source_targets(sources, weights, max_repeats)
                     .withColumnRenamed("source", "_s"), "targets")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    counts = sources.select(F.col("source").alias("_c"), "n")
    targets = targets.join(counts, F.col("_s").eqNullSafe(F.col("_c"))).drop("_c")
    rows = sized.join(targets, sized.source.eqNullSafe(F.col("_s")), "left").drop("_s")
    rows = rows.withColumn("times", times).select(
        "doc_id", "source", "size", "source_size", "target",
        F.floor("times").alias("certain"), (F.col("times") - F.floor("times")).alias("share"),
        F.xxhash64("doc_id").alias("mix"), *keep, "n")
    schema = rows.drop("n").schema
    decided, groups = [], F.floor(F.col("n") / GROUP).cast("int") + 1
    while True:
        spread = rows.withColumn("part", F.pmod("mix", groups))
        biggest = rows.agg(F.max("n")).first()[0] or 0
        last = biggest <= GROUP
        flown = stored(spread.drop("n").groupBy("source", "part")
                       .applyInPandas(_with_part(_flight(last)), schema), "flown")
        open_ = (F.col("share") > 0) & (F.col("share") < 1)
        decided.append(flown.where(~open_))
        if last:
            break
        left = flown.where(open_)
        counts = left.groupBy(F.col("source").alias("_c")).agg(F.count(F.lit(1)).alias("n"))
        rows = left.join(counts, left.source.eqNullSafe(F.col("_c"))).drop("_c")
        # Another mix of the same documents, so that groups differ from those before.
        rows = rows.withColumn("mix", F.xxhash64("mix"))
    result = decided[0]
    for more in decided[1:]:
        result = result.unionByName(more)
    return result.select("doc_id", "source", "size", "source_size", "target",
                         (F.col("certain") + F.col("share")).cast("long").alias("copies"), *keep)


def _with_part(fly):
    return lambda group: fly(group).drop(columns="part")


def repeat_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                     max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The documents of the mix, each row as often as it is taken."""
    rows = numbered(docs)
    taken = mix_sources(rows, weights, max_repeats, keep=(ROW,)).where("copies > 0").select(
        F.col(ROW).alias("_taken"), "copies")
    rows = rows.join(taken, F.col(ROW) == F.col("_taken"))
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        [name for name in docs.columns if name != ROW])
