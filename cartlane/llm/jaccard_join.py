"""Near duplicates by an exact Jaccard join in metric space.

A document is its set of five-word shingles; Jaccard distance obeys the triangle inequality.

1. Texts with equal sets collapse into one.
2. Pivots create Voronoi regions. A document that shares a min-hash with an earlier one and
   lies within the link distance of it joins that pivot's region; all others are pivots of
   regions of their own. The region's radius is its largest distance to the pivot.
3. Two regions can only hold a link if two of their documents share a shingle among the
   first quarter of their sets in one common order, rare shingles first. That finds the
   pairs of regions to compare, without missing any.
4. Regions whose pivots are linked are connected. By the triangle inequality, regions whose
   pivots are further apart than the link distance plus both radii are not. Between the
   others, the documents near enough to the border join again, each as its own region, unless
   links found so far already connect them.

Documents known to be connected are never paired with each other, so a group of thousands of
near copies costs one comparison per copy. Shingles that many documents share come last in the order.

Defined cases: NULL, empty and blank texts have an empty set and no links; a text with fewer
than five words is one shingle; rows that share a doc_id count as one document; a NULL doc_id
has no links; extra columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlane.llm.batches import WordHashes, map_batches, texts
from cartlane.llm.components import smallest_reachable
from cartlane.llm.storage import ROW, bitmap, is_set, numbered, stored

_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class JoinSettings:
    percent: int = 75          # documents with at least this similarity are linked
    words: int = 5
    common: int = 1_000_000    # shingles known to be common; more or fewer change only speed
    common_share: float = 0.0003
    bucket: int = 500_000      # rare shingles matched together
    bitmap_words: int = 1 << 20


def shingles(text: bytes, hashes: WordHashes, words: int = 5) -> np.ndarray:
    """Sorted distinct 48-bit hashes of a text's shingles."""
    found = hashes.of(text.lower().split())
    if 0 < len(found) < words:
        found = np.concatenate([found, np.zeros(words - len(found), np.uint64)])
    value = np.zeros(max(0, len(found) - words + 1), np.uint64)
    for k in range(words):
        value = (value ^ (value >> np.uint64(31))) * _MIX + found[k:k + len(value)]
    value = (value ^ (value >> np.uint64(29))) * _MIX
    return np.unique(value >> np.uint64(16))


def pack(values: np.ndarray) -> bytes:
    """48-bit numbers in six bytes each."""
    return values.view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpack(packed: bytes) -> np.ndarray:
    values = np.zeros((len(packed) // 6, 8), np.uint8)
    values[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return values.view(np.uint64).ravel()


def _common_shingles(docs: DataFrame, s: JoinSettings) -> np.ndarray:
    """The most widespread shingles, the least common first."""
    hashes = WordHashes()

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingles(text, hashes, s.words) for text in texts(batch)]
        value, n = np.unique(np.concatenate(sets), return_counts=True)
        often = n >= max(3, s.common_share * len(sets))
        return pa.RecordBatch.from_arrays([pa.array(value[often].view(np.int64)), pa.array(n[often])],
                                          names=["shingle", "n"])
    counts = map_batches(docs.select("text"), run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    table = counts.orderBy(F.desc("n"), "shingle").limit(s.common).toArrow()
    return table.column("shingle").to_numpy()[::-1].view(np.uint64)


def _summaries(docs: DataFrame, s: JoinSettings) -> DataFrame:
    """doc_id, n_shingles, a hash of the set, min-hashes, and the rarest shingles of each text."""
    common = _common_shingles(docs, s)
    by_value = np.argsort(common)
    sorted_common = common[by_value]
    hashes = WordHashes()
    factors = np.random.default_rng(5).integers(1, 2 ** 62, 3, np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        n, same, near, first = [], [], [], []
        for text in texts(batch):
            own = shingles(text, hashes, s.words)
            n.append(len(own))
            same.append(blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
            near.append([int((own * f).min()) >> 1 for f in factors] if len(own) else [])
            place = np.zeros(len(own), np.int64)
            if len(common) and len(own):
                at = np.minimum(np.searchsorted(sorted_common, own), len(common) - 1)
                place = np.where(sorted_common[at] == own, by_value[at] + 1, 0)
            keep = len(own) * (100 - s.percent) // 100 + 1
            first.append(pack(own[np.lexsort((own, place))[:keep]]))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(same, pa.binary()),
             pa.array(near, pa.list_(pa.int64())), pa.array(first, pa.binary())],
            names=["doc_id", "n_shingles", "same", "near", "first"])
    return stored(map_batches(docs.select("doc_id", "text"), run, "doc_id long, n_shingles long, same binary, "
                              "near array<long>, first binary"), "summaries")


def _distances(docs: DataFrame, pairs: DataFrame, s: JoinSettings) -> DataFrame:
    """a, b, distance and linked for every pair (a, b) of documents."""
    # The bitmap lets nearly only the wanted documents through, so that texts need no shuffle.
    place = lambda name: F.pmod(F.xxhash64(name), F.lit(64 * s.bitmap_words)).alias("place")
    bits = bitmap(pairs.select(F.explode(F.array("a", "b")).alias("id")).select(place("id")), s.bitmap_words)
    hashes = WordHashes()

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch = batch.filter(pa.array(is_set(bits, batch.column("place").to_numpy())))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"),
             pa.array([pack(shingles(text, hashes, s.words)) for text in texts(batch)], pa.binary())],
            names=["id", "set"])
    rows = docs.where("doc_id IS NOT NULL" if bits.any() else "false").select(
        "doc_id", "text", place("doc_id"))
    # Both sides of the pairs read the same shuffle of the sets.
    sets = map_batches(rows, run, "id long, set binary").repartition("id")
    side = lambda key: sets.select(F.col("id").alias(f"_{key}"), F.col("set").alias(f"set_{key}"))
    both = (pairs.select("a", "b").join(side("b"), F.col("b") == F.col("_b"))
            .join(side("a"), F.col("a") == F.col("_a")).select("a", "b", "set_a", "set_b"))

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        shared, total = np.zeros((2, batch.num_rows), np.int64)
        for i, (one, other) in enumerate(zip(batch.column("set_a"), batch.column("set_b"))):
            one, other = unpack(one.as_py()), unpack(other.as_py())
            shared[i] = len(np.intersect1d(one, other, assume_unique=True))
            total[i] = len(one) + len(other) - shared[i]
        return pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), pa.array(1 - shared / np.maximum(total, 1)),
             pa.array(100 * shared >= s.percent * total)], names=["a", "b", "distance", "linked"])
    return map_batches(both, compare, "a long, b long, distance double, linked boolean")


_COLUMNS = [("shingle", np.uint64), ("region", np.int64), ("least", np.int32), ("rest", np.int32)]


def _pairs(table: dict[str, np.ndarray], percent: int) -> np.ndarray:
    """Pairs of regions of different parts that share a shingle and are alike enough in size.

    Sorted by shingle and part, each row meets the rows of its shingle that lie beyond its own
    part, one further with each step. Rows of one part never meet.
    """
    part = table.get("part", table["region"])
    order = np.lexsort((part, table["shingle"]))
    part = part[order]
    value, region, least, rest = (table[name][order] for name, _ in _COLUMNS)
    ends = np.flatnonzero((value[1:] != value[:-1]) | (part[1:] != part[:-1])) + 1
    ends = np.append(ends, len(value))
    beyond = np.repeat(ends, np.diff(ends, prepend=0))
    found, step, left = [np.zeros((0, 2), np.int64)], 0, np.arange(len(value))
    while True:
        left = left[beyond[left] + step < len(value)]
        left = left[value[left] == value[beyond[left] + step]]
        if not len(left):
            return np.unique(np.sort(np.concatenate(found), 1), axis=0)
        right = beyond[left] + step
        most = np.minimum(rest[left], rest[right]).astype(np.int64)
        total = least[left].astype(np.int64) + least[right] - most
        fits = 100 * most >= percent * total
        found.append(np.stack([region[left][fits], region[right][fits]], 1))
        step += 1


def _touching(members: DataFrame, buckets: int, s: JoinSettings) -> DataFrame:
    """Pairs (a, b) of regions that may hold a link, found through shared rare shingles.

    `members` has region, n_shingles and first, and may have part: regions of one part are not
    paired. Shingles travel as packed columns, one row for each bucket of a batch.
    """
    parts = "part" in members.columns
    layout = _COLUMNS + [("part", np.int64)] * parts
    width = sum(np.dtype(kind).itemsize for _, kind in layout)

    def spread(batches):
        for batch in batches:
            firsts = [unpack(v.as_py()) for v in batch.column("first")]
            lengths = np.array([len(first) for first in firsts], np.int64)
            if not lengths.sum():
                continue
            n = np.repeat(batch.column("n_shingles").to_numpy(), lengths)
            table = pd.DataFrame({
                "shingle": np.concatenate(firsts), "region": np.repeat(batch.column("region").to_numpy(), lengths),
                "least": n,
                # Shingles from this one on: no more are shared if this is the first shared one.
                "rest": n - np.arange(lengths.sum()) + np.repeat(np.cumsum(lengths) - lengths, lengths)})
            if parts:
                table["part"] = np.repeat(batch.column("part").to_numpy(), lengths)
            own = np.unique(batch.column("region").to_numpy(), return_counts=True)
            crowded = table["region"].isin(own[0][own[1] > 1])
            if crowded.any():  # copies in one region bring each shingle once
                merged = table[crowded].groupby(["shingle", "region"] + ["part"] * parts, as_index=False).agg(
                    {"least": "min", "rest": "max"})
                table = pd.concat([table[~crowded], merged])
            bucket = table["shingle"].to_numpy() % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            names, starts = np.unique(bucket[order], return_index=True)
            columns = [table[name].to_numpy().astype(kind)[order] for name, kind in layout]
            pieces = zip(*(np.split(column, starts[1:]) for column in columns))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names.astype(np.int64)), pa.array([b"".join(c.tobytes() for c in p) for p in pieces], pa.binary())],
                names=["bucket", "packed"])

    def match(group: pd.DataFrame) -> pd.DataFrame:
        columns: list[list[np.ndarray]] = [[] for _ in layout]
        for packed in group["packed"]:
            n, at = len(packed) // width, 0
            for column, (_, kind) in zip(columns, layout):
                column.append(np.frombuffer(packed, kind, n, at))
                at += n * np.dtype(kind).itemsize
        table = {name: np.concatenate(column) for (name, _), column in zip(layout, columns)}
        return pd.DataFrame(_pairs(table, s.percent), columns=["a", "b"])
    packed = members.mapInArrow(spread, "bucket long, packed binary")
    return stored(packed.groupBy("bucket").applyInPandas(match, "a long, b long").distinct(), "touching")


def near_duplicates(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id reachable by links) of every document."""
    s = settings
    limit = 1 - s.percent / 100
    summaries = _summaries(docs, s)
    filled = summaries.where("n_shingles > 0 AND doc_id IS NOT NULL")
    same = filled.groupBy("same").agg(F.min("doc_id").alias("first_id"))
    copies = filled.select("doc_id", "same").join(same, "same").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    single = same.select(F.col("first_id").alias("_id"), F.col("same").alias("_same"))
    distinct = stored(filled.join(single, (F.col("doc_id") == F.col("_id")) & (F.col("same") == F.col("_same")))
                      .select("doc_id", "near"), "distinct")

    # Voronoi regions: the earliest document with a common min-hash is the proposed pivot.
    hashed = distinct.select("doc_id", F.posexplode("near").alias("k", "hash"))
    earliest = hashed.groupBy("k", "hash").agg(F.min("doc_id").alias("pivot"), F.count(F.lit(1)).alias("n")).where("n > 1")
    proposed = stored(hashed.join(earliest.drop("n"), ["k", "hash"]).groupBy("doc_id").agg(F.min("pivot").alias("pivot"))
                      .where("pivot < doc_id"), "proposed")
    taken = proposed.select(F.col("doc_id").alias("pivot"))
    members = stored(_distances(docs, proposed.join(taken, "pivot", "left_anti").select(
        F.col("pivot").alias("a"), F.col("doc_id").alias("b")), s).where("linked"), "members")
    placed = distinct.join(members.select(F.col("b").alias("doc_id"), F.col("a").alias("pivot"), "distance"),
                           "doc_id", "left")
    placed = stored(placed.select("doc_id", F.coalesce("pivot", "doc_id").alias("region"),
                                  F.coalesce("distance", F.lit(0.0)).alias("distance")), "regions")
    rare = filled.select(F.col("doc_id").alias("_id"), "n_shingles", "first")
    of_region = lambda docs, *more: docs.join(rare, F.col("doc_id") == F.col("_id")).select(
        "region", "n_shingles", "first", *more)
    total = filled.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = int(total * limit) // s.bucket + 1

    radius = members.groupBy(F.col("a").alias("_r")).agg(F.max("distance").alias("radius"))
    between = stored(_distances(docs, _touching(of_region(placed), buckets, s), s), "between")
    known = smallest_reachable(copies.union(members.select("a", "b")).union(between.where("linked").select("a", "b")))
    part = lambda c, name: known.select(F.col("node").alias(c), F.col("root").alias(name))
    side = lambda c, name: radius.select(F.col("_r").alias(c), F.col("radius").alias(name))
    wide = between.where("NOT linked").join(side("a", "ra"), "a", "left").join(side("b", "rb"), "b", "left").fillna(0.0)
    # The tolerance covers the rounding of distances.
    wide = stored(wide.where(F.col("distance") <= limit + F.col("ra") + F.col("rb") + 1e-9)
                  .where("ra > 0 OR rb > 0").join(part("a", "pa"), "a", "left").join(part("b", "pb"), "b", "left")
                  .withColumns({"pa": F.coalesce("pa", "a"), "pb": F.coalesce("pb", "b")}).where("pa != pb"), "borders")
    near = wide.select(F.col("a").alias("region"), F.col("pa").alias("part"),
                       (F.col("distance") - limit - F.col("rb")).alias("from")).union(
        wide.select("b", "pb", F.col("distance") - limit - F.col("ra"))).groupBy("region", "part").agg(
        F.min("from").alias("from"))
    border = placed.join(near, "region").where(F.col("distance") >= F.col("from") - 1e-9)
    again = _touching(of_region(border.select("doc_id", F.col("doc_id").alias("region"), "part"), "part"), buckets, s)
    home = lambda c, name: placed.select(F.col("doc_id").alias(c), F.col("region").alias(name))
    again = again.join(home("a", "ha"), "a").join(home("b", "hb"), "b").select(
        "a", "b", F.least("ha", "hb").alias("_a"), F.greatest("ha", "hb").alias("_b"))
    open_pairs = wide.select(F.col("a").alias("_a"), F.col("b").alias("_b"))
    across = _distances(docs, stored(again.join(open_pairs, ["_a", "_b"], "left_semi").select("a", "b"), "across"), s)

    roots = smallest_reachable(known.toDF("a", "b").union(across.where("linked").select("a", "b")))
    return summaries.select("doc_id", "n_shingles").join(roots, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest doc_id.

    Rows count one by one, so of a repeated row one stays, and different texts under one
    doc_id, or under none, are judged apart.
    """
    rows = numbered(docs)
    groups = near_duplicates(rows.withColumn("doc_id", F.col(ROW)), settings).select(
        F.col("doc_id").alias("_id"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW))
    kept = rows.select("doc_id", ROW).join(groups, F.col(ROW) == F.col("_id")).groupBy("component_id").agg(
        first.alias("first")).select(F.col(f"first.{ROW}").alias("_kept"))
    return rows.join(kept, F.col(ROW) == F.col("_kept"), "left_semi").select(docs.columns)
