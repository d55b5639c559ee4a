"""Removal of long byte strings that occur more than once in the corpus.

Every byte inside a string of `length` bytes that also starts elsewhere is removed. The search
is exact and spread over the cluster:

1. The smallest hash among the anchors (shorter strings) inside each window of `length` bytes
   depends on the window alone, so equal windows share it. Runs of windows with the same
   smallest anchor form stretches. A stretch whose anchor occurs nowhere else holds no
   repeat, and a bitmap of the recurring anchors keeps nearly all of those from being
   written; a stretch that occurs twice as a whole is a repeat.
2. The rest, mostly the edges of copied passages, is indexed. Stretches with the same anchor
   meet in one run-length index: the Burrows-Wheeler transform of their text, with the
   suffix and its neighbour sampled at each end of a run. Streaming over the text turns the
   samples into matching statistics, the length of the longest match elsewhere from each
   position on, and marks the windows where that reaches `length`.
3. Anchors with more stretches than one index should hold are settled by the hashes of their
   single windows instead, which spread over all tasks.

Defined cases: NULL text is empty; shorter texts stay as they are; rows that repeat doc_id and
text count as copies of each other; extra columns are ignored; an empty table gives an empty
result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlane.llm.batches import map_batches, texts
from cartlane.llm.storage import bitmap, is_set, stored

_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 2 ** 64)
_BYTES = np.random.default_rng(11).integers(1, 2 ** 63, 256, np.uint64)


@dataclass(frozen=True)
class RepeatSettings:
    length: int = 400          # bytes of the shortest repeat that is removed
    anchor: int = 200
    index_bytes: int = 1 << 18  # text of one index, about; building it takes some 100 times that
    most_stretches: int = 500   # of one anchor that an index takes
    bitmap_words: int = 1 << 20  # a power of two; more or fewer change only speed and space


class Hasher:
    """Hashes of substrings of one text, each from two prefix sums."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, text: bytes):
        while len(Hasher.powers) <= len(text):
            n = len(Hasher.powers)
            for name, base in (("powers", _BASE), ("inverses", _INVERSE)):
                known = getattr(Hasher, name)
                setattr(Hasher, name, np.concatenate([known, known * np.uint64(pow(base, n, 2 ** 64))]))
        values = _BYTES[np.frombuffer(text, np.uint8)] * Hasher.powers[:len(text)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])

    def of(self, start, end) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * Hasher.inverses[start]
        value = (value ^ (value >> np.uint64(32))) * np.uint64(0x9FB21C651E98DF25)
        return value ^ (value >> np.uint64(29))

    def every(self, width: int) -> np.ndarray:
        """Hash of the substring of `width` bytes from every position on."""
        starts = np.arange(len(self.sums) - width)
        return self.of(starts, starts + width)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each `width` neighbours: running minima from both ends of blocks that long."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def stretches(text: bytes, length: int, anchor: int):
    """Stretches of a text: anchor, content hash, first and last window start, and whether the
    anchor occurs more than once inside."""
    if len(text) < length:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2 + (np.zeros(0, bool),)
    hasher = Hasher(text)
    hashes, width = hasher.every(anchor), length - anchor + 1
    least = sliding_minimum(hashes, width)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    last = np.append(first[1:], len(least)) - 1
    inside, again = np.arange(width), []
    for at in range(0, len(first), 4096):
        part = slice(at, at + 4096)
        wanted = least[first[part], None]
        leftmost = first[part] + (hashes[first[part, None] + inside] == wanted).argmax(1)
        rightmost = last[part] + width - 1 - (hashes[last[part, None] + inside[::-1]] == wanted).argmax(1)
        again.append(leftmost != rightmost)
    content = hasher.of(first, last + length) + (last - first).astype(np.uint64)
    return least[first], content, first, last, np.concatenate(again)


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array by prefix doubling, and the ranks after each doubling (of 1, 2, 4, ... symbols)."""
    n = len(symbols)
    rank = symbols.astype(np.int64) + 1
    # Kept as 32-bit numbers, since all of them stay in memory.
    ranks, width = [rank.astype(np.int32)], 1
    while True:
        after = np.zeros(n, np.int64)
        after[:max(0, n - width)] = rank[width:]
        key = rank * (max(n, 257) + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.empty(n, np.int64)
        new[order] = np.cumsum(np.concatenate([[1], key[order][1:] != key[order][:-1]]))
        rank, width = new, 2 * width
        ranks.append(rank.astype(np.int32))
        if n == 0 or rank[order[-1]] == n:
            return order, ranks


def common_length(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes a[i] and b[i], from the ranks of doubling."""
    n, length = len(ranks[0]), np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        i, j = a + length, b + length
        inside = (i < n) & (j < n)
        equal = inside & (ranks[level][np.where(inside, i, 0)] == ranks[level][np.where(inside, j, 0)])
        length += equal * (1 << level)
    return length


def matching_statistics(symbols: np.ndarray) -> np.ndarray:
    """For every position, the length of the longest match that starts at another position.

    The transform's runs are enough: inside a run, a suffix and its neighbour are both one
    symbol shorter than their predecessors in the text, so their match is one shorter too.
    """
    n = len(symbols)
    if n < 2:
        return np.zeros(n, np.int64)
    order, ranks = suffix_order(symbols)
    transform = symbols[order - 1]
    # Run ends: neighbours in suffix order with different symbols before them; a suffix at the
    # text's start has none and counts as an end too.
    ends = np.flatnonzero((transform[1:] != transform[:-1]) | (order[1:] == 0) | (order[:-1] == 0))
    upper, lower = order[ends], order[ends + 1]
    matched = common_length(ranks, upper, lower)
    places = np.arange(n)
    best = np.zeros(n, np.int64)
    for sampled in (upper, lower):
        reach = np.zeros(n, np.int64)
        np.maximum.at(reach, sampled, matched + sampled)
        best = np.maximum(best, np.maximum.accumulate(reach) - places)
    return best


def repeated_windows(parts: list[bytes], length: int) -> list[np.ndarray]:
    """For each part, the starts of its windows that also start elsewhere in the parts."""
    gap = np.array([256], np.int64)  # no byte, so a match over it is cut below
    symbols = np.concatenate([x for part in parts for x in (np.frombuffer(part, np.uint8), gap)])
    long = matching_statistics(symbols) >= length
    found, at = [], 0
    for part in parts:
        found.append(np.flatnonzero(long[at:at + max(0, len(part) - length + 1)]))
        at += len(part) + 1
    return found


def _runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers."""
    cut = np.flatnonzero(np.diff(starts) != 1)
    return starts[np.concatenate([[0], cut + 1])], starts[np.append(cut, len(starts) - 1)]


_STRETCH = "anchor long, content long, key long, first int, last int, again boolean"
_SPAN = "key long, first int, last int"


def _recurring_anchors(docs: DataFrame, s: RepeatSettings) -> np.ndarray:
    """A bitmap of the anchors that two stretches share or one holds twice."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [stretches(text, s.length, s.anchor) for text in texts(batch)]
        anchors = np.concatenate([part for f in found for part in (f[0], f[0][f[4]])])
        return pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64))], names=["anchor"])
    often = map_batches(docs.select("text"), run, "anchor long").groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n")).where("n > 1")
    last = F.lit(64 * s.bitmap_words - 1).cast("long")
    return bitmap(often.select(F.col("anchor").bitwiseAND(last).alias("place")), s.bitmap_words)


def _find_stretches(docs: DataFrame, s: RepeatSettings) -> DataFrame:
    """The stretches whose anchor recurs, and a few others."""
    recurring = _recurring_anchors(docs, s)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [stretches(text, s.length, s.anchor) for text in texts(batch)]
        columns = [np.concatenate(c) for c in zip(*found)]
        key = np.repeat(batch.column("key").to_numpy(), [len(f[0]) for f in found])
        place = (columns[0] & np.uint64(64 * s.bitmap_words - 1)).astype(np.int64)
        keep = is_set(recurring, place)
        anchor, content, first, last, again = (c[keep] for c in columns)
        return pa.RecordBatch.from_arrays(
            [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(key[keep]),
             pa.array(first, pa.int32()), pa.array(last, pa.int32()), pa.array(again)],
            names=["anchor", "content", "key", "first", "last", "again"])
    return map_batches(docs, run, _STRETCH)


def repeated_spans(docs: DataFrame, s: RepeatSettings = RepeatSettings()) -> DataFrame:
    """Windows that occur elsewhere too: key, first and last window start. `docs` has key and text."""
    found = stored(_find_stretches(docs, s), "stretches")
    place = F.struct("key", "first", "last")
    contents = stored(found.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min(place).alias("place"), F.max("again").alias("again")), "contents")
    whole = contents.where("n > 1").select(F.col("anchor").alias("_a"), F.col("content").alias("_c"))
    copied = found.join(whole, (F.col("anchor") == F.col("_a")) & (F.col("content") == F.col("_c"))).select(
        "key", "first", "last")

    # Stretches that share their anchor with another, or hold it twice, may have partial repeats.
    anchors = contents.groupBy(F.col("anchor").alias("_a")).agg(
        F.count(F.lit(1)).alias("stretches"), F.max("again").alias("_again")).where("stretches > 1 OR _again")
    unsure = stored(contents.join(anchors, F.col("anchor") == F.col("_a")).select(
        "anchor", "place.*", "stretches"), "unsure")

    # Their text, cut out of the documents.
    wanted = unsure.groupBy(F.col("key").alias("_k")).agg(
        F.collect_list(F.struct("anchor", "first", "last", "stretches")).alias("wanted"))
    length = s.length

    def cut_out(batches):
        for batch in batches:
            for key, text, cuts in zip(batch.column("key"), texts(batch), batch.column("wanted")):
                cuts = cuts.as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c["anchor"] for c in cuts], pa.int64()), pa.array([key.as_py()] * len(cuts), pa.int64()),
                     pa.array([c["first"] for c in cuts], pa.int32()),
                     pa.array([c["stretches"] for c in cuts], pa.int64()),
                     pa.array([text[c["first"]:c["last"] + length] for c in cuts], pa.binary())],
                    names=["anchor", "key", "first", "stretches", "text"])
    pieces = stored(docs.join(wanted, F.col("key") == F.col("_k")).select("key", "text", "wanted").mapInArrow(
        cut_out, "anchor long, key long, first int, stretches long, text binary"), "pieces")

    few = pieces.where(F.col("stretches") <= s.most_stretches)
    size = few.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = size // s.index_bytes + 1

    def index(group: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for key, first, starts in zip(group["key"], group["first"], repeated_windows(list(group["text"]), length)):
            if len(starts):
                rows += [(key, first + a, first + b) for a, b in zip(*_runs(starts))]
        return pd.DataFrame(rows, columns=["key", "first", "last"])
    indexed = few.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")).applyInPandas(index, _SPAN)

    many = stored(_windows(pieces.where(F.col("stretches") > s.most_stretches), length), "windows")
    often = many.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("window").alias("_w"))
    single = many.join(often, F.col("window") == F.col("_w")).select("key", "first", F.col("first").alias("last"))
    return copied.unionByName(indexed).unionByName(single)


def _windows(pieces: DataFrame, length: int) -> DataFrame:
    """Hash of every window of the pieces."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes = [Hasher(text).every(length) for text in texts(batch)]
        sizes = [len(h) for h in hashes]
        starts = np.concatenate([first + np.arange(n) for first, n in zip(batch.column("first").to_pylist(), sizes)])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(hashes).view(np.int64)), pa.array(np.repeat(batch.column("key").to_numpy(), sizes)),
             pa.array(starts, pa.int32())], names=["window", "key", "first"])
    return map_batches(pieces.select("key", "first", "text"), run, "window long, key long, first int")


def removed_ranges(spans: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """Byte ranges [start, end) covered by windows, joined where they touch."""
    ranges: list[list[int]] = []
    for first, last in sorted(spans):
        if ranges and first <= ranges[-1][1]:
            ranges[-1][1] = max(ranges[-1][1], last + length)
        else:
            ranges.append([first, last + length])
    return [tuple(r) for r in ranges]


def remove_repeats(docs: DataFrame, settings: RepeatSettings = RepeatSettings()) -> DataFrame:
    """`docs` with the bytes that stay in `kept`, plus n_bytes, n_removed and n_spans.

    `kept` is binary, since a cut may fall inside a character.
    """
    key = F.xxhash64("doc_id", "text")
    spans = repeated_spans(docs.select(key.alias("key"), "text"), settings)
    lists = spans.groupBy(F.col("key").alias("_k")).agg(F.collect_set(F.struct("first", "last")).alias("_spans"))
    rows = docs.withColumn("_key", key).join(lists, F.col("_key") == F.col("_k"), "left").drop("_key", "_k")
    length = settings.length

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept, counts = [], []
        for text, found in zip(texts(batch), batch.column("_spans")):
            ranges = removed_ranges([(x["first"], x["last"]) for x in found.as_py() or []], length)
            at, parts = 0, []
            for start, end in ranges:
                parts.append(text[at:start])
                at = end
            kept.append(b"".join([*parts, text[at:]]))
            counts.append((len(text), len(text) - len(kept[-1]), len(ranges)))
        names = [n for n in batch.schema.names if n != "_spans"]
        return pa.RecordBatch.from_arrays(
            [*(batch.column(n) for n in names), pa.array(kept, pa.binary()),
             *(pa.array([c[i] for c in counts], pa.int64()) for i in range(3))],
            names=[*names, "kept", "n_bytes", "n_removed", "n_spans"])
    schema = StructType([*docs.schema]).add("kept", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    return map_batches(rows, run, schema)


def without_repeats(docs: DataFrame, settings: RepeatSettings = RepeatSettings()) -> DataFrame:
    """`docs` with repeated strings cut out of `text`; a character cut in half goes too."""
    names = docs.columns

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept = [value.as_py().decode("utf-8", "ignore") for value in batch.column("kept")]
        columns = [pa.array(kept, pa.string()) if n == "text" else batch.column(n) for n in names]
        return pa.RecordBatch.from_arrays(columns, names=names)
    return map_batches(remove_repeats(docs, settings).select(*names, "kept"), run, docs.schema)
