"""Packing tokenised documents into training sequences of bounded length.

A document's tokens are cut into full sequences; what is left over at its end is cut into
pieces of at most `grain` tokens. Multiway Karmarkar-Karp differencing spreads the pieces of a
group over its sequences: it keeps merging the two partial partitions with the largest
imbalance, the fullest part of one with the emptiest of the other. Where the fullest
sequence would exceed the limit, the group gets one sequence more.

Defined cases: NULL and empty texts have their end token alone; repeated rows are packed each
time; extra columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlane.llm.storage import stored

# How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
END_TOKEN = 1


@dataclass(frozen=True)
class PackingSettings:
    sequence: int = 2048
    grain: int = 512           # longest piece of a document's remainder
    group_sequences: int = 128  # sequences filled together, on average


def load_vocabulary(path: str):
    """The tokenizer of a tiktoken rank file, with the added tokens of the .json file beside it."""
    import tiktoken
    with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


def cut(length: int, settings: PackingSettings) -> list[int]:
    """Piece lengths of a document: full sequences, then its remainder in grains."""
    full, rest = divmod(length, settings.sequence)
    grains, last = divmod(rest, settings.grain)
    return [settings.sequence] * full + [settings.grain] * grains + [last] * (last > 0)


def difference(sizes: list[int], parts: int) -> list[tuple[int, list[int]]]:
    """Spread items over `parts` by Karmarkar-Karp differencing: (sum, items) of the non-empty parts.

    A partition lists its non-empty parts from the fullest down; the heap orders partitions by
    the gap between the fullest and the emptiest part.
    """
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    if parts == 1:
        return [(sum(sizes), list(range(len(sizes))))] if sizes else []
    turn = len(heap)
    while len(heap) > 1:
        first, second = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        clash = len(first) + len(second) - parts
        if clash > 0:
            # The last `clash` parts of the first meet the last of the second, full with empty.
            kept = len(first) - clash
            free = first[:kept] + second[:len(second) - clash]
            joined = [(a + b, x + y) for (a, x), (b, y) in
                      zip(first[kept:], reversed(second[len(second) - clash:]))]
            merged = free + joined
        else:
            merged = first + second
        merged.sort(key=lambda part: -part[0])
        low = merged[-1][0] if len(merged) == parts else 0
        heapq.heappush(heap, (low - merged[0][0], turn, merged))
        turn += 1
    return heap[0][2] if heap else []


def fill_sequences(sizes: list[int], limit: int) -> list[list[int]]:
    """Items of each sequence; as few sequences as differencing can keep within the limit."""
    parts = max(1, -(-sum(sizes) // limit))
    while True:
        found = difference(sizes, parts)
        if not found or max(size for size, _ in found) <= limit:
            return [items for _, items in found]
        parts += 1


def pack_documents(docs: DataFrame, vocabulary: str,
                   settings: PackingSettings = PackingSettings()) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    `vocabulary` is the path of a tiktoken rank file that every executor can read, as it can the
    .json file of the same name.
    """
    def tokenise(batches):
        encoder = load_vocabulary(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encoder.encode_to_numpy(text.as_py() or "", allowed_special="all"),
                                END_TOKEN).astype("<u4")
                start = 0
                for length in cut(len(ids), settings):
                    rows.append((doc_id, start, length, crc32(ids[start:start + length].tobytes()), len(ids)))
                    start += length
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    schema = ", ".join(f"{name} long" for name in names)
    pieces = stored(docs.select("doc_id", "text").mapInArrow(tokenise, schema), "pieces")

    # Remainders and full sequences are packed alike; a full one simply fills its sequence.
    total = pieces.agg(F.sum("length")).first()[0] or 0
    groups = total // (settings.sequence * settings.group_sequences) + 1

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(names).reset_index(drop=True)
        whole = group.index[group["length"] == settings.sequence]
        rest = group.index[group["length"] < settings.sequence]
        sequences = [[i] for i in whole] + [
            [rest[i] for i in items]
            for items in fill_sequences(group.loc[rest, "length"].tolist(), settings.sequence)]
        number = np.zeros(len(group), np.int64)
        offset = np.zeros(len(group), np.int64)
        lengths = group["length"].to_numpy()
        for k, items in enumerate(sequences):
            number[items] = k
            offset[items] = np.cumsum(lengths[items]) - lengths[items]
        return group.assign(sequence_id=group["part"] * 2 ** 24 + number, offset=offset).drop(columns="part")
    part = F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups))
    return pieces.withColumn("part", part).groupBy("part").applyInPandas(
        fill, schema + ", sequence_id long, offset long")


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
