"""Helpers for functions that run inside tasks on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
    """UTF-8 bytes of a text column, one at a time; NULL counts as empty."""
    for value in batch.column(column).cast(pa.binary()):
        yield value.as_py() or b""


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch],
                schema: str) -> DataFrame:
    """Replace every Arrow batch by what `function` makes of it."""
    return df.mapInArrow(lambda batches: map(function, batches), schema)


class WordHashes(dict):
    """64-bit hash of each word, remembered while the task's vocabulary stays small."""

    LIMIT = 400_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        self[word] = value = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def hashes(words: pa.BinaryArray) -> np.ndarray:
    """The same 64-bit hash for each of many words at once."""
    found = b"".join([blake2b(word, digest_size=8).digest() for word in byte_strings(words)])
    return np.frombuffer(found, "<u8")


def byte_strings(values: pa.BinaryArray) -> list[bytes]:
    """The values of an array without NULLs; much faster than `to_pylist` for short ones."""
    _, offsets, data = values.buffers()
    ends = np.frombuffer(offsets, np.int32)[values.offset:values.offset + len(values) + 1].tolist()
    data = data.to_pybytes() if data else b""
    return [data[start:end] for start, end in zip(ends, ends[1:])]
