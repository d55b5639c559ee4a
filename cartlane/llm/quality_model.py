"""Quality classifier: a factorisation machine over words and structure.

A document's features are its hashed words, weighted by their share of the text, and a few
statistics of its structure. The machine adds a bias, a weight per feature and a low-rank
interaction per pair of features; the pairs cost linear time, since their sum is half of
(sum of factors) squared minus the sum of squares.

It learns from at most `max_rows` labelled documents, chosen by a hash of doc_id, on the
driver; scoring reads whole texts in parallel.

Defined cases: NULL and empty texts are scored by their statistics alone; rows without a
label do not train, and conflicting labels of one document count as the lower; repeated
rows are scored alike; extra columns are ignored; an empty table gives an empty result; with
no labelled row at all every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlane.llm.batches import WordHashes, map_batches, texts

STATISTICS = ("bias", "length", "symbols", "shouts", "capitals", "digits", "bars", "word_length",
              "line_length", "distinct_words", "distinct_lines", "sentence_ends")


@dataclass(frozen=True)
class MachineSettings:
    buckets: int = 1 << 14     # of hashed words
    factors: int = 6
    max_rows: int = 8000       # labelled documents that train
    passes: int = 12
    batch: int = 256
    rate: float = 0.05
    decay: float = 1e-5


def structure(text: bytes, words: list[bytes]) -> list[float]:
    """Statistics of a text, each roughly between 0 and 1."""
    size, n = len(text) + 1, len(words) + 1
    lines = text.split(b"\n")
    count = lambda marks: sum(map(text.count, marks))
    capitals = size - 1 - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    digits = size - 1 - len(text.translate(None, b"0123456789"))
    symbols = size - 1 - len(text.translate(None, b"#*$%&<>{}[]=_~^\\@"))
    return [
        1.0, np.log(n) / 10, min(1.0, 2 * symbols / n), min(1.0, 2 * text.count(b"!") / n),
        min(1.0, 3 * capitals / size), min(1.0, 5 * digits / size), min(1.0, 3 * text.count(b"|") / n),
        min(1.0, size / n / 20), min(1.0, n / len(lines) / 100), len(set(words)) / n,
        len(set(lines)) / len(lines), min(1.0, 5 * count((b".", b"?")) / n),
    ]


def features(text: bytes, hashes: WordHashes, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values: hashed words first, then the structure statistics."""
    words = text.split()
    ids, counts = np.unique(hashes.of(words) % np.uint64(buckets), return_counts=True)
    values = np.sqrt(counts / max(1, len(words)))
    statistics = np.arange(buckets, buckets + len(STATISTICS))
    return (np.concatenate([ids.astype(np.int64), statistics]),
            np.concatenate([values, structure(text, words)]))


def margin(weights: np.ndarray, factors: np.ndarray, ids: np.ndarray, values: np.ndarray) -> float:
    """The machine's sum for one document, by the sum-of-squares identity."""
    scaled = factors[ids] * values[:, None]
    return float(weights[ids] @ values + 0.5 * (scaled.sum(0) ** 2 - (scaled ** 2).sum(0)).sum())


def probability(value):
    return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray,
          settings: MachineSettings) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and factors by AdaGrad on the logistic loss."""
    size = settings.buckets + len(STATISTICS)
    random = np.random.default_rng(7)
    # Column 0 holds the weights, the others the factors.
    model = np.zeros((size, 1 + settings.factors))
    model[:, 1:] = random.normal(0, 0.02, (size, settings.factors))
    seen = np.full_like(model, 1e-3)
    for _ in range(settings.passes if len(rows) else 0):
        order = random.permutation(len(rows))
        for start in range(0, len(order), settings.batch):
            chosen = order[start:start + settings.batch]
            ids = np.concatenate([rows[i][0] for i in chosen])
            values = np.concatenate([rows[i][1] for i in chosen])[:, None]
            ends = np.cumsum([0, *(len(rows[i][0]) for i in chosen)])
            scaled = model[ids] * values
            sums = np.add.reduceat(scaled, ends[:-1])
            squares = np.add.reduceat(scaled[:, 1:] ** 2, ends[:-1])
            total = sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(1)
            error = np.repeat((probability(total) - labels[chosen]) / len(chosen), np.diff(ends))[:, None]
            slope = np.repeat(sums, np.diff(ends), axis=0) - scaled
            slope[:, 0] = 1.0
            slope *= values * error
            used, place = np.unique(ids, return_inverse=True)
            gradient = np.stack([np.bincount(place, slope[:, k], len(used))
                                 for k in range(slope.shape[1])], 1) + settings.decay * model[used]
            seen[used] += gradient ** 2
            model[used] -= settings.rate * gradient / np.sqrt(seen[used])
    return model[:, 0].copy(), model[:, 1:].copy()


def fit(docs: DataFrame, labels: DataFrame, settings: MachineSettings = MachineSettings()):
    """Train on labelled documents; `labels` has doc_id and quality."""
    chosen = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.max_rows))
    # At most max_rows pairs of numbers.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    hashes = WordHashes()

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [features(text, hashes, settings.buckets) for text in texts(batch)]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("quality"),
             pa.array([ids.astype(np.int32).tobytes() for ids, _ in found], pa.binary()),
             pa.array([values.astype(np.float32).tobytes() for _, values in found], pa.binary())],
            names=["doc_id", "quality", "ids", "values"])
    table = map_batches(rows, run, "doc_id long, quality int, ids binary, values binary").toArrow()
    table = table.sort_by("doc_id")
    found = [(np.frombuffer(ids.as_py(), np.int32).astype(np.int64), np.frombuffer(values.as_py(), np.float32))
             for ids, values in zip(table.column("ids"), table.column("values"))]
    return train(found, table.column("quality").to_numpy().astype(float), settings)


def score_quality(docs: DataFrame, model, settings: MachineSettings = MachineSettings()) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every document."""
    weights, factors = model
    hashes = WordHashes()

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = [float(probability(margin(weights, factors, *features(text, hashes, settings.buckets))))
                  for text in texts(batch)]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())],
                                          names=["doc_id", "score"])
    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, score double")
