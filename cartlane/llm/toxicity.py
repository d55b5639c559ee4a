"""Toxicity by compression distance: which of two dictionaries makes a text shorter?

One zstandard dictionary is trained on ordinary text, another on the words that toxic texts
share and ordinary texts hardly use. A text is cut into short windows at blanks, and each
window is compressed twice: with the ordinary dictionary, and with both. The bytes that the
toxic dictionary saves are its gain. Both runs share the ordinary part, so whatever it
explains cancels out.

Three figures of a text's gains (the largest, the mean, and how many windows save more than a
threshold) become a probability by a logistic calibration. It learns from texts whose
dictionaries were trained without them, in folds.

Training takes at most `max_rows` labelled documents, chosen by a hash of doc_id, and of each
at most `max_bytes`, in windows spread over the whole text; it runs on Spark's driver. Scoring
reads whole texts in parallel.

Defined cases: NULL and empty texts get the score of a text without any gain; rows without a
label do not train, and conflicting labels of one document count as the higher; repeated rows
are scored alike; extra columns are ignored; an empty table gives an empty result; without
labels of both kinds every score is the share of toxic labels (0 without any).
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlane.llm.batches import map_batches, texts


@dataclass(frozen=True)
class ToxicitySettings:
    window: int = 64           # bytes compressed at once
    ordinary_bytes: int = 1 << 15  # of the ordinary dictionary
    toxic_bytes: int = 1 << 11
    segment: int = 32          # bytes that a dictionary takes over in one piece
    threshold: int = 2         # bytes a window must save to count
    lift: float = 5.0          # how much more often toxic texts use a word of their dictionary
    least_texts: int = 3       # toxic texts that must share it,
    least_share: float = 0.02  # and their share of all toxic texts
    max_rows: int = 8000
    max_bytes: int = 1 << 14
    folds: int = 3


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]  # of the three figures, then the constant


def windows(text: bytes, size: int) -> list[bytes]:
    """The text in pieces of at most `size` bytes that end at a blank where there is one."""
    found, start = [], 0
    while start < len(text):
        end = start + size
        if end < len(text):
            blank = text.rfind(b" ", start + 1, end)
            end = blank if blank > 0 else end
        found.append(text[start:end])
        start = end
    return found


def train_dictionary(samples: list[bytes], size: int, segment: int) -> bytes:
    """A zstandard dictionary of the samples; of too few samples, their text itself."""
    try:
        return zstandard.train_dictionary(size, samples, k=segment, d=6).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(samples)[-size:]


def toxic_words(toxic: list[bytes], ordinary: list[bytes], s: ToxicitySettings) -> list[bytes]:
    """Each toxic text without the words that ordinary texts use nearly as often."""
    count = lambda group: Counter(word for text in group for word in set(text.split()))
    in_toxic, in_ordinary = count(toxic), count(ordinary)
    ratio = s.lift * len(toxic) / max(1, len(ordinary))
    least = max(s.least_texts, s.least_share * len(toxic))
    own = {word for word, n in in_toxic.items() if n >= least and n >= ratio * in_ordinary[word]}
    left = (b" ".join(word for word in text.split() if word in own) for text in toxic)
    return [text for text in left if text]


class Distance:
    """Compares windows under the two dictionaries."""

    def __init__(self, ordinary: bytes, toxic: bytes, s: ToxicitySettings):
        self.settings = s
        self.compressors = [self._compressor(content) for content in (ordinary, toxic + ordinary)]

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        # The same thorough search for both, whatever their size, so that gains are not luck.
        search = zstandard.ZstdCompressionParameters(
            window_log=17, chain_log=16, hash_log=17, search_log=6, min_match=4, target_length=32,
            strategy=zstandard.STRATEGY_BTLAZY2, write_content_size=False, write_checksum=False, write_dict_id=False)
        # zstandard makes no dictionary of fewer than 8 bytes.
        known = zstandard.ZstdCompressionDict(content.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(compression_params=search)
        return zstandard.ZstdCompressor(dict_data=known, compression_params=search)

    def figures(self, text: bytes) -> np.ndarray:
        """Largest gain, mean gain and number of windows over the threshold, each damped, and 1."""
        pieces = windows(text.lower(), self.settings.window)
        if not pieces:
            return np.array([0.0, 0.0, 0.0, 1.0])
        without, with_toxic = (np.fromiter((len(c.compress(p)) for p in pieces), np.int64, len(pieces))
                               for c in self.compressors)
        gain = without - with_toxic
        return np.array([min(gain.max(), 16) / 4, np.clip(gain.mean(), -2, 4),
                         np.log1p((gain > self.settings.threshold).sum()), 1.0])


def train_distance(rows: list[bytes], toxic: np.ndarray, s: ToxicitySettings) -> tuple[bytes, bytes]:
    """The ordinary and the toxic dictionary of lower-case texts."""
    ordinary = [text for text, label in zip(rows, toxic) if not label]
    words = toxic_words([text for text, label in zip(rows, toxic) if label], ordinary, s)
    samples = [piece for text in ordinary for piece in windows(text, 512) if len(piece) >= 8]
    return (train_dictionary(samples, s.ordinary_bytes, s.segment),
            train_dictionary(words, s.toxic_bytes, s.segment))


def calibrate(figures: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Logistic weights by Newton's method, drawn slightly towards 0."""
    weights = np.zeros(figures.shape[1])
    pull = np.diag([1e-2] * (len(weights) - 1) + [1e-6])
    for _ in range(30):
        p = probability(figures @ weights)
        slope = figures.T @ (toxic - p) - pull @ weights
        weights += np.linalg.solve((figures * (p * (1 - p))[:, None]).T @ figures + pull, slope)
    return tuple(map(float, weights))


def probability(value):
    return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def train(rows: list[bytes], toxic: np.ndarray, s: ToxicitySettings = ToxicitySettings()) -> ToxicityModel:
    """Fit dictionaries and calibration to texts with labels (1 is toxic)."""
    rows = [text.lower() for text in rows]
    if not 0 < toxic.sum() < len(rows):
        share = float(toxic.mean()) if len(rows) else 0.0
        return ToxicityModel(b"", b"", (0.0, 0.0, 0.0, float(np.log((share + 1e-13) / (1 - share + 1e-13)))))
    fold = np.arange(len(rows)) % s.folds
    figures = np.zeros((len(rows), 4))
    for k in range(s.folds):
        others = np.flatnonzero(fold != k)
        distance = Distance(*train_distance([rows[i] for i in others], toxic[others], s), s)
        for i in np.flatnonzero(fold == k):
            figures[i] = distance.figures(rows[i])
    return ToxicityModel(*train_distance(rows, toxic, s), calibrate(figures, toxic))


def fit(docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()) -> ToxicityModel:
    """Train on labelled documents; `labels` has doc_id and toxic."""
    s = settings
    chosen = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(s.max_rows))
    # At most max_rows pairs of numbers.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def spread(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept = []
        for text in texts(batch):
            pieces = windows(text, 512)
            kept.append(b"".join(pieces[::-(-len(text) // s.max_bytes) or 1]))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(kept, pa.binary())],
                                          names=["doc_id", "toxic", "text"])
    table = map_batches(rows, spread, "doc_id long, toxic int, text binary").toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return train(table.column("text").to_pylist(), table.column("toxic").to_numpy().astype(float), s)


def score_toxicity(docs: DataFrame, model: ToxicityModel,
                   settings: ToxicitySettings = ToxicitySettings()) -> DataFrame:
    """doc_id and score (0 to 1, higher is more toxic) of every document."""
    weights = np.array(model.weights)

    def run(batches):
        distance = Distance(model.ordinary, model.toxic, settings)
        for batch in batches:
            scores = [float(probability(distance.figures(text) @ weights)) for text in texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
