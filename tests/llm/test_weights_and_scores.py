"""Whitening, toxicity and importance resampling on small tables with odd rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from hashlib import sha256
from math import floor, inf, log, nan
from zlib import crc32

import numpy as np
import pytest

from cartlane.llm import importance, queries, toxicity, whitening

VECTORS = "vec_id long, embedding array<float>, n int, packed string"
TEXTS = "doc_id long, text string, score int, row string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 1, "clash") for i, v in rows], VECTORS)


def test_whitening_matches_an_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    spread = rng.normal(size=(6, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]
    points = (rng.normal(size=(300, 6)) @ spread).round(3).astype(np.float32)
    # Made-up hard cases: a constant dimension, one that repeats another, copies and unusable rows.
    points = np.column_stack([points, np.full(300, 7), points[:, 0]]).astype(np.float32)
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(None, points[0].tolist())] * 40
    bad = [(1000, None), (1001, []), (1002, [None] * 8), (1003, [nan] * 8), (1004, [inf] + [0.0] * 7)]
    got = whitening.whiten_embeddings(vectors(spark, rows + bad)).collect()
    whole = np.floor(points.astype(float) * 256).astype(int)
    distinct = np.unique(whole, axis=0)
    n, centred = len(distinct), distinct - distinct.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    assert Counter(r.vec_id for r in got) == {**{i: 4 for i in range(300)}, None: 160}
    assert {r.n for r in got} == {n}
    assert max(r.identity_error for r in got) < 1e-9
    for k in range(1, 5):
        mine = {r.vec_id: r for r in got if r.component == k}
        want = (whole - distinct.mean(0)) @ directions[:, -k] / np.sqrt(values[-k])
        found = np.array([mine[i].whitened for i in range(300)])
        assert min(np.abs(found - want).max(), np.abs(found + want).max()) < 1e-8
        assert mine[0].explained == pytest.approx(values[-k] / values.sum(), rel=1e-9)
        sums = distinct.sum(0)
        assert all(int(mine[i].deviation) == ((n * whole[i] - sums) ** 2).sum() for i in range(300))


def test_whitening_without_variance_is_empty(spark):
    assert whitening.whiten_embeddings(vectors(spark, [])).count() == 0
    assert whitening.whiten_embeddings(vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0


def test_deviations_are_exact_beyond_64_bits():
    rows = np.array([[2 ** 31, -5], [1, 2]])
    want = [(10 ** 9 * int(a) - 7) ** 2 + (10 ** 9 * int(b) + 9) ** 2 for a, b in rows]
    assert whitening.deviations(rows, 10 ** 9, (7, -9)) == want


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [crc32(r.encode()) for r in runs]


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_matches_brute_force(spark, longest):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeÉ漢", k=rng.randint(1, 4))) for _ in range(200)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(400)]
    texts += [None, "", " - ", "A a-A. " * 30, "lone", texts[0]]
    docs = [(i, t) for i, t in enumerate(texts)] + [(7, texts[7])] * 3 + [(None, texts[8])]
    target = [" ".join(rng.choices(words[:50], k=40)) for _ in range(10)] + [None]
    s = importance.ResampleSettings(longest=longest, buckets=64, pivots=3, percent=20)
    table = spark.createDataFrame([(i, t, 0, "clash") for i, t in docs], TEXTS).repartition(5)
    got = importance.resample(table, spark.createDataFrame([(t,) for t in target], "text string"), s).collect()

    count = lambda group: Counter(f % 64 for t in group for f in features(t, longest)[1])
    have, want = count(t for _, t in docs), count(target)
    total, wanted = sum(have.values()), sum(want.values())
    gain = [floor(1000 * log((want[b] + 1) * (total + 64) / ((have[b] + 1) * (wanted + 64)))) for b in range(64)]
    rows = []
    for i, t in docs:
        n, found = features(t, longest)
        h = int(sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[f % 64] for f in found)
        rows.append((i, n, len(found), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    drawn = able[:20 * len(able) // 100]
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in got) == Counter((r[0], *r[2:]) for r in rows)
    ranks = sorted((r["rank"], r.doc_id, r.score) for r in got if r["rank"] is not None)
    assert ranks == [(k + 1, r[0], r[4]) for k, r in enumerate(drawn)]


def test_resampling_an_empty_table(spark):
    empty = spark.createDataFrame([], TEXTS)
    assert importance.resample(empty, empty).count() == 0


def test_toxicity_finds_held_out_insults(spark):
    rng = random.Random(6)
    syllables = ["ter", "an", "ing", "the", "ol", "re", "sha", "ver", "um", "ti"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 3)))
    insults = ["blockhead", "numbskull", "wretched", "dimwit"]  # made up for the test

    def text(toxic):
        words = [word() for _ in range(rng.randint(30, 200))]
        for _ in range(len(words) // 20 + 1 if toxic else 0):
            words[rng.randrange(len(words))] = rng.choice(insults)
        return " ".join(words)
    labels = [int(i % 5 == 0) for i in range(600)]
    rows = [(i, text(t)) for i, t in enumerate(labels)] + [(None, None), (700, ""), (701, "x" * 50_000), (1, "again")]
    docs = spark.createDataFrame([(i, t, 0, "clash") for i, t in rows], TEXTS)
    known = [(i, t) for i, t in enumerate(labels) if i < 400] + [(5, 0), (None, 1), (8, None)]
    marks = spark.createDataFrame(known, "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, toxicity.fit(docs, marks)).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    right = [(r.score >= 0.3) == bool(labels[r.doc_id]) for r in found if 400 <= (r.doc_id or 0) < 600]
    assert sum(right) / len(right) > 0.95
    odd = {r.doc_id: r.score for r in found if r.doc_id in (None, 700, 701)}
    assert all(score < 0.3 for score in odd.values())
    one_kind = toxicity.fit(docs, marks.where("toxic = 0"))
    assert {r.score < 1e-6 for r in toxicity.score_toxicity(docs, one_kind).collect()} == {True}
    assert toxicity.score_toxicity(docs.limit(0), one_kind).count() == 0


def test_toxicity_of_labelled_documents(spark, medium_tables):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(os.path.join(medium_tables, "labels.parquet")).collect()}
    rows = [r for r in queries.toxicity_scores(spark, medium_tables).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in rows) / len(rows) > 0.9
