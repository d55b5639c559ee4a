"""The corpus stages in sequence on rows that share a doc_id or have none."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from cartlane.llm import jaccard_join
from cartlane.llm.storage import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented_text(rng: random.Random, words: int = 120) -> str:
    """A made-up text of random words."""
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(words))


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", "a", len(text or "")) for i, text in rows], SCHEMA)


def test_one_copy_of_a_repeated_row_stays(spark):
    rng = random.Random(1)
    texts = [invented_text(rng) for _ in range(6)]
    docs = documents(spark, [(0, texts[0]), *[(1, texts[1])] * 3, (2, texts[1]), (3, texts[2]), (3, texts[3]),
                             (None, texts[4]), (None, texts[4]), (None, texts[5])])
    left = jaccard_join.one_of_each(docs)
    assert left.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter(
        zip([0, 1, 3, 3, None, None], texts))
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stored(stage(spark, docs, ""), "stage")
    assert Counter(r.text for r in docs.collect()) == Counter(texts)


def test_a_poor_row_takes_no_other_along(spark):
    rng = random.Random(2)
    good = [invented_text(rng) for _ in range(4)]
    docs = documents(spark, [(None, good[0]), (None, good[1]), (None, "poor"), (7, good[2]), (7, "poor"), (8, good[3])])
    left = corpus_pipeline.drop_poor_documents(spark, docs, "")
    assert sorted(r.text for r in left.collect()) == sorted(good)


def test_the_mix_repeats_each_row_by_itself(spark):
    rng = random.Random(3)
    rows = [(None if i % 3 == 0 else i % 3, invented_text(rng, 50)) for i in range(30)]
    # One source alone is taken whole, every row once.
    mixed = corpus_pipeline.mix_to_weights(spark, documents(spark, rows), "")
    assert Counter((r.doc_id, r.text) for r in mixed.collect()) == Counter(rows)


def test_all_stages_with_clashing_columns(spark):
    rng = random.Random(4)
    passage = invented_text(rng, 55)
    texts = [invented_text(rng) for _ in range(12)]
    texts += [f"{invented_text(rng)} {passage} {invented_text(rng)}" for _ in range(3)] + [texts[0], "poor", None, ""]
    extra = ["_id", "_kept", "kept", "n_removed", "copies", "_taken", "_row", "further", "key", "a.b"]
    docs = documents(spark, list(enumerate(texts)))
    for name in extra:
        docs = docs.withColumn(name, F.lit(1))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stored(stage(spark, docs, ""), "stage")
        assert set(columns) <= set(docs.columns), name
        if name == "repeated text":
            left = [r.text for r in docs.collect()]
            assert len(left) == 15 and not any(passage in text for text in left)
            assert all(any(text in whole for whole in left) for text in texts[1:12])
    pieces = corpus_pipeline.STAGES[4][1](spark, docs, "").collect()
    assert sum(p.length for p in pieces) == sum({p.doc_id: p.doc_tokens for p in pieces}.values())


def test_the_whole_pipeline_on_an_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
