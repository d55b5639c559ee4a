"""Document operators against brute-force versions on small tables with odd rows."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartlane.llm import (
    jaccard_join,
    language_model,
    packing,
    quality_model,
    quality_rules,
    repeated_text,
    source_mix,
)
from cartlane.llm.batches import WordHashes
from cartlane.llm.storage import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, place string"


def invented_texts() -> list[str | None]:
    """Made-up texts: random words, near and exact copies, shared passages and odd cases."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    found: list[str | None] = [text(rng.randint(12, 300)) for _ in range(60)]
    passage = text(90)
    for i in range(8):
        found.append(text(30) + " " + passage + " " + text(20))
        copy = found[0].split()
        copy[3 * i] = "changed"
        found.append(" ".join(copy))
    found += [found[5], found[5].upper(), None, "", " \n\t", "one", "one", "é ü 漢字", "ab " * 400, "x" * 900]
    return found


@pytest.fixture(scope="module")
def texts():
    return invented_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "a", "b"][i % 3], len(t or ""), "clash")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs, texts, empty):
    sets = [shingle_set(t) for t in texts]
    root = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 75 * len(a | b) and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert jaccard_join.one_of_each(docs).count() == len(set(root))
    assert jaccard_join.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("most_stretches", [500, 1])
def test_repeats_match_every_window(docs, texts, most_stretches):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[k:k + 400] for t in raw for k in range(len(t) - 399))
    settings = repeated_text.RepeatSettings(most_stretches=most_stretches)
    got = {r.doc_id: r for r in repeated_text.remove_repeats(docs, settings).collect()}
    for i, t in enumerate(raw):
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 399):
            if seen[t[k:k + 400]] > 1:
                gone[k:k + 400] = True
        assert bytes(got[i].kept) == bytes(np.frombuffer(t, np.uint8)[~gone])
        assert got[i].n_removed == gone.sum()
        assert got[i].n_spans == (np.diff(gone.astype(int), prepend=0) == 1).sum()


def test_only_stretches_with_a_recurring_anchor_are_written(spark):
    rng = random.Random(8)
    # Made-up texts of random letters, the last two sharing their middle.
    texts = ["".join(rng.choices("abcdefgh ", k=3000)) for _ in range(40)]
    texts[-1] = texts[-1][:999] + "1" + texts[-2][1000:2000] + "2" + texts[-1][2001:]
    docs = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    settings = repeated_text.RepeatSettings()
    found = {r.key for r in repeated_text._find_stretches(docs, settings).collect()}
    assert {38, 39} <= found and len(found) < 5
    spans = repeated_text.repeated_spans(docs, settings).collect()
    assert {(r.key, p) for r in spans for p in range(r.first, r.last + 1)} == {
        (key, p) for key in (38, 39) for p in range(1000, 1601)}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {f.getPath() for f in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(disk.getAllFiles())
                     if f.getName().startswith("shuffle_")}
    before = files()
    table = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "groups")
    for _ in range(50):  # files are removed in the background
        if files() <= before:
            break
        time.sleep(0.1)
    assert files() <= before
    assert table.count() == 7


def test_repeats_of_an_empty_table(empty):
    assert repeated_text.without_repeats(empty).columns == empty.columns
    assert repeated_text.without_repeats(empty).count() == 0


def test_matching_statistics_match_brute_force():
    rng = np.random.default_rng(2)
    symbols = rng.integers(0, 2, 120)
    longest = lambda i, j: next((k for k in range(len(symbols)) if max(i, j) + k >= len(symbols)
                                 or symbols[i + k] != symbols[j + k]), 0)
    want = [max(longest(i, j) for j in range(len(symbols)) if j != i) for i in range(len(symbols))]
    assert repeated_text.matching_statistics(symbols).tolist() == want


def test_rule_statistics_match_brute_force(docs, texts, empty):
    got = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    for i, text in enumerate(t or "" for t in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {p for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for p in range(k, k + 5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (row.base_failed and row.kept)
    assert quality_rules.judge_quality(empty).count() == 0


def test_outliers_are_rejected_and_their_like_kept(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 9)))
    rows = [(i, " ".join(word() + ("###" if i < 5 else "") for _ in range(120)), "en", "a") for i in range(300)]
    got = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in got.where("NOT kept").collect()} == set(range(5))


def robust_cloud(rows: np.ndarray, rule: quality_rules.OutlierRule) -> tuple[np.ndarray, np.ndarray, int]:
    """Centre, widened covariance and size of the densest part of `rows`, step by step."""
    floor = np.diag(np.square(list(quality_rules.FEATURES.values())))
    at = lambda values, share: np.sort(values, axis=0)[max(1, int(np.ceil(share * len(values)))) - 1]
    distance2 = lambda m, c: np.einsum("ri,ij,rj->r", rows - m, np.linalg.inv(c), rows - m)
    centre, covariance = at(rows, 0.5), floor
    for _ in range(rule.steps):
        apart = distance2(centre, covariance)
        core = rows[apart <= at(apart, rule.core_share) * (1 + 1e-9)]
        centre, covariance, n = core.mean(0), np.cov(core.T, bias=True) + floor, len(core)
    spread = max(at(distance2(centre, covariance), rule.core_share) / 6.626, 1)
    return centre, covariance * spread, n


def test_each_group_has_its_own_blended_estimate(spark):
    rng, rule, names = np.random.default_rng(5), quality_rules.OutlierRule(), list(quality_rules.FEATURES)
    groups = {("en", "a"): 150, ("en", None): 40, (None, "b"): 3, ("de", "b"): 1}
    rows = {g: rng.normal(i, 0.2 + 0.1 * i, (n, 5)) for i, (g, n) in enumerate(groups.items())}
    stats = spark.createDataFrame([(*g, *map(float, z)) for g, own in rows.items() for z in own],
                                  "lang string, source string, " + ", ".join(f"{z} double" for z in names))
    got = {(r.lang, r.source): r for r in quality_rules.robust_estimates(stats, rule).collect()}
    assert set(got) == set(groups)
    all_centre, all_covariance, _ = robust_cloud(np.concatenate(list(rows.values())), rule)
    for group, own in rows.items():
        centre, covariance, n = robust_cloud(own, rule) if len(own) > 1 else (
            own[0], np.diag(np.square(list(quality_rules.FEATURES.values()))), 1)
        w = n / (n + rule.shared_rows * rule.core_share)
        mixed = w * covariance + (1 - w) * all_covariance + w * (1 - w) * np.outer(centre - all_centre, centre - all_centre)
        factor = np.array([[got[group][f"l{i}{j}"] if j <= i else 0 for j in range(5)] for i in range(5)])
        assert np.allclose([got[group][f"m{i}"] for i in range(5)], w * centre + (1 - w) * all_centre)
        assert np.allclose(factor @ factor.T, mixed)


def test_mix_comes_near_its_targets(spark, empty):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(1, 200), "abcd"[i % 4] if i % 10 else None) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = source_mix.mix_sources(docs).toPandas()
    assert len(mix) == 800 and mix["copies"].between(0, 3).all()
    by_source = mix.assign(taken=mix["copies"] * mix["size"]).groupby("source", dropna=False)
    assert ((by_source["taken"].sum() - by_source["target"].first()).abs() < 30).all()
    assert abs(by_source["target"].first().sum() - mix["size"].sum()) < 1e-6 * mix["size"].sum()
    again = source_mix.mix_sources(docs).toPandas()
    assert sorted(map(tuple, again[["doc_id", "copies"]].to_numpy())) == sorted(
        map(tuple, mix[["doc_id", "copies"]].to_numpy()))
    assert source_mix.mix_sources(empty).count() == 0


def test_balance_is_fair_to_every_length():
    rng = np.random.default_rng(4)
    sizes = np.sort(rng.lognormal(5, 1, 1000).round())
    taken = np.mean([source_mix.balance(sizes[order], np.full(1000, 0.3), rng)[np.argsort(order)]
                     for order in (rng.permutation(1000) for _ in range(40))], axis=0)
    assert np.abs(taken.reshape(10, 100).mean(1) - 0.3).max() < 0.04


def test_packing_places_every_token_once(spark, texts, empty):
    path = packing.default_vocabulary()
    # Made-up texts that hold the vocabulary's added token.
    texts = [*texts, "one<|endoftext|>two", "<|endoftext|> <|endoftext|><|endoftext", "a <|endoftext|>\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.path.dirname(path), "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, path).toPandas()
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own = pieces[pieces["doc_id"] == i].sort_values("start")
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert own["length"].sum() == len(ids) == own["doc_tokens"].iloc[0]
        assert [crc32(ids[s:s + n].tobytes()) for s, n in zip(own["start"], own["length"])] == own["ids_crc32"].tolist()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence["length"].sum() <= 2048
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
    assert packing.pack_documents(empty, path).count() == 0


def test_differencing_keeps_sums_close():
    rng = random.Random(9)
    sizes = [rng.randint(1, 512) for _ in range(900)]
    found = packing.difference(sizes, 120)
    assert sorted(i for _, items in found for i in items) == list(range(900))
    assert max(s for s, _ in found) - min(s for s, _ in found) < 60


def test_quality_model_tells_unseen_documents_apart(spark, docs, empty):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    text = lambda good: " ".join(w + ("" if good else "!!") for w in rng.choices(words, k=60))
    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_model.fit(table.drop("quality"), table.where("doc_id < 300"))
    scored = quality_model.score_quality(table, model).join(table, "doc_id").where("doc_id >= 300")
    assert scored.where((F.col("score") >= 0.5).cast("int") == F.col("quality")).count() >= 290
    assert quality_model.score_quality(docs, model).where("score BETWEEN 0 AND 1").count() == docs.count()
    assert quality_model.score_quality(empty, model).count() == 0


def test_sum_of_squares_identity():
    rng = np.random.default_rng(0)
    weights, factors, values = rng.normal(size=9), rng.normal(size=(9, 3)), rng.normal(size=5)
    ids = np.array([0, 2, 3, 7, 8])
    pairs = sum(factors[a] @ factors[b] * values[i] * values[j]
                for i, a in enumerate(ids) for j, b in enumerate(ids) if i < j)
    assert np.isclose(quality_model.margin(weights, factors, ids, values), weights[ids] @ values + pairs)


def test_language_model_prefers_word_order(spark, empty):
    rng = random.Random(5)
    chain = [f"w{i}" for i in range(40)]
    ordered = lambda: [chain[(s + k) % 40] for s in [rng.randrange(40)] for k in range(60)]
    rows = [(i, " ".join(ordered())) for i in range(1500)]
    rows += [(2000 + i, " ".join(rng.sample(ordered(), 60))) for i in range(20)] + [(3000, None), (3001, "")]
    settings = language_model.NetworkSettings(batch=512)
    scores = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), settings).toPandas()
    fluent, shuffled = (scores[scores["doc_id"].between(*r)]["per_word"] for r in ((0, 1999), (2000, 2999)))
    assert fluent.mean() > shuffled.mean() + 0.3
    assert scores[scores["doc_id"] >= 3000]["log_likelihood"].tolist() == [0.0, 0.0]
    assert language_model.score_documents(empty).count() == 0


@pytest.mark.parametrize("slots", [1 << 15, 64])
def test_language_model_knows_every_word_and_its_neighbours(spark, slots):
    rng = random.Random(7)
    pair = lambda i, j: f"a{i} b{j}"
    rows = [(n, " ".join(pair(i, i) for i in rng.choices(range(300), k=40))) for n in range(1500)]
    rows += [(5000 + n, " ".join(pair(i, i) for i in rng.choices(range(300), k=40))) for n in range(20)]
    rows += [(6000 + n, " ".join(pair(i, (i + n + 1) % 300) for i in rng.choices(range(300), k=40))) for n in range(20)]
    rows += [(7000 + n, " ".join(f"once{n}x{k}" for k in range(80))) for n in range(20)]
    settings = language_model.NetworkSettings(slots=slots, batch=512)
    scores = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), settings).toPandas()
    usual, swapped, once = (scores[scores["doc_id"] // 1000 == k]["per_word"].mean() for k in (5, 6, 7))
    # All words of the first two groups are equally frequent, about 200 times each.
    assert usual > swapped + 0.3
    assert swapped > once + 2


def test_each_word_in_a_shared_slot_gets_one_number():
    rng = np.random.default_rng(8)
    tables = [np.column_stack([rng.integers(0, 5, n), rng.integers(0, 9, n), 4 * rng.integers(0, 9, n)]).astype(np.uint64)
              for n in (30, 50)]
    group = pd.DataFrame({"bucket": 0, "batch": [7, 9], "packed": [t.tobytes() for t in tables]})
    told = language_model.tell_apart(group, 4)
    whole = np.concatenate(tables)
    assert told["batch"].tolist() == [7, 9]
    assert [len(v) // 8 for v in told["logs"]] == [30, 50]
    assert np.array_equal(np.frombuffer(b"".join(told["logs"])), language_model.log_shares(whole[:, 1], whole[:, 2], 4))


def test_scores_do_not_depend_on_the_number_of_buckets(spark):
    rng = random.Random(9)
    rows = [(n, " ".join(f"w{rng.randrange(400)}" for _ in range(n % 50))) for n in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    one, many = (language_model.score_documents(docs, language_model.NetworkSettings(slots=64, bucket=size))
                 .toPandas().sort_values("doc_id") for size in (1_000_000, 200))
    assert np.allclose(one["log_likelihood"], many["log_likelihood"])


def test_texts_are_read_only_to_count_and_to_encode_their_words(spark):
    read = spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch
    docs = spark.createDataFrame([(n, f"a b{n}") for n in range(50)], "doc_id long, text string")
    assert len(language_model.score_documents(docs.mapInArrow(watched, docs.schema)).collect()) == 50
    assert read.value == 2 * 50


def test_words_of_a_batch_are_those_of_its_texts():
    found = [" A  b\x0b\x0ca ", None, "", "\t\n", "\u00c9a\u00a0B\x1cc \u00e9 a", "b"]
    whole = pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["text"])
    for batch, values in ((whole, found), (whole.slice(2, 3), found[2:5]), (whole.slice(1, 3), found[1:4])):
        words = [(text or "").encode().lower().split() for text in values]
        hashes, place, sizes = language_model.split_words(batch)
        assert sizes.tolist() == [len(w) for w in words]
        assert hashes[place].tolist() == WordHashes().of(sum(words, [])).tolist()
        assert len(hashes) == len(set(hashes.tolist())) == len(set(sum(words, [])))


def test_tree_gives_every_slot_its_own_turns():
    rng = np.random.default_rng(4)
    for counts in (rng.zipf(1.5, 3000).clip(0, 10 ** 6), np.array([0, 5, 0, 3]), np.array([0, 0]), 2 ** np.arange(20)):
        tree = language_model.Tree(counts)
        slots = np.flatnonzero(np.append(1, counts[1:]))
        ways = {tuple((tree.nodes[k, slot], tree.sides[k, slot]) for k in range(tree.length[slot])) for slot in slots}
        assert len(ways) == len(slots) == len(tree.prior) + 1
        # The turns that are learnt together are the first ones of every way.
        near = language_model._CROWN + language_model._BRANCH
        crown, branch = tree.subtree_sides()
        turns = np.count_nonzero(crown, 1) + np.count_nonzero(branch, 1)
        assert np.array_equal(turns[slots], np.minimum(tree.length[slots], near))


def test_shares_within_a_slot_add_up():
    rng = np.random.default_rng(6)
    words, before = rng.integers(0, 12, (2, 500)).astype(np.uint64) * np.uint64(4) + np.uint64(2)
    chances = {(b, w): p for b, w, p in zip(before, words, np.exp(language_model.log_shares(before, words, 4)))}
    for b in set(before):
        seen = {w for c, w in chances if c == b}
        unseen = sum((words == w).sum() for w in set(words) - seen) / 500 * len(seen) / (before == b).sum()
        assert np.isclose(sum(chances[b, w] for w in seen) + unseen, 1)
