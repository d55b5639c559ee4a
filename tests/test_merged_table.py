"""The merged raw table: landing, merging, restarts, stopped and competing writers."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from cartlane.operators.ingest import land_raw
from cartlane.sources.files import files_below, names_in
from cartlane.sources.merged_table import MergedTable

DAY, NEXT_DAY = 1_709_294_400, 1_709_380_800


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def batch(spark, start: int, n: int, now: int = DAY):
    """Rows with texts that hardly compress, so that file sizes follow the number of rows."""
    made = spark.range(start, start + n, 1, 1).select(
        F.concat_ws("", *[F.sha2(F.concat_ws("-", "id", F.lit(i)), 256) for i in range(4)]).cast("binary").alias("value"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.timestamp_seconds(F.lit(DAY)).alias("timestamp"))
    return land_raw(made, F.timestamp_seconds(F.lit(now)))


def landed(spark, root: str, batches: int, n: int = 12_000) -> MergedTable:
    table = MergedTable(root)
    for i in range(batches):
        table.land(batch(spark, i * n // batches, n // batches), "stream", i)
    return table


def test_merge_keeps_rows_and_removes_small_files(spark, scratch):
    table = MergedTable(scratch)
    for i in range(6):
        table.land(batch(spark, i * 10, 10, DAY if i < 4 else NEXT_DAY), "stream", i)
    before = rows(table.read(spark))
    report = table.merge(spark)
    assert [(d.files_before, d.files_after) for d in report] == [(4, 1), (2, 1)]
    table.remove_replaced(spark)
    assert rows(table.read(spark)) == before and sum(before.values()) == 60
    stored = [sizes for part in names_in(spark, table.data) for sizes in files_below(spark, f"{table.data}/{part}").values()]
    assert sum(map(len, stored)) == 2
    assert len(names_in(spark, table.commits)) == 1


def test_file_count_follows_the_bytes_not_the_batches(spark, scratch):
    target, counts = 300_000, set()
    for batches in (3, 8):
        table = landed(spark, os.path.join(scratch, str(batches)), batches)
        table.merge(spark, target)
        parts = table.state(spark).parts
        files, size = sum(p.files for p in parts), sum(p.size for p in parts)
        assert 1 < files <= -(-size // target) + 1
        counts.add(files)
        assert table.read(spark).select("offset").distinct().count() == 12_000 == table.read(spark).count()
        table.merge(spark, target)
        assert table.state(spark).parts == parts
    assert len(counts) == 1


def test_a_merge_writes_the_rows_once_though_they_shrink(spark, scratch, monkeypatch):
    table = MergedTable(scratch)
    for i in range(24):
        table.land(batch(spark, i * 4_096, 4_096), "stream", i)
    size = sum(p.size for p in table.state(spark).parts)
    write, written = table._write, []

    def noted(*args, **options):
        written.append(write(*args, **options))
        return written[-1]

    monkeypatch.setattr(table, "_write", noted)
    # Unmerged, the files hold just enough for four of these; merged, they no longer do.
    table.merge(spark, size // 4)
    assert len(written) == 1 and sum(p.size for p in written[0]) < size // 4 * 4
    assert table.read(spark).select("offset").distinct().count() == 24 * 4_096


def test_a_reader_from_before_the_merge_finishes(spark, scratch):
    table = landed(spark, scratch, 3, 30)
    reader = table.read(spark)
    table.merge(spark)
    assert reader.count() == 30


def test_a_merge_stopped_halfway_changes_nothing(spark, scratch, monkeypatch):
    table = landed(spark, scratch, 3, 30)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(table, "_swap", stop)
        with pytest.raises(RuntimeError):
            table.merge(spark)
    assert table.read(spark).count() == 30
    again = MergedTable(scratch)
    assert len(again.unused(spark)) == 1
    again.merge(spark)
    again.remove_replaced(spark)
    assert again.read(spark).count() == 30
    # The small files are another run's, so they stay and are named.
    assert len(again.unused(spark)) == 4


def test_batches_landed_during_a_merge_stay(spark, scratch, monkeypatch):
    table = landed(spark, scratch, 3, 30)
    fill = table._fill_files

    def fill_while_landing(*args):
        merged = fill(*args)
        MergedTable(scratch).land(batch(spark, 30, 5), "stream", 3)
        return merged

    monkeypatch.setattr(table, "_fill_files", fill_while_landing)
    table.merge(spark)
    assert table.read(spark).select("offset").distinct().count() == 35 == table.read(spark).count()


def test_of_two_merges_one_counts(spark, scratch, monkeypatch):
    table = landed(spark, scratch, 3, 30)
    fill = table._fill_files

    def fill_after_another(*args):
        MergedTable(scratch).merge(spark)
        return fill(*args)

    monkeypatch.setattr(table, "_fill_files", fill_after_another)
    table.merge(spark)
    assert table.read(spark).count() == 30


def test_a_repeated_batch_lands_once_and_an_empty_one_adds_nothing(spark, scratch):
    table = landed(spark, scratch, 2, 20)
    table.merge(spark)
    table.land(batch(spark, 10, 10), "stream", 1)
    table.land(batch(spark, 0, 0), "stream", 2)
    assert table.read(spark).count() == 20
    assert MergedTable(scratch + "/none").read(spark).count() == 0
    assert MergedTable(scratch + "/none").merge(spark) == []
