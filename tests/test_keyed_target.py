"""Keyed targets rewrite only the parts that a load changes, and finish a load that was stopped."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from granary.operators.ingest import merge_into, replace_children
from granary.plans import merges
from granary.sources import KeyedTarget
from tests.oracle import duck

T0 = dt.datetime(2026, 1, 10, 12)
ROWS = "id bigint, name string, changed_at timestamp"


def _files(path):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def _target(spark, folder, **kwargs):
    frame = spark.createDataFrame([], ROWS)
    return KeyedTarget(spark, os.path.join(folder, "t"), frame.schema, "id", **kwargs)


def _held(target):
    return {(r.id, r.name) for r in target.current().collect()}


def test_a_small_batch_leaves_other_parts_as_they_are(spark, scratch_dir):
    target = _target(spark, scratch_dir, run=10)
    merge_into(target, spark.range(50).select("id", F.lit("a").alias("name"), F.lit(T0).alias("changed_at")), T0)
    before = _files(f"{target.path}/data")
    merge_into(target, spark.createDataFrame([(12, "b", T0), (13, "old", T0 - dt.timedelta(1)), (None, "x", T0), (14, "x", None)], ROWS))
    after = _files(f"{target.path}/data")
    assert {path for path in before if "part=1/" not in path} == {path for path in after if "part=1/" not in path}
    assert all(after[path] == stamp for path, stamp in before.items() if path in after)
    assert not any(path in after for path in before if "part=1/" in path)
    assert _held(target) == {(i, "b" if i == 12 else "a") for i in range(50)}
    assert target.cursor() == T0


def test_a_load_stopped_before_it_reached_the_table_is_finished(spark, scratch_dir, monkeypatch):
    target = _target(spark, scratch_dir)
    merge_into(target, spark.createDataFrame([(1, "a", T0)], ROWS), T0)
    with monkeypatch.context() as patched:
        patched.setattr(KeyedTarget, "_apply", lambda self, load: None)  # the job ends here
        merge_into(target, spark.createDataFrame([(2, "b", T0)], ROWS), T0 + dt.timedelta(1))
    again = _target(spark, scratch_dir)
    assert _held(again) == {(1, "a"), (2, "b")}
    assert again.cursor() == T0 + dt.timedelta(1)


def test_a_load_stopped_before_its_state_changes_nothing(spark, scratch_dir):
    target = _target(spark, scratch_dir)
    merge_into(target, spark.createDataFrame([(1, "a", T0)], ROWS), T0)
    spark.createDataFrame([(1, "half", T0, "0")], f"{ROWS}, part string").write.partitionBy("part").parquet(f"{target.path}/staged/load=2")
    assert _held(target) == {(1, "a")}
    merge_into(target, spark.createDataFrame([(3, "c", T0)], ROWS))
    assert _held(target) == {(1, "a"), (3, "c")}


def test_an_empty_batch_moves_the_cursor_only(spark, scratch_dir):
    target = _target(spark, scratch_dir)
    merge_into(target, spark.createDataFrame([], ROWS), T0)
    assert (_held(target), target.cursor()) == (set(), T0)


def test_a_load_counts_its_rows_as_it_writes_them(spark, scratch_dir, monkeypatch):
    target, read, folders = _target(spark, scratch_dir, run=10), KeyedTarget._read, []
    monkeypatch.setattr(KeyedTarget, "_read", lambda self, folder: folders.append(folder) or read(self, folder))
    twice = spark.createDataFrame([(1, "a", T0), (1, "a", T0), (25, None, T0), (None, "x", T0)], ROWS)
    target.replace(twice, ["0", "2", "7"])
    assert folders == [f"{target.path}/staged/load=1"]
    assert [state.rows for state in target.states().collect()] == [3]
    assert sorted(r.id for r in target.current().collect()) == [1, 1, 25]
    target.replace(twice.where("false"), ["2"])
    assert sorted((state.load, state.rows) for state in target.states().collect()) == [(1, 3), (2, 0)]
    assert [r.id for r in target.current().collect()] == [1, 1]


def test_children_of_changed_parents_are_replaced(spark, scratch_dir):
    schema = "id bigint, parent string, changed_at timestamp"
    rows = spark.createDataFrame([(1, "a", T0), (2, "a", T0), (3, "b", T0)], schema)
    target = KeyedTarget(spark, f"{scratch_dir}/c", rows.schema, "id", part=F.pmod(F.xxhash64("parent"), F.lit(2)))
    replace_children(target, rows.select("parent").distinct(), rows, "parent")
    replace_children(target, spark.createDataFrame([("a",)], "parent string"), spark.createDataFrame([(2, "a", T0)], schema), "parent")
    assert {r.id for r in target.current().collect()} == {2, 3}


def test_ledger_refresh_rewrites_only_months_that_changed(spark, scratch_dir, sf0001):
    first = merges.ledger_replica_refresh(spark, sf0001, out=scratch_dir)
    held = {tuple(r) for r in first.collect()}
    before = _files(f"{scratch_dir}/postings/data")
    again = merges.ledger_replica_refresh(spark, sf0001, out=scratch_dir)
    assert {tuple(r) for r in again.collect()} == held
    assert _files(f"{scratch_dir}/postings/data") == before
    loads = spark.read.parquet(f"{scratch_dir}/loads").orderBy(F.desc("removed")).collect()
    lost = duck(sf0001, """SELECT count(*) FROM posting_replica WHERE entry_date >= DATE '2025-01-01'
        AND posting_id NOT IN (SELECT posting_id FROM postings WHERE entry_date >= DATE '2025-01-01')""").iloc[0, 0]
    assert [load.removed for load in loads] == [lost, 0]
