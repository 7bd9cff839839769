"""Replication: windowed keyed loads and the streaming upsert, against SQL and by replay and restart."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from granary.operators import ingest as ing
from granary.plans import ingest as P
from granary.sources import SCHEMAS, KeyedTarget
from granary.streaming.upsert import apply_batch, stream_upsert
from tests.oracle import compare, duck

CASES = [
    ("incremental_installment_load", P.incremental_installment_load, P.INCREMENTAL_INSTALLMENT_LOAD_SQL, ["installment_id"]),
    ("incremental_settlement_load", P.incremental_settlement_load, P.INCREMENTAL_SETTLEMENT_LOAD_SQL, ["settlement_id"]),
    ("stream_settlement_upsert", P.stream_settlement_upsert, P.STREAM_SETTLEMENT_UPSERT_SQL, ["settlement_id"]),
]


@pytest.mark.parametrize("name,plan,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_against_sql(spark, request, folder, name, plan, sql, key):
    root = request.getfixturevalue(folder)
    compare(plan(spark, root), duck(root, sql), key)


D = decimal.Decimal
T0 = dt.datetime(2026, 1, 10, 12, 0, 0)


def _settlement(sid, status, stamp, principal="10.00", paid=dt.date(2026, 1, 5)):
    return (sid, "AR", 1000 + sid, "01", paid, D(principal), None, None, None, D("0.00"), D("0.00"), status, None, stamp)


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["settlements"])


def _as_set(df):
    return {tuple(r) for r in df.collect()}


def test_window_bounds_and_replay(spark, scratch_dir):
    rows = [
        _settlement(1, "N", T0),
        _settlement(2, "N", T0 + dt.timedelta(days=3)),
        # a later version of 1 that reverses it, and a row with no stamp (rejected)
        _settlement(1, "E", T0 + dt.timedelta(days=4)),
        _settlement(3, "N", None),
        # backdated: paid long before it was stamped, and a future-dated payment
        _settlement(4, "N", T0 + dt.timedelta(days=5), paid=dt.date(2025, 3, 1)),
        _settlement(5, "N", T0 + dt.timedelta(days=5), paid=dt.date(2027, 3, 1)),
    ]
    src = _rows(spark, rows)
    target = KeyedTarget(spark, os.path.join(scratch_dir, "t"), SCHEMAS["settlements"], "settlement_id")
    ing.load_window(src, target, T0 + dt.timedelta(days=3))
    assert {(r.settlement_id, r.status) for r in target.current().collect()} == {(1, "N"), (2, "N")}
    assert target.cursor() == T0 + dt.timedelta(days=3)
    ing.load_window(src, target, T0 + dt.timedelta(days=5))
    after = _as_set(target.current())
    assert {(r[0], r[11]) for r in after} == {(1, "E"), (2, "N"), (4, "N"), (5, "N")}
    # replaying the last window changes nothing
    ing.load_window(src, target, T0 + dt.timedelta(days=5))
    assert _as_set(target.current()) == after


def test_overlap_edges_are_exclusive_below_and_inclusive_above(spark):
    src = _rows(spark, [
        _settlement(1, "N", T0 - dt.timedelta(hours=48)),
        _settlement(2, "N", T0 - dt.timedelta(hours=47)),
        _settlement(3, "N", T0 + dt.timedelta(hours=1)),
        _settlement(4, "N", T0 + dt.timedelta(hours=2)),
    ])
    got = ing.extract_changes(src, cursor=T0, upper=T0 + dt.timedelta(hours=1))
    assert sorted(r.settlement_id for r in got.collect()) == [2, 3]


def test_restart_resumes_from_stored_cursor(spark, scratch_dir):
    src = _rows(spark, [_settlement(i, "N", T0 + dt.timedelta(days=i)) for i in range(1, 7)])
    path = os.path.join(scratch_dir, "t")
    first = KeyedTarget(spark, path, SCHEMAS["settlements"], "settlement_id")
    ing.replicate(src, first, [T0 + dt.timedelta(days=2)])
    # a new job over the same folder picks up the cursor written by the first
    again = KeyedTarget(spark, path, SCHEMAS["settlements"], "settlement_id")
    assert again.cursor() == T0 + dt.timedelta(days=2)
    out = ing.replicate(src, again, [T0 + dt.timedelta(days=6)])
    assert sorted(r.settlement_id for r in out.collect()) == [1, 2, 3, 4, 5, 6]


def _write_change_file(spark, folder, name, rows):
    _rows(spark, rows).coalesce(1).write.parquet(os.path.join(folder, name))


def test_stream_is_independent_of_batches_restarts_and_redelivery(spark, scratch_dir):
    changes = os.path.join(scratch_dir, "changes")
    # versions arrive out of order: the newest version of 1 comes first
    _write_change_file(spark, changes, "b1", [_settlement(1, "E", T0 + dt.timedelta(days=2)), _settlement(2, "N", T0)])
    _write_change_file(spark, changes, "b2", [_settlement(1, "N", T0), _settlement(3, "N", T0)])
    target = KeyedTarget(spark, os.path.join(scratch_dir, "target"), SCHEMAS["settlements"], "settlement_id")
    ckpt = os.path.join(scratch_dir, "ckpt")
    stream_upsert(spark, os.path.join(changes, "*"), SCHEMAS["settlements"], target, ckpt, files_per_batch=1)
    # a stop, then more files arrive and the job resumes from its checkpoint
    _write_change_file(spark, changes, "b3", [_settlement(2, "E", T0 + dt.timedelta(days=1), principal="11.00")])
    got = stream_upsert(spark, os.path.join(changes, "*"), SCHEMAS["settlements"], target, ckpt, files_per_batch=1)
    want = {(1, "E", D("10.00")), (2, "E", D("11.00")), (3, "N", D("10.00"))}
    assert {(r.settlement_id, r.status, r.principal) for r in got.collect()} == want
    # the last batch delivered a second time leaves the target as it was
    apply_batch(target, _rows(spark, [_settlement(2, "E", T0 + dt.timedelta(days=1), principal="11.00")]))
    assert {(r.settlement_id, r.status, r.principal) for r in target.current().collect()} == want


def test_stream_continues_a_target_loaded_by_windows(spark, scratch_dir):
    src = _rows(spark, [_settlement(1, "N", T0), _settlement(2, "N", T0)])
    target = KeyedTarget(spark, os.path.join(scratch_dir, "target"), SCHEMAS["settlements"], "settlement_id")
    ing.replicate(src, target, [T0])
    changes = os.path.join(scratch_dir, "changes")
    _write_change_file(spark, changes, "b1", [_settlement(3, "N", T0 + dt.timedelta(days=1))])
    got = stream_upsert(spark, os.path.join(changes, "*"), SCHEMAS["settlements"], target, os.path.join(scratch_dir, "ckpt"))
    assert sorted(r.settlement_id for r in got.collect()) == [1, 2, 3]
    assert target.cursor() == T0


def test_landing_cleans_and_keeps_the_whole_row(spark):
    # made-up source rows with a NUL character and a binary column
    df = spark.createDataFrame(
        [("01", 7, "caf\u0000e", bytearray(b"\x0a\xff"))], "branch_id string, number int, memo string, blob binary"
    )
    row = ing.land_raw(df, ["branch_id", "number"], ["branch_id"], "erp").first()
    assert (row.id, row.branch_id, row.source) == ("01_7", "01", "erp")
    assert row.payload == '{"branch_id":"01","number":7,"memo":"cafe","blob":"0aff"}'


def test_snapshot_replaces_only_its_date(spark, scratch_dir):
    path = os.path.join(scratch_dir, "snap")
    one = spark.createDataFrame([(1, D("1.00"))], "installment_id long, balance decimal(18,2)")
    two = spark.createDataFrame([(2, D("2.00"))], "installment_id long, balance decimal(18,2)")
    ing.replace_snapshot(one, path, "2026-06-19")
    ing.replace_snapshot(one, path, "2026-06-20")
    ing.replace_snapshot(two, path, "2026-06-20")
    got = sorted((str(r.as_of), r.installment_id) for r in spark.read.parquet(path).collect())
    assert got == [("2026-06-19", 1), ("2026-06-20", 2)]


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    versions=st.lists(st.tuples(st.integers(1, 6), st.integers(0, 50)), min_size=1, max_size=25, unique=True),
    cuts=st.lists(st.integers(0, 25), max_size=4),
    seed=st.integers(0, 1000),
)
def test_upsert_result_ignores_batch_boundaries_and_order(spark, versions, cuts, seed):
    rows = [_settlement(k, "N" if h % 3 else "E", T0 + dt.timedelta(hours=h), principal=f"{h}.00") for k, h in versions]
    random.Random(seed).shuffle(rows)
    bounds = sorted({0, len(rows), *[c for c in cuts if c < len(rows)]})
    stored = None
    for a, b in zip(bounds, bounds[1:]):
        stored = ing.upsert(stored, _rows(spark, rows[a:b]), ["settlement_id"])
        stored = spark.createDataFrame(stored.collect(), SCHEMAS["settlements"])
    latest = {}
    for r in rows:
        if r[0] not in latest or r[-1] > latest[r[0]][-1]:
            latest[r[0]] = r
    assert _as_set(stored) == set(latest.values())


def test_months_that_follow_each_other_are_one_range(spark):
    months = [dt.date(2024, 3, 1), dt.date(2023, 12, 1), dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 5, 1), dt.date(2025, 5, 1)]
    days = spark.sql("SELECT explode(sequence(DATE '2023-10-01', DATE '2025-07-31')) AS day UNION ALL SELECT NULL")
    held = days.where(ing.in_months(months, "day"))
    assert sorted(d for (d,) in held.collect()) == [d for (d,) in days.orderBy("day").collect() if d and d.replace(day=1) in months]
    assert held._jdf.queryExecution().analyzed().toString().count("last_day") == 3
    assert days.where(ing.in_months([], "day")).isEmpty()
