"""Managerial ledger, warehouse upkeep and balance audits: against SQL, and on rows built here."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from granary.operators import audit as aud
from granary.operators import ingest as ing
from granary.operators import managerial as mgr
from granary.operators import star
from granary.operators.export import export_csv, flatten, guard_formulas
from granary.plans import audit as A
from granary.plans import ledger as L
from granary.plans import warehouse as W
from granary.sources import SCHEMAS, KeyedTarget, RunLog, StreamRuns
from tests.oracle import compare, duck

CASES = [
    ("managerial_ledger", L.managerial_ledger, L.MANAGERIAL_LEDGER_SQL, ["branch_id", "account_id", "centre_id", "month_end"]),
    ("mapping_coverage", L.mapping_coverage, L.MAPPING_COVERAGE_SQL, ["kind", "detail", "branch_id", "account_id"]),
    ("planning_baseline", L.planning_baseline, L.PLANNING_BASELINE_SQL, ["line", "branch_id"]),
    ("payable_exclusions", A.payable_exclusions, A.PAYABLE_EXCLUSIONS_SQL, ["installment_id", "reason"]),
    ("balances_with_write_off", A.balances_with_write_off, A.BALANCES_WITH_WRITE_OFF_SQL, ["installment_id"]),
    ("snapshot_drift", A.snapshot_drift, A.SNAPSHOT_DRIFT_SQL, ["installment_id"]),
    ("recent_settlement_refresh", A.recent_settlement_refresh, A.RECENT_SETTLEMENT_REFRESH_SQL, ["installment_id"]),
    ("backfill_windows", W.backfill_windows, W.BACKFILL_WINDOWS_SQL, ["branch_id", "month"]),
    ("ledger_delete_reconcile", W.ledger_delete_reconcile, W.LEDGER_DELETE_RECONCILE_SQL, ["posting_id"]),
    ("inbound_returns_summary", W.inbound_returns_summary, W.INBOUND_RETURNS_SUMMARY_SQL, ["level", "branch_id", "operation_id"]),
]


@pytest.mark.parametrize("name,plan,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_against_sql(spark, request, folder, name, plan, sql, key):
    root = request.getfixturevalue(folder)
    compare(plan(spark, root), duck(root, sql), key)


def test_branch_directory_order(spark, sf001):
    got = W.branch_directory(spark, sf001)
    compare(got, duck(sf001, W.BRANCH_DIRECTORY_SQL), None, ordered=True)


D = decimal.Decimal
T0 = dt.datetime(2026, 6, 1, 10, 0, 0)


def _inst(spark, rows):
    full = []
    for iid, side, amount, status, stamp in rows:
        full.append((iid, side, 100 + iid, None, 1, "01", "P1", None, "DP", str(iid), None,
                     dt.date(2026, 5, 1), dt.date(2026, 6, 10), D(amount), status, None, None, None, None, stamp))
    return spark.createDataFrame(full, SCHEMAS["installments"])


def _sett(spark, rows):
    full = []
    for sid, iid, principal, status, paid, stamp in rows:
        full.append((sid, "AR", iid, "01", paid, D(principal), None, None, None, D("0"), D("0"), status, None, stamp))
    return spark.createDataFrame(full, SCHEMAS["settlements"])


def _quotes(spark):
    return spark.createDataFrame([], SCHEMAS["quotes"])


def test_snapshot_drift_names_the_cause(spark):
    inst = _inst(spark, [
        (1, "AR", "100.00", "A", T0),
        (2, "AR", "100.00", "A", T0),
        (3, "AR", "100.00", "A", T0),
        # recorded only after the snapshot although issued before it
        (4, "AR", "50.00", "A", T0 + dt.timedelta(days=40)),
        (5, "AR", "100.00", "A", T0),
    ])
    sett = _sett(spark, [
        (10, 1, "40.00", "N", dt.date(2026, 6, 5), T0 + dt.timedelta(days=5)),
        # keyed in three weeks after the snapshot, paid before it
        (11, 2, "30.00", "N", dt.date(2026, 6, 15), T0 + dt.timedelta(days=40)),
        # counted in the snapshot, reversed afterwards
        (12, 3, "100.00", "N", dt.date(2026, 6, 12), T0 + dt.timedelta(days=12)),
        (12, 3, "100.00", "E", dt.date(2026, 6, 12), T0 + dt.timedelta(days=45)),
    ])
    got = {r.installment_id: (r.difference, r.cause) for r in aud.snapshot_drift(inst, sett, _quotes(spark), "2026-06-20").collect()}
    assert got == {
        2: (D("-30.00"), aud.DRIFT_CAUSES[2]),
        3: (D("100.00"), aud.DRIFT_CAUSES[1]),
        4: (D("50.00"), aud.DRIFT_CAUSES[0]),
    }


def test_balance_parity_counts_gaps_and_examples(spark):
    official = spark.createDataFrame([(1, D("10.00")), (2, D("5.00")), (3, D("7.00")), (4, D("1.00"))], "installment_id long, balance decimal(18,2)")
    computed = spark.createDataFrame([(1, D("10.00")), (2, D("4.00")), (3, D("9.50"))], "installment_id long, balance decimal(18,2)")
    rows = {r.outcome: r for r in aud.balance_parity(official, computed, examples=1).collect()}
    assert (rows["different"].rows, rows["different"].total_gap, rows["different"].largest_gap) == (2, D("3.50"), D("2.50"))
    assert [e.installment_id for e in rows["different"].examples] == [3]
    assert (rows["missing"].rows, rows["missing"].total_gap) == (1, D("1.00"))


def test_payable_exclusion_zeroes_the_balance(spark):
    inst = _inst(spark, [(1, "AP", "80.00", "RN", T0), (2, "AP", "80.00", "NN", T0)])
    ex = aud.payable_exclusions(inst)
    assert [(r.installment_id, r.reason, r.effective_date) for r in ex.collect()] == [(1, aud.RENEGOTIATED, T0.date())]
    from granary.operators import finance as fin

    b = fin.installment_balances(inst, _sett(spark, []), _quotes(spark), "2026-06-20", exclusions=ex)
    assert {r.installment_id: (r.balance, r.excluded) for r in b.collect()} == {1: (D("0.00"), True), 2: (D("80.00"), False)}


def test_write_off_within_tolerance_respects_cutoff(spark):
    inst = _inst(spark, [(1, "AR", "100.00", "A", T0), (2, "AR", "100.00", "A", T0)])
    sett = _sett(spark, [
        (10, 1, "99.50", "N", dt.date(2026, 5, 20), T0),
        (11, 2, "99.50", "N", dt.date(2026, 6, 5), T0),
    ])
    from granary.operators import finance as fin

    tol = spark.createDataFrame([("01", D("1.00"), dt.date(2026, 6, 1))], "branch_id string, tolerance decimal(10,4), cutoff_date date")
    b = fin.installment_balances(inst, sett, _quotes(spark), "2026-06-20", tolerances=tol)
    # only the installment last settled before the cut-off is written off
    assert {r.installment_id: (r.balance, r.written_off) for r in b.collect()} == {1: (D("0.00"), True), 2: (D("0.50"), False)}


def test_recent_refresh_catches_rows_keyed_late(spark, scratch_dir, sf001):
    got = A.recent_settlement_refresh(spark, sf001, as_of="2026-06-20", target_dir=os.path.join(scratch_dir, "r"))
    assert got.count() == got.select("installment_id").distinct().count()
    flagged = {r.installment_id for r in got.filter("refreshed").collect()}
    # installments open after the refresh that had a settlement paid in the window but keyed after the load
    late = duck(sf001, """
        SELECT DISTINCT installment_id FROM settlements
        WHERE paid_date > DATE '2026-05-21' AND paid_date <= DATE '2026-06-20'
          AND changed_at > TIMESTAMP '2026-06-20 23:59:59.999999'""")
    open_ids = {r.installment_id for r in got.select("installment_id").collect()}
    assert flagged == set(late.installment_id) & open_ids


def test_backfill_skips_done_windows_and_keeps_cursor(spark, scratch_dir):
    rows = [
        (1, 1, "01", dt.date(2026, 1, 5), "1", "1111", "D", D("1.00"), None, None, T0),
        (2, 1, "01", dt.date(2026, 2, 5), "1", "1111", "C", D("1.00"), None, None, T0),
        (3, 2, None, dt.date(2026, 2, 6), "1", "1111", "C", D("2.00"), None, None, T0),
        (3, 2, None, dt.date(2026, 2, 6), "1", "1111", "C", D("2.00"), None, None, T0),
    ]
    src = spark.createDataFrame(rows, SCHEMAS["postings"])
    target = KeyedTarget(spark, os.path.join(scratch_dir, "p"), SCHEMAS["postings"], "posting_id")
    ing.replicate(src.filter("posting_id = 1"), target, [T0])
    done = spark.createDataFrame([("01", dt.date(2026, 1, 1))], "branch_id string, month date")
    loaded, _ = ing.backfill(src, target, done)
    assert sorted(((r.branch_id, r.month, r.rows) for r in loaded.collect()), key=str) == sorted(
        [("01", dt.date(2026, 2, 1), 1), (None, dt.date(2026, 2, 1), 1)], key=str
    )
    assert target.cursor() == T0
    assert sorted(r.posting_id for r in target.current().collect()) == [1, 2, 3]


def test_delete_repair_only_inside_window(spark):
    tgt = spark.createDataFrame(
        [(1, dt.date(2024, 12, 31)), (2, dt.date(2025, 1, 1)), (3, dt.date(2025, 3, 1))], "posting_id long, entry_date date"
    )
    src = spark.createDataFrame([(3,)], "posting_id long")
    got = ing.reconcile_deletes(tgt, src, ["posting_id"], "entry_date", "2025-01-01")
    assert sorted(r.posting_id for r in got.collect()) == [1, 3]


def test_csv_export_round_trip(spark, scratch_dir):
    # made-up nested rows, with a cell that a spreadsheet would run as a formula
    df = spark.createDataFrame(
        [("T1", "=SUM(A1)", [(1, D("1.50")), (2, D("2.00"))]), ("T2", "plain", [])],
        "title string, memo string, items array<struct<n:int,amount:decimal(18,2)>>",
    )
    path = export_csv(df.coalesce(1), os.path.join(scratch_dir, "out"))
    text = "".join(open(os.path.join(path, f), newline="").read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    lines = text.split("\r\n")
    assert lines[0] == "title;memo;items_n;items_amount"
    assert lines[1:4] == ["T1;'=SUM(A1);1;1.50", "T1;'=SUM(A1);2;2.00", "T2;plain;;"]
    back = spark.read.option("sep", ";").option("header", True).option("lineSep", "\r\n").csv(path)
    assert back.count() == flatten(df).count() == 3
    assert guard_formulas(spark.createDataFrame([("-1",)], "x string")).first().x == "'-1"


def test_freshness_flags_stale_and_counts_failures(spark):
    runs = spark.createDataFrame(
        [("stock", T0, True), ("stock", T0 + dt.timedelta(minutes=5), False), ("stock", T0 + dt.timedelta(minutes=7), False),
         ("ledger", T0 - dt.timedelta(days=2), True), ("orders", T0, False)],
        "feed string, finished_at timestamp, ok boolean",
    )
    limits = spark.createDataFrame([("stock", 10), ("ledger", 1440), ("orders", 30), ("finance", 60)], "feed string, limit_minutes int")
    got = {r.feed: (r.failures_since, r.age_minutes, r.stale) for r in star.freshness(runs, limits, T0 + dt.timedelta(minutes=8)).collect()}
    assert got == {"stock": (2, 8, False), "ledger": (0, 2888, True), "orders": (1, None, True), "finance": (0, None, True)}


def test_centre_branch_check(spark):
    assert [r.b for r in spark.createDataFrame([("01038",), ("X1",), (None,)], "c string").select(mgr.centre_branch(F.col("c")).alias("b")).collect()] == ["01", None, None]


def _cells(old, code, fields, marker):
    """A made-up history row in the old (date in cell 8) or new layout."""
    if old:
        cells = ["", code, "", "", *fields[:4], marker, "", "", "", fields[4]]
    else:
        cells = ["", code, "", "", "", *fields[:4], "", "", "", "", fields[4]]
    return cells


def test_majority_mapping_aligns_layouts_and_breaks_ties_by_first_seen(spark):
    a = ["expense", "opex", "g2", "g3", "operating"]
    b = ["expense", "opex", "g2", "g3", "depreciation"]
    rows = [
        (1, _cells(True, "4.2.1.1.13.0006", a, "2020-01-31")),
        (2, _cells(False, "4.2.1.1.13.0006", b, "")),
        (3, _cells(False, "4.2.1.1.13.0006", b, "")),
        (4, _cells(True, "3.1.1.1.01.0001", a, "2020-01-31")),
        (5, _cells(False, "3111010001", b, "")),
        (6, _cells(False, "", b, "")),
    ]
    hist = spark.createDataFrame(rows, "row_no long, cells array<string>")
    got = {r.account_id: (r.account_code, r.ebitda_class, r.rows) for r in mgr.majority_mapping(hist).collect()}
    assert got == {
        "4211130006": ("4.2.1.1.13.0006", "depreciation", 2),
        "3111010001": ("3.1.1.1.01.0001", "operating", 1),
    }


def test_freshness_reads_the_states_of_existing_targets(spark, scratch_dir, sf0001):
    base = os.path.join(scratch_dir, "feeds")
    W.replicate_feeds(spark, sf0001, base, feeds=["invoices", "settlements"])
    runs = W.runs_from_states(spark, base)
    assert sorted(r.feed for r in runs.collect()) == ["invoices", "settlements"]
    got = {r.feed: r.stale for r in W.feed_freshness(spark, sf0001, targets=base).collect()}
    # feeds with a limit but no target are stale; the two just loaded are fresh
    assert (got["invoices"], got["settlements"], got["postings"]) == (False, False, True)


def test_failed_and_late_feeds_appear_as_such(spark, scratch_dir, sf0001):
    os.makedirs(f"{scratch_dir}/in")
    for name in ("invoices", "settlements"):  # the other tables are missing, so their feeds fail
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), f"{scratch_dir}/in/{name}.parquet")
    with pytest.warns(UserWarning, match="entries"):
        runs = W.replicate_feeds(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", ["invoices", "settlements", "entries"])
    got = {r.feed: r for r in W.feed_freshness(spark, sf0001, runs=runs).collect()}
    assert (got["invoices"].stale, got["entries"].stale, got["entries"].failures_since) == (False, True, 1)
    assert "entries.parquet" in got["entries"].last_error and got["invoices"].last_error is None
    newest = duck(sf0001, "SELECT (SELECT max(changed_at) FROM invoices) AS i, (SELECT max(changed_at) FROM settlements) AS s").iloc[0]
    lag = {"invoices": max(newest) - newest.i, "settlements": max(newest) - newest.s}
    assert all(abs(got[feed].behind_minutes - gap.total_seconds() / 60) <= 1 for feed, gap in lag.items())


def test_a_stream_logs_its_batches_and_its_failure(spark, scratch_dir):
    log = RunLog(spark, f"{scratch_dir}/runs")
    spark.range(3).write.parquet(f"{scratch_dir}/in")
    listener = StreamRuns(log)
    spark.streams.addListener(listener)

    def broken(batch, number):
        raise ValueError("made-up failure")

    try:
        for name, write in (("good", lambda batch, number: batch.count()), ("bad", broken)):
            stream = spark.readStream.schema("id bigint").parquet(f"{scratch_dir}/in").writeStream.queryName(name)
            query = stream.foreachBatch(write).option("checkpointLocation", f"{scratch_dir}/{name}").trigger(availableNow=True).start()
            try:
                query.awaitTermination(60)
            except StreamingQueryException:
                pass
        for _ in range(60):
            told = {(r.feed, r.ok) for r in log.runs().collect()}
            if len(told) == 2:
                break
            time.sleep(0.5)
    finally:
        spark.streams.removeListener(listener)
    assert told == {("good", True), ("bad", False)}


def test_line_breaks_in_cells_are_written_once(spark, scratch_dir):
    df = spark.createDataFrame([(1, "x\r\ny"), (2, "x\ny")], "id int, memo string")
    path = export_csv(df.coalesce(1), os.path.join(scratch_dir, "out"))
    text = "".join(open(os.path.join(path, f), newline="").read() for f in os.listdir(path) if f.endswith(".csv"))
    assert text == 'id;memo\r\n1;"x\r\ny"\r\n2;"x\r\ny"\r\n'
