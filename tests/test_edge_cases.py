"""Hand-worked edge cases of the balance formula, aging, projections, roll-ups and statements."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from granary.operators import finance as fin
from granary.operators import ledger as led
from granary.operators import statements as stm
from granary.operators import stock as stk
from granary.sources import SCHEMAS

D = decimal.Decimal
day = dt.date
AS_OF = "2026-06-20"
T = dt.datetime(2026, 1, 1)


def inst(spark, rows):
    """Installment rows: (id, side, doc_type, amount, index_id, quote_date, issue_date, due_date)."""
    full = [
        (iid, side, 500 + iid, None, 1, "01", "P1", None, doc, str(iid), "1", issue or day(2026, 1, 10), due,
         D(amount), "A" if side == "AR" else "NN", None, idx, "01" if idx else None, qd, T)
        for iid, side, doc, amount, idx, qd, issue, due in rows
    ]
    return spark.createDataFrame(full, SCHEMAS["installments"])


def sett(spark, rows):
    """Settlement rows: (id, installment_id, principal, status, paid_date, quote_date)."""
    full = [
        (sid, "AR", iid, "01", paid, D(principal), None, None, None, D("0"), D("0"), status, qd, T)
        for sid, iid, principal, status, paid, qd in rows
    ]
    return spark.createDataFrame(full, SCHEMAS["settlements"])


def quotes(spark, rows):
    return spark.createDataFrame([("01", idx, d, D(v)) for idx, d, v in rows], SCHEMAS["quotes"])


def balances(spark, i, s, q=(), as_of=AS_OF, **kw):
    got = fin.installment_balances(inst(spark, i), sett(spark, s), quotes(spark, q), as_of, **kw)
    return {r.installment_id: r for r in got.collect()}


def test_indexed_receivable_in_units_and_rounded_before_conversion(spark):
    q = [("SOJ", day(2026, 1, 10), "50"), ("SOJ", day(2026, 3, 1), "50"), ("SOJ", day(2026, 6, 19), "120")]
    r = balances(
        spark,
        [(1, "AR", "DP", "509750.00", "SOJ", day(2026, 1, 10), None, day(2026, 7, 1))],
        [(10, 1, "108948.37", "N", day(2026, 3, 1), day(2026, 3, 1)), (11, 1, "108951.13", "E", day(2026, 3, 2), day(2026, 3, 1))],
        q,
    )[1]
    assert r.balance == D("8016.03")
    assert r.converted == D("961923.60")


def test_reversed_and_future_settlements_do_not_count(spark):
    r = balances(
        spark,
        [(1, "AR", "DP", "1000.00", None, None, None, day(2026, 7, 1))],
        [(10, 1, "300.00", "N", day(2026, 5, 1), None), (11, 1, "200.00", "E", day(2026, 5, 2), None),
         (12, 1, "100.00", "N", day(2026, 6, 21), None)],
    )[1]
    assert r.balance == D("700.00")


def test_credit_nature_is_negative_and_open_credit(spark):
    b = fin.installment_balances(
        inst(spark, [(1, "AR", "NCC", "250.00", None, None, None, day(2026, 7, 1))]), sett(spark, []), quotes(spark, []), AS_OF
    )
    aged = fin.receivable_aging(b, AS_OF).first()
    assert (aged.balance, aged.bucket) == (D("-250.00"), "open credit")


def _tol(spark, cutoff):
    return spark.createDataFrame([("01", D("0.05"), cutoff)], "branch_id string, tolerance decimal(10,4), cutoff_date date")


@pytest.mark.parametrize("cutoff,expected", [(None, D("0.00")), (day(2026, 5, 1), D("0.03")), (day(2026, 4, 30), D("0.03"))])
def test_tolerance_write_off_and_cutoff(spark, cutoff, expected):
    r = balances(
        spark,
        [(1, "AR", "DP", "100.00", None, None, None, day(2026, 7, 1))],
        [(10, 1, "99.97", "N", day(2026, 5, 1), None)],
        tolerances=_tol(spark, cutoff),
    )[1]
    assert r.balance == expected


def test_overpayment_is_negative_unless_written_off(spark):
    i = [(1, "AR", "DP", "100.00", None, None, None, day(2026, 7, 1))]
    s = [(10, 1, "120.00", "N", day(2026, 5, 1), None)]
    assert balances(spark, i, s)[1].balance == D("-20.00")
    assert balances(spark, i, s, tolerances=_tol(spark, None))[1].balance == D("0.00")


def test_regrouping_moves_receivables_but_not_unpaid_payables(spark):
    regroup = spark.createDataFrame(
        [(1, D("200"), day(2026, 2, 1), None, None, None), (2, D("200"), day(2026, 2, 1), None, None, None)],
        "installment_id long, amount decimal(21,9), effective_date date, index_id string, quote_branch_id string, quote_date date",
    )
    got = balances(
        spark,
        [(1, "AR", "DP", "500.00", None, None, None, day(2026, 7, 1)), (2, "AP", "DP", "500.00", None, None, None, day(2026, 7, 1))],
        [],
        regroupings=regroup,
    )
    assert (got[1].balance, got[2].balance) == (D("300.00"), D("500.00"))


@pytest.mark.parametrize("as_of,expected", [("2026-06-20", D("0.00")), ("2026-05-31", D("500.00"))])
def test_payable_exclusion_from_its_date(spark, as_of, expected):
    ex = spark.createDataFrame([(1, "renegotiated", day(2026, 6, 1))], "installment_id long, reason string, effective_date date")
    r = balances(spark, [(1, "AP", "DP", "500.00", None, None, None, day(2026, 7, 1))], [], as_of=as_of, exclusions=ex)[1]
    assert r.balance == expected


@pytest.mark.parametrize(
    "rows,expected",
    [
        ([(day(2026, 6, 1), "10"), (day(2026, 6, 19), "0"), (day(2026, 6, 25), "12")], D("10")),
        ([(day(2026, 6, 19), "0"), (day(2026, 6, 25), "12")], D("12")),
        ([], None),
    ],
)
def test_quote_as_of_fallbacks(spark, rows, expected):
    q = quotes(spark, [("SOJ", d, v) for d, v in rows])
    got = {(r.branch_id, r.index_id): r.quote for r in fin.quote_as_of(q, AS_OF).collect()}
    assert got.get(("01", "SOJ")) == expected
    if expected is None:
        # with no quote at all an indexed balance converts at 1
        r = fin.installment_balances(
            inst(spark, [(1, "AR", "DP", "10.00", "SOJ", None, None, day(2026, 7, 1))]), sett(spark, []), q, AS_OF
        ).first()
        assert r.quote == 1


def test_payable_overdue_buckets(spark):
    rows = [(i, "AP", "DP", "10.00", None, None, day(2026, 1, 1), dt.date.fromordinal(day(2026, 6, 20).toordinal() - n))
            for i, n in enumerate([30, 31, 90, 91], start=1)]
    b = fin.installment_balances(inst(spark, rows), sett(spark, []), quotes(spark, []), AS_OF)
    got = {r.installment_id: r.bucket for r in fin.payable_aging(b, AS_OF).collect()}
    assert got == {1: "1-30", 2: "31-90", 3: "31-90", 4: "over 90"}


def test_cash_projection_running_total(spark):
    rows = spark.createDataFrame(
        [("AR", day(2026, 5, 1), D("100")), ("AP", day(2026, 5, 2), D("40")), ("AR", day(2026, 7, 3), D("10")),
         ("AP", day(2026, 7, 9), D("90")), ("AR", None, D("999"))],
        "side string, due_date date, converted decimal(18,2)",
    )
    got = [(r.period, r.net, r.running) for r in fin.cash_projection(rows, AS_OF).orderBy("period").collect()]
    assert got == [("2026-07", D("-80.00"), D("-20.00")), ("overdue", D("60.00"), D("60.00"))]


def _postings(spark, rows):
    full = [(i, i, "01", day(2025, 3, 1), "1", acc, dc, D(amount), None, None, T) for i, (acc, dc, amount) in enumerate(rows, start=1)]
    return spark.createDataFrame(full, SCHEMAS["postings"])


def test_chart_rollup_parents_equal_their_leaves(spark):
    accounts = spark.createDataFrame(
        [(a, "1", a, len(a)) for a in ["1", "11", "111", "1111", "1112", "12", "1111010001", "1112010001"]],
        SCHEMAS["accounts"],
    )
    p = _postings(spark, [("1111010001", "D", "100"), ("1112010001", "C", "30")])
    got = {r.account_id: r.signed for r in led.chart_rollup(p, accounts).collect()}
    assert (got["1111"], got["1112"], got["111"], got["1"], got["12"]) == (D("100.00"), D("-30.00"), D("70.00"), D("70.00"), D("0.00"))


def test_postings_without_a_branch_count_in_the_roll_up_by_branch(spark):
    accounts = spark.createDataFrame([("1", "1", "1", 1), ("1111010001", "1", "cash", 10)], SCHEMAS["accounts"])
    p = _postings(spark, [("1111010001", "D", "100"), ("1111010001", "D", "30")])
    p = p.withColumn("branch_id", F.when(F.col("posting_id") == 1, "01"))
    got = {(r.branch_id, r.account_id): r.debit for r in led.chart_rollup(p, accounts, by_branch=True).collect()}
    assert got == {(b, a): v for b, v in (("01", D("100.00")), (None, D("30.00"))) for a in ("1", "1111010001")}


def test_balance_sheet_carries_balances_to_a_year_without_postings(spark):
    p = _postings(spark, [("1111010001", "D", "100"), ("2111010001", "C", "100")])
    got = [(r.year, r.assets, r.liabilities, r.flag) for r in led.balance_sheet(p, years=[2026]).collect()]
    assert got == [(2026, D("100.00"), D("100.00"), False)]


def test_income_statement_lines(spark):
    p = _postings(spark, [
        ("3111010001", "C", "1000"), ("3111020001", "D", "100"),        # revenue and its deductions
        ("4111010001", "D", "500"),                                    # cost of sales
        ("4211010001", "D", "150"), ("4211250001", "D", "30"), ("4211130006", "D", "20"),  # expenses, provision, depreciation
        ("4341010001", "D", "40"),                                     # income tax
    ])
    got = {r.line: r.value for r in led.income_statement(p, by_branch=False).collect()}
    assert got["net_revenue"] == D("900.00")
    assert got["gross_profit"] == D("400.00")
    assert got["operating_profit"] == D("230.00")
    assert got["accounting_pretax"] == D("200.00")
    assert got["net_result"] == D("190.00")
    assert got["ebitda"] == D("250.00")


def test_lot_expiring_in_exactly_thirty_days(spark):
    b = spark.createDataFrame(
        [("01", "P1", "G1", "L1", day(2026, 7, 20), D("5"), 30)],
        "branch_id string, product_id string, group_id string, lot string, expiry_date date, balance decimal(18,4), days_left int",
    )
    assert stk.lots_expiring(b, AS_OF, within_days=30).count() == 1
    total = [r for r in stk.lot_expiry_summary(b).collect() if r.level == "total"][0]
    assert total.expiring_soon == 0


def test_statement_match_prefers_the_same_customer(spark):
    local = spark.createDataFrame(
        [(1, "X", "10", "1", 1, "R$", D("10.00")), (2, "Y", "10", "1", 1, "R$", D("20.00"))],
        "installment_id long, customer_id string, doc_number string, doc_series string, number int, unit string, balance decimal(18,2)",
    )
    statement = spark.createDataFrame(
        [("f", 1, "Y", "10", "1", "1", "R$", D("20.00"))],
        "file string, line_no long, customer_id string, doc_number string, doc_series string, number string, unit string, balance decimal(18,2)",
    )
    m = stm.match_statement(local, statement)
    assert [(r.status, r.installment_id) for r in m.collect()] == [(stm.LOCAL_ONLY, 1)]
    assert {r.status: r.net_effect for r in stm.audit_summary(m).collect()} == {stm.LOCAL_ONLY: D("10.00")}


@pytest.mark.parametrize(
    "amounts,status",
    [(["100.01"], "OK"), (["100.02"], "value gap"), (["50.00", "50.00"], "several entries"), ([], "no entry")],
)
def test_title_to_ledger_classification(spark, amounts, status):
    from granary.operators import reconcile as rec

    title = spark.createDataFrame(
        [(1, "AR", 77, None, 1, "01", "P1", None, "101", "000123", "001", day(2026, 1, 10), day(2026, 2, 10),
          D("100.00"), "A", None, None, None, None, T)],
        SCHEMAS["installments"],
    )
    # the ledger writes the number without leading zeros and the series as 1
    entries = spark.createDataFrame(
        [(i, "01", day(2026, 1, 10), "NE", "F", "123", "1", None, "P1", D(a), "made-up history", T) for i, a in enumerate(amounts)],
        SCHEMAS["entries"],
    )
    got = rec.reconcile_titles(title, entries).first()
    assert got.status == status
