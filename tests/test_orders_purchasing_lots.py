"""Orders, purchasing and lots on small rows built here (the replica carries none of these tables)."""

from __future__ import annotations

import datetime as dt
import decimal

from granary.operators import orders as ords
from granary.operators import purchasing as pur
from granary.operators import stock as stk

D = decimal.Decimal
day = dt.date


def test_order_fulfilment_statuses(spark):
    lines = spark.createDataFrame(
        [("O1", "P1", D("10")), ("O1", "P2", D("5")), ("O2", "P1", D("4")), ("O3", "P1", D("2")), ("O3", "P1", D("1"))],
        "order_id string, product_id string, quantity decimal(18,4)",
    )
    inv = spark.createDataFrame(
        [("O1", "P1", D("10")), ("O1", "P2", D("2")), ("O3", "P1", D("3")), ("O3", "P1", D("1")), (None, "P1", D("9"))],
        "order_id string, product_id string, quantity decimal(18,4)",
    )
    got = {(r.order_id, r.product_id): (r.invoiced, r.remaining, r.line_status, r.order_status) for r in ords.order_fulfilment(lines, inv).collect()}
    assert got == {
        ("O1", "P1"): (D("10"), D("0"), "full", "partial"),
        ("O1", "P2"): (D("2"), D("3"), "partial", "partial"),
        ("O2", "P1"): (D("0"), D("4"), "open", "open"),
        # over-invoiced lines count as full
        ("O3", "P1"): (D("4"), D("-1"), "full", "full"),
    }


def test_order_summary_counts_status_and_origin(spark):
    orders = spark.createDataFrame(
        [("1", "01", day(2026, 1, 5), "5", "CRM", D("10.00")), ("2", "01", day(2026, 1, 9), "9", None, D("5.00")),
         ("3", "02", day(2026, 2, 1), "0", None, D("1.00"))],
        "order_id string, branch_id string, order_date date, status string, origin string, total decimal(18,2)",
    )
    got = {(r.period, r.branch_id): (r.orders, r.value, r.confirmed, r.cancelled, r.held, r.from_crm, r.from_erp)
           for r in ords.order_summary(orders).collect()}
    assert got == {(day(2026, 1, 1), "01"): (2, D("15.00"), 1, 1, 0, 1, 1), (day(2026, 2, 1), "02"): (1, D("1.00"), 0, 0, 1, 0, 1)}


def test_customer_properties_one_row_per_assignment(spark):
    farms = spark.createDataFrame([("F1", "C1", "Boa Vista", D("10")), ("F2", "C1", "Lagoa", D("3"))], "farm_id string, customer_id string, name string, area decimal(18,4)")
    sellers = spark.createDataFrame([("F1", "01", "S1", "S2"), ("F1", "02", None, "S3")], "farm_id string, branch_id string, seller1_id string, seller2_id string")
    got = sorted((r.farm_id, r.branch_id, r.slot, r.seller_id) for r in ords.customer_properties(farms, sellers).collect())
    assert got == sorted([("F1", "01", 1, "S1"), ("F1", "01", 2, "S2"), ("F1", "02", 2, "S3"), ("F2", None, None, None)], key=str)


def test_open_purchase_lines_and_summary(spark):
    orders = spark.createDataFrame(
        [("PO1", "01", "S1", day(2026, 1, 1), "A"), ("PO2", "01", "S1", day(2026, 1, 2), "C")],
        "purchase_order_id string, branch_id string, supplier_id string, order_date date, status string",
    )
    lines = spark.createDataFrame(
        [("PO1", "P1", D("10"), D("4"), D("2.5")), ("PO1", "P2", D("3"), None, D("1")), ("PO1", "P3", D("2"), D("2"), D("1")),
         ("PO2", "P1", D("9"), D("0"), D("1"))],
        "purchase_order_id string, product_id string, ordered decimal(18,4), received decimal(18,4), unit_price decimal(18,4)",
    )
    open_lines = pur.open_purchase_lines(lines, orders)
    assert [(r.product_id, r.open_quantity, r.open_value) for r in open_lines.collect()] == [("P1", D("6"), D("15.00")), ("P2", D("3"), D("3.00"))]
    s = pur.open_purchase_summary(open_lines, _partners(spark)).first()
    assert (s.supplier_name, s.open_lines, s.open_orders, s.open_value) == ("Fornecedora Um", 2, 1, D("18.00"))
    assert pur.open_purchase_lines(lines, orders, include_cancelled=True).count() == 3


def _partners(spark):
    # made-up partners; S1 and S9 are two establishments of one company
    return spark.createDataFrame(
        [("S1", "Fornecedora Um", "12.345.678/0001-90"), ("S9", "Fornecedora Um Filial", "12345678000271"), ("S2", "Outra", "98765432000100")],
        "partner_id string, legal_name string, tax_id string",
    )


def test_payable_links_fold_and_order_match(spark):
    partners = _partners(spark)
    orders = spark.createDataFrame(
        [("PO1", "01", "S1"), ("PO2", "02", "S2"), ("PO3", "01", "S9")],
        "purchase_order_id string, branch_id string, supplier_id string",
    )
    links = spark.createDataFrame(
        [(1, "N1", 1, "PO1", "P1"), (1, "N1", 2, "PO1", "P2"), (2, "N2", 1, "PO2", "P1"), (3, "N3", 1, "PO3", "P1"),
         (4, "N4", 1, None, "P1"), (5, "N5", 1, "PO1", "P1")],
        "title_id long, inbound_id string, line_no int, purchase_order_id string, product_id string",
    )
    bal = spark.createDataFrame(
        [(10, 1, "S1", "01", D("100")), (11, 1, "S1", "01", D("50")), (20, 2, "S1", "01", D("10")), (30, 3, "S1", "01", D("10")),
         (40, 4, "S1", "01", D("10")), (50, 5, "S1", "02", D("10")), (60, 6, "S1", "01", D("10"))],
        "installment_id long, title_id long, partner_id string, branch_id string, balance decimal(18,2)",
    )
    folded = pur.title_links_folded(links, orders, partners)
    pay = pur.payables_with_links(bal, folded)
    # the two linked lines of title 1 do not multiply its installments
    assert pay.count() == 7
    t1 = pay.filter("installment_id = 10").first()
    assert (t1.orders, t1.products, t1.link_status) == (["PO1"], ["P1", "P2"], pur.ORDER_LINK)
    got = {r.title_id: r.order_match for r in pur.order_match(pay, partners).collect()}
    assert got == {
        1: pur.MATCH_OK,
        2: pur.SUPPLIER_AND_BRANCH_DIFFER,
        3: pur.SAME_COMPANY_ROOT,
        4: pur.NOT_APPLICABLE,
        5: pur.BRANCH_DIFFERS,
        6: pur.NOT_APPLICABLE,
    }
    # a title linked to an inbound invoice but to no order
    assert {r.title_id: r.link_status for r in pay.collect()}[4] == pur.INVOICE_ONLY


def test_stock_financing_totals_and_book_stock(spark):
    pay = spark.createDataFrame(
        [(1, "S1", D("100"), D("40"), D("60"), "order"), (1, "S1", D("100"), None, D("100"), "order"),
         (2, "S2", D("50"), D("50"), D("0"), "invoice only"), (3, "S3", D("70"), D("0"), D("70"), "neither")],
        "title_id long, partner_id string, face decimal(18,2), paid decimal(18,2), balance decimal(18,2), link_status string",
    )
    chart = spark.createDataFrame([("115", D("900.00")), ("1151", D("900.00"))], "account_id string, signed decimal(18,2)")
    rows = {(r.level, r.title_id): (r.face, r.paid, r.open, r.share_paid, r.book_stock) for r in pur.stock_financing(pay, chart).collect()}
    assert rows == {
        ("title", 1): (D("200.00"), D("40.00"), D("160.00"), D("0.2000"), D("900.00")),
        ("title", 2): (D("50.00"), D("50.00"), D("0.00"), D("1.0000"), D("900.00")),
        ("total", None): (D("250.00"), D("90.00"), D("160.00"), D("0.3600"), D("900.00")),
    }


def test_inbound_tax_summary_by_issue_or_receipt(spark):
    h = spark.createDataFrame(
        [("N1", "01", day(2026, 1, 30), day(2026, 2, 2), D("100"), D("5"), D("1"), D("2"), None, D("0.5"))],
        "inbound_id string, branch_id string, issue_date date, receipt_date date, goods decimal(18,2), freight decimal(18,2), ipi decimal(18,2), icms decimal(18,2), iss decimal(18,2), csrf decimal(18,2)",
    )
    by_issue = pur.inbound_tax_summary(h).first()
    assert (by_issue.period, by_issue.goods, by_issue.iss, by_issue.csrf) == (day(2026, 1, 1), D("100.00"), D("0.00"), D("0.50"))
    assert pur.inbound_tax_summary(h, by_receipt=True).first().period == day(2026, 2, 1)


def test_lot_balances_and_summary(spark):
    moves = spark.createDataFrame(
        [("01", "P1", "L1", day(2026, 1, 1), D("10")), ("01", "P1", "L1", day(2026, 2, 1), D("-4")),
         ("01", "P1", "L2", day(2026, 1, 1), D("5")), ("01", "P1", "L2", day(2026, 3, 1), D("-5")),
         ("02", "P2", "L3", day(2026, 1, 1), D("7")), ("02", "P2", "L4", day(2026, 1, 1), D("3")),
         ("02", "P2", "L5", day(2026, 1, 1), D("2")), ("01", "P1", "L1", day(2026, 9, 1), D("-6"))],
        "branch_id string, product_id string, lot string, moved_date date, quantity decimal(18,4)",
    )
    lots = spark.createDataFrame(
        [("P1", "L1", "A", day(2026, 6, 30), None), ("P1", "L2", "A", day(2027, 1, 1), None),
         ("P2", "L3", "A", day(2026, 6, 1), None), ("P2", "L4", "I", day(2027, 1, 1), None), ("P2", "L5", "A", None, None)],
        "product_id string, lot string, status string, expiry_date date, made_date date",
    )
    prods = spark.createDataFrame([("P1", "Seed", "G1"), ("P2", "Feed", "G2")], "product_id string, description string, group_id string")
    b = stk.lot_balances(moves, lots, prods, "2026-06-20")
    assert sorted((r.lot, r.balance, r.days_left) for r in b.collect()) == [("L1", D("6"), 10), ("L3", D("7"), -19)]
    assert [r.lot for r in stk.lots_expiring(b, "2026-06-20", within_days=15).collect()] == ["L1"]
    s = {(r.level, r.group_id, r.branch_id): (r.products, r.lots, r.balance, r.expiring_soon, r.expired_with_stock) for r in stk.lot_expiry_summary(b).collect()}
    assert s[("total", None, None)] == (2, 2, D("13"), 1, 1)
    assert s[("group", "G1", None)] == (1, 1, D("6"), 1, 0)
    assert s[("branch", None, "02")] == (1, 1, D("7"), 0, 1)
