"""Landing and tracing purchase orders, misfiled invoice lines, stock age and the history of open items."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re
from collections import defaultdict

import pytest

from granary.operators import balance_history
from granary.operators import finance as fin
from granary.operators import ingest as ing
from granary.operators import purchasing, stock
from granary.plans import audit, landing
from granary.sources import SCHEMAS, Tables
from tests.oracle import compare, duck

D, day = decimal.Decimal, dt.date
T0 = dt.datetime(2026, 1, 10, 12)


def _order(number, *, lines=(), schedule=(), invoiced=(), note=None, approval=None, changed=T0, branch="01", at=None):
    return (at or number or 0, branch, number, "S1", day(2026, 1, 1), None, "A", D("1.00"), note, approval, changed,
            list(lines), list(schedule), list(invoiced))


def _orders(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMAS["purchase_orders"])


def test_stock_comes_from_the_latest_orders_and_leaves_a_stated_rest(spark):
    history = spark.createDataFrame(
        [("01", "P", "A", day(2026, 6, 1), D(100), T0), ("01", "Q", "A", day(2026, 6, 1), D(5), T0), ("01", "R", "A", day(2026, 6, 1), D(-5), T0)],
        SCHEMAS["stock_history"],
    )
    received = [(day(2026, 5, 2), "P", D(70)), (day(2026, 3, 2), "P", D(50)), (day(2026, 6, 19), "Q", None)]
    bought = spark.createDataFrame(
        [("01", when, [(product, D(90), amount, D(1))]) for when, product, amount in received],
        "branch_id string, order_date date, lines array<struct<product_id:string,ordered:decimal(18,4),received:decimal(18,4),unit_price:decimal(18,4)>>",
    )
    got = {(r.product_id, r.day, r.quantity, r.age) for r in stock.stock_age(history, bought).collect()}
    assert got == {("P", day(2026, 5, 2), D(70), 49), ("P", day(2026, 3, 2), D(30), 110), ("Q", None, D(5), None)}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_purchase_landing_against_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    landed = landing.purchase_landing(spark, root)
    compare(landed.drop("payload", "source", "loaded_at"), duck(root, landing.PURCHASE_LANDING_SQL), ["id"])


def test_purchase_landing_cleans_dedupes_and_quarantines(spark, scratch_dir):
    # made-up orders: NUL characters in a branch, a note and a list, a shared id and a missing number
    older = _order(7, note="old", at=1, lines=[("P1", D(1), D(1), D(1)), ("P2", D(1), D(1), D(1))])
    newer = _order(7, branch="0\0001", note="a\0b ", approval=bytearray(b"\x0a\xff"), at=2, changed=T0 + dt.timedelta(1),
                   lines=[("P\0001", D(2), D(1), D(1))], schedule=[(5, day(2026, 2, 1), D("3.00"))])
    nameless = _order(None, at=3, note="\0")
    _orders(spark, older, newer, nameless).write.parquet(f"{scratch_dir}/in/purchase_orders.parquet")
    out = f"{scratch_dir}/out"
    for _ in range(2):  # the second run changes only the time of loading
        rows = landing.purchase_landing(spark, f"{scratch_dir}/in", out).collect()
        assert [(r.id, r.purchase_order_id, r.branch_id, r.note, r.approval) for r in rows] == [("01_7", 2, "01", "ab ", "0aff")]
        assert json.loads(rows[0].payload)["lines"][0]["product_id"] == "P1"

    def held(name):
        return spark.read.parquet(f"{out}/{name}/data")

    assert [(r.id, r.ordered) for r in held("lines").where("id IS NOT NULL").collect()] == [("01_7_P1", D(2))]
    assert [(r.order, r.amount) for r in held("payments").where("schedule_id IS NOT NULL").collect()] == [("01_7", D("3.00"))]
    assert [r.purchase_order_id for r in held("quarantine").where("purchase_order_id IS NOT NULL").collect()] == [3]


def test_a_missing_key_part_gives_no_id(spark):
    rows = spark.createDataFrame([("01", None), (None, 7), ("01", 7)], "branch_id string, number int")
    assert [r.id for r in ing.land_raw(rows, ["branch_id", "number"], [], "erp").collect()] == [None, None, "01_7"]


def test_trace_spreads_invoices_over_planned_payments(spark):
    items = [(1, 1, "P", D(10), D("2.50")), (1, 2, "P", None, D(1))]
    late, early = (1, day(2026, 3, 1), D("20.00")), (2, day(2026, 2, 1), D("10.00"))
    rows = {r.number: r for r in purchasing.purchase_trace(_orders(
        spark, _order(1, schedule=[late, early], invoiced=items), _order(2, schedule=[early], invoiced=items), _order(3)
    )).collect()}
    assert [(p.schedule_id, p.invoiced) for p in rows[1].payments] == [(2, D("10.00")), (1, D("15.00"))]
    assert (rows[1].beyond_schedule, rows[2].beyond_schedule, rows[3].invoiced_value) == (D("0.00"), D("15.00"), D("0.00"))


def _misfiled_by_hand(rows):
    """Take the fitting pairs one by one, smallest difference in price first."""
    items, places = [], []
    for row in rows:
        valid = [x for x in row.invoiced if None not in (x.inbound_id, x.line_no, x.product_id, x.quantity)]
        products = {x.product_id for x in row.lines}
        items += [(x, row.purchase_order_id, n) for n, x in enumerate(valid) if x.product_id not in products]
        received, prices = defaultdict(D), defaultdict(list)
        for x in row.lines:
            received[x.product_id] += x.received or 0
            prices[x.product_id].append(x.unit_price or D(0))
        for product in products - {None}:
            missing = received[product] - sum(x.quantity for x in valid if x.product_id == product)
            if missing > 0:
                places.append((product, missing, max(prices[product]), row.purchase_order_id))
    pairs = sorted(
        (abs((x.net_price or 0) - price), x.inbound_id, x.line_no, filed, place, n)
        for x, filed, n in items for product, missing, price, place in places if (product, missing) == (x.product_id, x.quantity)
    )
    product_of = {(filed, n): x.product_id for x, filed, n in items}
    found, used = {}, set()
    for gap, _, _, filed, place, n in pairs:
        if (filed, n) not in found and (place, product_of[filed, n]) not in used:
            found[filed, n] = (place, gap)
            used.add((place, product_of[filed, n]))
    return sorted(((x.inbound_id, x.line_no, x.product_id, x.quantity, filed, *found.get((filed, n), (None, None))) for x, filed, n in items), key=str)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_misfiled_lines_against_one_by_one(spark, request, folder):
    table = Tables(spark, request.getfixturevalue(folder)).purchase_orders
    got = sorted((tuple(r) for r in purchasing.misfiled_invoice_lines(table).collect()), key=str)
    assert got and got == _misfiled_by_hand(table.collect())


def test_misfiled_lines_compete_for_places(spark):
    # made-up orders: three lines of one product and quantity filed under order 1, two places that lack it
    filed = [(1, 1, "P", D(5), D(10)), (1, 2, "P", D(5), D(11)), (1, 3, "P", D(5), D(30)), (1, 4, "Q", D(5), None)]
    rows = _orders(
        spark, _order(1, invoiced=filed), _order(2, lines=[("P", D(5), D(5), D(11))]), _order(3, lines=[("P", D(9), D(5), D(12))])
    )
    got = sorted((tuple(r) for r in purchasing.misfiled_invoice_lines(rows).collect()), key=str)
    assert got == _misfiled_by_hand(rows.collect())
    assert {r[1]: r[5] for r in got} == {1: 3, 2: 2, 3: None, 4: None}


def test_balance_history_equals_the_open_items_of_each_date(spark, sf001):
    t = Tables(spark, sf001)
    history = {(r.month_end, r.side): tuple(r)[2:] for r in audit.open_balance_history(spark, sf001).collect()}
    assert len(history) == 89 * 2
    for month in (day(2019, 1, 31), day(2020, 2, 29), day(2023, 9, 30), day(2026, 5, 31)):
        want = {"AR": [0, set(), D(0), D(0)], "AP": [0, set(), D(0), D(0)]}
        for r in fin.open_items(t.installments, t.settlements, t.quotes, month.isoformat()).collect():
            told = want[r.side]
            told[0] += 1
            told[1].add(r.title_id)
            told[2] += r.converted
            told[3] += r.converted if r.due_date and r.due_date < month else 0
        for side, (items, titles, value, overdue) in want.items():
            assert history[month, side] == (items, len(titles), value, overdue), (month, side)


def test_one_snapshot_is_redone_without_the_others(spark, odd, scratch_dir):
    whole = {tuple(r) for r in audit.open_balance_history(spark, odd, "2024-01-31", "2024-06-30", scratch_dir).collect()}
    one = {tuple(r) for r in audit.open_balance_history(spark, odd, "2024-03-31", "2024-03-31", scratch_dir).collect()}
    assert len(one) == 2 and one < whole
    assert spark.read.parquet(scratch_dir).select("month_end").distinct().count() == 6


def test_titles_are_counted_once_a_month_and_apart_from_the_sums(spark):
    march, april = day(2024, 3, 31), day(2024, 4, 30)
    items = spark.createDataFrame([
        (march, "AR", 1, day(2024, 3, 1), D("10.00")), (march, "AR", 1, day(2024, 4, 1), D("5.50")), (march, "AR", 2, None, D("-1.00")),
        (march, "AR", None, day(2024, 3, 31), D("2.00")), (march, "AP", None, None, None), (march, None, 3, None, D("9.00")),
        (april, "AR", 1, day(2024, 4, 1), D("5.50")),
    ], "month_end date, side string, title_id bigint, due_date date, converted decimal(38,2)")
    got = balance_history.open_by_month(items, "2024-03-31", "2024-04-30")
    assert {tuple(r) for r in got.collect()} == {
        (march, "AR", 4, 2, D("16.50"), D("10.00")), (march, "AP", 1, 0, D(0), D(0)),
        (april, "AR", 1, 1, D("5.50"), D("5.50")), (april, "AP", 0, 0, D(0), D(0)),
    }
    by_title = re.findall(r"Aggregate\(keys=\[[^]]*title_id[^]]*\], functions=\[([^]]*)\]", got._jdf.queryExecution().executedPlan().toString())
    assert by_title and not any(by_title)
