"""Sales and master-data reports against their reference SQL, plus hand-worked cases."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from granary.operators import sales as sal
from granary.plans import sales as P
from tests.oracle import compare, duck

CASES = [
    ("net_revenue", P.net_revenue, P.NET_REVENUE_SQL, ["branch_id"]),
    ("invoice_summary", P.invoice_summary, P.INVOICE_SUMMARY_SQL, ["period", "branch_id"]),
    ("invoice_line_detail", P.invoice_line_detail, P.INVOICE_LINE_DETAIL_SQL, ["invoice_id", "line_no", "product_id", "quantity"]),
    ("sales_detail", P.sales_detail, P.SALES_DETAIL_SQL, ["invoice_id", "line_no", "product_id", "quantity"]),
    ("revenue_breakdown", P.revenue_breakdown, P.REVENUE_BREAKDOWN_SQL, ["level", "month", "branch_id"]),
    ("customer_sales_ranking", P.customer_sales_ranking, P.CUSTOMER_SALES_RANKING_SQL, ["rank"]),
    ("group_sales_ranking", P.group_sales_ranking, P.GROUP_SALES_RANKING_SQL, ["rank"]),
    ("seller_sales_ranking", P.seller_sales_ranking, P.SELLER_SALES_RANKING_SQL, ["rank"]),
    ("order_invoices", P.order_invoices, P.ORDER_INVOICES_SQL, ["order_id", "invoice_id"]),
    ("customer_summary", P.customer_summary, P.CUSTOMER_SUMMARY_SQL, ["customer_id"]),
    ("fiscal_summary", P.fiscal_summary, P.FISCAL_SUMMARY_SQL, ["label"]),
    ("customer_search", P.customer_search, P.CUSTOMER_SEARCH_SQL, ["partner_id"]),
    ("partner_conform", P.partner_conform, P.PARTNER_CONFORM_SQL, ["partner_id", "role"]),
    ("product_conform", P.product_conform, P.PRODUCT_CONFORM_SQL, ["product_id"]),
    ("missing_partner_members", P.missing_partner_members, P.MISSING_PARTNER_MEMBERS_SQL, ["partner_id"]),
    ("invoice_changes_with_lines", P.invoice_changes_with_lines, P.INVOICE_CHANGES_WITH_LINES_SQL, ["invoice_id", "line_no", "product_id", "quantity"]),
    ("date_dimension", P.date_dimension, P.DATE_DIMENSION_SQL, ["date"]),
]


@pytest.mark.parametrize("name,plan,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_against_sql(spark, request, folder, name, plan, sql, key):
    root = request.getfixturevalue(folder)
    compare(plan(spark, root), duck(root, sql), key)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_invoice_search_order(spark, request, folder):
    root = request.getfixturevalue(folder)
    compare(P.invoice_search(spark, root), duck(root, P.INVOICE_SEARCH_SQL), None, ordered=True)


def test_invoice_documents_match_line_detail(spark, sf001):
    docs = P.invoice_documents(spark, sf001)
    exploded = docs.select("invoice_id", F.explode("lines").alias("l")).select("invoice_id", "l.line_no", "l.product_id", "l.line_value")
    detail = P.invoice_line_detail(spark, sf001).select("invoice_id", "line_no", "product_id", "line_value")
    assert exploded.exceptAll(detail).count() == 0 and detail.exceptAll(exploded).count() == 0
    inv = spark.read.parquet(f"{sf001}/invoices.parquet")
    assert docs.count() == inv.count()
    assert docs.filter(F.col("line_count") != F.size("lines")).count() == 0


def test_value_from_header_quantity_from_lines(spark):
    # One invoice of 100 with three lines of quantity 1: value 100, quantity 3.
    d = dt.date(2025, 1, 2)
    invoices = spark.createDataFrame(
        [(1, "01", "C1", None, "5101", "2", "5", d, d, decimal.Decimal("100.00"))],
        "invoice_id long, branch_id string, customer_id string, seller_id string, operation_id string, direction string, status string, issue_date date, dispatch_date date, total decimal(18,2)",
    )
    lines = spark.createDataFrame(
        [(1, i, "P", None, decimal.Decimal("1.0000"), decimal.Decimal("10.0000")) for i in (1, 2, 3)],
        "invoice_id long, line_no int, product_id string, order_id string, quantity decimal(18,4), unit_price decimal(18,4)",
    )
    rules = spark.createDataFrame([("FAT", "5101", "A")], "rule_set string, operation_id string, sign string")
    row = sal.net_revenue(invoices, lines, rules).collect()[0]
    assert float(row.net_value) == 100 and float(row.net_quantity) == 3


def test_crop_year_labels(spark):
    df = spark.createDataFrame([(dt.date(2025, 6, 30),), (dt.date(2025, 7, 1),), (dt.date(2025, 3, 31),)], "d date")
    got = [r.l for r in df.select(sal.fiscal_label(F.col("d"), "crop").alias("l")).collect()]
    assert got == ["2024/2025", "2025/2026", "2024/2025"]
    sup = [r.l for r in df.select(sal.fiscal_label(F.col("d"), "supplier").alias("l")).collect()]
    assert sup == ["2025/2026", "2025/2026", None]


def test_invoice_search_pages_cover_the_listing(spark, sf0001):
    from granary.plans import sales as P

    whole = [r.invoice_id for r in P.invoice_search(spark, sf0001).collect()]
    pages = []
    for page in range(1, len(whole) // 50 + 2):
        rows = P.invoice_search(spark, sf0001, page=page, page_size=50).collect()
        assert all(r.total_count == len(whole) for r in rows)
        pages += [r.invoice_id for r in rows]
    assert pages == whole


def test_invoice_search_line_filters_keep_each_invoice_once(spark, sf0001):
    from granary.plans import sales as P
    from granary.sources import Tables

    t = Tables(spark, sf0001)
    product = t.invoice_lines.groupBy("product_id").count().orderBy("count", ascending=False).first().product_id
    want = {r.invoice_id for r in t.invoice_lines.filter(f"product_id = '{product}'").select("invoice_id").collect()}
    got = [r.invoice_id for r in P.invoice_search(spark, sf0001, product_id=product).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    group = t.products.filter(f"product_id = '{product}'").first().group_id
    by_group = {r.invoice_id for r in P.invoice_search(spark, sf0001, group_id=group).collect()}
    assert want <= by_group
