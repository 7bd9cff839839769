"""Stock, reconciliation and executive reports against their reference SQL, plus alert rules."""

from __future__ import annotations

import decimal

import pytest

from granary.operators import executive as exe
from granary.plans import operations as P
from tests.oracle import compare, duck

CASES = [
    ("stock_position", P.stock_position, P.STOCK_POSITION_SQL, ["branch_id", "product_id", "control_type"]),
    ("stock_by_group", P.stock_by_group, P.STOCK_BY_GROUP_SQL, ["branch_id", "group_id"]),
    ("reconcile_titles", P.reconcile_titles, P.RECONCILE_TITLES_SQL, ["side", "title_id"]),
    ("reconciliation_summary", P.reconciliation_summary, P.RECONCILIATION_SUMMARY_SQL, ["side", "status"]),
    ("executive_kpis", P.executive_kpis, P.EXECUTIVE_KPIS_SQL, None),
    ("monthly_trend", P.monthly_trend, P.MONTHLY_TREND_SQL, ["month"]),
    ("growth_and_concentration", P.growth_and_concentration, P.GROWTH_AND_CONCENTRATION_SQL, None),
    ("executive_alerts", P.executive_alerts, P.EXECUTIVE_ALERTS_SQL, ["position"]),
]


@pytest.mark.parametrize("name,plan,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_against_sql(spark, request, folder, name, plan, sql, key):
    root = request.getfixturevalue(folder)
    compare(plan(spark, root), duck(root, sql), key)


def test_every_reconciliation_status_occurs(spark, sf001):
    statuses = {r.status for r in P.reconcile_titles(spark, sf001).select("status").distinct().collect()}
    assert {"out of scope", "no entry", "OK"} <= statuses


def _one(spark, schema, row):
    return spark.createDataFrame([row], schema)


def test_alerts_fire_in_order_and_ok_otherwise(spark):
    d = decimal.Decimal
    kpi_schema = "revenue decimal(38,2), received decimal(38,2), paid decimal(38,2), cash decimal(38,2), open_receivables decimal(38,2), open_payables decimal(38,2), difference decimal(38,2), ledger_gap decimal(38,2)"
    g_schema = "growth decimal(38,4), top_share decimal(38,4), return_rate decimal(38,4), collection decimal(38,4), payout decimal(38,4)"
    calm = _one(spark, kpi_schema, (d(100), d(90), d(50), d(40), d(10), d(5), d(5), d(0)))
    fine = _one(spark, g_schema, (d(0), d("0.2"), d("0.01"), d("0.9"), d("0.5")))
    assert [(r.position, r.alert) for r in exe.executive_alerts(calm, fine).collect()] == [(1, "OK")]
    bad = _one(spark, kpi_schema, (d(100), d(130), d(200), d(-70), d(10), d(50), d(-40), d("0.02")))
    worse = _one(spark, g_schema, (d(0), d("0.6"), d("0.05"), d("1.3"), d("2")))
    got = [r.alert for r in exe.executive_alerts(bad, worse).orderBy("position").collect()]
    assert got == list(exe.ALERT_RULES)
