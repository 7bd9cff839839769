"""Ledger and statement reports against their reference SQL, plus invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from granary.operators import ledger as led
from granary.plans import ledger as P
from tests.oracle import compare, duck

CASES = [
    ("ledger_facts", P.ledger_facts, P.LEDGER_FACTS_SQL, ["posting_id"]),
    ("account_balances", P.account_balances, P.ACCOUNT_BALANCES_SQL, ["branch_id", "month", "plan_id", "account_id"]),
    ("ledger_monthly", P.ledger_monthly, P.LEDGER_MONTHLY_SQL, ["month", "branch_id"]),
    ("trial_balance", P.trial_balance, P.TRIAL_BALANCE_SQL, ["class"]),
    ("unbalanced_entries", P.unbalanced_entries, P.UNBALANCED_ENTRIES_SQL, ["entry_id"]),
    ("ledger_overview", P.ledger_overview, P.LEDGER_OVERVIEW_SQL, ["part", "level", "month", "class", "rank"]),
    ("chart_rollup", P.chart_rollup, P.CHART_ROLLUP_SQL, ["branch_id", "account_id"]),
    ("income_statement", P.income_statement, P.INCOME_STATEMENT_SQL, ["year", "branch_id", "line"]),
    ("statement_trends", P.statement_trends, P.STATEMENT_TRENDS_SQL, ["year", "branch_id", "line"]),
    ("branch_comparison", P.branch_comparison, P.BRANCH_COMPARISON_SQL, ["year", "line", "branch_id"]),
    ("consolidation_check", P.consolidation_check, P.CONSOLIDATION_CHECK_SQL, ["year", "line"]),
    ("balance_sheet", P.balance_sheet, P.BALANCE_SHEET_SQL, ["year", "branch_id"]),
    ("financial_ratios", P.financial_ratios, P.FINANCIAL_RATIOS_SQL, ["year", "branch_id", "ratio"]),
    ("roll_forward", P.roll_forward, P.ROLL_FORWARD_SQL, ["branch_id", "year", "account_id"]),
    ("entry_branch_fill", P.entry_branch_fill, P.ENTRY_BRANCH_FILL_SQL, ["entry_id"]),
    ("statement_lineage", P.statement_lineage, P.STATEMENT_LINEAGE_SQL, ["year", "branch_id", "line", "account_id"]),
]


@pytest.mark.parametrize("name,plan,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_against_sql(spark, request, folder, name, plan, sql, key):
    root = request.getfixturevalue(folder)
    compare(plan(spark, root), duck(root, sql), key)


def test_lineage_sums_to_statement(spark, sf001):
    lineage = P.statement_lineage(spark, sf001).groupBy("year", "branch_id", "line").agg(F.sum("amount").alias("value"))
    stmt = P.income_statement(spark, sf001).filter(F.col("value") != 0).select("year", "branch_id", "line", "value")
    compare(lineage.filter(F.col("value") != 0), stmt.toPandas(), ["year", "branch_id", "line"], tol=0.001)


def test_chart_rollup_example(spark):
    # 1111010001 debit 100 and 1112010001 credit 30 roll up to 1111 100, 1112 -30, 111 and 1 70, 12 0.
    postings = spark.createDataFrame(
        [(1, 1, "01", "2025-01-02", "1", "1111010001", "D", 100), (2, 1, "01", "2025-01-02", "1", "1112010001", "C", 30)],
        "posting_id long, entry_id long, branch_id string, entry_date string, plan_id string, account_id string, dc string, amount int",
    ).select("*", F.to_date("entry_date").alias("d"), F.lit(None).cast("string").alias("history_code"))
    postings = postings.drop("entry_date").withColumnRenamed("d", "entry_date").withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    accounts = spark.createDataFrame(
        [(c, "1") for c in ["1", "11", "111", "1111", "1112", "12", "1111010001", "1112010001"]], "account_id string, plan_id string"
    )
    got = {r.account_id: float(r.signed) for r in led.chart_rollup(postings, accounts).collect()}
    assert got == {"1": 70, "11": 70, "111": 70, "1111": 100, "1112": -30, "12": 0, "1111010001": 100, "1112010001": -30}
