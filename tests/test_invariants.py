"""Invariants that must hold on any tables: totals agree however they are cut."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from granary.operators import ledger as led
from granary.plans import finance, ledger, sales
from granary.sources import Tables

FOLDERS = ["sf001", "odd"]


def _one(df, expr):
    return df.agg(expr.alias("v")).first().v or 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_aging_buckets_sum_to_open_total(spark, request, folder):
    root = request.getfixturevalue(folder)
    aged = finance.receivable_aging(spark, root)
    summary = finance.receivable_aging_summary(spark, root)
    assert _one(summary, F.sum("installments")) == aged.count()
    assert _one(summary, F.sum("balance")) == _one(aged, F.sum("balance"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_trial_balance_gap_is_the_sum_of_unbalanced_entries(spark, request, folder):
    root = request.getfixturevalue(folder)
    tb = ledger.trial_balance(spark, root)
    gaps = ledger.unbalanced_entries(spark, root)
    assert _one(tb, F.sum("balance")) == _one(gaps, F.sum("gap"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_chart_roots_hold_every_posting_of_the_plan(spark, request, folder):
    root = request.getfixturevalue(folder)
    t = Tables(spark, root)
    roll = ledger.chart_rollup(spark, root).filter(F.length("account_id") == 1)
    posted = led.unique_postings(t.postings, led.AMOUNT_COLUMNS).filter(F.col("plan_id") == led.DEFAULT_PLAN)
    debit = F.sum(F.when(F.col("dc") == "D", F.col("amount")).otherwise(0))
    assert _one(roll, F.sum("debit")) == _one(posted, debit)


@pytest.mark.parametrize("folder", FOLDERS)
def test_branches_sum_to_the_consolidated_statement(spark, request, folder):
    root = request.getfixturevalue(folder)
    cmp = ledger.branch_comparison(spark, root)
    per = cmp.filter(~F.col("branch_id").eqNullSafe("ALL")).groupBy("year", "line").agg(F.sum("value").alias("s"))
    total = cmp.filter(F.col("branch_id") == "ALL").select("year", "line", F.col("value").alias("t"))
    bad = per.join(total, ["year", "line"], "full").filter(F.coalesce("s", F.lit(0)) != F.coalesce("t", F.lit(0)))
    assert bad.count() == 0
    assert ledger.consolidation_check(spark, root).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_enrichment_keeps_the_row_count(spark, request, folder):
    root = request.getfixturevalue(folder)
    t = Tables(spark, root)
    assert sales.invoice_line_detail(spark, root).count() == t.invoice_lines.count()
    assert ledger.ledger_facts(spark, root).count() == t.postings.select("posting_id").distinct().count()
    assert finance.receivables_report(spark, root).count() == finance.receivable_aging(spark, root).count()
