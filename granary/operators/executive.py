"""Executive indicators: headline figures, monthly trend, growth, concentration and alerts.

Every indicator is a one-row or one-row-per-month aggregate of the sales,
settlement, balance and ledger operators; one-row results are combined with an
equi-join on a constant key (a broadcast of one row), never a cartesian join
of fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.functions import lit_date, money, ratio
from granary.functions.columns import attach_one_row
from granary.operators import finance as fin
from granary.operators import ledger as led
from granary.operators import sales as sal

ALERT_RULES = (
    "negative cash",
    "high returns",
    "ledger gap",
    "payables exceed receivables",
    "concentration",
    "receipts exceed revenue",
)


def _in_range(col: str, start: str | None, end: str | None):
    cond = F.lit(True)
    if start:
        cond = cond & (F.col(col) >= lit_date(start))
    if end:
        cond = cond & (F.col(col) <= lit_date(end))
    return cond


def cash_totals(settlements: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """One row: principal received (AR) and paid (AP) by latest-version normal settlements in a range."""
    s = fin.latest_settlements(settlements).filter((F.col("status") == "N") & _in_range("paid_date", start, end))
    return s.agg(
        F.coalesce(F.sum(F.when(F.col("side") == "AR", F.col("principal"))), F.lit(0)).alias("received"),
        F.coalesce(F.sum(F.when(F.col("side") == "AP", F.col("principal"))), F.lit(0)).alias("paid"),
    )


def executive_kpis(
    invoices: DataFrame,
    rules: DataFrame,
    settlements: DataFrame,
    installments: DataFrame,
    quotes: DataFrame,
    postings: DataFrame,
    start: str | None = None,
    end: str | None = None,
    as_of: str = fin.DEFAULT_AS_OF,
    rule_set: str = sal.SALES_RULES,
) -> DataFrame:
    """Revenue, cash generated, open receivables and payables, their difference and the ledger gap."""
    rev = sal.revenue_breakdown(invoices, rules, rule_set, start, end).filter(F.col("level") == "total").agg(
        F.coalesce(F.max("net"), F.lit(0)).alias("revenue")
    )
    cash = cash_totals(settlements, start, end)
    opened = fin.open_detail(installments, settlements, quotes, as_of).agg(
        F.coalesce(F.sum(F.when(F.col("side") == "AR", F.col("converted"))), F.lit(0)).alias("open_receivables"),
        F.coalesce(F.sum(F.when(F.col("side") == "AP", F.col("converted"))), F.lit(0)).alias("open_payables"),
    )
    p = led.unique_postings(postings, led.AMOUNT_COLUMNS).filter(_in_range("entry_date", start, end))
    debit, credit = led._dc(p)
    gap = p.agg(F.coalesce(F.sum(debit - credit), F.lit(0)).alias("ledger_gap"))
    one = attach_one_row(attach_one_row(attach_one_row(rev, cash), opened), gap)
    return one.select(
        money("revenue").alias("revenue"),
        money("received").alias("received"),
        money("paid").alias("paid"),
        money(F.col("received") - F.col("paid")).alias("cash"),
        money("open_receivables").alias("open_receivables"),
        money("open_payables").alias("open_payables"),
        money(F.col("open_receivables") - F.col("open_payables")).alias("difference"),
        money("ledger_gap").alias("ledger_gap"),
    )


def monthly_trend(invoices: DataFrame, rules: DataFrame, settlements: DataFrame, rule_set: str = sal.SALES_RULES) -> DataFrame:
    """Revenue, receipts, payments and cash per month; months missing one of them show 0."""
    rev = sal.revenue_breakdown(invoices, rules, rule_set).filter(F.col("level") == "month").select(
        "month", F.col("net").alias("revenue")
    )
    s = fin.latest_settlements(settlements).filter(F.col("status") == "N")
    cash = s.groupBy(F.trunc("paid_date", "month").alias("month")).agg(
        F.sum(F.when(F.col("side") == "AR", F.col("principal"))).alias("received"),
        F.sum(F.when(F.col("side") == "AP", F.col("principal"))).alias("paid"),
    )
    j = rev.join(cash, "month", "full")
    zero = F.lit(0)
    received = F.coalesce(F.col("received"), zero)
    paid = F.coalesce(F.col("paid"), zero)
    return j.select(
        "month",
        money(F.coalesce(F.col("revenue"), zero)).alias("revenue"),
        money(received).alias("received"),
        money(paid).alias("paid"),
        money(received - paid).alias("cash"),
    )


def growth_and_concentration(
    invoices: DataFrame,
    rules: DataFrame,
    settlements: DataFrame,
    partners: DataFrame,
    k: int = 10,
    rule_set: str = sal.SALES_RULES,
) -> DataFrame:
    """Last-month growth, top-k customer share, return rate, collection and payout ratios."""
    trend = monthly_trend(invoices, rules, settlements, rule_set)
    last = trend.agg(F.max("month").alias("_last"))
    lr = trend.join(F.broadcast(last), F.col("month") == F.col("_last")).select(F.col("revenue").alias("_lr"), "_last")
    prev = trend.select(F.col("month").alias("_pm"), F.col("revenue").alias("_pr"))
    growth = lr.join(prev, F.add_months(F.col("_last"), -1) == F.col("_pm"), "left").select(
        ratio(F.col("_lr") - F.col("_pr"), F.col("_pr"), 4, 38).alias("growth")
    )
    total = sal.revenue_breakdown(invoices, rules, rule_set).filter(F.col("level") == "total").agg(
        F.max("gross").alias("gross"), F.max("returns").alias("returns"), F.max("net").alias("_rev")
    )
    top = sal.customer_sales_ranking(invoices, rules, partners, k, rule_set).agg(
        F.coalesce(F.sum("gross"), F.lit(0)).alias("_top")
    )
    cash = cash_totals(settlements)
    one = attach_one_row(attach_one_row(attach_one_row(total, top), cash), growth)
    return one.select(
        F.coalesce(F.col("growth"), F.lit(0)).cast("decimal(38,4)").alias("growth"),
        ratio(F.col("_top"), F.col("gross"), 4, 38).alias("top_share"),
        ratio(F.col("returns"), F.col("gross"), 4, 38).alias("return_rate"),
        ratio(F.col("received"), F.col("_rev"), 4, 38).alias("collection"),
        ratio(F.col("paid"), F.col("_rev"), 4, 38).alias("payout"),
    )


def executive_alerts(kpis: DataFrame, growth: DataFrame) -> DataFrame:
    """One row per firing alert rule in a fixed order, or a single ``OK`` row."""
    one = attach_one_row(kpis, growth)
    fired = [
        F.col("cash") < 0,
        F.col("return_rate") > 0.03,
        F.abs(F.col("ledger_gap")) > 0.01,
        F.col("open_payables") > F.col("open_receivables"),
        F.col("top_share") > 0.5,
        F.col("received") > F.col("revenue") * 1.2,
    ]
    alerts = F.array_compact(F.array(*[F.when(c, F.lit(name)) for c, name in zip(fired, ALERT_RULES)]))
    alerts = F.when(F.size(alerts) == 0, F.array(F.lit("OK"))).otherwise(alerts)
    return one.select(F.posexplode(alerts).alias("_pos", "alert")).select(
        (F.col("_pos") + 1).cast("int").alias("position"), "alert"
    )
