"""Receivable, payable and cash reports over a folder of ERP tables.

Each report is a function of ``(spark, root, **parameters)`` returning a lazy
DataFrame.  The ``*_SQL`` constants state the same results in plain SQL over the
raw tables (registered as views under their names); the test suite runs them in
DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators import finance as fin
from granary.sources import Tables

AS_OF = fin.DEFAULT_AS_OF


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def quote_as_of(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Quote in force at a date per quote branch and index."""
    return fin.quote_as_of(_t(spark, root).quotes, as_of)


def settlement_totals(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Per installment, normal settlements up to a date."""
    return fin.settlement_totals(_t(spark, root).settlements, as_of)


def _balances(spark, root, side, as_of):
    t = _t(spark, root)
    return fin.side_balance(t.installments, t.settlements, t.quotes, side, as_of)


def receivable_balance(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Open balance of every receivable installment at a date."""
    return _balances(spark, root, "AR", as_of)


def payable_balance(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Open balance of every payable installment at a date."""
    return _balances(spark, root, "AP", as_of)


def _open_detail(spark, root, as_of, sides=("AR", "AP")):
    t = _t(spark, root)
    return fin.open_detail(t.installments, t.settlements, t.quotes, as_of, sides)


def open_items(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Installments open at a date on either side."""
    return _open_detail(spark, root, as_of).select(*fin.OPEN_ITEM_COLUMNS)


def receivable_aging(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Days late, status and bucket of open receivables."""
    aged = fin.receivable_aging(_open_detail(spark, root, as_of, ("AR",)), as_of)
    return aged.select("installment_id", "due_date", "days", "status", "bucket", "balance", "converted")


def payable_aging(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Days late and bucket of every payable installment with a balance."""
    t = _t(spark, root)
    b = fin.installment_balances(t.installments, t.settlements, t.quotes, as_of, ("AP",))
    return fin.payable_aging(b, as_of).select(
        "installment_id", "due_date", "days", "bucket", "balance", "converted"
    )


def receivable_aging_summary(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Installments, titles and balance per receivable bucket and unit."""
    aged = fin.receivable_aging(_open_detail(spark, root, as_of, ("AR",)), as_of)
    return fin.aging_summary(aged)


def receivables_summary(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Open receivables by branch, customer and unit, by unit and in total."""
    return fin.receivables_summary(_open_detail(spark, root, as_of, ("AR",)), as_of)


def value_at_origin(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Open indexed receivables valued at their origin quote, per index."""
    return fin.value_at_origin(_open_detail(spark, root, as_of, ("AR",)))


def payables_summary(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Open payables by branch and supplier and in total."""
    t = _t(spark, root)
    rows = fin.open_detail(t.installments, t.settlements, t.quotes, as_of, ("AP",))
    return fin.payables_summary(rows, as_of)


def title_rollup(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Per unindexed title: signed face, settled, open, residual and state."""
    t = _t(spark, root)
    return fin.title_rollup(t.installments, t.settlements, t.quotes, as_of)


def installment_schedule(spark: SparkSession, root: str, side: str | None = None, **filters) -> DataFrame:
    """Installments of one side or both in one global order by due date."""
    return fin.installment_schedule(_t(spark, root).installments, side, **filters)


def finance_facts(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Both sides' installments in one flat fact table."""
    t = _t(spark, root)
    return fin.finance_facts(t.installments, t.settlements, t.quotes, as_of)


def customer_exposure(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Per customer: open receivables, overdue part, not-yet-due part, oldest due date."""
    return fin.customer_exposure(_open_detail(spark, root, as_of, ("AR",)), as_of)


def settlement_listing(spark: SparkSession, root: str, side: str | None = None, **filters) -> DataFrame:
    """Receipts or payments with net amount and installment details."""
    t = _t(spark, root)
    return fin.settlement_listing(t.settlements, t.installments, side, **filters)


def settlement_summary(spark: SparkSession, root: str, grain: str = "month", side: str | None = None) -> DataFrame:
    """Settlement counts and totals per side, period and branch."""
    return fin.settlement_summary(_t(spark, root).settlements, grain, side)


def punctuality(spark: SparkSession, root: str, side: str | None = None) -> DataFrame:
    """Each settlement classified by timing against its due date."""
    t = _t(spark, root)
    return fin.punctuality(t.settlements, t.installments, side)


def punctuality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Punctuality indicators in total, per month and per branch."""
    t = _t(spark, root)
    return fin.punctuality_summary(fin.punctuality(t.settlements, t.installments))


def daily_cash_flow(
    spark: SparkSession, root: str, start: str = AS_OF, end: str = "2026-12-31", as_of: str = AS_OF
) -> DataFrame:
    """Converted open balances by due day: in, out and net."""
    t = _t(spark, root)
    b = fin.installment_balances(t.installments, t.settlements, t.quotes, as_of)
    return fin.daily_cash_flow(b, start, end)


def cash_projection(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Overdue bucket, then each due month: in, out, net and running total."""
    return fin.cash_projection(_open_detail(spark, root, as_of), as_of)


def cash_aging(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Open items of both sides in cash-flow buckets, every bucket listed."""
    return fin.cash_aging(_open_detail(spark, root, as_of), as_of)


def top_exposures(spark: SparkSession, root: str, as_of: str = AS_OF, k: int = 10) -> DataFrame:
    """The customers with the largest converted open receivables."""
    return fin.top_exposures(_open_detail(spark, root, as_of, ("AR",)), k)


def receivables_report(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """One row per open receivable with seller fallback, fund flag and face-value amount."""
    t = _t(spark, root)
    return fin.receivables_report(_open_detail(spark, root, as_of, ("AR",)), t.invoices, t.partners, as_of)


# ----------------------------------------------------------------- reference SQL
# Written against the raw tables; codes are trimmed where the tables pad them.

_D = "DATE '2026-06-20'"

LATEST_SETTLEMENTS_CTE = f"""
latest_s AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY settlement_id ORDER BY changed_at DESC) AS rn
    FROM settlements) WHERE rn = 1
),
counted_s AS (
  SELECT * FROM latest_s WHERE trim(status) = 'N' AND paid_date <= {_D}
)"""

BALANCES_CTE = f"""WITH
{LATEST_SETTLEMENTS_CTE},
uq AS (
  SELECT DISTINCT trim(branch_id) AS b, trim(index_id) AS i, quote_date AS d, value AS v
  FROM quotes WHERE value > 0
),
qa AS (
  SELECT trim(branch_id) AS b, trim(index_id) AS i,
    coalesce(arg_max(value, quote_date) FILTER (WHERE value > 0 AND quote_date <= {_D}),
             arg_min(value, quote_date) FILTER (WHERE value > 0 AND quote_date > {_D}), 1) AS quote
  FROM quotes GROUP BY 1, 2
),
inst AS (
  SELECT installment_id, trim(side) AS side, title_id, invoice_id, number, trim(branch_id) AS branch_id,
    trim(partner_id) AS partner_id, trim(seller_id) AS seller_id, trim(doc_type) AS doc_type,
    issue_date, due_date, amount, trim(status) AS status, memo, trim(index_id) AS index_id,
    CASE WHEN trim(side) = 'AR' THEN trim(quote_branch_id) ELSE trim(branch_id) END AS qb, quote_date
  FROM installments WHERE issue_date <= {_D}
),
paid AS (
  SELECT s.installment_id,
    sum(CASE WHEN i.index_id IS NULL THEN s.principal ELSE s.principal / q.v END) AS paid,
    bool_or(i.index_id IS NOT NULL AND q.v IS NULL) AS missing
  FROM counted_s s JOIN inst i USING (installment_id)
  LEFT JOIN uq q ON q.b = i.qb AND q.i = i.index_id AND q.d = s.quote_date
  GROUP BY 1
),
base AS (
  SELECT i.*, o.v AS origin_quote, p.paid, coalesce(p.missing, false) AS missing_quote,
    CASE WHEN i.index_id IS NULL THEN i.amount ELSE i.amount / o.v END AS face
  FROM inst i
  LEFT JOIN uq o ON o.b = i.qb AND o.i = i.index_id AND o.d = i.quote_date
  LEFT JOIN paid p USING (installment_id)
),
gross AS (
  SELECT *, CASE WHEN index_id IS NULL AND paid IS NOT NULL THEN round(face - paid, 2)
                 ELSE face - coalesce(paid, 0) END AS g
  FROM base
),
bal AS (
  SELECT g.*,
    CASE WHEN doc_type IN ('NCC', 'ADT') THEN -round(g, 2) ELSE round(g, 2) END AS balance,
    CASE WHEN index_id IS NULL THEN 1 ELSE coalesce(qa.quote, 1) END AS quote
  FROM gross g LEFT JOIN qa ON qa.b = g.qb AND qa.i = g.index_id
),
balances AS (
  SELECT *, round(balance * quote, 2) AS converted FROM bal
),
open_rows AS (
  SELECT * FROM balances
  WHERE CASE WHEN doc_type IN ('NCC', 'ADT') THEN balance < -0.01 ELSE balance > 0.01 END
    AND (side <> 'AR' OR status = 'A')
)
"""

QUOTE_AS_OF_SQL = f"""
SELECT trim(branch_id) AS branch_id, trim(index_id) AS index_id,
  coalesce(arg_max(value, quote_date) FILTER (WHERE value > 0 AND quote_date <= {_D}),
           arg_min(value, quote_date) FILTER (WHERE value > 0 AND quote_date > {_D}), 1) AS quote,
  coalesce(max(quote_date) FILTER (WHERE value > 0 AND quote_date <= {_D}),
           min(quote_date) FILTER (WHERE value > 0 AND quote_date > {_D})) AS quote_date
FROM quotes GROUP BY 1, 2
"""

SETTLEMENT_TOTALS_SQL = f"""WITH {LATEST_SETTLEMENTS_CTE}
SELECT installment_id, count(*) AS settlements, min(paid_date) AS first_paid, max(paid_date) AS last_paid,
  sum(principal) AS principal,
  sum(coalesce(fine, 0) + coalesce(interest, 0) + coalesce(surcharge, 0)) AS charges,
  sum(coalesce(discount, 0)) AS discount,
  sum(principal) + sum(coalesce(fine, 0) + coalesce(interest, 0) + coalesce(surcharge, 0))
    - sum(coalesce(discount, 0)) AS net
FROM counted_s GROUP BY 1
"""

_BALANCE_SELECT = """SELECT installment_id, title_id, branch_id, partner_id, doc_type, due_date, index_id,
  face, paid, balance, quote, converted, missing_quote FROM balances"""

RECEIVABLE_BALANCE_SQL = BALANCES_CTE + _BALANCE_SELECT + " WHERE side = 'AR'"
PAYABLE_BALANCE_SQL = BALANCES_CTE + _BALANCE_SELECT + " WHERE side = 'AP'"

OPEN_ITEMS_SQL = BALANCES_CTE + """SELECT installment_id, side, title_id, branch_id, partner_id, doc_type,
  issue_date, due_date, index_id, balance, converted FROM open_rows"""

RECEIVABLE_AGING_SQL = BALANCES_CTE + f""",
aged AS (SELECT *, date_diff('day', due_date, {_D}) AS days FROM open_rows WHERE side = 'AR')
SELECT installment_id, due_date, days,
  CASE WHEN due_date IS NULL THEN NULL WHEN days > 0 THEN 'overdue' ELSE 'due' END AS status,
  CASE WHEN balance < -0.01 THEN 'open credit'
       WHEN due_date IS NULL THEN 'unclassified'
       WHEN days = 0 THEN 'due today'
       WHEN days > 360 THEN 'over 360' WHEN days > 180 THEN '181-360' WHEN days > 120 THEN '121-180'
       WHEN days > 90 THEN '91-120' WHEN days > 60 THEN '61-90' WHEN days > 30 THEN '31-60'
       WHEN days > 0 THEN '1-30'
       WHEN -days > 360 THEN 'next over 360' WHEN -days > 180 THEN 'next 181-360'
       WHEN -days > 120 THEN 'next 121-180' WHEN -days > 90 THEN 'next 91-120'
       WHEN -days > 60 THEN 'next 61-90' WHEN -days > 30 THEN 'next 31-60' ELSE 'next 1-30' END AS bucket,
  balance, converted
FROM aged
"""

PAYABLE_AGING_SQL = BALANCES_CTE + f""",
aged AS (SELECT *, date_diff('day', due_date, {_D}) AS days FROM balances
         WHERE side = 'AP' AND balance IS NOT NULL)
SELECT installment_id, due_date, days,
  CASE WHEN abs(balance) <= 0.01 THEN 'settled'
       WHEN due_date IS NULL THEN 'unclassified'
       WHEN days = 0 THEN 'due today'
       WHEN days > 90 THEN 'over 90' WHEN days > 30 THEN '31-90' WHEN days > 0 THEN '1-30'
       WHEN -days > 90 THEN 'next over 90' WHEN -days > 60 THEN 'next 61-90'
       WHEN -days > 30 THEN 'next 31-60' WHEN -days > 7 THEN 'next 8-30' ELSE 'next 1-7' END AS bucket,
  balance, converted
FROM aged
"""

RECEIVABLE_AGING_SUMMARY_SQL = f"""WITH aging AS ({RECEIVABLE_AGING_SQL.replace("SELECT installment_id, due_date, days,", "SELECT installment_id, title_id, index_id, due_date, days,")})
SELECT bucket, coalesce(index_id, 'BRL') AS unit, count(*) AS installments, count(DISTINCT title_id) AS titles,
  sum(balance) AS balance, sum(converted) AS converted
FROM aging GROUP BY 1, 2
"""

RECEIVABLES_SUMMARY_SQL = BALANCES_CTE + f""",
r AS (SELECT *, coalesce(index_id, 'BRL') AS unit,
        coalesce(upper(memo) LIKE '%FIDC%' OR upper(memo) LIKE '%FIDIC%', false) AS fund
      FROM open_rows WHERE side = 'AR'),
g AS (
  SELECT CASE grouping(branch_id, partner_id, unit) WHEN 0 THEN 'detail' WHEN 6 THEN 'unit' ELSE 'total' END AS level,
    branch_id, partner_id, unit, count(*) AS installments, sum(converted) AS open,
    coalesce(sum(converted) FILTER (WHERE due_date < {_D}), 0) AS overdue,
    coalesce(sum(converted) FILTER (WHERE due_date BETWEEN {_D} AND {_D} + 7), 0) AS next_7,
    coalesce(sum(converted) FILTER (WHERE due_date BETWEEN {_D} AND {_D} + 30), 0) AS next_30,
    max(date_diff('day', due_date, {_D})) FILTER (WHERE due_date < {_D}) AS worst_delay,
    coalesce(sum(converted) FILTER (WHERE fund), 0) AS fund_open
  FROM r GROUP BY GROUPING SETS ((branch_id, partner_id, unit), (unit), ())
)
SELECT level, branch_id, partner_id, unit, installments, open, overdue, next_7, next_30, worst_delay,
  CASE WHEN open = 0 THEN 0 ELSE round(fund_open / open, 4) END AS fund_share
FROM g
"""

VALUE_AT_ORIGIN_SQL = BALANCES_CTE + """
SELECT index_id, count(*) AS installments, sum(balance) AS units,
  sum(round(balance * origin_quote, 2)) AS origin_value, sum(converted) AS converted
FROM open_rows WHERE side = 'AR' AND index_id IS NOT NULL AND balance IS NOT NULL
GROUP BY 1
"""

PAYABLES_SUMMARY_SQL = BALANCES_CTE + f""",
pp AS (SELECT installment_id, sum(principal) AS p FROM counted_s GROUP BY 1),
r AS (SELECT o.*, coalesce(pp.p, 0) AS p,
        (o.due_date < {_D} AND o.doc_type NOT IN ('NCC', 'ADT')) AS is_overdue
      FROM open_rows o LEFT JOIN pp USING (installment_id) WHERE side = 'AP')
SELECT CASE grouping(branch_id, partner_id) WHEN 0 THEN 'detail' ELSE 'total' END AS level,
  branch_id, partner_id, count(*) AS installments, sum(p) AS paid, sum(converted) AS open,
  coalesce(sum(converted) FILTER (WHERE is_overdue), 0) AS overdue,
  coalesce(sum(converted) FILTER (WHERE due_date BETWEEN {_D} AND {_D} + 7), 0) AS next_7,
  coalesce(sum(converted) FILTER (WHERE due_date BETWEEN {_D} AND {_D} + 30), 0) AS next_30,
  arg_max(installment_id, (converted, -installment_id)) FILTER (WHERE is_overdue) AS largest_overdue_id
FROM r GROUP BY GROUPING SETS ((branch_id, partner_id), ())
"""

TITLE_ROLLUP_SQL = BALANCES_CTE + f""",
ok AS (SELECT trim(side) AS side, title_id FROM installments GROUP BY 1, 2
       HAVING bool_and(trim(index_id) IS NULL AND issue_date <= {_D})),
pp AS (SELECT installment_id, sum(principal) AS p FROM counted_s GROUP BY 1),
t AS (
  SELECT b.side, b.title_id, count(*) AS installments,
    sum(CASE WHEN doc_type IN ('NCC', 'ADT') THEN -amount ELSE amount END) AS face,
    sum(coalesce(pp.p, 0)) AS settled, sum(balance) AS open
  FROM balances b JOIN ok USING (side, title_id) LEFT JOIN pp USING (installment_id)
  GROUP BY 1, 2)
SELECT side, title_id, installments, face, settled, open, face - settled - open AS residual,
  CASE WHEN abs(open) <= 0.01 THEN 'settled' WHEN settled = 0 THEN 'open' ELSE 'partial' END AS state
FROM t
"""

INSTALLMENT_SCHEDULE_SQL = """
SELECT row_number() OVER (ORDER BY due_date ASC NULLS LAST, trim(side), installment_id) AS position,
  installment_id, trim(side) AS side, title_id, number, trim(branch_id) AS branch_id,
  trim(partner_id) AS partner_id, trim(doc_type) AS doc_type, issue_date, due_date, amount,
  trim(status) AS status
FROM installments
"""

FINANCE_FACTS_SQL = BALANCES_CTE + """,
pp AS (SELECT installment_id, sum(principal) AS p FROM counted_s GROUP BY 1)
SELECT installment_id, side, branch_id, partner_id, issue_date, due_date, amount, coalesce(pp.p, 0) AS paid,
  balance, converted,
  CASE WHEN side = 'AR' AND status = 'C' THEN 'cancelled'
       WHEN abs(balance) <= 0.01 THEN 'settled'
       WHEN coalesce(pp.p, 0) > 0 THEN 'partial' ELSE 'open' END AS state
FROM balances LEFT JOIN pp USING (installment_id)
"""

CUSTOMER_EXPOSURE_SQL = BALANCES_CTE + f"""
SELECT partner_id, count(*) AS installments, sum(converted) AS open,
  coalesce(sum(converted) FILTER (WHERE due_date < {_D}), 0) AS overdue,
  sum(converted) - coalesce(sum(converted) FILTER (WHERE due_date < {_D}), 0) AS not_due,
  min(due_date) AS oldest_due
FROM open_rows WHERE side = 'AR' GROUP BY 1
"""

SETTLEMENT_LISTING_SQL = f"""WITH {LATEST_SETTLEMENTS_CTE}
SELECT s.settlement_id, trim(s.side) AS side, s.installment_id, trim(s.branch_id) AS branch_id, s.paid_date,
  trim(s.status) AS status, s.principal,
  s.principal + coalesce(s.fine, 0) + coalesce(s.interest, 0) + coalesce(s.surcharge, 0)
    - coalesce(s.discount, 0) AS net,
  trim(i.partner_id) AS partner_id, i.title_id, i.due_date, trim(i.doc_type) AS doc_type
FROM latest_s s LEFT JOIN installments i USING (installment_id)
"""

SETTLEMENT_SUMMARY_SQL = f"""WITH {LATEST_SETTLEMENTS_CTE}
SELECT trim(side) AS side, date_trunc('month', paid_date)::DATE AS period, trim(branch_id) AS branch_id,
  count(*) FILTER (WHERE trim(status) = 'N') AS normal, count(*) FILTER (WHERE trim(status) = 'E') AS reversed,
  sum(principal) AS principal, sum(coalesce(fine, 0) + coalesce(interest, 0) + coalesce(surcharge, 0)) AS charges,
  sum(coalesce(discount, 0)) AS discount
FROM latest_s GROUP BY 1, 2, 3
"""

PUNCTUALITY_SQL = f"""WITH {LATEST_SETTLEMENTS_CTE},
c AS (
  SELECT s.*, trim(i.partner_id) AS partner_id, date_diff('day', i.due_date, s.paid_date) AS d,
    CASE WHEN trim(s.status) = 'E' THEN 'reversed' WHEN i.due_date IS NULL THEN 'no due date'
         WHEN date_diff('day', i.due_date, s.paid_date) < 0 THEN 'early'
         WHEN date_diff('day', i.due_date, s.paid_date) = 0 THEN 'on time' ELSE 'late' END AS class
  FROM latest_s s LEFT JOIN installments i USING (installment_id))
SELECT settlement_id, trim(side) AS side, installment_id, trim(branch_id) AS branch_id, partner_id, paid_date,
  CASE WHEN class IN ('reversed', 'no due date') THEN NULL ELSE d END AS days, class, principal, discount
FROM c
"""

PUNCTUALITY_SUMMARY_SQL = f"""WITH p AS ({PUNCTUALITY_SQL}),
g AS (
  SELECT side, CASE grouping(month, branch_id) WHEN 3 THEN 'total' WHEN 1 THEN 'month' ELSE 'branch' END AS level,
    month, branch_id,
    count(*) FILTER (WHERE class <> 'reversed') AS normal,
    coalesce(sum(principal) FILTER (WHERE class <> 'reversed'), 0) AS money,
    coalesce(sum(principal) FILTER (WHERE class = 'late'), 0) AS late_value,
    round(avg(days) FILTER (WHERE class = 'late'), 2) AS mean_delay,
    count(*) FILTER (WHERE class IN ('on time', 'early')) AS ontime,
    count(*) FILTER (WHERE class IN ('on time', 'early', 'late')) AS dated,
    count(*) FILTER (WHERE class = 'reversed') AS rev, count(*) AS alls,
    coalesce(sum(coalesce(discount, 0)) FILTER (WHERE class <> 'reversed'), 0) AS disc
  FROM (SELECT *, date_trunc('month', paid_date)::DATE AS month FROM p)
  GROUP BY GROUPING SETS ((side), (side, month), (side, branch_id)))
SELECT side, level, month, branch_id, normal, money, late_value, mean_delay,
  CASE WHEN dated = 0 THEN 0 ELSE round(ontime / dated, 4) END AS on_time_rate,
  CASE WHEN alls = 0 THEN 0 ELSE round(rev / alls, 4) END AS reversal_rate,
  CASE WHEN money = 0 THEN 0 ELSE round(disc / money, 4) END AS discount_rate
FROM g
"""

DAILY_CASH_FLOW_SQL = BALANCES_CTE + f"""
SELECT due_date, coalesce(sum(converted) FILTER (WHERE side = 'AR'), 0) AS money_in,
  coalesce(sum(converted) FILTER (WHERE side = 'AP'), 0) AS money_out,
  coalesce(sum(converted) FILTER (WHERE side = 'AR'), 0) - coalesce(sum(converted) FILTER (WHERE side = 'AP'), 0) AS net
FROM balances WHERE abs(converted) > 0.01 AND due_date BETWEEN {_D} AND DATE '2026-12-31'
GROUP BY 1
"""

CASH_PROJECTION_SQL = BALANCES_CTE + f""",
p AS (
  SELECT CASE WHEN due_date < {_D} THEN 'overdue' ELSE strftime(due_date, '%Y-%m') END AS period,
    coalesce(sum(converted) FILTER (WHERE side = 'AR'), 0) AS money_in,
    coalesce(sum(converted) FILTER (WHERE side = 'AP'), 0) AS money_out
  FROM open_rows WHERE due_date IS NOT NULL GROUP BY 1)
SELECT period, money_in, money_out, money_in - money_out AS net,
  sum(money_in - money_out) OVER (ORDER BY CASE WHEN period = 'overdue' THEN 0 ELSE 1 END, period
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
FROM p
"""

CASH_AGING_SQL = BALANCES_CTE + f""",
labels(bucket) AS (VALUES ('overdue 1-30'), ('overdue 31-60'), ('overdue 61-90'), ('overdue 91-180'),
  ('overdue 181-360'), ('overdue over 360'), ('next 0-30'), ('next 31-60'), ('next 61-90'), ('next 91-120'),
  ('next 121-180'), ('next 181-360'), ('next over 360')),
b AS (
  SELECT *, date_diff('day', {_D}, due_date) AS dd FROM open_rows WHERE due_date IS NOT NULL),
lb AS (
  SELECT *, CASE
    WHEN dd < 0 AND -dd <= 30 THEN 'overdue 1-30' WHEN dd < 0 AND -dd <= 60 THEN 'overdue 31-60'
    WHEN dd < 0 AND -dd <= 90 THEN 'overdue 61-90' WHEN dd < 0 AND -dd <= 180 THEN 'overdue 91-180'
    WHEN dd < 0 AND -dd <= 360 THEN 'overdue 181-360' WHEN dd < 0 THEN 'overdue over 360'
    WHEN dd <= 30 THEN 'next 0-30' WHEN dd <= 60 THEN 'next 31-60' WHEN dd <= 90 THEN 'next 61-90'
    WHEN dd <= 120 THEN 'next 91-120' WHEN dd <= 180 THEN 'next 121-180' WHEN dd <= 360 THEN 'next 181-360'
    ELSE 'next over 360' END AS bucket FROM b)
SELECT l.bucket, coalesce(sum(converted) FILTER (WHERE side = 'AR'), 0) AS money_in,
  coalesce(sum(converted) FILTER (WHERE side = 'AP'), 0) AS money_out, count(lb.installment_id) AS items
FROM labels l LEFT JOIN lb USING (bucket) GROUP BY 1
"""

TOP_EXPOSURES_SQL = BALANCES_CTE + """,
per AS (SELECT partner_id, sum(converted) AS open FROM open_rows WHERE side = 'AR' GROUP BY 1),
tot AS (SELECT sum(open) AS t FROM per)
SELECT row_number() OVER (ORDER BY open DESC, partner_id) AS rank, partner_id, open,
  CASE WHEN t = 0 THEN 0 ELSE round(open / t, 4) END AS share
FROM per, tot ORDER BY open DESC, partner_id LIMIT 10
"""

RECEIVABLES_REPORT_SQL = BALANCES_CTE + f"""
SELECT o.installment_id, o.title_id, o.branch_id, o.partner_id, trim(p.legal_name) AS customer_name,
  coalesce(o.seller_id, trim(v.seller_id)) AS seller_id,
  coalesce(upper(o.memo) LIKE '%FIDC%' OR upper(o.memo) LIKE '%FIDIC%', false) AS fund,
  o.due_date, date_diff('day', o.due_date, {_D}) AS days_late, o.index_id, o.balance, o.converted,
  CASE WHEN o.index_id IS NULL THEN o.converted ELSE round(o.balance * o.origin_quote, 2) END AS face_open
FROM open_rows o LEFT JOIN invoices v USING (invoice_id)
LEFT JOIN (SELECT DISTINCT ON (trim(partner_id)) trim(partner_id) AS partner_id, legal_name FROM partners) p
  ON p.partner_id = o.partner_id
WHERE o.side = 'AR'
"""
