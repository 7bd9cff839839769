"""Stock, reconciliation and executive reports over a folder of ERP tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from granary.operators import executive as exe
from granary.operators import reconcile as rec
from granary.operators import stock as stk
from granary.sources import Tables
from granary.plans.finance import BALANCES_CTE, LATEST_SETTLEMENTS_CTE
from granary.plans.sales import RULES_CTE

AS_OF = "2026-06-20"


def stock_position(spark: SparkSession, root: str, as_of: str = AS_OF, **filters) -> DataFrame:
    """Stock on hand at a date per branch, product and control type."""
    return stk.stock_position(Tables(spark, root).stock_history, as_of, **filters)


def stock_by_group(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Stock positions totalled by product group and branch."""
    t = Tables(spark, root)
    return stk.stock_by_group(stk.stock_position(t.stock_history, as_of), t.products)


def reconcile_titles(spark: SparkSession, root: str, tolerance: float = 0.01) -> DataFrame:
    """Each title matched to journal entries and classified."""
    t = Tables(spark, root)
    return rec.reconcile_titles(t.installments, t.entries, tolerance)


def reconciliation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts and values per side and reconciliation status."""
    t = Tables(spark, root)
    return rec.reconciliation_summary(rec.reconcile_titles(t.installments, t.entries))


def executive_kpis(spark: SparkSession, root: str, start=None, end=None, as_of: str = AS_OF) -> DataFrame:
    """One row of headline indicators."""
    t = Tables(spark, root)
    return exe.executive_kpis(t.invoices, t.operation_rules, t.settlements, t.installments, t.quotes, t.postings, start, end, as_of)


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, receipts, payments and cash per month."""
    t = Tables(spark, root)
    return exe.monthly_trend(t.invoices, t.operation_rules, t.settlements)


def growth_and_concentration(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Growth, concentration, return, collection and payout ratios."""
    t = Tables(spark, root)
    return exe.growth_and_concentration(t.invoices, t.operation_rules, t.settlements, t.partners, k)


def executive_alerts(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Alert rows from the executive indicators, or one OK row."""
    return exe.executive_alerts(executive_kpis(spark, root, as_of=as_of), growth_and_concentration(spark, root))


# ----------------------------------------------------------------- reference SQL

STOCK_POSITION_SQL = """
SELECT * FROM (
  SELECT trim(branch_id) AS branch_id, trim(product_id) AS product_id, trim(control_type) AS control_type,
    position_date, quantity
  FROM stock_history WHERE position_date <= DATE '2026-06-20'
  QUALIFY row_number() OVER (PARTITION BY trim(branch_id), trim(product_id), trim(control_type)
                             ORDER BY position_date DESC) = 1)
WHERE quantity <> 0
"""

STOCK_BY_GROUP_SQL = f"""WITH pos AS ({STOCK_POSITION_SQL})
SELECT pos.branch_id, trim(p.group_id) AS group_id, count(DISTINCT pos.product_id) AS products, count(*) AS positions,
  sum(quantity) AS quantity, count(*) FILTER (WHERE quantity < 0) AS negative
FROM pos LEFT JOIN products p ON trim(p.product_id) = pos.product_id GROUP BY 1, 2
"""

RECONCILE_TITLES_SQL = """
WITH i AS (SELECT *, trim(side) AS s, trim(status) AS st, trim(doc_type) AS dt FROM installments),
t AS (
  SELECT s AS side, title_id, sum(amount) AS value,
    arg_min_null(trim(branch_id), (number, installment_id)) AS branch_id,
    arg_min_null(trim(partner_id), (number, installment_id)) AS partner_id,
    arg_min_null(dt, (number, installment_id)) AS doc_type,
    arg_min_null(doc_number, (number, installment_id)) AS doc_number,
    arg_min_null(doc_series, (number, installment_id)) AS doc_series,
    arg_min_null(st, (number, installment_id)) AS status
  FROM i GROUP BY 1, 2),
ts AS (SELECT *, (side = 'AP' AND status = 'NN') OR (side = 'AR' AND status = 'A' AND doc_type = '101') AS scope FROM t),
dp AS (SELECT trim(document) AS doc, count(*) AS n, sum(amount) AS amt FROM entries WHERE trim(origin) = 'DP' GROUP BY 1),
ne AS (
  SELECT trim(branch_id) AS b, trim(partner_id) AS p,
    CASE WHEN ltrim(trim(document), '0') = '' AND trim(document) <> '' THEN '0' ELSE ltrim(trim(document), '0') END AS doc,
    coalesce(nullif(ltrim(trim(doc_series), '0'), ''), '0') AS ser, count(*) AS n, sum(amount) AS amt
  FROM entries WHERE trim(origin) = 'NE' GROUP BY 1, 2, 3, 4),
m AS (
  SELECT ts.side, ts.title_id, ts.value, ts.scope,
    CASE WHEN NOT ts.scope THEN NULL WHEN ts.side = 'AP' THEN coalesce(dp.n, 0) ELSE coalesce(ne.n, 0) END AS n,
    CASE WHEN NOT ts.scope THEN NULL WHEN ts.side = 'AP' THEN dp.amt ELSE ne.amt END AS amt
  FROM ts
  LEFT JOIN dp ON ts.scope AND ts.side = 'AP' AND dp.doc = CAST(ts.title_id AS VARCHAR)
  LEFT JOIN ne ON ts.scope AND ts.side = 'AR' AND ne.b = ts.branch_id AND ne.p = ts.partner_id
    AND ne.doc = CASE WHEN ltrim(trim(ts.doc_number), '0') = '' AND trim(ts.doc_number) <> '' THEN '0'
                      ELSE ltrim(trim(ts.doc_number), '0') END
    AND ne.ser = coalesce(nullif(ltrim(trim(ts.doc_series), '0'), ''), '0'))
SELECT side, title_id, value, n AS entries, amt AS entry_amount,
  CASE WHEN n = 1 THEN amt - value END AS difference,
  CASE WHEN NOT scope THEN 'out of scope' WHEN n = 0 THEN 'no entry' WHEN n > 1 THEN 'several entries'
       WHEN abs(amt - value) > 0.01 THEN 'value gap' ELSE 'OK' END AS status
FROM m
"""

RECONCILIATION_SUMMARY_SQL = f"""WITH r AS ({RECONCILE_TITLES_SQL})
SELECT side, status, count(*) AS titles, sum(value) AS value, coalesce(sum(entry_amount), 0) AS entry_amount,
  coalesce(sum(difference), 0) AS difference
FROM r GROUP BY 1, 2
"""

EXECUTIVE_KPIS_SQL = BALANCES_CTE + f""",
{RULES_CTE.strip()},
rev AS (SELECT coalesce(sum(total) FILTER (WHERE adds), 0) - coalesce(sum(total) FILTER (WHERE NOT adds), 0) AS revenue FROM inv),
cash AS (SELECT coalesce(sum(principal) FILTER (WHERE trim(side) = 'AR'), 0) AS received,
                coalesce(sum(principal) FILTER (WHERE trim(side) = 'AP'), 0) AS paid
         FROM latest_s WHERE trim(status) = 'N'),
op AS (SELECT coalesce(sum(converted) FILTER (WHERE side = 'AR'), 0) AS open_receivables,
              coalesce(sum(converted) FILTER (WHERE side = 'AP'), 0) AS open_payables FROM open_rows),
lg AS (SELECT coalesce(sum(CASE WHEN trim(dc) = 'D' THEN amount ELSE -amount END), 0) AS ledger_gap
       FROM (SELECT DISTINCT ON (posting_id) * FROM postings))
SELECT revenue, received, paid, received - paid AS cash, open_receivables, open_payables,
  open_receivables - open_payables AS difference, ledger_gap
FROM rev, cash, op, lg
"""

MONTHLY_TREND_SQL = f"""WITH {LATEST_SETTLEMENTS_CTE},
{RULES_CTE.strip()},
r AS (SELECT date_trunc('month', issue_date)::DATE AS month,
        coalesce(sum(total) FILTER (WHERE adds), 0) - coalesce(sum(total) FILTER (WHERE NOT adds), 0) AS revenue
      FROM inv GROUP BY 1),
c AS (SELECT date_trunc('month', paid_date)::DATE AS month,
        coalesce(sum(principal) FILTER (WHERE trim(side) = 'AR'), 0) AS received,
        coalesce(sum(principal) FILTER (WHERE trim(side) = 'AP'), 0) AS paid
      FROM latest_s WHERE trim(status) = 'N' GROUP BY 1)
SELECT coalesce(r.month, c.month) AS month, coalesce(revenue, 0) AS revenue, coalesce(received, 0) AS received,
  coalesce(paid, 0) AS paid, coalesce(received, 0) - coalesce(paid, 0) AS cash
FROM r FULL JOIN c ON r.month = c.month
"""

GROWTH_AND_CONCENTRATION_SQL = f"""WITH tr AS ({MONTHLY_TREND_SQL}),
{RULES_CTE.strip()},
{LATEST_SETTLEMENTS_CTE.strip()},
last AS (SELECT max(month) AS m FROM tr),
g AS (SELECT (SELECT revenue FROM tr WHERE month = last.m) AS lr,
             (SELECT revenue FROM tr WHERE month = last.m - INTERVAL 1 MONTH) AS pr FROM last),
tot AS (SELECT coalesce(sum(total) FILTER (WHERE adds), 0) AS gross,
               coalesce(sum(total) FILTER (WHERE NOT adds), 0) AS returns FROM inv),
per AS (SELECT customer_id, sum(total) AS gross FROM inv WHERE adds GROUP BY 1),
top AS (SELECT coalesce(sum(gross), 0) AS t FROM (SELECT gross FROM per ORDER BY gross DESC, customer_id LIMIT 10)),
cash AS (SELECT coalesce(sum(principal) FILTER (WHERE trim(side) = 'AR'), 0) AS received,
                coalesce(sum(principal) FILTER (WHERE trim(side) = 'AP'), 0) AS paid
         FROM latest_s WHERE trim(status) = 'N')
SELECT CASE WHEN pr IS NULL OR pr = 0 THEN 0 ELSE round((lr - pr) / pr, 4) END AS growth,
  CASE WHEN gross = 0 THEN 0 ELSE round(t / gross, 4) END AS top_share,
  CASE WHEN gross = 0 THEN 0 ELSE round(returns / gross, 4) END AS return_rate,
  CASE WHEN gross - returns = 0 THEN 0 ELSE round(received / (gross - returns), 4) END AS collection,
  CASE WHEN gross - returns = 0 THEN 0 ELSE round(paid / (gross - returns), 4) END AS payout
FROM g, tot, top, cash
"""

_ALERT_CASES = ", ".join(
    f"CASE WHEN {cond} THEN '{name}' END"
    for cond, name in zip(
        [
            "k.cash < 0",
            "g.return_rate > 0.03",
            "abs(k.ledger_gap) > 0.01",
            "k.open_payables > k.open_receivables",
            "g.top_share > 0.5",
            "k.received > k.revenue * 1.2",
        ],
        exe.ALERT_RULES,
    )
)

EXECUTIVE_ALERTS_SQL = f"""WITH
k AS (SELECT * FROM ({EXECUTIVE_KPIS_SQL})),
g AS (SELECT * FROM ({GROWTH_AND_CONCENTRATION_SQL})),
fired AS (SELECT list_filter([{_ALERT_CASES}], lambda x: x IS NOT NULL) AS l FROM k, g),
alerts AS (SELECT CASE WHEN len(l) = 0 THEN ['OK'] ELSE l END AS l FROM fired)
SELECT CAST(i AS INTEGER) AS position, l[i] AS alert FROM alerts, range(1, len(l) + 1) t(i)
"""
