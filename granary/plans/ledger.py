"""Ledger, statement and ratio reports over a folder of ERP tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators import ledger as led
from granary.operators import managerial as mgr
from granary.sources import Tables


def ledger_facts(spark: SparkSession, root: str, **filters) -> DataFrame:
    """One row per posting with entry details and debit, credit and signed amounts."""
    t = Tables(spark, root)
    return led.ledger_facts(t.postings, t.entries, t.accounts, **filters)


def account_balances(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Debit, credit and credit minus debit per branch, month, plan and account."""
    return led.account_balances(Tables(spark, root).postings, start, end)


def ledger_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Distinct entries, postings, debit and credit per month and branch."""
    return led.ledger_monthly(Tables(spark, root).postings)


def trial_balance(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Debit minus credit by account class."""
    return led.trial_balance(Tables(spark, root).postings, start, end)


def unbalanced_entries(spark: SparkSession, root: str) -> DataFrame:
    """Journal entries whose debits and credits differ."""
    return led.unbalanced_entries(Tables(spark, root).postings)


def ledger_overview(spark: SparkSession, root: str, k: int = 500) -> DataFrame:
    """Gap in total, by month and by class, and the top accounts."""
    t = Tables(spark, root)
    return led.ledger_overview(t.postings, t.accounts, k)


def chart_rollup(spark: SparkSession, root: str, **options) -> DataFrame:
    """Every chart account with the totals of the posted codes it prefixes."""
    t = Tables(spark, root)
    return led.chart_rollup(t.postings, t.accounts, **options)


def income_statement(spark: SparkSession, root: str, plan: str = led.DEFAULT_PLAN) -> DataFrame:
    """Income statement lines per year and branch."""
    return led.income_statement(Tables(spark, root).postings, plan)


def balance_sheet(spark: SparkSession, root: str, years=None) -> DataFrame:
    """Cumulative class-group balances at each year end with a gap flag."""
    return led.balance_sheet(Tables(spark, root).postings, years=years)


def financial_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Margin, liquidity, leverage and return ratios per year and branch."""
    return led.financial_ratios(Tables(spark, root).postings)


def statement_trends(spark: SparkSession, root: str) -> DataFrame:
    """Year-on-year change and share of net revenue of subtotal lines."""
    return led.statement_trends(led.income_statement(Tables(spark, root).postings))


def branch_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Consolidated subtotal lines with each branch's share."""
    return led.branch_comparison(led.income_statement(Tables(spark, root).postings))


def roll_forward(spark: SparkSession, root: str) -> DataFrame:
    """Opening, movement and closing per branch, year and account."""
    return led.roll_forward(Tables(spark, root).postings)


def statement_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Accounts and signed amounts behind each statement figure."""
    return led.statement_lineage(Tables(spark, root).postings)


def consolidation_check(spark: SparkSession, root: str, tolerance: float = 0.01) -> DataFrame:
    """Statement lines whose consolidated value is not the sum of branches."""
    return led.consolidation_check(Tables(spark, root).postings, tolerance=tolerance)


def entry_branch_fill(spark: SparkSession, root: str) -> DataFrame:
    """Every journal entry with a branch."""
    t = Tables(spark, root)
    return led.entry_branch_fill(t.entries, t.postings)


# ----------------------------------------------------------------- reference SQL

UNIQUE_POSTINGS_CTE = """
up AS (
  SELECT DISTINCT ON (posting_id) posting_id, entry_id, trim(branch_id) AS branch_id, entry_date,
    trim(plan_id) AS plan_id, trim(account_id) AS account_id, trim(dc) AS dc, amount,
    trim(history_code) AS history_code
  FROM postings),
upd AS (
  SELECT *, CASE WHEN dc = 'D' THEN amount ELSE 0 END AS debit,
    CASE WHEN dc = 'C' THEN amount ELSE 0 END AS credit FROM up)"""

LEDGER_FACTS_SQL = f"""WITH {UNIQUE_POSTINGS_CTE}
SELECT p.posting_id, p.entry_id, p.entry_date, p.branch_id, p.account_id, trim(a.description) AS account_name,
  trim(e.origin) AS origin, e.document, p.debit, p.credit, p.debit - p.credit AS signed
FROM upd p LEFT JOIN accounts a ON trim(a.account_id) = p.account_id
LEFT JOIN entries e ON e.entry_id = p.entry_id
"""

ACCOUNT_BALANCES_SQL = f"""WITH {UNIQUE_POSTINGS_CTE}
SELECT branch_id, date_trunc('month', entry_date)::DATE AS month, plan_id, account_id,
  sum(debit) AS debit, sum(credit) AS credit, sum(credit) - sum(debit) AS balance, count(*) AS postings
FROM upd GROUP BY 1, 2, 3, 4
"""

LEDGER_MONTHLY_SQL = f"""WITH {UNIQUE_POSTINGS_CTE}
SELECT date_trunc('month', entry_date)::DATE AS month, branch_id, count(DISTINCT entry_id) AS entries,
  count(*) AS postings, sum(debit) AS debit, sum(credit) AS credit
FROM upd GROUP BY 1, 2
"""

TRIAL_BALANCE_SQL = f"""WITH {UNIQUE_POSTINGS_CTE}
SELECT left(account_id, 1) AS class,
  CASE left(account_id, 1) WHEN '1' THEN 'assets' WHEN '2' THEN 'liabilities' WHEN '3' THEN 'revenue'
    WHEN '4' THEN 'cost' WHEN '6' THEN 'memo' WHEN '9' THEN 'transit' ELSE 'other' END AS name,
  count(DISTINCT account_id) AS accounts, sum(debit) AS debit, sum(credit) AS credit,
  sum(debit) - sum(credit) AS balance
FROM upd GROUP BY 1
"""

UNBALANCED_ENTRIES_SQL = f"""WITH {UNIQUE_POSTINGS_CTE}
SELECT entry_id, min(entry_date) AS entry_date, sum(debit) AS debit, sum(credit) AS credit,
  sum(debit) - sum(credit) AS gap
FROM upd GROUP BY 1 HAVING sum(debit) <> sum(credit)
"""

LEDGER_OVERVIEW_SQL = f"""WITH {UNIQUE_POSTINGS_CTE},
gaps AS (
  SELECT 'gap' AS part,
    CASE grouping(month, class) WHEN 3 THEN 'total' WHEN 1 THEN 'month' ELSE 'class' END AS level,
    month, class, NULL::INT AS rank, NULL::VARCHAR AS account_id, NULL::VARCHAR AS account_name,
    sum(debit) AS debit, sum(credit) AS credit, sum(debit) - sum(credit) AS gap
  FROM (SELECT *, date_trunc('month', entry_date)::DATE AS month, left(account_id, 1) AS class FROM upd)
  GROUP BY GROUPING SETS ((), (month), (class))),
per AS (SELECT account_id, sum(debit) AS debit, sum(credit) AS credit FROM upd GROUP BY 1),
top AS (
  SELECT 'top' AS part, NULL::VARCHAR AS level, NULL::DATE AS month, NULL::VARCHAR AS class,
    row_number() OVER (ORDER BY greatest(debit, credit) DESC, per.account_id) AS rank, per.account_id,
    trim(a.description) AS account_name, debit, credit, NULL::DECIMAL(38,2) AS gap
  FROM per LEFT JOIN accounts a ON trim(a.account_id) = per.account_id
  QUALIFY rank <= 500)
SELECT * FROM gaps UNION ALL SELECT * FROM top
"""

CHART_ROLLUP_SQL = f"""WITH {UNIQUE_POSTINGS_CTE},
leaf AS (SELECT account_id, sum(debit) AS debit, sum(credit) AS credit FROM upd WHERE plan_id = '1' GROUP BY 1),
chart AS (SELECT DISTINCT trim(account_id) AS account_id FROM accounts WHERE trim(plan_id) = '1')
SELECT NULL::VARCHAR AS branch_id, c.account_id,
  dense_rank() OVER (ORDER BY length(c.account_id)) AS level,
  coalesce(sum(l.debit), 0) AS debit, coalesce(sum(l.credit), 0) AS credit,
  coalesce(sum(l.debit), 0) - coalesce(sum(l.credit), 0) AS signed
FROM chart c LEFT JOIN leaf l ON starts_with(l.account_id, c.account_id)
GROUP BY c.account_id
"""


def _c(prefix: str) -> str:
    return f"coalesce(sum(credit - debit) FILTER (WHERE starts_with(account_id, '{prefix}')), 0) AS c{prefix}"


_PREFIXES = ["3111", "3112", "41", "4211", "4211250001", "4211250005", "4211250006", "4311", "4312",
             "4331", "4341", "4211130006", "4211080003"]

STATEMENT_CTE = f"""{UNIQUE_POSTINGS_CTE},
sp AS (SELECT * FROM upd WHERE plan_id = '1' AND coalesce(history_code, '') <> '1000191'),
cx AS (SELECT year(entry_date) AS year, branch_id, {", ".join(_c(x) for x in _PREFIXES)} FROM sp GROUP BY 1, 2),
l1 AS (SELECT *, c3111 + c3112 AS net_revenue, -c4211250001 - c4211250006 AS bad_debt,
         -c4211250005 AS stock_loss, c4312 + c4311 AS financial_result FROM cx),
l2 AS (SELECT *, net_revenue + c41 AS gross_profit,
         -c4211 - bad_debt - stock_loss AS operating_expenses FROM l1),
l3 AS (SELECT *, gross_profit - operating_expenses AS operating_profit FROM l2),
l4 AS (SELECT *, operating_profit + financial_result + c4331 - stock_loss AS managerial_pretax,
         operating_profit - c4211130006 - c4211080003 AS ebitda FROM l3),
l5 AS (SELECT *, managerial_pretax - bad_debt AS accounting_pretax, managerial_pretax + c4341 AS net_result FROM l4),
stmt AS (
  SELECT year, branch_id, line, round(value, 2) AS value, line NOT IN ('bad_debt', 'stock_loss') AS subtotal
  FROM l5 UNPIVOT (value FOR line IN (net_revenue, gross_profit, bad_debt, stock_loss, operating_expenses,
    operating_profit, financial_result, managerial_pretax, accounting_pretax, net_result, ebitda)))"""

INCOME_STATEMENT_SQL = f"WITH {STATEMENT_CTE}\nSELECT * FROM stmt\n"

STATEMENT_TRENDS_SQL = f"""WITH {STATEMENT_CTE},
s AS (SELECT *, lag(value) OVER (PARTITION BY branch_id, line ORDER BY year) AS prev FROM stmt WHERE subtotal),
nr AS (SELECT year, branch_id, value AS nrv FROM stmt WHERE line = 'net_revenue')
SELECT s.year, s.branch_id, s.line, s.value,
  CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE round((value - prev) / abs(prev), 4) END AS change,
  CASE WHEN nrv IS NULL OR nrv = 0 THEN NULL ELSE round(value / nrv, 4) END AS share
FROM s LEFT JOIN nr ON nr.year = s.year AND nr.branch_id IS NOT DISTINCT FROM s.branch_id
"""

BRANCH_COMPARISON_SQL = f"""WITH {STATEMENT_CTE},
s AS (SELECT * FROM stmt WHERE subtotal),
c AS (SELECT year, line, sum(value) AS cons FROM s GROUP BY 1, 2)
SELECT s.year, s.line, s.branch_id, s.value,
  CASE WHEN cons = 0 THEN NULL ELSE round(s.value / cons, 4) END AS share
FROM s JOIN c USING (year, line)
UNION ALL
SELECT year, line, 'ALL', cons, CASE WHEN cons = 0 THEN NULL ELSE 1 END FROM c
"""

CONSOLIDATION_CHECK_SQL = f"""WITH {STATEMENT_CTE},
b AS (SELECT year, line, sum(value) AS branches_sum FROM stmt GROUP BY 1, 2),
cx2 AS (SELECT year(entry_date) AS year, {", ".join(_c(x) for x in _PREFIXES)} FROM sp GROUP BY 1),
whole AS (
  SELECT year, round(c3111 + c3112 + c41 + c4211 - c4211250001 - c4211250006 - c4211250005, 2) AS operating
  FROM cx2)
SELECT b.year, 'operating_profit' AS line, w.operating AS consolidated, b.branches_sum,
  w.operating - b.branches_sum AS difference
FROM b JOIN whole w USING (year)
WHERE b.line = 'operating_profit' AND abs(w.operating - b.branches_sum) > 0.01
"""

BALANCE_SHEET_SQL = f"""WITH {UNIQUE_POSTINGS_CTE},
p AS (SELECT *, year(entry_date) AS year FROM upd WHERE plan_id = '1'),
grid AS (SELECT DISTINCT b.branch_id, y.year FROM (SELECT DISTINCT branch_id FROM p) b,
         (SELECT DISTINCT year FROM p) y),
c AS (
  SELECT g.year, g.branch_id,
    coalesce(sum(debit - credit) FILTER (WHERE starts_with(account_id, '1')), 0) AS assets,
    coalesce(sum(credit - debit) FILTER (WHERE starts_with(account_id, '21') OR starts_with(account_id, '22')), 0) AS liabilities,
    coalesce(sum(credit - debit) FILTER (WHERE starts_with(account_id, '23')), 0) AS equity,
    coalesce(sum(credit - debit) FILTER (WHERE starts_with(account_id, '3') OR starts_with(account_id, '4')), 0) AS result
  FROM grid g LEFT JOIN p ON p.branch_id IS NOT DISTINCT FROM g.branch_id AND p.year <= g.year
  GROUP BY 1, 2)
SELECT year, branch_id, assets, liabilities, equity, result,
  assets - liabilities - equity - result AS gap,
  abs(assets - liabilities - equity - result) > 0.02 * abs(assets) AS flag
FROM c
"""

ROLL_FORWARD_SQL = f"""WITH {UNIQUE_POSTINGS_CTE},
p AS (SELECT *, year(entry_date) AS year FROM upd WHERE plan_id = '1'),
span AS (SELECT min(year) AS y0, max(year) AS y1 FROM p),
y AS (SELECT * FROM span, range(y0, y1 + 1) t(year)),
pairs AS (SELECT DISTINCT branch_id, account_id FROM p),
grid AS (SELECT pairs.*, y.year FROM pairs, y),
m AS (
  SELECT g.branch_id, g.year, g.account_id, coalesce(sum(debit), 0) AS debit, coalesce(sum(credit), 0) AS credit
  FROM grid g LEFT JOIN p ON p.branch_id IS NOT DISTINCT FROM g.branch_id AND p.account_id = g.account_id
    AND p.year = g.year
  GROUP BY 1, 2, 3),
o AS (
  SELECT *, debit - credit AS mv,
    CASE WHEN left(account_id, 1) IN ('1', '2') THEN coalesce(sum(debit - credit) OVER (
      PARTITION BY branch_id, account_id ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
      ELSE 0 END AS op
  FROM m),
s AS (
  SELECT branch_id, year, account_id,
    CASE WHEN left(account_id, 1) IN ('2', '3') THEN -1 ELSE 1 END AS k, op, debit, credit, mv, op + mv AS cl
  FROM o)
SELECT branch_id, year, account_id, k * op AS opening, debit, credit, k * mv AS movement, k * cl AS closing
FROM s
WHERE NOT (abs(op) < 0.005 AND abs(debit) < 0.005 AND abs(credit) < 0.005 AND abs(cl) < 0.005)
"""

ENTRY_BRANCH_FILL_SQL = """
WITH pb AS (SELECT entry_id, min(trim(branch_id)) AS b FROM postings WHERE branch_id IS NOT NULL GROUP BY 1)
SELECT e.entry_id,
  CASE WHEN nullif(trim(e.branch_id), '') IS NOT NULL THEN trim(e.branch_id) ELSE pb.b END AS branch_id,
  CASE WHEN nullif(trim(e.branch_id), '') IS NOT NULL THEN 'entry' WHEN pb.b IS NOT NULL THEN 'postings'
       ELSE 'none' END AS source
FROM entries e LEFT JOIN pb USING (entry_id)
"""

FINANCIAL_RATIOS_SQL = f"""WITH {STATEMENT_CTE},
w AS (SELECT year, branch_id, {", ".join(f"max(value) FILTER (WHERE line = '{x}') AS {x}" for x in ["net_revenue", "gross_profit", "ebitda", "net_result"])}
       FROM stmt GROUP BY 1, 2),
p AS (SELECT *, year(entry_date) AS y FROM upd WHERE plan_id = '1'),
b AS (
  SELECT w.year, w.branch_id,
    {", ".join(f"coalesce(sum(debit - credit) FILTER (WHERE starts_with(p.account_id, '{x}')), 0) AS b{x}" for x in ["1", "11", "111", "115", "121"])},
    {", ".join(f"coalesce(sum(credit - debit) FILTER (WHERE starts_with(p.account_id, '{x}')), 0) AS l{x}" for x in ["21", "22", "23", "211104"])}
  FROM w LEFT JOIN p ON p.branch_id IS NOT DISTINCT FROM w.branch_id AND p.y <= w.year GROUP BY 1, 2),
j AS (SELECT w.*, b.* EXCLUDE (year, branch_id) FROM w JOIN b
       ON b.year = w.year AND b.branch_id IS NOT DISTINCT FROM w.branch_id)
SELECT year, branch_id, ratio, value FROM (
  SELECT year, branch_id,
    CASE WHEN net_revenue = 0 THEN 0 ELSE round(gross_profit / net_revenue, 4) END AS gross_margin,
    CASE WHEN net_revenue = 0 THEN 0 ELSE round(ebitda / net_revenue, 4) END AS ebitda_margin,
    CASE WHEN net_revenue = 0 THEN 0 ELSE round(net_result / net_revenue, 4) END AS net_margin,
    CASE WHEN l21 = 0 THEN 0 ELSE round(b11 / l21, 4) END AS current,
    CASE WHEN l21 = 0 THEN 0 ELSE round(b111 / l21, 4) END AS cash,
    CASE WHEN l21 = 0 THEN 0 ELSE round((b11 - b115) / l21, 4) END AS quick,
    CASE WHEN l21 + l22 = 0 THEN 0 ELSE round((b11 + b121) / (l21 + l22), 4) END AS general,
    CASE WHEN l23 = 0 THEN 0 ELSE round((l21 + l22) / l23, 4) END AS debt_equity,
    CASE WHEN b1 = 0 THEN 0 ELSE round((l21 + l22) / b1, 4) END AS debt_assets,
    CASE WHEN ebitda = 0 THEN 0 ELSE round(l211104 / ebitda, 4) END AS loans_ebitda,
    CASE WHEN b1 = 0 THEN 0 ELSE round(net_result / b1, 4) END AS return_assets,
    CASE WHEN l23 = 0 THEN 0 ELSE round(net_result / l23, 4) END AS return_equity
  FROM j) UNPIVOT (value FOR ratio IN (gross_margin, ebitda_margin, net_margin, current, cash, quick, general,
    debt_equity, debt_assets, loans_ebitda, return_assets, return_equity))
"""


# ------------------------------------------------------------ managerial views

def _managerial(spark: SparkSession, root: str, plan: str = led.DEFAULT_PLAN, **filters) -> DataFrame:
    t = Tables(spark, root)
    mapping = mgr.layout_mapping(t.accounts, plan)
    return mgr.managerial_ledger(t.postings, t.entries, t.accounts, mapping, plan, **filters)


def managerial_ledger(spark: SparkSession, root: str, plan: str = led.DEFAULT_PLAN, **filters) -> DataFrame:
    """Fiscal postings of one plan per branch, account, cost centre and month end, with branch check."""
    return _managerial(spark, root, plan, **filters)


def mapping_coverage(spark: SparkSession, root: str, plan: str = led.DEFAULT_PLAN) -> DataFrame:
    """Managerial rows failing the branch check, and unmapped accounts with their absolute value."""
    return mgr.mapping_coverage(_managerial(spark, root, plan))


def planning_baseline(spark: SparkSession, root: str, cutoff: str | None = None, plan: str = led.DEFAULT_PLAN) -> DataFrame:
    """Mean of closed years, last closed year, partial year and branch share per statement line.

    Without ``cutoff`` the last posting date decides: a year that the ledger
    does not cover to 31 December is the partial year.
    """
    t = Tables(spark, root)
    statement = led.income_statement(t.postings, plan)
    if cutoff is None:
        last = t.postings.agg(F.max("entry_date")).first()[0]
        cutoff = None if last is None or (last.month, last.day) == (12, 31) else last.isoformat()
    return mgr.planning_baseline(statement, cutoff)


def _initcap_sql(expr: str) -> str:
    """Upper-case the first letter of each space-separated word, lower-case the rest."""
    return f"array_to_string(list_transform(string_split(lower({expr}), ' '), lambda w: upper(w[1]) || w[2:]), ' ')"


_EBITDA_RULES_SQL = ", ".join(f"('{p}', '{c}')" for p, c in mgr.EBITDA_CLASSES.items())

MANAGERIAL_LEDGER_SQL = f"""WITH
up AS (SELECT DISTINCT ON (posting_id) posting_id, entry_id, entry_date, trim(plan_id) AS plan_id,
         trim(account_id) AS account_id, trim(dc) AS dc, amount, trim(centre_id) AS centre_id, changed_at
       FROM postings),
e AS (SELECT entry_id, trim(branch_id) AS entry_branch FROM entries
      WHERE trim(book) = 'F' AND coalesce(trim(origin), '') <> 'ZR'),
chart AS (SELECT trim(account_id) AS account_id, description FROM accounts WHERE trim(plan_id) = '1'),
rules(prefix, ebitda_class) AS (VALUES {_EBITDA_RULES_SQL}),
mapped AS (
  SELECT c.account_id, r.ebitda_class FROM chart c JOIN rules r ON starts_with(c.account_id, r.prefix)
  QUALIFY row_number() OVER (PARTITION BY c.account_id ORDER BY length(r.prefix) DESC) = 1),
mapping AS (
  SELECT m.account_id, CASE WHEN left(m.account_id, 1) = '3' THEN 'revenue' ELSE 'expense' END AS nature,
    {_initcap_sql("trim(g.description)")} AS "group", m.ebitda_class
  FROM mapped m LEFT JOIN chart g ON g.account_id = left(m.account_id, 2)),
g AS (
  SELECT e.entry_branch, p.account_id, p.centre_id, date_trunc('month', p.entry_date)::DATE AS month,
    sum(CASE WHEN p.dc = 'C' THEN p.amount ELSE -p.amount END) AS value, count(*) AS postings,
    max(p.changed_at) AS changed_at
  FROM up p JOIN e ON e.entry_id = p.entry_id WHERE p.plan_id = '1'
  GROUP BY 1, 2, 3, 4),
r AS (
  SELECT g.*, CASE WHEN regexp_matches(centre_id, '^[0-9]{{2}}') THEN left(centre_id, 2) END AS centre_branch_id,
    {_initcap_sql("trim(c.description)")} AS account_name, m.nature, m."group", m.ebitda_class
  FROM g LEFT JOIN chart c ON c.account_id = g.account_id LEFT JOIN mapping m ON m.account_id = g.account_id)
SELECT entry_branch AS branch_id, centre_branch_id,
  CASE WHEN entry_branch IS NULL THEN 'no branch' WHEN centre_branch_id IS NULL THEN 'centre without branch'
       WHEN entry_branch <> centre_branch_id THEN 'branch differs' ELSE 'OK' END AS branch_check,
  account_id,
  CASE WHEN length(account_id) = 10 THEN concat_ws('.', account_id[1], account_id[2], account_id[3], account_id[4],
       account_id[5:6], account_id[7:10]) ELSE account_id END AS account_code,
  account_name, centre_id, coalesce(nature, 'unclassified') AS nature, coalesce("group", 'unclassified') AS "group",
  ebitda_class, ebitda_class IS NULL AS unmapped, last_day(month) AS month_end, year(month) AS year,
  CASE WHEN month(month) >= 7 THEN year(month) || '/' || (year(month) + 1)
       ELSE (year(month) - 1) || '/' || year(month) END AS crop_year,
  round(value, 2) AS value, postings, changed_at
FROM r
"""

MAPPING_COVERAGE_SQL = f"""WITH ml AS ({MANAGERIAL_LEDGER_SQL})
SELECT 'branch check' AS kind, branch_check AS detail, branch_id, NULL::VARCHAR AS account_id,
  count(*) AS rows, sum(value) AS value
FROM ml WHERE branch_check <> 'OK' GROUP BY branch_check, branch_id
UNION ALL
SELECT 'unmapped account', any_value(account_name), NULL, account_id, count(*), sum(abs(value))
FROM ml WHERE unmapped GROUP BY account_id
"""

PLANNING_BASELINE_SQL = f"""WITH {STATEMENT_CTE},
both_ AS (
  SELECT year, branch_id, line, value, subtotal FROM stmt
  UNION ALL SELECT year, 'ALL', line, sum(value), bool_and(subtotal) FROM stmt GROUP BY year, line),
yrs AS (SELECT DISTINCT year FROM stmt),
lim AS (SELECT max(entry_date) AS d FROM postings),
ctx AS (
  SELECT CASE WHEN month(d) = 12 AND day(d) = 31 THEN NULL
              WHEN year(d) = (SELECT max(year) FROM yrs) THEN year(d) END AS partial FROM lim),
n AS (SELECT count(*) AS n, max(year) AS last_closed FROM yrs, ctx WHERE ctx.partial IS NULL OR year <> ctx.partial),
agg AS (
  SELECT branch_id, line, bool_and(subtotal) AS subtotal,
    sum(CASE WHEN ctx.partial IS NULL OR year <> ctx.partial THEN value ELSE 0 END) / any_value(n.n) AS mean_closed,
    sum(CASE WHEN year = n.last_closed THEN value ELSE 0 END) AS last_closed,
    sum(CASE WHEN year = ctx.partial THEN value END) AS partial,
    any_value(n.last_closed) AS last_closed_year, any_value(ctx.partial) AS partial_year
  FROM both_, ctx, n GROUP BY branch_id, line)
SELECT a.line, a.branch_id, round(a.mean_closed, 2) AS mean_closed, a.last_closed_year, a.last_closed,
  a.partial_year, a.partial,
  CASE WHEN a.subtotal AND t.last_closed <> 0 THEN round(a.last_closed / t.last_closed, 4) END AS share
FROM agg a LEFT JOIN agg t ON t.line = a.line AND t.branch_id = 'ALL'
"""

_LAYOUT_ROWS = ", ".join(
    f"('{line}', '{prefix}', {coef})"
    for line, terms in led.income_statement_layout().items()
    for prefix, coef in terms
)

STATEMENT_LINEAGE_SQL = f"""WITH {STATEMENT_CTE},
layout(line, prefix, coefficient) AS (VALUES {_LAYOUT_ROWS}),
amounts AS (SELECT year(entry_date) AS year, branch_id, account_id, sum(credit - debit) AS amount
            FROM sp GROUP BY 1, 2, 3),
coef AS (SELECT a.account_id, l.line, sum(l.coefficient) AS coefficient
         FROM (SELECT DISTINCT account_id FROM amounts) a JOIN layout l ON starts_with(a.account_id, l.prefix)
         GROUP BY 1, 2 HAVING sum(l.coefficient) <> 0)
SELECT CAST(a.year AS INTEGER) AS year, a.branch_id, c.line, a.account_id, CAST(c.coefficient AS INTEGER) AS coefficient,
  round(c.coefficient * a.amount, 2) AS amount
FROM amounts a JOIN coef c USING (account_id)
"""
