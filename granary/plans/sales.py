"""Sales, customer and master-data reports over a folder of ERP tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators import ingest as ing
from granary.operators import sales as sal
from granary.sources import Tables


def net_revenue(spark: SparkSession, root: str, rule_set: str = "FAT", status: str = "5", start=None, end=None) -> DataFrame:
    """Signed sales value and quantity per branch under an operation rule set."""
    t = Tables(spark, root)
    return sal.net_revenue(t.invoices, t.invoice_lines, t.operation_rules, rule_set, status, start, end)


def sales_margin(spark: SparkSession, root: str) -> DataFrame:
    """Each product's sales per branch and month against what it cost when last ordered."""
    t = Tables(spark, root, trim_codes=False)
    return sal.sales_margin(t.invoices, t.invoice_lines, t.purchase_orders)


def invoice_summary(spark: SparkSession, root: str, grain: str = "month", date_field: str = "issue") -> DataFrame:
    """Invoice count and value per period and branch."""
    return sal.invoice_summary(Tables(spark, root).invoices, grain, date_field)


def invoice_search(spark: SparkSession, root: str, **filters) -> DataFrame:
    """Invoices matching the filters, newest first, with the total count."""
    t = Tables(spark, root)
    return sal.invoice_search(t.invoices, t.invoice_lines, t.products, **filters)


def invoice_line_detail(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines with header, product and extended value."""
    t = Tables(spark, root)
    return sal.invoice_line_detail(t.invoice_lines, t.invoices, t.products)


def invoice_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each invoice as one nested document with its ordered lines."""
    t = Tables(spark, root)
    return sal.invoice_documents(t.invoices, t.invoice_lines, t.products)


def sales_detail(spark: SparkSession, root: str, rule_set: str = "FAT", start=None, end=None) -> DataFrame:
    """Lines of confirmed adding invoices with customer, seller and product attributes."""
    t = Tables(spark, root)
    return sal.sales_detail(t.invoices, t.invoice_lines, t.operation_rules, t.partners, t.products, rule_set, start, end)


def revenue_breakdown(spark: SparkSession, root: str, rule_set: str = "FAT", start=None, end=None) -> DataFrame:
    """Net, gross, returns and counts in total, by month and by branch."""
    t = Tables(spark, root)
    return sal.revenue_breakdown(t.invoices, t.operation_rules, rule_set, start, end)


def customer_sales_ranking(spark: SparkSession, root: str, k: int = 100, rule_set: str = "FAT") -> DataFrame:
    """Top customers by gross sales."""
    t = Tables(spark, root)
    return sal.customer_sales_ranking(t.invoices, t.operation_rules, t.partners, k, rule_set)


def group_sales_ranking(spark: SparkSession, root: str, rule_set: str = "FAT") -> DataFrame:
    """Gross line value per product group."""
    t = Tables(spark, root)
    return sal.group_sales_ranking(t.invoices, t.invoice_lines, t.operation_rules, t.products, rule_set)


def seller_sales_ranking(spark: SparkSession, root: str, rule_set: str = "FAT") -> DataFrame:
    """Gross sales per seller."""
    t = Tables(spark, root)
    return sal.seller_sales_ranking(t.invoices, t.operation_rules, rule_set)


def order_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Distinct invoices raised from each sales order."""
    t = Tables(spark, root)
    return sal.order_invoices(t.invoice_lines, t.invoices)


def customer_summary(spark: SparkSession, root: str, rule_set: str = "FAT") -> DataFrame:
    """Per customer: invoiced and returned value, purchase dates and counts."""
    t = Tables(spark, root)
    return sal.customer_summary(t.invoices, t.operation_rules, rule_set)


def fiscal_summary(spark: SparkSession, root: str, calendar: str = "crop", rule_set: str = "FAT") -> DataFrame:
    """Signed net sales by crop, supplier or calendar year."""
    t = Tables(spark, root)
    return sal.fiscal_summary(t.invoices, t.operation_rules, calendar, rule_set)


def customer_search(spark: SparkSession, root: str, text: str = "Fazenda") -> DataFrame:
    """Customers whose legal or trade name contains a text."""
    return sal.customer_search(Tables(spark, root).partners, text)


def partner_conform(spark: SparkSession, root: str) -> DataFrame:
    """Customer and supplier dimensions with normalised tax ids."""
    return ing.partner_conform(Tables(spark, root).partners)


def product_conform(spark: SparkSession, root: str) -> DataFrame:
    """Active goods and kits with their ingredient."""
    return ing.product_conform(Tables(spark, root).products)


def missing_partner_members(spark: SparkSession, root: str) -> DataFrame:
    """Partner ids referenced by facts but absent from the master."""
    t = Tables(spark, root)
    return ing.missing_partner_members(t.invoices, t.installments, t.entries, t.partners)


def invoice_changes_with_lines(spark: SparkSession, root: str, cursor=None, upper=None) -> DataFrame:
    """All lines of the invoices changed in a window."""
    t = Tables(spark, root)
    return ing.lines_of_changed(t.invoices, t.invoice_lines, cursor, upper)


def date_dimension(spark: SparkSession, root: str, start: str = "2019-01-01", end: str = "2026-12-31") -> DataFrame:
    """Calendar over a range and every business date seen in invoices and the ledger."""
    t = Tables(spark, root)
    seen = t.invoices.select(F.col("issue_date").alias("date")).unionByName(
        t.postings.select(F.col("entry_date").alias("date"))
    ).distinct()
    return ing.date_dimension(start, end, seen)


# ----------------------------------------------------------------- reference SQL

RULES_CTE = """
rules AS (SELECT DISTINCT ON (trim(operation_id)) trim(operation_id) AS op, trim(sign) = 'A' AS adds
          FROM operation_rules WHERE trim(rule_set) = 'FAT'),
inv AS (SELECT i.*, r.adds FROM invoices i JOIN rules r ON r.op = trim(i.operation_id) WHERE trim(i.status) = '5')"""

NET_REVENUE_SQL = f"""WITH {RULES_CTE},
q AS (SELECT invoice_id, sum(quantity) AS q FROM invoice_lines GROUP BY 1),
j AS (SELECT inv.*, coalesce(q.q, 0) AS qty FROM inv LEFT JOIN q USING (invoice_id))
SELECT trim(branch_id) AS branch_id,
  coalesce(sum(total) FILTER (WHERE adds), 0) AS sales_value, coalesce(sum(qty) FILTER (WHERE adds), 0) AS sales_quantity,
  coalesce(sum(total) FILTER (WHERE NOT adds), 0) AS returns_value,
  coalesce(sum(qty) FILTER (WHERE NOT adds), 0) AS returns_quantity,
  round(coalesce(sum(total) FILTER (WHERE adds), 0) - coalesce(sum(total) FILTER (WHERE NOT adds), 0), 2) AS net_value,
  round(coalesce(sum(qty) FILTER (WHERE adds), 0) - coalesce(sum(qty) FILTER (WHERE NOT adds), 0), 3) AS net_quantity,
  count(*) AS invoices
FROM j GROUP BY 1
"""

INVOICE_SUMMARY_SQL = """
SELECT date_trunc('month', issue_date)::DATE AS period, trim(branch_id) AS branch_id, count(*) AS invoices,
  sum(total) AS value, count(*) FILTER (WHERE trim(direction) = '1') AS inbound,
  count(*) FILTER (WHERE trim(direction) = '2') AS outbound
FROM invoices WHERE issue_date IS NOT NULL GROUP BY 1, 2
"""

INVOICE_SEARCH_SQL = """
SELECT invoice_id, trim(branch_id) AS branch_id, trim(customer_id) AS customer_id, trim(seller_id) AS seller_id,
  trim(operation_id) AS operation_id, trim(direction) AS direction, trim(status) AS status, issue_date,
  dispatch_date, total, count(*) OVER () AS total_count
FROM invoices ORDER BY issue_date DESC, invoice_id DESC
"""

INVOICE_LINE_DETAIL_SQL = """
SELECT l.invoice_id, l.line_no, trim(i.branch_id) AS branch_id, trim(i.customer_id) AS customer_id, i.issue_date,
  trim(i.status) AS status, trim(l.product_id) AS product_id, p.description, trim(p.group_id) AS group_id,
  trim(p.subgroup_id) AS subgroup_id, trim(p.ingredient_id) AS ingredient_id, l.quantity, l.unit_price,
  l.quantity * l.unit_price AS line_value
FROM invoice_lines l JOIN invoices i USING (invoice_id)
LEFT JOIN products p ON trim(p.product_id) = trim(l.product_id)
"""

SALES_DETAIL_SQL = f"""WITH {RULES_CTE}
SELECT l.invoice_id, l.line_no, i.issue_date, trim(i.branch_id) AS branch_id, trim(i.customer_id) AS customer_id,
  trim(pa.legal_name) AS customer_name, trim(i.seller_id) AS seller_id, trim(l.product_id) AS product_id,
  trim(p.group_id) AS group_id, l.quantity, l.unit_price, l.quantity * l.unit_price AS line_value
FROM invoice_lines l JOIN inv i USING (invoice_id)
LEFT JOIN partners pa ON trim(pa.partner_id) = trim(i.customer_id)
LEFT JOIN products p ON trim(p.product_id) = trim(l.product_id)
WHERE i.adds
"""

REVENUE_BREAKDOWN_SQL = f"""WITH {RULES_CTE},
g AS (
  SELECT CASE grouping(month, branch_id) WHEN 3 THEN 'total' WHEN 1 THEN 'month' ELSE 'branch' END AS level,
    month, branch_id,
    coalesce(sum(total) FILTER (WHERE adds), 0) AS gross, coalesce(sum(total) FILTER (WHERE NOT adds), 0) AS returns,
    count(*) FILTER (WHERE adds) AS sale_docs, count(*) FILTER (WHERE NOT adds) AS return_docs,
    count(DISTINCT customer_id) FILTER (WHERE adds) AS customers,
    count(DISTINCT seller_id) FILTER (WHERE adds AND seller_id IS NOT NULL) AS sellers
  FROM (SELECT *, date_trunc('month', issue_date)::DATE AS month, trim(branch_id) AS b FROM inv)
    AS x(invoice_id, bb, customer_id, seller_id, operation_id, direction, status, issue_date, dispatch_date,
         total, changed_at, adds, month, branch_id)
  GROUP BY GROUPING SETS ((), (month), (branch_id)))
SELECT level, month, branch_id, gross, returns, gross - returns AS net, sale_docs, return_docs, customers, sellers,
  CASE WHEN sale_docs = 0 THEN 0 ELSE round((gross - returns) / sale_docs, 2) END AS ticket
FROM g
"""

CUSTOMER_SALES_RANKING_SQL = f"""WITH {RULES_CTE},
per AS (SELECT trim(customer_id) AS customer_id, sum(total) AS gross, count(*) AS invoices FROM inv WHERE adds GROUP BY 1)
SELECT row_number() OVER (ORDER BY gross DESC, per.customer_id) AS rank, per.customer_id,
  trim(p.legal_name) AS customer_name, gross, invoices
FROM per LEFT JOIN partners p ON trim(p.partner_id) = per.customer_id
ORDER BY gross DESC, per.customer_id LIMIT 100
"""

GROUP_SALES_RANKING_SQL = f"""WITH {RULES_CTE},
g AS (
  SELECT trim(p.group_id) AS group_id, round(sum(l.quantity * l.unit_price), 2) AS value, sum(l.quantity) AS quantity,
    count(*) AS lines
  FROM invoice_lines l JOIN inv USING (invoice_id) LEFT JOIN products p ON trim(p.product_id) = trim(l.product_id)
  WHERE inv.adds GROUP BY 1)
SELECT row_number() OVER (ORDER BY value DESC, group_id ASC NULLS LAST) AS rank, group_id, value, quantity, lines FROM g
"""

SELLER_SALES_RANKING_SQL = f"""WITH {RULES_CTE},
g AS (SELECT trim(seller_id) AS seller_id, sum(total) AS gross, count(*) AS invoices,
        count(DISTINCT customer_id) AS customers FROM inv WHERE adds GROUP BY 1)
SELECT row_number() OVER (ORDER BY gross DESC, seller_id ASC NULLS LAST) AS rank, seller_id, gross, invoices, customers
FROM g
"""

ORDER_INVOICES_SQL = """
WITH p AS (SELECT trim(order_id) AS order_id, invoice_id, count(*) AS lines FROM invoice_lines
           WHERE trim(order_id) <> '' GROUP BY 1, 2)
SELECT p.order_id, p.invoice_id, i.issue_date, trim(i.status) AS status, i.total, p.lines
FROM p LEFT JOIN invoices i USING (invoice_id)
"""

CUSTOMER_SUMMARY_SQL = f"""WITH {RULES_CTE}
SELECT trim(customer_id) AS customer_id, coalesce(sum(total) FILTER (WHERE adds), 0) AS invoiced,
  coalesce(sum(total) FILTER (WHERE NOT adds), 0) AS returned,
  coalesce(sum(total) FILTER (WHERE adds), 0) - coalesce(sum(total) FILTER (WHERE NOT adds), 0) AS net,
  min(issue_date) FILTER (WHERE adds) AS first_purchase, max(issue_date) FILTER (WHERE adds) AS last_purchase,
  count(*) FILTER (WHERE adds) AS invoices
FROM inv GROUP BY 1
"""

FISCAL_SUMMARY_SQL = f"""WITH {RULES_CTE}
SELECT CASE WHEN month(issue_date) >= 7 THEN year(issue_date) || '/' || (year(issue_date) + 1)
            ELSE (year(issue_date) - 1) || '/' || year(issue_date) END AS label,
  sum(CASE WHEN adds THEN total ELSE -total END) AS net, count(*) AS invoices
FROM inv GROUP BY 1
"""

CUSTOMER_SEARCH_SQL = """
SELECT partner_id, legal_name, trade_name, tax_id, nullif(trim(email), '') AS email,
  coalesce(trim(status) = 'A', false) AS active
FROM partners
WHERE is_customer AND (contains(lower(coalesce(legal_name, '')), 'fazenda') OR contains(lower(coalesce(trade_name, '')), 'fazenda'))
"""

PARTNER_CONFORM_SQL = """
WITH b AS (
  SELECT trim(partner_id) AS partner_id, is_customer, is_supplier,
    trim(regexp_replace(legal_name, '\\s+', ' ', 'g')) AS legal_name,
    trim(regexp_replace(trade_name, '\\s+', ' ', 'g')) AS trade_name,
    nullif(regexp_replace(coalesce(tax_id, ''), '[^0-9]', '', 'g'), '') AS tax_digits,
    nullif(trim(email), '') AS email, coalesce(trim(status) = 'A', false) AS active
  FROM partners),
k AS (SELECT *, CASE length(tax_digits) WHEN 11 THEN 'person' WHEN 14 THEN 'company' ELSE 'other' END AS tax_kind FROM b)
SELECT partner_id, 'customer' AS role, legal_name, trade_name, tax_digits, tax_kind,
  CASE WHEN tax_kind = 'company' THEN left(tax_digits, 8) END AS root, email, active FROM k WHERE is_customer
UNION ALL
SELECT partner_id, 'supplier', legal_name, trade_name, tax_digits, tax_kind,
  CASE WHEN tax_kind = 'company' THEN left(tax_digits, 8) END, email, active FROM k WHERE is_supplier
"""

PRODUCT_CONFORM_SQL = """
SELECT trim(product_id) AS product_id, trim(regexp_replace(description, '\\s+', ' ', 'g')) AS description,
  trim(unit) AS unit, trim(group_id) AS group_id, trim(subgroup_id) AS subgroup_id, trim(ingredient_id) AS ingredient_id
FROM products WHERE trim(status) = 'A' AND trim(type) IN ('M', 'K')
"""

MISSING_PARTNER_MEMBERS_SQL = """
WITH refs AS (
  SELECT trim(customer_id) AS partner_id, issue_date AS d FROM invoices
  UNION ALL SELECT trim(partner_id), issue_date FROM installments
  UNION ALL SELECT trim(partner_id), entry_date FROM entries WHERE partner_id IS NOT NULL)
SELECT partner_id, count(*) AS fact_rows, min(d) AS first_date FROM refs
WHERE partner_id NOT IN (SELECT trim(partner_id) FROM partners)
GROUP BY 1
"""

INVOICE_CHANGES_WITH_LINES_SQL = """
SELECT l.invoice_id, l.line_no, trim(l.product_id) AS product_id, l.order_id, l.quantity, l.unit_price,
  trim(i.branch_id) AS branch_id, i.changed_at
FROM invoice_lines l JOIN invoices i USING (invoice_id)
"""

DATE_DIMENSION_SQL = """
WITH d AS (
  SELECT unnest(generate_series(DATE '2019-01-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS date
  UNION SELECT issue_date FROM invoices WHERE issue_date IS NOT NULL
  UNION SELECT entry_date FROM postings WHERE entry_date IS NOT NULL)
SELECT date, CAST(strftime(date, '%Y%m%d') AS INT) AS date_key, year(date) AS year,
  CASE WHEN month(date) <= 6 THEN 1 ELSE 2 END AS half, quarter(date) AS quarter, month(date) AS month,
  day(date) AS day, weekofyear(date) AS iso_week, dayofweek(date) AS weekday, monthname(date) AS month_name,
  dayname(date) AS day_name, dayofweek(date) IN (0, 6) AS is_weekend, last_day(date) = date AS is_month_end
FROM d
"""

SALES_MARGIN_SQL = """WITH
o AS (SELECT order_date, unnest(lines) AS x FROM purchase_orders WHERE status <> 'C'),
c AS (SELECT x.product_id AS product_id, order_date, max(x.unit_price) AS price FROM o WHERE x.unit_price > 0 GROUP BY ALL),
s AS (SELECT branch_id, product_id, issue_date, quantity AS q, unit_price AS u FROM invoice_lines JOIN invoices USING (invoice_id)
    WHERE status = '5' AND direction = '2'),
j AS (SELECT s.*, price FROM s ASOF LEFT JOIN c ON s.product_id = c.product_id AND s.issue_date >= c.order_date)
SELECT branch_id, product_id, date_trunc('month', issue_date)::DATE AS month, sum(q) AS sold, round(sum(q * u), 2) AS revenue,
    coalesce(sum(q) FILTER (price IS NOT NULL), 0) AS priced, round(sum(q * price), 2) AS cost,
    round(sum(q * (u - price)), 2) AS margin
FROM j GROUP BY ALL"""
