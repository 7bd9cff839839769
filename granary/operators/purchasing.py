"""Purchasing: inbound invoices and taxes, purchase orders, and payables traced to them.

Inputs follow the ERP's purchasing tables:

- ``inbound_invoices``: ``inbound_id, branch_id, partner_id, operation_id,
  issue_date, receipt_date, goods, freight, ipi, icms, iss, csrf``
- ``inbound_lines``: ``inbound_id, line_no, product_id, operation_id,
  purchase_order_id, quantity, unit_price, net_price`` and per-line taxes
- ``purchase_orders``: ``purchase_order_id, branch_id, supplier_id,
  order_date, expected_date, status, total``
- ``purchase_lines``: ``purchase_order_id, product_id, ordered, received,
  unit_price``; ``purchase_schedule``: ``schedule_id, purchase_order_id,
  due_date, amount``
- ``title_links``: ``title_id, inbound_id, line_no, purchase_order_id,
  product_id`` (payable title to inbound invoice line and purchase order)

Payable reports fold every title's links into sorted arrays first and join
those to the installments, so a title with many linked lines never multiplies
its installments' money.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.functions import lit_date, money, period_start, ratio
from granary.functions.columns import attach_one_row
from granary.operators.sales import rule_signs
from granary.session import stored

TAXES = ("ipi", "icms", "iss", "csrf")
CANCELLED = "C"

# Order-match outcomes, in the order they are tested; the first match wins.
NOT_APPLICABLE = "not applicable"
SUPPLIER_AND_BRANCH_DIFFER = "supplier and branch differ"
SAME_COMPANY_ROOT = "same company root, other establishment"
SUPPLIER_DIFFERS = "supplier differs"
BRANCH_DIFFERS = "branch differs"
MATCH_OK = "OK"

ORDER_LINK, INVOICE_ONLY, NO_LINK = "order", "invoice only", "neither"
# Book stock: accounts under this prefix hold merchandise in stock.
STOCK_ACCOUNT_PREFIX = "115"


def _dated(df: DataFrame, col: str, start: str | None, end: str | None) -> DataFrame:
    if start:
        df = df.filter(F.col(col) >= lit_date(start))
    if end:
        df = df.filter(F.col(col) <= lit_date(end))
    return df


def inbound_invoices(headers: DataFrame, start=None, end=None, by_receipt: bool = False) -> DataFrame:
    """Inbound invoice headers with freight and taxes, by issue date or by receipt date."""
    return _dated(headers, "receipt_date" if by_receipt else "issue_date", start, end)


def inbound_lines(
    lines: DataFrame, headers: DataFrame, rules: DataFrame | None = None, rule_set: str | None = None, adds: bool | None = None
) -> DataFrame:
    """Inbound lines with their header and book value = round(quantity × net price, 4), nulls as 0.

    With ``rules`` and ``rule_set``, only lines whose operation is in the rule
    set are kept, and with ``adds`` only those adding (or subtracting).
    """
    head = headers.select("inbound_id", "branch_id", "partner_id", "issue_date", "receipt_date")
    j = lines.join(head, "inbound_id")
    if rules is not None and rule_set is not None:
        signs = rule_signs(rules, rule_set)
        if adds is not None:
            signs = signs.filter(F.col("adds") == adds)
        j = j.join(F.broadcast(signs), "operation_id")
    value = F.round(F.coalesce("quantity", F.lit(0)) * F.coalesce("net_price", F.lit(0)), 4)
    return j.withColumn("book_value", value.cast("decimal(38,4)"))


def inbound_tax_summary(headers: DataFrame, grain: str = "month", start=None, end=None, by_receipt: bool = False) -> DataFrame:
    """Goods, freight and the four taxes per period and branch; a receipt-date filter dates by receipt."""
    col = "receipt_date" if by_receipt else "issue_date"
    h = _dated(headers, col, start, end)
    sums = [money(F.sum(F.coalesce(c, F.lit(0)))).alias(c) for c in ("goods", "freight", *TAXES)]
    return h.groupBy(period_start(col, grain).alias("period"), "branch_id").agg(
        F.count(F.lit(1)).alias("invoices"), *sums
    )


def purchase_orders(orders: DataFrame, suppliers: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchase orders with the supplier's name, falling back to the customer master."""
    s = suppliers.select(F.col("partner_id").alias("supplier_id"), F.col("legal_name").alias("_sname"))
    c = customers.select(F.col("partner_id").alias("supplier_id"), F.col("legal_name").alias("_cname"))
    return (
        orders.join(s, "supplier_id", "left").join(c, "supplier_id", "left")
        .withColumn("supplier_name", F.coalesce("_sname", "_cname")).drop("_sname", "_cname")
    )


def open_purchase_lines(lines: DataFrame, orders: DataFrame, include_cancelled: bool = False) -> DataFrame:
    """Purchase lines with more ordered than received: open quantity and value, largest first."""
    o = orders if include_cancelled else orders.filter(F.coalesce(F.col("status"), F.lit("")) != CANCELLED)
    head = o.select("purchase_order_id", "branch_id", "supplier_id", "order_date", "status")
    j = lines.join(head, "purchase_order_id").filter(F.coalesce("ordered", F.lit(0)) > F.coalesce("received", F.lit(0)))
    open_qty = F.coalesce("ordered", F.lit(0)) - F.coalesce("received", F.lit(0))
    j = j.withColumn("open_quantity", open_qty.cast("decimal(38,4)")).withColumn(
        "open_value", F.round(F.col("open_quantity") * F.coalesce("unit_price", F.lit(0)), 2).cast("decimal(38,2)")
    )
    return j.orderBy(F.col("open_value").desc(), "purchase_order_id", "product_id")


def open_purchase_summary(open_lines: DataFrame, partners: DataFrame) -> DataFrame:
    """Open lines, orders, quantity and value per branch and supplier; the value is rounded once, at the end."""
    price = F.coalesce("unit_price", F.lit(0)).cast("decimal(18,4)")
    names = partners.groupBy(F.col("partner_id").alias("supplier_id")).agg(F.min("legal_name").alias("supplier_name"))
    totals = open_lines.groupBy("branch_id", "supplier_id").agg(
        F.count(F.lit(1)).alias("open_lines"),
        F.countDistinct("purchase_order_id").alias("open_orders"),
        F.sum("open_quantity").cast("decimal(38,4)").alias("open_quantity"),
        money(F.sum(F.col("open_quantity").cast("decimal(19,4)") * price)).alias("open_value"),
    )
    return totals.join(names, "supplier_id", "left").select(
        "branch_id", "supplier_id", "supplier_name", "open_lines", "open_orders", "open_quantity", "open_value"
    )


def purchase_trace(orders: DataFrame) -> DataFrame:
    """Each purchase order with its lines, its suppliers' invoices and how far these use up its planned payments.

    What was invoiced is set against the planned payments in order of their
    due dates: each gets its ``invoiced`` part, up to its amount.
    ``beyond_schedule`` is invoiced value that no planned payment covers, so
    both add up to ``invoiced_value``.  Payments are the planned ones: no link
    leads from an order to its payable titles.  All of it happens inside the
    order's own lists, so nothing is shuffled.
    """

    def value(item: Column) -> Column:
        return F.coalesce(item["quantity"] * item["net_price"], F.lit(0)).cast("decimal(38,8)")

    zero = F.lit(0).cast("decimal(38,8)")
    invoiced = F.aggregate("invoiced", zero, lambda total, item: (total + value(item)).cast("decimal(38,8)"))
    planned = F.array_sort(F.transform("schedule", lambda p: F.struct(
        p["due_date"].isNull().alias("undated"), p["due_date"].alias("due_date"), p["schedule_id"].alias("schedule_id"),
        F.coalesce(p["amount"], F.lit(0)).cast("decimal(38,2)").alias("amount"),
    )))

    def earlier(at: Column) -> Column:
        paid = F.aggregate(F.slice("planned", F.lit(1), at), F.lit(0).cast("decimal(38,2)"), lambda s, p: (s + p["amount"]).cast("decimal(38,2)"))
        return F.greatest(F.col("invoiced_value") - paid, F.lit(0))

    payments = F.transform("planned", lambda p, at: F.struct(
        p["schedule_id"].alias("schedule_id"), p["due_date"].alias("due_date"), p["amount"].alias("amount"),
        F.least(p["amount"], earlier(at)).cast("decimal(38,2)").alias("invoiced"),
    ))
    used = F.aggregate("payments", F.lit(0).cast("decimal(38,2)"), lambda s, p: (s + p["invoiced"]).cast("decimal(38,2)"))
    return (
        orders.withColumn("invoiced_value", money(invoiced)).withColumn("planned", planned).withColumn("payments", payments)
        .select(
            "purchase_order_id", "branch_id", "number", "supplier_id", "order_date", "status", "total", "lines",
            F.col("invoiced").alias("supplier_invoices"), "payments", "invoiced_value",
            (F.col("invoiced_value") - used).cast("decimal(38,2)").alias("beyond_schedule"),
        )
    )


def misfiled_invoice_lines(orders: DataFrame) -> DataFrame:
    """Suppliers' invoice lines filed under an order without their product, and the order they belong to.

    A line belongs where an order received more of its product than it was
    invoiced, by just the line's quantity.  Of all fitting pairs the smallest
    difference in price comes first, and no line or place is used twice.

    Both tests stay inside an order's own lists.  Pairs are joined by product
    and quantity; in each round every pair that is the first choice of both
    its line and its place is taken, which gives the same pairs as taking
    them one by one.
    """

    def counts(item: Column) -> Column:
        return item["inbound_id"].isNotNull() & item["line_no"].isNotNull() & item["product_id"].isNotNull() & item["quantity"].isNotNull()

    def total(items: Column, product: Column, name: str) -> Column:
        own = F.filter(items, lambda item: item["product_id"] == product)
        return F.aggregate(own, F.lit(0).cast("decimal(38,4)"), lambda s, item: (s + F.coalesce(item[name], F.lit(0))).cast("decimal(38,4)"))

    told = orders.select("purchase_order_id", "lines", F.filter("invoiced", counts).alias("items"))
    ordered = F.transform("lines", lambda line: line["product_id"])
    items = told.select(F.col("purchase_order_id").alias("filed_under"), ordered.alias("ordered"), F.posexplode("items").alias("at", "item"))
    misfiled = stored(items.where(~F.exists("ordered", lambda p: p.eqNullSafe(F.col("item.product_id")))).select(
        "filed_under", "at", "item.inbound_id", "item.line_no", "item.product_id", "item.quantity", "item.net_price"
    ), "misfiled")

    products = told.select("*", F.explode(F.array_distinct(ordered)).alias("product_id"))
    prices = F.transform(F.filter("lines", lambda line: line["product_id"] == F.col("product_id")), lambda line: line["unit_price"])
    places = products.select(
        "purchase_order_id", "product_id", F.coalesce(F.array_max(prices), F.lit(0)).alias("price"),
        (total(F.col("lines"), F.col("product_id"), "received") - total(F.col("items"), F.col("product_id"), "quantity")).alias("quantity"),
    ).where("quantity > 0")

    gap = F.abs(F.coalesce("net_price", F.lit(0)) - F.col("price")).cast("decimal(38,4)")
    choice = F.struct(gap.alias("price_gap"), "inbound_id", "line_no", "filed_under", "purchase_order_id", "at")
    fitting = misfiled.join(places, ["product_id", "quantity"]).select("product_id", choice.alias("choice"))
    pairs = stored(fitting.select("product_id", "choice", "choice.*"), "pairs")
    line, place = ["filed_under", "at"], ["purchase_order_id", "product_id"]
    taken = pairs.limit(0)
    while True:
        firsts = [F.min("choice").over(Window.partitionBy(*side)) for side in (line, place)]
        mutual = pairs.withColumns({"by_line": firsts[0], "by_place": firsts[1]}).where("choice = by_line AND choice = by_place")
        found = stored(mutual.select(pairs.columns), "taken")
        if found.isEmpty():
            break
        taken = taken.unionByName(found)
        pairs = stored(pairs.join(found.select(line), line, "left_anti").join(found.select(place), place, "left_anti"), "pairs")
    belongs = taken.select(*line, F.col("purchase_order_id").alias("belongs_to"), "price_gap")
    return misfiled.join(belongs, line, "left").select(
        "inbound_id", "line_no", "product_id", "quantity", "filed_under", "belongs_to", "price_gap"
    )


def tax_root(tax_id: str) -> F.Column:
    """The first eight digits of a tax id: the company root shared by its establishments."""
    return F.substring(F.regexp_replace(F.coalesce(F.col(tax_id), F.lit("")), r"[^0-9]", ""), 1, 8)


def title_links_folded(links: DataFrame, orders: DataFrame, partners: DataFrame) -> DataFrame:
    """Per payable title: sorted distinct orders, products, inbound invoices, order suppliers, their roots and branches."""
    o = orders.select("purchase_order_id", F.col("supplier_id").alias("_sup"), F.col("branch_id").alias("_obranch"))
    roots = partners.select(F.col("partner_id").alias("_sup"), tax_root("tax_id").alias("_root"))
    j = links.join(o, "purchase_order_id", "left").join(roots, "_sup", "left")
    sset = lambda c: F.array_sort(F.collect_set(c))
    return j.groupBy("title_id").agg(
        sset("purchase_order_id").alias("orders"),
        sset("product_id").alias("products"),
        sset("inbound_id").alias("inbound_invoices"),
        sset("_sup").alias("order_suppliers"),
        F.array_remove(sset("_root"), "").alias("order_supplier_roots"),
        sset("_obranch").alias("order_branches"),
    )


def payables_with_links(balances: DataFrame, folded: DataFrame) -> DataFrame:
    """One row per payable installment with its title's folded links and link status."""
    j = balances.join(folded, "title_id", "left")
    status = (
        F.when(F.size(F.coalesce("orders", F.array())) > 0, ORDER_LINK)
        .when(F.size(F.coalesce("inbound_invoices", F.array())) > 0, INVOICE_ONLY)
        .otherwise(NO_LINK)
    )
    return j.withColumn("link_status", status)


def order_match(payables: DataFrame, partners: DataFrame) -> DataFrame:
    """Supplier and branch of each payable title against those of its purchase orders, with explanation."""
    title_root = partners.select(F.col("partner_id"), tax_root("tax_id").alias("_troot"))
    p = payables.join(title_root, "partner_id", "left")
    sups = F.coalesce("order_suppliers", F.array())
    branches = F.coalesce("order_branches", F.array())
    roots = F.coalesce("order_supplier_roots", F.array())
    supplier_differs = (F.size(sups) > 0) & (F.size(F.array_except(sups, F.array("partner_id"))) > 0)
    branch_differs = (F.size(branches) > 0) & (F.size(F.array_except(branches, F.array("branch_id"))) > 0)
    same_root = (F.size(roots) > 0) & (F.size(F.array_except(roots, F.array("_troot"))) == 0)
    unlinked = F.size(F.coalesce("orders", F.array())) == 0
    outcome = (
        F.when(unlinked, NOT_APPLICABLE)
        .when(supplier_differs & branch_differs, SUPPLIER_AND_BRANCH_DIFFER)
        .when(supplier_differs & same_root, SAME_COMPANY_ROOT)
        .when(supplier_differs, SUPPLIER_DIFFERS)
        .when(branch_differs, BRANCH_DIFFERS)
        .otherwise(MATCH_OK)
    )
    explain = (
        F.when(unlinked, "No purchase order linked.")
        .when(supplier_differs & branch_differs, "Supplier and branch of the order differ from the title.")
        .when(supplier_differs & same_root, "The order's supplier is another establishment of the same company.")
        .when(supplier_differs, "The order's supplier differs from the title's.")
        .when(branch_differs, "The order's branch differs from the title's.")
        .otherwise("Order and title agree.")
    )
    return p.withColumn("order_match", outcome).withColumn("explanation", explain).drop("_troot")


def stock_financing(payables: DataFrame, stock_accounts: DataFrame) -> DataFrame:
    """Merchandise payables per title and in total, share paid, beside book stock.

    ``payables`` are installments with ``face``, ``paid``, ``balance`` and
    ``link_status``; merchandise titles are those linked to an order or an
    inbound invoice.  ``stock_accounts`` is a chart roll-up (``account_id,
    signed``); book stock is the balance of the stock prefix.  Returns the
    per-title rows and one ``total`` row, each with the book stock beside it.
    """
    m = payables.filter(F.col("link_status") != NO_LINK)
    per = m.groupBy("title_id").agg(
        F.min("partner_id").alias("partner_id"),
        F.sum("face").alias("face"),
        F.sum(F.coalesce("paid", F.lit(0))).alias("paid"),
        F.sum("balance").alias("open"),
    )
    total = per.agg(
        F.lit(None).cast("bigint").alias("title_id"), F.lit(None).cast("string").alias("partner_id"),
        F.sum("face").alias("face"), F.sum("paid").alias("paid"), F.sum("open").alias("open"),
    )
    rows = per.withColumn("level", F.lit("title")).unionByName(total.withColumn("level", F.lit("total")))
    stock = stock_accounts.filter(F.col("account_id") == STOCK_ACCOUNT_PREFIX).select(F.col("signed").alias("book_stock"))
    stock = stock.agg(F.sum("book_stock").alias("book_stock"))
    out = attach_one_row(rows, stock)
    share = F.when(F.col("face") != 0, ratio(F.col("paid"), F.col("face")))
    return out.select(
        "level", "title_id", "partner_id", money("face").alias("face"), money("paid").alias("paid"),
        money("open").alias("open"), share.cast("decimal(38,4)").alias("share_paid"), money("book_stock").alias("book_stock"),
    )
