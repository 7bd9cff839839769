"""Sales: net revenue under operation rules, invoice listings, rankings and customers.

An operation rule set maps operation codes to adding (sign ``A``) or
subtracting (any other sign) revenue.  The rule table is a small fixed
dimension, so joins to it are broadcast by Spark's size threshold.  Header
values and line quantities are aggregated apart and then joined per invoice,
so a header value is never multiplied by its line count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.functions import collapse_spaces, lit_date, money, period_start, ratio
from granary.functions.columns import attach_one_row, join_keys_null_safe, with_position

CONFIRMED = "5"
SALES_RULES = "FAT"


def rule_signs(rules: DataFrame, rule_set: str = SALES_RULES) -> DataFrame:
    """(operation_id, adds) of one rule set; repeated rule rows once."""
    return (
        rules.filter(F.col("rule_set") == rule_set)
        .select("operation_id", (F.col("sign") == "A").alias("adds"))
        .dropDuplicates(["operation_id"])
    )


def ruled_invoices(
    invoices: DataFrame,
    rules: DataFrame,
    rule_set: str = SALES_RULES,
    status: str | None = CONFIRMED,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Invoices of the given status whose operation is in the rule set, with ``adds``."""
    inv = invoices
    if status is not None:
        inv = inv.filter(F.col("status") == status)
    if start:
        inv = inv.filter(F.col("issue_date") >= lit_date(start))
    if end:
        inv = inv.filter(F.col("issue_date") <= lit_date(end))
    return inv.join(rule_signs(rules, rule_set), "operation_id")


def invoice_quantities(lines: DataFrame) -> DataFrame:
    """Sum of line quantities per invoice."""
    return lines.groupBy("invoice_id").agg(F.sum("quantity").alias("_qty"))


def net_revenue(
    invoices: DataFrame,
    lines: DataFrame,
    rules: DataFrame,
    rule_set: str = SALES_RULES,
    status: str = CONFIRMED,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Signed sales value (header totals) and quantity (line sums) per branch."""
    inv = ruled_invoices(invoices, rules, rule_set, status, start, end)
    inv = inv.join(invoice_quantities(lines), "invoice_id", "left").withColumn(
        "_qty", F.coalesce(F.col("_qty"), F.lit(0))
    )
    adds = F.col("adds")
    g = inv.groupBy("branch_id").agg(
        F.sum(F.when(adds, F.col("total")).otherwise(0)).alias("sv"),
        F.sum(F.when(adds, F.col("_qty")).otherwise(0)).alias("sq"),
        F.sum(F.when(~adds, F.col("total")).otherwise(0)).alias("rv"),
        F.sum(F.when(~adds, F.col("_qty")).otherwise(0)).alias("rq"),
        F.count(F.lit(1)).alias("invoices"),
    )
    return g.select(
        "branch_id",
        money("sv").alias("sales_value"),
        F.col("sq").cast("decimal(38,4)").alias("sales_quantity"),
        money("rv").alias("returns_value"),
        F.col("rq").cast("decimal(38,4)").alias("returns_quantity"),
        money(F.col("sv") - F.col("rv")).alias("net_value"),
        F.round(F.col("sq") - F.col("rq"), 3).cast("decimal(38,3)").alias("net_quantity"),
        "invoices",
    )


def invoice_summary(invoices: DataFrame, grain: str = "month", date_field: str = "issue") -> DataFrame:
    """Invoice count, value, inbound and outbound counts per period and branch."""
    col = {"issue": "issue_date", "dispatch": "dispatch_date"}[date_field]
    inv = invoices.filter(F.col(col).isNotNull()).withColumn("period", period_start(col, grain))
    return inv.groupBy("period", "branch_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("total").cast("decimal(38,2)").alias("value"),
        F.count_if(F.col("direction") == "1").alias("inbound"),
        F.count_if(F.col("direction") == "2").alias("outbound"),
    )


HEADER_COLUMNS = (
    "invoice_id", "branch_id", "customer_id", "seller_id", "operation_id", "direction", "status",
    "issue_date", "dispatch_date", "total",
)


def invoice_search(
    invoices: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    start: str | None = None,
    end: str | None = None,
    branch_id: str | None = None,
    customer_id: str | None = None,
    status: str | None = None,
    direction: str | None = None,
    group_id: str | None = None,
    page: int | None = None,
    page_size: int = 1000,
    product_id: str | None = None,
    subgroup_id: str | None = None,
    ingredient_id: str | None = None,
) -> DataFrame:
    """Invoices matching the filters, newest first, with the total count on every row.

    The line filters (product, group, subgroup, ingredient) are one semi-join:
    an invoice appears once however many of its lines match, and the product
    join is added only when one of them is asked for.
    With ``page`` (from 1) only that page of ``page_size`` rows is returned;
    positions come from a distributed sort, so a deep page costs no more than
    the first.
    """
    inv = invoices.select(*HEADER_COLUMNS)
    if start:
        inv = inv.filter(F.col("issue_date") >= lit_date(start))
    if end:
        inv = inv.filter(F.col("issue_date") <= lit_date(end))
    for name, value in (("branch_id", branch_id), ("customer_id", customer_id), ("status", status), ("direction", direction)):
        if value is not None:
            inv = inv.filter(F.col(name) == value)
    wanted = {"product_id": product_id, "group_id": group_id, "subgroup_id": subgroup_id, "ingredient_id": ingredient_id}
    wanted = {k: v for k, v in wanted.items() if v is not None}
    if wanted:
        chosen = products
        for name, value in wanted.items():
            chosen = chosen.filter(F.col(name) == value)
        hits = lines.select("invoice_id", "product_id").join(chosen.select("product_id"), "product_id", "left_semi")
        inv = inv.join(hits, "invoice_id", "left_semi")
    total = inv.agg(F.count(F.lit(1)).alias("total_count"))
    order = [F.col("issue_date").desc(), F.col("invoice_id").desc()]
    out = attach_one_row(inv, total)
    if page is None:
        return out.orderBy(*order)
    first = (page - 1) * page_size
    paged = with_position(out, order, "_pos").filter((F.col("_pos") > first) & (F.col("_pos") <= first + page_size))
    return paged.orderBy("_pos").drop("_pos")


def invoice_line_detail(lines: DataFrame, invoices: DataFrame, products: DataFrame) -> DataFrame:
    """Invoice lines with header, product, group and ingredient, and the extended value."""
    hdr = invoices.select("invoice_id", "branch_id", "customer_id", "issue_date", "status")
    prod = products.select("product_id", "description", "group_id", "subgroup_id", "ingredient_id")
    j = lines.join(hdr, "invoice_id").join(prod, "product_id", "left")
    return j.select(
        "invoice_id", "line_no", "branch_id", "customer_id", "issue_date", "status", "product_id",
        "description", "group_id", "subgroup_id", "ingredient_id", "quantity", "unit_price",
        (F.col("quantity") * F.col("unit_price")).alias("line_value"),
    )


def invoice_documents(invoices: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each invoice as one nested document with its lines ordered by line number and product."""
    prod = products.select("product_id", "description")
    item = F.struct(
        F.col("line_no"), F.col("product_id"), F.col("description"), F.col("quantity"), F.col("unit_price"),
        (F.col("quantity") * F.col("unit_price")).alias("line_value"),
    )
    nested = (
        lines.join(prod, "product_id", "left")
        .groupBy("invoice_id")
        .agg(F.array_sort(F.collect_list(item)).alias("lines"))
    )
    hdr = invoices.select("invoice_id", "branch_id", "customer_id", "issue_date", "status", "total")
    out = hdr.join(nested, "invoice_id", "left")
    empty = F.array().cast(nested.schema["lines"].dataType)
    out = out.withColumn("lines", F.coalesce(F.col("lines"), empty))
    return out.withColumn("line_count", F.size("lines").cast("int"))


def sales_detail(
    invoices: DataFrame,
    lines: DataFrame,
    rules: DataFrame,
    partners: DataFrame,
    products: DataFrame,
    rule_set: str = SALES_RULES,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Lines of confirmed adding invoices with customer, seller, branch and product attributes."""
    inv = ruled_invoices(invoices, rules, rule_set, CONFIRMED, start, end).filter("adds")
    inv = inv.select("invoice_id", "issue_date", "branch_id", "customer_id", "seller_id")
    names = partners.select(F.col("partner_id").alias("customer_id"), F.trim("legal_name").alias("customer_name")).dropDuplicates(["customer_id"])
    prod = products.select("product_id", "group_id")
    j = lines.join(inv, "invoice_id").join(names, "customer_id", "left").join(prod, "product_id", "left")
    return j.select(
        "invoice_id", "line_no", "issue_date", "branch_id", "customer_id", "customer_name", "seller_id",
        "product_id", "group_id", "quantity", "unit_price",
        (F.col("quantity") * F.col("unit_price")).alias("line_value"),
    )


def revenue_breakdown(
    invoices: DataFrame,
    rules: DataFrame,
    rule_set: str = SALES_RULES,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Net, gross, returns, documents, active customers and sellers, and ticket: total, by month, by branch."""
    inv = ruled_invoices(invoices, rules, rule_set, CONFIRMED, start, end).withColumn(
        "month", F.trunc("issue_date", "month")
    )
    adds = F.col("adds")
    g = inv.groupingSets([[], ["month"], ["branch_id"]], "month", "branch_id").agg(
        F.grouping_id().alias("_gid"),
        F.sum(F.when(adds, F.col("total")).otherwise(0)).alias("gross"),
        F.sum(F.when(~adds, F.col("total")).otherwise(0)).alias("returns"),
        F.count_if(adds).alias("sale_docs"),
        F.count_if(~adds).alias("return_docs"),
        F.countDistinct(F.when(adds, F.col("customer_id"))).alias("customers"),
        F.countDistinct(F.when(adds, F.col("seller_id"))).alias("sellers"),
    )
    net = F.col("gross") - F.col("returns")
    return g.select(
        F.when(F.col("_gid") == 3, "total").when(F.col("_gid") == 1, "month").otherwise("branch").alias("level"),
        "month",
        "branch_id",
        money("gross").alias("gross"),
        money("returns").alias("returns"),
        money(net).alias("net"),
        "sale_docs",
        "return_docs",
        "customers",
        "sellers",
        money(F.when(F.col("sale_docs") > 0, ratio(net, F.col("sale_docs"), 2)).otherwise(0)).alias("ticket"),
    )


def customer_sales_ranking(
    invoices: DataFrame,
    rules: DataFrame,
    partners: DataFrame,
    k: int = 100,
    rule_set: str = SALES_RULES,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Top ``k`` customers by gross sales from confirmed adding invoice totals."""
    inv = ruled_invoices(invoices, rules, rule_set, CONFIRMED, start, end).filter("adds")
    per = inv.groupBy("customer_id").agg(F.sum("total").alias("gross"), F.count(F.lit(1)).alias("invoices"))
    order = [F.col("gross").desc(), F.col("customer_id").asc()]
    top = per.orderBy(*order).limit(k)
    names = partners.select(F.col("partner_id").alias("customer_id"), F.trim("legal_name").alias("customer_name")).dropDuplicates(["customer_id"])
    top = top.join(names, "customer_id", "left")
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id", "customer_name", money("gross").alias("gross"), "invoices",
    )


def group_sales_ranking(
    invoices: DataFrame,
    lines: DataFrame,
    rules: DataFrame,
    products: DataFrame,
    rule_set: str = SALES_RULES,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Gross line value per product group, largest first."""
    inv = ruled_invoices(invoices, rules, rule_set, CONFIRMED, start, end).filter("adds").select("invoice_id")
    j = lines.join(inv, "invoice_id").join(products.select("product_id", "group_id"), "product_id", "left")
    g = j.groupBy("group_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("_v"),
        F.sum("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
    )
    g = g.select("group_id", money("_v").alias("value"), F.col("quantity").cast("decimal(38,4)").alias("quantity"), "lines")
    w = Window.orderBy(F.col("value").desc(), F.col("group_id").asc_nulls_last())
    return g.select(F.row_number().over(w).cast("int").alias("rank"), "group_id", "value", "quantity", "lines")


def seller_sales_ranking(
    invoices: DataFrame,
    rules: DataFrame,
    rule_set: str = SALES_RULES,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Gross sales per seller from confirmed adding invoice totals, largest first."""
    inv = ruled_invoices(invoices, rules, rule_set, CONFIRMED, start, end).filter("adds")
    g = inv.groupBy("seller_id").agg(
        F.sum("total").alias("_g"), F.count(F.lit(1)).alias("invoices"), F.countDistinct("customer_id").alias("customers")
    )
    g = g.select("seller_id", money("_g").alias("gross"), "invoices", "customers")
    w = Window.orderBy(F.col("gross").desc(), F.col("seller_id").asc_nulls_last())
    return g.select(F.row_number().over(w).cast("int").alias("rank"), "seller_id", "gross", "invoices", "customers")


def order_invoices(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Distinct invoices raised from each sales order, by the order links on invoice lines."""
    l = lines.withColumn("order_id", F.trim("order_id")).filter(F.col("order_id").isNotNull() & (F.col("order_id") != ""))
    pairs = l.groupBy("order_id", "invoice_id").agg(F.count(F.lit(1)).alias("lines"))
    hdr = invoices.select("invoice_id", "issue_date", "status", "total")
    return pairs.join(hdr, "invoice_id", "left").select(
        "order_id", "invoice_id", "issue_date", "status", "total", "lines"
    )


def customer_summary(invoices: DataFrame, rules: DataFrame, rule_set: str = SALES_RULES) -> DataFrame:
    """Per customer: invoiced and returned value, first and last purchase, invoice count."""
    inv = ruled_invoices(invoices, rules, rule_set, CONFIRMED)
    adds = F.col("adds")
    g = inv.groupBy("customer_id").agg(
        F.sum(F.when(adds, F.col("total")).otherwise(0)).alias("i"),
        F.sum(F.when(~adds, F.col("total")).otherwise(0)).alias("r"),
        F.min(F.when(adds, F.col("issue_date"))).alias("first_purchase"),
        F.max(F.when(adds, F.col("issue_date"))).alias("last_purchase"),
        F.count_if(adds).alias("invoices"),
    )
    return g.select(
        "customer_id", money("i").alias("invoiced"), money("r").alias("returned"),
        money(F.col("i") - F.col("r")).alias("net"), "first_purchase", "last_purchase", "invoices",
    )


def fiscal_label(date_col: Column, calendar: str = "crop") -> Column:
    """Crop year (July to June), supplier year (1 April to 30 March) or calendar year label."""
    y, m, d = F.year(date_col), F.month(date_col), F.dayofmonth(date_col)
    if calendar == "calendar":
        return y.cast("string")
    if calendar == "crop":
        start = F.when(m >= 7, y).otherwise(y - 1)
        return F.concat_ws("/", start.cast("string"), (start + 1).cast("string"))
    if calendar == "supplier":
        start = F.when(m >= 4, y).otherwise(y - 1)
        label = F.concat_ws("/", start.cast("string"), (start + 1).cast("string"))
        return F.when((m == 3) & (d == 31), None).otherwise(label)
    raise ValueError(f"unknown calendar {calendar!r}")


def fiscal_summary(invoices: DataFrame, rules: DataFrame, calendar: str = "crop", rule_set: str = SALES_RULES) -> DataFrame:
    """Signed net sales and invoice counts by crop, supplier or calendar year."""
    inv = ruled_invoices(invoices, rules, rule_set, CONFIRMED).withColumn("label", fiscal_label(F.col("issue_date"), calendar))
    inv = inv.filter(F.col("label").isNotNull())
    g = inv.groupBy("label").agg(
        F.sum(F.when(F.col("adds"), F.col("total")).otherwise(-F.col("total"))).alias("net"),
        F.count(F.lit(1)).alias("invoices"),
    )
    return g.select("label", money("net").alias("net"), "invoices")


def customer_search(partners: DataFrame, text: str) -> DataFrame:
    """Customers whose legal or trade name contains ``text`` ignoring case, with a usable e-mail."""
    needle = text.strip().lower()
    hit = F.lower(F.coalesce(F.col("legal_name"), F.lit(""))).contains(needle) | F.lower(
        F.coalesce(F.col("trade_name"), F.lit(""))
    ).contains(needle)
    p = partners.filter(F.col("is_customer") & hit)
    email = F.trim("email")
    return p.select(
        "partner_id", "legal_name", "trade_name", "tax_id",
        F.when(email != "", email).alias("email"),
        F.coalesce(F.col("status") == "A", F.lit(False)).alias("active"),
    )


def sales_margin(invoices: DataFrame, lines: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """What each product earned per branch and month, against its price when last ordered before the sale.

    A sale costs the highest price on the latest day, up to its own, on which
    the product was ordered anywhere; cancelled orders and free lines don't
    count.  Sales without such a price are in ``sold`` and ``revenue`` only.

    Sales are summed by day first, so the search for a price handles one row
    per product and day, however often a product is sold.
    """
    sales = invoices.where((F.col("status") == CONFIRMED) & (F.col("direction") == "2"))
    daily = (
        lines.join(sales.select("invoice_id", "branch_id", "issue_date"), "invoice_id")
        .groupBy("branch_id", "product_id", F.col("issue_date").alias("day"))
        .agg(F.sum("quantity").alias("sold"), F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"))
    )
    prices = (
        purchase_orders.where(F.col("status") != "C").select(F.col("order_date").alias("day"), F.inline("lines"))
        .where("unit_price > 0").groupBy("product_id", "day").agg(F.max("unit_price").alias("ordered_at"))
    )
    so_far = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    known = (
        daily.select("product_id", "day").distinct().join(prices, ["product_id", "day"], "full")
        .withColumn("price", F.last("ordered_at", ignorenulls=True).over(so_far)).where("price IS NOT NULL").drop("ordered_at")
    )
    priced = F.col("price").isNotNull()
    cost = F.col("sold").cast("decimal(18,4)") * F.col("price")
    return (
        daily.join(known, ["product_id", "day"], "left")
        .groupBy("branch_id", "product_id", F.trunc("day", "month").alias("month"))
        .agg(
            F.sum("sold").cast("decimal(38,4)").alias("sold"), money(F.sum("revenue")).alias("revenue"),
            F.coalesce(F.sum(F.when(priced, F.col("sold"))), F.lit(0)).cast("decimal(38,4)").alias("priced"),
            money(F.sum(cost)).alias("cost"),
            money(F.sum(F.when(priced, F.col("revenue"))) - F.sum(cost)).alias("margin"),
        )
    )
