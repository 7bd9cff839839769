"""Sales orders: listing, summary, fulfilment against invoices, and customer farms.

Inputs follow the ERP's order tables: ``orders`` (``order_id, branch_id,
customer_id, seller_id, order_date, status, origin, total``) and
``order_lines`` (``order_id, product_id, quantity, unit_price``).  Invoice
lines carry the order they were raised from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.functions import lit_date, money, period_start

# Order statuses and the origin of orders keyed in through the CRM.
HELD, RELEASED, CONFIRMED, CANCELLED = "0", "1", "5", "9"
CRM_ORIGIN = "CRM"

FULL, PARTIAL, OPEN = "full", "partial", "open"


def order_lines_detail(order_lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with their header and product, and the extended value quantity × unit price."""
    head = orders.select("order_id", "branch_id", "customer_id", "seller_id", "order_date", "status")
    prod = products.select("product_id", "description", "group_id", "ingredient_id")
    return order_lines.join(head, "order_id").join(prod, "product_id", "left").withColumn(
        "value", F.round(F.col("quantity") * F.col("unit_price"), 4).cast("decimal(38,4)")
    )


def order_summary(orders: DataFrame, grain: str = "month", start: str | None = None, end: str | None = None) -> DataFrame:
    """Order count and value per period and branch, with counts by status and by origin channel."""
    o = orders
    if start:
        o = o.filter(F.col("order_date") >= lit_date(start))
    if end:
        o = o.filter(F.col("order_date") <= lit_date(end))
    st = F.col("status")
    g = o.groupBy(period_start("order_date", grain).alias("period"), "branch_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total").alias("value"),
        F.count_if(st == HELD).alias("held"),
        F.count_if(st == RELEASED).alias("released"),
        F.count_if(st == CONFIRMED).alias("confirmed"),
        F.count_if(st == CANCELLED).alias("cancelled"),
        F.count_if(F.col("origin") == CRM_ORIGIN).alias("from_crm"),
        F.count_if(F.col("origin").isNull()).alias("from_erp"),
    )
    return g.withColumn("value", money("value"))


def order_fulfilment(order_lines: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Ordered, invoiced and remaining quantity per order and product, with line and order status.

    A line is full when nothing remains, open when nothing was invoiced, else
    partial; an order is full (or open) only when all its lines are.  Both
    sides are aggregated per (order, product) before they meet, so neither
    side's rows multiply the other.  Every invoice line with the order link
    counts, whatever the invoice's status; callers filter invoices first to
    leave cancelled ones out.
    """
    ordered = order_lines.groupBy("order_id", "product_id").agg(F.sum("quantity").alias("ordered"))
    invoiced = (
        invoice_lines.filter(F.col("order_id").isNotNull())
        .groupBy("order_id", "product_id")
        .agg(F.sum("quantity").alias("invoiced"))
    )
    j = ordered.join(invoiced, ["order_id", "product_id"], "left").withColumn(
        "invoiced", F.coalesce("invoiced", F.lit(0))
    )
    remaining = F.col("ordered") - F.col("invoiced")
    line_status = F.when(remaining <= 0, FULL).when(F.col("invoiced") == 0, OPEN).otherwise(PARTIAL)
    j = j.withColumn("remaining", remaining).withColumn("line_status", line_status)
    per_order = j.groupBy("order_id").agg(
        F.bool_and(F.col("line_status") == FULL).alias("_all_full"),
        F.bool_and(F.col("line_status") == OPEN).alias("_all_open"),
    )
    order_status = F.when(F.col("_all_full"), FULL).when(F.col("_all_open"), OPEN).otherwise(PARTIAL)
    return j.join(per_order, "order_id").select(
        "order_id", "product_id",
        F.col("ordered").cast("decimal(38,4)").alias("ordered"),
        F.col("invoiced").cast("decimal(38,4)").alias("invoiced"),
        F.col("remaining").cast("decimal(38,4)").alias("remaining"),
        "line_status", order_status.alias("order_status"),
    )


def customer_properties(farms: DataFrame, farm_sellers: DataFrame) -> DataFrame:
    """A customer's farms with their assigned sellers, one row per (farm, branch, seller) assignment.

    ``farms``: ``farm_id, customer_id, name, area``; ``farm_sellers``:
    ``farm_id, branch_id, seller1_id, seller2_id``.  A farm without any
    assignment is still listed once, with no seller.
    """
    slots = F.filter(
        F.array(
            F.struct(F.lit(1).alias("slot"), F.col("seller1_id").alias("seller_id")),
            F.struct(F.lit(2).alias("slot"), F.col("seller2_id").alias("seller_id")),
        ),
        lambda s: s["seller_id"].isNotNull(),
    )
    assigned = farm_sellers.select("farm_id", "branch_id", F.explode(slots).alias("_s")).select(
        "farm_id", "branch_id", F.col("_s.slot").alias("slot"), F.col("_s.seller_id").alias("seller_id")
    )
    return farms.join(assigned, "farm_id", "left").select(
        "customer_id", "farm_id", "name", "area", "branch_id", "slot", "seller_id"
    )
