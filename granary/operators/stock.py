"""Stock positions from the change history of quantities on hand.

The history has one row per branch, product and control type on each day the
quantity changed; the position at a date is the latest row on or before it.
The latest-row selection is a ``row_number() == 1`` window on the full key, so
no single branch or product becomes one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.functions import latest_per_key, lit_date

KEY = ["branch_id", "product_id", "control_type"]


def stock_position(history: DataFrame, as_of: str = "2026-06-20", branch_id: str | None = None, product_id: str | None = None) -> DataFrame:
    """Quantity on hand per branch, product and control type; zero positions dropped after the pick."""
    h = history.filter(F.col("position_date") <= lit_date(as_of))
    if branch_id:
        h = h.filter(F.col("branch_id") == branch_id)
    if product_id:
        h = h.filter(F.col("product_id") == product_id)
    h = h.select(*KEY, "position_date", "quantity")
    latest = latest_per_key(h, KEY, [F.col("position_date").desc()])
    return latest.filter(F.col("quantity") != 0)


def stock_by_group(positions: DataFrame, products: DataFrame) -> DataFrame:
    """Positions totalled by branch and product group (null group for unknown products)."""
    p = positions.join(products.select("product_id", "group_id"), "product_id", "left")
    return p.groupBy("branch_id", "group_id").agg(
        F.countDistinct("product_id").alias("products"),
        F.count(F.lit(1)).alias("positions"),
        F.sum("quantity").cast("decimal(38,4)").alias("quantity"),
        F.count_if(F.col("quantity") < 0).alias("negative"),
    )


def stock_age(history: DataFrame, purchase_orders: DataFrame, as_of: str = "2026-06-20") -> DataFrame:
    """Stock on hand by the day it was ordered, taking it to come from the latest orders received.

    No table dates the deliveries, so an order's date stands for them, and
    lots have no expiry date, so age stands for it.  Going back from the
    newest day, each gives what it delivered until the stock is explained;
    what no order explains is one more row without a day, so the rows of a
    product add up to its stock.  Products without stock have no rows.
    """
    keys, day = ["branch_id", "product_id"], lit_date(as_of)
    on_hand = stock_position(history, as_of).groupBy(keys).agg(F.sum("quantity").alias("on_hand")).where("on_hand > 0")
    received = purchase_orders.where(F.col("order_date") <= day).select("branch_id", F.col("order_date").alias("day"), F.inline("lines"))
    by_day = received.where("received > 0").groupBy(*keys, "day").agg(F.sum("received").alias("delivered"))
    unexplained = on_hand.select(*keys, F.lit(None).cast("date").alias("day"), F.col("on_hand").alias("delivered"))

    newest_first = Window.partitionBy(*keys).orderBy(F.col("day").desc_nulls_last())
    newer = F.coalesce(F.sum("delivered").over(newest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    layers = by_day.unionByName(unexplained).withColumn("newer", newer).join(on_hand, keys)
    gives = F.least(F.col("delivered"), F.col("on_hand") - F.col("newer")).cast("decimal(38,4)")
    return layers.select(*keys, "day", gives.alias("quantity"), F.datediff(day, "day").alias("age")).where("quantity > 0")


# ------------------------------------------------------------------------ lots
#
# Lot inputs: ``lots`` (``product_id, lot, status, expiry_date, made_date``)
# and ``lot_movements`` (``movement_id, branch_id, product_id, lot,
# moved_date, quantity`` signed: receipts positive, issues negative).

ACTIVE_LOT = "A"
SOON_DAYS = 30


def lot_balances(movements: DataFrame, lots: DataFrame, products: DataFrame, as_of: str = "2026-06-20") -> DataFrame:
    """Positive balances at ``as_of`` of active lots with an expiry date, per branch, product and lot.

    The balance is receipts minus issues up to the date, one aggregate over
    the movements; the lot and product masters are joined afterwards.
    """
    bal = (
        movements.filter(F.col("moved_date") <= lit_date(as_of))
        .groupBy("branch_id", "product_id", "lot")
        .agg(F.sum("quantity").alias("balance"))
        .filter(F.col("balance") > 0)
    )
    active = lots.filter((F.col("status") == ACTIVE_LOT) & F.col("expiry_date").isNotNull()).select(
        "product_id", "lot", "expiry_date", "made_date"
    )
    prod = products.select("product_id", "description", "group_id")
    return bal.join(active, ["product_id", "lot"]).join(prod, "product_id", "left").select(
        "branch_id", "product_id", "description", "group_id", "lot", "made_date", "expiry_date",
        F.col("balance").cast("decimal(38,4)").alias("balance"),
        F.datediff("expiry_date", lit_date(as_of)).alias("days_left"),
    )


def lots_expiring(balances: DataFrame, as_of: str = "2026-06-20", within_days: int | None = None, minimum: float = 0) -> DataFrame:
    """Lot balances above ``minimum``; with ``within_days``, only lots expiring in ``[as_of, as_of + n]``."""
    b = balances.filter(F.col("balance") > minimum)
    if within_days is not None:
        d = lit_date(as_of)
        b = b.filter(F.col("expiry_date").between(d, F.date_add(d, within_days)))
    return b


def lot_expiry_summary(balances: DataFrame) -> DataFrame:
    """Products, lots and balance by group, by branch and in total, with soon-expiring and expired counts.

    ``balances`` is :func:`lot_balances` output (it carries ``days_left``).
    Lots expiring in under 30 days and expired lots still holding stock are
    counted apart.
    """
    soon = (F.col("days_left") >= 0) & (F.col("days_left") < SOON_DAYS)
    expired = F.col("days_left") < 0
    g = balances.groupingSets([["group_id"], ["branch_id"], []], "group_id", "branch_id").agg(
        F.grouping_id().alias("_gid"),
        F.countDistinct("product_id").alias("products"),
        F.countDistinct("branch_id", "product_id", "lot").alias("lots"),
        F.sum("balance").cast("decimal(38,4)").alias("balance"),
        F.count_if(soon).alias("expiring_soon"),
        F.count_if(expired).alias("expired_with_stock"),
    )
    level = F.when(F.col("_gid") == 3, "total").when(F.col("_gid") == 1, "group").otherwise("branch")
    return g.select(level.alias("level"), "group_id", "branch_id", "products", "lots", "balance", "expiring_soon", "expired_with_stock")
