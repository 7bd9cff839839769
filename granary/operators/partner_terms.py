"""How partners keep to their terms, and their open titles as a whole."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.functions import lit_date, money
from granary.functions.columns import running_total_within
from granary.operators.finance import CREDIT_TYPES, DEFAULT_AS_OF, installment_balances, is_open, latest_settlements


def partner_punctuality(
    settlements: DataFrame,
    installments: DataFrame,
    partners: DataFrame,
    k: int = 200,
    side: str | None = None,
    start: str | None = None,
    end: str | None = None,
    branch_id: str | None = None,
) -> DataFrame:
    """The ``k`` partners of each side with the most money settled, and how punctually.

    Only the latest version of a settlement counts.  Money and timing are those
    of normal settlements; reversed ones are only counted.  Settlements whose
    installment is unknown form a group without a partner.
    """
    paid = latest_settlements(settlements)
    for wanted in (
        F.col("side") == side if side else None,
        F.col("paid_date") >= lit_date(start) if start else None,
        F.col("paid_date") <= lit_date(end) if end else None,
        F.col("branch_id") == branch_id if branch_id else None,
    ):
        paid = paid if wanted is None else paid.where(wanted)

    def amount(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0))

    net = amount("principal") + amount("fine") + amount("interest") + amount("surcharge") - amount("discount")
    normal, late = F.col("status") == "N", F.col("paid_date") > F.col("due_date")
    by_partner = (
        paid.join(installments.select("installment_id", "partner_id", "due_date"), "installment_id", "left")
        .withColumn("_net", net).groupBy("side", "partner_id")
        .agg(
            F.count_if(normal).alias("normal"), F.count_if(F.col("status") == "E").alias("reversed"),
            money(F.sum(F.when(normal, F.col("_net")))).alias("net"),
            F.count_if(normal & (F.col("paid_date") <= F.col("due_date"))).alias("on_time"),
            F.count_if(normal & late).alias("late"),
            money(F.sum(F.when(normal & late, F.col("_net")))).alias("late_net"),
            F.sum(F.when(normal & late, F.datediff("paid_date", "due_date"))).alias("_days"),
        )
    )
    order = Window.partitionBy("side").orderBy(F.col("net").desc_nulls_last(), F.col("partner_id").asc_nulls_last())
    top = by_partner.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    delay = F.col("_days").cast("decimal(18,0)") / F.when(F.col("late") > 0, F.col("late").cast("decimal(18,0)"))
    return top.join(partners.select("partner_id", F.col("legal_name").alias("partner_name")), "partner_id", "left").select(
        "side", "position", "partner_id", "partner_name", "normal", "reversed", "net", "on_time", "late", "late_net",
        delay.cast("decimal(20,2)").alias("mean_delay"),
    )


def open_titles_in_full(
    installments: DataFrame, settlements: DataFrame, quotes: DataFrame, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Installments of titles that are still open in part: the open ones and those already settled.

    With both, a title's face, paid and open amounts agree.  Settled means paid
    in part or whole with at most a cent left.
    """
    settled = (F.abs("balance") <= 0.01) & (F.col("paid") > 0)
    state = F.when(is_open(), "open").when(settled, "settled")
    known = installment_balances(installments, settlements, quotes, as_of).withColumn("state", state).where("state IS NOT NULL")
    title = Window.partitionBy("side", "title_id")
    return known.withColumn("_open", F.max(F.col("state") == "open").over(title)).where("_open").select(
        "installment_id", "side", "title_id", "number", "branch_id", "partner_id", "due_date", "index_id", "amount",
        F.col("face").cast("decimal(38,9)").alias("face"), F.col("paid").cast("decimal(38,9)").alias("paid"),
        F.col("balance").cast("decimal(38,2)").alias("balance"), "state",
    )


def partner_statement(
    installments: DataFrame,
    settlements: DataFrame,
    side: str | None = None,
    partner_id: str | None = None,
    credit_types: Sequence[str] = CREDIT_TYPES,
) -> DataFrame:
    """Charges and payments of every customer and supplier in order of date, with the running balance.

    A charge is an installment that isn't cancelled, at its face; a payment is
    the principal of a normal settlement of one, taken off.  Documents of
    ``credit_types`` count the other way round.  On one day charges come before
    payments.  Each side of a partner has a statement of its own.
    """
    counted = installments.where(~F.trim("status").isin("C", "CA"))
    if side is not None:
        counted = counted.where(F.col("side") == side)
    if partner_id is not None:
        counted = counted.where(F.col("partner_id") == partner_id)
    sign = F.when(F.trim("doc_type").isin(*credit_types), -1).otherwise(1)
    owner = counted.select("installment_id", "side", "partner_id", sign.alias("_sign"))
    current = latest_settlements(settlements.select("settlement_id", "installment_id", "status", "paid_date", "principal", "changed_at"))

    def movement(rows: DataFrame, kind: str, key: str, day: str, amount: Column) -> DataFrame:
        return rows.select(
            "side", "partner_id", F.lit(kind).alias("kind"), F.col(key).alias("id"), F.col(day).alias("day"),
            amount.cast("decimal(38,2)").alias("amount"),
        )

    charges = movement(counted, "charge", "installment_id", "issue_date", F.col("amount") * sign)
    normal = current.where(F.trim("status") == "N").join(owner, "installment_id")
    payments = movement(normal, "payment", "settlement_id", "paid_date", -F.col("principal") * F.col("_sign"))
    moved = charges.unionByName(payments)
    stated = running_total_within(moved, ["side", "partner_id"], ["day", "kind", "id"], "amount", "balance")
    return stated.withColumn("balance", money("balance"))
