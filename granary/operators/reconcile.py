"""Reconciliation between the finance titles and the ledger.

Each title is matched to the journal entries that record it: payables to
origin ``DP`` entries by title id, receivables to origin ``NE`` entries by
branch, partner, document number and series (leading zeros stripped).  The
entries are aggregated per match key first, so each side is one equi-join
with no row multiplication, and a title with several entries is classified
rather than duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.functions import latest_per_key, money, strip_leading_zeros


def _series(col: str) -> Column:
    s = strip_leading_zeros(col)
    return F.when(s.isNull() | (s == ""), "0").otherwise(s)


def titles(installments: DataFrame) -> DataFrame:
    """One row per (side, title_id): summed amount and the fields of its lowest-numbered installment."""
    first = latest_per_key(installments, ["side", "title_id"], [F.col("number").asc(), F.col("installment_id").asc()])
    value = installments.groupBy("side", "title_id").agg(F.sum("amount").alias("value"))
    return first.select("side", "title_id", "branch_id", "partner_id", "doc_type", "doc_number", "doc_series", "status").join(
        value, ["side", "title_id"]
    )


def reconcile_titles(installments: DataFrame, entries: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Each title with its matched entry count and amount, classified."""
    t = titles(installments)
    in_scope = ((F.col("side") == "AP") & (F.col("status") == "NN")) | (
        (F.col("side") == "AR") & (F.col("status") == "A") & (F.col("doc_type") == "101")
    )
    t = t.withColumn("_scope", in_scope)

    dp = entries.filter(F.col("origin") == "DP").groupBy(F.trim("document").alias("_doc")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amt")
    )
    ne = entries.filter(F.col("origin") == "NE").groupBy(
        F.col("branch_id").alias("_b"),
        F.col("partner_id").alias("_p"),
        strip_leading_zeros("document").alias("_doc"),
        _series("doc_series").alias("_ser"),
    ).agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amt"))

    ap = t.filter((F.col("side") == "AP") & F.col("_scope")).withColumn("_doc", F.col("title_id").cast("string"))
    ap = ap.join(dp, "_doc", "left")
    ar = (
        t.filter((F.col("side") == "AR") & F.col("_scope"))
        .withColumn("_b", F.col("branch_id"))
        .withColumn("_p", F.col("partner_id"))
        .withColumn("_doc", strip_leading_zeros("doc_number"))
        .withColumn("_ser", _series("doc_series"))
        .join(ne, ["_b", "_p", "_doc", "_ser"], "left")
    )
    out_scope = t.filter(~F.col("_scope")).withColumn("_n", F.lit(None).cast("bigint")).withColumn(
        "_amt", F.lit(None).cast("decimal(28,2)")
    )
    cols = ["side", "title_id", "value", "_n", "_amt", "_scope"]
    allr = out_scope.select(*cols).unionByName(ap.select(*cols)).unionByName(ar.select(*cols))
    n = F.col("_n")
    entries_col = F.when(F.col("_scope"), F.coalesce(n, F.lit(0))).cast("bigint")
    diff = F.col("_amt") - F.col("value")
    status = (
        F.when(~F.col("_scope"), "out of scope")
        .when(F.coalesce(n, F.lit(0)) == 0, "no entry")
        .when(n > 1, "several entries")
        .when(F.abs(diff) > tolerance, "value gap")
        .otherwise("OK")
    )
    return allr.select(
        "side",
        "title_id",
        money("value").alias("value"),
        entries_col.alias("entries"),
        money("_amt").alias("entry_amount"),
        F.when(n == 1, money(diff)).alias("difference"),
        status.alias("status"),
    )


def reconciliation_summary(reconciled: DataFrame) -> DataFrame:
    """Titles, value, ledger value and difference per side and status."""
    return reconciled.groupBy("side", "status").agg(
        F.count(F.lit(1)).alias("titles"),
        money(F.sum("value")).alias("value"),
        money(F.coalesce(F.sum("entry_amount"), F.lit(0))).alias("entry_amount"),
        money(F.coalesce(F.sum("difference"), F.lit(0))).alias("difference"),
    )
