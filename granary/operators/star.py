"""Star schema for analysis, the branch directory, inbound returns and feed freshness.

Dimensions are small and rebuilt whole on every run; facts are large and only
their changed rows are merged into keyed targets, so a run costs in proportion
to what changed since the last one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.functions import blank_to_null, lit_date
from granary.functions.columns import attach_one_row
from granary.operators.ingest import extract_changes, lines_of_changed, merge_into, product_conform
from granary.operators.sales import SALES_RULES, rule_signs

NO_STATUS = "no status"


# ---------------------------------------------------------------- branches

def branches_seen(*facts: DataFrame) -> DataFrame:
    """Every branch id that the given fact tables carry, with how many rows mention it."""
    ids = None
    for f in facts:
        b = f.select(blank_to_null("branch_id").alias("branch_id")).filter(F.col("branch_id").isNotNull())
        ids = b if ids is None else ids.unionByName(b)
    return ids.groupBy("branch_id").agg(F.count(F.lit(1)).alias("fact_rows"))


def branch_directory(branches: DataFrame) -> DataFrame:
    """Branch list: display name, status and active flag; numeric ids first in number order.

    ``branches`` has ``branch_id`` and optionally ``short_name``, ``trade_name``,
    ``legal_name`` and ``status``.  The display name falls back from the short
    name to the trade name to the id; a branch is active unless its status is
    ``I``.
    """
    cols = set(branches.columns)
    opt = lambda c: blank_to_null(c) if c in cols else F.lit(None).cast("string")
    status = opt("status")
    numeric = F.col("branch_id").rlike(r"^[0-9]+$")
    out = branches.select(
        "branch_id",
        F.coalesce(opt("short_name"), opt("trade_name"), F.col("branch_id")).alias("display_name"),
        opt("trade_name").alias("trade_name"),
        opt("legal_name").alias("legal_name"),
        F.coalesce(status, F.lit(NO_STATUS)).alias("status"),
        (F.coalesce(status, F.lit("A")) != "I").alias("active"),
        *([F.col("fact_rows")] if "fact_rows" in cols else []),
    )
    return out.orderBy(F.col("branch_id").try_cast("decimal(38,0)").asc_nulls_last(), "branch_id")


# ------------------------------------------------------------- star schema

def customer_dimension(partners: DataFrame) -> DataFrame:
    """Customers of the partner master with their names and tax id digits."""
    c = partners.filter(F.col("is_customer"))
    return c.select(
        F.col("partner_id").alias("customer_id"),
        F.trim(F.regexp_replace("legal_name", r"\s+", " ")).alias("legal_name"),
        F.trim(F.regexp_replace("trade_name", r"\s+", " ")).alias("trade_name"),
        F.when(F.regexp_replace(F.coalesce("tax_id", F.lit("")), r"[^0-9]", "") != "",
               F.regexp_replace("tax_id", r"[^0-9]", "")).alias("tax_digits"),
        F.coalesce(blank_to_null("status"), F.lit(NO_STATUS)).alias("status"),
    )


def seller_dimension(invoices: DataFrame, installments: DataFrame) -> DataFrame:
    """Every seller id used on invoices or receivables, with first and last sale dates."""
    s = invoices.select(blank_to_null("seller_id").alias("seller_id"), F.col("issue_date").alias("d")).unionByName(
        installments.select(blank_to_null("seller_id").alias("seller_id"), F.col("issue_date").alias("d"))
    )
    return s.filter(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(
        F.min("d").alias("first_date"), F.max("d").alias("last_date")
    )


def invoice_fact_changes(invoices: DataFrame, lines: DataFrame, since=None, upper=None) -> DataFrame:
    """Lines of invoices changed after ``since`` with header attributes and line value.

    Keyed by ``fact_id`` = ``invoice_id_line_no``; stamped with the header's
    change stamp so that a later header change replaces the stored line.
    """
    changed = lines_of_changed(invoices, lines, since, upper, overlap=_dt.timedelta(0))
    head = invoices.select("invoice_id", "customer_id", "seller_id", "operation_id", "direction", "status", "issue_date")
    return changed.join(head, "invoice_id").select(
        F.concat_ws("_", F.col("invoice_id").cast("string"), F.col("line_no").cast("string")).alias("fact_id"),
        "invoice_id", "line_no", "branch_id", "customer_id", "seller_id", "product_id", "order_id", "operation_id",
        "direction", "status", "issue_date", "quantity", "unit_price",
        F.round(F.col("quantity") * F.col("unit_price"), 4).cast("decimal(38,4)").alias("value"),
        "changed_at",
    )


def stock_fact_changes(stock_history: DataFrame, since=None, upper=None) -> DataFrame:
    """Stock rows changed after ``since``, keyed by branch, product, control type and date."""
    s = extract_changes(stock_history, ("changed_at",), since, upper, overlap=_dt.timedelta(0))
    return s.select(
        F.concat_ws("_", "branch_id", "product_id", "control_type", F.date_format("position_date", "yyyyMMdd")).alias("fact_id"),
        "branch_id", "product_id", "control_type", "position_date", "quantity", "changed_at",
    )


def merge_fact(target, changes: DataFrame) -> int:
    """Upsert fact changes into a ``KeyedTarget`` keyed by ``fact_id``; returns the stored row count."""
    merge_into(target, changes)
    return target.current().count()


def product_dimension(products: DataFrame) -> DataFrame:
    """Active goods and kits."""
    return product_conform(products)


# ---------------------------------------------------------- inbound returns

def inbound_returns_summary(
    invoices: DataFrame,
    lines: DataFrame,
    rules: DataFrame,
    rule_set: str = SALES_RULES,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Inbound lines whose operation subtracts under ``rule_set``, by branch and operation.

    Under the sales rule set these are customer returns: inbound documents that
    reduce revenue.
    Book value per line is round(quantity × unit price, 4) with a missing
    factor as 0.  Returns documents, lines and book value per branch and
    operation, plus one grand-total row (``branch_id`` and ``operation_id``
    null, ``level`` ``total``).
    """
    inv = invoices.filter(F.col("direction") == "1")
    if start:
        inv = inv.filter(F.col("issue_date") >= lit_date(start))
    if end:
        inv = inv.filter(F.col("issue_date") <= lit_date(end))
    subtracting = rule_signs(rules, rule_set).filter(~F.col("adds")).select("operation_id")
    inv = inv.join(F.broadcast(subtracting), "operation_id").select("invoice_id", "branch_id", "operation_id")
    ln = lines.select("invoice_id", "quantity", "unit_price")
    value = F.round(F.coalesce(F.col("quantity"), F.lit(0)) * F.coalesce(F.col("unit_price"), F.lit(0)), 4)
    j = ln.join(inv, "invoice_id").withColumn("book_value", value)
    g = j.groupBy("branch_id", "operation_id").agg(
        F.countDistinct("invoice_id").alias("documents"), F.count(F.lit(1)).alias("lines"), F.sum("book_value").alias("book_value")
    )
    total = j.agg(
        F.countDistinct("invoice_id").alias("documents"), F.count(F.lit(1)).alias("lines"), F.sum("book_value").alias("book_value")
    ).select(F.lit(None).cast("string").alias("branch_id"), F.lit(None).cast("string").alias("operation_id"), "documents", "lines", "book_value")
    both = g.withColumn("level", F.lit("operation")).unionByName(total.withColumn("level", F.lit("total")))
    return both.select(
        "level", "branch_id", "operation_id", F.col("documents").cast("bigint").alias("documents"),
        F.col("lines").cast("bigint").alias("lines"),
        F.coalesce(F.col("book_value"), F.lit(0)).cast("decimal(38,4)").alias("book_value"),
    )


# --------------------------------------------------------------- freshness

def freshness(runs: DataFrame, limits: DataFrame, now) -> DataFrame:
    """Per feed: last successful run, failed runs since, age in minutes, a stale flag, and how far its data lag.

    ``runs`` has ``feed, finished_at, ok``; ``limits`` has ``feed,
    limit_minutes`` and decides which feeds are reported.  A feed that never
    succeeded is stale, as is one whose last success is older than its limit.
    Where the runs tell the latest change they loaded (``loaded_to``),
    ``behind_minutes`` compares it with the feed that is furthest: a feed may
    run on time and still bring nothing new.  ``last_error`` is the text of
    the latest failure since the last success, if the log has one.
    """
    t = F.lit(now.isoformat(sep=" ") if isinstance(now, _dt.datetime) else str(now)).cast("timestamp")
    for name, kind in (("loaded_to", "timestamp"), ("error", "string")):
        if name not in runs.columns:
            runs = runs.withColumn(name, F.lit(None).cast(kind))
    told = runs.where(F.col("finished_at") <= t)
    done = told.groupBy("feed").agg(
        F.max("finished_at").alias("last_run"), F.max(F.when(F.col("ok"), F.col("finished_at"))).alias("last_success"),
        F.max("loaded_to").alias("loaded_to"),
    )
    failed = told.where(~F.col("ok")).join(done, "feed").where("last_success IS NULL OR finished_at > last_success")
    fails = failed.groupBy("feed").agg(F.count("*").alias("failures_since"), F.max_by("error", "finished_at").alias("last_error"))
    furthest = told.agg(F.max("loaded_to").alias("furthest"))
    report = attach_one_row(limits.join(done, "feed", "left").join(fails, "feed", "left"), furthest)

    def minutes(later: Column, earlier: str) -> Column:
        return F.floor((F.unix_timestamp(later) - F.unix_timestamp(earlier)) / 60).cast("bigint")

    age = minutes(t, "last_success")
    return report.select(
        "feed", "limit_minutes", "last_run", "last_success",
        F.coalesce("failures_since", F.lit(0)).cast("bigint").alias("failures_since"), age.alias("age_minutes"),
        (F.col("last_success").isNull() | (age > F.col("limit_minutes"))).alias("stale"),
        minutes(F.col("furthest"), "loaded_to").alias("behind_minutes"), "last_error",
    )
