"""Warehouse upkeep: star schema, branch directory, ledger backfill and delete repair, inbound returns."""

from __future__ import annotations

import datetime as _dt
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.columns import stamp_text
from granary.operators import ingest as ing
from granary.operators import star
from granary.operators.finance import DEFAULT_AS_OF
from granary.session import work_folder
from granary.sources import SCHEMAS, KeyedTarget, RunLog, Tables
from granary.sources.keyed_target import STATE

INVOICE_FACT = "invoice_fact"
STOCK_FACT = "stock_fact"


def branch_directory(spark: SparkSession, root: str, branches: DataFrame | None = None) -> DataFrame:
    """Branch list with display name, status and active flag, numeric ids first.

    ``branches`` is the branch master when one is available; otherwise the
    list is every branch id that the sales, finance, ledger and stock tables
    carry, with the number of rows that mention it.
    """
    t = Tables(spark, root)
    if branches is None:
        branches = star.branches_seen(t.invoices, t.installments, t.settlements, t.entries, t.postings, t.stock_history)
    return star.branch_directory(branches)


def star_schema_build(spark: SparkSession, root: str, since=None, folder: str | None = None) -> DataFrame:
    """Rebuild the dimensions and merge the invoice and stock facts changed after ``since``.

    Branch, customer, product and seller dimensions are overwritten whole; the
    invoice-line and stock facts are keyed targets that take only changed rows.
    Returns one row per table written with its row count.
    """
    t = Tables(spark, root)
    base = folder or work_folder(spark, "star")
    dims = {
        "branch_dim": star.branch_directory(
            star.branches_seen(t.invoices, t.installments, t.settlements, t.entries, t.postings, t.stock_history)
        ),
        "customer_dim": star.customer_dimension(t.partners),
        "product_dim": star.product_dimension(t.products),
        "seller_dim": star.seller_dimension(t.invoices, t.installments),
    }
    counts = []
    for name, df in dims.items():
        path = f"{base}/{name}"
        df.write.mode("overwrite").parquet(path)
        counts.append((name, "dimension", spark.read.parquet(path).count()))
    facts = {
        INVOICE_FACT: star.invoice_fact_changes(t.invoices, t.invoice_lines, since),
        STOCK_FACT: star.stock_fact_changes(t.stock_history, since),
    }
    for name, changes in facts.items():
        target = KeyedTarget(spark, f"{base}/{name}", changes.schema, "fact_id")
        counts.append((name, "fact", star.merge_fact(target, changes)))
    return spark.createDataFrame(counts, "table string, kind string, rows bigint")


def backfill_windows(
    spark: SparkSession,
    root: str,
    target_dir: str | None = None,
    done: DataFrame | None = None,
) -> DataFrame:
    """Reload the branch-months of postings not yet done; rows loaded per window.

    The postings are merged into a keyed target by ``posting_id``; the target's
    load cursor is left as it was.  ``done`` (``branch_id, month``) lists the
    windows loaded before; the windows loaded now are stored beside the target
    under ``done`` so that a rerun skips them.
    """
    t = Tables(spark, root)
    folder = target_dir or work_folder(spark, "postings-backfill")
    target = KeyedTarget(spark, f"{folder}/postings", SCHEMAS["postings"], "posting_id")
    loaded, windows = ing.backfill(t.postings, target, done, "entry_date", "branch_id")
    windows.write.mode("append").parquet(f"{folder}/done")
    return loaded.select("branch_id", "month", F.col("rows").cast("bigint").alias("rows"))


def ledger_delete_reconcile(
    spark: SparkSession,
    root: str,
    as_of: str = DEFAULT_AS_OF,
    target: DataFrame | None = None,
) -> DataFrame:
    """Drop replica postings that the source no longer has, only from 1 January of last year.

    ``target`` is the warehouse's copy of the ledger, by default the table
    ``posting_replica``.  Months in which both sides hold the same postings
    are returned as they are; only the others are joined.
    """
    t = Tables(spark, root)
    since = _dt.date(_dt.date.fromisoformat(as_of).year - 1, 1, 1)
    source, replica = t.postings, t.posting_replica if target is None else target
    recent = F.col("entry_date") >= F.lit(since)
    digests = [ing.month_digests(side.where(recent), ["posting_id"], "entry_date") for side in (source, replica)]
    differing = ing.in_months(ing.differing_months(*digests), "entry_date")
    repaired = ing.reconcile_deletes(
        replica.where(differing), source.select("posting_id"), ["posting_id"], "entry_date", since.isoformat()
    )
    return replica.where(F.coalesce(~differing, F.lit(True))).unionByName(repaired)


def inbound_returns_summary(spark: SparkSession, root: str, rule_set: str = star.SALES_RULES) -> DataFrame:
    """Inbound lines of subtracting operations by branch and operation, with a grand total."""
    t = Tables(spark, root)
    return star.inbound_returns_summary(t.invoices, t.invoice_lines, t.operation_rules, rule_set)


# Refresh limit of each replicated feed, in minutes: stock every 10 minutes,
# sales every 30, finance hourly, the ledger daily.
FEED_LIMITS = {
    "stock_history": 10,
    "invoices": 30,
    "installments": 60,
    "settlements": 60,
    "entries": 1440,
    "postings": 1440,
}
FEED_KEYS = {
    "stock_history": None,
    "invoices": "invoice_id",
    "installments": "installment_id",
    "settlements": "settlement_id",
    "entries": "entry_id",
    "postings": "posting_id",
}


def replicate_feeds(spark: SparkSession, root: str, folder: str, feeds=None) -> DataFrame:
    """Load each feed's table into its keyed target under ``folder`` and return the run log.

    One change window per feed up to its greatest stamp.  Every run is logged
    under ``<folder>/runs``, with its error if it failed; the other feeds go on.
    Stock history has no single key, so its rows are keyed by branch, product,
    control type and date.
    """
    t = Tables(spark, root)
    log = RunLog(spark, f"{folder}/runs")
    for feed in feeds or FEED_LIMITS:
        try:
            with log.run(feed) as run:
                source, key = getattr(t, feed), FEED_KEYS[feed]
                if key is None:
                    source, key = star.stock_fact_changes(source), "fact_id"
                run["loaded_to"] = source.agg(stamp_text(F.max("changed_at"))).first()[0]
                ing.load_window(source, KeyedTarget(spark, f"{folder}/{feed}", source.schema, key), run["loaded_to"])
        except Exception as failure:  # logged with the run; one feed's failure doesn't stop the others
            warnings.warn(f"feed {feed} failed: {failure}", stacklevel=2)
    return log.runs()


def runs_from_states(spark: SparkSession, targets: str) -> DataFrame:
    """The run log of every keyed target under ``targets``: one successful run per state row.

    Each target is a folder ``<targets>/<feed>`` holding ``state/load=<n>``
    rows; the feed name is read from the path of each state file.
    """
    states = spark.read.schema(STATE).option("recursiveFileLookup", "true").json(f"{targets}/*/state")
    feed = F.regexp_extract(F.input_file_name(), r"/([^/]+)/state/", 1)
    return states.select(
        feed.alias("feed"), F.col("written_at").alias("finished_at"), F.lit(True).alias("ok"), F.col("cursor").alias("loaded_to")
    )


def feed_freshness(
    spark: SparkSession,
    root: str,
    runs: DataFrame | None = None,
    limits: DataFrame | None = None,
    now=None,
    folder: str | None = None,
    targets: str | None = None,
) -> DataFrame:
    """Per feed: last successful run, failed runs since, age in minutes, a stale flag and how far its data lag.

    The run log is ``runs`` (``feed, finished_at, ok`` and maybe
    ``loaded_to``) when given, else the load states of the keyed targets under
    ``targets``; with neither, the feeds are replicated now under ``folder``
    and their jobs write the log.  ``limits`` (``feed, limit_minutes``)
    defaults to the refresh intervals above.
    """
    if runs is None and targets is not None:
        runs = runs_from_states(spark, targets)
    if runs is None:
        runs = replicate_feeds(spark, root, folder or work_folder(spark, "feeds"))
    if limits is None:
        limits = spark.createDataFrame(list(FEED_LIMITS.items()), "feed string, limit_minutes int")
    now = now or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    return star.freshness(runs, limits, now)


# ----------------------------------------------------------------- reference SQL

BACKFILL_WINDOWS_SQL = """
SELECT trim(branch_id) AS branch_id, date_trunc('month', entry_date)::DATE AS month, count(*) AS rows
FROM (SELECT DISTINCT ON (posting_id) * FROM postings) GROUP BY 1, 2
"""

LEDGER_DELETE_RECONCILE_SQL = """
SELECT * FROM posting_replica
WHERE entry_date < DATE '2025-01-01' OR posting_id IN (SELECT posting_id FROM postings)
"""

INBOUND_RETURNS_SUMMARY_SQL = """WITH
r AS (SELECT DISTINCT trim(operation_id) AS op FROM operation_rules WHERE trim(rule_set) = 'FAT' AND trim(sign) <> 'A'),
inv AS (SELECT invoice_id, trim(branch_id) AS b, trim(operation_id) AS op FROM invoices
        WHERE trim(direction) = '1' AND trim(operation_id) IN (SELECT op FROM r)),
j AS (SELECT inv.*, round(coalesce(quantity, 0) * coalesce(unit_price, 0), 4) AS v
      FROM invoice_lines l JOIN inv USING (invoice_id))
SELECT 'operation' AS level, b AS branch_id, op AS operation_id, count(DISTINCT invoice_id) AS documents,
  count(*) AS lines, coalesce(sum(v), 0) AS book_value FROM j GROUP BY b, op
UNION ALL
SELECT 'total', NULL, NULL, count(DISTINCT invoice_id), count(*), coalesce(sum(v), 0) FROM j
"""

BRANCH_DIRECTORY_SQL = """
SELECT branch_id, branch_id AS display_name, NULL::VARCHAR AS trade_name, NULL::VARCHAR AS legal_name,
  'no status' AS status, true AS active, count(*) AS fact_rows
FROM (
  SELECT nullif(trim(branch_id), '') AS branch_id FROM invoices UNION ALL
  SELECT nullif(trim(branch_id), '') FROM installments UNION ALL
  SELECT nullif(trim(branch_id), '') FROM settlements UNION ALL
  SELECT nullif(trim(branch_id), '') FROM entries UNION ALL
  SELECT nullif(trim(branch_id), '') FROM postings UNION ALL
  SELECT nullif(trim(branch_id), '') FROM stock_history)
WHERE branch_id IS NOT NULL GROUP BY branch_id
ORDER BY CASE WHEN regexp_matches(branch_id, '^[0-9]+$') THEN branch_id::BIGINT ELSE 999999 END, branch_id
"""
