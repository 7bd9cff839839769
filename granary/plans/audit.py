"""Balance adjustments, stored-snapshot audits, the recent-settlement refresh and CSV export."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.columns import stamp_text
from granary.operators import audit as aud
from granary.operators import balance_history as history
from granary.plans.finance import BALANCES_CTE
from granary.operators import finance as fin
from granary.operators.export import export_csv
from granary.operators.ingest import extract_changes, load_window, merge_into, replace_snapshots
from granary.session import stored, work_folder
from granary.sources import SCHEMAS, KeyedTarget, Tables

AS_OF = fin.DEFAULT_AS_OF
# Write-off rule applied to every branch when no per-branch table is given:
# balances within one currency unit are written off, with no cut-off date.
DEFAULT_TOLERANCE = "1.00"


def payable_exclusions(spark: SparkSession, root: str) -> DataFrame:
    """Payable installments forced to a zero balance, with reason and effective date."""
    return aud.payable_exclusions(Tables(spark, root).installments)


def relation_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How completely the replicated tables refer to each other."""
    tables = {name.split(".")[0] for pair in aud.RELATIONS.items() for name in pair}
    t = Tables(spark, root, trim_codes=False)
    return aud.relation_coverage({name: getattr(t, name) for name in tables})


def balances_with_write_off(
    spark: SparkSession,
    root: str,
    as_of: str = AS_OF,
    tolerances: DataFrame | None = None,
    tolerance: str = DEFAULT_TOLERANCE,
    cutoff: str | None = None,
    regroupings: DataFrame | None = None,
    links: DataFrame | None = None,
) -> DataFrame:
    """Open balances with tolerance write-offs, cut-off dates, regroupings and payable exclusions.

    ``tolerances`` (``branch_id, tolerance, cutoff_date``) sets a rule per
    branch; without it every branch gets ``tolerance`` and ``cutoff``.
    ``regroupings`` (``installment_id, amount, effective_date, index_id,
    quote_branch_id, quote_date``) moves amounts into other titles.
    """
    t = Tables(spark, root)
    inst = t.installments
    tol = tolerances if tolerances is not None else aud.branch_tolerances(inst, tolerance, cutoff)
    ex = aud.payable_exclusions(inst, links)
    b = fin.installment_balances(
        inst, t.settlements, t.quotes, as_of, regroupings=regroupings, tolerances=tol, exclusions=ex
    )
    return b.filter(fin.is_open()).select(
        "installment_id", "side", "title_id", "branch_id", "partner_id", "doc_type", "due_date", "index_id",
        "face", "paid", "moved", "balance", "quote", "converted", "excluded", "written_off", "missing_quote",
    )


def snapshot_drift(spark: SparkSession, root: str, as_of: str = AS_OF, taken=None) -> DataFrame:
    """Installments whose nightly snapshot at ``as_of`` differs from today's recomputation."""
    t = Tables(spark, root)
    return aud.snapshot_drift(t.installments, t.settlements, t.quotes, as_of, taken)


def balance_parity(spark: SparkSession, root: str, as_of: str = AS_OF, taken=None) -> DataFrame:
    """Stored snapshot rows missing from, or differing from, today's recomputation: counts, gaps, examples."""
    t = Tables(spark, root)
    stored, now = aud.stored_and_recomputed(t.installments, t.settlements, t.quotes, as_of, taken)
    return aud.balance_parity(stored, now)


def recent_settlement_refresh(
    spark: SparkSession,
    root: str,
    as_of: str = AS_OF,
    days: int = 30,
    target_dir: str | None = None,
) -> DataFrame:
    """Reread settlements paid in the last ``days`` into the replica, then bring the stored balances up to date.

    The replica is first loaded up to the end of ``as_of`` by the change
    windows, and the balances at ``as_of`` are stored.  The refresh then
    rereads the settlements paid in the ``days`` before ``as_of``, whatever
    their stamp, so rows keyed in late or backdated are caught.  Only
    installments whose settlements changed, or that changed themselves since
    the last run over the same ``target_dir``, get a new balance.  Returns the
    open items at ``as_of``, with ``refreshed`` marking installments whose
    settlements the reread changed.
    """
    t = Tables(spark, root)
    folder = target_dir or work_folder(spark, "settlements-refresh")
    replica = KeyedTarget(spark, f"{folder}/settlements", SCHEMAS["settlements"], "settlement_id")
    schema = aud.stored_items(t.installments, t.settlements, t.quotes, as_of).schema
    items = KeyedTarget(spark, f"{folder}/items-{as_of}", schema, "installment_id")
    loaded_to = _dt.datetime.fromisoformat(as_of) + _dt.timedelta(days=1) - _dt.timedelta(microseconds=1)
    stamp = t.installments.agg(stamp_text(F.max("changed_at"))).first()[0]
    if items.latest_state() is None:
        load_window(t.settlements, replica, loaded_to)
        merge_into(items, aud.stored_items(t.installments, replica.current(), t.quotes, as_of), stamp)

    late = stored(aud.newer_settlements(replica, aud.recent_window(t.settlements, as_of, days)), "late")
    window = extract_changes(t.settlements, cursor=replica.cursor(), upper=loaded_to)
    changed = stored(late.unionByName(aud.newer_settlements(replica, window)), "changed")
    merge_into(replica, changed.drop("before"))
    edited = extract_changes(t.installments, cursor=items.cursor(), overlap=_dt.timedelta(0)).select("installment_id")
    touched = aud.installments_of(changed).unionByName(edited).distinct()
    merge_into(items, aud.stored_items(
        t.installments.join(touched, "installment_id", "left_semi"),
        replica.current().join(touched, "installment_id", "left_semi"), t.quotes, as_of,
    ), stamp)
    reread = aud.installments_of(late).distinct().withColumn("reread", F.lit(True))
    found = items.current().where("open").join(reread, "installment_id", "left")
    return found.select(*fin.OPEN_ITEM_COLUMNS, F.coalesce("reread", F.lit(False)).alias("refreshed"))


def open_balance_history(
    spark: SparkSession, root: str, first: str = "2019-01-31", last: str = "2026-05-31", out: str | None = None
) -> DataFrame:
    """Open and overdue receivables and payables at every month end from ``first`` to ``last``.

    The open items of each month end are stored as a dated snapshot under
    ``out`` and the totals read from there.  Asking for some months replaces
    their snapshots and leaves the others alone.
    """
    t = Tables(spark, root)
    path = out or work_folder(spark, "open-items")
    items = history.open_items_by_month(t.installments, t.settlements, t.quotes, first, last)
    replace_snapshots(items, path, "month_end")
    snapshots = spark.read.schema(items.schema).parquet(path)
    asked = snapshots.where(F.col("month_end").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return history.open_by_month(asked, first, last)


def csv_export(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Export titles with their nested installments as ``;``-separated CRLF text.

    Each title is one nested document (its installments in number order); the
    export repeats the title's fields on every installment row.  Returns the
    written text lines.
    """
    t = Tables(spark, root)
    inst = t.installments
    item = F.struct("number", "installment_id", "doc_type", "doc_number", "doc_series", "due_date", "amount", "status", "memo")
    titles = inst.groupBy("side", "title_id").agg(
        F.min("branch_id").alias("branch_id"),
        F.min("partner_id").alias("partner_id"),
        F.sort_array(F.collect_list(item)).alias("installments"),
    )
    out = export_csv(titles, path or work_folder(spark, "titles-csv"))
    return spark.read.option("lineSep", "\r\n").text(out)


# ----------------------------------------------------------------- reference SQL

PAYABLE_EXCLUSIONS_SQL = """
SELECT installment_id, title_id, trim(branch_id) AS branch_id, trim(partner_id) AS partner_id, due_date, amount,
  'renegotiated' AS reason, CAST(changed_at AS DATE) AS effective_date
FROM installments WHERE trim(side) = 'AP' AND trim(status) = 'RN'
"""

_GROSS_CTE = BALANCES_CTE.split(",\nbal AS (")[0]

BALANCES_WITH_WRITE_OFF_SQL = _GROSS_CTE + f""",
ex AS (
  SELECT DISTINCT installment_id FROM installments
  WHERE trim(side) = 'AP' AND trim(status) = 'RN' AND CAST(changed_at AS DATE) <= DATE '2026-06-20'),
adj AS (
  SELECT g.*, (g.side = 'AP' AND ex.installment_id IS NOT NULL) AS excluded,
    coalesce(g.g <= {DEFAULT_TOLERANCE}, false) AS written_off
  FROM gross g LEFT JOIN ex USING (installment_id)),
val AS (
  SELECT *, CASE WHEN excluded THEN 0 ELSE g END AS v1 FROM adj),
val2 AS (
  SELECT *, CASE WHEN written_off THEN 0 WHEN v1 < 0.005 THEN round(v1, 2) ELSE v1 END AS v2 FROM val),
bal2 AS (
  SELECT v.*, CASE WHEN doc_type IN ('NCC', 'ADT') THEN -round(v2, 2) ELSE round(v2, 2) END AS balance,
    CASE WHEN index_id IS NULL THEN 1 ELSE coalesce(qa.quote, 1) END AS quote
  FROM val2 v LEFT JOIN qa ON qa.b = v.qb AND qa.i = v.index_id)
SELECT installment_id, side, title_id, branch_id, partner_id, doc_type, due_date, index_id, face, paid,
  0 AS moved, balance, quote, round(balance * quote, 2) AS converted, excluded, written_off, missing_quote
FROM bal2
WHERE CASE WHEN doc_type IN ('NCC', 'ADT') THEN balance < -0.01 ELSE balance > 0.01 END
  AND (side <> 'AR' OR status = 'A')
"""

_TAKEN = "TIMESTAMP '2026-06-20 23:59:59.999999'"


def _recorded(table: str, key: str) -> str:
    return (
        f"(SELECT * FROM {table} WHERE changed_at <= {_TAKEN} "
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY changed_at DESC) = 1)"
    )


def _as_recorded_balances() -> str:
    sql = BALANCES_CTE
    for plain, table, key in (
        ("FROM settlements)", "settlements", "settlement_id"),
        ("FROM installments WHERE", "installments", "installment_id"),
    ):
        assert sql.count(plain) == 1
        sql = sql.replace(plain, plain.replace(table, f"{_recorded(table, key)} AS {table}_then"))
    return sql


SNAPSHOT_DRIFT_SQL = f"""WITH
now_b AS (SELECT * FROM ({BALANCES_CTE} SELECT * FROM balances)),
stored_b AS (SELECT * FROM ({_as_recorded_balances()} SELECT installment_id, balance, converted FROM balances)),
late_s AS (
  SELECT installment_id, bool_or(trim(status) = 'E') AS late_reversal, bool_or(trim(status) = 'N') AS late_settlement
  FROM settlements WHERE changed_at > {_TAKEN} AND paid_date <= DATE '2026-06-20' GROUP BY 1),
late_i AS (SELECT DISTINCT installment_id, true AS late_installment FROM installments WHERE changed_at > {_TAKEN}),
j AS (
  SELECT installment_id, n.side, n.title_id, n.branch_id, n.partner_id, n.doc_type, n.due_date, n.index_id,
    s.balance AS stored_balance, n.balance, round(coalesce(n.balance, 0) - coalesce(s.balance, 0), 2) AS difference,
    s.converted AS stored_converted, n.converted,
    round(coalesce(n.converted, 0) - coalesce(s.converted, 0), 2) AS converted_difference
  FROM now_b n FULL JOIN stored_b s USING (installment_id))
SELECT j.*, CASE WHEN stored_balance IS NULL OR late_installment THEN 'installment recorded or changed after the snapshot'
    WHEN late_reversal THEN 'settlement reversed after the snapshot'
    WHEN late_settlement THEN 'settlement recorded after the snapshot'
    ELSE 'other' END AS cause
FROM j LEFT JOIN late_s USING (installment_id) LEFT JOIN late_i USING (installment_id)
WHERE abs(difference) > 0.01 OR abs(converted_difference) > 0.01
"""

_AFTER_REFRESH = (
    "(SELECT * FROM (SELECT * FROM settlements WHERE changed_at <= " + _TAKEN + " UNION ALL "
    "SELECT * FROM settlements WHERE paid_date > DATE '2026-06-20' - 30 AND paid_date <= DATE '2026-06-20') "
    "QUALIFY row_number() OVER (PARTITION BY settlement_id ORDER BY changed_at DESC) = 1)"
)

RECENT_SETTLEMENT_REFRESH_SQL = f"""WITH
items AS (SELECT * FROM ({BALANCES_CTE.replace("FROM settlements)", f"FROM {_AFTER_REFRESH} AS refreshed_s)")}
                         SELECT * FROM open_rows)),
before_s AS {_recorded("settlements", "settlement_id")},
after_s AS {_AFTER_REFRESH},
changed AS (
  SELECT DISTINCT a.installment_id FROM after_s a LEFT JOIN before_s b USING (settlement_id)
  WHERE b.settlement_id IS NULL OR a.changed_at <> b.changed_at)
SELECT i.installment_id, i.side, i.title_id, i.branch_id, i.partner_id, i.doc_type, i.issue_date, i.due_date,
  i.index_id, i.balance, i.converted, c.installment_id IS NOT NULL AS refreshed
FROM items i LEFT JOIN changed c USING (installment_id)
"""

_RELATION_SQL = """SELECT '{table}.{column}' AS relation, count(*) AS rows, count(*) FILTER (coalesce(v, '') = '') AS empty,
    count(*) FILTER (v <> '' AND k IS NOT NULL) AS found, count(*) FILTER (v <> '' AND k IS NULL) AS missing,
    count(DISTINCT v) FILTER (v <> '' AND k IS NULL) AS missing_keys
FROM (SELECT trim({column}::VARCHAR) AS v FROM {table}) LEFT JOIN (SELECT DISTINCT trim({key}::VARCHAR) AS k FROM {target}) ON v = k"""
RELATION_COVERAGE_SQL = " UNION ALL ".join(
    _RELATION_SQL.format(table=table, column=column, target=target, key=key)
    for (table, column), (target, key) in ((a.split("."), b.split(".")) for a, b in aud.RELATIONS.items())
)
