"""Jobs that bring a stored copy of a table up to date and write it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from granary.functions import latest_per_key, lit_date
from granary.functions.columns import stamp_text
from granary.operators.ingest import differing_months, in_months, month_digests
from granary.session import stored, work_folder
from granary.sources import KeyedTarget, Tables

#: Columns of the partner master that a partial update may carry.
UPDATED = ("legal_name", "trade_name", "tax_id", "email", "status")


def merge_partner_changes(partners: DataFrame, changes: DataFrame) -> DataFrame:
    """The partner master after all partial updates; a column that an update doesn't carry keeps its value.

    The stored row takes part as an update that carries every column and wins
    ties, so older updates change nothing.  Each column then takes the value
    of the latest update that carries it: one aggregate with partial results,
    whatever the order or repetition of the updates.
    """
    stored = partners.select(
        "partner_id", "changed_at", *UPDATED, F.lit(1).alias("stored"), F.lit(None).cast("bigint").alias("change_id"),
        F.array(*map(F.lit, UPDATED)).alias("fields"),
    )
    updates = changes.select(
        "partner_id", "changed_at", *UPDATED, F.lit(0).alias("stored"), "change_id", F.coalesce("fields", F.array()).alias("fields")
    )

    def latest(name: str):
        carried = F.exists("fields", lambda x: x.eqNullSafe(F.lit(name)))
        return F.max(F.when(carried, F.struct("changed_at", "stored", "change_id", F.col(name).alias("value")))).alias(name)

    merged = stored.unionByName(updates).groupBy("partner_id").agg(*map(latest, UPDATED), F.max("changed_at").alias("changed_at"))
    return merged.select("partner_id", *[F.col(c)["value"].alias(c) for c in UPDATED], "changed_at")


def partner_change_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply partial updates to the partner master and write the merged master to ``out``."""
    t = Tables(spark, root, trim_codes=False)
    path = out or work_folder(spark, "partners")
    merged = merge_partner_changes(t.partners, t.partner_changes)
    merged.write.parquet(path)
    return spark.read.schema(merged.schema).parquet(path)


def _refreshed(replica: DataFrame, source: DataFrame, cursor: str | None, since: str) -> DataFrame:
    """Stored postings after late changes, with ``lost`` where the source has no such posting from ``since`` on."""
    changed = source if cursor is None else source.where(F.col("changed_at") > F.lit(cursor).cast("timestamp"))
    both = replica.withColumn("new", F.lit(0)).unionByName(changed.withColumn("new", F.lit(1)))
    merged = latest_per_key(both, ["posting_id"], [F.col("changed_at").desc(), F.col("new").desc()]).drop("new")
    recent = F.col("entry_date") >= lit_date(since)
    living = source.where(recent).select("posting_id").distinct().withColumn("lives", F.lit(True))
    return merged.join(living, "posting_id", "left").withColumn("lost", recent & F.col("lives").isNull()).drop("lives")


def refresh_ledger_copy(copy: KeyedTarget, postings: DataFrame, since: str, overlap_hours: int, folder: str) -> None:
    """Bring a copy of the ledger, kept in parts by month, up to date with its source.

    One digest per month of the source is compared with the one of the last
    refresh, or at first with the copy itself.  Months without a difference
    are neither joined nor rewritten.  ``folder`` keeps the digests under
    ``digests`` and a row for each refresh, with its cursor and the number of
    postings removed, under ``loads``.
    """
    spark, names = postings.sparkSession, copy.schema.names
    source, held, refreshes = postings.select(names), copy.current(), copy.latest_state()[0]
    digests = stored(month_digests(source, names, "entry_date"), "digests")
    known = month_digests(held, names, "entry_date")
    if refreshes > 1:
        known = spark.read.schema(digests.schema).parquet(f"{folder}/digests/refresh={refreshes}")
    months = differing_months(digests, known)
    newest = F.max("changed_at") - F.make_dt_interval(hours=F.lit(overlap_hours))
    cursor = held.agg(stamp_text(newest)).first()[0]
    differing, removed = in_months(months, "entry_date"), Observation()
    merged = _refreshed(held.where(differing), source.where(differing), cursor, since)
    merged = merged.observe(removed, F.count_if("lost").alias("rows"))
    digests.write.mode("overwrite").parquet(f"{folder}/digests/refresh={refreshes + 1}")
    copy.replace(merged.where("NOT lost").select(names), [month.isoformat() for month in months])
    load = copy.current().agg(F.max("changed_at").alias("cursor"), F.lit(removed.get["rows"]).alias("removed"))
    load.write.mode("append").parquet(f"{folder}/loads")


def ledger_replica_refresh(
    spark: SparkSession, root: str, since: str = "2025-01-01", overlap_hours: int = 48, out: str | None = None
) -> DataFrame:
    """Bring the stored copy of the ledger up to date: late changes in, postings lost at the source out.

    Postings changed since the copy's latest stamp, less an overlap for late
    ones, replace older versions.  From ``since`` on, stored postings that the
    source no longer has are removed.  The copy lies under ``<out>/postings``
    in parts by month; the first run takes it over from the replica.
    """
    t = Tables(spark, root, trim_codes=False)
    folder, month = out or work_folder(spark, "ledger"), F.trunc("entry_date", "month")
    copy = KeyedTarget(spark, f"{folder}/postings", t.posting_replica.schema, "posting_id", part=month)
    if copy.latest_state() is None:
        copy.replace(t.posting_replica, copy.parts_of(t.posting_replica))
    refresh_ledger_copy(copy, t.postings, since, overlap_hours, folder)
    return copy.current()


PARTNER_CHANGE_MERGE_SQL = """WITH
u AS (SELECT c.* FROM partner_changes c LEFT JOIN partners p USING (partner_id)
    WHERE p.partner_id IS NULL OR c.changed_at > p.changed_at),
a AS (SELECT partner_id, max(changed_at) AS at,
        {latest}
    FROM u GROUP BY ALL)
SELECT coalesce(p.partner_id, a.partner_id) AS partner_id, coalesce(a.at, p.changed_at) AS changed_at,
    {value}
FROM partners p FULL JOIN a ON p.partner_id = a.partner_id""".format(
    latest=",\n        ".join(
        f"arg_max({{'v': {c}}}, (changed_at, change_id)) FILTER (list_contains(fields, '{c}')) AS {c}" for c in UPDATED
    ),
    value=",\n    ".join(f"CASE WHEN a.{c} IS NOT NULL THEN a.{c}.v ELSE p.{c} END AS {c}" for c in UPDATED),
)

LEDGER_REPLICA_REFRESH_SQL = """WITH
s AS (SELECT DISTINCT posting_id, entry_id, entry_date, account_id, dc, amount, changed_at FROM postings),
both_sides AS (SELECT *, 0 AS fresh FROM posting_replica UNION ALL SELECT *, 1 FROM s
    WHERE changed_at > (SELECT max(changed_at) - INTERVAL 48 HOURS FROM posting_replica)),
m AS (SELECT * EXCLUDE (fresh) FROM both_sides
    QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY changed_at DESC, fresh DESC) = 1)
SELECT * FROM m WHERE entry_date < DATE '2025-01-01'
    OR posting_id IN (SELECT posting_id FROM s WHERE entry_date >= DATE '2025-01-01')"""
