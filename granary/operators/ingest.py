"""Replication and dimension building: change windows, keyed upserts, delete repair.

The source system is replicated incrementally.  A load window takes every row
whose change stamp lies in ``(cursor - overlap, upper]``; the overlap re-reads
a margin so that rows committed late are not missed, and the keyed upsert makes
re-reading harmless: a row replaces the stored one only when its stamp is not
older, so replaying a window leaves the target unchanged.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from granary.functions import collapse_spaces, latest_per_key, lit_date
from granary.functions.columns import join_keys_null_safe

DEFAULT_OVERLAP = _dt.timedelta(hours=48)


# ---------------------------------------------------------------- change windows

def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp")


def extract_changes(
    df: DataFrame,
    stamps: Sequence[str] = ("changed_at",),
    cursor=None,
    upper=None,
    overlap: _dt.timedelta = DEFAULT_OVERLAP,
) -> DataFrame:
    """Rows where any stamp lies in ``(cursor - overlap, upper]``; everything up to ``upper`` without a cursor.

    The range predicates are plain comparisons on the stamp columns, so Spark
    pushes them into the Parquet scan.
    """
    cond = None
    for s in stamps:
        c = F.col(s).isNotNull()
        if upper is not None:
            c = c & (F.col(s) <= _ts(upper))
        if cursor is not None:
            lower = _ts(cursor) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(overlap.total_seconds()))
            c = c & (F.col(s) > lower)
        cond = c if cond is None else (cond | c)
    return df.filter(cond)


def latest_versions(batch: DataFrame, key: Sequence[str], stamp: str = "changed_at") -> DataFrame:
    """One row per key: the one with the greatest stamp."""
    return latest_per_key(batch, list(key), [F.col(stamp).desc()])


def valid_changes(df: DataFrame, key: str, stamp: str = "changed_at") -> DataFrame:
    """Rows that can be loaded: a key and a change stamp are both present."""
    return df.filter(F.col(key).isNotNull() & F.col(stamp).isNotNull())


def upsert(target: DataFrame | None, batch: DataFrame, key: Sequence[str], stamp: str = "changed_at") -> DataFrame:
    """Keyed upsert: a batch row replaces the stored one unless the stored stamp is newer.

    The batch is reduced to one row per key first.  Only stored rows whose key
    occurs in the batch take part in the merge; the rest pass through an
    anti-join untouched.  When the batch is small (the usual incremental window)
    adaptive execution turns both joins into broadcast joins at run time, so the
    stored table is never shuffled; a large batch (a first load) falls back to
    sort-merge joins.  When stamps tie the batch row wins, which makes a replayed
    batch a no-op.
    """
    key = list(key)
    b = latest_versions(batch, key, stamp)
    if target is None:
        return b
    cols = b.columns
    t = target.select(*cols)
    keys = b.select(*key)
    untouched = t.join(keys, key, "left_anti")
    touched = t.join(keys, key, "left_semi").withColumn("_pri", F.lit(0))
    merged = latest_per_key(
        touched.unionByName(b.withColumn("_pri", F.lit(1))), key, [F.col(stamp).desc(), F.col("_pri").desc()]
    ).drop("_pri")
    return untouched.unionByName(merged)


def merge_into(target, batch: DataFrame, cursor=None) -> None:
    """Upsert a batch into a ``KeyedTarget``; only the parts that its keys fall into are read and rewritten.

    Rows without a key or stamp are rejected.  The stored cursor moves only if one is given.
    """
    rows = valid_changes(batch, target.key, target.stamp)
    parts = target.parts_of(rows)
    target.replace(upsert(target.current(parts), rows, [target.key], target.stamp), parts, cursor)


def load_window(source: DataFrame, target, upper, overlap: _dt.timedelta = DEFAULT_OVERLAP) -> None:
    """Load one change window from ``source`` into a ``KeyedTarget``.

    The window is ``(cursor - overlap, upper]``, or every row up to ``upper``
    when the target has no cursor yet.  The cursor moves to ``upper`` only
    after the changes have been written.
    """
    merge_into(target, extract_changes(source, (target.stamp,), target.cursor(), upper, overlap), upper)


def replicate(source: DataFrame, target, uppers: Sequence, overlap: _dt.timedelta = DEFAULT_OVERLAP) -> DataFrame:
    """Run the change windows ending at each of ``uppers`` in turn and return the target.

    A restart simply calls this again: each window starts from the cursor that
    the last successful write stored.
    """
    for upper in uppers:
        load_window(source, target, upper, overlap)
    return target.current()


def lines_of_changed(headers: DataFrame, lines: DataFrame, cursor=None, upper=None, overlap=DEFAULT_OVERLAP) -> DataFrame:
    """Every line of the invoices changed in the window, with the header's branch and stamp."""
    changed = extract_changes(headers, ("changed_at",), cursor, upper, overlap).select(
        "invoice_id", "branch_id", "changed_at"
    )
    return lines.join(changed, "invoice_id").select(
        "invoice_id", "line_no", "product_id", "order_id", "quantity", "unit_price", "branch_id", "changed_at"
    )


def month_digests(df: DataFrame, columns: Sequence[str], date_col: str) -> DataFrame:
    """``month, rows, digest``: how many rows each month has and the sum of their hashes, one row per month."""
    digest = F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
    return df.groupBy(F.trunc(date_col, "month").alias("month")).agg(F.count("*").alias("rows"), digest.alias("digest"))


def differing_months(digests: DataFrame, others: DataFrame) -> list[_dt.date]:
    """Months whose digests differ, or that only one side has."""
    other = others.select("month", F.struct("rows", "digest").alias("other"))
    both = digests.select("month", F.struct("rows", "digest").alias("own")).join(other, "month", "full")
    return sorted(month for (month,) in both.where(~F.col("own").eqNullSafe(F.col("other"))).select("month").collect() if month)


def in_months(months: Sequence[_dt.date], date_col: str) -> Column:
    """Whether a date lies in one of the months, given by their first days.

    Months that follow each other make one range, as every row is compared
    with each of them.  Plain ranges reach the Parquet scan.
    """
    ranges: list[tuple[_dt.date, _dt.date]] = []
    for month in sorted(set(months)):
        first = month
        if ranges and (ranges[-1][1] + _dt.timedelta(31)).replace(day=1) == month:
            first = ranges.pop()[0]
        ranges.append((first, month))
    inside = [F.col(date_col).between(lit_date(first), F.last_day(lit_date(last))) for first, last in ranges]
    return reduce(Column.__or__, inside, F.lit(False))


def reconcile_deletes(target: DataFrame, source_keys: DataFrame, key: Sequence[str], date_col: str, since: str) -> DataFrame:
    """Drop target rows missing from the source, but only those dated on or after ``since``.

    A windowed anti-join finds the orphans; rows older than the window are kept
    whether or not the source still has them.
    """
    in_window = F.col(date_col) >= lit_date(since)
    orphans = target.filter(in_window).select(*key).join(source_keys.select(*key).distinct(), list(key), "left_anti")
    return target.join(orphans.withColumn("_orphan", F.lit(True)), list(key), "left").filter(
        F.col("_orphan").isNull()
    ).drop("_orphan")


# ------------------------------------------------------------------- dimensions

def partner_conform(partners: DataFrame) -> DataFrame:
    """Customer and supplier dimensions in one table, with a normalised tax id and company root."""
    digits = F.regexp_replace(F.coalesce(F.col("tax_id"), F.lit("")), r"[^0-9]", "")
    digits = F.when(digits != "", digits)
    kind = F.when(F.length(digits) == 11, "person").when(F.length(digits) == 14, "company").otherwise("other")
    email = F.trim("email")
    base = partners.select(
        "partner_id",
        F.col("is_customer"),
        F.col("is_supplier"),
        collapse_spaces("legal_name").alias("legal_name"),
        collapse_spaces("trade_name").alias("trade_name"),
        digits.alias("tax_digits"),
        kind.alias("tax_kind"),
        F.when(kind == "company", F.substring(digits, 1, 8)).alias("root"),
        F.when(email != "", email).alias("email"),
        F.coalesce(F.col("status") == "A", F.lit(False)).alias("active"),
    )
    roles = F.filter(
        F.array(F.when(F.col("is_customer"), F.lit("customer")), F.when(F.col("is_supplier"), F.lit("supplier"))),
        lambda r: r.isNotNull(),
    )
    out = base.withColumn("role", F.explode(roles))
    return out.select(
        "partner_id", "role", "legal_name", "trade_name", "tax_digits", "tax_kind", "root", "email", "active"
    )


def product_conform(products: DataFrame) -> DataFrame:
    """Active goods and kits with their ingredient."""
    p = products.filter((F.col("status") == "A") & F.col("type").isin("M", "K"))
    return p.select(
        "product_id", collapse_spaces("description").alias("description"), "unit", "group_id", "subgroup_id", "ingredient_id"
    )


def missing_partner_members(invoices: DataFrame, installments: DataFrame, entries: DataFrame, partners: DataFrame) -> DataFrame:
    """Partner ids referenced by sales, finance or ledger rows but absent from the partner master."""
    refs = (
        invoices.select(F.trim("customer_id").alias("partner_id"), F.col("issue_date").alias("d"))
        .unionByName(installments.select(F.trim("partner_id").alias("partner_id"), F.col("issue_date").alias("d")))
        .unionByName(
            entries.filter(F.col("partner_id").isNotNull()).select(
                F.trim("partner_id").alias("partner_id"), F.col("entry_date").alias("d")
            )
        )
    )
    g = refs.groupBy("partner_id").agg(F.count(F.lit(1)).alias("fact_rows"), F.min("d").alias("first_date"))
    known = partners.select(F.trim("partner_id").alias("partner_id"))
    return g.join(known, "partner_id", "left_anti")


def date_dimension(
    start: str,
    end: str,
    seen_dates: DataFrame,
) -> DataFrame:
    """Calendar rows for every day in ``[start, end]`` plus every date in ``seen_dates.date``.

    The range is one ``sequence`` exploded on the executors; extra dates come
    from a distinct projection of the facts, so the table grows only with the
    number of distinct days.
    """
    spark = seen_dates.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(lit_date(start), lit_date(end))).alias("date"))
    extra = seen_dates.select("date").filter(F.col("date").isNotNull()).filter(
        (F.col("date") < lit_date(start)) | (F.col("date") > lit_date(end))
    )
    d = days.unionByName(extra).distinct()
    c = F.col("date")
    return d.select(
        c.alias("date"),
        F.date_format(c, "yyyyMMdd").cast("int").alias("date_key"),
        F.year(c).alias("year"),
        F.when(F.month(c) <= 6, 1).otherwise(2).alias("half"),
        F.quarter(c).alias("quarter"),
        F.month(c).alias("month"),
        F.dayofmonth(c).alias("day"),
        F.weekofyear(c).alias("iso_week"),
        (F.dayofweek(c) - 1).alias("weekday"),
        F.date_format(c, "MMMM").alias("month_name"),
        F.date_format(c, "EEEE").alias("day_name"),
        F.dayofweek(c).isin(1, 7).alias("is_weekend"),
        (F.last_day(c) == c).alias("is_month_end"),
    )


# ------------------------------------------------------------------- backfill

def month_windows(df: DataFrame, date_col: str, by: str = "branch_id") -> DataFrame:
    """The distinct ``(by, month)`` windows of a table, month being the first day."""
    return df.select(by, F.trunc(date_col, "month").alias("month")).distinct()


def backfill(
    source: DataFrame,
    target,
    done: DataFrame | None = None,
    date_col: str = "entry_date",
    by: str = "branch_id",
) -> tuple[DataFrame, DataFrame]:
    """Reload every ``(by, month)`` window of ``source`` that is not in ``done``.

    The rows of the pending windows are upserted into the ``KeyedTarget``,
    whose stored cursor stays as it was: a backfill fills history and must not
    move the incremental load.  A null ``by`` value is a
    window of its own.  Returns ``(loaded, windows)``: rows loaded per window,
    and the windows now done, for the caller to store.
    """
    windows = month_windows(source, date_col, by)
    todo = windows if done is None else join_keys_null_safe(windows, done.select(by, "month"), [by, "month"], "left_anti")
    rows = join_keys_null_safe(
        source.withColumn("month", F.trunc(date_col, "month")), todo, [by, "month"], "left_semi"
    )
    rows = latest_versions(rows, [target.key], target.stamp)
    merge_into(target, rows.drop("month"))
    loaded = rows.groupBy(by, "month").agg(F.count(F.lit(1)).alias("rows"))
    return loaded, todo


# ------------------------------------------------------------------- landing

def _cleaned(value: Column, kind: DataType) -> Column:
    """A source value without NUL characters and with bytes as lower-case hex, inside lists and records too."""
    if isinstance(kind, StringType):
        return F.replace(value, F.lit("\u0000"), F.lit(""))
    if isinstance(kind, BinaryType):
        return F.lower(F.hex(value))
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda item: _cleaned(item, kind.elementType))
    if isinstance(kind, StructType):
        fields = [_cleaned(value[field.name], field.dataType).alias(field.name) for field in kind]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def clean_source(df: DataFrame) -> DataFrame:
    """Strip NUL characters from all text and write binary values as lower-case hex."""
    return df.select(*[_cleaned(F.col(f"`{field.name}`"), field.dataType).alias(field.name) for field in df.schema])


def joined_id(*keys: str) -> Column:
    """The ERP's id of a row, its keys joined by ``_``; null if one of them is missing."""
    return F.concat(*[part for key in keys for part in (F.lit("_"), F.col(key).cast("string"))][1:])


def land_raw(df: DataFrame, keys: Sequence[str], promoted: Sequence[str], source: str) -> DataFrame:
    """Land source rows: the joined id, the promoted typed columns, the whole row as JSON and lineage.

    ``payload`` keeps every source column as JSON text so that fields not
    promoted today can be read later with ``from_json``; ``source`` and
    ``loaded_at`` record where and when the row came from.  A row that lacks
    part of its key gets no ``id``.
    """
    clean = clean_source(df)
    return clean.select(
        joined_id(*keys).alias("id"),
        *[F.col(c) for c in promoted],
        F.to_json(F.struct(*[F.col(f"`{c}`") for c in clean.columns])).alias("payload"),
        F.lit(source).alias("source"),
        F.current_timestamp().alias("loaded_at"),
    )


def replace_children(target, parents: DataFrame, children: DataFrame, parent: str) -> None:
    """Let ``children`` be all rows that a ``KeyedTarget`` holds of ``parents``; other parents keep theirs.

    Both frames name the parent in column ``parent``, which decides the
    target's parts.
    """
    parts = target.parts_of(parents)
    others = target.current(parts).join(parents.select(parent), parent, "left_anti")
    target.replace(others.unionByName(children), parts)


def replace_snapshots(df: DataFrame, path: str, column: str = "as_of") -> None:
    """Write dated snapshots, one partition for each date in ``column``; other dates keep theirs.

    Dynamic partition overwrite makes a rerun for some dates idempotent.
    """
    rows = df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    rows.partitionBy(column).parquet(path)


def replace_snapshot(df: DataFrame, path: str, as_of: str, column: str = "as_of") -> None:
    """Write ``df`` as the snapshot of one date, replacing only that date's."""
    replace_snapshots(df.withColumn(column, lit_date(as_of)), path, column)
