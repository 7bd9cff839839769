"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.session import work_folder


def lit_date(value: str | _dt.date | None) -> Column:
    """A date literal from ``yyyy-MM-dd`` text or a ``date``."""
    if value is None:
        return F.lit(None).cast("date")
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def dec(col: Column | str, precision: int = 38, scale: int = 2) -> Column:
    """Cast to ``decimal(precision, scale)``; Spark rounds half up on the cast."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(f"decimal({precision},{scale})")


def money(col: Column | str) -> Column:
    """Round half up to cents as ``decimal(38,2)``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, 2).cast("decimal(38,2)")


def rate(col: Column | str, scale: int = 4, precision: int = 10) -> Column:
    """Round half up to ``scale`` decimals as ``decimal(precision, scale)``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, scale).cast(f"decimal({precision},{scale})")


def converted_money(amount: Column, quote: Column) -> Column:
    """``amount * quote`` rounded half up once, to cents: operands this narrow have an exact product."""
    return F.round(amount.cast("decimal(18,2)") * quote.cast("decimal(18,9)"), 2).cast("decimal(38,2)")


def ratio(num: Column, den: Column, scale: int = 4, precision: int = 38) -> Column:
    """``num / den`` rounded to ``scale``, 0 when the denominator is 0 or null.

    Operands of 24 digits leave the quotient 14 decimals, so it is not cut to
    six before it is rounded.
    """
    num, den = num.cast("decimal(24,4)"), den.cast("decimal(24,4)")
    return F.coalesce(
        F.round(F.try_divide(num, F.when(den != 0, den)), scale), F.lit(0)
    ).cast(f"decimal({precision},{scale})")


def blank_to_null(col: Column | str) -> Column:
    """Trimmed text, null when null, empty or only white space."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(c != "", c)


def collapse_spaces(col: Column | str) -> Column:
    """Trim and collapse every run of white space to one space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def strip_leading_zeros(col: Column | str) -> Column:
    """Remove leading zeros, keeping one ``0`` for an all-zero code."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    stripped = F.regexp_replace(c, r"^0+", "")
    return F.when(c.isNull(), None).when(stripped == "", F.when(c == "", "").otherwise("0")).otherwise(stripped)


def stamp_text(col: Column | str) -> Column:
    """A timestamp as text in the session's time zone.

    Python reads a collected timestamp in the zone of its own machine; text
    goes back into Spark as the same instant, wherever it was collected.
    """
    return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def period_start(col: Column | str, grain: str) -> Column:
    """First day of the day, month, quarter or year holding a date."""
    c = F.col(col) if isinstance(col, str) else col
    grain = grain.lower()
    if grain == "day":
        return c.cast("date")
    if grain in ("month", "quarter", "year"):
        return F.trunc(c, grain)
    raise ValueError(f"unknown grain {grain!r}")


def bucket(value: Column, edges: Sequence[int], labels: Sequence[str], over: str) -> Column:
    """Label ``value`` by inclusive upper ``edges``: the first edge it does not exceed.

    ``labels`` has one entry per edge plus ``over`` for values beyond the last edge.
    """
    if len(labels) != len(edges):
        raise ValueError("one label per edge")
    expr = None
    for edge, label in zip(edges, labels):
        expr = F.when(value <= edge, label) if expr is None else expr.when(value <= edge, label)
    return expr.otherwise(over)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per key under ``order``.

    A ``row_number() == 1`` filter lets Spark insert a partial window group limit
    before the shuffle, so only candidate rows cross the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def unique_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key where rows sharing the key are copies."""
    return df.dropDuplicates(list(keys))


def _stored_in_order(ordered: DataFrame) -> DataFrame:
    """Store sorted partitions with each row's partition and place in it.

    Which partition a row falls into may differ between two runs of one sort.
    Stored with the row, it is the same wherever it is read.
    """
    spark = ordered.sparkSession
    path = work_folder(spark, "ordered")
    numbered = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    numbered.write.parquet(path)
    return spark.read.schema(numbered.schema).parquet(path)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based global position under a total ``order``, without a one-task window.

    Rows are sorted by ranges and stored once.  Within a partition
    ``monotonically_increasing_id`` grows with the row order; counts per
    partition (one row each) give every partition its offset.
    """
    stored = _stored_in_order(df.orderBy(*order))
    counts = stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    pos = F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1
    return stored.join(offsets, "_pid").select(pos.cast("bigint").alias(name), *df.columns)


def join_keys_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key (a null branch is a group).

    Spark still plans a hash or sort-merge join: null-safe equality is an
    equi-join condition.
    """
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    if how in ("right", "right_outer"):
        for k in keys:
            joined = joined.withColumn(k, F.col(f"_r_{k}"))
    elif how in ("full", "full_outer", "outer"):
        for k in keys:
            joined = joined.withColumn(k, F.coalesce(left[k], F.col(f"_r_{k}")))
    return joined.drop(*[f"_r_{k}" for k in keys])


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "rank") -> DataFrame:
    """Add the 1-based rank of each row within its ``keys`` group under ``order``, skew-tolerant.

    A ``row_number`` window would put every row of one key into one task.
    Here the rows are range-partitioned and sorted by ``keys`` then ``order``
    (``order`` must make the order total), so a key holding many rows is
    spread over several partitions.  Each partition's slice of a key is
    counted; a window over those slice counts (a few rows per key) gives each
    slice's offset, and a row's rank is its slice offset plus its place in
    the slice.  Null key values form a group of their own.
    """
    cols = [*keys, *order]
    s = _stored_in_order(df.repartitionByRange(*cols).sortWithinPartitions(*cols))
    slices = s.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    joined = join_keys_null_safe(s, slices, ["_pid", *keys], "inner")
    rank = F.col("_before") + (F.col("_mid") - F.col("_first")) + 1
    return joined.withColumn(name, rank.cast("bigint")).drop("_pid", "_mid", "_first", "_before")


def running_total_within(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add the running total of ``value`` within each ``keys`` group under ``order``, skew-tolerant.

    As in :func:`rank_within`, a key holding many rows is spread over several
    sorted partitions.  Each slice of a key is summed by itself; the sums of a
    key's earlier slices (a few rows per key) are added to it.  ``order`` must
    make the order total and ``value`` must be a decimal without nulls.
    """
    cols = [*keys, *order]
    s = _stored_in_order(df.repartitionByRange(*cols).sortWithinPartitions(*cols))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = s.groupBy("_pid", *keys).agg(F.sum(value).alias("_sum"))
    slices = slices.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
    so_far = Window.partitionBy("_pid", *keys).orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    summed = s.withColumn("_so_far", F.sum(value).over(so_far))
    joined = join_keys_null_safe(summed, slices, ["_pid", *keys], "inner")
    return joined.select(*df.columns, (F.col("_before") + F.col("_so_far")).alias(name))


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row.

    The row is a scalar subquery (one struct), evaluated once and read by
    every task; no join is planned.
    """
    packed = one_row.select(F.struct(*[F.col(f"`{c}`") for c in one_row.columns]).alias("_row")).scalar()
    return df.withColumn("_row", packed).select(
        *[F.col(f"`{c}`") for c in df.columns], *[F.col("_row").getField(c).alias(c) for c in one_row.columns]
    )
