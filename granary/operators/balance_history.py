"""Open items at every month end, worked out in one pass over installments and settlements.

An installment's balance changes only in months in which it is settled.  So
each one becomes a few spans of months with an unchanged balance, and only
spans in which it is open are spread over their month ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.functions import lit_date, money
from granary.functions.columns import converted_money
from granary.operators import finance as fin


def month_end_quotes(quotes: DataFrame, last: str) -> DataFrame:
    """The quote in force at every month end up to ``last`` per branch and index.

    It is the latest positive one by then.  ``month_end`` is null for the
    earliest quote of all, which stands in for month ends before it.
    """
    series = ["branch_id", "index_id"]
    positive = fin.exact_quotes(quotes)
    by_month = positive.groupBy(*series, F.last_day("quote_date").alias("month_end")).agg(F.max_by("value", "quote_date").alias("quote"))
    following = F.lead("month_end").over(Window.partitionBy(*series).orderBy("month_end"))
    until = F.greatest(F.coalesce(F.add_months(following, -1), lit_date(last)), F.col("month_end"))
    spread = by_month.withColumn("until", until).select(*series, "quote", F.explode(_month_ends("month_end", "until")).alias("month_end"))
    first = positive.groupBy(*series).agg(F.min_by("value", "quote_date").alias("quote"))
    return spread.unionByName(first.withColumn("month_end", F.lit(None).cast("date")))


def _month_ends(first: str, last: str):
    months = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))
    return F.transform(months, F.last_day)


def open_items_by_month(
    installments: DataFrame, settlements: DataFrame, quotes: DataFrame, first: str, last: str
) -> DataFrame:
    """The open items of every month end from ``first`` to ``last``: ``month_end, side, title_id, due_date, converted``.

    A month end's rows are those of ``finance.open_items`` at that date:
    quotes and settlements are those of the date, while an installment's
    status is today's.
    """
    keys = {"branch_id": "qbranch", "index_id": "quoted"}
    exact = fin.exact_quotes(quotes).withColumnsRenamed({**keys, "value": "own_quote"})
    indexed = F.col("index_id").isNotNull()
    # Installments in currency match no quote; numbers instead of their missing index spread them over the tasks of a join.
    quoted = F.coalesce("index_id", F.concat(F.lit("-"), F.pmod("installment_id", F.lit(1000)).cast("string")))
    issued = installments.where(F.col("issue_date") <= lit_date(last)).withColumn("qbranch", fin.quote_branch())

    def in_units(amount: str):
        return F.when(indexed, F.try_divide(F.col(amount), F.col("own_quote"))).otherwise(F.col(amount))

    at_origin = issued.withColumn("quoted", quoted).join(exact, ["qbranch", "quoted", "quote_date"], "left")
    items = at_origin.select(
        "installment_id", "side", "status", "title_id", "doc_type", "due_date", "index_id", "qbranch",
        in_units("amount").cast("decimal(38,9)").alias("face"), F.last_day("issue_date").alias("since"),
    )
    paid = fin.counted_settlements(settlements, last).select("installment_id", "principal", "quote_date", "paid_date").join(
        items.select("installment_id", "index_id", "qbranch", "since"), "installment_id"
    ).withColumn("quoted", quoted).join(exact, ["qbranch", "quoted", "quote_date"], "left")
    changes = paid.select(
        "installment_id", F.greatest("since", F.last_day("paid_date")).alias("since"), in_units("principal").alias("units")
    ).unionByName(items.select("installment_id", "since", F.lit(None).alias("units")))

    in_order = Window.partitionBy("installment_id").orderBy("since")
    spans = changes.groupBy("installment_id", "since").agg(F.sum("units").alias("units")).select(
        "installment_id", "since", F.sum("units").over(in_order).cast("decimal(38,9)").alias("paid"),
        F.coalesce(F.last_day(F.add_months(F.lead("since").over(in_order), -1)), lit_date(last)).alias("until"),
    )
    left = F.col("face") - F.coalesce("paid", F.lit(0))
    left = F.when(~indexed & F.col("paid").isNotNull(), F.round(left, 2)).otherwise(left)
    untouched = (F.col("side") == "AP") & (F.coalesce("paid", F.lit(0)) == 0)
    balance = F.round(F.when(untouched, F.col("face")).otherwise(left), 2)
    signed = F.when(F.col("doc_type").isin(list(fin.CREDIT_TYPES)), -balance).otherwise(balance).cast("decimal(38,2)")
    open_spans = spans.join(items.drop("since"), "installment_id").withColumn("balance", signed).where(fin.is_open())
    shown = open_spans.withColumn("since", F.greatest("since", lit_date(first))).where("since <= until")
    month_end = F.explode(_month_ends("since", "until")).alias("month_end")
    months = shown.select("side", "title_id", "due_date", "index_id", "qbranch", quoted.alias("quoted"), "balance", month_end)

    rates = month_end_quotes(quotes, last).withColumnsRenamed(keys)
    known = rates.where("month_end IS NOT NULL")
    earliest = rates.where("month_end IS NULL").select("qbranch", "quoted", F.col("quote").alias("earliest"))
    valued = months.join(known, ["qbranch", "quoted", "month_end"], "left").join(earliest, ["qbranch", "quoted"], "left")
    quote = F.when(indexed, F.coalesce("quote", "earliest", F.lit(1))).otherwise(F.lit(1)).cast("decimal(21,9)")
    return valued.select("month_end", "side", "title_id", "due_date", converted_money(F.col("balance"), quote).alias("converted"))


def open_by_month(items: DataFrame, first: str, last: str) -> DataFrame:
    """Open items, titles, open and overdue value per month end and side, with zeros where nothing was open."""
    overdue = F.when(F.col("due_date") < F.col("month_end"), F.col("converted"))
    by = ["month_end", "side"]
    # Titles are counted apart from the sums, which would else be shuffled title by title.
    titles = items.select(*by, "title_id").distinct().groupBy(*by).agg(F.count("title_id").alias("titles"))
    totals = items.groupBy(*by).agg(F.count("*").alias("items"), F.sum("converted").alias("open"), F.sum(overdue).alias("overdue"))
    spark = items.sparkSession
    ends = spark.range(1).select(lit_date(first).alias("first"), lit_date(last).alias("last"))
    grid = ends.select(F.explode(_month_ends("first", "last")).alias("month_end")).select("*", F.explode(F.array(F.lit("AR"), F.lit("AP"))).alias("side"))
    zero = F.lit(0)
    return grid.join(totals, by, "left").join(titles, by, "left").select(
        "month_end", "side", F.coalesce("items", zero).cast("bigint").alias("items"), F.coalesce("titles", zero).cast("bigint").alias("titles"),
        money(F.coalesce("open", zero)).alias("open"), money(F.coalesce("overdue", zero)).alias("overdue"),
    )
