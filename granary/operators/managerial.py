"""Managerial ledger, its mapping coverage and the planning baseline.

The managerial ledger re-cuts fiscal postings of one chart by branch, account,
cost centre and accounting month, with the crop year (July to June) and an
EBITDA class from an account mapping.  It also checks each row's branch against
the branch its cost centre belongs to: centre codes begin with the two digits
of their branch, and that implied branch is reported beside the recorded one,
never in its place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.functions import lit_date, money, ratio
from granary.operators.ledger import DEFAULT_PLAN, unique_postings, with_prefixes

FISCAL_BOOK = "F"
EXCLUDED_ORIGINS = ("ZR",)

# Branch check outcomes, in the order they are tested; the first match wins.
NO_BRANCH = "no branch"
CENTRE_WITHOUT_BRANCH = "centre without branch"
BRANCH_DIFFERS = "branch differs"
BRANCH_OK = "OK"

# EBITDA class of each statement building block, by account prefix.  The
# longest matching prefix decides, so the depreciation accounts inside
# operating expenses get their own class.
EBITDA_CLASSES = {
    "3111": "revenue",
    "3112": "revenue",
    "41": "cost of sales",
    "4211": "operating expenses",
    "4211130006": "depreciation and amortisation",
    "4211080003": "depreciation and amortisation",
    "4311": "financial result",
    "4312": "financial result",
    "4331": "other results",
    "4341": "income taxes",
}


def formatted_account(code: Column) -> Column:
    """A ten-digit code written ``1.1.1.1.01.0001``; other codes unchanged."""
    parts = [code.substr(1, 1), code.substr(2, 1), code.substr(3, 1), code.substr(4, 1), code.substr(5, 2), code.substr(7, 4)]
    return F.when(F.length(code) == 10, F.concat_ws(".", *parts)).otherwise(code)


def crop_year(month: Column) -> Column:
    """``YYYY/YYYY+1`` for the crop year (1 July to 30 June) holding a date."""
    start = F.year(month) - F.when(F.month(month) >= 7, 0).otherwise(1)
    return F.concat(start.cast("string"), F.lit("/"), (start + 1).cast("string"))


def layout_mapping(accounts: DataFrame, plan: str = DEFAULT_PLAN, classes: Mapping[str, str] | None = None) -> DataFrame:
    """Account mapping derived from prefix rules: ``account_id, nature, group, ebitda_class``.

    Every chart account under one of the rule prefixes is mapped to the class of
    its longest matching prefix; ``nature`` is the account class (first digit)
    and ``group`` the description of its two-digit ancestor.  Accounts under no
    prefix stay unmapped.
    """
    classes = dict(classes or EBITDA_CLASSES)
    spark = accounts.sparkSession
    rules = spark.createDataFrame(list(classes.items()), "prefix string, ebitda_class string")
    chart = accounts.filter(F.col("plan_id") == plan).select("account_id", "description")
    hits = with_prefixes(chart.select("account_id")).join(F.broadcast(rules), "prefix")
    best = Window.partitionBy("account_id").orderBy(F.length("prefix").desc())
    mapped = hits.withColumn("_r", F.row_number().over(best)).filter("_r = 1").select("account_id", "ebitda_class")
    groups = chart.select(F.col("account_id").alias("_g"), F.initcap(F.lower(F.trim("description"))).alias("group"))
    nature = F.substring("account_id", 1, 1)
    return (
        mapped.join(F.broadcast(groups), F.substring(mapped["account_id"], 1, 2) == F.col("_g"), "left")
        .select(
            "account_id",
            F.when(nature == "3", "revenue").otherwise("expense").alias("nature"),
            "group",
            "ebitda_class",
        )
    )


def centre_branch(centre: Column) -> Column:
    """The branch a cost centre belongs to: the two leading digits of its code."""
    return F.when(centre.rlike(r"^[0-9]{2}"), centre.substr(1, 2))


def managerial_ledger(
    postings: DataFrame,
    entries: DataFrame,
    accounts: DataFrame,
    mapping: DataFrame,
    plan: str = DEFAULT_PLAN,
    splits: DataFrame | None = None,
    book: str = FISCAL_BOOK,
    excluded_origins: Sequence[str] = EXCLUDED_ORIGINS,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Fiscal postings of one plan per branch, account, cost centre and month end.

    Amounts are credit positive.  ``splits`` (``posting_id, centre_id,
    amount``) spreads a posting over several cost centres; without it each
    posting counts whole under its own centre.  Entries of the excluded origins
    (zeroing entries) are left out.
    """
    p = unique_postings(
        postings, ["entry_id", "entry_date", "plan_id", "account_id", "centre_id", "dc", "amount", "changed_at"]
    ).filter(F.col("plan_id") == plan)
    if start:
        p = p.filter(F.col("entry_date") >= lit_date(start))
    if end:
        p = p.filter(F.col("entry_date") <= lit_date(end))
    e = entries.filter(
        (F.col("book") == book) & ~F.coalesce(F.col("origin"), F.lit("")).isin(list(excluded_origins))
    ).select("entry_id", F.col("branch_id").alias("entry_branch"))
    p = p.join(e, "entry_id")
    if splits is not None:
        s = splits.select("posting_id", F.col("centre_id").alias("_centre"), F.col("amount").alias("_split"))
        p = p.join(s, "posting_id").withColumn("centre_id", F.col("_centre")).withColumn("amount", F.col("_split"))
    signed = F.when(F.col("dc") == "C", F.col("amount")).otherwise(-F.col("amount"))
    g = p.groupBy(
        "entry_branch", "account_id", "centre_id", F.trunc("entry_date", "month").alias("month")
    ).agg(F.sum(signed).alias("value"), F.count(F.lit(1)).alias("postings"), F.max("changed_at").alias("changed_at"))
    names = accounts.filter(F.col("plan_id") == plan).select(
        "account_id", F.initcap(F.lower(F.trim("description"))).alias("account_name")
    )
    g = g.join(names, "account_id", "left").join(mapping, "account_id", "left")
    implied = centre_branch(F.col("centre_id"))
    check = (
        F.when(F.col("entry_branch").isNull(), NO_BRANCH)
        .when(implied.isNull(), CENTRE_WITHOUT_BRANCH)
        .when(F.col("entry_branch") != implied, BRANCH_DIFFERS)
        .otherwise(BRANCH_OK)
    )
    return g.select(
        F.col("entry_branch").alias("branch_id"),
        implied.alias("centre_branch_id"),
        check.alias("branch_check"),
        "account_id",
        formatted_account(F.col("account_id")).alias("account_code"),
        "account_name",
        "centre_id",
        F.coalesce("nature", F.lit("unclassified")).alias("nature"),
        F.coalesce("group", F.lit("unclassified")).alias("group"),
        F.col("ebitda_class"),
        F.col("ebitda_class").isNull().alias("unmapped"),
        F.last_day("month").alias("month_end"),
        F.year("month").alias("year"),
        crop_year(F.col("month")).alias("crop_year"),
        money("value").alias("value"),
        F.col("postings").cast("int").alias("postings"),
        "changed_at",
    )


def mapping_coverage(ledger: DataFrame) -> DataFrame:
    """Rows failing the branch check, then unmapped accounts with their absolute value.

    ``kind`` is ``branch check`` (one row per failing outcome and branch, with
    rows and value) or ``unmapped account`` (one row per account, with rows and
    the sum of absolute row values).
    """
    failing = (
        ledger.filter(F.col("branch_check") != BRANCH_OK)
        .groupBy(F.col("branch_check").alias("detail"), "branch_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("value").alias("value"))
        .select(F.lit("branch check").alias("kind"), "detail", "branch_id", F.lit(None).cast("string").alias("account_id"), "rows", "value")
    )
    unmapped = (
        ledger.filter(F.col("unmapped"))
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.abs("value")).alias("value"), F.first("account_name").alias("detail"))
        .select(F.lit("unmapped account").alias("kind"), "detail", F.lit(None).cast("string").alias("branch_id"), "account_id", "rows", "value")
    )
    return failing.unionByName(unmapped).select(
        "kind", "detail", "branch_id", "account_id", F.col("rows").cast("bigint").alias("rows"), money("value").alias("value")
    )


def planning_baseline(statement: DataFrame, cutoff: str | None = None) -> DataFrame:
    """Per statement line and branch (and consolidated): baseline figures for planning.

    The last year is partial when ``cutoff`` is given and falls in it; the
    other years are closed.  ``mean_closed`` averages every closed year with a
    missing year counting as 0, ``last_closed`` is the newest closed year,
    ``partial`` the partial year so far (null without one) and ``share`` the
    branch's part of the consolidated last closed year on subtotal lines.
    Consolidated rows have ``branch_id`` ``ALL``.
    """
    years = statement.select("year").distinct()
    every = Window.partitionBy()
    last = F.max("year").over(every)
    partial = F.when(F.year(lit_date(cutoff)) == F.col("year"), F.col("year")) if cutoff else F.lit(None)
    years = years.withColumn("_partial", F.max(F.when(F.col("year") == last, partial)).over(every).cast("int"))
    closed_flag = F.col("_partial").isNull() | (F.col("year") != F.col("_partial"))
    years = years.withColumn("_closed", closed_flag)
    years = years.withColumn("_n", F.sum(F.col("_closed").cast("int")).over(every)).withColumn(
        "_last_closed", F.max(F.when(F.col("_closed"), F.col("year"))).over(every)
    )
    cons = statement.groupBy("year", "line").agg(F.sum("value").alias("value"), F.first("subtotal").alias("subtotal"))
    both = statement.select("year", "branch_id", "line", "value", "subtotal").unionByName(
        cons.select("year", F.lit("ALL").alias("branch_id"), "line", "value", "subtotal")
    )
    # the year table has one row per statement year, so it is broadcast
    b = both.join(F.broadcast(years), "year")
    is_closed = F.col("_closed")
    agg = b.groupBy("branch_id", "line").agg(
        F.first("subtotal").alias("subtotal"),
        F.try_divide(F.sum(F.when(is_closed, F.col("value")).otherwise(0)).cast("decimal(24,4)"), F.first("_n")).alias("mean_closed"),
        F.sum(F.when(F.col("year") == F.col("_last_closed"), F.col("value")).otherwise(0)).alias("last_closed"),
        F.sum(F.when(F.col("year") == F.col("_partial"), F.col("value"))).alias("partial"),
        F.first("_last_closed").alias("last_closed_year"),
        F.first("_partial").alias("partial_year"),
    )
    total = agg.filter(F.col("branch_id") == "ALL").select("line", F.col("last_closed").alias("_cons"))
    out = agg.join(total, "line", "left")
    share = F.when(F.col("subtotal") & (F.col("_cons") != 0), ratio(F.col("last_closed"), F.col("_cons")))
    return out.select(
        "line", "branch_id",
        money("mean_closed").alias("mean_closed"),
        F.col("last_closed_year").cast("int").alias("last_closed_year"),
        money("last_closed").alias("last_closed"),
        F.col("partial_year").cast("int").alias("partial_year"),
        money("partial").alias("partial"),
        share.cast("decimal(38,4)").alias("share"),
    )


def statement_model_compare(statement: DataFrame, model: DataFrame) -> DataFrame:
    """Computed minus supplied figure per line and year; a figure missing on either side is 0.

    ``statement`` and ``model`` both carry ``year, line, value`` (consolidated).
    """
    c = statement.groupBy("year", "line").agg(F.sum("value").alias("computed"))
    m = model.groupBy("year", "line").agg(F.sum("value").alias("supplied"))
    j = c.join(m, ["year", "line"], "full")
    zero = F.lit(0)
    return j.select(
        "year", "line",
        money(F.coalesce("computed", zero)).alias("computed"),
        money(F.coalesce("supplied", zero)).alias("supplied"),
        money(F.coalesce("computed", zero) - F.coalesce("supplied", zero)).alias("difference"),
    )


# ------------------------------------------------------------ saved closings

def closing_list(lines: DataFrame) -> DataFrame:
    """The saved statement closings: id, number of lines and when each was closed, newest first.

    ``lines`` holds the ERP's saved statement lines (``closing_id, line_id,
    description, level, value, closed_at``); a closing without a date is not
    listed.
    """
    g = lines.groupBy("closing_id").agg(F.count(F.lit(1)).alias("lines"), F.max("closed_at").alias("closed_at"))
    return g.filter(F.col("closed_at").isNotNull()).orderBy(F.col("closed_at").desc(), "closing_id")


def stored_statement(lines: DataFrame, closing_id: str | None = None) -> DataFrame:
    """The lines of one saved closing exactly as stored: the given one, else the latest closed.

    The latest closing is picked by one aggregate (``max_by`` over the closing
    dates) and its lines by a semi-join, so no line leaves the executors.
    """
    if closing_id is not None:
        chosen = lines.sparkSession.createDataFrame([(closing_id,)], "closing_id string")
    else:
        dated = lines.filter(F.col("closed_at").isNotNull())
        per = dated.groupBy("closing_id").agg(F.max("closed_at").alias("_at"))
        chosen = per.agg(F.max_by("closing_id", F.struct("_at", "closing_id")).alias("closing_id"))
    return lines.join(chosen, "closing_id", "left_semi").orderBy("line_id")


# ------------------------------------------------------- majority mapping

# Cell positions of the five classification fields (nature, three group
# levels, EBITDA class) in the two layouts of the classification history.  The
# old layout is recognised by a date in cell 8; the account code is in cell 1.
OLD_LAYOUT_FIELDS = (4, 5, 6, 7, 12)
NEW_LAYOUT_FIELDS = (5, 6, 7, 8, 13)
MAPPING_FIELDS = ("nature", "group_1", "group_2", "group_3", "ebitda_class")


def _cell(i: int) -> Column:
    c = F.trim(F.get(F.col("cells"), i))
    return F.when(c != "", c)


def majority_mapping(history: DataFrame) -> DataFrame:
    """Each account's most frequent five-field classification over a two-layout history.

    ``history`` has ``row_no`` and ``cells`` (the row's cells as text).  Both
    layouts are aligned to the same five fields; rows without an account code
    are skipped.  Per account the classification seen most often wins, a tie
    going to the one seen first; the formatted code is the first one seen.
    """
    old = F.coalesce(F.try_to_timestamp(_cell(8)).isNotNull(), F.lit(False))
    fields = [
        F.when(old, _cell(o)).otherwise(_cell(n)).alias(name)
        for o, n, name in zip(OLD_LAYOUT_FIELDS, NEW_LAYOUT_FIELDS, MAPPING_FIELDS)
    ]
    code = _cell(1)
    rows = history.select("row_no", code.alias("account_code"), *fields).filter(F.col("account_code").isNotNull())
    rows = rows.withColumn("account_id", F.regexp_replace("account_code", r"\D", ""))
    options = rows.groupBy("account_id", *MAPPING_FIELDS).agg(
        F.count(F.lit(1)).alias("rows"), F.min("row_no").alias("first_row")
    )
    best = Window.partitionBy("account_id").orderBy(F.col("rows").desc(), F.col("first_row"))
    chosen = options.withColumn("_r", F.row_number().over(best)).filter("_r = 1").drop("_r")
    first_code = rows.groupBy("account_id").agg(F.min_by("account_code", "row_no").alias("account_code"))
    return chosen.join(first_code, "account_id").select(
        "account_id", "account_code", *MAPPING_FIELDS, F.col("rows").cast("bigint").alias("rows")
    )
