"""Ledger roll-ups, financial statements and ratios.

Postings are the largest table, so every report first drops repeated posting
rows (one shuffle on ``posting_id``) and then aggregates with partial
aggregation before any further shuffle.  Account hierarchies are prefix codes:
instead of a nested-loop ``LIKE`` join, each posted code is exploded into its
at most ten prefixes and equi-joined to the chart or the statement layout.
Statement lines are linear in account balances, so a layout flattens to
``(line, prefix, coefficient)`` rows, a constant table of a few dozen rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.functions import blank_to_null, lit_date, money, ratio
from granary.functions.columns import join_keys_null_safe

CLOSING_CODE = "1000191"
DEFAULT_PLAN = "1"
# Names of the account classes by the first digit of the account code.
CLASS_NAMES = {"1": "assets", "2": "liabilities", "3": "revenue", "4": "cost", "6": "memo", "9": "transit"}


# Columns that the amount-based reports read from a posting.
AMOUNT_COLUMNS = ("entry_date", "branch_id", "plan_id", "account_id", "dc", "amount", "history_code")


def unique_postings(postings: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Postings with repeated rows of one ``posting_id`` counted once, keeping ``columns``.

    Repeated rows of a posting are exact copies, so a ``distinct`` over the
    posting id and the columns a report needs removes them.  That is a hash
    aggregate: copies are dropped on the map side before the shuffle, nothing
    is sorted, and the scan reads only those columns.
    """
    cols = list(postings.columns) if columns is None else ["posting_id", *[c for c in columns if c != "posting_id"]]
    return postings.select(*cols).distinct()


def _dc(postings: DataFrame) -> tuple[Column, Column]:
    debit = F.when(F.col("dc") == "D", F.col("amount")).otherwise(F.lit(0))
    credit = F.when(F.col("dc") == "C", F.col("amount")).otherwise(F.lit(0))
    return debit, credit


def _date_range(df: DataFrame, col: str, start: str | None, end: str | None) -> DataFrame:
    if start:
        df = df.filter(F.col(col) >= lit_date(start))
    if end:
        df = df.filter(F.col(col) <= lit_date(end))
    return df


def ledger_facts(
    postings: DataFrame,
    entries: DataFrame,
    accounts: DataFrame,
    start: str | None = None,
    end: str | None = None,
    branch_id: str | None = None,
    account_id: str | None = None,
) -> DataFrame:
    """One row per posting with entry and account details and debit, credit, signed."""
    p = _date_range(
        unique_postings(postings, ["entry_id", "entry_date", "branch_id", "account_id", "dc", "amount"]),
        "entry_date", start, end,
    )
    if branch_id:
        p = p.filter(F.col("branch_id") == branch_id)
    if account_id:
        p = p.filter(F.col("account_id") == account_id)
    names = accounts.select("account_id", F.trim("description").alias("account_name")).dropDuplicates(
        ["account_id"]
    )
    e = entries.select("entry_id", "origin", "document").dropDuplicates(["entry_id"])
    debit, credit = _dc(p)
    p = p.join(names, "account_id", "left").join(e, "entry_id", "left")
    return p.select(
        "posting_id", "entry_id", "entry_date", "branch_id", "account_id", "account_name", "origin",
        "document",
        debit.cast("decimal(18,2)").alias("debit"),
        credit.cast("decimal(18,2)").alias("credit"),
        (debit - credit).cast("decimal(19,2)").alias("signed"),
    )


def account_balances(postings: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Per branch, month, plan and account: debit, credit and credit minus debit."""
    p = _date_range(unique_postings(postings, AMOUNT_COLUMNS), "entry_date", start, end)
    debit, credit = _dc(p)
    g = p.groupBy("branch_id", F.trunc("entry_date", "month").alias("month"), "plan_id", "account_id").agg(
        F.sum(debit).alias("debit"), F.sum(credit).alias("credit"), F.count(F.lit(1)).alias("postings")
    )
    return g.select(
        "branch_id", "month", "plan_id", "account_id",
        money("debit").alias("debit"), money("credit").alias("credit"),
        money(F.col("credit") - F.col("debit")).alias("balance"), "postings",
    )


def ledger_monthly(postings: DataFrame) -> DataFrame:
    """Distinct entries, postings, debit and credit per month and branch."""
    p = unique_postings(postings, ["entry_id", *AMOUNT_COLUMNS])
    debit, credit = _dc(p)
    g = p.groupBy(F.trunc("entry_date", "month").alias("month"), "branch_id").agg(
        F.countDistinct("entry_id").alias("entries"),
        F.count(F.lit(1)).alias("postings"),
        F.sum(debit).alias("debit"),
        F.sum(credit).alias("credit"),
    )
    return g.select("month", "branch_id", "entries", "postings", money("debit").alias("debit"), money("credit").alias("credit"))


def _class_name(cls: Column) -> Column:
    expr = None
    for k, v in CLASS_NAMES.items():
        expr = F.when(cls == k, v) if expr is None else expr.when(cls == k, v)
    return expr.otherwise("other")


def trial_balance(postings: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Debit minus credit by account class over a date range, closing entries included."""
    p = _date_range(unique_postings(postings, AMOUNT_COLUMNS), "entry_date", start, end)
    debit, credit = _dc(p)
    g = p.groupBy(F.substring("account_id", 1, 1).alias("class")).agg(
        F.countDistinct("account_id").alias("accounts"), F.sum(debit).alias("debit"), F.sum(credit).alias("credit")
    )
    return g.select(
        "class", _class_name(F.col("class")).alias("name"), "accounts",
        money("debit").alias("debit"), money("credit").alias("credit"),
        money(F.col("debit") - F.col("credit")).alias("balance"),
    )


def unbalanced_entries(postings: DataFrame) -> DataFrame:
    """Journal entries whose debits and credits differ, with the gap."""
    p = unique_postings(postings, ["entry_id", *AMOUNT_COLUMNS])
    debit, credit = _dc(p)
    g = p.groupBy("entry_id").agg(
        F.min("entry_date").alias("entry_date"), F.sum(debit).alias("debit"), F.sum(credit).alias("credit")
    )
    return g.select(
        "entry_id", "entry_date", money("debit").alias("debit"), money("credit").alias("credit"),
        money(F.col("debit") - F.col("credit")).alias("gap"),
    ).filter(F.col("gap") != 0)


def ledger_overview(postings: DataFrame, accounts: DataFrame, k: int = 500) -> DataFrame:
    """Debit/credit gap in total, by month and by class; the top ``k`` accounts by their larger side."""
    p = unique_postings(postings, AMOUNT_COLUMNS)
    debit, credit = _dc(p)
    p = p.select(
        F.trunc("entry_date", "month").alias("month"),
        F.substring("account_id", 1, 1).alias("class"),
        "account_id",
        debit.alias("d"),
        credit.alias("c"),
    )
    gaps = p.groupingSets([[], ["month"], ["class"]], "month", "class").agg(
        F.grouping_id().alias("_gid"), F.sum("d").alias("debit"), F.sum("c").alias("credit")
    )
    gaps = gaps.select(
        F.lit("gap").alias("part"),
        F.when(F.col("_gid") == 3, "total").when(F.col("_gid") == 1, "month").otherwise("class").alias("level"),
        "month",
        "class",
        F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("account_id"),
        F.lit(None).cast("string").alias("account_name"),
        money("debit").alias("debit"),
        money("credit").alias("credit"),
        money(F.col("debit") - F.col("credit")).alias("gap"),
    )
    per = p.groupBy("account_id").agg(F.sum("d").alias("debit"), F.sum("c").alias("credit"))
    per = per.withColumn("_size", F.greatest("debit", "credit"))
    top = per.orderBy(F.col("_size").desc(), F.col("account_id").asc()).limit(k)
    names = accounts.select("account_id", F.trim("description").alias("account_name")).dropDuplicates(["account_id"])
    w = Window.orderBy(F.col("_size").desc(), F.col("account_id").asc())
    top = top.join(names, "account_id", "left").select(
        F.lit("top").alias("part"),
        F.lit(None).cast("string").alias("level"),
        F.lit(None).cast("date").alias("month"),
        F.lit(None).cast("string").alias("class"),
        F.row_number().over(w).cast("int").alias("rank"),
        "account_id",
        "account_name",
        money("debit").alias("debit"),
        money("credit").alias("credit"),
        F.lit(None).cast("decimal(38,2)").alias("gap"),
    )
    return gaps.unionByName(top)


# ---------------------------------------------------------------- prefix roll-ups

MAX_CODE_LENGTH = 10


def with_prefixes(df: DataFrame, code: str = "account_id", out: str = "prefix") -> DataFrame:
    """One row per prefix of ``code`` (lengths 1 to the code's length, at most ten rows)."""
    n = F.length(F.col(code))
    return df.withColumn("_len", F.explode(F.sequence(F.lit(1), F.greatest(n, F.lit(1))))).withColumn(
        out, F.col(code).substr(F.lit(1), F.col("_len"))
    ).drop("_len")


def chart_rollup(
    postings: DataFrame,
    accounts: DataFrame,
    plan: str = DEFAULT_PLAN,
    start: str | None = None,
    end: str | None = None,
    by_branch: bool = False,
    exclude_closing: bool = False,
) -> DataFrame:
    """Every chart account with the totals of all posted codes it prefixes; unused accounts at 0."""
    p = _date_range(unique_postings(postings, AMOUNT_COLUMNS).filter(F.col("plan_id") == plan), "entry_date", start, end)
    if exclude_closing:
        p = p.filter(F.coalesce(F.col("history_code") != CLOSING_CODE, F.lit(True)))
    debit, credit = _dc(p)
    keys = ["branch_id", "account_id"] if by_branch else ["account_id"]
    leaf = p.groupBy(*keys).agg(F.sum(debit).alias("debit"), F.sum(credit).alias("credit"))
    rolled = (
        with_prefixes(leaf)
        .groupBy(*(["branch_id"] if by_branch else []), "prefix")
        .agg(F.sum("debit").alias("debit"), F.sum("credit").alias("credit"))
        .withColumnRenamed("prefix", "account_id")
    )
    chart = accounts.filter(F.col("plan_id") == plan).select(F.trim("account_id").alias("account_id")).distinct()
    lengths = chart.select(F.length("account_id").alias("_l")).distinct()
    lengths = lengths.withColumn("level", F.dense_rank().over(Window.orderBy("_l")))
    chart = chart.withColumn("_l", F.length("account_id")).join(F.broadcast(lengths), "_l").drop("_l")
    if by_branch:
        # A struct keeps the postings without a branch among the values.
        branches = p.select(F.struct("branch_id").alias("_branch")).distinct()
        chart = attach_values(chart, branches, "_branch").select("*", "_branch.branch_id").drop("_branch")
        out = join_keys_null_safe(chart, rolled, ["branch_id", "account_id"], "left")
    else:
        out = chart.join(rolled, "account_id", "left").withColumn("branch_id", F.lit(None).cast("string"))
    zero = F.lit(0)
    return out.select(
        "branch_id", "account_id", F.col("level").cast("int").alias("level"),
        money(F.coalesce("debit", zero)).alias("debit"),
        money(F.coalesce("credit", zero)).alias("credit"),
        money(F.coalesce("debit", zero) - F.coalesce("credit", zero)).alias("signed"),
    )


def attach_values(df: DataFrame, values: DataFrame, col: str) -> DataFrame:
    """Pair every row of ``df`` with every value of a small distinct column ``values[col]``.

    The values are gathered into one array by a scalar subquery (bounded by the
    size of that dimension: branches, years, lines) and exploded next to each
    row; no join is planned.
    """
    arr = values.agg(F.collect_set(col).alias("_vals")).scalar()
    return df.withColumn(col, F.explode_outer(arr))


# ------------------------------------------------------------ income statement

# Statement lines in terms of C(x) = credit - debit over codes starting with x.
# D(x) = -C(x).  Each base term is (prefix, coefficient).
_NET_REVENUE = [("3111", 1), ("3112", 1)]
_BAD_DEBT = [("4211250001", -1), ("4211250006", -1)]
_STOCK_LOSS = [("4211250005", -1)]


def _scale(terms, k):
    return [(p, c * k) for p, c in terms]


def income_statement_layout() -> dict[str, list[tuple[str, int]]]:
    """The statement lines as linear combinations of prefix balances C(x)."""
    net_revenue = _NET_REVENUE
    gross = net_revenue + [("41", 1)]
    opex = [("4211", -1)] + _scale(_BAD_DEBT, -1) + _scale(_STOCK_LOSS, -1)
    operating = gross + _scale(opex, -1)
    financial = [("4312", 1), ("4311", 1)]
    managerial = operating + financial + [("4331", 1)] + _scale(_STOCK_LOSS, -1)
    accounting = managerial + _scale(_BAD_DEBT, -1)
    net_result = managerial + [("4341", 1)]
    ebitda = operating + [("4211130006", -1), ("4211080003", -1)]
    return {
        "net_revenue": net_revenue,
        "gross_profit": gross,
        "bad_debt": _BAD_DEBT,
        "stock_loss": _STOCK_LOSS,
        "operating_expenses": opex,
        "operating_profit": operating,
        "financial_result": financial,
        "managerial_pretax": managerial,
        "accounting_pretax": accounting,
        "net_result": net_result,
        "ebitda": ebitda,
    }


STATEMENT_LINES = tuple(income_statement_layout())
DETAIL_LINES = ("bad_debt", "stock_loss")


def layout_frame(spark, layout: Mapping[str, Sequence[tuple[str, int]]] | None = None) -> DataFrame:
    """The layout as (line, prefix, coefficient) rows with repeated prefixes summed."""
    layout = layout or income_statement_layout()
    acc: dict[tuple[str, str], int] = {}
    for line, terms in layout.items():
        for prefix, coef in terms:
            acc[(line, prefix)] = acc.get((line, prefix), 0) + coef
    rows = [(line, prefix, coef) for (line, prefix), coef in acc.items() if coef != 0]
    return spark.createDataFrame(rows, "line string, prefix string, coefficient int")


def statement_postings(postings: DataFrame, plan: str = DEFAULT_PLAN, exclude_closing: bool = True) -> DataFrame:
    p = unique_postings(postings, AMOUNT_COLUMNS).filter(F.col("plan_id") == plan)
    if exclude_closing:
        p = p.filter(F.coalesce(F.col("history_code") != CLOSING_CODE, F.lit(True)))
    return p


def yearly_account_amounts(p: DataFrame, by_branch: bool = True) -> DataFrame:
    """credit - debit per year, branch and posted account."""
    debit, credit = _dc(p)
    keys = [F.year("entry_date").alias("year")] + ([F.col("branch_id")] if by_branch else [])
    g = p.groupBy(*keys, "account_id").agg(F.sum(credit - debit).alias("amount"))
    if not by_branch:
        g = g.withColumn("branch_id", F.lit(None).cast("string"))
    return g


def account_coefficients(amounts: DataFrame, layout: DataFrame) -> DataFrame:
    """Each (year, branch, account) with its net coefficient in each statement line."""
    accounts = amounts.select("account_id").distinct()
    coef = (
        with_prefixes(accounts)
        .join(F.broadcast(layout), "prefix")
        .groupBy("account_id", "line")
        .agg(F.sum("coefficient").alias("coefficient"))
        .filter(F.col("coefficient") != 0)
    )
    return amounts.join(coef, "account_id")


def income_statement(
    postings: DataFrame,
    plan: str = DEFAULT_PLAN,
    by_branch: bool = True,
    layout: Mapping[str, Sequence[tuple[str, int]]] | None = None,
) -> DataFrame:
    """Statement lines per year and branch (closing entries excluded), every line for every group."""
    spark = postings.sparkSession
    lay = layout or income_statement_layout()
    amounts = yearly_account_amounts(statement_postings(postings, plan), by_branch)
    contrib = account_coefficients(amounts, layout_frame(spark, lay))
    values = contrib.groupBy("year", "branch_id", "line").agg(
        F.sum(F.col("coefficient") * F.col("amount")).alias("value")
    )
    groups = amounts.select("year", "branch_id").distinct()
    grid = groups.withColumn("line", F.explode(F.array(*[F.lit(x) for x in lay])))
    out = join_keys_null_safe(grid, values, ["year", "branch_id", "line"], "left")
    return out.select(
        F.col("year").cast("int").alias("year"),
        "branch_id",
        "line",
        money(F.coalesce("value", F.lit(0))).alias("value"),
        (~F.col("line").isin(list(DETAIL_LINES))).alias("subtotal"),
    )


def statement_lineage(postings: DataFrame, plan: str = DEFAULT_PLAN) -> DataFrame:
    """The posted accounts and signed amounts behind each statement figure."""
    spark = postings.sparkSession
    amounts = yearly_account_amounts(statement_postings(postings, plan), True)
    contrib = account_coefficients(amounts, layout_frame(spark))
    return contrib.select(
        F.col("year").cast("int").alias("year"), "branch_id", "line", "account_id",
        F.col("coefficient").cast("int").alias("coefficient"),
        money(F.col("coefficient") * F.col("amount")).alias("amount"),
    )


def consolidation_check(postings: DataFrame, plan: str = DEFAULT_PLAN, tolerance: float = 0.01) -> DataFrame:
    """Lines whose consolidated value differs from the sum of branch values."""
    cons = income_statement(postings, plan, by_branch=False).select(
        "year", "line", F.col("value").alias("consolidated")
    )
    branches = income_statement(postings, plan, by_branch=True).groupBy("year", "line").agg(
        F.sum("value").alias("branches_sum")
    )
    out = cons.join(branches, ["year", "line"], "full")
    zero = F.lit(0)
    out = out.select(
        "year", "line",
        money(F.coalesce("consolidated", zero)).alias("consolidated"),
        money(F.coalesce("branches_sum", zero)).alias("branches_sum"),
    ).withColumn("difference", money(F.col("consolidated") - F.col("branches_sum")))
    return out.filter(F.abs(F.col("difference")) > tolerance)


# ------------------------------------------------------------- balance positions

def cumulative_prefix_balances(
    postings: DataFrame,
    prefixes: Iterable[str],
    plan: str = DEFAULT_PLAN,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """debit - credit of codes starting with each prefix, cumulated to each year end.

    Returns one row per year and branch (every pair of a year with postings, or
    one asked for, and a branch with postings) with one column ``B_<prefix>`` per prefix.  The
    cumulative window runs over the aggregated (branch, year) rows only.
    """
    prefixes = list(dict.fromkeys(prefixes))
    p = unique_postings(postings, AMOUNT_COLUMNS).filter(F.col("plan_id") == plan)
    debit, credit = _dc(p)
    p = p.withColumn("year", F.year("entry_date")).withColumn("_net", debit - credit)
    aggs = [
        F.sum(F.when(F.col("account_id").startswith(x), F.col("_net")).otherwise(F.lit(0))).alias(f"B_{x}")
        for x in prefixes
    ]
    yearly = p.groupBy("branch_id", "year").agg(*aggs)
    ends = p.select("year").distinct()
    if years is not None:
        ends = ends.union(p.sparkSession.createDataFrame([(int(y),) for y in years], "year int"))
    grid = attach_values(p.select("branch_id").distinct(), ends, "year")
    full = join_keys_null_safe(grid, yearly, ["branch_id", "year"], "left")
    w = Window.partitionBy("branch_id").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = [F.sum(F.coalesce(F.col(f"B_{x}"), F.lit(0))).over(w).alias(f"B_{x}") for x in prefixes]
    result = full.select("branch_id", "year", *cum)
    if years is not None:
        result = result.filter(F.col("year").isin([int(y) for y in years]))
    return result


def balance_sheet(postings: DataFrame, plan: str = DEFAULT_PLAN, years: Sequence[int] | None = None) -> DataFrame:
    """Cumulative balances by class group at each year end, with an asset/liability gap flag."""
    b = cumulative_prefix_balances(postings, ["1", "21", "22", "23", "3", "4"], plan, years)
    assets = F.col("B_1")
    liabilities = -(F.col("B_21") + F.col("B_22"))
    equity = -F.col("B_23")
    result = -(F.col("B_3") + F.col("B_4"))
    out = b.select(
        F.col("year").cast("int").alias("year"), "branch_id",
        money(assets).alias("assets"), money(liabilities).alias("liabilities"),
        money(equity).alias("equity"), money(result).alias("result"),
    )
    gap = F.col("assets") - F.col("liabilities") - F.col("equity") - F.col("result")
    return out.withColumn("gap", money(gap)).withColumn(
        "flag", F.abs(F.col("gap")) > F.abs(F.col("assets")) * F.lit(0.02)
    )


RATIO_NAMES = (
    "gross_margin", "ebitda_margin", "net_margin", "current", "cash", "quick", "general",
    "debt_equity", "debt_assets", "loans_ebitda", "return_assets", "return_equity",
)


def financial_ratios(postings: DataFrame, plan: str = DEFAULT_PLAN) -> DataFrame:
    """Margins, liquidity, leverage and returns per year and branch."""
    stmt = income_statement(postings, plan).groupBy("year", "branch_id").pivot(
        "line", list(STATEMENT_LINES)
    ).agg(F.first("value"))
    bal = cumulative_prefix_balances(
        postings, ["1", "2", "11", "111", "115", "12", "121", "21", "22", "23", "211104"], plan
    )
    j = join_keys_null_safe(stmt, bal, ["year", "branch_id"], "left")
    B = lambda x: F.coalesce(F.col(f"B_{x}"), F.lit(0))
    L = lambda x: -B(x)
    nr = F.col("net_revenue")
    defs = {
        "gross_margin": (F.col("gross_profit"), nr),
        "ebitda_margin": (F.col("ebitda"), nr),
        "net_margin": (F.col("net_result"), nr),
        "current": (B("11"), L("21")),
        "cash": (B("111"), L("21")),
        "quick": (B("11") - B("115"), L("21")),
        "general": (B("11") + B("121"), L("21") + L("22")),
        "debt_equity": (L("21") + L("22"), L("23")),
        "debt_assets": (L("21") + L("22"), B("1")),
        "loans_ebitda": (L("211104"), F.col("ebitda")),
        "return_assets": (F.col("net_result"), B("1")),
        "return_equity": (F.col("net_result"), L("23")),
    }
    pairs = F.array(*[F.struct(F.lit(k).alias("ratio"), ratio(n, d, 4, 38).alias("value")) for k, (n, d) in defs.items()])
    return j.select("year", "branch_id", F.explode(pairs).alias("_r")).select(
        "year", "branch_id", "_r.ratio", "_r.value"
    )


def statement_trends(statement: DataFrame) -> DataFrame:
    """Year-on-year change and share of net revenue for each subtotal line."""
    s = statement.filter(F.col("subtotal"))
    w = Window.partitionBy("branch_id", "line").orderBy("year")
    prev = F.lag("value").over(w)
    nr = statement.filter(F.col("line") == "net_revenue").select("year", "branch_id", F.col("value").alias("_nr"))
    s = join_keys_null_safe(s.withColumn("_prev", prev), nr, ["year", "branch_id"], "left")
    change = F.when(F.col("_prev").isNull() | (F.col("_prev") == 0), None).otherwise(
        ratio(F.col("value") - F.col("_prev"), F.abs("_prev"))
    )
    share = F.when(F.col("_nr").isNull() | (F.col("_nr") == 0), None).otherwise(
        ratio(F.col("value"), F.col("_nr"))
    )
    return s.select(
        "year", "branch_id", "line", "value",
        change.cast("decimal(38,4)").alias("change"), share.cast("decimal(38,4)").alias("share"),
    )


def branch_comparison(statement: DataFrame) -> DataFrame:
    """Consolidated subtotal lines as the sum of branches, with each branch's share."""
    s = statement.filter(F.col("subtotal")).select("year", "line", "branch_id", "value")
    cons = s.groupBy("year", "line").agg(F.sum("value").alias("_cons"))
    rows = s.join(cons, ["year", "line"]).select(
        "year", "line", "branch_id", "value",
        F.when(F.col("_cons") == 0, None).otherwise(ratio(F.col("value"), F.col("_cons"))).alias("share"),
    )
    total = cons.select(
        "year", "line", F.lit("ALL").alias("branch_id"), money("_cons").alias("value"),
        F.when(F.col("_cons") == 0, None).otherwise(F.lit(1)).alias("share"),
    )
    return rows.unionByName(total).select(
        "year", "line", "branch_id", money("value").alias("value"), F.col("share").cast("decimal(38,4)").alias("share")
    )


def roll_forward(postings: DataFrame, plan: str = DEFAULT_PLAN) -> DataFrame:
    """Opening, debit, credit, movement and closing per branch, year and posted account.

    Balance-sheet classes (codes starting 1 or 2) carry their closing into the
    next year; classes 2 and 3 are shown negated.  The year grid is built per
    (branch, account) pair from the global first and last posting years, and the
    carry is a window over that pair's years only.
    """
    p = unique_postings(postings, AMOUNT_COLUMNS).filter(F.col("plan_id") == plan)
    debit, credit = _dc(p)
    p = p.withColumn("year", F.year("entry_date"))
    yearly = p.groupBy("branch_id", "account_id", "year").agg(F.sum(debit).alias("debit"), F.sum(credit).alias("credit"))
    years = p.agg(F.sequence(F.min("year"), F.max("year")).alias("_years")).scalar()
    pairs = yearly.select("branch_id", "account_id").distinct()
    grid = pairs.select("branch_id", "account_id", F.explode(years).alias("year"))
    g = join_keys_null_safe(grid, yearly, ["branch_id", "account_id", "year"], "left")
    zero = F.lit(0)
    g = g.withColumn("debit", F.coalesce("debit", zero)).withColumn("credit", F.coalesce("credit", zero))
    g = g.withColumn("movement", F.col("debit") - F.col("credit"))
    carries = F.substring("account_id", 1, 1).isin("1", "2")
    w = Window.partitionBy("branch_id", "account_id").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    g = g.withColumn("opening", F.when(carries, F.coalesce(F.sum("movement").over(w), zero)).otherwise(zero))
    g = g.withColumn("closing", F.col("opening") + F.col("movement"))
    neg = F.substring("account_id", 1, 1).isin("2", "3")
    sign = lambda c: F.when(neg, -F.col(c)).otherwise(F.col(c))
    out = g.select(
        "branch_id", F.col("year").cast("int").alias("year"), "account_id",
        money(sign("opening")).alias("opening"), money("debit").alias("debit"), money("credit").alias("credit"),
        money(sign("movement")).alias("movement"), money(sign("closing")).alias("closing"),
    )
    small = lambda c: F.abs(F.col(c)) < 0.005
    return out.filter(~(small("opening") & small("debit") & small("credit") & small("closing")))


def entry_branch_fill(entries: DataFrame, postings: DataFrame) -> DataFrame:
    """Every journal entry with a branch: its own, else the smallest among its postings."""
    own = entries.select("entry_id", blank_to_null("branch_id").alias("_own"))
    smallest = postings.filter(F.col("branch_id").isNotNull()).groupBy("entry_id").agg(
        F.min("branch_id").alias("_post")
    )
    j = own.join(smallest, "entry_id", "left")
    return j.select(
        "entry_id",
        F.coalesce("_own", "_post").alias("branch_id"),
        F.when(F.col("_own").isNotNull(), "entry").when(F.col("_post").isNotNull(), "postings").otherwise("none").alias("source"),
    )
