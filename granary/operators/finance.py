"""Receivables, payables and cash: open balances at a date and the reports on them.

The central operator is :func:`installment_balances`, which computes for every
installment the open balance at ``as_of`` in the contract's unit (currency, or
sacks of soy or corn, or dollars for indexed contracts), signs it by the nature
of its document type and converts it at the quote in force at ``as_of``.

Plan shape: settlements are reduced to their latest version per
``settlement_id`` (partial window group limit, then one shuffle), joined once to
the installment attributes they need, aggregated per ``installment_id`` and
joined back; the quote tables are small fixed dimensions that Spark broadcasts
by its size threshold.  No operator collects to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.functions import bucket, latest_per_key, lit_date, money, period_start, rate, ratio
from granary.functions.columns import attach_one_row, converted_money, with_position

DEFAULT_AS_OF = "2026-06-20"
# Document types of credit nature: their balances are negative.
CREDIT_TYPES = ("NCC", "ADT")
# Memo markers of installments sold to a receivables fund.
FUND_MARKERS = ("FIDC", "FIDIC")


# --------------------------------------------------------------------------- quotes

def exact_quotes(quotes: DataFrame) -> DataFrame:
    """Usable quotes per (branch_id, index_id, quote_date): repeated rows once, zeros dropped."""
    return (
        quotes.select("branch_id", "index_id", "quote_date", "value")
        .filter(F.col("value") > 0)
        .dropDuplicates(["branch_id", "index_id", "quote_date"])
    )


def quote_as_of(quotes: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Quote in force at ``as_of`` per branch and index.

    The latest positive quote on or before the date, else the earliest positive
    one after it, else 1 (with a null ``quote_date``).  One aggregate over the
    quote table replaces a per-row ordered lookup.
    """
    d = lit_date(as_of)
    positive = F.col("value") > 0
    before = positive & (F.col("quote_date") <= d)
    after = positive & (F.col("quote_date") > d)
    agg = quotes.groupBy("branch_id", "index_id").agg(
        F.max_by(F.col("value"), F.when(before, F.col("quote_date"))).alias("_bv"),
        F.max(F.when(before, F.col("quote_date"))).alias("_bd"),
        F.min_by(F.col("value"), F.when(after, F.col("quote_date"))).alias("_av"),
        F.min(F.when(after, F.col("quote_date"))).alias("_ad"),
    )
    return agg.select(
        "branch_id",
        "index_id",
        F.coalesce("_bv", "_av", F.lit(1)).cast("decimal(21,9)").alias("quote"),
        F.when(F.col("_bd").isNotNull(), F.col("_bd")).otherwise(F.col("_ad")).alias("quote_date"),
    )


# ---------------------------------------------------------------------- settlements

def latest_settlements(settlements: DataFrame) -> DataFrame:
    """The current version of each settlement: the row with the greatest ``changed_at``."""
    return latest_per_key(settlements, ["settlement_id"], [F.col("changed_at").desc()])


def _charges(df: DataFrame) -> Column:
    return (
        F.coalesce(F.col("fine"), F.lit(0))
        + F.coalesce(F.col("interest"), F.lit(0))
        + F.coalesce(F.col("surcharge"), F.lit(0))
    )


def counted_settlements(settlements: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Latest-version normal settlements paid on or before ``as_of``."""
    return latest_settlements(settlements).filter(
        (F.col("status") == "N") & (F.col("paid_date") <= lit_date(as_of))
    )


def settlement_totals(settlements: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per installment, normal settlements up to ``as_of``: count, dates and money."""
    s = counted_settlements(settlements, as_of)
    agg = s.groupBy("installment_id").agg(
        F.count(F.lit(1)).alias("settlements"),
        F.min("paid_date").alias("first_paid"),
        F.max("paid_date").alias("last_paid"),
        F.sum("principal").alias("principal"),
        F.sum(_charges(s)).alias("charges"),
        F.sum(F.coalesce(F.col("discount"), F.lit(0))).alias("discount"),
    )
    return agg.select(
        "installment_id",
        "settlements",
        "first_paid",
        "last_paid",
        F.col("principal").cast("decimal(38,2)").alias("principal"),
        F.col("charges").cast("decimal(38,2)").alias("charges"),
        F.col("discount").cast("decimal(38,2)").alias("discount"),
        (F.col("principal") + F.col("charges") - F.col("discount")).cast("decimal(38,2)").alias("net"),
    )


# ------------------------------------------------------------------------- balances

def quote_branch(side_col: Column | None = None) -> Column:
    """Branch whose quotes value an installment: the quote branch for receivables, its own for payables."""
    side = F.col("side") if side_col is None else side_col
    return F.when(side == "AR", F.col("quote_branch_id")).otherwise(F.col("branch_id"))


def installment_balances(
    installments: DataFrame,
    settlements: DataFrame,
    quotes: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    sides: Sequence[str] = ("AR", "AP"),
    credit_types: Sequence[str] = CREDIT_TYPES,
    regroupings: DataFrame | None = None,
    tolerances: DataFrame | None = None,
    exclusions: DataFrame | None = None,
) -> DataFrame:
    """Open balance of every installment issued by ``as_of``.

    Returns every installment column plus ``qbranch``, ``origin_quote``,
    ``settled`` (principal paid, in currency; null if none), ``face`` and
    ``paid`` (contract units, scale 9), ``moved``, ``balance`` (signed, 2
    decimals), ``quote`` (in force at ``as_of``, 1 when unindexed),
    ``converted`` and ``missing_quote``; with exclusions also ``excluded``, with
    tolerances also ``written_off``.

    Rules, per installment:

    1. face = amount, divided by the quote on the exact origin date if indexed.
    2. paid = normal latest-version settlements paid by ``as_of``, each divided by
       the quote of its own quote date if indexed; one without a usable quote is
       left out and flags ``missing_quote``.  Charges never count.
    3. moved = regroupings effective by ``as_of`` (receivables divide by the
       origin quote, payables by the regrouping's own quote).
    4. gross = face - paid - moved, rounded to cents when unindexed and something
       was paid.  Payables: when nothing was paid, or paid + moved is 0, gross = face.
    5. Payables excluded by ``as_of`` are 0.
    6. With a branch tolerance: 0 when gross is within it and the branch has no
       cut-off, or the last settlement (any status) precedes it, or there is none
       and the issue date precedes it.  Values under 0.005 round to cents.
    7. balance = round(gross, 2), negated for credit types; converted =
       round(balance * quote, 2).
    """
    d = lit_date(as_of)
    inst = installments.filter(F.col("side").isin(list(sides)) & (F.col("issue_date") <= d))
    inst = inst.withColumn("qbranch", quote_branch())
    q = exact_quotes(quotes)

    origin = q.select(
        F.col("branch_id").alias("qbranch"),
        "index_id",
        "quote_date",
        F.col("value").alias("origin_quote"),
    )
    inst = inst.join(origin, ["qbranch", "index_id", "quote_date"], "left")

    keys = inst.select("installment_id", "qbranch", F.col("index_id").alias("_idx"))
    settled = (
        counted_settlements(settlements, as_of)
        .select("installment_id", F.col("quote_date").alias("_sqd"), "principal")
        .join(keys, "installment_id")
        .join(
            q.select(
                F.col("branch_id").alias("qbranch"),
                F.col("index_id").alias("_idx"),
                F.col("quote_date").alias("_sqd"),
                F.col("value").alias("_sq"),
            ),
            ["qbranch", "_idx", "_sqd"],
            "left",
        )
        .withColumn(
            "_units",
            F.when(F.col("_idx").isNull(), F.col("principal")).otherwise(
                F.try_divide(F.col("principal"), F.col("_sq"))
            ),
        )
        .groupBy("installment_id")
        .agg(
            F.sum("_units").alias("_paid"),
            F.sum("principal").alias("settled"),
            F.max(F.col("_units").isNull()).alias("missing_quote"),
        )
    )
    inst = inst.join(settled, "installment_id", "left")

    indexed = F.col("index_id").isNotNull()
    face = F.when(indexed, F.try_divide(F.col("amount"), F.col("origin_quote"))).otherwise(F.col("amount"))
    inst = inst.withColumn("face", face.cast("decimal(38,9)")).withColumn(
        "paid", F.col("_paid").cast("decimal(38,9)")
    )

    if regroupings is not None:
        moved = _regrouped(regroupings, q, as_of)
        inst = inst.join(moved, "installment_id", "left").withColumn(
            "moved",
            F.when(
                F.col("side") == "AR",
                F.when(indexed, F.try_divide(F.col("_moved_ar"), F.col("origin_quote"))).otherwise(
                    F.col("_moved_ar")
                ),
            ).otherwise(F.col("_moved_ap")),
        ).withColumn("moved", F.coalesce(F.col("moved").cast("decimal(38,9)"), F.lit(0).cast("decimal(38,9)")))
        inst = inst.drop("_moved_ar", "_moved_ap")
    else:
        inst = inst.withColumn("moved", F.lit(0).cast("decimal(38,9)"))

    paid0 = F.coalesce(F.col("paid"), F.lit(0))
    raw_gross = F.col("face") - paid0 - F.col("moved")
    gross = F.when(~indexed & F.col("paid").isNotNull(), F.round(raw_gross, 2)).otherwise(raw_gross)
    payable_full = (F.col("side") == "AP") & (
        F.col("paid").isNull() | ((F.col("paid") + F.col("moved")) == 0)
    )
    gross = F.when(payable_full, F.col("face")).otherwise(gross)
    inst = inst.withColumn("_gross", gross.cast("decimal(38,9)"))

    value = F.col("_gross")
    if exclusions is not None:
        ex = (
            exclusions.filter(F.col("effective_date") <= d)
            .select("installment_id")
            .distinct()
            .withColumn("_excluded", F.lit(True))
        )
        inst = inst.join(ex, "installment_id", "left")
        excluded = (F.col("side") == "AP") & F.col("_excluded").isNotNull()
        inst = inst.withColumn("excluded", excluded)
        value = F.when(excluded, F.lit(0)).otherwise(value)
    if tolerances is not None:
        last_any = (
            latest_settlements(settlements)
            .filter(F.col("paid_date") <= d)
            .groupBy("installment_id")
            .agg(F.max("paid_date").alias("_last_any"))
        )
        tol = tolerances.select(
            "branch_id", F.col("cutoff_date").alias("_cutoff"), F.col("tolerance").alias("_tol")
        )
        inst = inst.join(last_any, "installment_id", "left").join(tol, "branch_id", "left")
        cutoff_ok = (
            F.col("_cutoff").isNull()
            | (F.col("_last_any") < F.col("_cutoff"))
            | (F.col("_last_any").isNull() & (F.col("issue_date") < F.col("_cutoff")))
        )
        write_off = F.col("_tol").isNotNull() & (F.col("_gross") <= F.col("_tol")) & cutoff_ok
        inst = inst.withColumn("written_off", F.coalesce(write_off, F.lit(False)))
        value = F.when(write_off, F.lit(0)).when(value < 0.005, F.round(value, 2)).otherwise(value)

    credit = F.col("doc_type").isin(list(credit_types))
    balance = F.round(value, 2)
    balance = F.when(credit, -balance).otherwise(balance).cast("decimal(38,2)")

    qa = quote_as_of(quotes, as_of).select(
        F.col("branch_id").alias("qbranch"), "index_id", F.col("quote").alias("_qa")
    )
    inst = inst.withColumn("balance", balance).join(qa, ["qbranch", "index_id"], "left")
    quote = F.when(indexed, F.coalesce(F.col("_qa"), F.lit(1))).otherwise(F.lit(1)).cast("decimal(21,9)")
    inst = inst.withColumn("quote", quote).withColumn(
        "converted", converted_money(F.col("balance"), F.col("quote"))
    )
    inst = inst.withColumn("missing_quote", F.coalesce(F.col("missing_quote") & indexed, F.lit(False)))
    return inst.drop("_paid", "_gross", "_qa", "_excluded", "_last_any", "_cutoff", "_tol")


def _regrouped(regroupings: DataFrame, q: DataFrame, as_of: str) -> DataFrame:
    """Regrouped amounts per installment effective by ``as_of``.

    ``_moved_ar`` is in currency (receivables divide it by the origin quote
    later); ``_moved_ap`` is already in units, each regrouping divided by its own
    quote when indexed.
    """
    r = regroupings.filter(F.col("effective_date") <= lit_date(as_of))
    rq = q.select(
        F.col("branch_id").alias("quote_branch_id"),
        "index_id",
        "quote_date",
        F.col("value").alias("_rq"),
    )
    r = r.join(rq, ["quote_branch_id", "index_id", "quote_date"], "left")
    own_units = F.when(F.col("index_id").isNull(), F.col("amount")).otherwise(
        F.try_divide(F.col("amount"), F.col("_rq"))
    )
    return r.groupBy("installment_id").agg(
        F.sum(F.coalesce(F.col("amount"), F.lit(0))).alias("_moved_ar"),
        F.sum(own_units).alias("_moved_ap"),
    )


BALANCE_COLUMNS = (
    "installment_id", "title_id", "branch_id", "partner_id", "doc_type", "due_date", "index_id",
    "face", "paid", "balance", "quote", "converted", "missing_quote",
)


def side_balance(
    installments: DataFrame,
    settlements: DataFrame,
    quotes: DataFrame,
    side: str,
    as_of: str = DEFAULT_AS_OF,
    credit_types: Sequence[str] = CREDIT_TYPES,
) -> DataFrame:
    """Receivable (``AR``) or payable (``AP``) balances with the published columns."""
    b = installment_balances(installments, settlements, quotes, as_of, (side,), credit_types)
    return b.select(*BALANCE_COLUMNS)


def is_open(credit_types: Sequence[str] = CREDIT_TYPES) -> Column:
    """Open in the direction of its nature; receivables must also be active."""
    credit = F.col("doc_type").isin(list(credit_types))
    directed = F.when(credit, F.col("balance") < -0.01).otherwise(F.col("balance") > 0.01)
    active = (F.col("side") != "AR") | (F.col("status") == "A")
    return F.coalesce(directed & active, F.lit(False))


def open_detail(
    installments: DataFrame,
    settlements: DataFrame,
    quotes: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    sides: Sequence[str] = ("AR", "AP"),
    credit_types: Sequence[str] = CREDIT_TYPES,
) -> DataFrame:
    """Open installments with every balance column (used by the open-item reports)."""
    b = installment_balances(installments, settlements, quotes, as_of, sides, credit_types)
    return b.filter(is_open(credit_types))


OPEN_ITEM_COLUMNS = (
    "installment_id", "side", "title_id", "branch_id", "partner_id", "doc_type", "issue_date",
    "due_date", "index_id", "balance", "converted",
)


def open_items(installments, settlements, quotes, as_of=DEFAULT_AS_OF, credit_types=CREDIT_TYPES):
    """Installments still open at ``as_of`` on either side."""
    return open_detail(installments, settlements, quotes, as_of, ("AR", "AP"), credit_types).select(
        *OPEN_ITEM_COLUMNS
    )


# --------------------------------------------------------------------------- aging

RECEIVABLE_EDGES = (30, 60, 90, 120, 180, 360)
RECEIVABLE_LABELS = ("1-30", "31-60", "61-90", "91-120", "121-180", "181-360")
PAYABLE_OVERDUE_EDGES = (30, 90)
PAYABLE_OVERDUE_LABELS = ("1-30", "31-90")
PAYABLE_FUTURE_EDGES = (7, 30, 60, 90)
PAYABLE_FUTURE_LABELS = ("next 1-7", "next 8-30", "next 31-60", "next 61-90")
CASH_OVERDUE_EDGES = (30, 60, 90, 180, 360)
CASH_OVERDUE_LABELS = ("overdue 1-30", "overdue 31-60", "overdue 61-90", "overdue 91-180", "overdue 181-360")
CASH_FUTURE_EDGES = (30, 60, 90, 120, 180, 360)
CASH_FUTURE_LABELS = ("next 0-30", "next 31-60", "next 61-90", "next 91-120", "next 121-180", "next 181-360")
CASH_BUCKETS = CASH_OVERDUE_LABELS + ("overdue over 360",) + CASH_FUTURE_LABELS + ("next over 360",)


def receivable_bucket(days: Column, balance: Column, due: Column) -> Column:
    late = bucket(days, RECEIVABLE_EDGES, RECEIVABLE_LABELS, "over 360")
    ahead = bucket(-days, RECEIVABLE_EDGES, tuple("next " + x for x in RECEIVABLE_LABELS), "next over 360")
    return (
        F.when(balance < -0.01, "open credit")
        .when(due.isNull(), "unclassified")
        .when(days == 0, "due today")
        .when(days > 0, late)
        .otherwise(ahead)
    )


def payable_bucket(days: Column, balance: Column, due: Column) -> Column:
    late = bucket(days, PAYABLE_OVERDUE_EDGES, PAYABLE_OVERDUE_LABELS, "over 90")
    ahead = bucket(-days, PAYABLE_FUTURE_EDGES, PAYABLE_FUTURE_LABELS, "next over 90")
    return (
        F.when(F.abs(balance) <= 0.01, "settled")
        .when(due.isNull(), "unclassified")
        .when(days == 0, "due today")
        .when(days > 0, late)
        .otherwise(ahead)
    )


def cash_bucket(days_to_due: Column) -> Column:
    overdue = bucket(-days_to_due, CASH_OVERDUE_EDGES, CASH_OVERDUE_LABELS, "overdue over 360")
    ahead = bucket(days_to_due, CASH_FUTURE_EDGES, CASH_FUTURE_LABELS, "next over 360")
    return F.when(days_to_due < 0, overdue).otherwise(ahead)


def _days_late(as_of: str) -> Column:
    return F.datediff(lit_date(as_of), F.col("due_date")).cast("int")


def receivable_aging(open_rows: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Receivable scheme over open receivable rows: days late, status and bucket."""
    r = open_rows.filter(F.col("side") == "AR").withColumn("days", _days_late(as_of))
    return r.withColumn(
        "status",
        F.when(F.col("due_date").isNull(), None).when(F.col("days") > 0, "overdue").otherwise("due"),
    ).withColumn("bucket", receivable_bucket(F.col("days"), F.col("balance"), F.col("due_date")))


def payable_aging(balances: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Payable scheme over payable balance rows with a balance."""
    r = balances.filter((F.col("side") == "AP") & F.col("balance").isNotNull())
    r = r.withColumn("days", _days_late(as_of))
    return r.withColumn("bucket", payable_bucket(F.col("days"), F.col("balance"), F.col("due_date")))


def unit_of(index_col: str = "index_id") -> Column:
    """Unit of a balance: its index, or BRL when unindexed."""
    return F.coalesce(F.col(index_col), F.lit("BRL"))


def aging_summary(aged: DataFrame) -> DataFrame:
    """Installments, titles and balance per bucket and unit."""
    return (
        aged.withColumn("unit", unit_of())
        .groupBy("bucket", "unit")
        .agg(
            F.count(F.lit(1)).alias("installments"),
            F.countDistinct("title_id").alias("titles"),
            F.sum("balance").cast("decimal(38,2)").alias("balance"),
            F.sum("converted").cast("decimal(38,2)").alias("converted"),
        )
    )


def fund_flag(markers: Sequence[str] = FUND_MARKERS) -> Column:
    memo = F.upper(F.col("memo"))
    cond = None
    for m in markers:
        c = memo.contains(m.upper())
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def _level(gid: Column, names: dict[int, str]) -> Column:
    expr = None
    for k, v in names.items():
        expr = F.when(gid == k, v) if expr is None else expr.when(gid == k, v)
    return expr


def receivables_summary(open_rows: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open receivables per branch, customer and unit; per unit; in total.

    One grouping-sets aggregate: partial aggregation runs before the single
    shuffle, so a dominant customer does not create a hot task.
    """
    d = lit_date(as_of)
    r = open_rows.filter(F.col("side") == "AR").withColumn("unit", unit_of())
    r = r.withColumn("_fund", fund_flag())
    conv = F.col("converted")
    overdue = F.col("due_date") < d
    g = r.groupingSets(
        [["branch_id", "partner_id", "unit"], ["unit"], []], "branch_id", "partner_id", "unit"
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("installments"),
        F.sum(conv).alias("open"),
        F.sum(F.when(overdue, conv)).alias("_overdue"),
        F.sum(F.when(F.col("due_date").between(d, F.date_add(d, 7)), conv)).alias("_n7"),
        F.sum(F.when(F.col("due_date").between(d, F.date_add(d, 30)), conv)).alias("_n30"),
        F.max(F.when(overdue, F.datediff(d, F.col("due_date")))).alias("worst_delay"),
        F.sum(F.when(F.col("_fund"), conv)).alias("_fund_open"),
    )
    zero = F.lit(0)
    return g.select(
        _level(F.col("_gid"), {0: "detail", 6: "unit", 7: "total"}).alias("level"),
        "branch_id",
        "partner_id",
        "unit",
        "installments",
        money("open").alias("open"),
        money(F.coalesce("_overdue", zero)).alias("overdue"),
        money(F.coalesce("_n7", zero)).alias("next_7"),
        money(F.coalesce("_n30", zero)).alias("next_30"),
        F.col("worst_delay").cast("int").alias("worst_delay"),
        ratio(F.coalesce("_fund_open", zero), F.col("open"), 4, 10).alias("fund_share"),
    )


def value_at_origin(open_rows: DataFrame) -> DataFrame:
    """Currency value of open indexed receivables at their origin quote, per index."""
    r = open_rows.filter(
        (F.col("side") == "AR") & F.col("index_id").isNotNull() & F.col("balance").isNotNull()
    ).withColumn("_ov", converted_money(F.col("balance"), F.col("origin_quote")))
    return r.groupBy("index_id").agg(
        F.count(F.lit(1)).alias("installments"),
        F.sum("balance").cast("decimal(38,2)").alias("units"),
        F.sum("_ov").cast("decimal(38,2)").alias("origin_value"),
        F.sum("converted").cast("decimal(38,2)").alias("converted"),
    )


def payables_summary(
    open_rows: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    credit_types: Sequence[str] = CREDIT_TYPES,
) -> DataFrame:
    """Open payables per branch and supplier and in total."""
    d = lit_date(as_of)
    r = open_rows.filter(F.col("side") == "AP")
    conv = F.col("converted")
    overdue = (F.col("due_date") < d) & ~F.col("doc_type").isin(list(credit_types))
    g = r.groupingSets([["branch_id", "partner_id"], []], "branch_id", "partner_id").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("installments"),
        F.sum(F.coalesce("settled", F.lit(0))).alias("paid"),
        F.sum(conv).alias("open"),
        F.sum(F.when(overdue, conv)).alias("_overdue"),
        F.sum(F.when(F.col("due_date").between(d, F.date_add(d, 7)), conv)).alias("_n7"),
        F.sum(F.when(F.col("due_date").between(d, F.date_add(d, 30)), conv)).alias("_n30"),
        F.max_by(
            F.col("installment_id"),
            F.when(overdue, F.struct(conv.alias("c"), (-F.col("installment_id")).alias("i"))),
        ).alias("largest_overdue_id"),
    )
    zero = F.lit(0)
    return g.select(
        _level(F.col("_gid"), {0: "detail", 3: "total"}).alias("level"),
        "branch_id",
        "partner_id",
        "installments",
        money("paid").alias("paid"),
        money("open").alias("open"),
        money(F.coalesce("_overdue", zero)).alias("overdue"),
        money(F.coalesce("_n7", zero)).alias("next_7"),
        money(F.coalesce("_n30", zero)).alias("next_30"),
        "largest_overdue_id",
    )


def title_rollup(
    installments: DataFrame,
    settlements: DataFrame,
    quotes: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    credit_types: Sequence[str] = CREDIT_TYPES,
) -> DataFrame:
    """Per unindexed title: signed face, settled, open, residual and state."""
    d = lit_date(as_of)
    titles = installments.groupBy("side", "title_id").agg(
        F.bool_and(F.col("index_id").isNull() & (F.col("issue_date") <= d)).alias("_ok")
    ).filter("_ok").drop("_ok")
    b = installment_balances(installments, settlements, quotes, as_of, ("AR", "AP"), credit_types)
    b = b.join(titles, ["side", "title_id"], "left_semi")
    credit = F.col("doc_type").isin(list(credit_types))
    g = b.groupBy("side", "title_id").agg(
        F.count(F.lit(1)).alias("installments"),
        F.sum(F.when(credit, -F.col("amount")).otherwise(F.col("amount"))).alias("face"),
        F.sum(F.coalesce("settled", F.lit(0))).alias("settled"),
        F.sum("balance").alias("open"),
    )
    g = g.select(
        "side",
        "title_id",
        "installments",
        money("face").alias("face"),
        money("settled").alias("settled"),
        money("open").alias("open"),
    )
    return g.withColumn("residual", money(F.col("face") - F.col("settled") - F.col("open"))).withColumn(
        "state",
        F.when(F.abs(F.col("open")) <= 0.01, "settled").when(F.col("settled") == 0, "open").otherwise("partial"),
    )


def installment_schedule(
    installments: DataFrame,
    side: str | None = None,
    due_from: str | None = None,
    due_to: str | None = None,
    branch_id: str | None = None,
    partner_id: str | None = None,
    status: str | None = None,
    page: int | None = None,
    page_size: int = 1000,
) -> DataFrame:
    """Installments of one side or both in one global order by due date, with a position.

    With ``page`` (from 1) only the rows at positions of that page are kept.
    """
    r = installments
    if side:
        r = r.filter(F.col("side") == side)
    if due_from:
        r = r.filter(F.col("due_date") >= lit_date(due_from))
    if due_to:
        r = r.filter(F.col("due_date") <= lit_date(due_to))
    if branch_id:
        r = r.filter(F.col("branch_id") == branch_id)
    if partner_id:
        r = r.filter(F.col("partner_id") == partner_id)
    if status:
        r = r.filter(F.col("status") == status.strip())
    r = r.select(
        "installment_id", "side", "title_id", "number", "branch_id", "partner_id", "doc_type",
        "issue_date", "due_date", "amount", "status",
    )
    order = [F.col("due_date").asc_nulls_last(), F.col("side").asc(), F.col("installment_id").asc()]
    out = with_position(r, order, "position")
    if page is not None:
        first = (page - 1) * page_size
        out = out.filter((F.col("position") > first) & (F.col("position") <= first + page_size))
    return out


def finance_facts(
    installments: DataFrame,
    settlements: DataFrame,
    quotes: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    credit_types: Sequence[str] = CREDIT_TYPES,
) -> DataFrame:
    """Both sides in one flat fact table with paid amount, balance and state."""
    b = installment_balances(installments, settlements, quotes, as_of, ("AR", "AP"), credit_types)
    b = b.withColumn("paid", F.coalesce(F.col("settled"), F.lit(0)).cast("decimal(38,2)"))
    state = (
        F.when((F.col("side") == "AR") & (F.col("status") == "C"), "cancelled")
        .when(F.abs(F.col("balance")) <= 0.01, "settled")
        .when(F.col("paid") > 0, "partial")
        .otherwise("open")
    )
    return b.withColumn("state", state).select(
        "installment_id", "side", "branch_id", "partner_id", "issue_date", "due_date", "amount",
        "paid", "balance", "converted", "state",
    )


def customer_exposure(open_rows: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per customer: open receivables, overdue and not yet due parts, oldest due date."""
    d = lit_date(as_of)
    r = open_rows.filter(F.col("side") == "AR")
    g = r.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("installments"),
        F.sum("converted").alias("open"),
        F.sum(F.when(F.col("due_date") < d, F.col("converted"))).alias("_overdue"),
        F.min("due_date").alias("oldest_due"),
    )
    overdue = F.coalesce(F.col("_overdue"), F.lit(0))
    return g.select(
        "partner_id",
        "installments",
        money("open").alias("open"),
        money(overdue).alias("overdue"),
        money(F.col("open") - overdue).alias("not_due"),
        "oldest_due",
    )


def top_exposures(open_rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest converted open receivables and their share.

    One aggregation yields the per-customer totals and the grand total
    (grouping sets), and one distributed top-k keeps the grand-total row
    together with the ``k`` largest customers, so the open items are read once.
    The share and rank are then computed over those ``k + 1`` rows.
    """
    g = open_rows.filter(F.col("side") == "AR").groupingSets([["partner_id"], []], "partner_id").agg(
        F.grouping_id().alias("_gid"), F.sum("converted").alias("open")
    )
    top = g.orderBy(F.col("_gid").desc(), F.col("open").desc(), F.col("partner_id").asc()).limit(k + 1)
    everything = Window.partitionBy()
    top = top.withColumn("_total", F.max(F.when(F.col("_gid") == 1, F.col("open"))).over(everything))
    top = top.filter(F.col("_gid") == 0)
    w = F.row_number().over(_rank_window())
    return top.select(
        w.cast("int").alias("rank"),
        "partner_id",
        money("open").alias("open"),
        ratio(F.col("open"), F.col("_total"), 4, 10).alias("share"),
    )


def _rank_window():
    return Window.orderBy(F.col("open").desc(), F.col("partner_id").asc())


def receivables_report(
    open_rows: DataFrame,
    invoices: DataFrame,
    partners: DataFrame,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """One row per open receivable with seller fallback, fund flag and face-value open amount."""
    r = open_rows.filter(F.col("side") == "AR")
    inv = invoices.select("invoice_id", F.col("seller_id").alias("_inv_seller"))
    names = partners.select("partner_id", F.trim("legal_name").alias("customer_name")).dropDuplicates(
        ["partner_id"]
    )
    r = r.join(inv, "invoice_id", "left").join(names, "partner_id", "left")
    face_open = F.when(F.col("index_id").isNull(), F.col("converted")).otherwise(
        converted_money(F.col("balance"), F.col("origin_quote"))
    )
    return r.select(
        "installment_id",
        "title_id",
        "branch_id",
        "partner_id",
        "customer_name",
        F.coalesce(F.col("seller_id"), F.col("_inv_seller")).alias("seller_id"),
        fund_flag().alias("fund"),
        "due_date",
        _days_late(as_of).alias("days_late"),
        "index_id",
        "balance",
        "converted",
        face_open.cast("decimal(38,2)").alias("face_open"),
    )


# ------------------------------------------------------------------ settlement reports

def _net(df: DataFrame) -> Column:
    return F.col("principal") + _charges(df) - F.coalesce(F.col("discount"), F.lit(0))


def settlement_listing(
    settlements: DataFrame,
    installments: DataFrame,
    side: str | None = None,
    paid_from: str | None = None,
    paid_to: str | None = None,
    branch_id: str | None = None,
    status: str | None = None,
) -> DataFrame:
    """Receipts or payments with net amount and the installment's party and document."""
    s = latest_settlements(settlements)
    if side:
        s = s.filter(F.col("side") == side)
    if paid_from:
        s = s.filter(F.col("paid_date") >= lit_date(paid_from))
    if paid_to:
        s = s.filter(F.col("paid_date") <= lit_date(paid_to))
    if branch_id:
        s = s.filter(F.col("branch_id") == branch_id)
    if status:
        s = s.filter(F.col("status") == status)
    inst = installments.select("installment_id", "partner_id", "title_id", "due_date", "doc_type")
    s = s.join(inst, "installment_id", "left")
    return s.select(
        "settlement_id", "side", "installment_id", "branch_id", "paid_date", "status", "principal",
        _net(s).cast("decimal(38,2)").alias("net"), "partner_id", "title_id", "due_date", "doc_type",
    )


def settlement_summary(settlements: DataFrame, grain: str = "month", side: str | None = None) -> DataFrame:
    """Per side, period and branch: normal and reversed counts and totals (reversed rows included)."""
    s = latest_settlements(settlements)
    if side:
        s = s.filter(F.col("side") == side)
    s = s.withColumn("period", period_start("paid_date", grain))
    return s.groupBy("side", "period", "branch_id").agg(
        F.count_if(F.col("status") == "N").alias("normal"),
        F.count_if(F.col("status") == "E").alias("reversed"),
        F.sum("principal").cast("decimal(38,2)").alias("principal"),
        F.sum(_charges(s)).cast("decimal(38,2)").alias("charges"),
        F.sum(F.coalesce(F.col("discount"), F.lit(0))).cast("decimal(38,2)").alias("discount"),
    )


def punctuality(settlements: DataFrame, installments: DataFrame, side: str | None = None) -> DataFrame:
    """Each settlement classified against its installment's due date."""
    s = latest_settlements(settlements)
    if side:
        s = s.filter(F.col("side") == side)
    inst = installments.select("installment_id", "partner_id", "due_date")
    s = s.join(inst, "installment_id", "left")
    raw_days = F.datediff(F.col("paid_date"), F.col("due_date"))
    cls = (
        F.when(F.col("status") == "E", "reversed")
        .when(F.col("due_date").isNull(), "no due date")
        .when(raw_days < 0, "early")
        .when(raw_days == 0, "on time")
        .otherwise("late")
    )
    s = s.withColumn("class", cls).withColumn(
        "days", F.when(F.col("class").isin("reversed", "no due date"), None).otherwise(raw_days).cast("int")
    )
    return s.select(
        "settlement_id", "side", "installment_id", "branch_id", "partner_id", "paid_date", "days",
        "class", "principal", "discount",
    )


def punctuality_summary(classified: DataFrame) -> DataFrame:
    """Punctuality indicators per side: in total, per paid month and per branch."""
    p = classified.withColumn("month", F.trunc("paid_date", "month"))
    normal = F.col("class") != "reversed"
    g = p.groupingSets(
        [["side"], ["side", "month"], ["side", "branch_id"]], "side", "month", "branch_id"
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count_if(normal).alias("normal"),
        F.sum(F.when(normal, F.col("principal"))).alias("_money"),
        F.sum(F.when(F.col("class") == "late", F.col("principal"))).alias("_late"),
        F.avg(F.when(F.col("class") == "late", F.col("days"))).alias("_delay"),
        F.count_if(F.col("class").isin("on time", "early")).alias("_ontime"),
        F.count_if(F.col("class").isin("on time", "early", "late")).alias("_dated"),
        F.count_if(F.col("class") == "reversed").alias("_rev"),
        F.count(F.lit(1)).alias("_all"),
        F.sum(F.when(normal, F.coalesce(F.col("discount"), F.lit(0)))).alias("_disc"),
    )
    money_col = F.coalesce(F.col("_money"), F.lit(0))
    return g.select(
        "side",
        _level(F.col("_gid"), {3: "total", 1: "month", 2: "branch"}).alias("level"),
        "month",
        "branch_id",
        "normal",
        money(money_col).alias("money"),
        money(F.coalesce("_late", F.lit(0))).alias("late_value"),
        F.round(F.col("_delay"), 2).cast("decimal(20,2)").alias("mean_delay"),
        ratio(F.col("_ontime"), F.col("_dated"), 4, 10).alias("on_time_rate"),
        ratio(F.col("_rev"), F.col("_all"), 4, 10).alias("reversal_rate"),
        ratio(F.coalesce("_disc", F.lit(0)), money_col, 4, 10).alias("discount_rate"),
    )


# ------------------------------------------------------------------------- cash flow

def daily_cash_flow(
    balances: DataFrame, start: str = DEFAULT_AS_OF, end: str = "2026-12-31"
) -> DataFrame:
    """Converted balances (absolute value over 0.01) by due day: in, out and net."""
    r = balances.filter(
        (F.abs(F.col("converted")) > 0.01) & F.col("due_date").between(lit_date(start), lit_date(end))
    )
    g = r.groupBy("due_date").agg(
        F.sum(F.when(F.col("side") == "AR", F.col("converted"))).alias("_in"),
        F.sum(F.when(F.col("side") == "AP", F.col("converted"))).alias("_out"),
    )
    zero = F.lit(0)
    return g.select(
        "due_date",
        money(F.coalesce("_in", zero)).alias("money_in"),
        money(F.coalesce("_out", zero)).alias("money_out"),
        money(F.coalesce("_in", zero) - F.coalesce("_out", zero)).alias("net"),
    )


def cash_projection(open_rows: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """An overdue bucket, then each due month: in, out, net and running total.

    The running total is a window over the aggregated periods only (one row
    per month), never over installment rows.
    """
    d = lit_date(as_of)
    r = open_rows.filter(F.col("due_date").isNotNull()).withColumn(
        "period", F.when(F.col("due_date") < d, "overdue").otherwise(F.date_format("due_date", "yyyy-MM"))
    )
    g = r.groupBy("period").agg(
        F.sum(F.when(F.col("side") == "AR", F.col("converted"))).alias("_in"),
        F.sum(F.when(F.col("side") == "AP", F.col("converted"))).alias("_out"),
    )
    zero = F.lit(0)
    g = g.select(
        "period",
        money(F.coalesce("_in", zero)).alias("money_in"),
        money(F.coalesce("_out", zero)).alias("money_out"),
    ).withColumn("net", money(F.col("money_in") - F.col("money_out")))
    order = F.when(F.col("period") == "overdue", 0).otherwise(1)
    w = Window.orderBy(order, "period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return g.withColumn("running", money(F.sum("net").over(w)))


def cash_aging(open_rows: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open items of both sides in cash-flow buckets, every bucket listed."""
    d = lit_date(as_of)
    r = open_rows.filter(F.col("due_date").isNotNull()).withColumn(
        "bucket", cash_bucket(F.datediff(F.col("due_date"), d))
    )
    g = r.groupBy("bucket").agg(
        F.sum(F.when(F.col("side") == "AR", F.col("converted"))).alias("_in"),
        F.sum(F.when(F.col("side") == "AP", F.col("converted"))).alias("_out"),
        F.count(F.lit(1)).alias("_items"),
    )
    spark = open_rows.sparkSession
    labels = F.broadcast(
        spark.createDataFrame([(i, b) for i, b in enumerate(CASH_BUCKETS)], "ord int, bucket string")
    )
    zero = F.lit(0)
    return (
        labels.join(g, "bucket", "left")
        .select(
            "ord",
            "bucket",
            money(F.coalesce("_in", zero)).alias("money_in"),
            money(F.coalesce("_out", zero)).alias("money_out"),
            F.coalesce("_items", zero).cast("bigint").alias("items"),
        )
        .orderBy("ord")
        .drop("ord")
    )
