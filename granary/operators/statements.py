"""Audit of a customer statement printed by the ERP against the local open receivables.

The statement arrives as text lines (``file, line_no, text``).  A customer
heading line names the customer of every detail line below it; a detail line
holds the document key ``number-series/installment``, the due date, the
document value and open amount, a unit marker (``R$`` for currency, the index
code followed by ``$`` for contracts in index units) and, for index units, the
quote and the balance in units.  Amounts are written ``1.234,56``.

Matching is one to one on the normalised key.  Rows of the same customer are
paired first, in their order on each side; the rest of a key's rows are then
paired in order.  What is left is local-only or external-only (on the
statement alone), and a pair whose balances differ by more than the tolerance
is a difference.  Ranks within a key come from a range-partitioned sort, so a
key with very many rows is still spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.functions.columns import attach_one_row, rank_within

@dataclass(frozen=True)
class StatementLayout:
    """How a printed statement is laid out.

    A line is a row of fields between spaces.  A customer block starts with a
    line whose first field is ``heading``; the id follows, then ``id_end`` and
    the name, up to ``name_end``.  A detail line has at least ``fields`` fields.
    The numbers are places of its fields, from 0; the document key is written
    ``number-series/installment``.
    """

    heading: str = "Cliente:"
    id_end: str = "-"
    name_end: str = "Fone:"
    fields: int = 5
    key: int = 0
    due: int = 1
    due_shape: str = "99/99/99"
    value: int = 2
    open_amount: int = 3
    unit: int = 4
    unit_balance: int = 6
    thousands: str = "."
    decimals: str = ","
    currency: str = "R$"

    def amount(self, field: Column) -> Column:
        """A printed amount as ``decimal(18,2)``; null if the field holds none."""
        plain = F.translate(F.replace(field, F.lit(self.thousands), F.lit("")), self.decimals, ".")
        return plain.try_cast("decimal(18,2)")


DEFAULT_LAYOUT = StatementLayout()
CURRENCY_UNIT = DEFAULT_LAYOUT.currency

LOCAL_ONLY = "local only"
EXTERNAL_ONLY = "external only"
DIFFERENT = "different"


def carry_forward(df: DataFrame, partition: str, order: str, value: str, block_size: int = 100_000) -> DataFrame:
    """Replace ``value`` by the latest non-null ``value`` at or before each row within ``partition``.

    Rows are cut into blocks of ``block_size`` positions of ``order``.  Inside a
    block a running ``last`` fills the value; a block that starts without one
    takes the last value of the nearest earlier block, found over a table with
    one row per block.  No partition is ever gathered into one task whole.
    """
    block = F.floor(F.col(order) / F.lit(block_size))
    d = df.withColumn("_block", block)
    inside = Window.partitionBy(partition, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_inside", F.last(value, ignorenulls=True).over(inside))
    ends = (
        d.filter(F.col(value).isNotNull())
        .groupBy(partition, "_block")
        .agg(F.max_by(value, F.col(order)).alias("_end"))
    )
    blocks = d.select(partition, "_block").distinct().join(ends, [partition, "_block"], "left")
    earlier = Window.partitionBy(partition).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.last("_end", ignorenulls=True).over(earlier)).select(partition, "_block", "_before")
    d = d.join(blocks, [partition, "_block"], "left")
    return d.withColumn(value, F.coalesce("_inside", "_before")).drop("_block", "_inside", "_before")


def extract_statement_rows(
    lines: DataFrame, block_size: int = 100_000, layout: StatementLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Detail rows of statement text lines, each with the customer of the heading above it."""
    text = F.trim("text")
    title = F.trim(F.substring_index(F.expr(f"substring(trim(text), {len(layout.heading) + 1})"), layout.name_end, 1))
    customer_id = F.substring_index(title, layout.id_end, 1)
    name = F.when(F.contains(title, F.lit(layout.id_end)), F.substring(title, F.length(customer_id) + 2, F.length(title)))
    heading = F.when(
        F.startswith(text, F.lit(layout.heading)),
        F.struct(F.trim(customer_id).alias("id"), F.trim(F.coalesce(name, F.lit(""))).alias("name")),
    )
    d = carry_forward(lines.withColumn("_customer", heading), "file", "line_no", "_customer", block_size)
    d = d.withColumn("_fields", F.split(text, " +"))

    def at(place: int) -> Column:
        return F.get("_fields", F.lit(place))

    dated = F.translate(at(layout.due), "012345678", "999999999") == layout.due_shape
    d = d.filter((F.size("_fields") >= layout.fields) & dated & F.contains(at(layout.key), F.lit("/")))
    document, unit = F.substring_index(at(layout.key), "/", 1), at(layout.unit)
    number = F.substring_index(document, "-", 1)
    open_money = layout.amount(at(layout.open_amount))
    return d.select(
        "file",
        "line_no",
        F.col("_customer.id").alias("customer_id"),
        F.col("_customer.name").alias("customer_name"),
        number.alias("doc_number"),
        F.substring(document, F.length(number) + 2, F.length(document)).alias("doc_series"),
        F.substring_index(at(layout.key), "/", -1).alias("number"),
        unit.alias("unit"),
        layout.amount(at(layout.value)).alias("document_value"),
        open_money.alias("open_money"),
        F.when(unit == layout.currency, open_money).otherwise(layout.amount(at(layout.unit_balance))).alias("balance"),
    )


def key_part(c: Column) -> Column:
    """A key part as compared: digits without leading zeros, other text upper-cased, blank as ``0``."""
    t = F.trim(c.cast("string"))
    stripped = F.regexp_replace(t, r"^0+", "")
    return (
        F.when(t.isNull() | (t == ""), F.lit("0"))
        .when(t.rlike(r"^[0-9]+$"), F.when(stripped == "", "0").otherwise(stripped))
        .otherwise(F.upper(t))
    )


KEY = ["_k_number", "_k_series", "_k_installment"]


def _keyed(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("_k_number", key_part(F.col("doc_number")))
        .withColumn("_k_series", key_part(F.col("doc_series")))
        .withColumn("_k_installment", key_part(F.col("number")))
    )


def match_statement(local: DataFrame, statement: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Pair local open receivables with statement rows one to one; keep what does not agree.

    ``local`` has ``installment_id, customer_id, doc_number, doc_series,
    number, unit, balance``; ``statement`` is :func:`extract_statement_rows`
    output.  Returns local-only, external-only and different rows with both
    sides' columns and ``difference`` = local minus statement balance.
    """
    lo = _keyed(local).select(
        *KEY, F.col("customer_id").alias("l_customer"), "installment_id",
        F.col("unit").alias("l_unit"), F.col("balance").alias("local_balance"),
    )
    st = _keyed(statement).select(
        *KEY, F.col("customer_id").alias("s_customer"), "file", "line_no",
        F.col("unit").alias("s_unit"), F.col("balance").alias("statement_balance"),
    )
    # pass 1: same key and same customer, i-th with i-th in each side's order
    l1 = rank_within(lo, [*KEY, "l_customer"], ["installment_id"], "_rn")
    s1 = rank_within(st, [*KEY, "s_customer"], ["file", "line_no"], "_rn")
    same = [l1[k] == s1[k] for k in KEY] + [l1["_rn"] == s1["_rn"], l1["l_customer"].eqNullSafe(s1["s_customer"])]
    first = l1.join(s1, same)
    first = first.select(
        *[l1[k] for k in KEY], "l_customer", "installment_id", "l_unit", "local_balance",
        "s_customer", "file", "line_no", "s_unit", "statement_balance",
    )
    # pass 2: what is left of each key, in order
    l_rest = lo.join(first.select("installment_id"), "installment_id", "left_anti")
    s_rest = st.join(first.select("file", "line_no"), ["file", "line_no"], "left_anti")
    l2 = rank_within(l_rest, KEY, ["installment_id"], "_rn")
    s2 = rank_within(s_rest, KEY, ["file", "line_no"], "_rn")
    second = l2.join(s2, [*KEY, "_rn"], "full").drop("_rn")
    pairs = first.unionByName(second.select(*first.columns))
    diff = F.coalesce("local_balance", F.lit(0)) - F.coalesce("statement_balance", F.lit(0))
    status = (
        F.when(F.col("file").isNull(), LOCAL_ONLY)
        .when(F.col("installment_id").isNull(), EXTERNAL_ONLY)
        .when(F.abs(diff) > tolerance, DIFFERENT)
    )
    out = pairs.withColumn("status", status).filter(F.col("status").isNotNull())
    return out.select(
        "status",
        F.col("_k_number").alias("doc_number"), F.col("_k_series").alias("doc_series"), F.col("_k_installment").alias("number"),
        "installment_id", F.col("l_customer").alias("local_customer_id"), F.col("l_unit").alias("local_unit"), "local_balance",
        "file", "line_no", F.col("s_customer").alias("statement_customer_id"), F.col("s_unit").alias("statement_unit"),
        "statement_balance", diff.cast("decimal(38,2)").alias("difference"),
    )


def audit_summary(matched: DataFrame) -> DataFrame:
    """Rows and money per outcome, and the net effect on the local total.

    Net effect = local-only balances minus external-only balances plus the
    differences, per unit.
    """
    unit = F.coalesce("local_unit", "statement_unit")
    signed = (
        F.when(F.col("status") == LOCAL_ONLY, F.col("local_balance"))
        .when(F.col("status") == EXTERNAL_ONLY, -F.col("statement_balance"))
        .otherwise(F.col("difference"))
    )
    return matched.groupBy(unit.alias("unit"), "status").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(signed).cast("decimal(38,2)").alias("net_effect")
    )


NO_PATTERN = "no pattern"


def label_memos(installments: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``pattern``: the label of the first of ``rules (priority, label, pattern)`` that the memo matches.

    The rules, a short table that the caller keeps, travel as one value; patterns
    are regular expressions and ignore case.
    """
    packed = rules.agg(F.sort_array(F.collect_list(F.struct("priority", "label", "pattern"))).alias("_rules"))
    matching = F.expr("filter(_rules, r -> coalesce(memo, '') rlike concat('(?i)', r.pattern))")
    first = F.get(matching, F.lit(0))["label"]
    return attach_one_row(installments, packed).withColumn("pattern", F.coalesce(first, F.lit(NO_PATTERN))).drop("_rules")


def explain_breaks(
    matched: DataFrame, installments: DataFrame, source_settlements: DataFrame,
    replica_settlements: DataFrame, memo_rules: DataFrame,
) -> DataFrame:
    """Why the statement and the local receivables disagree, counted two ways and checked for late receipts.

    Local-side breaks (local-only and different rows) are counted by the
    installment's document type and by the first of ``memo_rules`` that its memo matches.  For each of
    those rows, ``late_receipts`` counts normal settlements that the source
    has and the replica did not have yet (an anti-join on the settlement id).
    """
    local_breaks = matched.filter(F.col("installment_id").isNotNull()).select("installment_id", "status", "difference")
    attrs = label_memos(installments.select("installment_id", "doc_type", "memo"), memo_rules).drop("memo")
    normal = source_settlements.filter(F.col("status") == "N").select("settlement_id", "installment_id")
    late = (
        normal.join(replica_settlements.select("settlement_id"), "settlement_id", "left_anti")
        .groupBy("installment_id").agg(F.countDistinct("settlement_id").alias("_late"))
    )
    b = local_breaks.join(attrs, "installment_id", "left").join(late, "installment_id", "left")
    b = b.withColumn("_late", F.coalesce("_late", F.lit(0)))
    g = b.groupingSets([["doc_type"], ["pattern"]], "doc_type", "pattern").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("breaks"),
        F.sum("difference").cast("decimal(38,2)").alias("difference"),
        F.sum("_late").alias("late_receipts"),
    )
    by_type = F.col("_gid") == 1
    return g.select(
        F.when(by_type, "document type").otherwise("memo pattern").alias("dimension"),
        F.when(by_type, F.col("doc_type")).otherwise(F.col("pattern")).alias("value"),
        "breaks", "difference", "late_receipts",
    )
