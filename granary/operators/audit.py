"""Balance adjustments and audits: exclusions, write-offs, stored snapshots and parity.

Open balances are usually stored as a nightly snapshot.  Rows that reach the
replica late (a settlement keyed in weeks after it was paid, a reversal, an
installment edited afterwards) make the stored snapshot drift from what the
same formula gives today.  These operators rebuild the snapshot a replica held
at any past moment from the change stamps, recompute the balances, and explain
each difference.
"""

from __future__ import annotations

import datetime as _dt
import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.functions import latest_per_key, lit_date, money
from granary.operators import finance as fin

RENEGOTIATED = "renegotiated"
LINKED = "linked to another title"

# Likely causes of a drift, in the order they are tested; the first match wins.
DRIFT_CAUSES = (
    "installment recorded or changed after the snapshot",
    "settlement reversed after the snapshot",
    "settlement recorded after the snapshot",
    "other",
)

#: Columns that refer to another table, with that table and its key.
RELATIONS = {
    "invoices.customer_id": "partners.partner_id",
    "installments.partner_id": "partners.partner_id",
    "purchase_orders.supplier_id": "partners.partner_id",
    "invoice_lines.invoice_id": "invoices.invoice_id",
    "installments.invoice_id": "invoices.invoice_id",
    "invoice_lines.order_id": "sales_orders.order_id",
    "invoice_lines.product_id": "products.product_id",
    "settlements.installment_id": "installments.installment_id",
    "postings.entry_id": "entries.entry_id",
    "postings.account_id": "accounts.account_id",
}


def relation_coverage(tables: Mapping[str, DataFrame], relations: Mapping[str, str] = RELATIONS) -> DataFrame:
    """How many rows of each relation refer to a row that is there, to one that is missing, or to none.

    Both sides of ``relations`` are written ``table.column``.  References are
    compared as trimmed text.  References and keys are counted together, by
    relation and value: one aggregate with partial results, so a reference
    that most rows share costs no more than any other.  Relations of empty
    tables are listed with zeros.
    """

    def column(name: str) -> tuple[DataFrame, Column]:
        table, field = name.split(".")
        return tables[table], F.trim(F.col(field).cast("string")).alias("value")

    parts = []
    for relation in relations:
        rows, value = column(relation)
        parts.append(rows.select(F.lit(relation).alias("relation"), value, F.lit(1).alias("uses"), F.lit(0).alias("keys")))
    for target in dict.fromkeys(relations.values()):
        rows, value = column(target)
        referring = F.explode(F.array(*[F.lit(r) for r in relations if relations[r] == target])).alias("relation")
        parts.append(rows.select(referring, value, F.lit(0).alias("uses"), F.lit(1).alias("keys")))
    values = functools.reduce(DataFrame.unionByName, parts).groupBy("relation", "value").agg(
        F.sum("uses").alias("n"), F.max("keys").alias("known")
    )
    empty = F.col("value").isNull() | (F.col("value") == "")
    missing = ~empty & (F.col("known") == 0)

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    counted = values.groupBy("relation").agg(
        F.sum("n").alias("rows"), total(empty).alias("empty"), total(~empty & (F.col("known") == 1)).alias("found"),
        total(missing).alias("missing"), F.count_if(missing).alias("missing_keys"),
    )
    spark = counted.sparkSession
    return spark.createDataFrame([(r,) for r in relations], "relation string").join(counted, "relation", "left").na.fill(0)


def payable_exclusions(
    installments: DataFrame,
    links: DataFrame | None = None,
    renegotiated_status: str = "RN",
) -> DataFrame:
    """Payable installments forced to a zero balance, with reason and effective date.

    A renegotiated payable (status ``RN``) is replaced by the new titles of the
    renegotiation from the day the change was recorded.  ``links``
    (``installment_id, effective_date``) lists payables tied to another title;
    they are excluded from their effective date.  One row per reason and
    installment.
    """
    ap = installments.filter(F.col("side") == "AP")
    reneg = ap.filter(F.col("status") == renegotiated_status).select(
        "installment_id", F.lit(RENEGOTIATED).alias("reason"), F.to_date("changed_at").alias("effective_date")
    )
    out = reneg
    if links is not None:
        linked = links.join(ap.select("installment_id"), "installment_id").select(
            "installment_id", F.lit(LINKED).alias("reason"), F.col("effective_date").cast("date")
        )
        out = out.unionByName(linked)
    out = out.groupBy("installment_id", "reason").agg(F.min("effective_date").alias("effective_date"))
    attrs = ap.select("installment_id", "title_id", "branch_id", "partner_id", "due_date", "amount")
    return out.join(attrs, "installment_id").select(
        "installment_id", "title_id", "branch_id", "partner_id", "due_date", "amount", "reason", "effective_date"
    )


def branch_tolerances(installments: DataFrame, tolerance, cutoff: str | None = None) -> DataFrame:
    """One write-off rule per branch seen in the installments: ``branch_id, tolerance, cutoff_date``."""
    return installments.select("branch_id").distinct().select(
        "branch_id",
        F.lit(str(tolerance)).cast("decimal(10,4)").alias("tolerance"),
        lit_date(cutoff).alias("cutoff_date"),
    )


def as_recorded(df: DataFrame, key: Sequence[str] | str, at, stamp: str = "changed_at") -> DataFrame:
    """The table as a replica held it at time ``at``: the latest version per key stamped by then."""
    keys = [key] if isinstance(key, str) else list(key)
    t = F.lit(at.isoformat(sep=" ") if isinstance(at, _dt.datetime) else str(at)).cast("timestamp")
    return latest_per_key(df.filter(F.col(stamp) <= t), keys, [F.col(stamp).desc()])


def _end_of_day(as_of: str) -> _dt.datetime:
    return _dt.datetime.fromisoformat(as_of) + _dt.timedelta(days=1) - _dt.timedelta(microseconds=1)


def stored_and_recomputed(
    installments: DataFrame,
    settlements: DataFrame,
    quotes: DataFrame,
    as_of: str,
    taken=None,
) -> tuple[DataFrame, DataFrame]:
    """Balances at ``as_of`` as a snapshot taken at ``taken`` held them, and as recomputed now.

    ``taken`` defaults to the last moment of ``as_of``: the nightly snapshot.
    """
    taken = taken or _end_of_day(as_of)
    stored = fin.installment_balances(
        as_recorded(installments, "installment_id", taken), as_recorded(settlements, "settlement_id", taken), quotes, as_of
    )
    now = fin.installment_balances(installments, settlements, quotes, as_of)
    return stored, now


def _late_changes(installments: DataFrame, settlements: DataFrame, as_of: str, taken) -> DataFrame:
    """Per installment, which kinds of change were recorded after ``taken``."""
    t = F.lit(taken.isoformat(sep=" ")).cast("timestamp")
    late = settlements.filter((F.col("changed_at") > t) & (F.col("paid_date") <= lit_date(as_of)))
    s = late.groupBy("installment_id").agg(
        F.max(F.col("status") == "E").alias("_late_reversal"),
        F.max(F.col("status") == "N").alias("_late_settlement"),
    )
    i = installments.filter(F.col("changed_at") > t).select("installment_id", F.lit(True).alias("_late_installment"))
    return s.join(i, "installment_id", "full")


def snapshot_drift(
    installments: DataFrame,
    settlements: DataFrame,
    quotes: DataFrame,
    as_of: str,
    taken=None,
    tolerance: float = 0.01,
) -> DataFrame:
    """Installments whose stored balance differs from the recomputed one by more than ``tolerance``.

    Compares both the balance in contract units and the converted value, and
    names the most likely cause; largest difference first.
    """
    taken = taken or _end_of_day(as_of)
    stored, now = stored_and_recomputed(installments, settlements, quotes, as_of, taken)
    s = stored.select(
        "installment_id", F.col("balance").alias("stored_balance"), F.col("converted").alias("stored_converted")
    )
    n = now.select(
        "installment_id", "side", "title_id", "branch_id", "partner_id", "doc_type", "due_date", "index_id",
        F.col("balance").alias("balance"), F.col("converted").alias("converted"),
    )
    j = n.join(s, "installment_id", "full")
    diff = F.coalesce(F.col("balance"), F.lit(0)) - F.coalesce(F.col("stored_balance"), F.lit(0))
    diff_conv = F.coalesce(F.col("converted"), F.lit(0)) - F.coalesce(F.col("stored_converted"), F.lit(0))
    j = j.withColumn("difference", money(diff)).withColumn("converted_difference", money(diff_conv))
    j = j.filter((F.abs("difference") > tolerance) | (F.abs("converted_difference") > tolerance))
    j = j.join(_late_changes(installments, settlements, as_of, taken), "installment_id", "left")
    cause = (
        F.when(F.col("stored_balance").isNull() | F.col("_late_installment"), DRIFT_CAUSES[0])
        .when(F.col("_late_reversal"), DRIFT_CAUSES[1])
        .when(F.col("_late_settlement"), DRIFT_CAUSES[2])
        .otherwise(DRIFT_CAUSES[3])
    )
    return j.select(
        "installment_id", "side", "title_id", "branch_id", "partner_id", "doc_type", "due_date", "index_id",
        "stored_balance", "balance", "difference", "stored_converted", "converted", "converted_difference",
        cause.alias("cause"),
    ).orderBy(F.abs("converted_difference").desc(), "installment_id")


def balance_parity(official: DataFrame, computed: DataFrame, tolerance: float = 1e-6, examples: int = 10) -> DataFrame:
    """Official balance rows missing from, or differing from, the computed ones.

    Both inputs carry ``installment_id`` and ``balance``.  Returns one row per
    outcome (``missing`` or ``different``) with the count, the total and largest
    absolute gap and the ``examples`` largest cases.  A distributed top-k picks
    the examples, so no group is gathered whole.
    """
    o = official.select("installment_id", F.col("balance").alias("official"))
    c = computed.select("installment_id", F.col("balance").alias("computed"), F.lit(True).alias("_present"))
    j = o.join(c, "installment_id", "left")
    gap = F.abs(F.coalesce(F.col("official"), F.lit(0)) - F.coalesce(F.col("computed"), F.lit(0)))
    j = j.withColumn("gap", gap).withColumn(
        "outcome", F.when(F.col("_present").isNull(), "missing").when(F.col("gap") > tolerance, "different")
    ).filter(F.col("outcome").isNotNull())
    totals = j.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("rows"), money(F.sum("gap")).alias("total_gap"), money(F.max("gap")).alias("largest_gap")
    )
    top = None
    for outcome in ("missing", "different"):
        t = j.filter(F.col("outcome") == outcome).orderBy(F.col("gap").desc(), "installment_id").limit(examples)
        top = t if top is None else top.unionByName(t)
    ex = top.groupBy("outcome").agg(
        F.sort_array(
            F.collect_list(F.struct(F.col("gap").alias("gap_desc"), "installment_id", "official", "computed")), asc=False
        ).alias("_ex")
    )
    ex = ex.select(
        "outcome",
        F.transform("_ex", lambda x: F.struct(x["installment_id"].alias("installment_id"), x["official"].alias("official"), x["computed"].alias("computed"), money(x["gap_desc"]).alias("gap"))).alias("examples"),
    )
    return totals.join(ex, "outcome", "left").select("outcome", "rows", "total_gap", "largest_gap", "examples")


def recent_window(settlements: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Settlement rows paid in the ``days`` up to ``as_of``, every version, whatever their stamp."""
    d = lit_date(as_of)
    return settlements.filter((F.col("paid_date") > F.date_sub(d, days)) & (F.col("paid_date") <= d))


def stored_items(installments: DataFrame, settlements: DataFrame, quotes: DataFrame, as_of: str) -> DataFrame:
    """Every installment's balance at ``as_of`` as it is stored, with ``open`` for open items."""
    balances = fin.installment_balances(installments, settlements, quotes, as_of)
    return balances.select(*fin.OPEN_ITEM_COLUMNS, fin.is_open().alias("open"), "changed_at")


def newer_settlements(replica, batch: DataFrame) -> DataFrame:
    """Rows of a batch that the replica lacks or holds in an older version.

    ``before`` names the installment that the older version belonged to.
    """
    latest = fin.latest_settlements(batch)
    old = replica.current(replica.parts_of(batch)).select(
        "settlement_id", F.col("changed_at").alias("loaded"), F.col("installment_id").alias("before")
    )
    newer = latest.join(old, "settlement_id", "left").where("loaded IS NULL OR changed_at > loaded")
    return newer.drop("loaded")


def installments_of(changed: DataFrame) -> DataFrame:
    """The installments whose settlements changed, those that lost one included."""
    return changed.select(F.explode(F.array("installment_id", "before")).alias("installment_id")).where("installment_id IS NOT NULL")
