"""Landing: rewrite the raw replica as clean tables laid out for the reports.

Codes are trimmed once here instead of on every read, so code predicates can
be pushed into the Parquet scan (read the landed folder with the session
setting ``granary.codes.trimmed`` set to ``true``).  Growing tables are
range-partitioned and sorted by their business date, so each file and each
row group covers a narrow date range and date filters skip most of them by
their statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions import latest_per_key
from granary.operators.ingest import land_raw, merge_into, replace_children
from granary.session import stored, work_folder
from granary.sources import SCHEMAS, KeyedTarget, Tables, table_path

# Business date each growing table is clustered by.
CLUSTER_DATES = {
    "invoices": "issue_date",
    "installments": "issue_date",
    "settlements": "paid_date",
    "entries": "entry_date",
    "postings": "entry_date",
    "stock_history": "position_date",
    "sales_orders": "order_date",
    "purchase_orders": "order_date",
    "posting_replica": "entry_date",
}
# Rows per output file the landing aims at.
ROWS_PER_FILE = 2_000_000


def land_tables(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    tables=None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write every table under ``root`` to ``out`` with trimmed codes, clustered by date.

    Returns one row per table with the rows written.  The number of files per
    table follows its row count (one file per ``rows_per_file`` rows), so the
    write parallelism grows with the data.
    """
    t = Tables(spark, root, trim_codes=True)
    out = out or work_folder(spark, "landed")
    written = []
    for name in tables or SCHEMAS:
        df = getattr(t, name)
        date = CLUSTER_DATES.get(name)
        if date is not None:
            n = df.count()
            parts = max(1, -(-n // rows_per_file))
            # The hash splits a day that holds more rows than a file should.
            df = df.repartitionByRange(parts, F.col(date), F.xxhash64(*df.columns)).sortWithinPartitions(date)
        df.write.mode("overwrite").parquet(table_path(out, name))
        written.append((name, spark.read.parquet(table_path(out, name)).count()))
    return spark.createDataFrame(written, "table string, rows bigint")


#: What is told of a landed purchase order besides its whole source row.
ORDER_COLUMNS = (
    "purchase_order_id", "branch_id", "supplier_id", "order_date", "expected_date", "status", "total", "note", "approval", "changed_at",
)


def purchase_landing(spark: SparkSession, root: str, folder: str | None = None, source: str = "erp") -> DataFrame:
    """Land purchase orders raw under ``folder``; returns the landed orders.

    One cleaned read feeds four tables.  ``orders`` has a row per joined id
    (branch and number), the latest version of it.  ``lines`` and ``payments``
    hold what the landed versions list, so a line that an order has lost goes.
    Orders without a number get no id; they wait in ``quarantine``.
    """
    base = folder or work_folder(spark, "purchases")
    lists = ("lines", "schedule")
    raw = Tables(spark, root, trim_codes=False).purchase_orders
    landed = stored(land_raw(raw, ("branch_id", "number"), (*ORDER_COLUMNS, *lists), source), "landed")

    latest = [F.col("changed_at").desc(), F.col("purchase_order_id").desc()]
    orders = latest_per_key(landed.where("id IS NOT NULL"), ["id"], latest)
    target = KeyedTarget(spark, f"{base}/orders", landed.drop(*lists).schema, "id")
    merge_into(target, orders.drop(*lists))
    version = ["id", "purchase_order_id", "changed_at"]
    kept = stored(orders.join(target.current(target.parts_of(orders)).select(version), version, "left_semi").select(
        F.col("id").alias("order"), "changed_at", *lists
    ), "kept")

    lines = kept.select("order", "changed_at", F.inline("lines"))
    lines = lines.select(F.concat_ws("_", "order", "product_id").alias("id"), "*").where("product_id IS NOT NULL")
    payments = kept.select("order", "changed_at", F.inline("schedule")).where("schedule_id IS NOT NULL")
    by_order = F.pmod(F.xxhash64("order"), F.lit(16))
    for name, rows, key in (("lines", lines, "id"), ("payments", payments, "schedule_id")):
        replace_children(KeyedTarget(spark, f"{base}/{name}", rows.schema, key, part=by_order), kept, rows, "order")

    nameless = landed.where("id IS NULL").select("purchase_order_id", "payload", "source", "loaded_at", "changed_at")
    merge_into(KeyedTarget(spark, f"{base}/quarantine", nameless.schema, "purchase_order_id"), nameless)
    return target.current()


PURCHASE_LANDING_SQL = """
SELECT branch_id || '_' || number AS id, purchase_order_id, branch_id, supplier_id, order_date, expected_date, status, total,
  replace(note, chr(0), '') AS note, lower(hex(approval)) AS approval, changed_at
FROM purchase_orders WHERE number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY branch_id, number ORDER BY changed_at DESC, purchase_order_id DESC) = 1
"""
