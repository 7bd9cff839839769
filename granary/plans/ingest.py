"""Replication jobs: windowed keyed loads and the streaming settlement upsert.

Each job writes a keyed target under a folder of its own (by default a new
folder under the session's shared checkpoint folder) and returns the target
as it stands after the run.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.columns import stamp_text
from granary.operators.ingest import DEFAULT_OVERLAP, replicate
from granary.session import work_folder
from granary.sources import SCHEMAS, KeyedTarget, Tables, table_path, trim_codes
from granary.streaming.upsert import stream_upsert

# Offsets before the final upper stamp at which the default schedule closes a
# window: a first full load a month back, one a day back, then the last one.
DEFAULT_STEPS = (_dt.timedelta(days=30), _dt.timedelta(days=1), _dt.timedelta(0))


def window_schedule(source: DataFrame, upper=None, steps: Sequence[_dt.timedelta] = DEFAULT_STEPS, stamp="changed_at"):
    """Upper stamps of the windows to run, ending at ``upper`` (default the greatest stamp)."""
    if upper is None:
        upper = source.agg(stamp_text(F.max(stamp))).first()[0]
    if upper is None:
        return []
    if isinstance(upper, str):
        upper = _dt.datetime.fromisoformat(upper)
    return [upper - s for s in steps]


def _load(spark, root, table, key, upper, overlap, steps, target_dir) -> DataFrame:
    source = getattr(Tables(spark, root), table)
    target = KeyedTarget(spark, target_dir or work_folder(spark, f"{table}-load"), SCHEMAS[table], key)
    return replicate(source, target, window_schedule(source, upper, steps), overlap)


def incremental_installment_load(
    spark: SparkSession,
    root: str,
    upper=None,
    overlap: _dt.timedelta = DEFAULT_OVERLAP,
    steps: Sequence[_dt.timedelta] = DEFAULT_STEPS,
    target_dir: str | None = None,
) -> DataFrame:
    """Replicate installments into a table keyed by installment id, window by window.

    Returns one row per installment id: its latest version up to ``upper``.
    """
    return _load(spark, root, "installments", "installment_id", upper, overlap, steps, target_dir)


def incremental_settlement_load(
    spark: SparkSession,
    root: str,
    upper=None,
    overlap: _dt.timedelta = DEFAULT_OVERLAP,
    steps: Sequence[_dt.timedelta] = DEFAULT_STEPS,
    target_dir: str | None = None,
) -> DataFrame:
    """Replicate receipts and payments into a table keyed by settlement id.

    A re-extracted row with a later stamp replaces the earlier version, so a
    settlement reversed after it was loaded ends up with status ``E``.
    """
    return _load(spark, root, "settlements", "settlement_id", upper, overlap, steps, target_dir)


def stream_settlement_upsert(
    spark: SparkSession,
    root: str,
    source: str | None = None,
    target_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream settlement change files into a keyed target; returns the final target.

    ``source`` is a folder (or file) of settlement change rows, by default the
    settlements table under ``root``.  Each micro-batch writes a new target
    version, so by default a batch takes every file available;
    ``files_per_batch`` caps it.
    """
    folder = target_dir or work_folder(spark, "settlements-stream")
    target = KeyedTarget(spark, f"{folder}/target", SCHEMAS["settlements"], "settlement_id")
    return stream_upsert(
        spark,
        source or table_path(root, "settlements"),
        SCHEMAS["settlements"],
        target,
        f"{folder}/checkpoint",
        files_per_batch,
        project=lambda df: trim_codes(df, "settlements"),
    )


# ----------------------------------------------------------------- reference SQL

_INSTALLMENT_CODES = ["side", "branch_id", "partner_id", "seller_id", "doc_type", "status", "index_id", "quote_branch_id"]
_SETTLEMENT_CODES = ["side", "branch_id", "status"]


def _latest_sql(table: str, key: str, codes: list[str]) -> str:
    cols = ", ".join(
        f"trim({f.name}) AS {f.name}" if f.name in codes else f.name for f in SCHEMAS[table]
    )
    return f"""
SELECT {cols} FROM {table}
WHERE {key} IS NOT NULL AND changed_at IS NOT NULL
  AND changed_at <= (SELECT max(changed_at) FROM {table})
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY changed_at DESC) = 1
"""


INCREMENTAL_INSTALLMENT_LOAD_SQL = _latest_sql("installments", "installment_id", _INSTALLMENT_CODES)
INCREMENTAL_SETTLEMENT_LOAD_SQL = _latest_sql("settlements", "settlement_id", _SETTLEMENT_CODES)
STREAM_SETTLEMENT_UPSERT_SQL = INCREMENTAL_SETTLEMENT_LOAD_SQL
