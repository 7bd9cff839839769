"""Landed tables give the same reports as the raw replica, with code filters pushed to the scan."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

import pytest

from granary.plans import finance, ledger, landing, sales
from granary.sources import SCHEMAS
from granary.sources.tables import CODES_TRIMMED_CONF
from tests.oracle import compare

REPORTS = [
    (finance.receivable_balance, ["installment_id"]),
    (finance.payables_summary, None),
    (sales.net_revenue, ["branch_id"]),
    (ledger.income_statement, ["year", "branch_id", "line"]),
    (ledger.trial_balance, ["class"]),
]


@pytest.fixture(scope="module")
def landed(spark, odd):
    out = os.path.join(tempfile.mkdtemp(prefix="landed-"), "tables")
    counts = {r.table: r.rows for r in landing.land_tables(spark, odd, out, rows_per_file=1000).collect()}
    assert counts["installments"] == spark.read.parquet(os.path.join(odd, "installments.parquet")).count()
    return out


@pytest.mark.parametrize("report,key", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_landed_reports_equal_raw(spark, odd, landed, report, key):
    want = report(spark, odd).toPandas()
    spark.conf.set(CODES_TRIMMED_CONF, "true")
    try:
        compare(report(spark, landed), want, key, tol=0)
    finally:
        spark.conf.set(CODES_TRIMMED_CONF, "false")


def test_code_filter_reaches_the_scan(spark, landed):
    spark.conf.set(CODES_TRIMMED_CONF, "true")
    try:
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            finance.receivable_balance(spark, landed).explain("formatted")
    finally:
        spark.conf.set(CODES_TRIMMED_CONF, "false")
    assert "EqualTo(side,AR)" in buf.getvalue()


def test_a_busy_day_lands_in_several_files(spark, scratch_dir):
    rows = spark.range(3000).selectExpr(
        "'01' AS branch_id", "string(id) AS product_id", "'A' AS control_type", "DATE '2026-06-01' AS position_date",
        "CAST(id AS decimal(18,4)) AS quantity", "TIMESTAMP '2026-06-02 00:00:00' AS changed_at",
    )
    assert rows.columns == SCHEMAS["stock_history"].names
    rows.write.parquet(os.path.join(scratch_dir, "stock_history.parquet"))
    out = os.path.join(scratch_dir, "landed")
    assert landing.land_tables(spark, scratch_dir, out, ["stock_history"], rows_per_file=1000).first().rows == 3000
    assert len(spark.read.parquet(os.path.join(out, "stock_history.parquet")).inputFiles()) == 3
