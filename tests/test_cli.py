"""The command-line runner lists the reports and writes one report's result."""

from __future__ import annotations

import os

from granary.__main__ import main, reports
from granary.plans import sales


def test_lists_every_report(capsys):
    assert main(["list"]) == 0
    names = {line.split(":", 1)[0] for line in capsys.readouterr().out.splitlines()}
    assert {"receivable_aging", "net_revenue", "income_statement", "incremental_settlement_load"} <= names
    assert set(reports()) == names


def test_run_writes_the_report(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "revenue")
    assert main(["run", "net_revenue", sf0001, "--out", out, "--param", "rule_set=FAT"]) == 0
    written = spark.read.parquet(out)
    assert written.count() == sales.net_revenue(spark, sf0001).count()
    assert main(["run", "no_such_report", sf0001, "--out", out]) == 2


def test_run_exports_nested_reports_as_csv(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "documents")
    assert main(["run", "invoice_documents", sf0001, "--out", out, "--format", "csv"]) == 0
    text = "".join(open(os.path.join(out, f), newline="").read() for f in sorted(os.listdir(out)) if f.endswith(".csv"))
    header = text.split("\r\n", 1)[0]
    assert header.startswith("invoice_id;") and "lines_product_id" in header
