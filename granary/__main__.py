"""Run one report or job from the command line and write its result.

    python -m granary list
    python -m granary run receivable_aging /data/erp --out /reports/aging --param as_of=2026-06-20
    python -m granary run net_revenue /data/erp --out /reports/revenue.csv --format csv

Reports are the public functions of ``granary.plans`` that take
``(spark, root, ...)``; ``--param name=value`` passes keyword parameters as
text.  The result is written with Spark (Parquet by default, or CSV with a
header: ``;``-separated, CRLF lines, nested rows repeated, formula-like text
guarded), so nothing is collected to the driver.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from granary.operators.export import export_csv
from granary.session import build_session

PLAN_MODULES = ("finance", "sales", "ledger", "operations", "audit", "ingest", "warehouse", "landing")


def reports() -> dict:
    """Every report and job by name: public functions of the plan modules taking ``(spark, root)``."""
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"granary.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or fname.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[fname] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="granary", description="Run a granary report over a folder of tables.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports and jobs")
    run = sub.add_parser("run", help="run one report and write its result")
    run.add_argument("report")
    run.add_argument("root", help="folder holding <table>.parquet for every table")
    run.add_argument("--out", required=True, help="output path")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    run.add_argument("--param", action="append", default=[], help="name=value keyword parameter")
    run.add_argument("--master", default=None, help="Spark master, for a local run")
    args = parser.parse_args(argv)

    found = reports()
    if args.command == "list":
        for name in sorted(found):
            doc = (inspect.getdoc(found[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.report not in found:
        print(f"unknown report {args.report!r}; see 'python -m granary list'", file=sys.stderr)
        return 2
    params = dict(p.split("=", 1) for p in args.param)

    spark = build_session(master=args.master)
    df = found[args.report](spark, args.root, **params)
    if args.format == "csv":
        export_csv(df, args.out)
    else:
        df.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
