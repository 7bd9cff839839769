"""granary: finance and ERP analytics for a farm-supply distributor, on Spark.

The library turns a raw replica of an ERP (sales invoices, receivable and payable
installments, settlements, index quotes, journal entries, stock history) into the
reports a finance team runs: open balances at any date in currency or commodity
units, aging and cash flow, net revenue and rankings, ledger roll-ups and
statements, reconciliations and incremental loads.

Layout:

- ``granary.sources``: table readers with explicit schemas.
- ``granary.functions``: reusable column expressions.
- ``granary.operators``: pure DataFrame-in, DataFrame-out business operators.
- ``granary.plans``: named reports that read a folder of tables and apply the
  operators with their default parameters.
- ``granary.streaming``: the streaming upsert of settlement changes.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
