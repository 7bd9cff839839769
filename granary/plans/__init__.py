"""Named reports and jobs over a folder of replicated ERP tables.

Every function takes ``(spark, root, **parameters)`` and returns a DataFrame:

- ``finance``: open balances, aging, summaries, cash flow, punctuality.
- ``sales``: net revenue, invoice listings and documents, rankings, masters.
- ``ledger``: balances, roll-ups, statements, ratios, managerial ledger.
- ``operations``: stock positions, title reconciliation, executive indicators.
- ``audit``: exclusions, write-offs, snapshot drift, parity, refresh, CSV export.
- ``ingest``: windowed keyed loads and the streaming settlement upsert.
- ``warehouse``: star schema, branch directory, backfill, delete repair, freshness.
- ``landing``: the replica rewritten with trimmed codes, clustered by date.
"""
