"""Finance reports against their reference SQL, plus hand-worked cases."""

from __future__ import annotations

import pytest

from granary.plans import finance as P
from tests.oracle import compare, duck

CASES = [
    ("quote_as_of", P.quote_as_of, P.QUOTE_AS_OF_SQL, ["branch_id", "index_id"]),
    ("settlement_totals", P.settlement_totals, P.SETTLEMENT_TOTALS_SQL, ["installment_id"]),
    ("receivable_balance", P.receivable_balance, P.RECEIVABLE_BALANCE_SQL, ["installment_id"]),
    ("payable_balance", P.payable_balance, P.PAYABLE_BALANCE_SQL, ["installment_id"]),
    ("open_items", P.open_items, P.OPEN_ITEMS_SQL, ["installment_id"]),
    ("receivable_aging", P.receivable_aging, P.RECEIVABLE_AGING_SQL, ["installment_id"]),
    ("payable_aging", P.payable_aging, P.PAYABLE_AGING_SQL, ["installment_id"]),
    ("receivable_aging_summary", P.receivable_aging_summary, P.RECEIVABLE_AGING_SUMMARY_SQL, ["bucket", "unit"]),
    ("receivables_summary", P.receivables_summary, P.RECEIVABLES_SUMMARY_SQL, ["level", "branch_id", "partner_id", "unit"]),
    ("value_at_origin", P.value_at_origin, P.VALUE_AT_ORIGIN_SQL, ["index_id"]),
    ("payables_summary", P.payables_summary, P.PAYABLES_SUMMARY_SQL, ["level", "branch_id", "partner_id"]),
    ("title_rollup", P.title_rollup, P.TITLE_ROLLUP_SQL, ["side", "title_id"]),
    ("installment_schedule", P.installment_schedule, P.INSTALLMENT_SCHEDULE_SQL, ["position"]),
    ("finance_facts", P.finance_facts, P.FINANCE_FACTS_SQL, ["installment_id"]),
    ("customer_exposure", P.customer_exposure, P.CUSTOMER_EXPOSURE_SQL, ["partner_id"]),
    ("settlement_listing", P.settlement_listing, P.SETTLEMENT_LISTING_SQL, ["settlement_id"]),
    ("settlement_summary", P.settlement_summary, P.SETTLEMENT_SUMMARY_SQL, ["side", "period", "branch_id"]),
    ("punctuality", P.punctuality, P.PUNCTUALITY_SQL, ["settlement_id"]),
    ("punctuality_summary", P.punctuality_summary, P.PUNCTUALITY_SUMMARY_SQL, ["side", "level", "month", "branch_id"]),
    ("daily_cash_flow", P.daily_cash_flow, P.DAILY_CASH_FLOW_SQL, ["due_date"]),
    ("cash_projection", P.cash_projection, P.CASH_PROJECTION_SQL, ["period"]),
    ("cash_aging", P.cash_aging, P.CASH_AGING_SQL, ["bucket"]),
    ("top_exposures", P.top_exposures, P.TOP_EXPOSURES_SQL, ["rank"]),
    ("receivables_report", P.receivables_report, P.RECEIVABLES_REPORT_SQL, ["installment_id"]),
]


@pytest.mark.parametrize("name,plan,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_against_sql(spark, request, folder, name, plan, sql, key):
    root = request.getfixturevalue(folder)
    compare(plan(spark, root), duck(root, sql), key)
