"""Customer statement parsing and one-to-one matching, against a brute-force matcher."""

from __future__ import annotations

import decimal
import random

from granary.operators import statements as stm

D = decimal.Decimal

# Statement text made up for the test: two files, headings far apart so that
# the customer is carried across blocks, a currency line, an index-unit line
# with its quote, leading zeros in the key and a line that is not a detail.
LINES = [
    ("f1", 1, "Cliente: 7-Fazenda Boa Vista  Fone: 5555"),
    ("f1", 2, "0012-1/1 10/05/26 1.000,00 1.000,00 R$"),
    ("f1", 3, "TOTAL DO CLIENTE 1.000,00"),
    ("f1", 4, "12-01/2 10/06/26 1.000,00 400,50 R$"),
    ("f1", 5, "Cliente: 9-Agro Dois"),
    ("f1", 6, "55-U/1 01/07/26 12.500,00 12.750,00 SOJ$ 127,50000 100,00"),
    ("f1", 7, "12-1/1 10/05/26 -250,00 -250,00 R$"),
    ("f2", 1, "Cliente: 9-Agro Dois  Fone: 1"),
    ("f2", 2, "77-A/3 00/00/00 1,00 1,00 R$"),
]


def test_extract_carries_customer_and_reads_amounts(spark):
    lines = spark.createDataFrame(LINES, "file string, line_no long, text string")
    got = {
        (r.file, r.line_no): (r.customer_id, r.doc_number, r.doc_series, r.number, r.unit, r.open_money, r.balance)
        for r in stm.extract_statement_rows(lines, block_size=2).collect()
    }
    assert got == {
        ("f1", 2): ("7", "0012", "1", "1", "R$", D("1000.00"), D("1000.00")),
        ("f1", 4): ("7", "12", "01", "2", "R$", D("400.50"), D("400.50")),
        ("f1", 6): ("9", "55", "U", "1", "SOJ$", D("12750.00"), D("100.00")),
        ("f1", 7): ("9", "12", "1", "1", "R$", D("-250.00"), D("-250.00")),
        ("f2", 2): ("9", "77", "A", "3", "R$", D("1.00"), D("1.00")),
    }


def _norm(v):
    t = (v or "").strip()
    if t == "":
        return "0"
    if t.isdigit():
        return t.lstrip("0") or "0"
    return t.upper()


def brute_force(local, statement, tol=D("0.01")):
    """The greedy pairing written out plainly: per key, same customer first, then in order."""
    key = lambda r: (_norm(r["doc_number"]), _norm(r["doc_series"]), _norm(str(r["number"])))
    keys = {key(r) for r in local} | {key(r) for r in statement}
    out = []
    for k in keys:
        ls = sorted([r for r in local if key(r) == k], key=lambda r: r["installment_id"])
        ss = sorted([r for r in statement if key(r) == k], key=lambda r: (r["file"], r["line_no"]))
        while ls and ss:
            pair = next(((i, j) for i, a in enumerate(ls) for j, b in enumerate(ss) if a["customer_id"] == b["customer_id"]), (0, 0))
            a, b = ls.pop(pair[0]), ss.pop(pair[1])
            if abs(a["balance"] - b["balance"]) > tol:
                out.append((stm.DIFFERENT, a["installment_id"], b["line_no"]))
        out += [(stm.LOCAL_ONLY, a["installment_id"], None) for a in ls]
        out += [(stm.EXTERNAL_ONLY, None, b["line_no"]) for b in ss]
    return sorted(out, key=str)


def test_matching_equals_brute_force_on_random_rows(spark):
    rng = random.Random(7)
    local, statement = [], []
    for i in range(300):
        row = {
            "doc_number": rng.choice(["10", "010", "11", "12"]),
            "doc_series": rng.choice(["1", "01", "", None, "u"]),
            "number": rng.choice([1, 2]),
            "customer_id": rng.choice(["A", "B", "C"]),
            "balance": D(rng.choice(["5.00", "5.01", "7.00"])),
        }
        if rng.random() < 0.5:
            local.append(dict(row, installment_id=i, unit="R$"))
        else:
            statement.append(dict(row, file="f", line_no=i, unit="R$", number=str(row["number"])))
    ldf = spark.createDataFrame(
        [(r["installment_id"], r["customer_id"], r["doc_number"], r["doc_series"], r["number"], r["unit"], r["balance"]) for r in local],
        "installment_id long, customer_id string, doc_number string, doc_series string, number int, unit string, balance decimal(18,2)",
    )
    sdf = spark.createDataFrame(
        [(r["file"], r["line_no"], r["customer_id"], r["doc_number"], r["doc_series"], r["number"], r["unit"], r["balance"]) for r in statement],
        "file string, line_no long, customer_id string, doc_number string, doc_series string, number string, unit string, balance decimal(18,2)",
    )
    got = sorted(((r.status, r.installment_id, r.line_no) for r in stm.match_statement(ldf, sdf).collect()), key=str)
    assert got == brute_force(local, statement)


def test_summary_net_effect(spark):
    rows = [
        (stm.LOCAL_ONLY, "R$", None, D("10.00"), None, D("10.00")),
        (stm.EXTERNAL_ONLY, None, "R$", None, D("4.00"), D("-4.00")),
        (stm.DIFFERENT, "R$", "R$", D("3.00"), D("1.00"), D("2.00")),
    ]
    df = spark.createDataFrame(rows, "status string, local_unit string, statement_unit string, local_balance decimal(18,2), statement_balance decimal(18,2), difference decimal(18,2)")
    got = {r.status: r.net_effect for r in stm.audit_summary(df).collect()}
    assert got == {stm.LOCAL_ONLY: D("10.00"), stm.EXTERNAL_ONLY: D("-4.00"), stm.DIFFERENT: D("2.00")}


RULES = [(2, "second", "card"), (1, "receivables fund", "fund")]


def test_first_memo_rule_wins(spark):
    # made-up memo texts and rules
    memos = [("Sold to the FUND by card",), ("paid by Card",), ("nothing",), (None,)]
    rules = spark.createDataFrame(RULES, "priority int, label string, pattern string")
    got = [r.pattern for r in stm.label_memos(spark.createDataFrame(memos, "memo string"), rules).collect()]
    assert got == ["receivables fund", "second", stm.NO_PATTERN, stm.NO_PATTERN]


def test_breaks_counted_by_type_and_pattern_with_late_receipts(spark):
    matched = spark.createDataFrame(
        [(stm.LOCAL_ONLY, 1, D("10.00")), (stm.DIFFERENT, 2, D("-3.00")), (stm.EXTERNAL_ONLY, None, D("-5.00"))],
        "status string, installment_id long, difference decimal(18,2)",
    )
    inst = spark.createDataFrame([(1, "DP", "Fund"), (2, "DP", None)], "installment_id long, doc_type string, memo string")
    source = spark.createDataFrame([(10, 1, "N"), (11, 1, "E"), (12, 2, "N")], "settlement_id long, installment_id long, status string")
    replica = spark.createDataFrame([(12,)], "settlement_id long")
    rules = spark.createDataFrame(RULES, "priority int, label string, pattern string")
    got = {(r.dimension, r.value): (r.breaks, r.difference, r.late_receipts) for r in stm.explain_breaks(matched, inst, source, replica, rules).collect()}
    assert got == {
        ("document type", "DP"): (2, D("7.00"), 1),
        ("memo pattern", "receivables fund"): (1, D("10.00"), 1),
        ("memo pattern", stm.NO_PATTERN): (1, D("-3.00"), 0),
    }
