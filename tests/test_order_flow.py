"""Sales-order and purchasing reports against their reference SQL."""

from __future__ import annotations

import pytest

from granary.functions.columns import running_total_within
from granary.plans import audit


def test_running_totals_hold_where_one_key_fills_several_partitions(spark):
    rows = spark.range(5000).selectExpr("if(id % 3 = 0, id % 7, null) AS k", "id", "cast(id % 11 - 4 AS decimal(38,2)) AS v")
    got = running_total_within(rows.repartition(7), ["k"], ["id"], "v", "total").orderBy("id").collect()
    totals: dict = {}
    for r in got:
        totals[r.k] = totals.get(r.k, 0) + r.v
        assert r.total == totals[r.k]
    assert len(got) == 5000


def test_relations_of_empty_tables_are_listed(spark):
    tables = {n: spark.createDataFrame([], "a string, b string") for n in ("x", "y")}
    got = audit.aud.relation_coverage(tables, {"x.b": "y.a"}).collect()
    assert [tuple(r) for r in got] == [("x.b", 0, 0, 0, 0, 0)]


def test_references_and_keys_are_counted_in_one_aggregate(spark):
    uses = spark.createDataFrame([(" a",), ("a ",), ("a",), ("A",), ("A",), ("c",), (None,), ("  ",)], "k string")
    keys = spark.createDataFrame([("a", 7), ("a", 8), ("b", None), (None, 9), (" ", 9)], "k string, n int")
    more = spark.createDataFrame([("b", 7), ("x", 10), ("x", 11), (None, 9)], "k string, n int")
    got = audit.aud.relation_coverage({"uses": uses, "more": more, "keys": keys}, {"uses.k": "keys.k", "more.k": "keys.k", "more.n": "keys.n"})
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {"uses.k": (8, 2, 3, 3, 2), "more.k": (4, 1, 1, 2, 1), "more.n": (4, 0, 2, 2, 2)}
    # The only join adds relations of empty tables.
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
