"""Shared column functions: skew-tolerant ranks and global positions."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from granary.functions.columns import converted_money, rank_within, ratio, with_position
from granary.operators.statements import carry_forward


def test_rank_within_matches_row_number_with_a_hot_key(spark):
    # one key holds most rows, one key is null, others are small
    df = spark.range(20000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).when(F.col("id") % 10 == 7, F.lit(None)).otherwise((F.col("id") % 13).cast("string")).alias("k"),
        (F.col("id") * 7919 % 20011).alias("o"),
    )
    # keep the small test data in many partitions, as a large table would be
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = df.repartitionByRange("k", "o").filter(F.col("k") == "hot").select(F.spark_partition_id()).distinct().count()
        assert parts > 1
        got = rank_within(df, ["k"], ["o"], "r")
        want = df.withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy("o")))
        assert got.count() == 20000
        assert got.exceptAll(want.select(*got.columns)).count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_with_position_is_a_dense_global_order(spark):
    df = spark.range(5000).select((F.col("id") * 31 % 5003).alias("v"))
    got = [r.position for r in with_position(df, [F.col("v")]).orderBy("v").collect()]
    assert got == list(range(1, 5001))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    rows=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.one_of(st.none(), st.sampled_from(["x", "y", "z"]))), min_size=1, max_size=40),
    block=st.integers(1, 7),
)
def test_carry_forward_matches_a_plain_loop(spark, rows, block):
    numbered = [(f, i, v) for i, (f, v) in enumerate(rows)]
    df = spark.createDataFrame(numbered, "file string, line_no long, v string")
    got = {(r.file, r.line_no): r.v for r in carry_forward(df, "file", "line_no", "v", block).collect()}
    last, want = {}, {}
    for f, i, v in numbered:
        if v is not None:
            last[f] = v
        want[(f, i)] = last.get(f)
    assert got == want


def test_positions_hold_when_partitions_are_coalesced(spark):
    df = spark.range(400_000).selectExpr("id", "hash(id) AS v", "repeat('x', 50) AS wide")
    placed = with_position(df, [F.col("v"), F.col("id")]).select("position", "id")
    ends = placed.agg(F.min("position"), F.max("position"), F.countDistinct("position"), F.count("*")).first()
    assert tuple(ends) == (1, 400_000, 400_000, 400_000)


def test_ratio_is_rounded_once(spark):
    row = spark.sql("SELECT 12344996.00BD AS a, 100000000.00BD AS b, 1.00BD AS units, 12.3449996BD AS quote")
    got = row.select(ratio(F.col("a"), F.col("b")), converted_money(F.col("units"), F.col("quote"))).first()
    assert (str(got[0]), str(got[1])) == ("0.1234", "12.34")
