import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortkit.operators.lookup import attach_by_key
from cohortkit.operators.quantiles import approx_quantiles, bin_at_breaks, exact_quantiles
from cohortkit.operators.scan import later_minimum

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=60), st.sampled_from([2, 3, 8]))
def test_exact_quantiles_match_numpy(spark, values, buckets):
    df = spark.createDataFrame([(float(v) / 4,) for v in values], "x double")
    got = list(exact_quantiles(df, "x", PROBS, buckets=buckets).first())
    want = np.quantile(np.array(values, dtype=float) / 4, PROBS)  # numpy's default is type 7
    assert got == pytest.approx(list(want), abs=1e-9)


def test_exact_quantiles_with_weights_and_nulls(spark):
    df = spark.createDataFrame([(1.0, 3), (2.0, 1), (None, 5), (10.0, 2)], "x double, w bigint")
    got = list(exact_quantiles(df.where("x is not null"), "x", [0.0, 0.5, 1.0], weight="w").first())
    want = np.quantile([1, 1, 1, 2, 10, 10], [0.0, 0.5, 1.0])
    assert got == pytest.approx(list(want))


def test_exact_quantiles_of_nothing_are_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert list(exact_quantiles(df, "x", [0.5]).first()) == [None]


def test_approx_quantiles_keep_exact_ends_and_rank_bound(spark):
    values = np.arange(1, 2001, dtype=float)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = list(approx_quantiles(df, "x", [0.0, 0.5, 1.0]).first())
    assert got[0] == 1.0 and got[2] == 2000.0
    assert abs(got[1] - 1000.5) <= 0.001 * len(values) + 1


def test_bins_are_right_closed_and_lowest_is_null(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.5,), (4.0,)], "x double")
    out = bin_at_breaks(df, "x", F.array(*[F.lit(v) for v in (1.0, 2.0, 4.0)])).orderBy("x").collect()
    assert [(r["bin"], r["lower"], r["upper"]) for r in out] == [
        (None, None, None), (1, 1.0, 2.0), (2, 2.0, 4.0), (2, 2.0, 4.0)
    ]


def test_repeated_breaks_fail(spark):
    df = spark.createDataFrame([(1.0,)], "x double")
    with pytest.raises(Exception, match="not unique"):
        bin_at_breaks(df, "x", F.array(F.lit(1.0), F.lit(1.0), F.lit(2.0))).collect()


@pytest.mark.parametrize("hot_rows", [1, 3, 10_000])
def test_attach_by_key_matches_a_plain_join(spark, hot_rows):
    rows = spark.createDataFrame(
        [(i, "hot" if i % 3 else f"k{i % 7}") for i in range(60)] + [(100, None), (101, "absent")],
        "id INT, k STRING",
    )
    table = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first_id"))
    table = table.where(F.col("k").isNull() | (F.col("k") != "absent"))
    got = attach_by_key(rows, table, ["k"], weight="n", values=["first_id"], hot_rows=hot_rows, max_hot_keys=2)
    want = rows.join(table, rows["k"].eqNullSafe(table["k"]), "left").select(rows["id"], "first_id")
    assert sorted(map(tuple, got.select("id", "first_id").collect())) == sorted(map(tuple, want.collect()))


def test_attach_by_key_spreads_a_hot_key_over_join_tasks(spark):
    """With the lookup forced to a shuffle join, a key holding most rows still lands in many tasks."""
    rows = spark.range(4000).select(
        F.col("id"), F.when(F.col("id") % 10 == 0, F.concat(F.lit("k"), F.col("id"))).otherwise("hot").alias("k")
    )
    table = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first_id"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        got = attach_by_key(rows, table, ["k"], weight="n", values=["first_id"], hot_rows=100)
        tasks = got.where(F.col("k") == "hot").select(F.spark_partition_id().alias("p")).distinct().count()
        assert got.where(F.col("first_id").isNull()).count() == 0
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert tasks > 1


@SLOW
@given(st.lists(st.integers(0, 40), min_size=1, max_size=50), st.sampled_from([2, 3, 5]))
def test_later_minimum_matches_brute_force(spark, loads, block):
    rows = [("f" if i % 4 else "g", i + 1, loads[i]) for i in range(len(loads))]
    df = spark.createDataFrame(rows, "seq STRING, pos BIGINT, v INT")
    got = {(r["seq"], r["pos"]): r["later_min"] for r in later_minimum(df, "seq", "pos", "v", block=block).collect()}
    for seq, pos, _ in rows:
        later = [v for s, p, v in rows if s == seq and p > pos]
        assert got[(seq, pos)] == (min(later) if later else None)


def test_first_decimal_follows_the_shortest_text(spark):
    from cohortkit.functions.columns import first_decimal_is_five

    expected = {28.5: True, 3.5999999999999996: True, 0.57: True, 12345678.5: True, 3.6: False, 0.05: False, 1.5e-7: False, 5.0: False, 1.5e30: False, None: False}
    rows = spark.createDataFrame([(x,) for x in expected], "x double")
    assert {row["x"]: row["five"] for row in rows.select("x", first_decimal_is_five("x").alias("five")).collect()} == expected
