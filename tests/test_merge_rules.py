"""The insert-only merge rule on small hand-made batches, with broadcast joins off and on."""

from __future__ import annotations

import datetime as dt

import pytest

from tezgah.operators.silver import first_batch_rows

T1, T2, T3 = (dt.datetime(2024, 7, d) for d in (1, 2, 3))

# (key, second key, value, landed_at): repeated keys within and across batches, NULL keys, exact repeats.
ROWS = [
    ("A", "x", 1, T1), ("A", "x", 2, T1),      # one batch, same key: both enter
    ("A", "x", 3, T2),                          # later batch, known key: left out
    ("B", "x", 4, T2), ("B", "x", 4, T2),      # exact repeat in its first batch: both enter
    ("B", "x", 5, T3),                          # later batch: left out
    (None, "x", 6, T1), (None, "x", 6, T2),    # NULL key: always enters
    ("A", None, 7, T3),                         # NULL second key: always enters
    ("C", "y", 8, T3),
]
WANT = sorted([("A", "x", 1, T1), ("A", "x", 2, T1), ("B", "x", 4, T2), ("B", "x", 4, T2),
               (None, "x", 6, T1), (None, "x", 6, T2), ("A", None, 7, T3), ("C", "y", 8, T3)], key=str)


@pytest.mark.parametrize("threshold", ["-1", "10485760"])
def test_first_batch_rows(spark, threshold):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        df = spark.createDataFrame(ROWS, "k string, k2 string, v int, landed_at timestamp_ntz")
        got = sorted((tuple(r) for r in first_batch_rows(df, ["k", "k2"]).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == WANT


def test_null_keys_spread_over_partitions(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(20_000).selectExpr(
            "CASE WHEN id % 3 = 0 THEN NULL ELSE cast(id AS string) END AS k",
            "id AS v", "timestamp_ntz'2024-07-01 00:00:00' AS landed_at")
        out = first_batch_rows(rows, ["k"])
        assert out.count() == 20_000
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_keys_are_not_broadcast(spark):
    """Estimated sizes may be far too small, so even a tiny merge joins sorted sides."""
    df = spark.createDataFrame(ROWS, "k string, k2 string, v int, landed_at timestamp_ntz")
    plan = first_batch_rows(df, ["k", "k2"])._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_columns_that_nobody_asks_for_are_not_computed(spark):
    rows = spark.range(9).selectExpr("cast(id AS string) AS k", "id % 2 AS file", "id * 7 AS unused", "timestamp_ntz'2024-07-01 00:00:00' AS landed_at")
    plan = first_batch_rows(rows, ["k"], spread_by=("file",)).select("k")._jdf.queryExecution().executedPlan().toString()
    assert "unused" not in plan
