"""Approximate aggregates and the audit sample against exact DuckDB figures, within their error bounds."""

from __future__ import annotations

import bisect
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_dir, duck
from tezgah.operators import approx, layer_sql
from tezgah.plans import jobs

FOLDERS = ["sf0.01", "odd"]


def _groups(con, sql):
    out = defaultdict(list)
    for *key, v in con.sql(sql).fetchall():
        out[tuple(key)].append(v)
    return {k: sorted(v) for k, v in out.items()}


def _rank_ok(values, v, q, slack):
    """True when `v` occurs in sorted `values` at a 1-based rank r with |r - q*n| <= slack."""
    lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
    if lo == hi:
        return False
    n = len(values)
    target = q * n
    nearest = min(max(target, lo + 1), hi)
    return abs(nearest - target) <= slack


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_customers_within_bounds(spark, folder):
    d = data_dir(folder)
    exact = {
        (k, day): (n, lines) for k, day, n, lines in duck(d).sql(f"""
            SELECT upper(trim(store_id)), transaction_date, count(DISTINCT customer_id), count(*)
            FROM ({layer_sql.SILVER_POS_SQL})
            WHERE transaction_date IS NOT NULL AND store_id IS NOT NULL GROUP BY ALL""").fetchall()}
    got = {(r.store_key, r.transaction_date): (r.customers_est, r.lines)
           for r in jobs.approx_distinct_customers_daily(spark, d).collect()}
    assert got.keys() == exact.keys()
    for key, (est, lines) in got.items():
        n, want_lines = exact[key]
        assert lines == want_lines, key
        if n < 100:
            assert abs(est - n) <= 1, (key, est, n)
        else:
            assert abs(est - n) <= 0.1 * n, (key, est, n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_basket_quantiles_are_ranked_amounts(spark, folder):
    d = data_dir(folder)
    amounts = _groups(duck(d), f"""
        SELECT upper(trim(store_id)), total_amount FROM ({layer_sql.SILVER_POS_SQL})
        WHERE store_id IS NOT NULL AND total_amount IS NOT NULL""")
    rows = jobs.approx_basket_quantiles(spark, d).collect()
    assert {(r.store_key,) for r in rows} == set(amounts)
    for r in rows:
        values = amounts[(r.store_key,)]
        assert r.lines == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, v, q, 0.01 * len(values)), (r.store_key, q, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_sensor_percentiles_are_ranked_values(spark, folder):
    d = data_dir(folder)
    values = _groups(duck(d), f"""
        SELECT store_id, sensor_name, sensor_value FROM ({layer_sql.SILVER_SENSOR_SQL})
        WHERE sensor_name IS NOT NULL AND sensor_value IS NOT NULL""")
    rows = jobs.approx_sensor_percentiles(spark, d).collect()
    assert {(r.store_id, r.sensor_name) for r in rows} == set(values)
    for r in rows:
        vs = values[(r.store_id, r.sensor_name)]
        assert r.readings == len(vs)
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert _rank_ok(vs, v, q, 0.01 * len(vs) + 1), (r.store_id, r.sensor_name, q, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_match_exact_counts(spark, folder):
    d = data_dir(folder)
    assert_same(jobs.heavy_hitter_skus(spark, d), duck(d), approx.HEAVY_HITTER_SKUS_SQL)


def _row_hashes(df, cols):
    """Multiset of per-row hashes of `cols`, a compact stand-in for the rows themselves."""
    return Counter(r.h for r in df.select(F.xxhash64(*cols).alias("h")).collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_audit_sample_size_membership_and_reproducibility(spark, folder):
    d = data_dir(folder)
    silver = jobs.merge_pos_silver(spark, d)
    cols = [c for c in silver.columns if c not in ("load_timestamp", "processed_time")]
    sample = jobs.sampled_pos_audit(spark, d)
    picked = _row_hashes(sample, cols)
    population = _row_hashes(silver, cols)
    for h, k in picked.items():
        assert population[h] >= k
    per_store = Counter({r.store_key: r.n for r in sample.groupBy("store_key").agg(F.count("*").alias("n")).collect()})
    sizes = {r.k: r.n for r in silver.groupBy(F.upper(F.trim("store_id")).alias("k")).agg(F.count("*").alias("n")).collect()}
    f = 0.01
    for key, n in sizes.items():
        assert abs(per_store.get(key, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 2, key
    # The same seed gives the same sample however the input is partitioned.
    again = approx.sampled_pos_audit(silver.repartition(5), 0.01, 20240101)
    assert _row_hashes(again, cols) == picked


def test_sample_keeps_about_the_fraction_of_a_large_input(spark):
    rows = spark.range(200_000).selectExpr("id", "cast(id % 7 AS string) AS s")
    n = approx.sample_rows(rows, 0.1, 7, ["id", "s"]).count()
    assert abs(n - 20_000) <= 4 * math.sqrt(200_000 * 0.1 * 0.9)
