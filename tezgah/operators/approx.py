"""Approximate aggregates, heavy hitters and reproducible samples over silver.

Every estimate here is a mergeable partial aggregate: each task builds a
small sketch per group and only the sketches cross the shuffle, so cost and
memory grow with the number of groups, not with the rows of a group. A
store or product holding a third of all rows is therefore no hot spot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tezgah.functions.text import store_key

# Sketch size of the distinct-customer estimates: 2^14 buckets, about 0.8% relative standard error.
HLL_LG_K = 14
# Rank accuracy of the quantile sketches: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def customer_sketches(silver_pos: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One distinct-customer sketch and the line count per store key and sale day.

    Sketches of several days or runs can be merged with `hll_union_agg`
    instead of re-reading history.
    """
    rows = silver_pos.select(store_key(F.col("store_id")).alias("store_key"), "transaction_date", "customer_id")
    rows = rows.where(F.col("store_key").isNotNull() & F.col("transaction_date").isNotNull())
    return rows.groupBy("store_key", "transaction_date").agg(
        F.hll_sketch_agg("customer_id", lg_k).alias("customer_sketch"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_distinct_customers_daily(silver_pos: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct loyalty customers and exact line count per store key and day."""
    s = customer_sketches(silver_pos, lg_k)
    return s.select("store_key", "transaction_date",
                    F.hll_sketch_estimate("customer_sketch").alias("customers_est"), "lines")


def _quantiles(df: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float],
               names: Sequence[str], count_name: str, accuracy: int) -> DataFrame:
    """Exact row count and approximate quantiles `qs` of `value` per group, one column each."""
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name),
                                F.percentile_approx(value, list(qs), accuracy).alias("__q"))
    return agg.select(*keys, count_name, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def approx_basket_quantiles(silver_pos: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per store key, with exact line counts.

    Each quantile is an amount that occurs in the store's lines.
    """
    rows = silver_pos.select(store_key(F.col("store_id")).alias("store_key"), "total_amount")
    rows = rows.where(F.col("store_key").isNotNull() & F.col("total_amount").isNotNull())
    return _quantiles(rows, ["store_key"], "total_amount", (0.5, 0.9, 0.99), ("p50", "p90", "p99"),
                      "lines", accuracy)


def approx_sensor_percentiles(silver_sensor: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of each sensor per store, with exact reading counts."""
    rows = silver_sensor.where(F.col("sensor_name").isNotNull() & F.col("sensor_value").isNotNull())
    return _quantiles(rows, ["store_id", "sensor_name"], "sensor_value", (0.05, 0.5, 0.95),
                      ("p05", "p50", "p95"), "readings", accuracy)


def heavy_hitter_skus(silver_pos: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least `min_share` of all lines with a product, with their line counts and shares.

    Counts are exact: a per-product count aggregates map-side to one row per
    product and task, which is cheaper than any sketch whose candidates would
    need a second pass.
    """
    rows = silver_pos.where(F.col("product_sku").isNotNull()).select("product_sku")
    counts = rows.groupBy("product_sku").agg(F.count(F.lit(1)).alias("lines_est"))
    # The total sums the per-product counts, so the subquery reuses their shuffle
    # instead of recomputing silver.
    total = counts.select(F.sum("lines_est")).scalar()
    return counts.where(F.col("lines_est") >= F.lit(min_share) * total).select(
        "product_sku", "lines_est", (F.col("lines_est") / total).alias("share_est"))


def _unit_hash(cols: Sequence[str], seed: int) -> Column:
    """A uniform number in [0, 1) from the row's values and the seed; the same row always gets the same number."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def sample_rows(rows: DataFrame, fraction: float, seed: int, by: Sequence[str]) -> DataFrame:
    """Rows kept independently with probability `fraction`, decided by a seeded hash of the `by` columns.

    Unlike `DataFrame.sample`, the choice does not depend on how the input
    is partitioned, so the same seed and rows give the same sample on any
    cluster. Identical rows share one decision. No shuffle is needed.
    """
    return rows.where(_unit_hash(by, seed) < F.lit(fraction))


# Columns that tell silver POS lines apart (exact repeats aside): the sample decision hashes these.
AUDIT_IDENTITY: tuple[str, ...] = (
    "file_name", "transaction_id", "product_sku", "transaction_time", "quantity", "total_amount",
)


def sampled_pos_audit(silver_pos: DataFrame, fraction: float = 0.01, seed: int = 20240101,
                      identity: Sequence[str] = AUDIT_IDENTITY) -> DataFrame:
    """A reproducible `fraction` sample of silver POS lines with their store key.

    The decision hashes a few identifying columns rather than the whole
    row: the run clocks must take no part, and a narrow predicate keeps
    planning cheap when it is pushed down through the cleaning steps.
    """
    return sample_rows(silver_pos, fraction, seed, identity).withColumn("store_key", store_key(F.col("store_id")))


def _sql():
    from tezgah.operators.layer_sql import SILVER_POS_SQL
    return f"""
WITH c AS (SELECT product_sku, count(*) AS lines_est FROM ({SILVER_POS_SQL})
           WHERE product_sku IS NOT NULL GROUP BY product_sku),
     n AS (SELECT sum(lines_est) AS total FROM c)
SELECT product_sku, lines_est, lines_est / total AS share_est FROM c, n
WHERE lines_est >= 0.01 * total
"""


# Reference SQL (DuckDB) of the heavy hitters; their counts are exact.
HEAVY_HITTER_SKUS_SQL = _sql()
