"""Gold marts: daily sales, gross margin and the daily sensor pivot.

All three aggregate before any join: partial aggregation combines rows
map-side, so only one row per group and task crosses the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tezgah.settings import PIVOT_SENSORS

DAILY_SALES_KEYS: tuple[str, ...] = (
    "transaction_date", "store_region", "store_city", "store_name", "store_id", "category",
)
DAILY_SALES_COLUMNS: tuple[str, ...] = (
    "report_date", "store_id", "store_city", "store_name", "category",
    "total_revenue_generated", "store_region", "total_units_sold",
    "total_transaction_done", "average_cart_size", "total_unique_customer", "date_update",
)
GROSS_MARGIN_COLUMNS: tuple[str, ...] = (
    "store_id", "store_name", "category", "total_revenue_generated",
    "total_cost_generated", "gross_profit_margin", "gross_margin_percentage",
    "number_of_units_sold", "unique_customer_id",
)

# Money is summed exactly as decimals, so integer rounding does not depend on row order.
_MONEY = "decimal(28,6)"


def daily_sales_fact(silver_pos: DataFrame, run_date: Column | None = None) -> DataFrame:
    """Revenue, units, lines, mean basket and distinct customers per day, store and category.

    Group keys are compared exactly (case and spaces count, NULL is its own
    group). Revenue and mean basket are exact decimal figures rounded half
    away from zero.
    """
    run_date = run_date if run_date is not None else F.current_date()
    amount = F.col("total_amount").try_cast(_MONEY)
    # An amount beyond the decimal leaves its own group without money figures, not the whole mart.
    too_large = F.coalesce(F.max(F.col("total_amount").isNotNull() & amount.isNull()), F.lit(False))
    agg = silver_pos.groupBy(*DAILY_SALES_KEYS).agg(
        F.when(~too_large, F.try_sum(amount)).alias("__revenue"),
        F.count(amount).alias("__amounts"),
        F.sum("quantity").alias("total_units_sold"),
        F.count("transaction_id").alias("total_transaction_done"),
        F.count_distinct("customer_id").alias("total_unique_customer"),
    )
    mean = F.col("__revenue").try_cast("decimal(30,6)") / F.col("__amounts")
    return agg.select(
        F.col("transaction_date").cast("timestamp_ntz").alias("report_date"),
        "store_id", "store_city", "store_name", "category",
        F.round(F.col("__revenue"), 0).try_cast("bigint").alias("total_revenue_generated"),
        "store_region",
        "total_units_sold",
        "total_transaction_done",
        F.round(mean, 0).try_cast("bigint").alias("average_cart_size"),
        "total_unique_customer",
        run_date.alias("date_update"),
    )


def sales_by_store_category(silver_pos: DataFrame) -> DataFrame:
    """Units, revenue (sum of line totals) and distinct customers per store and category."""
    return silver_pos.groupBy("store_id", "store_name", "category").agg(
        F.sum("quantity").alias("units"),
        F.sum("line_total").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )


def unit_cost_sums(silver_erp: DataFrame, strict: bool = False) -> DataFrame:
    """Sum and number of the orders' total_cost / quantity_received per store and category.

    An order counts only when the ratio exists. With `strict=True` a zero
    divisor raises instead, as plain division does under ANSI mode.
    """
    cost = F.col("total_cost")
    received = F.col("quantity_received")
    ratio = cost / received if strict else F.try_divide(cost, received)
    return silver_erp.groupBy("store_id", "category").agg(F.sum(ratio).alias("cost_sum"), F.count(ratio).alias("costs"))


def mean_unit_cost(sums: DataFrame) -> DataFrame:
    """Unweighted mean cost of an item per store and category; NULL where no order has one."""
    return sums.select("store_id", "category", F.try_divide("cost_sum", "costs").alias("per_item_cost"))


def gross_margin_fact(silver_pos: DataFrame, silver_erp: DataFrame, strict: bool = False) -> DataFrame:
    """All-history revenue, supplier cost, profit and margin per store and category."""
    return margin_by_store_category(sales_by_store_category(silver_pos), mean_unit_cost(unit_cost_sums(silver_erp, strict)))


def margin_by_store_category(sales: DataFrame, unit_costs: DataFrame) -> DataFrame:
    """Margins of grouped sales and unit costs.

    Groups are exact on each side; sales pair with costs when store id and
    category match ignoring case. A sales group matching two cost spellings
    appears twice; unmatched groups vanish.
    """
    s, c = sales.alias("s"), unit_costs.alias("c")
    joined = s.join(
        c,
        (F.lower(F.col("s.store_id")) == F.lower(F.col("c.store_id")))
        & (F.lower(F.col("s.category")) == F.lower(F.col("c.category"))),
        "inner",
    )
    cost = F.col("s.units") * F.col("c.per_item_cost")
    profit = F.col("s.revenue") - cost
    return joined.select(
        F.col("c.store_id").alias("store_id"),
        F.col("s.store_name").alias("store_name"),
        F.col("c.category").alias("category"),
        F.col("s.revenue").alias("total_revenue_generated"),
        cost.alias("total_cost_generated"),
        profit.alias("gross_profit_margin"),
        (F.try_divide(profit, F.col("s.revenue")) * F.lit(100)).alias("gross_margin_percentage"),
        F.col("s.units").alias("number_of_units_sold"),
        F.col("s.customers").alias("unique_customer_id"),
        F.col("s.store_id").alias("__sales_store_id"),
    )


def order_gross_margin(fact: DataFrame) -> DataFrame:
    """Publishing order of the margin mart: sales-side store id, then cost-side category."""
    return fact.orderBy(F.col("__sales_store_id").asc_nulls_last(),
                        F.col("category").asc_nulls_last()).drop("__sales_store_id")


def sensor_pivot(silver_sensor: DataFrame,
                 sensors: Sequence[tuple[str, str]] = PIVOT_SENSORS) -> DataFrame:
    """Daily mean of each named sensor per store, one column per sensor.

    Conditional averages in one aggregate (one shuffle, unlike `pivot`). A
    store-day with only other sensors still appears, with NULL means.
    """
    aggs = [F.avg(F.when(F.col("sensor_name") == F.lit(name), F.col("sensor_value"))).alias(col)
            for name, col in sensors]
    return silver_sensor.groupBy(
        F.to_date("event_ts").alias("event_date"), "store_id", "store_name").agg(*aggs)


def _sql():
    from tezgah.operators.layer_sql import SILVER_ERP_SQL, SILVER_POS_SQL, SILVER_SENSOR_SQL
    daily = f"""
SELECT CAST(transaction_date AS TIMESTAMP) AS report_date, store_id, store_city, store_name, category,
  CAST(round(sum(CAST(total_amount AS DECIMAL(28,6)))) AS BIGINT) AS total_revenue_generated,
  store_region,
  CAST(sum(quantity) AS BIGINT) AS total_units_sold,
  count(transaction_id) AS total_transaction_done,
  CAST(round(sum(CAST(total_amount AS DECIMAL(28,6))) / count(total_amount)) AS BIGINT) AS average_cart_size,
  count(DISTINCT customer_id) AS total_unique_customer,
  current_date AS date_update
FROM ({SILVER_POS_SQL})
GROUP BY transaction_date, store_region, store_city, store_name, store_id, category
"""
    margin = f"""
WITH s AS (SELECT store_id, store_name, category, CAST(sum(quantity) AS BIGINT) AS units,
             sum(line_total) AS revenue, count(DISTINCT customer_id) AS customers
           FROM ({SILVER_POS_SQL}) GROUP BY ALL),
     c AS (SELECT store_id, category,
             avg(total_cost / CASE WHEN quantity_received = 0 THEN NULL ELSE quantity_received END) AS per_item_cost
           FROM ({SILVER_ERP_SQL}) GROUP BY ALL)
SELECT c.store_id, s.store_name, c.category, s.revenue AS total_revenue_generated,
  s.units * c.per_item_cost AS total_cost_generated,
  s.revenue - s.units * c.per_item_cost AS gross_profit_margin,
  (s.revenue - s.units * c.per_item_cost) / NULLIF(s.revenue, 0) * 100 AS gross_margin_percentage,
  s.units AS number_of_units_sold, s.customers AS unique_customer_id
FROM s JOIN c ON lower(s.store_id) = lower(c.store_id) AND lower(s.category) = lower(c.category)
"""
    pivot = f"""
SELECT CAST(event_ts AS DATE) AS event_date, store_id, store_name,
  avg(CASE WHEN sensor_name = 'footfall' THEN sensor_value END) AS avg_footfall,
  avg(CASE WHEN sensor_name = 'weight_kg' THEN sensor_value END) AS avg_weight,
  avg(CASE WHEN sensor_name = 'temp_c' THEN sensor_value END) AS avg_temp,
  avg(CASE WHEN sensor_name = 'humidity_pct' THEN sensor_value END) AS avg_humidity,
  avg(CASE WHEN sensor_name = 'power_kw' THEN sensor_value END) AS avg_power
FROM ({SILVER_SENSOR_SQL}) GROUP BY ALL
"""
    return daily, margin, pivot


# Reference SQL (DuckDB) of the three marts over the landed tables.
DAILY_SALES_FACT_SQL, GROSS_MARGIN_FACT_SQL, SENSOR_PIVOT_SQL = _sql()
