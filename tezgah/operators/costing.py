"""Margins with the cost that goods had when they were sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tezgah.functions.text import category_key, store_key
from tezgah.operators.layer_sql import SILVER_POS_SQL
from tezgah.operators.supply import CURRENT_ORDERS_SQL


def delivery_costs(current_orders: DataFrame) -> DataFrame:
    """Mean item cost of each product and delivery day; a delivery without cost or quantity has none."""
    item_cost = F.try_divide(F.col("total_cost"), F.col("quantity_received"))
    return (current_orders.where(F.col("actual_delivery").isNotNull() & F.col("product_sku").isNotNull() & item_cost.isNotNull())
            .groupBy("product_sku", F.col("actual_delivery").alias("day")).agg(F.avg(item_cost).alias("item_cost")))


def cost_by_day(days: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The item cost that holds on each (product_sku, day): that of the latest delivery up to then.

    Sale days and delivery days are put in one order per product, and each
    takes the last cost before it. That sorts at most two rows a day for each
    product, however often it sells, and pairs no sale with several deliveries.
    """
    both = days.select("product_sku", "day").distinct().withColumn("item_cost", F.lit(None).cast("double")).unionByName(deliveries)
    day = both.groupBy("product_sku", "day").agg(F.max("item_cost").alias("item_cost"))
    so_far = Window.partitionBy("product_sku").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return day.withColumn("item_cost", F.last("item_cost", ignorenulls=True).over(so_far))


def margin_at_delivery_cost(silver_pos: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Monthly margin per store and category, each sale costed at its product's latest delivery by that day.

    Sales before a product's first delivery have no cost. They are counted,
    but left out of revenue, cost and profit.
    """
    sold = silver_pos.where(F.col("transaction_date").isNotNull() & F.col("line_total").isNotNull())
    sums = sold.groupBy("product_sku", F.col("transaction_date").alias("day"), store_key(F.col("store_id")).alias("store_key"),
                        category_key(F.col("category")).alias("category_key")).agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue"))
    days = sold.where(F.col("product_sku").isNotNull()).select("product_sku", F.col("transaction_date").alias("day"))
    costed = sums.join(cost_by_day(days, delivery_costs(current_orders)), ["product_sku", "day"], "left")
    has_cost = F.col("item_cost").isNotNull()
    month = costed.groupBy(F.trunc("day", "month").alias("month"), "store_key", "category_key").agg(
        F.coalesce(F.sum(F.when(has_cost, F.col("lines"))), F.lit(0)).alias("costed_lines"),
        F.coalesce(F.sum(F.when(~has_cost, F.col("lines"))), F.lit(0)).alias("uncosted_lines"),
        F.sum(F.when(has_cost, F.col("revenue"))).alias("revenue"), F.sum(F.col("units") * F.col("item_cost")).alias("cost"))
    profit = F.col("revenue") - F.col("cost")
    return month.withColumns({"profit": profit, "margin_pct": F.try_divide(profit, F.col("revenue")) * 100})


# Reference SQL (DuckDB) of the margin at delivery cost.
MARGIN_AT_DELIVERY_COST_SQL = f"""
WITH d AS (SELECT product_sku, actual_delivery AS day, avg(total_cost / quantity_received) AS item_cost
           FROM ({CURRENT_ORDERS_SQL}) WHERE actual_delivery IS NOT NULL AND total_cost IS NOT NULL AND quantity_received <> 0 GROUP BY ALL),
     s AS (SELECT * FROM ({SILVER_POS_SQL}) WHERE transaction_date IS NOT NULL AND line_total IS NOT NULL),
     c AS (SELECT s.*, d.item_cost FROM s ASOF LEFT JOIN d ON s.product_sku = d.product_sku AND s.transaction_date >= d.day)
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, upper(trim(store_id)) AS store_key, lower(trim(category)) AS category_key,
  count(item_cost) AS costed_lines, count(*) - count(item_cost) AS uncosted_lines,
  sum(line_total) FILTER (item_cost IS NOT NULL) AS revenue, sum(quantity * item_cost) AS cost,
  revenue - cost AS profit, profit / nullif(revenue, 0) * 100 AS margin_pct
FROM c GROUP BY ALL
"""
