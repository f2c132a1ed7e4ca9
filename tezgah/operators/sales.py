"""Sales analytics over silver point-of-sale lines.

Every report aggregates line-level rows first (partial aggregation, one
shuffle on the report's keys); windows run only over the aggregated rows,
whose count is bounded by stores x days or stores x products, never by lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tezgah.functions.text import category_key, store_key


def _with_store_key(silver_pos: DataFrame) -> DataFrame:
    return silver_pos.withColumn("store_key", store_key(F.col("store_id")))


def store_hourly_sales(silver_pos: DataFrame) -> DataFrame:
    """Lines, units, revenue and selling days per store and hour of day."""
    rows = _with_store_key(silver_pos).where(
        F.col("transaction_ts").isNotNull() & F.col("store_key").isNotNull())
    return rows.groupBy("store_key", F.hour("transaction_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("revenue"),
        F.count_distinct("transaction_date").alias("days"))


def top_products_by_store(silver_pos: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling products of each store by revenue (ties by product_sku).

    Ranks follow an exact decimal sum, since a sum of floats depends on the order of the rows.
    """
    rows = _with_store_key(silver_pos).where(
        F.col("store_key").isNotNull() & F.col("product_sku").isNotNull()
        & F.col("total_amount").isNotNull())
    per_product = rows.groupBy("store_key", "product_sku").agg(
        F.sum("total_amount").alias("revenue"), F.sum("quantity").alias("units"),
        F.sum(F.col("total_amount").cast("decimal(24,6)")).alias("exact"))
    w = Window.partitionBy("store_key").orderBy(F.col("exact").desc(), F.col("product_sku").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "store_key", F.col("rank").cast("int").alias("rank"), "product_sku", "revenue", "units")


def category_monthly_trend(silver_pos: DataFrame) -> DataFrame:
    """Monthly revenue per category key with the change from the previous calendar month."""
    rows = silver_pos.where(F.col("transaction_date").isNotNull() & F.col("category").isNotNull())
    monthly = rows.groupBy(category_key(F.col("category")).alias("category_key"),
                           F.trunc("transaction_date", "month").alias("month")).agg(
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue"))
    prev = monthly.select("category_key", F.add_months("month", 1).alias("month"),
                          F.col("revenue").alias("prev_revenue"))
    j = monthly.join(prev, ["category_key", "month"], "left")
    return j.select("category_key", "month", "revenue", "prev_revenue",
                    (F.try_divide(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue"))
                     * F.lit(100)).alias("mom_change_pct"))


def _daily_store_revenue(silver_pos: DataFrame) -> DataFrame:
    rows = _with_store_key(silver_pos).where(
        F.col("transaction_date").isNotNull() & F.col("store_key").isNotNull())
    return rows.groupBy("store_key", "transaction_date").agg(
        F.sum("total_amount").alias("daily_revenue"))


def store_running_revenue(silver_pos: DataFrame) -> DataFrame:
    """Daily revenue per store and its running total since the store's first sales day."""
    daily = _daily_store_revenue(silver_pos).withColumn(
        "daily_revenue", F.coalesce(F.col("daily_revenue"), F.lit(0.0)))
    w = (Window.partitionBy("store_key").orderBy("transaction_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("store_key", "transaction_date", "daily_revenue",
                        F.sum("daily_revenue").over(w).alias("running_revenue"))


def rolling_7day_store_sales(silver_pos: DataFrame, days: int = 7) -> DataFrame:
    """Revenue over the seven calendar days ending on each selling day, its daily mean
    and the number of selling days in the span."""
    daily = _daily_store_revenue(silver_pos)
    day_no = F.datediff(F.col("transaction_date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("store_key").orderBy(day_no).rangeBetween(-(days - 1), 0)
    revenue = F.sum("daily_revenue").over(w)
    return daily.select("store_key", "transaction_date",
                        revenue.alias("revenue_7d"),
                        (revenue / F.lit(days)).alias("avg_7d"),
                        F.count(F.lit(1)).over(w).cast("int").alias("active_days_7d"))


def payment_mix_by_store(silver_pos: DataFrame) -> DataFrame:
    """Lines, revenue and share of lines per store and (silver) payment method."""
    rows = _with_store_key(silver_pos).where(F.col("store_key").isNotNull())
    mix = rows.groupBy("store_key", "payment_method").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_amount").alias("revenue"))
    share = F.col("lines") / F.sum("lines").over(Window.partitionBy("store_key")) * F.lit(100)
    return mix.select("store_key", "payment_method", "lines", "revenue",
                      share.alias("line_share_pct"))


def discount_impact_by_category(silver_pos: DataFrame) -> DataFrame:
    """Per category key: lines, discounted lines, priced lines, gross and net value, discount given."""
    priced = F.col("line_total").isNotNull()
    agg = silver_pos.groupBy(category_key(F.col("category")).alias("category_key")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("discount_pct") > 0, F.lit(1))).alias("discounted_lines"),
        F.count(F.when(priced, F.lit(1))).alias("priced"),
        F.sum(F.when(priced, F.col("quantity") * F.col("unit_price"))).alias("gross_value"),
        F.sum(F.when(priced, F.col("line_total"))).alias("net_value"),
        F.avg("discount_pct").alias("avg_discount_pct"))
    return agg.select("category_key", "lines", "discounted_lines", "priced", "gross_value",
                      "net_value", (F.col("gross_value") - F.col("net_value")).alias("discount_given"),
                      "avg_discount_pct")


def cashier_daily_activity(silver_pos: DataFrame) -> DataFrame:
    """Per store, cashier and day: lines, revenue, customers, first and last sale time."""
    rows = _with_store_key(silver_pos).where(
        F.col("cashier_id").isNotNull() & F.col("transaction_date").isNotNull())
    return rows.groupBy("store_key", "cashier_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_amount").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
        F.min("transaction_ts").alias("first_sale"),
        F.max("transaction_ts").alias("last_sale"))


def customer_rfm(silver_pos: DataFrame, as_of: str = "2024-06-30") -> DataFrame:
    """Recency, frequency and monetary value per loyalty customer up to `as_of`."""
    as_of_date = F.lit(as_of).cast("date")
    rows = silver_pos.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()
                            & (F.col("transaction_date") <= as_of_date))
    agg = rows.groupBy("customer_id").agg(
        F.min("transaction_date").alias("first_purchase"),
        F.max("transaction_date").alias("last_purchase"),
        F.count_distinct("transaction_date").alias("frequency"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("monetary"))
    return agg.select("customer_id", "first_purchase", "last_purchase",
                      F.datediff(as_of_date, F.col("last_purchase")).alias("recency_days"),
                      "frequency", "lines", "monetary")


def customer_monthly_cohorts(silver_pos: DataFrame) -> DataFrame:
    """Retention of loyalty customers by month of first purchase."""
    active = (silver_pos.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
              .select("customer_id", F.trunc("transaction_date", "month").alias("activity_month"))
              .distinct())
    cohort = active.groupBy("customer_id").agg(F.min("activity_month").alias("cohort_month"))
    joined = active.join(cohort, "customer_id")
    counts = joined.groupBy("cohort_month", "activity_month").agg(
        F.count(F.lit(1)).alias("active_customers"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "activity_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
        "active_customers", "cohort_size",
        (F.col("active_customers") / F.col("cohort_size") * F.lit(100)).alias("retention_pct"))


def price_changes_by_sku(silver_pos: DataFrame) -> DataFrame:
    """Per product: distinct selling prices, their range and spread, lines and stores."""
    rows = silver_pos.where(F.col("product_sku").isNotNull() & (F.col("unit_price") > 0))
    agg = rows.groupBy("product_sku").agg(
        F.count_distinct("unit_price").alias("prices"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(store_key(F.col("store_id"))).alias("stores"))
    return agg.select("product_sku", "prices", "min_price", "max_price",
                      ((F.col("max_price") - F.col("min_price")) / F.col("min_price") * F.lit(100))
                      .alias("spread_pct"), "lines", "stores")


def pos_total_amount_mismatch(silver_pos: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Silver lines whose printed total differs from the recomputed line total by more than a cent."""
    diff = F.col("total_amount") - F.col("line_total")
    return silver_pos.where(F.col("total_amount").isNotNull() & F.col("line_total").isNotNull()
                            & (F.abs(diff) > F.lit(tolerance))).select(
        "transaction_id", "file_name", "total_amount", "line_total", diff.alias("difference"))


def _sql():
    from tezgah.operators.layer_sql import SILVER_POS_SQL as S
    sk = "upper(trim(store_id))"
    hourly = f"""
SELECT {sk} AS store_key, CAST(hour(transaction_ts) AS INTEGER) AS hour, count(*) AS lines,
  CAST(sum(quantity) AS BIGINT) AS units, sum(total_amount) AS revenue, count(DISTINCT transaction_date) AS days
FROM ({S}) WHERE transaction_ts IS NOT NULL AND store_id IS NOT NULL GROUP BY ALL"""
    top = f"""
SELECT store_key, CAST(rank AS INTEGER) AS rank, product_sku, revenue, units FROM (
  SELECT *, row_number() OVER (PARTITION BY store_key ORDER BY revenue DESC, product_sku) AS rank FROM (
    SELECT {sk} AS store_key, product_sku, sum(total_amount) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
    FROM ({S}) WHERE store_id IS NOT NULL AND product_sku IS NOT NULL AND total_amount IS NOT NULL GROUP BY ALL))
WHERE rank <= 10"""
    trend = f"""
WITH m AS (SELECT lower(trim(category)) AS category_key, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
             coalesce(sum(total_amount), 0) AS revenue
           FROM ({S}) WHERE transaction_date IS NOT NULL AND category IS NOT NULL GROUP BY ALL)
SELECT a.category_key, a.month, a.revenue, b.revenue AS prev_revenue,
  (a.revenue - b.revenue) / NULLIF(b.revenue, 0) * 100 AS mom_change_pct
FROM m a LEFT JOIN m b ON a.category_key = b.category_key AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"""
    daily = f"""SELECT {sk} AS store_key, transaction_date, sum(total_amount) AS daily_revenue
FROM ({S}) WHERE transaction_date IS NOT NULL AND store_id IS NOT NULL GROUP BY ALL"""
    running = f"""
SELECT store_key, transaction_date, coalesce(daily_revenue, 0) AS daily_revenue,
  sum(coalesce(daily_revenue, 0)) OVER (PARTITION BY store_key ORDER BY transaction_date) AS running_revenue
FROM ({daily})"""
    rolling = f"""
SELECT store_key, transaction_date,
  sum(daily_revenue) OVER w AS revenue_7d, sum(daily_revenue) OVER w / 7 AS avg_7d,
  CAST(count(*) OVER w AS INTEGER) AS active_days_7d
FROM ({daily})
WINDOW w AS (PARTITION BY store_key ORDER BY transaction_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"""
    mix = f"""
SELECT store_key, payment_method, lines, revenue, lines / sum(lines) OVER (PARTITION BY store_key) * 100 AS line_share_pct
FROM (SELECT {sk} AS store_key, payment_method, count(*) AS lines, sum(total_amount) AS revenue
      FROM ({S}) WHERE store_id IS NOT NULL GROUP BY ALL)"""
    discount = f"""
SELECT lower(trim(category)) AS category_key, count(*) AS lines,
  count(*) FILTER (WHERE discount_pct > 0) AS discounted_lines,
  count(line_total) AS priced,
  sum(CASE WHEN line_total IS NOT NULL THEN quantity * unit_price END) AS gross_value,
  sum(line_total) AS net_value,
  sum(CASE WHEN line_total IS NOT NULL THEN quantity * unit_price END) - sum(line_total) AS discount_given,
  avg(discount_pct) AS avg_discount_pct
FROM ({S}) GROUP BY ALL"""
    cashier = f"""
SELECT {sk} AS store_key, cashier_id, transaction_date, count(*) AS lines, sum(total_amount) AS revenue,
  count(DISTINCT customer_id) AS customers, min(transaction_ts) AS first_sale, max(transaction_ts) AS last_sale
FROM ({S}) WHERE cashier_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL"""
    rfm = f"""
SELECT customer_id, min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase,
  CAST(DATE '2024-06-30' - max(transaction_date) AS INTEGER) AS recency_days,
  count(DISTINCT transaction_date) AS frequency, count(*) AS lines, coalesce(sum(total_amount), 0) AS monetary
FROM ({S}) WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND transaction_date <= DATE '2024-06-30'
GROUP BY ALL"""
    cohorts = f"""
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS activity_month
           FROM ({S}) WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
     c AS (SELECT customer_id, min(activity_month) AS cohort_month FROM a GROUP BY ALL),
     n AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT c.cohort_month, a.activity_month, CAST(date_diff('month', c.cohort_month, a.activity_month) AS INTEGER) AS months_since,
  count(*) AS active_customers, any_value(n.cohort_size) AS cohort_size,
  count(*) / any_value(n.cohort_size) * 100 AS retention_pct
FROM a JOIN c USING (customer_id) JOIN n USING (cohort_month) GROUP BY ALL"""
    prices = f"""
SELECT product_sku, count(DISTINCT unit_price) AS prices, min(unit_price) AS min_price, max(unit_price) AS max_price,
  (max(unit_price) - min(unit_price)) / min(unit_price) * 100 AS spread_pct, count(*) AS lines,
  count(DISTINCT {sk}) AS stores
FROM ({S}) WHERE product_sku IS NOT NULL AND unit_price > 0 GROUP BY ALL"""
    mismatch = f"""
SELECT transaction_id, file_name, total_amount, line_total, total_amount - line_total AS difference
FROM ({S}) WHERE total_amount IS NOT NULL AND line_total IS NOT NULL AND abs(total_amount - line_total) > 0.01"""
    return hourly, top, trend, running, rolling, mix, discount, cashier, rfm, cohorts, prices, mismatch


# Reference SQL (DuckDB) of the sales analytics over the landed tables.
(STORE_HOURLY_SALES_SQL, TOP_PRODUCTS_BY_STORE_SQL, CATEGORY_MONTHLY_TREND_SQL,
 STORE_RUNNING_REVENUE_SQL, ROLLING_7DAY_STORE_SALES_SQL, PAYMENT_MIX_BY_STORE_SQL,
 DISCOUNT_IMPACT_BY_CATEGORY_SQL, CASHIER_DAILY_ACTIVITY_SQL, CUSTOMER_RFM_SQL,
 CUSTOMER_MONTHLY_COHORTS_SQL, PRICE_CHANGES_BY_SKU_SQL, POS_TOTAL_AMOUNT_MISMATCH_SQL) = _sql()
