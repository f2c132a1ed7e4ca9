"""Supplier-order analytics over bronze extracts and the current-orders table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tezgah.functions.text import category_key, store_key
from tezgah.operators.maintenance import status_rank
from tezgah.settings import CANONICAL_ORDER_STATUSES, ERP_FIELDS


def status_key(c: Column) -> Column:
    """Order status trimmed and lower-cased."""
    return F.lower(F.trim(c))


def _status_order(s: Column) -> Column:
    return (F.when(s == "pending", 1).when(s == "shipped", 2)
            .when(s.isin("delivered", "cancelled"), 3).otherwise(4))


def erp_order_status_history(bronze_erp: DataFrame) -> DataFrame:
    """Each order's statuses in the order they were first seen across extracts."""
    rows = bronze_erp.where(F.col("order_id").isNotNull() & F.col("order_status").isNotNull())
    seen = rows.groupBy("order_id", status_key(F.col("order_status")).alias("status")).agg(
        F.min("landed_at").alias("first_seen_at"))
    w = Window.partitionBy("order_id").orderBy("first_seen_at", _status_order(F.col("status")), "status")
    prev_seen = F.lag("first_seen_at").over(w)
    return seen.select(
        "order_id", "status", "first_seen_at",
        F.row_number().over(w).cast("bigint").alias("version_no"),
        F.lag("status").over(w).alias("previous_status"),
        F.datediff(F.to_date("first_seen_at"), F.to_date(prev_seen)).cast("bigint").alias("days_since_previous"))


def _delivered(current: DataFrame) -> DataFrame:
    return current.where(status_key(F.col("order_status")) == F.lit("delivered"))


def supplier_delivery_performance(current: DataFrame) -> DataFrame:
    """Per supplier: delivered orders, late ones, on-time rate, mean delay and promised lead time."""
    dated = F.col("expected_delivery").isNotNull() & F.col("actual_delivery").isNotNull()
    late = dated & (F.col("actual_delivery") > F.col("expected_delivery"))
    agg = _delivered(current).groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count(F.when(dated, F.lit(1))).alias("__dated"),
        F.count(F.when(late, F.lit(1))).alias("late_orders"),
        F.avg(F.when(dated, F.datediff("actual_delivery", "expected_delivery"))).alias("avg_delay_days"),
        F.avg("lead_time_days").alias("avg_lead_time_days"),
        F.count(F.when(F.col("is_late"), F.lit(1))).alias("flagged_late"))
    on_time = F.try_divide((F.col("__dated") - F.col("late_orders")).cast("double"), F.col("__dated")) * 100
    return agg.select("supplier_id", "delivered_orders", "late_orders", on_time.alias("on_time_pct"),
                      F.col("avg_delay_days").cast("double").alias("avg_delay_days"),
                      "avg_lead_time_days", "flagged_late")


def supplier_fill_rate(current: DataFrame) -> DataFrame:
    """Share of ordered units received, per supplier and category key, over delivered orders."""
    rows = _delivered(current).where(F.col("quantity_ordered").isNotNull()
                                     & F.col("quantity_received").isNotNull())
    agg = rows.groupBy("supplier_id", category_key(F.col("category")).alias("category_key")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity_ordered").alias("units_ordered"),
        F.sum("quantity_received").alias("units_received"),
        F.count(F.when(F.col("quantity_received") < F.col("quantity_ordered"), F.lit(1))).alias("short_orders"))
    return agg.select("supplier_id", "category_key", "orders", "units_ordered", "units_received",
                      F.try_divide(F.col("units_received").cast("double"), F.col("units_ordered"))
                      .alias("fill_rate"), "short_orders")


def open_orders_backlog(current: DataFrame, today: str = "2024-06-30") -> DataFrame:
    """Open (pending or shipped) orders per warehouse and store key."""
    rows = current.where(status_key(F.col("order_status")).isin("pending", "shipped"))
    return rows.groupBy("warehouse_id", store_key(F.col("store_id")).alias("store_key")).agg(
        F.count(F.lit(1)).alias("open_orders"),
        F.sum("quantity_ordered").alias("open_units"),
        F.sum("total_cost").alias("open_value"),
        F.min("order_date").alias("oldest_order_date"),
        F.count(F.when(F.col("expected_delivery") < F.lit(today).cast("date"), F.lit(1))).alias("overdue_orders"))


def supplier_cost_drift(current: DataFrame) -> DataFrame:
    """First, last, lowest and highest unit cost per supplier and product, and the change."""
    rows = current.where(F.col("unit_cost").isNotNull() & F.col("order_date").isNotNull())
    agg = rows.groupBy("supplier_id", "product_sku").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min(F.struct("order_date", "unit_cost")).alias("__first"),
        F.max(F.struct("order_date", "unit_cost")).alias("__last"),
        F.min("unit_cost").alias("min_cost"),
        F.max("unit_cost").alias("max_cost"))
    first, last = F.col("__first.unit_cost"), F.col("__last.unit_cost")
    return agg.select("supplier_id", "product_sku", "orders", first.alias("first_cost"),
                      last.alias("last_cost"), "min_cost", "max_cost",
                      (F.try_divide(last - first, first) * 100).alias("change_pct"))


def erp_data_quality_checks(bronze_erp: DataFrame) -> DataFrame:
    """Rows of the bronze extracts failing each data-quality rule, beside the row count."""
    delivered = status_key(F.col("order_status")) == F.lit("delivered")
    rules = {
        "cost_mismatch": F.col("total_cost").isNotNull() & F.col("unit_cost").isNotNull()
        & F.col("quantity_ordered").isNotNull()
        & (F.abs(F.col("total_cost") - F.col("unit_cost") * F.col("quantity_ordered")) > 0.01),
        "received_over_ordered": F.col("quantity_received") > F.col("quantity_ordered"),
        "delivered_without_date": delivered & F.col("actual_delivery").isNull(),
        "late_flag_mismatch": delivered & F.col("expected_delivery").isNotNull()
        & F.col("actual_delivery").isNotNull() & F.col("is_late").isNotNull()
        & (F.col("is_late") != (F.col("actual_delivery") > F.col("expected_delivery"))),
        "null_quantity_ordered": F.col("quantity_ordered").isNull(),
        "null_unit_cost": F.col("unit_cost").isNull(),
        "noncanonical_status": F.col("order_status").isNotNull()
        & ~F.col("order_status").isin(*CANONICAL_ORDER_STATUSES),
        "noncanonical_store_id": ~F.coalesce(F.col("store_id").rlike(r"^S[0-9]{3}$"), F.lit(False)),
    }
    # Identical rows share every rule outcome, so one pass over the groups of
    # identical rows yields the rule counts and the repeat count together.
    identity = [*ERP_FIELDS, "source_file", "landed_at"]
    groups = bronze_erp.groupBy(*identity).agg(F.count(F.lit(1)).alias("__n"))
    n = F.col("__n")
    counts = groups.agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("total_rows"),
        *[F.coalesce(F.sum(F.when(c, n)), F.lit(0)).alias(name) for name, c in rules.items()],
        F.coalesce(F.sum(n - 1), F.lit(0)).alias("repeated_row"))
    names = [*rules, "repeated_row"]
    stacked = ", ".join(f"'{name}', `{name}`" for name in names)
    return counts.selectExpr(f"stack({len(names)}, {stacked}) AS (check_name, failing_rows)",
                             "total_rows")


def inventory_position(current: DataFrame, deduped_pos: DataFrame) -> DataFrame:
    """Units received from suppliers minus units sold, per store key and product."""
    received = (_delivered(current)
                .select(store_key(F.col("store_id")).alias("store_key"), "product_sku", "quantity_received")
                .where(F.col("store_key").isNotNull() & F.col("product_sku").isNotNull())
                .groupBy("store_key", "product_sku").agg(F.sum("quantity_received").alias("received_units")))
    sold = (deduped_pos.select(store_key(F.col("store_id")).alias("store_key"), "product_sku", "quantity")
            .where(F.col("store_key").isNotNull() & F.col("product_sku").isNotNull())
            .groupBy("store_key", "product_sku").agg(F.sum("quantity").alias("sold_units")))
    j = received.join(sold, ["store_key", "product_sku"], "full_outer")
    r = F.coalesce(F.col("received_units"), F.lit(0))
    s = F.coalesce(F.col("sold_units"), F.lit(0))
    return j.select("store_key", "product_sku", r.alias("received_units"), s.alias("sold_units"),
                    (r - s).alias("net_units"))


def erp_late_extract_report(bronze_erp: DataFrame) -> DataFrame:
    """Per extract file, how many order versions landed after a newer version of their order.

    How new a version is follows from its status. An order keeps only the
    first landing time of each rank, which all its versions are compared with;
    versions are never paired with each other.
    """
    ranks = (1, 2, 3)
    rank = status_rank(F.col("order_status"))
    versions = bronze_erp.groupBy("source_file", "order_id", "landed_at", rank.alias("rank")).agg(F.count("*").alias("n"))
    first = versions.where(F.col("order_id").isNotNull() & (F.col("rank") > 0)).groupBy("order_id").agg(*[
        F.min(F.when(F.col("rank") >= r, F.col("landed_at"))).alias(f"first_{r}") for r in ranks])
    newer = F.coalesce(*[F.when(F.col("rank") < r, F.col(f"first_{r}")) for r in ranks])
    late = F.coalesce(newer < F.col("landed_at"), F.lit(False))
    return versions.join(first, "order_id", "left").groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"), F.sum("n").alias("versions"),
        F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).alias("late_versions"),
        F.count_distinct(F.when(late, F.col("order_id"))).alias("late_orders"))


def _sql():
    from tezgah.operators.layer_sql import BRONZE_ERP_SQL as B
    current = f"""
SELECT * EXCLUDE (rk) FROM (SELECT *, CASE WHEN lower(order_status) IN ('delivered', 'cancelled') THEN 3
  WHEN lower(order_status) = 'shipped' THEN 2 WHEN lower(order_status) = 'pending' THEN 1 ELSE 0 END AS rk
  FROM ({B}) WHERE order_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, source_file DESC, rk DESC,
  {", ".join(f"{c} DESC NULLS LAST" for c in ERP_FIELDS if c != "order_id")}) = 1"""
    history = f"""
WITH s AS (SELECT order_id, lower(trim(order_status)) AS status, min(landed_at) AS first_seen_at
           FROM ({B}) WHERE order_id IS NOT NULL AND order_status IS NOT NULL GROUP BY ALL)
SELECT order_id, status, first_seen_at,
  row_number() OVER w AS version_no, lag(status) OVER w AS previous_status,
  CAST(CAST(first_seen_at AS DATE) - CAST(lag(first_seen_at) OVER w AS DATE) AS BIGINT) AS days_since_previous
FROM s WINDOW w AS (PARTITION BY order_id ORDER BY first_seen_at,
  CASE status WHEN 'pending' THEN 1 WHEN 'shipped' THEN 2 WHEN 'delivered' THEN 3 WHEN 'cancelled' THEN 3 ELSE 4 END, status)"""
    dl = f"SELECT * FROM ({current}) WHERE lower(trim(order_status)) = 'delivered'"
    perf = f"""
SELECT supplier_id, count(*) AS delivered_orders,
  count(*) FILTER (WHERE actual_delivery > expected_delivery) AS late_orders,
  (count(*) FILTER (WHERE expected_delivery IS NOT NULL AND actual_delivery IS NOT NULL)
   - count(*) FILTER (WHERE actual_delivery > expected_delivery))
   / NULLIF(count(*) FILTER (WHERE expected_delivery IS NOT NULL AND actual_delivery IS NOT NULL), 0) * 100 AS on_time_pct,
  avg(actual_delivery - expected_delivery) AS avg_delay_days,
  avg(lead_time_days) AS avg_lead_time_days, count(*) FILTER (WHERE is_late) AS flagged_late
FROM ({dl}) GROUP BY ALL"""
    fill = f"""
SELECT supplier_id, lower(trim(category)) AS category_key, count(*) AS orders,
  CAST(sum(quantity_ordered) AS BIGINT) AS units_ordered, CAST(sum(quantity_received) AS BIGINT) AS units_received,
  sum(quantity_received) / NULLIF(sum(quantity_ordered), 0) AS fill_rate,
  count(*) FILTER (WHERE quantity_received < quantity_ordered) AS short_orders
FROM ({dl}) WHERE quantity_ordered IS NOT NULL AND quantity_received IS NOT NULL GROUP BY ALL"""
    backlog = f"""
SELECT warehouse_id, upper(trim(store_id)) AS store_key, count(*) AS open_orders,
  CAST(sum(quantity_ordered) AS BIGINT) AS open_units, sum(total_cost) AS open_value,
  min(order_date) AS oldest_order_date, count(*) FILTER (WHERE expected_delivery < DATE '2024-06-30') AS overdue_orders
FROM ({current}) WHERE lower(trim(order_status)) IN ('pending', 'shipped') GROUP BY ALL"""
    drift = f"""
SELECT supplier_id, product_sku, count(*) AS orders,
  arg_min(unit_cost, (order_date, unit_cost)) AS first_cost, arg_max(unit_cost, (order_date, unit_cost)) AS last_cost,
  min(unit_cost) AS min_cost, max(unit_cost) AS max_cost,
  (arg_max(unit_cost, (order_date, unit_cost)) - arg_min(unit_cost, (order_date, unit_cost)))
    / NULLIF(arg_min(unit_cost, (order_date, unit_cost)), 0) * 100 AS change_pct
FROM ({current}) WHERE unit_cost IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL"""
    fields = ", ".join([*ERP_FIELDS, "source_file", "landed_at"])
    quality = f"""
WITH b AS ({B}), t AS (SELECT count(*) AS n FROM b)
SELECT check_name, failing_rows, (SELECT n FROM t) AS total_rows FROM (
  SELECT 'cost_mismatch' AS check_name, count(*) FILTER (WHERE abs(total_cost - unit_cost * quantity_ordered) > 0.01) AS failing_rows FROM b
  UNION ALL SELECT 'received_over_ordered', count(*) FILTER (WHERE quantity_received > quantity_ordered) FROM b
  UNION ALL SELECT 'delivered_without_date', count(*) FILTER (WHERE lower(trim(order_status)) = 'delivered' AND actual_delivery IS NULL) FROM b
  UNION ALL SELECT 'late_flag_mismatch', count(*) FILTER (WHERE lower(trim(order_status)) = 'delivered' AND is_late <> (actual_delivery > expected_delivery)) FROM b
  UNION ALL SELECT 'null_quantity_ordered', count(*) FILTER (WHERE quantity_ordered IS NULL) FROM b
  UNION ALL SELECT 'null_unit_cost', count(*) FILTER (WHERE unit_cost IS NULL) FROM b
  UNION ALL SELECT 'noncanonical_status', count(*) FILTER (WHERE order_status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')) FROM b
  UNION ALL SELECT 'noncanonical_store_id', count(*) FILTER (WHERE NOT coalesce(regexp_matches(store_id, '^S[0-9]{{3}}$'), false)) FROM b
  UNION ALL SELECT 'repeated_row', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM b GROUP BY {fields}))"""
    return current, history, perf, fill, backlog, drift, quality


# Reference SQL (DuckDB) of the supplier analytics over the landed tables.
(CURRENT_ORDERS_SQL, ERP_ORDER_STATUS_HISTORY_SQL, SUPPLIER_DELIVERY_PERFORMANCE_SQL,
 SUPPLIER_FILL_RATE_SQL, OPEN_ORDERS_BACKLOG_SQL, SUPPLIER_COST_DRIFT_SQL,
 ERP_DATA_QUALITY_CHECKS_SQL) = _sql()

_RANK = "CASE lower({}.order_status) WHEN 'delivered' THEN 3 WHEN 'cancelled' THEN 3 WHEN 'shipped' THEN 2 WHEN 'pending' THEN 1 ELSE 0 END"
# Reference SQL (DuckDB) of late versions per extract file.
ERP_LATE_EXTRACT_REPORT_SQL = f"""
WITH o AS (SELECT row_number() OVER () AS n, * FROM erp_orders WHERE starts_with(source_file, 'erp/erp')),
late AS (SELECT DISTINCT a.n FROM o a JOIN o b ON a.order_id = b.order_id AND b.landed_at < a.landed_at AND {_RANK.format("b")} > {_RANK.format("a")})
SELECT source_file, max(landed_at) AS landed_at, count(*) AS versions, count(late.n) AS late_versions,
  count(DISTINCT order_id) FILTER (late.n IS NOT NULL) AS late_orders
FROM o LEFT JOIN late ON o.n = late.n GROUP BY ALL
"""
