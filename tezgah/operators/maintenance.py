"""Keyed maintenance of silver and gold: one row per key, upserts, change sets,
column repair and incremental mart refresh.

"One row per key" is a grouped `min`/`max` over a struct whose leading fields
are the ordering: it aggregates map-side, so even a key holding a large share
of the rows never gathers its rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tezgah.operators.marts import daily_sales_fact, sensor_pivot
from tezgah.operators.silver import NULL_KEY_SPREAD, SILVER_POS_COLUMNS, clean_pos
from tezgah.settings import ERP_FIELDS

DEDUPED_POS_COLUMNS: tuple[str, ...] = tuple(
    c for c in SILVER_POS_COLUMNS if c not in ("load_timestamp", "processed_time")) + ("landed_at",)


def one_row_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    columns: Sequence[str], pick: str = "min") -> DataFrame:
    """One row per non-NULL key: the row whose `order` values are smallest (or largest).

    Rows that tie on `order` and differ elsewhere are settled by the
    remaining columns; the callers order by enough fields that such rows are identical.
    """
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    ordered = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)],
                       *[F.col(c) for c in columns if c not in keys])
    agg = F.min(ordered) if pick == "min" else F.max(ordered)
    best = rows.where(has_key).groupBy(*keys).agg(agg.alias("__best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"__best.{c}").alias(c) for c in columns])


def _nulls_last(c: Column) -> list[Column]:
    return [c.isNull(), c]


def dedupe_pos_by_key(bronze_pos: DataFrame) -> DataFrame:
    """One cleaned line per transaction_id: the first landed version.

    Order: earliest landed_at, then smallest file_name, then smallest cleaned
    quantity, unit_price, discount_pct and total_amount (NULLs last).
    NULL ids are dropped.
    """
    cleaned = clean_pos(bronze_pos, keep=("landed_at",))
    order = [F.col("landed_at"), F.col("file_name")]
    for c in ("quantity", "unit_price", "discount_pct", "total_amount"):
        order += _nulls_last(F.col(c))
    return one_row_per_key(cleaned, ["transaction_id"], order, DEDUPED_POS_COLUMNS)


def status_rank(status: Column) -> Column:
    """Lifecycle rank of an order status, case-insensitive: delivered or cancelled 3,
    shipped 2, pending 1, anything else 0."""
    s = F.lower(status)
    return (F.when(s.isin("delivered", "cancelled"), 3).when(s == "shipped", 2)
            .when(s == "pending", 1).otherwise(0))


CURRENT_ORDER_COLUMNS: tuple[str, ...] = (*ERP_FIELDS, "source_file", "landed_at")


def upsert_erp_status(bronze_erp: DataFrame) -> DataFrame:
    """Current supplier orders: the newest extract version of each order_id.

    Newest is the latest landed_at, then the greatest source_file, then the
    highest status rank. NULL ids are dropped.
    """
    order = [F.col("landed_at"), F.col("source_file"), status_rank(F.col("order_status"))]
    return one_row_per_key(bronze_erp, ["order_id"], order, CURRENT_ORDER_COLUMNS, pick="max")


def erp_change_set(old: DataFrame, new: DataFrame, key: str = "order_id",
                   compared: Sequence[str] = ERP_FIELDS) -> DataFrame:
    """Orders inserted, updated or deleted between two states of the current-orders table.

    Unchanged orders (all compared fields equal, NULLs equal) are left out.
    """
    o, n = old.alias("o"), new.alias("n")
    j = o.join(n, F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    action = (F.when(F.col(f"o.{key}").isNull(), F.lit("insert"))
              .when(F.col(f"n.{key}").isNull(), F.lit("delete"))
              .when(~same, F.lit("update")))
    return j.select(
        F.coalesce(F.col(f"o.{key}"), F.col(f"n.{key}")).alias(key),
        action.alias("action"),
        F.col("o.order_status").alias("old_status"),
        F.col("n.order_status").alias("new_status"),
        F.col("o.landed_at").alias("old_landed_at"),
        F.col("n.landed_at").alias("new_landed_at"),
    ).where(F.col("action").isNotNull())


def restore_column(damaged: DataFrame, good: DataFrame, key: str = "transaction_id",
                   column: str = "discount_pct") -> DataFrame:
    """Repair one column of a damaged table from a good copy, by key, and recompute line_total.

    Rows without a good match keep their values; `restored` tells which rows
    changed (NULLs compared as values).
    """
    d, g = damaged.alias("d"), good.select(key, column).alias("g")
    j = d.join(g, F.col(f"d.{key}") == F.col(f"g.{key}"), "left")
    matched = F.col(f"g.{key}").isNotNull()
    value = F.when(matched, F.col(f"g.{column}")).otherwise(F.col(f"d.{column}"))
    total = F.when(matched, F.col("d.quantity") * F.col("d.unit_price")
                   * (F.lit(1) - F.col(f"g.{column}") / F.lit(100))).otherwise(F.col("d.line_total"))
    return j.select(
        F.col(f"d.{key}").alias(key),
        value.alias(column),
        total.alias("line_total"),
        (~value.eqNullSafe(F.col(f"d.{column}"))).alias("restored"),
    )


def without_customers(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """The same rows with customer_id set to NULL where it is one of `customers` (one row per id).

    Rows without an id find no partner; a hash in the join key spreads them
    over many tasks.
    """
    has_id = F.col("customer_id").isNotNull()
    spread = F.when(has_id, F.lit(0)).otherwise(F.lit(1) + F.pmod(F.xxhash64("transaction_id", "file_name"), F.lit(NULL_KEY_SPREAD)).cast("int"))
    left = rows.withColumn("__key", F.struct(F.coalesce("customer_id", F.lit("")).alias("id"), spread.alias("spread")))
    right = customers.select(F.struct(F.col("customer_id").alias("id"), F.lit(0).alias("spread")).alias("__gone"))
    kept = F.when(F.col("__gone").isNull(), F.col("customer_id")).alias("customer_id")
    return left.join(right, F.col("__key") == F.col("__gone"), "left").select(*[kept if c == "customer_id" else c for c in rows.columns])


def touched_daily_sales(silver_pos: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Daily sales rows of the report dates that `new_rows` touch, recomputed from all of silver.

    The touched dates are a semi-join key set (one row per date), so the
    recomputation reads only those dates' lines.
    """
    dates = new_rows.select("transaction_date").distinct()
    touched = silver_pos.join(dates, silver_pos["transaction_date"].eqNullSafe(dates["transaction_date"]),
                              "left_semi")
    return daily_sales_fact(touched)


def touched_sensor_days(silver_sensor: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Sensor mart rows of the event dates that `new_rows` touch, recomputed from all of silver."""
    day = F.to_date("event_ts")
    dates = new_rows.select(day.alias("__day")).distinct()
    touched = silver_sensor.join(dates, day.eqNullSafe(dates["__day"]), "left_semi")
    return sensor_pivot(touched)


def _sql():
    from tezgah.operators.layer_sql import BRONZE_POS_SQL, CLEAN_POS_SQL, SILVER_POS_SQL
    rest = [c for c in DEDUPED_POS_COLUMNS if c not in ("transaction_id",)]
    dedupe = f"""
SELECT {", ".join(DEDUPED_POS_COLUMNS)} FROM ({CLEAN_POS_SQL}) WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, file_name,
  quantity NULLS LAST, unit_price NULLS LAST, discount_pct NULLS LAST, total_amount NULLS LAST,
  {", ".join(f"{c} NULLS FIRST" for c in rest)}) = 1"""
    gone = "SELECT customer_id FROM b WHERE customer_id IS NOT NULL GROUP BY 1 HAVING max(transaction_date) < DATE '2024-04-01'"
    anonymised = f"""
WITH b AS ({BRONZE_POS_SQL})
SELECT * REPLACE (CASE WHEN customer_id NOT IN ({gone}) THEN customer_id END AS customer_id) FROM ({SILVER_POS_SQL})"""
    return dedupe, anonymised


# Reference SQL (DuckDB) of the one-line-per-transaction table, and of silver POS without customers inactive since April 2024.
DEDUPE_POS_BY_KEY_SQL, ANONYMISED_POS_SQL = _sql()
