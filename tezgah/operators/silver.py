"""Silver layer: cleaned and flattened rows, merged insert-only by key.

Merge rule (shared by the three feeds): rows arrive in batches, one batch per
`landed_at`, applied in landing order. A row enters unless an earlier batch
already brought a row with the same non-NULL key; rows of one batch sharing a
key all enter, and NULL keys always enter. Over a whole table that is "keep
the rows whose batch is the key's first batch", computed here as a partial
aggregate (min landed_at per key, combined map-side) joined back on the key.
The join is a sort-merge join whose skewed partitions adaptive execution can
split; NULL keys bypass the join, so they never pile onto one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tezgah.functions.events import field_rows, field_texts, repeated_keys, text_number
from tezgah.functions.pos import clamp_negative, line_total, payment_code, transaction_ts
from tezgah.functions.text import round_half_away
from tezgah.operators.bronze import audit_clock, event_payload
from tezgah.settings import ERP_FIELDS

SILVER_POS_COLUMNS: tuple[str, ...] = (
    "transaction_id", "store_id", "store_name", "store_city", "store_region",
    "cashier_id", "customer_id", "transaction_date", "transaction_time",
    "transaction_ts", "product_sku", "product_name", "category", "subcategory",
    "quantity", "unit_price", "discount_pct", "total_amount", "line_total",
    "payment_method", "loyalty_points", "load_timestamp", "file_name",
    "processed_time",
)

SILVER_ERP_COLUMNS: tuple[str, ...] = (*ERP_FIELDS, "load_time", "source_file", "processed_time")

SILVER_SENSOR_COLUMNS: tuple[str, ...] = (
    "event_id", "event_type", "store_id", "store_name", "event_ts", "device_id",
    "firmware", "battery_pct", "store_floor", "sensor_name", "sensor_value",
    "sensor_unit", "source_file", "loaded_at", "processed_ts",
)


def clean_pos(bronze: DataFrame, clock: Column | None = None,
              keep: Sequence[str] = ()) -> DataFrame:
    """Silver POS projection of bronze rows: clamps, sale timestamp, line total and payment codes.

    Drops no rows and leaves total_amount as printed. `keep` carries extra
    bronze columns (such as landed_at) after the silver columns.
    """
    q = clamp_negative(F.col("quantity"))
    p = clamp_negative(F.col("unit_price"))
    d = clamp_negative(F.col("discount_pct"))
    exprs = {
        "transaction_ts": transaction_ts(F.col("transaction_date"), F.col("transaction_time")),
        "quantity": q,
        "unit_price": p,
        "discount_pct": d,
        "line_total": line_total(q, p, d),
        "payment_method": payment_code(F.col("payment_method")),
        "processed_time": audit_clock(clock),
    }
    cols = [exprs[c].alias(c) if c in exprs else F.col(c) for c in SILVER_POS_COLUMNS]
    return bronze.select(*cols, *keep)


# Buckets that spread rows with a NULL key over the join's partitions.
NULL_KEY_SPREAD = 1024


def first_batch_rows(rows: DataFrame, keys: Sequence[str], batch_col: str = "landed_at",
                     spread_by: Sequence[str] | None = None) -> DataFrame:
    """Rows that an insert-only merge applied in `batch_col` order would insert.

    A row is kept when any key column is NULL, or when its batch is the first
    batch holding its key. The first batch per key is a partial aggregate
    (combined map-side, so a hot key costs one row per task), left-joined
    back to all rows. Rows with a NULL key find no partner; a hash salt in
    the join key spreads them over many partitions instead of one. The hash
    takes `spread_by`, by default all columns; with a few columns, those that
    the caller never uses need not be computed. There are
    about as many keys as rows, so the join merges sorted sides whatever the
    estimated sizes; a broadcast would gather all keys in one process.
    """
    keys = list(keys)
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    first = rows.where(has_key).groupBy(*keys).agg(F.min(batch_col).alias("__first_batch")).select(
        F.struct(*[F.col(k) for k in keys], F.lit(0).alias("__spread")).alias("__join_r"), "__first_batch")
    spread = F.when(has_key, F.lit(0)).otherwise(
        F.lit(1) + F.pmod(F.xxhash64(*(spread_by or rows.columns)), F.lit(NULL_KEY_SPREAD)).cast("int"))
    tagged = rows.withColumn("__join", F.struct(*[F.col(k) for k in keys], spread.alias("__spread")))
    joined = tagged.join(first.hint("merge"), F.col("__join") == F.col("__join_r"), "left")
    keep = F.col("__first_batch").isNull() | (F.col(batch_col) == F.col("__first_batch"))
    return joined.where(keep).select(*rows.columns)


def merge_pos(bronze: DataFrame, clock: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Silver POS from all bronze lines: cleaned, first landed batch per transaction_id.

    `keep` carries bronze columns such as landed_at after the silver columns.
    """
    # Lines are cleaned after the merge, so that derived columns are not shuffled.
    first = first_batch_rows(bronze, ["transaction_id"], spread_by=("file_name", "transaction_time", "product_sku"))
    return clean_pos(first, clock, keep)


def merge_erp(bronze: DataFrame, clock: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Silver ERP from all bronze rows: values unchanged, first landed extract per order_id; `keep` as in `merge_pos`."""
    rows = bronze.select(*ERP_FIELDS, "load_time", "source_file",
                         audit_clock(clock).alias("processed_time"), "landed_at")
    return first_batch_rows(rows, ["order_id"]).select(*SILVER_ERP_COLUMNS, *keep)


def flatten_readings(bronze: DataFrame, clock: Column | None = None,
                     keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of each event's `readings` array, beside event and device fields.

    Events whose readings are missing, NULL, not an array or empty give no
    rows. Sensor values are numbers or quoted numbers; metadata numbers are
    rounded half away from zero.
    """
    payload, root = event_payload(bronze)
    v = F.col("__v")
    with repeated_keys(bronze.sparkSession):
        events = bronze.select("*", payload.alias("__v"))
    # Event and device fields are read once per event, before its readings become rows.
    events = events.withColumn("__m", field_texts(v, f"{root}.metadata", ("firmware", "battery_pct", "store_floor")))
    exploded = events.select(
        "event_id", "event_type", "store_id", "store_name", "event_ts", "device_id",
        F.col("__m.firmware").alias("firmware"),
        round_half_away(text_number(F.col("__m.battery_pct"))).alias("battery_pct"),
        round_half_away(text_number(F.col("__m.store_floor"))).alias("store_floor"),
        "source_file", "loaded_at", *keep,
        F.explode(field_rows(v, f"{root}.readings", ("sensor", "value", "unit"))).alias("__r"))
    return exploded.select(
        "event_id", "event_type", "store_id", "store_name", "event_ts", "device_id",
        "firmware", "battery_pct", "store_floor",
        F.col("__r.sensor").alias("sensor_name"),
        text_number(F.col("__r.value")).alias("sensor_value"),
        F.col("__r.unit").alias("sensor_unit"),
        "source_file", "loaded_at",
        audit_clock(clock).alias("processed_ts"),
        *keep,
    )


def merge_sensor(bronze: DataFrame, clock: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Silver sensor readings: flattened, first landed batch per (event_id, sensor_name); `keep` as in `merge_pos`."""
    flat = flatten_readings(bronze, clock, keep=("landed_at",))
    first = first_batch_rows(flat, ["event_id", "sensor_name"], spread_by=("source_file", "event_ts", "sensor_name"))
    return first.select(*SILVER_SENSOR_COLUMNS, *keep)


def flatten_alerts(bronze: DataFrame) -> DataFrame:
    """One row per element of each event's non-empty `alerts` array."""
    payload, root = event_payload(bronze)
    with repeated_keys(bronze.sparkSession):
        events = bronze.select("event_id", "store_id", "event_ts", payload.alias("__v"))
    return events.select("event_id", "store_id", "event_ts",
                         F.explode(field_rows(F.col("__v"), f"{root}.alerts", ("alert_id", "type", "severity"))).alias("__a")).select(
        "event_id", "store_id", "event_ts",
        F.col("__a.alert_id").alias("alert_id"),
        F.col("__a.type").alias("alert_type"),
        F.col("__a.severity").alias("severity"),
    )
