"""Sensor and device analytics over silver readings and bronze events.

Per-device "latest value" questions are grouped max/min over structs whose
leading field is the event time (map-side combinable); statistics that must
be compared back to single readings are aggregated per group and joined back,
so a very large group never has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tezgah.functions.clock import hour_start, micros
from tezgah.functions.events import field_number, field_text, repeated_keys
from tezgah.operators.bronze import event_payload
from tezgah.functions.text import round_half_away
from tezgah.settings import SENSOR_BOUNDS


def _valid_readings(silver_sensor: DataFrame) -> DataFrame:
    return silver_sensor.where(F.col("event_ts").isNotNull() & F.col("sensor_name").isNotNull()
                               & F.col("sensor_value").isNotNull())


def sensor_hourly_stats(silver_sensor: DataFrame) -> DataFrame:
    """Hourly count, min, max and mean of each sensor per store."""
    return _valid_readings(silver_sensor).groupBy(
        "store_id", "sensor_name", hour_start(F.col("event_ts")).alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("readings"), F.min("sensor_value").alias("min_value"),
          F.max("sensor_value").alias("max_value"), F.avg("sensor_value").alias("mean_value"))


def sensor_out_of_range(silver_sensor: DataFrame,
                        bounds: Mapping[str, tuple[float, float]] = SENSOR_BOUNDS) -> DataFrame:
    """Readings outside the plausible range of their sensor; unlisted sensors are never flagged."""
    outside = None
    for name, (lo, hi) in bounds.items():
        cond = (F.col("sensor_name") == F.lit(name)) & (
            (F.col("sensor_value") < F.lit(lo)) | (F.col("sensor_value") > F.lit(hi)))
        outside = cond if outside is None else outside | cond
    return silver_sensor.where(F.col("sensor_value").isNotNull() & outside).select(
        "event_id", "store_id", "device_id", "event_ts", "sensor_name", "sensor_value")


def device_last_seen(bronze_iot: DataFrame, silent_after_hours: float = 24.0) -> DataFrame:
    """Per device: distinct events, last report, its store and hours of silence.

    Silence is measured against the latest report of any device. The store
    at the last report is the smallest non-NULL one when several differ.
    """
    rows = bronze_iot.where(F.col("device_id").isNotNull() & F.col("event_ts").isNotNull())
    per_ts = rows.groupBy("device_id", "event_ts").agg(F.min("store_id").alias("store_id"))
    last = per_ts.groupBy("device_id").agg(F.max(F.struct("event_ts", "store_id")).alias("__last"))
    events = rows.groupBy("device_id").agg(F.count_distinct("event_id").alias("events"))
    dev = last.join(events, "device_id").select(
        "device_id", F.col("__last.store_id").alias("store_id"), "events",
        F.col("__last.event_ts").alias("last_event_ts"))
    ref = last.select(F.max("__last.event_ts")).scalar()
    hours = (micros(ref) - micros(F.col("last_event_ts"))) / F.lit(3.6e9)
    return dev.select("device_id", "store_id", "events", "last_event_ts",
                      hours.alias("silent_hours")).withColumn(
        "silent", F.col("silent_hours") > F.lit(silent_after_hours))


def _battery(bronze_iot: DataFrame) -> DataFrame:
    v, root = event_payload(bronze_iot)
    with repeated_keys(bronze_iot.sparkSession):
        return bronze_iot.select("device_id", "event_ts", "store_id",
                                 round_half_away(field_number(v, f"{root}.metadata.battery_pct")).alias("battery"),
                                 field_text(v, f"{root}.metadata.firmware").alias("firmware"))


def device_battery_status(bronze_iot: DataFrame, low_below: int = 20) -> DataFrame:
    """Per device: latest and lowest battery level, readings, and whether it needs a change."""
    rows = _battery(bronze_iot).where(F.col("device_id").isNotNull() & F.col("event_ts").isNotNull()
                                      & F.col("battery").isNotNull())
    agg = rows.groupBy("device_id").agg(
        F.max(F.struct("event_ts", (-F.col("battery")).alias("neg"))).alias("__last"),
        F.min("battery").alias("min_battery_pct"),
        F.count(F.lit(1)).alias("readings"))
    last = -F.col("__last.neg")
    return agg.select("device_id", last.alias("last_battery_pct"), "min_battery_pct", "readings",
                      (last < F.lit(low_below)).alias("low"))


def firmware_inventory(bronze_iot: DataFrame) -> DataFrame:
    """Devices per store and firmware, by each device's most recent report."""
    rows = _battery(bronze_iot).where(F.col("device_id").isNotNull() & F.col("event_ts").isNotNull()
                                      & F.col("firmware").isNotNull())
    per_ts = rows.groupBy("device_id", "event_ts", "firmware").agg(F.min("store_id").alias("store_id"))
    current = per_ts.groupBy("device_id").agg(
        F.max(F.struct("event_ts", "firmware")).alias("__cur"))
    stores = per_ts.join(current, (per_ts["device_id"] == current["device_id"])
                         & (per_ts["event_ts"] == current["__cur.event_ts"])
                         & (per_ts["firmware"] == current["__cur.firmware"]), "inner")
    return stores.groupBy("store_id", "firmware").agg(F.count(F.lit(1)).alias("devices"))


def alert_counts_by_store_day(alerts: DataFrame) -> DataFrame:
    """Distinct alerts and events per store, day, alert type and severity."""
    return alerts.where(F.col("event_ts").isNotNull()).groupBy(
        "store_id", F.to_date("event_ts").alias("alert_date"), "alert_type", "severity"
    ).agg(F.count_distinct("alert_id").alias("alerts"), F.count_distinct("event_id").alias("events"))


def sensor_zscore_anomalies(silver_sensor: DataFrame, threshold: float = 3.0,
                            min_readings: int = 10) -> DataFrame:
    """Readings more than `threshold` population standard deviations from their
    store, sensor and day mean, in groups of at least `min_readings`."""
    rows = _valid_readings(silver_sensor).withColumn("__day", F.to_date("event_ts"))
    keys = ["store_id", "sensor_name", "__day"]
    stats = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"), F.avg("sensor_value").alias("__mean"),
                                    F.stddev_pop("sensor_value").alias("__sd"))
    stats = stats.where((F.col("__n") >= min_readings) & (F.col("__sd") > 0))
    r, s = rows.alias("r"), stats.alias("s")
    cond = (F.col("r.store_id").eqNullSafe(F.col("s.store_id"))
            & (F.col("r.sensor_name") == F.col("s.sensor_name")) & (F.col("r.__day") == F.col("s.__day")))
    z = (F.col("r.sensor_value") - F.col("s.__mean")) / F.col("s.__sd")
    return r.join(s, cond, "inner").select(
        "r.event_id", "r.store_id", "r.device_id", "r.event_ts", "r.sensor_name", "r.sensor_value",
        z.alias("z")).where(F.abs(F.col("z")) > F.lit(threshold))


def _sql():
    from tezgah.operators.layer_sql import BRONZE_IOT_SQL as B, IOT_ALERTS_SQL as A, SILVER_SENSOR_SQL as S
    valid = f"SELECT * FROM ({S}) WHERE event_ts IS NOT NULL AND sensor_name IS NOT NULL AND sensor_value IS NOT NULL"
    hourly = f"""
SELECT store_id, sensor_name, date_trunc('hour', event_ts) AS hour_start, count(*) AS readings,
  min(sensor_value) AS min_value, max(sensor_value) AS max_value, avg(sensor_value) AS mean_value
FROM ({valid}) GROUP BY ALL"""
    conds = " OR ".join(f"(sensor_name = '{n}' AND (sensor_value < {lo} OR sensor_value > {hi}))"
                        for n, (lo, hi) in SENSOR_BOUNDS.items())
    oor = f"""SELECT event_id, store_id, device_id, event_ts, sensor_name, sensor_value FROM ({S})
WHERE sensor_value IS NOT NULL AND ({conds})"""
    last_seen = f"""
WITH r AS (SELECT * FROM ({B}) WHERE device_id IS NOT NULL AND event_ts IS NOT NULL),
     d AS (SELECT device_id, count(DISTINCT event_id) AS events, max(event_ts) AS last_event_ts FROM r GROUP BY ALL),
     s AS (SELECT r.device_id, min(r.store_id) AS store_id FROM r JOIN d ON r.device_id = d.device_id AND r.event_ts = d.last_event_ts GROUP BY ALL)
SELECT d.device_id, s.store_id, d.events, d.last_event_ts,
  (epoch_us(max(d.last_event_ts) OVER ()) - epoch_us(d.last_event_ts)) / 3.6e9 AS silent_hours,
  (epoch_us(max(d.last_event_ts) OVER ()) - epoch_us(d.last_event_ts)) / 3.6e9 > 24 AS silent
FROM d JOIN s USING (device_id)"""
    num = "CASE WHEN regexp_matches(t, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(t AS DOUBLE) END"
    bat = f"""SELECT *, CAST(round({num}) AS BIGINT) AS battery FROM (
  SELECT device_id, event_ts, store_id, json_extract_string(raw_payload, '$.metadata.battery_pct') AS t,
    json_extract_string(raw_payload, '$.metadata.firmware') AS firmware FROM ({B}))"""
    battery = f"""
SELECT device_id, CAST(arg_max(battery, (event_ts, -battery)) AS BIGINT) AS last_battery_pct, min(battery) AS min_battery_pct,
  count(*) AS readings, arg_max(battery, (event_ts, -battery)) < 20 AS low
FROM ({bat}) WHERE device_id IS NOT NULL AND event_ts IS NOT NULL AND battery IS NOT NULL GROUP BY ALL"""
    firmware = f"""
WITH r AS (SELECT * FROM ({bat}) WHERE device_id IS NOT NULL AND event_ts IS NOT NULL AND firmware IS NOT NULL),
     c AS (SELECT device_id, arg_max(firmware, (event_ts, firmware)) AS firmware, max(event_ts) AS ts FROM r GROUP BY ALL),
     s AS (SELECT c.device_id, min(r.store_id) AS store_id, any_value(c.firmware) AS firmware
           FROM c JOIN r ON r.device_id = c.device_id AND r.event_ts = c.ts AND r.firmware = c.firmware GROUP BY ALL)
SELECT store_id, firmware, count(*) AS devices FROM s GROUP BY ALL"""
    alerts = f"""
SELECT store_id, CAST(event_ts AS DATE) AS alert_date, alert_type, severity,
  count(DISTINCT alert_id) AS alerts, count(DISTINCT event_id) AS events
FROM ({A}) WHERE event_ts IS NOT NULL GROUP BY ALL"""
    zscore = f"""
SELECT event_id, store_id, device_id, event_ts, sensor_name, sensor_value, z FROM (
  SELECT *, (sensor_value - avg(sensor_value) OVER g) / stddev_pop(sensor_value) OVER g AS z,
    count(*) OVER g AS n, stddev_pop(sensor_value) OVER g AS sd
  FROM ({valid}) WINDOW g AS (PARTITION BY store_id, sensor_name, CAST(event_ts AS DATE)))
WHERE n >= 10 AND sd > 0 AND abs(z) > 3"""
    return hourly, oor, last_seen, battery, firmware, alerts, zscore


# Reference SQL (DuckDB) of the sensor analytics over the landed tables.
(SENSOR_HOURLY_STATS_SQL, SENSOR_OUT_OF_RANGE_SQL, DEVICE_LAST_SEEN_SQL, DEVICE_BATTERY_STATUS_SQL,
 FIRMWARE_INVENTORY_SQL, ALERT_COUNTS_BY_STORE_DAY_SQL, SENSOR_ZSCORE_ANOMALIES_SQL) = _sql()
