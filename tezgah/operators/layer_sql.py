"""DuckDB SQL that states the bronze and silver layers over the landed tables.

These statements restate, in plain SQL over views named after the landed
tables, what the DataFrame operators compute. Tests run both and compare;
the query modules build their own reference SQL on top of these.
"""

from __future__ import annotations

from tezgah.functions.events import WALL_CLOCK_FORM
from tezgah.functions.text import DATE_FORM, DECIMAL_FORM, INTEGER_FORM, NUMBER_TEXT_FORM, TIME_FORM
from tezgah.settings import ERP_FIELDS, POS_FIELDS

_TYPED = {
    "transaction_date": f"CASE WHEN regexp_matches(c_transaction_date, '{DATE_FORM}') THEN TRY_CAST(c_transaction_date AS DATE) END",
    "quantity": f"CASE WHEN regexp_matches(c_quantity, '{INTEGER_FORM}') THEN TRY_CAST(c_quantity AS BIGINT) END",
    "unit_price": f"CASE WHEN regexp_matches(c_unit_price, '{DECIMAL_FORM}') THEN TRY_CAST(c_unit_price AS DOUBLE) END",
    "discount_pct": f"CASE WHEN regexp_matches(c_discount_pct, '{INTEGER_FORM}') THEN TRY_CAST(c_discount_pct AS BIGINT) END",
    "total_amount": f"CASE WHEN regexp_matches(c_total_amount, '{DECIMAL_FORM}') THEN TRY_CAST(c_total_amount AS DOUBLE) END",
    "loyalty_points": f"CASE WHEN regexp_matches(c_loyalty_points, '{INTEGER_FORM}') THEN TRY_CAST(c_loyalty_points AS BIGINT) END",
}

# Every POS line with its null-token-mapped fields, typed fields and reason.
POS_CLASSIFIED_SQL = (
    "SELECT *, CASE WHEN " + " OR ".join(f"{f} IS NULL" for f in POS_FIELDS) + " THEN 'short_line' "
    + " ".join(f"WHEN c_{f} IS NOT NULL AND t_{f} IS NULL THEN '{f}_invalid'" for f in _TYPED)
    + " END AS reason FROM (SELECT *, "
    + ", ".join(f"{expr} AS t_{f}" for f, expr in _TYPED.items())
    + " FROM (SELECT *, "
    + ", ".join(f"CASE WHEN {f} IN ('NULL', 'null', '') THEN NULL ELSE {f} END AS c_{f}" for f in POS_FIELDS)
    + " FROM pos_records WHERE starts_with(file_name, 'pos/pos')))"
)

# Bronze POS without the load clock.
BRONZE_POS_SQL = (
    "SELECT " + ", ".join(f"t_{f} AS {f}" if f in _TYPED else f"c_{f} AS {f}" for f in POS_FIELDS)
    + f", file_name, landed_at FROM ({POS_CLASSIFIED_SQL}) WHERE reason IS NULL"
)

# Lines the bronze POS load rejects.
POS_REJECTED_SQL = (
    "SELECT " + ", ".join(POS_FIELDS)
    + f", file_name, landed_at, reason FROM ({POS_CLASSIFIED_SQL}) WHERE reason IS NOT NULL"
)

_CLEAN_POS = f"""
SELECT transaction_id, store_id, store_name, store_city, store_region, cashier_id, customer_id,
  transaction_date, transaction_time,
  CASE WHEN regexp_matches(transaction_time, '{TIME_FORM}')
       THEN TRY_CAST(CAST(transaction_date AS VARCHAR) || ' ' || transaction_time AS TIMESTAMP) END AS transaction_ts,
  product_sku, product_name, category, subcategory,
  q AS quantity, p AS unit_price, d AS discount_pct, total_amount,
  q * p * (1 - d / 100) AS line_total,
  CASE WHEN lower(payment_method) = 'credit card' THEN 'CC'
       WHEN lower(payment_method) = 'debit card' THEN 'DC' ELSE payment_method END AS payment_method,
  loyalty_points, file_name, landed_at
FROM (SELECT *,
  CASE WHEN quantity < 0 THEN 0 ELSE quantity END AS q,
  CASE WHEN unit_price < 0 THEN 0 ELSE unit_price END AS p,
  CASE WHEN discount_pct < 0 THEN 0 ELSE discount_pct END AS d
  FROM ({BRONZE_POS_SQL}))
"""

# Every bronze POS line cleaned by the silver rules, with landed_at kept.
CLEAN_POS_SQL = _CLEAN_POS

# Silver POS: lines of each transaction_id's first landed batch, NULL ids always.
SILVER_POS_SQL = f"""
SELECT * EXCLUDE (landed_at) FROM ({CLEAN_POS_SQL})
QUALIFY transaction_id IS NULL OR landed_at = min(landed_at) OVER (PARTITION BY transaction_id)
"""

# Bronze ERP without the load clock.
BRONZE_ERP_SQL = (
    "SELECT " + ", ".join(ERP_FIELDS)
    + ", source_file, landed_at FROM erp_orders WHERE starts_with(source_file, 'erp/erp')"
)

# Silver ERP: rows of each order_id's first landed extract, NULL ids always.
SILVER_ERP_SQL = f"""
SELECT * EXCLUDE (landed_at) FROM ({BRONZE_ERP_SQL})
QUALIFY order_id IS NULL OR landed_at = min(landed_at) OVER (PARTITION BY order_id)
"""

# Bronze IoT without the load clock.
BRONZE_IOT_SQL = f"""
SELECT json_extract_string(event_json, '$.event_id') AS event_id,
  json_extract_string(event_json, '$.event_type') AS event_type,
  json_extract_string(event_json, '$.store_id') AS store_id,
  json_extract_string(event_json, '$.store_name') AS store_name,
  CASE WHEN regexp_matches(ts, '{WALL_CLOCK_FORM}') THEN TRY_CAST(
    regexp_extract(ts, '{WALL_CLOCK_FORM}', 1) || ' ' || regexp_extract(ts, '{WALL_CLOCK_FORM}', 2)
    || regexp_extract(ts, '{WALL_CLOCK_FORM}', 3) AS TIMESTAMP) END AS event_ts,
  json_extract_string(event_json, '$.device_id') AS device_id,
  event_json AS raw_payload, source_file, landed_at
FROM (SELECT *, json_extract_string(event_json, '$.timestamp') AS ts FROM iot_events
      WHERE starts_with(source_file, 'Iot/iot') AND json_valid(event_json)
        AND json_type(event_json) = 'OBJECT')
"""

_NUM = "CASE WHEN regexp_matches({t}, '" + NUMBER_TEXT_FORM + "') THEN TRY_CAST({t} AS DOUBLE) END"

# Every reading of every bronze event, with landed_at kept.
SENSOR_READINGS_SQL = f"""
SELECT event_id, event_type, store_id, store_name, event_ts, device_id,
  json_extract_string(raw_payload, '$.metadata.firmware') AS firmware,
  CAST(round({_NUM.format(t="json_extract_string(raw_payload, '$.metadata.battery_pct')")}) AS BIGINT) AS battery_pct,
  CAST(round({_NUM.format(t="json_extract_string(raw_payload, '$.metadata.store_floor')")}) AS BIGINT) AS store_floor,
  json_extract_string(r, '$.sensor') AS sensor_name,
  {_NUM.format(t="json_extract_string(r, '$.value')")} AS sensor_value,
  json_extract_string(r, '$.unit') AS sensor_unit,
  source_file, landed_at
FROM ({BRONZE_IOT_SQL}) b,
  unnest(CASE WHEN json_type(raw_payload, '$.readings') = 'ARRAY'
              THEN CAST(json_extract(raw_payload, '$.readings') AS JSON[]) END) AS t(r)
"""

# Silver sensor readings: first landed batch per non-NULL (event_id, sensor_name).
SILVER_SENSOR_SQL = f"""
SELECT * EXCLUDE (landed_at) FROM ({SENSOR_READINGS_SQL})
QUALIFY event_id IS NULL OR sensor_name IS NULL
  OR landed_at = min(landed_at) OVER (PARTITION BY event_id, sensor_name)
"""

# Every alert of every bronze event.
IOT_ALERTS_SQL = f"""
SELECT event_id, store_id, event_ts,
  json_extract_string(a, '$.alert_id') AS alert_id,
  json_extract_string(a, '$.type') AS alert_type,
  json_extract_string(a, '$.severity') AS severity
FROM ({BRONZE_IOT_SQL}) b,
  unnest(CASE WHEN json_type(raw_payload, '$.alerts') = 'ARRAY'
              THEN CAST(json_extract(raw_payload, '$.alerts') AS JSON[]) END) AS t(a)
"""

# Sensor events the bronze load sets aside.
IOT_REJECTED_SQL = """
SELECT event_json, source_file, landed_at,
  CASE WHEN NOT json_valid(event_json) THEN 'not_json' ELSE 'not_object' END AS reason
FROM iot_events
WHERE starts_with(source_file, 'Iot/iot')
  AND (NOT json_valid(event_json) OR json_type(event_json) <> 'OBJECT')
"""

# Feed files of the landing listing.
LANDING_MANIFEST_SQL = """
SELECT CASE WHEN regexp_matches(path, '^pos/pos[^/]*$') THEN 'pos'
            WHEN regexp_matches(path, '^erp/erp[^/]*$') THEN 'erp' ELSE 'iot' END AS feed,
  path, regexp_extract(path, '([^/]*)$', 1) AS file_name, size_bytes, modified_at
FROM landed_files
WHERE regexp_matches(path, '^(pos/pos|erp/erp|Iot/iot)[^/]*$')
"""
