"""Constants of the retail domain, kept in one place.

Each value is a default; the operators take them as parameters.
"""

from __future__ import annotations

# Texts that the CSV point-of-sale feed uses for a missing value.
POS_NULL_TOKENS: tuple[str, ...] = ("NULL", "null", "")

# The 19 fields of a point-of-sale CSV line, in file order.
POS_FIELDS: tuple[str, ...] = (
    "transaction_id", "store_id", "store_name", "store_city", "store_region",
    "cashier_id", "customer_id", "transaction_date", "transaction_time",
    "product_sku", "product_name", "category", "subcategory", "quantity",
    "unit_price", "discount_pct", "total_amount", "payment_method",
    "loyalty_points",
)

# The 19 fields of a supplier-order extract, in extract order.
ERP_FIELDS: tuple[str, ...] = (
    "order_id", "order_date", "store_id", "store_city", "supplier_id",
    "supplier_name", "supplier_city", "product_sku", "category",
    "quantity_ordered", "quantity_received", "unit_cost", "total_cost",
    "order_status", "expected_delivery", "actual_delivery", "warehouse_id",
    "lead_time_days", "is_late",
)

# Payment method spellings (compared in lower case) and their short codes.
PAYMENT_CODES: dict[str, str] = {"credit card": "CC", "debit card": "DC"}

# Landing folders and file-name prefixes of the three feeds.
FEED_PREFIXES: dict[str, str] = {"pos": "pos/pos", "erp": "erp/erp", "iot": "Iot/iot"}

# Sensors of the gold sensor mart and the mart column each one fills.
PIVOT_SENSORS: tuple[tuple[str, str], ...] = (
    ("footfall", "avg_footfall"),
    ("weight_kg", "avg_weight"),
    ("temp_c", "avg_temp"),
    ("humidity_pct", "avg_humidity"),
    ("power_kw", "avg_power"),
)

# Physically plausible range of each sensor, inclusive.
SENSOR_BOUNDS: dict[str, tuple[float, float]] = {
    "temp_c": (-10.0, 50.0),
    "humidity_pct": (0.0, 100.0),
    "footfall": (0.0, 10000.0),
    "queue_len": (0.0, 500.0),
    "weight_kg": (0.0, 1000.0),
    "item_count": (0.0, 1000.0),
    "power_kw": (0.0, 500.0),
    "voltage_v": (180.0, 260.0),
    "co2_ppm": (0.0, 5000.0),
}

# Canonical order status spellings of the supplier extracts.
CANONICAL_ORDER_STATUSES: tuple[str, ...] = ("Pending", "Shipped", "Delivered", "Cancelled")
