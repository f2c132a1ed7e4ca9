"""Readers of landed feed tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Landed-row tables of the three feeds and the landing listing.
POS_LINES = "pos_records"
ERP_ORDERS = "erp_orders"
IOT_EVENTS = "iot_events"
LANDED_FILES = "landed_files"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """The Parquet table `<folder>/<name>.parquet`, by a declared schema if one is given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")
