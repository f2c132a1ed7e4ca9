"""Schemas of the bronze and silver tables, derived from the operators themselves.

Deriving them from an empty plan keeps one definition of every column: the
operator that produces it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from tezgah.settings import POS_FIELDS

POS_LINES_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in POS_FIELDS]
    + [T.StructField("file_name", T.StringType()), T.StructField("landed_at", T.TimestampNTZType())])

IOT_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_json", T.StringType()), T.StructField("source_file", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType())])


def _empty(spark: SparkSession, schema: T.StructType):
    return spark.createDataFrame([], schema)


def bronze_pos_schema(spark: SparkSession) -> T.StructType:
    from tezgah.operators.bronze import load_pos_bronze
    return load_pos_bronze(_empty(spark, POS_LINES_SCHEMA)).schema


def pos_rejected_schema(spark: SparkSession) -> T.StructType:
    from tezgah.operators.bronze import pos_rejected_lines
    return pos_rejected_lines(_empty(spark, POS_LINES_SCHEMA)).schema


def erp_orders_schema() -> T.StructType:
    from tezgah.sources.files import ERP_EXTRACT_SCHEMA
    return T.StructType([*ERP_EXTRACT_SCHEMA.fields, T.StructField("source_file", T.StringType()),
                         T.StructField("landed_at", T.TimestampNTZType())])


def bronze_erp_schema(spark: SparkSession) -> T.StructType:
    from tezgah.operators.bronze import load_erp_bronze
    return load_erp_bronze(_empty(spark, erp_orders_schema())).schema


def bronze_iot_schema(spark: SparkSession) -> T.StructType:
    from tezgah.operators.bronze import load_iot_bronze
    return load_iot_bronze(_empty(spark, IOT_EVENTS_SCHEMA)).schema


def iot_rejected_schema(spark: SparkSession) -> T.StructType:
    from tezgah.operators.bronze import iot_rejected_events
    return iot_rejected_events(_empty(spark, IOT_EVENTS_SCHEMA)).schema


def silver_schema(spark: SparkSession, feed: str) -> T.StructType:
    from tezgah.operators import silver
    if feed == "pos":
        return silver.merge_pos(_empty(spark, bronze_pos_schema(spark))).schema
    if feed == "erp":
        return silver.merge_erp(_empty(spark, bronze_erp_schema(spark))).schema
    if feed == "sensor":
        return silver.merge_sensor(_empty(spark, bronze_iot_schema(spark))).schema
    raise ValueError(f"unknown feed {feed!r}")
